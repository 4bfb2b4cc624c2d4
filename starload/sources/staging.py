"""Stage records as JSON Lines to pass them between tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload import files

_SCHEMA_FILE = "_schema"

# By default Spark omits null fields and truncates timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def stage_records(df: DataFrame, path: str) -> None:
    """Write one JSON object per row to a plain folder at ``path``, overwriting any previously staged data."""
    with files.replacing(df.sparkSession, path) as temp_path:
        df.write.options(**_LOSSLESS_JSON_OPTIONS).json(temp_path)
        files.create_text_atomically(
            df.sparkSession, f"{temp_path}/{_SCHEMA_FILE}", df.schema.toDDL()
        )


def read_staged_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the staged rows using the schema saved with them. A corrupt record fails the read."""
    if _SCHEMA_FILE not in files.list_names(spark, path):
        raise FileNotFoundError(f"Nothing has been staged in {path}")
    schema = files.read_text(spark, f"{path}/{_SCHEMA_FILE}")
    return spark.read.options(**_LOSSLESS_JSON_OPTIONS).json(
        path, schema, mode="FAILFAST"
    )
