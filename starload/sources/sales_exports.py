"""Read sales exports from other systems: CSV files that each have their own header and may contain quoted newlines.

Multiline CSV is not splittable, so each file is read by one task; a large delivery should be sent as many files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    replace,
    size,
    struct,
)

from starload.functions.dates import timestamp_literal
from starload.functions.text import null_if_in
from starload.operators.joins import join_lookup
from starload.operators.unions import union_all
from starload.schemas import DELIVERED_AT, LINE_ID, SALE_FIELDS
from starload.scratch import materialize
from starload.sources.sales_csv import NULL_MARKERS

# Column count for the first read, and the maximum above which Spark's CSV parser raises an error.
_USUAL_WIDTH, _WIDEST = 32, 20_480

# Matches dates such as 15.03.2026, 2026-03-15 14:30:00 and 03/15/2026. Ambiguous dates are parsed day-first.
EXPORT_DATE_FORMATS = ("d.M.yyyy", "yyyy-M-d HH:mm:ss", "M/d/yyyy")

Exports = Mapping[datetime, str | Sequence[str]]


def read_sales_exports(
    spark: SparkSession, exports: Exports
) -> tuple[DataFrame, DataFrame]:
    """Return the records of each delivery's files or folders, and each file's ``absent_columns``.

    A record has ``livre_le``, the sale fields as strings, and a ``ligne_id`` that orders it by file name and position.
    Fields are matched by exact header name at any column position. Missing fields and null markers become null.
    """
    path_col = "file_path"
    missing_fields = array_except(lit([*SALE_FIELDS]), "header")
    rows, headers = _read_cells(spark, exports, _USUAL_WIDTH)
    width = headers.filter(size(missing_fields) > 0).agg(F.max("width")).first()[0] or 0
    if width > _USUAL_WIDTH:
        rows, headers = _read_cells(spark, exports, min(width, _WIDEST))
    positions = {
        f"{name}_at": array_position("header", name).cast("int") - 1
        for name in SALE_FIELDS
    }
    null_markers = [lit(marker) for marker in NULL_MARKERS]
    fields = (
        null_if_in(get("cells", f"{name}_at"), null_markers).alias(name)
        for name in SALE_FIELDS
    )
    records = (
        join_lookup(
            rows,
            headers.withColumns(positions).drop("header", "width"),
            [DELIVERED_AT, path_col],
            spread_by="place",
        )
        .filter(col("place") > col("top"))
        .select(struct(path_col, "place").alias(LINE_ID), DELIVERED_AT, *fields)
    )
    return records, headers.select(
        DELIVERED_AT, path_col, missing_fields.alias("absent_columns")
    )


def _read_cells(
    spark: SparkSession, exports: Exports, n_cells: int
) -> tuple[DataFrame, DataFrame]:
    """Return each record's first ``n_cells`` cells, and each file's ``header`` with an upper bound on its ``width``."""
    cell_names = [f"cell_{index}" for index in range(n_cells)]
    # A record with a different cell count is also kept as corrupt-record text, whose comma count bounds its width.
    reader = spark.read.schema(
        ", ".join(f"{name} string" for name in [*cell_names, "record"])
    )
    reader = reader.options(
        escape='"', multiLine=True, columnNameOfCorruptRecord="record"
    )
    width = octet_length("record") - octet_length(replace("record", lit(","))) + 1
    columns = [
        "_metadata.file_path",
        array(*cell_names).alias("cells"),
        width.alias("width"),
    ]
    scans = (
        reader.csv(paths if isinstance(paths, str) else list(paths)).select(
            timestamp_literal(delivered_at).alias(DELIVERED_AT), *columns
        )
        for delivered_at, paths in exports.items()
    )
    rows = materialize(
        union_all(scans).withColumn("place", monotonically_increasing_id())
    )
    headers = rows.groupBy(DELIVERED_AT, "file_path").agg(
        F.min("place").alias("top"),
        min_by("cells", "place").alias("header"),
        min_by("width", "place").alias("width"),
    )
    return rows, materialize(headers)
