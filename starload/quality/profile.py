"""Exact column profiling in a single table scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    length,
    lit,
    posexplode,
    trim,
    when,
)

from starload.functions.aggregates import total
from starload.operators.unions import union_all


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row, null, distinct and top-value counts per column, plus blank count and max length for strings."""
    names, types = zip(*df.dtypes, strict=True)
    unpivoted = df.select(
        posexplode(array(*(col(name).cast("string") for name in names))).alias(
            "index", "value"
        )
    )
    frequencies = unpivoted.groupBy("index", "value").count()
    column_indices = df.sparkSession.range(0, len(names), numPartitions=1).selectExpr(
        "int(id) AS index"
    )

    value, count = col("value"), col("count")
    is_string = get(lit([data_type == "string" for data_type in types]), "index")
    metrics = {
        "row_count": total(count),
        "null_count": total(when(value.isNull(), count)),
        "distinct_count": F.count(value),
        "top_count": F.max(when(value.isNotNull(), count).otherwise(0)),
        "blank_count": when(is_string, total(when(trim(value) == "", count))),
        "max_length": when(is_string, coalesce(F.max(length(value)), lit(0))),
    }
    return (
        union_all([frequencies, column_indices])
        .groupBy("index")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(get(lit(list(names)), "index").alias("column_name"), *metrics)
    )
