"""Gap detection for sale IDs in the fact table. IDs are assigned sequentially, so a gap means missing sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lag,
    lead,
    lit,
    shiftright,
    when,
)

from starload.operators.running import add_running_totals
from starload.operators.unions import union_all

BLOCK_BITS = 14

# Event types. Their values set the sort order of events that share a sale ID.
RUN_STARTS, DELIVERED, RUN_ENDS = 0, 1, 2


def find_id_gaps(sales: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each gap in the stored sale IDs, its surrounding dates, and how many of its IDs are in ``deliveries``.

    Run boundaries and delivered IDs are sorted together. A running count of boundaries assigns each event a segment
    ID, and the even segments are the gaps. This avoids a range join and never explodes a gap into individual IDs.
    """
    event = col("event")
    delivered_ids = (
        deliveries.select("vente_id")
        .dropna()
        .distinct()
        .withColumn("event", lit(DELIVERED))
    )
    events = add_running_totals(
        union_all([_find_run_boundaries(sales), delivered_ids]),
        ["vente_id", "event"],
        {"edges": (event != DELIVERED).cast("int")},
    )
    segment_id = col("edges_before") + (event == RUN_ENDS).cast("int")

    def get_boundary_value(boundary: int, column: str) -> Column:
        return F.max(when(event == boundary, col(column)))

    segments = events.groupBy(segment_id).agg(
        get_boundary_value(RUN_ENDS, "vente_id").alias("id_before"),
        get_boundary_value(RUN_STARTS, "vente_id").alias("id_after"),
        get_boundary_value(RUN_ENDS, "date_vente").alias("date_before"),
        get_boundary_value(RUN_STARTS, "date_vente").alias("date_after"),
        count_if(event == DELIVERED).alias("pending_ids"),
    )
    missing_count = (col("id_after").cast("decimal(20,0)") - col("id_before") - 1).cast(
        "decimal(20,0)"
    )
    return segments.filter(missing_count > 0).select(
        (col("id_before") + 1).alias("gap_start"),
        (col("id_after") - 1).alias("gap_end"),
        missing_count.alias("missing_ids"),
        "date_before",
        "date_after",
        "pending_ids",
    )


def _find_run_boundaries(sales: DataFrame) -> DataFrame:
    """Return the first and last sale of each run of consecutive IDs, partitioning by fixed-size ID blocks.

    A run that crosses a block boundary is split in two, which only adds a zero-length gap.
    """
    sale_id = col("vente_id")
    block_window = Window.partitionBy(shiftright(sale_id, BLOCK_BITS)).orderBy(sale_id)
    boundaries = {
        "starts": when(
            ~(sale_id - lag(sale_id).over(block_window)).eqNullSafe(1), RUN_STARTS
        ),
        "ends": when(
            ~(lead(sale_id).over(block_window) - sale_id).eqNullSafe(1), RUN_ENDS
        ),
    }
    events = sales.withColumns(boundaries).select(
        sale_id, "date_vente", explode(array(*boundaries)).alias("event")
    )
    return events.filter(col("event").isNotNull())
