"""Forecast weekly demand per product.

Recent sales are too sparse to forecast most products individually, while total demand is stable and seasonal. The
forecast is therefore top-down: the total of the last four weeks is allocated by each product's long-run share.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    datediff,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from starload.functions.aggregates import total
from starload.functions.keys import is_known
from starload.scratch import materialize

LEVEL_WEEKS = 4


def forecast_demand(
    sales: DataFrame, cutoff: date, weeks: int = 4, half_life_days: int = 112
) -> DataFrame:
    """Return weekly ``forecast_units`` and ``actual_units`` per product, forecasting from sales before ``cutoff``.

    Product shares are based on exponentially weighted sales, with a half-life of ``half_life_days``.
    """
    age_days = datediff(lit(cutoff), "date_vente")
    units = col("quantite")

    def sum_actual_units(week_offset: int) -> Column:
        week_start = cutoff + timedelta(weeks=week_offset)
        in_week = col("date_vente").between(week_start, week_start + timedelta(days=6))
        return struct(
            lit(week_start).alias("week_start"),
            total(when(in_week, units)).alias("actual_units"),
        )

    products = materialize(
        sales.filter(
            is_known("produit_id")
            & (col("date_vente") < cutoff + timedelta(weeks=weeks))
        )
        .groupBy("produit_id")
        .agg(
            bool_or(age_days > 0).alias("has_history"),
            greatest(
                F.sum(
                    when(age_days > 0, units * F.pow(0.5, age_days / half_life_days))
                ),
                lit(0.0),
            ).alias("part"),
            total(when(age_days.between(1, 7 * LEVEL_WEEKS), units)).alias(
                "recent_units"
            ),
            array(*map(sum_actual_units, range(weeks))).alias("weeks"),
        )
        .filter("has_history")
    )
    total_weight, recent_units = products.agg(
        total("part"), total("recent_units")
    ).first()
    weekly_units_per_weight = (
        max(recent_units, 0) / LEVEL_WEEKS / total_weight if total_weight else 0.0
    )
    forecast = F.round(col("part") * weekly_units_per_weight, 6).alias("forecast_units")
    return products.select("*", inline("weeks")).select(
        "produit_id", "week_start", forecast, "actual_units"
    )
