"""The three nightly feeds. A *delivery* is all rows of a feed with the same ``livre_le``."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lag, lead, row_number

from starload.cleaning.customers import clean_customers, screen_customers
from starload.cleaning.products import roll_up_stock, screen_stock
from starload.cleaning.sales import clean_sales, screen_sales
from starload.operators.joins import broadcast_if_small
from starload.schemas import (
    DELIVERED_AT,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    LINE_ID,
)
from starload.sources.tables import read_table
from starload.warehouse.spec import TableSpec


@dataclass(frozen=True)
class Feed:
    """A raw source table, its per-delivery cleaning transforms and its target table.

    ``screen`` also keeps rows with a ``fault``, so a delivery with no valid rows still appears in the output.
    """

    table: str
    clean: Callable[..., DataFrame]
    screen: Callable[..., DataFrame]
    target: TableSpec

    def with_date_formats(self, date_formats: Sequence[str]) -> Feed:
        """Return a feed that also accepts these Spark datetime patterns for its date columns, if any."""
        if "date" not in self.target.types.values():
            return self
        clean, screen = (
            partial(transform, date_formats=date_formats)
            for transform in (self.clean, self.screen)
        )
        return replace(self, clean=clean, screen=screen)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read_table(spark, data_dir, self.table)

    def read_clean(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.clean(self.read(spark, data_dir))


def _per_delivery(transform: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    return partial(transform, batch=[DELIVERED_AT], order=LINE_ID)


SALES_FEED = Feed(
    "ventes_raw", _per_delivery(clean_sales), _per_delivery(screen_sales), FACT_SALES
)
CUSTOMER_FEED = Feed(
    "clients_raw",
    _per_delivery(clean_customers),
    _per_delivery(screen_customers),
    DIM_CUSTOMERS,
)
PRODUCT_FEED = Feed(
    "produits_raw",
    _per_delivery(roll_up_stock),
    _per_delivery(screen_stock),
    DIM_PRODUCTS,
)

FEEDS = (SALES_FEED, CUSTOMER_FEED, PRODUCT_FEED)


def build_delivery_calendar(deliveries: DataFrame) -> DataFrame:
    """Return one row per delivery with its ``delivery_number``, ``previous_delivery`` and ``next_delivery``.

    The calendar grows with the number of deliveries, not the data volume, so an unpartitioned window is safe.
    """
    window = Window.orderBy(DELIVERED_AT)
    window_cols = {
        "delivery_number": row_number().over(window),
        "previous_delivery": lag(DELIVERED_AT).over(window),
        "next_delivery": lead(DELIVERED_AT).over(window),
    }
    return broadcast_if_small(
        deliveries.select(DELIVERED_AT).distinct().withColumns(window_cols)
    )
