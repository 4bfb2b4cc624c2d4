"""A deduplicated feed of new sales: each sale appears once, no matter how often or how late it is resent."""

from __future__ import annotations

from dataclasses import replace
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starload.cleaning.feeds import SALES_FEED
from starload.operators.dedup import keep_first
from starload.operators.joins import (
    PACKED_KEYS_SCHEMA,
    pack_keys,
    anti_join_packed_keys,
)
from starload.schemas import DELIVERED_AT, FACT_SALES
from starload.scratch import staged
from starload.streaming.inbox import (
    MicroBatchInfo,
    process_available_batches,
    read_inbox,
)
from starload.warehouse.folder import VersionedFolder
from starload.warehouse.loading import accepted_batches
from starload.warehouse.members import join_sales_dimensions

NEW_SALE_TYPES = {
    "vente_id": "bigint",
    DELIVERED_AT: "timestamp_ntz",
    "date_vente": "date",
    "produit_id": "bigint",
    "client_id": "bigint",
    "canal": "string",
    "montant_total": "decimal(12,2)",
    "categorie": "string",
    "pays": "string",
}


def publish_new_sales(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    stored_sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Append sales not yet stored or published, enriched with category and country, and return all published sales."""
    published = VersionedFolder(spark, f"{output_dir}/sales")
    seen = _SeenSalesState(
        VersionedFolder(spark, f"{output_dir}/seen"), stored_sales, published
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with accepted_batches(SALES_FEED.clean(batch_df), FACT_SALES, DELIVERED_AT) as (
            accepted,
            _,
        ):
            batch_info = MicroBatchInfo.of(accepted, batch_id)
            if batch_info.is_due(published.marks()):
                deduplicated = keep_first(accepted, ["vente_id"], DELIVERED_AT)
                with staged(
                    anti_join_packed_keys(deduplicated, seen.packed_ids(), "vente_id")
                ) as new_sales:
                    published.append(
                        _enrich(new_sales, customers, products), batch_info.marks
                    )

    published.create(
        ", ".join(f"{name} {data_type}" for name, data_type in NEW_SALE_TYPES.items())
    )
    process_available_batches(
        read_inbox(spark, inbox, SALES_FEED), f"{output_dir}/checkpoint", process_batch
    )
    return published.read()


class _SeenSalesState:
    """Persisted deduplication state: the packed ids of stored and published sales, which micro-batches append to.

    The state records which inputs it covers, so it recovers automatically after a crash. The stored sales are repacked
    only when their files have changed or, if they are not file-backed, once per run.
    """

    def __init__(
        self,
        state: VersionedFolder,
        stored_sales: DataFrame,
        published: VersionedFolder,
    ) -> None:
        self._state = state
        self._stored = stored_sales
        self._published = published
        self._stored_as = sha256(
            "\n".join(sorted(stored_sales.inputFiles()) or [uuid4().hex]).encode()
        ).hexdigest()
        state.create(PACKED_KEYS_SCHEMA)

    def packed_ids(self) -> DataFrame:
        committed = self._state.marks()
        version = self._published.current()
        properties = {
            "stored_as": self._stored_as,
            "published_paths": str(len(version.paths)),
        }
        if committed.get("stored_as") != self._stored_as:
            ids = self._stored.select("vente_id").union(
                self._published.read(version).select("vente_id")
            )
            self._state.replace(pack_keys(ids, "vente_id"), marks=properties)
        elif committed != properties:
            added = self._published.read(
                replace(
                    version, paths=version.paths[int(committed["published_paths"]) :]
                )
            )
            self._state.append(pack_keys(added, "vente_id"), properties)
        return self._state.read()


def _enrich(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    categories = products.select("produit_id", "categorie")
    countries = customers.select("client_id", "pays")
    enriched = join_sales_dimensions(sales, categories, countries)
    return enriched.select(
        *(col(name).cast(data_type) for name, data_type in NEW_SALE_TYPES.items())
    )
