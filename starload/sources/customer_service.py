"""Fetch pages from the customer API on executors.

Fetching runs in passes. Each pass requests pages known to exist from earlier responses and is materialized
immediately, so downstream steps never call the API again. If ``total_pages`` grows mid-fetch, another pass is added.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starload.operators.unions import union_all
from starload.scratch import materialize
from starload.sources import http_client
from starload.sources.customer_pages import LISTING_ID
from starload.sources.http_client import HTTP_OK, PageClient
from starload.sources.page_bodies import parse_bodies
from starload.warehouse.folder import VersionedFolder

# Pickle the client module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(http_client)

_FETCHED_SCHEMA = f"{LISTING_ID} bigint, url string, page int, statut_http int, retry_after string, corps string"
_IDS_PER_PARTITION = 2**33


def customer_listings(spark: SparkSession, *base_urls: str) -> DataFrame:
    """Return one listing of the ``/clients`` endpoint per base URL, numbered from 1."""
    urls = array(*(lit(f"{base_url.rstrip('/')}/clients") for base_url in base_urls))
    indexed_urls = spark.tvf.posexplode(urls).toDF("index", "url")
    return indexed_urls.select(
        (col("index") + 1).cast("bigint").alias(LISTING_ID), "url"
    )


def fetch_listings(
    listings: DataFrame, archive: VersionedFolder, client: PageClient
) -> DataFrame:
    """Fetch every page of each listing (``collecte_id``, ``url``), save the responses to ``archive`` and return them.

    For each listing, a pass requests at most as many pages as have already succeeded, and a task skips the remaining
    pages after its first failure. A failure therefore wastes fewer requests than the number of pages already fetched.
    """

    def fetch_pass(pending_pages: DataFrame, pass_index: int) -> DataFrame:
        return _fetch_pages(
            pending_pages,
            client,
            first_id=pass_index * client.connections * _IDS_PER_PARTITION,
        )

    return fetch_in_passes(listings, archive, fetch_pass)


def fetch_in_passes(
    listings: DataFrame,
    archive: VersionedFolder,
    fetch_pass: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Fetch listings like :func:`fetch_listings`, using a custom fetch function.

    ``fetch_pass`` takes the pages to request (``collecte_id``, ``url``, ``page``) and the zero-based pass index. It
    must return their responses already materialized, with at least one row for each failed page.
    """
    passes = [fetch_pass(listings.withColumn("page", lit(1)), 0)]
    while not (pending_pages := materialize(_next_pages(passes[-1]))).isEmpty():
        passes.append(fetch_pass(pending_pages, len(passes)))
    return archive.replace(union_all(passes).drop("url"))


def _next_pages(latest_pass: DataFrame) -> DataFrame:
    """Return the next pages to fetch for listings where every page of the latest pass succeeded and reported more."""
    page = col("page")
    total_pages = col("total_pages")
    last_page = col("last_page")
    pending_listings = (
        parse_bodies(latest_pass)
        .groupBy(LISTING_ID, "url")
        .agg(
            F.max(page).alias("last_page"),
            F.max(total_pages).alias("total_pages"),
            (count_if(page < total_pages) == F.max(page) - F.min(page) + 1).alias(
                "goes_on"
            ),
        )
        .where("goes_on")
    )
    pages = sequence(last_page + 1, least("total_pages", 2 * last_page))
    return pending_listings.select(LISTING_ID, "url", explode(pages).alias("page"))


def _fetch_pages(
    pending_pages: DataFrame, client: PageClient, first_id: int
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_FETCHED_SCHEMA))

    def request_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        failed_listing_id = None
        for batch in batches:
            for listing_id, url, page in zip(*batch.to_pydict().values(), strict=True):
                if listing_id == failed_listing_id:
                    continue
                responses = list(client.request_page(url, page))
                if responses[-1].status != HTTP_OK:
                    failed_listing_id = listing_id
                rows = [(listing_id, url, page, *response) for response in responses]
                yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)

    responses = (
        pending_pages.select(LISTING_ID, "url", "page")
        .repartition(client.connections, LISTING_ID, "page")
        .sortWithinPartitions(LISTING_ID, "page")
        .mapInArrow(request_pages, _FETCHED_SCHEMA)
    )
    return materialize(
        responses.select(
            (monotonically_increasing_id() + first_id).alias("reponse_id"), "*"
        )
    )
