"""Extract customer records from recorded responses of the paginated customer API.

A *listing* (``collecte_id``) is one pagination run, from page 1 to the first page whose number is at least its own
``total_pages``. If a page fails before that point, the listing yields no records. Pagination is resolved as an
aggregation over pages, so a listing of any length is distributed across the cluster.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    min_by,
    when,
)

from starload.findings import Findings, write_findings
from starload.functions.aggregates import total
from starload.functions.parsing import parse_id
from starload.operators.dedup import top_per_group
from starload.operators.joins import join_lookup
from starload.operators.unions import union_all
from starload.schemas import CUSTOMER_FIELDS
from starload.scratch import materialize
from starload.sources.http_client import (
    DEFAULT_RETRY_SECONDS,
    MAX_ATTEMPTS,
    HTTP_OK,
    RETRY_SECONDS_PATTERN,
    HTTP_TOO_MANY_REQUESTS,
)
from starload.sources.page_bodies import explode_records, parse_bodies

logger = logging.getLogger(__name__)

LISTING_ID = "collecte_id"
COMPLETE = "complete"


def resolve_pagination(
    responses: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return one row per traversed page, including any failed page, with its listing's ``outcome``.

    The outcome is ``complete`` or the reason the last page failed: ``http_error``, ``bad_body``, ``exhausted``
    (no terminal response in ``max_attempts`` attempts) or ``missing`` (no terminal response, and fewer attempts).
    """
    return _traverse_pages(parse_bodies(responses), max_attempts)


def failed_listings(traversed_pages: DataFrame) -> DataFrame:
    """Return one row per incomplete listing, with the ``page`` that failed and the ``outcome``."""
    failed_pages = traversed_pages.filter(
        (col("outcome") != COMPLETE) & (col("page") == col("last_page"))
    )
    return failed_pages.select(LISTING_ID, "page", "outcome")


def summarize_listings(traversed_pages: DataFrame) -> DataFrame:
    """Return one row per listing with its outcome, page, item and request counts, and rate-limit metrics."""
    return traversed_pages.groupBy(LISTING_ID, "outcome").agg(
        count("items").alias("pages_read"),
        total("items").alias("items_read"),
        *(
            total(name).alias(name)
            for name in ("requests", "throttled", "wait_seconds")
        ),
    )


def extract_customer_records(responses: DataFrame) -> tuple[DataFrame, Findings]:
    """Return the records of all complete listings, and findings for the failed listings.

    Records include ``collecte_id``, ``page`` and ``position``. Each response body is parsed once. The page traversal
    then reads only the counts, and the result reads only the records.
    """
    parsed = materialize(parse_bodies(responses))
    traversed_pages = _traverse_pages(parsed, MAX_ATTEMPTS)
    failures = write_findings(failed_listings(traversed_pages), "failed-listings")
    if failures.count:
        logger.warning(
            "customer service: %d listing(s) failed, listed in %s",
            failures.count,
            failures.path,
        )
    accepted = parsed.join(
        traversed_pages.filter(col("outcome") == COMPLETE),
        [LISTING_ID, "page", "reponse_id"],
        "left_semi",
    )
    return explode_records(accepted, LISTING_ID, "page"), failures


def scan_customers(responses: DataFrame) -> DataFrame:
    """Return the records from :func:`extract_customer_records` with ``id`` parsed as ``client_id``."""
    records, _ = extract_customer_records(responses)
    return records.select(
        LISTING_ID,
        "page",
        "position",
        parse_id(col("id")).alias("client_id"),
        *CUSTOMER_FIELDS,
    )


def _traverse_pages(parsed: DataFrame, max_attempts: int) -> DataFrame:
    pages = materialize(_classify_pages(parsed, max_attempts))
    outcomes = (
        pages.filter(col("ending").isNotNull())
        .groupBy(LISTING_ID)
        .agg(
            F.min("page").alias("last_page"), min_by("ending", "page").alias("outcome")
        )
    )
    traversed_pages = join_lookup(
        pages,
        outcomes,
        [LISTING_ID],
        "inner",
        spread_by="page",
        condition=col("page") <= col("last_page"),
    )
    return traversed_pages.drop("ending")


def _classify_pages(parsed: DataFrame, max_attempts: int) -> DataFrame:
    """Return one row per requested or expected page. ``ending`` is null if pagination continues past the page."""
    status = col("statut_http")
    page = col("page").cast("bigint")
    is_error = (status >= 400) & (status != HTTP_TOO_MANY_REQUESTS)
    terminal_attempt = F.min(when((status == HTTP_OK) | is_error, col("attempt"))).over(
        Window.partitionBy(LISTING_ID, "page")
    )
    responses = parsed.filter(page >= 1).drop("records")
    # Placeholder rows for page 1 and each page's successor expose missing pages. They sort after all real responses.
    placeholders = parsed.select(
        LISTING_ID, explode(array(lit(1), greatest(page + 1, lit(1)))).alias("page")
    )
    attempts = union_all([responses, placeholders])
    counted_attempts = (
        top_per_group(
            attempts,
            [LISTING_ID, "page"],
            [asc_nulls_last("reponse_id")],
            max_attempts,
            "attempt",
        )
        .withColumn("last_attempt", coalesce(terminal_attempt, lit(max_attempts)))
        .filter(col("attempt") <= col("last_attempt"))
    )

    retry_after = when(
        col("retry_after").rlike(rf"\A{RETRY_SECONDS_PATTERN}\z"),
        col("retry_after").cast("int"),
    )
    pages = counted_attempts.groupBy(LISTING_ID, "page").agg(
        F.max(when(status == HTTP_OK, col("reponse_id"))).alias("reponse_id"),
        F.max("items").alias("items"),
        F.max("total_pages").alias("total_pages"),
        count_if(is_error).alias("errors"),
        count(status).alias("requests"),
        count_if(status == HTTP_TOO_MANY_REQUESTS).alias("throttled"),
        total(
            when(
                status == HTTP_TOO_MANY_REQUESTS,
                coalesce(retry_after, lit(DEFAULT_RETRY_SECONDS)),
            )
        ).alias("wait_seconds"),
    )
    stop_reason = (
        when(col("items").isNotNull(), when(page >= col("total_pages"), COMPLETE))
        .when(col("reponse_id").isNotNull(), "bad_body")
        .when(col("errors") > 0, "http_error")
        .when(col("requests") == max_attempts, "exhausted")
        .otherwise("missing")
    )
    return pages.withColumn("ending", stop_reason).drop("errors")
