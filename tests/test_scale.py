"""Scalability tests covering shuffles, pruning, broadcast joins and partition skew."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from starload.cleaning import queries as cleaning
from starload.cleaning.feeds import SALES_FEED
from starload.cleaning.products import join_stock
from starload.cleaning.sales import validate_sales
from starload.operators.cooccurrence import filter_frequent_memberships
from starload.operators.joins import (
    join_lookup,
    broadcast_if_small,
    find_hot_keys,
    with_keys,
)
from starload.operators.running import add_running_totals
from starload.operators.screening import rejected_rows
from starload.quality.queries import enforce_constraints, quality_gate
from starload.reports.queries import stock_cover_days
from starload.schemas import DIM_CUSTOMERS
from starload.sources.tables import read_table
from starload.warehouse.folder import VersionedFolder
from starload.warehouse.loading import load_batch
from starload.warehouse.members import join_sales_dimensions
from starload.warehouse.table import ParquetTable
from tests.support.results import collect_tuples, values
from tests.support.rows import nightly_delivery_time, table
from tests.support.sessions import NO_BROADCAST_CONF, configured

# Disable broadcast joins and AQE so that only the operator under test can mitigate skew.
NO_BROADCAST_NO_AQE_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def get_query_plan(df):
    with redirect_stdout(StringIO()) as buffer, configured(
        {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        df.explain()
    return buffer.getvalue()


def get_max_partition_share(df):
    partition_sizes = values(df.groupBy(spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    "query",
    [cleaning.clean_sales, cleaning.clean_customers, cleaning.product_stock_rollup],
)
def test_cleaning_uses_one_scan_and_one_shuffle_with_map_side_deduplication(
    spark, sample_dir, query
):
    plan = get_query_plan(query(spark, sample_dir))
    _, before_shuffle = plan.split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial|partial_min_by", before_shuffle)
    assert plan.count("FileScan") == 1
    assert "Python" not in plan


def test_sales_are_parsed_once_after_deduplication(spark, sample_dir):
    after_shuffle, before_shuffle = get_query_plan(
        cleaning.clean_sales(spark, sample_dir)
    ).split("Exchange")
    assert (
        after_shuffle.count("regexp_replace(date_vente"),
        before_shuffle.count("RLIKE"),
    ) == (1, 0)


def test_constraint_report_scans_each_feed_once(spark, sample_dir):
    plan = get_query_plan(enforce_constraints(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Join")) == (3, 0)


def test_quality_gate_scans_each_table_once_with_column_pruning(spark, sample_dir):
    assert re.findall(
        r"ReadSchema: struct<(.*)>", get_query_plan(quality_gate(spark, sample_dir))
    ) == [
        "date_vente:date,quantite:int,prix_unitaire:decimal(10,2),canal:string",
        "nom:string",
        "nom:string",
    ]


def test_date_filter_is_pushed_down_to_scan(spark, sample_dir):
    assert "GreaterThanOrEqual(date_vente,2026-02-01)" in get_query_plan(
        stock_cover_days(spark, sample_dir)
    )


@pytest.mark.parametrize(("row_limit", "is_broadcast"), [(10, True), (9, False)])
def test_lookup_is_broadcast_only_within_row_limit(spark, row_limit, is_broadcast):
    with configured(NO_BROADCAST_CONF):
        joined = spark.range(99).join(
            broadcast_if_small(spark.range(10), row_limit), "id"
        )
        assert ("BroadcastHashJoin" in get_query_plan(joined)) == is_broadcast


def test_exploded_side_of_join_is_not_broadcast(spark):
    exploded = spark.range(9).selectExpr(
        "id AS owner", "explode(sequence(1L, 999L)) AS id"
    )
    assert "Broadcast" not in get_query_plan(
        join_lookup(exploded, spark.range(10**9), ["id"], "inner", spread_by="owner")
    )


@pytest.mark.parametrize("hot_key", ["5", "-1", "NULL"])
def test_dimension_join_avoids_skew_on_hot_customer_key(spark, hot_key):
    sales = spark.range(30_000).selectExpr(
        "id vente_id", "id produit_id", f"if(id % 3 = 0, {hot_key}, id) client_id"
    )
    with configured(NO_BROADCAST_NO_AQE_CONF):
        enriched = join_sales_dimensions(
            sales, spark.range(99).toDF("produit_id"), spark.range(99).toDF("client_id")
        )
        assert get_max_partition_share(enriched) < 0.15


def test_sales_validation_avoids_skew_on_heavily_duplicated_sale(spark):
    raw = spark.range(30_000).selectExpr(
        "id AS ligne_id", "if(id % 3 = 0, 0, id) AS vente_id"
    )
    with configured(NO_BROADCAST_NO_AQE_CONF):
        assert (
            get_max_partition_share(rejected_rows(validate_sales(raw), "ligne_id"))
            < 0.25
        )


def test_global_running_total_is_distributed_across_partitions(spark):
    with configured(NO_BROADCAST_NO_AQE_CONF):
        running_totals = add_running_totals(
            spark.range(30_000), ["id"], {"rows": lit(1)}
        )
        assert get_max_partition_share(running_totals.filter("rows_before = id")) < 0.25


def test_stock_join_avoids_skew_on_identical_rows(spark):
    stocks = spark.range(30_000, numPartitions=32).selectExpr(
        "1L produit_id", "'Nord' entrepot", "4 quantite_dispo"
    )
    with configured(NO_BROADCAST_NO_AQE_CONF):
        assert get_max_partition_share(join_stock(table("produits", {}), stocks)) < 0.25


def test_key_below_one_percent_is_salted_with_many_shuffle_partitions(spark):
    df = spark.range(100_000).selectExpr("if(id < 900, -1, id) AS key")
    with configured({"spark.sql.shuffle.partitions": "2000"}):
        assert list(find_hot_keys(df, ["key"]).values()) == [128]


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["keys as they are", "packed keys"]
)
def test_incremental_load_does_not_shuffle_or_rewrite_existing_sales(
    spark, sample_dir, tmp_path, monkeypatch, settings
):
    history_path = str(tmp_path / "history")
    plans = []
    original_write = VersionedFolder.write
    read_table(spark, sample_dir, "fact_ventes").repartitionByRange(
        64, "vente_id"
    ).write.parquet(history_path)
    target = ParquetTable(
        spark, str(tmp_path / "sales"), SALES_FEED.target, starting_from=history_path
    )
    cleaned = SALES_FEED.read_clean(spark, sample_dir)
    latest_delivery = cleaned.join(
        cleaned.agg(F.max("livre_le").alias("livre_le")), "livre_le"
    )
    monkeypatch.setattr(
        VersionedFolder,
        "write",
        lambda self, df: plans.append(get_query_plan(df)) or original_write(self, df),
    )
    with configured(settings):
        report = load_batch(target, latest_delivery, nightly_delivery_time(40))
        read_plan = get_query_plan(target.read())

    _, appended_path = target.folder.current().paths
    assert spark.read.parquet(appended_path).count() == report.rows_loaded > 0
    assert "hashpartitioning" not in read_plan
    between_scan_and_shuffle = plans[0].split(history_path)[0].rsplit("Exchange", 1)[-1]
    assert re.search("BroadcastHashJoin .* LeftSemi", between_scan_and_shuffle)
    assert (
        "ReadSchema: struct<vente_id:bigint,date_chargement:timestamp_ntz>" in plans[0]
    )


class TestTooManySupersededRowsToBroadcast:
    @pytest.fixture
    def resent(self, spark):
        return spark.range(10).selectExpr("id AS client_id", "'resent' AS nom")

    @pytest.fixture
    def target(self, spark, tmp_path, monkeypatch, resent):
        monkeypatch.setattr("starload.warehouse.table.BROADCAST_SUPERSEDED_KEYS", 0)
        customer_table = ParquetTable(spark, str(tmp_path), DIM_CUSTOMERS)
        load_batch(
            customer_table,
            spark.range(1_000).selectExpr("id AS client_id", "'first' AS nom"),
            nightly_delivery_time(1),
        )
        load_batch(customer_table, resent, nightly_delivery_time(2))
        with configured(NO_BROADCAST_CONF):
            yield customer_table

    @pytest.fixture
    def plans(self, target, monkeypatch):
        write_plans = []
        original_write = target.folder.write
        monkeypatch.setattr(
            target.folder,
            "write",
            lambda df: write_plans.append(get_query_plan(df)) or original_write(df),
        )
        return write_plans

    def test_loads_and_lookups_shuffle_only_rows_with_matching_keys(
        self, target, resent, plans
    ):
        load_batch(target, resent, nightly_delivery_time(3))
        matched = target.matching(resent)
        for plan in (plans[0], get_query_plan(matched)):
            between_scan_and_shuffle = plan.split(target.folder.path)[0].rsplit(
                "Exchange", 1
            )[-1]
            assert re.search("BroadcastHashJoin .* LeftSemi", between_scan_and_shuffle)
        assert (
            collect_tuples(matched, "date_chargement", "date_modification")
            == [(nightly_delivery_time(1), nightly_delivery_time(3))] * 10
        )

    def test_lookup_row_count_is_constant_across_repeated_upserts(
        self, target, resent, monkeypatch
    ):
        row_counts = []

        def spy_with_keys(*args):
            row_counts.append((matched := with_keys(*args)).count())
            assert "LeftAnti" not in get_query_plan(matched)
            return matched

        monkeypatch.setattr("starload.warehouse.table.with_keys", spy_with_keys)
        for delivery_number in (3, 4, 5):
            load_batch(target, resent, nightly_delivery_time(delivery_number))
        assert row_counts == [row_counts[0]] * 3

    def test_compaction_uses_one_shuffle_and_writes_sorted_files(self, target, plans):
        rows_before = collect_tuples(target.read())
        target.compact()
        assert (plans[0].count("Exchange"), plans[0].count("FileScan")) == (1, 1)
        assert collect_tuples(target.folder.read()) == rows_before
        assert [row.client_id for row in target.read().collect()] == list(range(1_000))


def test_infrequent_items_are_pruned_before_pairing(spark):
    memberships = spark.range(3_000).selectExpr(
        "id % 3 AS basket", "if(id < 6, id DIV 3, id) AS item", "1000 AS size"
    )
    assert values(filter_frequent_memberships(memberships, 3), "item") == [
        0,
        0,
        0,
        1,
        1,
        1,
    ]
