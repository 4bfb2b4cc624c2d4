"""Tests that compare sketch estimates and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import sqrt
from statistics import mean

import pytest
from pyspark.sql.functions import col, lit, when

from starload.reports import queries
from starload.reports.estimates import (
    estimate_distinct_buyers,
    estimate_hot_keys,
    stratified_sample,
)
from starload.sources.tables import read_table
from tests.support.results import collect_tuples, values


@pytest.fixture
def strata(spark, data_dir):
    """Group the sales fact rows by month and channel."""
    sales_by_stratum = defaultdict(list)
    for sale in read_table(spark, data_dir, "fact_ventes").collect():
        sales_by_stratum[
            sale.date_vente and sale.date_vente.replace(day=1), sale.canal
        ].append(sale)
    return sales_by_stratum


def test_distinct_buyer_estimates_are_within_tolerance_at_every_grouping_level(
    spark, data_dir, strata
):
    buyers_by_group = defaultdict(list)
    for (month, channel), sales in strata.items():
        group_keys = (
            ("month_channel", month, channel),
            ("month", month, None),
            ("channel", None, channel),
        )
        if month and (
            buyers := [
                sale.client_id for sale in sales if sale.client_id not in (None, -1)
            ]
        ):
            for group_key in (*group_keys, ("all", None, None)):
                buyers_by_group[group_key] += buyers

    estimates = collect_tuples(queries.approx_distinct_buyers(spark, data_dir))
    assert Counter(row[:3] for row in estimates) == Counter(list(buyers_by_group))
    for *group_key, sale_count, estimate in estimates:
        buyers = buyers_by_group[tuple(group_key)]
        assert sale_count == len(buyers)
        assert estimate == pytest.approx(len(set(buyers)), rel=0.05, abs=2)


def test_distinct_buyer_estimates_are_within_tolerance_at_high_cardinality(spark):
    sales_df = spark.range(600_000).selectExpr(
        "id DIV 2 client_id", "DATE'2026-02-01' date_vente", "'site' canal"
    )
    assert values(estimate_distinct_buyers(sales_df), "buyers") == pytest.approx(
        [300_000] * 4, rel=0.03
    )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir, strata):
    amounts_by_stratum = {
        stratum: sorted(
            sale.montant_total for sale in sales if sale.montant_total is not None
        )
        for stratum, sales in strata.items()
    }
    rows = queries.approx_amount_quantiles(spark, data_dir).collect()
    assert len(rows) == sum(
        1
        for (month, _), sorted_amounts in amounts_by_stratum.items()
        if month and sorted_amounts
    )
    for row in rows:
        sorted_amounts = amounts_by_stratum[row.sale_month, row.canal]
        assert (row.sale_count, row.min_amount, row.max_amount) == (
            len(sorted_amounts),
            sorted_amounts[0],
            sorted_amounts[-1],
        )
        rank_tolerance = 0.001 * len(sorted_amounts) + 1
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(sorted_amounts, estimate) + 1
            max_rank = bisect_right(sorted_amounts, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(sorted_amounts)
                <= max_rank + rank_tolerance
            )


def test_hot_keys_include_all_frequent_values_and_exclude_rare_values(spark, data_dir):
    sales = read_table(spark, data_dir, "ventes_raw").collect()
    delivery_sizes = Counter(sale.livre_le for sale in sales)
    keys = (
        (sale.livre_le, column, sale[column])
        for sale in sales
        for column in ("produit_id", "client_id")
    )
    exact_counts = Counter(key for key in keys if key[2] is not None)

    hot_keys = {
        row[:3]: row[3:]
        for row in collect_tuples(queries.approx_hot_keys(spark, data_dir))
    }
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * delivery_sizes[key[0]]
    } <= set(hot_keys)
    for key, (estimate, rows_read) in hot_keys.items():
        assert rows_read == delivery_sizes[key[0]]
        assert (
            exact_counts[key] >= 0.005 * rows_read >= abs(estimate - exact_counts[key])
        )


def test_detects_hot_key_when_cardinality_exceeds_sketch_capacity(spark):
    key = (
        when(col("id") % 100 == 0, -5)
        .when(col("id") % 250 == 1, -6)
        .otherwise(col("id"))
    )
    df = spark.range(300_000).select(lit(1).alias("batch"), key.alias("key"))
    assert values(estimate_hot_keys(df, "batch", ["key"]), "key_value") == [-5]


def test_stratified_sample_has_expected_sizes_and_weights_and_is_unbiased(
    spark, data_dir, strata
):
    sample = queries.sales_audit_sample(spark, data_dir).collect()
    assert len({row.vente_id for row in sample}) == len(sample)
    assert Counter((row.sale_month, row.canal) for row in sample) == {
        s: min(len(strata[s]), 25) for s in strata
    }
    assert sum(row.weight for row in sample) == pytest.approx(
        sum(map(len, strata.values()))
    )

    ids_by_stratum = {
        stratum: sorted(sale.vente_id for sale in sales)
        for stratum, sales in strata.items()
    }
    downsampled_rows = [row for row in sample if row.stratum_size > 25]
    relative_ranks = [
        (ids_by_stratum[row.sale_month, row.canal].index(row.vente_id) + 0.5)
        / row.stratum_size
        for row in downsampled_rows
    ]
    assert abs(mean(relative_ranks) - 0.5) <= 1.5 / sqrt(len(relative_ranks))


def test_stratified_sample_depends_on_seed_but_not_partitioning(spark, awkward_dir):
    sales_df = read_table(spark, awkward_dir, "fact_ventes")
    assert collect_tuples(stratified_sample(sales_df)) == collect_tuples(
        stratified_sample(sales_df.repartition(7))
    )
    assert collect_tuples(stratified_sample(sales_df)) != collect_tuples(
        stratified_sample(sales_df, seed=1)
    )
