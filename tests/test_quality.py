"""Boundary-case tests for the data quality gate and diagnostics."""

from datetime import date
from decimal import Decimal

import pytest

from starload.cleaning.feeds import CUSTOMER_FEED, SALES_FEED
from starload.cleaning.sales import validate_sales
from starload.quality.deliveries import (
    count_delivery_outcomes,
    find_duplicate_conflicts,
    flag_anomalies,
    report_constraint_violations,
)
from starload.quality.gaps import BLOCK_BITS, find_id_gaps
from starload.quality.gate import QualityError, check_table, assert_checks_passed
from starload.quality.prices import find_price_outliers
from starload.quality.profile import profile_columns
from starload.quality.quarantine import (
    rejected_customers,
    rejected_sales,
    get_rejected_sales_lines,
)
from starload.schemas import DIM_CUSTOMERS, DIM_PRODUCTS
from tests.support.results import collect_tuples
from tests.support.rows import make_df, nightly_delivery_time, sales_file, table


def test_quality_gate_reports_all_failures_in_one_error():
    customer_checks_df = check_table(
        DIM_CUSTOMERS, table("dim_clients", {"nom": None}, {"nom": ""})
    )
    product_checks_df = check_table(DIM_PRODUCTS, table("dim_produits"))
    assert collect_tuples(product_checks_df, "check_name", "observed", "passed") == [
        ("not_empty", 0, False),
        ("not_null", 0, True),
    ]
    with pytest.raises(
        QualityError, match=r"dim_clients.nom holds 1 null\(s\); dim_produits is empty"
    ):
        assert_checks_passed(customer_checks_df.union(product_checks_df))


def test_rejection_reason_is_first_failed_rule():
    # Each synthetic line violates the named rule and as many subsequent rules as possible.
    expected_reasons = {
        "1,x,x,x,-1,x,,surplus": "malformed",
        "1,x,x,x,-1,x,": "bad_date",
        "1.0,x,x,x,-1,x,": "duplicate",
        "x,2026-03-01,x,x,-1,x,": "bad_quantity",
        "x,2026-03-01,x,x,1.5,x,site": "missing_required",
        "2.5,2026-03-01,1,1,1,1,site": "bad_type",
        "2.50,2026-03-01,1,1,1,1,site": "duplicate",
    }
    rejected_df = get_rejected_sales_lines(
        sales_file(*expected_reasons, "2,2026-03-01,1,1,1,1,site")
    )
    assert dict(collect_tuples(rejected_df, "texte", "reason")) == expected_reasons


def test_duplicate_customer_references_retained_record():
    rejected_df = rejected_customers(
        table("clients_raw", {"nom": None}, {"id": "1.5"}, {}, {"id": "x"})
    )
    assert collect_tuples(rejected_df, "ligne_id", "reason", "kept_ligne_id") == [
        (1, "missing_required", None),
        (3, "duplicate", 2),
        (4, "bad_type", None),
    ]


@pytest.mark.parametrize(
    ("feed", "rejected"),
    [(SALES_FEED, rejected_sales), (CUSTOMER_FEED, rejected_customers)],
)
def test_valid_and_rejected_counts_sum_to_input_count(
    spark, awkward_dir, feed, rejected
):
    raw_df = feed.read(spark, awkward_dir)
    assert feed.clean(raw_df).count() + rejected(raw_df).count() == raw_df.count()


def test_null_id_rows_count_as_validation_failures_not_duplicates():
    raw_df = table(
        "ventes_raw",
        {},
        {},
        {"vente_id": None},
        {"vente_id": None},
        {"vente_id": None, "date_vente": None},
    )
    outcomes_df = count_delivery_outcomes(validate_sales(raw_df))
    assert collect_tuples(
        outcomes_df, "rows_read", "duplicate", "bad_date", "missing_required", "kept"
    ) == [(5, 1, 1, 2, 1)]


def test_constraint_report_includes_delivery_with_no_valid_rows():
    report_df = report_constraint_violations(
        CUSTOMER_FEED, table("clients_raw", {"id": None, "pays": "p" * 200}), ["pays"]
    )
    assert collect_tuples(report_df) == [
        ("dim_clients", nightly_delivery_time(1), "pays", 0, 0, False)
    ]


def test_duplicate_conflicts_count_raw_versions_and_flag_lost_sales():
    duplicates_df = table(
        "ventes_raw",
        {"quantite": None},
        {},
        {},
        {"quantite": "2.0"},
        {"livre_le": nightly_delivery_time(2)},
    )
    assert collect_tuples(find_duplicate_conflicts(duplicates_df)) == [
        (nightly_delivery_time(1), 1, 4, 1, 3, 3, True)
    ]


def test_anomaly_baseline_is_median_of_previous_deliveries():
    delivery_counts = [(100, 100), (100, 95), (150, 150), (49, 49), (100, 80)]
    rows = [
        (nightly_delivery_time(night), *counts)
        for night, counts in enumerate(delivery_counts)
    ]
    flagged_df = flag_anomalies(
        make_df("livre_le timestamp_ntz, rows_read bigint, kept bigint", rows)
    )
    assert [
        row[1:]
        for row in collect_tuples(
            flagged_df, "livre_le", "usual_rows", "volume_alert", "reject_alert"
        )
    ] == [
        (None, False, False),
        (100, False, False),
        (100, False, False),
        (100, True, False),
        (100, False, True),
    ]


@pytest.mark.parametrize(
    ("dropped", "alert"),
    [
        ([30, 40], False),
        ([20, 30], False),
        ([30, 41], True),
        ([50, 10, 40], False),
        ([90, 10, 30, 41], True),
    ],
)
def test_rejection_rate_alerts_only_above_threshold(dropped, alert):
    rows = [
        (nightly_delivery_time(night), 100 * 10**9, (100 - rejected_pct) * 10**9)
        for night, rejected_pct in enumerate(dropped)
    ]
    flagged_df = flag_anomalies(
        make_df("livre_le timestamp_ntz, rows_read bigint, kept bigint", rows)
    )
    assert collect_tuples(flagged_df, "livre_le", "reject_alert")[-1][1] == alert


def test_id_gaps_span_64_bit_range_without_false_gaps_at_block_boundaries():
    boundary = 2**BLOCK_BITS
    min_id = -(2**63)
    max_id = 2**63 - 1
    sales_df = table(
        "fact_ventes",
        *(
            {"vente_id": key}
            for key in (min_id, boundary - 1, boundary, boundary + 2, max_id)
        )
    )
    pending_df = table(
        "ventes_raw",
        *(
            {"vente_id": key}
            for key in (None, 5, 5, boundary - 2, boundary, boundary + 1)
        )
    )
    assert collect_tuples(
        find_id_gaps(sales_df, pending_df),
        "gap_start",
        "gap_end",
        "missing_ids",
        "pending_ids",
        "date_after",
    ) == [
        (min_id + 1, boundary - 2, boundary - 2 - min_id, 2, date(2026, 2, 20)),
        (boundary + 1, boundary + 1, 1, 1, date(2026, 2, 20)),
        (boundary + 3, max_id - 1, max_id - boundary - 3, 0, date(2026, 2, 20)),
    ]


def test_price_outliers_use_lower_median_and_exclude_boundary_values():
    prices = [None, *map(Decimal, ("0", "1.99", "2", "10", "20", "50", "50.01"))]
    low_volume_sales = [
        {"produit_id": 8, "prix_unitaire": Decimal(price)}
        for price in (-1, 1, 1, 1, 99)
    ]
    outliers_df = find_price_outliers(
        table(
            "fact_ventes",
            *({"prix_unitaire": price} for price in prices),
            *low_volume_sales
        )
    )
    assert collect_tuples(
        outliers_df, "prix_unitaire", "median_price", "priced_sales", "outlier_type"
    ) == [
        (0, 10, 6, "not_positive"),
        (Decimal("1.99"), 10, 6, "low"),
        (Decimal("50.01"), 10, 6, "high"),
    ]


def test_profile_columns_handles_empty_table():
    profile_df = profile_columns(make_df("name string, size int", []))
    assert collect_tuples(profile_df) == [
        ("name", 0, 0, 0, 0, 0, 0),
        ("size", 0, 0, 0, 0, None, None),
    ]
