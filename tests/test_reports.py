"""Tests for the reports, using synthetic datasets small enough to verify by hand."""

from datetime import date, timedelta
from decimal import Decimal

from starload.reports.baskets import compute_product_affinities
from starload.reports.customers import compute_cohort_retention, compute_rfm_scores
from starload.reports.products import assign_abc_classes, rank_best_sellers
from starload.reports.revenue import (
    growth_by_category,
    month_category_country_cube,
    revenue_by_day_and_channel,
)
from starload.reports.stock import days_of_cover, value_by_depot
from tests.support.results import collect_tuples
from tests.support.rows import table

MARCH_START = date(2026, 3, 1)


def sale(amount, **overrides):
    return {"montant_total": Decimal(amount), **overrides}


def test_rolling_7d_revenue_spans_year_boundary_and_ytd_resets():
    daily_revenue = {date(2025, 12, 26): 1, date(2025, 12, 27): 2, date(2026, 1, 2): 4}
    report = revenue_by_day_and_channel(
        table(
            "fact_ventes",
            *(sale(daily_revenue[day], date_vente=day) for day in daily_revenue)
        )
    )
    assert collect_tuples(report, "revenue", "revenue_7d", "revenue_ytd") == [
        (1, 1, 1),
        (2, 3, 3),
        (4, 6, 4),
    ]


def test_growth_uses_exact_prior_period_and_is_null_when_missing():
    monthly_revenue = {date(2025, 1, 5): 10, date(2025, 2, 5): 15, date(2026, 1, 5): 30}
    sales = table(
        "fact_ventes",
        *(sale(monthly_revenue[day], date_vente=day) for day in monthly_revenue)
    )
    growth = collect_tuples(
        growth_by_category(sales, table("dim_produits")),
        "revenue",
        "month_growth",
        "year_growth",
    )
    assert growth == [(10, None, None), (15, 0.5, None), (30, None, 2.0)]


def test_cube_subtotals_count_distinct_buyers_excluding_unknown():
    sales = table("fact_ventes", sale(1, produit_id=1), sale(2), sale(4, client_id=-1))
    cube = month_category_country_cube(
        sales, table("dim_clients"), table("dim_produits", {})
    )
    by_category_and_overall = collect_tuples(
        cube.filter("rolled_up IN (5, 7)"),
        "rolled_up",
        "categorie",
        "revenue",
        "buyers",
    )
    assert by_category_and_overall == [
        (5, None, 6, 1),
        (5, "Jardin", 1, 1),
        (7, None, 7, 1),
    ]


def test_product_starting_at_abc_threshold_gets_lower_class():
    revenues = {1: 5, 2: 80, 3: 15, 4: 0}
    classes = assign_abc_classes(
        table(
            "fact_ventes",
            *(
                sale(revenues[product_id], produit_id=product_id)
                for product_id in revenues
            )
        )
    )
    assert collect_tuples(
        classes, "place", "produit_id", "cumulative_share", "abc_class"
    ) == [
        (1, 2, 0.8, "A"),
        (2, 3, 0.95, "B"),
        (3, 1, 1.0, "C"),
    ]


def test_best_sellers_break_ties_by_lowest_product_id():
    sales = table(
        "fact_ventes",
        sale(5, produit_id=2),
        sale(5, produit_id=1),
        sale(9, produit_id=3),
    )
    ranked = rank_best_sellers(sales, table("dim_produits", {}, {}, {}), count=2)
    assert collect_tuples(ranked, "place", "produit_id") == [(1, 3), (2, 1)]


def test_tied_customers_get_equal_rfm_scores():
    customer_spend = enumerate([1, 1, 1, 2, 3], start=1)
    sales = table(
        "fact_ventes",
        *(
            sale(amount, client_id=n, date_vente=MARCH_START - timedelta(n))
            for n, amount in customer_spend
        )
    )
    scores = collect_tuples(
        compute_rfm_scores(sales, MARCH_START),
        "client_id",
        "r_score",
        "f_score",
        "m_score",
    )
    assert scores == [
        (1, 5, 1, 1),
        (2, 4, 1, 1),
        (3, 3, 1, 1),
        (4, 2, 1, 4),
        (5, 1, 1, 5),
    ]


def test_cohort_includes_non_buyers_and_ignores_sales_before_signup_month():
    customers = table("dim_clients", *[{"date_inscription": date(2026, 1, 31)}] * 4)
    sales = table(
        "fact_ventes", sale(1), sale(2), sale(4, date_vente=date(2025, 12, 31))
    )
    assert collect_tuples(compute_cohort_retention(sales, customers)) == [
        (date(2026, 1, 1), 1, 4, 1, 0.25, 3)
    ]


def test_lift_includes_single_product_baskets():
    baskets = [[1, 2, 2], [1, 2], [1, 2, 3], [1], [3], [3]]
    line_items = (
        {"client_id": customer_id, "produit_id": product_id}
        for customer_id, basket in enumerate(baskets)
        for product_id in basket
    )
    assert collect_tuples(
        compute_product_affinities(table("fact_ventes", *line_items))
    ) == [(1, 2, 3, 4, 3, 0.75, 1.0, 1.5)]


def test_depot_valuation_counts_rows_with_data_quality_issues():
    stocks = table(
        "stocks",
        {},
        {"quantite_dispo": -2},
        {"quantite_dispo": None},
        {"produit_id": 9},
    )
    assert collect_tuples(value_by_depot(stocks, table("produits", {}))) == [
        ("Nord", 1, 2, 25, 1, 4, 1, 1)
    ]


def test_stock_status_is_ok_at_exactly_14_days_of_cover():
    products = table(
        "dim_produits", *({"quantite_total_stock": units} for units in (None, 1, 2, 5))
    )
    sales = table(
        "fact_ventes",
        *({"produit_id": product_id, "quantite": 4} for product_id in (1, 2, 3))
    )
    cover = collect_tuples(
        days_of_cover(products, sales, MARCH_START),
        "produit_id",
        "cover_days",
        "status",
    )
    assert cover == [(1, 0, "out"), (2, 7, "low"), (3, 14, "ok"), (4, None, "dead")]
