"""Tests for each model against a simple baseline on held-out data, and on edge-case or minimal inputs."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from starload.models import queries
from starload.models.categories import suggest_categories
from starload.models.churn import score_churn
from starload.models.demand import forecast_demand
from starload.models.recommendations import recommend_products
from starload.models.segments import RFM_FEATURES, segment_customers
from starload.sources.tables import read_table
from tests.support.results import fetch_sql_tuples, collect_tuples, values
from tests.support.rows import table


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sized_dir(request, sample_root):
    return str(sample_root / request.param)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def purchases(data_dir, date_filter):
    known_keys_filter = "client_id <> -1 AND produit_id <> -1"
    return set(
        fetch_sql_tuples(
            f"SELECT client_id, produit_id FROM fact_ventes WHERE {known_keys_filter} AND {date_filter}",
            data_dir,
        )
    )


def test_forecast_outperforms_four_week_average_baseline(spark, sized_dir):
    cutoff = queries.FORECAST_CUTOFF
    lookback_filter = (
        f"date_vente >= '{cutoff - timedelta(28)}' AND date_vente < '{cutoff}'"
    )
    weekly_averages = fetch_sql_tuples(
        f"SELECT produit_id, sum(quantite) / 4 FROM fact_ventes WHERE {lookback_filter} GROUP BY 1",
        sized_dir,
    )
    forecast_pdf = queries.demand_forecast(spark, sized_dir).toPandas()
    baseline = forecast_pdf.produit_id.map(dict(weekly_averages)).fillna(0)
    assert (forecast_pdf.forecast_units - forecast_pdf.actual_units).abs().sum() < (
        baseline - forecast_pdf.actual_units
    ).abs().sum()
    assert forecast_pdf.forecast_units.sum() == pytest.approx(
        forecast_pdf.actual_units.sum(), rel=0.25
    )


def test_churn_scores_match_recency_auc_and_beat_base_rate_brier_score(
    spark, sized_dir
):
    scores_pdf = queries.customer_churn_scores(spark, sized_dir).toPandas()
    churned = scores_pdf.churned
    assert (
        compute_roc_auc(scores_pdf.churn_probability, churned)
        >= compute_roc_auc(scores_pdf.recency_days, churned) - 0.02
    )
    assert ((scores_pdf.churn_probability - churned) ** 2).mean() <= 0.8 * churned.var(
        ddof=0
    )


def test_segments_are_compact_and_assigned_by_nearest_centroid(spark, sized_dir):
    customers_pdf = queries.customer_segments(spark, sized_dir).toPandas()
    features = np.log1p(
        customers_pdf[list(RFM_FEATURES)].astype(float).clip(lower=0)
    ).to_numpy()
    features, segments = (features - features.mean(axis=0)) / features.std(
        axis=0
    ), customers_pdf.segment.to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (features**2).sum()


def test_recommendations_outperform_popularity_baseline(spark, sized_dir):
    history = purchases(sized_dir, f"date_vente < '{queries.RECOMMENDATION_CUTOFF}'")
    holdout = purchases(sized_dir, f"date_vente >= '{queries.RECOMMENDATION_CUTOFF}'")
    buyer_counts = pd.Series([product for _, product in history]).value_counts()
    top_products = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )[:300]
    baseline = {
        pair
        for customer in {customer for customer, _ in history}
        for pair in [
            (customer, product)
            for product in top_products
            if (customer, product) not in history
        ][:10]
    }
    recommended = set(
        collect_tuples(
            queries.product_recommendations(spark, sized_dir), "client_id", "produit_id"
        )
    )
    assert len(recommended) == len(baseline)
    assert len(recommended & holdout) >= 1.5 * len(baseline & holdout)


def test_recommends_up_to_ten_unpurchased_products_per_customer(spark, awkward_dir):
    history = purchases(awkward_dir, f"date_vente < '{queries.RECOMMENDATION_CUTOFF}'")
    rows = collect_tuples(queries.product_recommendations(spark, awkward_dir))
    for customer in {customer for customer, _ in history}:
        eligible = {
            product for _, product in history if (customer, product) not in history
        }
        recommendations = [row[1:] for row in rows if row[0] == customer]
        assert [rank for rank, _, _ in recommendations] == list(
            range(1, min(10, len(eligible)) + 1)
        )
        assert len(eligible & {product for _, product, _ in recommendations}) == len(
            recommendations
        )
        assert recommendations == sorted(
            recommendations, key=lambda recommendation: -recommendation[2]
        )


def test_category_suggestions_meet_accuracy_threshold(spark, sized_dir):
    products_pdf = queries.product_category_fill(spark, sized_dir).toPandas()
    labelled_pdf = products_pdf.dropna(subset="categorie")
    assert (labelled_pdf.predicted_categorie == labelled_pdf.categorie).mean() >= (
        0.75 if len(labelled_pdf) >= 4_000 else 0.5
    )
    assert set(products_pdf.predicted_categorie) <= set(labelled_pdf.categorie)
    assert products_pdf.confidence.between(0, 1).all()


@pytest.mark.parametrize(
    ("labels", "suggested"),
    [
        ([None], [None]),
        (["A", None], [None, "A"]),
        (["A", "B"], ["B", "A"]),
        (["A", "A", "A", "B"], ["A"] * 4),
    ],
)
def test_category_suggestions_have_no_label_leakage(labels, suggested):
    products_df = table(
        "dim_produits", *({"categorie": label, "nom": None} for label in labels)
    )
    assert collect_tuples(
        suggest_categories(products_df), "produit_id", "predicted_categorie"
    ) == list(enumerate(suggested, 1))


def test_relabelling_product_does_not_change_its_suggestion(spark, awkward_dir):
    products_df = read_table(spark, awkward_dir, "dim_produits")
    is_target = (
        col("produit_id")
        == values(products_df.where("categorie = 'Jardin'"), "produit_id")[0]
    )
    relabelled_df = products_df.withColumn(
        "categorie", when(is_target, "Cuisine").otherwise(col("categorie"))
    )
    before_df, after_df = (
        suggest_categories(df).where(is_target).drop("categorie")
        for df in (products_df, relabelled_df)
    )
    assert collect_tuples(before_df) == collect_tuples(after_df)


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (forecast_demand, "actual_units"),
        (score_churn, "churned"),
        (recommend_products, "none"),
    ],
)
def test_sales_after_cutoff_do_not_affect_predictions(
    spark, awkward_dir, model, outcome
):
    sales_df = read_table(spark, awkward_dir, "fact_ventes")
    cutoff = date(2025, 12, 9)
    predictions = collect_tuples(model(sales_df, cutoff).drop(outcome))
    assert predictions == collect_tuples(
        model(sales_df.where(col("date_vente") < cutoff), cutoff).drop(outcome)
    )
    assert predictions and all(0 <= row[-1] < float("inf") for row in predictions)


@pytest.mark.parametrize(
    ("model", "rows_for_one_sale"),
    [
        (forecast_demand, 4),
        (score_churn, 1),
        (segment_customers, 1),
        (recommend_products, 0),
    ],
)
def test_models_handle_empty_and_single_row_input(model, rows_for_one_sale):
    assert len(model(table("fact_ventes"), date(2026, 3, 1)).collect()) == 0
    assert (
        len(model(table("fact_ventes", {"quantite": None}), date(2026, 3, 1)).collect())
        == rows_for_one_sale
    )
