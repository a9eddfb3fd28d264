"""Test that models beat their baselines on held-out data, avoid leakage past the cutoff, and handle edge cases."""

from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import islice
from math import ceil, isfinite

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, when

from tests.helpers import (
    assert_same_rows,
    make_dataframe,
    line,
    make_shop,
    order,
    product,
    collect_records,
    run_sql,
    values,
)
from tillmark import Shop
from tillmark.models import (
    categories,
    customers,
    forecasts,
    history,
    recommendations,
    unusual_orders,
)
from tillmark.plans import predictions, get_reference_sql

CUT_OFF = date(2024, 12, 31)

# Maps each plan to its prediction column and the reference SQL for the columns the model does not produce.
PREDICTION_OUTCOME_CASES = {
    predictions.churn_prediction: ("churn_probability", "churn_outcomes"),
    predictions.customer_value_prediction: (
        "predicted_revenue",
        "customer_value_outcomes",
    ),
    predictions.rfm_clusters: ("cluster_no", "dated_rfm_measures"),
    predictions.product_demand_forecast: ("forecast_units", "product_demand_outcomes"),
    predictions.category_revenue_forecast: (
        "forecast_revenue",
        "category_revenue_outcomes",
    ),
    predictions.unusual_order_scores: ("unusual_score", "completed_orders"),
}


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.1")


@pytest.mark.parametrize(
    "plan", PREDICTION_OUTCOME_CASES, ids=lambda plan: plan.__name__
)
def test_actuals_match_sql_and_predictions_are_valid_on_edge_cases(
    spark, awkward_dir, empty_dir, plan
):
    prediction_col, sql_name = PREDICTION_OUTCOME_CASES[plan]
    with ThreadPoolExecutor() as pool:
        rows, empty_result = pool.map(
            lambda input_dir: collect_records(plan(spark, input_dir)),
            [awkward_dir, empty_dir],
        )
    expected = run_sql(awkward_dir, get_reference_sql(sql_name))
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in rows], expected
    )
    assert all(
        isfinite(row[prediction_col]) and row[prediction_col] >= 0 for row in rows
    )
    assert empty_result == []


FORECASTS = {
    customers.predict_churn: ["customer_id", "churn_probability"],
    customers.predict_value: ["customer_id", "predicted_revenue"],
    forecasts.forecast_product_demand: ["product_id", "forecast_units"],
    forecasts.forecast_category_revenue: ["category", "sales_date", "forecast_revenue"],
    recommendations.recommend_products: ["customer_id", "place", "product_id", "score"],
}


@pytest.mark.parametrize("model", FORECASTS, ids=lambda model: model.__name__)
def test_forecast_has_no_leakage_from_future_orders_or_stock(spark, data_dir, model):
    shop = Shop.from_folder(spark, str(data_dir / "sf0.001"))
    masked_shop = shop.as_of(CUT_OFF).with_tables(
        shop_products=shop.products.withColumn("stock_quantity", lit(0))
    )
    with ThreadPoolExecutor() as pool:
        assert_same_rows(
            *pool.map(
                lambda data: collect_records(
                    model(data, CUT_OFF).select(FORECASTS[model])
                ),
                [shop, masked_shop],
            )
        )


def test_models_handle_shop_with_single_sale(spark):
    shop = make_shop(
        spark,
        shop_customers=[(1, "only@shop.example", "Only", None, None)],
        shop_products=[product(1, None)],
        shop_orders=[order(1, 1, str(CUT_OFF))],
        shop_order_items=[line(1, 1, 1)],
    )
    assert values(customers.predict_churn(shop, CUT_OFF)) == [(1, 0, True, 0.5)]
    assert values(customers.rfm_clusters(shop, CUT_OFF), "cluster_no") == [1]
    assert values(
        forecasts.forecast_product_demand(shop, CUT_OFF), "forecast_units"
    ) == [pytest.approx(1)]
    assert values(categories.predict_missing_categories(shop)) == [(1, None, None)]


@pytest.mark.parametrize("outcome", [0, 100, 123_000])
def test_median_forecast_fits_targets_of_any_magnitude(spark, outcome):
    column_values = {
        "daily_rate": 0.1,
        "recency_days": 1,
        "days_back": 90,
        "future_amount": outcome,
    }
    training_df = spark.range(1_000).withColumns(
        {name: lit(value) for name, value in column_values.items()}
    )
    forecast = history.fit_median_forecast(training_df, lit(10.0), 90)
    assert training_df.select(forecast).first()[0] == pytest.approx(outcome)


def test_feature_snapshots_use_all_earlier_cutoffs_unless_limited(spark):
    orders = make_dataframe(
        spark, "shop_orders", [order(1, 1, "2024-01-01"), order(2, 1, "2024-12-01")]
    )
    daily = history.aggregate_daily_events(
        orders, "customer_id", col("total_amount"), CUT_OFF, 30
    )
    for max_cutoffs, max_days_back in [(None, 360), (2, 60)]:
        snapshots = history.build_feature_snapshots(
            daily, "customer_id", 30, 30, max_cutoffs
        ).where(col("past_events") > 0)
        assert sorted(values(snapshots, "days_back")) == list(
            range(0, max_days_back + 1, 30)
        )


def _absolute_error(predicted, actual) -> float:
    return np.abs(np.asarray(predicted, float) - np.asarray(actual, float)).sum()


def test_churn_model_matches_recency_auc_and_beats_constant_baseline(spark, sample):
    predictions_df = predictions.churn_prediction(spark, sample)
    pdf = predictions_df.toPandas()
    num_churned = pdf.churned.sum()
    num_retained = (~pdf.churned).sum()

    def area_under_roc(score):
        return (
            score.rank()[pdf.churned].sum() - num_churned * (num_churned + 1) / 2
        ) / (num_churned * num_retained)

    brier_score = ((pdf.churn_probability - pdf.churned) ** 2).mean()
    assert pdf.churn_probability.between(0, 1).all()
    assert (
        area_under_roc(pdf.churn_probability) >= area_under_roc(pdf.recency_days) - 0.02
    )
    assert brier_score < pdf.churned.var(ddof=0)
    expected_metrics = (
        area_under_roc(pdf.churn_probability),
        brier_score,
        pdf.churned.var(ddof=0),
    )
    assert customers.evaluate_churn(predictions_df) == pytest.approx(
        expected_metrics, abs=1e-3
    )


def test_customer_value_beats_previous_quarter_and_zero_baselines(spark, sample):
    pdf = predictions.customer_value_prediction(spark, sample).toPandas()
    baseline_errors = [
        _absolute_error(baseline, pdf.actual_revenue)
        for baseline in (pdf.previous_revenue, 0)
    ]
    assert _absolute_error(pdf.predicted_revenue, pdf.actual_revenue) < min(
        baseline_errors
    )


def test_demand_forecast_beats_flat_rate_and_determines_reorder_quantity(spark, sample):
    pdf = predictions.product_demand_forecast(spark, sample).toPandas()
    flat_rate_error = _absolute_error(pdf.units_sold_90 / 2, pdf.actual_units)
    assert _absolute_error(pdf.forecast_units, pdf.actual_units) < flat_rate_error
    stock = dict(
        row.values()
        for row in run_sql(
            sample, "SELECT id, coalesce(stock_quantity, 0) FROM shop_products"
        )
    )
    for row in pdf.itertuples():
        assert row.reorder_quantity == max(
            ceil(row.forecast_units) - stock[row.product_id], 0
        )


def test_outlier_order_does_not_inflate_demand_forecast(spark, data_dir):
    shop = Shop.from_folder(spark, str(data_dir / "sf0.01"))
    outlier_shop = shop.with_tables(
        shop_orders=shop.orders.union(
            make_dataframe(spark, "shop_orders", [order(-1, 1, "2024-12-20")])
        ),
        shop_order_items=shop.order_items.union(
            shop.order_items.withColumn("order_id", lit(-1))
        ),
    )
    baseline_total, total_with_outlier = (
        sum(values(forecasts.forecast_product_demand(data, CUT_OFF), "forecast_units"))
        for data in (shop, outlier_shop)
    )
    assert total_with_outlier == pytest.approx(baseline_total, rel=0.15)


def test_category_forecast_beats_seven_day_average(spark, sample):
    pdf = predictions.category_revenue_forecast(spark, sample).toPandas()
    baseline_error = _absolute_error(pdf.baseline_revenue, pdf.actual_revenue)
    assert _absolute_error(pdf.forecast_revenue, pdf.actual_revenue) < baseline_error


def test_clusters_converge_with_lower_inertia_than_spend_quartiles(spark, sample):
    pdf = (
        predictions.rfm_clusters(spark, sample)
        .orderBy("monetary_value", "customer_id")
        .toPandas()
    )
    features = np.log1p(
        pdf[["recency_days", "frequency_count", "monetary_value"]]
        .astype(float)
        .clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(pdf.cluster_no).mean()
    nearest_cluster = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    ).argmin(axis=1) + 1
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.monetary_value.is_monotonic_decreasing
    )
    assert (nearest_cluster == pdf.cluster_no).mean() >= 0.98
    assert compute_inertia(pdf.cluster_no) < compute_inertia(
        np.arange(len(pdf)) * 4 // len(pdf)
    )


def _validate_and_score_offers(spark, input_dir):
    """Assert each customer gets as many valid recommendations as possible; return model and best-seller hit counts."""
    past_purchases = defaultdict(set)
    future_purchases = defaultdict(set)
    recs_by_customer = defaultdict(list)
    for row in run_sql(input_dir, get_reference_sql("purchases_around_cut_off")):
        (past_purchases if row["before_cut_off"] else future_purchases)[
            row["customer_id"]
        ].add(row["product_id"])
    for customer_id, *rec in sorted(
        values(predictions.product_recommendations(spark, input_dir))
    ):
        recs_by_customer[customer_id].append(rec)
    buyer_counts = Counter(
        item for purchased in past_purchases.values() for item in purchased
    )
    best_sellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))

    assert set(recs_by_customer) <= set(past_purchases)
    hits = baseline_hits = 0
    for customer_id, purchased in past_purchases.items():
        baseline = list(
            islice((item for item in best_sellers if item not in purchased), 10)
        )
        ranks, items, scores = (
            [rec[i] for rec in recs_by_customer[customer_id]] for i in range(3)
        )
        assert ranks == list(range(1, len(baseline) + 1)) and scores == sorted(
            scores, reverse=True
        )
        assert len(set(items) - purchased) == len(items) and all(
            item in buyer_counts for item in items
        )
        hits += len(future_purchases[customer_id].intersection(items))
        baseline_hits += len(future_purchases[customer_id].intersection(baseline))
    return hits, baseline_hits


def test_recommendations_beat_best_seller_baseline(spark, sample):
    hits, baseline_hits = _validate_and_score_offers(spark, sample)
    assert hits > baseline_hits


def test_recommends_remaining_products_when_few_are_unpurchased(
    spark, data_dir, awkward_dir, empty_dir
):
    with ThreadPoolExecutor() as pool:
        input_dirs = [str(data_dir / "sf0.001"), awkward_dir, empty_dir]
        list(
            pool.map(
                lambda input_dir: _validate_and_score_offers(spark, input_dir),
                input_dirs,
            )
        )


def test_category_predictions_beat_majority_class_without_label_leakage(spark, sample):
    shop = Shop.from_folder(spark, sample)
    rows = values(predictions.missing_category_prediction(spark, sample))
    training_counts = Counter(
        dict(
            row.values()
            for row in run_sql(sample, get_reference_sql("training_categories"))
        )
    )
    held_out = [
        (category, predicted) for _, category, predicted in rows if category is not None
    ]
    assert len(rows) + training_counts.total() == shop.products.count() and all(
        row[2] in training_counts for row in rows
    )
    majority_class_errors = sum(
        category != training_counts.most_common(1)[0][0] for category, _ in held_out
    )
    assert (
        sum(category != predicted for category, predicted in held_out)
        <= 0.6 * majority_class_errors
    )

    masked_products = shop.products.withColumn(
        "category", when(col("id") % 5 != 0, col("category"))
    )
    masked_rows = values(
        categories.predict_missing_categories(
            shop.with_tables(shop_products=masked_products)
        )
    )
    assert {row[0]: row[2] for row in masked_rows} == {row[0]: row[2] for row in rows}


def test_injected_anomalies_get_highest_scores_and_correct_reasons(spark):
    normal = [(10 + id % 3, 1, 10 + id % 3, "2024-12-01") for id in range(40)]
    anomalous = [
        (11, 90, "0.12", "2024-12-02"),
        (900, 1, 11, "2024-12-31"),
        (None, 1, 400, None),
        (None, 80, 11, None),
    ]
    shop = make_shop(
        spark,
        shop_products=[product(1, price=11)],
        shop_orders=[
            order(id, 1, day, total)
            for id, (total, _, _, day) in enumerate(normal + anomalous)
        ],
        shop_order_items=[
            line(id, id, 1, quantity, price)
            for id, (_, quantity, price, _) in enumerate(normal + anomalous)
        ],
    )
    scores = unusual_orders.score_orders(shop, CUT_OFF).orderBy(desc("unusual_score"))
    reasons = dict(values(scores, "order_id", "main_reason"))
    assert set(list(reasons)[:4]) == {40, 41, 42, 43}
    assert (reasons[41], reasons[42], reasons[43]) == ("billing", "price", "quantity")
    assert not any(reasons[id] for id in range(40))
    explanations = values(
        unusual_orders.explain_flagged_days(shop, CUT_OFF),
        "sales_date",
        "place",
        "order_id",
    )
    assert (CUT_OFF, 1, 41) in explanations
