"""What customers will do next: whether they lapse, what they will spend, and which natural segment they are in."""

from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tillmark.functions.dates import calendar_day_diff, is_on_or_before
from tillmark.functions.money import to_money, sum_money_or_zero, safe_divide
from tillmark.models.history import (
    is_prediction_row,
    aggregate_daily_events,
    fit_median_forecast,
    build_feature_snapshots,
)
from tillmark.reports import facts
from tillmark.sources.shop import Shop
from tillmark.workspace import materialize


def _build_customer_snapshots(
    shop: Shop, cut_off: date, horizon: int, cut_offs: int | None = None
) -> DataFrame:
    daily = aggregate_daily_events(
        facts.customer_orders(shop),
        "customer_id",
        to_money("total_amount"),
        cut_off,
        horizon,
    )
    history = build_feature_snapshots(
        daily, "customer_id", horizon, recent_days=horizon, cut_offs=cut_offs
    )
    return materialize(
        history.filter(col("past_events") > 0).join(
            facts.accounts(shop), "customer_id", "left_semi"
        )
    )


def _fit_logistic_regression(
    training: DataFrame, features: list[Column], outcome: Column
) -> Column:
    """Fit a logistic regression and return it as a plain expression.

    The fitted model refers to the session, which cannot be sent to tasks once it has observed a metric.
    The weights are rounded, because their last digits depend on the order in which tasks finish.
    """
    labelled = training.select(
        array_to_vector(array(*features)), outcome.cast("double")
    ).toDF("features", "label")
    model = LogisticRegression(regParam=1e-3).fit(labelled)
    intercept, *weights = (
        round(float(value), 4) for value in (model.intercept, *model.coefficients)
    )
    log_odds = (
        sum(feature * weight for feature, weight in zip(features, weights)) + intercept
    )
    return 1 / (1 + exp(-log_odds))


def predict_churn(
    shop: Shop, cut_off: date, horizon: int = 90, training_cut_offs: int | None = None
) -> DataFrame:
    """Each buyer's probability of placing no order in the `horizon` days after the cut-off, and whether that was so.

    A logistic regression on recency, tenure and order counts is fitted to how customers behaved after
    earlier cut-offs, one horizon apart: all of them, or only the latest `training_cut_offs`. Without
    examples of both outcomes, everyone gets the smoothed share of lapses.
    """
    features = [
        log1p(name)
        for name in ("recency_days", "tenure_days", "past_events", "weighted_events")
    ]
    history = _build_customer_snapshots(shop, cut_off, horizon, training_cut_offs)
    customers = history.withColumn("churned", col("future_events") == 0)
    training = customers.filter(~is_prediction_row())
    current = customers.filter(is_prediction_row())
    examples, lapses = training.agg(count("*"), count_if("churned")).first()
    if 0 < lapses < examples:
        probability = _fit_logistic_regression(training, features, col("churned"))
    else:
        probability = lit((lapses + 1) / (examples + 2))
    return current.select(
        "customer_id", "recency_days", "churned", probability.alias("churn_probability")
    )


class ChurnMetrics(NamedTuple):
    """How churn probabilities fared. The baseline gives everyone the share of customers that did lapse."""

    area_under_roc: float
    mean_squared_error: float
    baseline_squared_error: float


def evaluate_churn(predictions: DataFrame) -> ChurnMetrics | None:
    """Measure `predict_churn` on its held-out period, from a histogram of 1,001 bins; `None` if all outcomes agree."""
    churned = col("churned")
    probability = col("churn_probability")
    bins = predictions.groupBy(F.round(probability, 3)).agg(
        count_if(churned),
        count_if(~churned),
        F.sum((probability - churned.cast("int")) ** 2),
    )
    lapsed = stayed = ordered_pairs = squared_error = 0
    for _, lapsed_here, stayed_here, error_here in sorted(bins.collect()):
        ordered_pairs += lapsed_here * (stayed + stayed_here / 2)
        lapsed = lapsed + lapsed_here
        stayed = stayed + stayed_here
        squared_error = squared_error + error_here
    if not lapsed or not stayed:
        return None
    customers = lapsed + stayed
    return ChurnMetrics(
        ordered_pairs / (lapsed * stayed),
        squared_error / customers,
        lapsed * stayed / customers**2,
    )


def predict_value(shop: Shop, cut_off: date, horizon: int = 90) -> DataFrame:
    """Each buyer's likely revenue in the `horizon` days after the cut-off, beside that of the days before and after.

    The expectation is the customer's recent order rate times their mean order value, which
    `median_forecast` corrects by how customers of that activity fared after all earlier cut-offs.
    """
    customers = _build_customer_snapshots(shop, cut_off, horizon)
    expected = (
        col("daily_rate")
        * horizon
        * greatest(safe_divide("past_amount", "past_events"), lit(0.0))
    )
    predicted = fit_median_forecast(
        customers.filter(~is_prediction_row()), expected, horizon
    )
    return customers.filter(is_prediction_row()).select(
        "customer_id",
        col("recent_amount").alias("previous_revenue"),
        col("future_amount").alias("actual_revenue"),
        predicted.alias("predicted_revenue"),
    )


def rfm_clusters(
    shop: Shop, as_of: date, clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Segment the buyers by k-means on the standardised logarithms of recency, frequency and spend.

    Cluster 1 spends the most. Undated orders are left out, and negative spend counts as none.
    """
    buyers = materialize(
        facts.customer_orders(shop)
        .filter(is_on_or_before("order_date", as_of))
        .groupBy("customer_id")
        .agg(
            calendar_day_diff(lit(as_of), F.max("order_date")).alias("recency_days"),
            count("*").alias("frequency_count"),
            sum_money_or_zero("total_amount").alias("monetary_value"),
        )
        .join(facts.accounts(shop), "customer_id", "left_semi")
    )
    logs = [
        log1p(greatest(name, lit(0)))
        for name in ("recency_days", "frequency_count", "monetary_value")
    ]
    means, deviations = buyers.agg(
        array(*map(avg, logs)), array(*map(stddev_pop, logs))
    ).first()
    if not any(deviations):
        return buyers.withColumn("cluster_no", lit(1).cast("long"))

    point = [
        (log - mean) / spread if spread else lit(0.0)
        for log, mean, spread in zip(logs, means, deviations)
    ]
    points = buyers.withColumn("features", array_to_vector(array(*point)))
    model = KMeans(k=clusters, seed=seed, maxIter=100, tol=1e-3).fit(points)
    spend_of_centre = [centre[-1] for centre in model.clusterCenters()]
    by_spend = sorted(
        range(len(spend_of_centre)), key=spend_of_centre.__getitem__, reverse=True
    )
    cluster_no = array_position(lit(by_spend), col("prediction"))
    return model.transform(points).select(
        *buyers.columns, cluster_no.alias("cluster_no")
    )
