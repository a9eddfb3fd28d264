"""Tests that approximate aggregates stay within their error bounds relative to the exact results."""

from bisect import bisect_left, bisect_right
from math import inf

import pytest

from tests.helpers import collect_records, run_sql, values
from tillmark.plans import estimates, get_reference_sql


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, data_dir, awkward_dir, empty_dir):
    return {
        "sample": str(data_dir / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]


def _is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (
        exact > 0 or estimate == 0
    )


def test_category_buyers(spark, folder):
    exact = run_sql(folder, get_reference_sql("exact_category_buyers"))
    rows = values(estimates.approx_category_buyers(spark, folder))
    estimated = {row[:2]: row[2:] for row in rows}
    assert len(rows) == len(exact)
    for row in exact:
        line_count, buyer_count = estimated[row["category"], row["sales_month"]]
        assert line_count == row["line_count"] and _is_within_tolerance(
            buyer_count, row["buyers"]
        )


def test_rolling_customers(spark, folder):
    exact = run_sql(folder, get_reference_sql("exact_rolling_customers"))
    estimated = sorted(values(estimates.approx_rolling_customers(spark, folder)))
    for (day, count_7d, count_90d), row in zip(estimated, exact, strict=True):
        assert (
            day == row["sales_date"]
            and _is_within_tolerance(count_7d, row["customers_7"])
            and _is_within_tolerance(count_90d, row["customers_90"])
        )


def test_order_value_percentiles(spark, folder):
    exact = run_sql(folder, get_reference_sql("order_values_per_country"))
    estimated = {
        row["country"]: row
        for row in collect_records(
            estimates.approx_order_value_percentiles(spark, folder)
        )
    }
    assert len(estimated) == len(exact)
    for country, amounts in (row.values() for row in exact):
        assert estimated[country]["order_count"] == len(amounts)
        for percentile in (50, 90, 99):
            value = estimated[country][f"p{percentile}"]
            assert value in amounts
            assert (
                bisect_left(amounts, value)
                <= (percentile / 100 + 0.005) * len(amounts) + 1
            )
            assert (
                bisect_right(amounts, value)
                >= (percentile / 100 - 0.005) * len(amounts) - 1
            )


def test_monetary_scores(spark, folder):
    exact = run_sql(folder, get_reference_sql("monetary_values"))
    rows = sorted(values(estimates.approx_monetary_scores(spark, folder)))
    assert [row[:2] for row in rows] == [tuple(row.values()) for row in exact]

    scored = sorted(
        (-inf if spend is None else float(spend), score) for _, spend, score in rows
    )
    spends = [spend for spend, _ in scored]
    scores = [score for _, score in scored]
    rank_tolerance = len(rows) / 100 + 1
    assert scores == sorted(scores) and len(set(scored)) == len(set(spends))
    for spend, score in scored:
        assert 1 <= score <= 5
        assert bisect_left(spends, spend) <= score * len(rows) / 5 + rank_tolerance
        assert (
            bisect_right(spends, spend) >= (score - 1) * len(rows) / 5 - rank_tolerance
        )


def test_most_ordered_products(spark, folder):
    counts = run_sql(folder, get_reference_sql("lines_per_product"))
    exact = dict(row.values() for row in counts)
    total = sum(exact.values())
    estimated = dict(values(estimates.approx_most_ordered_products(spark, folder)))
    assert {
        id for id, line_count in exact.items() if line_count >= 0.005 * total
    } <= set(estimated)
    assert all(
        exact[id] >= 0.004 * total and abs(line_count - exact[id]) <= 0.001 * total
        for id, line_count in estimated.items()
    )
