from math import inf, nan
from operator import mul

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.helpers import assert_same_rows, collect_records, values
from tests.llm.corpus import run_sql, table, with_conflicting_columns
from tillmark.llm import plans, top_k_search
from tillmark.llm.top_k_search import (
    find_top_k_indices,
    quantize,
    find_top_inner_products,
)

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def _brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(map(mul, query, vector)), id)
            for id, vector in candidates
            if id != query_id
        )
        results += [
            (query_id, rank, id, -score)
            for rank, (score, id) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("spread", [1, 3, 200])
@pytest.mark.parametrize("size, k", [(1, 1), (5, 5), (6, 5), (300, 4)])
def test_top_k_is_exact_with_ties_and_negative_values(spread, size, k):
    rng = np.random.default_rng(size)
    queries, vectors = (
        rng.integers(-spread, spread + 1, (row_count, 6)).astype(float)
        for row_count in (70, size)
    )
    expected = np.sort(np.argsort(-(queries @ vectors.T), axis=1, kind="stable")[:, :k])
    assert np.array_equal(find_top_k_indices(queries, vectors, k), expected)


def test_search_terminates_early_when_no_unseen_vector_can_enter_top_k(monkeypatch):
    vectors = np.random.default_rng(1).integers(-2, 3, (1000, 8)).astype(float)
    vectors[[10, 20]] = 100
    reads = top_k_search._sorted_reads(vectors)
    monkeypatch.setattr(top_k_search, "_sorted_reads", lambda _: reads)
    assert find_top_k_indices(np.ones((1, 8)), vectors, 2).tolist() == [[10, 20]]
    assert len(list(reads)) == 9


def test_sharded_search_matches_brute_force_with_skewed_vectors(spark):
    vectors = np.random.default_rng(2).integers(-9, 10, (300, 5))
    vectors[::3] = 9
    rows = list(enumerate(vectors.tolist()))
    queries = table(spark, VECTORS_SCHEMA, rows[::10])
    candidates = with_conflicting_columns(table(spark, VECTORS_SCHEMA, rows), "score")
    top_k_df = find_top_inner_products(
        queries, candidates, 5, shard_size=40, block_size=8
    )
    assert sorted(values(top_k_df)) == _brute_force_top_k(rows[::10], rows, 5)


def test_handles_invalid_rows_duplicates_and_scores_beyond_double_precision(spark):
    valid_rows = [
        (1, [2**30 + 1, 1]),
        (2, [2**30 + 1, 2]),
        (3, [2**30 + 1, 3]),
        (4, []),
        (-5, [-1, 0, 7]),
    ]
    vectors_df = table(
        spark,
        VECTORS_SCHEMA,
        [
            *valid_rows,
            valid_rows[0],
            (2, [0, 0]),
            (None, [1, 1]),
            (6, None),
            (7, [1, None]),
        ],
    )
    assert sorted(
        values(find_top_inner_products(vectors_df, vectors_df, 9))
    ) == _brute_force_top_k(valid_rows, valid_rows, 9)
    assert sorted(
        values(find_top_inner_products(vectors_df, vectors_df, 1))
    ) == _brute_force_top_k(valid_rows, valid_rows, 1)


def test_handles_empty_and_single_vector_inputs(spark):
    empty_df = table(spark, VECTORS_SCHEMA, [])
    single_df = table(spark, VECTORS_SCHEMA, [(1, [2])])
    assert (
        values(find_top_inner_products(empty_df, single_df, 3))
        == values(find_top_inner_products(single_df, empty_df, 3))
        == []
    )
    assert values(
        find_top_inner_products(single_df, single_df, 3, skip_own_id=False)
    ) == [(1, 1, 1, 4)]


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors_df = table(
        spark,
        "v array<float>",
        [([0.5, -0.001],), ([],), ([1, nan],), ([-inf],), ([1, None],), (None,)],
    )
    assert values(vectors_df.select(quantize(col("v"), 256).alias("v")), "v") == [
        [128, -1],
        [],
        None,
        None,
        None,
        None,
    ]


def test_sample_nearest_vectors_match_reference_sql(spark, data_dir):
    expected = run_sql(data_dir / "sf0.1", "embeddings", plans.NEAREST_VECTORS_SQL)
    assert_same_rows(
        collect_records(plans.nearest_vectors(spark, str(data_dir / "sf0.1"))), expected
    )
