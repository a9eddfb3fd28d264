from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

from tests.helpers import collect_records, values
from tests.llm.corpus import table, with_conflicting_columns
from tillmark.llm import plans
from tillmark.llm.packing import pack_documents

TOKEN_COUNTS_SCHEMA = "doc_id long, n_tokens long, source string, cluster long"


def _collect_and_validate_bins(chunks: list[dict], capacity: int) -> list[list[dict]]:
    bins = defaultdict(list)
    for chunk in sorted(
        (chunk for chunk in chunks if chunk["n_tokens"]),
        key=lambda chunk: chunk["bin_offset"],
    ):
        bins[chunk["bin_id"]].append(chunk)
    for bin_chunks in bins.values():
        *offsets, total_tokens = accumulate(
            (chunk["n_tokens"] for chunk in bin_chunks), initial=0
        )
        assert [
            chunk["bin_offset"] for chunk in bin_chunks
        ] == offsets and total_tokens <= capacity
        for column in ("source", "cluster"):
            non_null_values = [
                chunk[column] for chunk in bin_chunks if chunk[column] is not None
            ]
            assert len(non_null_values) == len(set(non_null_values))
    return list(bins.values())


def _get_doc_ids_by_bin(spark, rows, capacity, **options) -> list[list[int]]:
    bins = _collect_and_validate_bins(
        collect_records(
            pack_documents(table(spark, TOKEN_COUNTS_SCHEMA, rows), capacity, **options)
        ),
        capacity,
    )
    return sorted([chunk["doc_id"] for chunk in bin_chunks] for bin_chunks in bins)


def test_best_fit_skips_tighter_bins_with_conflicts(spark):
    rows = [
        (1, 17, "a", 1),
        (2, 16, "b", 2),
        (3, 15, "c", 3),
        (4, 14, "d", 4),
        (5, 3, "a", 2),
    ]
    assert _get_doc_ids_by_bin(spark, rows, 20) == [[1], [2], [3, 5], [4]]
    assert _get_doc_ids_by_bin(spark, rows, 20, source_column=None) == [
        [1, 5],
        [2],
        [3],
        [4],
    ]


def test_single_pool_matches_brute_force_best_fit(spark):
    rng = Random(1)
    sizes = sorted(rng.sample(range(1, 700), 300), reverse=True)
    rows = [
        (id, size, rng.choice("aaabcdefg"), rng.randrange(40))
        for id, size in enumerate(sizes)
    ]
    bins = []
    for row in rows:
        compatible_bins = [
            bin_rows
            for bin_rows in bins
            if all(other[2] != row[2] and other[3] != row[3] for other in bin_rows)
        ]
        candidate_bins = [
            bin_rows
            for bin_rows in compatible_bins
            if sum(other[1] for other in bin_rows) + row[1] <= 1000
        ]
        if candidate_bins:
            max(
                candidate_bins, key=lambda bin_rows: sum(other[1] for other in bin_rows)
            ).append(row)
        else:
            bins.append([row])
    assert _get_doc_ids_by_bin(spark, rows, 1000) == [
        [row[0] for row in bin_rows] for bin_rows in bins
    ]


def test_handles_edge_cases_and_skewed_groups_across_pools(spark):
    rng = Random(2)
    sources = ["hot", "hot", "a", "b", "c", None]
    rows = [(id, rng.randint(1, 60), rng.choice(sources), id % 50) for id in range(400)]
    rows += [(7, 10, "hot", 7)] * 200 + [
        (None, 5, None, None),
        (900, 1050, "a", None),
        (901, 200, "a", 1),
    ]
    empty_rows = [(902, None, "a", 1), (903, 0, "a", 1), (904, -3, "a", 1)]
    docs = with_conflicting_columns(
        table(spark, TOKEN_COUNTS_SCHEMA, rows + empty_rows), "bin_id"
    )
    chunks = collect_records(pack_documents(docs, 100, pool_size=64))
    _collect_and_validate_bins(chunks, 100)
    expected = [
        (id, start, min(100, size - start))
        for id, size, _, _ in rows
        for start in range(0, size, 100)
    ]
    actual = [
        (chunk["doc_id"], chunk["token_start"], chunk["n_tokens"])
        for chunk in chunks
        if chunk["n_tokens"]
    ]
    assert Counter(actual) == Counter(expected)
    assert sorted(chunk["doc_id"] for chunk in chunks if chunk["bin_id"] is None) == [
        902,
        903,
        904,
    ]
    assert (
        max(
            Counter(
                chunk["bin_id"] // 64 for chunk in chunks if chunk["n_tokens"]
            ).values()
        )
        == 64
    )
    repartitioned_chunks = collect_records(
        pack_documents(docs.repartition(7), 100, pool_size=64)
    )
    assert sorted(map(repr, repartitioned_chunks)) == sorted(map(repr, chunks))


def test_handles_empty_input(spark):
    assert _get_doc_ids_by_bin(spark, [], 10) == []


def test_packs_sample_documents_with_high_utilization(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    chunks = collect_records(plans.packed_sequences(spark, sf_dir))
    total_tokens = sum(chunk["n_tokens"] for chunk in chunks)
    assert total_tokens == sum(
        count + 1 for count in values(plans.token_counts(spark, sf_dir), "n_tokens")
    )
    assert (
        total_tokens / len(_collect_and_validate_bins(chunks, plans.SEQUENCE_TOKENS))
        > 0.98 * plans.SEQUENCE_TOKENS
    )
