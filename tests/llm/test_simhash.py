import re
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.helpers import collect_records, values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    get_physical_plan,
    generate_text,
    table,
    make_texts_df,
    with_conflicting_columns,
)
from tillmark.llm import hamming, plans
from tillmark.llm.hamming import (
    allocate_thresholds,
    partition_bits_by_correlation,
    find_near_pairs,
    choose_partition_count,
)
from tillmark.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    with_fingerprints,
)


def _reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def _reference_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    components = {id: id for id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (
            fingerprints[a] ^ fingerprints[b]
        ).bit_count() <= max_distance and components[a] != components[b]:
            min_label, max_label = sorted((components[a], components[b]))
            components = {
                id: min_label if label == max_label else label
                for id, label in components.items()
            }
    return components


def _generate_clustered_fingerprints(seed: int) -> np.ndarray:
    """Generate tight fingerprint clusters, plus a large group differing only in the top 12 bits to create skew."""
    rng = Random(seed)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(800)
    )
    fingerprints = {rng.choice(centres) ^ mask for mask in flip_masks}
    fingerprints |= {centres[2] ^ rng.getrandbits(12) << 52 for _ in range(300)}
    return np.array(sorted(fingerprints), np.uint64).astype(np.int64)


def test_fingerprints_match_reference_implementation(spark):
    texts = [None, "", " \t\x0b", "One", "one  TWO", "a b c d", "É é\u00a0x\x1fy Z w"]
    texts += ["la " * 70_000, generate_text(Random(1), 99)]
    fingerprints = values(with_fingerprints(make_texts_df(spark, texts)), "fingerprint")
    assert [value % 2**64 for value in fingerprints] == list(
        map(_reference_fingerprint, texts)
    )


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(1).random((4, 3, 50)).cumsum(axis=1)
    thresholds, total_costs = allocate_thresholds(costs)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 3), repeat=4)
        if sum(allocation) == 2 - 4 + 1
    ]
    for query in range(50):
        allocation_costs = {
            allocation: sum(
                costs[part, t, query] for part, t in enumerate(allocation) if t >= 0
            )
            for allocation in valid_allocations
        }
        assert (
            allocation_costs[tuple(thresholds[:, query])]
            == pytest.approx(min(allocation_costs.values()))
            == total_costs[query]
        )


def test_correlated_bits_share_partition_and_partition_count_decreases_with_corpus_size():
    bits = np.tile(np.random.default_rng(2).integers(0, 2, (500, 2)), 32)
    partitions = partition_bits_by_correlation(bits.T @ bits, 500, 2)
    assert sorted(sorted(partition.tolist()) for partition in partitions) == [
        list(range(0, 64, 2)),
        list(range(1, 64, 2)),
    ]
    assert [choose_partition_count(size, 2) for size in (0, 10**6, 10**10)] == [3, 3, 2]


def test_fingerprints_in_skewed_buckets_use_different_thresholds(spark):
    fingerprints = _generate_clustered_fingerprints(1)
    fingerprints_df = table(spark, "fingerprint long", zip(fingerprints.tolist()))
    partitions = hamming._build_bit_partitions(fingerprints_df, len(fingerprints), 2, 3)
    probes_df = hamming._generate_probes(
        fingerprints_df, partitions, 100 * len(fingerprints), 2
    )
    assert len(set(values(probes_df.groupBy("fingerprint").count(), "count"))) > 1


@pytest.mark.parametrize(
    "distance, partitions, crowded",
    [(2, None, 512), (2, None, 3), (2, 2, 3), (3, 5, 20), (0, 1, 1)],
)
def test_near_pairs_match_brute_force(
    spark, monkeypatch, distance, partitions, crowded
):
    monkeypatch.setattr(hamming, "CROWDED_BUCKET", crowded)
    fingerprints = _generate_clustered_fingerprints(distance).tolist()
    expected = {
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a > b and ((a ^ b) % 2**64).bit_count() <= distance
    }
    pairs = values(
        find_near_pairs(
            table(spark, "fingerprint long", zip(fingerprints)), distance, partitions
        )
    )
    assert set(pairs) == expected and len(pairs) <= distance * len(expected)


def test_near_duplicates_are_grouped_transitively(spark):
    rng = Random(3)
    words = generate_text(rng, 300).split()
    texts = [None, "", generate_text(rng, 50), *[generate_text(rng, 20)] * 40]
    for _ in range(60):
        words[rng.randrange(300)] = "changed"
        texts.append(" ".join(words))
    expected = _reference_components(
        dict(enumerate(map(_reference_fingerprint, texts))), 2
    )
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(make_texts_df(spark, texts), "fingerprint")
    )
    assert (
        dict(values(groups_df, "doc_id", "component_id")) == expected
        and 4 < len(set(expected.values())) < 60
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        (5, "a b c"),
        (3, "A  B C"),
        (3, "A  B C"),
        (None, "a b c"),
        (None, "no id"),
    ]
    rows += [(3, "other"), (8, None), (9, "")]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "fingerprint"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert (
        get_physical_plan(deduplicated_df)
        .partition("LocalTableScan")[0]
        .count("Exchange")
        == 1
    )
    records = collect_records(deduplicated_df)
    assert len(records) == 4 and list(records[0]) == docs.columns
    assert {(row["doc_id"], row["text"]) for row in records} == {
        (3, "A  B C"),
        (None, "no id"),
        (3, "other"),
        (8, None),
    }
    assert_conflicting_columns_preserved(records[0])


def test_empty_input_returns_no_groups(spark):
    assert values(find_near_duplicate_groups(make_texts_df(spark, []))) == []


def test_sample_document_groups_match_brute_force(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    docs = values(plans.read_table(spark, folder, "documents"), "doc_id", "text")
    fingerprints = {id: _reference_fingerprint(text) for id, text in docs}
    expected = [
        (id, f"{fingerprints[id]:016x}", component)
        for id, component in _reference_components(fingerprints, 2).items()
    ]
    assert sorted(
        values(plans.near_duplicates(spark, folder).drop("component_size"))
    ) == sorted(expected)
