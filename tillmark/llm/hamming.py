"""Hamming distance self-join on 64-bit fingerprints, using the general pigeonhole principle (Qin et al., 2018).

Split the bits into partitions and give partition i a threshold t_i >= -1. If the t_i + 1 sum to
distance + 1, every near pair is within the threshold on at least one partition. Each fingerprint
can therefore use its own thresholds, skipping (-1) partitions where its value is common and probing
a larger radius where it is rare. Correlated bits are grouped to make this allocation effective.
The statistics cover all fingerprints and have a fixed size. They affect performance, never the result.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, bitwise_not, col, explode, lit, when

from tillmark.functions.bands import first_match
from tillmark.workspace import materialize

BITS = 64
# Buckets with more fingerprints than this are treated as skewed and split using stripes of all 64 bits.
CROWDED_BUCKET = 512
STRIPES = 8
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 8
_HISTOGRAM_BITS = 11
_ALL_BITS = -1

_Batches = Iterator[pa.RecordBatch]


def _build_bitmask(positions: Iterable[int]) -> int:
    """Return a signed 64-bit integer with the given bit positions set."""
    return int.from_bytes(
        sum(1 << int(bit) for bit in positions).to_bytes(8), signed=True
    )


def _to_bit_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return (batch["fingerprint"].to_numpy()[:, None] >> np.arange(BITS)) & 1


def _pack_bits(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _aggregate_bit_matrices(
    fingerprints: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply `count_fn` to the bit matrix of each batch of fingerprints and sum the results."""

    def aggregate_batches(batches: _Batches) -> _Batches:
        total = (
            sum((count_fn(_to_bit_matrix(batch)) for batch in batches), np.zeros(shape))
            .astype(np.int64)
            .ravel()
        )
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "total": total[total != 0]}
        )

    cells = (
        fingerprints.mapInArrow(aggregate_batches, "cell long, total long")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    totals = np.zeros(shape)
    totals.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    return totals


def partition_bits_by_correlation(
    cooccurrence: np.ndarray, size: int, num_partitions: int
) -> list[np.ndarray]:
    """Split the bits evenly into `num_partitions`, given how often each pair is set across `size` fingerprints.

    Each partition starts with the most correlated unassigned bit and greedily adds the bit most correlated with its members.
    """
    joint_probs = cooccurrence / max(size, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    squared_corr = np.square(covariance / np.outer(stddev, stddev))
    unassigned, partitions = list(range(BITS)), []
    for width in map(len, np.array_split(range(BITS), num_partitions)):
        members: list[int] = []
        while len(members) < width:
            members.append(
                unassigned.pop(
                    squared_corr[np.ix_(unassigned, members or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(np.array(members))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find the minimum-cost valid thresholds [partition, fingerprint] and their total costs by dynamic programming.

    `costs[partition, t, fingerprint]` is the cost of threshold t, from 0 up to the distance.
    Threshold t uses t + 1 units of budget, threshold -1 is free, and the total must equal distance + 1.
    """
    _, budget, size = costs.shape
    min_costs = np.full((budget + 1, size), np.inf)
    min_costs[0] = 0
    choices = []
    for cost in np.pad(costs, ((0, 0), (1, 0), (0, 0))):
        candidate_costs = np.full((budget + 1, budget + 1, size), np.inf)
        for allocated in range(budget + 1):
            candidate_costs[allocated, allocated:] = (
                min_costs[: budget + 1 - allocated] + cost[allocated]
            )
        min_costs = candidate_costs.min(axis=0)
        choices.append(candidate_costs.argmin(axis=0))

    remaining, thresholds = np.full(size, budget), []
    for choice in reversed(choices):
        allocated = choice[remaining, np.arange(size)]
        thresholds.append(allocated - 1)
        remaining = remaining - allocated
    return np.array(thresholds[::-1]), min_costs[budget]


def _count_probes(width: int, distance: int) -> np.ndarray:
    """Return a column vector counting the values within 0, 1, ... `distance` bit flips of a `width`-bit value."""
    return np.cumsum(
        [[float(comb(width, num_flips))] for num_flips in range(distance + 1)], axis=0
    )


def choose_partition_count(size: int, distance: int) -> int:
    """Choose the bit partition count for `size` uniform fingerprints. Larger inputs get fewer, wider partitions."""

    def estimate_cost(num_partitions: int) -> float:
        costs = _count_probes(BITS // num_partitions, distance) * (
            _PROBE_COST + size / 2 ** (BITS // num_partitions)
        )
        return allocate_thresholds(np.array([costs] * num_partitions))[1][0]

    return min(range(1, distance + 2), key=estimate_cost)


@dataclass(frozen=True)
class _BitPartition:
    """A group of bit positions in short sections, each with the fraction of fingerprints at [distance, query value]."""

    bits: np.ndarray
    sections: list[tuple[np.ndarray, np.ndarray]]

    def candidate_shares(self, bits: np.ndarray) -> np.ndarray:
        """Estimate selectivity, indexed by [threshold, fingerprint], assuming the sections are independent."""
        pmf, *other_pmfs = (
            fractions[:, _pack_bits(bits, section)]
            for section, fractions in self.sections
        )
        for other_pmf in other_pmfs:
            pmf = np.array(
                [
                    (pmf[: d + 1] * other_pmf[d::-1]).sum(axis=0)
                    for d in range(len(other_pmf))
                ]
            )
        return pmf.cumsum(axis=0)


def _build_bit_partitions(
    fingerprints: DataFrame, size: int, distance: int, num_partitions: int
) -> list[_BitPartition]:
    cooccurrence = _aggregate_bit_matrices(
        fingerprints,
        lambda bits: bits.T.astype(float) @ bits.astype(float),
        (BITS, BITS),
    )
    partitions = partition_bits_by_correlation(cooccurrence, size, num_partitions)
    section_groups = [
        np.array_split(bits, ceil(len(bits) / _HISTOGRAM_BITS)) for bits in partitions
    ]
    all_sections = [section for group in section_groups for section in group]
    values = np.arange(1 << _HISTOGRAM_BITS)

    def compute_histograms(bits: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.bincount(_pack_bits(bits, section), minlength=len(values))
                for section in all_sections
            ]
        )

    histograms = _aggregate_bit_matrices(
        fingerprints, compute_histograms, (len(all_sections), len(values))
    ) / max(size, 1)
    by_distance = [
        sum(
            histograms[:, values ^ _build_bitmask(flips)]
            for flips in combinations(range(_HISTOGRAM_BITS), d)
        )
        for d in range(distance + 1)
    ]
    fractions = iter(np.stack(by_distance, axis=1))
    return [
        _BitPartition(bits, [(section, next(fractions)) for section in group])
        for bits, group in zip(partitions, section_groups)
    ]


def _generate_probes(
    fingerprints: DataFrame, partitions: list[_BitPartition], size: int, distance: int
) -> DataFrame:
    """Generate (fingerprint, mask, variant) for each variant within a fingerprint's threshold on partition `mask`."""

    def generate_probe_batches(batches: _Batches) -> _Batches:
        for batch in batches:
            values, bits = batch["fingerprint"].to_numpy(), _to_bit_matrix(batch)
            costs = [
                size * partition.candidate_shares(bits)
                + _PROBE_COST * _count_probes(len(partition.bits), distance)
                for partition in partitions
            ]
            for partition, thresholds in zip(
                partitions, allocate_thresholds(np.array(costs))[0]
            ):
                for num_flips in range(thresholds.max() + 1):
                    queries = values[thresholds >= num_flips]
                    mask = np.full(len(queries), _build_bitmask(partition.bits))
                    for flips in combinations(partition.bits, num_flips):
                        yield pa.record_batch(
                            {
                                "fingerprint": queries,
                                "mask": mask,
                                "variant": queries ^ _build_bitmask(flips),
                            }
                        )

    return fingerprints.mapInArrow(
        generate_probe_batches, "fingerprint long, mask long, variant long"
    )


def find_near_pairs(
    fingerprints: DataFrame, distance: int, num_partitions: int | None = None
) -> DataFrame:
    """Return pairs (a, b), a > b, that differ in at most `distance` bits, once per bit partition that finds them.

    `fingerprints` must be materialized and have distinct values in its `fingerprint` column.

    Near-duplicates can skew a bucket regardless of the thresholds, so skewed buckets are split to avoid
    an all-pairs comparison. A near pair differs in at most `distance` stripes, so for each combination
    of that many stripes, the remaining ones are added to the join key. This leaves few enough bits
    unconstrained (12 at distance 2) to bound the bucket size independently of the data.
    """
    if not 0 <= distance < STRIPES:
        raise ValueError(f"the distance must lie between 0 and {STRIPES - 1}")
    size = fingerprints.count()
    partitions = _build_bit_partitions(
        fingerprints,
        size,
        distance,
        num_partitions or choose_partition_count(size, distance),
    )
    masks = lit(np.array([_build_bitmask(partition.bits) for partition in partitions]))
    index_df = fingerprints.select(
        "fingerprint", explode(masks).alias("mask"), col("fingerprint").alias("variant")
    )

    variant = col("variant")
    mask = col("mask")
    ignored = col("ignored")
    bucket_sizes = index_df.groupBy(
        "mask", variant.bitwiseAND(mask).alias("key")
    ).count()
    skewed_buckets = materialize(bucket_sizes.filter(col("count") > CROWDED_BUCKET))
    stripes = (
        np.concatenate([partition.bits for partition in partitions])
        .reshape(-1, STRIPES)
        .T
    )
    stripe_masks = [
        _build_bitmask(np.ravel(subset)) for subset in combinations(stripes, distance)
    ]
    ignore_masks = when(col("count").isNull(), lit([_ALL_BITS])).otherwise(
        lit(np.array(stripe_masks))
    )

    def assign_buckets(df: DataFrame, alias: str) -> DataFrame:
        return (
            df.withColumn("key", variant.bitwiseAND(mask))
            .join(skewed_buckets, ["mask", "key"], "left")
            .select(
                col("fingerprint").alias(alias),
                "variant",
                "mask",
                explode(ignore_masks).alias("ignored"),
            )
            .withColumn("key", variant.bitwiseAND(mask.bitwiseOR(bitwise_not(ignored))))
        )

    a, b = col("a"), col("b")
    first_matching_mask = first_match(
        [(variant.bitwiseXOR(b).bitwiseAND(~m) == 0, m) for m in stripe_masks],
        _ALL_BITS,
    )
    return (
        assign_buckets(_generate_probes(fingerprints, partitions, size, distance), "a")
        .join(assign_buckets(index_df, "b").drop("variant"), ["mask", "ignored", "key"])
        .filter((a > b) & (bit_count(a.bitwiseXOR(b)) <= distance))
        .filter((ignored == _ALL_BITS) | (ignored == first_matching_mask))
        .select("a", "b")
    )
