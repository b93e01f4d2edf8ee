"""Find all pairs of 64-bit fingerprints within a Hamming distance using the generalised pigeonhole principle (Qin, Wang,
Xiao, Wang, Lin and Ishikawa, *GPH: Similarity Search in Hamming Space*, 2018).

The bits are split into m partitions, with thresholds of at least -1 that sum to ``distance - m + 1``. Two fingerprints
within ``distance`` must then be within the threshold of at least one partition. This holds for any such allocation, so
each fingerprint uses the one with the lowest estimated cost: it skips partitions (-1) where its bit pattern is common
and uses a larger search radius where it is rare. Estimates only affect the cost, never the result.

A bucket holds the fingerprints that have the same ``key`` under a ``mask``. Oversized buckets are never probed directly.
They are split recursively on their remaining bits using the basic pigeonhole principle, which preserves every pair.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col

from claimlake.llm.frames import store
from claimlake.operators.joins import lookup, union_all

FINGERPRINT_BITS = 64
MAX_BUCKET_SIZE = 512

# Candidate counts are estimated from exact histograms over groups of at most this many bits.
_HISTOGRAM_BITS = 11
# Shuffling a probe costs about as much as comparing this many candidates.
_PROBE_COST = 16
_BUCKET_KEY = ["mask", "key"]
_BUCKET_SCHEMA = "mask long, key long, fingerprint long, is_probe boolean"


class BitPartition(NamedTuple):
    """A subset of bit positions and the distribution of fingerprints over those bits."""

    bits: np.ndarray
    # One array per group from ``_split_bit_groups``: [d, v] counts the fingerprints whose bits in that group are at
    # Hamming distance exactly d from value v.
    counts: list[np.ndarray]


def find_near_pairs(
    fingerprints: DataFrame, distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return the materialised pairs ``a < b`` that differ in at most ``distance`` bits.

    ``fingerprints`` has one column, ``fingerprint``, of distinct longs. It is read several times, so materialise it first.
    """
    if not 0 <= distance < FINGERPRINT_BITS // 4:
        raise ValueError(
            f"The distance must lie between 0 and {FINGERPRINT_BITS // 4 - 1}."
        )
    partitions = plan_partitions(fingerprints, distance)
    rows = fingerprints.mapInArrow(
        partial(_generate_entries_and_probes, partitions=partitions, distance=distance),
        _BUCKET_SCHEMA,
    )
    # A bucket with at most ``distance`` unmasked bits cannot be split, but has at most 2 ** distance entries.
    max_bucket_size = max(max_bucket_size, 1 << distance)
    pair_dfs = []
    while True:
        rows = store(rows, "buckets")
        bucket_sizes = rows.filter(~col("is_probe")).groupBy(*_BUCKET_KEY).count()
        oversized = store(
            bucket_sizes.filter(col("count") > max_bucket_size).select(*_BUCKET_KEY),
            "crowded",
        )
        if oversized.isEmpty():
            return store(
                union_all([*pair_dfs, _verify_candidates(rows, distance)]).distinct(),
                "near-pairs",
            )
        pair_dfs.append(
            _verify_candidates(lookup(rows, oversized, _BUCKET_KEY, "anti"), distance)
        )
        rows = lookup(rows, oversized, _BUCKET_KEY, "semi").mapInArrow(
            partial(_split_buckets, distance=distance), _BUCKET_SCHEMA
        )


def _verify_candidates(rows: DataFrame, distance: int) -> DataFrame:
    probes = rows.filter("is_probe").select(*_BUCKET_KEY, col("fingerprint").alias("a"))
    entries = rows.filter(~col("is_probe")).select(
        *_BUCKET_KEY, col("fingerprint").alias("b")
    )
    is_near_pair = (col("a") < col("b")) & (
        bit_count(col("a").bitwiseXOR(col("b"))) <= distance
    )
    return (
        lookup(probes, entries, _BUCKET_KEY, "inner")
        .filter(is_near_pair)
        .select("a", "b")
    )


def plan_partitions(fingerprints: DataFrame, distance: int) -> list[BitPartition]:
    """Build partitions of correlated bits and their histograms in two passes over all fingerprints."""
    moments = _aggregate_counts(
        fingerprints, _bit_moments, (FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1)
    )
    total = max(moments[FINGERPRINT_BITS, FINGERPRINT_BITS], 1)
    partition_bits = group_correlated_bits(
        moments[:FINGERPRINT_BITS, :FINGERPRINT_BITS] / total,
        _choose_partition_count(total, distance),
    )

    groups = [group for bits in partition_bits for group in _split_bit_groups(bits)]
    histograms = iter(
        _aggregate_counts(
            fingerprints,
            partial(_build_histograms, groups=groups),
            (len(groups), 1 << _HISTOGRAM_BITS),
        )
    )
    return [
        BitPartition(
            bits,
            [
                _count_by_distance(next(histograms), len(group), distance)
                for group in _split_bit_groups(bits)
            ],
        )
        for bits in partition_bits
    ]


def group_correlated_bits(
    joint_probs: np.ndarray, num_partitions: int
) -> list[np.ndarray]:
    """Group the bits into equal-width partitions, given the fraction of fingerprints with each pair of bits set.

    Each partition greedily adds the bits most correlated with those it already has. Concentrating the skew in a few
    partitions keeps the others selective, so threshold allocation can favour them.
    """
    mean = np.diag(joint_probs)
    stddev = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    correlation = np.abs(joint_probs - np.outer(mean, mean)) / np.outer(stddev, stddev)
    np.fill_diagonal(correlation, 0)
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for width in map(len, np.array_split(unassigned, num_partitions)):
        selected = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(selected) < width:
            selected.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, selected)].sum(axis=1).argmax()
                )
            )
        partitions.append(np.array(selected, np.uint64))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-cost valid thresholds, indexed by [partition, query], and the total cost per query.

    ``costs[partition, t, query]`` is the cost of threshold t, from 0 to the distance. Threshold -1 has zero cost.
    Dynamic programming distributes ``distance + 1`` units across the partitions, where threshold t uses t + 1 units.
    """
    num_partitions, budget, num_queries = costs.shape
    min_costs = np.full((budget + 1, num_queries), np.inf)
    min_costs[0] = 0
    allocations = np.zeros((num_partitions, budget + 1, num_queries), np.int8)
    for partition in range(num_partitions):
        prev_costs = min_costs.copy()
        for units in range(1, budget + 1):
            new_costs = prev_costs[:-units] + costs[partition, units - 1]
            allocations[partition, units:][new_costs < min_costs[units:]] = units
            min_costs[units:] = np.minimum(min_costs[units:], new_costs)

    thresholds = np.empty((num_partitions, num_queries), np.int64)
    remaining = np.full(num_queries, budget)
    for partition in reversed(range(num_partitions)):
        units = allocations[partition, remaining, np.arange(num_queries)]
        thresholds[partition], remaining = units - 1, remaining - units
    return thresholds, min_costs[budget]


def choose_thresholds(
    values: np.ndarray, partitions: list[BitPartition], distance: int
) -> np.ndarray:
    """Return the per-partition thresholds for each unsigned fingerprint."""
    costs = [
        _estimate_candidates(values, partition)
        + _PROBE_COST * _probe_counts(len(partition.bits), distance)[:, None]
        for partition in partitions
    ]
    return allocate_thresholds(np.array(costs))[0]


def _estimate_candidates(values: np.ndarray, partition: BitPartition) -> np.ndarray:
    """Estimate the candidate count per threshold and value, assuming the partition's bit groups are independent."""
    estimates, *other_groups = (
        counts[:, _extract_bits(values, group)]
        for group, counts in zip(_split_bit_groups(partition.bits), partition.counts)
    )
    total = partition.counts[0][0].sum()
    for group_counts in other_groups:
        estimates = (
            np.array(
                [
                    (estimates[: d + 1] * group_counts[d::-1]).sum(axis=0)
                    for d in range(len(estimates))
                ]
            )
            / total
        )
    return estimates.cumsum(axis=0)


def _choose_partition_count(num_fingerprints: float, distance: int) -> int:
    """Return the lowest-cost partition count, assuming uniform fingerprints. Larger inputs get fewer partitions."""

    def estimate_cost(num_partitions: int) -> float:
        width = FINGERPRINT_BITS // num_partitions
        costs = _probe_counts(width, distance) * (
            _PROBE_COST + num_fingerprints / 2.0**width
        )
        return (
            num_partitions * _PROBE_COST
            + allocate_thresholds(np.tile(costs[:, None], (num_partitions, 1, 1)))[1][0]
        )

    return min(range(1, distance + 2), key=estimate_cost)


def _generate_entries_and_probes(
    batches: Iterator[pa.RecordBatch], partitions: list[BitPartition], distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = _as_unsigned(batch["fingerprint"])
        for partition, thresholds in zip(
            partitions, choose_thresholds(values, partitions, distance)
        ):
            mask = _bit_mask(partition.bits)
            yield _build_bucket_batch(mask, values & mask, values, False)
            for num_flips in range(thresholds.max(initial=-1) + 1):
                probe_values = values[thresholds >= num_flips]
                for flip_mask in _flip_masks(partition.bits, num_flips):
                    yield _build_bucket_batch(
                        mask, probe_values & mask ^ flip_mask, probe_values, True
                    )


def _split_buckets(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Replicate each row into ``distance + 1`` sub-buckets, keyed on disjoint subsets of the unmasked bits.

    A pair within ``distance`` must match on at least one of those subsets.
    """
    for batch in batches:
        masks, keys, values = (
            _as_unsigned(batch[name]) for name in (*_BUCKET_KEY, "fingerprint")
        )
        unique_masks, mask_indexes = np.unique(masks, return_inverse=True)
        unmasked_bits = [
            [bit for bit in range(FINGERPRINT_BITS) if not int(mask) >> bit & 1]
            for mask in unique_masks
        ]
        is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
        for part in range(distance + 1):
            split_masks = np.array(
                [_bit_mask(bits[part :: distance + 1]) for bits in unmasked_bits],
                np.uint64,
            )[mask_indexes]
            yield _build_bucket_batch(
                masks | split_masks, keys | values & split_masks, values, is_probe
            )


def _build_bucket_batch(
    masks: np.ndarray, keys: np.ndarray, values: np.ndarray, is_probe: np.ndarray | bool
):
    long_columns = [
        np.full(len(values), column, np.uint64).view(np.int64)
        for column in (masks, keys, values)
    ]
    return pa.record_batch(
        [*long_columns, np.full(len(values), is_probe)],
        [*_BUCKET_KEY, "fingerprint", "is_probe"],
    )


def _aggregate_counts(
    fingerprints: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply ``count_fn`` to each batch of fingerprints and sum the resulting fixed-shape count arrays."""

    def sum_batch_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(_as_unsigned(batch["fingerprint"])) for batch in batches),
            np.zeros(shape),
        ).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "n": counts[counts != 0]}
        )

    cell_counts = (
        fingerprints.mapInArrow(sum_batch_counts, "cell long, n double")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    return np.bincount(
        cell_counts[0].to_numpy(), cell_counts[1].to_numpy(), math.prod(shape)
    ).reshape(shape)


def _bit_moments(values: np.ndarray) -> np.ndarray:
    """Return the co-occurrence matrix of set bits, with an extra always-set bit that gives the totals."""
    bits = np.column_stack(
        [
            values[:, None] >> np.arange(FINGERPRINT_BITS, dtype=np.uint64)
            & np.uint64(1),
            np.ones(len(values)),
        ]
    )
    return bits.T @ bits


def _build_histograms(values: np.ndarray, groups: list[np.ndarray]) -> np.ndarray:
    return np.array(
        [
            np.bincount(_extract_bits(values, group), minlength=1 << _HISTOGRAM_BITS)
            for group in groups
        ]
    )


def _count_by_distance(histogram: np.ndarray, width: int, distance: int) -> np.ndarray:
    values = np.arange(len(histogram), dtype=np.uint64)[:, None]
    return np.array(
        [
            histogram[values ^ _flip_masks(range(width), d)].sum(axis=1)
            for d in range(distance + 1)
        ]
    )


def _split_bit_groups(bits: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bits, math.ceil(len(bits) / _HISTOGRAM_BITS))


def _extract_bits(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Pack the selected bits of each value into an integer."""
    return (values[:, None] >> bits & np.uint64(1)).astype(np.int64) @ (
        1 << np.arange(len(bits))
    )


def _probe_counts(width: int, distance: int) -> np.ndarray:
    """Count the ``width``-bit keys within each Hamming distance threshold of a given key."""
    return np.cumsum(
        [float(math.comb(width, num_flips)) for num_flips in range(distance + 1)]
    )


def _flip_masks(bits, num_flips: int) -> np.ndarray:
    return np.array(
        [_bit_mask(selected) for selected in combinations(bits, num_flips)], np.uint64
    )


def _bit_mask(bits) -> np.uint64:
    return np.uint64(sum(1 << int(bit) for bit in bits))


def _as_unsigned(column: pa.Array) -> np.ndarray:
    return column.to_numpy().view(np.uint64)
