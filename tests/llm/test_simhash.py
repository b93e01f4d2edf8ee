from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from claimlake.llm.hamming import (
    allocate_thresholds,
    choose_thresholds,
    find_near_pairs,
    plan_partitions,
)
from claimlake.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
)


def make_fingerprints_df(spark, fingerprints: np.ndarray):
    return spark.createDataFrame(
        pa.table({"fingerprint": fingerprints.view(np.int64)})
    ).coalesce(2)


@pytest.mark.parametrize(("shingle_words", "distance"), [(3, 2), (5, 6)])
def test_groups_match_brute_force_on_edge_cases(spark, shingle_words, distance):
    rows = make_edge_case_documents()
    groups = find_near_duplicate_groups(
        make_documents_df(spark, rows), shingle_words, distance
    ).collect()
    expected = brute_force.simhash_groups(rows, shingle_words, distance)
    assert_same_rows(
        [(doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in groups],
        expected,
    )
    assert len({fingerprint for _, fingerprint, group in expected if group == 7}) > 1


def test_keeps_exactly_one_row_per_group(spark):
    rows = make_edge_case_documents()
    deduped_df = drop_near_duplicates(make_documents_df(spark, rows))
    groups = zip(rows, brute_force.simhash_groups(rows))
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        {row for row, (doc_id, _, group) in groups if doc_id == group},
    )
    assert_columns_preserved(deduped_df)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("distance", "largest_bucket"), [(0, 512), (1, 512), (2, 40), (3, 512)]
)
def test_finds_all_near_pairs_in_dense_cluster(spark, distance, largest_bucket):
    rng = np.random.default_rng(distance)
    flip_masks = np.uint64(1) << rng.integers(0, 64, (900, 4)).astype(np.uint64)
    cluster = np.bitwise_xor.reduce(
        flip_masks * (rng.random((900, 4)) < 0.6), axis=1
    ) ^ np.uint64(2**63 + 12345)
    fingerprints = np.unique(
        np.concatenate([cluster, rng.integers(0, 2**64, 1200, np.uint64)])
    )
    signed = fingerprints.view(np.int64)
    is_near_pair = (
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance
    ) & (signed[:, None] < signed)
    assert_same_rows(
        find_near_pairs(
            make_fingerprints_df(spark, fingerprints), distance, largest_bucket
        ),
        signed[np.argwhere(is_near_pair)].tolist(),
    )


def test_threshold_allocation_is_valid_and_minimizes_cost():
    costs = np.random.default_rng(1).exponential(size=(3, 4, 50)).cumsum(axis=1)
    thresholds, total_costs = allocate_thresholds(costs)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for query in range(50):
        allocation_costs = {
            allocation: sum(
                costs[i, threshold, query]
                for i, threshold in enumerate(allocation)
                if threshold >= 0
            )
            for allocation in valid_allocations
        }
        assert (
            allocation_costs[tuple(thresholds[:, query])]
            == pytest.approx(min(allocation_costs.values()))
            == total_costs[query]
        )


def test_correlated_bits_share_a_partition_that_is_not_probed(spark):
    rng = np.random.default_rng(2)
    correlated_mask = np.uint64(sum(1 << bit for bit in range(0, 64, 3)))
    fingerprints = rng.integers(
        0, 2**64, 5000, np.uint64
    ) & ~correlated_mask | correlated_mask * rng.integers(0, 2, 5000, np.uint64)
    partitions = plan_partitions(make_fingerprints_df(spark, fingerprints), 2)
    assert sorted(partitions[0].bits) == list(range(0, 64, 3))
    thresholds = choose_thresholds(fingerprints, partitions, 2)
    assert (thresholds[0] == -1).all() and (
        thresholds.sum(axis=0) == 2 - len(partitions) + 1
    ).all()
