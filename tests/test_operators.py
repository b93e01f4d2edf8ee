"""Test the generic operators against brute-force results on seeded random data."""

import math
import statistics
from collections import Counter
from datetime import date
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import array, col, day, desc, explode, floor, lit

from claimlake.operators.intervals import fill_missing_dates
from claimlake.operators.itemsets import frequent_itemsets
from claimlake.operators.joins import lookup_null_safe
from claimlake.operators.overlap import count_shared_groups
from claimlake.operators.ranking import (
    exact_medians,
    add_global_rank,
    percentile_position,
    values_at_positions,
)
from claimlake.session import materialize
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def grouped_values() -> dict[str | None, list[float]]:
    rng = Random(1)
    return {
        "single": [3.0],
        "ties": [rng.choice([-1.0, 0.0, 0.0, 7.0]) for _ in range(100)],
        "narrow": [1e6 + rng.randrange(50) for _ in range(301)],
        None: [float(round(rng.gauss(0, 1e4))) for _ in range(200)],
    }


def make_materialized_df(spark, groups: dict, schema: str):
    rows = [(key, member) for key, members in groups.items() for member in members]
    return materialize(spark.createDataFrame(rows, schema), "test-rows")


@pytest.mark.parametrize("descending", [False, True])
def test_values_at_positions(spark, grouped_values, descending):
    percentiles, expected = (1, 7, 50, 99, 100), []
    for key, values in grouped_values.items():
        for percentile in percentiles:
            head = sorted(values, reverse=descending)[
                : math.ceil(len(values) * percentile / 100)
            ]
            expected.append(
                (
                    key,
                    percentile,
                    len(head),
                    head[-1],
                    sum(head),
                    len(values),
                    sum(values),
                )
            )
    df = make_materialized_df(
        spark, {**grouped_values, "nulls": [None]}, "key string, amount double"
    )
    positions = {
        percentile: percentile_position(percentile) for percentile in percentiles
    }
    assert_same_rows(
        values_at_positions(df, ["key"], "amount", positions, descending), expected
    )


def test_exact_medians(spark, grouped_values):
    medians_df = exact_medians(
        make_materialized_df(spark, grouped_values, "key string, amount double"),
        ["key"],
        "amount",
    )
    assert_same_rows(
        medians_df,
        [
            (key, statistics.median(values), len(values))
            for key, values in grouped_values.items()
        ],
    )


def test_global_rank_is_consecutive_across_partitions(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ranked_df = add_global_rank(spark.range(1000), [col("id") % 3, desc("id")])
    assert_same_rows(
        ranked_df,
        enumerate(
            sorted(range(1000), key=lambda row_id: (row_id % 3, -row_id)), start=1
        ),
    )


def test_fill_missing_dates_includes_keys_with_no_rows_in_range(spark):
    rows = [
        ("a", date(2009, 1, 2), 5),
        ("a", date(2009, 1, 9), 6),
        (None, date(2008, 1, 1), 7),
    ]
    daily_df = spark.createDataFrame(rows, "key string, day date, amount long")
    filled_df = fill_missing_dates(
        daily_df, "key", "day", date(2009, 1, 1), date(2009, 1, 3)
    )
    expected = [
        ("a", 1, 0),
        ("a", 2, 5),
        ("a", 3, 0),
        (None, 1, 0),
        (None, 2, 0),
        (None, 3, 0),
    ]
    assert_same_rows(filled_df.select("key", day("day"), "amount"), expected)


def test_null_safe_lookup_matches_null_keys(spark):
    df = spark.createDataFrame([("a",), ("",), (None,)], "key string")
    lookup_df = spark.createDataFrame([("a", 1), (None, 2)], "key string, value long")
    assert_same_rows(
        lookup_null_safe(df, lookup_df, ["key"]), [("a", 1), ("", None), (None, 2)]
    )


@pytest.mark.parametrize(("min_shared", "tile"), [(3, 256), (3, 4), (1, 6), (11, 5)])
def test_shared_group_counts_are_exact_with_and_without_large_groups(
    spark, min_shared, tile
):
    rng = Random(2)
    sizes = [
        40,
        40,
        35,
        30,
        30,
        30,
        25,
        25,
        20,
        20,
        20,
        20,
        *(rng.randrange(1, 9) for _ in range(80)),
    ]
    groups = {
        group_id: rng.sample(range(40), size) for group_id, size in enumerate(sizes)
    }
    item_counts = Counter(item for items in groups.values() for item in items)
    pair_counts = Counter(
        pair for items in groups.values() for pair in combinations(sorted(items), 2)
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_shared
    ]
    assert expected
    assert_same_rows(
        count_shared_groups(
            make_materialized_df(spark, groups, "group_id long, item long"),
            min_shared,
            tile,
        ),
        expected,
    )


def test_group_containing_every_item_is_not_expanded_into_pairs(spark):
    # Enumerating the five billion pairs in group -1 is infeasible. Each item also shares two groups with one other.
    items_df = spark.range(100_000).withColumnRenamed("id", "item")
    pair_id = floor(col("item") / 2)
    memberships_df = items_df.withColumn(
        "group_id", explode(array(lit(-1), pair_id * 2, pair_id * 2 + 1))
    )
    assert_same_rows(
        count_shared_groups(memberships_df, 3).groupBy("shared").count(), [(3, 50_000)]
    )


def test_frequent_itemsets_with_one_huge_basket(spark):
    rng = Random(3)
    baskets = {
        basket_id: rng.sample(range(10), rng.randrange(1, 7)) for basket_id in range(60)
    }
    itemset_batches = (
        combinations(sorted(items), size)
        for items in baskets.values()
        for size in range(1, 7)
    )
    support_counts = Counter(itemset for batch in itemset_batches for itemset in batch)
    basket_items_df = make_materialized_df(
        spark, {**baskets, -1: range(5000)}, "basket_id long, item long"
    )
    expected = [
        (list(itemset), count + 1)
        for itemset, count in support_counts.items()
        if count + 1 >= 4
    ]
    assert_same_rows(frequent_itemsets(basket_items_df, 4), expected)
