"""Co-occurrence counts for item pairs, such as patients shared by two providers or patients with two diagnoses.

Enumerating the pairs of every group is quadratic in the largest group's size. This operator is exact and avoids that:

* Items in too few groups to reach the threshold are dropped first.
* Only groups of at most ``tile`` remaining items are paired directly, at a bounded cost per row.
* Among the larger groups, each item defers its largest, up to one fewer than the threshold (the prefix filter of
  Bayardo, Ma and Srikant, *Scaling Up All Pairs Similarity Search*, 2007). A pair that reaches the threshold must share
  a group that neither item deferred, so it is still found. Deferred groups are then looked up for the candidate
  pairs only, and a group that contains every item generates no pairs at all.
* The remainder of each large group is split into tiles of bounded size, which are distributed across the cluster.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from claimlake.functions import explode_rows, record
from claimlake.operators.joins import lookup, spread, union_all
from claimlake.operators.ranking import top_n_per_key
from claimlake.session import materialize

TILE_SIZE = 256

# Bounds the lookups per candidate pair. Deferring fewer groups still gives exact results.
MAX_DEFERRED_GROUPS = 8

PAIR_COLUMNS = ["item_a", "item_b"]


def count_shared_groups(
    memberships: DataFrame, min_shared: int, tile: int = TILE_SIZE
) -> DataFrame:
    """Return all item pairs with at least ``min_shared`` groups in common.

    ``memberships`` must hold distinct, non-null (``group_id``, ``item``) rows. It is read repeatedly, so materialize it.
    The result has ``item_a`` < ``item_b``, the ``shared`` count, and per-item group counts ``groups_a`` and ``groups_b``.
    """
    items, eligible, large_groups = _filter_eligible_items(
        memberships, min_shared, tile
    )
    pairs = _generate_small_group_pairs(
        lookup(eligible, large_groups, "group_id", "left_anti")
    )
    if large_groups.isEmpty():
        counts = pairs.groupBy(PAIR_COLUMNS).agg(count("*").alias("shared"))
    else:
        large_group_members = materialize(
            lookup(eligible, large_groups, "group_id", "inner"), "crowded"
        )
        counts = _count_pairs_with_large_groups(
            pairs, large_group_members, min_shared, tile
        )

    result = counts.filter(col("shared") >= min_shared)
    result = lookup(result, items.toDF("item_a", "groups_a"), "item_a")
    result = lookup(result, items.toDF("item_b", "groups_b"), "item_b")
    return result.select(*PAIR_COLUMNS, "shared", "groups_a", "groups_b")


def find_connecting_pairs(
    memberships: DataFrame, min_shared: int, tile: int = TILE_SIZE
) -> DataFrame:
    """Return a subset of the ``count_shared_groups`` pairs with the same connected components. May contain duplicates.

    Items with an identical set of at least ``min_shared`` large groups form a clique. Each is paired only with the
    smallest item, which represents the clique when large groups are compared.
    """
    _, eligible, large_groups = _filter_eligible_items(memberships, min_shared, tile)
    small_group_pairs = _generate_small_group_pairs(
        lookup(eligible, large_groups, "group_id", "left_anti")
    )
    small_group_pairs = small_group_pairs.groupBy(PAIR_COLUMNS).agg(
        count("*").alias("shared")
    )
    if large_groups.isEmpty():
        return small_group_pairs.filter(col("shared") >= min_shared).select(
            PAIR_COLUMNS
        )

    large_group_members = materialize(
        lookup(eligible, large_groups, "group_id", "left_semi"), "crowded"
    )
    # Two sums of 64-bit hashes fingerprint a set of groups without collecting it.
    hash_sums = (
        F.sum(xxhash64(lit(seed), "group_id").cast("decimal(20)")).alias(f"sum_{seed}")
        for seed in (0, 1)
    )
    fingerprints = materialize(
        large_group_members.groupBy("item").agg(count("*").alias("crowds"), *hash_sums),
        "crowd-profiles",
    )
    clique_items = fingerprints.filter(col("crowds") >= min_shared)
    fingerprint_cols = ["crowds", "sum_0", "sum_1"]
    representatives = materialize(
        clique_items.groupBy(fingerprint_cols).agg(F.min("item").alias("leader")),
        "crowd-leaders",
    )
    clique_pairs = (
        lookup(clique_items, representatives, fingerprint_cols)
        .filter("leader < item")
        .select("leader", "item")
        .toDF(*PAIR_COLUMNS)
    )
    representative_memberships = lookup(
        large_group_members,
        representatives.select("leader").toDF("item"),
        "item",
        "left_semi",
    )
    representative_pairs = count_shared_groups(
        materialize(representative_memberships, "crowded-leaders"), min_shared, tile
    ).select(PAIR_COLUMNS)
    qualifying_pairs = _add_large_group_counts(
        materialize(small_group_pairs, "small-pairs"),
        large_group_members,
        fingerprints,
        min_shared,
    )
    return union_all([clique_pairs, representative_pairs, qualifying_pairs])


def _add_large_group_counts(
    small_group_pairs: DataFrame,
    large_group_members: DataFrame,
    fingerprints: DataFrame,
    min_shared: int,
) -> DataFrame:
    """Return the small-group pairs that reach ``min_shared``, counting their shared large groups where needed."""
    below_threshold = small_group_pairs.filter(col("shared") < min_shared)
    for side in "ab":
        counts = fingerprints.select("item", "crowds").toDF(
            f"item_{side}", f"crowds_{side}"
        )
        below_threshold = lookup(below_threshold, counts, f"item_{side}", "inner")
    # Start from the item with fewer large groups and check whether its partner belongs to each.
    orientations = record(item="item_a", partner="item_b"), record(
        item="item_b", partner="item_a"
    )
    below_threshold = below_threshold.select(
        *PAIR_COLUMNS,
        when(col("crowds_a") <= col("crowds_b"), orientations[0])
        .otherwise(orientations[1])
        .alias("end"),
    )
    candidate_groups = lookup(
        below_threshold.select(*PAIR_COLUMNS, "end.*"),
        large_group_members,
        "item",
        "inner",
    )
    common_groups = lookup(
        candidate_groups,
        large_group_members.withColumnRenamed("item", "partner"),
        ["partner", "group_id"],
        "left_semi",
    )
    grouped_pairs = small_group_pairs.unionByName(
        common_groups.select(*PAIR_COLUMNS, lit(1).alias("shared"))
    ).groupBy(PAIR_COLUMNS)
    return (
        grouped_pairs.agg(F.sum("shared").alias("shared"))
        .filter(col("shared") >= min_shared)
        .select(PAIR_COLUMNS)
    )


def _filter_eligible_items(
    memberships: DataFrame, min_shared: int, tile: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the items in at least ``min_shared`` groups, their memberships, and groups with ``crowd_size`` > ``tile``."""
    items = memberships.groupBy("item").agg(count("*").alias("groups"))
    items = materialize(items.filter(col("groups") >= min_shared), "items")
    eligible = lookup(memberships, items, "item", "left_semi")
    group_sizes = eligible.groupBy("group_id").agg(count("*").alias("crowd_size"))
    return (
        items,
        eligible,
        materialize(group_sizes.filter(col("crowd_size") > tile), "crowds"),
    )


def _generate_small_group_pairs(members: DataFrame) -> DataFrame:
    later_items = F.slice("items", col("offset") + 2, size("items"))
    return (
        spread(members, "group_id")
        .groupBy("group_id")
        .agg(sort_array(collect_list("item")).alias("items"))
        .select("items", posexplode("items").alias("offset", "item_a"))
        .select("item_a", explode(later_items).alias("item_b"))
    )


def _count_pairs_with_large_groups(
    small_group_pairs: DataFrame,
    large_group_members: DataFrame,
    min_shared: int,
    tile: int,
) -> DataFrame:
    """Return exact counts for the candidate pairs that can reach ``min_shared``, pruning all others."""
    num_deferred = min(min_shared - 1, MAX_DEFERRED_GROUPS)
    largest_groups = top_n_per_key(
        large_group_members, ["item"], [desc("crowd_size"), "group_id"], num_deferred
    )
    deferred = materialize(largest_groups.select("item", "group_id"), "set-aside")

    pairs = small_group_pairs.unionByName(
        _generate_tiled_pairs(
            large_group_members.join(deferred, ["item", "group_id"], "left_anti"), tile
        )
    )
    # All items rank groups in the same order, so at most ``num_deferred`` of a pair's shared groups are still uncounted.
    partial_counts = pairs.groupBy(PAIR_COLUMNS).agg(count("*").alias("shared"))
    candidates = materialize(
        partial_counts.filter(col("shared") + num_deferred >= min_shared), "candidates"
    )

    orientations = explode_rows(
        [
            record(item="item_a", partner="item_b"),
            record(item="item_b", partner="item_a"),
        ]
    )
    deferred_by_either = lookup(
        candidates.select(*PAIR_COLUMNS, orientations), deferred, "item", "inner"
    )
    deferred_counts = (
        lookup(
            deferred_by_either,
            large_group_members.withColumnRenamed("item", "partner"),
            ["partner", "group_id"],
            "left_semi",
        )
        .groupBy(PAIR_COLUMNS)
        .agg(count_distinct("group_id").alias("shared"))
    )
    return (
        candidates.unionByName(deferred_counts)
        .groupBy(PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
    )


def _generate_tiled_pairs(members: DataFrame, tile: int) -> DataFrame:
    """Generate each group's item pairs from blocks of about ``tile`` items, distributing block pairs across tasks."""
    block_counts = members.groupBy("group_id").agg(
        ceil(count("*") / tile).alias("blocks")
    )
    blocks = (
        lookup(members, block_counts, "group_id")
        .withColumn("block", pmod(xxhash64("item"), "blocks"))
        .repartition("group_id", "block")
        .groupBy("group_id", "block", "blocks")
        .agg(collect_list("item").alias("items"))
    )
    block, items = col("block"), col("items")
    high_block_ids = sequence(block, col("blocks") - 1)
    low_block_ids = sequence(lit(0), block)
    lower = blocks.select(
        "group_id",
        block.alias("low"),
        explode(high_block_ids).alias("high"),
        items.alias("xs"),
    )
    upper = blocks.select(
        "group_id",
        explode(low_block_ids).alias("low"),
        block.alias("high"),
        items.alias("ys"),
    )
    tile_key = ["group_id", "low", "high"]
    return (
        spread(lower, *tile_key)
        .join(spread(upper, *tile_key).hint("merge"), tile_key)
        .withColumn("x", explode("xs"))
        .withColumn("y", explode("ys"))
        .filter((col("low") < col("high")) | (col("x") < col("y")))
        .select(least("x", "y").alias("item_a"), greatest("x", "y").alias("item_b"))
    )
