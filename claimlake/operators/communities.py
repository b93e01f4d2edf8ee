"""Modularity-based community detection on a weighted, undirected graph.

Initial communities are formed by connecting each node to its most similar neighbour. Smaller communities are then
merged into larger ones in parallel for as long as modularity improves. Results are deterministic: every choice is a
maximum with a fixed tie-break, computed from integer sums.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, struct, xxhash64

from claimlake.operators.components import (
    symmetrize_edges,
    compute_component_labels,
    apply_label_merges,
    relabel_by_min_node,
    relabel_edges,
)
from claimlake.operators.joins import lookup
from claimlake.session import materialize


def find_communities(edges: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Return each ``node`` with its community's minimum node ID (``label``) and ``size``.

    ``edges`` has columns ``a``, ``b``, an integer ``weight`` and ``similarity``, and should be materialized. Merging
    stops when the remaining positive modularity gains sum to at most ``tolerance``. At that point no coarser partition,
    such as the connected components, can improve modularity by more than the tolerance.
    """
    most_similar = F.min(struct(-col("similarity"), "neighbour"))["neighbour"]
    nearest_neighbours = (
        symmetrize_edges(edges).groupBy("node").agg(most_similar).toDF("a", "b")
    )
    # Labels are used to break ties, so they must not depend on which task processed a community first.
    initial_labels = relabel_by_min_node(
        compute_component_labels(materialize(nearest_neighbours, "closest"))
    )
    labels = merges = materialize(initial_labels.drop("size"), "starting-groups")
    total_weight = edges.agg(F.sum("weight")).first()[0]
    graph = edges.select("a", "b", "weight")
    while total_weight:
        graph = (
            relabel_edges(graph, merges)
            .groupBy("a", "b")
            .agg(F.sum("weight").alias("weight"))
        )
        graph = materialize(graph, "communities")
        candidates = materialize(_find_merge_candidates(graph, total_weight), "wishes")
        if (candidates.agg(F.sum("all_gains")).first()[0] or 0) <= tolerance:
            break
        merges = materialize(_select_safe_merges(candidates, total_weight), "moves")
        labels = materialize(apply_label_merges(labels, merges), "labels")
    return relabel_by_min_node(labels)


def _find_merge_candidates(graph: DataFrame, total_weight: int) -> DataFrame:
    """Find each community's best larger merge target (``host``) and the modularity gain, if positive.

    A community's ``volume`` is the sum of its nodes' weighted degrees.
    """
    volumes = (
        symmetrize_edges(graph).groupBy("node").agg(F.sum("weight").alias("volume"))
    )
    pairs = lookup(
        symmetrize_edges(graph.filter(col("a") != col("b"))), volumes, "node"
    )
    pairs = lookup(pairs, volumes.toDF("neighbour", "host_volume"), "neighbour")
    is_smaller = array("volume", xxhash64("node")) < array(
        "host_volume", xxhash64("neighbour")
    )
    expected_share = (
        (col("volume") / total_weight) * (col("host_volume") / total_weight) / 2
    )
    return (
        pairs.withColumn("gain", col("weight") / total_weight - expected_share)
        .filter(is_smaller & (col("gain") > 0))
        .groupBy("node", "volume")
        .agg(
            F.max(struct("gain", "neighbour"))["neighbour"].alias("host"),
            F.max("gain").alias("gain"),
            F.sum("gain").alias("all_gains"),
        )
    )


def _select_safe_merges(candidates: DataFrame, total_weight: int) -> DataFrame:
    """Select candidate merges that are guaranteed to increase modularity when applied together.

    A merge target is never also a merge source. Merging two sources into the same target incurs a modularity penalty,
    so a source is accepted only if its gain exceeds its half of the penalties with all other sources of that target.
    For each target, the source whose gain can offset the most volume is always accepted.
    """
    targets = candidates.select(col("host").alias("node")).distinct()
    volume_limit = col("volume") + col("gain") * (2.0 * total_weight) ** 2 / col(
        "volume"
    )
    sources = candidates.join(targets, "node", "left_anti").withColumn(
        "bearable_volume", volume_limit
    )
    target_stats = sources.groupBy("host").agg(
        F.sum("volume").alias("guest_volume"),
        F.max(struct("bearable_volume", "node"))["node"].alias("best_guest"),
    )
    is_accepted = (col("bearable_volume") > col("guest_volume")) | (
        col("node") == col("best_guest")
    )
    return (
        lookup(sources, target_stats, "host")
        .filter(is_accepted)
        .select("node", col("host").alias("label"))
    )
