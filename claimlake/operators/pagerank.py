"""Weighted PageRank with a fixed number of iterations and support for dense edge bundles.

Scores propagate along materialized *flows* between integer indices (the ``place`` column), with one join and one
aggregation per hop. Each node has an index, as do two kinds of virtual node:

* A *bundle* connects each sender to each receiver with weight 1, excluding self-loops. Its edges are never
  enumerated: one hop sums the senders' scores at the bundle's index and the next sends the sum to every receiver,
  at a cost linear in the bundle's size.
* Dangling nodes (no outgoing edges) distribute their score evenly over all nodes. To avoid a separate job per iteration
  for that sum, every flow into a dangling node also goes to the *dangling pool*, which flows to every node.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    try_divide,
)

from claimlake.operators.joins import lookup, union_all, union_allow_missing_columns
from claimlake.session import materialize

HOPS_PER_JOB = 5

# Node indices are non-negative, and bundle indices are below this one.
DANGLING_POOL_ID = -1


@dataclass(frozen=True)
class Bundles:
    """Senders and receivers of all bundles, each as materialized, distinct (``bundle``, ``node``) rows."""

    senders: DataFrame
    receivers: DataFrame


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    bundles: Bundles | None = None,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Return each ``node`` with its ``weight_in``, ``weight_out`` and PageRank ``score``, starting from uniform scores.

    ``nodes`` must list every node at least once. ``edges`` holds ``source``, ``target`` and ``weight``; it is read
    more than once, so it should be materialized.
    """
    members = (
        materialize(_build_bundle_members(bundles), "bundle-members")
        if bundles
        else None
    )
    if members is not None:
        edges = edges.unionByName(_cancel_self_links(members))
    indexed_nodes = materialize(_index_nodes(nodes, edges, members), "node-places")
    uniform_score = 1 / max(indexed_nodes.count(), 1)

    node_inflows = [
        _build_edge_flows(edges, indexed_nodes, damping),
        indexed_nodes.select(
            "node",
            *_flow_columns(
                DANGLING_POOL_ID,
                share=damping * uniform_score,
                base=(1 - damping) * uniform_score,
            ),
        ),
    ]
    hops = []
    if members is not None:
        hops.append(materialize(_build_bundle_inflows(members, indexed_nodes), "flows"))
        node_inflows.append(
            members.filter("receives").select(
                "node", *_flow_columns(col("bundle_place"), share=damping)
            )
        )
    hops.append(
        materialize(
            _index_flow_targets(union_all(node_inflows), indexed_nodes), "flows"
        )
    )

    initial_sources = indexed_nodes.select(_explode_target_indices().alias("source"))
    scores = initial_sources.groupBy("source").agg(
        (count("*") * uniform_score).alias("score")
    )
    # Without dangling nodes nothing flows into the pool, so its score is null.
    updated_score = expr("sum(share * coalesce(score, 0) + base) AS score")
    for hop_number, flows in enumerate(hops * iterations, start=1):
        scores = (
            lookup(flows, scores, "source")
            .groupBy("target")
            .agg(updated_score)
            .toDF("source", "score")
        )
        # Within one job the flows are shuffled at most once.
        if hop_number % HOPS_PER_JOB == 0:
            scores = materialize(scores, "scores")
    return indexed_nodes.join(
        scores.withColumnRenamed("source", "place"), "place"
    ).drop("place")


def _build_bundle_members(bundles: Bundles) -> DataFrame:
    """Return a row per bundle and node with ``sends``/``receives`` flags, the bundle index and sender/receiver counts."""
    sides = [
        bundles.senders.withColumn("sends", lit(True)),
        bundles.receivers.withColumn("receives", lit(True)),
    ]
    roles = union_allow_missing_columns(sides).fillna(False)
    sizes = roles.groupBy("bundle").agg(
        count_if("sends").alias("senders"), count_if("receives").alias("receivers")
    )
    indexed_bundles = materialize(
        sizes.withColumn(
            "bundle_place", DANGLING_POOL_ID - 1 - monotonically_increasing_id()
        ),
        "bundles",
    )
    members = roles.groupBy("bundle", "node").agg(
        *(bool_or(role).alias(role) for role in ("sends", "receives"))
    )
    return lookup(members, indexed_bundles, "bundle").drop("bundle")


def _cancel_self_links(members: DataFrame) -> DataFrame:
    """Return negative-weight edges that cancel the self-loops of nodes that both send and receive in a bundle."""
    self_loop_counts = members.filter("sends AND receives").groupBy("node").count()
    return self_loop_counts.select("node", "node", -col("count")).toDF(
        "source", "target", "weight"
    )


def _index_nodes(
    nodes: DataFrame, edges: DataFrame, members: DataFrame | None
) -> DataFrame:
    dfs = [
        nodes.select("node"),
        edges.select("target", "weight").toDF("node", "weight_in"),
        edges.select("source", "weight").toDF("node", "weight_out"),
    ]
    if members is not None:
        weight_exprs = (
            "if(receives, senders, 0) AS weight_in",
            "if(sends, receivers, 0) AS weight_out",
        )
        dfs.append(members.selectExpr("node", *weight_exprs))
    weight_sums = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("weight_in", "weight_out")
    )
    return (
        union_allow_missing_columns(dfs)
        .groupBy("node")
        .agg(*weight_sums)
        .withColumn("place", monotonically_increasing_id())
    )


def _flow_columns(
    source: Column | int, share: Column | float, base: float = 0.0
) -> list[Column]:
    """Return the columns of a flow, which contributes ``share`` times the score at index ``source``, plus ``base``."""
    return [
        lit(source).cast("long").alias("source"),
        lit(share).alias("share"),
        lit(base).alias("base"),
    ]


def _build_edge_flows(
    edges: DataFrame, indexed_nodes: DataFrame, damping: float
) -> DataFrame:
    share = damping * coalesce(try_divide("weight", "weight_out"), lit(0.0))
    indexed_edges = lookup(
        edges.withColumnRenamed("source", "node"), indexed_nodes, "node"
    )
    return indexed_edges.select(
        col("target").alias("node"), *_flow_columns(col("place"), share)
    )


def _build_bundle_inflows(members: DataFrame, indexed_nodes: DataFrame) -> DataFrame:
    """Build the flows from senders into bundles, plus identity flows that preserve node and pool scores in that hop."""
    senders = lookup(members.filter("sends"), indexed_nodes, "node").filter(
        col("weight_out") > 0
    )
    identity_targets = indexed_nodes.select(
        _explode_target_indices().alias("target")
    ).distinct()
    return union_all(
        [
            senders.select(
                col("bundle_place").alias("target"),
                *_flow_columns(col("place"), 1 / col("weight_out")),
            ),
            identity_targets.select("target", *_flow_columns(col("target"), share=1.0)),
        ]
    )


def _index_flow_targets(node_inflows: DataFrame, indexed_nodes: DataFrame) -> DataFrame:
    return lookup(node_inflows, indexed_nodes, "node").select(
        _explode_target_indices().alias("target"), "source", "share", "base"
    )


def _explode_target_indices() -> Column:
    """Emit one row for the node's own index, and another for the pool if the node is dangling."""
    return expr(
        f"explode_outer(if(weight_out = 0, array(place, {DANGLING_POOL_ID}), array(place)))"
    )
