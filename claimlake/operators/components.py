"""Connected components by randomised contraction (Bögeholz, Brand and Todor, *In-database connected component
analysis*, 2020).

Each node merges into the node with the smallest hash among those that any task finds it connected to, including itself
and its neighbours. This shrinks the graph by a constant factor in expectation regardless of topology, so even a long
chain takes a logarithmic number of iterations, and fewer when each task holds more of the graph. High-degree nodes are
handled only through aggregations and lookups.

Edges are undirected rows of 64-bit IDs ``a`` and ``b``. A labels DataFrame has one row per ``node`` with its ``label``.
"""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import count, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from claimlake.functions import explode_rows, record
from claimlake.operators.joins import lookup
from claimlake.session import materialize

# Number of Arrow batches a task processes at once: two million edges at Spark's default batch size.
BATCHES_PER_CHUNK = 200

# Pickle the two executor-side functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its component's minimum node ID (``label``) and ``size``.

    ``edges`` is read twice, so it should be materialized.
    """
    return relabel_by_min_node(compute_component_labels(edges))


def compute_component_labels(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in ``edges`` a ``label`` unique to its component. The result is materialized."""
    edges, contractions = edges.select("a", "b"), []
    for salt in count():
        contractions.append(
            materialize(_compute_contraction(edges, salt), "contraction")
        )
        remaining_edges = relabel_edges(edges, contractions[-1]).where(
            col("a") != col("b")
        )
        edges = materialize(remaining_edges.distinct(), "links")
        if edges.isEmpty():
            break

    # Compose in reverse, starting from the smallest contraction, so each is processed only once.
    *earlier_contractions, labels = contractions
    for contraction in reversed(earlier_contractions):
        labels = apply_label_merges(contraction, labels)
    return materialize(labels, "components") if earlier_contractions else labels


def _compute_contraction(edges: DataFrame, salt: int) -> DataFrame:
    """Map each node to its merge target. Each iteration has its own salt, so no ID ordering is worst-case for all."""
    local_labels = edges.mapInArrow(
        partial(_label_local_components, salt=salt), "node long, label long, hash long"
    )
    return local_labels.groupBy("node").agg(min_by("label", "hash").alias("label"))


def _label_local_components(
    batches: Iterator[pa.RecordBatch], salt: int
) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-hash node reachable within each chunk of a partition's edges."""
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        endpoints = np.concatenate(
            [batch[column].to_numpy() for column in ("a", "b") for batch in chunk]
        )
        # The hash is one-to-one, so indexing the unique hashes also indexes the nodes.
        endpoint_hashes = pd.util.hash_array(endpoints ^ salt).view(np.int64)
        hashes, first_indices, node_indices = np.unique(
            endpoint_hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = _find_min_connected_nodes(node_indices.reshape(2, -1), len(hashes))
        yield pa.record_batch(
            {"node": nodes, "label": nodes[roots], "hash": hashes[roots]}
        )


def _find_min_connected_nodes(edges: np.ndarray, node_count: int) -> np.ndarray:
    """Return the minimum node index in each node's component. Each column of ``edges`` is a pair of node indices."""
    parents = np.arange(node_count)
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parents


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions as ``node`` and ``neighbour``, preserving its other columns."""
    endpoints = explode_rows(
        [record(node="a", neighbour="b"), record(node="b", neighbour="a")]
    )
    return edges.select(endpoints, "*").drop("a", "b")


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace edge endpoints with their labels, ordered so that ``a <= b``. Unlabelled nodes keep their own ID."""
    labelled = lookup(
        lookup(edges, labels.toDF("a", "label_a"), "a"),
        labels.toDF("b", "label_b"),
        "b",
    )
    endpoints = coalesce("label_a", "a"), coalesce("label_b", "b")
    return labelled.withColumns(
        {"a": least(*endpoints), "b": greatest(*endpoints)}
    ).select(edges.columns)


def apply_label_merges(labels: DataFrame, merges: DataFrame) -> DataFrame:
    """Remap ``labels`` using the ``node`` to ``label`` mapping in ``merges``. Unmatched labels are unchanged."""
    merged = lookup(labels, merges.toDF("label", "merged_into"), "label")
    return merged.select("node", coalesce("merged_into", "label").alias("label"))


def relabel_by_min_node(labels: DataFrame) -> DataFrame:
    """Relabel each group with its minimum ``node`` and add the group ``size``. ``labels`` should be materialized."""
    group_stats = labels.groupBy("label").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    return lookup(labels, group_stats, "label").select(
        "node", col("smallest").alias("label"), "size"
    )
