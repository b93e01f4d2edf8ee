"""Audit WARC file replicas using Merkle trees.

One tree is built per file and replica. A leaf hashes, in order, the records that start in one offset range, and an
internal node hashes its children in order. Comparison starts at the roots and descends only into mismatched nodes, so
its cost is proportional to the amount of corruption. Leaf ranges and node fan-out are both bounded.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    map_from_entries,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from claimlake.llm.frames import store
from claimlake.llm.warc import hash_records
from claimlake.operators.joins import lookup

LEAF_BYTES = 1 << 16
FAN_OUT = 32

_NODE_KEY = ["file", "node"]


class MerkleTrees(NamedTuple):
    """Materialized trees. ``levels`` run from leaves to roots, with ``replica``, ``file``, ``node`` and ``hash``."""

    records: DataFrame
    levels: list[DataFrame]
    leaf_bytes: int
    fan_out: int


class AuditResult(NamedTuple):
    """Audit output. ``roots`` has the ``root`` hash per ``replica`` and ``file``, and whether replicas ``agree``."""

    roots: DataFrame
    findings: DataFrame


def audit_replicas(
    archives: DataFrame,
    replicas: Sequence[str],
    leaf_bytes: int = LEAF_BYTES,
    fan_out: int = FAN_OUT,
) -> AuditResult:
    """Compare the given ``replicas`` of the files in ``archives``, as returned by ``warc.list_archives``.

    The expected record at each offset is chosen by majority vote, with ties broken by the order of ``replicas``. Each
    finding has ``file``, ``offset``, ``replica``, ``record_id``, ``length``, ``expected_sha256``, ``found_sha256``
    and one of these ``fault`` values:

    * ``altered``: a different record starts at the offset;
    * ``missing``: no record starts at the offset, for example because the file is truncated, empty or absent;
    * ``moved``: the expected record is intact at another offset, as happens when an earlier record changes length;
    * ``unexpected``: an extra record starts at an offset where the other replicas have none.

    Rows of ``archives`` with a null or an unlisted replica are skipped. Duplicate rows count once, extra columns are
    ignored, and empty input gives empty output. Records are hashed in full regardless of length.
    """
    replicas = list(dict.fromkeys(replicas))
    trees = build_trees(
        hash_records(archives.filter(col("replica").isin(replicas))),
        leaf_bytes,
        fan_out,
    )
    mismatches = find_mismatched_nodes(trees, len(replicas))
    roots = lookup(
        trees.levels[-1], mismatches[-1].withColumn("differs", lit(True)), _NODE_KEY
    )
    roots = roots.select(
        "replica", "file", col("hash").alias("root"), isnull("differs").alias("agree")
    )
    candidates = lookup(
        trees.records.withColumn("node", _parent_index("offset", leaf_bytes)),
        mismatches[0],
        _NODE_KEY,
        "semi",
    )
    return AuditResult(roots, _classify_mismatches(candidates, replicas))


def build_trees(
    records: DataFrame, leaf_bytes: int = LEAF_BYTES, fan_out: int = FAN_OUT
) -> MerkleTrees:
    """Build Merkle trees from the output of ``warc.hash_records``.

    A node whose only child has index 0 inherits that child's hash, so a file's root does not depend on other files.
    """
    records = store(records, "warc-records")
    entry = concat_ws(":", "offset", "length", F.hex("digest"))
    leaves = records.groupBy(
        "replica", "file", _parent_index("offset", leaf_bytes).alias("node")
    )
    levels = [
        store(
            leaves.agg(_hash_in_order("records", "offset", entry).alias("hash")),
            "merkle-leaves",
        )
    ]
    last_node = levels[0].agg(F.max("node")).first()[0] or 0
    while last_node:
        children = levels[-1].select(
            "replica", "file", "hash", col("node").alias("child")
        )
        combined_hash = _hash_in_order("nodes", "child", col("hash"))
        node_hash = (
            when(F.max("child") == 0, F.max("hash"))
            .otherwise(combined_hash)
            .alias("hash")
        )
        nodes = children.groupBy(
            "replica", "file", _parent_index("child", fan_out).alias("node")
        ).agg(node_hash)
        levels.append(store(nodes, "merkle-nodes"))
        last_node //= fan_out
    return MerkleTrees(records, levels, leaf_bytes, fan_out)


def find_mismatched_nodes(trees: MerkleTrees, replica_count: int) -> list[DataFrame]:
    """Compare the trees top-down and materialize each level's mismatched (``file``, ``node``), listed leaves first."""
    mismatches = []
    for nodes in reversed(trees.levels):
        if mismatches:
            parents = mismatches[0].toDF("file", "parent")
            nodes = lookup(
                nodes.withColumn("parent", _parent_index("node", trees.fan_out)),
                parents,
                parents.columns,
                "semi",
            )
        is_mismatch = (F.min("hash") != F.max("hash")) | (count("*") < replica_count)
        compared_df = nodes.groupBy(*_NODE_KEY).agg(is_mismatch.alias("differs"))
        mismatches.insert(
            0,
            store(compared_df.filter("differs").select(*_NODE_KEY), "differing-nodes"),
        )
    return mismatches


def _parent_index(position_col: str, width: int) -> Column:
    return expr(f"`{position_col}` div {int(width)}")


def _hash_in_order(prefix: str, position_col: str, entry: Column) -> Column:
    entries = sort_array(collect_list(struct(position_col, entry.alias("entry"))))[
        "entry"
    ]
    return sha2(concat_ws(" ", lit(prefix), entries), 256)


def _classify_mismatches(records: DataFrame, replicas: list[str]) -> DataFrame:
    """Choose the expected record at each offset by majority vote, and classify the replicas that differ from it."""
    replica_map = map_from_entries(
        collect_list(struct("replica", struct("digest", "length", "record_id")))
    )
    offsets = records.groupBy("file", "offset").agg(replica_map.alias("held"))
    candidates = array(*(try_element_at("held", lit(replica)) for replica in replicas))

    def score_candidate(candidate: Column, replica_idx: Column) -> Column:
        votes = size(
            F.filter(
                candidates,
                lambda other: other["digest"].eqNullSafe(candidate["digest"]),
            )
        )
        return struct(votes, -replica_idx, candidate.alias("record"))

    vote_df = offsets.withColumn(
        "expected", array_max(transform(candidates, score_candidate))["record"]
    )
    vote_df = vote_df.withColumn("replica", explode(lit(replicas)))
    vote_df = vote_df.select(
        "file",
        "offset",
        "replica",
        "expected",
        try_element_at("held", "replica").alias("found"),
    )
    mismatches = store(
        vote_df.filter(~col("found.digest").eqNullSafe(col("expected.digest"))),
        "differing-records",
    )

    # A record has moved if it is missing at one offset and unexpected at another in the same replica.
    digests = (
        mismatches.select("file", "replica", col(f"{side}.digest").alias("key"))
        for side in ("expected", "found")
    )
    moved_df = DataFrame.intersect(*digests)
    for side in ("expected", "found"):
        keyed_df = mismatches.withColumn(
            "key",
            coalesce(f"{side}.digest", col("offset").cast("string").cast("binary")),
        )
        mismatches = lookup(
            keyed_df, moved_df.withColumn(f"{side}_moved", lit(True)), moved_df.columns
        )
    is_unknown_record = isnotnull("found") & isnull("found_moved")
    fault = (
        when(
            is_unknown_record,
            when(isnull("expected"), "unexpected").otherwise("altered"),
        )
        .when(col("expected_moved"), "moved")
        .when(isnotnull("expected"), "missing")
    )
    record_cols = (
        coalesce(f"expected.{name}", f"found.{name}").alias(name)
        for name in ("record_id", "length")
    )
    hash_cols = (
        lower(F.hex(f"{side}.digest")).alias(f"{side}_sha256")
        for side in ("expected", "found")
    )
    return mismatches.select(
        "file", "offset", "replica", fault.alias("fault"), *record_cols, *hash_cols
    ).dropna(subset="fault")
