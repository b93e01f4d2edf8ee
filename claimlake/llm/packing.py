"""Pack examples into training sequences under three simultaneous limits, using the dot-product heuristic for vector bin
packing (Panigrahy, Talwar, Uyeda and Wieder, *Heuristics for Vector Bin Packing*, 2011).

Examples are hash-partitioned into pools of a few thousand, which mixes sources and duplicates, and each pool is packed
independently. Only a pool's last sequences are underfilled, so the padding ratio does not depend on corpus size.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from claimlake.llm.frames import (
    group_round_robin,
    has_duplicates,
    store,
    unique_column_name,
)
from claimlake.llm.tokenization import ID_BYTES, concat_bytes

POOL_SIZE = 4096

_PLACEMENT_COLUMNS = ("sequence_id", "offset")


class SequenceLimits(NamedTuple):
    """Capacity limits for a single sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


def pack(
    examples: DataFrame,
    keys: list[str],
    limits: SequenceLimits = SequenceLimits(),
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Assign each example a ``sequence_id`` and an ``offset``. Examples within a sequence are contiguous.

    Requires ``length`` and ``loss_tokens`` columns; nulls count as 0. An example that exceeds a limit by itself gets
    its own sequence. ``keys`` identify an example and break ties, so the result does not depend on partitioning. Keys
    may be null or duplicated: every row is placed exactly once, but placement is nondeterministic for duplicate keys.
    Sequence ids are unique but not consecutive. Empty input returns no rows.
    """
    row_id_col = unique_column_name(examples, "serial")
    pool_col = unique_column_name(examples, "pool")
    examples = examples.drop(*_PLACEMENT_COLUMNS)
    indexed = store(
        examples.withColumn(row_id_col, monotonically_increasing_id()), "examples"
    )
    num_pools = max(math.ceil(indexed.count() / pool_size), 1)
    # Salt the hash with the materialized row id so that duplicate keys cannot overload one pool.
    row_hash = (
        xxhash64(*keys, row_id_col)
        if has_duplicates(indexed, *keys)
        else xxhash64(*keys)
    )

    def pack_pool(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(row_id_col)
        lengths, loss_tokens = (
            rows[name].fill_null(0).to_numpy() for name in ("length", "loss_tokens")
        )
        bins, offsets = pack_by_dot_product(
            np.array([lengths, np.ones_like(lengths), loss_tokens]), np.array(limits)
        )
        packed = rows.append_column(
            "sequence_id", pa.array(bins * num_pools + rows[pool_col].to_numpy())
        )
        return packed.append_column("offset", pa.array(offsets)).drop_columns(
            [row_id_col, pool_col]
        )

    schema = StructType(
        [
            *indexed.drop(row_id_col).schema,
            *(StructField(name, LongType()) for name in _PLACEMENT_COLUMNS),
        ]
    )
    pooled = indexed.withColumns(
        {row_id_col: row_hash, pool_col: pmod(row_hash, lit(num_pools)).cast("int")}
    )
    return group_round_robin(pooled, pool_col, num_pools).applyInArrow(
        pack_pool, schema
    )


def pack_by_dot_product(
    sizes: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and its offset in that bin along the first dimension. ``sizes`` is [dimension, item].

    Bins are filled one at a time. Of the items that fit, each step picks the one whose size has the largest weighted
    dot product with the remaining capacity; ties go to the first item. Dimensions are weighted by average demand.
    """
    num_items = sizes.shape[1]
    relative_sizes = sizes / capacity[:, None]
    weighted_sizes = relative_sizes * (relative_sizes.mean(axis=1) / capacity)[:, None]
    bins, offsets = np.zeros((2, num_items), np.int64)
    unassigned = np.ones(num_items, bool)
    current_bin = -1
    remaining = -capacity
    for _ in range(num_items):
        eligible = unassigned & (sizes <= remaining[:, None]).all(axis=0)
        if not eligible.any():
            # An empty bin accepts any item, so an oversized item gets its own bin.
            current_bin = current_bin + 1
            remaining = capacity
            eligible = unassigned
        item = np.where(eligible, remaining @ weighted_sizes, -np.inf).argmax()
        bins[item], offsets[item], unassigned[item] = (
            current_bin,
            capacity[0] - remaining[0],
            False,
        )
        remaining = remaining - sizes[:, item]
    return bins, offsets


def assemble_sequences(
    packed: DataFrame, seq_len: int = SequenceLimits().tokens, pad_id: int = 0
) -> DataFrame:
    """Build one row per packed sequence, with ``sequence_id``, ``ids`` padded to ``seq_len``, and ``segment_lengths``.

    If the examples have a ``loss_mask``, it is concatenated too and padded with 0.
    """
    padding = {"ids": pad_id.to_bytes(ID_BYTES, "little"), "loss_mask": bytes(1)}
    padding = {name: pad for name, pad in padding.items() if name in packed.columns}
    segments = sort_array(collect_list(struct("offset", "length", *padding)))
    padded = (
        rpad(concat_bytes(segments[name]), seq_len * len(pad), lit(pad))
        for name, pad in padding.items()
    )
    columns = (column.alias(name) for name, column in zip(padding, padded))
    return packed.groupBy("sequence_id").agg(
        *columns, segments["length"].alias("segment_lengths")
    )
