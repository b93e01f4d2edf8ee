"""Skew-tolerant joins and partitioning helpers."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

# A hash table of this many 64-bit ids takes about 150 MB.
MOST_BROADCAST_IDS = 4_000_000

# A hash table of this many rows of a few short columns takes about 300 MB.
MOST_BROADCAST_ROWS = 3_000_000
# Skip the row count for tables estimated at more than this multiple of Spark's broadcast threshold.
BROADCAST_THRESHOLD_MULTIPLIER = 10

# Maximum number of 64-bit words in a key bitmap, about 50 MB as a hash table.
BITMAP_WORDS = 1 << 20

MEGABYTE = 1 << 20
DEFAULT_ROW_GROUP_BYTES = 128 * MEGABYTE

_PARTITION_COUNT_UPPER_BOUND = 1 << 24


def clear_output_partitioning(rows: DataFrame) -> DataFrame:
    """Hide the output partitioning of ``rows`` from the planner without moving any data.

    Adaptive query execution (AQE) splits a skewed join key across tasks only if both sides come directly from a shuffle
    and no later step relies on the join's partitioning. Coalescing to more partitions than there are moves no data,
    and keeps the planner from reusing a partitioning that would prevent the split.
    """
    return rows.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def lookup(
    rows: DataFrame, table: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose join key may be skewed, to a lookup ``table`` with few rows per key.

    Spark broadcasts the table if it is below ``spark.sql.autoBroadcastJoinThreshold``. Otherwise, both
    sides are shuffled and skewed partitions are split. In a left, semi or anti join, ``rows`` is never
    broadcast, regardless of its estimated size.
    """
    return rows.join(clear_output_partitioning(table), on, how)


def lookup_null_safe(
    rows: DataFrame, table: DataFrame, on: Iterable[str], how: str = "left"
) -> DataFrame:
    """Run a ``lookup`` with null-safe equality on the join keys."""
    aliases = {key: f"looked_up_{key}" for key in on}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(
        clear_output_partitioning(table.withColumnsRenamed(aliases)),
        join_conditions,
        how,
    ).drop(*aliases.values())


def sparse_lookup(
    rows: DataFrame, table: DataFrame, on: list[str], how: str = "left"
) -> DataFrame:
    """Run a 'left' or 'inner' ``lookup`` that shuffles only the rows that may match.

    ``table`` is read more than once, so it should be materialized. A left join also reads ``rows`` twice.
    """
    hash_col = key_hash(on, rows, table)
    has_key = reduce(and_, (isnotnull(key) for key in on))
    candidates, unmatched = split_by_hashes(
        rows, when(has_key, hash_col), table.select(hash_col)
    )
    joined = lookup(candidates, table, on, how)
    return union_allow_missing_columns([joined, unmatched]) if how == "left" else joined


def key_hash(keys: list[str], *dfs: DataFrame) -> Column:
    """Return a 64-bit ``key_hash`` column, casting keys to their common types across ``dfs`` so equal keys match."""
    common_schema = union_all(df.select(keys) for df in dfs).schema
    return xxhash64(
        *(col(field.name).cast(field.dataType) for field in common_schema)
    ).alias("key_hash")


def split_by_hashes(
    rows: DataFrame, hash_col: Column, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches of ``hash_col`` against ``hashes.key_hash``.

    The hashes are broadcast as a bitmap of bounded size, so ``rows`` is not shuffled. The false positive rate is about
    1.5% per million hashes, so possible matches still need an exact check.
    """

    def get_bitmap_position(value: Column) -> tuple[Column, Column]:
        return pmod(shiftright(value, 6), lit(BITMAP_WORDS)), value.bitwiseAND(63).cast(
            "int"
        )

    word, bit = get_bitmap_position(col("key_hash"))
    mask = call_function("shiftleft", lit(1).cast("long"), bit)
    bitmap = hashes.groupBy(word.alias("bitmap_word")).agg(
        bit_or(mask).alias("bitmap_bits")
    )
    word, bit = get_bitmap_position(hash_col)
    is_set = (word == bitmap["bitmap_word"]) & (
        bit_get(bitmap["bitmap_bits"], bit) == 1
    )
    return rows.join(broadcast(bitmap), is_set, "semi"), rows.join(
        broadcast(bitmap), is_set, "anti"
    )


def broadcast_ids_if_small(ids: DataFrame, at_most: int | None = None) -> DataFrame:
    """Add a broadcast hint to a single column of 64-bit ids if it is small enough. Otherwise, the join shuffles.

    The ids are counted unless the caller passes an upper bound as ``at_most``.
    """
    count = ids.count() if at_most is None else at_most
    return broadcast(ids) if count <= MOST_BROADCAST_IDS else ids


def broadcast_if_medium_sized(
    table: DataFrame, no_larger_than: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint to a narrow table somewhat above the auto-broadcast threshold, if its row count allows.

    Spark stops broadcasting at 10 MB but only splits skewed partitions from 256 MB, so in between a join would
    process a hot key in one task. Only tables in this medium size range are counted. If given, ``no_larger_than`` is
    measured instead, as an upper bound that is cheaper to count. No hint is added if the session disables broadcasts.
    """
    sizing_df = table if no_larger_than is None else no_larger_than
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    is_medium_sized = (
        threshold
        < _estimate_size_bytes(sizing_df)
        <= threshold * BROADCAST_THRESHOLD_MULTIPLIER
    )
    return (
        broadcast(table)
        if is_medium_sized and sizing_df.count() <= MOST_BROADCAST_ROWS
        else table
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data with an explicit partition count, so AQE will not coalesce it."""
    spark = rows.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return rows.repartition(num_partitions, *keys)


def repartition_small_scan(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition compute-heavy rows if their scan may have fewer row groups than there are cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimate_size_bytes(rows)
    if MEGABYTE < size_bytes < cores * DEFAULT_ROW_GROUP_BYTES:
        return rows.repartition(min(size_bytes // MEGABYTE + 1, cores), *keys)
    return rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_allow_missing_columns(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, as in ``explain("cost")``. It is based on file sizes and runs no job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
