"""Spark helpers shared by the operators: materialized intermediates, row keys and size-bounded batching."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from claimlake.llm.arrays import slice_by_size
from claimlake.operators.joins import lookup
from claimlake.session import scratch_path

MAX_ROW_ID = (1 << 63) - 1
ROW_KEY = ["row_id", "variant"]
MOST_BROADCAST_BYTES = 64 << 20

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A Python worker holds both an input batch and its result in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "5900k",
}


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch directory, so that it survives executor loss.

    Spark cleans up the shuffle files immediately, so a multi-step job only needs disk space for its largest step.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    original_conf = {key: spark.conf.get(key) for key in _MATERIALIZE_CONF}
    try:
        for key, value in _MATERIALIZE_CONF.items():
            spark.conf.set(key, value)
        df.write.parquet(path, compression="zstd")
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, *array_cols: str) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame of ``ROW_KEY`` and numeric ``array_cols`` if it is small.

    This avoids shuffling the texts it is joined to. Above an estimated ``MOST_BROADCAST_BYTES``, both sides shuffle.
    """
    row_bytes = sum(
        (32 + 8 * F.size(name).cast("long") for name in array_cols), lit(80)
    )
    estimated_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(df) if estimated_bytes <= MOST_BROADCAST_BYTES else df


def group_round_robin(df: DataFrame, group_col: str, groups: int) -> GroupedData:
    """Group by ``group_col``, an integer below ``groups``, assigning the groups to partitions round-robin.

    This balances similar-sized groups evenly across tasks, whereas hash partitioning would cause skew.
    """
    num_partitions = min(
        groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(num_partitions, group_col).groupBy(group_col)


def has_duplicates(df: DataFrame, *columns: str | Column) -> bool:
    """Return whether any two rows have the same values in ``columns``."""
    duplicates = (
        df.select(xxhash64(*columns).alias("key"))
        .groupBy("key")
        .count()
        .where("count > 1")
    )
    return duplicates.count() > 0


class KeyedDocuments:
    """Documents with a join key, ``ROW_KEY``, for joining per-text results back to their source rows.

    ``row_id`` is the ``doc_id``, or ``MAX_ROW_ID`` if null. ``variant`` distinguishes texts that share an id. If all
    ids are unique it is 0, which adds no shuffle cost. Rows with the same id and text have the same key.
    """

    def __init__(self, docs: DataFrame):
        row_id = coalesce(col("doc_id").cast("long"), lit(MAX_ROW_ID))
        self.docs = docs
        self.has_repeated_ids = has_duplicates(docs, row_id)
        content_hash = xxhash64("doc_id", isnull("text"), "text")
        self._key = dict(
            zip(
                ROW_KEY,
                [
                    row_id,
                    content_hash if self.has_repeated_ids else lit(0).cast("long"),
                ],
            )
        )

    def select(self, *columns: str | Column) -> DataFrame:
        """Select the key columns followed by ``columns``."""
        return self.docs.select(
            *(value.alias(name) for name, value in self._key.items()), *columns
        )

    def attach(
        self, results: DataFrame, column: str, join: Callable[..., DataFrame] = lookup
    ) -> tuple[DataFrame, str]:
        """Join ``column`` from ``results`` (at most one row per key). Return the documents and the new column name."""
        keyed_df, key_cols = self._with_key()
        output_col = unique_column_name(self.docs, column)
        return (
            join(
                keyed_df,
                results.select(*ROW_KEY, column).toDF(*key_cols, output_col),
                key_cols,
            ).drop(*key_cols),
            output_col,
        )

    def one_per_key(self, keys: DataFrame) -> DataFrame:
        """Filter the documents to ``keys`` and deduplicate them by key."""
        keyed_df, key_cols = self._with_key()
        matched_df = lookup(
            keyed_df,
            broadcast_if_small(store(keys.select(*ROW_KEY), "kept-keys")).toDF(
                *key_cols
            ),
            key_cols,
            "semi",
        )
        return (
            matched_df.dropDuplicates(key_cols) if self.has_repeated_ids else matched_df
        ).drop(*key_cols)

    def _with_key(self) -> tuple[DataFrame, list[str]]:
        key_exprs = {
            unique_column_name(self.docs, name): value
            for name, value in self._key.items()
        }
        return self.docs.withColumns(key_exprs), list(key_exprs)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, overwriting any with the same names."""
    name = unique_column_name(df, "fields")
    df = df.withColumn(name, struct_col)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def hash_sample(df: DataFrame, size: int, *columns: str) -> DataFrame:
    """Sample the ``size`` rows with the smallest hash of ``columns``. The result does not depend on partitioning."""
    sample_key = shiftrightunsigned(xxhash64(lit("sample"), *columns), 11) / float(
        1 << 53
    )
    # Prefilter so that each task does not send ``size`` rows to the single task that applies the limit.
    return (
        df.where(sample_key <= (2 * size + 100) / max(df.count(), 1))
        .orderBy(sample_key)
        .limit(size)
    )


def text_bytes() -> Column:
    return col("text").cast("binary").alias("text")


def text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int
) -> Callable[..., Column]:
    """Create an Arrow UDF over binary text and any extra columns that processes about ``chunk_bytes`` at a time."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[chunk] for column in columns))
            for chunk in _iter_chunk_slices(columns[0], chunk_bytes)
        ]
        return pa.concat_arrays(
            [pa.array([], arrow_type), *(result.cast(arrow_type) for result in results)]
        )

    # Mark the UDF nondeterministic so that the optimizer does not duplicate it or move it ahead of a filter.
    return arrow_udf(apply_in_chunks, spark_type).asNondeterministic()


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to hold at most about ``chunk_bytes`` of ``text`` each. An oversized text gets its own batch."""
    for batch in batches:
        for chunk in _iter_chunk_slices(batch["text"], chunk_bytes):
            yield batch[chunk]


def _iter_chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    for chunk in slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1,
        chunk_bytes,
    ):
        yield chunk
        # Arrow's allocator would otherwise retain freed memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
