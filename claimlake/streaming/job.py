"""Helpers for running streaming jobs with exactly-once micro-batch writes."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from claimlake.sources.published import PublishedTable

# State is unbounded without a watermark. These defaults keep it on disk in RocksDB instead of on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config at startup. The defaults are set only temporarily, so serialize concurrent starts.
_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a ``read`` function for its target table."""

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, **trigger: object) -> StreamingQuery:
        """Start with a trigger such as ``processingTime="1 minute"``. Session config overrides ``STATE_SETTINGS``."""
        with _START_LOCK:
            defaults = {
                key: value
                for key, value in STATE_SETTINGS.items()
                if self.spark.conf.get(key, None) is None
            }
            try:
                for key, value in defaults.items():
                    self.spark.conf.set(key, value)
                return self.writer.trigger(**trigger).start()
            finally:
                for key in defaults:
                    self.spark.conf.unset(key)

    def drain(self) -> DataFrame:
        """Process all available input, stop the query, and return the target table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def checkpoint_path(location: str) -> str:
    return f"{location}/_checkpoint"


def create_table_job(
    stream: DataFrame,
    table: PublishedTable,
    apply_batch: Callable[[DataFrame, int], object],
    mode: str = "append",
) -> StreamJob:
    """Create a job that calls ``apply_batch`` on each micro-batch whose ID is not yet committed to the table."""

    def apply_once(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # A replayed batch must still be evaluated so that Spark commits its state store updates.
            batch_df.write.format("noop").mode("append").save()
        else:
            apply_batch(batch_df, batch_id)

    def read_target() -> DataFrame:
        return (
            table.read().drop(table.partition_by)
            if table.partition_by
            else table.read()
        )

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint_path(table.location)
    )
    return StreamJob(stream.sparkSession, writer.foreachBatch(apply_once), read_target)


def create_merge_on_read_job(
    stream: DataFrame,
    location: str,
    merge_fn: Callable[[DataFrame], DataFrame],
    changes: Callable[[DataFrame], DataFrame] | None = None,
    mode: str = "append",
) -> StreamJob:
    """Create a merge-on-read upsert job: each micro-batch appends its ``changes``, and reads merge them.

    ``merge_fn`` reduces any subset of the table to its current rows and must be associative and commutative. If
    ``changes`` is omitted, batches must already have the table's schema. Per-batch cost is independent of table size.
    """
    table, changes = PublishedTable(stream.sparkSession, location), changes or merge_fn

    def read_merged() -> DataFrame:
        df = table.read()
        return df if table.current().number == 1 else merge_fn(df)

    job = create_table_job(
        stream,
        table,
        lambda batch_df, batch_id: table.append(changes(batch_df), batch_id, merge_fn),
        mode,
    )
    return replace(job, read=read_merged)
