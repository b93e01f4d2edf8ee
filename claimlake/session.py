"""Spark session setup and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Performance tuning only; these settings do not affect results.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # With few partitions, the defaults miss skew even when one key holds a third of all rows.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "96m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid sorting the claims by using a shuffled hash join when every build-side partition is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Jobs share most of their generated code, so a larger cache avoids recompiling it for each job.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # HotSpot does not JIT-compile larger methods, so fall back to code that Spark can split into smaller ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# This logger warns once per landed file that the header does not match the positional read schema.
CSV_HEADER_LOGGER = "org.apache.spark.sql.catalyst.csv.CSVHeaderChecker"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("claimlake").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    getattr(spark._jvm, "org.apache.logging.log4j.core.config.Configurator").setLevel(
        CSV_HEADER_LOGGER, "ERROR"
    )
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder, which is accessible to all executors and survives executor loss.

    Local sessions fall back to a temporary folder if none is configured; clusters must configure one.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder on storage that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="claimlake-")
        spark.conf.set(SHARED_FOLDER_SETTING, folder)
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/claimlake/{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex[:16]}"


def materialize(df: DataFrame, label: str, max_records_per_file: int = 0) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back, computing it once and truncating its lineage.

    Unlike cached blocks, the files survive executor loss. They also give the optimizer accurate size statistics,
    so a later join broadcasts the data only if it really is small. Set ``max_records_per_file`` for highly
    compressible data so that multiple tasks can read it in parallel.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.option("maxRecordsPerFile", max_records_per_file).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, so small jobs can use the cores that a large job leaves idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
