"""Streaming ingestion of source archives."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by

from claimlake.quality.deliveries import get_sample_readiness
from claimlake.sources.lake import BRONZE, Lake
from claimlake.sources.landing import land_for_samples
from claimlake.streaming.job import StreamJob, create_merge_on_read_job


def land_archive_stream(archives: DataFrame, lake: Lake) -> StreamJob:
    """Land each micro-batch as the batch job does, and maintain a table of which samples are ready to transform.

    Each micro-batch reads and updates only the samples it contains.
    """

    def land_batch(batch_df: DataFrame) -> DataFrame:
        return get_sample_readiness(land_for_samples(lake, batch_df))

    return create_merge_on_read_job(
        archives,
        lake.path(BRONZE, "sample_readiness"),
        _get_latest_readiness,
        changes=land_batch,
    )


def _get_latest_readiness(readiness: DataFrame) -> DataFrame:
    """Return the row with the highest ``attempt_count`` for each sample."""
    agg_exprs = (
        max_by(name, "attempt_count").alias(name)
        for name in readiness.columns
        if name != "sample_no"
    )
    return readiness.groupBy("sample_no").agg(*agg_exprs)
