"""Fetch source URLs and record every attempt, successful or failed, as a row in ``source_archives``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimlake.functions import all_present
from claimlake.operators.joins import spread
from claimlake.operators.ranking import add_global_rank
from claimlake.sources.file_udfs import fetch_urls
from claimlake.sources.lake import Lake
from claimlake.sources.landing import FILE_KEY, has_file, receipts_table
from claimlake.sources.storage import Folder
from claimlake.sources.tables import ARCHIVES, read_table

SOURCE_URL_SCHEMA = (
    "sample_no bigint, file_type string, file_year string, source_url string"
)

# By default Parquet buffers 100 rows before its first page size check, which is too many when rows contain archives.
LARGE_ROW_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def read_source_urls(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with the header ``sample_no,file_type,file_year,source_url``. An incomplete line is an error."""
    source_urls = spark.read.csv(
        path, SOURCE_URL_SCHEMA, header=True, enforceSchema=False, mode="FAILFAST"
    )
    if incomplete_row := source_urls.filter(~all_present(*source_urls.columns)).first():
        raise ValueError(
            f"{path} has a line with an empty field: {incomplete_row.asDict()}"
        )
    return source_urls


def fetch_missing_archives(lake: Lake, source_urls: DataFrame, folder: str) -> int:
    """Fetch files missing from the lake, append the attempts to the archives in ``folder``, and return their count.

    Downloads run on the executors. Failed attempts are recorded too, and are retried on the next call.
    """
    spark, receipts = lake.spark, receipts_table(lake)
    output_path = Folder(spark, folder).create(f"{ARCHIVES}.parquet")
    if receipts.current():
        source_urls = source_urls.join(
            receipts.read().filter(has_file()), FILE_KEY, "left_anti"
        )
    ranked_urls = add_global_rank(source_urls.distinct(), source_urls.columns)
    if url_count := ranked_urls.count():
        max_id = (
            read_table(spark, folder, ARCHIVES).agg(F.max("archive_id")).first()[0] or 0
        )
        requests = ranked_urls.select(
            (col("rank") + max_id).alias("archive_id"), *FILE_KEY, "source_url"
        )
        fetch_urls(spread(requests, "archive_id")).write.mode("append").options(
            **LARGE_ROW_OPTIONS
        ).parquet(output_path)
    return url_count
