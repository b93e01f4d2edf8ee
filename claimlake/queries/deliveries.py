"""Source delivery audits. Each query first lands the input folder's archives in its own scratch lake."""

from pyspark.sql import DataFrame, SparkSession

from claimlake.quality import deliveries
from claimlake.quality.undeclared import profile_undeclared_columns
from claimlake.sources.bronze import list_landed_files, register_csv_sources
from claimlake.sources.lake import Lake
from claimlake.sources.landing import land_archives
from claimlake.sources.tables import ARCHIVES, read_table


def source_manifest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Land the archives and check each sample against the six-source manifest."""
    lake = Lake.scratch(spark)
    return deliveries.get_manifest_status(
        lake, land_archives(lake, read_table(spark, folder, ARCHIVES))
    )


def bronze_schema_autodetect(spark: SparkSession, folder: str) -> DataFrame:
    """Land the archives and infer the schema of each landed file."""
    lake = Lake.scratch(spark)
    return deliveries.infer_schemas(
        lake, land_archives(lake, read_table(spark, folder, ARCHIVES))
    )


def bronze_undeclared_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Land the archives, register the raw tables with all columns, and count the values in undeclared columns."""
    lake = Lake.scratch(spark)
    files = list_landed_files(land_archives(lake, read_table(spark, folder, ARCHIVES)))
    register_csv_sources(lake, files, all_columns=True)
    return profile_undeclared_columns(lake)


def source_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Land the archives and report the missing, added and reordered columns in each landed file."""
    return deliveries.detect_schema_drift(
        land_archives(Lake.scratch(spark), read_table(spark, folder, ARCHIVES))
    )


def source_changed_refetches(spark: SparkSession, folder: str) -> DataFrame:
    """Land the archives and list the files whose source was refetched with different content."""
    return deliveries.find_changed_refetches(
        land_archives(Lake.scratch(spark), read_table(spark, folder, ARCHIVES))
    )
