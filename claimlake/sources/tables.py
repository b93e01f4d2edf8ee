"""Parquet input tables, each stored at ``<folder>/<table>.parquet`` as a single file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from claimlake.sources.manifest import SOURCES

DIAGNOSIS_CODES = "icd9_codes"
ARCHIVES = "source_archives"

# Explicit schemas avoid a schema inference job on every read, and streaming reads require them.
SCHEMAS = {
    **{source.table: source.schema for source in SOURCES},
    DIAGNOSIS_CODES: "icd9_code string, description string",
    ARCHIVES: (
        "archive_id bigint, sample_no bigint, file_type string, file_year string, source_url string, "
        "fetched_at timestamp_ntz, http_status int, zip_bytes binary"
    ),
}


def table_path(folder: str, table: str) -> str:
    return f"{str(folder).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, *tables: str) -> DataFrame:
    """Batch-read one input table, or several with the same schema in a single scan."""
    return spark.read.schema(SCHEMAS[tables[0]]).parquet(
        *(table_path(folder, table) for table in tables)
    )


def stream_table(
    spark: SparkSession, folder: str, *tables: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read input tables like ``read_table``, but as a file stream that also picks up new files."""
    # By default Spark ignores files over a week older than the newest one, which could skip files moved here.
    reader = spark.readStream.schema(SCHEMAS[tables[0]]).option("maxFileAge", "100000d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path, but accepts a glob that matches files or folders.
    return reader.parquet(table_path(folder, "{" + ",".join(tables) + "}"))
