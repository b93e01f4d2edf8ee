"""The diagnosis code list, which is kept as semicolon-delimited text with the header ``icd9_code;description``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from claimlake.sources.delimited import (
    IS_RECORD_SQL,
    READER_OPTIONS,
    positional_schema,
    strip_cr_sql,
)
from claimlake.sources.file_udfs import read_layout
from claimlake.sources.lake import BRONZE, Lake
from claimlake.sources.tables import DIAGNOSIS_CODES

DELIMITER = ";"


def read_code_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a code list from a file or folder. Both columns are strings, to preserve leading zeros in codes."""
    files = spark.read.format("binaryFile").load(path)
    layouts = files.select(
        "_metadata.file_path", read_layout(col("path")).alias("layout")
    )
    file_metadata = layouts.select(
        "file_path", "layout.crlf", "layout.quoted_cr", lit(2).alias("last_position")
    )
    records = spark.read.options(**READER_OPTIONS["records"], sep=DELIMITER).csv(
        path, positional_schema(2)
    )
    return (
        records.select("*", "_metadata.file_path")
        .join(file_metadata, "file_path")
        .filter(IS_RECORD_SQL)
        .select(
            col("field_1").alias("icd9_code"),
            expr(strip_cr_sql("field_2", 2)).alias("description"),
        )
    )


def store_code_list(lake: Lake, codes: DataFrame) -> DataFrame:
    """Overwrite the diagnosis code lookup table used by the marts and return the stored table."""
    return lake.store(BRONZE, DIAGNOSIS_CODES, codes.select("icd9_code", "description"))
