"""Column profiling, for quickly checking that a table was read correctly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    inline_outer,
    length,
    lit,
    when,
)
from pyspark.sql.types import NumericType, StringType

from claimlake.operators.joins import union_all
from claimlake.sources.lake import BRONZE, Lake
from claimlake.sources.manifest import SOURCES


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile every column in one scan: row and null counts, total length for strings, and min and max for numbers."""
    fields, null = df.schema.fields, lit(None)

    def build_exprs(data_type: type, metric_fn) -> list:
        return [
            metric_fn(field.name) if isinstance(field.dataType, data_type) else null
            for field in fields
        ]

    metrics = {
        "column_name": build_exprs(object, lit),
        "filled": build_exprs(object, count),
        "is_text": build_exprs(StringType, lambda _: lit(True)),
        "characters": build_exprs(StringType, lambda name: F.sum(length(name))),
        "lowest": build_exprs(NumericType, F.min),
        "highest": build_exprs(NumericType, F.max),
    }
    metric_arrays = (array(*exprs).alias(name) for name, exprs in metrics.items())
    return (
        df.agg(count("*").alias("row_count"), *metric_arrays)
        .select("row_count", inline_outer(arrays_zip(*metrics)))
        .select(
            "column_name",
            "row_count",
            (col("row_count") - col("filled")).alias("null_count"),
            when(col("is_text").isNotNull(), coalesce("characters", lit(0)))
            .cast("long")
            .alias("char_count"),
            col("lowest").cast("double").alias("min_number"),
            col("highest").cast("double").alias("max_number"),
        )
    )


def profile_bronze_tables(lake: Lake) -> DataFrame:
    """Run ``profile_columns`` on each of the six raw tables, read through the lake's catalog."""
    return union_all(
        profile_columns(lake.read(BRONZE, source.bronze_table)).select(
            lit(source.table).alias("table_name"), "*"
        )
        for source in SOURCES
    )
