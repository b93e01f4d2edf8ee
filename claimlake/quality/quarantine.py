"""Quarantine raw rows that staging would drop or fail to parse, keeping the full row and its validation errors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from claimlake.functions import parse_date, record
from claimlake.models.dataset import ClaimsDataset
from claimlake.operators.joins import union_all
from claimlake.session import map_concurrently
from claimlake.sources.manifest import SOURCES, Source
from claimlake.sources.published import PublishedTable

ACCEPTED, QUARANTINED = "accepted", "quarantined"


def validate(raw_df: DataFrame, source: Source) -> DataFrame:
    """Add each raw row's validation status (``verdict``) and errors (``faults``: column, reason and value)."""
    missing_ids = [
        _validation_error(name, "missing_id", isnull(name))
        for name in source.id_columns
    ]
    bad_dates = [
        _validation_error(name, "bad_date", isnotnull(name) & parse_date(name).isNull())
        for name in source.date_columns
    ]
    errors = array_except(array(*missing_ids, *bad_dates), array(lit(None)))
    status = when(size("faults") == 0, ACCEPTED).otherwise(QUARANTINED)
    return raw_df.withColumn("faults", errors).withColumn("verdict", status)


def _validation_error(name: str, reason: str, condition: Column) -> Column:
    return when(
        condition,
        record(
            column_name=lit(name),
            reason=lit(reason),
            raw_value=col(name).cast("string"),
        ),
    )


def validated_table(
    spark: SparkSession, source: Source, target_dir: str
) -> PublishedTable:
    """Return the table of a source's validated rows, partitioned into ``accepted`` and ``quarantined``."""
    return PublishedTable(
        spark, f"{target_dir}/{source.table}", partition_by="verdict", rebalance=False
    )


def validate_and_store_rows(
    raw_df: DataFrame, source: Source, target_dir: str
) -> DataFrame:
    """Validate the raw rows, overwrite the source's ``validated_table`` with them, and read it back.

    Both partitions are written in one pass and published together, so every input row appears exactly once.
    """
    table = validated_table(raw_df.sparkSession, source, target_dir)
    table.replace(validate(raw_df, source))
    return table.read()


def quarantine_raw_rows(
    spark: SparkSession, dataset: ClaimsDataset, target_dir: str
) -> DataFrame:
    """Validate all six raw tables, store them under ``target_dir``, and return one row per validation error."""

    def quarantine_source(source: Source) -> DataFrame:
        validated_df = validate_and_store_rows(dataset.raw(source), source, target_dir)
        claim_id = col("clm_id") if "clm_id" in source.columns else lit(None)
        return validated_df.filter(col("verdict") == QUARANTINED).select(
            lit(source.table).alias("source_table"),
            col("desynpuf_id").alias("patient_id"),
            claim_id.cast("string").alias("claim_id"),
            inline("faults"),
        )

    return union_all(map_concurrently(spark, quarantine_source, SOURCES))
