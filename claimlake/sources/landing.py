"""Extract fetched archives into the bronze layer, once per sample and source, and record a receipt per attempt.

Archives are opened without a shuffle unless that would leave cores idle. Attempts are deduplicated on their
metadata alone, so one source fetched many times costs no more than many sources fetched once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    format_string,
    lit,
    struct,
    when,
)

from claimlake.functions import record
from claimlake.operators.joins import broadcast_ids_if_small, repartition_small_scan
from claimlake.session import materialize
from claimlake.sources.file_udfs import extract_csv, inspect_archive
from claimlake.sources.lake import BRONZE, Lake
from claimlake.sources.manifest import SOURCES
from claimlake.sources.published import PublishedTable

# Deduplication key: one file is landed per key, from the first usable attempt by ``attempt_sort_key``.
FILE_KEY = ["sample_no", "file_type", "file_year"]
MEMBER_DETAILS = ("member_name", "byte_count", "content_md5")

HTTP_OK = 200


def attempt_sort_key() -> Column:
    """Return a struct that orders attempts by fetch time, breaking ties by archive ID."""
    return struct("fetched_at", "archive_id")


def is_landed() -> Column:
    """Match receipts of attempts that landed a file."""
    return col("outcome") == "landed"


def is_usable() -> Column:
    """Match receipts of valid attempts, whether landed or skipped."""
    return col("outcome").isin("landed", "skipped")


def has_file() -> Column:
    """Match one receipt per file in the lake: that of the attempt that wrote it or first found it already present."""
    return col("target_path").isNotNull()


def known_sources() -> Column:
    """Return the manifest's sources as an array of (``file_type``, ``file_year``) structs."""
    return array(
        *(
            record(file_type=lit(s.file_type), file_year=lit(s.file_year))
            for s in SOURCES
        )
    )


def receipts_table(lake: Lake) -> PublishedTable:
    """Return the receipts table, one row per attempt. Files are sorted by sample for data skipping on range filters."""
    return PublishedTable(
        lake.spark, lake.path(BRONZE, "receipts"), sort_by=["sample_no"]
    )


def land_archives(lake: Lake, archives: DataFrame) -> DataFrame:
    """Land the attempts that have no receipt yet, and return all the lake's receipts.

    An attempt's ``outcome`` is the first match among ``unknown_source``, ``fetch_failed``, ``bad_archive``,
    ``no_csv``, ``skipped`` (another attempt supplied the file for its sample and source) and ``landed``. Landed and
    skipped receipts include metadata for the archive's first CSV member. Landed files are never overwritten.
    """
    land_for_samples(lake, archives)
    return receipts_table(lake).read()


def land_for_samples(lake: Lake, archives: DataFrame) -> DataFrame:
    """Like ``land_archives``, but return existing and new receipts only for the samples in ``archives``."""
    receipts = receipts_table(lake)
    existing_receipts = (
        _filter_receipts_by_sample(receipts, archives) if receipts.current() else None
    )
    if existing_receipts is not None:
        archives = archives.join(
            broadcast_ids_if_small(existing_receipts.select("archive_id")),
            "archive_id",
            "left_anti",
        )
        if archives.select("archive_id").isEmpty():
            return existing_receipts

    archives = repartition_small_scan(archives, "archive_id")
    attempts = materialize(_inspect_archives(archives), "attempts")
    first_valid = (
        attempts.filter(col("fault").isNull())
        .groupBy(FILE_KEY)
        .agg(F.min(attempt_sort_key()).alias("first"))
    )
    if existing_receipts is not None:
        first_valid = first_valid.join(
            existing_receipts.filter(has_file()), FILE_KEY, "left_anti"
        )
    # The attempt count is an upper bound on the number of selected IDs, and only requires reading file footers.
    selected_ids = broadcast_ids_if_small(
        first_valid.select("first.archive_id"), at_most=attempts.count()
    )
    extracted = _extract_archives(
        lake, archives.join(selected_ids, "archive_id", "left_semi")
    )

    new_receipts = attempts.join(extracted, "archive_id", "left").select(
        "archive_id",
        *FILE_KEY,
        "fetched_at",
        coalesce("fault", when(col("in_place"), "landed").otherwise("skipped")).alias(
            "outcome"
        ),
        *MEMBER_DETAILS,
        "target_path",
        "layout",
    )
    receipts.append(new_receipts)
    return (
        new_receipts
        if existing_receipts is None
        else new_receipts.unionByName(existing_receipts)
    )


def get_landing_outcomes(receipts: DataFrame) -> DataFrame:
    """Return each attempt's outcome, with file metadata populated only for landed attempts."""
    metadata_columns = ("member_name", "target_path", "byte_count", "content_md5")
    return receipts.select(
        "archive_id",
        "outcome",
        *(when(is_landed(), col(name)).alias(name) for name in metadata_columns),
    )


def _filter_receipts_by_sample(
    receipts: PublishedTable, archives: DataFrame
) -> DataFrame:
    """Return stored receipts for the samples in ``archives``, using one scan pruned by ``sample_no`` range."""
    samples = materialize(archives.select("sample_no").distinct(), "samples")
    sample_count, min_sample, max_sample = samples.agg(
        count("*"), F.min("sample_no"), F.max("sample_no")
    ).first()
    in_range = receipts.read().filter(col("sample_no").between(min_sample, max_sample))
    return materialize(
        in_range.join(
            broadcast_ids_if_small(samples, at_most=sample_count),
            "sample_no",
            "left_semi",
        ),
        "receipts",
    )


def _inspect_archives(archives: DataFrame) -> DataFrame:
    """Return each attempt's ``fault`` or the metadata of its first CSV member, dropping the archive bytes."""
    is_known_source = array_contains(known_sources(), struct("file_type", "file_year"))
    reject_reason = when(~is_known_source, "unknown_source").when(
        col("http_status") != HTTP_OK, "fetch_failed"
    )
    return archives.withColumn(
        "content", inspect_archive(when(reject_reason.isNull(), col("zip_bytes")))
    ).select(
        "archive_id",
        *FILE_KEY,
        "fetched_at",
        coalesce(reject_reason, "content.fault").alias("fault"),
        *(f"content.{name}" for name in MEMBER_DETAILS),
    )


def _extract_archives(lake: Lake, archives: DataFrame) -> DataFrame:
    """Extract the CSV files in a separate job, so downstream joins cannot prune, repeat or time out the writes."""
    target_path = format_string(
        "bronze/%s/%s_%s/%s.csv", "file_type", "file_type", "file_year", "sample_no"
    )
    extract_result = extract_csv(
        col("zip_bytes"), concat(lit(f"{lake.root}/"), target_path)
    )
    extracted = archives.select(
        "archive_id", target_path.alias("target_path"), extract_result.alias("delivery")
    )
    return materialize(
        extracted.select("archive_id", "target_path", "delivery.*"), "deliveries"
    )
