"""Audits of source deliveries: sample completeness, file schemas and content changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    get,
    inline,
    lit,
    map_from_arrays,
    nullif,
    posexplode,
    size,
    split,
    when,
)

from claimlake.operators.joins import lookup
from claimlake.sources.bronze import count_records, list_landed_files, read_fields
from claimlake.sources.lake import Lake
from claimlake.sources.landing import (
    FILE_KEY,
    attempt_sort_key,
    is_landed,
    is_usable,
    known_sources,
)
from claimlake.sources.manifest import SOURCES

# Patterns for integers, decimals, and leading zeros that a cast to either type would drop.
INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
LEADING_ZERO_PATTERN = r"\A0[0-9]"

# Candidate types for schema inference, narrowest first.
CANDIDATE_TYPES = ("bigint", "double", "string")


def get_sample_readiness(receipts: DataFrame) -> DataFrame:
    """Return each sample's attempt counts, number of landed sources, and the attempt that completed it, if any."""
    is_ready = count("first_usable") == len(SOURCES)
    return (
        receipts.groupBy(FILE_KEY)
        .agg(
            count("*").alias("attempts"),
            count_if(~is_usable()).alias("rejected"),
            F.min(when(is_usable(), attempt_sort_key())).alias("first_usable"),
        )
        .groupBy("sample_no")
        .agg(
            F.sum("attempts").alias("attempt_count"),
            F.sum("rejected").alias("rejected_count"),
            count("first_usable").alias("sources_landed"),
            is_ready.alias("ready"),
            when(is_ready, F.max("first_usable")["archive_id"]).alias(
                "completing_archive_id"
            ),
        )
    )


def find_incomplete_samples(receipts: DataFrame) -> DataFrame:
    """Return the samples that cannot be transformed yet, with their missing sources."""
    landed_sources = collect_set(
        when(is_usable(), concat_ws("_", "file_type", "file_year"))
    )
    missing = array_except(lit([source.name for source in SOURCES]), landed_sources)
    return (
        receipts.groupBy("sample_no")
        .agg(missing.alias("missing_sources"))
        .filter(size("missing_sources") > 0)
    )


def get_manifest_status(lake: Lake, receipts: DataFrame) -> DataFrame:
    """Return attempt count, landed archive, data row count and sample readiness for all six sources of each sample."""
    file_stats = (
        receipts.join(
            count_records(lake, list_landed_files(receipts)), "archive_id", "left"
        )
        .groupBy(FILE_KEY)
        .agg(
            count("*").alias("attempt_count"),
            F.max(when(is_landed(), col("archive_id"))).alias("landed_archive_id"),
            F.max(when(is_landed(), coalesce("records", lit(0)))).alias("data_rows"),
        )
    )
    landed_count = count("landed_archive_id").over(Window.partitionBy("sample_no"))
    return (
        receipts.select("sample_no")
        .distinct()
        .select("sample_no", inline(known_sources()))
        .join(file_stats, FILE_KEY, "left")
        .fillna(0, ["attempt_count"])
        .withColumn("sample_ready", landed_count == len(SOURCES))
    )


def infer_schemas(lake: Lake, receipts: DataFrame) -> DataFrame:
    """Infer the narrowest type of each column of each landed file, using all of its values.

    ``loses_zeros`` flags numeric-looking codes such as '0389' that would lose their leading zeros. This is why the
    bronze tables use declared types rather than inferred ones.
    """
    files = list_landed_files(receipts)
    value = col("value")
    bigint_idx, double_idx, string_idx = range(len(CANDIDATE_TYPES))
    type_idx = (
        when(value.rlike(INTEGER_PATTERN), bigint_idx)
        .when(value.rlike(DECIMAL_PATTERN), double_idx)
        .otherwise(string_idx)
    )
    column_stats = (
        read_fields(lake, files)
        .groupBy("archive_id", "offset")
        .agg(
            count("*").alias("value_count"),
            F.max(type_idx).alias("type_no"),
            bool_or(value.startswith("0") & value.rlike(LEADING_ZERO_PATTERN)).alias(
                "has_leading_zero"
            ),
        )
    )
    return (
        files.select(
            "archive_id", posexplode("column_names").alias("offset", "column_name")
        )
        .join(column_stats, ["archive_id", "offset"], "left")
        .fillna({"value_count": 0, "type_no": string_idx})
        .select(
            "archive_id",
            (col("offset") + 1).cast("long").alias("column_position"),
            "column_name",
            get(lit(list(CANDIDATE_TYPES)), "type_no").alias("inferred_type"),
            "value_count",
            ((col("type_no") != string_idx) & col("has_leading_zero")).alias(
                "loses_zeros"
            ),
        )
    )


def detect_schema_drift(receipts: DataFrame) -> DataFrame:
    """Compare each landed file's header with its source's declared columns.

    The bronze tables silently read missing columns as null and ignore extra ones; this audit reports both.
    """
    source_names = lit([source.name for source in SOURCES])
    column_lists = lit([",".join(source.columns) for source in SOURCES])
    declared_cols = split(
        map_from_arrays(source_names, column_lists)[col("source")], ","
    )
    missing = array_except("declared", "lower_names")
    extra = array_except("lower_names", "declared")
    actual_order = array_intersect("lower_names", "declared")
    declared_order = array_intersect("declared", "lower_names")
    return (
        list_landed_files(receipts)
        .withColumn("declared", declared_cols)
        .select(
            "archive_id",
            "file_path",
            col("last_position").cast("long").alias("column_count"),
            nullif(array_join(missing, ","), lit("")).alias("missing_columns"),
            nullif(array_join(extra, ","), lit("")).alias("extra_columns"),
            (actual_order != declared_order).alias("reordered"),
        )
    )


def find_changed_refetches(receipts: DataFrame) -> DataFrame:
    """Find landed files whose source was also fetched with a different checksum, with the latest such attempt.

    Landing never overwrites, so corrected deliveries are skipped and these files may be stale.
    """
    landed = receipts.filter(is_landed()).select(
        *FILE_KEY,
        col("archive_id").alias("landed_archive_id"),
        col("content_md5").alias("landed_md5")
    )
    versions = (
        receipts.filter(is_usable())
        .groupBy(*FILE_KEY, "content_md5")
        .agg(count("*").alias("attempts"), F.max(attempt_sort_key()).alias("latest"))
    )
    return (
        lookup(versions, landed, FILE_KEY, "inner")
        .filter(col("content_md5") != col("landed_md5"))
        .groupBy(*FILE_KEY, "landed_archive_id")
        .agg(
            F.sum("attempts").alias("changed_attempts"),
            F.max("latest")["archive_id"].alias("latest_archive_id"),
        )
    )
