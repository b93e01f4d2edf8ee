"""Member enrolment models: yearly summaries and attribute change history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
    year,
)

from claimlake.functions import record, year_of
from claimlake.models.marts import CARRIER_CATEGORY, INPATIENT_CATEGORY
from claimlake.models.measures import total_patient_cost, total_payment
from claimlake.models.staging import (
    PATIENT_ATTRIBUTES,
    latest_snapshot,
    get_yearly_snapshots,
)
from claimlake.sources.manifest import CONDITIONS

HOSPITAL_COVER = "bene_hi_cvrage_tot_mons"
MEDICAL_COVER = "bene_smi_cvrage_tot_mons"

# Raw columns that ``enrolment_years`` requires in addition to the staged columns.
ENROLMENT_COLUMNS = (HOSPITAL_COVER, MEDICAL_COVER, *CONDITIONS)


def has_condition(flag: str) -> Column:
    """Check whether a chronic condition flag is set on a row of ``enrolment_years`` or ``member_years``."""
    return col("condition_bits").bitwiseAND(1 << CONDITIONS.index(flag)) != 0


def enrolment_years(enrolment: DataFrame) -> DataFrame:
    """Aggregate snapshots staged with ``ENROLMENT_COLUMNS`` to one row per patient and year.

    Attributes come from a single snapshot; coverage and conditions count if any snapshot that year has them.
    ``covered_months`` and ``medical_months`` are the months of hospital and physician services coverage.
    Both default to 0 when all values are null; the ``hospital`` and ``medical`` fields of ``cover_stated`` distinguish
    this from a reported 0. ``condition_bits`` is a bitmask with one bit per entry in ``CONDITIONS``.
    """

    def aggregate_coverage_months(column: str) -> Column:
        return least(greatest(F.max(column), lit(0)), lit(12)).cast("long")

    condition_mask = sum(
        when(col(flag) == 1, 1 << bit).otherwise(0)
        for bit, flag in enumerate(CONDITIONS)
    )
    patient_years = enrolment.groupBy(
        "patient_id", col("snapshot_year").cast("long").alias("year")
    ).agg(
        latest_snapshot(),
        aggregate_coverage_months(HOSPITAL_COVER).alias("covered_months"),
        aggregate_coverage_months(MEDICAL_COVER).alias("medical_months"),
        record(
            hospital=count(HOSPITAL_COVER) > 0, medical=count(MEDICAL_COVER) > 0
        ).alias("cover_stated"),
        bit_or(condition_mask).alias("condition_bits"),
    )
    return patient_years.select(
        "patient_id",
        "year",
        "snapshot.gender",
        "snapshot.state_code",
        "snapshot.vital_status",
        (col("year") - year("snapshot.birth_date")).alias("age"),
        "covered_months",
        "medical_months",
        "cover_stated",
        bit_count("condition_bits").cast("long").alias("condition_count"),
        "condition_bits",
    )


def member_years(enrolment: DataFrame, fact: DataFrame) -> DataFrame:
    """Add yearly claim counts and costs to ``enrolment_years`` rows, defaulting to 0 for members without claims."""
    utilisation = fact.groupBy(
        "patient_id", year_of("claims_start_date").alias("year")
    ).agg(
        count_if(col("claim_category") == INPATIENT_CATEGORY).alias("inpatient_count"),
        count_if(col("claim_category") == CARRIER_CATEGORY).alias("carrier_count"),
        total_payment(),
        total_patient_cost(),
    )
    # Both sides were just aggregated on the join key, so the join needs no extra shuffle.
    joined = enrolment.join(utilisation, ["patient_id", "year"], "left")
    return joined.fillna(
        0, ["inpatient_count", "carrier_count", "total_payment", "total_patient_cost"]
    )


def build_beneficiary_history(snapshots: DataFrame) -> DataFrame:
    """Build a Type 2 slowly changing dimension of patient attributes, with each version's effective years.

    A version ends when an attribute changes or a year is missing. Snapshots are deduplicated to one row per patient
    and year before the window functions run.
    """
    attributes = struct(*PATIENT_ATTRIBUTES)
    window = Window.partitionBy("patient_id").orderBy("year")
    is_consecutive_year = lag("year").over(window) == col("year") - 1
    is_unchanged = lag(attributes).over(window).eqNullSafe(attributes)
    return (
        get_yearly_snapshots(snapshots)
        .withColumn(
            "starts_version", when(is_consecutive_year & is_unchanged, 0).otherwise(1)
        )
        .withColumn("version_no", F.sum("starts_version").over(window))
        .withColumn("is_last", lead("year").over(window).isNull())
        .groupBy("patient_id", "version_no", *PATIENT_ATTRIBUTES)
        .agg(
            F.min("year").alias("from_year"),
            F.max("year").alias("to_year"),
            bool_or("is_last").alias("is_current"),
        )
        .select(
            "patient_id",
            "version_no",
            "from_year",
            "to_year",
            *PATIENT_ATTRIBUTES,
            "is_current"
        )
    )
