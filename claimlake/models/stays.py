"""Merge each patient's overlapping or adjacent inpatient claims into stays, including hospital transfers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    datediff,
    lead,
    lit,
    struct,
    unix_date,
)

from claimlake.functions import nulls_last, total
from claimlake.operators.intervals import sessionize_intervals
from claimlake.operators.joins import lookup

READMISSION_DAYS = 30
STAY_KEY = ["patient_id", "stay_start"]


def has_valid_date_range() -> Column:
    """Check that a staged inpatient claim has both dates, with admission on or before discharge."""
    return col("admission_date") <= col("discharge_date")


def readmitted() -> Column:
    """Check whether a stay is followed by an admission to any hospital within ``READMISSION_DAYS``."""
    return coalesce(col("days_to_next") <= READMISSION_DAYS, lit(False))


def build_stay_spans(inpatient: DataFrame) -> DataFrame:
    """Build one row per stay, with the discharging hospital and the number of days until the next stay."""
    stays = (
        _assign_admissions_to_stays(inpatient)
        .groupBy(STAY_KEY)
        .agg(
            F.max("discharge_date").alias("stay_end"),
            F.min("discharged_by")["provider_institution_id"].alias("hospital_id"),
            total("payment").alias("total_payment"),
        )
    )
    next_start = lead("stay_start").over(
        Window.partitionBy("patient_id").orderBy("stay_start")
    )
    return stays.withColumn(
        "days_to_next", datediff(next_start, "stay_end").cast("long")
    )


def inpatient_stays(inpatient: DataFrame) -> DataFrame:
    """Extend ``build_stay_spans`` with a distinct claim count, computed without collecting each stay's claims."""
    join_keys = ["patient_id", "admission_date"]
    claims = lookup(
        inpatient.filter(has_valid_date_range()),
        _assign_admissions_to_stays(inpatient).select(*join_keys, "stay_start"),
        join_keys,
    )
    claim_counts = claims.groupBy(STAY_KEY).agg(
        count_distinct("claim_id").alias("claim_count")
    )
    stays = build_stay_spans(inpatient).join(claim_counts, STAY_KEY)
    return stays.select(
        *STAY_KEY,
        "stay_end",
        "hospital_id",
        "claim_count",
        "total_payment",
        "days_to_next"
    )


def _assign_admissions_to_stays(inpatient: DataFrame) -> DataFrame:
    """Return one row per patient and admission date, with the ``stay_start`` of the stay it belongs to."""
    discharge_sort_key = struct(
        -unix_date("discharge_date"), *nulls_last("provider_institution_id")
    )
    admissions = (
        inpatient.filter(has_valid_date_range())
        .groupBy("patient_id", "admission_date")
        .agg(
            F.max("discharge_date").alias("discharge_date"),
            F.min(discharge_sort_key).alias("discharged_by"),
            total("payment_amt").alias("payment"),
        )
    )
    sessionized = sessionize_intervals(
        admissions, ["patient_id"], "admission_date", "discharge_date"
    )
    return sessionized.withColumnRenamed("run_start", "stay_start")
