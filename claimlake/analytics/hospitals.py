"""Hospital reports on payment benchmarks, bed occupancy, readmissions and episode-of-care costs."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
)

from claimlake.functions import (
    all_present,
    explode_rows,
    mean,
    month_start,
    ratio_to_positive,
    record,
    total,
    year_of,
)
from claimlake.models.marts import PERIOD_END, PERIOD_START
from claimlake.models.stays import READMISSION_DAYS, has_valid_date_range, readmitted
from claimlake.operators.intervals import fill_missing_dates, sessionize_intervals
from claimlake.operators.joins import lookup, union_allow_missing_columns

# Later discharges do not have a full follow-up window within the reporting period.
LAST_ELIGIBLE_DISCHARGE_DATE = PERIOD_END - timedelta(days=READMISSION_DAYS)


def drg_benchmark(inpatient: DataFrame) -> DataFrame:
    """Compare each hospital's payments and length of stay with the values expected for its DRG case mix."""
    claims = inpatient.filter(all_present("provider_institution_id", "drg_code"))
    case_mix = claims.groupBy("provider_institution_id", "drg_code").agg(
        count("*").alias("claims"),
        total("payment_amt").alias("payment"),
        count("length_of_stay_days").alias("claims_with_days"),
        F.sum("length_of_stay_days").alias("days"),
    )
    drg_averages = claims.groupBy("drg_code").agg(
        mean("payment_amt").alias("usual_payment"),
        avg("length_of_stay_days").alias("usual_days"),
    )
    expected_payment = F.sum(col("claims") * col("usual_payment"))
    return (
        lookup(case_mix, drg_averages, "drg_code")
        .groupBy("provider_institution_id")
        .agg(
            F.sum("claims").alias("claim_count"),
            total("payment").alias("observed_payment"),
            expected_payment.alias("expected_payment"),
            ratio_to_positive(total("payment"), expected_payment).alias(
                "payment_ratio"
            ),
            F.sum("days").alias("observed_days"),
            F.sum(col("claims_with_days") * col("usual_days")).alias("expected_days"),
        )
        .fillna(0, ["observed_days", "expected_days"])
    )


def bed_occupancy(inpatient: DataFrame) -> DataFrame:
    """Return patient nights and mean and peak nightly occupancy per hospital and month of the reporting period.

    A patient occupies a bed from the admission date through the day before discharge, and counts once per night even
    if claims overlap. Occupancy is a running sum of +1 and -1 events, which avoids exploding stays into daily rows.
    """
    partition_keys = ["hospital_id", "patient_id"]
    intervals = (
        inpatient.withColumnRenamed("provider_institution_id", "hospital_id")
        .filter(col("hospital_id").isNotNull() & has_valid_date_range())
        .groupBy(*partition_keys, "admission_date")
        .agg(F.max("discharge_date").alias("discharge_date"))
    )
    merged_intervals = (
        sessionize_intervals(
            intervals, partition_keys, "admission_date", "discharge_date"
        )
        .groupBy(*partition_keys, "run_start")
        .agg(F.max("discharge_date").alias("run_end"))
    )
    boundary_events = explode_rows(
        [record(day="run_start", change=lit(1)), record(day="run_end", change=lit(-1))]
    )
    daily_changes = (
        merged_intervals.select("hospital_id", boundary_events)
        .groupBy("hospital_id", greatest("day", lit(PERIOD_START)).alias("day"))
        .agg(F.sum("change").alias("change"))
    )
    return (
        fill_missing_dates(
            daily_changes, "hospital_id", "day", PERIOD_START, PERIOD_END
        )
        .withColumn(
            "patients",
            F.sum("change").over(Window.partitionBy("hospital_id").orderBy("day")),
        )
        .groupBy("hospital_id", month_start("day").alias("month"))
        .agg(
            F.sum("patients").alias("patient_nights"),
            avg("patients").alias("avg_patients"),
            F.max("patients").alias("peak_patients"),
        )
    )


def readmission_rates(stays: DataFrame) -> DataFrame:
    """Compute the 30-day readmission rate per discharging hospital and year, counting readmissions to any hospital."""
    return (
        stays.filter(
            col("stay_end").between(PERIOD_START, LAST_ELIGIBLE_DISCHARGE_DATE)
        )
        .groupBy("hospital_id", year_of("stay_end").alias("discharge_year"))
        .agg(
            count("*").alias("stay_count"),
            count_if(readmitted()).alias("readmission_count"),
        )
        .withColumn("readmission_rate", col("readmission_count") / col("stay_count"))
    )


def episode_costs(
    stays: DataFrame, carrier: DataFrame, post_discharge_days: int = 30
) -> DataFrame:
    """Sum each stay's payment and its in-stay and post-discharge physician claims, up to the next admission.

    To avoid a range join, stays and daily claim totals are unioned and the latest stay's dates are forward-filled
    per patient. Each window partition has at most two rows per calendar day.
    """
    admissions = stays.select(
        "patient_id",
        col("stay_start").alias("day"),
        "stay_start",
        "stay_end",
        "total_payment",
    )
    daily_claims = (
        carrier.groupBy("patient_id", col("claims_start_date").alias("day"))
        .agg(count("*").alias("claims"), total("payment_amt").alias("payment"))
        .filter(col("day").isNotNull())
    )
    # A patient's stays never overlap, so the latest start and the latest end belong to the same stay.
    running_window = Window.partitionBy("patient_id").orderBy("day")
    is_during_stay = col("day") <= col("stay_end")
    return (
        union_allow_missing_columns([admissions, daily_claims])
        .withColumns(
            {
                name: F.max(name).over(running_window)
                for name in ("stay_start", "stay_end")
            }
        )
        .filter(datediff("day", "stay_end") <= post_discharge_days)
        .groupBy("patient_id", "stay_start", "stay_end")
        .agg(
            coalesce(F.sum("claims"), lit(0)).alias("carrier_claims"),
            total("total_payment").alias("stay_payment"),
            total("payment", where=is_during_stay).alias("during_payment"),
            total("payment", where=~is_during_stay).alias("after_payment"),
            total(coalesce("total_payment", "payment")).alias("episode_payment"),
        )
    )
