"""Longitudinal studies: new-diagnosis cohorts and post-discharge survival."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    desc,
    lit,
    make_date,
    product,
    unix_date,
    when,
)

from claimlake.functions import age_band, total, year_of
from claimlake.models.marts import is_in_reporting_period
from claimlake.operators.joins import lookup, union_allow_missing_columns
from claimlake.session import materialize

STUDY_DAYS = 365


def new_diagnosis_cohorts(
    diagnoses: DataFrame, enrollment: DataFrame, fact: DataFrame, year: int
) -> DataFrame:
    """Return one row per patient and code first diagnosed in ``year``, with all-cause pre- and post-index payments.

    Identifying a new diagnosis requires a one-year washout period, so the patient must have twelve months of coverage
    in the prior year and be enrolled in ``year``. Payments on the ``index_date`` count towards ``payment_after``.
    A patient is ``fully_followed`` if they have twelve months of coverage in both ``year`` and the following year.
    """

    def is_fully_covered(coverage_year: int) -> Column:
        return bool_or((col("year") == coverage_year) & (col("covered_months") == 12))

    patients = enrollment.groupBy("patient_id").agg(
        (is_fully_covered(year - 1) & bool_or(col("year") == year)).alias("eligible"),
        (is_fully_covered(year) & is_fully_covered(year + 1)).alias("fully_followed"),
    )
    onsets = diagnoses.groupBy("patient_id", "diagnosis_code").agg(
        F.min("claims_start_date").alias("index_date")
    )
    cohorts = lookup(
        onsets.filter(F.year("index_date") == year),
        patients.filter("eligible"),
        "patient_id",
        "inner",
    )
    cohorts = materialize(cohorts, "cohorts")
    join_keys = ["patient_id", "index_date"]
    return lookup(
        cohorts,
        _sum_pre_post_index_payments(cohorts.select(join_keys), fact),
        join_keys,
    ).select(
        "patient_id",
        "diagnosis_code",
        "index_date",
        "payment_before",
        "payment_after",
        "fully_followed",
    )


def post_discharge_survival(stays: DataFrame, beneficiaries: DataFrame) -> DataFrame:
    """Estimate a survival curve per five-year age band, from each patient's first discharge in the reporting period.

    Living patients are censored at the end of their latest snapshot year. Deceased patients without a death date and
    patients whose follow-up ends before discharge are excluded.
    """
    discharges = (
        stays.filter(is_in_reporting_period("stay_end"))
        .groupBy("patient_id")
        .agg(F.min("stay_end").alias("stay_end"))
    )
    died = col("vital_status") == "Deceased"
    censor_date = make_date(col("snapshot_year").cast("int"), lit(12), lit(31))
    followup = discharges.join(beneficiaries, "patient_id").select(
        age_band(year_of("stay_end") - year_of("birth_date")).alias("age_band"),
        datediff(
            when(died, col("death_date")).otherwise(censor_date), "stay_end"
        ).alias("followup_days"),
        died.alias("died"),
    )
    return kaplan_meier(followup.filter(col("followup_days") >= 0), "age_band")


def kaplan_meier(subjects: DataFrame, stratum_col: str) -> DataFrame:
    """Compute the Kaplan-Meier estimate per stratum from each subject's ``followup_days`` and ``died`` event flag.

    Subjects are still at risk on the day they are censored. Counts are pre-aggregated, so each window partition has
    one row per day regardless of the number of subjects.
    """
    daily_counts = subjects.groupBy(
        stratum_col, col("followup_days").cast("long").alias("followup_days")
    ).agg(
        count_if("died").alias("death_count"),
        count_if(~col("died")).alias("censored_count"),
    )
    window = Window.partitionBy(stratum_col)
    at_risk = F.sum(col("death_count") + col("censored_count")).over(
        window.orderBy(desc("followup_days"))
    )
    survival = product(1 - col("death_count") / col("at_risk")).over(
        window.orderBy("followup_days")
    )
    return daily_counts.withColumn("at_risk", at_risk).select(
        stratum_col,
        "followup_days",
        "at_risk",
        "death_count",
        "censored_count",
        survival.alias("survival"),
    )


def _sum_pre_post_index_payments(index_dates: DataFrame, fact: DataFrame) -> DataFrame:
    """Sum payments before and after each index date. Claims are pre-aggregated by day and never joined to diagnoses."""
    payments = fact.select(
        "patient_id", col("claims_start_date").alias("index_date"), "payment_amt"
    )
    daily = (
        union_allow_missing_columns(
            [payments, index_dates.withColumn("is_index", lit(True))]
        )
        .groupBy("patient_id", "index_date")
        .agg(total("payment_amt").alias("paid"), bool_or("is_index").alias("is_index"))
    )
    patient_window = Window.partitionBy("patient_id").orderBy(unix_date("index_date"))
    payment_cols = {
        "payment_before": total(
            "paid", over=patient_window.rangeBetween(-STUDY_DAYS, -1)
        ),
        "payment_after": total(
            "paid", over=patient_window.rangeBetween(0, STUDY_DAYS - 1)
        ),
    }
    return (
        daily.withColumns(payment_cols)
        .filter("is_index")
        .select("patient_id", "index_date", *payment_cols)
    )
