"""Dashboard reports on insurer spend, diagnosis costs and patient out-of-pocket costs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    row_number,
    trunc,
    try_divide,
    var_pop,
    when,
)

from claimlake.functions import age_band, mean, round_to_cents
from claimlake.models.measures import (
    claim_count,
    claim_month,
    total_patient_cost,
    total_payment,
)
from claimlake.operators.joins import lookup_null_safe
from claimlake.operators.ranking import top_n_per_key

TIME_GRAINS = ("day", "week", "month", "quarter", "year")


def spend_by_state(fact: DataFrame) -> DataFrame:
    """Aggregate claim count and insurer payment by state. Null states form a single group."""
    return fact.groupBy("state_code").agg(claim_count(), total_payment())


def monthly_state_spend(fact: DataFrame) -> DataFrame:
    """Aggregate claim count, insurer payment and patient cost by month and state."""
    return fact.groupBy(claim_month(), "state_code").agg(
        claim_count(), total_payment(), total_patient_cost()
    )


def daily_totals(fact: DataFrame) -> DataFrame:
    """Aggregate claim count, insurer payment and patient cost by day and claim category."""
    return fact.groupBy("claims_start_date", "claim_category").agg(
        claim_count(), total_payment(), total_patient_cost()
    )


def cost_by_diagnosis(fact: DataFrame) -> DataFrame:
    """Return the claim count and mean insurer payment per primary diagnosis code and description."""
    by_diagnosis = fact.groupBy(
        "primary_diagnosis_code", "primary_diagnosis_description"
    )
    return by_diagnosis.agg(claim_count(), mean("payment_amt").alias("avg_payment"))


def top_diagnoses(fact: DataFrame, top_n: int = 20) -> DataFrame:
    """Rank the ``top_n`` diagnoses by mean payment. The limit is applied before the single-partition window."""
    costs = cost_by_diagnosis(fact.filter(col("primary_diagnosis_code").isNotNull()))
    order_by = [
        F.round("avg_payment", 6).desc(),
        asc("primary_diagnosis_code"),
        asc_nulls_last("primary_diagnosis_description"),
    ]
    rank = row_number().over(Window.orderBy(order_by)).cast("long")
    return costs.orderBy(order_by).limit(top_n).select(rank.alias("cost_rank"), "*")


def patient_cost_trend(fact: DataFrame, grain: str = "month") -> DataFrame:
    """Aggregate claim count and out-of-pocket cost by period. ``claim_<grain>`` holds each period's start date."""
    if grain not in TIME_GRAINS:
        raise ValueError(
            f"The grain must be one of {', '.join(TIME_GRAINS)}, not {grain!r}."
        )
    period = (
        col("claims_start_date")
        if grain == "day"
        else trunc("claims_start_date", grain)
    )
    return fact.groupBy(period.alias(f"claim_{grain}")).agg(
        claim_count(), total_patient_cost()
    )


def cost_by_age(fact: DataFrame) -> DataFrame:
    """Return claims with a known patient age, with their age band and out-of-pocket cost rounded to cents."""
    return fact.filter(col("patient_age_at_claim").isNotNull()).select(
        "medical_claim_pk",
        "patient_id",
        "claim_category",
        "gender",
        age_band("patient_age_at_claim").alias("age_band"),
        "patient_age_at_claim",
        round_to_cents("total_patient_cost").alias("total_patient_cost"),
    )


def age_vs_cost(fact: DataFrame) -> DataFrame:
    """Count claims per combination of age and out-of-pocket cost for the scatter plot."""
    return (
        cost_by_age(fact)
        .groupBy("patient_age_at_claim", "total_patient_cost")
        .agg(claim_count())
    )


def age_cost_sample(fact: DataFrame, rows_per_stratum: int = 200) -> DataFrame:
    """Return a weighted sample for the scatter plot, stratified by claim category and age band.

    The claim key is a hash, so taking the first rows in key order gives a uniform, deterministic sample.
    """
    stratum_keys = ["claim_category", "age_band"]
    points = cost_by_age(fact).drop("patient_id", "gender").distinct()
    order_by = ["medical_claim_pk", "patient_age_at_claim", "total_patient_cost"]
    sample = top_n_per_key(points, stratum_keys, order_by, rows_per_stratum)
    weights = points.groupBy(stratum_keys).agg(
        greatest(count("*") / rows_per_stratum, lit(1.0)).alias("sample_weight")
    )
    # A null-safe join infers no not-null filter, so both sides reuse the same scan and shuffle of the points.
    return lookup_null_safe(sample, weights, stratum_keys).select(
        *points.columns, "sample_weight"
    )


def age_band_profile(fact: DataFrame) -> DataFrame:
    """Return the claim count, claim share, and mean and maximum out-of-pocket cost per five-year age band."""
    bands = fact.groupBy(age_band("patient_age_at_claim").alias("age_band")).agg(
        claim_count(),
        mean("total_patient_cost").alias("avg_patient_cost"),
        F.max("total_patient_cost").alias("max_patient_cost"),
    )
    # An unpartitioned window is safe: it has one row per band, and four-digit years allow fewer than 2,000 bands.
    share = col("claim_count") / F.sum("claim_count").over(Window.partitionBy())
    return bands.select(
        "age_band",
        "claim_count",
        share.alias("claim_share"),
        "avg_patient_cost",
        "max_patient_cost",
    )


def age_cost_regression(fact: DataFrame) -> DataFrame:
    """Fit a least-squares regression of out-of-pocket cost on age per claim category and gender in one aggregation."""
    age = col("patient_age_at_claim")
    cost = col("total_patient_cost")
    # Floating-point error can give constant values a tiny variance, so compare min and max to detect variation.
    ages_vary = F.min(age) < F.max(age)
    costs_vary = F.min(cost) < F.max(cost)
    covariance = covar_pop(age, cost)
    slope = when(ages_vary & costs_vary, try_divide(covariance, var_pop(age))).when(
        ages_vary, 0.0
    )
    return (
        cost_by_age(fact)
        .groupBy("claim_category", "gender")
        .agg(
            claim_count(),
            slope.alias("slope"),
            (mean(cost) - avg(age) * slope).alias("intercept"),
            when(costs_vary, try_divide(slope * covariance, var_pop(cost))).alias(
                "r_squared"
            ),
        )
    )
