"""Queries for the dashboard charts."""

from pyspark.sql import DataFrame, SparkSession

from claimlake.analytics import dashboard, estimates
from claimlake.models.dataset import Claims, resolve_dataset


def spend_by_state(spark: SparkSession, claims: Claims) -> DataFrame:
    """Return the total insurer payment per state."""
    return dashboard.spend_by_state(resolve_dataset(spark, claims).fact)


def cost_by_diagnosis(spark: SparkSession, claims: Claims) -> DataFrame:
    """Return the mean insurer payment per primary diagnosis."""
    return dashboard.cost_by_diagnosis(resolve_dataset(spark, claims).fact)


def top_diagnoses(spark: SparkSession, claims: Claims) -> DataFrame:
    """Return the top 20 diagnoses by mean payment."""
    return dashboard.top_diagnoses(resolve_dataset(spark, claims).fact)


def patient_cost_trend(spark: SparkSession, claims: Claims) -> DataFrame:
    """Return patient out-of-pocket cost per month."""
    return dashboard.patient_cost_trend(resolve_dataset(spark, claims).fact)


def age_vs_cost(spark: SparkSession, claims: Claims) -> DataFrame:
    """Return the scatter plot points for patient age versus out-of-pocket cost."""
    return dashboard.age_vs_cost(resolve_dataset(spark, claims).fact)


def age_band_profile(spark: SparkSession, claims: Claims) -> DataFrame:
    """Return claim counts and out-of-pocket cost per five-year age band."""
    return dashboard.age_band_profile(resolve_dataset(spark, claims).fact)


def age_cost_scatter_sample(spark: SparkSession, claims: Claims) -> DataFrame:
    """Return a deterministic, weighted sample of the scatter plot points, stratified by claim category and age band."""
    return dashboard.age_cost_sample(resolve_dataset(spark, claims).fact)


def age_cost_regression(spark: SparkSession, claims: Claims) -> DataFrame:
    """Fit a linear regression of out-of-pocket cost on age, per claim category and gender."""
    return dashboard.age_cost_regression(resolve_dataset(spark, claims).fact)


def approx_distinct_patients(spark: SparkSession, claims: Claims) -> DataFrame:
    """Return approximate distinct patient counts per state: by month, by year and overall."""
    return estimates.distinct_patients(resolve_dataset(spark, claims).fact)


def approx_payment_quantiles(spark: SparkSession, claims: Claims) -> DataFrame:
    """Return approximate quartiles and upper-tail quantiles of payments per state and claim category."""
    return estimates.payment_quantiles(resolve_dataset(spark, claims).fact)


def approx_heavy_hitters(spark: SparkSession, claims: Claims) -> DataFrame:
    """Return the providers, patients, diagnoses and procedures that each account for at least 1% of physician claims."""
    return estimates.heavy_hitters(resolve_dataset(spark, claims).carrier)
