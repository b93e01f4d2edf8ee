"""Spending by state, time and payer."""

from pyspark.sql import DataFrame, SparkSession

from claimlake.analytics import spending
from claimlake.models.dataset import Claims, resolve_dataset
from claimlake.models.marts import build_date_dimension


def spend_cube(spark: SparkSession, claims: Claims) -> DataFrame:
    """Compute dashboard totals for every combination of state, year and claim category."""
    return spending.spend_cube(resolve_dataset(spark, claims).fact)


def spend_by_state_at_claim_time(spark: SparkSession, claims: Claims) -> DataFrame:
    """Aggregate spending by the patient's state of residence at the time of the claim."""
    dataset = resolve_dataset(spark, claims)
    return spending.spend_by_state_at_claim_time(dataset.fact, dataset.snapshots)


def spend_per_member_month(spark: SparkSession, claims: Claims) -> DataFrame:
    """Compute per-member-per-month (PMPM) spending by state and year."""
    return spending.spend_per_member_month(resolve_dataset(spark, claims).member_years)


def age_adjusted_state_spend(spark: SparkSession, claims: Claims) -> DataFrame:
    """Compare each state's annual spending with the amount expected for its age and gender mix."""
    return spending.age_adjusted_state_spend(
        resolve_dataset(spark, claims).member_years
    )


def spend_growth_factors(spark: SparkSession, claims: Claims) -> DataFrame:
    """Decompose each state's year-over-year spending change into membership, utilization and price effects."""
    return spending.spend_growth_factors(resolve_dataset(spark, claims).member_years)


def calendar_spend(spark: SparkSession, claims: Claims) -> DataFrame:
    """Join daily claims and spending to the date dimension, for slicing by quarter, month or day of week."""
    return spending.calendar_spend(
        resolve_dataset(spark, claims).fact, build_date_dimension(spark)
    )


def daily_cost_calendar(spark: SparkSession, claims: Claims) -> DataFrame:
    """Return gap-filled daily out-of-pocket cost by state, with a moving average and a year-to-date total."""
    return spending.daily_cost_calendar(resolve_dataset(spark, claims).fact)


def payer_mix(spark: SparkSession, claims: Claims) -> DataFrame:
    """Break down quarterly claim cost by payer."""
    dataset = resolve_dataset(spark, claims)
    return spending.payer_mix(dataset.inpatient, dataset.carrier)


def spend_concentration(spark: SparkSession, claims: Claims) -> DataFrame:
    """Compute the highest-cost patients' share of annual spending."""
    return spending.spend_concentration(resolve_dataset(spark, claims).fact)
