"""Shared measures on the claims fact table that keep aggregations consistent across reports."""

from pyspark.sql import Column
from pyspark.sql.functions import count

from claimlake.functions import month_start, total, year_of


def claim_count() -> Column:
    """Count rows, including duplicates."""
    return count("*").alias("claim_count")


def total_payment() -> Column:
    """Sum insurer payments, net of adjustments."""
    return total("payment_amt").alias("total_payment")


def total_patient_cost() -> Column:
    """Sum patient out-of-pocket costs."""
    return total("total_patient_cost").alias("total_patient_cost")


def claim_year() -> Column:
    """Return the year of the claim's start date."""
    return year_of("claims_start_date").alias("claim_year")


def claim_month() -> Column:
    """Return the first day of the month in which the claim starts."""
    return month_start("claims_start_date").alias("claim_month")
