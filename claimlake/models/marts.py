"""Gold layer: the claims fact table and the provider and date dimensions."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofweek,
    expr,
    lit,
    month,
    quarter,
    weekday,
    when,
)

from claimlake.functions import surrogate_key, surrogate_key_sql, year_of
from claimlake.operators.joins import lookup
from claimlake.sources.manifest import ENROLMENT_YEARS

# Reporting period. The fact table includes the last day; the date dimension ends one day earlier.
PERIOD_START = date(min(ENROLMENT_YEARS), 1, 1)
PERIOD_END = date(max(ENROLMENT_YEARS), 12, 31)
CALENDAR_END = PERIOD_END - timedelta(days=1)

INPATIENT_CATEGORY = "Inpatient"
CARRIER_CATEGORY = "Carrier"
PROVIDER_ROLES = ("attending", "operating", "carrier")

CLAIM_COLUMNS = (
    "patient_id",
    "claim_id",
    "segment",
    "claims_start_date",
    "claims_end_date",
    "payment_amt",
    "total_patient_cost",
    "primary_diagnosis_code",
)
CLAIM_KEY_FIELDS = ("claim_id", "claim_category", "segment")
PHYSICIAN_COLUMNS = (
    "attending_physician_npi",
    "operating_physician_npi",
    "provider_physician_npi",
)

# Columns the marts read from the staged claims and from each patient's latest snapshot.
INPUT_COLUMNS = (*CLAIM_COLUMNS, "length_of_stay_days", *PHYSICIAN_COLUMNS)
PATIENT_COLUMNS = ("birth_date", "gender", "state_code")


def is_in_reporting_period(date_column: str = "claims_start_date") -> Column:
    """Check whether a date falls in the reporting period.

    The column is referenced only once because a filter re-parses the raw date for every reference.
    """
    return expr(f"year({date_column}) IN ({', '.join(map(str, ENROLMENT_YEARS))})")


def union_period_claims(
    inpatient: DataFrame, carrier: DataFrame, *extra_columns: str
) -> DataFrame:
    """Union the staged inpatient and carrier claims that start in the reporting period on their common columns."""
    columns = (*CLAIM_COLUMNS, *extra_columns)
    inpatient_claims = inpatient.selectExpr(
        *columns, f"'{INPATIENT_CATEGORY}' AS claim_category", "length_of_stay_days"
    )
    carrier_claims = carrier.selectExpr(
        *columns, f"'{CARRIER_CATEGORY}' AS claim_category", "0L AS length_of_stay_days"
    )
    return inpatient_claims.unionByName(carrier_claims).filter(is_in_reporting_period())


def add_diagnosis_descriptions(claims: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the primary diagnosis description. Duplicate codes fan out the join, which the fact table's tests report."""
    descriptions = codes.selectExpr(
        "icd9_code AS primary_diagnosis_code",
        "description AS primary_diagnosis_description",
    )
    return claims.join(descriptions, "primary_diagnosis_code", "left")


def build_claims_fact(
    inpatient: DataFrame, carrier: DataFrame, beneficiaries: DataFrame, codes: DataFrame
) -> DataFrame:
    """Enrich the reporting period's claims with a surrogate key, latest patient attributes and diagnosis description.

    Claims with unmatched patients or diagnoses are kept with null attributes. The claims may be streaming DataFrames.
    """
    # The patient join shuffles, so run it before descriptions and keys widen the rows.
    claims = lookup(
        union_period_claims(inpatient, carrier), beneficiaries, "patient_id"
    )
    return add_diagnosis_descriptions(claims, codes).selectExpr(
        f"{surrogate_key_sql(*CLAIM_KEY_FIELDS)} AS medical_claim_pk",
        *CLAIM_COLUMNS,
        "claim_category",
        "length_of_stay_days",
        # Age reached during the claim's calendar year, even if the birthday falls after the claim date.
        "bigint(year(claims_start_date) - year(birth_date)) AS patient_age_at_claim",
        "payment_amt + total_patient_cost AS total_gross_claim_amt",
        "primary_diagnosis_description",
        *PATIENT_COLUMNS,
    )


def provider_roles(inpatient: DataFrame, carrier: DataFrame) -> DataFrame:
    """Unpivot staged claims to one row per claim, physician and ``role`` (one of ``PROVIDER_ROLES``)."""
    claim_columns = ["patient_id", "claims_start_date", "payment_amt"]
    inpatient_roles = {
        "attending_physician_npi": "attending",
        "operating_physician_npi": "operating",
    }
    inpatient_providers = inpatient.withColumnsRenamed(inpatient_roles).unpivot(
        claim_columns, list(inpatient_roles.values()), "role", "provider_npi"
    )
    carrier_providers = carrier.select(
        *claim_columns,
        lit("carrier").alias("role"),
        col("provider_physician_npi").alias("provider_npi"),
    )
    return inpatient_providers.unionByName(carrier_providers).filter(
        col("provider_npi").isNotNull()
    )


def build_provider_dimension(inpatient: DataFrame, carrier: DataFrame) -> DataFrame:
    """Build one row per distinct physician in the staged claims, regardless of claim date."""
    providers = provider_roles(inpatient, carrier).select("provider_npi").distinct()
    return providers.select(
        surrogate_key("provider_npi").alias("provider_key"), "provider_npi"
    )


def day_type(date_column: str) -> Column:
    """Return 'Weekend' for Saturday and Sunday, otherwise 'Weekday'."""
    return when(weekday(date_column) >= 5, "Weekend").otherwise("Weekday")


def build_date_dimension(
    spark: SparkSession, start_date: date = PERIOD_START, end_date: date = CALENDAR_END
) -> DataFrame:
    """Build one row per day from ``start_date`` to ``end_date``, inclusive. ``day_of_week`` is 1 for Sunday."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias("date_actual")
    ).select(
        "date_actual",
        year_of("date_actual").alias("year"),
        quarter("date_actual").cast("long").alias("quarter"),
        month("date_actual").cast("long").alias("month"),
        date_format("date_actual", "MMMM").alias("month_name"),
        dayofweek("date_actual").cast("long").alias("day_of_week"),
        day_type("date_actual").alias("day_type"),
    )
