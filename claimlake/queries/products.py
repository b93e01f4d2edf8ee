"""Data products for downstream consumers. Each is written to ``target`` and read back; a rerun overwrites it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimlake.analytics import studies
from claimlake.models import bridge
from claimlake.models.dataset import Claims, resolve_dataset
from claimlake.models.marts import PERIOD_END, PERIOD_START
from claimlake.plans.extract import MIN_PATIENTS_PER_GROUP, export_claims
from claimlake.session import scratch_path
from claimlake.sources.published import PublishedTable

# This secret is public, so any extract shared externally must use its own.
EXAMPLE_SECRET = "extract-1"


def claim_provider_bridge(
    spark: SparkSession, claims: Claims, target: str | None = None
) -> DataFrame:
    """Publish the claim-provider bridge table, with weights that allocate spending without double counting."""
    dataset = resolve_dataset(spark, claims).starting_between(PERIOD_START, PERIOD_END)
    table = _product_table(spark, target)
    table.replace(bridge.claim_provider_bridge(dataset.inpatient, dataset.carrier))
    return table.read()


def new_diagnosis_cohorts(
    spark: SparkSession, claims: Claims, target: str | None = None, year: int = 2009
) -> DataFrame:
    """Publish cohorts of patients newly diagnosed in ``year``, with spending in the 365 days before and after."""
    dataset = resolve_dataset(spark, claims)
    table = _product_table(spark, target)
    diagnoses = dataset.starting_between(date.min, date(year, 12, 31)).diagnoses
    table.replace(
        studies.new_diagnosis_cohorts(
            diagnoses, dataset.enrolment_years, dataset.fact, year
        )
    )
    return table.read()


def research_claims_extract(
    spark: SparkSession,
    claims: Claims,
    target: str | None = None,
    secret: str = EXAMPLE_SECRET,
    least_patients: int = MIN_PATIENTS_PER_GROUP,
) -> DataFrame:
    """Publish pseudonymized claims for external analysts, generalizing dates and ages and suppressing small groups."""
    table = _product_table(spark, target)
    export_claims(resolve_dataset(spark, claims).fact, table, secret, least_patients)
    return table.read()


def _product_table(spark: SparkSession, target: str | None) -> PublishedTable:
    return PublishedTable(spark, target or scratch_path(spark, "product"))
