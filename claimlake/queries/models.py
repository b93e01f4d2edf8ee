"""Staging models, marts and the summary tables shared by reports."""

from pyspark.sql import DataFrame, SparkSession

from claimlake.models import marts, members, stays
from claimlake.models.dataset import Claims, resolve_dataset
from claimlake.plans.stored_fact import MONTH_COLUMN, store_fact
from claimlake.session import scratch_path
from claimlake.sources.published import PublishedTable


def stg_beneficiary_snapshots(spark: SparkSession, claims: Claims) -> DataFrame:
    """Return the union of the three yearly enrolment files, with columns renamed and cast."""
    return resolve_dataset(spark, claims).snapshots


def stg_beneficiaries(spark: SparkSession, claims: Claims) -> DataFrame:
    """Return the latest enrolment snapshot for each patient."""
    return resolve_dataset(spark, claims).beneficiaries


def stg_inpatient(spark: SparkSession, claims: Claims) -> DataFrame:
    """Hospital claims, renamed and typed, with what the patient owes."""
    return resolve_dataset(spark, claims).inpatient


def stg_carrier(spark: SparkSession, claims: Claims) -> DataFrame:
    """Return both carrier batches with columns renamed and cast, using each claim's first service line."""
    return resolve_dataset(spark, claims).carrier


def carrier_claim_lines(spark: SparkSession, claims: Claims) -> DataFrame:
    """Return carrier claims with one row per service line."""
    return resolve_dataset(spark, claims).carrier_lines


def fct_medical_claims(spark: SparkSession, claims: Claims) -> DataFrame:
    """Read the claims fact table, first writing it partitioned by month if it is not already stored."""
    dataset = resolve_dataset(spark, claims)
    return (
        dataset.fact
        if dataset.stored_fact
        else store_fact(dataset.fact, scratch_path(spark, "fact"))
        .read()
        .drop(MONTH_COLUMN)
    )


def dim_providers(spark: SparkSession, claims: Claims) -> DataFrame:
    """Read the provider dimension, first building and writing it if it is not already stored."""
    dataset = resolve_dataset(spark, claims)
    if dataset.stored_providers:
        return dataset.stored_providers()
    table = PublishedTable(spark, scratch_path(spark, "providers"))
    table.replace(marts.build_provider_dimension(dataset.inpatient, dataset.carrier))
    return table.read()


def member_years(spark: SparkSession, claims: Claims) -> DataFrame:
    """Return one row per member and year, with attributes, coverage, chronic conditions, claims and cost."""
    return resolve_dataset(spark, claims).member_years.drop(
        "medical_months", "cover_stated", "condition_bits"
    )


def beneficiary_history(spark: SparkSession, claims: Claims) -> DataFrame:
    """Return every version of each patient's attributes with its effective years (SCD Type 2)."""
    return members.build_beneficiary_history(resolve_dataset(spark, claims).snapshots)


def inpatient_stays(spark: SparkSession, claims: Claims) -> DataFrame:
    """Hospital claims merged into continuous stays."""
    return stays.inpatient_stays(resolve_dataset(spark, claims).inpatient)
