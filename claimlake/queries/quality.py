"""Data quality tests and audits."""

from pyspark.sql import DataFrame, SparkSession

from claimlake.models.dataset import Claims, resolve_dataset
from claimlake.models.marts import build_date_dimension
from claimlake.quality import audits, checks, consistency
from claimlake.quality.quarantine import quarantine_raw_rows
from claimlake.session import scratch_path


def fact_quality_report(spark: SparkSession, claims: Claims) -> DataFrame:
    """Run the data quality tests declared on the claims fact table and return their results."""
    return checks.run_tests(resolve_dataset(spark, claims).fact, checks.FACT_TESTS)


def dq_unique(spark: SparkSession, claims: Claims) -> DataFrame:
    """Find duplicate keys in the fact table."""
    return checks.UNIQUE_CLAIM_KEY_TEST.failures(resolve_dataset(spark, claims).fact)


def dq_not_null(spark: SparkSession, claims: Claims) -> DataFrame:
    """Report the frequency of nulls in each fact table column."""
    return checks.check_completeness(resolve_dataset(spark, claims).fact)


def dq_accepted_range(spark: SparkSession, claims: Claims) -> DataFrame:
    """Find fact rows whose payment is below the accepted range."""
    failures = checks.PAYMENT_RANGE_TEST.failures(resolve_dataset(spark, claims).fact)
    return failures.select(
        "medical_claim_pk",
        "patient_id",
        "claim_id",
        "claim_category",
        "claims_start_date",
        "payment_amt",
    )


def raw_row_quarantine(spark: SparkSession, claims: Claims) -> DataFrame:
    """Split the raw tables into accepted and quarantined rows, and return every validation error."""
    return quarantine_raw_rows(
        spark, resolve_dataset(spark, claims), scratch_path(spark, "validated")
    )


def layer_reconciliation(spark: SparkSession, claims: Claims) -> DataFrame:
    """Reconcile claim row counts and amounts from the raw layer to the fact table."""
    return audits.layer_reconciliation(resolve_dataset(spark, claims))


def fact_orphan_keys(spark: SparkSession, claims: Claims) -> DataFrame:
    """Find patient, diagnosis and date keys in the fact table that are missing from their lookup tables."""
    dataset = resolve_dataset(spark, claims)
    return audits.find_orphan_keys(
        dataset.fact, dataset.beneficiaries, dataset.codes, build_date_dimension(spark)
    )


def diagnosis_code_repair(spark: SparkSession, claims: Claims) -> DataFrame:
    """Suggest the most likely valid code for each primary diagnosis missing from the code list."""
    dataset = resolve_dataset(spark, claims)
    return audits.diagnosis_code_repair(
        dataset.inpatient, dataset.carrier, dataset.codes
    )


def carrier_batch_overlap(spark: SparkSession, claims: Claims) -> DataFrame:
    """Find claims present in both carrier batches and classify them as duplicates or corrections."""
    return audits.carrier_batch_overlap(resolve_dataset(spark, claims).carrier)


def carrier_first_line_undercount(spark: SparkSession, claims: Claims) -> DataFrame:
    """Compute the monthly carrier payments missed by counting only each claim's first service line."""
    return audits.compute_first_line_undercount(
        resolve_dataset(spark, claims).carrier_lines
    )


def enrolment_conflicts(spark: SparkSession, claims: Claims) -> DataFrame:
    """Find patients with inconsistent enrolment snapshots and report the conflicts."""
    return consistency.enrolment_conflicts(resolve_dataset(spark, claims).snapshots)


def implausible_claim_dates(spark: SparkSession, claims: Claims) -> DataFrame:
    """Find claims whose dates are inconsistent with each other, the days billed or the patient's birth date."""
    dataset = resolve_dataset(spark, claims)
    return consistency.implausible_claim_dates(
        dataset.inpatient, dataset.carrier, dataset.beneficiaries
    )
