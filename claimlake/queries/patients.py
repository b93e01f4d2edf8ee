"""Patient and diagnosis analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from claimlake.analytics import diagnoses, patients, studies
from claimlake.models.dataset import Claims, resolve_dataset
from claimlake.models.stays import build_stay_spans
from claimlake.sources.manifest import INPATIENT


def patient_cost_accumulator(spark: SparkSession, claims: Claims) -> DataFrame:
    """Compute each patient's cumulative out-of-pocket cost within each year."""
    return patients.cost_accumulator(resolve_dataset(spark, claims).fact)


def patient_cost_outliers(spark: SparkSession, claims: Claims) -> DataFrame:
    """Find claims whose out-of-pocket cost is an outlier for their age band and claim category."""
    return patients.cost_outliers(resolve_dataset(spark, claims).fact)


def chronic_condition_costs(spark: SparkSession, claims: Claims) -> DataFrame:
    """Compare the annual cost of members with and without each chronic condition."""
    return patients.chronic_condition_costs(resolve_dataset(spark, claims).member_years)


def claims_after_death(spark: SparkSession, claims: Claims) -> DataFrame:
    """Find claims that start after the patient's recorded date of death."""
    dataset = resolve_dataset(spark, claims)
    return patients.claims_after_death(dataset.fact, dataset.beneficiaries)


def claims_without_cover(spark: SparkSession, claims: Claims) -> DataFrame:
    """Report payments for patients who lacked the required coverage in the claim year."""
    dataset = resolve_dataset(spark, claims)
    return patients.claims_without_cover(dataset.fact, dataset.enrolment_years)


def enrollment_flow(spark: SparkSession, claims: Claims) -> DataFrame:
    """Report year-over-year enrolment changes: members who joined, stayed, moved, died or left."""
    return patients.enrollment_flow(resolve_dataset(spark, claims).snapshots)


def post_discharge_survival(spark: SparkSession, claims: Claims) -> DataFrame:
    """Compute Kaplan-Meier curves by age band for survival after a patient's first inpatient stay."""
    dataset = resolve_dataset(spark, claims)
    return studies.post_discharge_survival(
        build_stay_spans(dataset.inpatient), dataset.beneficiaries
    )


def spend_by_diagnosis_chapter(spark: SparkSession, claims: Claims) -> DataFrame:
    """Aggregate annual spending into the 19 diagnosis chapters (body systems)."""
    return diagnoses.spend_by_chapter(resolve_dataset(spark, claims).fact)


def top_diagnoses_per_state(spark: SparkSession, claims: Claims) -> DataFrame:
    """Return the top five diagnoses by total payment in each state."""
    return diagnoses.top_diagnoses_per_state(resolve_dataset(spark, claims).fact)


def diagnosis_spend_growth(spark: SparkSession, claims: Claims) -> DataFrame:
    """Compute each diagnosis's contribution to the year-over-year change in spending."""
    return diagnoses.diagnosis_spend_growth(resolve_dataset(spark, claims).fact)


def diagnosis_pairs(spark: SparkSession, claims: Claims) -> DataFrame:
    """Return pairs of primary diagnoses that co-occur in the same patients, with their lift."""
    return diagnoses.diagnosis_pairs(resolve_dataset(spark, claims).fact)


def frequent_diagnosis_sets(spark: SparkSession, claims: Claims) -> DataFrame:
    """Find frequent itemsets of diagnoses on inpatient claims."""
    return diagnoses.frequent_diagnosis_sets(
        resolve_dataset(spark, claims).raw(INPATIENT)
    )
