"""Queries that train and apply predictive models."""

from pyspark.sql import DataFrame, SparkSession

from claimlake.learning.billing_anomalies import rank_billing_anomalies
from claimlake.learning.claim_payment import predict_claim_payments
from claimlake.learning.forecast import forecast_patient_cost
from claimlake.learning.member_cost import predict_next_year_cost
from claimlake.learning.readmission import predict_readmissions, stay_features
from claimlake.learning.segments import segment_members
from claimlake.models.dataset import Claims, resolve_dataset


def next_year_cost_model(spark: SparkSession, claims: Claims) -> DataFrame:
    """Return predicted and actual 2010 payments for each member enrolled in 2009."""
    return predict_next_year_cost(resolve_dataset(spark, claims).member_years)


def readmission_risk_model(spark: SparkSession, claims: Claims) -> DataFrame:
    """Predict the 30-day readmission risk for each inpatient stay ending in 2010."""
    dataset = resolve_dataset(spark, claims)
    return predict_readmissions(
        stay_features(dataset.inpatient, dataset.carrier, dataset.enrolment_years)
    )


def inpatient_payment_model(spark: SparkSession, claims: Claims) -> DataFrame:
    """Return the predicted and actual payment for each 2010 inpatient claim."""
    return predict_claim_payments(resolve_dataset(spark, claims).inpatient)


def patient_segments(spark: SparkSession, claims: Claims) -> DataFrame:
    """Cluster member years into six segments by age, morbidity, utilization and cost."""
    return segment_members(resolve_dataset(spark, claims).member_years)


def patient_cost_forecast(spark: SparkSession, claims: Claims) -> DataFrame:
    """Return forecast and actual out-of-pocket cost by state for July to December 2010."""
    return forecast_patient_cost(resolve_dataset(spark, claims).fact)


def provider_billing_anomalies(spark: SparkSession, claims: Claims) -> DataFrame:
    """Rank all providers for audit by how anomalous their billing is."""
    dataset = resolve_dataset(spark, claims)
    return rank_billing_anomalies(dataset.carrier_lines, dataset.inpatient)
