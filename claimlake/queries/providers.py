"""Provider, provider network and hospital analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from claimlake.analytics import hospitals, network, providers
from claimlake.models.dataset import Claims, resolve_dataset
from claimlake.models.stays import build_stay_spans


def provider_scorecard(spark: SparkSession, claims: Claims) -> DataFrame:
    """Return activity, reach and payment metrics for each provider."""
    return providers.provider_scorecard(resolve_dataset(spark, claims).provider_roles)


def provider_peer_outliers(spark: SparkSession, claims: Claims) -> DataFrame:
    """Find providers whose allowed charge for a procedure is at least twice the peer median."""
    return providers.peer_outliers(resolve_dataset(spark, claims).carrier_lines)


def patient_provider_attribution(spark: SparkSession, claims: Claims) -> DataFrame:
    """Attribute each patient to their most visited provider in each year."""
    return providers.patient_attribution(resolve_dataset(spark, claims).carrier)


def duplicate_billing(spark: SparkSession, claims: Claims) -> DataFrame:
    """Find services billed under more than one claim ID."""
    return providers.duplicate_billing(resolve_dataset(spark, claims).carrier_lines)


def provider_shared_patients(spark: SparkSession, claims: Claims) -> DataFrame:
    """Find pairs of providers who share at least three patients."""
    return network.shared_patients(_treated_patients(spark, claims))


def provider_network_components(spark: SparkSession, claims: Claims) -> DataFrame:
    """Find the connected components of the shared-patient provider graph."""
    return network.network_components(_treated_patients(spark, claims))


def provider_communities(spark: SparkSession, claims: Claims) -> DataFrame:
    """Detect communities in the shared-patient provider graph."""
    return network.care_communities(_treated_patients(spark, claims))


def provider_referral_rank(spark: SparkSession, claims: Claims) -> DataFrame:
    """Rank providers by inbound patient flow from other providers."""
    return network.referral_rank(resolve_dataset(spark, claims).carrier)


def hospital_drg_benchmark(spark: SparkSession, claims: Claims) -> DataFrame:
    """Benchmark each hospital's payments and length of stay against its DRG case mix."""
    return hospitals.drg_benchmark(resolve_dataset(spark, claims).inpatient)


def hospital_bed_occupancy(spark: SparkSession, claims: Claims) -> DataFrame:
    """Compute each hospital's monthly patient nights, with mean and peak nightly occupancy."""
    return hospitals.bed_occupancy(resolve_dataset(spark, claims).inpatient)


def readmissions_30_day(spark: SparkSession, claims: Claims) -> DataFrame:
    """Compute the 30-day readmission rate by hospital and year."""
    return hospitals.readmission_rates(
        build_stay_spans(resolve_dataset(spark, claims).inpatient)
    )


def stay_episode_costs(spark: SparkSession, claims: Claims) -> DataFrame:
    """Compute each inpatient stay's episode cost, including carrier claims during the stay and the next 30 days."""
    dataset = resolve_dataset(spark, claims)
    return hospitals.episode_costs(build_stay_spans(dataset.inpatient), dataset.carrier)


def _treated_patients(spark: SparkSession, claims: Claims) -> DataFrame:
    return network.treated_patients(resolve_dataset(spark, claims).provider_roles)
