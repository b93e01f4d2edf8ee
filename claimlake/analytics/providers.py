"""Physician and laboratory reports on activity, patient attribution and billing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    min_by,
    struct,
    try_divide,
    unix_date,
)

from claimlake.functions import all_present, mean, round_to_cents, surrogate_key, total
from claimlake.models.marts import PROVIDER_ROLES, is_in_reporting_period
from claimlake.models.measures import claim_count, claim_year
from claimlake.operators.joins import lookup
from claimlake.operators.ranking import exact_medians
from claimlake.session import materialize

SERVICE_KEY = ["patient_id", "provider_npi", "procedure_code", "claims_start_date"]


def provider_scorecard(provider_roles: DataFrame) -> DataFrame:
    """Return each provider's claim counts by role, distinct patient count, payments, and first and last claim dates."""
    role = col("role")
    providers = provider_roles.groupBy("provider_npi").agg(
        *(count_if(role == name).alias(f"{name}_claims") for name in PROVIDER_ROLES),
        # Spark computes distinct counts by grouping on the values first, which spreads a skewed key across all tasks.
        count_distinct("patient_id").alias("patient_count"),
        total("payment_amt", where=role == "attending").alias("attending_payment"),
        total("payment_amt", where=role == "carrier").alias("carrier_payment"),
        F.min("claims_start_date").alias("first_claim_date"),
        F.max("claims_start_date").alias("last_claim_date"),
    )
    return providers.select(surrogate_key("provider_npi").alias("provider_key"), "*")


def peer_outliers(
    claim_lines: DataFrame, min_lines: int = 3, min_peers: int = 5, min_ratio: float = 2
) -> DataFrame:
    """Find providers whose mean allowed charge for a procedure is at least ``min_ratio`` times the exact peer median.

    Peers are all providers with at least ``min_lines`` charged lines for the procedure. Procedures with fewer than
    ``min_peers`` peers are excluded.
    """
    charges = (
        claim_lines.filter(
            all_present("provider_npi", "procedure_code")
            & (col("allowed_charge_amt") > 0)
        )
        .groupBy("procedure_code", "provider_npi")
        .agg(
            count("*").alias("line_count"),
            mean("allowed_charge_amt").alias("avg_allowed"),
        )
    )
    peers = materialize(charges.filter(col("line_count") >= min_lines), "peers")
    medians = exact_medians(peers, ["procedure_code"], "avg_allowed").filter(
        col("group_rows") >= min_peers
    )
    charge_ratios = lookup(peers, medians, "procedure_code", "inner").select(
        "procedure_code",
        "provider_npi",
        "line_count",
        col("group_rows").alias("peer_count"),
        "avg_allowed",
        col("median").alias("peer_median"),
        try_divide("avg_allowed", "median").alias("charge_ratio"),
    )
    return charge_ratios.filter(F.round("charge_ratio", 6) >= min_ratio)


def yearly_visits(carrier: DataFrame) -> DataFrame:
    """Return the visit-day count and last visit date per patient, provider and year of the reporting period."""
    return (
        carrier.filter(
            col("provider_physician_npi").isNotNull() & is_in_reporting_period()
        )
        .groupBy(
            "patient_id",
            claim_year(),
            col("provider_physician_npi").alias("provider_npi"),
        )
        .agg(
            count_distinct("claims_start_date").alias("visits"),
            F.max("claims_start_date").alias("last_visit"),
        )
    )


def patient_attribution(carrier: DataFrame) -> DataFrame:
    """Attribute each patient-year to the provider with most visit days. Break ties by latest visit, then lowest NPI."""
    sort_key = struct(-col("visits"), -unix_date("last_visit"), "provider_npi")
    return (
        yearly_visits(carrier)
        .groupBy("patient_id", "claim_year")
        .agg(
            F.min(sort_key)["provider_npi"].alias("provider_npi"),
            F.max("visits").alias("visit_count"),
            F.sum("visits").alias("total_visits"),
            count("*").alias("provider_count"),
        )
        .withColumn("visit_share", col("visit_count") / col("total_visits"))
    )


def duplicate_billing(claim_lines: DataFrame) -> DataFrame:
    """Find services billed under multiple claim IDs, with the amount paid in excess of the first claim.

    Resubmissions under the same claim ID are deduplicated first.
    """
    return (
        claim_lines.filter(all_present(*SERVICE_KEY))
        .groupBy(*SERVICE_KEY, "claim_id")
        .agg(F.max("payment_amt").alias("amount"))
        .groupBy(SERVICE_KEY)
        .agg(
            claim_count(),
            F.min("claim_id").alias("first_claim_id"),
            round_to_cents(total("amount") - min_by("amount", "claim_id")).alias(
                "excess_payment"
            ),
        )
        .filter(col("claim_count") > 1)
    )
