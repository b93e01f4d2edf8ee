"""Export the claims fact table for external analysts, with pseudonymization and small-cell suppression."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_distinct, least, lit, sha2, when

from claimlake.functions import age_band, year_of
from claimlake.operators.joins import lookup_null_safe
from claimlake.session import materialize
from claimlake.sources.published import PublishedTable

logger = logging.getLogger(__name__)

# Attributes that a third party could use to re-identify a patient. Null is treated as a value of its own.
QUASI_IDENTIFIERS = ("claim_year", "age_band", "gender", "state_code")
CLAIM_DETAILS = (
    "claim_category",
    "primary_diagnosis_code",
    "payment_amt",
    "total_patient_cost",
)

MIN_PATIENTS_PER_GROUP = 11
BAND_YEARS, OLDEST_BAND = 10, 90
MASKED_STATE = "*"


@dataclass(frozen=True)
class SuppressionStats:
    """Counts of fact rows whose state was masked (``lost_state``), and of those still suppressed (``withheld``)."""

    lost_state: int
    withheld: int


def export_claims(
    fact: DataFrame,
    table: PublishedTable,
    secret: str,
    least_patients: int = MIN_PATIENTS_PER_GROUP,
) -> SuppressionStats:
    """Overwrite ``table`` with pseudonymized fact rows, generalizing dates to years and ages to ten-year bands.

    The state is masked in ``QUASI_IDENTIFIERS`` groups with fewer than ``least_patients`` patients. If a group is
    still too small when pooled with the matching masked groups, its rows are suppressed. Extracts that share a
    ``secret`` can be joined on ``patient_token``. The secret is never written to a table, but it appears in the
    query plan, so keep the job's event log private.
    """
    if not secret:
        raise ValueError("Without a secret, anybody could recompute the pseudonyms.")
    # Materialize so that the counts and the export use the same rows, even if the fact table changes concurrently.
    claims = materialize(_deidentify_claims(fact, secret), "coarse-claims")
    groups = materialize(
        _flag_suppressed_groups(claims, least_patients), "extract-groups"
    )

    export_df = lookup_null_safe(
        claims, groups.filter(~col("withheld")), QUASI_IDENTIFIERS, "inner"
    )
    state = when(col("lost_state"), MASKED_STATE).otherwise(col("state_code"))
    table.replace(
        export_df.withColumn("state_code", state).select(
            "patient_token", *QUASI_IDENTIFIERS, *CLAIM_DETAILS
        )
    )

    counts = groups.agg(
        *(F.sum(when(col(flag), col("claims"))) for flag in ("lost_state", "withheld"))
    ).first()
    stats = SuppressionStats(*(count or 0 for count in counts))
    logger.info(
        "Rows that lost their state: %d, of which withheld: %d",
        stats.lost_state,
        stats.withheld,
    )
    return stats


def _deidentify_claims(fact: DataFrame, secret: str) -> DataFrame:
    age = col("patient_age_at_claim")
    return fact.select(
        sha2(concat(lit(f"{secret}:"), "patient_id"), 256).alias("patient_token"),
        year_of("claims_start_date").alias("claim_year"),
        when(age >= 0, least(age_band(age, BAND_YEARS), lit(OLDEST_BAND))).alias(
            "age_band"
        ),
        "gender",
        "state_code",
        *CLAIM_DETAILS,
    )


def _flag_suppressed_groups(claims: DataFrame, least_patients: int) -> DataFrame:
    """Return each quasi-identifier group with its ``claims`` count and its ``lost_state`` and ``withheld`` flags."""
    per_patient = claims.groupBy(*QUASI_IDENTIFIERS, "patient_token").agg(
        F.count("*").alias("claims")
    )
    groups = per_patient.groupBy(*QUASI_IDENTIFIERS).agg(
        F.sum("claims").alias("claims"),
        (F.count("patient_token") < least_patients).alias("lost_state"),
    )
    groups = materialize(groups, "group-sizes")
    pool_keys = [name for name in QUASI_IDENTIFIERS if name != "state_code"]
    pooled_claims = lookup_null_safe(
        claims, groups.filter("lost_state"), QUASI_IDENTIFIERS, "semi"
    )
    pool_sizes = pooled_claims.groupBy(pool_keys).agg(
        count_distinct("patient_token").alias("pooled_patients")
    )
    is_suppressed = col("lost_state") & (col("pooled_patients") < least_patients)
    return lookup_null_safe(groups, pool_sizes, pool_keys).select(
        *QUASI_IDENTIFIERS, "claims", "lost_state", is_suppressed.alias("withheld")
    )
