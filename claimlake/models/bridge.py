"""Bridge table between the claims fact and the provider dimension, used to allocate spending to providers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from claimlake.functions import explode_rows, record, surrogate_key
from claimlake.models.marts import (
    CARRIER_CATEGORY,
    CLAIM_KEY_FIELDS,
    INPATIENT_CATEGORY,
    is_in_reporting_period,
)
from claimlake.operators.joins import lookup_null_safe

INPATIENT_ROLE_COLUMNS = {
    "attending": "attending_physician_npi",
    "operating": "operating_physician_npi",
}
CARRIER_ROLE_COLUMNS = {"performing": "provider_physician_npi"}


def claim_provider_bridge(inpatient: DataFrame, carrier: DataFrame) -> DataFrame:
    """Build one row per claim, role and provider across all versions of the claims in the reporting period.

    Each claim's ``allocation_weight`` values are equal and sum to 1. Claims without a provider are omitted.
    """
    inpatient_links = _unpivot_providers(
        inpatient, INPATIENT_CATEGORY, INPATIENT_ROLE_COLUMNS
    )
    links = inpatient_links.unionByName(
        _unpivot_providers(carrier, CARRIER_CATEGORY, CARRIER_ROLE_COLUMNS)
    ).distinct()
    # Most claims have one provider, so look up only the rest. A window would send all of a claim's rows to one task.
    multi_link_counts = (
        links.groupBy(*CLAIM_KEY_FIELDS)
        .agg(count("*").alias("links"))
        .filter(col("links") > 1)
    )
    return lookup_null_safe(links, multi_link_counts, CLAIM_KEY_FIELDS).select(
        surrogate_key(*CLAIM_KEY_FIELDS).alias("medical_claim_pk"),
        "provider_role",
        "provider_npi",
        surrogate_key("provider_npi").alias("provider_key"),
        (1 / coalesce("links", lit(1))).alias("allocation_weight"),
    )


def _unpivot_providers(
    claims: DataFrame, category: str, roles: Mapping[str, str]
) -> DataFrame:
    providers = explode_rows(
        record(provider_role=lit(role), provider_npi=column)
        for role, column in roles.items()
    )
    claims = claims.filter(is_in_reporting_period()).withColumn(
        "claim_category", lit(category)
    )
    return claims.select(*CLAIM_KEY_FIELDS, providers).filter(
        col("provider_npi").isNotNull()
    )
