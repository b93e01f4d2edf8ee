"""Provider network reports based on shared-patient and referral graphs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    lead,
    lit,
    struct,
    when,
)

from claimlake.functions import all_present
from claimlake.operators.communities import find_communities
from claimlake.operators.components import symmetrize_edges, connected_components
from claimlake.operators.joins import lookup, union_allow_missing_columns
from claimlake.operators.overlap import find_connecting_pairs, count_shared_groups
from claimlake.operators.pagerank import Bundles, pagerank
from claimlake.session import materialize

MIN_SHARED_PATIENTS = 3
REFERRAL_DAYS = 30

# Edges between consecutive visit days are enumerated only if both days have at most this many providers, which
# bounds the fan-out per visit. Otherwise they are represented as a single bundle.
MAX_LISTED_PROVIDERS = 32

VISIT_DAY_KEY = ["patient_id", "day"]


def treated_patients(provider_roles: DataFrame) -> DataFrame:
    """Materialize the distinct (``patient_id``, ``provider_npi``) pairs."""
    return materialize(
        provider_roles.select("patient_id", "provider_npi").distinct(), "treated"
    )


def shared_patients(
    patient_providers: DataFrame, min_patients: int = MIN_SHARED_PATIENTS
) -> DataFrame:
    """Return provider pairs that share at least ``min_patients`` in ``treated_patients``, with their Jaccard index."""
    union_size = col("groups_a") + col("groups_b") - col("shared")
    return count_shared_groups(
        patient_providers.toDF("group_id", "item"), min_patients
    ).select(
        col("item_a").alias("npi_a"),
        col("item_b").alias("npi_b"),
        col("shared").alias("shared_patients"),
        (col("shared") / union_size).alias("jaccard"),
    )


def network_components(patient_providers: DataFrame) -> DataFrame:
    """Find each provider's connected component in the ``shared_patients`` graph. Isolated providers are singletons."""
    edges = find_connecting_pairs(
        patient_providers.toDF("group_id", "item"), MIN_SHARED_PATIENTS
    ).toDF("a", "b")
    components = connected_components(
        materialize(edges, "provider-links")
    ).withColumnRenamed("node", "provider_npi")
    providers = patient_providers.select("provider_npi").distinct()
    return providers.join(components, "provider_npi", "left").select(
        "provider_npi",
        coalesce("label", "provider_npi").alias("network_id"),
        coalesce("size", lit(1)).alias("network_size"),
    )


def care_communities(patient_providers: DataFrame) -> DataFrame:
    """Detect each provider's community in the ``shared_patients`` graph. Isolated providers are excluded."""
    edges = materialize(
        shared_patients(patient_providers).toDF("a", "b", "weight", "similarity"),
        "provider-links",
    )
    weighted_degrees = (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.sum("weight").alias("link_weight"))
    )
    memberships = weighted_degrees.join(find_communities(edges), "node")
    return memberships.select(
        col("node").alias("provider_npi"),
        "link_weight",
        col("label").alias("community_id"),
    )


def referral_rank(
    carrier: DataFrame, most_listed: int = MAX_LISTED_PROVIDERS
) -> DataFrame:
    """Compute each provider's PageRank in the inferred referral graph.

    A referral is inferred from each provider seen on a patient's visit day to every other provider seen on the next
    visit day, if that is at most 30 days later.
    """
    visits = carrier.select(
        "patient_id",
        col("claims_start_date").alias("day"),
        col("provider_physician_npi").alias("node"),
    )
    visits = materialize(visits.filter(all_present("day", "node")).distinct(), "visits")
    provider_counts = visits.groupBy(VISIT_DAY_KEY).count()
    high_fanout_days = materialize(
        provider_counts.filter(col("count") > most_listed).select(VISIT_DAY_KEY),
        "busy-days",
    )

    transitions = _find_visit_transitions(visits, high_fanout_days)
    bundles = None
    if not high_fanout_days.isEmpty():
        transitions = materialize(transitions, "handovers")
        bundles = _build_referral_bundles(
            visits, transitions.filter(~all_present("providers", "next_providers"))
        )
    edges = (
        transitions.withColumn("source", explode("providers"))
        .withColumn("target", explode("next_providers"))
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    column_mapping = {
        "node": "provider_npi",
        "weight_in": "referrals_in",
        "weight_out": "referrals_out",
    }
    return pagerank(
        visits, materialize(edges, "referrals"), bundles
    ).withColumnsRenamed(column_mapping)


def _find_visit_transitions(
    visits: DataFrame, high_fanout_days: DataFrame
) -> DataFrame:
    """Pair consecutive visit days within ``REFERRAL_DAYS``, with each day's providers (null on high fan-out days)."""
    # With high fan-out days collapsed, rows per patient are bounded by the date range, so one shuffle by patient
    # serves both the aggregation and the window.
    bounded_visits = union_allow_missing_columns(
        [lookup(visits, high_fanout_days, VISIT_DAY_KEY, "left_anti"), high_fanout_days]
    ).repartition("patient_id")
    patient_window = Window.partitionBy("patient_id").orderBy("day")
    return (
        bounded_visits.groupBy(VISIT_DAY_KEY)
        .agg(when(count("node") > 0, collect_list("node")).alias("providers"))
        .withColumns(
            {
                f"next_{name}": lead(name).over(patient_window)
                for name in ("day", "providers")
            }
        )
        .filter(datediff("next_day", "day") <= REFERRAL_DAYS)
    )


def _build_referral_bundles(visits: DataFrame, transitions: DataFrame) -> Bundles:
    def build_bundle_nodes(day_col: str) -> DataFrame:
        bundle_days = transitions.select(
            struct(VISIT_DAY_KEY).alias("bundle"),
            "patient_id",
            col(day_col).alias("day"),
        )
        return materialize(
            lookup(visits, bundle_days, VISIT_DAY_KEY, "inner").select(
                "bundle", "node"
            ),
            "bundle-side",
        )

    return Bundles(
        senders=build_bundle_nodes("day"), receivers=build_bundle_nodes("next_day")
    )
