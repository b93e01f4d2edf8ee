"""Storage of the claims fact table: monthly partitioning, date-range reads, backfills and upserts."""

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, desc, lit, when

from claimlake.functions import months, row_hash, total
from claimlake.models.dataset import ClaimsDataset
from claimlake.models.measures import (
    claim_count,
    claim_month,
    total_patient_cost,
    total_payment,
)
from claimlake.operators.joins import key_hash, split_by_hashes, union_all
from claimlake.operators.ranking import top_n_per_key
from claimlake.operators.upsert import list_affected_partitions, upsert
from claimlake.session import materialize
from claimlake.sources.published import PublishedTable

MONTH_COLUMN = "claim_month"
CLAIM_KEY = "medical_claim_pk"

# Among rows with the same key, the one that sorts highest on these columns is the claim's latest version.
VERSION_ORDER = ("claims_start_date", "payment_amt", "total_patient_cost", "patient_id")


def fact_table(spark: SparkSession, location: str) -> PublishedTable:
    """Return the fact table at ``location``. Each file is sorted by date, so date filters also skip row groups."""
    return PublishedTable(
        spark, location, partition_by=MONTH_COLUMN, sort_by=["claims_start_date"]
    )


def add_claim_month(fact: DataFrame) -> DataFrame:
    """Add the ``claim_month`` partition column to the fact rows."""
    return fact.select("*", claim_month())


def store_fact(fact: DataFrame, location: str) -> PublishedTable:
    """Overwrite the entire table at ``location`` with ``fact``."""
    table = fact_table(fact.sparkSession, location)
    table.replace(add_claim_month(fact))
    return table


def read_between(table: PublishedTable, first: date, last: date) -> DataFrame:
    """Read claims starting between ``first`` and ``last``, inclusive. Other partitions are neither read nor listed."""
    return (
        table.read(months(first, last))
        .filter(col("claims_start_date").between(first, last))
        .drop(MONTH_COLUMN)
    )


def compute_control_totals(stored: DataFrame) -> DataFrame:
    """Compute row counts, distinct key counts and amounts per month and claim category, for reconciling two runs."""
    key_count = count_distinct(CLAIM_KEY).alias("key_count")
    return stored.groupBy(MONTH_COLUMN, "claim_category").agg(
        claim_count(), key_count, total_payment(), total_patient_cost()
    )


def compare_months(table: PublishedTable, dataset: ClaimsDataset) -> DataFrame:
    """Compare monthly row counts and payments of the stored and recomputed fact tables, and flag ``stale`` months.

    Each side is checksummed by summing its row hashes, which detects a change in any column without a row-level join.
    """
    stored = table.read()
    current = add_claim_month(dataset.computed_fact)
    signed_dfs = (
        df.select(
            MONTH_COLUMN,
            "payment_amt",
            row_hash(current.columns).alias("hash"),
            lit(sign).alias("sign"),
        )
        for df, sign in ((stored, -1), (current, 1))
    )
    sign = col("sign")
    return (
        union_all(signed_dfs)
        .groupBy(MONTH_COLUMN)
        .agg(
            count_if(sign < 0).alias("stored_rows"),
            count_if(sign > 0).alias("current_rows"),
            total(sign * col("payment_amt")).alias("payment_change"),
            (F.sum(sign * col("hash").cast("decimal(20)")) != 0).alias("stale"),
        )
    )


def backfill_months(
    table: PublishedTable, dataset: ClaimsDataset, first: date, last: date
) -> list[date]:
    """Rebuild and return the full months covering ``first`` through ``last``. Other partitions are left untouched."""
    return _rebuild_months(table, dataset, months(first, last))


def backfill_stale_months(table: PublishedTable, dataset: ClaimsDataset) -> list[date]:
    """Rebuild and return only the months that ``compare_months`` flags as stale."""
    return _rebuild_months(
        table,
        dataset,
        sorted(
            list_affected_partitions(
                compare_months(table, dataset).filter("stale"), table
            )
        ),
    )


def _rebuild_months(
    table: PublishedTable, dataset: ClaimsDataset, target_months: list[date]
) -> list[date]:
    if target_months:
        first, last = target_months[0], target_months[-1]
        fact = dataset.starting_between(
            first, last.replace(day=monthrange(last.year, last.month)[1])
        ).computed_fact
        table.replace(
            add_claim_month(fact).filter(col(MONTH_COLUMN).isin(target_months)),
            partitions=target_months,
        )
    return target_months


def get_latest_claims(fact: DataFrame) -> DataFrame:
    """Deduplicate to the latest row per claim key. The remaining columns break ties, so the result is deterministic.

    Most claims have one version. Duplicates are found by counting key hashes, and only their rows are shuffled.
    """
    hash_col = key_hash([CLAIM_KEY], fact)
    duplicate_hashes = (
        fact.groupBy(hash_col).count().filter("count > 1").select("key_hash")
    )
    duplicates_df, unique_df = split_by_hashes(
        fact, hash_col, materialize(duplicate_hashes, "repeated-keys")
    )
    tiebreakers = [
        name for name in fact.columns if name not in (CLAIM_KEY, *VERSION_ORDER)
    ]
    latest_first = [desc(name) for name in (*VERSION_ORDER, *tiebreakers)]
    return unique_df.unionByName(
        top_n_per_key(duplicates_df, [CLAIM_KEY], latest_first, 1).drop("rank")
    )


def merge_claims(table: PublishedTable, updates: DataFrame) -> DataFrame:
    """Upsert fact rows into a table deduplicated by ``get_latest_claims``. Incoming claims always replace stored ones.

    Returns each incoming key with its ``merge_action``: 'inserted' or 'replaced'.
    """
    claims = materialize(add_claim_month(get_latest_claims(updates)), "delivery")
    action = when(col("was_stored"), "replaced").otherwise("inserted")
    return upsert(table, claims, [CLAIM_KEY]).select(
        CLAIM_KEY, action.alias("merge_action")
    )
