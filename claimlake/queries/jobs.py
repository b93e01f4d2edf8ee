"""Batch jobs. Each runs against an empty target."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from claimlake.analytics.dashboard import daily_totals
from claimlake.models.dataset import ClaimsDataset
from claimlake.models.measures import claim_count, total_payment
from claimlake.operators.joins import sparse_lookup
from claimlake.plans import build, lineage, stored_fact
from claimlake.plans.elt import run_elt
from claimlake.plans.stored_fact import CLAIM_KEY, MONTH_COLUMN
from claimlake.session import materialize, scratch_path
from claimlake.sources.bronze import register_parquet_sources
from claimlake.sources.code_list import store_code_list
from claimlake.sources.lake import GOLD, Lake
from claimlake.sources.landing import land_archives, get_landing_outcomes
from claimlake.sources.manifest import CARRIER_A, CARRIER_B, INPATIENT
from claimlake.sources.tables import ARCHIVES, DIAGNOSIS_CODES, read_table


def land_source_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the fetched archives into a lake and return the outcome of each attempt."""
    return get_landing_outcomes(
        land_archives(Lake.scratch(spark), read_table(spark, folder, ARCHIVES))
    )


def claims_elt_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full ELT pipeline from source archives to tested marts and return the stored fact table."""
    lake = Lake.scratch(spark)
    run_elt(folder, lake)
    return lake.read(GOLD, build.FACT).drop(MONTH_COLUMN)


def claims_elt_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate recovery: stop the pipeline twice, resume it, and return the fact table's monthly control totals."""
    lake = Lake.scratch(spark)
    run_elt(folder, lake, file_types=["beneficiary"], stop_after="land")
    with suppress(build.SimulatedInterruption):
        # This run leaves a partially written fact table, which the next run must not count.
        run_elt(folder, lake, interrupt_at=date(2009, 7, 1))
    run_elt(folder, lake)
    return stored_fact.compute_control_totals(lake.read(GOLD, build.FACT))


def build_silver_and_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Build and test all staging views and marts over the raw tables, and list them with their row counts."""
    return build.build_model_inventory(_build_lake(spark, folder))


def lake_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Build a lake over the raw tables and list its tables and views with their size, description and lineage."""
    return lineage.list_objects(_build_lake(spark, folder))


def fact_date_range_read(
    spark: SparkSession,
    folder: str,
    first: date = date(2009, 3, 15),
    last: date = date(2009, 8, 14),
) -> DataFrame:
    """Return daily totals for a date range, reading only the fact table's matching month partitions."""
    table = stored_fact.store_fact(
        ClaimsDataset.from_parquet(spark, folder).fact, scratch_path(spark, "fact")
    )
    return daily_totals(stored_fact.read_between(table, first, last))


def fact_claim_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Write one row per claim without carrier batch B, then upsert that batch as corrections.

    The ``delivered`` column flags rows from that batch, so only the replaced claims need a lookup.
    """
    dataset = ClaimsDataset.from_parquet(spark, folder)
    base = stored_fact.get_latest_claims(dataset.without(CARRIER_B).fact)
    table = stored_fact.store_fact(
        base.withColumn("delivered", lit(False)), scratch_path(spark, "fact")
    )
    updates = dataset.without(INPATIENT, CARRIER_A).fact.withColumn(
        "delivered", lit(True)
    )
    replaced = stored_fact.merge_claims(table, updates).filter(
        "merge_action = 'replaced'"
    )
    claims = sparse_lookup(
        table.read(), materialize(replaced, "replaced-claims"), [CLAIM_KEY]
    )
    return claims.select(
        CLAIM_KEY,
        "patient_id",
        "claim_category",
        "claims_start_date",
        "payment_amt",
        "total_patient_cost",
        coalesce(
            "merge_action", when(col("delivered"), "inserted").otherwise("kept")
        ).alias("merge_action"),
    )


def fact_month_backfill(
    spark: SparkSession,
    folder: str,
    first: date = date(2009, 1, 1),
    last: date = date(2009, 6, 30),
) -> DataFrame:
    """Write the fact table without carrier batch B, backfill the given months with it, and total every month."""
    dataset = ClaimsDataset.from_parquet(spark, folder)
    table = stored_fact.store_fact(
        dataset.without(CARRIER_B).fact, scratch_path(spark, "fact")
    )
    backfilled_months = stored_fact.backfill_months(table, dataset, first, last)
    totals = (
        table.read()
        .groupBy(MONTH_COLUMN, "claim_category")
        .agg(claim_count(), total_payment())
    )
    return totals.withColumn("rebuilt", col(MONTH_COLUMN).isin(backfilled_months))


def fact_stale_months(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact table without carrier batch B and report which months that batch makes stale."""
    dataset = ClaimsDataset.from_parquet(spark, folder)
    table = stored_fact.store_fact(
        dataset.without(CARRIER_B).fact, scratch_path(spark, "fact")
    )
    return stored_fact.compare_months(table, dataset)


def _build_lake(spark: SparkSession, folder: str) -> Lake:
    lake = Lake.scratch(spark)
    register_parquet_sources(lake, folder)
    store_code_list(lake, read_table(spark, folder, DIAGNOSIS_CODES))
    build.build_models(lake)
    return lake
