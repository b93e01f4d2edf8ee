"""Streaming jobs that load the claims fact table, update the dashboard totals and remove exact duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from claimlake.analytics.dashboard import monthly_state_spend
from claimlake.functions import total
from claimlake.models.dataset import ClaimsDataset
from claimlake.models.marts import build_claims_fact
from claimlake.operators.joins import broadcast_if_medium_sized
from claimlake.plans.stored_fact import MONTH_COLUMN, fact_table, add_claim_month
from claimlake.session import materialize
from claimlake.sources.published import PublishedTable
from claimlake.streaming.job import StreamJob, create_table_job

# Random token shared by all rows of a micro-batch (the subquery runs once per batch). Batch timestamps can collide.
BATCH_TOKEN_SQL = (
    "(SELECT xxhash64(reflect('java.util.UUID', 'randomUUID')) FROM range(0, 1, 1, 1))"
)


def build_fact_stream(
    streaming_dataset: ClaimsDataset, static_dataset: ClaimsDataset
) -> DataFrame:
    """Build the fact stream by joining streaming claims to the current static beneficiaries and diagnosis codes."""
    # Materialize once to avoid recomputing the latest snapshots in every micro-batch.
    beneficiaries = broadcast_if_medium_sized(
        materialize(static_dataset.beneficiaries, "beneficiaries")
    )
    return build_claims_fact(
        streaming_dataset.inpatient,
        streaming_dataset.carrier,
        beneficiaries,
        static_dataset.codes,
    )


def append_to_fact(fact: DataFrame, location: str) -> StreamJob:
    """Append fact rows, however late, to their start month's partition, using the batch ``fact_table`` layout."""
    table = fact_table(fact.sparkSession, location)
    return create_table_job(
        fact,
        table,
        lambda batch_df, batch_id: table.append(add_claim_month(batch_df), batch_id),
    )


def maintain_monthly_state_spend(fact: DataFrame, location: str) -> StreamJob:
    """Maintain running totals per month and state by adding each micro-batch's totals to the stored ones.

    The streaming query stays stateless, so Spark can still split skewed patient keys in the fact join.
    """
    table = PublishedTable(fact.sparkSession, location)

    def merge_totals(batch_df: DataFrame, batch_id: int) -> None:
        totals = monthly_state_spend(batch_df)
        if table.current():
            amount_sums = (
                total(name).alias(name)
                for name in ("total_payment", "total_patient_cost")
            )
            combined = totals.unionByName(table.read())
            totals = combined.groupBy(MONTH_COLUMN, "state_code").agg(
                F.sum("claim_count").alias("claim_count"), *amount_sums
            )
        table.replace(totals, batch_id=batch_id)

    # Spark cannot prune columns through foreachBatch, so select only the required ones here.
    return create_table_job(
        fact.select(
            "claims_start_date", "state_code", "payment_amt", "total_patient_cost"
        ),
        table,
        merge_totals,
    )


def append_deduplicated_claims(carrier: DataFrame, location: str) -> StreamJob:
    """Append staged rows, removing exact duplicates across deliveries. A corrected claim is kept as a new row.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas partial aggregation combines them
    before the shuffle. A row is new if all its occurrences have the same batch token.
    """
    table = PublishedTable(carrier.sparkSession, location)
    dedup_columns = [name for name in carrier.columns if name != "snapshot_batch"]
    flagged_claims = (
        carrier.withColumn("batch_mark", expr(BATCH_TOKEN_SQL))
        .groupBy(dedup_columns)
        .agg((F.min("batch_mark") == F.max("batch_mark")).alias("is_new"))
    )

    def append_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        table.append(batch_df.filter("is_new").select(dedup_columns), batch_id)

    return create_table_job(flagged_claims, table, append_new_rows, mode="update")
