"""Streaming jobs. Each processes the files available in the input folder and returns its output table.

Rerunning a job with the same ``target`` processes only new files. Without a ``target``, it starts from scratch.
"""

from pyspark.sql import DataFrame, SparkSession

from claimlake.models.dataset import ClaimsDataset
from claimlake.session import scratch_path
from claimlake.sources.lake import Lake
from claimlake.sources.tables import ARCHIVES, stream_table
from claimlake.streaming import archives, claims, patients


def stream_archive_landing(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Land incoming archives and report which samples are complete."""
    lake = Lake(spark, target or scratch_path(spark, "lake"))
    return archives.land_archive_stream(
        stream_table(spark, folder, ARCHIVES), lake
    ).drain()


def stream_claims_to_fact(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stage and enrich incoming claims, append them to a fact table, and return the table."""
    return claims.append_to_fact(
        _stream_fact(spark, folder), target or scratch_path(spark, "fact")
    ).drain()


def stream_monthly_state_spend(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Incrementally update monthly totals by state from incoming claims and return the totals."""
    fact = _stream_fact(spark, folder)
    return claims.maintain_monthly_state_spend(
        fact, target or scratch_path(spark, "monthly-spend")
    ).drain()


def stream_claim_dedup(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Deduplicate incoming carrier claims, keeping corrections, and return the stored claims."""
    carrier = ClaimsDataset.from_streams(spark, folder).carrier
    return claims.append_deduplicated_claims(
        carrier, target or scratch_path(spark, "distinct-claims")
    ).drain()


def stream_beneficiary_upsert(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert each patient's latest snapshot and return the table. Yearly files may arrive out of order."""
    snapshots = ClaimsDataset.from_streams(spark, folder).snapshots
    return patients.upsert_latest_snapshots(
        snapshots, target or scratch_path(spark, "beneficiaries")
    ).drain()


def stream_care_spells(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Sessionize each patient's incoming carrier claims into care spells and return the spells."""
    carrier = ClaimsDataset.from_streams(spark, folder).carrier
    return patients.upsert_care_spells(
        carrier, target or scratch_path(spark, "care-spells")
    ).drain()


def stream_discharge_followup(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Match incoming discharges to incoming carrier claims and return each discharge's follow-up."""
    streams = ClaimsDataset.from_streams(spark, folder)
    location = target or scratch_path(spark, "followups")
    return patients.upsert_discharge_followups(
        streams.inpatient, streams.carrier, location
    ).drain()


def _stream_fact(spark: SparkSession, folder: str) -> DataFrame:
    return claims.build_fact_stream(
        ClaimsDataset.from_streams(spark, folder),
        ClaimsDataset.from_parquet(spark, folder),
    )
