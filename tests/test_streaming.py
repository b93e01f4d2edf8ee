"""Tests for streaming jobs with out-of-order data, restarts and replayed batches."""

import os
import re
from datetime import date
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from claimlake.models.dataset import ClaimsDataset
from claimlake.plans.stored_fact import backfill_months, fact_table, read_between
from claimlake.quality.checks import FACT_TESTS, run_tests
from claimlake.queries import streams
from claimlake.queries.catalog import load_duckdb_sql, discover_queries
from claimlake.sources.manifest import BENEFICIARY_SOURCES, CLAIM_SOURCES
from claimlake.sources.tables import ARCHIVES
from claimlake.streaming.claims import append_deduplicated_claims
from claimlake.streaming.job import STATE_SETTINGS
from claimlake.streaming.patients import upsert_care_spells
from tests import odd_rows
from tests.builders import (
    append_parquet_file,
    make_enrolment,
    get_file_stats,
    make_hospital_claim,
    make_physician_claim,
    make_complete_sample,
    write_tables,
)
from tests.compare import assert_same_rows

CLAIM_TABLES = [source.table for source in CLAIM_SOURCES]
STREAM_INPUT_TABLES = {
    "stream_claims_to_fact": CLAIM_TABLES,
    "stream_monthly_state_spend": CLAIM_TABLES,
    "stream_claim_dedup": CLAIM_TABLES,
    "stream_care_spells": CLAIM_TABLES,
    "stream_discharge_followup": CLAIM_TABLES,
    "stream_beneficiary_upsert": [source.table for source in BENEFICIARY_SOURCES],
}


def write_initial_tables(
    folder: Path, streaming_tables: list[str]
) -> dict[str, list[dict]]:
    """Write the edge-case tables with a random half of each table in ``streaming_tables``, and return the remaining rows."""
    tables = odd_rows.generate_tables()
    rng = Random(5)
    for name in streaming_tables:
        rng.shuffle(tables[name])
    write_tables(
        folder, **tables | {name: tables[name][::2] for name in streaming_tables}
    )
    return {name: tables[name][1::2] for name in streaming_tables}


def simulate_crash_before_commit(target: Path, batch_id: int) -> None:
    """Delete a batch's checkpoint commit files to simulate a crash between writing its output and committing it."""
    for path in (target / "_checkpoint" / "commits").glob(f"*{batch_id}*"):
        path.unlink()


def test_deduplicates_within_and_across_batches_and_with_equal_batch_timestamps(
    spark, tmp_path
):
    claim = make_physician_claim("A", 1)
    target = tmp_path / "target"
    source = write_tables(
        tmp_path / "source", carrier_claims_a=[claim], carrier_claims_b=[claim]
    )

    def run_dedup_job(files_per_batch: int | None = None):
        stream_df = ClaimsDataset.from_streams(spark, source, files_per_batch).carrier
        return (
            append_deduplicated_claims(stream_df, str(target))
            .drain()
            .select("claim_id")
        )

    assert_same_rows(run_dedup_job(), [("1",)])
    append_parquet_file(
        source, "carrier_claims_a", [claim, make_physician_claim("A", 2)]
    )
    run_dedup_job()

    # Roll back the second batch and replay it with the first batch's timestamp.
    simulate_crash_before_commit(target, batch_id=1)
    max((target / "_versions").glob("[0-9]*.json")).unlink()
    offsets = target / "_checkpoint" / "offsets"
    timestamp_pattern = re.compile(r'"batchTimestampMs":\d+')
    (offsets / "1").write_text(
        timestamp_pattern.sub(
            timestamp_pattern.search((offsets / "0").read_text())[0],
            (offsets / "1").read_text(),
        )
    )
    (offsets / ".1.crc").unlink(missing_ok=True)
    assert_same_rows(run_dedup_job(), [("1",), ("2",)])

    for _ in range(2):
        append_parquet_file(source, "carrier_claims_b", [make_physician_claim("A", 3)])
    assert_same_rows(run_dedup_job(files_per_batch=1), [("1",), ("2",), ("3",)])


def test_incremental_archive_landing_matches_single_run_without_overwriting_files(
    spark, odd_tables, tmp_path
):
    source = tmp_path / "source"
    target = str(tmp_path / "lake")
    late_rows = write_initial_tables(source, [ARCHIVES])
    streams.stream_archive_landing(spark, str(source), target)
    initial_file_stats = get_file_stats(target, "*.csv")

    append_parquet_file(source, ARCHIVES, late_rows[ARCHIVES])
    readiness_df = streams.stream_archive_landing(spark, str(source), target)
    assert_same_rows(readiness_df, streams.stream_archive_landing(spark, odd_tables))
    assert initial_file_stats.items() < get_file_stats(target, "*.csv").items()


def test_late_arriving_claim_merges_two_care_spells(spark, tmp_path):
    source = write_tables(
        tmp_path, carrier_claims_a=[make_physician_claim("A", 1, 20090101)]
    )
    job = upsert_care_spells(
        ClaimsDataset.from_streams(spark, source, files_per_batch=1).carrier,
        f"{source}/spells",
    )
    append_parquet_file(
        source,
        "carrier_claims_a",
        [
            make_physician_claim("A", 2, 20090302),
            make_physician_claim("A", 3, 20090402),
        ],
    )
    assert job.drain().count() == 3

    append_parquet_file(
        source, "carrier_claims_b", [make_physician_claim("A", 4, 20090131)]
    )
    assert_same_rows(
        job.drain().select("spell_start", "spell_end", "claim_count"),
        [
            (date(2009, 1, 1), date(2009, 3, 2), 3),
            (date(2009, 4, 2), date(2009, 4, 2), 1),
        ],
    )
    assert [key for key in STATE_SETTINGS if spark.conf.get(key, None)] == []


def test_new_file_with_old_modification_time_is_processed(spark, tmp_path):
    source = write_tables(tmp_path, carrier_claims_a=[make_physician_claim("A", 1)])
    streams.stream_claims_to_fact(spark, source, f"{source}/fact")
    append_parquet_file(source, "carrier_claims_a", [make_physician_claim("A", 2)])
    os.utime(tmp_path / "carrier_claims_a.parquet" / "part-1.parquet", (1, 1))
    fact_df = streams.stream_claims_to_fact(spark, source, f"{source}/fact")
    assert_same_rows(fact_df.select("claim_id"), [("1",), ("2",)])


@pytest.mark.parametrize(
    ("name", "table", "row"),
    [
        (
            "stream_beneficiary_upsert",
            "beneficiary_2009",
            lambda patient_id, event_date: make_enrolment(
                patient_id, bene_death_dt=event_date
            ),
        ),
        (
            "stream_care_spells",
            "carrier_claims_a",
            lambda patient_id, event_date: make_physician_claim(
                patient_id, 1, event_date
            ),
        ),
        (
            "stream_discharge_followup",
            "inpatient_claims",
            lambda patient_id, event_date: make_hospital_claim(
                patient_id, 1, event_date
            ),
        ),
    ],
)
def test_small_batch_writes_incrementally_without_scanning_target(
    spark, tmp_path, stored_steps, name, table, row
):
    job = discover_queries(streams)[name]
    target = str(tmp_path / "target")
    source = write_tables(
        tmp_path / "source",
        **{table: (row(f"P{number}", 20090310) for number in range(20_000))},
    )
    job(spark, source, target)
    stats_before = get_file_stats(target, "*.parquet")

    append_parquet_file(
        source, table, (row(f"P{number}", 20090310) for number in range(19_950, 20_050))
    )
    assert job(spark, source, target).count() == 20_050
    stats_after = get_file_stats(target, "*.parquet")
    assert (
        stats_before.items() <= stats_after.items()
        and not stored_steps[-1].inputFiles()
    )
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in stats_after.keys() - stats_before.keys()
        )
        == 100
    )


def test_archive_batch_updates_only_affected_samples(spark, tmp_path):
    *initial_attempts, late_attempt = (
        attempt for sample in range(1, 6) for attempt in make_complete_sample(sample)
    )
    source = write_tables(tmp_path / "source", source_archives=initial_attempts)
    target = str(tmp_path / "lake")
    streams.stream_archive_landing(spark, source, target)
    append_parquet_file(source, ARCHIVES, [late_attempt])
    assert (
        streams.stream_archive_landing(spark, source, target)
        .filter("ready AND attempt_count = 6")
        .count()
        == 5
    )
    written_files = get_file_stats(f"{target}/bronze/sample_readiness", "*.parquet")
    assert sum(pq.read_metadata(path).num_rows for path in written_files) == 5 + 1


def test_streamed_fact_supports_date_range_reads_quality_checks_and_backfill(
    spark, tmp_path
):
    source = write_tables(
        tmp_path,
        carrier_claims_a=[
            make_physician_claim("A", 1),
            make_physician_claim("A", 2, 20090410),
        ],
    )
    streams.stream_claims_to_fact(spark, source, f"{source}/fact")
    append_parquet_file(source, "carrier_claims_b", [make_physician_claim("A", 1)])
    streams.stream_claims_to_fact(spark, source, f"{source}/fact")

    table = fact_table(spark, f"{source}/fact")
    march_range = (date(2009, 3, 1), date(2009, 3, 31))
    assert_same_rows(
        read_between(table, *march_range).select("claim_id"), [("1",), ("1",)]
    )
    failures_df = run_tests(table.read(), FACT_TESTS).select("test_name", "failures")
    assert_same_rows(
        failures_df, [("unique", 1), ("not_null", 0), ("accepted_range", 0)]
    )

    backfill_months(table, ClaimsDataset.from_parquet(spark, source), *march_range)
    simulate_crash_before_commit(tmp_path / "fact", batch_id=1)
    assert streams.stream_claims_to_fact(spark, source, f"{source}/fact").count() == 3
