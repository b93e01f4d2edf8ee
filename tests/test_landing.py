import hashlib
import zipfile

from claimlake.operators import joins
from claimlake.queries import jobs
from claimlake.sources import file_tasks
from claimlake.sources.bronze import list_landed_files
from claimlake.sources.landing import land_archives, receipts_table
from claimlake.sources.manifest import CARRIER_A, INPATIENT
from claimlake.sources.tables import ARCHIVES, read_table
from tests import brute_force
from tests.builders import (
    append_parquet_file,
    make_fetch_attempt,
    get_file_stats,
    local_path,
    make_zip,
)
from tests.compare import assert_same_rows


def run_landing(lake, tables_dir) -> dict[int, str]:
    receipts_df = land_archives(lake, read_table(lake.spark, tables_dir, ARCHIVES))
    return dict(receipts_df.select("archive_id", "outcome").collect())


def test_outcomes_match_sequential_landing(spark, tables):
    def get_file_metadata(attempt: brute_force.FetchAttempt) -> tuple:
        if attempt.outcome != "landed":
            return None, None, None, None
        return (
            attempt.member_name,
            attempt.path,
            len(attempt.content),
            hashlib.md5(attempt.content).hexdigest(),
        )

    expected = [
        (attempt.archive_id, attempt.outcome, *get_file_metadata(attempt))
        for attempt in brute_force.simulate_landing(tables)
    ]
    assert_same_rows(jobs.land_source_archives(spark, tables), expected)


def test_landing_preserves_file_bytes_and_is_idempotent(lake, odd_tables):
    outcomes = run_landing(lake, odd_tables)
    root = local_path(lake.root)
    actual = {
        str(path.relative_to(root)): path.read_bytes() for path in root.rglob("*.csv")
    }
    assert actual == {
        file.path: file.content for file in brute_force.get_landed_files(odd_tables)
    }

    stats_before = get_file_stats(lake.root, "*")
    assert run_landing(lake, odd_tables) == outcomes
    assert get_file_stats(lake.root, "*") == stats_before


def test_late_arriving_attempt_does_not_overwrite_landed_file(lake, tmp_path):
    append_parquet_file(
        tmp_path, ARCHIVES, [make_fetch_attempt(1, INPATIENT, "first\n", minute=30)]
    )
    run_landing(lake, tmp_path)
    append_parquet_file(
        tmp_path,
        ARCHIVES,
        [
            make_fetch_attempt(2, INPATIENT, "second\n", minute=0),
            make_fetch_attempt(3, CARRIER_A, "third\n"),
        ],
    )
    assert run_landing(lake, tmp_path) == {1: "landed", 2: "skipped", 3: "landed"}
    assert (local_path(lake.root) / INPATIENT.folder / "1.csv").read_text() == "first\n"


def test_orphan_file_from_interrupted_run_is_kept_and_listed_once(lake, tmp_path):
    file_tasks.deliver_csv(
        make_zip({"a.csv": "CLM_ID\n1\n"}), f"{lake.root}/{INPATIENT.folder}/1.csv"
    )
    append_parquet_file(
        tmp_path, ARCHIVES, [make_fetch_attempt(2, INPATIENT, "SEGMENT,CLM_ID\n1,2\n")]
    )
    assert run_landing(lake, tmp_path) == {2: "skipped"}
    append_parquet_file(
        tmp_path, ARCHIVES, [make_fetch_attempt(3, INPATIENT, "CLM_ID\n3\n")]
    )
    assert run_landing(lake, tmp_path) == {2: "skipped", 3: "skipped"}
    assert_same_rows(
        list_landed_files(receipts_table(lake).read()).select("column_names"),
        [(["CLM_ID"],)],
    )


def test_outcomes_are_unchanged_when_ids_exceed_broadcast_limit(
    lake, odd_tables, set_conf, monkeypatch
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MOST_BROADCAST_IDS", 0)
    assert run_landing(lake, odd_tables) == {
        attempt.archive_id: attempt.outcome
        for attempt in brute_force.simulate_landing(odd_tables)
    }


def test_retried_task_recognises_its_own_output(tmp_path):
    zip_bytes = make_zip({"a.csv": "content\n"})
    uri = f"file:{tmp_path}/bronze/1.csv"
    first_result = file_tasks.deliver_csv(zip_bytes, uri)
    assert first_result["in_place"]
    stats_before = get_file_stats(str(tmp_path), "*")
    assert file_tasks.deliver_csv(zip_bytes, uri) == first_result
    assert file_tasks.deliver_csv(
        make_zip({"a.csv": "other\n"}), uri
    ) == first_result | {"in_place": False}
    assert get_file_stats(str(tmp_path), "*") == stats_before


def test_archive_with_any_corrupt_member_is_rejected():
    # Simulate corruption by changing one stored byte so that the member fails its checksum.
    zip_bytes = make_zip({"a.csv": "fine\n", "notes.txt": "intact"}, zipfile.ZIP_STORED)
    assert file_tasks.inspect_archive(zip_bytes)["member_name"] == "a.csv"
    assert file_tasks.inspect_archive(zip_bytes.replace(b"intact", b"intakt")) == {
        "fault": "bad_archive"
    }
