"""Tests for published tables and fact table maintenance."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from claimlake.models.dataset import ClaimsDataset
from claimlake.operators.upsert import upsert
from claimlake.plans import stored_fact
from claimlake.queries.catalog import load_duckdb_sql
from claimlake.queries.jobs import fact_claim_upsert
from claimlake.sources.manifest import CARRIER_A, CARRIER_B
from claimlake.sources.published import PublishedTable
from tests.builders import make_physician_claim, write_tables
from tests.compare import assert_matches_sql, assert_same_rows, count_shuffled_rows

JANUARY = date(2009, 1, 1)
FEBRUARY = date(2009, 2, 1)
MARCH = date(2009, 3, 1)


@pytest.fixture
def numbers(spark, tmp_path) -> PublishedTable:
    table = PublishedTable(spark, str(tmp_path / "numbers"), partition_by="part")
    table.replace(spark.range(4).withColumn("part", col("id") % 2))
    return table


@pytest.fixture
def two_batches(spark, tmp_path) -> ClaimsDataset:
    """Batch A has a claim in each of three months. Batch B moves February's claim to January and adds a January claim."""
    batch_a = [
        make_physician_claim("A", 1, 20090131),
        make_physician_claim("A", 2, 20090201),
        make_physician_claim("A", 3, 20090315),
    ]
    batch_b = [
        make_physician_claim("A", 2, 20090105),
        make_physician_claim("A", 2, 20090104),
        make_physician_claim("A", 4, 20090101),
    ]
    return ClaimsDataset.from_parquet(
        spark,
        write_tables(tmp_path, carrier_claims_a=batch_a, carrier_claims_b=batch_b),
    )


@pytest.fixture
def fact(two_batches, tmp_path) -> PublishedTable:
    return stored_fact.store_fact(
        two_batches.without(CARRIER_B).fact, str(tmp_path / "fact")
    )


def test_failed_write_leaves_table_unchanged(numbers):
    failing_df = numbers.read().withColumn(
        "id", when(col("id") == 3, raise_error("lost")).otherwise(col("id"))
    )
    with pytest.raises(PySparkException):
        numbers.replace(failing_df)
    assert_same_rows(numbers.read(), [(0, 0), (1, 1), (2, 0), (3, 1)])


def test_reader_has_snapshot_isolation_during_replace(numbers):
    snapshot_df = numbers.read()
    numbers.replace(snapshot_df.filter("id = 1"), partitions=[1])
    assert snapshot_df.count() == 4
    assert_same_rows(numbers.read(), [(0, 0), (1, 1), (2, 0)])
    (unreferenced_path,) = numbers.unreferenced()
    assert unreferenced_path.endswith("/part=1") and not any(
        unreferenced_path in path for path in numbers.read().inputFiles()
    )


def test_replace_with_no_rows_empties_partition(numbers):
    numbers.replace(numbers.read().limit(0), partitions=[0])
    assert_same_rows(numbers.read(), [(1, 1), (3, 1)])


def test_replace_rejects_rows_outside_target_partitions(numbers):
    with pytest.raises(ValueError, match="not being replaced"):
        numbers.replace(numbers.read(), partitions=[0])


def test_only_first_concurrent_writer_can_publish(numbers):
    first_version = numbers.write(numbers.read())
    second_version = numbers.write(numbers.read())
    numbers.publish(first_version)
    with pytest.raises(FileExistsError):
        numbers.publish(second_version)


def test_date_range_read_prunes_month_partitions(fact):
    claims_df = stored_fact.read_between(fact, date(2009, 2, 1), date(2009, 3, 14))
    assert_same_rows(claims_df.select("claim_id"), [("2",)])
    assert {path.split("/")[-2] for path in claims_df.inputFiles()} == {
        f"claim_month={FEBRUARY}",
        f"claim_month={MARCH}",
    }
    assert stored_fact.read_between(fact, date(2010, 1, 1), date(2010, 2, 1)).isEmpty()


def test_backfill_rebuilds_whole_months_and_preserves_other_partitions(
    fact, two_batches
):
    other_files = set(fact.read([FEBRUARY, MARCH]).inputFiles())
    for _ in range(2):
        assert stored_fact.backfill_months(
            fact, two_batches, date(2009, 1, 10), date(2009, 1, 20)
        ) == [JANUARY]
        assert_same_rows(
            fact.read().groupBy("claim_month").count(),
            [(JANUARY, 4), (FEBRUARY, 1), (MARCH, 1)],
        )
    assert set(fact.read([FEBRUARY, MARCH]).inputFiles()) == other_files


def test_backfill_rebuilds_only_stale_months_even_with_unchanged_totals(
    spark, fact, tmp_path
):
    february_files = fact.read([FEBRUARY]).inputFiles()
    current_claims = [
        make_physician_claim("A", 1, 20090131, icd9_dgns_cd_1="0389"),
        make_physician_claim("A", 2, 20090201),
    ]
    dataset = ClaimsDataset.from_parquet(
        spark, write_tables(tmp_path / "now", carrier_claims_a=current_claims)
    )
    assert stored_fact.backfill_stale_months(fact, dataset) == [JANUARY, MARCH]
    assert_same_rows(fact.read().drop("claim_month"), dataset.fact)
    assert fact.read([FEBRUARY]).inputFiles() == february_files
    assert stored_fact.backfill_stale_months(fact, dataset) == []


def test_upsert_rewrites_only_changed_partitions(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path / "values"), partition_by="part")
    table.replace(spark.range(4).selectExpr("id", "id % 2 AS part", "'old' AS value"))
    even_files = table.read([0]).inputFiles()
    upsert(
        table,
        spark.range(2).selectExpr(
            "id", "id AS part", "if(id = 0, 'old', NULL) AS value"
        ),
        ["id"],
    )
    assert_same_rows(
        table.read().drop("part"), [(0, "old"), (1, None), (2, "old"), (3, "old")]
    )
    assert table.read([0]).inputFiles() == even_files


@pytest.mark.parametrize("most_keys", [0, 10])
def test_merge_replaces_corrected_claims_and_is_idempotent(
    fact, two_batches, monkeypatch, most_keys
):
    monkeypatch.setattr("claimlake.operators.upsert.MOST_BROADCAST_KEYS", most_keys)
    updates_df = two_batches.without(CARRIER_A).fact
    march_files = fact.read([MARCH]).inputFiles()
    actions_df = stored_fact.merge_claims(fact, updates_df)
    assert_same_rows(actions_df.select("merge_action"), [("replaced",), ("inserted",)])
    assert_same_rows(
        fact.read().select("claim_id", "claims_start_date"),
        [
            ("1", date(2009, 1, 31)),
            ("2", date(2009, 1, 5)),
            ("3", date(2009, 3, 15)),
            ("4", date(2009, 1, 1)),
        ],
    )
    assert fact.read([MARCH]).inputFiles() == march_files

    merged_version = fact.current()
    stored_fact.merge_claims(fact, updates_df)
    assert fact.current() == merged_version


@pytest.fixture
def large_delivery(tmp_path, set_conf, monkeypatch) -> str:
    """Write two 1,000-claim batches and disable broadcast joins. Ten claims overlap, and ten per batch have two versions."""
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("claimlake.operators.upsert.MOST_BROADCAST_KEYS", 0)

    def make_batch(start_id: int, claim_date: int) -> list[dict]:
        claims = [
            make_physician_claim("A", claim_id, claim_date)
            for claim_id in range(start_id, start_id + 1000)
        ]
        return claims + [
            make_physician_claim("A", claim_id, claim_date + 100)
            for claim_id in range(start_id + 5, start_id + 15)
        ]

    return write_tables(
        tmp_path,
        carrier_claims_a=make_batch(0, 20090201),
        carrier_claims_b=make_batch(990, 20090101),
    )


def test_store_and_merge_shuffle_most_claims_only_once(
    spark, large_delivery, stored_steps
):
    merged_df = fact_claim_upsert(spark, large_delivery)
    assert_matches_sql(merged_df, large_delivery, load_duckdb_sql("fact_claim_upsert"))
    assert (
        2000
        <= count_shuffled_rows([*stored_steps, merged_df], stored_fact.CLAIM_KEY)
        < 2200
    )


def test_merge_preserves_claims_on_bitmap_hash_collision(
    spark, large_delivery, monkeypatch
):
    monkeypatch.setattr("claimlake.operators.joins.BITMAP_WORDS", 1)
    assert_matches_sql(
        fact_claim_upsert(spark, large_delivery),
        large_delivery,
        load_duckdb_sql("fact_claim_upsert"),
    )


def test_append_compacts_small_folders_without_rewriting_large_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("claimlake.sources.published.MOST_FOLDERS", 4)
    table = PublishedTable(spark, str(tmp_path))
    table.append(spark.range(50_000))
    initial_folders = table.current().folders
    for batch_id in range(12):
        table.append(
            spark.range(-1 - batch_id // 2, -(batch_id // 2), 1, 1),
            batch_id,
            lambda df: df.distinct(),
        )
        version = table.current()
        assert (version.number, version.folders) == (
            batch_id + 2,
            initial_folders,
        ) and len(version.stacks()[""]) <= 4
    assert_same_rows(
        table.read().filter("id < 0").distinct(), [(number,) for number in range(-6, 0)]
    )
    assert table.read().count() < 50_012
