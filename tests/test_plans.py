"""Check physical plans for the optimisations that keep jobs fast on large tables."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from claimlake.models.dataset import ClaimsDataset
from claimlake.operators import joins
from claimlake.queries.catalog import all_queries, load_duckdb_sql
from claimlake.sources.tables import ARCHIVES, read_table
from claimlake.streaming.claims import append_to_fact, build_fact_stream
from tests.builders import (
    append_parquet_file,
    make_enrolment,
    make_hospital_claim,
    make_physician_claim,
    write_tables,
)
from tests.compare import assert_matches_sql, physical_plan, count_shuffled_rows

# The default broadcast and skew join thresholds, scaled down for tables of a few thousand rows.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
}

NUM_PATIENTS = 2000


@pytest.fixture(scope="module")
def hot_patient_tables(tmp_path_factory) -> str:
    """Write skewed tables in which one patient has most of the claims, spread across several files."""
    patient_indices = range(NUM_PATIENTS)
    patients = [
        make_enrolment(f"P{i}", sp_state_code=i % 50, bene_death_dt=20090101)
        for i in patient_indices
    ]
    codes = [{"icd9_code": "0389", "description": "Sepsis"}]
    tables_dir = write_tables(
        tmp_path_factory.mktemp("hot"), beneficiary_2009=patients, icd9_codes=codes
    )
    for start in range(0, 40_000, 10_000):
        claim_keys = [
            ("P0" if i % 100 else f"P{i // 100}", i)
            for i in range(start, start + 10_000)
        ]
        append_parquet_file(
            tables_dir,
            "carrier_claims_a",
            [
                make_physician_claim(*key, line_nch_pmt_amt_1=key[1] / 4)
                for key in claim_keys
            ],
        )
        append_parquet_file(
            tables_dir,
            "inpatient_claims",
            [make_hospital_claim(*key) for key in claim_keys],
        )
    return tables_dir


@pytest.fixture
def as_on_large_tables(set_conf, monkeypatch) -> None:
    set_conf(LARGE_TABLE_CONF)
    monkeypatch.setattr(joins, "MOST_BROADCAST_ROWS", NUM_PATIENTS - 1)


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def test_date_and_id_filters_are_pushed_down_to_both_claim_scans(spark, sample_tables):
    plan = physical_plan(ClaimsDataset.from_parquet(spark, sample_tables).fact)
    for pushed_filter in (
        "GreaterThanOrEqual(clm_from_dt,20080101)",
        "LessThanOrEqual(clm_from_dt,20101231)",
    ):
        assert plan.count(pushed_filter) == 2
    assert plan.count("IsNotNull(clm_id)") == 2


def test_report_prunes_unused_columns_patient_join_and_surrogate_key(
    spark, sample_tables
):
    plan = physical_plan(all_queries()["cost_by_diagnosis"](spark, sample_tables))
    claim_columns = {
        "desynpuf_id",
        "clm_id",
        "clm_from_dt",
        "icd9_dgns_cd_1",
        "clm_pmt_amt",
        "line_nch_pmt_amt_1",
    }
    assert get_scanned_columns(plan) == claim_columns | {"icd9_code", "description"}
    assert "md5" not in plan


def test_fact_table_does_not_force_broadcast(spark, sample_tables, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "Broadcast" not in physical_plan(
        ClaimsDataset.from_parquet(spark, sample_tables).fact
    )


@pytest.mark.parametrize("name", ["top_diagnoses_per_state", "age_cost_scatter_sample"])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_tables, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        physical_plan(all_queries()[name](spark, sample_tables)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "spend_by_state",
        "spend_cube",
        "claims_after_death",
        "inpatient_stays",
        "implausible_claim_dates",
    ],
)
def test_query_uses_skew_join_for_hot_key(
    spark, hot_patient_tables, as_on_large_tables, name
):
    result_df = all_queries()[name](spark, hot_patient_tables)
    assert_matches_sql(result_df, hot_patient_tables, load_duckdb_sql(name))
    assert "Join(skew=true)" in physical_plan(result_df)


@pytest.mark.parametrize(
    "name", ["spend_by_state_at_claim_time", "member_years", "patient_cost_accumulator"]
)
def test_skewed_claims_are_aggregated_before_shuffle(
    spark, hot_patient_tables, as_on_large_tables, name
):
    result_df = all_queries()[name](spark, hot_patient_tables)
    assert_matches_sql(result_df, hot_patient_tables, load_duckdb_sql(name))
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([^)]+)\)", physical_plan(result_df)
    )
    assert shuffle_row_counts and max(map(float, shuffle_row_counts)) <= NUM_PATIENTS


def test_claims_of_living_patients_are_not_shuffled(
    spark, tmp_path, as_on_large_tables, stored_steps
):
    patients = [
        make_enrolment(f"P{i}", bene_death_dt=None if i % 4 else 20090101)
        for i in range(NUM_PATIENTS)
    ]
    claims = [
        make_physician_claim(f"P{i % NUM_PATIENTS}", i, 20090301) for i in range(4000)
    ]
    codes = [{"icd9_code": "0389", "description": "Sepsis"}]
    tables_dir = write_tables(
        tmp_path, beneficiary_2009=patients, carrier_claims_a=claims, icd9_codes=codes
    )
    result_df = all_queries()["claims_after_death"](spark, tables_dir)
    assert_matches_sql(result_df, tables_dir, load_duckdb_sql("claims_after_death"))
    assert count_shuffled_rows([*stored_steps, result_df], "payment_amt") == 1000


def test_fact_table_write_uses_skew_join_for_hot_key(
    spark, hot_patient_tables, as_on_large_tables, stored_steps
):
    all_queries()["fct_medical_claims"](spark, hot_patient_tables)
    (written_df,) = stored_steps
    assert len(written_df.toArrow()) == 80_000 and "Join(skew=true)" in physical_plan(
        written_df
    )


def test_micro_batch_uses_skew_join_for_hot_key(
    spark, hot_patient_tables, as_on_large_tables, tmp_path, capsys
):
    datasets = (
        loader(spark, hot_patient_tables)
        for loader in (ClaimsDataset.from_streams, ClaimsDataset.from_parquet)
    )
    query = append_to_fact(build_fact_stream(*datasets), str(tmp_path)).start(
        availableNow=True
    )
    query.awaitTermination()
    query.explain()
    assert "Join(skew=true)" in capsys.readouterr().out


def test_fact_quality_checks_share_one_scan(spark, sample_tables):
    plan = physical_plan(all_queries()["fact_quality_report"](spark, sample_tables))
    assert plan.count("IsNotNull(clm_id)") == 2


def test_patients_just_above_auto_broadcast_threshold_are_counted_and_broadcast(
    spark, hot_patient_tables, set_conf
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    plan = physical_plan(ClaimsDataset.from_parquet(spark, hot_patient_tables).fact)
    assert set(re.findall(r"\) (\w+Join)", plan)) == {"BroadcastHashJoin"}
    assert "bene_birth_dt" not in physical_plan(
        all_queries()["patient_cost_trend"](spark, hot_patient_tables)
    )


def test_archives_in_single_row_group_are_repartitioned(spark, large_tables):
    archives_df = joins.repartition_small_scan(
        read_table(spark, large_tables, ARCHIVES), "archive_id"
    )
    assert archives_df.select(spark_partition_id()).distinct().count() > 1
