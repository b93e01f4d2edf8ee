"""Test the ELT job end to end, from source archives to marts and their data quality tests."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from claimlake.plans import build, elt
from claimlake.queries import jobs
from claimlake.queries.catalog import load_duckdb_sql
from claimlake.sources.bronze import register_parquet_sources
from claimlake.sources.code_list import store_code_list
from claimlake.sources.lake import BRONZE, GOLD, SILVER, Lake, Schemas
from claimlake.sources.manifest import INPATIENT
from claimlake.sources.tables import ARCHIVES, DIAGNOSIS_CODES, read_table
from tests import brute_force
from tests.builders import (
    append_parquet_file,
    get_file_stats,
    make_hospital_claim,
    local_path,
    make_complete_sample,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows

FACT_SQL = load_duckdb_sql("fct_medical_claims")


def stored_fact(lake):
    return lake.read(GOLD, build.FACT).drop("claim_month")


def test_fact_matches_reference_sql_over_complete_samples(spark, tables, tmp_path):
    assert_matches_sql(
        jobs.claims_elt_run(spark, tables),
        brute_force.write_combined_tables(tables, tmp_path),
        FACT_SQL,
    )


def test_restart_totals_match_uninterrupted_run(spark, sample_tables, tmp_path):
    totals_sql = f"""
        SELECT date_trunc('month', claims_start_date)::DATE AS claim_month, claim_category, count(*) AS claim_count,
               count(DISTINCT medical_claim_pk) AS key_count, sum(payment_amt) AS total_payment,
               sum(total_patient_cost) AS total_patient_cost
        FROM ({FACT_SQL}) GROUP BY ALL
    """
    combined_tables = brute_force.write_combined_tables(sample_tables, tmp_path)
    assert_matches_sql(
        jobs.claims_elt_restart(spark, sample_tables), combined_tables, totals_sql
    )


def test_restart_ignores_partial_writes_and_skips_landed_files(
    lake, odd_tables, tmp_path
):
    elt.run_elt(odd_tables, lake, file_types=["beneficiary"], stop_after="land")
    initial_file_stats = get_file_stats(lake.root, "*.csv")
    # Simulate the partial file that a task leaves behind when its executor is lost mid-write.
    partial_file = local_path(lake.root) / INPATIENT.folder / ".1.csv.0123.pending"
    partial_file.parent.mkdir(parents=True)
    partial_file.write_text("DESYNPUF_ID,CLM_ID,CLM_FROM_DT\nTORN,1,20090101\nTO")

    with pytest.raises(build.SimulatedInterruption):
        elt.run_elt(odd_tables, lake, interrupt_at=date(2009, 7, 1))
    written_partitions = {
        path.name
        for path in local_path(lake.path(GOLD, build.FACT)).glob("*/claim_month=*")
    }
    assert written_partitions and max(written_partitions) < "claim_month=2009-07-01"
    elt.run_elt(odd_tables, lake, stop_after="write_marts")
    assert build.mart_table(lake, build.FACT).current() is None

    elt.run_elt(odd_tables, lake)
    assert_matches_sql(
        stored_fact(lake),
        brute_force.write_combined_tables(odd_tables, tmp_path),
        FACT_SQL,
    )
    assert (
        initial_file_stats
        and initial_file_stats.items() <= get_file_stats(lake.root, "*.csv").items()
    )


def test_sample_is_held_back_until_all_sources_arrive(lake, tmp_path):
    first_sample, second_sample = (
        make_complete_sample(
            sample_no, inpatient_claims=[make_hospital_claim("A", sample_no)]
        )
        for sample_no in (1, 2)
    )
    source = write_tables(tmp_path, source_archives=first_sample + second_sample[1:])
    elt.run_elt(source, lake)
    assert_same_rows(stored_fact(lake).select("claim_id"), [("1",)])
    assert_same_rows(
        lake.read(BRONZE, elt.HELD_BACK_SAMPLES_TABLE), [(2, ["beneficiary_2008"])]
    )

    append_parquet_file(source, ARCHIVES, second_sample[:1])
    elt.run_elt(source, lake)
    assert_same_rows(stored_fact(lake).select("claim_id"), [("1",), ("2",)])
    assert lake.read(BRONZE, elt.HELD_BACK_SAMPLES_TABLE).isEmpty()


def test_failed_step_is_retried_once():
    def make_flaky_action(failure_count: int):
        failures = [OSError("storage is unreachable")] * failure_count

        def action():
            if failures:
                raise failures.pop()

        return action

    elt.run_step("land", make_flaky_action(1))
    with pytest.raises(OSError):
        elt.run_step("land", make_flaky_action(2))


def test_build_is_idempotent_and_reports_failed_tests(spark, lake, odd_tables):
    register_parquet_sources(lake, odd_tables)
    store_code_list(lake, read_table(spark, odd_tables, DIAGNOSIS_CODES))
    build.build_models(lake)
    build.build_models(lake)

    for view in ("stg_beneficiaries", "stg_inpatient", "stg_carrier"):
        assert_matches_sql(lake.read(SILVER, view), odd_tables, load_duckdb_sql(view))
    assert_matches_sql(
        lake.read(GOLD, "dim_providers"), odd_tables, load_duckdb_sql("dim_providers")
    )
    assert_matches_sql(stored_fact(lake), odd_tables, FACT_SQL)
    results_df = lake.read(GOLD, build.TEST_RESULTS).drop("model_name")
    assert_matches_sql(results_df, odd_tables, load_duckdb_sql("fact_quality_report"))
    assert get_file_stats(f"{lake.root}/{SILVER}", "*") == {}


def test_strict_staging_rejects_invalid_date_in_column_unused_by_marts(lake, tmp_path):
    register_parquet_sources(
        lake,
        write_tables(
            tmp_path, inpatient_claims=[make_hospital_claim("A", 1, clm_admsn_dt=0)]
        ),
    )
    build.build_models(lake, [SILVER])
    with pytest.raises(
        PySparkException, match="clm_admsn_dt holds a value that is no date"
    ):
        build.build_models(lake, [SILVER], strict_dates=True)


def test_rejects_invalid_steps_and_layers(lake, empty_tables):
    with pytest.raises(ValueError, match="The steps are"):
        elt.run_elt(empty_tables, lake, stop_after="download")
    with pytest.raises(ValueError, match="not bronze"):
        build.build_models(lake, [BRONZE])


def test_layer_schema_name_is_trimmed_or_falls_back_to_default():
    schemas = Schemas(silver="  staging ", gold=None, default="warehouse")
    assert (schemas.of(SILVER), schemas.of(GOLD)) == ("staging", "warehouse")


def test_store_rejects_table_owned_by_another_lake(spark, lake, tmp_path):
    lake.store(GOLD, "numbers", spark.range(3))
    with pytest.raises(ValueError, match="its own schemas"):
        Lake(spark, str(tmp_path / "other"), lake.schemas).store(
            GOLD, "numbers", spark.range(1)
        )
    assert lake.read(GOLD, "numbers").count() == 3
