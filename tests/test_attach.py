"""Test attaching a lake that is not registered in the session catalog."""

from datetime import date

import pytest

from claimlake.plans import build, elt
from claimlake.plans.attach import attach
from claimlake.queries.catalog import all_queries, load_duckdb_sql
from claimlake.sources.lake import LAYERS, SILVER, Lake, Schemas
from tests import brute_force
from tests.builders import get_file_stats
from tests.compare import assert_matches_sql


@pytest.fixture(scope="module")
def unknown_lake(spark, odd_tables) -> Lake:
    """Run the full ELT job and return its lake under schema names that are not in the catalog."""
    built_lake = Lake.scratch(spark)
    elt.run_elt(odd_tables, built_lake)
    return Lake(
        spark,
        built_lake.root,
        Schemas(*(f"{built_lake.schemas.of(layer)}_again" for layer in LAYERS)),
    )


@pytest.fixture(scope="module")
def pooled_tables(odd_tables, tmp_path_factory) -> str:
    return brute_force.write_combined_tables(
        odd_tables, tmp_path_factory.mktemp("pooled")
    )


def test_attach_registers_all_layers_without_writing_files(unknown_lake, pooled_tables):
    stats_before = get_file_stats(unknown_lake.root, "*")
    attach(unknown_lake)
    assert get_file_stats(unknown_lake.root, "*") == stats_before
    assert build.build_model_inventory(unknown_lake).filter(
        "row_count > 0"
    ).count() == len(build.VIEWS) + len(build.MARTS)
    assert_matches_sql(
        unknown_lake.read(SILVER, "stg_carrier"),
        pooled_tables,
        load_duckdb_sql("stg_carrier"),
    )


@pytest.mark.parametrize(
    "name",
    ["spend_by_state", "member_years", "carrier_claim_lines", "layer_reconciliation"],
)
def test_report_on_lake_matches_report_on_raw_tables(
    spark, unknown_lake, pooled_tables, name
):
    assert_matches_sql(
        all_queries()[name](spark, attach(unknown_lake)),
        pooled_tables,
        load_duckdb_sql(name),
    )


def test_dashboard_reads_only_requested_month_partitions(spark, unknown_lake):
    march_source = attach(unknown_lake).starting_between(
        date(2009, 3, 2), date(2009, 3, 30)
    )
    files = all_queries()["spend_by_state"](spark, march_source).inputFiles()
    assert files and all(
        f"/{build.FACT}/" in path and "/claim_month=2009-03-01/" in path
        for path in files
    )


@pytest.mark.parametrize("name", [build.FACT, "dim_providers"])
def test_mart_query_reads_materialized_gold_table(spark, unknown_lake, name):
    files = all_queries()[name](spark, attach(unknown_lake)).inputFiles()
    assert files and all(f"/gold/{name}/" in path for path in files)


def test_attach_rejects_lake_without_marts(lake):
    with pytest.raises(FileNotFoundError, match="No marts"):
        attach(lake)
