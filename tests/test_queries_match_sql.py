"""Check that each query with reference SQL matches its columns and rows on generated, edge-case and empty tables."""

import pytest

from claimlake.queries.catalog import (
    SQL_FOLDER,
    all_queries,
    has_plain_sql,
    load_duckdb_sql,
)
from claimlake.session import map_concurrently
from tests.compare import assert_matches_sql, physical_plan

SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
)


def assert_no_slow_operators(df) -> None:
    plan = physical_plan(df)
    assert [operator for operator in SLOW_OPERATORS if operator in plan] == []


@pytest.mark.parametrize("name", list(filter(has_plain_sql, all_queries())))
def test_query_matches_reference_sql(
    spark, sample_tables, odd_tables, empty_tables, stored_steps, name
):
    def check_query(tables_dir: str) -> None:
        result_df = all_queries()[name](spark, tables_dir)
        assert_matches_sql(result_df, tables_dir, load_duckdb_sql(name))
        assert_no_slow_operators(result_df)

    # Running concurrently also verifies that queries sharing a SparkSession do not interfere with each other.
    map_concurrently(spark, check_query, [sample_tables, odd_tables, empty_tables])
    for step_df in stored_steps:
        assert_no_slow_operators(step_df)


def test_every_sql_file_belongs_to_a_query():
    names = {file.name.removesuffix(".sql") for file in SQL_FOLDER.iterdir()}
    assert names - all_queries().keys() == {"_models"}
