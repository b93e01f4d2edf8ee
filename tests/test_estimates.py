"""Test sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col, date_add, lit, when

from claimlake.analytics import estimates
from claimlake.queries import dashboard
from claimlake.queries.catalog import load_duckdb_sql
from tests.compare import to_tuples, run_sql


def select_model_columns(tables: str, model: str, columns: str) -> list[tuple]:
    return run_sql(tables, f"SELECT {columns} FROM ({load_duckdb_sql(model)})")


def test_distinct_patient_count_is_exact_within_sketch_capacity(spark, tables):
    patients_by_group = defaultdict(list)
    for state, start_date, patient_id in select_model_columns(
        tables, "fct_medical_claims", "state_code, claims_start_date, patient_id"
    ):
        for period in (f"{start_date:%Y-%m}", f"{start_date:%Y}", "all"):
            patients_by_group[state, period].append(patient_id)
    expected = [
        (*key, len(patient_ids), len(set(patient_ids)))
        for key, patient_ids in patients_by_group.items()
    ]
    assert Counter(
        to_tuples(dashboard.approx_distinct_patients(spark, tables))
    ) == Counter(expected)


def test_high_cardinality_patient_estimate_is_accurate_and_ignores_duplicates(spark):
    fact_df = spark.range(200_000).select(
        col("id").cast("string").alias("patient_id"),
        lit("5").alias("state_code"),
        date_add(lit(date(2009, 1, 1)), (col("id") % 59).cast("int")).alias(
            "claims_start_date"
        ),
    )
    baseline_estimates, estimates_with_duplicates = (
        dict(
            estimates.distinct_patients(claims_df)
            .select("period", "patient_estimate")
            .collect()
        )
        for claims_df in (fact_df, fact_df.union(fact_df).repartition(5))
    )
    assert baseline_estimates["all"] == pytest.approx(200_000, rel=0.03)
    assert baseline_estimates == estimates_with_duplicates


def test_payment_quantile_rank_error_is_within_half_a_percent(spark, tables):
    payments_by_group = defaultdict(list)
    for state, category, payment in select_model_columns(
        tables, "fct_medical_claims", "state_code, claim_category, payment_amt"
    ):
        payments_by_group[state, category].append(payment)
    actual = to_tuples(dashboard.approx_payment_quantiles(spark, tables))
    assert Counter(row[:2] for row in actual) == dict.fromkeys(payments_by_group, 5)
    for state, category, percentile, count, estimate in actual:
        payments = sorted(payments_by_group[state, category])
        assert count == len(payments) and estimate in payments
        assert bisect_left(payments, estimate) <= (percentile / 100 + 0.005) * count + 1
        assert (
            bisect_right(payments, estimate) >= (percentile / 100 - 0.005) * count - 1
        )


def test_heavy_hitters_include_frequent_values_and_exclude_rare_values(spark, tables):
    actual = to_tuples(dashboard.approx_heavy_hitters(spark, tables))
    for column in estimates.HEAVY_HITTER_COLUMNS:
        counts = Counter(
            str(value)
            for (value,) in select_model_columns(tables, "stg_carrier", column)
            if value is not None
        )
        reported = {
            value: (total, estimate)
            for name, value, total, estimate in actual
            if name == column
        }
        assert {
            value for value, count in counts.items() if count * 100 >= counts.total()
        } <= reported.keys()
        for value, (total, estimate) in reported.items():
            assert total == counts.total() and counts[value] * 200 >= total
            assert abs(estimate - counts[value]) * 200 <= total


def test_detects_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    value = when(bucket < 10, -1).when(bucket < 14, -2).otherwise(col("id"))
    (heavy_hitter,) = estimates.heavy_hitters(
        spark.range(500_000).select(value.alias("value")), ["value"]
    ).collect()
    assert (
        heavy_hitter.key_value == "-1"
        and heavy_hitter.count_estimate == pytest.approx(5000, abs=500)
    )
