"""Test declarative data quality checks, column profiling and quarantining of invalid rows."""

import pytest

from claimlake.quality.checks import AcceptedRange, NotNull, Unique, run_tests
from claimlake.quality.profile import profile_columns
from claimlake.quality.quarantine import validate_and_store_rows
from claimlake.sources.manifest import INPATIENT
from claimlake.sources.tables import read_table
from tests.builders import make_hospital_claim, write_tables
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def payments(spark):
    rows = [
        ("a", -10000.0),
        ("a", -10000.01),
        ("a", None),
        ("b\U0001f600", 5.0),
        (None, 6.0),
        (None, 0.0),
    ]
    return spark.createDataFrame(rows, "key string, amount double")


def test_failed_check_does_not_stop_remaining_checks(payments):
    checks = [
        Unique("key"),
        Unique("amount"),
        NotNull("key"),
        AcceptedRange("amount", minimum=-10000),
    ]
    assert_same_rows(
        run_tests(payments, checks),
        [
            ("unique", "key", 1, "fail"),
            ("unique", "amount", 0, "pass"),
            ("not_null", "key", 2, "fail"),
            ("accepted_range", "amount", 1, "fail"),
        ],
    )


@pytest.mark.parametrize(
    ("bounds", "failing"),
    [
        ({"minimum": -10000}, {-10000.01}),
        ({"maximum": 5}, {6.0}),
        (
            {"minimum": -10000, "maximum": 5, "inclusive": False},
            {-10000.01, -10000.0, 5.0, 6.0},
        ),
    ],
)
def test_accepted_ranges(payments, bounds, failing):
    assert {
        row.amount
        for row in AcceptedRange("amount", **bounds).failures(payments).collect()
    } == failing


def test_accepted_range_requires_a_bound():
    with pytest.raises(ValueError):
        AcceptedRange("amount")


def test_profile_counts_code_points_and_reports_min_and_max(payments):
    assert_same_rows(
        profile_columns(payments),
        [("key", 6, 2, 5, None, None), ("amount", 6, 1, None, -10000.01, 6.0)],
    )
    assert_same_rows(
        profile_columns(payments.select("key").limit(0)), [("key", 0, 0, 0, None, None)]
    )
    assert_same_rows(
        profile_columns(payments.select("amount").limit(0)),
        [("amount", 0, 0, None, None, None)],
    )


def test_each_invalid_row_is_quarantined_once_unchanged_with_all_reasons(
    spark, tmp_path
):
    invalid_claim = make_hospital_claim(None, 2, clm_thru_dt=20090230, prvdr_num="H1")
    tables_dir = write_tables(
        tmp_path,
        inpatient_claims=[
            make_hospital_claim("A", 1, None),
            invalid_claim,
            invalid_claim,
        ],
    )
    raw_df = read_table(spark, tables_dir, INPATIENT.table)
    validated_df = validate_and_store_rows(
        raw_df, INPATIENT, str(tmp_path / "validated")
    )

    assert_same_rows(validated_df.select(raw_df.columns), raw_df)
    reasons = ["missing_id", "bad_date"]
    assert_same_rows(
        validated_df.select("clm_id", "verdict", "faults.reason"),
        [(1, "accepted", []), (2, "quarantined", reasons), (2, "quarantined", reasons)],
    )
