import hashlib
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from claimlake import functions


def parse_date(yyyymmdd: int) -> date | None:
    try:
        return (
            date(yyyymmdd // 10000, yyyymmdd // 100 % 100, yyyymmdd % 100)
            if len(str(yyyymmdd)) == 8
            else None
        )
    except ValueError:
        return None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_accepts_only_valid_calendar_dates(spark, set_conf, ansi):
    set_conf({"spark.sql.ansi.enabled": ansi})
    raw_dates = [
        year * 10000 + mmdd
        for year in (999, 1900, 2000, 2008, 2009, 9999)
        for mmdd in range(1400)
    ]
    raw_dates += [0, -20090101, 200907, 99999999, 120090101, 2**31 - 1, -(2**31)]
    parsed_df = spark.createDataFrame(raw_dates, "int").select(
        "value", functions.parse_date("value")
    )
    assert dict(parsed_df.collect()) == {
        raw_date: parse_date(raw_date) for raw_date in raw_dates
    }


def test_strict_parsing_rejects_invalid_date_but_allows_null(spark):
    strict_date = functions.parse_date("value", strict=True)
    assert spark.createDataFrame([20080229, None], "int").select(
        strict_date
    ).collect() == [(date(2008, 2, 29),), (None,)]
    with pytest.raises(PySparkException, match="no date: 20080230"):
        spark.createDataFrame([20080230], "int").select(strict_date).collect()


def test_months_returns_inclusive_range():
    start_date = date(2008, 12, 31)
    end_date = date(2009, 2, 1)
    assert functions.months(start_date, end_date) == [
        date(2008, 12, 1),
        date(2009, 1, 1),
        date(2009, 2, 1),
    ]
    assert functions.months(end_date, start_date) == []


def test_age_bands_round_down(spark):
    bands_df = spark.createDataFrame([84, 85, 0, -1, None], "long").select(
        "value", functions.age_band("value")
    )
    assert dict(bands_df.collect()) == {84: 80, 85: 85, 0: 0, -1: -5, None: None}


def test_surrogate_key_distinguishes_null_from_empty_string(spark):
    df = spark.createDataFrame(
        [(7, "a"), (7, ""), (7, None)], "number long, text string"
    )
    keys = [
        key for (key,) in df.select(functions.surrogate_key("number", "text")).collect()
    ]
    assert keys == [
        hashlib.md5(text).hexdigest()
        for text in (b"7-a", b"7-", b"7-_dbt_utils_surrogate_key_null_")
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_totals_are_exact_regardless_of_partitioning(spark, partitions):
    amounts_df = spark.range(100_000, numPartitions=partitions).select(
        lit(0.1).alias("amount")
    )
    assert amounts_df.agg(
        functions.total("amount"), functions.mean("amount")
    ).first() == (10_000.0, 0.1)


def test_ratios_are_null_for_invalid_denominators(spark):
    denominators_df = spark.createDataFrame([2.0, -2.0, 0.004, 0.0], "double")
    ratios_df = denominators_df.select(
        functions.share_of(lit(1), "value"),
        functions.ratio_to_positive(lit(1), "value"),
    )
    assert ratios_df.collect() == [(0.5, 0.5), (-0.5, None), (None, None), (None, None)]
