"""Forecast each state's monthly out-of-pocket cost.

A single state's series is too noisy to estimate a trend, so the trend is fitted to the total across all states and
the forecast is allocated by each state's historical share. One-off spikes, such as a burst of duplicate claims, are
capped before estimating both the trend and the shares.
"""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    collect_list,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    months_between,
    sort_array,
    when,
)

from claimlake.functions import month_start, months, record, total
from claimlake.models.marts import PERIOD_START
from claimlake.session import materialize

# Grid search values for the level and trend smoothing weights and the damping factor.
SMOOTHING = (0.1, 0.3, 0.5, 0.7, 0.9)
DAMPING = (0.8, 0.9, 0.98)

# A state's monthly cost is capped at this multiple of its third-highest monthly cost.
SPIKE_MULTIPLE = 1.5


def forecast_damped_trend(series: Sequence[float], horizon: int) -> list[float]:
    """Forecast with Holt's damped trend method, using the parameters that minimize the one-step-ahead squared error."""

    def fit(
        level_weight: float, trend_weight: float, damping: float
    ) -> tuple[float, float, float, float]:
        level, trend, squared_error = series[0], 0.0, 0.0
        for value in series[1:]:
            error = value - (level + damping * trend)
            squared_error += error * error
            level += damping * trend + level_weight * error
            trend = damping * trend + level_weight * trend_weight * error
        return squared_error, level, trend, damping

    _, level, trend, damping = min(
        fit(*parameters) for parameters in product(SMOOTHING, SMOOTHING, DAMPING)
    )
    return [
        level + trend * sum(damping**step for step in range(1, n_steps + 1))
        for n_steps in range(1, horizon + 1)
    ]


def forecast_patient_cost(
    fact: DataFrame,
    cutoff_date: date = date(2010, 6, 30),
    horizon: int = 6,
    spike_multiple: float = SPIKE_MULTIPLE,
) -> DataFrame:
    """Return the forecast, historical mean and actual cost per state and month after the month of ``cutoff_date``."""
    train_months = len(months(PERIOD_START, cutoff_date))
    month_no = months_between(month_start("claims_start_date"), lit(PERIOD_START)).cast(
        "int"
    )
    monthly = fact.groupBy("state_code", month_no.alias("month_no")).agg(
        total("total_patient_cost").alias("cost")
    )
    is_training = col("month_no") < train_months
    # Each state has one row per month, so the collected list stays small.
    train_costs = collect_list(when(is_training, col("cost"))).over(
        Window.partitionBy("state_code")
    )
    capped_cost = when(
        is_training,
        least("cost", get(sort_array(train_costs, asc=False), 2) * spike_multiple),
    )
    monthly = materialize(
        monthly.withColumn("steady_cost", capped_cost), "monthly-cost"
    )

    # Only one total per month is collected to the driver to fit the trend.
    totals = dict(monthly.groupBy("month_no").agg(total("steady_cost")).collect())
    history = [totals.get(month_index, 0.0) for month_index in range(train_months)]
    avg_cost = sum(history) / train_months
    factors = [
        max(value / avg_cost, 0.0) if avg_cost > 0 else 1.0
        for value in forecast_damped_trend(history, horizon)
    ]

    forecast_months = (
        record(
            claim_month=add_months(lit(PERIOD_START), month_index),
            actual_cost=total("cost", where=col("month_no") == month_index),
            factor=lit(factor),
        )
        for month_index, factor in enumerate(factors, start=train_months)
    )
    forecast = greatest("steady_cost", lit(0.0)) * col("factor")
    return (
        monthly.groupBy("state_code")
        .agg(
            bool_or(is_training).alias("has_history"),
            (total("cost", where=is_training) / train_months).alias("baseline_cost"),
            (total("steady_cost") / train_months).alias("steady_cost"),
            array(*forecast_months).alias("months_ahead"),
        )
        .filter("has_history")
        .select("*", inline_outer("months_ahead"))
        .select(
            "state_code",
            "claim_month",
            "actual_cost",
            "baseline_cost",
            forecast.alias("forecast_cost"),
        )
    )
