"""Date interval operators: sessionization and gap filling."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    explode_outer,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)


def sessionize_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap_days: int = 0,
) -> DataFrame:
    """Group intervals into sessions and add each session's start date as ``run_start``.

    An interval extends a session if it starts at most ``max_gap_days`` after the latest preceding end date. Pass one
    row per key and start date: each key is processed in one task, so this bounds its rows by the number of dates.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    latest_end = F.max(end_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
    session_start = when(
        datediff(start_col, latest_end) <= max_gap_days, None
    ).otherwise(col(start_col))
    return intervals.withColumn("run_start", session_start).withColumn(
        "run_start", F.max("run_start").over(window)
    )


def fill_missing_dates(
    daily_df: DataFrame, key: str, date_col: str, start_date: date, end_date: date
) -> DataFrame:
    """Return a row per key and date from ``start_date`` to ``end_date``, zero-filling other columns on added dates.

    ``daily_df`` must have one row per key and date. Each row is exploded over the gap up to the key's next row, which
    avoids a calendar join. Keys whose rows all fall outside the range are still included.
    """
    window = Window.partitionBy(key).orderBy(date_col)
    covers_from = when(lag(date_col).over(window).isNull(), start_date).otherwise(
        greatest(date_col, lit(start_date))
    )
    covers_to = least(date_sub(lead(date_col).over(window), 1), lit(end_date))
    is_original_date = col("covered_day") == col(date_col)
    measures = [name for name in daily_df.columns if name not in (key, date_col)]
    return (
        daily_df.withColumns({"covers_from": covers_from, "covers_to": covers_to})
        .filter(col("covers_from") <= col("covers_to"))
        .withColumn(
            "offset",
            explode_outer(sequence(lit(0), datediff("covers_to", "covers_from"))),
        )
        .withColumn("covered_day", date_add("covers_from", "offset"))
        .select(
            key,
            col("covered_day").alias(date_col),
            *(
                when(is_original_date, col(name)).otherwise(0).alias(name)
                for name in measures
            ),
        )
    )
