"""Date and age helpers. The raw tables store dates as yyyymmdd integers."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, trunc

from claimlake.functions.columns import ColumnOrName, as_column


def parse_date_sql(column: str, strict: bool = False) -> str:
    """Return the Spark SQL expression for ``parse_date``, for use in the staging views.

    Integer arithmetic is many times faster here than formatting the number and parsing the string.
    """
    year = f"{column} DIV 10000"
    month = f"{column} DIV 100 % 100"
    day = f"{column} % 100"
    in_range = f"{column} >= 10000000 AND {column} <= 99999999 AND {month} >= 1 AND {month} <= 12 AND {day} >= 1"
    is_valid_day = (
        f"{day} <= 28 OR {day} <= day(last_day(make_date({year}, {month}, 1)))"
    )
    # make_date fails on an invalid date. Only nested CASE expressions guarantee that the checks are evaluated first.
    parsed = f"CASE WHEN {in_range} THEN CASE WHEN {is_valid_day} THEN make_date({year}, {month}, {day}) END END"
    if not strict:
        return parsed
    error_expr = (
        f"raise_error(concat('{column} holds a value that is no date: ', {column}))"
    )
    return f"CASE WHEN {column} IS NOT NULL THEN coalesce({parsed}, {error_expr}) END"


def parse_date(column: str, strict: bool = False) -> Column:
    """Parse an eight-digit yyyymmdd integer as a date. Invalid values become null, or raise an error if ``strict``."""
    return expr(parse_date_sql(column, strict))


def as_yyyymmdd(day: date) -> int:
    """Convert a date to the yyyymmdd integer format of the raw tables."""
    return day.year * 10000 + day.month * 100 + day.day


def year_of(day: ColumnOrName) -> Column:
    """Extract a date's year as a long, the integer type used by all models."""
    return F.year(day).cast("long")


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def months(start_date: date, end_date: date) -> list[date]:
    """Return the first day of each month, from the month of ``start_date`` through the month of ``end_date``."""
    month_indices = range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    )
    return [date(index // 12, index % 12 + 1, 1) for index in month_indices]


def age_band(age: ColumnOrName, width: int = 5) -> Column:
    """Round an age down to a multiple of ``width``: by default, 84 becomes 80 and -1 becomes -5."""
    return as_column(age) - pmod(age, lit(width))
