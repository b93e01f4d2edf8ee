"""Column expressions shared by the models and reports."""

from claimlake.functions.columns import (
    ColumnOrName,
    all_present,
    as_column,
    explode_rows,
    nulls_last,
    record,
)
from claimlake.functions.dates import (
    age_band,
    as_yyyymmdd,
    month_start,
    months,
    parse_date,
    parse_date_sql,
    year_of,
)
from claimlake.functions.keys import row_hash, surrogate_key, surrogate_key_sql
from claimlake.functions.money import (
    in_cents,
    mean,
    ratio_to_positive,
    round_to_cents,
    share_of,
    total,
)

__all__ = [
    "ColumnOrName",
    "age_band",
    "all_present",
    "as_column",
    "as_yyyymmdd",
    "explode_rows",
    "in_cents",
    "mean",
    "month_start",
    "months",
    "nulls_last",
    "parse_date",
    "parse_date_sql",
    "ratio_to_positive",
    "record",
    "round_to_cents",
    "row_hash",
    "share_of",
    "surrogate_key",
    "surrogate_key_sql",
    "total",
    "year_of",
]
