"""Helpers for delimited text: UTF-8, one header row, fields double-quoted as needed, embedded quotes doubled."""

from pyspark.sql import DataFrame

# Override Spark's defaults, which use backslash as the escape character and trim whitespace on write.
QUOTE_OPTIONS = {"header": "true", "escape": '"', "charToEscapeQuoteEscaping": '"'}
NO_TRIM_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {**QUOTE_OPTIONS, **NO_TRIM_OPTIONS, "lineSep": "\n", "emptyValue": ""}

# Line mode handles any mix of LF, CRLF and CR and keeps files splittable. However, it splits records at quoted line
# breaks and drops whitespace-only records, so files containing either are read in multiLine mode by a single task.
READER_OPTIONS = {
    "lines": QUOTE_OPTIONS,
    "records": {**QUOTE_OPTIONS, "multiLine": "true", "lineSep": "\n"},
    "cr_records": {**QUOTE_OPTIONS, "multiLine": "true", "lineSep": "\r"},
}

# The ``records`` reader splits on LF only, which preserves CRLF inside quoted fields. For lines ending in CRLF,
# this leaves a trailing CR in the last field, or as the only field of an empty line. The expressions below
# remove it using the ``crlf``, ``quoted_cr`` and ``last_position`` columns from the file's layout.
IS_RECORD_SQL = r"NOT (crlf AND field_1 <=> '\r')"


def may_end_line_sql(position: int | str) -> str:
    """Return a SQL predicate for whether a trailing CR in the field at ``position`` is part of a line ending.

    In a CRLF file this holds for every field, or only for the last one if the file contains a quoted CR.
    """
    return f"crlf AND (last_position = {position} OR NOT quoted_cr)"


def strip_cr_sql(field: str, position: int | str) -> str:
    """Return SQL that strips a line-ending CR from the field at 1-based ``position``, giving null if it is empty."""
    has_trailing_cr = rf"{may_end_line_sql(position)} AND endswith({field}, '\r')"
    return f"if({has_trailing_cr}, nullif(substr({field}, 1, length({field}) - 1), ''), {field})"


def positional_schema(num_columns: int) -> str:
    """Return a DDL schema of string fields for files with up to ``num_columns`` columns.

    The schema has one extra field that no query selects. This makes Spark always apply column pruning, so records
    with fewer or more fields than the schema avoid its slow path for malformed input.
    """
    return ", ".join(
        f"field_{position} string" for position in range(1, num_columns + 2)
    )


def write_delimited(df: DataFrame, output_dir: str, delimiter: str = ",") -> None:
    """Write ``df`` as delimited text to a new folder. Values round-trip, except that empty strings become null."""
    df.write.options(**WRITE_OPTIONS, sep=delimiter).csv(output_dir)
