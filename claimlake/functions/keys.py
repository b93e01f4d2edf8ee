"""Surrogate keys and row hashes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Field separator and null placeholder. Existing keys in downstream tables depend on both values.
KEY_SEPARATOR = "-"
NULL_FIELD = "_dbt_utils_surrogate_key_null_"


def surrogate_key_sql(*columns: str) -> str:
    """Return the Spark SQL expression for ``surrogate_key``."""
    fields = ", ".join(
        f"coalesce(string({column}), '{NULL_FIELD}')" for column in columns
    )
    return f"md5(concat_ws('{KEY_SEPARATOR}', {fields}))"


def surrogate_key(*columns: str) -> Column:
    """Return the lowercase hex MD5 of the columns as strings. It is never null and needs no cross-task coordination."""
    return expr(surrogate_key_sql(*columns))


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit row hash for change detection. Null flags are included because Spark's hash skips nulls."""
    fields = ", ".join(f"{name}, isnull({name})" for name in columns)
    return expr(f"xxhash64({fields})")
