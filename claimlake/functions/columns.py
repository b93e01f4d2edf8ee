"""General helpers for building column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline_outer, isnull, struct

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def all_present(*names: str) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the scan."""
    return reduce(and_, (col(name).isNotNull() for name in names))


def record(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names. Structs are compared field by field, in argument order."""
    return struct(*(as_column(value).alias(name) for name, value in fields.items()))


def explode_rows(structs: Iterable[Column]) -> Column:
    """Explode structs into one row each, with their fields as columns. For use in ``select``."""
    return inline_outer(array(*structs))


def nulls_last(name: str) -> list[Column]:
    """Return two fields that make a struct sort by a column in ascending order, with nulls last."""
    return [isnull(name), col(name)]
