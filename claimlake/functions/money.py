"""Column expressions for dollar amounts.

Amounts are doubles with at most two decimal places. They are summed as whole cents, which a double represents exactly
up to 90 trillion dollars, so totals are deterministic regardless of partitioning or task retries.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit, rint, try_divide, when

from claimlake.functions.columns import ColumnOrName, as_column

HALF_CENT = 0.005


def in_cents(amount: ColumnOrName) -> Column:
    """Convert a dollar amount to whole cents."""
    return rint(as_column(amount) * 100)


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round an amount to cents to remove accumulated floating-point error. Adding zero normalizes -0.0 to 0.0."""
    return in_cents(amount) / 100 + 0.0


def total(
    amount: ColumnOrName, where: Column | None = None, over: WindowSpec | None = None
) -> Column:
    """Sum an amount exactly, per group or ``over`` a window, optionally filtered by ``where``. Empty input gives 0."""
    cents = in_cents(amount) if where is None else when(where, in_cents(amount))
    total_cents = F.sum(cents) if over is None else F.sum(cents).over(over)
    return coalesce(total_cents, lit(0.0)) / 100


def mean(amount: ColumnOrName) -> Column:
    """Return the unrounded mean of an amount, or null if there are no rows."""
    return avg(in_cents(amount)) / 100


def share_of(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or null if the denominator rounds to zero cents."""
    return when(in_cents(denominator) != 0, try_divide(numerator, denominator))


def ratio_to_positive(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` if the denominator exceeds half a cent, otherwise null."""
    return when(as_column(denominator) > HALF_CENT, try_divide(numerator, denominator))
