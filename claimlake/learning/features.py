"""Feature engineering helpers for Spark ML estimators."""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import array, col, greatest, lit, log1p, when

from claimlake.functions import ColumnOrName

# Ages outside this range come from birth dates recorded in the wrong century and are treated as unknown.
PLAUSIBLE_AGES = (0, 115)


def log_scaled(amount: ColumnOrName) -> Column:
    """Apply ln(1 + x) to a long-tailed count or amount, treating negative and null values as 0."""
    return log1p(greatest(amount, lit(0)))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def age_features(age_col: str) -> list[Column]:
    """Return the age divided by 100 (0 if unknown) and an indicator of whether it is known."""
    is_known = col(age_col).between(*PLAUSIBLE_AGES)
    return [when(is_known, col(age_col) / 100).otherwise(0), indicator(is_known)]


def feature_vector(features: Iterable[ColumnOrName]) -> Column:
    """Assemble numeric, non-null columns into a Spark ML feature vector."""
    return array_to_vector(array(*features).cast("array<double>"))
