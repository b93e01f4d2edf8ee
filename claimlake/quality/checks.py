"""Data quality tests declared per model and column. Failures are reported without dropping rows or stopping other tests."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline_outer,
    isnull,
    lit,
    when,
)

from claimlake.functions import record
from claimlake.operators.joins import union_all


@dataclass(frozen=True)
class ColumnTest(ABC):
    """A test of one column. Each row returned by ``failures`` counts as one failure."""

    column: str
    name: ClassVar[str]

    @abstractmethod
    def failures(self, df: DataFrame) -> DataFrame:
        """Return one row per test failure."""


@dataclass(frozen=True)
class Unique(ColumnTest):
    """Fails once for each non-null value that occurs in more than one row."""

    name: ClassVar[str] = "unique"

    def failures(self, df: DataFrame) -> DataFrame:
        """Return the duplicate values with their row counts."""
        return (
            df.groupBy(self.column)
            .agg(count(self.column).alias("n_records"))
            .filter(col("n_records") > 1)
        )


@dataclass(frozen=True)
class RowTest(ColumnTest):
    """A test that is evaluated independently for each row."""

    @abstractmethod
    def fails(self) -> Column:
        """Return a predicate that is true for failing rows."""

    def failures(self, df: DataFrame) -> DataFrame:
        """Return the failing rows."""
        return df.filter(self.fails())


@dataclass(frozen=True)
class NotNull(RowTest):
    """Fails for each row in which the column is null."""

    name: ClassVar[str] = "not_null"

    def fails(self) -> Column:
        return isnull(self.column)


@dataclass(frozen=True)
class AcceptedRange(RowTest):
    """Fails for each row whose value is out of range. Boundary values pass only if ``inclusive``. Nulls pass."""

    minimum: float | None = None
    maximum: float | None = None
    inclusive: bool = True
    name: ClassVar[str] = "accepted_range"

    def __post_init__(self) -> None:
        if self.minimum is None and self.maximum is None:
            raise ValueError(
                f"The accepted range of {self.column} needs a minimum or a maximum."
            )

    def fails(self) -> Column:
        value = col(self.column)
        out_of_range = lit(False)
        if self.minimum is not None:
            out_of_range |= (
                value < self.minimum if self.inclusive else value <= self.minimum
            )
        if self.maximum is not None:
            out_of_range |= (
                value > self.maximum if self.inclusive else value >= self.maximum
            )
        return out_of_range


UNIQUE_CLAIM_KEY_TEST = Unique("medical_claim_pk")
# Negative payments are adjustments, and are plausible down to this amount.
PAYMENT_RANGE_TEST = AcceptedRange("payment_amt", minimum=-10000)

FACT_TESTS = (UNIQUE_CLAIM_KEY_TEST, NotNull("medical_claim_pk"), PAYMENT_RANGE_TEST)


def run_tests(df: DataFrame, tests: Sequence[ColumnTest]) -> DataFrame:
    """Return each test's failure count and status. Row tests share a single scan with the first uniqueness test."""
    row_tests, unique_tests = (
        [test for test in tests if isinstance(test, test_type)]
        for test_type in (RowTest, Unique)
    )
    failure_counts = {test: count_if(test.fails()) for test in row_tests}
    failure_counts = {
        test: (count(test.column) > 1).cast("long") for test in unique_tests[:1]
    } | failure_counts
    results = [
        test.failures(df).agg(array(_test_result(test, count("*"))).alias("outcomes"))
        for test in tests
        if test not in failure_counts
    ]
    if failure_counts:
        per_key = df.groupBy([test.column for test in unique_tests[:1]]).agg(
            array(*failure_counts.values()).alias("failing")
        )
        totals = (
            _test_result(test, coalesce(F.sum(col("failing")[i]), lit(0)))
            for i, test in enumerate(failure_counts)
        )
        results.append(per_key.agg(array(*totals).alias("outcomes")))
    return (
        union_all(results)
        .select(inline_outer("outcomes"))
        .withColumn("status", _status())
    )


def check_completeness(df: DataFrame) -> DataFrame:
    """Run the not-null test on every column in a single scan."""
    counts = df.agg(
        count("*").alias("row_count"), *(count(name).alias(name) for name in df.columns)
    )
    return (
        counts.unpivot("row_count", df.columns, "column_name", "filled")
        .select(
            "column_name",
            "row_count",
            (col("row_count") - col("filled")).alias("failures"),
        )
        .withColumn("status", _status())
    )


def _test_result(test: ColumnTest, failure_count: Column) -> Column:
    return record(
        test_name=lit(test.name), column_name=lit(test.column), failures=failure_count
    )


def _status() -> Column:
    return when(col("failures") == 0, "pass").otherwise("fail")
