"""Top-N selection, global ranking and exact order statistics for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    ceil,
    col,
    count,
    desc,
    floor,
    lit,
    log1p,
    monotonically_increasing_id,
    row_number,
    signum,
    spark_partition_id,
)

from claimlake.functions import ColumnOrName, as_column, explode_rows, record
from claimlake.operators.joins import lookup, lookup_null_safe
from claimlake.session import materialize

# Log-scale buckets are about 0.4% wide, giving roughly 7,000 buckets from one cent to a trillion dollars.
BUCKETS_PER_LOG_UNIT = 256


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, with a 1-based ``rank`` column.

    Each task limits its rows to ``n`` per key before the shuffle, as long as ``n`` is within
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col("rank") <= n).withColumn("rank", col("rank").cast("long"))


def add_global_rank(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add a 1-based global row number as ``rank``, without sorting in a single task.

    Rows are range-partitioned and sorted, and each partition is offset by the row count of the preceding partitions.
    """
    position_cols = {
        "slice_no": spark_partition_id(),
        "row_id": monotonically_increasing_id(),
    }
    # Range boundaries are sampled, so counting and numbering must read the same materialized partitions.
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols), "slices")
    partition_stats = sorted_df.groupBy("slice_no").agg(
        count("*").alias("size"), F.min("row_id").alias("first_id")
    )
    offsets = partition_stats.withColumn(
        "rows_before", F.sum("size").over(Window.orderBy("slice_no")) - col("size")
    )
    rank = col("rows_before") + col("row_id") - col("first_id") + 1
    return lookup(sorted_df, offsets, "slice_no").select(
        rank.alias("rank"), *df.columns
    )


def percentile_position(percent: int) -> Column:
    """Return the nearest-rank position for ``values_at_positions``: ``percent`` of the group's rows, rounded up."""
    return ceil(col("group_rows") * percent / 100)


def values_at_positions(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    positions: Mapping[int, Column],
    descending: bool = False,
) -> DataFrame:
    """Return the exact values at given positions in each group's sort order, without sorting a group in a single task.

    ``positions`` maps a label to a 1-based position, computed from the column ``group_rows``. The result has the
    keys, ``label``, ``position``, ``value``, ``running_total`` (the sum of the values up to and including that
    position), ``group_rows`` and ``group_total``. Null values are excluded; null keys form their own groups.

    Rows are aggregated by distinct value and then into narrow buckets. Cumulative bucket counts identify
    the bucket containing each position, and only that bucket's distinct values are sorted.
    """
    sort_order = desc if descending else asc
    value_counts = (
        df.groupBy(*keys, as_column(value).alias("value"))
        .agg(count("*").alias("value_rows"))
        .filter(col("value").isNotNull())
        .select(
            "*",
            (col("value") * col("value_rows")).alias("value_total"),
            floor(signum("value") * log1p(F.abs("value")) * BUCKETS_PER_LOG_UNIT).alias(
                "value_range"
            ),
        )
    )
    buckets = _find_position_buckets(
        value_counts, keys, positions, sort_order("value_range")
    )

    running_window = Window.partitionBy(*keys, "label").orderBy(sort_order("value"))
    rows_beyond = (
        col("rows_before") + F.sum("value_rows").over(running_window) - col("position")
    )
    cumulative_total = col("total_before") + F.sum("value_total").over(running_window)
    return (
        lookup_null_safe(value_counts, buckets, [*keys, "value_range"], "inner")
        .withColumns(
            {
                "rows_beyond": rows_beyond,
                "running_total": cumulative_total - rows_beyond * col("value"),
            }
        )
        .filter((col("rows_beyond") >= 0) & (col("rows_beyond") < col("value_rows")))
        .select(
            *keys,
            "label",
            "position",
            "value",
            "running_total",
            "group_rows",
            "group_total"
        )
    )


def _find_position_buckets(
    value_counts: DataFrame,
    keys: Sequence[str],
    positions: Mapping[int, Column],
    order_by: Column,
) -> DataFrame:
    """Find the bucket containing each position in each group, with the row count and total of the preceding buckets."""
    group_window = Window.partitionBy(*keys)
    buckets = (
        value_counts.groupBy(*keys, "value_range")
        .agg(
            F.sum("value_rows").alias("range_rows"),
            F.sum("value_total").alias("range_total"),
        )
        .select(
            "*",
            (
                F.sum("range_rows").over(group_window.orderBy(order_by))
                - col("range_rows")
            ).alias("rows_before"),
            (
                F.sum("range_total").over(group_window.orderBy(order_by))
                - col("range_total")
            ).alias("total_before"),
            F.sum("range_rows").over(group_window).alias("group_rows"),
            F.sum("range_total").over(group_window).alias("group_total"),
        )
    )
    target_positions = (
        record(label=lit(label).cast("long"), position=position)
        for label, position in positions.items()
    )
    position_in_bucket = col("position") - col("rows_before")
    return buckets.select("*", explode_rows(target_positions)).filter(
        position_in_bucket.between(1, col("range_rows"))
    )


def exact_medians(df: DataFrame, keys: Sequence[str], value: ColumnOrName) -> DataFrame:
    """Return each group's exact ``median`` and ``group_rows``, averaging the two middle values for an even count."""
    midpoint = (col("group_rows") + 1) / 2
    middle_values = values_at_positions(
        df, keys, value, {0: floor(midpoint), 1: ceil(midpoint)}
    )
    return middle_values.groupBy(*keys).agg(
        avg("value").alias("median"), F.max("group_rows").alias("group_rows")
    )
