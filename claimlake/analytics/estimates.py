"""Single-pass estimates using mergeable sketches. Only bounded-size sketches are shuffled, never the raw values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_format,
    explode,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from claimlake.functions import explode_rows, record
from claimlake.models.measures import claim_count, claim_month

# 2^14 hashes per sketch: exact up to 16,384 patients, with a standard error of 0.8% above that.
DISTINCT_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Enough counters to keep the count error below 0.1% of the row count.
FREQUENCY_COUNTERS = 5000
# Number of groups for the partial merge, so that no single task merges a sketch from every input split.
MERGE_GROUPS = 256

HEAVY_HITTER_COLUMNS = (
    "provider_physician_npi",
    "patient_id",
    "primary_diagnosis_code",
    "primary_procedure_code",
)


def distinct_patients(fact: DataFrame) -> DataFrame:
    """Count claims and estimate distinct patients per state for each month ('2009-03'), each year and 'all'.

    Monthly theta sketches are rolled up into the longer periods. A theta sketch keeps the smallest hashes, so its
    estimate is unaffected by row order or duplicates.
    """
    # Hash the ID first because the sketch ignores empty strings.
    sketch = theta_sketch_agg(xxhash64("patient_id"), DISTINCT_SKETCH_BITS)
    monthly_sketches = fact.groupBy("state_code", claim_month()).agg(
        claim_count(), sketch.alias("patients")
    )
    periods = array(
        date_format("claim_month", "yyyy-MM"),
        date_format("claim_month", "yyyy"),
        lit("all"),
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("state_code", "period")
        .agg(
            F.sum("claim_count").alias("claim_count"),
            theta_sketch_estimate(
                theta_union_agg("patients", DISTINCT_SKETCH_BITS)
            ).alias("patient_estimate"),
        )
    )


def payment_quantiles(
    fact: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate payment quantiles per state and claim category. Estimates are observed payments, not interpolated."""
    estimates = percentile_approx(
        "payment_amt",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    group_stats = fact.groupBy("state_code", "claim_category").agg(
        claim_count(), estimates.alias("estimates")
    )
    quantiles = explode_rows(
        record(
            quantile_pct=lit(percentile).cast("long"),
            payment_estimate=col("estimates")[index],
        )
        for index, percentile in enumerate(percentiles)
    )
    return group_stats.select("*", quantiles).select(
        "state_code",
        "claim_category",
        "quantile_pct",
        "claim_count",
        "payment_estimate",
    )


def heavy_hitters(
    df: DataFrame,
    columns: Sequence[str] = HEAVY_HITTER_COLUMNS,
    min_share: float = 0.01,
) -> DataFrame:
    """Find values in at least ``min_share`` of a column's non-null rows. No value below half that share is returned."""
    counters = lit(FREQUENCY_COUNTERS)
    merge_group = (spark_partition_id() % MERGE_GROUPS).alias("merge_group")
    sketches = (
        df.select(merge_group, *(col(name).cast("string") for name in columns))
        .unpivot("merge_group", list(columns), "column_name", "value")
        .filter(col("value").isNotNull())
        .groupBy("column_name", "merge_group")
        .agg(
            count("*").alias("value_total"),
            call_function("approx_top_k_accumulate", col("value"), counters).alias(
                "sketch"
            ),
        )
        .groupBy("column_name")
        .agg(
            F.sum("value_total").alias("value_total"),
            call_function("approx_top_k_combine", col("sketch"), counters).alias(
                "sketch"
            ),
        )
    )
    most_frequent = call_function(
        "approx_top_k_estimate", col("sketch"), lit(int(2 / min_share))
    )
    return (
        sketches.select("*", inline(most_frequent).alias("key_value", "count_estimate"))
        # A threshold midway between min_share / 2 and min_share tolerates sketch error in either direction.
        .filter(
            col("count_estimate") >= col("value_total") * (0.75 * min_share)
        ).select("column_name", "key_value", "value_total", "count_estimate")
    )
