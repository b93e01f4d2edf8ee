"""Predict the expected payment for each inpatient claim so that auditors can identify outliers.

The log payment is modelled as a sum of effects for length of stay, diagnosis-related group and hospital. Each effect
is a lookup table fitted to the residuals of the preceding effects, so a factor can have any number of levels. Effects
are shrunk towards zero for levels with few claims, and are zero for unseen levels.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    exp,
    floor,
    lit,
    ln,
    log1p,
)

from claimlake.models.measures import claim_year
from claimlake.operators.joins import lookup_null_safe
from claimlake.session import materialize

FACTORS = (("stay_class", "segment"), ("drg_code",), ("provider_institution_id",))

# Number of claims at which a level's effect is shrunk by half.
SHRINKAGE_CLAIMS = 1


def predict_claim_payments(
    inpatient: DataFrame,
    year: int = 2010,
    training_years: int = 2,
    payment_threshold: float = 0.0,
) -> DataFrame:
    """Predict the typical payment for inpatient claims that start in ``year``, training on the preceding years.

    Only payments above ``payment_threshold``, which must be non-negative, are used for training.
    """
    stay_days = coalesce(
        "length_of_stay_days", datediff("discharge_date", "admission_date")
    )
    # Bin on a log scale: short stays get one bin per day, and longer stays share bins about 20% wide.
    claims = inpatient.select(
        "*", claim_year(), floor(5 * log1p(stay_days)).alias("stay_class")
    )
    factor_cols = [name for factor in FACTORS for name in factor]
    training_stats = (
        # Exclude denied claims and adjustments, which do not reflect the price of a stay, and deduplicate resubmissions.
        claims.filter(col("claim_year").between(year - training_years, year - 1))
        .filter(col("payment_amt") > payment_threshold)
        .select("claim_id", "payment_amt", *factor_cols)
        .distinct()
        .groupBy(factor_cols)
        .agg(count("*").alias("claims"), F.sum(ln("payment_amt")).alias("log_payments"))
    )
    training_stats = materialize(training_stats, "payment-cells")
    intercept = lit(
        training_stats.agg(F.sum("log_payments") / F.sum("claims")).first()[0]
    ).cast("double")

    training_stats = training_stats.withColumn("fitted", intercept)
    scored = claims.filter(col("claim_year") == year).withColumn("fitted", intercept)
    residual_sum = F.sum(col("log_payments") - col("claims") * col("fitted"))
    effect = (residual_sum / (F.sum("claims") + SHRINKAGE_CLAIMS)).alias("effect")
    for factor in FACTORS:
        effects = materialize(
            training_stats.groupBy(*factor).agg(effect), "payment-effects"
        )
        training_stats = _add_effects(training_stats, effects, factor)
        scored = _add_effects(scored, effects, factor)

    prediction = coalesce(F.round(exp("fitted"), 2), lit(0.0))
    return scored.select(
        "patient_id",
        "claim_id",
        "segment",
        "payment_amt",
        prediction.alias("predicted_payment"),
    )


def _add_effects(
    df: DataFrame, effects: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    fitted = col("fitted") + coalesce("effect", lit(0.0))
    return (
        lookup_null_safe(df, effects, join_keys)
        .withColumn("fitted", fitted)
        .drop("effect")
    )
