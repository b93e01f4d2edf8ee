"""Predict each member's payments for next year from this year's attributes, conditions and claims."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, least, lit, sqrt

from claimlake.learning.features import (
    age_features,
    feature_vector,
    indicator,
    log_scaled,
)
from claimlake.models.members import has_condition
from claimlake.session import materialize
from claimlake.sources.manifest import CONDITIONS

# Payments above this multiple of the typical payment are catastrophic: the excess is pooled, not modelled.
POOLING_POINT = 50


def _build_feature_columns() -> list[Column]:
    return [
        *age_features("age"),
        indicator(col("gender") == "Female"),
        col("covered_months"),
        col("condition_count") ** 2,
        *(indicator(has_condition(flag)) for flag in CONDITIONS),
        *map(
            log_scaled,
            ("inpatient_count", "carrier_count", "total_payment", "total_patient_cost"),
        ),
        log_scaled("carrier_count") ** 2,
    ]


def predict_next_year_cost(
    member_years: DataFrame, year: int = 2009, pooling_point: float = POOLING_POINT
) -> DataFrame:
    """Return next year's predicted payment for each member in ``year``, with the actual payment where known.

    The model is trained on features from ``year - 1`` and labels from ``year``, so no later data leaks in. It is a
    ridge regression on the square root of payments capped at the pooling point, which limits the effect of outliers.
    Squared predictions are biased low by the residual variance and the pooled excess, so both are added back.
    """
    next_year_window = (
        Window.partitionBy("patient_id").orderBy("year").rangeBetween(1, 1)
    )
    features_df = member_years.withColumn(
        "actual_payment", F.max("total_payment").over(next_year_window)
    )
    features_df = materialize(
        features_df.filter(col("year").isin(year - 1, year)), "member-features"
    )
    features_df = features_df.withColumn(
        "features", feature_vector(_build_feature_columns())
    )

    scoring_df = features_df.filter(col("year") == year)
    train_df = features_df.filter(
        (col("year") == year - 1) & col("actual_payment").isNotNull()
    )
    payment = greatest("actual_payment", lit(0.0))
    # Unlike the mean, the squared mean of square roots is robust to the outliers being pooled.
    typical_payment = train_df.agg(avg(sqrt(payment)) ** 2).first()[0]
    if not typical_payment:
        return scoring_df.select(
            "patient_id", lit(0.0).alias("predicted_payment"), "actual_payment"
        )

    capped_payment = least(payment, lit(pooling_point * typical_payment))
    pooled_excess = train_df.agg(avg(payment - capped_payment)).first()[0]
    labelled_df = train_df.select("features", sqrt(capped_payment).alias("label"))
    model = LinearRegression(solver="normal", regParam=0.1).fit(labelled_df)
    predicted = F.round(
        greatest("prediction", lit(0.0)) ** 2
        + model.summary.meanSquaredError
        + pooled_excess,
        2,
    )
    return model.transform(scoring_df).select(
        "patient_id", predicted.alias("predicted_payment"), "actual_payment"
    )
