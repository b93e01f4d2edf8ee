"""Predict 30-day readmission risk from the data available on the day of discharge."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    last,
    least,
    lit,
    make_date,
    struct,
    unix_date,
    when,
)

from claimlake.learning.features import (
    age_features,
    feature_vector,
    indicator,
    log_scaled,
)
from claimlake.models.marts import PERIOD_START
from claimlake.models.stays import READMISSION_DAYS, readmitted, build_stay_spans
from claimlake.operators.joins import union_allow_missing_columns
from claimlake.session import materialize

LOOKBACK_DAYS = 365
RECENT_DAYS = 60

# Feature name -> (claim type, lookback days). Each counts the days with such a claim in the window up to discharge.
HISTORY_FEATURES = {
    "hospital_days": ("hospital", LOOKBACK_DAYS),
    "physician_days": ("physician", LOOKBACK_DAYS),
    "recent_hospital_days": ("hospital", RECENT_DAYS),
    "recent_physician_days": ("physician", RECENT_DAYS),
}


def _build_feature_columns() -> list[Column]:
    return [
        log_scaled(datediff("stay_end", "stay_start")),
        log_scaled("total_payment"),
        *map(log_scaled, HISTORY_FEATURES),
        # Control for the shorter history available early in the reporting period.
        log_scaled(least(datediff("stay_end", lit(PERIOD_START)), lit(LOOKBACK_DAYS))),
        indicator(col("member").isNull()),
        coalesce("member.condition_count", lit(0)),
        *age_features("member.age"),
    ]


def stay_features(
    inpatient: DataFrame, carrier: DataFrame, enrolment_years: DataFrame
) -> DataFrame:
    """Build point-in-time features for each stay: claim-day counts and the last completed year's member snapshot.

    Discharges, claims and snapshots are aggregated to one row per patient and day. Features use trailing windows over
    these rows, which prevents leakage from after the discharge.
    """
    claim_day = col("claims_start_date").alias("day")
    has_claim = lit(True)
    snapshot_day = make_date(col("year") + 1, lit(1), lit(1)).alias("day")
    stays = build_stay_spans(inpatient).withColumn("readmitted", readmitted())
    events = union_allow_missing_columns(
        [
            stays.select(
                "patient_id",
                col("stay_end").alias("day"),
                "stay_start",
                "total_payment",
                "readmitted",
            ),
            inpatient.select("patient_id", claim_day, has_claim.alias("hospital")),
            carrier.select("patient_id", claim_day, has_claim.alias("physician")),
            enrolment_years.select(
                "patient_id", snapshot_day, "age", "condition_count"
            ),
        ]
    )
    agg_exprs = (
        F.max(name).alias(name)
        for name in events.columns
        if name not in ("patient_id", "day")
    )
    patient_days = (
        events.filter(col("day").isNotNull())
        .groupBy("patient_id", "day")
        .agg(*agg_exprs)
    )

    patient_window = Window.partitionBy("patient_id").orderBy("day_number")
    history_cols = (
        count(claim_type)
        .over(patient_window.rangeBetween(-lookback_days, Window.currentRow))
        .alias(name)
        for name, (claim_type, lookback_days) in HISTORY_FEATURES.items()
    )
    snapshot = when(
        col("condition_count").isNotNull(), struct("age", "condition_count")
    )
    member = last(snapshot, ignorenulls=True).over(patient_window).alias("member")
    stay_cols = (
        "patient_id",
        "stay_start",
        col("day").alias("stay_end"),
        "readmitted",
        "total_payment",
    )
    features_df = patient_days.withColumn("day_number", unix_date("day")).select(
        *stay_cols, *history_cols, member
    )
    return features_df.filter(col("stay_start").isNotNull())


def predict_readmissions(stays: DataFrame, year: int = 2010) -> DataFrame:
    """Score the ``stay_features`` rows that end in ``year`` with a logistic regression trained on earlier outcomes.

    Stays that end in the last 30 days of the year are excluded because their follow-up period is incomplete.
    """
    follow_up = timedelta(days=READMISSION_DAYS)
    stays = materialize(stays, "stay-features").withColumn(
        "features", feature_vector(_build_feature_columns())
    )
    train_df = stays.filter(
        col("stay_end").between(PERIOD_START, date(year - 1, 12, 31) - follow_up)
    )
    scoring_df = stays.filter(
        col("stay_end").between(date(year, 1, 1), date(year, 12, 31) - follow_up)
    )

    stay_count, readmission_count = train_df.agg(
        count("*"), count_if("readmitted")
    ).first()
    if 0 < readmission_count < stay_count:
        labelled_df = train_df.select(
            "features", col("readmitted").cast("double").alias("label")
        )
        scoring_df = (
            LogisticRegression(regParam=0.01, tol=1e-4)
            .fit(labelled_df)
            .transform(scoring_df)
        )
        risk = vector_to_array(col("probability"))[1]
    else:
        # Training needs both classes, so fall back to the Laplace-smoothed base rate.
        risk = lit((readmission_count + 1) / (stay_count + 2))
    return scoring_df.select(
        "patient_id",
        "stay_start",
        "stay_end",
        "readmitted",
        F.round(risk, 6).alias("risk"),
    )
