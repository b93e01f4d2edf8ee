"""Consistency checks for values that parse correctly, and so pass staging, but contradict each other."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_or,
    col,
    datediff,
    explode,
    lit,
    nullif,
    when,
    year,
)

from claimlake.models.marts import CARRIER_CATEGORY, INPATIENT_CATEGORY
from claimlake.operators.joins import lookup, union_allow_missing_columns


def enrolment_conflicts(snapshots: DataFrame) -> DataFrame:
    """Return one row per patient and type of conflict between their snapshots.

    The fact table takes age, gender and state from a single snapshot. For these patients, the choice of snapshot matters.
    """
    invariant_cols = ("birth_date", "death_date", "is_male")
    # Comparing min and max detects differing values without collecting them, and ignores nulls.
    yearly_stats = (
        snapshots.withColumn("is_male", nullif("gender", lit("Unknown")) == "Male")
        .groupBy("patient_id", col("snapshot_year").cast("int").alias("year"))
        .agg(
            *(F.min(name).alias(f"min_{name}") for name in invariant_cols),
            *(F.max(name).alias(f"max_{name}") for name in invariant_cols),
            (F.min("state_code") < F.max("state_code")).alias("two_states"),
        )
    )
    birth_differs, death_differs, gender_differs = (
        F.min(f"min_{name}") < F.max(f"max_{name}") for name in invariant_cols
    )
    conflicts = {
        "birth_date_differs": birth_differs,
        "death_date_differs": death_differs,
        "gender_differs": gender_differs,
        "two_states_in_a_year": bool_or("two_states"),
        "enrolled_after_death": F.max("year") > year(F.max("max_death_date")),
    }
    patients = yearly_stats.groupBy("patient_id").agg(
        _matching_condition_names(conflicts).alias("conflicts")
    )
    return patients.select("patient_id", explode("conflicts").alias("conflict"))


def implausible_claim_dates(
    inpatient: DataFrame, carrier: DataFrame, beneficiaries: DataFrame
) -> DataFrame:
    """Return one row per staged claim and date rule violation (``fault``), with the affected payment."""
    claims = union_allow_missing_columns(
        df.withColumn("claim_category", lit(category))
        for df, category in (
            (inpatient, INPATIENT_CATEGORY),
            (carrier, CARRIER_CATEGORY),
        )
    )
    start_date = col("claims_start_date")
    nights = datediff("discharge_date", "admission_date")
    violations = {
        "ends_before_start": col("claims_end_date") < start_date,
        "starts_before_birth": start_date < col("birth_date"),
        "discharge_before_admission": nights < 0,
        "more_days_than_stayed": (nights >= 0)
        & (col("length_of_stay_days") > nights + 1),
    }
    return lookup(claims, beneficiaries, "patient_id").select(
        "patient_id",
        "claim_id",
        "claim_category",
        "payment_amt",
        explode(_matching_condition_names(violations)).alias("fault"),
    )


def _matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the conditions that are true."""
    return array_remove(
        array(
            *(
                when(condition, name).otherwise("")
                for name, condition in conditions.items()
            )
        ),
        "",
    )
