"""Patients: their cost, their conditions and their enrolment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from claimlake.analytics.dashboard import cost_by_age
from claimlake.functions import total, year_of
from claimlake.models.marts import INPATIENT_CATEGORY, PERIOD_END, PERIOD_START
from claimlake.models.measures import claim_count, total_payment
from claimlake.models.members import has_condition
from claimlake.models.staging import get_yearly_snapshots
from claimlake.operators.joins import sparse_lookup
from claimlake.operators.ranking import percentile_position, values_at_positions
from claimlake.session import materialize
from claimlake.sources.manifest import CONDITIONS


def cost_accumulator(fact: DataFrame) -> DataFrame:
    """Each patient's out-of-pocket cost per claim day and for the year to date. A window holds at most 366 rows."""
    this_year = Window.partitionBy("patient_id", F.year("claims_start_date")).orderBy(
        "claims_start_date"
    )
    return (
        fact.groupBy("patient_id", "claims_start_date")
        .agg(claim_count(), total("total_patient_cost").alias("day_cost"))
        .withColumn("year_to_date_cost", total("day_cost", over=this_year))
    )


def cost_outliers(fact: DataFrame) -> DataFrame:
    """The claims whose out-of-pocket cost is above the exact 99th percentile of their claim category and age band."""
    group = ["claim_category", "age_band"]
    claims = cost_by_age(fact)
    cost = col("total_patient_cost")
    limits = values_at_positions(
        claims, group, cost, {99: percentile_position(99)}
    ).filter("position < group_rows")
    # Once stored, the limits measure small, and the claims are filtered where they are instead of being shuffled.
    limits = materialize(
        limits.select(*group, col("value").alias("p99_cost")), "cost-limits"
    )

    # The lowest limit of each of the two categories does not depend on age, so it thins the claims out at the scan.
    may_exceed = lit(False)
    for category, lowest in (
        limits.groupBy("claim_category").agg(F.min("p99_cost")).collect()
    ):
        may_exceed |= (col("claim_category") == category) & (cost > lowest)
    outliers = (
        claims.filter(may_exceed).join(limits, group).filter(cost > col("p99_cost"))
    )
    return outliers.select(
        "medical_claim_pk", "patient_id", *group, "total_patient_cost", "p99_cost"
    )


def chronic_condition_costs(member_years: DataFrame) -> DataFrame:
    """Per year and chronic condition: its prevalence, and the mean payment for members with and without it."""
    has_it = col("has_it")
    affected = F.sum(when(has_it, col("members")).otherwise(0))
    return (
        # Members are first reduced to at most 2,048 combinations of conditions per year.
        member_years.groupBy("year", "condition_bits")
        .agg(count("*").alias("members"), total("total_payment").alias("payment"))
        .withColumns({flag: has_condition(flag) for flag in CONDITIONS})
        .unpivot(
            ["year", "members", "payment"], list(CONDITIONS), "condition_name", "has_it"
        )
        .groupBy("year", "condition_name")
        .agg(
            affected.alias("member_count"),
            (affected / F.sum("members")).alias("prevalence"),
            try_divide(total("payment", where=has_it), affected).alias(
                "avg_payment_with"
            ),
            try_divide(
                total("payment", where=~has_it), F.sum("members") - affected
            ).alias("avg_payment_without"),
        )
    )


def claims_after_death(fact: DataFrame, beneficiaries: DataFrame) -> DataFrame:
    """The claims for services that start after the day of the patient's recorded death.

    Few patients have died, so they are found first, and the claims of the others are dropped before any shuffle.
    """
    deaths = beneficiaries.filter(col("death_date").isNotNull()).select(
        "patient_id", "death_date"
    )
    return (
        sparse_lookup(fact, materialize(deaths, "deaths"), ["patient_id"], "inner")
        .filter(col("claims_start_date") > col("death_date"))
        .select(
            "medical_claim_pk",
            "patient_id",
            "claim_category",
            "claims_start_date",
            "death_date",
            datediff("claims_start_date", "death_date")
            .cast("long")
            .alias("days_after_death"),
            "payment_amt",
        )
    )


def claims_without_cover(fact: DataFrame, enrolment_years: DataFrame) -> DataFrame:
    """Per patient, year and claim category, what was paid although the patient was not covered for it.

    The ``reason`` is 'not_enrolled' without a snapshot for the year, and 'no_cover' if the snapshot shows no month
    of the cover that the category needs: hospital cover for inpatient claims, medical cover for physician claims.
    It is 'cover_unknown' if the snapshot leaves those months empty.
    """
    year = year_of("claims_start_date").alias("year")
    paid = fact.groupBy("patient_id", year, "claim_category").agg(
        claim_count(), total_payment()
    )
    is_inpatient = col("claim_category") == INPATIENT_CATEGORY
    months_of_cover = when(is_inpatient, col("covered_months")).otherwise(
        col("medical_months")
    )
    is_stated = when(is_inpatient, col("cover_stated.hospital")).otherwise(
        col("cover_stated.medical")
    )
    reason = when(months_of_cover.isNull(), "not_enrolled").when(
        ~is_stated, "cover_unknown"
    )
    reason = reason.when(months_of_cover == 0, "no_cover")
    judged = paid.join(enrolment_years, ["patient_id", "year"], "left").select(
        *paid.columns, reason.alias("reason")
    )
    return judged.filter(col("reason").isNotNull())


def enrollment_flow(snapshots: DataFrame) -> DataFrame:
    """How many patients joined, stayed, moved, died or left from one yearly snapshot to the next, by state."""
    status = struct("state_code", "vital_status")
    # A snapshot is the later side of the step into its own year, and the earlier side of the step into the next.
    steps = (
        get_yearly_snapshots(snapshots)
        .withColumn("to_year", explode(array("year", col("year") + 1)))
        .filter(col("to_year").between(PERIOD_START.year + 1, PERIOD_END.year))
        .groupBy("patient_id", "to_year")
        .agg(
            F.max(when(col("year") < col("to_year"), status)).alias("earlier"),
            F.max(when(col("year") == col("to_year"), status)).alias("later"),
        )
    )
    earlier, later = col("earlier"), col("later")
    movement = (
        when(earlier.isNull(), "joined")
        .when(later.isNull() & (earlier["vital_status"] == "Deceased"), "died")
        .when(later.isNull(), "left")
        .when(earlier["state_code"].eqNullSafe(later["state_code"]), "stayed")
        .otherwise("moved")
    )
    return steps.groupBy(
        "to_year",
        movement.alias("movement"),
        earlier["state_code"].alias("from_state"),
        later["state_code"].alias("to_state"),
    ).agg(count("*").alias("patient_count"))
