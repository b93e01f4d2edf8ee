"""Streaming upserts for per-patient tables: latest snapshots, care spells and post-discharge follow-ups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_get,
    bit_or,
    call_function,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    explode_outer,
    lit,
    sequence,
    when,
)

from claimlake.functions import month_start, total
from claimlake.models.marts import is_in_reporting_period
from claimlake.models.staging import latest_snapshots
from claimlake.operators.intervals import sessionize_intervals
from claimlake.streaming.job import StreamJob, create_merge_on_read_job

SPELL_GAP_DAYS = 30
FOLLOWUP_DAYS = 14


def upsert_latest_snapshots(snapshots: DataFrame, location: str) -> StreamJob:
    """Upsert each patient's latest snapshot. Stored and new rows are ranked alike, so arrival order has no effect."""
    return create_merge_on_read_job(snapshots, location, latest_snapshots)


def upsert_care_spells(carrier: DataFrame, location: str) -> StreamJob:
    """Upsert each patient's care spells. A late claim that bridges two stored spells merges them into one."""
    one_day_spells = carrier.filter(is_in_reporting_period()).select(
        "patient_id",
        col("claims_start_date").alias("spell_start"),
        col("claims_start_date").alias("spell_end"),
        lit(1).alias("claim_count"),
        col("payment_amt").alias("total_payment"),
    )
    return create_merge_on_read_job(one_day_spells, location, merge_spells)


def merge_spells(spells: DataFrame) -> DataFrame:
    """Merge a patient's spells that are at most 30 days apart."""
    agg_exprs = (
        F.max("spell_end").alias("spell_end"),
        F.sum("claim_count").alias("claim_count"),
        total("total_payment").alias("total_payment"),
    )
    spells_by_start = spells.groupBy("patient_id", "spell_start").agg(*agg_exprs)
    sessionized = sessionize_intervals(
        spells_by_start, ["patient_id"], "spell_start", "spell_end", SPELL_GAP_DAYS
    )
    return sessionized.groupBy("patient_id", col("run_start").alias("spell_start")).agg(
        *agg_exprs
    )


def upsert_discharge_followups(
    inpatient: DataFrame, carrier: DataFrame, location: str
) -> StreamJob:
    """Upsert one row per patient and discharge date, summarizing physician visits 1 to 14 days later.

    A stream-stream join without a watermark would retain every claim in state. Instead, the state is two bitmasks per
    patient and month, with one bit per day: discharges in the month, and visits in the month or the next 14 days.
    Setting a bit is idempotent, and discharges and visits can arrive in any order.
    """
    discharges = inpatient.withColumn(
        "discharge_month", month_start("discharge_date")
    ).select(
        "patient_id",
        "discharge_month",
        _day_bitmask("discharge_date").alias("discharges"),
        lit(0).alias("visits"),
    )
    candidate_months = array(
        *(
            month_start(date_sub("claims_start_date", days))
            for days in (FOLLOWUP_DAYS, 1)
        )
    )
    visits = carrier.withColumn(
        "discharge_month", explode_outer(array_distinct(candidate_months))
    ).select(
        "patient_id",
        "discharge_month",
        lit(0).alias("discharges"),
        _day_bitmask("claims_start_date").alias("visits"),
    )
    monthly_bitmasks = (
        discharges.unionByName(visits)
        .filter(is_in_reporting_period("discharge_month"))
        .groupBy("patient_id", "discharge_month")
        .agg(bit_or("discharges").alias("discharges"), bit_or("visits").alias("visits"))
    )
    return create_merge_on_read_job(
        monthly_bitmasks,
        location,
        _get_latest_followups,
        changes=_compute_followups,
        mode="update",
    )


def _get_latest_followups(followups: DataFrame) -> DataFrame:
    """Return the latest row per discharge. Visits are append-only, so it has the highest count and earliest date."""
    return followups.groupBy("patient_id", "discharge_date").agg(
        F.max("followup_days").alias("followup_days"),
        F.min("first_followup_date").alias("first_followup_date"),
    )


def _day_bitmask(date_column: str) -> Column:
    """Return a bitmask with one bit set at the date's day offset from the start of ``discharge_month``."""
    return call_function(
        "shiftleft", lit(1).cast("long"), datediff(date_column, "discharge_month")
    )


def _compute_followups(months: DataFrame) -> DataFrame:
    # Bit 0 of ``followup_mask`` is the day after discharge. x XOR (x - 1) sets all bits through the lowest set bit.
    shifted_visits = call_function("shiftright", col("visits"), col("offset") + 1)
    followup_mask = shifted_visits.bitwiseAND((1 << FOLLOWUP_DAYS) - 1)
    days_to_first_visit = when(
        followup_mask != 0, bit_count(followup_mask.bitwiseXOR(followup_mask - 1))
    )
    discharge_date = date_add("discharge_month", "offset")
    return (
        months.filter(col("discharges") != 0)
        .withColumn("offset", explode(sequence(lit(0), lit(30))))
        .filter(bit_get("discharges", "offset") == 1)
        .select(
            "patient_id",
            discharge_date.alias("discharge_date"),
            bit_count(followup_mask).cast("long").alias("followup_days"),
            date_add(discharge_date, days_to_first_visit).alias("first_followup_date"),
        )
    )
