"""Spending by state, time and payer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    grouping_id,
    lit,
    sequence,
    struct,
    trunc,
    try_divide,
    year,
)

from claimlake.functions import (
    age_band,
    in_cents,
    ratio_to_positive,
    round_to_cents,
    share_of,
    total,
)
from claimlake.models.marts import (
    CALENDAR_END,
    CARRIER_CATEGORY,
    INPATIENT_CATEGORY,
    PERIOD_END,
    PERIOD_START,
    day_type,
    is_in_reporting_period,
)
from claimlake.models.measures import (
    claim_count,
    claim_year,
    total_patient_cost,
    total_payment,
)
from claimlake.models.staging import get_yearly_snapshots
from claimlake.operators.intervals import fill_missing_dates
from claimlake.operators.joins import clear_output_partitioning
from claimlake.operators.ranking import percentile_position, values_at_positions


def spend_cube(fact: DataFrame) -> DataFrame:
    """Return totals and exact patient counts for every combination of state, year and claim category.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: 4 for state, 2 for year and 1 for category. Claims are
    pre-aggregated per patient, so the cube's eightfold expansion applies to the aggregates instead of the fact table.
    """
    cube = (
        clear_output_partitioning(fact)
        .groupBy("patient_id", "state_code", claim_year(), "claim_category")
        .agg(claim_count(), total_payment(), total_patient_cost())
        .cube("state_code", "claim_year", "claim_category")
        .agg(
            F.sum("claim_count").alias("claim_count"),
            count_distinct("patient_id").alias("patient_count"),
            total("total_payment").alias("total_payment"),
            total_patient_cost(),
            total(col("total_payment") + col("total_patient_cost")).alias(
                "total_gross"
            ),
            grouping_id().cast("long").alias("rollup_level"),
        )
    )
    return cube.select("rollup_level", *cube.columns[:-1])


def spend_by_state_at_claim_time(fact: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Aggregate spending by the patient's state as of the claim year.

    ``moved_payment`` is the portion for patients whose latest snapshot has a different state. Claims are
    pre-aggregated per patient and year before the join to the snapshots, which have one row per patient and year.
    """
    residences = collect_list(struct("year", "state_code")).alias("residences")
    patients = get_yearly_snapshots(snapshots).groupBy("patient_id").agg(residences)
    residences_to_date = F.filter(
        "residences", lambda snapshot: snapshot["year"] <= col("claim_year")
    )
    claim_state = array_max(residences_to_date)["state_code"]
    latest_state = array_max("residences")["state_code"]
    return (
        fact.groupBy("patient_id", claim_year())
        .agg(claim_count(), total_payment())
        .join(patients, "patient_id", "left")
        .withColumns(
            {
                "state_at_claim": claim_state,
                "has_moved": ~claim_state.eqNullSafe(latest_state),
            }
        )
        .groupBy("state_at_claim", "claim_year")
        .agg(
            F.sum("claim_count").alias("claim_count"),
            total("total_payment").alias("total_payment"),
            total("total_payment", where=col("has_moved")).alias("moved_payment"),
        )
    )


def spend_per_member_month(member_years: DataFrame) -> DataFrame:
    """Compute per member per month (PMPM) spending by state and year, to compare states of different sizes."""
    member_months = F.sum("covered_months")
    return member_years.groupBy("state_code", "year").agg(
        count("*").alias("member_count"),
        count_if(col("inpatient_count") + col("carrier_count") > 0).alias(
            "claimant_count"
        ),
        member_months.alias("member_months"),
        total("total_payment").alias("total_payment"),
        try_divide(total("total_payment"), member_months).alias("payment_per_month"),
        try_divide(total("total_patient_cost"), member_months).alias(
            "patient_cost_per_month"
        ),
    )


def age_adjusted_state_spend(member_years: DataFrame) -> DataFrame:
    """Compare each state's observed payments with those expected from the all-state mean per age band and gender."""
    # Each window partition has only one row per state.
    stratum_window = Window.partitionBy("year", "gender", "age_band")
    return (
        member_years.groupBy(
            "state_code", "year", "gender", age_band("age").alias("age_band")
        )
        .agg(count("*").alias("members"), total("total_payment").alias("payment"))
        .withColumn(
            "usual_payment",
            total("payment", over=stratum_window)
            / F.sum("members").over(stratum_window),
        )
        .groupBy("state_code", "year")
        .agg(
            F.sum("members").alias("member_count"),
            total("payment").alias("observed_payment"),
            F.sum(col("members") * col("usual_payment")).alias("expected_payment"),
        )
        .withColumn(
            "spend_ratio", ratio_to_positive("observed_payment", "expected_payment")
        )
    )


def spend_growth_factors(member_years: DataFrame) -> DataFrame:
    """Decompose each state's year-over-year payment change into additive membership, utilization and price effects.

    Payments equal members times claims per member times payment per claim. The factors are updated in that order, and
    each step's change is attributed to its factor. Every state has a row for each year after the first, and a year
    without members counts as zero payments. Growth from zero members is attributed entirely to membership, and growth
    from zero claims entirely to utilization.
    """
    yearly_totals = member_years.groupBy("state_code", "year").agg(
        count("*").alias("members"),
        F.sum(col("inpatient_count") + col("carrier_count")).alias("claims"),
        total("total_payment").alias("payment"),
    )
    # Each state's list has only one entry per year.
    states = yearly_totals.groupBy("state_code").agg(
        collect_list(struct(yearly_totals.columns)).alias("years")
    )
    comparison_years = sequence(
        lit(PERIOD_START.year + 1).cast("long"), lit(PERIOD_END.year)
    )

    def get_measure(name: str, lag_years: int) -> Column:
        entries = F.filter(
            "years", lambda entry: entry["year"] == col("year") - lag_years
        )
        return coalesce(get(entries, 0)[name], lit(0)).alias(name)

    def scale_prior_payment(name: str) -> Column:
        return coalesce(
            try_divide(col("prior.payment") * col(name), col(f"prior.{name}")),
            "payment",
        )

    measures = ("members", "claims", "payment")
    scaled_by_members = scale_prior_payment("members")
    scaled_by_claims = scale_prior_payment("claims")
    return (
        states.withColumn("year", explode(comparison_years))
        .withColumns({name: get_measure(name, 0) for name in measures})
        .withColumn("prior", struct(*(get_measure(name, 1) for name in measures)))
        .select(
            "state_code",
            "year",
            round_to_cents(col("payment") - col("prior.payment")).alias(
                "payment_change"
            ),
            (scaled_by_members - col("prior.payment")).alias("membership_effect"),
            (scaled_by_claims - scaled_by_members).alias("use_effect"),
            (col("payment") - scaled_by_claims).alias("price_effect"),
        )
    )


def calendar_spend(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return every row of the date dimension with that day's claim count, insurer payment and patient cost."""
    claim_date = col("claims_start_date").alias("date_actual")
    daily = fact.groupBy(claim_date).agg(
        claim_count(), total_payment(), total_patient_cost()
    )
    return calendar.join(daily, "date_actual", "left").fillna(0)


def daily_cost_calendar(fact: DataFrame) -> DataFrame:
    """Return each state's out-of-pocket cost for every calendar date, with a 28-day rolling mean and a YTD total."""
    claim_date = col("claims_start_date").alias("date_actual")
    daily = fact.groupBy("state_code", claim_date).agg(
        claim_count(), total("total_patient_cost").alias("patient_cost")
    )
    rolling_window = (
        Window.partitionBy("state_code")
        .orderBy("date_actual")
        .rowsBetween(-27, Window.currentRow)
    )
    ytd_window = Window.partitionBy("state_code", year("date_actual")).orderBy(
        "date_actual"
    )
    return fill_missing_dates(
        daily, "state_code", "date_actual", PERIOD_START, CALENDAR_END
    ).select(
        "state_code",
        "date_actual",
        day_type("date_actual").alias("day_type"),
        "claim_count",
        "patient_cost",
        (
            total("patient_cost", over=rolling_window) / count("*").over(rolling_window)
        ).alias("avg_28_days"),
        total("patient_cost", over=ytd_window).alias("year_to_date"),
    )


def payer_mix(inpatient: DataFrame, carrier: DataFrame) -> DataFrame:
    """Split each quarter's claim cost between the insurer, other payers and the patient."""
    common_cols = (
        "claims_start_date",
        "payment_amt",
        "primary_payer_paid_amt",
        "patient_coinsurance_amt",
    )
    hospital = inpatient.select(
        *common_cols,
        lit(INPATIENT_CATEGORY).alias("claim_category"),
        (col("inpatient_deductible_amt") + col("blood_deductible_amt")).alias(
            "patient_deductible_amt"
        ),
    )
    physician = carrier.select(
        *common_cols,
        lit(CARRIER_CATEGORY).alias("claim_category"),
        "patient_deductible_amt",
    )
    patient_paid = col("deductibles") + col("coinsurance")
    payer_paid = col("insurer_paid") + col("other_payer_paid")
    return (
        hospital.unionByName(physician)
        .filter(is_in_reporting_period())
        .groupBy(
            "claim_category",
            trunc("claims_start_date", "quarter").alias("quarter_start"),
        )
        .agg(
            total("payment_amt").alias("insurer_paid"),
            total("primary_payer_paid_amt").alias("other_payer_paid"),
            total("patient_deductible_amt").alias("deductibles"),
            total("patient_coinsurance_amt").alias("coinsurance"),
        )
        .withColumn("patient_share", share_of(patient_paid, payer_paid + patient_paid))
    )


def spend_concentration(
    fact: DataFrame, top_percents: Sequence[int] = (1, 5, 10, 20, 50, 100)
) -> DataFrame:
    """Compute the exact share of each year's payments attributable to the highest-cost patients."""
    patient_totals = fact.groupBy(claim_year(), "patient_id").agg(
        F.sum(in_cents("payment_amt")).alias("cents")
    )
    cutoffs = {percent: percentile_position(percent) for percent in top_percents}
    return values_at_positions(
        patient_totals, ["claim_year"], "cents", cutoffs, descending=True
    ).select(
        "claim_year",
        col("label").alias("top_percent"),
        col("position").alias("patient_count"),
        (col("running_total") / 100).alias("total_payment"),
        (col("value") / 100).alias("cutoff_payment"),
        try_divide("running_total", "group_total").alias("payment_share"),
    )
