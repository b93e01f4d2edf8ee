"""Diagnosis reports on spend and co-occurrence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    desc,
    explode,
    lit,
    size,
    substring,
    when,
)

from claimlake.functions import (
    ratio_to_positive,
    round_to_cents,
    share_of,
    total,
    year_of,
)
from claimlake.models.marts import PERIOD_END, PERIOD_START
from claimlake.models.measures import claim_count, claim_year, total_payment
from claimlake.models.staging import has_ids_sql
from claimlake.operators.itemsets import frequent_itemsets
from claimlake.operators.overlap import count_shared_groups
from claimlake.operators.ranking import top_n_per_key
from claimlake.session import materialize
from claimlake.sources.manifest import INPATIENT, INPATIENT_DIAGNOSES

CODE = "primary_diagnosis_code"

# ICD-9-CM chapters, keyed by their first three-character category. Each chapter ends where the next one begins.
CHAPTERS = {
    "001": "Infectious and parasitic",
    "140": "Neoplasms",
    "240": "Endocrine, metabolic and immune",
    "280": "Blood",
    "290": "Mental",
    "320": "Nervous system and sense organs",
    "390": "Circulatory",
    "460": "Respiratory",
    "520": "Digestive",
    "580": "Genitourinary",
    "630": "Pregnancy and childbirth",
    "680": "Skin",
    "710": "Musculoskeletal",
    "740": "Congenital",
    "760": "Perinatal",
    "780": "Symptoms and signs",
    "800": "Injury and poisoning",
    "E00": "External causes",
    "V01": "Other contact with health services",
}
CATEGORY_PATTERN = r"\A(?!000|V00)[0-9EV][0-9]{2}\z"


def spend_by_chapter(fact: DataFrame) -> DataFrame:
    """Return the claim count, payment and share of annual payments per year and primary diagnosis chapter.

    The chapter is null if the code is missing or does not start with a valid category.
    """
    category, chapter = col("category"), lit(None)
    for first_category, chapter_name in CHAPTERS.items():
        chapter = when(category >= first_category, chapter_name).otherwise(chapter)
    return (
        # Pre-aggregate so that the chapter is evaluated once per category rather than once per claim.
        fact.groupBy(claim_year(), substring(CODE, 1, 3).alias("category"))
        .agg(claim_count(), total_payment())
        .groupBy(
            "claim_year",
            when(category.rlike(CATEGORY_PATTERN), chapter).alias("chapter"),
        )
        .agg(
            F.sum("claim_count").alias("claim_count"),
            total("total_payment").alias("total_payment"),
        )
        .withColumn(
            "year_payment",
            total("total_payment", over=Window.partitionBy("claim_year")),
        )
        .withColumn("payment_share", share_of("total_payment", "year_payment"))
        .drop("year_payment")
    )


def top_diagnoses_per_state(fact: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank the ``top_n`` primary diagnoses in each state by total payment."""
    spend = (
        fact.filter(col(CODE).isNotNull())
        .groupBy("state_code", CODE)
        .agg(claim_count(), total_payment())
    )
    ranked = top_n_per_key(spend, ["state_code"], [desc("total_payment"), CODE], top_n)
    return ranked.select(
        "state_code",
        col("rank").alias("spend_rank"),
        CODE,
        "claim_count",
        "total_payment",
    )


def diagnosis_spend_growth(fact: DataFrame) -> DataFrame:
    """Compute year-over-year payment growth per diagnosis, including diagnoses present in only one of the two years."""
    yearly_spend = fact.groupBy(CODE, year_of("claims_start_date").alias("year")).agg(
        claim_count(), total_payment()
    )
    is_current = col("year") == col("claim_year")
    return (
        yearly_spend.withColumn("claim_year", explode(array("year", col("year") + 1)))
        .filter(col("claim_year").between(PERIOD_START.year + 1, PERIOD_END.year))
        .groupBy(CODE, "claim_year")
        .agg(
            F.sum(when(is_current, col("claim_count")).otherwise(0)).alias(
                "claim_count"
            ),
            F.sum(when(~is_current, col("claim_count")).otherwise(0)).alias(
                "prior_count"
            ),
            total("total_payment", where=is_current).alias("total_payment"),
            total("total_payment", where=~is_current).alias("prior_payment"),
        )
        .withColumn(
            "payment_change",
            round_to_cents(col("total_payment") - col("prior_payment")),
        )
        .withColumn("growth_rate", ratio_to_positive("payment_change", "prior_payment"))
    )


def diagnosis_pairs(
    fact: DataFrame, min_patients: int = 5, support_denominator: int = 1000
) -> DataFrame:
    """Return pairs of primary diagnoses that co-occur in the same patients, with their lift.

    A pair must occur in at least ``min_patients`` patients and ``1 / support_denominator`` of all diagnosed patients.
    """
    patient_diagnoses = (
        fact.filter(col(CODE).isNotNull()).select("patient_id", CODE).distinct()
    )
    patient_diagnoses = materialize(
        patient_diagnoses.toDF("group_id", "item"), "patient-diagnoses"
    )
    num_patients = patient_diagnoses.select("group_id").distinct().count()
    expected_count = col("groups_a") / max(num_patients, 1) * col("groups_b")
    return count_shared_groups(
        patient_diagnoses,
        _min_support_count(num_patients, min_patients, support_denominator),
    ).select(
        col("item_a").alias("code_a"),
        col("item_b").alias("code_b"),
        col("shared").alias("patient_count"),
        col("groups_a").alias("patients_a"),
        col("groups_b").alias("patients_b"),
        (col("shared") / expected_count).alias("lift"),
    )


def frequent_diagnosis_sets(
    raw_inpatient: DataFrame, min_claims: int = 3, support_denominator: int = 1000
) -> DataFrame:
    """Mine frequent itemsets of any size from all diagnosis columns of the inpatient claims.

    A set must occur in at least ``min_claims`` claims and ``1 / support_denominator`` of all claims with a diagnosis.
    """
    claim_diagnoses = (
        raw_inpatient.filter(has_ids_sql(INPATIENT))
        .select(
            col("clm_id").alias("basket_id"),
            explode(array(*INPATIENT_DIAGNOSES)).alias("item"),
        )
        .filter(col("item").isNotNull())
    )
    claim_diagnoses = materialize(claim_diagnoses.distinct(), "claim-diagnoses")
    num_claims = claim_diagnoses.select("basket_id").distinct().count()
    return frequent_itemsets(
        claim_diagnoses, _min_support_count(num_claims, min_claims, support_denominator)
    ).select(
        array_join("items", "|").alias("codes"),
        size("items").cast("long").alias("set_size"),
        col("baskets").alias("claim_count"),
        (col("baskets") / max(num_claims, 1)).alias("support"),
    )


def _min_support_count(
    population_size: int, min_count: int, support_denominator: int
) -> int:
    return max(
        min_count, (population_size + support_denominator - 1) // support_denominator
    )
