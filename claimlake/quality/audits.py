"""Audits of claims as they flow from the raw tables to the fact table."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    translate,
    when,
)

from claimlake.functions import all_present, parse_date, share_of, total
from claimlake.models.dataset import ClaimsDataset
from claimlake.models.marts import (
    add_diagnosis_descriptions,
    is_in_reporting_period,
    union_period_claims,
)
from claimlake.models.measures import claim_count, claim_month, total_payment
from claimlake.operators.joins import union_all, union_allow_missing_columns
from claimlake.sources.manifest import CLAIM_SOURCES, INPATIENT, Source


def layer_reconciliation(dataset: ClaimsDataset) -> DataFrame:
    """Reconcile raw claim row counts and payments against the fact table, by source and disposition (``fate``).

    The raw side is classified independently and the fact side runs through the real models, so a model that drops or
    adds rows shows up as a difference. A duplicate in the diagnosis code list is the only expected cause of extra rows.
    """
    inpatient, *carrier = (
        dataset.staged(source).withColumn("source_table", lit(source.table))
        for source in CLAIM_SOURCES
    )
    fact = add_diagnosis_descriptions(
        union_period_claims(inpatient, union_all(carrier), "source_table"),
        dataset.codes,
    )
    fact_amounts = fact.select(
        "source_table", lit("kept").alias("fate"), col("payment_amt").alias("fact_amt")
    )
    return (
        union_allow_missing_columns(
            [
                fact_amounts,
                *(
                    _classify_raw_claims(dataset.raw(source), source)
                    for source in CLAIM_SOURCES
                ),
            ]
        )
        .groupBy("source_table", "fate")
        .agg(
            count("raw_amt").alias("raw_rows"),
            count("fact_amt").alias("fact_rows"),
            total("raw_amt").alias("raw_payment"),
            total("fact_amt").alias("fact_payment"),
        )
    )


def _classify_raw_claims(raw_df: DataFrame, source: Source) -> DataFrame:
    payment_col = "clm_pmt_amt" if source == INPATIENT else "line_nch_pmt_amt_1"
    disposition = (
        when(~all_present(*source.id_columns), "missing_id")
        .when(col("start_date").isNull(), "no_date")
        .when(is_in_reporting_period("start_date"), "kept")
        .otherwise("out_of_range")
    )
    return raw_df.withColumn("start_date", parse_date("clm_from_dt")).select(
        lit(source.table).alias("source_table"),
        disposition.alias("fate"),
        coalesce(payment_col, lit(0.0)).alias("raw_amt"),
    )


def find_orphan_keys(
    fact: DataFrame, beneficiaries: DataFrame, codes: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Find patient, diagnosis and date keys missing from their lookup tables, with the claims and payments affected.

    The fact table is scanned once and aggregated to one row per key before the anti join.
    """
    fact_keys = {
        "patient": "patient_id",
        "diagnosis": "primary_diagnosis_code",
        "date": "claims_start_date",
    }
    lookups = {
        "patient": (beneficiaries, "patient_id"),
        "diagnosis": (codes, "icd9_code"),
        "date": (calendar, "date_actual"),
    }
    lookup_keys = union_all(
        table.select(
            lit(name).alias("lookup_name"), col(key).cast("string").alias("key_value")
        )
        for name, (table, key) in lookups.items()
    )
    return (
        fact.select(
            "payment_amt",
            *(col(key).cast("string").alias(name) for name, key in fact_keys.items()),
        )
        .unpivot("payment_amt", list(fact_keys), "lookup_name", "key_value")
        .filter(col("key_value").isNotNull())
        .groupBy("lookup_name", "key_value")
        .agg(claim_count(), total_payment())
        .join(lookup_keys, ["lookup_name", "key_value"], "left_anti")
    )


def diagnosis_code_repair(
    inpatient: DataFrame, carrier: DataFrame, codes: DataFrame
) -> DataFrame:
    """List unknown primary diagnoses, suggesting a fix if exactly one code matches ignoring case, spaces and dots."""
    code_col = "primary_diagnosis_code"
    candidates = codes.groupBy(_normalize_code("icd9_code").alias("plain_form")).agg(
        count_distinct("icd9_code").alias("candidate_count"),
        F.min("icd9_code").alias("candidate"),
    )
    return (
        union_all(claims.select(code_col) for claims in (inpatient, carrier))
        .filter(col(code_col).isNotNull())
        .groupBy(code_col)
        .agg(claim_count())
        .join(codes.select(col("icd9_code").alias(code_col)), code_col, "left_anti")
        .withColumn("plain_form", _normalize_code(code_col))
        .join(candidates, "plain_form", "left")
        .select(
            code_col,
            "claim_count",
            coalesce("candidate_count", lit(0)).alias("candidate_count"),
            when(col("candidate_count") == 1, col("candidate")).alias("repaired_code"),
        )
    )


def _normalize_code(code_col: str) -> Column:
    """Uppercase a code and remove spaces and dots. Unlike ``upper``, this leaves non-ASCII letters unchanged."""
    return translate(code_col, f"{string.ascii_lowercase} .", string.ascii_uppercase)


def carrier_batch_overlap(carrier: DataFrame) -> DataFrame:
    """Find claims present in both batches. ``status`` is 'same' if every version is in both, otherwise 'changed'."""
    batch = col("snapshot_batch")
    copies_a = col("copies_a")
    copies_b = col("copies_b")
    return (
        carrier.groupBy([name for name in carrier.columns if name != "snapshot_batch"])
        .agg(
            count_if(batch == "A").alias("copies_a"),
            count_if(batch == "B").alias("copies_b"),
        )
        .groupBy("claim_id")
        .agg(
            F.sum(copies_a).alias("rows_a"),
            F.sum(copies_b).alias("rows_b"),
            total(col("payment_amt") * copies_a).alias("payment_a"),
            total(col("payment_amt") * copies_b).alias("payment_b"),
            when(bool_and((copies_a > 0) & (copies_b > 0)), "same")
            .otherwise("changed")
            .alias("status"),
        )
        .filter((col("rows_a") > 0) & (col("rows_b") > 0))
    )


def compute_first_line_undercount(service_lines: DataFrame) -> DataFrame:
    """Compute the monthly physician payment that the fact table misses by using only each claim's first service line."""
    return (
        service_lines.filter(is_in_reporting_period())
        .groupBy(claim_month())
        .agg(
            count("*").alias("line_count"),
            count_if(col("line_number") > 1).alias("ignored_line_count"),
            total("payment_amt", where=col("line_number") == 1).alias(
                "first_line_payment"
            ),
            total("payment_amt").alias("all_lines_payment"),
        )
        .withColumn(
            "captured_share", share_of("first_line_payment", "all_lines_payment")
        )
    )
