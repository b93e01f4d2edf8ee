"""Silver layer: rename and cast raw columns to business names and types.

Staging only drops rows with missing IDs. It does not trim strings, deduplicate or validate dates, so downstream steps
can detect and count these data quality issues. Catalog views must be defined in SQL, so each model's columns are
declared once as SQL expressions and reused for views, batch DataFrames and streams.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from claimlake.functions import parse_date_sql
from claimlake.sources.manifest import (
    CARRIER_A,
    SERVICE_LINE_FIELDS,
    SERVICE_LINES,
    Source,
)

PATIENT_ATTRIBUTES = (
    "birth_date",
    "death_date",
    "gender",
    "vital_status",
    "state_code",
)

# Staged columns that identify a row's source. They require ``file_year`` on the raw rows.
SNAPSHOT_METADATA_COLUMNS = ("snapshot_year", "snapshot_batch")

# Aggregate that selects a patient's latest snapshot as a whole row, regardless of input order.
# Ties within the latest year are broken by the attributes in ascending order, nulls last.
LATEST_SNAPSHOT_SQL = (
    "min_by(struct({}, snapshot_year), struct(-int(snapshot_year), {}))".format(
        ", ".join(PATIENT_ATTRIBUTES),
        ", ".join(f"{name} IS NULL, {name}" for name in PATIENT_ATTRIBUTES),
    )
)

# Maps each service line amount's staged name to its raw name, without the line number suffix.
LINE_AMOUNTS = {
    "payment_amt": "line_nch_pmt_amt",
    "patient_deductible_amt": "line_bene_ptb_ddctbl_amt",
    "patient_coinsurance_amt": "line_coinsrnc_amt",
    "primary_payer_paid_amt": "line_bene_prmry_pyr_pd_amt",
    "allowed_charge_amt": "line_alowd_chrg_amt",
}


def _coalesce_zero_sql(amount: str) -> str:
    return f"coalesce({amount}, 0D)"


def _beneficiary_columns(strict: bool) -> dict[str, str]:
    return {
        "patient_id": "desynpuf_id",
        "birth_date": parse_date_sql("bene_birth_dt", strict),
        "death_date": parse_date_sql("bene_death_dt", strict),
        "gender": "CASE bene_sex_ident_cd WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' ELSE 'Unknown' END",
        # Any non-null death date marks the patient as deceased, even if it cannot be parsed.
        "vital_status": "if(bene_death_dt IS NULL, 'Alive', 'Deceased')",
        "state_code": "string(sp_state_code)",
        "snapshot_year": "file_year",
    }


def _inpatient_columns(strict: bool) -> dict[str, str]:
    patient_costs = {
        "inpatient_deductible_amt": _coalesce_zero_sql("nch_bene_ip_ddctbl_amt"),
        "patient_coinsurance_amt": _coalesce_zero_sql("nch_bene_pta_coinsrnc_lblty_am"),
        "blood_deductible_amt": _coalesce_zero_sql("nch_bene_blood_ddctbl_lblty_am"),
    }
    return {
        "patient_id": "desynpuf_id",
        "claim_id": "string(clm_id)",
        "provider_institution_id": "prvdr_num",
        "segment": "string(segment)",
        "claims_start_date": parse_date_sql("clm_from_dt", strict),
        "claims_end_date": parse_date_sql("clm_thru_dt", strict),
        "admission_date": parse_date_sql("clm_admsn_dt", strict),
        "discharge_date": parse_date_sql("nch_bene_dschrg_dt", strict),
        "drg_code": "clm_drg_cd",
        "primary_diagnosis_code": "icd9_dgns_cd_1",
        "primary_procedure_code": "icd9_prcdr_cd_1",
        "attending_physician_npi": "at_physn_npi",
        "operating_physician_npi": "op_physn_npi",
        "payment_amt": _coalesce_zero_sql("clm_pmt_amt"),
        "primary_payer_paid_amt": _coalesce_zero_sql("nch_prmry_pyr_clm_pd_amt"),
        **patient_costs,
        "total_patient_cost": " + ".join(patient_costs.values()),
        "length_of_stay_days": "clm_utlztn_day_cnt",
    }


def _carrier_columns(strict: bool) -> dict[str, str]:
    """Return carrier column expressions using only the first service line. See ``carrier_lines`` for all lines."""
    amounts = {
        name: _coalesce_zero_sql(f"{field}_1") for name, field in LINE_AMOUNTS.items()
    }
    return {
        "patient_id": "desynpuf_id",
        "claim_id": "string(clm_id)",
        "segment": "'1'",
        "claims_start_date": parse_date_sql("clm_from_dt", strict),
        "claims_end_date": parse_date_sql("clm_thru_dt", strict),
        "primary_diagnosis_code": "icd9_dgns_cd_1",
        "primary_procedure_code": "hcpcs_cd_1",
        "provider_physician_npi": "prf_physn_npi_1",
        **amounts,
        "total_patient_cost": f"{amounts['patient_deductible_amt']} + {amounts['patient_coinsurance_amt']}",
        # The batch is the last letter of the source name.
        "snapshot_batch": "upper(substr(file_year, -1))",
    }


_COLUMN_BUILDERS = {
    "beneficiary": _beneficiary_columns,
    "inpatient": _inpatient_columns,
    "carrier": _carrier_columns,
}


def staged_columns(
    source: Source, strict_dates: bool = False, only: Collection[str] = ()
) -> list[str]:
    """Return the staging select list, limited to ``only`` if given. Invalid dates become null, or fail if strict."""
    columns = _COLUMN_BUILDERS[source.file_type](strict_dates)
    return [
        f"{expr} AS {name}"
        for name, expr in columns.items()
        if not only or name in only
    ]


def has_ids_sql(source: Source) -> str:
    """Return a SQL predicate requiring all of the source's ID columns to be non-null."""
    return " AND ".join(f"{name} IS NOT NULL" for name in source.id_columns)


def stage_source(
    raw: DataFrame,
    source: Source,
    only: Collection[str] = (),
    raw_columns: Sequence[str] = (),
) -> DataFrame:
    """Stage a raw batch or streaming DataFrame of the source's file type. ``raw_columns`` pass through unchanged."""
    return raw.filter(has_ids_sql(source)).selectExpr(
        *staged_columns(source, only=only), *raw_columns
    )


def latest_snapshot() -> Column:
    """Return ``LATEST_SNAPSHOT_SQL`` as a struct column named ``snapshot``, for use in ``agg``."""
    return F.expr(LATEST_SNAPSHOT_SQL).alias("snapshot")


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot for each patient. Nulls are not filled from other snapshots.

    Unlike a ranking window, an aggregate tells the optimizer that ``patient_id`` is unique, so it can eliminate the
    fact table's patient join for reports that use no patient attributes.
    """
    return (
        snapshots.groupBy("patient_id")
        .agg(latest_snapshot())
        .select("patient_id", "snapshot.*")
    )


def get_yearly_snapshots(snapshots: DataFrame) -> DataFrame:
    """Deduplicate snapshots to one row per patient and ``year``, breaking ties as in ``latest_snapshots``."""
    patient_years = snapshots.groupBy(
        "patient_id", col("snapshot_year").cast("long").alias("year")
    ).agg(latest_snapshot())
    return patient_years.select("patient_id", "year", "snapshot.*").drop(
        "snapshot_year"
    )


def explode_claim_diagnoses(raw: DataFrame, source: Source) -> DataFrame:
    """Explode each claim into one row per non-null ``diagnosis_code``, with the patient ID and claim start date."""
    claim_columns = ("patient_id", "claims_start_date")
    code_columns = source.diagnosis_columns
    diagnoses = stage_source(raw, source, claim_columns, code_columns).select(
        *claim_columns, explode(array(*code_columns)).alias("diagnosis_code")
    )
    return diagnoses.filter(col("diagnosis_code").isNotNull())


def carrier_lines(raw: DataFrame) -> DataFrame:
    """Unpivot carrier claims to one row per service line with at least one non-null field."""
    column_exprs = _carrier_columns(strict=False)
    claim_columns = ("patient_id", "claim_id", "claims_start_date", "snapshot_batch")
    line_columns = {
        line: [f"{field}_{line}" for field in SERVICE_LINE_FIELDS]
        for line in SERVICE_LINES
    }
    claims = raw.filter(has_ids_sql(CARRIER_A)).selectExpr(
        *(f"{column_exprs[name]} AS {name}" for name in claim_columns),
        *(name for fields in line_columns.values() for name in fields),
    )
    column_groups = ", ".join(
        f"({', '.join(fields)}) AS `{line}`" for line, fields in line_columns.items()
    )
    unpivot_sql = f"UNPIVOT INCLUDE NULLS (({', '.join(SERVICE_LINE_FIELDS)}) FOR line IN ({column_groups}))"
    return (
        raw.sparkSession.sql("SELECT * FROM {claims} " + unpivot_sql, claims=claims)
        .filter(" OR ".join(f"{field} IS NOT NULL" for field in SERVICE_LINE_FIELDS))
        .selectExpr(
            *claim_columns,
            "bigint(line) AS line_number",
            "prf_physn_npi AS provider_npi",
            "hcpcs_cd AS procedure_code",
            *(
                f"{_coalesce_zero_sql(field)} AS {name}"
                for name, field in LINE_AMOUNTS.items()
            ),
        )
    )
