"""Test the bridge table, studies and claims extract against hand-computed results. All claims are synthetic."""

from datetime import date
from hashlib import md5, sha256

import pytest

from claimlake.models.dataset import resolve_dataset
from claimlake.plans.extract import SuppressionStats, export_claims
from claimlake.queries import patients, products
from claimlake.sources.published import PublishedTable
from tests.builders import (
    append_parquet_file,
    make_enrolment,
    make_hospital_claim,
    make_physician_claim,
    write_tables,
)
from tests.compare import assert_same_rows

# Dummy secret, used only in tests.
SECRET = "pépper's"


def test_bridge_weights_sum_to_one_across_roles_and_versions_and_are_overwritten_on_rerun(
    spark, tmp_path
):
    dual_role_claim = make_hospital_claim("A", 1, at_physn_npi=7, op_physn_npi=7)
    tables_dir = write_tables(
        tmp_path / "tables",
        inpatient_claims=[
            dual_role_claim,
            dual_role_claim,
            make_hospital_claim("A", 2),
        ],
        carrier_claims_a=[
            make_physician_claim(
                "A", claim_id, claim_date, prf_physn_npi_1=8, prf_physn_npi_2=9
            )
            for claim_id, claim_date in enumerate(
                [20071231, 20101231, 20110101, None, 20090230]
            )
        ],
    )

    def make_bridge_rows(
        natural_key: str, *provider_roles: tuple[str, int]
    ) -> list[tuple]:
        claim_key = md5(natural_key.encode()).hexdigest()
        return [
            (
                claim_key,
                role,
                npi,
                md5(b"%d" % npi).hexdigest(),
                1 / len(provider_roles),
            )
            for role, npi in provider_roles
        ]

    target_path = str(tmp_path / "bridge")
    carrier_rows = make_bridge_rows("1-Carrier-1", ("performing", 8))
    inpatient_rows = make_bridge_rows(
        "1-Inpatient-1", ("attending", 7), ("operating", 7)
    )
    assert_same_rows(
        products.claim_provider_bridge(spark, tables_dir, target_path),
        inpatient_rows + carrier_rows,
    )

    append_parquet_file(
        tables_dir, "inpatient_claims", [make_hospital_claim("A", 1, at_physn_npi=8)]
    )
    inpatient_rows = make_bridge_rows(
        "1-Inpatient-1", ("attending", 7), ("operating", 7), ("attending", 8)
    )
    assert_same_rows(
        products.claim_provider_bridge(spark, tables_dir, target_path),
        inpatient_rows + carrier_rows,
    )


def test_cohorts_require_covered_washout_year_and_use_365_day_pre_and_post_windows(
    spark, tmp_path
):
    def make_enrolments(**coverage_months: int) -> list[dict]:
        return [
            make_enrolment(patient_id, bene_hi_cvrage_tot_mons=months)
            for patient_id, months in coverage_months.items()
        ]

    payments_by_date = {
        20080309: 1.0,
        20080310: 2.0,
        20090309: -4.25,
        20090310: 8.0,
        20100309: 16.0,
        20100310: 32.0,
    }
    tables_dir = write_tables(
        tmp_path,
        beneficiary_2008=make_enrolments(A=12, B=12, C=11, D=12),
        beneficiary_2009=make_enrolments(A=12, B=0, C=12),
        beneficiary_2010=make_enrolments(A=12, B=12, C=12, D=12),
        inpatient_claims=[
            make_hospital_claim(
                patient_id, 1, icd9_dgns_cd_6="new", icd9_dgns_cd_2="old"
            )
            for patient_id in "ABCD"
        ],
        carrier_claims_a=[
            make_physician_claim("A", day, day, line_nch_pmt_amt_1=amount)
            for day, amount in payments_by_date.items()
        ],
        carrier_claims_b=[
            make_physician_claim("A", 2, 20071215, icd9_dgns_cd_4="old"),
            make_physician_claim("B", 3, 20081231, icd9_dgns_cd_1="old"),
            make_physician_claim("A", None, 20080101, icd9_dgns_cd_1="new"),
            make_physician_claim("A", 4, 20100101, icd9_dgns_cd_1="late"),
        ],
    )
    index_date = date(2009, 3, 10)
    expected = [
        ("A", "new", index_date, -2.25, 24.0, True),
        ("B", "new", index_date, 0.0, 0.0, False),
    ]
    assert_same_rows(products.new_diagnosis_cohorts(spark, tables_dir), expected)


def test_export_masks_state_then_suppresses_rows_for_small_groups(spark, tmp_path):
    """A/B form a group, as do X/Y (in no snapshot). C/D form one only after state masking, and E is suppressed."""
    elderly_fields = {"bene_birth_dt": 19000101}
    enrolments = [
        make_enrolment("A", **elderly_fields),
        make_enrolment("B", bene_birth_dt=19191231),
        make_enrolment("E"),
    ]
    enrolments += [
        make_enrolment("C", sp_state_code=6, **elderly_fields),
        make_enrolment("D", sp_state_code=None, **elderly_fields),
    ]
    claims = [make_physician_claim(patient_id, 1) for patient_id in "ABCDEEEXY"]
    fact_df = resolve_dataset(
        spark,
        write_tables(
            tmp_path / "tables", beneficiary_2009=enrolments, carrier_claims_a=claims
        ),
    ).fact
    table = PublishedTable(spark, str(tmp_path / "extract"))

    assert export_claims(fact_df, table, SECRET, least_patients=1) == SuppressionStats(
        lost_state=0, withheld=0
    )
    assert export_claims(fact_df, table, SECRET, least_patients=2) == SuppressionStats(
        lost_state=5, withheld=3
    )
    groups = {
        "AB": (90, "Male", "5"),
        "CD": (90, "Male", "*"),
        "XY": (None, None, None),
    }
    expected = [
        (
            sha256(f"{SECRET}:{patient_id}".encode()).hexdigest(),
            2009,
            *quasi_identifiers,
            "Carrier",
            None,
            0.0,
            0.0,
        )
        for patient_ids, quasi_identifiers in groups.items()
        for patient_id in patient_ids
    ]
    assert_same_rows(table.read(), expected)
    file_contents = [
        path.read_bytes()
        for path in (tmp_path / "extract").rglob("*")
        if path.is_file()
    ]
    assert file_contents and not any(
        SECRET.encode() in content for content in file_contents
    )
    with pytest.raises(ValueError, match="secret"):
        export_claims(fact_df, table, "")


def test_survival_counts_censored_patients_as_at_risk_on_censoring_date(
    spark, tmp_path
):
    death_dates = {
        "A": 20091221,
        "B": 20091231,
        "C": None,
        "D": 20100105,
        "undated": 0,
        "before": 20091220,
    }
    enrolments = [
        make_enrolment(patient_id, bene_death_dt=death_date)
        for patient_id, death_date in death_dates.items()
    ]
    stays = [
        make_hospital_claim(patient_id, 1, 20091221)
        for patient_id in (*death_dates, "ageless", "unknown")
    ]
    tables_dir = write_tables(
        tmp_path,
        beneficiary_2009=[
            *enrolments,
            make_enrolment("ageless", bene_birth_dt=None),
            make_enrolment("never admitted"),
        ],
        inpatient_claims=[
            *stays,
            *stays,
            make_hospital_claim("C", 2, 20071231),
            make_hospital_claim("D", 3, 20091230),
        ],
    )
    expected = [
        (65, 0, 4, 1, 0, 0.75),
        (65, 10, 3, 1, 1, 0.5),
        (65, 15, 1, 1, 0, 0.0),
        (None, 10, 1, 0, 1, 1.0),
    ]
    assert_same_rows(patients.post_discharge_survival(spark, tables_dir), expected)
