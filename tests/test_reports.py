"""Boundary tests for reports against hand-calculated expected rows. All claims here are synthetic."""

from datetime import date

import pytest

from claimlake.queries.catalog import all_queries
from tests.builders import (
    make_enrolment,
    make_hospital_claim,
    make_physician_claim,
    write_tables,
)
from tests.compare import assert_same_rows


def make_visit(
    patient_id: str,
    claim_id: int,
    claim_date: int,
    payment: float | None,
    coinsurance: float | None = None,
    code: str | None = None,
):
    return make_physician_claim(
        patient_id,
        claim_id,
        claim_date,
        line_nch_pmt_amt_1=payment,
        line_coinsrnc_amt_1=coinsurance,
        icd9_dgns_cd_1=code,
    )


def make_inpatient_stay(
    patient_id: str,
    claim_id: int,
    admission_date: int,
    discharge_date: int,
    hospital_id: str = "H1",
    **fields,
):
    return make_hospital_claim(
        patient_id,
        claim_id,
        admission_date,
        nch_bene_dschrg_dt=discharge_date,
        prvdr_num=hospital_id,
        **fields,
    )


def make_claim_with_lines(
    patient_id: str,
    claim_id: int,
    claim_date: int,
    provider_npi: int | None,
    payment_by_line: dict[int, float],
):
    row = make_physician_claim(patient_id, claim_id, claim_date)
    for line, payment in payment_by_line.items():
        row |= {
            f"prf_physn_npi_{line}": provider_npi,
            f"hcpcs_cd_{line}": "P1",
            f"line_nch_pmt_amt_{line}": payment,
        }
    return row


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: all_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


@pytest.fixture(scope="module")
def five_claims(tmp_path_factory) -> str:
    """In 2009, A is 69 and B is 70, based on birth year only. A moved to state 7. X is in no beneficiary snapshot."""
    older_patient = make_enrolment("B", bene_birth_dt=19391231)
    younger_patient = make_enrolment("A", bene_birth_dt=19400101)
    return write_tables(
        tmp_path_factory.mktemp("five"),
        beneficiary_2008=[younger_patient, older_patient],
        beneficiary_2010=[younger_patient | {"sp_state_code": 7}],
        inpatient_claims=[
            make_hospital_claim(
                "A",
                1,
                20090131,
                clm_pmt_amt=100.0,
                nch_bene_ip_ddctbl_amt=20.0,
                icd9_dgns_cd_1="1398",
            )
        ],
        carrier_claims_a=[
            make_visit("A", 2, 20090201, -40.0, 20.0, "1398"),
            make_visit("B", 3, 20090201, 30.0, 5.5, "1400"),
        ],
        carrier_claims_b=[
            make_visit("B", 4, 20101231, None),
            make_visit("X", 5, 20080101, 7.0, 1.0, "junk"),
            make_visit("A", 6, 20071231, 999.0),
            make_visit("A", 7, 20110101, 999.0),
        ],
        icd9_codes=[
            {"icd9_code": "1398", "description": "Late"},
            {"icd9_code": "1400", "description": "Lip"},
        ],
    )


EXPECTED_ROWS = {
    "spend_by_state": [("7", 2, 60.0), ("5", 2, 30.0), (None, 1, 7.0)],
    "cost_by_diagnosis": [
        ("1398", "Late", 2, 30.0),
        ("1400", "Lip", 1, 30.0),
        ("junk", None, 1, 7.0),
        (None, None, 1, 0.0),
    ],
    "top_diagnoses": [
        (1, "1398", "Late", 2, 30.0),
        (2, "1400", "Lip", 1, 30.0),
        (3, "junk", None, 1, 7.0),
    ],
    "patient_cost_trend": [
        (date(2008, 1, 1), 1, 1.0),
        (date(2009, 1, 1), 1, 20.0),
        (date(2009, 2, 1), 2, 25.5),
        (date(2010, 12, 1), 1, 0.0),
    ],
    "age_vs_cost": [(69, 20.0, 2), (70, 5.5, 1), (71, 0.0, 1)],
    "age_band_profile": [
        (65, 2, 0.4, 20.0, 20.0),
        (70, 2, 0.4, 2.75, 5.5),
        (None, 1, 0.2, 1.0, 1.0),
    ],
    "fact_orphan_keys": [
        ("patient", "X", 1, 7.0),
        ("diagnosis", "junk", 1, 7.0),
        ("date", "2010-12-31", 1, 0.0),
    ],
    "payer_mix": [
        ("Carrier", date(2008, 1, 1), 7.0, 0.0, 0.0, 1.0, 1 / 8),
        ("Carrier", date(2009, 1, 1), -10.0, 0.0, 0.0, 25.5, 25.5 / 15.5),
        ("Carrier", date(2010, 10, 1), 0.0, 0.0, 0.0, 0.0, None),
        ("Inpatient", date(2009, 1, 1), 100.0, 0.0, 20.0, 0.0, 1 / 6),
    ],
    "patient_cost_accumulator": [
        ("A", date(2009, 1, 31), 1, 20.0, 20.0),
        ("A", date(2009, 2, 1), 1, 20.0, 40.0),
        ("B", date(2009, 2, 1), 1, 5.5, 5.5),
        ("B", date(2010, 12, 31), 1, 0.0, 0.0),
        ("X", date(2008, 1, 1), 1, 1.0, 1.0),
    ],
    "spend_by_state_at_claim_time": [
        ("5", 2009, 3, 90.0, 60.0),
        ("5", 2010, 1, 0.0, 0.0),
        (None, 2008, 1, 7.0, 0.0),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_report_returns_expected_rows(spark, five_claims, name):
    assert_same_rows(all_queries()[name](spark, five_claims), EXPECTED_ROWS[name])


def test_codes_across_chapter_boundary_map_to_different_chapters(spark, five_claims):
    chapters_df = all_queries()["spend_by_diagnosis_chapter"](spark, five_claims)
    assert_same_rows(
        chapters_df.filter("claim_year < 2010").selectExpr(
            "claim_year", "chapter IS NULL", "claim_count", "payment_share"
        ),
        [(2008, True, 1, 1.0), (2009, False, 2, 2 / 3), (2009, False, 1, 1 / 3)],
    )


def test_calendar_covers_period_excluding_last_day(spark, five_claims):
    calendar_df = all_queries()["calendar_spend"](spark, five_claims)
    assert calendar_df.count() == 366 + 365 + 364
    assert_same_rows(
        calendar_df.filter("claim_count > 0").select(
            "date_actual", "day_of_week", "claim_count", "total_payment"
        ),
        [
            (date(2008, 1, 1), 3, 1, 7.0),
            (date(2009, 1, 31), 7, 1, 100.0),
            (date(2009, 2, 1), 1, 2, -10.0),
        ],
    )


def test_growth_decomposition_includes_years_with_zero_spend(report):
    regular_member, infrequent_member, new_member = (
        make_enrolment(patient_id, sp_state_code=state)
        for patient_id, state in (("A", 1), ("C", 2), ("D", 3))
    )
    growth_df = report(
        "spend_growth_factors",
        beneficiary_2008=[regular_member, infrequent_member],
        beneficiary_2009=[
            regular_member,
            regular_member | {"desynpuf_id": "B"},
            infrequent_member,
            new_member,
        ],
        beneficiary_2010=[regular_member, infrequent_member],
        carrier_claims_a=[
            make_visit("A", 1, 20080301, 10.0),
            *(make_visit("A", claim_id, 20090301, 15.0) for claim_id in range(2, 8)),
            make_visit("C", 8, 20090301, 50.0),
            make_visit("D", 9, 20090301, 8.0),
        ],
    )
    expected = [
        ("1", 2009, 80.0, 10.0, 40.0, 30.0),
        ("1", 2010, -90.0, -45.0, -45.0, 0.0),
        ("2", 2009, 50.0, 0.0, 50.0, 0.0),
        ("2", 2010, -50.0, 0.0, -50.0, 0.0),
        ("3", 2009, 8.0, 8.0, 0.0, 0.0),
        ("3", 2010, -8.0, -8.0, 0.0, 0.0),
    ]
    assert_same_rows(growth_df, expected)


def test_yearly_changes_sum_to_total_spend_change_per_state(spark, small_tables):
    changes_df = (
        all_queries()["spend_growth_factors"](spark, small_tables)
        .groupBy("state_code")
        .sum("payment_change")
    )
    yearly_spend_df = all_queries()["spend_per_member_month"](spark, small_tables)
    signed_spend_df = yearly_spend_df.selectExpr(
        "state_code", "(year - 2009) * total_payment AS payment"
    )
    assert_same_rows(changes_df, signed_spend_df.groupBy("state_code").sum("payment"))


def test_unknown_coverage_is_distinct_from_no_coverage(report):
    coverage_months = {"none": (12, 0), "unknown": (0, None), "one": (None, 1)}
    members = [
        make_enrolment(
            patient_id, bene_hi_cvrage_tot_mons=part_a, bene_smi_cvrage_tot_mons=part_b
        )
        for patient_id, (part_a, part_b) in coverage_months.items()
    ]
    uncovered_df = report(
        "claims_without_cover",
        beneficiary_2009=[*members, make_enrolment("none")],
        carrier_claims_a=[
            make_visit(patient_id, 1, 20090301, 5.0) for patient_id in coverage_months
        ]
        + [make_visit("one", 2, 20100101, 5.0)],
        inpatient_claims=[
            make_hospital_claim(patient_id, 3) for patient_id in coverage_months
        ],
    )
    assert_same_rows(
        uncovered_df.select("patient_id", "year", "claim_category", "reason"),
        [
            ("none", 2009, "Carrier", "no_cover"),
            ("unknown", 2009, "Carrier", "cover_unknown"),
            ("unknown", 2009, "Inpatient", "no_cover"),
            ("one", 2009, "Inpatient", "cover_unknown"),
            ("one", 2010, "Carrier", "not_enrolled"),
        ],
    )


def test_readmission_window_includes_day_30_and_excludes_day_31(report):
    stays = [
        make_inpatient_stay("A", 1, 20090225, 20090301),
        make_inpatient_stay("A", 2, 20090331, 20090401, "H2"),
        make_inpatient_stay("B", 3, 20090225, 20090301),
        make_inpatient_stay("B", 4, 20090401, 20090402, "H2"),
        make_inpatient_stay("C", 5, 20101130, 20101201),
        make_inpatient_stay("D", 6, 20101130, 20101202),
    ]
    expected = [
        ("H1", 2009, 2, 1, 0.5),
        ("H2", 2009, 2, 0, 0.0),
        ("H1", 2010, 1, 0, 0.0),
    ]
    assert_same_rows(
        report("readmissions_30_day", inpatient_claims=stays + stays[:1]), expected
    )


def test_outlier_is_flagged_in_group_of_100_claims_but_not_99(report):
    outliers_df = report(
        "patient_cost_outliers",
        beneficiary_2009=[
            make_enrolment("A", bene_birth_dt=19400101),
            make_enrolment("B", bene_birth_dt=19390101),
        ],
        carrier_claims_a=[
            make_visit("A", cost, 20090301, 1.0, float(cost)) for cost in range(1, 101)
        ],
        carrier_claims_b=[
            make_visit("B", 200 + cost, 20090301, 1.0, float(cost))
            for cost in range(1, 100)
        ],
    )
    assert_same_rows(
        outliers_df.drop("medical_claim_pk"), [("A", "Carrier", 65, 100.0, 99.0)]
    )


def test_bed_occupancy_deduplicates_nights_and_excludes_discharge_day(report):
    stays = [
        make_inpatient_stay("A", 1, 20090429, 20090502),
        make_inpatient_stay("A", 2, 20090430, 20090501),
        make_inpatient_stay("B", 3, 20090430, 20090501),
    ]
    occupancy_df = report("hospital_bed_occupancy", inpatient_claims=stays).filter(
        "patient_nights > 0"
    )
    assert_same_rows(
        occupancy_df,
        [
            ("H1", date(2009, 4, 1), 3, 3 / 30, 2),
            ("H1", date(2009, 5, 1), 1, 1 / 31, 1),
        ],
    )


def test_implausible_dates_exclude_boundary_values(report):
    violations_df = report(
        "implausible_claim_dates",
        beneficiary_2009=[make_enrolment("A", bene_birth_dt=20090301)],
        inpatient_claims=[
            make_inpatient_stay("A", 1, 20090301, 20090303, clm_utlztn_day_cnt=3),
            make_inpatient_stay("A", 2, 20090301, 20090303, clm_utlztn_day_cnt=4),
            make_inpatient_stay("A", 3, 20090302, 20090301),
        ],
        carrier_claims_a=[
            make_physician_claim("A", 4, 20090228),
            make_physician_claim("X", 5, 20090302, clm_thru_dt=20090301),
        ],
    )
    expected = [
        "more_days_than_stayed",
        "discharge_before_admission",
        "starts_before_birth",
        "ends_before_start",
    ]
    assert_same_rows(violations_df.select("claim_id", "fault"), zip("2345", expected))


def test_enrolment_conflicts_ignore_relocation_and_unknown_gender(report):
    conflicts_df = report(
        "enrolment_conflicts",
        beneficiary_2008=[
            make_enrolment("A"),
            make_enrolment("B", bene_death_dt=20081231),
            make_enrolment("C"),
        ],
        beneficiary_2009=[
            make_enrolment("A", sp_state_code=9, bene_sex_ident_cd=0),
            make_enrolment("B"),
            make_enrolment("C", bene_sex_ident_cd=2),
            make_enrolment("C", sp_state_code=9),
        ],
    )
    assert_same_rows(
        conflicts_df,
        [
            ("B", "enrolled_after_death"),
            ("C", "gender_differs"),
            ("C", "two_states_in_a_year"),
        ],
    )


def test_batch_overlap_marks_claim_changed_only_if_distinct_rows_differ(report):
    unchanged = make_visit("A", 1, 20090301, 5.0)
    changed = make_visit("A", 2, 20090301, 5.0)
    undated = make_visit("A", 4, 0, None)
    overlap_df = report(
        "carrier_batch_overlap",
        carrier_claims_a=[
            unchanged,
            unchanged,
            changed,
            make_visit("A", 3, 20090301, 5.0),
            undated,
        ],
        carrier_claims_b=[
            unchanged,
            changed,
            make_visit("A", 2, 20090301, 6.0),
            undated,
        ],
    )
    expected = [
        ("1", 2, 1, 10.0, 5.0, "same"),
        ("2", 1, 2, 5.0, 11.0, "changed"),
        ("4", 1, 1, 0.0, 0.0, "same"),
    ]
    assert_same_rows(overlap_df, expected)


def test_undercount_handles_missing_first_lines_and_zero_monthly_total(report):
    line_payments_by_date = {
        20090331: {1: 30.0, 2: 10.0},
        20090401: {3: 8.0},
        20101231: {1: 5.0, 5: -5.0},
        20110101: {1: 9.0},
    }
    claims = [
        make_claim_with_lines("A", claim_date, claim_date, 1, payments)
        for claim_date, payments in line_payments_by_date.items()
    ]
    expected = [
        (date(2009, 3, 1), 2, 1, 30.0, 40.0, 0.75),
        (date(2009, 4, 1), 1, 1, 0.0, 8.0, 0.0),
        (date(2010, 12, 1), 2, 1, 5.0, 0.0, None),
    ]
    assert_same_rows(
        report("carrier_first_line_undercount", carrier_claims_a=claims), expected
    )


def test_code_repair_requires_unique_normalized_match(report):
    raw_codes = ["v58.69 ", "v58.69 ", "389", "2500", "0389", None]
    repairs_df = report(
        "diagnosis_code_repair",
        carrier_claims_a=[
            make_visit("A", claim_id, 20110101, 1.0, code=code)
            for claim_id, code in enumerate(raw_codes)
        ],
        icd9_codes=[
            {"icd9_code": code}
            for code in ("V5869", "V5869", "0389", "25.00", "250.0", None)
        ],
    )
    assert_same_rows(
        repairs_df,
        [("v58.69 ", 2, 1, "V5869"), ("389", 1, 0, None), ("2500", 1, 2, None)],
    )


def test_spend_concentration_rounds_patient_count_up(report):
    claims = [
        make_visit(f"P{payment}", payment, 20090301, float(payment))
        for payment in range(1, 22)
    ]
    tiers = [
        (1, 1, 21),
        (5, 2, 41),
        (10, 3, 60),
        (20, 5, 95),
        (50, 11, 176),
        (100, 21, 231),
    ]
    expected = [
        (2009, percent, count, float(total), 22.0 - count, total / 231)
        for percent, count, total in tiers
    ]
    assert_same_rows(report("spend_concentration", carrier_claims_a=claims), expected)


def test_claims_after_death_excludes_date_of_death(report):
    post_death_claim = make_visit("A", 2, 20090302, 5.0)
    flagged_df = report(
        "claims_after_death",
        beneficiary_2009=[
            make_enrolment("A", bene_death_dt=20090301),
            make_enrolment("B", bene_death_dt=20090230),
        ],
        carrier_claims_a=[
            make_visit("A", 1, 20090301, 5.0),
            post_death_claim,
            post_death_claim,
        ],
        carrier_claims_b=[
            make_visit("B", 3, 20090401, 5.0),
            make_visit("X", 4, 20090401, 5.0),
        ],
    )
    expected = [("A", "Carrier", date(2009, 3, 2), date(2009, 3, 1), 1, 5.0)] * 2
    assert_same_rows(flagged_df.drop("medical_claim_pk"), expected)


def test_enrolment_gap_counts_as_left_then_joined(report):
    null_state_member = make_enrolment("N", sp_state_code=None)
    deceased_member = make_enrolment("C", bene_death_dt=20080601)
    flow_df = report(
        "enrollment_flow",
        beneficiary_2008=[
            make_enrolment("A"),
            make_enrolment("A"),
            make_enrolment("B"),
            deceased_member,
            make_enrolment("D"),
            null_state_member,
        ],
        beneficiary_2009=[
            make_enrolment("A"),
            make_enrolment("B", sp_state_code=9),
            null_state_member,
        ],
        beneficiary_2010=[make_enrolment("D")],
    )
    expected = [
        (2009, "stayed", "5", "5", 1),
        (2009, "stayed", None, None, 1),
        (2009, "moved", "5", "9", 1),
        (2009, "died", "5", None, 1),
        (2009, "left", "5", None, 1),
        *((2010, "left", state, None, 1) for state in ("5", "9", None)),
        (2010, "joined", None, "5", 1),
    ]
    assert_same_rows(flow_df, expected)


def test_duplicate_billing_requires_distinct_claim_ids(report):
    resent_claim = make_claim_with_lines("A", 11, 20090302, 1, {1: 5.0})
    null_provider_claim = make_claim_with_lines("A", 12, 20090303, None, {1: 5.0})
    duplicates_df = report(
        "duplicate_billing",
        carrier_claims_a=[
            make_claim_with_lines("A", 9, 20090301, 1, {1: 7.0, 2: 8.0}),
            resent_claim,
            null_provider_claim,
        ],
        carrier_claims_b=[
            make_claim_with_lines("A", 10, 20090301, 1, {4: 20.0}),
            resent_claim,
            null_provider_claim | {"clm_id": 13},
        ],
    )
    assert_same_rows(duplicates_df, [("A", 1, "P1", date(2009, 3, 1), 2, "10", 8.0)])


def test_provider_attribution_breaks_ties_by_latest_visit_then_lowest_npi(report):
    visits = {
        "A": [(1, 1), (1, 2), (2, 3), (2, 3), (2, 3)],
        "B": [(1, 1), (2, 2), (None, 3)],
        "C": [(10, 1), (9, 1)],
    }
    claims = [
        make_claim_with_lines(patient_id, 1, 20090300 + day, provider_npi, {1: 5.0})
        for patient_id in visits
        for provider_npi, day in visits[patient_id]
    ]
    expected = [
        ("A", 2009, 1, 2, 3, 2, 2 / 3),
        ("B", 2009, 2, 1, 2, 2, 0.5),
        ("C", 2009, 9, 1, 2, 2, 0.5),
    ]
    assert_same_rows(
        report("patient_provider_attribution", carrier_claims_a=claims), expected
    )


def test_diagnoses_tied_to_the_cent_are_ranked_by_code_point(report):
    payments = [
        ("b", 9.0),
        ("B", 9.0),
        ("c", 0.1),
        ("c", 0.2),
        ("a", 0.3),
        ("d", -1.0),
        ("e", -2.0),
        (None, 99.0),
    ]
    top_diagnoses_df = report(
        "top_diagnoses_per_state",
        beneficiary_2009=[make_enrolment("A")],
        carrier_claims_a=[
            make_visit("A", 1, 20090301, amount, code=code) for code, amount in payments
        ],
        carrier_claims_b=[make_visit("X", 2, 20090301, 1.0, code="z")],
    )
    expected_ranking = [
        (1, "B", 1, 9.0),
        (2, "b", 1, 9.0),
        (3, "a", 1, 0.3),
        (4, "c", 2, 0.3),
        (5, "d", 1, -1.0),
    ]
    assert_same_rows(
        top_diagnoses_df,
        [*(("5", *row) for row in expected_ranking), (None, 1, "z", 1, 1.0)],
    )


def test_null_length_of_stay_counts_toward_payment_but_not_days(report):
    stays = [
        ("H1", "001", 100.0, 2),
        ("H1", "001", 200.0, None),
        ("H2", "001", 600.0, 6),
        ("H3", "1", 0.0, None),
    ]
    claims = [
        make_hospital_claim(
            "A",
            1,
            prvdr_num=hospital_id,
            clm_drg_cd=drg_code,
            clm_pmt_amt=payment,
            clm_utlztn_day_cnt=days,
        )
        for hospital_id, drg_code, payment, days in [
            *stays,
            ("H1", None, 9.0, 1),
            (None, "001", 9.0, 1),
        ]
    ]
    expected = [
        ("H1", 2, 300.0, 600.0, 0.5, 2, 4.0),
        ("H2", 1, 600.0, 300.0, 2.0, 6, 4.0),
        ("H3", 1, 0.0, 0.0, None, 0, 0.0),
    ]
    assert_same_rows(
        report("hospital_drg_benchmark", inpatient_claims=claims), expected
    )
