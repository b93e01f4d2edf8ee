"""Test the predictive models for holdout accuracy, data leakage and robustness to edge-case input."""

import math
from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest

from claimlake.functions import as_yyyymmdd, months
from claimlake.learning.forecast import forecast_damped_trend
from claimlake.queries import predictions
from claimlake.queries.catalog import load_duckdb_sql, discover_queries
from claimlake.sources.manifest import CLAIM_SOURCES, SOURCES
from tests.builders import (
    make_enrolment,
    make_hospital_claim,
    make_physician_claim,
    read_rows,
    write_tables,
)
from tests.compare import assert_same_rows, connect, to_tuples, run_sql


def load_model_df(tables_dir: str, name: str) -> pd.DataFrame:
    with connect(tables_dir) as connection:
        return connection.sql(load_duckdb_sql(name)).df()


def read_raw_tables(tables_dir: str) -> dict[str, list[dict]]:
    return {
        table: read_rows(tables_dir, table)
        for table in ("icd9_codes", *(source.table for source in SOURCES))
    }


def without_claims_after(
    raw_tables: dict[str, list[dict]], cutoff_date: int, sources=CLAIM_SOURCES
) -> dict[str, list[dict]]:
    return raw_tables | {
        source.table: [
            row
            for row in raw_tables[source.table]
            if (row["clm_from_dt"] or 0) <= cutoff_date
        ]
        for source in sources
    }


@pytest.mark.parametrize("name", discover_queries(predictions))
def test_model_output_is_finite_on_edge_cases_and_empty_on_empty_input(
    spark, odd_tables, empty_tables, name
):
    model = discover_queries(predictions)[name]
    result_df = model(spark, odd_tables)
    empty_df = model(spark, empty_tables)
    double_columns = [
        column
        for column, dtype in result_df.dtypes
        if dtype == "double" and column != "actual_payment"
    ]
    rows = to_tuples(result_df.select(double_columns))
    assert rows and all(
        value is not None and math.isfinite(value) for row in rows for value in row
    )
    assert empty_df.dtypes == result_df.dtypes and empty_df.isEmpty()


def test_next_year_cost_ranks_members_and_has_the_right_scale(spark, large_tables):
    result_pdf = (
        predictions.next_year_cost_model(spark, large_tables)
        .toPandas()
        .set_index("patient_id")
        .sort_index()
    )
    payments_pdf = load_model_df(large_tables, "member_years").pivot(
        index="patient_id", columns="year", values="total_payment"
    )
    payments_pdf = payments_pdf.dropna(subset=2009)
    assert list(result_pdf.index) == list(payments_pdf.index)
    np.testing.assert_allclose(result_pdf.actual_payment, payments_pdf[2010], atol=1e-6)
    assert result_pdf.dropna().rank().corr().iloc[0, 1] >= 0.4
    assert result_pdf.predicted_payment.min() >= 0
    assert (
        0.5
        <= result_pdf.predicted_payment.mean()
        / payments_pdf.dropna(subset=2008)[2009].mean()
        <= 2
    )


def test_next_year_cost_ranking_is_robust_to_an_outlier(spark, sample_tables, tmp_path):
    raw_tables = read_raw_tables(sample_tables)
    for year in (2008, 2009):
        raw_tables[f"beneficiary_{year}"].append(make_enrolment("COSTLY"))
    raw_tables["inpatient_claims"].append(
        make_hospital_claim("COSTLY", 1, 20090601, clm_pmt_amt=3e6)
    )
    baseline_ranks, ranks_with_outlier = (
        predictions.next_year_cost_model(spark, tables_dir)
        .toPandas()
        .set_index("patient_id")
        .predicted_payment.rank()
        for tables_dir in (sample_tables, write_tables(tmp_path, **raw_tables))
    )
    assert baseline_ranks.corr(ranks_with_outlier) > 0.98


def test_next_year_cost_has_no_leakage_from_target_year(spark, odd_tables, tmp_path):
    truncated_dir = write_tables(
        tmp_path,
        **without_claims_after(read_raw_tables(odd_tables), 20091231)
        | {"beneficiary_2010": []},
    )
    full_df, truncated_df = (
        predictions.next_year_cost_model(spark, tables_dir)
        for tables_dir in (odd_tables, truncated_dir)
    )
    assert_same_rows(
        full_df.drop("actual_payment"), truncated_df.drop("actual_payment")
    )


def test_readmission_risk_meets_auc_threshold_and_is_calibrated(spark, large_tables):
    result_df = predictions.readmission_risk_model(spark, large_tables)
    labels_sql = f"""
        SELECT patient_id, stay_start, stay_end, coalesce(days_to_next <= 30, false)
        FROM ({load_duckdb_sql("inpatient_stays")}) WHERE stay_end BETWEEN DATE '2010-01-01' AND DATE '2010-12-01'
    """
    assert_same_rows(result_df.drop("risk"), run_sql(large_tables, labels_sql))
    result_pdf = result_df.toPandas()
    num_positives = result_pdf.readmitted.sum()
    num_negatives = (~result_pdf.readmitted).sum()
    roc_auc = (
        result_pdf.risk.rank()[result_pdf.readmitted].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert roc_auc >= 0.62
    assert (
        result_pdf.risk.between(0, 1).all()
        and abs(result_pdf.risk.mean() - result_pdf.readmitted.mean()) <= 0.1
    )


def test_readmission_risk_has_no_leakage_from_post_discharge_data(
    spark, sample_tables, tmp_path
):
    physician_sources = [
        source for source in CLAIM_SOURCES if source.file_type == "carrier"
    ]
    truncated_tables = without_claims_after(
        read_raw_tables(sample_tables), 20100630, physician_sources
    ) | {"beneficiary_2010": []}
    truncated_tables["inpatient_claims"] = [
        row
        for row in truncated_tables["inpatient_claims"]
        if not starts_after(row, 20100630)
    ]
    full_df, truncated_df = (
        predictions.readmission_risk_model(spark, tables_dir)
        .where("stay_end <= '2010-06-30'")
        .drop("readmitted")
        for tables_dir in (sample_tables, write_tables(tmp_path, **truncated_tables))
    )
    assert_same_rows(full_df, truncated_df)


def starts_after(claim: dict, cutoff_date: int) -> bool:
    return min(claim["clm_from_dt"] or 0, claim["clm_admsn_dt"] or 0) > cutoff_date


def test_predicted_claim_payments_beat_median_baseline(spark, large_tables):
    result_pdf = predictions.inpatient_payment_model(spark, large_tables).toPandas()
    claims_pdf = load_model_df(large_tables, "stg_inpatient")
    year = claims_pdf.claims_start_date.dt.year
    median = claims_pdf.payment_amt[year.isin([2008, 2009])].median()
    assert sorted(result_pdf.claim_id) == sorted(claims_pdf.claim_id[year == 2010])
    model_mae, baseline_mae = (
        (result_pdf.payment_amt - predicted).abs().mean()
        for predicted in (result_pdf.predicted_payment, median)
    )
    assert model_mae <= 0.85 * baseline_mae


def test_predicted_claim_payments_have_no_leakage_from_holdout_amounts(
    spark, odd_tables, tmp_path
):
    claims = read_rows(odd_tables, "inpatient_claims")
    amount_columns = [
        column for column in claims[0] if column.endswith(("_amt", "_am"))
    ]
    masked_claims = [
        (
            row | dict.fromkeys(amount_columns, 77.0)
            if (row["clm_from_dt"] or 0) > 20091231
            else row
        )
        for row in claims
    ]
    original_df, masked_df = (
        predictions.inpatient_payment_model(spark, tables_dir).drop("payment_amt")
        for tables_dir in (
            odd_tables,
            write_tables(tmp_path, inpatient_claims=masked_claims),
        )
    )
    assert_same_rows(original_df, masked_df)


def test_segments_are_compact_and_assign_members_to_nearest_centroid(
    spark, sample_tables
):
    members_pdf = load_model_df(sample_tables, "member_years").dropna(subset="age")
    result_pdf = members_pdf.merge(
        predictions.patient_segments(spark, sample_tables).toPandas(),
        how="outer",
        validate="1:1",
    )
    log_utilisation = np.log1p(
        result_pdf[["inpatient_count", "carrier_count", "total_payment"]].clip(lower=0)
    )
    features = (
        result_pdf[["age", "condition_count"]].join(log_utilisation).astype(float)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(result_pdf.segment_id).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert (
        list(centroids.index) == list(range(6))
        and centroids.total_payment.is_monotonic_increasing
    )
    np.testing.assert_allclose(
        result_pdf.centre_distance,
        distances[result_pdf.index, result_pdf.segment_id],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == result_pdf.segment_id).mean() >= 0.95
    assert (result_pdf.centre_distance**2).sum() <= 0.45 * (
        features**2
    ).to_numpy().sum()


def test_cost_forecast_beats_mean_baseline(spark, large_tables):
    result_df = predictions.patient_cost_forecast(spark, large_tables)
    expected_sql = f"""
        SELECT state_code, month, coalesce(sum(total_patient_cost) FILTER (claim_month = month), 0),
               sum(total_patient_cost) FILTER (claim_month < DATE '2010-07-01') / 30 AS baseline
        FROM (
            SELECT *, date_trunc('month', claims_start_date) AS claim_month,
                   make_date(2010, unnest(range(7, 13)), 1) AS month
            FROM ({load_duckdb_sql("fct_medical_claims")}))
        GROUP BY ALL HAVING baseline IS NOT NULL
    """
    assert_same_rows(
        result_df.drop("forecast_cost"), run_sql(large_tables, expected_sql)
    )
    result_pdf = result_df.toPandas()
    assert result_pdf.forecast_cost.min() >= 0
    assert (result_pdf.actual_cost - result_pdf.forecast_cost).abs().sum() < (
        result_pdf.actual_cost - result_pdf.baseline_cost
    ).abs().sum()


def test_cost_forecast_has_no_leakage_from_forecast_horizon(
    spark, odd_tables, tmp_path
):
    truncated_dir = write_tables(
        tmp_path, **without_claims_after(read_raw_tables(odd_tables), 20100630)
    )
    full_df, truncated_df = (
        predictions.patient_cost_forecast(spark, tables_dir)
        for tables_dir in (odd_tables, truncated_dir)
    )
    assert_same_rows(full_df.drop("actual_cost"), truncated_df.drop("actual_cost"))


def test_cost_forecast_does_not_propagate_a_spike_to_other_states(spark, tmp_path):
    def make_claim(state: int, month: date, cost: float = 100.0) -> dict:
        return make_physician_claim(
            f"P{state}", 1, as_yyyymmdd(month), line_coinsrnc_amt_1=cost
        )

    baseline_claims = [
        make_claim(state, month)
        for state in range(20)
        for month in months(date(2008, 1, 1), date(2010, 12, 1))
    ]
    members = [make_enrolment(f"P{state}", sp_state_code=state) for state in range(20)]
    spike_claim = make_claim(0, date(2010, 6, 1), cost=30_000.0)
    tables_dir = write_tables(
        tmp_path,
        beneficiary_2008=members,
        carrier_claims_a=[*baseline_claims, spike_claim],
    )
    forecasts = (
        predictions.patient_cost_forecast(spark, tables_dir).toPandas().forecast_cost
    )
    assert forecasts.tolist() == pytest.approx([100.0] * 120, rel=0.03)


def test_damped_trend_forecasts_constant_and_linear_series():
    assert forecast_damped_trend([5.0] * 12, 2) == [5.0, 5.0]
    assert forecast_damped_trend(
        [100.0 - month for month in range(30)], 3
    ) == pytest.approx([70, 69, 68], abs=0.3)


def test_injected_billing_anomalies_rank_highest_for_audit(spark, tmp_path):
    # Inject a different synthetic overbilling pattern for each of providers 1 to 5.
    rng = Random(4)
    carrier_claims = []
    inpatient_claims = []
    for npi in range(1, 201):
        for visit in range(28):
            procedure = "rare" if npi == 2 else rng.choice("ABCDEF")
            charge = round(rng.uniform(40, 60) * (5 if npi == 1 else 1), 2)
            service = {
                "prf_physn_npi_1": npi,
                "hcpcs_cd_1": procedure,
                "line_alowd_chrg_amt_1": charge,
            }
            patient_id = f"P{rng.randrange(3 if npi == 3 else 500)}"
            for _ in range(2 if npi == 4 and visit % 3 == 0 else 1):
                carrier_claims.append(
                    make_physician_claim(
                        patient_id, len(carrier_claims), 20090101 + visit, **service
                    )
                )
            payment = round(rng.uniform(4000, 6000) * (5 if npi == 5 else 1), 2)
            inpatient_claims.append(
                make_hospital_claim(
                    patient_id,
                    len(inpatient_claims),
                    at_physn_npi=npi,
                    clm_drg_cd="001",
                    clm_pmt_amt=payment,
                )
            )
    tables_dir = write_tables(
        tmp_path, carrier_claims_a=carrier_claims, inpatient_claims=inpatient_claims
    )

    ranked_providers = (
        predictions.provider_billing_anomalies(spark, tables_dir)
        .orderBy("audit_rank")
        .collect()
    )
    assert [row.audit_rank for row in ranked_providers] == list(range(1, 201))
    assert {row.provider_npi: row.main_signal for row in ranked_providers[:5]} == {
        1: "charges",
        2: "procedure_mix",
        3: "services_per_patient",
        4: "repeat_billing",
        5: "hospital_payments",
    }
