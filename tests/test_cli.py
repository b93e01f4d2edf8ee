import re
from pathlib import Path

import pytest

from claimlake.cli import main
from claimlake.quality.quarantine import validated_table
from claimlake.queries.catalog import all_queries, load_duckdb_sql
from claimlake.sources.lake import GOLD, LAYERS
from claimlake.sources.manifest import INPATIENT
from claimlake.sources.published import PublishedTable
from tests.builders import (
    append_parquet_file,
    make_hospital_claim,
    make_complete_sample,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture
def in_lake(lake) -> list[str]:
    return [
        f"--lake={lake.root}",
        *(f"--{layer}-schema={lake.schemas.of(layer)}" for layer in LAYERS),
    ]


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in lines] == list(all_queries())


def test_every_query_is_documented():
    documented = re.findall(
        r"^\| `(\w+)` \|",
        (Path(__file__).parents[1] / "QUERIES.md").read_text(),
        re.MULTILINE,
    )
    assert documented == list(all_queries())


def test_elt_loads_delimited_code_list_and_exits_nonzero_on_test_failure(
    lake, in_lake, tmp_path
):
    duplicate_claims = [make_hospital_claim("A", 1, icd9_dgns_cd_1="0389")] * 2
    source = write_tables(
        tmp_path,
        source_archives=make_complete_sample(1, inpatient_claims=duplicate_claims),
    )
    (tmp_path / "codes.csv").write_text("icd9_code;description\n0389;Sepsis\n")
    assert (
        main(
            [
                "elt",
                f"--source={source}",
                *in_lake,
                f"--code-list={source}/codes.csv",
                "--fail-on-tests",
            ]
        )
        == 1
    )
    assert_same_rows(
        lake.read(GOLD, "fct_medical_claims").select("primary_diagnosis_description"),
        [("Sepsis",)] * 2,
    )


def test_build_backfill_and_report(spark, in_lake, tmp_path):
    source = write_tables(
        tmp_path,
        inpatient_claims=[make_hospital_claim("A", 1, 20090105, clm_pmt_amt=1.0)],
    )
    assert main(["build", f"--source={source}", *in_lake, "--fail-on-tests"]) == 0

    late_claims = [
        make_hospital_claim("A", 2, 20090106, clm_pmt_amt=2.0),
        make_hospital_claim("A", 3, 20090206, clm_pmt_amt=4.0),
    ]
    append_parquet_file(source, "inpatient_claims", late_claims)
    assert (
        main(
            [
                "backfill",
                f"--source={source}",
                *in_lake,
                "--first=2009-01-01",
                "--last=2009-01-31",
            ]
        )
        == 0
    )

    assert (
        main(
            [
                "report",
                "spend_by_state",
                *in_lake,
                "--first=2009-01-01",
                f"--output={source}/report",
            ]
        )
        == 0
    )
    assert_same_rows(spark.read.parquet(f"{source}/report"), [(None, 2, 3.0)])


def test_query_writes_result_to_output_path(spark, odd_tables, tmp_path):
    assert (
        main(
            ["query", "payer_mix", f"--source={odd_tables}", f"--output={tmp_path}/mix"]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/mix"), odd_tables, load_duckdb_sql("payer_mix")
    )


def test_stream_writes_table_to_target_path(spark, odd_tables, tmp_path):
    assert (
        main(
            [
                "stream",
                "stream_monthly_state_spend",
                f"--source={odd_tables}",
                f"--target={tmp_path}",
            ]
        )
        == 0
    )
    assert_matches_sql(
        PublishedTable(spark, str(tmp_path)).read(),
        odd_tables,
        load_duckdb_sql("stream_monthly_state_spend"),
    )


def test_quarantine_is_idempotent(spark, tmp_path):
    source = write_tables(
        tmp_path,
        inpatient_claims=[make_hospital_claim("A", 1), make_hospital_claim(None, 2)],
    )
    for _ in range(2):
        assert (
            main(["quarantine", f"--source={source}", f"--target={source}/validated"])
            == 0
        )
    validated_df = validated_table(spark, INPATIENT, f"{source}/validated").read()
    assert_same_rows(
        validated_df.select("clm_id", "verdict"), [(1, "accepted"), (2, "quarantined")]
    )


def test_invalid_path_reports_error_without_traceback(in_lake, capsys):
    assert main(["report", "spend_by_state", *in_lake]) == 2
    assert capsys.readouterr().err.startswith("claimlake: No marts have been built")


def test_publish_and_catalog(spark, lake, in_lake, tmp_path):
    claims = [make_hospital_claim(f"P{i}", i, at_physn_npi=7) for i in range(11)]
    common_args = [
        f"--source={write_tables(tmp_path, inpatient_claims=claims)}",
        *in_lake,
    ]
    # Dummy secret used only in this test.
    (tmp_path / "secret").write_text("made-up\n")
    assert main(["build", *common_args]) == 0
    assert main(["publish", "research_claims_extract", *common_args]) == 2
    for name in (
        "research_claims_extract",
        "claim_provider_bridge",
        "claim_provider_bridge",
    ):
        assert (
            main(["publish", name, *common_args, f"--secret-file={tmp_path}/secret"])
            == 0
        )
        assert lake.read(GOLD, name).count() == 11 and lake.description(GOLD, name)
    assert main(["catalog", *common_args, f"--output={tmp_path}/catalog"]) == 0
    assert spark.read.parquet(f"{tmp_path}/catalog").count() == 18
