"""Tests for reading landed CSV files and the code list."""

import csv
import io
from collections import Counter
from itertools import chain, cycle, product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from claimlake.queries import deliveries
from claimlake.sources import bronze, file_tasks
from claimlake.sources.bronze import discover_files, register_csv_sources
from claimlake.sources.code_list import DELIMITER, read_code_list, store_code_list
from claimlake.sources.delimited import write_delimited
from claimlake.sources.lake import BRONZE
from claimlake.sources.manifest import CARRIER_A, INPATIENT
from tests.builders import (
    make_fetch_attempt,
    make_csv,
    get_file_stats,
    local_path,
    write_tables,
)
from tests.compare import assert_same_rows, physical_plan

EDGE_CASE_TEXTS = [
    "00845",
    "  padded ",
    " ",
    "a,b;c",
    '"',
    '"quoted"',
    'say ""twice""',
    "back\\",
    'back\\"slash',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "\n",
    "# no comment",
    "null",
    "éé\U0001f600",
    "long " * 5000,
    None,
]


def write_landing_file(lake, name: str, text: str) -> None:
    folder = local_path(lake.root) / INPATIENT.folder
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(text.encode())


def read_bronze_table(lake):
    register_csv_sources(lake, discover_files(lake))
    return lake.read(BRONZE, INPATIENT.bronze_table)


def test_columns_are_resolved_by_name_across_layouts(lake):
    write_landing_file(
        lake,
        "1.csv",
        'DESYNPUF_ID,CLM_ID,CLM_PMT_AMT,CLM_DRG_CD\nA,1,1.5,007\n\nB,2,N/A,""\nC,3.5,NaN,',
    )
    write_landing_file(
        lake,
        "2.csv",
        'clm_pmt_amt,Extra,clm_id,desynpuf_id\r\n-2,x,4,D\r\n\r\n,"y\r\nz",5,"E"\r\n1,,6,\r\n',
    )
    write_landing_file(lake, "3.csv", '﻿"CLM_ID",DESYNPUF_ID\n7\n8,F,surplus\n')
    write_landing_file(lake, "4.csv", "DESYNPUF_ID,CLM_ID")
    bronze_df = read_bronze_table(lake)
    assert bronze_df.dtypes == list(INPATIENT.columns.items())
    assert_same_rows(
        bronze_df.select("desynpuf_id", "clm_id", "clm_pmt_amt", "clm_drg_cd"),
        [
            ("A", 1, 1.5, "007"),
            ("B", 2, None, None),
            ("C", None, None, None),
            ("D", 4, -2.0, None),
            ("E", 5, None, None),
            (None, 6, 1.0, None),
            (None, 7, None, None),
            ("F", 8, None, None),
        ],
    )


def test_text_is_preserved_with_lf_and_crlf_line_endings(lake):
    rows = [{"desynpuf_id": text, "prvdr_num": text} for text in EDGE_CASE_TEXTS]
    write_landing_file(lake, "1.csv", make_csv(["DESYNPUF_ID", "PRVDR_NUM"], rows))
    write_landing_file(
        lake,
        "2.csv",
        make_csv(["DESYNPUF_ID", "PRVDR_NUM"], rows, lineterminator="\r\n"),
    )
    assert_same_rows(
        read_bronze_table(lake).select("desynpuf_id", "prvdr_num"),
        [(text, text) for text in EDGE_CASE_TEXTS] * 2,
    )


def test_large_file_is_split_across_tasks_unless_multiline(lake, set_conf):
    set_conf(
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    single_line_rows = [
        {"clm_id": number, "prvdr_num": f'a,"{number}"'} for number in range(1000)
    ]
    multiline_rows = [
        {"clm_id": -number, "prvdr_num": "one\n2,two"} for number in range(1, 400)
    ]
    write_landing_file(
        lake,
        "1.csv",
        make_csv(["CLM_ID", "PRVDR_NUM"], single_line_rows, lineterminator="\r\n"),
    )
    write_landing_file(lake, "2.csv", make_csv(["PRVDR_NUM", "CLM_ID"], multiline_rows))
    bronze_df = read_bronze_table(lake).select("clm_id", "prvdr_num")
    assert_same_rows(
        bronze_df, [tuple(row.values()) for row in single_line_rows + multiline_rows]
    )

    partitions_df = bronze_df.select(col("clm_id") < 0, spark_partition_id()).distinct()
    task_counts = Counter(is_multiline for is_multiline, _ in partitions_df.collect())
    assert task_counts[True] == 1 and task_counts[False] > 5


def test_single_line_text_is_preserved_in_splittable_files(lake):
    texts = [text for text in EDGE_CASE_TEXTS if "\n" not in (text or "")]
    rows = [{"desynpuf_id": text, "prvdr_num": text} for text in texts]
    write_landing_file(lake, "1.csv", make_csv(["DESYNPUF_ID", "PRVDR_NUM"], rows))
    write_landing_file(
        lake,
        "2.csv",
        make_csv(["DESYNPUF_ID", "PRVDR_NUM"], rows, lineterminator="\r\n") + "\r\n",
    )
    write_landing_file(
        lake,
        "3.csv",
        make_csv(
            ["PRVDR_NUM", "DESYNPUF_ID"],
            rows,
            lineterminator="\r\n",
            quoting=csv.QUOTE_ALL,
        ),
    )
    assert_same_rows(
        read_bronze_table(lake).select("desynpuf_id", "prvdr_num"),
        [(text, text) for text in texts] * 3,
    )
    assert discover_files(lake).filter("multiline").isEmpty()


@given(st.lists(st.lists(st.text('a,"\n'), min_size=1), max_size=5), st.integers(1, 9))
def test_quoted_line_break_is_detected_across_chunk_boundaries(records, chunk_size):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    content = buffer.getvalue().encode()
    layout = file_tasks.detect_csv_layout(
        content[offset : offset + chunk_size]
        for offset in range(0, len(content), chunk_size)
    )
    assert layout["multiline"] == any(
        "\n" in field for record in records for field in record
    )
    assert layout["file_size"] == len(content)


def make_csv_variants() -> list[tuple[str, list[tuple]]]:
    """Return (CSV text, expected rows) pairs per line ending style: plain, with a whitespace-only line, and multiline."""
    extra_rows_by_line = {"": [], "   ": [("   ", None)], '"C\nD",1': [("C\nD", "1")]}
    line_endings = [["\n"], ["\r\n"], ["\r"], ["\n", *["\r\n"] * 9], ["\r\n", "\n"]]
    cases = [*product(extra_rows_by_line, line_endings), ("", ["\r", "\r\n", "\n"])]
    lines_per_file = (
        zip(["DESYNPUF_ID,CLM_DRG_CD", "A,0389", extra_line, "", "B,"], cycle(endings))
        for extra_line, endings in cases
    )
    expected_per_file = (
        [("A", "0389"), ("B", None), *extra_rows_by_line[extra_line]]
        for extra_line, _ in cases
    )
    return [
        ("".join(chain(*lines)), expected)
        for lines, expected in zip(lines_per_file, expected_per_file)
    ]


LARGE_MULTILINE_CSV = "CLM_ID,PRVDR_NUM\n" + '1,"two\nlines"\n' * 50


@pytest.mark.parametrize(
    "neighbour",
    ["", LARGE_MULTILINE_CSV],
    ids=["alone", "beside a larger multi-line file"],
)
def test_whitespace_only_line_counts_as_record_regardless_of_other_files(
    spark, tmp_path, neighbour
):
    files = ["DESYNPUF_ID,CLM_ID\nA,1\r\n   \r\nB,2\r\n", *filter(None, [neighbour])]
    folder = write_tables(
        tmp_path,
        source_archives=[
            make_fetch_attempt(n, INPATIENT, text, n) for n, text in enumerate(files)
        ],
    )
    status_df = deliveries.source_manifest_status(spark, folder).filter(
        "landed_archive_id = 0"
    )
    inferred_schema_df = deliveries.bronze_schema_autodetect(spark, folder).filter(
        "archive_id = 0"
    )
    assert status_df.first().data_rows == 3
    assert_same_rows(
        inferred_schema_df.select("inferred_type", "value_count"),
        [("string", 3), ("bigint", 2)],
    )


@pytest.mark.parametrize("as_if_very_many", [False, True])
def test_parsed_rows_are_independent_of_line_endings(
    lake, monkeypatch, set_conf, as_if_very_many
):
    if as_if_very_many:
        set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        monkeypatch.setattr(bronze, "MOST_BROADCAST_FILES", 0)
        monkeypatch.setattr(bronze, "MOST_LISTED_SIZES", 2)
        write_landing_file(lake, "large.csv", LARGE_MULTILINE_CSV)
    for number, (text, _) in enumerate(make_csv_variants()):
        write_landing_file(lake, f"{number}.csv", text)
    bronze_df = (
        read_bronze_table(lake)
        .filter("clm_id IS NULL")
        .select("desynpuf_id", "clm_drg_cd")
    )
    assert_same_rows(
        bronze_df, [row for _, rows in make_csv_variants() for row in rows]
    )
    assert ("Broadcast" in physical_plan(bronze_df)) != as_if_very_many


@given(st.text('a, "\r\n').map(str.encode), st.integers(1, 5))
def test_layout_detection_is_independent_of_chunk_size(content, chunk_size):
    chunks = (
        content[offset : offset + chunk_size]
        for offset in range(0, len(content), chunk_size)
    )
    assert file_tasks.detect_csv_layout(chunks) == file_tasks.detect_csv_layout(
        iter([content])
    )


def test_only_finite_decimal_numbers_are_parsed_as_amounts(lake):
    amounts = {
        "12F": None,
        "3d": None,
        "0x1p3": None,
        "1e999": None,
        "inf": None,
        " -1.5 ": -1.5,
        "1.2E3": 1200.0,
    }
    write_landing_file(
        lake,
        "1.csv",
        "PRVDR_NUM,CLM_PMT_AMT\n" + "".join(f"{text},{text}\n" for text in amounts),
    )
    assert_same_rows(
        read_bronze_table(lake).select("prvdr_num", "clm_pmt_amt"), amounts.items()
    )


def test_unreadable_header_is_reported(lake, caplog):
    write_landing_file(lake, "1.csv", "NAME," * 300_000 + "CLM_ID\n1\n")
    write_landing_file(lake, "2.csv", "\n" * 1_100_000 + "CLM_ID\n2\n")
    read_bronze_table(lake)
    files_df = lake.read(BRONZE, bronze.FILES_TABLE).select(
        "file_name", "column_names", "fault"
    )
    assert_same_rows(
        files_df, [("1.csv", [], "unreadable_header"), ("2.csv", ["CLM_ID"], None)]
    )
    assert "unreadable_header" in caplog.text and "1.csv" in caplog.text


def test_registration_preserves_externally_created_tables_and_views(spark, lake):
    write_landing_file(lake, "1.csv", "CLM_ID\n1\n")
    table, view = (
        lake.name(BRONZE, source.bronze_table) for source in (INPATIENT, CARRIER_A)
    )
    spark.sql(f"CREATE SCHEMA {lake.schemas.bronze}")
    spark.sql(
        f"CREATE TABLE {table} (line string) USING text LOCATION '{lake.root}/{INPATIENT.folder}'"
    )
    spark.sql(f"CREATE VIEW {view} AS SELECT 'theirs' AS owner")
    assert_same_rows(read_bronze_table(lake), [("CLM_ID",), ("1",)])
    assert_same_rows(spark.table(view), [("theirs",)])


def test_registration_adds_extra_columns_and_table_description(spark, lake):
    write_landing_file(lake, "1.csv", "CLM_ID,Ward\n1,007\n")
    write_landing_file(lake, "2.csv", "CLM_ID\n2\n")
    register_csv_sources(lake, discover_files(lake), extra_columns=["WARD"])
    assert_same_rows(
        lake.read(BRONZE, INPATIENT.bronze_table).select("clm_id", "ward"),
        [(1, "007"), (2, None)],
    )
    assert spark.catalog.getTable(
        lake.name(BRONZE, INPATIENT.bronze_table)
    ).description.startswith("Hospital claims")


def test_reregistration_includes_new_wider_files_without_modifying_sources(lake):
    write_landing_file(lake, "1.csv", "CLM_ID\n1\n")
    assert_same_rows(read_bronze_table(lake).select("clm_id"), [(1,)])
    write_landing_file(lake, "2.csv", "A,B,C,CLM_ID\n,,,2\n")
    write_landing_file(lake, ".3.csv.pending", "CLM_ID\n3\n")
    stats_before = get_file_stats(lake.root, "*.csv")
    assert_same_rows(read_bronze_table(lake).select("clm_id"), [(1,), (2,)])
    assert get_file_stats(lake.root, "*.csv") == stats_before


def test_code_list_round_trips_through_delimited_text(spark, tmp_path):
    rows = [(text, text) for text in EDGE_CASE_TEXTS] * 2 + [
        ("icd9_code", "description"),
        ("1", None),
        (None, "a\r"),
    ]
    codes_df = spark.createDataFrame(
        [*rows, ("", "")], "icd9_code string, description string"
    )
    write_delimited(codes_df, str(tmp_path / "codes"), DELIMITER)
    assert_same_rows(
        read_code_list(spark, str(tmp_path / "codes")), [*rows, (None, None)]
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reload_overwrites_stored_code_list(spark, lake, tmp_path, line_end):
    store_code_list(
        lake,
        spark.createDataFrame([("old", "Old")], "icd9_code string, description string"),
    )
    path = tmp_path / "codes.txt"
    path.write_bytes(
        line_end.join(
            ["icd9_code;description", '0010;"Cholera; classic"', "0011;El Tor", ""]
        ).encode()
    )
    stored_df = store_code_list(lake, read_code_list(spark, str(path)))
    assert_same_rows(stored_df, [("0010", "Cholera; classic"), ("0011", "El Tor")])
