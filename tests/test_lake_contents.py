"""Test lake catalog metadata and profiling of undeclared columns. All input files are synthetic."""

import re
from collections import defaultdict

from claimlake.plans import build, lineage
from claimlake.quality.undeclared import profile_undeclared_columns
from claimlake.queries.deliveries import bronze_undeclared_columns
from claimlake.sources.bronze import (
    list_landed_files,
    register_csv_sources,
    register_parquet_sources,
)
from claimlake.sources.code_list import store_code_list
from claimlake.sources.lake import BRONZE, SILVER
from claimlake.sources.landing import land_archives
from claimlake.sources.manifest import BENEFICIARY_SOURCES, INPATIENT, SOURCES
from claimlake.sources.raw import BronzeTables
from claimlake.sources.tables import ARCHIVES, DIAGNOSIS_CODES, read_table
from tests import brute_force
from tests.builders import make_fetch_attempt, read_rows, write_tables
from tests.compare import assert_same_rows


def test_undeclared_column_profile_matches_archives(spark, tables):
    patients_by_value = defaultdict(list)
    files = [
        (file.source, file.records)
        for file in brute_force.get_landed_files(tables)
        if file.records
    ]
    for source, (header, *records) in files:
        observed_columns = {
            name.lower()
            for file_source, (names, *_) in files
            if file_source == source
            for name in names
        }
        for fields in records:
            row = dict(reversed(list(zip(map(str.lower, header), fields))))
            for name in observed_columns - {"", *source.columns} or [None]:
                patients_by_value[
                    source.file_type, source.file_year, name, row.get(name) or None
                ].append(row.get("desynpuf_id"))
    expected = [
        (*key, len(ids), len(set(filter(None, ids))))
        for key, ids in patients_by_value.items()
    ]
    assert_same_rows(bronze_undeclared_columns(spark, tables), expected)


def test_undeclared_columns_with_any_name_are_selectable_but_not_staged(
    spark, lake, tmp_path
):
    source = BENEFICIARY_SOURCES[0]
    special_char_column = "it's a.`b` \\ ${env:home} é"
    header = f"DESYNPUF_ID,File_Year,,FILE_YEAR,{special_char_column.upper()}"
    archives = [
        make_fetch_attempt(
            1, source, f'{header}\r\nA, x ,1,2,""\r\nA, x ,1,2,"a,b"\r\n'
        ),
        make_fetch_attempt(
            2, source, 'reader,desynpuf_id\n"two\nlines",B\n\n', sample=2
        ),
        make_fetch_attempt(3, INPATIENT, "CLM_ID\n7\n"),
    ]
    receipts = land_archives(
        lake,
        read_table(spark, write_tables(tmp_path, source_archives=archives), ARCHIVES),
    )
    register_csv_sources(lake, list_landed_files(receipts), all_columns=True)
    expected = [
        ("file_year", " x ", 2, 1),
        ("file_year", None, 1, 1),
        (special_char_column, "a,b", 1, 1),
        (special_char_column, None, 2, 2),
        ("reader", "two\nlines", 1, 1),
        ("reader", None, 2, 1),
        (None, None, 1, 0),
    ]
    assert_same_rows(
        profile_undeclared_columns(lake).drop("file_type", "file_year"), expected
    )
    raw_df = lake.read(BRONZE, source.bronze_table)
    assert_same_rows(
        raw_df.select("desynpuf_id", "file_year"),
        [("A", " x "), ("A", " x "), ("B", None)],
    )

    build.create_staging_views(lake)
    staged_df = lake.read(SILVER, "stg_beneficiaries")
    assert_same_rows(
        staged_df.select("patient_id", "snapshot_year"), [("A", "2008"), ("B", "2008")]
    )
    assert BronzeTables(lake).rows(BENEFICIARY_SOURCES, labelled=False).columns == list(
        source.columns
    )


def test_catalog_describes_every_object_and_is_unchanged_after_rebuild(
    spark, lake, odd_tables
):
    register_parquet_sources(lake, odd_tables)
    store_code_list(lake, read_table(spark, odd_tables, DIAGNOSIS_CODES))
    build.build_models(lake)
    catalog = {row.object_name: row for row in lineage.list_objects(lake).collect()}

    assert len({row.description for row in catalog.values()}) == len(catalog) == 18
    assert all(
        row.description and "/" not in row.description for row in catalog.values()
    )
    assert (
        catalog[build.FACT].description == "The primary fact table for claims analysis."
    )
    assert (
        catalog[build.FACT].parents
        == "icd9_codes|stg_beneficiaries|stg_carrier|stg_inpatient"
    )
    assert (
        catalog["dim_date"][1:3] == ("mart", 1095)
        and catalog["dim_date"].parents is None
    )
    assert catalog[DIAGNOSIS_CODES][1:3] == (
        "seed",
        len(read_rows(odd_tables, DIAGNOSIS_CODES)),
    )
    for source in SOURCES:
        assert catalog[source.bronze_table][1:3] == (
            "source",
            len(read_rows(odd_tables, source.table)),
        )
    for view in build.VIEWS:
        view_ddl = spark.sql(f"SHOW CREATE TABLE {lake.name(SILVER, view)}").first()[0]
        assert catalog[view].parents.split("|") == sorted(
            set(re.findall(r"`\.`(\w+)`", view_ddl)) - {view}
        )

    build.build_models(lake)
    assert_same_rows(lineage.list_objects(lake), catalog.values())
