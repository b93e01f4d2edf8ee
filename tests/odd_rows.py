"""Generate small edge-case tables with nulls, invalid dates, duplicates, ties, near-duplicate strings and hot keys.

All data is synthetic, including the corrupt archives.
"""

import csv
from datetime import date, timedelta
from random import Random

from claimlake.functions import as_yyyymmdd
from claimlake.sources.manifest import (
    BENEFICIARY_SOURCES,
    CARRIER_A,
    CARRIER_B,
    INPATIENT,
    SOURCES,
    Source,
)
from tests.builders import (
    make_fetch_attempt,
    make_csv,
    make_source_csv,
    make_complete_sample,
    make_zip,
)

PATIENT_IDS = (
    ["HOT"] * 12
    + [f"P{number:02}" for number in range(20)]
    + ["p01", " P01", "", "Pé", "Pé", None]
)
CODES = ["0389"] * 6 + [
    "389",
    "4019",
    "401.9",
    "V58",
    "v58",
    " V58",
    "E8",
    "Ａ",
    "\U0001f600",
    'a,"b"\\',
    "",
    None,
]
BAD_DATES = [
    0,
    -20090101,
    200907,
    20090230,
    20091301,
    20090100,
    99999999,
    120090101,
    None,
]
EDGE_DATES = [
    20071231,
    20080101,
    20080229,
    20081231,
    20090101,
    20101201,
    20101230,
    20101231,
    20110101,
    20110105,
]
AMOUNTS = [
    None,
    0.0,
    0.1,
    0.2,
    0.07,
    19.99,
    19.99,
    250.0,
    1234.56,
    -0.3,
    -10000.0,
    -10000.01,
]

CODE_LIST = [
    ("0389", "Sepsis"),
    ("4019", "Hypertension"),
    ("4019", "Hypertension"),
    ("V58", 'Aftercare; "other"\nkinds'),
    ("V58", None),
    ("E8.", None),
    ("e8", " Accident "),
    (None, "Code missing"),
    (None, None),
]


def _random_value(rng: Random, column: str, data_type: str, base_date: date) -> object:
    if column == "desynpuf_id":
        return rng.choice(PATIENT_IDS)
    if column == "clm_id":
        return rng.choice([7, None, *(rng.randrange(300) for _ in range(6))])
    if column == "bene_birth_dt":
        return rng.choice(
            [19301231, 19350101, 19440229, 19520704, 20291231, 18300101, 19300230, None]
        )
    if column == "bene_death_dt":
        return rng.choice([None, None, None, None, 0, as_yyyymmdd(base_date)])
    if column.endswith("_dt"):
        valid_date = as_yyyymmdd(
            base_date + timedelta(days=rng.choice([0, 0, 1, 3, 14, 30]))
        )
        return rng.choice(
            [valid_date] * 8 + [rng.choice(BAD_DATES), rng.choice(EDGE_DATES)]
        )
    if "npi" in column:
        return rng.choice(
            [
                None,
                9000000001,
                9000000001,
                *(9000000000 + rng.randrange(25) for _ in range(3)),
            ]
        )
    if column.startswith("sp_"):
        return rng.choice([1, 2, 2, 10, None])
    return rng.choice(
        {"string": CODES, "double": AMOUNTS}.get(
            data_type, [1, 1, 2, 2, 0, 12, 13, -1, None]
        )
    )


def generate_raw_rows(rng: Random, source: Source, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        base_date = date(2008, 1, 1) + timedelta(days=15 * rng.randrange(73))
        row = {
            column: _random_value(rng, column, data_type, base_date)
            for column, data_type in source.columns.items()
        }
        if source.file_type == "carrier":
            empty_line_suffixes = tuple(
                f"_{line}" for line in range(1, 6) if rng.random() < 0.15 * line
            )
            row |= {
                column: None for column in row if column.endswith(empty_line_suffixes)
            }
        rows.append(row)
    return rows + rng.choices(rows, k=count // 5)


def generate_archives(rng: Random) -> list[dict]:
    def make_rows(source: Source) -> list[dict]:
        return generate_raw_rows(rng, source, 15)

    def make_rows_with_invalid_numbers(source: Source) -> list[dict]:
        numeric_columns = [
            column
            for column, data_type in source.columns.items()
            if data_type != "string"
        ]
        return [row | {rng.choice(numeric_columns): "N/A"} for row in make_rows(source)]

    csv_variants = [
        lambda source: make_source_csv(source, make_rows(source), lineterminator="\r\n")
        + "\r\n",
        lambda source: make_source_csv(
            source, make_rows(source), quoting=csv.QUOTE_ALL, lineterminator="\r\n"
        ),
        lambda source: make_source_csv(
            source, make_rows_with_invalid_numbers(source)
        ).removesuffix("\n"),
        lambda source: make_source_csv(source) + "\n",
        lambda source: make_csv(
            list(reversed(source.columns)), make_rows(source), lineterminator="\r\n"
        ),
        lambda source: make_csv(
            ["Note", *source.columns][:-1],
            [row | {"note": "a\nb"} for row in make_rows(source)],
        ),
    ]
    attempts = [
        make_fetch_attempt(
            sample * 100 + i,
            source,
            csv_variants[(sample + i) % len(csv_variants)](source),
            sample,
        )
        for sample in range(len(csv_variants))
        for i, source in enumerate(SOURCES)
    ]
    valid_csv = make_source_csv(INPATIENT, make_rows(INPATIENT))
    multi_file_zip = make_zip(
        {
            "readme.txt": "hello",
            "z/claims.csv": valid_csv,
            "a.csv": make_source_csv(INPATIENT),
        }
    )
    attempts += [
        *make_complete_sample(7, inpatient_claims=make_rows(INPATIENT))[:-1],
        make_fetch_attempt(900, INPATIENT, multi_file_zip, sample=1, minute=-5),
        make_fetch_attempt(901, INPATIENT, valid_csv, sample=1, minute=9),
        make_fetch_attempt(
            902, INPATIENT, valid_csv, sample=2, minute=-9, http_status=503
        ),
        make_fetch_attempt(
            903, INPATIENT, make_zip({"data.csv": valid_csv})[:-30], sample=2, minute=-8
        ),
        make_fetch_attempt(904, CARRIER_B, b"<html>Not here</html>", sample=7),
        make_fetch_attempt(905, CARRIER_B, None, sample=7),
        make_fetch_attempt(906, CARRIER_B, make_zip({"DATA.CSV": valid_csv}), sample=7),
        make_fetch_attempt(907, INPATIENT, valid_csv, sample=8, file_type="Inpatient"),
    ]
    rng.shuffle(attempts)
    return attempts


def generate_tables(seed: int = 11) -> dict[str, list[dict]]:
    rng = Random(seed)
    tables = {
        source.table: generate_raw_rows(rng, source, 25)
        for source in BENEFICIARY_SOURCES
    }
    tables[INPATIENT.table] = generate_raw_rows(rng, INPATIENT, 150)
    tables[CARRIER_A.table] = generate_raw_rows(rng, CARRIER_A, 500)
    duplicate_claims = rng.sample(tables[CARRIER_A.table], 40)
    rebilled_claims = [
        row | {"clm_id": 1000 + i} for i, row in enumerate(duplicate_claims)
    ]
    tables[CARRIER_A.table] += rebilled_claims[:10]
    tables[CARRIER_B.table] = (
        generate_raw_rows(rng, CARRIER_B, 300) + duplicate_claims + rebilled_claims
    )
    tables["icd9_codes"] = [
        {"icd9_code": code, "description": description}
        for code, description in CODE_LIST
    ]
    tables["source_archives"] = generate_archives(rng)
    return tables
