"""Builders for small test input tables. All patients, providers and claims are synthetic."""

import csv
import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from claimlake.sources.manifest import SOURCES, Source
from claimlake.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def append_parquet_file(
    folder: Path | str, table: str, rows: Iterable[Mapping]
) -> None:
    """Append one Parquet file to an input table. Columns missing from a row are null."""
    fields = (field.split() for field in SCHEMAS[table].split(", "))
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in fields})
    path = Path(folder) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        path / f"part-{len(list(path.iterdir()))}.parquet",
    )


def write_tables(folder: Path | str, **tables: Iterable[Mapping]) -> str:
    """Write every input table to a folder. Tables that are not provided are written empty."""
    for table in SCHEMAS:
        append_parquet_file(folder, table, tables.pop(table, []))
    assert not tables, f"No such tables: {list(tables)}"
    return str(folder)


def read_rows(folder: Path | str, table: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table}.parquet").to_pylist()


def make_enrolment(patient: str | None, **fields) -> dict:
    return {
        "desynpuf_id": patient,
        "bene_birth_dt": 19400615,
        "bene_sex_ident_cd": 1,
        "sp_state_code": 5,
        **fields,
    }


def make_hospital_claim(
    patient: str | None, claim_id: int | None, day: int | None = 20090310, **fields
) -> dict:
    dates = dict.fromkeys(
        ("clm_from_dt", "clm_thru_dt", "clm_admsn_dt", "nch_bene_dschrg_dt"), day
    )
    return {"desynpuf_id": patient, "clm_id": claim_id, "segment": 1, **dates, **fields}


def make_physician_claim(
    patient: str | None, claim_id: int | None, day: int | None = 20090310, **fields
) -> dict:
    return {
        "desynpuf_id": patient,
        "clm_id": claim_id,
        "clm_from_dt": day,
        "clm_thru_dt": day,
        **fields,
    }


def make_csv(columns: Sequence[str], rows: Iterable[Mapping] = (), **dialect) -> str:
    """Return CSV text with ``columns`` as the header. Row keys must be lowercase regardless of the header's case."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n", **dialect})
    writer.writerow(columns)
    writer.writerows([row.get(name.lower()) for name in columns] for row in rows)
    return buffer.getvalue()


def make_source_csv(source: Source, rows: Iterable[Mapping] = (), **dialect) -> str:
    return make_csv([name.upper() for name in source.columns], rows, **dialect)


def make_zip(
    members: Mapping[str, str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text.encode())
    return buffer.getvalue()


def make_fetch_attempt(
    archive_id: int,
    source: Source,
    body: bytes | str | None,
    sample: int = 1,
    minute: int = 0,
    **fields,
):
    """Build a fetch attempt row for a source. A string ``body`` is zipped as the archive's only member."""
    return {
        "archive_id": archive_id,
        "sample_no": sample,
        "file_type": source.file_type,
        "file_year": source.file_year,
        "source_url": f"https://deliveries.example/{sample}/{source.name}.zip",
        "fetched_at": datetime(2011, 2, 1) + timedelta(minutes=minute),
        "http_status": 200,
        "zip_bytes": make_zip({"data.csv": body}) if isinstance(body, str) else body,
        **fields,
    }


def make_complete_sample(sample: int, **tables: Iterable[Mapping]) -> list[dict]:
    """Build one successful fetch attempt per source, containing the rows given for its raw table."""
    return [
        make_fetch_attempt(
            sample * 100 + index,
            source,
            make_source_csv(source, tables.get(source.table, [])),
            sample,
        )
        for index, source in enumerate(SOURCES)
    ]


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def get_file_stats(uri: str, pattern: str) -> dict[str, tuple[int, int]]:
    """Return the inode and modification time of each matching file under a folder, for detecting rewrites."""
    return {
        str(path): (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in local_path(uri).rglob(pattern)
    }
