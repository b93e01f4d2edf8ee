"""Hash the stored bytes of WARC records (ISO 28500), either uncompressed or with one gzip member per record.

A record spans from one WARC header to the next. Declared lengths are ignored because they may be corrupt. As a result,
every byte of a file belongs to exactly one record, corruption stays local, and a large file can be split across tasks.
A record with an unrecognisable header is merged into the previous record, and an uncompressed archive nested inside a
payload is also hashed record by record.
"""

import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    replace,
    sequence,
    struct,
    substr,
    url_decode,
)

from claimlake.operators.joins import spread, union_all
from claimlake.sources import file_tasks
from claimlake.sources.storage import Folder

SPLIT_BYTES = 64 << 20

_READ_BYTES = 4 << 20
_HEADER_BYTES = 2048
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d{1,2}\r\n")
_PLAIN_START = re.compile(rb"\r\n\r\n(?=WARC/\d\.\d{1,2}\r\n)")
_RECORD_ID = re.compile(rb"\r\nWARC-Record-ID:[ \t]*([^\r\n]*)\r\n", re.IGNORECASE)
_RECORD_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "digest": pa.binary(),
    }
)


def list_archives(spark: SparkSession, replicas: Mapping[str, str]) -> DataFrame:
    """Recursively list the non-empty ``*.warc`` and ``*.warc.gz`` files in each replica's folder.

    Returns ``replica``, ``file``, ``uri`` and ``size``, where ``file`` is the path relative to the folder.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    # Spark percent-encodes paths but leaves plus signs literal, so escape them before decoding.
    uri = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    listings = []
    for name, folder in replicas.items():
        root = Folder(spark, folder).uri
        columns = lit(name), substr(uri, lit(len(root) + 2)), uri, "length"
        listings.append(
            reader.load(root).select(*columns).toDF("replica", "file", "uri", "size")
        )
    return union_all(listings)


def hash_records(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Return each record's ``replica``, ``file``, ``offset``, ``length``, ``record_id`` and SHA-256 ``digest``.

    ``archives`` has the schema returned by ``list_archives``. Rows with nulls and empty files are skipped, and
    duplicate listings are read once. ``record_id`` is null if the header is unreadable.
    """
    valid_archives = (
        archives.select("replica", "file", "uri", "size").dropna().filter("size > 0")
    )
    files = valid_archives.groupBy("replica", "file").agg(
        F.max(struct("size", "uri")).alias("at")
    )
    split_starts = explode(
        sequence(lit(0).cast("long"), col("at.size") - 1, lit(split_bytes).cast("long"))
    )
    splits = spread(
        files.select("replica", "file", "at.uri", split_starts.alias("start"))
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            with file_tasks.open_seekable(split["uri"]) as stream:
                records = _read_records(
                    stream,
                    split["start"],
                    split["start"] + split_bytes,
                    split["file"].endswith(".gz"),
                )
                yield pa.RecordBatch.from_pylist(
                    [split | record for record in records], _RECORD_SCHEMA
                )

    schema = "replica string, file string, offset long, length long, record_id string, digest binary"
    return splits.mapInArrow(read_splits, schema)


def _read_records(
    stream: pa.NativeFile, start: int, stop: int, compressed: bool
) -> Iterator[dict]:
    """Yield the metadata and digest of each record starting in ``[start, stop)``, reading in bounded chunks."""
    for offset, end in pairwise(
        _find_record_boundaries(stream, start, stop, compressed)
    ):
        digest, header = hashlib.sha256(), None
        for at in range(offset, end, _READ_BYTES):
            chunk = stream.read_at(min(_READ_BYTES, end - at), at)
            header = _read_header(chunk, 0, compressed) if header is None else header
            digest.update(chunk)
        id_match = _RECORD_ID.search(header.partition(b"\r\n\r\n")[0] + b"\r\n")
        record_id = id_match[1].decode(errors="replace") if id_match else None
        yield {
            "offset": offset,
            "length": end - offset,
            "record_id": record_id,
            "digest": digest.digest(),
        }


def _find_record_boundaries(
    stream: pa.NativeFile, start: int, stop: int, compressed: bool
) -> Iterator[int]:
    """Yield the record start offsets in ``[start, stop)``, followed by the end offset of the last record."""
    found_record = start == 0
    if found_record:
        yield 0
    for at in range(max(start, 1), stream.size(), _READ_BYTES):
        if at >= stop and not found_record:
            return
        for offset in _find_header_offsets(stream, at, compressed):
            yield offset
            if offset >= stop:
                return
            found_record = True
    yield stream.size()


def _find_header_offsets(
    stream: pa.NativeFile, at: int, compressed: bool
) -> Iterator[int]:
    """Return the offsets of WARC headers starting in ``[at, at + _READ_BYTES)``."""
    block_offset = max(at - 4, 0)
    block = stream.read_at(
        at - block_offset + _READ_BYTES + _HEADER_BYTES, block_offset
    )
    if compressed:
        member_offsets = (match.start() for match in re.finditer(_GZIP_MAGIC, block))
        starts = (
            offset
            for offset in member_offsets
            if _VERSION_LINE.match(_read_header(block, offset, True, 16))
        )
    else:
        starts = (match.end() for match in _PLAIN_START.finditer(block))
    return (
        block_offset + start
        for start in starts
        if at <= block_offset + start < at + _READ_BYTES
    )


def _read_header(
    block: bytes, at: int, compressed: bool, length: int = _HEADER_BYTES // 2
) -> bytes:
    """Return the leading bytes of the record at offset ``at``, or empty bytes if none can be decompressed."""
    raw = block[at : at + _HEADER_BYTES]
    if not compressed:
        return raw
    decompressor = zlib.decompressobj(wbits=31)
    header = b""
    try:
        # Decompress incrementally to preserve the output that precedes any corruption.
        while len(header) < length and (
            chunk := decompressor.decompress(raw, min(length, 128))
        ):
            header, raw = header + chunk, decompressor.unconsumed_tail
    except zlib.error:
        return header[: header.rfind(b"\r\n") + 2]
    return header
