"""Executor-side operations on a single URL, archive or landed file.

Archive members are extracted in chunks, so a task holds the compressed archive in memory but never its full
uncompressed content. This module imports nothing from the package because it is pickled with the tasks that use it.
"""

import csv
import hashlib
import io
import lzma
import posixpath
import re
import struct
import sys
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from http import HTTPStatus
from http.client import HTTPException
from typing import BinaryIO
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from pyarrow import NativeFile, fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 1 << 20

# Exceptions raised by zipfile and its decompressors on corrupt, encrypted or unsupported input.
CORRUPT_ARCHIVE_ERRORS = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, struct.error)
ARCHIVE_READ_ERRORS = (
    *CORRUPT_ARCHIVE_ERRORS,
    EOFError,
    IndexError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

MAX_HEADER_BYTES = 1 << 20
# Maps CR and LF to LF, and the other control characters, which Spark trims from a line, to a space.
CONTROL_CHAR_TRANSLATION = bytes.maketrans(
    bytes(range(32)), bytes(10 if code in b"\r\n" else 32 for code in range(32))
)

FETCH_TIMEOUT_SECONDS = 120
# Status code recorded when the response is missing or incomplete.
NO_RESPONSE = 0

_file_systems: dict[str, tuple[fs.FileSystem, str]] = {}


def fetch(url: str) -> tuple[int, bytes | None]:
    """Return the status and body of an HTTP(S) URL or fully qualified storage path. Failures map to status codes."""
    try:
        if url.startswith(("http://", "https://")):
            with urlopen(
                Request(url, headers={"User-Agent": "claimlake"}),
                timeout=FETCH_TIMEOUT_SECONDS,
            ) as response:
                return response.status, response.read()
        with _open(url) as stream:
            return HTTPStatus.OK.value, stream.read()
    except HTTPError as error:
        return error.code, None
    except FileNotFoundError:
        return HTTPStatus.NOT_FOUND.value, None
    except (HTTPException, OSError, ValueError):
        return NO_RESPONSE, None


def inspect_archive(body: bytes | None) -> dict[str, object]:
    """Verify every member's checksum and return the first CSV member's metadata, or a ``fault`` code on failure."""
    try:
        with zipfile.ZipFile(io.BytesIO(body or b"")) as archive:
            member_stats = {
                member: _compute_size_and_md5(archive.open(member))
                for member in archive.infolist()
            }
            csv_member = _find_first_csv(archive)
    except ARCHIVE_READ_ERRORS:
        return {"fault": "bad_archive"}
    if csv_member is None:
        return {"fault": "no_csv"}
    byte_count, content_md5 = member_stats[csv_member]
    return {
        "member_name": csv_member.filename,
        "byte_count": byte_count,
        "content_md5": content_md5,
    }


def deliver_csv(body: bytes, uri: str) -> dict[str, object]:
    """Extract an archive's first CSV member to ``uri`` unless the file already exists.

    Returns ``in_place`` (whether the file at ``uri`` now matches the member) and that file's ``layout``. The file is
    renamed into place only once fully written. This is idempotent: a retried task returns the same result.
    """
    filesystem, path = _resolve_uri(uri)
    with zipfile.ZipFile(io.BytesIO(body)) as archive, archive.open(
        _find_first_csv(archive)
    ) as member:
        if filesystem.get_file_info(path).type != fs.FileType.NotFound:
            return {
                "in_place": _compute_size_and_md5(_open(uri))
                == _compute_size_and_md5(member),
                "layout": read_layout(uri),
            }
        with create_whole(uri) as output:
            return {
                "in_place": True,
                "layout": detect_csv_layout(_iter_chunks(member, copy_to=output)),
            }


@contextmanager
def create_whole(uri: str) -> Iterator[BinaryIO]:
    """Yield an output stream to a temporary file, and rename the file to ``uri`` once the write completes."""
    filesystem, path = _resolve_uri(uri)
    folder, name = posixpath.split(path)
    # Spark ignores files whose name starts with a dot.
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.pending"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path) as output:
        yield output
    filesystem.move(temp_path, path)


def open_seekable(uri: str) -> NativeFile:
    """Open a file for random access to its raw bytes."""
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)


def read_layout(uri: str) -> dict[str, object]:
    """Run ``detect_csv_layout`` on the CSV file at ``uri``."""
    return detect_csv_layout(_iter_chunks(_open(uri)))


def detect_csv_layout(chunks: Iterator[bytes]) -> dict[str, object]:
    """Detect how to read a CSV file, based solely on a full scan of its bytes.

    Returns ``file_size``, ``column_names``, ``crlf`` (any record ends in CRLF), ``multiline`` (a quoted field
    contains LF), ``quoted_cr`` (a quoted field contains CR), ``reader`` (a key of ``delimited.READER_OPTIONS``)
    and any ``fault``.
    """
    head = b""
    size = 0
    detected = set()
    in_quotes = False
    tail = b"\n"
    for chunk in chunks:
        size += len(chunk)
        if len(head) <= MAX_HEADER_BYTES:
            head = (head + chunk).lstrip(b"\r\n")
        parts = chunk.split(b'"')
        quoted_slice = slice(not in_quotes, None, 2)
        quoted_bytes = b"".join(parts[quoted_slice])
        in_quotes = in_quotes ^ (len(parts) % 2 == 0)
        parts[quoted_slice] = [b'"'] * len(parts[quoted_slice])
        masked = tail + b"".join(parts)
        normalized = masked.translate(CONTROL_CHAR_TRANSLATION)
        flags = {
            "quoted_lf": b"\n" in quoted_bytes,
            "quoted_cr": b"\r" in quoted_bytes,
            "lf": b"\n" in masked[len(tail) :],
            "crlf": b"\r\n" in masked,
            "cr": re.search(rb"\r[^\n]", masked),
            "blank_record": re.search(rb"\n +\n", normalized),
        }
        detected.update(flag for flag, present in flags.items() if present)
        # Carry over enough bytes to detect a CRLF or whitespace-only line that spans a chunk boundary.
        tail = (
            normalized.rstrip(b" ")[-1:] + b" "
            if normalized.endswith(b" ")
            else masked[-1:]
        )
    if tail == b"\n ":
        detected.add("blank_record")
    if tail == b"\r":
        detected.add("crlf" if "lf" in detected else "cr")

    column_names = _parse_header(head)
    reader = "lines"
    if detected & {"quoted_lf", "quoted_cr", "blank_record"}:
        reader = (
            "cr_records" if "cr" in detected and "lf" not in detected else "records"
        )
    fault = "mixed_line_ends" if reader == "records" and "cr" in detected else None
    return {
        "file_size": size,
        "column_names": column_names or [],
        "crlf": "crlf" in detected,
        "multiline": "quoted_lf" in detected,
        "quoted_cr": "quoted_cr" in detected,
        "reader": reader,
        "fault": "unreadable_header" if column_names is None else fault,
    }


def _parse_header(start: bytes) -> list[str] | None:
    """Return the header's column names, or ``None`` if it cannot be parsed or exceeds ``MAX_HEADER_BYTES``."""
    text = start[:MAX_HEADER_BYTES].decode("utf-8-sig", errors="replace")
    lines = io.StringIO(text, newline="")
    try:
        column_names = next(filter(None, csv.reader(lines)), [])
    except csv.Error:
        return None
    return (
        None
        if len(start) > MAX_HEADER_BYTES and lines.tell() == len(text)
        else column_names
    )


def _find_first_csv(archive: zipfile.ZipFile) -> zipfile.ZipInfo | None:
    return next(
        (member for member in archive.infolist() if member.filename.endswith(".csv")),
        None,
    )


def _compute_size_and_md5(stream: BinaryIO) -> tuple[int, str]:
    size = 0
    digest = hashlib.md5(usedforsecurity=False)
    for chunk in _iter_chunks(stream):
        size += len(chunk)
        digest.update(chunk)
    return size, digest.hexdigest()


def _iter_chunks(stream: BinaryIO, copy_to: BinaryIO | None = None) -> Iterator[bytes]:
    with stream:
        while chunk := stream.read(CHUNK_BYTES):
            if copy_to is not None:
                copy_to.write(chunk)
            yield chunk


def _open(uri: str) -> BinaryIO:
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_stream(path)


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path, which is not percent-encoded, to an Arrow filesystem and path."""
    uri_match = re.fullmatch(r"([^:/]+):(?://([^/]*))?(/.*)", uri, re.DOTALL)
    if uri_match is None:
        raise ValueError(f"{uri} names no file system.")
    scheme, authority, path = uri_match.groups("")
    root = f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if root not in _file_systems:
        _file_systems[root] = fs.FileSystem.from_uri(root)
    filesystem, base_path = _file_systems[root]
    return filesystem, base_path.rstrip("/") + path
