"""The file tasks as Arrow UDFs, which run once per file and never per claim."""

from collections.abc import Callable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from claimlake.sources import file_tasks

LAYOUT_TYPE = pa.struct(
    {
        "file_size": pa.int64(),
        "column_names": pa.list_(pa.string()),
        "crlf": pa.bool_(),
        "multiline": pa.bool_(),
        "quoted_cr": pa.bool_(),
        "reader": pa.string(),
        "fault": pa.string(),
    }
)


def _make_file_udf(task: Callable, result: pa.DataType) -> Callable[..., Column]:
    def run(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [task(*(value.as_py() for value in row)) for row in zip(*columns)], result
        )

    run.__name__ = task.__name__
    # The optimizer neither repeats a nondeterministic UDF nor moves it ahead of a filter.
    return arrow_udf(run, from_arrow_type(result)).asNondeterministic()


def inspect_archive(body: Column) -> Column:
    """A struct of ``fault``, or else of ``member_name``, ``byte_count`` and ``content_md5``."""
    fields = {
        "fault": pa.string(),
        "member_name": pa.string(),
        "byte_count": pa.int64(),
        "content_md5": pa.string(),
    }
    return _make_file_udf(file_tasks.inspect_archive, pa.struct(fields))(body)


def extract_csv(body: Column, uri: Column) -> Column:
    """Lands the archive's CSV. A struct of whether that CSV is ``in_place`` at ``uri``, and that file's ``layout``."""
    return _make_file_udf(
        file_tasks.deliver_csv,
        pa.struct({"in_place": pa.bool_(), "layout": LAYOUT_TYPE}),
    )(body, uri)


def read_layout(uri: Column) -> Column:
    """The ``LAYOUT`` of a CSV file."""
    return _make_file_udf(file_tasks.read_layout, LAYOUT_TYPE)(uri)


def fetch_urls(requests: DataFrame) -> DataFrame:
    """Fetch each row's ``source_url``, and add ``fetched_at`` in UTC, ``http_status`` and ``zip_bytes``."""
    response = StructType.fromDDL(
        "fetched_at timestamp_ntz, http_status int, zip_bytes binary"
    )
    schema = StructType([*requests.schema, *response])
    arrow_schema = to_arrow_schema(schema)
    fetch = file_tasks.fetch

    def fetch_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each response leaves in a batch of its own, so a task holds one body at a time.
        for request in (row for batch in batches for row in batch.to_pylist()):
            status, body = fetch(request["source_url"])
            answer = {
                "fetched_at": datetime.now(UTC).replace(tzinfo=None),
                "http_status": status,
                "zip_bytes": body,
            }
            yield pa.RecordBatch.from_pylist([request | answer], arrow_schema)

    return requests.mapInArrow(fetch_each, schema)
