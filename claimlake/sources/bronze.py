"""Bronze layer: typed tables over the landed CSV files, which are never moved or modified.

Spark binds CSV columns by position, but files from one source may differ in column order, spelling and extra
columns. Each source is therefore registered as a table of positional string fields, with a typed view on top that
resolves columns by name from each file's header. One scan handles all layouts in the JVM and parses only the
positions at which a selected column occurs in at least one file.

Each file is parsed by the reader specified in its own layout, so its rows never depend on other files.
"""

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    lit,
    posexplode_outer,
    row_number,
    sort_array,
)

from claimlake.operators.joins import union_all
from claimlake.session import map_concurrently
from claimlake.sources.delimited import (
    IS_RECORD_SQL,
    READER_OPTIONS,
    may_end_line_sql,
    positional_schema,
    strip_cr_sql,
)
from claimlake.sources.file_udfs import read_layout
from claimlake.sources.lake import BRONZE, Lake, quote_literal, quote_identifier
from claimlake.sources.landing import has_file
from claimlake.sources.manifest import SOURCES, Source
from claimlake.sources.storage import Folder
from claimlake.sources.tables import table_path

logger = logging.getLogger(__name__)

FILES_TABLE = "registered_files"

# Broadcast the headers (at most about 400 bytes each) of up to this many files. Above this limit, the join shuffles.
MOST_BROADCAST_FILES = 500_000

# Scans of non-splittable files filter on exact file sizes. At this many sizes, they also include all smaller files.
MOST_LISTED_SIZES = 1000

AMOUNT_PATTERN = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# Path of the scanned file relative to the lake root: bronze/<file type>/<source>/<file>.
SCANNED_FILE_SQL = "substring_index(_metadata.file_path, '/', -4)"


@dataclass(frozen=True, order=True)
class ColumnPosition:
    """A column's ``position``, the number of ``files`` that have it there, and whether it ends a CRLF line in any."""

    position: int
    files: int
    ends_crlf_line: bool

    @property
    def text_sql(self) -> str:
        field_name = f"field_{self.position}"
        return (
            strip_cr_sql(field_name, self.position)
            if self.ends_crlf_line
            else field_name
        )


@dataclass
class SourceFileSummary:
    """File count and column positions needed to register a source. Its size is independent of the file count."""

    count: int = 0
    places: dict[str, list[ColumnPosition]] = field(
        default_factory=lambda: defaultdict(list)
    )

    @property
    def width(self) -> int:
        return max(
            (
                entry.position
                for positions in self.places.values()
                for entry in positions
            ),
            default=1,
        )


def list_landed_files(receipts: DataFrame) -> DataFrame:
    """Return one row per landed file with the layout recorded at landing time, without opening the files."""
    files = receipts.filter(has_file()).withColumnRenamed("target_path", "file_path")
    return _add_file_metadata(files, "archive_id", "sample_no")


def discover_files(lake: Lake) -> DataFrame:
    """Return one row per CSV file in the source folders, regardless of origin, with the layout read from the file."""
    files = (
        lake.spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .load(_create_source_folders(lake))
    )
    layout = read_layout(col("path")).alias("layout")
    return _add_file_metadata(
        files.select(expr(SCANNED_FILE_SQL).alias("file_path"), layout)
    )


def register_csv_sources(
    lake: Lake,
    files: DataFrame,
    extra_columns: Sequence[str] = (),
    all_columns: bool = False,
) -> None:
    """Register ``ext_<file type>_<file year>`` for every source, from ``list_landed_files`` or ``discover_files``.

    Columns are matched case-insensitively by header name, and missing columns are null. Undeclared columns are
    ignored unless listed in ``extra_columns``; ``all_columns`` includes every column in the source's headers. These
    are appended as strings with lowercase names and are not propagated to staging views or marts. If a header has
    duplicate names, the first is used. Empty fields and unparseable numbers are null. Registering again picks up the
    currently listed files. An externally created table or view with the same name is left unchanged.
    """
    lake.store(BRONZE, FILES_TABLE, files)
    register_listed_files(lake, extra_columns, all_columns)


def register_listed_files(
    lake: Lake, extra_columns: Sequence[str] = (), all_columns: bool = False
) -> None:
    """Register the six bronze tables over the files listed in the lake's ``registered_files`` table."""
    if invalid_names := [
        name for name in extra_columns if not (name.isascii() and name.isidentifier())
    ]:
        raise ValueError(
            f"These are no plain column names: {', '.join(invalid_names)}."
        )
    files = lake.read(BRONZE, FILES_TABLE)
    extra_names = [name.lower() for name in extra_columns]
    summaries = _summarise_source_files(files, extra_names, all_columns)
    scan_filters = _build_scan_filters(files)

    def register(source: Source) -> None:
        if not lake.is_foreign(BRONZE, source.bronze_table):
            summary = summaries[source.name]
            _register_csv_source(
                lake,
                source,
                summary,
                scan_filters,
                extra_names + sorted(summary.places) if all_columns else extra_names,
            )

    map_concurrently(lake.spark, register, SOURCES)


def register_parquet_sources(lake: Lake, folder: str) -> None:
    """Register the six bronze tables over raw tables already stored as Parquet."""
    uri = Folder(lake.spark, folder).uri
    for source in (
        source for source in SOURCES if not lake.is_foreign(BRONZE, source.bronze_table)
    ):
        lake.register_files(
            BRONZE,
            source.bronze_table,
            table_path(uri, source.table),
            source.schema,
            "parquet",
            {},
        )


def count_records(lake: Lake, files: DataFrame) -> DataFrame:
    """Count data ``records`` per ``archive_id`` for files from ``list_landed_files``, omitting files with none."""
    return (
        _read_records(lake, files)
        .groupBy("archive_id")
        .agg(F.count("*").alias("records"))
    )


def read_fields(lake: Lake, files: DataFrame) -> DataFrame:
    """Return the ``archive_id``, zero-based ``offset`` and ``value`` of each non-empty field in the landed files."""
    return (
        _read_records(lake, files)
        .select("*", posexplode_outer("fields").alias("offset", "field"))
        .select(
            "archive_id",
            "offset",
            expr(strip_cr_sql("field", "offset + 1")).alias("value"),
        )
        .filter(col("value").isNotNull())
    )


def _add_file_metadata(files: DataFrame, *kept: str) -> DataFrame:
    return files.selectExpr(
        *kept,
        "file_path",
        "split(file_path, '/')[2] AS source",
        "split(file_path, '/')[3] AS file_name",
        "layout.*",
        "transform(layout.column_names, name -> lower(name)) AS lower_names",
        "size(layout.column_names) AS last_position",
    )


def _create_source_folders(lake: Lake) -> list[str]:
    return [lake.folder.create(source.folder) for source in SOURCES]


def _build_scan_filters(files: DataFrame) -> dict[str, str]:
    """Build a ``_metadata`` predicate for each required reader that matches at least that reader's files.

    The predicates only prune most other files. Each file's ``reader`` determines which scan's rows are kept.
    """
    for error, file_count, example_path in (
        files.groupBy("fault").agg(F.count("*"), F.min("file_path")).dropna().collect()
    ):
        logger.warning(
            "Files that cannot be read properly (%s): %d, such as %s",
            error,
            file_count,
            example_path,
        )

    sizes = (
        files.filter(col("reader") != "lines").select("reader", "file_size").distinct()
    )
    rank = row_number().over(Window.partitionBy("reader").orderBy(desc("file_size")))
    largest_sizes = sizes.withColumn("rank", rank).filter(
        col("rank") <= MOST_LISTED_SIZES
    )
    scan_filters = {"lines": "true"}
    for reader, reader_sizes in (
        largest_sizes.groupBy("reader")
        .agg(sort_array(collect_list("file_size")))
        .collect()
    ):
        smaller_files_sql = (
            f" OR _metadata.file_size < {reader_sizes[0]}"
            if len(reader_sizes) == MOST_LISTED_SIZES
            else ""
        )
        scan_filters[reader] = (
            f"_metadata.file_size IN ({', '.join(map(str, reader_sizes))}){smaller_files_sql}"
        )
    return scan_filters


def _reader_options(reader: str) -> dict[str, str]:
    return {**READER_OPTIONS[reader], "pathGlobFilter": "*.csv"}


def _read_records(lake: Lake, files: DataFrame) -> DataFrame:
    """Read the data records of files from ``list_landed_files``, each with an array of its raw ``fields``."""
    file_count, max_position = files.agg(F.count("*"), F.max("last_position")).first()
    width = max_position or 1
    folders = _create_source_folders(lake)
    records = union_all(
        lake.spark.read.options(**_reader_options(reader))
        .csv(folders, positional_schema(width))
        .filter(predicate)
        .withColumns({"file_path": expr(SCANNED_FILE_SQL), "reader": lit(reader)})
        for reader, predicate in _build_scan_filters(files).items()
    )
    headers = files.select(
        "file_path", "reader", "archive_id", "crlf", "quoted_cr", "last_position"
    )
    fields = ", ".join(f"field_{position}" for position in range(1, width + 1))
    return (
        records.join(
            broadcast(headers) if file_count <= MOST_BROADCAST_FILES else headers,
            ["file_path", "reader"],
        )
        .filter(IS_RECORD_SQL)
        .selectExpr(*headers.columns, f"array({fields}) AS fields")
    )


def _summarise_source_files(
    files: DataFrame, extra_names: list[str], all_columns: bool
) -> dict[str, SourceFileSummary]:
    """Summarise each source's files, collecting at most one row per exposed column and position, plus a file count."""
    declared_names = ", ".join(
        sorted(
            {
                f"'{name}'"
                for source in SOURCES
                for name in (*source.columns, *extra_names)
            }
        )
    )
    column_filter = "name != ''" if all_columns else f"name IN ({declared_names})"
    position_stats = (
        # Position 0 is a placeholder for counting files; header columns start at position 1.
        files.selectExpr(
            "*", "posexplode(array_prepend(lower_names, '')) AS (position, name)"
        )
        .filter(f"position = 0 OR {column_filter}")
        .groupBy("source", "name", "position")
        .agg(
            F.count("*").alias("files"),
            expr(
                f"bool_or(reader = 'records' AND {may_end_line_sql('position')})"
            ).alias("ends_crlf_line"),
        )
    )
    summaries = {source.name: SourceFileSummary() for source in SOURCES}
    for row in position_stats.collect():
        summary = summaries[row.source]
        if row.position == 0:
            summary.count = row.files
        else:
            summary.places[row.name].append(
                ColumnPosition(row.position, row.files, row.ends_crlf_line)
            )
    return summaries


def _register_csv_source(
    lake: Lake,
    source: Source,
    summary: SourceFileSummary,
    scan_filters: dict[str, str],
    extra_names: list[str],
) -> None:
    location = lake.folder.create(source.folder)
    scan_queries = []
    for reader, predicate in scan_filters.items():
        table = f"{source.bronze_table}_{reader}_fields"
        if (
            lake.is_registered(BRONZE, table, location)
            and len(lake.read(BRONZE, table).columns) <= summary.width
        ):
            lake.unregister(BRONZE, table, location)
        lake.register_files(
            BRONZE,
            table,
            location,
            positional_schema(summary.width),
            "csv",
            _reader_options(reader),
        )
        columns = f"*, _metadata.file_name, '{reader}' AS reader"
        scan_queries.append(
            f"SELECT {columns} FROM {lake.name(BRONZE, table)} WHERE {predicate}"
        )
    lake.create_view(
        BRONZE,
        source.bronze_table,
        _typed_view_sql(
            lake, source, " UNION ALL ".join(scan_queries), summary, extra_names
        ),
    )


def _typed_view_sql(
    lake: Lake,
    source: Source,
    records: str,
    summary: SourceFileSummary,
    extra_names: list[str],
) -> str:
    column_types = {
        **source.columns,
        **{name: "string" for name in extra_names if name not in source.columns},
    }
    position_aliases = {
        name: f"position_{index}" for index, name in enumerate(column_types)
    }
    value_exprs = {
        name: _typed_value_sql(name, data_type, position_aliases[name], summary)
        for name, data_type in column_types.items()
    }
    lookups = ", ".join(
        f"array_position(lower_names, {quote_literal(name)}) AS {position_aliases[name]}"
        for name in column_types
    )
    hint = "/*+ BROADCAST(headers) */" if summary.count <= MOST_BROADCAST_FILES else ""
    # Date parsing references the numeric value many times. Passing it through a single-row generator prevents the
    # optimizer from inlining the string cast at every reference.
    date_columns = source.date_columns
    # Headers can contain arbitrary text, so their names are embedded in the SQL only as string literals.
    columns = (
        (
            name
            if name in date_columns
            else f"{value_exprs[name]} AS IDENTIFIER({quote_literal(quote_identifier(name))})"
        )
        for name in column_types
    )
    return f"""
        SELECT {hint} {", ".join(columns)}
        FROM ({records})
        JOIN (
            SELECT file_name, reader, crlf, quoted_cr, last_position, {lookups}
            FROM {lake.name(BRONZE, FILES_TABLE)} WHERE source = '{source.name}'
        ) headers USING (file_name, reader)
        LATERAL VIEW stack(1, {", ".join(value_exprs[name] for name in date_columns)}) dates AS {", ".join(date_columns)}
        WHERE {IS_RECORD_SQL}
    """


def _typed_value_sql(
    name: str, kind: str, position: str, summary: SourceFileSummary
) -> str:
    column_positions = sorted(summary.places[name])
    if not column_positions:
        text_sql = "NULL"
    elif column_positions[0].files == summary.count:
        text_sql = column_positions[0].text_sql
    else:
        when_clauses = " ".join(
            f"WHEN {entry.position} THEN {entry.text_sql}" for entry in column_positions
        )
        text_sql = f"CASE {position} {when_clauses} END"
    if kind != "double":
        return f"try_cast({text_sql} AS {kind})"
    # A cast alone would accept '12F' or 'NaN'. The modulo turns overflow into NaN and leaves finite values unchanged.
    amount_sql = f"if({text_sql} RLIKE r'{AMOUNT_PATTERN}', {text_sql}, NULL)"
    return f"nanvl(try_cast({amount_sql} AS double) % double('Infinity'), NULL)"
