"""Synthetic corpus with edge-case rows, and helpers for building test tables."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators also use, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "row_id variant fields found document label fingerprint starts spans removed lines n_words n_removed matches "
    "above file start length count kept toxic odd.name"
).split()

Rows = list[tuple[int | None, str | None]]


def generate_text(seed: int, num_words: int, per_line: int = 12) -> str:
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "Mi",
        "ren",
        "tü",
        "sa",
        "vo",
        "né",
        "pi",
        "dor",
        "É",
        "zu",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(["", "", ","])
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]) for i in range(0, num_words, per_line)
    )


PASSAGE = generate_text(1, 90)
BENCHMARK_ITEMS: Rows = [
    (10, generate_text(2, 40)),
    (9, generate_text(2, 14) + " " + generate_text(3, 10)),
    (9, "Second TEXT of nine"),
    (3, "short; item!"),
    (4, "again " * 30),
    (5, None),
    (6, " ... "),
    (None, generate_text(4, 12)),
    (7, generate_text(5, 30)),
]


def make_edge_case_documents() -> Rows:
    original = generate_text(10, 900)
    return [
        (20, original),
        (7, original),
        (21, original.replace(original.split()[400], "changed", 1)),
        (22, original.replace(" ", " \t").replace("\n", "\r\n")),
        (23, original[:-1] + "!"),
        (19, f"{original} {generate_text(8, 2)}"),
        (-3, f"{generate_text(11, 30)} {PASSAGE} {generate_text(12, 30)}"),
        (24, f"{PASSAGE}\n{generate_text(13, 70)}\n{PASSAGE}"),
        (25, f"{generate_text(14, 80)} middle {generate_text(14, 80)}"),
        (
            26,
            f"{generate_text(15, 20)} {BENCHMARK_ITEMS[0][1].replace('ka', 'KA').replace(' ', ' - ')} {generate_text(16, 20)}",
        ),
        (27, f"a SHORT item, {BENCHMARK_ITEMS[7][1]} second text of nine"),
        (28, " ".join(BENCHMARK_ITEMS[8][1].split()[:9])),
        (29, " ".join(BENCHMARK_ITEMS[8][1].split()[9:18])),
        (30, None),
        (31, None),
        (32, ""),
        (33, " \n\t\n"),
        (34, "One"),
        (35, "two words \U0001f600\x00"),
        (36, "again " * 400),
        (37, "again " * 60),
        (38, "a" * 1500),
        (40, generate_text(17, 120)),
        (40, generate_text(17, 120)),
        (40, generate_text(18, 120)),
        (41, f"{generate_text(19, 60)} {PASSAGE}"),
        (41, generate_text(19, 150)),
        (None, generate_text(20, 100)),
        (None, f"{generate_text(21, 10)} {PASSAGE}"),
        (None, None),
        (
            2**62,
            generate_text(22, 40_000, per_line=20_000)
            + " "
            + PASSAGE
            + " "
            + BENCHMARK_ITEMS[1][1],
        ),
    ]


def make_arrow_table(rows: Rows, id_column: str = "doc_id") -> pa.Table:
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def with_conflicting_columns(table: pa.Table) -> pa.Table:
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return table


def make_documents_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a documents DataFrame with up to three partitions and each conflicting column set to its own name."""
    return spark.createDataFrame(
        with_conflicting_columns(make_arrow_table(rows))
    ).coalesce(3)


def assert_columns_preserved(result_df: DataFrame, *overwritten: str) -> None:
    """Assert that each conflicting column appears exactly once and is unchanged unless listed in ``overwritten``."""
    assert sorted(
        name for name in result_df.columns if name in CONFLICTING_COLUMNS
    ) == sorted(CONFLICTING_COLUMNS)
    preserved = [name for name in CONFLICTING_COLUMNS if name not in overwritten]
    assert result_df.select(
        *(f"`{name}`" for name in preserved)
    ).distinct().collect() == [tuple(preserved)]


def write_tables(data_dir: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
