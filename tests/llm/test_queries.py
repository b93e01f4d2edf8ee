"""Tests for the predefined queries against the generated tables."""

from hashlib import sha256

import duckdb
import pytest

from claimlake.llm import queries
from claimlake.llm.license_templates import BASE_PHRASES
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import read_rows


@pytest.fixture(scope="module")
def rows(sample_tables):
    return read_rows(sample_tables, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.repeated_passages]
)
def test_query_matches_reference_sql(spark, sample_tables, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{sample_tables}/{table}.parquet'"
            )
        result_df = query(spark, sample_tables)
        expected = connection.sql(queries.get_reference_sql(query.__name__))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def test_simhash_groups(spark, sample_tables, rows):
    expected = [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in brute_force.simhash_groups(rows)
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_tables), expected)


def test_long_repeats(spark, sample_tables, rows):
    repeats = brute_force.long_repeats(rows)
    expected = [
        (*counts, len(spans), sha256(retained_bytes).hexdigest())
        for *counts, spans, retained_bytes in repeats
    ]
    assert_same_rows(queries.long_repeats(spark, sample_tables), expected)


def test_removes_all_nonblank_lines_from_duplicate_documents(
    spark, sample_tables, rows
):
    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    report = {
        row.doc_id: row
        for row in queries.duplicate_lines(spark, sample_tables).collect()
    }
    for doc_id, text in rows:
        actual = report.pop(doc_id)
        assert (actual.kept_sha256 == sha256(text.encode()).hexdigest()) == (
            actual.n_removed == 0
        )
        assert min_id_by_text[text] == doc_id or actual.n_removed == sum(
            bool(line.strip()) for line in text.split("\n")
        )
    assert not report


def test_license_findings(spark, sample_tables, rows):
    actual = queries.license_findings(spark, sample_tables).collect()
    expected = []
    for doc_id, text in rows:
        matches = [
            (pos, phrase.label)
            for phrase in BASE_PHRASES
            for pos in brute_force.find_phrase_positions(text, phrase.text)
        ]
        position_bounds = (
            (min(matches)[0], max(matches)[0]) if matches else (None, None)
        )
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (
                doc_id,
                len(brute_force.tokenize_normalized(text)),
                len(matches),
                *position_bounds,
                labels,
            )
        )
    assert_same_rows([row[:6] for row in actual], expected)
    assert {"gpl,gpl-3.0", "mit", "apache-2.0", "cc-by,cc-by-nc", ""} <= {
        row.labels for row in actual
    }
    assert all((row.score > 0) == bool(row.labels) and row.score <= 1 for row in actual)
