import os

import pytest

from claimlake.llm.decontamination import (
    decontaminate,
    find_contamination,
    find_longest_matches,
)
from tests.compare import assert_same_rows, physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    BENCHMARK_ITEMS,
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    make_arrow_table,
    with_conflicting_columns,
)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(
        with_conflicting_columns(make_arrow_table(items, "item_id"))
    )


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(10, 1 << 20), (10, 400), (2, 1 << 20)]
)
def test_contamination_matches_brute_force_on_edge_cases(spark, window, block_bytes):
    rows = make_edge_case_documents()
    result_df = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, BENCHMARK_ITEMS * 2),
        window,
        block_bytes,
    )
    expected = brute_force.contamination(rows, BENCHMARK_ITEMS, window)
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )
    assert_columns_preserved(result_df, "n_words", "matches")


def test_matches_report_positions_and_do_not_span_documents(spark):
    rows = [(1, "x a b c d y c d e"), (2, "a b"), (3, "c z")]
    result_df = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, [(8, "A b, c d e")]),
        window=3,
    )
    assert dict(result_df.select("doc_id", "matches").collect()) == {
        1: [(1, 4, "8"), (6, 3, "8")],
        2: [],
        3: [],
    }


def test_drops_only_contaminated_documents_without_shuffle(spark):
    rows = make_edge_case_documents()
    result_df = decontaminate(
        make_documents_df(spark, rows), make_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    clean_rows = [
        row
        for row, (_, _, n_hit, _) in zip(
            rows, brute_force.contamination(rows, BENCHMARK_ITEMS)
        )
        if not n_hit
    ]
    assert len(rows) - len(clean_rows) == 5
    assert_same_rows(result_df.select("doc_id", "text"), clean_rows)
    assert_columns_preserved(result_df)
    assert "Exchange" not in physical_plan(result_df)


def test_multi_block_benchmark_materializes_matches_without_text(spark, stored_steps):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS)
    multi_block_df = find_contamination(docs_df, benchmark_df, block_bytes=400)
    single_block_df = find_contamination(docs_df, benchmark_df)
    assert stored_steps and not any("text" in step.columns for step in stored_steps)
    assert multi_block_df.dtypes == single_block_df.dtypes
    assert_same_rows(multi_block_df, single_block_df)


def test_longest_matches_break_ties_by_earliest_occurrence(spark):
    rows = [
        (5, generate_text(2, 25)),
        (4, "zu " + generate_text(2, 12)),
        (9, generate_text(30, 300)),
        (3, None),
        (8, "again " * 12),
    ]
    items = [BENCHMARK_ITEMS[0], BENCHMARK_ITEMS[4], (1, "unheard of")]
    tokenized_docs = [
        (doc_id, brute_force.tokenize_normalized(text)) for doc_id, text in rows
    ]
    positions = [
        (doc_id, words, pos)
        for doc_id, words in tokenized_docs
        for pos in range(len(words))
    ]
    expected = []
    for item_id, text in items:
        item_words = brute_force.tokenize_normalized(text)
        for start in range(len(item_words)):
            candidates = (
                (
                    -len(os.path.commonprefix([item_words[start:], words[pos:]])),
                    candidate_id,
                    pos,
                )
                for candidate_id, words, pos in positions
            )
            neg_length, doc_id, pos = min(candidates)
            expected += (
                [(str(item_id), start, -neg_length, doc_id, pos)] if neg_length else []
            )
    assert_same_rows(
        find_longest_matches(
            make_documents_df(spark, rows),
            make_benchmark_df(spark, items),
            block_bytes=300,
        ),
        expected,
    )


def test_empty_tables(spark):
    rows = [(1, "some words"), (2, None)]
    assert (
        decontaminate(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert_same_rows(
        decontaminate(
            make_documents_df(spark, rows), make_benchmark_df(spark, [])
        ).select("doc_id", "text"),
        rows,
    )
    assert (
        find_longest_matches(
            make_documents_df(spark, rows), make_benchmark_df(spark, [])
        ).collect()
        == []
    )
