import pytest

from claimlake.llm.repeat_dedup import remove_long_repeats
from tests.compare import assert_same_rows, count_shuffled_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    PASSAGE,
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)


def collect_results(deduped_df) -> list[tuple]:
    return [
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            [*map(tuple, row.removed)],
            bytes(row.kept),
        )
        for row in deduped_df.collect()
    ]


@pytest.mark.parametrize("window", [400, 24])
def test_removals_match_brute_force_on_edge_cases(spark, window):
    rows = make_edge_case_documents()
    deduped_df = remove_long_repeats(make_documents_df(spark, rows), window)
    assert_same_rows(
        collect_results(deduped_df), brute_force.long_repeats(rows, window)
    )
    assert_columns_preserved(deduped_df, "n_removed", "removed", "kept")


def test_splitting_skewed_anchors_preserves_results(spark):
    shared_passages = [PASSAGE, PASSAGE[:350], generate_text(6, 200)[:362]]
    rows = [
        (
            i,
            generate_text(100 + i, 30)
            + shared_passages[i % 3]
            + generate_text(900 + i, 30),
        )
        for i in range(150)
    ]
    deduped_df = remove_long_repeats(
        make_documents_df(spark, rows), anchor_limit_bytes=3000
    )
    assert_same_rows(collect_results(deduped_df), brute_force.long_repeats(rows))


def test_merges_spans_of_split_chunks_before_propagating_to_duplicates(
    spark, stored_steps
):
    rows = [
        (i, generate_text(100 + i % 20, 30) + PASSAGE + generate_text(900 + i, 30))
        for i in range(60)
    ]
    deduped_df = remove_long_repeats(
        make_documents_df(spark, rows), anchor_limit_bytes=10_000
    )
    span_dfs = [
        step for step in stored_steps if step.columns == ["anchor", "digest", "spans"]
    ]
    assert len(span_dfs) > 1 and span_dfs[-1].filter("size(spans) > 1").isEmpty()
    assert_same_rows(collect_results(deduped_df), brute_force.long_repeats(rows))


def test_shuffles_only_documents_with_repeats_and_each_chunk_once(
    spark, set_conf, stored_steps
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        (i, generate_text(100 + i, 90) + (PASSAGE if i < 2 else "")) for i in range(200)
    ]
    deduped_df = remove_long_repeats(make_documents_df(spark, rows))
    (chunks_df,) = (step for step in stored_steps if "text" in step.columns)
    assert (
        0
        < count_shuffled_rows([*stored_steps, deduped_df], "text")
        <= chunks_df.count() + 2 * 2
    )
    assert_same_rows(collect_results(deduped_df), brute_force.long_repeats(rows))


def test_repeat_length_is_measured_in_bytes_not_words(spark):
    short_passage, long_passage = (
        " ".join(f"{i:0{digits}d}" for i in range(60)) for digits in (5, 6)
    )
    rows = [
        (1, f"<{short_passage}>"),
        (2, f"[{short_passage}]"),
        (3, f"<{long_passage}>"),
        (4, f"[{long_passage}]"),
    ]
    deduped_df = remove_long_repeats(make_documents_df(spark, rows)).select(
        "doc_id", "n_bytes", "n_removed"
    )
    assert_same_rows(
        deduped_df, [(1, 361, 0), (2, 361, 0), (3, 421, 419), (4, 421, 419)]
    )


def test_detects_self_overlapping_repeats(spark):
    rows = [
        (period, (generate_text(period, 99)[:period] * 400)[: period + 400])
        for period in range(3, 400, 7)
    ]
    assert_same_rows(
        collect_results(remove_long_repeats(make_documents_df(spark, rows))),
        brute_force.long_repeats(rows),
    )


def test_repeats_require_full_window_and_may_split_multibyte_characters(spark):
    rows = [
        (1, "<abcdé"),
        (2, ">abcdè"),
        (3, "1wxyz2"),
        (4, "3wxyz4"),
        (5, None),
        (6, "pq"),
        (7, "rst"),
        (8, "pqrst"),
    ]
    deduped_df = remove_long_repeats(make_documents_df(spark, rows), window=5)
    assert dict(deduped_df.select("doc_id", "text").collect()) == dict(rows) | {
        1: "<�",
        2: ">�",
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_long_repeats(make_documents_df(spark, [])).collect() == []
