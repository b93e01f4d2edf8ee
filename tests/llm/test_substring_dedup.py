import pytest

from claimlake.llm import substring_dedup
from claimlake.llm.substring_dedup import FAN_OUT, range_sizes, remove_repeated_windows
from tests.compare import assert_same_rows, physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    PASSAGE,
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)


def collect_results(cleaned_df) -> list[tuple]:
    return [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            [*map(tuple, row.removed)],
            brute_force.split_on_whitespace(row.text),
        )
        for row in cleaned_df.collect()
    ]


@pytest.mark.parametrize(
    ("window", "bucket_bytes"), [(50, 3 << 20), (50, 5000), (3, 20_000)]
)
def test_dedup_matches_brute_force_on_edge_cases(spark, window, bucket_bytes):
    rows = make_edge_case_documents()
    cleaned_df = remove_repeated_windows(
        make_documents_df(spark, rows), window, bucket_bytes
    )
    assert_same_rows(
        collect_results(cleaned_df), brute_force.repeated_windows(rows, window)
    )
    assert_columns_preserved(cleaned_df, "n_words", "n_removed", "removed")


def test_keeps_only_first_occurrence_of_frequent_passage(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_WINDOWS_AT_A_TIME", 100)
    rows = [
        (500 - i, f"{generate_text(100 + i, 7)} {PASSAGE if i % 3 else ''}")
        for i in range(300)
    ]
    cleaned_df = remove_repeated_windows(
        make_documents_df(spark, rows), bucket_bytes=20_000
    )
    assert_same_rows(collect_results(cleaned_df), brute_force.repeated_windows(rows))


@pytest.mark.parametrize("fan_out", [3, 16])
def test_multi_stage_shuffle_matches_brute_force(spark, fan_out):
    rows = make_edge_case_documents()
    assert (
        len(range_sizes(sum(len(text or "") for _, text in rows) // 5000, fan_out)) > 1
    )
    cleaned_df = remove_repeated_windows(
        make_documents_df(spark, rows), bucket_bytes=5000, fan_out=fan_out
    )
    assert_same_rows(collect_results(cleaned_df), brute_force.repeated_windows(rows))


@pytest.mark.parametrize(
    ("buckets", "sizes"),
    [(1, [1]), (FAN_OUT, [1]), (FAN_OUT + 1, [129, 1]), (10**8, [10**4, 1])],
)
def test_adds_second_shuffle_only_when_buckets_exceed_fan_out(buckets, sizes):
    assert range_sizes(buckets, FAN_OUT) == sizes


def test_buckets_are_partitioned_by_id_without_extra_hash_shuffle(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        substring_dedup,
        "store",
        lambda df, label: plans.append(physical_plan(df)) or df,
    )
    remove_repeated_windows(
        make_documents_df(spark, make_edge_case_documents()), bucket_bytes=5000
    )
    assert (
        "shufflepartitionidpassthrough" in plans[0].lower()
        and "hashpartitioning(bucket" not in plans[0]
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "b c d"), (2, " a\n\nb\tc  d\ne\tf "), (3, None), (4, "b c")]
    cleaned_df = remove_repeated_windows(make_documents_df(spark, rows), window=3)
    assert dict(cleaned_df.select("doc_id", "text").collect()) == {
        1: "b c d",
        2: " a\n\ne\tf ",
        3: None,
        4: "b c",
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_windows(make_documents_df(spark, [])).collect() == []
