import random

import pytest

from claimlake.llm import frames
from claimlake.llm.line_dedup import remove_duplicate_lines
from tests.compare import assert_same_rows, physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.plans import assert_native_plan


def apply_random_edits(line: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.choice(
            [0, len(line), rng.randrange(len(line) + 1), rng.randrange(len(line) + 1)]
        )
        line = (
            line[:pos]
            + rng.choice(["", "x", "é", "\U0001f600"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def test_removals_match_brute_force_on_edge_cases(spark, stored_steps):
    rows = [
        *dict(make_edge_case_documents()[::-1]).items(),
        (40, generate_text(17, 120)),
    ]
    rows.append((2**62 + 1, apply_random_edits(rows[0][1], 1, random.Random(4))))
    deduped_df = remove_duplicate_lines(make_documents_df(spark, rows))
    assert_same_rows(
        deduped_df.select("doc_id", "text", "removed_lines"),
        brute_force.duplicate_lines(rows),
    )
    assert_columns_preserved(deduped_df)
    assert_native_plan(deduped_df, stored_steps)


@pytest.mark.parametrize(("max_edits", "longest"), [(0, 40), (1, 700), (2, 40)])
def test_detects_near_duplicates_for_any_edit_position_and_line_length(
    spark, max_edits, longest
):
    rng = random.Random(max_edits)
    lengths = [
        1,
        2,
        3,
        15,
        16,
        17,
        18,
        33,
        34,
        *(rng.randint(4, longest) for _ in range(25)),
    ]
    originals = [
        generate_text(seed, 200, 200)[:length] for seed, length in enumerate(lengths)
    ] + ["a" * 35]
    lines = [
        apply_random_edits(line, rng.randint(0, max_edits + 1), rng)
        for line in originals
        for _ in range(8)
    ]
    rng.shuffle(lines)
    rows = [(i, "\n".join(lines[i::40])) for i in range(40)]
    deduped_df = remove_duplicate_lines(
        make_documents_df(spark, rows), max_edits, min_near_length=2
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text", "removed_lines"),
        brute_force.duplicate_lines(rows, max_edits, 2),
    )


def test_short_lines_require_exact_match_and_duplicate_ids_keep_shared_line_once(spark):
    rows = [
        (1, "Step 1\nPrinted on 3 May by the office"),
        (2, " Step 1\r\n\nStep 2\n\nPrinted on 4 May by the office"),
    ]
    deduped_df = remove_duplicate_lines(
        make_documents_df(
            spark, [*rows, (3, "both\nleft"), (3, "both\nright"), (4, None)]
        )
    )
    actual = sorted(deduped_df.select("doc_id", "n_lines", "text").collect())
    assert actual[:2] == [(1, 2, rows[0][1]), (2, 5, "\nStep 2\n")] and actual[4] == (
        4,
        0,
        None,
    )
    assert sorted(f"{actual[2].text}\n{actual[3].text}".split()) == [
        "both",
        "left",
        "right",
    ]


def test_falls_back_to_shuffle_join_above_broadcast_limit(spark, set_conf, monkeypatch):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(frames, "MOST_BROADCAST_BYTES", 100)
    rows = [
        (i, f"{generate_text(i, 5)}\nThis page was viewed {i} times")
        for i in range(1000, 1200, 7)
    ]
    deduped_df = remove_duplicate_lines(make_documents_df(spark, rows))
    assert_same_rows(
        deduped_df.select("doc_id", "text", "removed_lines"),
        brute_force.duplicate_lines(rows),
    )
    assert "Broadcast" not in physical_plan(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_lines(make_documents_df(spark, [])).collect() == []
