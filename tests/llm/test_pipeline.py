import pyarrow as pa
import pytest

import corpus_pipeline
from claimlake.llm.frames import store
from claimlake.llm.queries import read
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    BENCHMARK_ITEMS,
    assert_columns_preserved,
    make_edge_case_documents,
    generate_text,
    make_arrow_table,
    with_conflicting_columns,
    write_tables,
)

# Synthetic placeholder for an offensive term.
TOXIC_WORD = "blorpish"


def write_input_tables(data_dir, rows, labels) -> str:
    n_chars = pa.array(
        [None if text is None else len(text) for _, text in rows], pa.int64()
    )
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    return write_tables(
        data_dir,
        documents=with_conflicting_columns(
            make_arrow_table(rows).append_column("n_chars", n_chars)
        ),
        labels=pa.Table.from_pylist(
            [dict(zip(schema.names, label)) for label in labels], schema
        ),
        benchmark=make_arrow_table(BENCHMARK_ITEMS if rows else [], "item_id"),
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    toxicity_rows = [
        (100 + i, f"{generate_text(100 + i, 30)} {TOXIC_WORD * (i % 3 == 0)}")
        for i in range(90)
    ]
    labels = [
        (doc_id, 1, int(TOXIC_WORD in text)) for doc_id, text in toxicity_rows[:60]
    ] + [(None, None, 1), (20, 1, None)]
    # The duplicate has different line breaks, so only its SimHash fingerprint can detect it.
    rewrapped_rows = [
        (300, generate_text(300, 400)),
        (301, generate_text(300, 400, per_line=17)),
    ]
    rows = make_edge_case_documents() + toxicity_rows + rewrapped_rows
    data_dir = write_input_tables(tmp_path, rows, labels)

    docs_df, outputs = read(spark, data_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, store(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_df.dtypes
        assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()
        assert_columns_preserved(docs_df)
        outputs[name] = [
            tuple(row) for row in docs_df.select("doc_id", "text").collect()
        ]

    assert_same_rows(
        outputs["toxicity"], [row for row in rows if TOXIC_WORD not in (row[1] or "")]
    )

    texts = dict(outputs["line_dedup"])
    assert 20 not in texts and texts[7] == dict(rows)[7] and texts[21].count("\n") == 0
    assert (texts[30], texts[32], texts[33]) == (None, "", " \n\t\n")

    groups = zip(
        outputs["line_dedup"], brute_force.simhash_groups(outputs["line_dedup"])
    )
    assert_same_rows(
        outputs["simhash_near_dedup"],
        {row for row, (doc_id, _, group) in groups if doc_id == group},
    )
    assert 301 in texts and 301 not in dict(outputs["simhash_near_dedup"])

    hits = zip(
        outputs["simhash_near_dedup"],
        brute_force.contamination(outputs["simhash_near_dedup"], BENCHMARK_ITEMS),
    )
    assert_same_rows(
        outputs["decontamination"], [row for row, (_, _, n_hit, _) in hits if not n_hit]
    )
    assert 26 in dict(outputs["simhash_near_dedup"]) and 26 not in dict(
        outputs["decontamination"]
    )

    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert_same_rows(
        chunks_df.filter("start = 0").select("doc_id"),
        [row[:1] for row in outputs["decontamination"]],
    )


@pytest.mark.parametrize(("rows", "pieces"), [([], 0), ([(None, None)] * 2, 1)])
def test_pipeline_handles_empty_and_all_null_input(spark, tmp_path, rows, pieces):
    assert (
        corpus_pipeline.run(spark, write_input_tables(tmp_path, rows, [])).count()
        == pieces
    )
