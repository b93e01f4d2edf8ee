import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from claimlake.llm import tokenization
from claimlake.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_by_dot_product,
    pack,
)
from claimlake.llm.queries import TOKENIZER_FILE, packed_documents
from claimlake.llm.tokenization import (
    TokenizerFile,
    tokenize_conversations,
    tokenize_documents,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents_df, make_edge_case_documents, read_rows


def encode(texts: list[str | None], filename: str = TOKENIZER_FILE) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))
    return [
        [*encoding.ids, 1]
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def encode_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def validate_and_group_sequences(chunks: list, limits: SequenceLimits) -> list[list]:
    """Group chunks by sequence, asserting that offsets are contiguous and multi-chunk sequences are within limits."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.offset, chunk.length or 0)):
        assert chunk.offset == sum(
            previous.length or 0 for previous in sequences[chunk.sequence_id]
        )
        sequences[chunk.sequence_id].append(chunk)
    for sequence in sequences.values():
        usage = (
            sum(chunk.length or 0 for chunk in sequence),
            len(sequence),
            sum(chunk.loss_tokens or 0 for chunk in sequence),
        )
        assert len(sequence) == 1 or all(
            used <= limit for used, limit in zip(usage, limits)
        )
    return list(sequences.values())


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_chunks_contain_each_token_once_on_edge_cases(
    spark, monkeypatch, name, by_word
):
    monkeypatch.setattr(tokenization, "_MOST_CACHED_WORDS", 300)
    monkeypatch.setattr(tokenization, "_CHUNK_BYTES", 4000)
    rows = [
        *make_edge_case_documents(),
        (50, "It's é ́x ΟΔΟΣ İ 12<|endoftext|>3   \x1c\x85 a\x0bb 'll"),
    ]
    examples_df = tokenize_documents(
        make_documents_df(spark, rows), TokenizerFile(name, 1, by_word), 500
    )
    expected = [
        (
            doc_id,
            start,
            len(ids[start : start + 500]),
            len(ids),
            encode_token_ids(ids[start : start + 500]),
        )
        for (doc_id, _), ids in zip(rows, encode([text for _, text in rows], name))
        for start in range(0, len(ids), 500)
    ]
    assert_same_rows(
        examples_df.select("doc_id", "start", "length", "doc_tokens", "ids"), expected
    )


def test_dot_product_packing_pairs_complementary_items():
    sizes = np.array(
        [[6, 1, 1], [6, 1, 1], [3, 1, 3], [3, 1, 3], [4, 1, 0], [4, 1, 0]]
    ).T
    bins, offsets = pack_by_dot_product(sizes, np.array([10, 2, 4]))
    assert sorted(sorted(sizes[0, bins == bin_id]) for bin_id in set(bins)) == [
        [3, 6],
        [3, 6],
        [4, 4],
    ]
    assert sorted(offsets) == [0, 0, 0, 3, 3, 4]


@pytest.mark.parametrize(
    "limits",
    [
        SequenceLimits(256, 64, 256),
        SequenceLimits(256, 3, 256),
        SequenceLimits(256, 64, 100),
    ],
)
def test_packing_is_near_optimal_for_each_binding_constraint(spark, limits):
    rng = random.Random(0)
    rows = [
        (key, length, rng.randint(0, length))
        for key in range(1500)
        for length in [rng.randint(1, 100)]
    ]
    packed = pack(
        spark.createDataFrame(rows, "key long, length int, loss_tokens int"),
        ["key"],
        limits,
        500,
    ).collect()
    assert sorted(chunk[:3] for chunk in packed) == rows
    demand = sum(row[1] for row in rows), len(rows), sum(row[2] for row in rows)
    assert len(validate_and_group_sequences(packed, limits)) <= 1.08 * max(
        used / limit for used, limit in zip(demand, limits)
    )


def test_packing_does_not_depend_on_partitioning(spark):
    examples_df = spark.range(400).selectExpr(
        "id", "id * 37 % 90 + 1 AS length", "0 AS loss_tokens"
    )
    assert_same_rows(
        *(
            pack(
                examples_df.repartition(num_partitions),
                ["id"],
                SequenceLimits(128),
                100,
            )
            for num_partitions in (1, 7)
        )
    )


def test_packs_each_edge_case_example_once(spark):
    rows = [(None, None, None), (1, 0, 0), (2, 99, 0), (3, 5, 50), *[(4, 3, 1)] * 60]
    examples_df = spark.createDataFrame(rows, "key long, length int, loss_tokens int")
    conflicting_df = examples_df.selectExpr(
        "*", "'a' AS pool", "'b' AS serial", "'c' AS offset", "'d' AS sequence_id"
    )
    packed = pack(
        conflicting_df, ["key"], SequenceLimits(10, 4, 8), pool_size=20
    ).collect()
    assert_same_rows(
        [chunk[:5] for chunk in packed], [(*row, "a", "b") for row in rows]
    )
    validate_and_group_sequences(packed, SequenceLimits(10, 4, 8))
    assert len({chunk.sequence_id % 4 for chunk in packed if chunk.key == 4}) == 4


def test_empty_input_returns_no_rows(spark):
    examples_df = tokenize_documents(
        make_documents_df(spark, []), TokenizerFile(TOKENIZER_FILE, 1), 8
    )
    assert pack(examples_df, ["doc_id", "start"]).collect() == []


def test_conversations_round_trip_with_loss_on_assistant_turns(spark):
    # Synthetic chat turns.
    turns = [
        (
            1,
            1,
            "assistant",
            "one two three four five six seven eight nine ten eleven twelve thirteen",
        ),
        (1, 0, "user", "count for me"),
        (1, 2, None, None),
        (2, 0, "user", "hello"),
        (2, 1, "assistant", "good day"),
        (None, None, "assistant", "stray"),
    ]
    turns_df = spark.createDataFrame(
        [*turns, turns[3]], "conv_id long, turn long, role string, text string"
    )
    examples_df = tokenize_conversations(
        turns_df, TokenizerFile(TOKENIZER_FILE, 1, True), max_tokens=8
    )
    packed_df = pack(examples_df, ["conv_id", "part", "start"], SequenceLimits(8, 2, 8))
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 8, pad_id=7).collect()
    }
    for row in sequences.values():
        num_tokens = sum(row.segment_lengths)
        assert row.ids[4 * num_tokens :] == encode_token_ids(
            [7] * (8 - num_tokens)
        ) and row.loss_mask[num_tokens:] == bytes(8 - num_tokens)

    restored = defaultdict(list)
    expected = defaultdict(list)
    for chunk in sorted(packed_df.collect(), key=lambda chunk: chunk.start):
        row = sequences[chunk.sequence_id]
        tokens = [*zip(np.frombuffer(row.ids, "<u4").tolist(), row.loss_mask)][
            chunk.offset :
        ][: chunk.length]
        restored[chunk.conv_id] += tokens
        assert chunk.loss_tokens == sum(loss for _, loss in tokens)
    turns.sort(key=lambda turn: turn[1] or 0)
    for (conv_id, _, role, _), ids in zip(turns, encode([turn[3] for turn in turns])):
        expected[conv_id] += [(token_id, int(role == "assistant")) for token_id in ids]
    assert restored == expected


def test_packs_generated_documents_losslessly_with_minimal_padding(
    spark, sample_tables
):
    chunks = packed_documents(spark, sample_tables).collect()
    rows = read_rows(sample_tables, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            start,
            len(ids[start : start + 2048]),
            zlib.crc32(encode_token_ids(ids[start : start + 2048])),
            len(ids),
        )
        for (doc_id, _), ids in zip(rows, encode([text for _, text in rows]))
        for start in range(0, len(ids), 2048)
    ]
    assert_same_rows([chunk[:5] for chunk in chunks], expected)
    assert sum(chunk.length for chunk in chunks) >= 0.99 * 2048 * len(
        validate_and_group_sequences(chunks, SequenceLimits())
    )
