"""Tokenization of documents and conversations into examples that fit the training sequence length.

Each example has ``ids`` (token ids packed as little-endian uint32), ``length`` (the token count) and ``loss_tokens``
(the number of tokens that contribute to the loss).
"""

import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    char,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    make_valid_utf8,
    repeat,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from claimlake.llm.arrays import (
    list_lengths,
    build_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from claimlake.llm.frames import text_udf
from claimlake.llm.words import CASE_SENSITIVE, split_words

ID_BYTES = 4
# Conversations are split at every multiple of this turn number, so no task has to hold an unbounded conversation.
TURNS_PER_PART = 64

_CHUNK_BYTES = 3 << 20
# Maximum number of words cached per Python worker (about 50 MB).
_MOST_CACHED_WORDS = 1 << 20
_WORDS_PER_CALL = 512


class TokenizerFile:
    """A ``tokenizers`` definition file and the EOS token id that ends each document or turn.

    Set ``ignores_white_space`` if the tokenizer splits on ASCII whitespace and discards it. Texts can then be tokenized
    word by word, encoding each distinct word only once, which is several times faster.
    """

    def __init__(
        self,
        name: str,
        end_id: int,
        ignores_white_space: bool = False,
        folder: str | None = None,
    ):
        """Read the file ``name`` on the submitting machine, relative to ``folder`` (default: ``$TOKENIZER_DIR``)."""
        self.definition = Path(
            folder or os.environ.get("TOKENIZER_DIR", ""), name
        ).read_text("utf-8")
        self.end_id = end_id
        self.ignores_white_space = ignores_white_space

    def pieces(self, spark: SparkSession, max_tokens: int) -> Column:
        """Tokenize ``text``, append EOS and split into segments of ``max_tokens``. The last segment may be shorter."""
        broadcast_state = spark.sparkContext.broadcast({"definition": self.definition})
        encode = _encode_by_word if self.ignores_white_space else _encode_whole
        tokenize = partial(
            _tokenize_and_split,
            shared=broadcast_state,
            encode=encode,
            end_id=self.end_id,
            max_tokens=max_tokens,
        )
        return_type = (
            "array<struct<start: long, length: long, doc_tokens: long, ids: binary>>"
        )
        return text_udf(tokenize, return_type, _CHUNK_BYTES)(
            make_valid_utf8("text").cast("binary")
        )


def tokenize_documents(
    docs: DataFrame, tokenizer: TokenizerFile, max_tokens: int
) -> DataFrame:
    """Tokenize each document into examples of at most ``max_tokens`` tokens, all of which contribute to the loss.

    Each example also has its ``doc_id``, its ``start`` token offset in the document, and the document's ``doc_tokens``.
    Every row is treated as a document, regardless of its id or any duplicates. Null or empty texts produce only the EOS
    token, and long texts are split, never truncated. Other columns are ignored. Empty input returns no rows.
    """
    segments = docs.select(
        "doc_id", tokenizer.pieces(docs.sparkSession, max_tokens).alias("pieces")
    )
    return segments.select("doc_id", inline("pieces")).withColumn(
        "loss_tokens", col("length")
    )


def tokenize_conversations(
    turns: DataFrame,
    tokenizer: TokenizerFile,
    max_tokens: int,
    loss_role: str = "assistant",
) -> DataFrame:
    """Tokenize conversations (``conv_id``, ``turn``, ``role``, ``text``), with loss only on ``loss_role`` turns.

    Each ``part`` of ``TURNS_PER_PART`` turns is split into examples every ``max_tokens`` tokens. Each example also has
    its ``conv_id``, its ``start`` offset in the part, and ``loss_mask``, one byte (0 or 1) per token. Rows are
    deduplicated by id and turn, keeping the smallest role and text. A row with a null id or turn forms its own part,
    and null text is treated as empty.
    """
    null_key_part = when(
        isnull("conv_id") | isnull("turn"), xxhash64("turn", "role", "text")
    )
    part = coalesce(null_key_part, floor(col("turn") / TURNS_PER_PART)).alias("part")
    turns = turns.groupBy("conv_id", part, "turn").agg(
        F.min(struct("role", "text")).alias("said")
    )
    turns = turns.select("conv_id", "part", "turn", "said.*")
    turns = turns.withColumn("pieces", tokenizer.pieces(turns.sparkSession, max_tokens))
    segments = turns.select("conv_id", "part", "turn", "role", inline("pieces"))

    # A segment either falls within one example or spans the boundary between two.
    end = F.sum("length").over(
        Window.partitionBy("conv_id", "part").orderBy("turn", "start")
    )
    segments = segments.withColumn("end", end).withColumn(
        "begin", col("end") - col("length")
    )
    example_starts = sequence(
        col("begin") - col("begin") % max_tokens,
        col("end") - 1,
        lit(max_tokens).cast("long"),
    )
    slice_start = greatest("begin", "start")
    slice_len = (least("end", col("start") + max_tokens) - slice_start).cast("int")
    is_loss_role = col("role").eqNullSafe(loss_role)
    token_slice = struct(
        "begin",
        substring(
            "ids",
            ((slice_start - col("begin")) * ID_BYTES + 1).cast("int"),
            slice_len * ID_BYTES,
        ).alias("ids"),
        repeat(char(is_loss_role.cast("int")), slice_len)
        .cast("binary")
        .alias("loss_mask"),
    )
    examples = segments.withColumn("start", explode(example_starts)).groupBy(
        "conv_id", "part", "start"
    )
    sorted_slices = sort_array(collect_list(token_slice))
    return examples.agg(
        F.sum(slice_len).alias("length"),
        F.sum(slice_len * is_loss_role.cast("int")).alias("loss_tokens"),
        *(
            concat_bytes(sorted_slices[name]).alias(name)
            for name in ("ids", "loss_mask")
        ),
    )


def concat_bytes(parts: Column) -> Column:
    return aggregate(parts, lit(b""), lambda acc, part: concat(acc, part))


def _tokenize_and_split(
    texts: pa.Array, shared: Broadcast, encode: Callable, end_id: int, max_tokens: int
) -> pa.Array:
    # Workers reuse a broadcast value across tasks, including any mutations, so it doubles as a per-worker cache.
    state = shared.value
    if "tokenizer" not in state:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        state["tokenizer"] = Tokenizer.from_str(state["definition"])
        state["tokenizer"].no_truncation()
        state["tokenizer"].no_padding()
    ids, offsets = encode(texts.fill_null(b""), state)
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
    token_counts = np.diff(offsets) + 1

    segment_counts = -(-token_counts // max_tokens)
    text_idx = lengths_to_parent_indices(segment_counts)
    starts = concat_ranges(np.zeros_like(segment_counts), segment_counts) * max_tokens
    lengths = np.minimum(token_counts[text_idx] - starts, max_tokens)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * ID_BYTES),
        pa.py_buffer(ids),
    ]
    segments = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
    return build_list_array(
        len(texts),
        text_idx,
        start=starts,
        length=lengths,
        doc_tokens=token_counts[text_idx],
        ids=segments,
    )


def _encode_whole(texts: pa.Array, state: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offset of each text."""
    encode = partial(state["tokenizer"].encode, add_special_tokens=False)
    encoded = [
        np.array(encode(text.decode()).ids, np.uint32) for text in texts.to_pylist()
    ]
    return np.concatenate(encoded), lengths_to_offsets([len(ids) for ids in encoded])


def _encode_by_word(texts: pa.Array, state: dict) -> tuple[np.ndarray, np.ndarray]:
    """Encode like ``_encode_whole``, but call the tokenizer only for words missing from this worker's cache."""
    words = split_words(texts, CASE_SENSITIVE)
    codes, vocabulary = words.encode()
    cached_words, cached_ids = state.get(
        "cache", (vocabulary[:0], pa.array([], pa.list_(pa.uint32())))
    )

    vocab_idx = pc.index_in(cached_words, vocabulary).fill_null(-1).to_numpy()
    cache_idx = np.full(len(vocabulary), -1)
    cache_idx[vocab_idx[vocab_idx >= 0]] = np.flatnonzero(vocab_idx >= 0)
    cache_misses = np.flatnonzero(cache_idx < 0)
    cache_idx[cache_misses], new_words = len(cached_words) + np.arange(
        len(cache_misses)
    ), vocabulary.take(cache_misses)
    batches = (
        new_words[start : start + _WORDS_PER_CALL]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL)
    )
    cached_words = pa.concat_arrays([cached_words, new_words])
    cached_ids = pa.concat_arrays(
        [cached_ids, *(_encode_words(state["tokenizer"], batch) for batch in batches)]
    )

    # When the cache overflows, keep its older half, since frequent words tend to be seen first.
    cache_size = (
        len(cached_words)
        if len(cached_words) <= _MOST_CACHED_WORDS
        else _MOST_CACHED_WORDS // 2
    )
    state["cache"] = cached_words[:cache_size], cached_ids[:cache_size]
    ids_per_word = cached_ids.take(cache_idx).take(codes)
    return (
        ids_per_word.flatten().to_numpy(),
        lengths_to_offsets(list_lengths(ids_per_word))[words.offsets],
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    decoded_words = [word[:-1].decode() for word in words.to_pylist()]
    encoding = tokenizer.encode(
        decoded_words, is_pretokenized=True, add_special_tokens=False
    )
    offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), pa.array(encoding.ids, pa.uint32())
    )
