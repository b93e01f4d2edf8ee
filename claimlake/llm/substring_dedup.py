"""Cross-document substring deduplication using Rabin-Karp hashes over sliding word windows.

Each window gets two independent 64-bit rolling hashes: one selects its bucket and the other identifies it within that
bucket. The bucket count scales with the corpus, keeping the collision probability per window near 1e-13 at any size.

Windows are aggregated in two stages, like any Spark aggregate. Each task deduplicates its own windows map-side and
forwards only the first occurrence, so even a passage in a third of the corpus sends its bucket just one entry per chunk
of text. Entries are shuffled in compressed blocks at about ten bytes per window, under half the size of plain rows.

With millions of buckets, writing to them directly would produce one block per window. Above a fixed bucket count,
blocks are therefore shuffled to a bucket range first, where blocks from many chunks are merged and repartitioned.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnotnull,
    octet_length,
    shiftleft,
    spark_partition_id,
)
from xxhash import xxh3_128_digest

from claimlake.llm.arrays import (
    run_start_mask,
    list_lengths,
    build_list_array,
    merge_intervals,
    lengths_to_parent_indices,
    find_runs,
    build_struct_array,
)
from claimlake.llm.frames import (
    ROW_KEY,
    KeyedDocuments,
    group_round_robin,
    store,
    text_bytes,
    rebatch_by_text_size,
    text_udf,
    with_struct_fields,
)
from claimlake.llm.words import CASE_SENSITIVE, Words, split_words, find_word_offsets

WINDOW_WORDS = 50
# Bytes of input text per bucket. Also the chunk size that a task hashes at a time.
BUCKET_BYTES = 3 << 20
# Maximum number of blocks a chunk's windows are split into. One shuffle handles 51 GB of text, and two handle 840 TB.
FAN_OUT = 1 << 14

# Odd bases for the two rolling hashes, which are computed modulo 2 ** 64.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
# Row indices of a window table, an int64 array with one column per window. The last row is present only when shuffling
# to a bucket range, and holds the offset of the window's bucket from the start of that range.
_HASH, _ID, _VARIANT, _POSITION, _ONWARD = range(5)
_WINDOWS_AT_A_TIME = 1 << 20
_BLOCK_SCHEMA = "bucket int, repeated boolean, size long, block binary"


def remove_repeated_windows(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    bucket_bytes: int = BUCKET_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the original input. Adds
    ``n_words`` (before removal), ``n_removed`` and ``removed``, the merged word intervals as ``start`` and ``end``
    (exclusive). Whitespace in the remaining text is preserved.

    No rows are dropped. Null texts stay null and have no words, texts shorter than a window are unchanged, and long
    texts are processed in full. Rows that share an id, identical or not, are not deduplicated against each other. Null
    ids are unordered, so those rows neither lose text nor cause removals. Empty input returns no rows.
    """
    keyed_docs = KeyedDocuments(docs)
    texts = (
        keyed_docs.select("doc_id", text_bytes())
        .filter(isnotnull("doc_id"))
        .drop("doc_id")
    )
    num_buckets = math.ceil(
        (texts.agg(F.sum(octet_length("text"))).first()[0] or 1) / bucket_bytes
    )
    spans = range_sizes(num_buckets, fan_out)
    emit_blocks = partial(
        _emit_window_blocks,
        window=window,
        buckets=num_buckets,
        span=spans[0],
        chunk_bytes=bucket_bytes,
    )
    blocks = texts.mapInArrow(emit_blocks, _BLOCK_SCHEMA)
    for span, next_span in pairwise(spans):
        blocks = _reshuffle_blocks(blocks, span, next_span)
    grouped_blocks = group_round_robin(blocks, "bucket", num_buckets)
    duplicates = grouped_blocks.applyInArrow(
        _find_bucket_duplicates, "row_id long, variant long, start int, end int"
    )
    runs_per_row = duplicates.groupBy(*ROW_KEY).agg(
        collect_set(shiftleft(col("start").cast("long"), 32) + col("end"))
    )

    joined_df, starts_col = keyed_docs.attach(
        store(runs_per_row.toDF(*ROW_KEY, "starts"), "repeated-windows"), "starts"
    )
    return_type = "struct<text: binary, n_words: long, n_removed: long, removed: array<struct<start: long, end: long>>>"
    deduplicated = text_udf(
        partial(_remove_windows, window=window), return_type, bucket_bytes
    )(text_bytes(), col(starts_col))
    return (
        with_struct_fields(joined_df, deduplicated)
        .withColumn("text", col("text").cast("string"))
        .drop(starts_col)
    )


def rolling_hashes(
    values: np.ndarray, starts: np.ndarray, window: int, base: int
) -> np.ndarray:
    """For each start, compute the sum of ``values[start + i] * base ** i`` over the window, modulo 2 ** 64."""
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(values * _powers(base, len(values)))]
    )
    return (prefix_sums[starts + window] - prefix_sums[starts]) * _powers(
        pow(base, -1, 1 << 64), len(values)
    )[starts]


def range_sizes(buckets: int, fan_out: int) -> list[int]:
    """Return the bucket range size for each shuffle, ending at 1, using the fewest shuffles with balanced fan-out."""
    num_shuffles = max(math.ceil(math.log(buckets, fan_out)), 1)
    stage_fan_out = math.ceil(buckets ** (1 / num_shuffles))
    return [stage_fan_out**remaining for remaining in reversed(range(num_shuffles))]


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def _window_hashes(
    words: Words, starts: np.ndarray, window: int
) -> Iterator[np.ndarray]:
    """Yield the windows' identity hashes, followed by the hashes that select their buckets."""
    codes, vocabulary = words.encode()
    hash_halves = (
        np.frombuffer(b"".join(map(xxh3_128_digest, vocabulary.to_pylist())), "<u8")
        .reshape(-1, 2)
        .T
    )
    return (
        rolling_hashes(half[codes], starts, window, base)
        for half, base in zip(hash_halves, _HASH_BASES)
    )


def _emit_window_blocks(
    batches: Iterator[pa.RecordBatch],
    window: int,
    buckets: int,
    span: int,
    chunk_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of candidate first occurrences, and blocks of known duplicates flagged as ``repeated``."""
    for chunk in rebatch_by_text_size(batches, chunk_bytes):
        words = split_words(chunk["text"], CASE_SENSITIVE)
        starts, counts = words.windows(window)
        identity_hashes, bucket_hashes = _window_hashes(words, starts, window)
        keys = (np.repeat(chunk[name].to_numpy(), counts) for name in ROW_KEY)
        table = np.array(
            [
                identity_hashes.view(np.int64),
                *keys,
                starts - np.repeat(words.offsets[:-1], counts),
            ]
        )
        is_first, is_duplicate = _split_first_and_duplicates(table)
        yield _partition_windows(
            table[:, is_first],
            (bucket_hashes[is_first] >> np.uint64(24)).view(np.int64) % buckets,
            span,
        )
        table[_HASH] = 0
        yield _encode_blocks(
            table[:, is_duplicate],
            (table[_ID, is_duplicate] ^ table[_VARIANT, is_duplicate]) % buckets,
            True,
        )


def _partition_windows(
    table: np.ndarray, buckets: np.ndarray, span: int
) -> pa.RecordBatch:
    """Partition windows into one block per range of ``span`` buckets."""
    if span == 1:
        return _encode_blocks(table, buckets, False)
    return _encode_blocks(
        np.vstack([table, buckets % span]), buckets - buckets % span, False
    )


def _reshuffle_blocks(blocks: DataFrame, span: int, next_span: int) -> DataFrame:
    """Merge the blocks for ranges of ``span`` buckets and repartition them into ranges of ``next_span`` buckets."""

    def merge_and_partition(tables: list[np.ndarray]) -> pa.RecordBatch:
        table = np.hstack(tables)
        return _partition_windows(table[:_ONWARD], table[_ONWARD], next_span)

    def repartition_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered, num_windows = [], 0
        for batch in batches:
            yield batch.filter(batch["repeated"]).drop_columns("lane")
            for block in batch.filter(pc.invert(batch["repeated"])).to_pylist():
                buffered.append(
                    _decode_block(block["block"], block["size"], _ONWARD + 1)
                )
                buffered[-1][_ONWARD] += block["bucket"]
                if (num_windows := num_windows + block["size"]) > _WINDOWS_AT_A_TIME:
                    yield merge_and_partition(buffered)
                    buffered, num_windows = [], 0
        if buffered:
            yield merge_and_partition(buffered)

    # Salt each range into as many groups as it has buckets, so each group holds about one bucket's worth of windows.
    salted_key = col("bucket") - col("bucket") % span + spark_partition_id() % span
    return (
        blocks.withColumn("lane", salted_key)
        .groupBy("lane")
        .applyInArrow(repartition_blocks, _BLOCK_SCHEMA)
    )


def _find_bucket_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's duplicate windows as runs of start positions. Only first occurrences are retained in memory."""
    buffered = [np.empty((4, 0), np.int64)]
    num_pending = 0
    for block in (row for batch in batches for row in batch.to_pylist()):
        table = _decode_block(block["block"], block["size"])
        if block["repeated"]:
            yield _merge_starts_into_runs(table)
            continue
        buffered.append(table)
        if (num_pending := num_pending + block["size"]) > _WINDOWS_AT_A_TIME:
            is_first, is_duplicate = _split_first_and_duplicates(
                table := np.hstack(buffered)
            )
            buffered, num_pending = [table[:, is_first]], 0
            yield _merge_starts_into_runs(table[:, is_duplicate])
    table = np.hstack(buffered)
    yield _merge_starts_into_runs(table[:, _split_first_and_duplicates(table)[1]])


def _split_first_and_duplicates(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the first occurrences (smallest id per hash) and the duplicates (any larger id).

    A window repeated within one input row counts only at its first position. Its other positions are in neither mask.
    """
    candidates = np.flatnonzero(
        _approx_isin(table[_HASH], _find_duplicate_values(table[_HASH]))
    )
    candidates = candidates[np.lexsort(table[::-1, candidates])]
    hashes, ids, variants, _ = table[:, candidates]
    first_in_row, (run_starts, run_lengths) = run_start_mask(
        hashes, ids, variants
    ), find_runs(hashes)
    has_larger_id = ids > np.repeat(ids[run_starts], run_lengths)
    is_first = np.ones(table.shape[1], bool)
    is_duplicate = np.zeros(table.shape[1], bool)
    is_first[candidates], is_duplicate[candidates] = (
        first_in_row & ~has_larger_id,
        first_in_row & has_larger_id,
    )
    return is_first, is_duplicate


def _find_duplicate_values(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[~run_start_mask(sorted_values)]


def _approx_isin(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Test membership in ``wanted``, allowing false positives. Used as a prefilter to avoid sorting non-matches."""
    prefix_bits = 22
    seen = np.zeros(1 << prefix_bits, bool)
    seen[wanted >> (64 - prefix_bits)] = True
    return seen[hashes >> (64 - prefix_bits)]


def _merge_starts_into_runs(table: np.ndarray) -> pa.RecordBatch:
    run_starts, run_lengths = find_runs(
        table[_ID], table[_VARIANT], table[_POSITION] - np.arange(table.shape[1])
    )
    _, ids, variants, starts = np.ascontiguousarray(table[:, run_starts])
    columns = [
        ids,
        variants,
        starts.astype(np.int32),
        (starts + run_lengths).astype(np.int32),
    ]
    return pa.record_batch(columns, [*ROW_KEY, "start", "end"])


def _encode_blocks(
    table: np.ndarray, buckets: np.ndarray, is_duplicate: bool
) -> pa.RecordBatch:
    """Encode one block of windows per bucket using delta encoding, byte shuffling and zstd compression."""
    order = np.sort(buckets << 32 | np.arange(len(buckets))) & 0xFFFFFFFF
    table, (starts, sizes) = table.take(order, axis=1), find_runs(buckets[order])
    deltas = np.diff(table, prepend=0)
    deltas[:, starts] = table[:, starts]
    delta_bytes = (
        deltas.astype("<i8", copy=False).view(np.uint8).reshape(len(table), -1, 8)
    )
    byte_planes = np.ascontiguousarray(delta_bytes.transpose(0, 2, 1))
    codec = pa.Codec("zstd", 1)
    blocks = [
        codec.compress(byte_planes[:, :, start : start + size].tobytes(), asbytes=True)
        for start, size in zip(starts, sizes)
    ]
    bucket_ids = buckets[order[starts]].astype(np.int32)
    columns = [
        bucket_ids,
        np.full(len(sizes), is_duplicate),
        sizes,
        pa.array(blocks, pa.binary()),
    ]
    return pa.record_batch(columns, ["bucket", "repeated", "size", "block"])


def _decode_block(block: bytes, size: int, num_rows: int = 4) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(block, num_rows * 8 * size, "zstd"), np.uint8
    ).reshape(num_rows, 8, size)
    return (
        np.ascontiguousarray(byte_planes.transpose(0, 2, 1))
        .view("<i8")
        .reshape(num_rows, size)
        .cumsum(axis=1)
    )


def _remove_windows(texts: pa.Array, start_runs: pa.ListArray, window: int) -> pa.Array:
    """Remove the windows that start in ``start_runs`` (start << 32 | end), and their duplicates in the same text."""
    words = split_words(texts, CASE_SENSITIVE)
    starts, counts = words.windows(window)
    text_idx = lengths_to_parent_indices(counts)
    packed_runs = start_runs.flatten().to_numpy()
    first_window = (np.cumsum(counts) - counts)[
        lengths_to_parent_indices(list_lengths(start_runs))
    ]
    start_counts, end_counts = (
        np.bincount(first_window + pos, minlength=len(starts) + 1)
        for pos in np.divmod(packed_runs, 1 << 32)
    )
    is_duplicate = np.cumsum(start_counts - end_counts)[:-1] > 0

    per_text_hashes = (
        next(_window_hashes(words, starts, window)).view(np.int64) + text_idx
    )
    candidates = np.flatnonzero(
        _approx_isin(per_text_hashes, _find_duplicate_values(per_text_hashes))
    )
    is_duplicate[candidates] = np.isin(
        per_text_hashes[candidates],
        per_text_hashes[candidates[is_duplicate[candidates]]],
    )

    positions = starts[is_duplicate] - words.offsets[text_idx[is_duplicate]]
    parent_idx, span_starts, span_ends = merge_intervals(
        text_idx[is_duplicate], positions, positions + window
    )
    output_texts = texts.to_pylist()
    for i, count in zip(*find_runs(parent_idx)):
        text = output_texts[parent_idx[i]]
        bounds = find_word_offsets(text, CASE_SENSITIVE)[
            [span_starts[i : i + count], span_ends[i : i + count]]
        ].tolist()
        output_texts[parent_idx[i]] = b"".join(
            text[start:end] for start, end in zip([0, *bounds[1]], [*bounds[0], None])
        )
    return build_struct_array(
        text=pa.array(output_texts, pa.binary()),
        n_words=words.counts,
        n_removed=np.bincount(parent_idx, span_ends - span_starts, len(texts)).astype(
            np.int64
        ),
        removed=build_list_array(
            len(texts), parent_idx, start=span_starts, end=span_ends
        ),
    )
