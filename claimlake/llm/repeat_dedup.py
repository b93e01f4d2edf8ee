"""Remove every long byte string that occurs more than once in a corpus, using a run-length index per shard.

A window is a substring of the minimum length that counts as a repeat. Data is sharded by content, so identical windows
always end up in the same index regardless of their position:

1. Each window selects an *anchor*, a shorter substring determined only by the window's content (a minimizer).
   Consecutive windows with the same anchor form a *piece*.
2. A piece whose anchor is selected nowhere else cannot contain a repeat. The remaining pieces are deduplicated, keeping
   a copy count, and sharded by anchor.
3. Each shard builds a ``RunLengthIndex``, streams its matching statistics, and marks matches at least one window long.

A skewed anchor, whose distinct pieces do not fit in a shard, is split without losing matches: its pieces are processed
recursively as a separate corpus with longer anchors. The recursion ends at the latest when the anchor is the whole
window and therefore has a single piece.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    get,
    inline,
    isnotnull,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    substring,
    when,
)
from xxhash import xxh3_64_intdigest

from claimlake.llm.arrays import (
    slice_by_size,
    list_lengths,
    build_list_array,
    merge_intervals,
    lengths_to_offsets,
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
    text_udf,
    with_struct_fields,
)
from claimlake.llm.run_length_index import RunLengthIndex
from claimlake.operators.joins import lookup, sparse_lookup

WINDOW_BYTES = 400
# Target index size, and the maximum that a single anchor may contribute. Building an index takes about 100 bytes of
# memory per input byte, and small indexes fit in the CPU cache.
SHARD_BYTES = 1 << 18

_MAX_SHARDS = (1 << 31) - 1
_CHUNK_BYTES = 2 << 20
_WINDOWS_AT_A_TIME = 1 << 15
# Each recursive split divides the number of candidate anchors per window by this factor.
_NARROWING_FACTOR = 20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PIECE_KEY = ["anchor", "digest"]


def remove_long_repeats(
    docs: DataFrame, window: int = WINDOW_BYTES, anchor_limit_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove from each ``text`` the UTF-8 bytes covered by a ``window``-byte substring that also occurs elsewhere.

    All occurrences are removed, including those within one document, and repeats are detected on the original input.
    Adds ``n_bytes`` (before removal), ``n_removed``, ``removed`` (the maximal spans, as ``start`` and exclusive ``end``)
    and ``kept`` (the remaining bytes). In ``text``, a partially removed character becomes U+FFFD.

    Every row is preserved and treated as a document regardless of its id, so duplicate rows count as repeats. Null text
    stays null and has zero bytes. Text shorter than a window is unchanged, and long text is scanned in full. Empty
    input returns no rows.
    """
    keyed = KeyedDocuments(docs)
    texts = keyed.select(text_bytes(), lit(1).cast("long").alias("copies"))
    max_bytes = max(anchor_limit_bytes, window)
    spans = _find_repeated_spans(
        texts, window, window - window // 4, max_bytes, keyed.has_repeated_ids
    )
    marked, spans_col = keyed.attach(spans, "spans", sparse_lookup)
    schema = "struct<n_bytes: long, n_removed: long, removed: array<struct<start: long, end: long>>, kept: binary>"
    cleaned = with_struct_fields(
        marked,
        text_udf(_remove_spans, schema, _CHUNK_BYTES)(text_bytes(), col(spans_col)),
    ).drop(spans_col)
    return cleaned.withColumn(
        "text", when(isnotnull("text"), make_valid_utf8(col("kept").cast("string")))
    )


def _find_repeated_spans(
    texts: DataFrame,
    window: int,
    choices: int,
    max_bytes: int,
    has_duplicate_keys: bool = False,
) -> DataFrame:
    """Materialize and return, for each text key, the sorted maximal ``spans`` covered by repeated windows.

    ``texts`` has a key, a binary ``text`` and a ``copies`` count. ``choices`` is the number of candidate anchors per
    window.
    """
    occurrences = _locate_shared_anchors(texts, window, choices)
    pieces = _deduplicate_pieces(texts, occurrences, has_duplicate_keys)
    anchor_sizes = pieces.groupBy("anchor").agg(F.sum("length").alias("load"))
    skewed_anchors = store(
        anchor_sizes.filter(col("load") > max_bytes).select("anchor"), "crowded-anchors"
    )
    if choices == 1 or skewed_anchors.isEmpty():
        piece_spans = _mark_repeated_spans(pieces, pieces, window)
    else:
        skewed_pieces = lookup(
            pieces, skewed_anchors, "anchor", "semi"
        ).withColumnsRenamed(dict(zip(_PIECE_KEY, ROW_KEY)))
        skewed_spans = _find_repeated_spans(
            store(skewed_pieces, "crowded-pieces"),
            window,
            max(choices // _NARROWING_FACTOR, 1),
            max_bytes,
        )
        piece_spans = _mark_repeated_spans(
            lookup(pieces, skewed_anchors, "anchor", "anti"), pieces, window
        ).union(skewed_spans)

    matches = lookup(
        occurrences, store(piece_spans, "marked-pieces"), _PIECE_KEY, "inner"
    )
    spans = matches.select(*ROW_KEY, "offset", inline("spans"))
    span = struct(
        *((col("offset") + col(bound)).alias(bound) for bound in ("start", "end"))
    )
    return store(
        _merge_spans(spans.groupBy(*ROW_KEY).agg(collect_set(span).alias("spans"))),
        "repeated-spans",
    )


def _merge_spans(df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``spans`` for each key.

    A recursively split piece has dozens of spans, which would otherwise propagate to every copy.
    """
    bounds = df.select(
        *ROW_KEY,
        sort_array("spans.start").alias("starts"),
        sort_array("spans.end").alias("ends"),
    )
    # There is a gap wherever the number of ended spans equals the number of started spans.
    starts = F.filter(
        "starts", lambda start, i: coalesce(start > get("ends", i - 1), lit(True))
    )
    ends = F.filter(
        "ends", lambda end, i: coalesce(get("starts", i + 1) > end, lit(True))
    )
    return bounds.select(
        *ROW_KEY, arrays_zip(starts.alias("start"), ends.alias("end")).alias("spans")
    )


def _locate_shared_anchors(texts: DataFrame, window: int, choices: int) -> DataFrame:
    """Return the positions of pieces whose anchor is selected more than once. Rows contain hashes but no text."""
    schema = "array<struct<offset: int, length: int, anchor: long, digest: long, times_chosen: int>>"
    split_udf = text_udf(
        partial(_split_into_pieces, window=window, choices=choices),
        schema,
        _CHUNK_BYTES,
    )
    pieces_per_text = texts.select(
        *ROW_KEY, "copies", split_udf(col("text")).alias("pieces")
    )
    occurrences = store(
        pieces_per_text.select(*ROW_KEY, "copies", inline("pieces")), "places"
    )
    shared_anchors = (
        occurrences.groupBy("anchor")
        .agg(F.sum(col("copies") * col("times_chosen")).alias("n"))
        .filter("n > 1")
    )
    return store(lookup(occurrences, shared_anchors, "anchor", "semi"), "shared-places")


def _deduplicate_pieces(
    texts: DataFrame, occurrences: DataFrame, has_duplicate_keys: bool
) -> DataFrame:
    """Return each distinct piece with its ``copies`` count and the ``text`` of one of its occurrences."""
    pieces = occurrences.groupBy(*_PIECE_KEY).agg(
        F.sum("copies").alias("copies"),
        F.min(struct(*ROW_KEY, "offset", "length")).alias("place"),
    )
    piece_ref = struct(*_PIECE_KEY, "copies", "place.offset", "place.length")
    piece_refs = pieces.groupBy(*(f"place.{name}" for name in ROW_KEY)).agg(
        collect_list(piece_ref).alias("requests")
    )
    sources = sparse_lookup(
        texts.select(*ROW_KEY, "text"), store(piece_refs, "requests"), ROW_KEY, "inner"
    )
    text = substring("text", col("offset") + 1, col("length"))
    piece_texts = sources.select("text", inline("requests")).select(
        *_PIECE_KEY, "copies", "length", text.alias("text")
    )
    # Duplicate source rows fan out the join, producing each piece once per duplicate.
    return store(
        piece_texts.distinct() if has_duplicate_keys else piece_texts, "pieces"
    )


def _mark_repeated_spans(
    pieces: DataFrame, all_pieces: DataFrame, window: int
) -> DataFrame:
    """Return the ``spans`` of pieces with repeated windows. The superset ``all_pieces`` determines the shard count."""
    num_shards = min(
        math.ceil((all_pieces.agg(F.sum("length")).first()[0] or 1) / SHARD_BYTES),
        _MAX_SHARDS,
    )
    schema = "anchor long, digest long, spans array<struct<start: int, end: int>>"

    def mark_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("anchor")
        run_starts, _ = find_runs(shard["anchor"].to_numpy())
        anchor_sizes = np.add.reduceat(shard["length"].to_numpy(), run_starts)
        bounds = [*run_starts, len(shard)]
        parts = (
            shard[bounds[part.start] : bounds[part.stop]]
            for part in slice_by_size(anchor_sizes, 2 * SHARD_BYTES)
        )
        return pa.concat_tables(_find_long_matches(part, window) for part in parts)

    sharded = pieces.withColumn("shard", pmod("anchor", lit(num_shards)).cast("int"))
    return group_round_robin(sharded, "shard", num_shards).applyInArrow(
        mark_shard, schema
    )


def _find_long_matches(pieces: pa.Table, window: int) -> pa.Table:
    data = b"".join(pieces["text"].to_pylist())
    lengths = pieces["length"].to_numpy().astype(np.int64)
    index = RunLengthIndex(
        np.frombuffer(data, np.uint8), lengths, pieces["copies"].to_numpy()
    )
    match_starts = np.flatnonzero(index.matching_statistics() >= window)
    offsets = lengths_to_offsets(lengths)
    piece_idx = np.searchsorted(offsets, match_starts, side="right") - 1
    piece_idx, starts, ends = merge_intervals(
        piece_idx,
        match_starts - offsets[piece_idx],
        match_starts - offsets[piece_idx] + window,
    )
    spans = build_list_array(
        len(pieces), piece_idx, start=starts.astype(np.int32), end=ends.astype(np.int32)
    )
    return (
        pieces.select(_PIECE_KEY)
        .append_column("spans", spans)
        .take(np.unique(piece_idx))
    )


def _split_into_pieces(texts: pa.Array, window: int, choices: int) -> pa.Array:
    """Split each text into pieces so that every window belongs to exactly one piece."""
    contents = texts.fill_null(b"").to_pylist()
    data = b"".join(contents)
    offsets = lengths_to_offsets(
        np.array([len(content) for content in contents], np.int64)
    )
    anchor_bytes = window - choices + 1
    change_points, minimizer_positions = _find_minimizers(data, window, choices)

    # A run of windows ends where the minimizer changes, and where windows start or stop crossing a text boundary.
    bounds = np.unique(
        np.concatenate(
            [change_points, offsets, np.maximum(offsets[1:] - window + 1, offsets[:-1])]
        )
    )
    text_idx = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    within_text = bounds[:-1] + window <= offsets[text_idx + 1]
    starts = bounds[:-1][within_text]
    stops = bounds[1:][within_text]
    text_idx = text_idx[within_text]
    anchor_starts = minimizer_positions[
        np.searchsorted(change_points, starts, side="right") - 1
    ]
    anchors = _hash_spans(data, anchor_starts, anchor_starts + anchor_bytes)

    # Periodic text reselects the same anchor every few bytes. Merge those runs to limit the number of pieces.
    run_starts, counts = find_runs(
        text_idx, anchors, (starts - offsets[text_idx]) // window
    )
    starts = starts[run_starts]
    ends = stops[run_starts + counts - 1] + window - 1
    text_idx = text_idx[run_starts]
    hashes = {"anchor": anchors[run_starts], "digest": _hash_spans(data, starts, ends)}
    return build_list_array(
        len(texts),
        text_idx,
        offset=starts - offsets[text_idx],
        length=ends - starts,
        **hashes,
        times_chosen=counts,
    )


def _find_minimizers(
    data: bytes, window: int, choices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the minimizer changes, and the start position of each new minimizer.

    Of its first ``choices`` positions, a window selects the leftmost one whose following bytes have the smallest hash.
    """
    num_windows = max(len(data) - window + 1, 0)
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    anchor_mask = np.uint64((1 << 8 * min(window - choices + 1, 8)) - 1)
    position_mask = np.uint64(0xFFFFFFFF)
    results = [np.empty((2, 0), np.int64)]
    for start in range(0, num_windows, _WINDOWS_AT_A_TIME):
        stop = min(start + _WINDOWS_AT_A_TIME, num_windows) + choices - 1
        hashes = (uint64_view[start:stop] & anchor_mask) * _ODD_MULTIPLIER
        rolling_min = hashes & ~position_mask | np.arange(start, stop, dtype=np.uint64)
        width = 1
        while step := min(width, choices - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        change_points, _ = find_runs(rolling_min)
        results.append(
            np.array(
                [
                    start + change_points,
                    (rolling_min[change_points] & position_mask).astype(np.int64),
                ]
            )
        )
    change_points, minimizer_positions = np.hstack(results)
    run_starts, _ = find_runs(minimizer_positions)
    return change_points[run_starts], minimizer_positions[run_starts]


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = (
        xxh3_64_intdigest(data[start:end]) for start, end in zip(starts.data, ends.data)
    )
    return np.fromiter(hashes, np.uint64, len(starts)).view(np.int64)


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    contents = texts.fill_null(b"").to_pylist()
    sizes = np.array([len(text) for text in contents], np.int64)
    text_idx = lengths_to_parent_indices(list_lengths(spans))
    starts, ends = (bound.to_numpy() for bound in spans.flatten().flatten())
    for i, count in zip(*find_runs(text_idx)):
        original, gaps = contents[text_idx[i]], zip(
            [0, *ends[i : i + count]], [*starts[i : i + count], None]
        )
        contents[text_idx[i]] = b"".join(original[start:end] for start, end in gaps)
    return build_struct_array(
        n_bytes=sizes,
        n_removed=np.bincount(text_idx, ends - starts, len(texts)).astype(np.int64),
        removed=build_list_array(len(texts), text_idx, start=starts, end=ends),
        kept=pa.array(contents, pa.binary()),
    )
