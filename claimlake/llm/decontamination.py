"""Detect benchmark contamination using suffix arrays built over the training documents.

Each task splits its documents into shards, builds a word-level suffix array per shard, and binary-searches it for every
suffix of every benchmark item. Documents are searched in their input partitions, so large sources and common passages
cause no skew. The benchmark is sent to the tasks in blocks sized by bytes. A single block needs no shuffle. Each
additional block costs a scan that materializes only its matches, and one join attaches them all to the documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Matches are exact.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    lit,
    nullif,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from claimlake.functions import record
from claimlake.llm.arrays import (
    slice_by_size,
    build_list_array,
    merge_intervals,
    lengths_to_parent_indices,
    concat_ranges,
    build_struct_array,
)
from claimlake.llm.frames import (
    MAX_ROW_ID,
    ROW_KEY,
    KeyedDocuments,
    store,
    text_bytes,
    rebatch_by_text_size,
    text_udf,
    unique_column_name,
)
from claimlake.llm.suffixes import bisect, build_suffix_array, concat_with_sentinels
from claimlake.llm.words import ALPHANUMERIC, split_words
from claimlake.operators.joins import union_all

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 8 << 20

_OCCURRENCE_BATCH_SIZE = 1 << 20
# Sentinel for words outside a shard's vocabulary and for the end of an item. It never matches.
_ABSENT = -1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the items in ``benchmark`` (``item_id``, ``text``).

    An n-gram is ``window`` consecutive words of an item, or the whole item if it is shorter. Adds these columns:

    * ``n_words``: the document's word count;
    * ``matches``: the sorted maximal spans covered by each item's n-grams, as ``start``, ``length`` (in words) and
      ``item_id`` (as a string);
    * ``n_hit``: the number of words covered by any match;
    * ``item_ids``: the distinct ids of the matching items, sorted as strings.

    Each row is checked independently, regardless of its length, id or duplicates. Null or empty text on either side
    has no words and produces no matches, and an empty benchmark matches nothing. Items with the same id count as one.
    Items with a null id count towards ``n_hit`` but are omitted from ``item_ids``.
    """
    searches = (
        _search_block(items, window)
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    first_search = next(searches)
    docs, extra_cols = _with_additional_matches(docs, searches)
    result_col = unique_column_name(docs, "found")
    matches_col = unique_column_name(docs, "all_matches")
    docs = docs.withColumn(result_col, first_search).withColumn(
        matches_col, concat(*extra_cols, f"{result_col}.matches")
    )
    item_ids = array_sort(array_distinct(array_compact(f"{matches_col}.item_id")))
    matches = sort_array(matches_col)
    output_cols = {
        "n_words": col(f"{result_col}.n_words"),
        "matches": matches,
        "n_hit": _count_covered_words(matches),
        "item_ids": item_ids,
    }
    return docs.withColumns(output_cols).drop(result_col, matches_col, *extra_cols)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents flagged by ``find_contamination``. The rest, including those without text, are unchanged."""
    annotated_df = find_contamination(
        docs.select("text", struct("*").alias("document")), benchmark, window
    )
    return annotated_df.filter(size("matches") == 0).select("document.*")


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the longest prefix of each benchmark item suffix that occurs in any document.

    Returns ``item_id`` (as a string), ``item_start``, ``length``, ``doc_id`` and ``doc_start``, with positions and
    lengths in words. Ties are broken by lowest ``doc_id`` (nulls last), then earliest position. Suffixes whose first
    word occurs in no document are omitted.
    """
    texts = docs.select(
        coalesce(col("doc_id").cast("long"), lit(MAX_ROW_ID)).alias("doc_id"),
        text_bytes(),
    )
    schema = "item_id string, item_start long, length long, doc_id long, doc_start long"
    blocks = _iter_benchmark_blocks(benchmark, block_bytes)
    partial_dfs = (
        texts.mapInArrow(
            partial(_find_longest_matches_in_partition, items=items), schema
        )
        for items in blocks
    )
    best = F.min(
        record(minus_length=-col("length"), doc_id="doc_id", doc_start="doc_start")
    ).alias("best")
    longest_df = union_all(
        store(df.groupBy("item_id", "item_start").agg(best), "longest")
        for df in partial_dfs
    )
    length = -col("best.minus_length")
    doc_id = nullif("best.doc_id", lit(MAX_ROW_ID))
    return longest_df.select(
        "item_id",
        "item_start",
        length.alias("length"),
        doc_id.alias("doc_id"),
        "best.doc_start",
    )


def _search_block(items: "_Items", window: int) -> Column:
    """Return a struct column with the ``n_words`` of ``text`` and its ``matches`` against one benchmark block."""
    return_type = "struct<n_words: long, matches: array<struct<start: long, length: long, item_id: string>>>"
    return text_udf(
        partial(_find_matches, items=items, window=window), return_type, SHARD_BYTES
    )(text_bytes())


def _with_additional_matches(
    docs: DataFrame, searches: Iterator[Column]
) -> tuple[DataFrame, list[str]]:
    """Join the matches from ``searches``, if any, to ``docs``. Return the result and the added column names."""
    if (first_search := next(searches, None)) is None:
        return docs, []
    keyed_docs = KeyedDocuments(docs)
    scans = (
        keyed_docs.select(search.alias("found"))
        for search in chain([first_search], searches)
    )
    matches = (
        store(scan.select(*ROW_KEY, explode("found.matches").alias("match")), "matches")
        for scan in scans
    )
    matches_by_key = (
        union_all(matches)
        .groupBy(*ROW_KEY)
        .agg(collect_set("match").alias("further_matches"))
    )
    docs, matches_col = keyed_docs.attach(
        store(matches_by_key, "contamination"), "further_matches"
    )
    return docs.withColumn(matches_col, coalesce(matches_col, array())), [matches_col]


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start position."""

    def add_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        return record(
            words=acc["words"] + end - greatest(acc["end"], match["start"]), end=end
        )

    zero = lit(0).cast("long")
    return aggregate(matches, record(words=zero, end=zero), add_match)["words"]


class _Items(NamedTuple):
    """A block of tokenized benchmark items. Each numpy array has one entry per word, and therefore per suffix."""

    ids: pa.Array
    vocabulary: pa.Array
    codes: np.ndarray  # Index of the word in ``vocabulary``.
    item: np.ndarray  # Index of the word's item in ``ids``.
    position: np.ndarray  # Zero-based position of the word in its text.
    remaining: np.ndarray  # Length of the suffix that starts at this word.
    needle: np.ndarray  # Index of the word once a sentinel is appended to each text.


def _iter_benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[_Items]:
    """Yield the benchmark in one or more blocks of about ``block_bytes``. Texts with the same id share a block."""
    items = benchmark.select(col("item_id").cast("string"), text_bytes())
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    block_id = pmod(
        xxhash64(coalesce(col("item_id").cast("binary"), "text")), lit(num_blocks)
    )
    for i in range(num_blocks):
        table = (
            items.filter((block_id == i) & (octet_length("text") > 0))
            .distinct()
            .toArrow()
        )
        ids = (
            table["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        words = split_words(table["text"].combine_chunks(), ALPHANUMERIC)
        (codes, vocabulary), text_idx = words.encode(), lengths_to_parent_indices(
            words.counts
        )
        word_idx = np.arange(len(codes))
        position = word_idx - words.offsets[text_idx]
        remaining = words.offsets[text_idx + 1] - word_idx
        item_idx = ids.indices.to_numpy().astype(np.int64)[text_idx]
        yield _Items(
            ids.dictionary,
            vocabulary,
            codes,
            item_idx,
            position,
            remaining,
            word_idx + text_idx,
        )


class _Shard:
    """A suffix array over a batch of training texts, with a benchmark block encoded in the same vocabulary."""

    def __init__(self, texts: pa.Array, items: _Items):
        words = split_words(texts, ALPHANUMERIC)
        codes, vocabulary = words.encode()
        self.word_counts = words.counts
        self._text_starts = words.offsets + np.arange(len(words.offsets))
        self._symbols = concat_with_sentinels(codes, words.offsets)
        self._items = items
        self.order = build_suffix_array(self._symbols)

        shard_codes = (
            pc.index_in(items.vocabulary, vocabulary).fill_null(_ABSENT).to_numpy()
        )
        self._needles = np.full(int(items.needle.max(initial=0)) + 2, _ABSENT, np.int32)
        self._needles[items.needle] = np.where(
            shard_codes == _ABSENT, _ABSENT, shard_codes + len(texts)
        )[items.codes]

    def search(
        self, suffixes: np.ndarray, lengths: np.ndarray, after: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        return bisect(
            self._symbols,
            self.order,
            self._needles,
            self._items.needle[suffixes],
            lengths,
            after,
        )

    def longest(self) -> np.ndarray:
        """Return the length of the longest prefix of each item suffix that occurs in the shard."""
        return self.search(np.arange(len(self._items.codes)), self._items.remaining)[1]

    def rows(
        self, suffixes: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (start, count) range in ``order`` that matches the first ``lengths`` words of each suffix."""
        lower_bound = self.search(suffixes, lengths)[0]
        return lower_bound, self.search(suffixes, lengths, after=True)[0] - lower_bound

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert shard positions taken from ``order`` to (text index, word offset)."""
        text_idx = np.searchsorted(self._text_starts, positions, side="right") - 1
        return text_idx, positions - self._text_starts[text_idx]


def _find_matches(texts: pa.Array, items: _Items, window: int) -> pa.Array:
    shard = _Shard(texts, items)
    min_len = np.minimum(window, items.position + items.remaining)
    hits = np.flatnonzero(shard.longest() >= min_len)
    # Deduplicate repeated n-grams within an item so that each is looked up once.
    item_idx, length, lo, count = np.unique(
        [items.item[hits], min_len[hits], *shard.rows(hits, min_len[hits])], axis=1
    )

    spans = np.empty((3, 0), np.int64)
    for batch in slice_by_size(count, _OCCURRENCE_BATCH_SIZE):
        starts = shard.order[concat_ranges(lo[batch], count[batch])]
        new_spans = [
            np.repeat(item_idx[batch], count[batch]),
            starts,
            starts + np.repeat(length[batch], count[batch]),
        ]
        spans = np.array(merge_intervals(*np.hstack([spans, new_spans])))
    item_idx, starts, ends = spans[:, np.argsort(spans[1])]
    text_idx, start = shard.locate(starts)
    matches = build_list_array(
        len(texts),
        text_idx,
        start=start,
        length=ends - starts,
        item_id=items.ids.take(item_idx),
    )
    return build_struct_array(n_words=shard.word_counts, matches=matches)


def _find_longest_matches_in_partition(
    batches: Iterator[pa.RecordBatch], items: _Items
) -> Iterator[pa.RecordBatch]:
    """Yield the longest match for each item suffix across all shards of one partition."""
    length, doc_id, doc_start = best = np.zeros((3, len(items.codes)), np.int64)
    for chunk in rebatch_by_text_size(batches, SHARD_BYTES):
        chunk = chunk.sort_by("doc_id")
        shard = _Shard(chunk["text"], items)
        match_lengths = shard.longest()
        candidates = np.flatnonzero(match_lengths >= np.maximum(length, 1))
        row_ranges, inverse = np.unique(
            shard.rows(candidates, match_lengths[candidates]),
            axis=1,
            return_inverse=True,
        )
        earliest = np.array(
            [shard.order[lo : lo + count].min() for lo, count in row_ranges.T], np.int64
        )
        text_idx, start = shard.locate(earliest[inverse.ravel()])
        ids = chunk["doc_id"].to_numpy()[text_idx]
        is_earlier = (ids < doc_id[candidates]) | (ids == doc_id[candidates]) & (
            start < doc_start[candidates]
        )
        is_better = (match_lengths[candidates] > length[candidates]) | is_earlier
        best[:, candidates[is_better]] = (
            match_lengths[candidates[is_better]],
            ids[is_better],
            start[is_better],
        )
    columns = [items.ids.take(items.item), items.position, length, doc_id, doc_start]
    yield pa.record_batch(
        columns, ["item_id", "item_start", "length", "doc_id", "doc_start"]
    ).filter(length > 0)
