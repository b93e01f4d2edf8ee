"""Remove exact and near-duplicate lines with a deletion-neighbourhood join (Bocek, Hunt and Stiller, *Fast Similarity
Search in Large Dictionaries*, 2007), using only built-in Spark functions.

Two strings within k edits can be made equal by deleting at most k characters from each. These deletion variants are
hashed into join keys, and the edit distance of each candidate pair is verified. Three optimisations reduce the cost
without missing any pairs:

* Exact duplicates are grouped first, and only the first occurrence generates variants.
* k edits leave at least one of k + 1 segments unchanged, so lines that share no segment with another are filtered out.
* A single edit leaves its prefix and suffix unchanged. Variants are therefore generated only from *cores*, short
  substrings whose prefix and suffix match another line, so their cost is independent of line length.

Equal variants with the same deletion positions come from lines within k edits of each other. Only the earliest is used
as a join target, which bounds the comparisons per line regardless of how many near duplicates it has.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    levenshtein,
    lit,
    overlay,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from claimlake.functions import record
from claimlake.llm.frames import (
    ROW_KEY,
    KeyedDocuments,
    broadcast_if_small,
    store,
    unique_column_name,
)
from claimlake.operators.joins import lookup

MAX_EDITS = 1
# One edit can change the meaning of a shorter line, such as "Step 1" or "x = 0".
MIN_NEAR_LENGTH = 20

_TRIM_CHARS = " \t\r\x0b\x0c"
_CORE_LENGTH = 16
_CORES_PER_STEP = 16
_LINE_KEY = [*ROW_KEY, "line_no"]
_DIGEST_COLUMNS = ["digest", "second_digest"]


def remove_duplicate_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_near_length: int = MIN_NEAR_LENGTH
) -> DataFrame:
    """Remove lines that duplicate an earlier line from each ``text``, and add ``n_lines`` and ``removed_lines``.

    Lines are split on line feeds, numbered from 0 and compared with surrounding whitespace trimmed. A line is removed
    if it equals an earlier input line, or if both have at least ``min_near_length`` characters and are within
    ``max_edits`` insertions, deletions or substitutions. Lines are ordered by document id, then line number. With more
    than one edit, a line of n characters has about n ** max_edits variants.

    All rows and blank lines are preserved. A null text stays null and has no lines, and long texts and lines are never
    truncated. Null ids sort last. Different texts with the same id are ordered by hash, and duplicate rows count as
    one document and get the same result. Empty input returns no rows.
    """
    keyed_docs = KeyedDocuments(docs)
    duplicates = _find_duplicate_lines(
        keyed_docs.select("text"), max_edits, min_near_length
    )
    annotated, removed_col = keyed_docs.attach(
        broadcast_if_small(duplicates, "removed"), "removed"
    )
    lines_col = unique_column_name(annotated, "lines")
    annotated = annotated.withColumn(lines_col, split("text", "\n"))
    retained_line_nos = array_except(
        sequence(lit(0), array_size(lines_col) - 1), removed_col
    )
    deduped_text = array_join(
        transform(retained_line_nos, lambda line_no: get(lines_col, line_no)), "\n"
    )
    output_columns = {
        "text": when(isnull(removed_col), col("text")).otherwise(deduped_text),
        "n_lines": coalesce(array_size(lines_col), lit(0)).cast("long"),
        "removed_lines": coalesce(removed_col, array().cast("array<int>")),
    }
    return annotated.withColumns(output_columns).drop(lines_col, removed_col)


def _find_duplicate_lines(
    texts: DataFrame, max_edits: int, min_near_length: int
) -> DataFrame:
    """Materialise the line numbers to remove (``removed``), keyed by document, for documents with duplicate lines."""
    raw_lines = texts.select(
        *ROW_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    trimmed = raw_lines.withColumn("line", _trim_line(col("line"))).withColumn(
        "length", F.length("line")
    )
    segments = when(
        col("length") >= max(min_near_length, 1), _segment_keys(max_edits)
    ).alias("segments")
    digests = (
        xxhash64(lit(seed), "line").alias(name)
        for seed, name in enumerate(_DIGEST_COLUMNS)
    )
    lines = store(
        trimmed.select(struct(*_LINE_KEY).alias("place"), "length", *digests, segments),
        "lines",
    )
    lines = lines.filter("length > 0")

    duplicate_groups = (
        lines.groupBy(*_DIGEST_COLUMNS)
        .agg(F.min("place").alias("first"), count("*").alias("n"))
        .filter("n > 1")
    )
    is_duplicate = coalesce(col("place") > col("first"), lit(False)).alias("is_copy")
    lines = store(
        lookup(lines, duplicate_groups, _DIGEST_COLUMNS).select(
            "place", "segments", is_duplicate
        ),
        "judged-lines",
    )

    duplicates = lines.filter("is_copy").select("place")
    if max_edits:
        candidates = _find_candidate_lines(lines.filter(~col("is_copy")), texts)
        duplicates = duplicates.union(
            _find_near_duplicates(_extract_cores(candidates, max_edits), max_edits)
        )
    removed_line_nos = sort_array(collect_set("line_no")).alias("removed")
    return store(
        duplicates.select("place.*").groupBy(*ROW_KEY).agg(removed_line_nos),
        "duplicate-lines",
    )


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(_TRIM_CHARS))


def _segment_keys(max_edits: int) -> Column:
    """Build segment hashes to use as blocking keys (Li, Deng, Wang and Feng, *Pass-Join*, 2011).

    Two lines within ``max_edits`` share at least one key. The keys cover the segments of a matching line that is
    shorter by any ``length_diff``, at every shift the edits allow.
    """
    keys = []
    for length_diff in range(max_edits + 1):
        length = greatest(col("length").cast("long") - length_diff, lit(0))
        for index in range(max_edits + 1):
            start, end = (
                _segment_offset(length, lit(boundary), max_edits + 1)
                for boundary in (index, index + 1)
            )
            shifts = (
                shift
                for shift in range(-index, index + 1)
                if abs(shift - length_diff) <= max_edits - index
            )
            segments = (
                substring("line", start + shift + 1, end - start) for shift in shifts
            )
            keys.extend(xxhash64(length, lit(index), segment) for segment in segments)
    return array(*keys)


def _segment_offset(length: Column, segment_index: Column, num_segments: int) -> Column:
    return floor(length * segment_index / num_segments).cast("int")


def _find_candidate_lines(distinct_lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Materialise the line key (``place``) and text (``core``) of each near-duplicate candidate."""
    keys = distinct_lines.select("place", explode("segments").alias("segment"))
    shared_segments = keys.groupBy("segment").count().filter("count > 1")
    line_keys = lookup(keys, shared_segments, "segment", "semi").select("place.*")
    candidates_by_doc = store(
        line_keys.groupBy(*ROW_KEY).agg(collect_set("line_no").alias("wanted")),
        "wanted-lines",
    )
    source_docs = lookup(
        texts, broadcast_if_small(candidates_by_doc, "wanted"), ROW_KEY, "inner"
    )
    source_docs = source_docs.select(
        *ROW_KEY, "wanted", split("text", "\n").alias("lines")
    )
    lines = source_docs.select(*ROW_KEY, "lines", explode("wanted").alias("line_no"))
    core = _trim_line(get("lines", col("line_no")))
    return store(
        lines.select(struct(*_LINE_KEY).alias("place"), core.alias("core")),
        "suspect-lines",
    )


def _extract_cores(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Extract the substrings where a line may differ from a near duplicate, with a hash of the surrounding ``context``."""
    cores = candidates.withColumn("context", lit(0).cast("long"))
    max_length = candidates.agg(F.max(F.length("core"))).first()[0] or 0
    if max_edits > 1 or max_length <= _CORE_LENGTH:
        return cores

    # The longer line of a pair has one extra character (``excess``) and is split at the shorter line's boundaries.
    cores = cores.withColumn("excess", explode(array(lit(0), lit(1))))
    length = col("length")
    start, end = (
        _segment_offset(length, col("part") + offset, col("parts")) for offset in (0, 1)
    )
    prefix = substring("core", lit(1), start)
    suffix = substr("core", end + col("excess") + 1)
    split_columns = {
        "context": xxhash64("context", length, "part", prefix, suffix),
        "core": substring("core", start + 1, end - start + col("excess")),
    }
    for _ in range(math.ceil(math.log(max_length / _CORE_LENGTH, _CORES_PER_STEP))):
        cores = cores.withColumn(
            "length", (F.length("core") - col("excess")).cast("long")
        )
        cores = cores.withColumn(
            "parts", least(floor(length / (_CORE_LENGTH + 1)) + 1, lit(_CORES_PER_STEP))
        )
        cores = cores.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        cores = store(
            cores.withColumns(split_columns).select(
                "place", "excess", "context", "core"
            ),
            "cores",
        )
        context_stats = cores.groupBy("context").agg(
            count("*").alias("n"), F.min("excess").alias("least_excess")
        )
        cores = lookup(
            cores, context_stats.filter("n > 1 AND least_excess = 0"), "context", "semi"
        )
    return store(cores, "shared-cores")


def _find_near_duplicates(cores: DataFrame, max_edits: int) -> DataFrame:
    """Return the key (``place``) of each line within ``max_edits`` of an earlier line. Keys may repeat."""
    variants = cores.select(
        "place",
        "context",
        "core",
        col("core").alias("rest"),
        array(lit(1)).alias("gaps"),
    )
    for _ in range(max_edits):
        # Delete from left to right so each set of positions is generated once. Position 0 means no more deletions.
        last_pos = element_at("gaps", -1)
        next_positions = when(
            last_pos.between(1, F.length("rest")), sequence(last_pos, F.length("rest"))
        )
        delete_pos = col("gap")
        positions = array_append(
            coalesce(next_positions, array().cast("array<int>")), 0
        )
        variant = when(delete_pos == 0, col("rest")).otherwise(
            overlay("rest", lit(""), delete_pos, 1)
        )
        variants = variants.withColumn("gap", explode(positions))
        variants = variants.withColumns(
            {"rest": variant, "gaps": array_append("gaps", delete_pos)}
        ).drop("gap")
    variants = variants.select(
        "place", "context", "core", "gaps", xxhash64("rest").alias("key")
    )

    earliest = variants.groupBy("context", "key", "gaps").agg(
        F.min(record(place="place", core="core")).alias("other")
    )
    pairs = lookup(
        variants.drop("gaps"), earliest.drop("gaps"), ["context", "key"], "inner"
    )
    is_later = col("place") > col("other.place")
    return pairs.filter(
        is_later & (levenshtein("core", "other.core", max_edits) >= 0)
    ).select("place")
