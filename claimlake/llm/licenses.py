"""Detect licence notices with a positional inverted index of their rare words, using only built-in Spark functions.

1. Weight the template words by their inverse document frequency (IDF) over the whole corpus.
2. Index postings (template, offset) for the highest-IDF words in each template. The *lead* posting is the rarest word
   of the key phrases. Every match must contain it, so looking up only rare words causes no false negatives.
3. Join each file's words to the index, where each hit implies a start position for its template. Combine hits with
   nearby starts and score them by their fraction of the template's total weight.
4. For candidates that reach the minimum score, verify the key phrases against the file's words.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
"""

import json
import math
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    arrays_overlap,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    from_json,
    get,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from claimlake.functions import record
from claimlake.llm.frames import store
from claimlake.llm.license_templates import TEMPLATES, Template
from claimlake.operators.joins import lookup

MIN_SCORE = 0.6
MAX_DRIFT = 8
RARE_WORDS_PER_TEMPLATE = 12
# The index is broadcast, and this limit keeps it to a few megabytes.
MAX_TEMPLATE_WORDS = 1_000_000

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_POSTINGS_SCHEMA = (
    "word string, template int, offset int, weight long, "
    "lead struct<label: string, total_weight: long, phrases: array<struct<text: string, first: int, last: int>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = MIN_SCORE,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Scan for licence notices and return ``doc_id``, ``n_words`` and ``matches`` for every row of ``docs``.

    Each match has the template's implied ``start`` word position, the ``template`` index, its ``label`` and a ``score``
    from ``min_score`` to 1. Words of a notice may be missing or shifted by up to ``max_drift`` positions, as long as
    its key phrases are intact. A template whose full text is the key phrase matches exactly once per occurrence.

    Every row is scanned independently and in full, regardless of its id or any duplicates. A null or empty text has
    no words and no matches. Matches are sorted by start and template. Other columns are ignored, and empty input
    returns no rows.
    """
    template_words = [_tokenize(template.text) for template in templates]
    if not 0 < sum(map(len, template_words)) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"The templates must have between 1 and {MAX_TEMPLATE_WORDS} words in all."
        )
    files = _extract_vocabulary_words(
        docs, sorted({word for words in template_words for word in words})
    )

    # Append a null sentinel to every file so the same aggregation also gives the total file count.
    file_words = files.select(
        explode(array_append(array_distinct("words"), None)).alias("word")
    )
    doc_freqs = dict(file_words.groupBy("word").count().collect())
    postings = [
        row
        for template_id, template in enumerate(templates)
        for row in _build_postings(template_id, template, doc_freqs)
    ]
    lead_words = lit(
        sorted({posting["word"] for posting in postings if posting["lead"]})
    )
    candidate_files = files.filter(arrays_overlap("words", lead_words)).select(
        "file", "words", "positions"
    )

    candidates = _find_candidates(
        candidate_files,
        _broadcast_postings(docs.sparkSession, postings),
        min_score,
        max_drift,
    )
    verified = F.filter(
        "candidates", lambda candidate: _has_key_phrases(candidate, max_drift)
    )
    matches = sort_array(
        transform(verified, lambda candidate: candidate.dropFields("phrases", "index"))
    )
    file_matches = lookup(candidate_files, candidates, "file", "inner").select(
        "file", matches.alias("matches")
    )
    no_matches = array().cast(file_matches.schema["matches"].dataType)
    scanned = lookup(files.select("file", "doc_id", "n_words"), file_matches, "file")
    return scanned.select(
        "doc_id", "n_words", coalesce("matches", no_matches).alias("matches")
    )


def _tokenize(text: str) -> list[str]:
    return [
        word for word in re.split(_SEPARATORS, text.encode().lower().decode()) if word
    ]


def _extract_vocabulary_words(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Materialise one row per document with a unique ``file`` id, its in-vocabulary ``words`` and their ``positions``."""
    text = translate(
        coalesce("text", lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    tokenized = docs.select(
        "doc_id", array_remove(split(text, _SEPARATORS), "").alias("all_words")
    )
    positions = array_compact(
        transform("all_words", lambda word, pos: when(word.isin(vocabulary), pos))
    )
    files = tokenized.withColumn("positions", positions).select(
        monotonically_increasing_id().alias("file"),
        "doc_id",
        size("all_words").cast("long").alias("n_words"),
        transform("positions", lambda pos: get("all_words", pos)).alias("words"),
        "positions",
    )
    return store(files, "licence-words")


def _build_postings(
    template_id: int, template: Template, doc_freqs: dict[str | None, int]
) -> list[dict]:
    """Build the postings for one template. The lead posting holds the metadata for scoring and verifying a match."""
    words = _tokenize(template.text)
    num_files = doc_freqs.get(None, 0)
    # Use integer weights so sums do not depend on aggregation order.
    idf = [
        1 + round(1000 * math.log((num_files + 1) / (doc_freqs.get(word, 0) + 1)))
        for word in words
    ]
    spans = [
        _find_phrase(_tokenize(phrase), words)
        for phrase in template.key_phrases or [template.text]
    ]
    lead_offset = max(
        (offset for span in spans for offset in span), key=idf.__getitem__
    )
    offsets_by_idf = sorted(range(len(words)), key=lambda offset: -idf[offset])
    indexed_offsets = {
        lead_offset,
        *offsets_by_idf[: min(RARE_WORDS_PER_TEMPLATE, (len(words) + 1) // 2)],
    }

    spans.sort(key=lambda span: lead_offset not in span)
    phrases = [
        {
            "text": " ".join(words[span.start : span.stop]),
            "first": span[0],
            "last": span[-1],
        }
        for span in spans
    ]
    metadata = {
        "label": template.label,
        "total_weight": sum(idf[offset] for offset in indexed_offsets),
        "phrases": phrases,
    }
    return [
        {
            "word": words[i],
            "template": template_id,
            "offset": i,
            "weight": idf[i],
            "lead": metadata if i == lead_offset else None,
        }
        for i in sorted(indexed_offsets)
    ]


def _find_phrase(phrase: list[str], words: list[str]) -> range:
    for start in range(len(words) if phrase else 0):
        if words[start : start + len(phrase)] == phrase:
            return range(start, start + len(phrase))
    raise ValueError(f"The key phrase {' '.join(phrase)!r} is not in its template.")


def _broadcast_postings(spark: SparkSession, postings: list[dict]) -> DataFrame:
    rows = from_json(lit(json.dumps(postings)), f"array<struct<{_POSTINGS_SCHEMA}>>")
    return broadcast(spark.range(1, numPartitions=1).select(inline(rows)))


def _find_candidates(
    files: DataFrame, postings: DataFrame, min_score: float, max_drift: int
) -> DataFrame:
    """Return each file's lead posting hits that reach ``min_score`` together with nearby hits for the same template."""
    occurrences = posexplode(arrays_zip("words", "positions")).alias("index", "at")
    words = (
        files.select("file", occurrences)
        .select("file", "index", "at.*")
        .toDF("file", "index", "word", "position")
    )
    hits = words.join(postings, "word").withColumn(
        "start", (col("position") - col("offset")).cast("long")
    )
    drift_window = (
        Window.partitionBy("file", "template")
        .orderBy("start")
        .rangeBetween(-max_drift, max_drift)
    )
    windowed_hits = hits.withColumn(
        "backers", collect_set(struct("offset", "weight")).over(drift_window)
    )
    matched_weight = aggregate(
        "backers.weight", lit(0).cast("long"), lambda acc, x: acc + x
    )
    scored = windowed_hits.filter(isnotnull("lead")).withColumn(
        "score", matched_weight / col("lead.total_weight")
    )
    candidate = struct(
        "start", "template", "lead.label", "score", "lead.phrases", "index"
    )
    return (
        scored.filter(col("score") >= min_score)
        .groupBy("file")
        .agg(collect_list(candidate).alias("candidates"))
    )


def _has_key_phrases(candidate: Column, max_drift: int) -> Column:
    """Check that every key phrase occurs within ``max_drift`` words of its expected position.

    The first phrase contains the lead word and must be at exactly its expected position.
    """
    lead_position = get("positions", candidate["index"])

    def has_phrase(phrase: Column, phrase_index: Column) -> Column:
        drift = when(phrase_index == 0, 0).otherwise(max_drift)
        length = phrase["last"] - phrase["first"] + 1
        expected_start = candidate["start"] + phrase["first"]
        # Distance in the full text is an upper bound on distance in the vocabulary-filtered word list.
        search_radius = (F.abs(expected_start - lead_position) + drift).cast("int")

        def starts_at(index: Column) -> Column:
            span = record(
                first=get("positions", index), last=get("positions", index + length - 1)
            )
            is_aligned = (F.abs(span["first"] - expected_start) <= drift) & (
                span["last"] - span["first"] == length - 1
            )
            return when(
                is_aligned,
                array_join(F.slice("words", index + 1, length), " ") == phrase["text"],
            )

        indexes = sequence(
            candidate["index"] - search_radius, candidate["index"] + search_radius
        )
        return coalesce(exists(indexes, starts_at), lit(False))

    return array_min(transform(candidate["phrases"], has_phrase))
