"""Toxicity severity scoring using ordinal regression on words and word stems.

A *term* is either a whole word with a trailing space or a prefix (stem) of a longer word. Stems let the model recognise
inflections missing from the labelled data. A *feature* indicates that a term matches at least a given number of
distinct words in a text. The model is fitted on a bounded sample of graded documents and scores each document without
a shuffle. Weights are non-negative, so padding abusive content with harmless text cannot lower its score.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    isnotnull,
    lit,
    ln,
    lower,
    regexp_replace,
    size,
    struct,
    when,
    xxhash64,
)

from claimlake.llm.arrays import list_lengths, lengths_to_parent_indices, find_runs
from claimlake.llm.frames import (
    hash_sample,
    store,
    rebatch_by_text_size,
    text_udf,
    unique_column_name,
)
from claimlake.llm.ordinal import fit_ordinal, sigmoid
from claimlake.llm.words import ALPHANUMERIC, split_words
from claimlake.operators.joins import broadcast_ids_if_small, lookup

# Assumes a false negative (keeping a toxic document) costs twice as much as a false positive.
REJECT_THRESHOLD = 1 / 3

_STEM_BYTES = range(3, 11)
_WORD_COUNTS = (1, 2, 4)
# Longer runs of letters are not real words, and excluding them bounds the model size.
_LONGEST_WORD_BYTES = 48
_CHUNK_BYTES = 2 << 20
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"

Feature = tuple[bytes, int]


class TrainingSettings(NamedTuple):
    max_examples: int = (
        20_000  # Maximum number of sampled texts. Texts are never truncated.
    )
    max_features: int = 8192
    max_values: int = (
        6_000_000  # Maximum number of non-zero feature values across all sampled texts.
    )
    lasso: float = 0.5
    ridge: float = 0.3
    least_evidence: float = (
        12.0  # Minimum log-likelihood ratio statistic for a feature's association with toxic texts.
    )


class SeverityModel(NamedTuple):
    """Ordinal model where P(grade > ``grades[j]``) = sigmoid(sum of the text's feature weights - ``thresholds[j]``)."""

    weights: dict[Feature, float]
    thresholds: list[float]
    grades: list[float]


class _Sample(NamedTuple):
    """Training sample in sparse coordinate format: example ``rows[i]`` has the feature ``names[features[i]]``."""

    rows: np.ndarray
    features: np.ndarray
    names: list[Feature]
    grades: np.ndarray


def fit_severity(
    docs: DataFrame, grades: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> SeverityModel:
    """Fit a model to the documents that have a row in ``grades`` (``doc_id``, ``grade``), where 0 means non-toxic.

    Documents are sampled by a hash of their id. Texts are deduplicated so that copies cannot dominate the fit. Null
    ids, grades and texts are dropped, and the highest grade is used when an id or text has several. With a single
    distinct grade the model always predicts that grade, and with none it predicts 0.
    """
    return _fit(_build_training_sample(docs, grades, settings), settings)


def fit_severity_to_flags(
    docs: DataFrame, flags: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> SeverityModel:
    """Fit a model like ``fit_severity``, but from binary labels (``doc_id``, ``toxic``).

    An initial fit identifies the abusive terms. Toxic examples are then graded 1, 2 or 3 by the tertile of their total
    term weight, and the model is refitted on these grades.
    """
    grades = flags.select(
        "doc_id", (col("toxic").cast("int") != 0).cast("int").alias("grade")
    )
    return _fit(
        _infer_severity_grades(
            _build_training_sample(docs, grades, settings), settings
        ),
        settings,
    )


def score_severity(
    docs: DataFrame, model: SeverityModel, reject_threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Add ``expected_severity``, the median ``grade``, ``toxic_probability`` and a ``toxic`` flag to each document.

    ``toxic_probability`` is P(grade > 0), and a document is toxic if it is at least ``reject_threshold``. Each row is
    scored independently on its full text, regardless of its id or any duplicates. Null or empty texts score the same as
    a text with no weighted features. Empty input returns no rows.
    """
    probs_col = unique_column_name(docs, "above")
    docs = docs.withColumn(
        probs_col,
        text_udf(
            partial(_predict_exceedance_probabilities, model=model),
            "array<double>",
            _CHUNK_BYTES,
        )(_normalise_text()),
    )

    tail_probs = [lit(1.0), *(col(probs_col)[i] for i in range(len(model.thresholds)))]
    grade_deltas = np.diff(model.grades, prepend=0).tolist()
    toxic_probability = next(
        (prob for prob, grade in zip(tail_probs, model.grades) if grade > 0), lit(0.0)
    )
    score_columns = {
        "expected_severity": sum(
            prob * delta for prob, delta in zip(tail_probs, grade_deltas)
        ),
        "grade": sum(
            (prob >= 0.5).cast("double") * delta
            for prob, delta in zip(tail_probs, grade_deltas)
        ),
        "toxic_probability": toxic_probability,
        "toxic": toxic_probability >= reject_threshold,
    }
    return docs.withColumns(score_columns).drop(probs_col)


def drop_toxic(
    docs: DataFrame, model: SeverityModel, reject_threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Drop the documents that ``score_severity`` flags as toxic and return the rest unchanged."""
    scored_df = score_severity(
        docs.select("text", struct("*").alias("document")), model, reject_threshold
    )
    return scored_df.filter(~col("toxic")).select("document.*")


def _normalise_text() -> Column:
    """Lowercase the text and replace each non-ASCII, non-word character with a space."""
    return regexp_replace(lower("text"), _NON_ASCII_SEPARATORS, " ").cast("binary")


def _build_training_sample(
    docs: DataFrame, grades: DataFrame, settings: TrainingSettings
) -> _Sample:
    """Sample graded texts and extract their features. Examples are collected as feature indices, never as raw text."""
    labels = grades.select("doc_id", col("grade").cast("double")).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    matched_labels = store(
        lookup(labels, docs.select("doc_id").distinct(), "doc_id", "semi"), "grades"
    )
    sampled_labels = broadcast_ids_if_small(
        hash_sample(matched_labels, settings.max_examples, "doc_id"),
        at_most=settings.max_examples,
    )
    texts = (
        docs.select("doc_id", "text")
        .filter(isnotnull("text"))
        .join(sampled_labels, "doc_id")
    )
    examples = store(
        texts.groupBy(_normalise_text().alias("text")).agg(
            F.max("grade").alias("grade")
        ),
        "graded-texts",
    )

    names = _select_features(examples, settings)
    features = text_udf(
        partial(_extract_feature_indices, names=names), "array<int>", _CHUNK_BYTES
    )("text").alias("features")
    encoded_df = store(
        examples.select(xxhash64("text").alias("key"), "grade", features),
        "graded-features",
    )
    sizes = (
        encoded_df.select("key", size("features"))
        .orderBy("key")
        .limit(settings.max_examples)
        .toArrow()
    )
    keys = sizes["key"].to_numpy()[
        np.cumsum(sizes[1].to_numpy()) <= settings.max_values
    ]
    sample_table = (
        encoded_df.filter(col("key") <= int(keys[-1]) if keys.size else lit(False))
        .toArrow()
        .sort_by("key")
    )
    feature_lists = sample_table["features"].combine_chunks()
    return _Sample(
        lengths_to_parent_indices(list_lengths(feature_lists)),
        feature_lists.flatten().to_numpy(),
        names,
        sample_table["grade"].to_numpy(),
    )


def _select_features(examples: DataFrame, settings: TrainingSettings) -> list[Feature]:
    """Select the features most associated with toxic texts by the log-likelihood ratio statistic (Dunning, 1993)."""
    num_toxic, num_total = map(
        lit, examples.agg(count_if(col("grade") > 0), F.count("*")).first()
    )
    feature_counts = examples.mapInArrow(
        _count_features, "term binary, least int, in_toxic long, in_all long"
    )
    toxic_freq = F.sum("in_toxic")
    doc_freq = F.sum("in_all")

    def log_likelihood(successes: Column, trials: Column) -> Column:
        return sum(
            when(count > 0, count * ln(count / trials)).otherwise(0)
            for count in (successes, trials - successes)
        )

    gain = (
        log_likelihood(toxic_freq, doc_freq)
        + log_likelihood(num_toxic - toxic_freq, num_total - doc_freq)
        - log_likelihood(num_toxic, num_total)
    )
    llr = when(toxic_freq * num_total > doc_freq * num_toxic, 2 * gain).alias(
        "evidence"
    )
    significant_features = (
        feature_counts.groupBy("term", "least")
        .agg(llr)
        .filter(col("evidence") >= settings.least_evidence)
    )
    top_features = significant_features.orderBy(
        desc("evidence"), "term", "least"
    ).limit(settings.max_features)
    return [(bytes(term), min_count) for term, min_count, _ in top_features.collect()]


def _infer_severity_grades(sample: _Sample, settings: TrainingSettings) -> _Sample:
    model = _fit(sample, settings)
    is_toxic = sample.grades > 0
    weights = np.array([model.weights.get(name, 0.0) for name in sample.names])
    scores = np.bincount(sample.rows, weights[sample.features], len(is_toxic))
    tertiles = np.quantile(scores[is_toxic], [1 / 3, 2 / 3]) if is_toxic.any() else []
    return sample._replace(grades=is_toxic * (1.0 + np.searchsorted(tertiles, scores)))


def _fit(sample: _Sample, settings: TrainingSettings) -> SeverityModel:
    grades, ranks = np.unique(sample.grades, return_inverse=True)
    penalties = settings.lasso, settings.ridge
    weights, thresholds = fit_ordinal(
        sample.rows, sample.features, ranks, len(sample.names), *penalties
    )
    nonzero_weights = {
        name: weight for name, weight in zip(sample.names, weights.tolist()) if weight
    }
    return SeverityModel(nonzero_weights, thresholds.tolist(), grades.tolist() or [0.0])


def _extract_terms(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Yield the distinct (text, word) pairs and each word's term or null, for whole words and then each stem length."""
    words = split_words(texts, ALPHANUMERIC)
    codes, vocabulary = words.encode()
    parent_idx, codes, _ = _count_pairs(lengths_to_parent_indices(words.counts), codes)
    word_lengths = pc.subtract(pc.binary_length(vocabulary), 1)
    yield parent_idx, codes, pc.if_else(
        pc.less_equal(word_lengths, _LONGEST_WORD_BYTES), vocabulary, None
    )
    for length in _STEM_BYTES:
        yield parent_idx, codes, pc.if_else(
            pc.greater(word_lengths, length),
            pc.binary_slice(vocabulary, 0, length),
            None,
        )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each feature's document frequency per chunk, among toxic texts and among all texts."""
    for chunk in rebatch_by_text_size(batches, _CHUNK_BYTES):
        is_toxic = chunk["grade"].to_numpy() > 0
        for parent_idx, codes, word_terms in _extract_terms(chunk["text"]):
            terms = word_terms.cast(pa.binary()).dictionary_encode()
            text_idx, term_idx, count = _count_pairs(
                parent_idx, terms.indices.fill_null(-1).to_numpy()[codes]
            )
            count_terms = partial(np.bincount, minlength=len(terms.dictionary))
            for min_count in _WORD_COUNTS:
                toxic_freq = count_terms(
                    term_idx[is_toxic[text_idx] & (count >= min_count)]
                )
                doc_freq = count_terms(term_idx[count >= min_count])
                columns = [
                    terms.dictionary,
                    np.full(len(doc_freq), min_count, np.int32),
                    toxic_freq,
                    doc_freq,
                ]
                yield pa.record_batch(
                    columns, ["term", "least", "in_toxic", "in_all"]
                ).filter(doc_freq > 0)


def _extract_feature_indices(texts: pa.Array, names: list[Feature]) -> pa.ListArray:
    """Return the features present in each text, as sorted indices into ``names``."""
    feature_terms = pa.array(
        [term for term, _ in names], pa.large_binary()
    ).dictionary_encode()
    feature_lookup = np.full((len(feature_terms.dictionary), max(_WORD_COUNTS) + 1), -1)
    feature_lookup[
        feature_terms.indices.to_numpy(), [min_count for _, min_count in names]
    ] = np.arange(len(names))
    matches = []
    for parent_idx, codes, word_terms in _extract_terms(texts):
        word_to_term = (
            pc.index_in(word_terms, feature_terms.dictionary).fill_null(-1).to_numpy()
        )
        text_idx, term_idx, count = _count_pairs(parent_idx, word_to_term[codes])
        matches += [
            [
                text_idx[count >= min_count],
                feature_lookup[term_idx[count >= min_count], min_count],
            ]
            for min_count in _WORD_COUNTS
        ]
    text_idx, feature_idx, _ = _count_pairs(*np.hstack(matches))
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(len(texts) + 1)).astype(np.int32),
        feature_idx,
    )


def _predict_exceedance_probabilities(
    texts: pa.Array, model: SeverityModel
) -> pa.Array:
    """Return the probability that each text exceeds each grade threshold."""
    features = _extract_feature_indices(texts, list(model.weights))
    weights = np.array(list(model.weights.values()))
    scores = np.bincount(
        lengths_to_parent_indices(list_lengths(features)),
        weights[features.flatten().to_numpy()],
        len(texts),
    )
    probs = sigmoid(scores[:, None] - np.array(model.thresholds))
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1, dtype=np.int32) * probs.shape[1], probs.ravel()
    )


def _count_pairs(parent_idx: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct (parent index, value) pairs and their counts, ignoring negative values."""
    pairs = (
        parent_idx[values >= 0].astype(np.int64, copy=False) << 32 | values[values >= 0]
    )
    pairs.sort()
    run_starts, counts = find_runs(pairs)
    pairs = pairs[run_starts]
    return (
        (pairs >> 32).astype(np.int32),
        pairs.astype(np.int32),
        counts.astype(np.int32),
    )
