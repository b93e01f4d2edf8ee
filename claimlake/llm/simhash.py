"""Near-duplicate document detection using SimHash (Charikar, 2002) over word shingles.

Text is split on ASCII whitespace, and only A-Z is lowercased. The pair search and connected components run on distinct
fingerprints, so any number of exact duplicates costs the same as a single document.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct
from xxhash import xxh64_intdigest

from claimlake.llm.arrays import lengths_to_parent_indices, concat_ranges
from claimlake.llm.frames import ROW_KEY, KeyedDocuments, store, text_udf
from claimlake.llm.hamming import find_near_pairs
from claimlake.llm.words import LOWER_CASED, split_words
from claimlake.operators.components import compute_component_labels
from claimlake.operators.joins import lookup

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_CHUNK_BYTES = 2 << 20


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting duplicates. A text shorter than
    ``shingle_words`` words is treated as one shingle. Null texts and texts with no words have fingerprint 0.
    """
    return text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
        _CHUNK_BYTES,
    )(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``, including duplicate rows.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest id in the
    connected component. Null texts and texts with no words have fingerprint 0, which is matched like any other. Rows
    that share an id are grouped independently by their text. Rows with a null id form edges but never supply the
    ``component_id``, so it is null for a group containing only such rows. Empty input returns no rows.
    """
    labelled_df = _assign_group_labels(
        docs.select("doc_id", "text"), shingle_words, max_distance
    )
    component_ids = labelled_df.groupBy("label").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup(labelled_df, component_ids, "label").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by ``find_near_duplicate_groups``.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the text.
    """
    keyed_docs = KeyedDocuments(docs)
    labelled_df = _assign_group_labels(
        keyed_docs.select("text"), shingle_words, max_distance
    )
    return keyed_docs.one_per_key(
        labelled_df.groupBy("label")
        .agg(F.min(struct(*ROW_KEY)).alias("first"))
        .select("first.*")
    )


def _assign_group_labels(
    texts: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Replace ``text`` with its ``fingerprint`` and group ``label``, and materialise the result."""
    hashed_df = store(
        texts.withColumn("fingerprint", fingerprint(col("text"), shingle_words)).drop(
            "text"
        ),
        "simhashes",
    )
    edges = find_near_pairs(
        store(hashed_df.select("fingerprint").distinct(), "fingerprints"), max_distance
    )
    labelled_df = lookup(
        hashed_df,
        compute_component_labels(edges).withColumnRenamed("node", "fingerprint"),
        "fingerprint",
    )
    return store(
        labelled_df.withColumn("label", coalesce("label", "fingerprint")), "members"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(texts, LOWER_CASED)
    shingle_sizes = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    text_idx = lengths_to_parent_indices(shingle_counts)
    spans = zip(
        words.bounds[starts].data,
        (words.bounds[starts + shingle_sizes[text_idx]] - 1).data,
    )
    joined = words.joined
    hashes = np.fromiter(
        (xxh64_intdigest(joined[start:end], HASH_SEED) for start, end in spans),
        "<u8",
        len(starts),
    )

    # Build a histogram of each hash byte to count eight bit positions at a time.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None], bitorder="little"
        ).view("<i8")
    )
