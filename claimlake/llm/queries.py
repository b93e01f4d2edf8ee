"""Queries that run the operators with production settings on a folder of Parquet tables and report counts and digests.

The tables are ``documents`` (doc_id, text), ``benchmark`` (item_id, text), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding).
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from claimlake.llm.decontamination import find_contamination
from claimlake.llm.license_templates import BASE_PHRASES
from claimlake.llm.licenses import scan_licenses
from claimlake.llm.line_dedup import remove_duplicate_lines
from claimlake.llm.neighbours import find_nearest_neighbours, filter_valid_vectors
from claimlake.llm.packing import SequenceLimits, pack
from claimlake.llm.repeat_dedup import remove_long_repeats
from claimlake.llm.simhash import find_near_duplicate_groups
from claimlake.llm.substring_dedup import remove_repeated_windows
from claimlake.llm.tokenization import TokenizerFile, tokenize_documents
from claimlake.llm.toxicity import fit_severity_to_flags, score_severity
from claimlake.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
QUERY_ID_STRIDE = 100


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def get_reference_sql(name: str) -> str:
    """Return the reference DuckDB SQL for the query ``name``. The SQL assumes unique, non-null ids."""
    return (files("claimlake.llm") / "sql" / f"{name}.sql").read_text()


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id among its near duplicates."""
    groups = find_near_duplicate_groups(read(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark n-grams, and which items they match."""
    return find_contamination(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document chunk's placement in 2,048-token sequences, with a checksum in place of its token ids."""
    return pack(
        document_pieces(read(spark, folder, "documents")).drop("ids"),
        ["doc_id", "start"],
    ).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines removed per document for being within one edit of an earlier line, and hash the rest."""
    cleaned = remove_duplicate_lines(read(spark, folder, "documents"))
    digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    return cleaned.select(
        "doc_id", "n_lines", _array_size("removed_lines").alias("n_removed"), digest
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words removed per document for repeating 50-word passages of earlier documents, and hash the rest."""
    cleaned = remove_repeated_windows(read(spark, folder, "documents"))
    # Collapse whitespace. The pattern skips single spaces, which need no replacement.
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected severity, from 0 to 3, and whether it is toxic."""
    docs = read(spark, folder, "documents")
    scored = score_severity(
        docs, fit_severity_to_flags(docs, read(spark, folder, "labels"))
    )
    return scored.select(
        "doc_id",
        "expected_severity",
        col("grade").cast("int"),
        "toxic_probability",
        "toxic",
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's base phrase positions and labels, all matched license labels, and best match score."""
    scanned = scan_licenses(read(spark, folder, "documents"))
    scanned = scanned.withColumn(
        "base", F.filter("matches", lambda match: match["template"] < len(BASE_PHRASES))
    )
    return scanned.select(
        "doc_id",
        "n_words",
        _array_size("base").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        _join_distinct("base.label").alias("base_labels"),
        _join_distinct("matches.label").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def long_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes of each document covered by duplicate 400-byte substrings, and hash the rest."""
    cleaned = remove_long_repeats(read(spark, folder, "documents"))
    digest = sha2("kept", 256).alias("kept_sha256")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("removed").alias("n_spans"),
        digest,
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours, among all vectors, of each vector whose id is a multiple of 100."""
    vectors = filter_valid_vectors(read(spark, folder, "embeddings"))
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    )


def document_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into chunks that fit the default sequence length, each with the CRC-32 of its token ids."""
    tokenizer = TokenizerFile(
        TOKENIZER_FILE, END_OF_DOCUMENT_ID, ignores_white_space=True
    )
    return tokenize_documents(docs, tokenizer, SequenceLimits().tokens).withColumn(
        "ids_crc32", crc32("ids")
    )


def _array_size(array_col: str) -> Column:
    return size(array_col).cast("long")


def _join_distinct(array_col: str) -> Column:
    return array_join(array_sort(array_distinct(array_col)), ",")
