"""Pipeline that turns raw documents into packed training sequences using the ``claimlake.llm`` operators.

Each stage takes the session, the previous stage's output and the input table folder. All stages except the last
preserve their input columns. See each stage's operator for how it handles null, empty, very long and duplicate
documents, and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from claimlake.llm.decontamination import decontaminate
from claimlake.llm.frames import store
from claimlake.llm.line_dedup import remove_duplicate_lines
from claimlake.llm.packing import pack
from claimlake.llm.queries import document_pieces, read
from claimlake.llm.simhash import drop_near_duplicates
from claimlake.llm.toxicity import drop_toxic, fit_severity_to_flags


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``. Keep all if no label is toxic."""
    return drop_toxic(docs, fit_severity_to_flags(docs, read(spark, sf_dir, "labels")))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, and drop documents left with only whitespace.

    ``n_chars`` is recomputed when the text changes. Documents that were already null or blank are kept unchanged.
    """
    deduplicated = remove_duplicate_lines(
        docs.select("doc_id", "text", struct("*").alias("document"))
    )
    is_unchanged = size("removed_lines") == 0
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        document = document.withField(
            "n_chars", when(is_unchanged, col("document.n_chars")).otherwise(length)
        )
    return (
        deduplicated.filter(is_unchanged | col("text").rlike(r"\S"))
        .select(document.alias("kept"))
        .select("kept.*")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each near-duplicate cluster. Documents with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item or contain a shorter item in full."""
    return decontaminate(docs, read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ``ids`` and sequence position. Null text is treated as empty.

    ``claimlake.llm.packing.assemble_sequences`` turns these rows into padded sequences.
    """
    return pack(document_pieces(docs), ["doc_id", "start"]).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
        "ids",
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage to read."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
