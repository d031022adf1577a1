"""Corpus preprocessing pipeline: language filtering, line and document deduplication, decontamination, and BPE.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Every stage except
tokenization preserves the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from webevents.llm.bpe import encode_for_training
from webevents.llm.decontamination import drop_contaminated, find_overlaps
from webevents.llm.jaccard import drop_similar_documents
from webevents.llm.language import (
    extract_declared_language,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from webevents.llm.lines import drop_similar_lines
from webevents.llm.queries import load_vocabulary
from webevents.llm.steps import checkpoint_table, text_or_empty
from webevents.llm.tables import read_corpus_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the detected language, dropping documents where it is undetermined (including null or empty text)."""
    predictions = identify_languages(
        docs, train_language_model(docs), "source", extract_declared_language("text")
    )
    return filter_by_language(docs, predictions)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first line of each near-duplicate cluster, update ``n_chars``, and drop documents with no text left."""
    deduplicated = drop_similar_lines(docs, count_column=None).withColumn(
        "n_chars", length("text").cast("long")
    )
    return deduplicated.filter(col("text") != "")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_similar_documents(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(
        docs, find_overlaps(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed ``tokens``, token count, and whether the encode/decode round trip is lossless."""
    encoded = encode_for_training("text", load_vocabulary()).alias("encoded")
    return docs.select("doc_id", "lang", "source", "text", encoded).select(
        "doc_id",
        "lang",
        "source",
        (length("encoded.tokens") / 4).cast("long").alias("n_tokens"),
        "encoded.tokens",
        (col("encoded.decoded") == text_or_empty("text")).alias("lossless"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_table(stage(spark, docs, sf_dir))
    return docs
