"""Queries that run the corpus operators on full tables. Each takes a SparkSession and the data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length, lit, octet_length, sha2, xxhash64

from webevents.llm import bpe
from webevents.llm.decontamination import find_overlaps, flag_contaminated
from webevents.llm.jaccard import DocumentSimilarity, cluster_similar_documents
from webevents.llm.language import (
    extract_declared_language,
    identify_languages,
    train_language_model,
)
from webevents.llm.lines import drop_similar_lines
from webevents.llm.main_text import extract_main_text
from webevents.llm.priors import extract_host, extract_section
from webevents.llm.quality import (
    extract_document_features,
    score_quality,
    train_quality_model,
)
from webevents.llm.sharding import assign_shards
from webevents.llm.steps import ROW_KEY, checkpoint_table, text_or_empty
from webevents.llm.tables import read_corpus_table

VOCABULARY_FILE = "byte_bpe_50k.json"
NUM_SHARDS = 8


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the BPE vocabulary from ``tokenizer_dir``, falling back to the TOKENIZER_DIR environment variable."""
    return bpe.Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.encode_for_training("text", load_vocabulary(tokenizer_dir)).alias(
        "encoded"
    )
    return (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", encoded)
        .select(
            "doc_id",
            (length("encoded.tokens") / 4).cast("long").alias("n_tokens"),
            sha2("encoded.tokens", 256).alias("ids_sha256"),
            sha2("encoded.decoded", 256).alias("decoded_sha256"),
        )
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, ordered by text hash so duplicates are adjacent."""
    text = text_or_empty("text")
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("content"),
    )
    return assign_shards(
        docs, "size", ["content", "doc_id"], NUM_SHARDS, group_keys=1
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using its source as the host and its language as the site section."""
    features_df = _load_document_features(spark, data_dir)
    model = train_quality_model(
        features_df, read_corpus_table(spark, data_dir, "labels")
    )
    return score_quality(features_df, model).drop(ROW_KEY)


def score_page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each page's quality from its main text and the host and first path segment of its URL."""
    model = train_quality_model(
        _load_document_features(spark, data_dir),
        read_corpus_table(spark, data_dir, "labels"),
    )
    features_df = extract_document_features(
        _extract_articles(spark, data_dir),
        extract_host("url"),
        extract_section("url"),
        "page_id",
    )
    return score_quality(features_df, model, "page_id").drop(ROW_KEY)


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return pages.withColumn("n_chars", length("text").cast("long"))


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using its source as the URL. Labels are used only for training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return identify_languages(
        docs, train_language_model(docs), "source", extract_declared_language("text")
    ).drop(ROW_KEY)


def identify_page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each page's language from its main text, markup and URL, with a model trained on labelled documents."""
    model = train_language_model(read_corpus_table(spark, data_dir, "documents"))
    return identify_languages(
        _extract_articles(spark, data_dir), model, "url", "declared", "page_id"
    ).drop(ROW_KEY)


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus from each document."""
    return drop_similar_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage, and locate the longest overlap."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(
        docs, find_overlaps(docs, read_corpus_table(spark, data_dir, "benchmark"))
    ).drop("text")


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    similarity = DocumentSimilarity(threshold=0.85, shingle_words=4)
    return cluster_similar_documents(
        read_corpus_table(spark, data_dir, "documents"), similarity
    ).drop(ROW_KEY)


def _load_document_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_document_features(
        read_corpus_table(spark, data_dir, "documents"), host="source", path="lang"
    )


def _extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = extract_main_text("html").alias("text"), extract_declared_language(
        "html"
    ).alias("declared")
    return checkpoint_table(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", *columns)
    )
