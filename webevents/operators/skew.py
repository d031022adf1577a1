"""Helpers that preserve parallelism when a table is skewed by a hot key or a heavily duplicated row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

COPIES_PER_CHUNK = 10_000

# Keeps a typical hash bucket well below the average row count per task, so that skewed buckets stand out.
BUCKETS_PER_TASK = 4


def build_unskewed_filters(
    df: DataFrame, *key_sets: Sequence[Column | str]
) -> list[Column]:
    """Build a predicate per key set that matches only groups no larger than the average row count per task.

    Counts rows per hash bucket in a single scan of the key columns and collects only the skewed buckets.
    """
    num_tasks = _get_shuffle_partitions(df)
    buckets = [
        pmod(xxhash64(*keys), lit(BUCKETS_PER_TASK * num_tasks)) for keys in key_sets
    ]
    counts_df = (
        df.select(posexplode(array(*buckets)).alias("key", "bucket"))
        .groupBy("key", "bucket")
        .count()
    )
    counts_df = counts_df.withColumn(
        "share", F.sum("count").over(Window.partitionBy("key")) / num_tasks
    )
    skewed_buckets = counts_df.filter(col("count") > col("share")).collect()
    return [
        ~bucket.isin([row.bucket for row in skewed_buckets if row.key == i])
        for i, bucket in enumerate(buckets)
    ]


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` so that later operations on them need no shuffle. The keys must not be skewed."""
    return df.repartition(_get_shuffle_partitions(df), *keys)


def join_summary(df: DataFrame, summary_df: DataFrame, join_key: str) -> DataFrame:
    """Join ``df`` with a ``summary_df`` that was just aggregated by ``join_key``.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which an aggregate
    does not. Rebalancing the summary first also exposes its actual size, so a small one is broadcast. The summary must
    be deterministic across task retries, so it must not contain floating-point sums.
    """
    return df.join(summary_df.hint("rebalance"), join_key)


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows and record each row's occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def expand_duplicates(df: DataFrame) -> DataFrame:
    """Reverse ``collapse_duplicates``, splitting large counts into chunks so that no single task emits every copy."""
    chunk_offset = explode(sequence(lit(0), col("copies") - 1, lit(COPIES_PER_CHUNK)))
    chunk_size = least(col("copies") - col("done"), lit(COPIES_PER_CHUNK)).cast("int")
    chunks_df = (
        df.withColumn("done", chunk_offset)
        .withColumn("copies", chunk_size)
        .drop("done")
        .hint("rebalance")
    )
    return chunks_df.withColumn(
        "copies", explode(array_repeat(lit(True), col("copies")))
    ).drop("copies")


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
