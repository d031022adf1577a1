"""Shared DataFrame helpers for the corpus operators: intermediate tables, row keys and salted aggregations."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, isnull, lit, pmod, struct, xxhash64

from webevents.folders import (
    FileSystemClient,
    materialize,
    get_checkpoint_dir,
    generate_unique_name,
)
from webevents.session import configured

Store = Callable[[DataFrame], DataFrame]

ROW_KEY = "row_key"

# Maximum number of tasks that a single group's rows are distributed across.
NUM_SALT_BUCKETS = 256

WRITE_SETTINGS = {
    # Shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
    # The JVM does not JIT-compile larger methods, so the generated code for a long join condition must be split.
    "spark.sql.codegen.hugeMethodLimit": 8000,
}


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory, where it is kept until the application ends."""
    with configured(df.sparkSession, WRITE_SETTINGS):
        return materialize(df)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes DataFrames in the checkpoint directory. The tables are deleted on exit."""
    root = get_checkpoint_dir(spark)
    with FileSystemClient(spark, root).staging(root) as staging_dir:

        def store(df: DataFrame) -> DataFrame:
            path = f"{staging_dir}/{generate_unique_name()}"
            with configured(spark, WRITE_SETTINGS):
                df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield store


def text_or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def row_key(id_column: str, text: Column | str) -> Column:
    """Build a composite key from the row's ``id`` and text hash. Keys sort by id, with null ids last."""
    fields = (
        isnull(id_column).alias("unnamed"),
        col(id_column).alias("id"),
        xxhash64(text).alias("content"),
    )
    return struct(*fields).alias(ROW_KEY)


def join_results(
    df: DataFrame, key: Column, results: DataFrame, once: bool = False
) -> tuple[DataFrame, str]:
    """Left-join ``results`` to ``df`` as a struct column, and return the DataFrame and the generated column name.

    ``results`` must be unique on ``row_key``. If ``once`` is set, ``df`` is deduplicated on the join key.
    """
    result_column = f"result_{generate_unique_name()}"
    join_key = f"{result_column}_key"
    values = struct(*results.drop(ROW_KEY).columns)
    packed = results.select(col(ROW_KEY).alias(join_key), values.alias(result_column))
    keyed = df.withColumn(join_key, key)
    return (keyed.dropDuplicates([join_key]) if once else keyed).join(
        packed, join_key, "left"
    ).drop(join_key), result_column


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_column: str,
    **aggregations: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add group aggregates to each row, like a window over ``keys`` but without shuffling a whole group to one task.

    Each aggregation pairs a function that can merge its own partial results (sum, min or max) with an input column.
    Groups are salted by ``salt_column``, so the final merge sees only one row per salt. Null keys are grouped normally.
    """
    salt = pmod(xxhash64(salt_column), lit(NUM_SALT_BUCKETS))
    salted = df.withColumns({"_group": struct(*keys), "_salt": salt})
    agg_exprs = [
        agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items()
    ]
    partials = salted.groupBy("_group", "_salt").agg(*agg_exprs)
    window = Window.partitionBy("_group")
    totals = partials.withColumns(
        {
            name: agg_fn(col(name)).over(window)
            for name, (agg_fn, _) in aggregations.items()
        }
    )
    return salted.join(totals, ["_group", "_salt"]).drop("_group", "_salt")
