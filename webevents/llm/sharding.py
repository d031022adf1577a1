"""Split rows into contiguous shards balanced by byte size, using a distributed prefix sum.

Rows are range-partitioned by their sort keys. Partition totals give each partition's starting offset, a running sum
within the partition gives each row's offset, and the full byte range is split into equal intervals. Each task processes
at most one partition, and only sizes and sort keys are sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from webevents.folders import generate_unique_name
from webevents.llm.steps import ROW_KEY, join_results, checkpoint_table, scratch_tables


def assign_shards(
    df: DataFrame,
    size: Column | str,
    order_by: Sequence[Column | str],
    num_shards: int,
    group_keys: int = 0,
) -> DataFrame:
    """Add zero-based ``shard``, ``slot`` (consecutive index within the shard) and global ``byte_offset`` columns.

    Sorting by shard and slot gives the ``order_by`` order, with nulls first and ties broken arbitrarily. Shard sizes
    differ from the mean by at most the largest row size, so small inputs may leave shards empty. A null or negative
    ``size`` is treated as zero, and duplicate rows each get their own slot.

    Rows that share the first ``group_keys`` sort keys form a group. A group no larger than the largest row stays in one
    shard. Larger groups may be split at shard boundaries, so that a huge group cannot skew the shard sizes.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = df.sparkSession
    id_column = f"serial_{generate_unique_name()}"
    indexed = checkpoint_table(df.withColumn(id_column, monotonically_increasing_id()))
    sort_keys = [f"key_{i}" for i in range(len(order_by))]
    projected = indexed.select(
        *order_by, id_column, greatest(size, lit(0)).cast("long")
    ).toDF(*sort_keys, ROW_KEY, "size")
    with scratch_tables(spark) as store:
        # Range bounds are sampled, so materialize the partition assignments before deriving anything from them.
        partitioned = store(
            projected.repartitionByRange(*sort_keys, ROW_KEY).withColumn(
                "part", spark_partition_id()
            )
        )
        partition_offsets, total_bytes, max_row_size = _compute_partition_offsets(
            partitioned
        )
        window = (
            Window.partitionBy("part")
            .orderBy(*sort_keys, ROW_KEY)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        positions = partitioned.join(broadcast(partition_offsets), "part").select(
            ROW_KEY,
            "size",
            struct(*sort_keys[:group_keys] or [ROW_KEY]).alias("group"),
            (col("bytes_before") + F.sum("size").over(window) - col("size")).alias(
                "byte_offset"
            ),
            (col("rows_before") + row_number().over(window)).alias("rank"),
        )

        def get_shard_id(offset: Column, length: Column) -> Column:
            doubled_midpoint = (2 * offset + length).cast("decimal(20, 0)")
            return least(
                call_function(
                    "div", doubled_midpoint * num_shards, lit(2 * total_bytes or 1)
                ),
                lit(num_shards - 1),
            )

        positions = store(
            positions.withColumn("shard", get_shard_id(col("byte_offset"), col("size")))
        )
        if group_keys:
            group_shard = get_shard_id(F.min("byte_offset"), F.sum("size")).alias(
                "whole"
            )
            is_movable = (
                (F.min("shard") < F.max("shard")) & (F.sum("size") <= max_row_size)
            ).alias("movable")
            # Each shard boundary splits at most one group, so this is small enough to broadcast.
            split_groups = broadcast(
                positions.groupBy("group")
                .agg(group_shard, is_movable)
                .filter("movable")
            )
            positions = positions.join(split_groups, "group", "left").withColumn(
                "shard", coalesce("whole", "shard")
            )
        first_ranks = broadcast(
            positions.groupBy("shard").agg(F.min("rank").alias("first"))
        )
        slot = (col("rank") - col("first")).alias("slot")
        assignments = positions.join(first_ranks, "shard").select(
            ROW_KEY, col("shard").cast("int"), slot, "byte_offset"
        )
        joined, result_column = join_results(
            indexed, col(id_column), checkpoint_table(assignments)
        )
    return joined.withColumns(
        {name: col(result_column)[name] for name in assignments.columns[1:]}
    ).drop(result_column, id_column)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet partitioned by shard. File name order follows slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, partitionBy="shard")


def _compute_partition_offsets(partitioned: DataFrame) -> tuple[DataFrame, int, int]:
    """Return per-partition byte and row offsets, total bytes and the max row size. Collects one row per partition."""
    offsets = []
    bytes_before = 0
    rows_before = 0
    max_row_size = 0
    totals = partitioned.groupBy("part").agg(F.sum("size"), count("*"), F.max("size"))
    for partition_id, partition_bytes, partition_rows, partition_max_size in sorted(
        totals.collect()
    ):
        offsets.append((partition_id, bytes_before, rows_before))
        bytes_before += partition_bytes
        rows_before += partition_rows
        max_row_size = max(max_row_size, partition_max_size)
    schema = "part int, bytes_before long, rows_before long"
    return (
        partitioned.sparkSession.createDataFrame(offsets, schema),
        bytes_before,
        max_row_size,
    )
