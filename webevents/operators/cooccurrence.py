"""Exact top-N item co-occurrence across groups of any size.

Most groups are small, and a self-join counts their pairs at a cost proportional to the number of groups. A large group
has too many pairs to enumerate, so the items that occur in large groups are partitioned into blocks, and their
co-occurrence matrix into tiles. A group's items in one block are packed into an array, and each tile receives the two
arrays of every group with items in both its blocks; identical array pairs are deduplicated and sent with a count. Each
tile is computed by matrix multiplication and emits only the top cells of each row.

Every pair is counted exactly once: in a tile if both items are tiled, and otherwise by the self-join.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    desc,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from webevents.folders import materialize
from webevents.operators.ordering import top_n_per_group

# A tile with this many items per side uses 8 MB.
ITEMS_PER_BLOCK = 1024
GROUPS_PER_MATMUL = 64

# If a group has fewer items per block, tiling reads and emits about as many rows as the group has pairs.
MIN_ITEMS_TO_PACK = 8

TILE = ["block", "other_block"]
CELL_SCHEMA = (
    "block long, other_block long, number long, other_number long, shared long"
)


def find_top_cooccurring_items(
    memberships: DataFrame,
    group_keys: Sequence[str],
    count: int | DataFrame,
    num_blocks: int | None = None,
) -> DataFrame:
    """For each ``item``, return the ``count`` items that share the most groups with it, breaking ties by smallest item.

    ``memberships`` must hold distinct, non-null rows of ``group_keys`` and ``item``. ``count`` may also be a DataFrame
    of ``item`` and ``wanted``, a per-item neighbour limit. Returns ``item``, ``other_item``, ``shared`` (co-occurrence
    count) and ``place`` (rank). The result does not depend on ``num_blocks``.
    """
    group_size = F.count("*").over(Window.partitionBy(*group_keys)).alias("group_size")
    memberships = materialize(
        memberships.select(*group_keys, "item", group_size).filter(
            col("group_size") > 1
        )
    )
    items = _build_item_catalogue(memberships, count)
    tiling_threshold = min(
        MIN_ITEMS_TO_PACK * (num_blocks or _compute_block_count(items)), ITEMS_PER_BLOCK
    )
    items = _with_blocks(items, col("largest_group") > tiling_threshold, num_blocks)
    max_index, max_neighbours = (
        value or 0 for value in items.agg(F.max("number"), F.max("wanted")).first()
    )

    # Avoid broadcast joins: these tables are many times larger in memory than on disk.
    items = items.hint("shuffle_hash")
    memberships = materialize(memberships.join(items, "item").drop("item"))
    untiled_pairs = _count_untiled_pairs(
        memberships.filter(col("group_size") <= tiling_threshold), group_keys
    )
    pairs = untiled_pairs.unionByName(
        _count_tiled_pairs(memberships, group_keys, items, max_index + 1)
    )
    top_pairs = top_n_per_group(
        pairs, ["item_id"], [desc("shared"), "other_id"], max_neighbours
    )
    top_pairs = top_pairs.join(items, "item_id").filter(col("place") <= col("wanted"))
    other_items = items.select("item", "item_id").toDF("other_item", "other_id")
    return top_pairs.join(other_items, "other_id").select(
        "item", "other_item", "shared", "place"
    )


def _build_item_catalogue(memberships: DataFrame, count: int | DataFrame) -> DataFrame:
    """Return each item with its ``largest_group``, neighbour limit (``wanted``) and an order-preserving ``item_id``."""
    items = memberships.groupBy("item").agg(F.max("group_size").alias("largest_group"))
    if isinstance(count, int):
        items = items.withColumn("wanted", lit(count))
    else:
        items = items.join(count.hint("merge"), "item", "left")
    return materialize(
        items.fillna(0, "wanted")
        .orderBy("item")
        .withColumn("item_id", monotonically_increasing_id())
    )


def _compute_block_count(items: DataFrame) -> int:
    shuffle_partitions = int(
        items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return math.ceil(
        max(items.count() / ITEMS_PER_BLOCK, math.sqrt(shuffle_partitions))
    )


def _with_blocks(
    items: DataFrame, is_tiled: Column, num_blocks: int | None
) -> DataFrame:
    """Add each tiled item's ``block`` and its index within that block (``number``). Both are null for other items."""
    block = pmod(
        xxhash64("item"),
        lit(num_blocks or _compute_block_count(items.filter(is_tiled))),
    )
    index_in_block = (
        row_number().over(Window.partitionBy("block").orderBy("item_id")) - 1
    )
    tiled_items = (
        items.filter(is_tiled)
        .withColumn("block", block)
        .withColumn("number", index_in_block)
    )
    return materialize(
        tiled_items.unionByName(items.filter(~is_tiled), allowMissingColumns=True).drop(
            "largest_group"
        )
    )


def _count_untiled_pairs(
    memberships: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Count co-occurrences of items that are not both tiled. Each pair is counted once and emitted in both orders."""
    group_items = memberships.select(
        *group_keys, "item_id", isnotnull("block").alias("tiled")
    )
    pairs = group_items.alias("one").join(
        group_items.alias("other").hint("merge"), list(group_keys)
    )
    pairs = pairs.filter(
        "one.item_id < other.item_id AND NOT (one.tiled AND other.tiled)"
    )
    counts = pairs.groupBy("one.item_id", col("other.item_id").alias("other_id")).agg(
        F.count("*").alias("shared")
    )
    return counts.selectExpr(
        "stack(2, item_id, other_id, other_id, item_id) AS (item_id, other_id)",
        "shared",
    )


def _count_tiled_pairs(
    memberships: DataFrame, group_keys: Sequence[str], items: DataFrame, tile_size: int
) -> DataFrame:
    """Count co-occurrences between each tiled item and its top neighbours in every block."""
    inputs = tile_inputs(memberships.filter(isnotnull("block")), group_keys)
    cells = inputs.groupBy(*TILE).applyInArrow(
        _make_top_cells_fn(tile_size), CELL_SCHEMA
    )
    other_items = items.select("item_id", "block", "number").toDF(
        "other_id", "other_block", "other_number"
    )
    cells_with_ids = cells.join(other_items, ["other_block", "other_number"]).join(
        items, ["block", "number"]
    )
    return cells_with_ids.select("item_id", "other_id", "shared")


def tile_inputs(memberships: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return each tile's distinct pairs of ``rows`` and ``columns`` index arrays, with the group ``count`` per pair."""
    packed_items = sort_array(collect_list(struct("number", "wanted"))).alias("held")
    group_blocks = memberships.groupBy(*group_keys, "block").agg(packed_items)
    group_blocks = materialize(
        group_blocks.select(*group_keys, "block", "held.number", "held.wanted")
    )
    column_blocks = group_blocks.drop("wanted").toDF(
        *group_keys, "other_block", "columns"
    )
    row_blocks = group_blocks.filter(array_max("wanted") > 0).withColumnRenamed(
        "number", "rows"
    )
    block_pairs = row_blocks.join(column_blocks.hint("merge"), list(group_keys))
    return block_pairs.groupBy(*TILE, "rows", "wanted", "columns").count()


def _make_top_cells_fn(tile_size: int) -> Callable:
    """Build the Arrow UDF that computes a tile and returns the top cells of each row.

    Uses closures so that Spark serialises the functions by value. Within a block, indices follow item order.
    """

    def build_incidence_matrix(
        index_lists: pa.ListArray,
    ) -> tuple[np.ndarray, np.ndarray]:
        item_indices, inverse = np.unique(index_lists.flatten(), return_inverse=True)
        matrix = np.zeros((len(index_lists), len(item_indices)))
        matrix[
            np.repeat(np.arange(len(index_lists)), index_lists.value_lengths()), inverse
        ] = 1
        return item_indices, matrix

    def compute_top_cells(
        tile: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((tile_size, tile_size))
        row_limits = np.zeros(tile_size, np.int64)
        for batch in batches:
            row_limits[batch["rows"].flatten()] = batch["wanted"].flatten()
            for start in range(0, len(batch), GROUPS_PER_MATMUL):
                groups = batch.slice(start, GROUPS_PER_MATMUL)
                (rows, row_incidence), (columns, column_incidence) = (
                    build_incidence_matrix(groups["rows"]),
                    build_incidence_matrix(groups["columns"]),
                )
                counts[np.ix_(rows, columns)] += (
                    row_incidence.T * groups["count"].to_numpy() @ column_incidence
                )
        if tile[0] == tile[1]:
            np.fill_diagonal(counts, 0)
        rows = np.flatnonzero(row_limits)
        max_limit = min(row_limits.max(), tile_size)
        # A single sort key orders the cells of a row by descending count, then by column.
        sort_keys = np.arange(tile_size) - counts[rows] * tile_size
        top_keys = np.sort(
            np.partition(sort_keys, max_limit - 1)[:, :max_limit]
        ).astype(np.int64)
        mask = (top_keys < 0) & (np.arange(max_limit) < row_limits[rows, None])
        rows, top_keys = rows[np.nonzero(mask)[0]], top_keys[mask]
        arrays = [
            *(pa.repeat(block, len(top_keys)) for block in tile),
            rows,
            top_keys % tile_size,
            -(top_keys // tile_size),
        ]
        yield pa.record_batch(arrays, [*TILE, "number", "other_number", "shared"])

    return compute_top_cells
