"""Connected components of a similarity graph with too many edges to enumerate, using only DataFrame operations.

A cluster of a million near-duplicates has half a trillion edges, but a million are enough to connect it. Bucket members
are therefore compared with one representative first, and then only with members not yet known to be in the same
component. No edge that would connect two components is missed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from webevents.llm.steps import Store

# Pairwise comparisons in a large bucket are split into tiles of about this many members per side.
TILE = 512


def union_find(
    links: DataFrame, materialize: Store, forest: DataFrame | None = None
) -> DataFrame:
    """Merge the components of nodes ``a`` and ``b`` for each edge in ``links``, starting from ``forest`` if given.

    Returns ``node`` and ``root``, the smallest node in its component, for every non-root node. Each iteration attaches
    every root to its smallest neighbour and applies path compression. Two iterations at least halve the linked roots.
    """
    edges = materialize(_contract_edges(links, forest))
    while not edges.isEmpty():
        parents = _compress_paths(
            materialize(
                edges.groupBy(col("b").alias("node")).agg(F.min("a").alias("root"))
            ),
            materialize,
        )
        forest = (
            parents
            if forest is None
            else materialize(
                find_roots(forest, parents, "root", "root").unionByName(parents)
            )
        )
        edges = materialize(_contract_edges(edges, parents))
    return edges.toDF("node", "root") if forest is None else forest


def find_roots(
    df: DataFrame, forest: DataFrame, node: str = "node", root: str = "root"
) -> DataFrame:
    """Look up the component root for the ``node`` column of ``df`` and write it to the ``root`` column."""
    parents = forest.select(col("node").alias("_child"), col("root").alias("_parent"))
    joined_df = df.join(parents, col(node) == col("_child"), "left")
    return joined_df.withColumn(root, coalesce("_parent", node)).drop(
        "_child", "_parent"
    )


def filter_unresolved_buckets(
    members: DataFrame, forest: DataFrame, materialize: Store
) -> DataFrame:
    """Keep the ``members`` of buckets that still span multiple components, for ``find_cross_component_pairs``.

    ``members`` must have ``bucket`` and ``node`` columns and may have others.
    """
    members = materialize(find_roots(members, forest))
    component_sizes = members.groupBy("bucket", "root").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.sum("count").alias("all"), F.max(struct("count", "root")).alias("main")
    )
    outside_main_count = col("all") - col("main.count")
    unresolved_buckets = bucket_stats.filter(outside_main_count > 0).select(
        "bucket",
        col("main.root").alias("main_root"),
        ceil(outside_main_count / TILE).alias("tile_rows"),
        ceil(col("all") / TILE).alias("tile_columns"),
    )
    return materialize(members.join(unresolved_buckets.hint("rebalance"), "bucket"))


def find_cross_component_pairs(
    members: DataFrame, predicate: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return same-bucket pairs from different components that satisfy ``predicate``, as structs ``x`` and ``y``.

    A bucket's largest component is never compared with itself. The predicate is evaluated inside the join, so rejected
    pairs are never materialized.
    """
    member = struct(*members.drop("main_root", "tile_rows", "tile_columns").columns)

    def hash_to_tile(count_column: str) -> Column:
        return pmod(xxhash64("node"), col(count_column))

    def explode_tiles(count_column: str) -> Column:
        return explode(sequence(lit(0), col(count_column) - 1))

    is_outside_main = col("root") != col("main_root")
    left = members.filter(is_outside_main).select(
        "bucket", hash_to_tile("tile_rows"), explode_tiles("tile_columns"), member
    )
    right = members.select(
        "bucket",
        explode_tiles("tile_rows"),
        hash_to_tile("tile_columns"),
        member,
        is_outside_main,
    )
    join_keys = ["bucket", "row", "column"]
    x = col("x")
    y = col("y")
    pairs = left.toDF(*join_keys, "x").join(
        right.toDF(*join_keys, "y", "both_outside"), join_keys
    )
    return pairs.filter(
        (~col("both_outside") | (x["root"] < y["root"])) & predicate(x, y)
    ).select("x", "y")


def symmetric_difference_lower_bound(
    one: Column, other: Column, num_words: int
) -> Column:
    """Return a lower bound on the size of two sets' symmetric difference, from the Hamming distance of XOR bitmaps.

    Each element flips one bit, so shared elements cancel out (Sandes, Teodoro and Melo, 2020).
    """
    return sum(
        bit_count(get(one, i).bitwiseXOR(get(other, i))) for i in range(num_words)
    )


def ordered_pair(one: Column | str, other: Column | str) -> list[Column]:
    return [least(one, other).alias("a"), greatest(one, other).alias("b")]


def _contract_edges(links: DataFrame, forest: DataFrame | None) -> DataFrame:
    if forest is not None:
        links = find_roots(find_roots(links, forest, "a", "a"), forest, "b", "b")
    return links.filter(col("a") != col("b")).select(*ordered_pair("a", "b")).distinct()


def _compress_paths(parents: DataFrame, materialize: Store) -> DataFrame:
    """Apply pointer jumping until every node points to its root. Each iteration halves the path lengths."""
    while True:
        grandparents = materialize(find_roots(parents, parents, "root", "above"))
        parents = grandparents.select("node", col("above").alias("root"))
        if grandparents.filter(col("above") != col("root")).isEmpty():
            return parents
