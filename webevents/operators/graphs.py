"""Graph algorithms implemented with joins and aggregations. Edges have the columns ``source`` and ``target``.

Several iterations run as one Spark job. Between jobs the state is checkpointed to the shared folder, which truncates
the lineage and limits recomputation after an executor failure to the current job.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    posexplode,
    struct,
    when,
    xxhash64,
)

from webevents.folders import materialize

STEPS_PER_JOB = 5

# Add shortcuts only through nodes with at most this many in/out edge pairs, which keeps the shortcut count linear.
MAX_PATHS_PER_NODE = 16

# Contracting twice with the same hash collapses any star; reseeding the hash periodically breaks up chains.
STEPS_PER_HASH = 4


def compute_node_degrees(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its out-degree (``edges_out``) and in-degree (``edges_in``)."""
    endpoints = edges.select(posexplode(array("source", "target")).alias("end", "node"))
    is_source = col("end") == 0
    return endpoints.groupBy("node").agg(
        count_if(is_source).alias("edges_out"), count_if(~is_source).alias("edges_in")
    )


def propagate(edges: DataFrame, values: DataFrame, num_steps: int) -> DataFrame:
    """Set each ``node``'s ``value`` to the sum of source ``value`` times edge ``weight``, for ``num_steps`` iterations.

    Missing nodes count as zero. Null is a valid node, so callers can use it as a sentinel that no real ID collides with.
    """
    edges = materialize(edges)
    for step in range(num_steps):
        if step and step % STEPS_PER_JOB == 0:
            values = materialize(values)
        weighted_sum = F.sum(col("value") * col("weight"))
        values = (
            _join_outgoing_edges(values, edges)
            .groupBy(col("target").alias("node"))
            .agg(weighted_sum.alias("value"))
        )
    return values


def page_rank(
    edges: DataFrame, num_steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank as ``node`` and ``value``. Each node's outgoing ``weight`` values must sum to one.

    The teleport mass is stored in a null sentinel node, which takes a fraction of the rank each node receives, or all
    of it for a dangling node. This avoids a separate global aggregation in each iteration.
    """
    edges = materialize(edges)
    nodes = materialize(compute_node_degrees(edges))
    uniform_prob = lit(1 / max(nodes.count(), 1))
    teleport_node = lit(None).cast(nodes.schema["node"].dataType)
    teleport_prob = when(col("edges_out") > 0, 1 - damping).otherwise(1.0)

    transition_edges = edges.select(
        "source", "target", (col("weight") * damping).alias("weight")
    ).union(nodes.select(teleport_node, "node", uniform_prob))
    edges_to_teleport = (
        transition_edges.join(nodes, col("target") == col("node"))
        .groupBy("source")
        .agg(
            teleport_node.alias("target"),
            F.sum(col("weight") * teleport_prob).alias("weight"),
        )
    )
    initial_ranks = nodes.select("node", uniform_prob.alias("value")).union(
        nodes.select(teleport_node, F.sum(uniform_prob * teleport_prob))
    )
    return propagate(
        transition_edges.union(edges_to_teleport), initial_ranks, num_steps
    ).filter(isnotnull("node"))


def compute_hop_counts(edges: DataFrame, origin: str) -> DataFrame:
    """Return each ``node`` with its ``depth`` from ``origin`` and ``via``, its smallest shortest-path predecessor.

    Both are null for unreachable nodes. Uses breadth-first search: each job expands the nodes whose depth just
    decreased and prunes edges that can no longer shorten a path. It also adds shortcuts of twice the previous length
    through low-degree nodes, so that a chain takes a logarithmic number of jobs.
    """
    edges = materialize(edges.select("source", "target"))
    nodes = materialize(compute_node_degrees(edges).select("node"))
    active_edges = edges.withColumn("length", lit(1))
    self_loops = nodes.select("node", "node", lit(0))
    depths = frontier = nodes.filter(col("node") == origin).withColumn("depth", lit(0))
    for job in count():
        reached = _expand_frontier(frontier, active_edges.union(self_loops)).withColumn(
            "known", lit(None)
        )
        merged = reached.union(depths.withColumn("known", col("depth"))).groupBy("node")
        merged = materialize(
            merged.agg(F.min("depth").alias("depth"), F.min("known").alias("known"))
        )
        depths = merged.drop("known")
        frontier = merged.filter(~col("depth").eqNullSafe(col("known"))).drop("known")
        if (min_depth := frontier.agg(F.min("depth")).first()[0]) is None:
            break
        settled_nodes = depths.filter(
            col("depth") <= max(min_depth, (job + 1) * STEPS_PER_JOB)
        )
        active_edges = materialize(
            active_edges.join(settled_nodes, col("target") == col("node"), "left_anti")
        )
        active_edges = materialize(
            active_edges.union(
                _build_two_hop_edges(active_edges.filter(log2("length") >= job - 0.5))
            )
        )

    predecessors = (
        edges.join(depths, col("source") == col("node"))
        .groupBy(col("target").alias("node"), (col("depth") + 1).alias("depth"))
        .agg(F.min("source").alias("via"))
    )
    hop_counts = nodes.join(depths, "node", "left").join(
        predecessors, ["node", "depth"], "left"
    )
    return hop_counts.select("node", "depth", "via")


def _expand_frontier(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum depth of each node reached in one job. Zero-length self-loops keep nodes in the frontier."""
    for _ in range(STEPS_PER_JOB):
        by_target = _join_outgoing_edges(frontier, edges).groupBy(
            col("target").alias("node")
        )
        frontier = by_target.agg(F.min(col("depth") + col("length")).alias("depth"))
    return frontier


def _join_outgoing_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Join each node to its outgoing edges.

    A shuffle hash join built on the nodes, which are distinct and evenly distributed, avoids sorting the edges in every
    iteration. The null-safe join reshuffles both sides, so Spark can split the skewed partition of a high-degree node.
    """
    return nodes.hint("shuffle_hash").join(edges, col("node").eqNullSafe(col("source")))


def _build_two_hop_edges(edges: DataFrame) -> DataFrame:
    """Build a shortcut edge for each two-edge path through a low-degree node."""
    low_degree_nodes = compute_node_degrees(edges).filter(
        col("edges_in").cast("double") * col("edges_out") <= MAX_PATHS_PER_NODE
    )
    incoming_edges = edges.toDF("source", "node", "first").join(
        low_degree_nodes, "node", "left_semi"
    )
    paths = incoming_edges.join(edges.toDF("node", "target", "second"), "node").filter(
        col("source") != col("target")
    )
    return paths.select("source", "target", col("first") + col("second")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``component``, identified by one of its members.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the node with the smallest
    hash among itself and its neighbours. The number of iterations is logarithmic, even if the graph is one long chain.
    """
    mappings = []
    edges = materialize(_simplify_edges(edges))
    for step in count():
        seed = step // STEPS_PER_HASH
        endpoints = edges.select(
            explode(array("source", "target")).alias("node"), "source", "target"
        )
        hashed_endpoints = [
            struct(xxhash64(lit(seed), endpoint), col(endpoint).alias("name"))
            for endpoint in ("source", "target")
        ]
        representative = least(*hashed_endpoints)
        mapping = materialize(
            endpoints.groupBy("node").agg(
                F.min(representative)["name"].alias("component")
            )
        )
        mappings.append(mapping)
        for endpoint in ("source", "target"):
            edges = (
                edges.join(mapping.toDF(endpoint, "merged"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("merged", endpoint)
            )
        edges = materialize(_simplify_edges(edges))
        if edges.isEmpty():
            return reduce(_compose_mappings, reversed(mappings))


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    sorted_endpoints = least("source", "target").alias("source"), greatest(
        "source", "target"
    ).alias("target")
    return (
        edges.filter(col("source") != col("target"))
        .select(*sorted_endpoints)
        .distinct()
    )


def _compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Resolve each node in the ``earlier`` mapping to its final component using the ``later`` mapping."""
    joined = earlier.join(later.toDF("component", "final"), "component", "left")
    return joined.select("node", coalesce("final", "component").alias("component"))
