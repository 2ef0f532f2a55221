"""Connected components of a graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.limits import MIN_TASK_ROWS
from ticketlake.operators.skew import (
    HotKeys,
    key_hash,
    get_shuffle_partitions,
    salted_join_with_hot_keys,
)
from ticketlake.sources.scratch import materialize


def connected_components(graph: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to the minimum node of its ``component``, omitting those root nodes.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). Each iteration halves long paths, and the edge count never grows.
    """
    edges = graph.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("lower"),
    )
    edges = materialize(edges.filter(F.col("node") != F.col("lower")).distinct())
    max_edges = edges.count()
    while True:
        converged, hot_keys = _check_convergence_and_skew(edges, max_edges)
        if converged:
            return edges.withColumnRenamed("lower", "component")
        edges = materialize(_small_star(_large_star(edges, hot_keys), hot_keys))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if any."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "lower")
    return salted_join_with_hot_keys(
        edges, min_neighbours, ["lower"], "node", hot_keys
    ).select(
        "node",
        F.col("lower").alias("via"),
        F.coalesce("lowest", "lower").alias("lower"),
    )


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and all its lower neighbours to its minimum neighbour."""
    joined = salted_join_with_hot_keys(
        edges, _get_min_neighbours(edges), ["node"], "via", hot_keys
    )
    node = F.when(F.col("lower") == F.col("lowest"), F.col("node")).otherwise(
        F.col("lower")
    )
    return joined.select(node.alias("node"), F.col("lowest").alias("lower")).distinct()


def _check_convergence_and_skew(
    edges: DataFrame, max_edges: int
) -> tuple[bool, HotKeys]:
    """Return whether the graph has converged to stars, and which nodes are hot keys.

    The graph has converged when every node with a lower neighbour has degree one. A hot key has
    at least one task's share of the edges, so there are at most two per shuffle partition.
    """
    edges_per_task = max(
        MIN_TASK_ROWS.of(edges.sparkSession),
        max_edges // get_shuffle_partitions(edges) + 1,
    )
    endpoints = F.stack(
        F.lit(2), F.col("node"), F.lit(True), F.col("lower"), F.lit(False)
    )
    nodes = (
        edges.select(endpoints.alias("node", "is_upper"))
        .groupBy("node")
        .agg(F.bool_or("is_upper").alias("is_upper"), F.count("*").alias("degree"))
    )
    unconverged_count, hot_key_hashes = nodes.agg(
        F.count_if(F.col("is_upper") & (F.col("degree") > 1)),
        F.collect_list(F.when(F.col("degree") >= edges_per_task, key_hash(["node"]))),
    ).first()
    return not unconverged_count, HotKeys(
        hot_key_hashes, max_edges // edges_per_task + 1
    )
