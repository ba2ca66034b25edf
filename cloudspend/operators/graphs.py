"""Graph reachability via iterative joins, staged to shared storage to truncate lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudspend.functions.columns import null_safe_join
from cloudspend.storage.scratch import materialize, staging


def find_ancestors(nodes_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    """Return all (node, ancestor) pairs for ``nodes_df``, including each node as its own ancestor.

    ``nodes_df`` has one column. ``parents_df`` has two, a node and its only parent, and may contain
    cycles. Pointer jumping doubles the distance each iteration, so depth d takes about log2(d)
    iterations.
    """
    with staging(nodes_df.sparkSession) as stage:
        paths_df = (
            nodes_df.toDF("node").distinct().withColumn("ancestor", F.col("node"))
        )
        jumps_df = parents_df.toDF("ancestor", "further").dropna()
        while True:
            new_paths_df = stage(_extend_paths(paths_df, jumps_df).subtract(paths_df))
            if new_paths_df.isEmpty():
                return materialize(paths_df)
            paths_df = paths_df.unionByName(new_paths_df)
            jumps_df = stage(
                _extend_paths(jumps_df.toDF("node", "ancestor"), jumps_df).toDF(
                    *jumps_df.columns
                )
            )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node of an undirected graph with the smallest node in its connected component.

    ``edges_df`` has two columns. Returns (node, component) for every node except the smallest in
    each component, which is its own label. Implements the alternating large-star and small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge
    count never grows, long chains shrink geometrically, and no task collects a full adjacency list.
    """
    src, dst = edges_df.columns
    oriented_df = edges_df.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    with staging(edges_df.sparkSession) as stage:
        graph_df = stage(oriented_df.filter(F.col("high") != F.col("low")).distinct())
        while not _is_star_forest(graph_df):
            graph_df = stage(_small_star(_large_star(graph_df)))
        return materialize(graph_df.toDF("node", "component"))


def _extend_paths(paths_df: DataFrame, jumps_df: DataFrame) -> DataFrame:
    return null_safe_join(paths_df, jumps_df, ["ancestor"]).select(
        "node", F.col("further").alias("ancestor")
    )


def _find_min_neighbors(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors_df = _find_min_neighbors(edges_df).withColumnRenamed("high", "low")
    joined_df = null_safe_join(edges_df, min_neighbors_df, ["low"], "left")
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = null_safe_join(edges_df, _find_min_neighbors(edges_df), ["high"])
    return joined_df.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbor has exactly one neighbor."""
    endpoints_df = edges_df.unpivot([], ["high", "low"], "end", "node")
    not_converged = F.bool_or(F.col("end") == "high") & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
