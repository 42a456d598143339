"""Connected components of an edge list, using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlake.llm.frames import settle
from pitlake.operators.joins import join_lookup


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for a two-column integer edge list, where the root is the component's smallest node.

    Root nodes get no row of their own. No step collects a node's neighbours, so nodes may have any degree.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = settle(edges.where("node != root").distinct())
    while not _is_star_forest(edges):
        edges = settle(_small_star(_large_star(edges)))
    return edges


def with_component_root(df: DataFrame, roots: DataFrame, node_col: str) -> DataFrame:
    """Add the component ``root`` of the node in ``node_col``. An isolated node is its own root."""
    joined = join_lookup(
        df, roots.withColumnRenamed("node", node_col), [node_col], "left"
    )
    return joined.withColumn("root", F.coalesce("root", node_col))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined = join_lookup(
        edges,
        _get_min_neighbours(edges).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_lookup(edges, _get_min_neighbours(edges), ["node"])
    return joined.select(
        new_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.stack(F.lit(2), "node", F.lit(True), "root", F.lit(False)).alias(
            "end", "is_upper"
        )
    )
    node_status = endpoints.groupBy("end").agg(
        (F.bool_or("is_upper") & (F.count("*") > 1)).alias("unsettled")
    )
    return node_status.where("unsettled").count() == 0
