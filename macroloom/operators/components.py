"""Find connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the path length, and the number of edges never increases.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from macroloom.operators.skew import lookup_join
from macroloom.storage.workspace import checkpoint_frame


def find_connected_components(
    df: DataFrame, node_column: str, match_columns: Sequence[str]
) -> DataFrame:
    """Find components of nodes linked by equal ``match_columns`` values in any of their rows.

    Returns ``node_column`` and ``root``, the smallest node in the component, for each non-root node.
    Matching nodes are linked only to the smallest node in their group, never pairwise.
    """
    group_minimums = (
        df.groupBy(*match_columns)
        .agg(F.min(node_column).alias("smaller"), count("*").alias("size"))
        .where(col("size") > 1)
    )
    edges = lookup_join(df, group_minimums, match_columns, "inner").select(
        col(node_column).alias("larger"), "smaller"
    )
    return find_component_roots(edges).toDF(node_column, "root")


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Find component roots, treating edges from a ``larger`` to a ``smaller`` node as undirected.

    Returns ``node`` and ``root``, the smallest node in the component, for each non-root node.
    """
    edges = checkpoint_frame(
        input_edges.where(col("larger") != col("smaller")).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint_frame(_small_star(_large_star(edges)))
    return edges.select(col("larger").alias("node"), col("smaller").alias("root"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("larger").agg(F.min("smaller").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("larger", "smaller")
    joined_df = lookup_join(edges, min_neighbours, ["smaller"])
    return joined_df.select("larger", coalesce("least", "smaller").alias("smaller"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to its minimum neighbour."""
    larger_node = when(col("smaller") == col("least"), col("larger")).otherwise(
        col("smaller")
    )
    joined_df = lookup_join(edges, _min_neighbours(edges), ["larger"])
    return joined_df.select(
        larger_node.alias("larger"), col("least").alias("smaller")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree one."""
    endpoints = edges.select(
        posexplode(array("smaller", "larger")).alias("points", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return nodes.where((col("points") == 1) & (col("edges") > 1)).isEmpty()
