"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.operators.lookup import join_group_aggregates
from sensorframe.sources.scratch import ChainMaterializer


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, identified by the component's smallest node.

    The smallest node itself has no output row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), which flatten even long chains in a polylogarithmic number of iterations and never increase the edge count.
    """
    src, dst = edge_list.columns
    edges = edge_list.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("neighbour")
    )
    materializer = ChainMaterializer(edge_list.sparkSession)
    while True:
        edges = materializer.materialize(edges.distinct())
        if _is_star_forest(edges):
            return edges.withColumnRenamed("neighbour", "component")
        edges = _small_star(_large_star(edges))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(
        edges.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour"))
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``smallest``, the minimum of each node and its neighbours."""
    return join_group_aggregates(
        edges, ["node"], {"smallest": F.least(F.min("neighbour"), F.col("node"))}
    )


def _large_star(edges: DataFrame) -> DataFrame:
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        F.col("neighbour") > F.col("node")
    )
    return larger_neighbours.select(
        F.col("neighbour").alias("node"), F.col("smallest").alias("neighbour")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    source_node = F.when(
        F.col("neighbour") == F.col("smallest"), F.col("node")
    ).otherwise(F.col("neighbour"))
    return _with_min_neighbour(edges).select(
        source_node.alias("node"), F.col("smallest").alias("neighbour")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.bool_or(F.col("neighbour") < F.col("node")).alias("has_smaller"),
        )
    )
    return degrees.filter(F.col("has_smaller") & (F.col("degree") > 1)).isEmpty()
