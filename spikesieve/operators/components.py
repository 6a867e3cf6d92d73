"""Connected components of an undirected graph.

Implements the alternating large-star and small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of edges never grows, and the number of
iterations grows only logarithmically with the length of a chain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from spikesieve.operators.joins import join_summary
from spikesieve.scratch import Workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``component``, the smallest node that it is connected to.

    ``edges`` has two node columns; edges with a null endpoint are ignored. The smallest node of
    each component has no row in the output.
    """
    node_cols = edges.columns
    links = edges.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    workspace = Workspace(edges.sparkSession, "components")
    iteration = 0
    links = workspace.table(
        links.filter(col("high") != col("low")).distinct(), "pass-0"
    )
    while not _is_star_forest(links):
        links = workspace.table(
            _small_star(_large_star(links)), f"pass-{iteration + 1}"
        )
        workspace.drop(f"pass-{iteration}")
        iteration += 1
    return links.toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a lower neighbour has no other neighbour."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return not nodes.filter((col("is_high") == 1) & (col("links") > 1)).count()


def _with_lowest_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    lowest_neighbours = edges.groupBy(col("high").alias(join_key)).agg(
        F.min("low").alias("lowest")
    )
    return join_summary(edges, lowest_neighbours, join_key, how="left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to its lowest neighbour."""
    joined = _with_lowest_neighbour(edges, "low")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other lower neighbours to its lowest neighbour."""
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = _with_lowest_neighbour(edges, "high")
    return joined.select(high.alias("high"), col("lowest").alias("low")).distinct()
