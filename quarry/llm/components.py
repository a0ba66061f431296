"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the undirected edges ``a, b``.

    The component is its smallest node.  Nodes are linked to the smallest node
    of their neighbourhood, first among their larger and then among their
    smaller neighbours, until every component is a star around its smallest
    node.  This takes about as many passes as the logarithm of the longest
    path.  Loops and edges with a null end are ignored.
    """
    edges = cut_lineage(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct()
    )
    state = _state(edges)
    while state[0]:
        edges = cut_lineage(_link_smaller(_link_larger(edges)))
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.unionByName(edges.select(F.col("component").alias("node"), "component").distinct())


def _state(edges: DataFrame) -> tuple:
    """Equal for equal edge sets."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())


def _link_larger(edges: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest node around it."""
    both = edges.select("node", F.col("component").alias("other")).union(edges.select("component", "node"))
    lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("component"))
    return both.where("other > node").join(lowest, "node").select(F.col("other").alias("node"), "component").distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("node").agg(F.min("component").alias("lowest"))
    others = edges.join(lowest, "node").where("component <> lowest").select(F.col("component").alias("node"), "lowest")
    return lowest.union(others).distinct().withColumnRenamed("lowest", "component")
