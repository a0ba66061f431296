"""Mutually reachable pages of a link graph, and the regions around the largest such set.

Everything is found by following links step by step, with one join for each step.
Every step writes what it found, so the number of steps follows the longest
shortest path and a lost executor repeats at most one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage

# Steps whose results are kept in tables of their own before they are put together.
STEPS_PER_TABLE = 8


def node_links(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct links between different nodes: ``src, dst``."""
    ids = nodes.select("id")
    links = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    links = links.join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
    return links.join(ids.withColumnRenamed("id", "src"), "src", "left_semi").select("src", "dst")


def _backwards(links: DataFrame) -> DataFrame:
    return links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def reached(links: DataFrame, start: DataFrame) -> DataFrame:
    """``id`` of all nodes that can be reached from ``start``, which are included."""
    found = newest = cut_lineage(start.select("id").distinct())
    steps = 0
    while not newest.isEmpty():
        ahead = links.join(newest.withColumnRenamed("id", "src"), "src", "left_semi")
        newest = cut_lineage(ahead.select(F.col("dst").alias("id")).distinct().join(found, "id", "left_anti"))
        found = found.unionByName(newest)
        steps += 1
        if steps % STEPS_PER_TABLE == 0:
            found = cut_lineage(found)
    return cut_lineage(found)


def _without_dead_ends(links: DataFrame) -> DataFrame:
    """``links`` without those that no cycle can hold, as nothing leads to their start or away from their end."""
    links = cut_lineage(links)
    count = links.count()
    while True:
        kept = links.join(links.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
        kept = cut_lineage(kept.join(links.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi"))
        before, count = count, kept.count()
        links = kept
        if count == before:
            return links


def _smallest_origins(links: DataFrame) -> DataFrame:
    """``id, origin``: the smallest node from which each node can be reached, itself included."""
    ids = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    state = cut_lineage(ids.select("id", F.col("id").alias("origin"), F.lit(True).alias("changed")))
    while True:
        changed = state.where("changed").select(F.col("id").alias("src"), "origin")
        if changed.isEmpty():
            return state.select("id", "origin")
        offers = links.join(changed, "src").groupBy(F.col("dst").alias("id")).agg(F.min("origin").alias("offer"))
        better = F.coalesce(F.col("offer") < F.col("origin"), F.lit(False))
        state = cut_lineage(
            state.join(offers, "id", "left").select("id", F.least("origin", "offer").alias("origin"), better.alias("changed"))
        )


def strong_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``id, component``: the smallest of the nodes that each node can reach and be reached from.

    Nodes are first marked with the smallest node that leads to them.  Those with
    one mark that lead back to it are a component.  The links that remain, between
    other nodes of the same mark, go through the same again.
    """
    found = None
    links = _without_dead_ends(links)
    while not links.isEmpty():
        origins = _smallest_origins(links)
        ends = [origins.select(F.col("id").alias(end), F.col("origin").alias(f"{end}_origin")) for end in ("src", "dst")]
        alike = links.join(ends[0], "src").join(ends[1], "dst").where("src_origin = dst_origin").select("src", "dst")
        alike = cut_lineage(alike)
        members = reached(_backwards(alike), origins.where("id = origin"))
        part = cut_lineage(members.join(origins, "id").select("id", F.col("origin").alias("component")))
        found = part if found is None else found.unionByName(part)
        left = alike.join(members.withColumnRenamed("id", "src"), "src", "left_anti")
        links = _without_dead_ends(left.join(members.withColumnRenamed("id", "dst"), "dst", "left_anti"))
    if found is None:
        return nodes.select("id", F.col("id").alias("component"))
    return nodes.select("id").join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def graph_regions(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Every node with its component and its place around the core: ``id, component, n_nodes, region``.

    The core is the largest component, among equals the one with the smallest id.
    ``region`` is ``core``, ``in`` for nodes that lead to it, ``out`` for nodes that it
    leads to, and ``other``.
    """
    nodes = cut_lineage(nodes.select("id"))
    links = cut_lineage(node_links(nodes, edges))
    components = cut_lineage(strong_components(nodes, links))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("n_nodes"))
    largest = sizes.orderBy(F.desc("n_nodes"), "component").limit(1).select("component")
    core = cut_lineage(components.join(largest, "component", "left_semi").select("id"))
    marked = components.join(sizes, "component")
    for name, found in (("core", core), ("out", reached(links, core)), ("in", reached(_backwards(links), core))):
        marked = marked.join(found.withColumn(name, F.lit(True)), "id", "left")
    region = F.when(F.col("core"), "core").when(F.col("in"), "in").when(F.col("out"), "out").otherwise("other")
    return marked.select("id", "component", "n_nodes", region.alias("region"))
