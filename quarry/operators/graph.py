"""Wiki link graph and PageRank.

A dump line is *empty* (skipped), a *page line* (title tag and a non-empty
title) or *rejected*.  A title seen on several page lines keeps the line with
the greatest link list.  Pages with at least one link are the graph's nodes;
their out-degree counts every link occurrence, including links to targets
that are not nodes, whose rank share is lost.

PageRank keeps the edges static and only the ranks change: the edges towards
nodes are pre-aggregated into ``(src, dst, weight)`` with
``weight = occurrences / out_degree(src)``, hash-partitioned by ``src`` and
persisted once, so each update shuffles only the ranks and the partial sums.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.wiki import is_empty_line, links, title
from quarry.session import cut_lineage, with_positions
from quarry.sources.snapshots import Snapshots

DAMPING = 0.85
ITERATIONS = 5
# A few steps between neighbouring doubles, relative to their size.
ROUNDING = 2.0**-50
# Legacy damping: the float literal 0.85f widened to double, with
# 1 - 0.85f in float before widening it.
COMPAT_DAMPING = float(np.float32(0.85))
COMPAT_BASE = float(np.float32(1.0) - np.float32(0.85))
# Prefix the legacy behaviour leaves on each page's first link target.
COMPAT_FIRST_LINK_PREFIX = "L"


def classified_lines(lines: DataFrame) -> DataFrame:
    """Dump lines with ``kind`` (empty, page or rejected), ``title`` and ``links``."""
    t = title(F.col("text"))
    kind = (
        F.when(is_empty_line(F.col("text")), F.lit("empty"))
        .when(t.isNotNull(), F.lit("page"))
        .otherwise(F.lit("rejected"))
    )
    return lines.select(
        "file_name", "line_no", "text", kind.alias("kind"), t.alias("title"),
        F.when(t.isNotNull(), links(F.col("text"))).alias("links"),
    )


def page_lines(lines: DataFrame) -> DataFrame:
    """Page lines only: ``file_name, line_no, text, title, links``."""
    return classified_lines(lines).where(F.col("kind") == "page").drop("kind")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines that carry no page title: ``file_name, line_no, text``."""
    return (
        classified_lines(lines)
        .where(F.col("kind") == "rejected")
        .select("file_name", "line_no", "text")
    )


def wiki_pages(lines: DataFrame, strict: bool = False) -> DataFrame:
    """One row per title with its ordered link targets: ``title, links``.

    Of several page lines with one title, the greatest link list wins (arrays
    compare element-wise in byte order, a prefix sorting first).  ``max`` is
    idempotent, so repeated copies of a line need no prior de-duplication.
    With ``strict`` a non-empty line without a title raises instead of being
    dropped.
    """
    if strict and not rejected_lines(lines).isEmpty():
        raise ValueError("the dump holds non-empty lines without a page title")
    return page_lines(lines).groupBy("title").agg(F.max("links").alias("links"))


def duplicate_titles(lines: DataFrame) -> DataFrame:
    """Titles on two or more distinct page lines: ``title, n_lines, n_distinct``."""
    per_text = page_lines(lines).groupBy("title", "text").agg(F.count(F.lit(1)).alias("k"))
    return (
        per_text.groupBy("title")
        .agg(F.sum("k").alias("n_lines"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_lines") >= 2)
    )


def link_edges(pages: DataFrame) -> DataFrame:
    """Every link occurrence of every page: ``src, pos, dst`` (pos zero-based)."""
    return pages.select(
        F.col("title").alias("src"), F.posexplode("links").alias("pos", "dst")
    ).withColumn("pos", F.col("pos").cast("bigint"))


def graph_nodes(pages: DataFrame) -> DataFrame:
    """Pages with at least one link and their out-degree: ``id, out_degree``."""
    return pages.where(F.size("links") > 0).select(
        F.col("title").alias("id"), F.size("links").cast("bigint").alias("out_degree")
    )


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Ordered out-links per page rebuilt from edges: ``src, links``."""
    return edges.groupBy("src").agg(
        F.sort_array(F.collect_list(F.struct("pos", "dst"))).getField("dst").alias("links")
    )


def _links_per_target(edges: DataFrame) -> DataFrame:
    """Links and linking pages of every target: ``dst, n_links, n_src``.

    Links are counted per page first, so a target that receives a large share
    of all links is never gathered in one task.
    """
    per_pair = edges.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("k"))
    return per_pair.groupBy("dst").agg(F.sum("k").alias("n_links"), F.count(F.lit(1)).alias("n_src"))


def inlink_counts(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Links each node receives from nodes: ``id, n_in, n_src`` (0 when none)."""
    per_target = _links_per_target(edges).withColumnRenamed("dst", "id")
    return nodes.select("id").join(per_target, "id", "left").select(
        "id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_in"),
        F.coalesce("n_src", F.lit(0)).cast("bigint").alias("n_src"),
    )


def dangling_links(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Link targets that are not nodes: ``dst, n_links, n_src``."""
    return _links_per_target(edges).join(nodes.select(F.col("id").alias("dst")), "dst", "left_anti")


def reciprocal_links(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Pairs of distinct nodes that link to each other: ``page_a, page_b, n_ab, n_ba``.

    ``page_a < page_b``; ``n_ab`` counts the links from ``page_a`` to
    ``page_b`` and ``n_ba`` the reverse.  Link counts per ordered pair are
    aggregated first, so a page with thousands of repeated links adds one row
    per target.
    """
    ids = nodes.select("id")
    pairs = (
        edges.join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
        .where(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    forward = pairs.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("page_a"), F.col("dst").alias("page_b"), F.col("k").alias("n_ab")
    )
    backward = pairs.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("page_a"), F.col("src").alias("page_b"), F.col("k").alias("n_ba")
    )
    return forward.join(backward, ["page_a", "page_b"])


def file_report(lines: DataFrame) -> DataFrame:
    """Per dump file: lines, empty, rejected and page lines, and link occurrences."""
    c = classified_lines(lines)
    return c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("kind") == "empty", 1)).alias("n_empty"),
        F.count(F.when(F.col("kind") == "rejected", 1)).alias("n_rejected"),
        F.count(F.when(F.col("kind") == "page", 1)).alias("n_pages"),
        F.coalesce(F.sum(F.when(F.col("kind") == "page", F.size("links"))), F.lit(0)).cast("bigint").alias("n_links"),
    ).select("file_name", "n_lines", "n_empty", "n_rejected", "n_pages", "n_links")


# ---------------------------------------------------------------------------
# PageRank


class RankGraph:
    """The static side of PageRank: nodes, weighted edges between nodes, and
    the sources whose edges are split into buckets."""

    def __init__(self, nodes: DataFrame, edges: DataFrame, split: DataFrame | None):
        self.nodes = nodes
        self.edges = edges
        self.split = split

    def unpersist(self) -> None:
        self.nodes.unpersist()
        self.edges.unpersist()
        if self.split is not None:
            self.split.unpersist()


# Edges one task may hold for a single source page before that page's edges
# are spread over buckets by target.
EDGE_BUDGET = 1 << 20


def rank_graph(pages: DataFrame, compat: bool = False, edge_budget: int = EDGE_BUDGET) -> RankGraph:
    """Nodes and ``(src, dst, weight)`` edges that carry rank between nodes.

    With ``compat`` every page's first link points to its target with the
    legacy leftover prefix, so its share reaches a node of that name
    or is lost.
    """
    spark = pages.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Links are counted per pair before they meet the written nodes, so that
    # Spark can split the join where one page receives a large share of them.
    nodes = cut_lineage(graph_nodes(pages))
    edges = link_edges(pages)
    if compat:
        edges = edges.withColumn(
            "dst",
            F.when(F.col("pos") == 0, F.concat(F.lit(COMPAT_FIRST_LINK_PREFIX), F.col("dst")))
            .otherwise(F.col("dst")),
        )
    weighted = (
        edges.groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("k"))
        .join(nodes.select(F.col("id").alias("dst")), "dst", "left_semi")
        .join(nodes.select(F.col("id").alias("src"), "out_degree"), "src")
        .select("src", "dst", (F.col("k") / F.col("out_degree")).alias("weight"))
        .repartition(n_parts, "src")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    nodes = nodes.select("id").repartition(n_parts, "id").persist(StorageLevel.MEMORY_AND_DISK)
    # A page linking to a large share of all pages would put all its edges in
    # one task: its edges get a bucket from a hash of the target, and its rank
    # is copied to each bucket when the ranks are attached.  Counting edges
    # per source reads the persisted edges, already partitioned by source.
    split = (
        weighted.groupBy("src")
        .agg(F.ceil(F.count(F.lit(1)) / F.lit(edge_budget)).cast("int").alias("nb"))
        .where(F.col("nb") > 1)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    if split.isEmpty():
        # No heavy source: edges stay partitioned like the ranks, so attaching
        # ranks needs no shuffle of the edges.
        split.unpersist()
        return RankGraph(nodes, weighted, None)
    salted = (
        weighted.join(split, "src", "left")
        .select(
            "src", "dst", "weight",
            F.pmod(F.xxhash64("dst"), F.coalesce("nb", F.lit(1))).cast("int").alias("salt"),
        )
        .repartition(n_parts, "src", "salt")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    salted.count()
    weighted.unpersist()
    return RankGraph(nodes, salted, split)


def initial_ranks(graph: RankGraph) -> DataFrame:
    """Rank 1.0 for every node."""
    return graph.nodes.select("id", F.lit(1.0).alias("rank"))


def attach_ranks(graph: RankGraph, ranks: DataFrame) -> DataFrame:
    """Reunite every weighted edge with its source's rank: ``src, dst, weight, rank``.

    The rank of a split source is copied once per bucket of its edges.
    """
    if graph.split is None:
        return graph.edges.join(ranks.withColumnRenamed("id", "src"), "src")
    copies = ranks.withColumnRenamed("id", "src").join(graph.split, "src", "left").select(
        "src", "rank", F.explode(F.sequence(F.lit(0), F.coalesce("nb", F.lit(1)) - 1)).alias("salt")
    )
    return graph.edges.join(copies, ["src", "salt"]).select("src", "dst", "weight", "rank")


def rank_contributions(graph: RankGraph, ranks: DataFrame) -> DataFrame:
    """The share of rank each edge carries: ``src, dst, share`` (rank times weight)."""
    return attach_ranks(graph, ranks).select(
        "src", "dst", (F.col("rank") * F.col("weight")).alias("share")
    )


def incoming_rank(shares: DataFrame) -> DataFrame:
    """Rank mass arriving at each target: ``id, mass`` (partial sums per task)."""
    return shares.groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("mass"))


def existing_pages(nodes: DataFrame, mass: DataFrame) -> DataFrame:
    """Every node with its incoming mass, 0 when it has none: ``id, mass``."""
    return nodes.select("id").join(mass, "id", "left").select(
        "id", F.coalesce("mass", F.lit(0.0)).alias("mass")
    )


def damp_ranks(mass: DataFrame, damping: float = DAMPING, base: float | None = None) -> DataFrame:
    """``(1 - d) + d * mass``, not divided by the node count: ``id, rank``."""
    base = 1.0 - damping if base is None else base
    return mass.select("id", (F.lit(damping) * F.col("mass") + F.lit(base)).alias("rank"))


def pagerank_step(
    graph: RankGraph, ranks: DataFrame, damping: float = DAMPING, base: float | None = None
) -> DataFrame:
    """One update ``r'(v) = (1 - d) + d * sum(r(u) * weight(u, v))``: ``id, rank``.

    Nodes without in-links get ``1 - d``; ranks are not normalised.
    """
    mass = incoming_rank(rank_contributions(graph, ranks))
    return damp_ranks(existing_pages(graph.nodes, mass), damping, base)


def _params(compat: bool, damping: float | None) -> tuple[float, float | None]:
    if compat:
        return COMPAT_DAMPING, COMPAT_BASE
    return (DAMPING if damping is None else damping), None


# Updates chained in one lazy plan between lineage cuts when no state
# folder asks for every update to be saved.
CUT_EVERY = 5


def pagerank(
    pages: DataFrame,
    iterations: int = ITERATIONS,
    damping: float | None = None,
    compat: bool = False,
    state_dir: str | None = None,
    cut_every: int = CUT_EVERY,
    edge_budget: int = EDGE_BUDGET,
) -> DataFrame:
    """Ranks after ``iterations`` updates from rank 1.0: ``id, rank``.

    With ``state_dir`` the ranks are saved after every update (snapshot
    ``n``) and a stopped run resumes from its last complete update.  Without
    it, ``cut_every`` updates run as one lazy plan and the ranks are then
    written to the checkpoint folder, which cuts the lineage.
    """
    d, base = _params(compat, damping)
    graph = rank_graph(pages, compat, edge_budget)
    store = Snapshots(pages.sparkSession, state_dir) if state_dir else None
    done = store.last_step() if store else None
    if done is not None:
        start = min(done, iterations)
        ranks = store.read(start)
    else:
        ranks, start = initial_ranks(graph), 0
    for step in range(start + 1, iterations + 1):
        ranks = pagerank_step(graph, ranks, d, base)
        if store:
            ranks = store.write(ranks, step)
        elif step % cut_every == 0 or step == iterations:
            ranks = cut_lineage(ranks)
    return ranks


def sort_by_rank(ranks: DataFrame) -> DataFrame:
    """Ranks in descending order, ties by id ascending."""
    return ranks.orderBy(F.desc("rank"), F.asc("id"))


def ranked_listing(ranks: DataFrame) -> DataFrame:
    """All ranks in descending order with their 1-based position: ``position, id, rank``."""
    placed = with_positions(ranks.select("id", "rank"), F.desc("rank"), F.asc("id"))
    return placed.select("position", "id", "rank").orderBy("position")


def resolve_links(pages: DataFrame) -> DataFrame:
    """The page that every link occurrence means: ``src, pos, dst, page``.

    A target is taken verbatim if it is a title.  Else its label and anchor are
    cut off, and then its first character is put in upper case.  A bare anchor
    means the page itself.  ``page`` is null where no title fits.

    Distinct targets are resolved before they are joined to the links, so a
    frequent target costs no more than a rare one.
    """
    edges = link_edges(pages)
    name = F.trim(F.substring_index(F.substring_index("dst", "|", 1), "#", 1))
    upper = F.concat(F.upper(F.substring(name, 1, 1)), F.substring(name, 2, 2**30))
    tries = edges.select("dst").distinct().select("dst", F.posexplode(F.array("dst", name, upper)).alias("rule", "page"))
    titles = pages.select(F.col("title").alias("page"))
    found = tries.join(titles, "page", "left_semi").groupBy("dst").agg(F.min_by("page", "rule").alias("page"))
    own = F.when(F.startswith("dst", F.lit("#")), F.col("src"))
    return edges.join(cut_lineage(found), "dst", "left").select(
        "src", "pos", "dst", F.coalesce("page", own).alias("page")
    )


def top_ranked(ranks: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest ranks with their 1-based position: ``position, id, rank``.

    The limit is planned as a per-partition top-k, so only ``k`` rows per
    partition meet in the final step; the position window runs over those.
    """
    top = sort_by_rank(ranks).limit(k)
    order = Window.orderBy(F.desc("rank"), F.asc("id"))
    return top.select(F.row_number().over(order).cast("bigint").alias("position"), "id", "rank")


def pagerank_converged(
    pages: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-7,
    max_iterations: int = 2000,
    block: int = 10,
    state_dir: str | None = None,
) -> DataFrame:
    """The fixed point of the damped update, each rank within ``tolerance`` relative.

    Let ``m`` be the largest change of any single rank in an update.  As the
    update is linear and gives every node at least ``1 - d``, all ranks are then
    within ``m / (1 - d - m)`` of the fixed point, relative to it.  Iteration
    stops once that is below ``tolerance``, after as many updates for a large
    graph as for a small one of the same shape.

    Updates run in blocks of ``block``: the first ``block - 1`` updates of a
    block form one lazy plan, and only the block's last two rank vectors are
    saved (snapshots under ``state_dir`` when given, else written tables),
    so the convergence test costs one small job per block and a stopped run
    resumes from its last saved update.
    """
    graph = rank_graph(pages)
    store = Snapshots(pages.sparkSession, state_dir) if state_dir else None

    def save(df: DataFrame, step: int) -> DataFrame:
        return store.write(df, step) if store else cut_lineage(df)

    def moved(new: DataFrame, old: DataFrame) -> float | None:
        # A very large rank changes by more than the limit from rounding alone.
        change = F.abs(F.col("rank") - F.col("old")) - F.col("rank") * ROUNDING
        return (
            new.join(old.withColumnRenamed("rank", "old"), "id")
            .agg(F.max(F.greatest(change, F.lit(0.0))).alias("delta"))
            .first()
            .delta
        )

    done = store.last_step() if store else None
    ranks, step = (store.read(done), done) if done is not None else (initial_ranks(graph), 0)
    limit = tolerance * (1.0 - damping) / (1.0 + tolerance)
    if done is not None and (done - 1) in store.complete_steps():
        # A finished run that is started again returns its saved result.
        delta = moved(ranks, store.read(done - 1))
        if delta is None or delta <= limit:
            return ranks
    while step < max_iterations:
        lazy = ranks
        for _ in range(block - 1):
            lazy = pagerank_step(graph, lazy, damping)
        before = save(lazy, step + block - 1) if block > 1 else ranks
        ranks = save(pagerank_step(graph, before, damping), step + block)
        step += block
        delta = moved(ranks, before)
        if delta is None or delta <= limit:
            return ranks
    raise RuntimeError(f"PageRank did not converge in {max_iterations} updates")
