"""Wiki dump and PageRank jobs over a folder of line tables.

Each function takes a session and the folder holding ``wiki_lines.parquet``.
The ``*_SQL`` constants state the same results in plain SQL over a view named
``wiki_lines``; PageRank's fixed number of updates is unrolled into one
common table expression per update.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import graph as ops
from quarry.operators import mentions, regions, search
from quarry.operators.text import stop_list_terms
from quarry.session import require_checkpoint_dir
from quarry.sources.snapshots import Snapshots
from quarry.sources.tables import stop_lines, wiki_lines


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Choosing the greatest link list per title is idempotent, so the page
    # table needs no de-duplication of repeated lines first.
    return ops.wiki_pages(wiki_lines(spark, tables_dir, distinct=False))


def wiki_page_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per title with its ordered link targets."""
    return _pages(spark, tables_dir)


def wiki_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty dump lines without a page title."""
    return ops.rejected_lines(wiki_lines(spark, tables_dir))


def wiki_duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles that occur on more than one page line."""
    return ops.duplicate_titles(wiki_lines(spark, tables_dir))


def wiki_link_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link occurrence of every kept page with its position."""
    return ops.link_edges(_pages(spark, tables_dir))


def wiki_graph_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages with at least one link and their out-degree."""
    return ops.graph_nodes(_pages(spark, tables_dir))


def wiki_inlink_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links each node receives from nodes."""
    pages = _pages(spark, tables_dir)
    return ops.inlink_counts(ops.graph_nodes(pages), ops.link_edges(pages))


def wiki_dangling_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link targets that are not graph nodes."""
    pages = _pages(spark, tables_dir)
    return ops.dangling_links(ops.graph_nodes(pages), ops.link_edges(pages))


def wiki_reciprocal_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of graph nodes that link to each other, with the links each way."""
    pages = _pages(spark, tables_dir)
    return ops.reciprocal_links(ops.graph_nodes(pages), ops.link_edges(pages))


def wiki_graph_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest set of mutually reachable pages, what leads there, what it leads to, and the rest."""
    pages = _pages(spark, tables_dir)
    return regions.graph_regions(ops.graph_nodes(pages), ops.link_edges(pages))


def wiki_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump file: lines, empty, rejected and page lines, links."""
    return ops.file_report(wiki_lines(spark, tables_dir))


def pagerank_initial(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ranks after the first update from rank 1.0 (saved under ``state_dir`` if given)."""
    return ops.pagerank(_pages(spark, tables_dir), iterations=1, state_dir=state_dir)


def pagerank(
    spark: SparkSession, tables_dir: str, iterations: int = ops.ITERATIONS, state_dir: str | None = None
) -> DataFrame:
    """Ranks after five updates, in descending rank order.

    With ``state_dir`` the ranks are saved after every update and a stopped
    run resumes from the last saved one.
    """
    ranks = ops.pagerank(_pages(spark, tables_dir), iterations=iterations, state_dir=state_dir)
    return ops.sort_by_rank(ranks)


def pagerank_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks with the legacy behaviour kept: first links prefixed, damping as a 32-bit float."""
    return ops.pagerank(_pages(spark, tables_dir), compat=True)


def top_ranked_pages(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` highest-ranked pages after five updates."""
    return ops.top_ranked(ops.pagerank(_pages(spark, tables_dir)), k)


def pagerank_converged(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The fixed point of the damped update (resumable from ``state_dir``)."""
    return ops.pagerank_converged(_pages(spark, tables_dir), state_dir=state_dir)


def sort_saved_ranks(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, step: int = ops.ITERATIONS
) -> DataFrame:
    """The ordered page listing of the ranks that a PageRank run saved after update ``step``.

    Without ``state_dir`` the ranks are computed and saved first.
    """
    if not state_dir:
        state_dir = f"{require_checkpoint_dir(spark).rstrip('/')}/ranks/{uuid.uuid4().hex}"
        pagerank(spark, tables_dir, iterations=step, state_dir=state_dir)
    return ops.ranked_listing(Snapshots(spark, state_dir).read(step))


def wiki_resolved_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link occurrence with the page that its target means."""
    return ops.resolve_links(_pages(spark, tables_dir))


def wiki_link_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that a page names in its text without linking to them."""
    return mentions.link_suggestions(wiki_lines(spark, tables_dir))


def wiki_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every term with the pages that hold it and their ranks, from the highest rank on.

    The words of the hand-kept stop file are left out.
    """
    ranks = ops.pagerank(_pages(spark, tables_dir))
    stop = stop_list_terms(stop_lines(spark, tables_dir))
    return search.ranked_index(search.page_terms(wiki_lines(spark, tables_dir)), ranks, stop)


_TITLE = (
    "CASE WHEN starts_with(text, '&lttitle&gt') "
    "AND strpos(substr(text, 12), '&lt/title&gt') > 1 "
    "THEN substr(substr(text, 12), 1, strpos(substr(text, 12), '&lt/title&gt') - 1) END"
)
_LINKS = "regexp_extract_all(text, '(?s)\\[\\[(.+?)\\]\\]', 1)"

_PAGES = f"""
WITH lines AS (SELECT DISTINCT file_name, line_no, text FROM wiki_lines),
classified AS (
  SELECT file_name, line_no, text, {_TITLE} AS title,
         CASE WHEN text = '' THEN 'empty' WHEN {_TITLE} IS NOT NULL THEN 'page' ELSE 'rejected' END AS kind
  FROM lines
),
page_lines AS (SELECT *, {_LINKS} AS links FROM classified WHERE kind = 'page'),
pages AS (SELECT title, max(links) AS links FROM page_lines GROUP BY title),
nodes AS (SELECT title AS id, len(links)::BIGINT AS out_degree FROM pages WHERE len(links) > 0),
edges AS (
  SELECT title AS src, unnest(range(len(links)))::BIGINT AS pos, unnest(links) AS dst FROM pages
)"""

WIKI_PAGE_LINKS_SQL = _PAGES + "\nSELECT title, links FROM pages"

WIKI_REJECTED_LINES_SQL = _PAGES + "\nSELECT file_name, line_no, text FROM classified WHERE kind = 'rejected'"

WIKI_DUPLICATE_TITLES_SQL = _PAGES + """
SELECT title, count(*)::BIGINT AS n_lines, count(DISTINCT text)::BIGINT AS n_distinct
FROM page_lines GROUP BY title HAVING count(*) >= 2
"""

WIKI_LINK_EDGES_SQL = _PAGES + "\nSELECT src, pos, dst FROM edges"

WIKI_GRAPH_NODES_SQL = _PAGES + "\nSELECT id, out_degree FROM nodes"

WIKI_INLINK_COUNTS_SQL = _PAGES + """
SELECT n.id, count(e.src)::BIGINT AS n_in, count(DISTINCT e.src)::BIGINT AS n_src
FROM nodes n LEFT JOIN edges e ON e.dst = n.id GROUP BY n.id
"""

WIKI_DANGLING_LINKS_SQL = _PAGES + """
SELECT dst, count(*)::BIGINT AS n_links, count(DISTINCT src)::BIGINT AS n_src
FROM edges WHERE dst NOT IN (SELECT id FROM nodes) GROUP BY dst
"""

WIKI_RECIPROCAL_LINKS_SQL = _PAGES + """,
pairs AS (
  SELECT src, dst, count(*)::BIGINT AS k FROM edges
  WHERE dst IN (SELECT id FROM nodes) AND src <> dst GROUP BY src, dst
)
SELECT f.src AS page_a, f.dst AS page_b, f.k AS n_ab, b.k AS n_ba
FROM pairs f JOIN pairs b ON b.src = f.dst AND b.dst = f.src
WHERE f.src < f.dst
"""

WIKI_FILE_REPORT_SQL = _PAGES + f"""
SELECT c.file_name, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE kind = 'empty')::BIGINT AS n_empty,
       count(*) FILTER (WHERE kind = 'rejected')::BIGINT AS n_rejected,
       count(*) FILTER (WHERE kind = 'page')::BIGINT AS n_pages,
       coalesce(sum(CASE WHEN kind = 'page' THEN len({_LINKS}) END), 0)::BIGINT AS n_links
FROM classified c GROUP BY c.file_name
"""


def _rank_sql(updates: int, damping: str, base: str, first_prefix: str = "") -> str:
    """Unrolled PageRank: one CTE per update over edges between nodes."""
    dst = f"CASE WHEN pos = 0 THEN '{first_prefix}' || dst ELSE dst END" if first_prefix else "dst"
    parts = [
        _PAGES + ",",
        f"w AS (SELECT e.src, e.dst, count(*) / any_value(n.out_degree) AS weight "
        f"FROM (SELECT src, {dst} AS dst FROM edges) e JOIN nodes n ON n.id = e.src "
        f"WHERE e.dst IN (SELECT id FROM nodes) GROUP BY e.src, e.dst),",
        "r0 AS (SELECT id, 1.0::DOUBLE AS rank FROM nodes)",
    ]
    for i in range(1, updates + 1):
        parts.append(
            f",\nr{i} AS MATERIALIZED (SELECT n.id, {damping} * coalesce(s.mass, 0) + {base} AS rank "
            f"FROM nodes n LEFT JOIN (SELECT w.dst, sum(r.rank * w.weight) AS mass "
            f"FROM w JOIN r{i - 1} r ON r.id = w.src GROUP BY w.dst) s ON s.dst = n.id)"
        )
    parts.append(f"\nSELECT id, rank FROM r{updates}")
    return "\n".join(parts)


PAGERANK_INITIAL_SQL = _rank_sql(1, "0.85::DOUBLE", "(1 - 0.85::DOUBLE)")
PAGERANK_SQL = _rank_sql(5, "0.85::DOUBLE", "(1 - 0.85::DOUBLE)")
PAGERANK_COMPAT_SQL = _rank_sql(
    5, repr(ops.COMPAT_DAMPING) + "::DOUBLE", repr(ops.COMPAT_BASE) + "::DOUBLE",
    ops.COMPAT_FIRST_LINK_PREFIX,
)
TOP_RANKED_PAGES_SQL = PAGERANK_SQL.replace(
    "SELECT id, rank FROM r5",
    "SELECT row_number() OVER (ORDER BY rank DESC, id)::BIGINT AS position, id, rank "
    "FROM r5 ORDER BY rank DESC, id LIMIT 100",
)

WIKI_RESOLVED_LINKS_SQL = _PAGES + """,
named AS (SELECT *, trim(split_part(split_part(dst, '|', 1), '#', 1), ' ') AS name FROM edges)
SELECT src, pos, dst, coalesce(a.title, b.title, c.title, CASE WHEN starts_with(dst, '#') THEN src END) AS page
FROM named
LEFT JOIN pages a ON a.title = dst
LEFT JOIN pages b ON b.title = name
LEFT JOIN pages c ON c.title = upper(name[1]) || name[2:]
"""

SORT_SAVED_RANKS_SQL = PAGERANK_SQL.replace(
    "SELECT id, rank FROM r5", "SELECT row_number() OVER (ORDER BY rank DESC, id)::BIGINT AS position, id, rank FROM r5"
)

WIKI_SEARCH_INDEX_SQL = PAGERANK_SQL.replace(
    "SELECT id, rank FROM r5",
    """,
stop AS (SELECT DISTINCT unnest(regexp_extract_all(text, '[^ \\t\\n\\r\\f\\x0B]+')) AS term FROM stop_lines),
pieces AS (
  SELECT title AS id, substr(text, len(title) + 24) AS piece FROM page_lines
  UNION ALL SELECT title, title FROM pages
),
found AS (SELECT id, unnest(regexp_extract_all(piece, '[^ \\t\\n\\r\\f[:punct:]]+')) AS term FROM pieces)
SELECT f.term, f.id, count(*)::BIGINT AS n, any_value(r.rank) AS rank
FROM found f LEFT JOIN r5 r ON r.id = f.id WHERE f.term NOT IN (SELECT term FROM stop) GROUP BY f.term, f.id
""",
)

WIKI_GRAPH_REGIONS_SQL = _PAGES.replace("WITH", "WITH RECURSIVE", 1) + """,
links AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst AND src IN (SELECT id FROM nodes) AND dst IN (SELECT id FROM nodes)),
reach AS (SELECT id AS a, id AS b FROM nodes UNION SELECT a, dst FROM reach JOIN links ON b = src),
components AS (
  SELECT x.a AS id, min(x.b) AS component, count(*)::BIGINT AS n_nodes
  FROM reach x JOIN reach y ON x.a = y.b AND x.b = y.a GROUP BY x.a
),
core AS (SELECT component FROM components ORDER BY n_nodes DESC, component LIMIT 1)
SELECT id, component, n_nodes,
       CASE WHEN component = (SELECT component FROM core) THEN 'core'
            WHEN (id, (SELECT component FROM core)) IN (SELECT (a, b) FROM reach) THEN 'in'
            WHEN ((SELECT component FROM core), id) IN (SELECT (a, b) FROM reach) THEN 'out'
            ELSE 'other' END AS region
FROM components
"""
