"""Wiki parsing, link graph and PageRank."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_dir
from quarry.operators import graph
from quarry.plans import wiki

CASES = [
    ("wiki_page_links", wiki.wiki_page_links, wiki.WIKI_PAGE_LINKS_SQL),
    ("wiki_rejected_lines", wiki.wiki_rejected_lines, wiki.WIKI_REJECTED_LINES_SQL),
    ("wiki_duplicate_titles", wiki.wiki_duplicate_titles, wiki.WIKI_DUPLICATE_TITLES_SQL),
    ("wiki_link_edges", wiki.wiki_link_edges, wiki.WIKI_LINK_EDGES_SQL),
    ("wiki_graph_nodes", wiki.wiki_graph_nodes, wiki.WIKI_GRAPH_NODES_SQL),
    ("wiki_inlink_counts", wiki.wiki_inlink_counts, wiki.WIKI_INLINK_COUNTS_SQL),
    ("wiki_dangling_links", wiki.wiki_dangling_links, wiki.WIKI_DANGLING_LINKS_SQL),
    ("wiki_file_report", wiki.wiki_file_report, wiki.WIKI_FILE_REPORT_SQL),
    ("wiki_reciprocal_links", wiki.wiki_reciprocal_links, wiki.WIKI_RECIPROCAL_LINKS_SQL),
    ("pagerank_initial", wiki.pagerank_initial, wiki.PAGERANK_INITIAL_SQL),
    ("pagerank", wiki.pagerank, wiki.PAGERANK_SQL),
    ("pagerank_compat", wiki.pagerank_compat, wiki.PAGERANK_COMPAT_SQL),
    ("top_ranked_pages", wiki.top_ranked_pages, wiki.TOP_RANKED_PAGES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, job, sql):
    tables = data_dir(scale)
    assert_same(job(spark, tables), sql, tables)


# A five-page dump: a repeated link, a self-link, a missing target, a labelled
# link, a page without links (D) and a page without in-links (E).
SMALL_DUMP = [
    "&lttitle&gtA&lt/title&gt [[B]] [[C]]",
    "&lttitle&gtB&lt/title&gt [[C]] [[A]] [[A]] [[Missing]]",
    "&lttitle&gtC&lt/title&gt [[A]] [[C]] [[D]] [[B|label]]",
    "&lttitle&gtD&lt/title&gt no links",
    "&lttitle&gtE&lt/title&gt [[A]]",
]

EXPECTED = {
    (1, False): {"A": 1.6375, "B": 0.575, "C": 1.0, "E": 0.15},
    (5, False): {"A": 0.674872645, "B": 0.432032843, "C": 0.717341454, "E": 0.15},
    (1, True): {"A": 0.574999988, "B": 0.149999976, "C": 0.787499994, "E": 0.149999976},
    (5, True): {"A": 0.213749968, "B": 0.149999976, "C": 0.308288692, "E": 0.149999976},
}


def small_pages(spark):
    lines = spark.createDataFrame(
        [("wiki_0.txt", i + 1, t) for i, t in enumerate(SMALL_DUMP)],
        "file_name string, line_no bigint, text string",
    )
    return graph.wiki_pages(lines)


@pytest.mark.parametrize("iterations,compat", list(EXPECTED))
def test_small_dump_ranks(spark, iterations, compat):
    ranks = graph.pagerank(small_pages(spark), iterations=iterations, compat=compat)
    got = {r.id: r.rank for r in ranks.collect()}
    assert got.keys() == EXPECTED[(iterations, compat)].keys()
    for k, v in EXPECTED[(iterations, compat)].items():
        assert got[k] == pytest.approx(v, abs=1e-8)
    want = EXPECTED[(iterations, compat)]
    order = [r.id for r in graph.sort_by_rank(ranks).collect()]
    assert order == sorted(want, key=lambda k: (-round(want[k], 6), k))


def test_resume_gives_same_ranks(spark, scratch_dir):
    pages = small_pages(spark)
    state = f"{scratch_dir}/ranks"
    graph.pagerank(pages, iterations=2, state_dir=state)
    resumed = graph.pagerank(pages, iterations=5, state_dir=state)
    fresh = graph.pagerank(pages, iterations=5)
    a = {r.id: r.rank for r in resumed.collect()}
    b = {r.id: r.rank for r in fresh.collect()}
    assert a == pytest.approx(b, abs=1e-12)


def test_converged_is_a_fixed_point(spark):
    pages = wiki._pages(spark, data_dir("sf0.01"))
    ranks = graph.pagerank_converged(pages)
    g = graph.rank_graph(pages)
    again = graph.pagerank_step(g, ranks)
    worst = (
        ranks.join(again.withColumnRenamed("rank", "next"), "id")
        .agg(F.max(F.abs(F.col("next") - F.col("rank")) / F.col("rank")).alias("w"))
        .first()
        .w
    )
    assert worst < 1e-7
    assert ranks.count() == graph.graph_nodes(pages).count()


def test_title_rules(spark):
    lines = spark.createDataFrame(
        [
            ("f", 1, "&lttitle&gt&lt/title&gt [[X]] &lt/title&gt"),
            ("f", 2, ""),
            ("f", 3, " "),
            ("f", 4, "&lttitle&gtT x&lt/title&gt [[a]b]] [[c"),
            ("f", 5, "no title [[Y]]"),
        ],
        "file_name string, line_no bigint, text string",
    )
    kinds = {r.line_no: (r.kind, r.title, r.links) for r in graph.classified_lines(lines).collect()}
    assert kinds[1][0] == "rejected"
    assert kinds[2][0] == "empty"
    assert kinds[3][0] == "rejected"
    assert kinds[4] == ("page", "T x", ["a]b"])
    assert kinds[5][0] == "rejected"


def test_adjacency_lists_round_trip(spark):
    pages = wiki._pages(spark, data_dir("odd"))
    rebuilt = graph.adjacency_lists(graph.link_edges(pages))
    got = sorted((r.src, tuple(r.links)) for r in rebuilt.collect())
    want = sorted((r.title, tuple(r.links)) for r in pages.where(F.size("links") > 0).collect())
    assert got == want


@pytest.mark.parametrize("compat", [False, True])
def test_split_sources_give_the_same_ranks(spark, compat):
    pages = wiki._pages(spark, data_dir("odd"))
    whole = {r.id: r.rank for r in graph.pagerank(pages, compat=compat).collect()}
    split = {r.id: r.rank for r in graph.pagerank(pages, compat=compat, edge_budget=2).collect()}
    assert split.keys() == whole.keys()
    for k, v in whole.items():
        assert split[k] == pytest.approx(v, rel=1e-12)


def test_converged_resumes_from_saved_updates(spark, scratch_dir):
    tables = data_dir("odd")
    state = f"{scratch_dir}/fixed"
    first = {r.id: r.rank for r in wiki.pagerank_converged(spark, tables, state_dir=state).collect()}
    again = {r.id: r.rank for r in wiki.pagerank_converged(spark, tables, state_dir=state).collect()}
    assert again == first


def test_saved_ranks_and_resolved_links_match_sql(spark):
    tables = data_dir("sf0.01")
    assert_same(wiki.sort_saved_ranks(spark, tables), wiki.SORT_SAVED_RANKS_SQL, tables)
    assert_same(wiki.wiki_resolved_links(spark, tables), wiki.WIKI_RESOLVED_LINKS_SQL, tables)


def test_link_targets_are_resolved_by_the_first_rule_that_fits(spark):
    rows = [("A", ["B|label", "b#part", " b ", "#top", "a|x#y", "none", "B|label"]), ("B", []), ("B|label", ["é"]), ("É", [])]
    pages = spark.createDataFrame(rows, "title string, links array<string>")
    found = {(r.src, r.pos): r.page for r in graph.resolve_links(pages).collect()}
    assert [found["A", i] for i in range(7)] == ["B|label", "B", "B", "A", "A", None, "B|label"]
    assert found["B|label", 0] == "É"


def test_copies_of_a_graph_converge_to_the_same_ranks(spark):
    links = {"a": ["b", "c"], "b": ["a"], "c": ["a", "b", "x"], "d": ["a"]}
    nodes = sorted(links)
    # Direct solution of r = 0.15 + 0.85 * (shares of all incoming links).
    matrix = np.eye(4) - 0.85 * np.array([[links[s].count(t) / len(links[s]) for s in nodes] for t in nodes])
    exact = dict(zip(nodes, np.linalg.solve(matrix, np.full(4, 0.15))))
    rows = [(f"{t}{i}", [f"{x}{i}" for x in own]) for i in range(300) for t, own in links.items()]
    ranks = graph.pagerank_converged(spark.createDataFrame(rows, "title string, links array<string>")).collect()
    assert len(ranks) == 1200
    assert all(r.rank == pytest.approx(exact[r.id[0]], rel=1e-6) for r in ranks)
