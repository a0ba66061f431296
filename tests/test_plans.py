"""Physical plans: no Python UDFs, no cartesian products, scans read only what they need."""

import contextlib
import io

import pytest

from conftest import data_dir
from quarry.plans import clusters, ratings, text, wiki

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")

LAZY = [
    text.word_count, text.term_frequencies, text.stop_word_discovery, text.inverted_index,
    text.inverted_index_given_stop_list, text.term_occurrences, text.document_frequency,
    text.document_stats, text.duplicate_documents, text.repeated_lines, text.boolean_and_search,
    text.approx_distinct_terms, text.approx_top_terms, text.document_tf_idf,
    wiki.wiki_page_links, wiki.wiki_rejected_lines, wiki.wiki_duplicate_titles, wiki.wiki_link_edges,
    wiki.wiki_graph_nodes, wiki.wiki_inlink_counts, wiki.wiki_dangling_links, wiki.wiki_file_report,
    wiki.wiki_reciprocal_links,
    ratings.rating_parse, ratings.rating_rejected_lines, ratings.ratings_clean, ratings.item_vectors,
    ratings.item_associations, ratings.movie_rating_stats, ratings.user_activity, ratings.ratings_by_month,
    ratings.current_ratings_upsert, ratings.rating_file_report, ratings.rating_duplicates,
    ratings.approx_movie_raters, ratings.similar_items,
]


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", LAZY, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j in LAZY])
def test_plan_stays_in_the_jvm(spark, job):
    plan = plan_text(job(spark, data_dir("odd")))
    for word in FORBIDDEN:
        assert word not in plan


def test_iterative_results_stay_in_the_jvm(spark):
    tables = data_dir("odd")
    for df in (wiki.pagerank(spark, tables), clusters.kmeans_first_assignment(spark, tables)):
        plan = plan_text(df)
        for word in FORBIDDEN:
            assert word not in plan


def test_scans_are_pruned(spark):
    tables = data_dir("odd")
    plan = plan_text(ratings.user_activity(spark, tables))
    assert "file_modified" not in plan
    plan = plan_text(text.word_count(spark, tables))
    assert "file_modified" not in plan
    # The page table needs only the line text.
    plan = plan_text(wiki.wiki_graph_nodes(spark, tables))
    assert "ReadSchema: struct<text:string>" in plan
