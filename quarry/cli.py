"""Command-line jobs: the four pipelines from raw files to ``key<TAB>value`` files.

Usage::

    python -m quarry JOB --input IN --output OUT [--temp TMP] [--stop STOP]
    spark-submit --py-files quarry.zip quarry/__main__.py JOB --input IN --output OUT ...

``IN`` is a folder of plain-text files (read recursively, one row per line)
or a Parquet line table (a path ending in ``.parquet``).  ``OUT`` must not
exist, except for ``current_ratings_upsert``, which merges into the table
kept at ``OUT`` (merging the same input twice changes nothing).

The ``stream_*`` jobs read Parquet line tables as they arrive in ``IN``,
keep their result tables in ``OUT`` and their checkpoint in ``TMP``; a
stopped job restarts from the checkpoint.  ``--once`` processes what has
arrived and stops.  ``TMP`` holds state and side outputs (stop lists, rank state after
every update, canopy centres, centroids after every round); a stopped
iterative job given the same ``TMP`` resumes from its last saved step.
"""

from __future__ import annotations

import argparse
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import canopy, forecast, graph, kmeans, mentions, placement, ratings, regions, search
from quarry.operators import text as text_ops
from quarry.plans import clusters
from quarry.session import list_children, path_exists
from quarry.sources.files import read_lines, read_named_lines
from quarry.sources.sinks import load_stop_words, save_parquet, save_stop_words, write_tsv
from quarry.sources.snapshots import Snapshots, claim_state
from quarry.sources.tables import distinct_corpus_lines
from quarry.streaming import jobs as streaming


def _is_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def corpus_input(spark: SparkSession, path: str) -> DataFrame:
    """Distinct corpus lines with their document id, from files or a line table."""
    raw = spark.read.parquet(path) if _is_table(path) else read_lines(spark, path)
    return distinct_corpus_lines(raw)


def named_input(spark: SparkSession, path: str) -> DataFrame:
    """Lines tagged with their file's base name, from files or a line table."""
    if _is_table(path):
        return spark.read.parquet(path)
    return read_named_lines(spark, path)


def _need(value: str | None, flag: str) -> str:
    if not value:
        raise SystemExit(f"this job needs {flag}")
    return value


def run_word_count(spark, args) -> None:
    write_tsv(text_ops.word_count(corpus_input(spark, args.input)), args.output, "term", "n")


def run_term_frequencies(spark, args) -> None:
    write_tsv(text_ops.term_frequencies(corpus_input(spark, args.input)), args.output, "term", "n")


def run_stop_word_discovery(spark, args) -> None:
    counts = text_ops.term_frequencies(corpus_input(spark, args.input))
    save_stop_words(text_ops.stop_words(counts, args.min_count), args.output)


def run_inverted_index(spark, args) -> None:
    temp = _need(args.temp, "--temp")
    index, stop = text_ops.inverted_index_with_stop_words(corpus_input(spark, args.input), args.min_count)
    save_stop_words(stop, f"{temp}/stop_words", mode="overwrite")
    write_tsv(index, args.output, "term", "doc_ids")


def run_inverted_index_given_stop_list(spark, args) -> None:
    stop = load_stop_words(spark, _need(args.stop, "--stop"))
    index = text_ops.inverted_index_given_stop_list(corpus_input(spark, args.input), stop)
    write_tsv(index, args.output, "term", "doc_ids")


def _pages(spark, args) -> DataFrame:
    lines = named_input(spark, args.input).select("file_name", "line_no", "text")
    if args.temp:
        lines = lines.cache()
        graph.rejected_lines(lines).write.mode("overwrite").parquet(f"{args.temp}/rejected")
    return graph.wiki_pages(lines)


def run_pagerank(spark, args) -> None:
    temp = _need(args.temp, "--temp")
    claim_state(spark, temp, args.input, "pagerank")
    ranks = graph.pagerank(_pages(spark, args), iterations=args.iterations, state_dir=f"{temp}/ranks")
    write_tsv(ranks, args.output, "id", "rank", sort_by=[F.desc("rank"), F.asc("id")])


def run_pagerank_initial(spark, args) -> None:
    args.iterations = 1
    run_pagerank(spark, args)


def run_sort_saved_ranks(spark, args) -> None:
    saved = Snapshots(spark, args.input)
    if args.iterations not in saved.complete_steps():
        raise ValueError(f"{args.input} holds no ranks after update {args.iterations}")
    write_tsv(saved.read(args.iterations), args.output, "id", "rank", sort_by=[F.desc("rank"), F.asc("id")])


def run_wiki_resolved_links(spark, args) -> None:
    save_parquet(graph.resolve_links(_pages(spark, args)), args.output)


def run_wiki_search_index(spark, args) -> None:
    temp = _need(args.temp, "--temp")
    stop = load_stop_words(spark, _need(args.stop, "--stop"))
    claim_state(spark, temp, args.input, "wiki_search_index")
    ranks = graph.pagerank(_pages(spark, args), iterations=args.iterations, state_dir=f"{temp}/ranks")
    lines = named_input(spark, args.input).select("file_name", "line_no", "text").distinct()
    save_parquet(search.ranked_index(search.page_terms(lines), ranks, stop), args.output)


def run_wiki_graph_regions(spark, args) -> None:
    pages = _pages(spark, args)
    save_parquet(regions.graph_regions(graph.graph_nodes(pages), graph.link_edges(pages)), args.output)


def run_wiki_link_suggestions(spark, args) -> None:
    lines = named_input(spark, args.input).select("file_name", "line_no", "text").distinct()
    save_parquet(mentions.link_suggestions(lines), args.output)


def run_search_documents(spark, args) -> None:
    searches = spark.read.text(_need(args.searches, "--searches")).select(F.col("value").alias("title")).distinct()
    save_parquet(search.search_documents(corpus_input(spark, args.input), searches, args.k), args.output)


def run_rating_forecast(spark, args) -> None:
    lines = named_input(spark, args.input).select("file_name", "line_no", "text", "file_modified").distinct()
    current = ratings.current_ratings(ratings.current_line_candidates(lines))
    known, later = forecast.split_by_date(current, args.cutoff)
    model = forecast.RatingModel(known)
    save_parquet(model.predict(later.select("item_id", "user_id", "rating")), args.output)
    errors = model.errors(spark.read.parquet(args.output))
    if errors:
        print("root mean squared error: {:.4f}, of the movies' means: {:.4f}".format(*errors))


def run_related_documents(spark, args) -> None:
    index = text_ops.inverted_index(corpus_input(spark, args.input), args.min_count)
    save_parquet(search.related_documents(index, args.k), args.output)


def _clean(spark, args) -> DataFrame:
    lines = named_input(spark, args.input).select("file_name", "line_no", "text", "file_modified").distinct()
    if args.temp:
        lines = lines.cache()
        ratings.rejected_lines(lines).write.mode("overwrite").parquet(f"{args.temp}/rejected")
    return ratings.clean_ratings(ratings.parse_ratings(lines)).cache()


def run_wiki_pages(spark, args) -> None:
    temp = _need(args.temp, "--temp")
    lines = named_input(spark, args.input).select("file_name", "line_no", "text").distinct().cache()
    graph.rejected_lines(lines).write.parquet(f"{temp}/rejected")
    save_parquet(graph.wiki_pages(lines), args.output)


def run_rating_parse(spark, args) -> None:
    temp = _need(args.temp, "--temp")
    lines = named_input(spark, args.input).select("file_name", "line_no", "text").distinct().cache()
    ratings.rejected_lines(lines).write.parquet(f"{temp}/rejected")
    save_parquet(ratings.parse_ratings(lines), args.output)


def run_ratings_clean(spark, args) -> None:
    save_parquet(_clean(spark, args), args.output)


def run_current_ratings_upsert(spark, args) -> None:
    lines = named_input(spark, args.input).select("file_name", "line_no", "text", "file_modified")
    ratings.CurrentRatingsTable(spark, args.output).merge(lines)


def run_item_vectors(spark, args) -> None:
    save_parquet(ratings.item_vectors(_clean(spark, args)), args.output)


def run_canopy_clustering(spark, args) -> None:
    temp = _need(args.temp, "--temp")
    clean = _clean(spark, args)
    centres = canopy.canopy_centers(clean)
    save_parquet(centres, f"{temp}/centres", mode="overwrite")
    centres = spark.read.parquet(f"{temp}/centres")
    model = clusters.CanopyModel(clean, centres, canopy.canopy_membership(clean, centres))
    save_parquet(clusters.vectors_with_canopies(model), f"{temp}/vectors", mode="overwrite")
    write_tsv(spark.read.parquet(f"{temp}/vectors"), args.output, "item_id", "canopies")


def run_cluster_items(spark, args) -> None:
    temp = _need(args.temp, "--temp")
    claim_state(spark, temp, args.input, "cluster_items")
    clean = _clean(spark, args)
    centres_path = f"{temp}/centres"
    if not path_exists(spark, f"{centres_path}/_SUCCESS"):
        save_parquet(canopy.canopy_centers(clean), centres_path, mode="overwrite")
    centres = spark.read.parquet(centres_path)
    membership = canopy.canopy_membership(clean, centres)
    space = kmeans.item_space(clean, membership)
    seeds = kmeans.seed_centroids(space, centres)
    centroids, _ = kmeans.kmeans(space, seeds, args.rounds, state_dir=f"{temp}/centroids")
    members = kmeans.cluster_members(kmeans.assign(space, centroids))
    write_tsv(members, args.output, "cluster_id", "members")


def run_cluster_saved_ratings(spark, args) -> None:
    write_tsv(clusters.cluster_saved(spark.read.parquet(args.input), args.rounds), args.output, "cluster_id", "members")


def run_movie_recommendations(spark, args) -> None:
    model = clusters.saved_model(_clean(spark, args))
    save_parquet(clusters.recommend_from(model, args.k, args.rounds), args.output)


def run_save_cluster_model(spark, args) -> None:
    clusters.save_cluster_model(_clean(spark, args), args.output, args.rounds)


def run_place_new_movies(spark, args) -> None:
    save_parquet(placement.place_items(spark, _need(args.model, "--model"), _clean(spark, args)), args.output)


def _stream(job, table: str):
    def run(spark, args) -> None:
        temp = _need(args.temp, "--temp")
        # The files already there fix the schema; an empty folder uses the default.
        present = [n for n in list_children(spark, args.input) if not n.startswith(("_", "."))]
        schema = spark.read.parquet(args.input).schema if present else STREAM_SCHEMAS[table]
        lines = spark.readStream.schema(schema).parquet(args.input)
        started = job(lines, args.output, temp, available_now=args.once)
        for q in started if isinstance(started, list) else [started]:
            q.awaitTermination()

    return run


# Columns of the line tables the streaming jobs read.
STREAM_SCHEMAS = {
    "corpus_lines": "path string, line_no bigint, text string, file_modified timestamp",
    "wiki_lines": "file_name string, line_no bigint, text string, file_modified timestamp",
    "rating_lines": "file_name string, line_no bigint, text string, file_modified timestamp",
}


JOBS = {
    "word_count": run_word_count,
    "term_frequencies": run_term_frequencies,
    "stop_word_discovery": run_stop_word_discovery,
    "inverted_index": run_inverted_index,
    "inverted_index_given_stop_list": run_inverted_index_given_stop_list,
    "pagerank_initial": run_pagerank_initial,
    "pagerank": run_pagerank,
    "sort_saved_ranks": run_sort_saved_ranks,
    "wiki_pages": run_wiki_pages,
    "wiki_resolved_links": run_wiki_resolved_links,
    "wiki_search_index": run_wiki_search_index,
    "wiki_graph_regions": run_wiki_graph_regions,
    "wiki_link_suggestions": run_wiki_link_suggestions,
    "search_documents": run_search_documents,
    "related_documents": run_related_documents,
    "rating_forecast": run_rating_forecast,
    "rating_parse": run_rating_parse,
    "ratings_clean": run_ratings_clean,
    "current_ratings_upsert": run_current_ratings_upsert,
    "item_vectors": run_item_vectors,
    "canopy_clustering": run_canopy_clustering,
    "cluster_items": run_cluster_items,
    "cluster_saved_ratings": run_cluster_saved_ratings,
    "movie_recommendations": run_movie_recommendations,
    "save_cluster_model": run_save_cluster_model,
    "place_new_movies": run_place_new_movies,
    "stream_word_count": _stream(streaming.word_count_stream, "corpus_lines"),
    "stream_inverted_index": _stream(streaming.inverted_index_stream, "corpus_lines"),
    "stream_wiki_graph": _stream(streaming.wiki_graph_stream, "wiki_lines"),
    "stream_rating_upsert": _stream(streaming.rating_upsert_stream, "rating_lines"),
    "stream_movie_counts": _stream(streaming.movie_count_streams, "rating_lines"),
}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="quarry", description="Run one batch job from files to files.")
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--temp")
    p.add_argument("--stop", help="stop-word file or folder (inverted_index_given_stop_list, wiki_search_index)")
    p.add_argument("--model", help="folder written by save_cluster_model (place_new_movies)")
    p.add_argument("--searches", help="text file or folder with one search a line (search_documents)")
    p.add_argument("--cutoff", type=date.fromisoformat, default=forecast.CUTOFF, help="first day to forecast (rating_forecast)")
    p.add_argument("--k", type=int, default=10, help="rows for each user, document or search")
    p.add_argument("--min-count", type=int, default=text_ops.STOP_MIN_COUNT)
    p.add_argument("--iterations", type=int, default=graph.ITERATIONS)
    p.add_argument("--rounds", type=int, default=kmeans.ROUNDS)
    p.add_argument("--once", action="store_true", help="streams: process what has arrived, then stop")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    args = parser().parse_args(argv)
    session = spark or SparkSession.builder.appName(f"quarry-{args.job}").getOrCreate()
    JOBS[args.job](session, args)
