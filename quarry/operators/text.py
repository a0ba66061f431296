"""Word counts, stop words, inverted indexes and corpus statistics.

Every operator takes distinct corpus lines (``doc_id, path, line_no, text``,
see ``quarry.sources.tables``) and returns a DataFrame; nothing is collected to
the driver.  Counting operators rely on Spark's partial (map-side) aggregation,
so a very frequent term or a very long document is pre-aggregated in every
task before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import term_count, terms, token_count, tokens, word_list

# Terms with at least this many occurrences form the derived stop list.
STOP_MIN_COUNT = 20
# A non-empty line found in at least this many documents is boilerplate.
REPEATED_MIN_DOCS = 20


def doc_tokens(lines: DataFrame) -> DataFrame:
    """One row per whitespace token occurrence: ``doc_id, term``."""
    return lines.select("doc_id", F.explode(tokens(F.col("text"))).alias("term"))


def doc_terms(lines: DataFrame) -> DataFrame:
    """One row per term occurrence: ``doc_id, term``."""
    return lines.select("doc_id", F.explode(terms(F.col("text"))).alias("term"))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of every whitespace token: ``term, n``."""
    return (
        lines.select(F.explode(tokens(F.col("text"))).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def term_frequencies(lines: DataFrame) -> DataFrame:
    """Occurrences of every term: ``term, n``; no threshold."""
    return (
        lines.select(F.explode(terms(F.col("text"))).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def stop_words(counts: DataFrame, min_count: int = STOP_MIN_COUNT) -> DataFrame:
    """Terms with ``min_count`` or more total occurrences: ``term, n``."""
    return counts.where(F.col("n") >= min_count)


def remove_stop_words(pairs: DataFrame, stop: DataFrame) -> DataFrame:
    """Rows of ``pairs`` whose exact ``term`` is not in ``stop`` (duplicates kept).

    The stop side is not forced into a broadcast: its size grows with the
    corpus, so the planner broadcasts it only when it is small at run time.
    """
    return pairs.join(stop.select("term"), "term", "left_anti")


def term_occurrences(lines: DataFrame) -> DataFrame:
    """Occurrences of each term per document: ``doc_id, term, n``."""
    return doc_terms(lines).groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("n"))


def posting_lists(pairs: DataFrame) -> DataFrame:
    """Sorted distinct documents per term: ``term, doc_ids``."""
    return pairs.groupBy("term").agg(
        F.sort_array(F.collect_set("doc_id")).alias("doc_ids")
    )


def inverted_index_with_stop_words(
    lines: DataFrame, min_count: int = STOP_MIN_COUNT
) -> tuple[DataFrame, DataFrame]:
    """The index of non-stop terms and the derived stop list, from one corpus scan.

    Term counts per document are aggregated once; per-term totals come from
    that small table, and the index keeps the pairs of terms below the
    threshold.  A kept term has fewer than ``min_count`` occurrences, hence
    fewer than ``min_count`` documents, so no posting list grows with the data.
    """
    pairs = term_occurrences(lines)
    totals = pairs.groupBy("term").agg(F.sum("n").alias("n"))
    stop = stop_words(totals, min_count)
    kept_terms = totals.where(F.col("n") < min_count).select("term")
    # An inner join with the (unique) kept terms rather than a semi join: the
    # optimizer would push a semi join below the per-document aggregate and
    # then drop that aggregate, so a shuffle join would move every raw term
    # occurrence instead of each distinct (document, term) pair once.
    kept_pairs = pairs.select("doc_id", "term").join(kept_terms, "term")
    return posting_lists(kept_pairs), stop


def inverted_index(lines: DataFrame, min_count: int = STOP_MIN_COUNT) -> DataFrame:
    """Term to sorted documents, without terms occurring ``min_count`` times or more."""
    return inverted_index_with_stop_words(lines, min_count)[0]


def inverted_index_given_stop_list(lines: DataFrame, stop: DataFrame) -> DataFrame:
    """Term to sorted documents for every term not in the given stop list."""
    pairs = doc_terms(lines).distinct()
    return posting_lists(remove_stop_words(pairs, stop))


def stop_list_terms(stop_lines: DataFrame) -> DataFrame:
    """Distinct words of a whitespace-separated list with their listing count."""
    return (
        stop_lines.select(F.explode(word_list(F.col("text"))).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def document_frequency(lines: DataFrame) -> DataFrame:
    """Per term, the documents containing it and its occurrences: ``term, n_docs, n``."""
    return term_occurrences(lines).groupBy("term").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum("n").alias("n")
    )


def tf_idf(lines: DataFrame) -> DataFrame:
    """TF-IDF weight of every term in every document: ``doc_id, term, n, tf_idf``.

    ``n`` is the term's occurrences in the document and the weight is
    ``n * ln(D / df)``, with ``D`` the number of documents and ``df`` those
    containing the term; terms found in every document weigh 0.  ``D`` is a
    single number computed first; everything else stays distributed.
    """
    pairs = term_occurrences(lines)
    df = pairs.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n_docs = lines.agg(F.count_distinct("doc_id")).first()[0]
    return pairs.join(df, "term").select(
        "doc_id", "term", "n",
        (F.col("n") * F.log(F.lit(float(n_docs or 1)) / F.col("df"))).alias("tf_idf"),
    )


def document_stats(lines: DataFrame) -> DataFrame:
    """Per document: paths, lines, empty lines, tokens and terms.

    Counts are taken per line with regular expressions (no arrays), summed per
    path and then per document, so a huge document is pre-aggregated in every
    task.
    """
    n_tok = token_count(F.col("text"))
    per_path = (
        lines.select("doc_id", "path", n_tok.alias("t"), term_count(F.col("text")).alias("w"))
        .groupBy("doc_id", "path")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum(F.when(F.col("t") == 0, 1).otherwise(0)).alias("n_empty"),
            F.sum("t").alias("n_tokens"),
            F.sum("w").alias("n_terms"),
        )
    )
    return per_path.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_paths"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_empty").alias("n_empty"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_terms").alias("n_terms"),
    )


def _fingerprint_part(seed: str, *cols) -> F.Column:
    # A 64-bit hash widened to an exact decimal, so per-file sums never overflow.
    return F.xxhash64(F.lit(seed), *cols).cast("decimal(20,0)")


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """A content fingerprint per file: ``path, n_lines, n_bytes, h1, h2``.

    Each line contributes two independent 64-bit hashes of (position, text);
    their exact sums, with the line and byte counts, identify the file's line
    sequence.  The sums are associative, so a file of any size is fingerprinted
    by partial aggregation across tasks, never gathered in one place.
    """
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.octet_length("text")).alias("n_bytes"),
        F.sum(_fingerprint_part("a", "line_no", "text")).alias("h1"),
        F.sum(_fingerprint_part("b", "line_no", "text")).alias("h2"),
    )


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Files whose line sequences are identical: ``path, group_path, n_copies``.

    Files are grouped by fingerprint; every file of a group of two or more is
    reported with the group's smallest path and size.
    """
    prints = file_fingerprints(lines)
    key = ["n_lines", "n_bytes", "h1", "h2"]
    groups = prints.groupBy(*key).agg(
        F.min("path").alias("group_path"), F.count(F.lit(1)).alias("n_copies")
    ).where(F.col("n_copies") >= 2)
    return prints.join(groups, key).select("path", "group_path", "n_copies")


def repeated_lines(lines: DataFrame, min_docs: int = REPEATED_MIN_DOCS) -> DataFrame:
    """Non-empty line texts found in ``min_docs`` or more documents.

    Columns ``text, n_docs, n_rows``: distinct documents and distinct
    ``(path, line_no)`` occurrences of each text.
    """
    with_token = lines.where(token_count(F.col("text")) > 0)
    per_doc = with_token.groupBy("text", "doc_id").agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_doc.groupBy("text")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.sum("rows").alias("n_rows"))
        .where(F.col("n_docs") >= min_docs)
    )


def boolean_and_search(lines: DataFrame, query_terms: Iterable[str]) -> DataFrame:
    """Documents holding every query term, with their total hits: ``doc_id, hits``."""
    wanted = sorted(set(query_terms))
    if not wanted:
        raise ValueError("boolean_and_search needs at least one query term")
    hits = (
        doc_terms(lines)
        .where(F.col("term").isin(wanted))
        .groupBy("doc_id", "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        hits.groupBy("doc_id")
        .agg(F.count(F.lit(1)).alias("matched"), F.sum("n").alias("hits"))
        .where(F.col("matched") == len(wanted))
        .select("doc_id", "hits")
    )


# Relative standard deviation of the distinct-count sketches.  With 0.5% the
# 99% error quantile of HyperLogLog++ stays under 2%.
DISTINCT_RSD = 0.005


def approx_distinct_terms(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Sketched vocabulary size and document count: ``n_terms, n_docs``.

    One pass with mergeable HyperLogLog++ sketches; the only shuffle carries one
    sketch per task.
    """
    # Documents without a term count as well.
    counted = lines.select("doc_id", F.explode_outer(terms(F.col("text"))).alias("term"))
    return counted.agg(
        F.approx_count_distinct("term", rsd).alias("n_terms"),
        F.approx_count_distinct("doc_id", rsd).alias("n_docs"),
    )


def top_terms(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent terms with their counts: ``term, n_est``.

    Counts are exact (partially aggregated per task, then merged by term), and
    the top ``k`` is taken per partition before a single merge, so only
    ``k`` rows per partition reach the final step.  Exact counts meet any
    error bound asked of an estimate.
    """
    counts = term_frequencies(lines)
    return counts.orderBy(F.desc("n"), F.asc("term")).limit(k).select(
        "term", F.col("n").alias("n_est")
    )
