"""Text jobs over a folder of line tables.

Each function takes a session and the folder holding ``corpus_lines.parquet``
(and ``stop_lines.parquet`` or ``wiki_lines.parquet`` where a stop file or
titles are read) and returns the job's
result as a lazy DataFrame.  The ``*_SQL`` constants state the same results
in plain SQL over views named after the tables; the tests run them on DuckDB
and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import search
from quarry.operators import text as ops
from quarry.operators.graph import wiki_pages
from quarry.sources.tables import corpus_lines, stop_lines, wiki_lines

# Query terms of the registered boolean search: three frequent corpus words.
SEARCH_TERMS = ("jon", "pis", "toul")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every whitespace token in the corpus."""
    return ops.word_count(corpus_lines(spark, tables_dir))


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every term (split on white space and ASCII punctuation)."""
    return ops.term_frequencies(corpus_lines(spark, tables_dir))


def stop_word_discovery(spark: SparkSession, tables_dir: str, min_count: int = ops.STOP_MIN_COUNT) -> DataFrame:
    """Terms with ``min_count`` or more occurrences, with their counts."""
    return ops.stop_words(ops.term_frequencies(corpus_lines(spark, tables_dir)), min_count)


def inverted_index(spark: SparkSession, tables_dir: str, min_count: int = ops.STOP_MIN_COUNT) -> DataFrame:
    """Term to documents, without the derived stop words."""
    return ops.inverted_index(corpus_lines(spark, tables_dir), min_count)


def inverted_index_given_stop_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term to documents, without the words of the hand-kept stop file."""
    stop = ops.stop_list_terms(stop_lines(spark, tables_dir))
    return ops.inverted_index_given_stop_list(corpus_lines(spark, tables_dir), stop)


def related_documents(
    spark: SparkSession, tables_dir: str, k: int = 10, min_count: int = ops.STOP_MIN_COUNT
) -> DataFrame:
    """The ``k`` documents that share most indexed terms with each one."""
    return search.related_documents(inverted_index(spark, tables_dir, min_count), k)


def stop_list_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct words of the hand-kept stop file with their listing counts."""
    return ops.stop_list_terms(stop_lines(spark, tables_dir))


def term_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each term per document."""
    return ops.term_occurrences(corpus_lines(spark, tables_dir))


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and occurrences per term."""
    return ops.document_frequency(corpus_lines(spark, tables_dir))


def document_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths, lines, empty lines, tokens and terms per document."""
    return ops.document_stats(corpus_lines(spark, tables_dir))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files with identical contents, grouped under their smallest path."""
    return ops.duplicate_files(corpus_lines(spark, tables_dir))


def repeated_lines(spark: SparkSession, tables_dir: str, min_docs: int = ops.REPEATED_MIN_DOCS) -> DataFrame:
    """Boilerplate lines found in many documents."""
    return ops.repeated_lines(corpus_lines(spark, tables_dir), min_docs)


def boolean_and_search(spark: SparkSession, tables_dir: str, query_terms=SEARCH_TERMS) -> DataFrame:
    """Documents containing all the query terms, with their hit counts."""
    return ops.boolean_and_search(corpus_lines(spark, tables_dir), query_terms)


def page_document_search(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` corpus documents that match each wiki title best."""
    titles = wiki_pages(wiki_lines(spark, tables_dir, distinct=False)).select("title")
    return search.search_documents(corpus_lines(spark, tables_dir), titles, k)


def document_tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF weight of every term in every document, for ranking search hits."""
    return ops.tf_idf(corpus_lines(spark, tables_dir))


def approx_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched vocabulary size and document count."""
    return ops.approx_distinct_terms(corpus_lines(spark, tables_dir))


def approx_top_terms(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent terms."""
    return ops.top_terms(corpus_lines(spark, tables_dir), k)


# Distinct lines with their document id, shared by the statements below.
_LINES = """
WITH lines AS (
  SELECT DISTINCT path, line_no, text, string_split(path, '/')[-1] AS doc_id
  FROM corpus_lines
)"""
_TERMS = _LINES + """,
occ AS (
  SELECT doc_id, unnest(regexp_extract_all(text, '[^ \\t\\n\\r\\f[:punct:]]+')) AS term FROM lines
)"""

WORD_COUNT_SQL = _LINES + """
SELECT term, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(text, '[^ \\t\\n\\r\\f]+')) AS term FROM lines)
GROUP BY term
"""

TERM_FREQUENCIES_SQL = _TERMS + """
SELECT term, count(*)::BIGINT AS n FROM occ GROUP BY term
"""

STOP_WORD_DISCOVERY_SQL = _TERMS + """
SELECT term, count(*)::BIGINT AS n FROM occ GROUP BY term HAVING count(*) >= 20
"""

INVERTED_INDEX_SQL = _TERMS + """
SELECT term, list_sort(list(DISTINCT doc_id)) AS doc_ids
FROM occ GROUP BY term HAVING count(*) < 20
"""

INVERTED_INDEX_GIVEN_STOP_LIST_SQL = _TERMS + """,
stop AS (
  SELECT DISTINCT unnest(regexp_extract_all(text, '[^ \\t\\n\\r\\f\\x0B]+')) AS term FROM stop_lines
)
SELECT term, list_sort(list(DISTINCT doc_id)) AS doc_ids
FROM occ WHERE term NOT IN (SELECT term FROM stop) GROUP BY term
"""

RELATED_DOCUMENTS_SQL = _TERMS + """,
pairs AS (SELECT DISTINCT term, doc_id FROM occ WHERE term IN (SELECT term FROM occ GROUP BY term HAVING count(*) < 20)),
shared AS (
  SELECT a.doc_id, b.doc_id AS related_id, count(*)::BIGINT AS n_shared
  FROM pairs a JOIN pairs b ON a.term = b.term AND a.doc_id <> b.doc_id GROUP BY a.doc_id, b.doc_id
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY n_shared DESC, related_id)::BIGINT AS position FROM shared
)
SELECT doc_id, position, related_id, n_shared FROM placed WHERE position <= 10
"""

STOP_LIST_TERMS_SQL = """
SELECT term, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(text, '[^ \\t\\n\\r\\f\\x0B]+')) AS term FROM stop_lines)
GROUP BY term
"""

TERM_OCCURRENCES_SQL = _TERMS + """
SELECT doc_id, term, count(*)::BIGINT AS n FROM occ GROUP BY doc_id, term
"""

DOCUMENT_FREQUENCY_SQL = _TERMS + """
SELECT term, count(DISTINCT doc_id)::BIGINT AS n_docs, count(*)::BIGINT AS n FROM occ GROUP BY term
"""

DOCUMENT_STATS_SQL = _LINES + """,
counted AS (
  SELECT doc_id, path,
         len(regexp_extract_all(text, '[^ \\t\\n\\r\\f]+')) AS t,
         len(regexp_extract_all(text, '[^ \\t\\n\\r\\f[:punct:]]+')) AS w
  FROM lines
)
SELECT doc_id, count(DISTINCT path)::BIGINT AS n_paths, count(*)::BIGINT AS n_lines,
       sum(CASE WHEN t = 0 THEN 1 ELSE 0 END)::BIGINT AS n_empty,
       sum(t)::BIGINT AS n_tokens, sum(w)::BIGINT AS n_terms
FROM counted GROUP BY doc_id
"""

DUPLICATE_DOCUMENTS_SQL = _LINES + """,
files AS (
  SELECT path, string_agg(text, chr(10) ORDER BY line_no) AS content, count(*) AS n FROM lines GROUP BY path
),
groups AS (
  SELECT content, n, min(path) AS group_path, count(*)::BIGINT AS n_copies
  FROM files GROUP BY content, n HAVING count(*) >= 2
)
SELECT f.path, g.group_path, g.n_copies FROM files f JOIN groups g USING (content, n)
"""

REPEATED_LINES_SQL = _LINES + """
SELECT text, count(DISTINCT doc_id)::BIGINT AS n_docs, count(*)::BIGINT AS n_rows
FROM lines WHERE regexp_matches(text, '[^ \\t\\n\\r\\f]')
GROUP BY text HAVING count(DISTINCT doc_id) >= 20
"""

BOOLEAN_AND_SEARCH_SQL = _TERMS + """
SELECT doc_id, count(*)::BIGINT AS hits
FROM occ WHERE term IN ('jon', 'pis', 'toul')
GROUP BY doc_id HAVING count(DISTINCT term) = 3
"""

DISTINCT_TERMS_SQL = _TERMS + """
SELECT count(DISTINCT term)::BIGINT AS n_terms, (SELECT count(DISTINCT doc_id) FROM lines)::BIGINT AS n_docs FROM occ
"""

DOCUMENT_TF_IDF_SQL = _TERMS + """,
per_doc AS (SELECT doc_id, term, count(*)::BIGINT AS n FROM occ GROUP BY doc_id, term),
df AS (SELECT term, count(*) AS df FROM per_doc GROUP BY term)
SELECT doc_id, term, n, n * ln((SELECT count(DISTINCT doc_id) FROM lines)::DOUBLE / df) AS tf_idf
FROM per_doc JOIN df USING (term)
"""

PAGE_DOCUMENT_SEARCH_SQL = _TERMS + """,
per_doc AS (SELECT doc_id, lower(term) AS term, count(*) AS n FROM occ GROUP BY doc_id, lower(term)),
lengths AS (SELECT doc_id, sum(n) AS len FROM per_doc GROUP BY doc_id),
holders AS (SELECT term, count(*) AS df FROM per_doc GROUP BY term),
size AS (SELECT count(DISTINCT doc_id) AS docs, (SELECT count(*) FROM occ) / count(DISTINCT doc_id) AS mean FROM lines),
titles AS (
  SELECT DISTINCT split_part(substr(text, 12), '&lt/title&gt', 1) AS title FROM wiki_lines
  WHERE starts_with(text, '&lttitle&gt') AND strpos(substr(text, 12), '&lt/title&gt') > 1
),
wanted AS (
  SELECT DISTINCT title, lower(unnest(regexp_extract_all(title, '[^ \\t\\n\\r\\f[:punct:]]+'))) AS term FROM titles
),
scores AS (
  SELECT title, doc_id, sum((ln(1 + (docs - df + 0.5) / (df + 0.5)) * 2.2 * n / (n + 0.3 + 0.9 * len / mean))::DECIMAL(28, 20)) AS score
  FROM wanted JOIN per_doc USING (term) JOIN holders USING (term) JOIN lengths USING (doc_id), size
  GROUP BY title, doc_id
),
placed AS (SELECT *, row_number() OVER (PARTITION BY title ORDER BY score DESC, doc_id)::BIGINT AS position FROM scores)
SELECT title, position, doc_id, score::DOUBLE AS score FROM placed WHERE position <= 10
"""
