"""Rating-file jobs over a folder of line tables.

Each function takes a session and the folder holding ``rating_lines.parquet``
and returns the job's result as a lazy DataFrame.  The ``*_SQL`` constants
state the same results in plain SQL over a view named ``rating_lines``; the
tests run them on DuckDB and compare.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import forecast
from quarry.operators import ratings as ops
from quarry.sources.tables import rating_lines


def _lines(spark: SparkSession, tables_dir: str, with_time: bool = False) -> DataFrame:
    return rating_lines(spark, tables_dir, with_time=with_time)


def clean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rating per item and user (the highest), from the raw rating lines."""
    return ops.clean_ratings(ops.parse_ratings(_lines(spark, tables_dir)))


def rating_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rating lines as ``(file_name, line_no, item_id, user_id, rating)``."""
    return ops.parse_ratings(_lines(spark, tables_dir))


def rating_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that yield no rating, with the reason."""
    return ops.rejected_lines(_lines(spark, tables_dir))


def ratings_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rating per item and user with its number of valid lines."""
    return clean_ratings(spark, tables_dir)


def item_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sparse rating vector per item."""
    return ops.item_vectors(clean_ratings(spark, tables_dir))


def item_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item pairs sharing at least two raters, flagged strong at eight."""
    return ops.item_associations(clean_ratings(spark, tables_dir))


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raters, mean, range and valid lines per movie."""
    return ops.movie_rating_stats(ops.parse_ratings(_lines(spark, tables_dir)))


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies rated and mean rating per rater."""
    return ops.user_activity(clean_ratings(spark, tables_dir))


def ratings_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines, items and mean rating per calendar month."""
    return ops.ratings_by_month(_lines(spark, tables_dir))


def current_ratings_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's current rating per movie, the one on its latest valid line."""
    valid = ops.current_line_candidates(_lines(spark, tables_dir, with_time=True))
    return ops.current_ratings(valid).drop("last")


def rating_forecast(spark: SparkSession, tables_dir: str, cutoff: date = forecast.CUTOFF) -> DataFrame:
    """Ratings from ``cutoff`` on, next to what the earlier ones let expect."""
    known, later = forecast.split_by_date(current_ratings_upsert(spark, tables_dir), cutoff)
    return forecast.RatingModel(known).predict(later.select("item_id", "user_id", "rating"))


def rating_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rating file: id, line counts, raters and date range."""
    return ops.rating_file_report(_lines(spark, tables_dir))


def rating_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs rated on more than one valid line."""
    return ops.rating_duplicates(ops.parse_ratings(_lines(spark, tables_dir)))


def approx_movie_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched distinct raters per movie."""
    return ops.approx_movie_raters(ops.parse_ratings(_lines(spark, tables_dir)))


def similar_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie pairs whose rater sets overlap by Jaccard similarity 0.5 or more."""
    return ops.similar_items(clean_ratings(spark, tables_dir))


# Distinct lines, each classified as the parser does it.
_PARSED = r"""
WITH lines AS (SELECT DISTINCT file_name, line_no, text, file_modified FROM rating_lines),
split AS (
  SELECT *, CASE WHEN length(file_name) >= 10 THEN substr(file_name, 4, 7) END AS item_id,
         string_split(regexp_replace(text, ',+$', ''), ',') AS f
  FROM lines
),
num AS (
  SELECT *, regexp_replace(f[2], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS r2 FROM split
),
parsed AS (
  SELECT *,
    CASE WHEN item_id IS NULL THEN 'file_name'
         WHEN regexp_full_match(text, '[ \t\n\x0B\f\r]*') THEN 'blank'
         WHEN regexp_full_match(text, '[0-9]+:') THEN 'header'
         WHEN len(f) <> 3 THEN 'field_count'
         WHEN NOT coalesce(regexp_full_match(r2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                           AND isfinite(TRY_CAST(r2 AS DOUBLE)), false) THEN 'rating'
    END AS reason
  FROM num
),
valid AS (
  SELECT file_name, line_no, file_modified, item_id, f[1] AS user_id, TRY_CAST(r2 AS DOUBLE) AS rating,
         CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[3] AS DATE) END AS day
  FROM parsed WHERE reason IS NULL
),
clean AS (
  SELECT item_id, user_id, max(rating) AS rating, count(*)::BIGINT AS n_lines FROM valid GROUP BY 1, 2
)"""

RATING_PARSE_SQL = _PARSED + """
SELECT file_name, line_no, item_id, user_id, rating FROM valid
"""

RATING_REJECTED_LINES_SQL = _PARSED + """
SELECT file_name, line_no, text, reason FROM parsed WHERE reason IS NOT NULL
"""

RATINGS_CLEAN_SQL = _PARSED + """
SELECT item_id, user_id, rating, n_lines FROM clean
"""

ITEM_ASSOCIATIONS_SQL = _PARSED + """
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*)::BIGINT AS n, count(*) >= 8 AS is_strong
FROM clean a JOIN clean b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""

MOVIE_RATING_STATS_SQL = _PARSED + """
SELECT item_id, count(*)::BIGINT AS n_users, avg(rating) AS mean_rating, min(rating) AS min_rating,
       max(rating) AS max_rating, sum(n_lines)::BIGINT AS n_lines
FROM clean GROUP BY item_id
"""

USER_ACTIVITY_SQL = _PARSED + """
SELECT user_id, count(*)::BIGINT AS n_items, avg(rating) AS mean_rating FROM clean GROUP BY user_id
"""

RATINGS_BY_MONTH_SQL = _PARSED + """
SELECT date_trunc('month', day)::DATE AS month, count(*)::BIGINT AS n_lines,
       count(DISTINCT item_id)::BIGINT AS n_items, avg(rating) AS mean_rating
FROM valid WHERE day IS NOT NULL GROUP BY 1
"""

CURRENT_RATINGS_UPSERT_SQL = _PARSED + """
SELECT item_id, user_id,
       arg_max(rating, (file_modified, file_name, line_no)) AS rating,
       arg_max(day, (file_modified, file_name, line_no)) AS rated_on,
       count(*)::BIGINT AS n_lines
FROM valid GROUP BY 1, 2
"""

RATING_FILE_REPORT_SQL = _PARSED + """,
per_file AS (
  SELECT file_name, any_value(item_id) AS item_id, count(*)::BIGINT AS n_lines,
         count(*) FILTER (WHERE reason IS NULL)::BIGINT AS n_valid,
         count(*) FILTER (WHERE regexp_full_match(text, '[0-9]+:'))::BIGINT AS n_header
  FROM parsed GROUP BY file_name
),
per_valid AS (
  SELECT file_name, count(DISTINCT user_id)::BIGINT AS n_users, min(day) AS first_date, max(day) AS last_date
  FROM valid GROUP BY file_name
)
SELECT p.file_name, p.item_id, p.n_lines, p.n_valid, p.n_header,
       (p.n_lines - p.n_valid - p.n_header)::BIGINT AS n_rejected,
       coalesce(v.n_users, 0)::BIGINT AS n_users, v.first_date, v.last_date
FROM per_file p LEFT JOIN per_valid v USING (file_name)
"""

RATING_DUPLICATES_SQL = _PARSED + """
SELECT item_id, user_id, count(*)::BIGINT AS n_lines, count(DISTINCT rating)::BIGINT AS n_values,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM valid GROUP BY 1, 2 HAVING count(*) >= 2
"""

SIMILAR_ITEMS_SQL = _PARSED + """,
sizes AS (SELECT item_id, count(*) AS k FROM clean GROUP BY item_id HAVING count(*) >= 2),
pairs AS (
  SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n
  FROM clean a JOIN clean b ON a.user_id = b.user_id AND a.item_id < b.item_id
  WHERE a.item_id IN (SELECT item_id FROM sizes) AND b.item_id IN (SELECT item_id FROM sizes)
  GROUP BY 1, 2
)
SELECT item_a, item_b, n / (sa.k + sb.k - n) AS jaccard
FROM pairs JOIN sizes sa ON sa.item_id = item_a JOIN sizes sb ON sb.item_id = item_b
WHERE n / (sa.k + sb.k - n) >= 0.5
"""

# Exact distinct raters per movie, the value the sketches estimate.
MOVIE_RATERS_SQL = _PARSED + """
SELECT item_id, count(DISTINCT user_id)::BIGINT AS n_users FROM valid GROUP BY item_id
"""

MOVIE_COUNTS_SQL = _PARSED + """
SELECT item_id, count(DISTINCT user_id)::BIGINT AS n_users, count(*)::BIGINT AS n_lines
FROM valid GROUP BY item_id
"""
