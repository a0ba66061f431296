"""Readers for the line tables the jobs consume.

Each input is one row per line of a text file.  A line may have been ingested
more than once; copies share their file and line number and are identical, so
``distinct`` over the identifying columns gives each line exactly once.  The
distinct is a hash aggregate with a map-side partial step, so even a group of
copies that holds a large share of all rows is collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import base_name


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct corpus lines: ``path, doc_id, line_no, text``."""
    return distinct_corpus_lines(read_table(spark, tables_dir, "corpus_lines"))


def distinct_corpus_lines(raw: DataFrame) -> DataFrame:
    """Each ``(path, line_no)`` once, with the document id of its path."""
    return (
        raw.select("path", "line_no", "text")
        .distinct()
        .withColumn("doc_id", base_name(F.col("path")))
    )


def wiki_lines(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    """Wiki dump lines ``file_name, line_no, text``; each line once if ``distinct``."""
    df = read_table(spark, tables_dir, "wiki_lines").select("file_name", "line_no", "text")
    return df.distinct() if distinct else df


def rating_lines(
    spark: SparkSession, tables_dir: str, distinct: bool = True, with_time: bool = True
) -> DataFrame:
    """Rating file lines ``file_name, line_no, text`` (and ``file_modified`` if
    ``with_time``); each line once if ``distinct``.

    Only the requested columns are read and shuffled by the de-duplication.
    """
    cols = ["file_name", "line_no", "text"] + (["file_modified"] if with_time else [])
    df = read_table(spark, tables_dir, "rating_lines").select(*cols)
    return df.distinct() if distinct else df


def stop_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the hand-kept stop-word file: ``line_no, text``."""
    return read_table(spark, tables_dir, "stop_lines").select("line_no", "text")
