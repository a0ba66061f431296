"""Read plain text files into numbered lines.

``read_lines`` scans a file or a directory tree with Spark's text source and
returns ``path, line_no, text, file_modified``, the same shape as the line
tables, so that every operator runs unchanged on raw files.

Line numbers are computed without grouping a file into one task: Spark splits
large files into blocks, each block is read by one task in order, and a row's
``monotonically_increasing_id`` grows by one inside its task.  Counting the
rows of every ``(file, block)`` gives a small table (one row per split) whose
running sum per file is each block's first line number.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.graph import wiki_pages
from quarry.operators.ratings import parse_ratings
from quarry.operators.text import doc_terms
from quarry.sources.tables import distinct_corpus_lines


# Splits whose line offsets may be broadcast to every task (a few tens of MB).
MAX_BROADCAST_BLOCKS = 200_000


def _decoded_path(uri) -> F.Column:
    # The metadata path is URL-encoded but leaves '+' alone; protect it first.
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, r"^file:(//)?", "")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every file under ``path``.

    Columns: ``path`` (decoded file path), ``line_no`` (1-based), ``text`` and
    ``file_modified`` (the file's modification time).
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("uri"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("_metadata.file_modification_time").alias("file_modified"),
            F.monotonically_increasing_id().alias("row_id"),
            F.col("value").alias("text"),
        )
    )
    blocks = raw.groupBy("uri", "block").agg(
        F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("n")
    )
    per_file = Window.partitionBy("uri").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn("first_line", F.coalesce(F.sum("n").over(per_file), F.lit(0)))
    # One row per input split: broadcast it when its size is checked to be
    # small, so the text is never shuffled; otherwise join by hash.
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    if blocks.count() <= MAX_BROADCAST_BLOCKS:
        blocks = F.broadcast(blocks)
    return raw.join(blocks, ["uri", "block"]).select(
        _decoded_path(F.col("uri")).alias("path"),
        (F.col("first_line") + F.col("row_id") - F.col("first_id") + 1).alias("line_no"),
        "text",
        "file_modified",
    )


def read_named_lines(spark: SparkSession, path: str, name_column: str = "file_name") -> DataFrame:
    """``read_lines`` with the file's base name in ``name_column`` instead of its path."""
    lines = read_lines(spark, path)
    return lines.select(
        F.substring_index("path", "/", -1).alias(name_column), "line_no", "text", "file_modified"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per term occurrence in the files under ``path``: ``doc_id, term``.

    The document id is the file's base name; repeated lines are read once.
    """
    return doc_terms(distinct_corpus_lines(read_lines(spark, path)))


def read_wiki(spark: SparkSession, path: str) -> DataFrame:
    """The page table of a page-per-line dump under ``path``: ``title, links``."""
    return wiki_pages(read_named_lines(spark, path).select("file_name", "line_no", "text"))


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Valid ratings of the per-movie files under ``path``: ``item_id, user_id, rating``."""
    lines = read_named_lines(spark, path).distinct()
    return parse_ratings(lines).select("item_id", "user_id", "rating")
