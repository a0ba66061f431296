"""From raw documents to a training mixture, in five stages.

Each stage takes the documents that the one before it kept.  All stages but the
last return the columns of their input.  Equal rows share the verdict of a stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import benchmark_passages
from quarry.llm.quality_rules import judge_documents
from quarry.llm.secret_scan import redact, secret_spans
from quarry.llm.simhash_dedup import near_duplicate_groups
from quarry.llm.source_mixing import mix_sources
from quarry.session import cut_lineage
from quarry.sources.tables import read_table


def _key(docs: DataFrame) -> Column:
    """Tells rows apart, also where ids repeat or are missing."""
    return F.struct("doc_id", F.xxhash64(*docs.columns).alias("hash"))


def _with_new_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``changed``, which has a new ``text`` and the other columns in ``doc``."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return changed.select(*(new[name] if name in new else F.col("doc")[name] for name in docs.columns)).toDF(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that are too short, too repetitive or mostly boilerplate of their source.

    The others lose the lines that their source repeats in many documents.
    """
    rest = F.struct(*(name for name in docs.columns if name != "text")).alias("doc")
    kept = judge_documents(docs.select(rest, "text", "source"), id_column="doc").where("kept")
    return _with_new_text(docs, kept)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates, and equal rows once."""
    keyed = docs.select(_key(docs).alias("key"), "text")
    groups = near_duplicate_groups(keyed, id_column="key", shingle_words=3, max_distance=3)
    rows = cut_lineage(groups.groupBy("key").agg(F.count("*").alias("n"), F.first("component_id").alias("first")))
    gone = rows.where("key <> first or n > 1").select("key")
    repeated = rows.where("key = first and n > 1").select("key")
    single = docs.join(gone, _key(docs) == gone["key"], "left_anti")
    return single.union(docs.join(repeated, _key(docs) == repeated["key"], "left_semi").distinct())


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that contain ten consecutive words of a benchmark item, or a whole shorter item."""
    whole = docs.select(F.struct("*").alias("doc"), "text")
    found = benchmark_passages(whole, read_table(spark, tables_dir, "benchmark"), id_column="doc", window_words=10)
    return found.where("n_hit = 0").select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces credentials in the texts by a mark."""
    found = docs.select(F.struct("*").alias("doc"), "text", secret_spans(F.col("text")).alias("spans"))
    masked = found.select("doc", redact(F.col("text"), F.col("spans")).alias("text"))
    return _with_new_text(docs, masked)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats small sources until the mixture is even enough, and gives every row its place in it."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("source mixture", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir))
    return docs
