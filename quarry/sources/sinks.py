"""Writers and readers for job results and intermediate state.

Text results use the ``key<TAB>value`` line format.  State
that later runs reload (stop lists, rank state, item vectors, centroids) is
kept as Parquet, which keeps arrays and maps typed and splits for parallel
reads.  Sinks default to ``errorifexists`` so that a result is never silently
replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import word_list

# Words per line of a written stop list.
STOP_WORDS_PER_LINE = 1000


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.ArrayType):
        return F.array_join(c, ", ")
    return c.cast("string")


def write_tsv(
    df: DataFrame,
    path: str,
    key: str,
    value: str,
    sort_by: list[Column] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write ``key<TAB>value`` lines; arrays are joined with ``", "``.

    ``sort_by`` orders the output globally (a range-partitioned sort, so the
    part files read in order); by default the lines are sorted by ``key``.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    line = F.concat_ws("\t", _as_text(F.col(key), types[key]), _as_text(F.col(value), types[value]))
    order = sort_by if sort_by is not None else [F.col(key)]
    df.orderBy(*order).select(line.alias("value")).write.mode(mode).text(path)


def save_stop_words(stop: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the ``term`` column as space-separated words, sorted, in short lines."""
    ordered = stop.select("term").repartitionByRange("term").sortWithinPartitions("term")
    chunk = F.floor(F.monotonically_increasing_id() / STOP_WORDS_PER_LINE)
    lines = ordered.withColumn("chunk", chunk).groupBy("chunk").agg(
        F.array_join(F.sort_array(F.collect_list("term")), " ").alias("value")
    )
    lines.select("value").write.mode(mode).text(path)


def load_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """Distinct words of a whitespace-separated stop list file or folder."""
    return (
        spark.read.text(path)
        .select(F.explode(word_list(F.col("value"))).alias("term"))
        .distinct()
    )


def save_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store a DataFrame (rank state, vectors, centroids) for a later run."""
    df.write.mode(mode).parquet(path)


def load_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Reload a DataFrame stored by ``save_parquet``."""
    return spark.read.parquet(path)


save_ranks = save_parquet
load_ranks = load_parquet
save_vectors = save_parquet
load_vectors = load_parquet
