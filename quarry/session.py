"""Helpers that read the caller's session without changing its settings."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    jsc = spark.sparkContext._jsc
    current = jsc.getCheckpointDir()
    if current.isPresent():
        return current.get()
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    return value or None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder, set on the session if it is not set yet.

    Iterative jobs cut their lineage with reliable checkpoints, which must live
    in a folder every executor can reach.  The folder named by
    ``spark.checkpoint.dir`` is used.  When the session names none, a local
    session takes a folder under its warehouse directory, and one on a cluster
    raises an error.
    """
    path = checkpoint_dir(spark)
    if not path:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        path = f"{warehouse}/_checkpoints/{spark.sparkContext.applicationId}"
    if not spark.sparkContext._jsc.getCheckpointDir().isPresent():
        spark.sparkContext.setCheckpointDir(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written as a Parquet table in the checkpoint folder and read back.

    The plan runs once (a reliable RDD checkpoint would run it a second time to
    write the checkpoint), the result sits in shared storage, and the returned
    DataFrame's lineage starts at that table, so a lost executor costs a
    re-read rather than a re-computation.
    """
    spark = df.sparkSession
    folder = f"{require_checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.parquet(folder)


def with_positions(df: DataFrame, *order: str | Column) -> DataFrame:
    """``df`` with its 1-based ``position`` in the given order.

    Positions come from the place of a row in its sorted partition and the sizes
    of the partitions before it, so no task sees more than its own rows.
    """
    placed = cut_lineage(df.orderBy(*order).withColumn("at", F.monotonically_increasing_id()))
    part, row = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))  # one row per partition
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    numbered = placed.withColumn("part", part).join(before, "part")
    return numbered.select(*df.columns, (F.col("before") + row + 1).cast("bigint").alias("position"))


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the JVM Path object for it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return jpath.getFileSystem(conf), jpath


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete ``path`` recursively; callers pass only folders they wrote themselves."""
    fs, jpath = hadoop_fs(spark, path)
    fs.delete(jpath, True)
