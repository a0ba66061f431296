"""Tables kept as numbered Parquet snapshots in one folder.

Iterative jobs save their state after every step as ``<folder>/step=<n>``, and
merge jobs write each new version of a table the same way.  A snapshot counts
only once Spark has written its ``_SUCCESS`` marker, so a run stopped half-way
through a write resumes from the last complete snapshot and rewrites the
partial one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import list_children, path_exists

PREFIX = "step="


def claim_state(spark: SparkSession, folder: str, input_path: str, job: str) -> None:
    """Ties the saved state under ``folder`` to a job and its input files.

    The first run notes the names, sizes and times of the files.  A later run
    with other files, or of another job, would go on from results that are not
    its own, and raises an error instead.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(input_path)
    files = files.select(F.xxhash64("path", "length", F.unix_micros("modificationTime")).alias("mark"), "length")
    found = files.agg(F.count("*"), F.sum("length"), F.bit_xor("mark")).first()
    claim, path = " ".join([job, *map(str, found)]), f"{folder.rstrip('/')}/claim"
    if path_exists(spark, f"{path}/_SUCCESS"):
        if spark.read.text(path).first()[0] != claim:
            raise ValueError(f"{folder} holds the state of a run over other input; choose another folder")
    else:
        spark.createDataFrame([(claim,)], "value string").write.mode("overwrite").text(path)


class Snapshots:
    """Numbered snapshots of one table under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, step: int) -> str:
        return f"{self.folder}/{PREFIX}{step:06d}"

    def complete_steps(self) -> list[int]:
        steps = []
        for name in list_children(self.spark, self.folder):
            if name.startswith(PREFIX) and name[len(PREFIX):].isdigit():
                step = int(name[len(PREFIX):])
                if path_exists(self.spark, f"{self.path(step)}/_SUCCESS"):
                    steps.append(step)
        return sorted(steps)

    def last_step(self) -> int | None:
        steps = self.complete_steps()
        return steps[-1] if steps else None

    def read(self, step: int) -> DataFrame:
        return self.spark.read.parquet(self.path(step))

    def latest(self) -> DataFrame | None:
        step = self.last_step()
        return None if step is None else self.read(step)

    def write(self, df: DataFrame, step: int) -> DataFrame:
        """Write ``df`` as snapshot ``step`` (replacing a partial one) and read it back."""
        df.write.mode("overwrite").parquet(self.path(step))
        return self.read(step)
