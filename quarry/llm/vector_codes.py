"""Short codes for vectors, one codebook entry for each part of a vector.

Components become whole numbers, so that distances are exact and the same on any
cluster.  Distances are not computed vector by vector.  For each dimension, the
distinct numbers of a batch form a dictionary, and the squared differences of
every dictionary value to all codebook entries are tabulated once.  The distances
of a part are then rows of these tables, gathered by dictionary code and added up.

The driver sees codebooks only, whose size does not depend on the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest size of a whole-number component; squared distances then fit 64 bits.
LARGEST = 1 << 20

#: Components that a task turns into distances at a time; bounds its memory.
CHUNK_VALUES = 1 << 20

#: One array of whole numbers for each part of a vector: an entry per row, a dimension per column.
Codebooks = list[np.ndarray]


def train_codebooks(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    n_parts: int = 16,
    n_entries: int = 64,
    n_rounds: int = 2,
    scale: int = 256,
) -> Codebooks:
    """Codebooks of ``n_parts`` equal parts, fitted to all vectors in ``n_rounds`` rounds.

    A component ``x`` counts as ``floor(scale * x)``, at most ``LARGEST`` in
    size.  The entries start as the parts of the vectors with the smallest ids.
    In each round every part goes to its nearest entry, ties to the first one, and
    entries move to the mean of their parts, rounded down.  Entries without parts
    stay.

    Vectors that are null, hold null or non-finite components or differ in length
    from the first one are left out.  Null ids come last, and equal ids are
    ordered by their vectors.  With fewer vectors than entries there are fewer
    entries, and with none there are no codebooks.  If the length is no multiple
    of ``n_parts``, the last parts are shorter or empty.
    """
    if not 0 < n_entries <= 256:
        raise ValueError("a code has one byte for each part, so n_entries must lie between 1 and 256")
    usable = _usable(vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")))
    first = [row.vector for row in usable.orderBy(F.asc_nulls_last("id"), "vector").limit(n_entries).collect()]
    if not first:
        return []
    values = _whole_numbers(np.array([v for v in first if len(v) == len(first[0])], np.float64), scale)
    width = -(-values.shape[1] // n_parts)
    codebooks = [values[:, i * width : (i + 1) * width] for i in range(n_parts)]
    same_length = usable.where(F.size("vector") == values.shape[1]).select("vector")
    for _ in range(n_rounds):
        sums = (
            same_length.mapInArrow(_sum_parts(codebooks, scale), "part int, entry int, sums array<long>")
            .select("part", "entry", F.posexplode("sums").alias("at", "value"))
            .groupBy("part", "entry")
            .pivot("at", list(range(width + 1)))
            .agg(F.sum("value"))
        )
        codebooks = [entries.copy() for entries in codebooks]
        for part, entry, count, *totals in sums.collect():  # one row per entry at most
            codebooks[part][entry] = [total // count for total in totals[: codebooks[part].shape[1]]]
    return codebooks


def encode_vectors(
    vectors: DataFrame,
    codebooks: Codebooks,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scale: int = 256,
) -> DataFrame:
    """``<id_column>, code, error`` for every vector that the codebooks fit.

    ``code`` has one byte for each part, the place of its nearest entry, and
    ``error`` is the squared distance between the vector and its entries, in
    whole numbers.  Vectors that :func:`train_codebooks` leaves out have no row,
    repeated rows each get one, and other columns are ignored.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    length = sum(entries.shape[1] for entries in codebooks)
    usable = _usable(rows).where(F.size("vector") == length if codebooks else F.lit(False))
    id_type = rows.schema["id"].dataType.simpleString()
    coded = usable.mapInArrow(_encode(codebooks, scale), f"id {id_type}, code binary, error long")
    return coded.withColumnRenamed("id", id_column)


def _usable(rows: DataFrame) -> DataFrame:
    """The rows whose vector is complete and finite."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.withColumn("vector", F.col("vector").cast("array<double>")).where(F.col("vector").isNotNull() & finite)


def _whole_numbers(values: np.ndarray, scale: int) -> np.ndarray:
    return np.clip(np.floor(values * scale), -LARGEST, LARGEST).astype(np.int64)


def _chunks(batches: Iterable[pa.RecordBatch], length: int, scale: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The batches in slices, each with its vectors as the rows of an array of whole numbers."""
    rows = max(1, CHUNK_VALUES // max(length, 1))
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            values = part.column("vector").flatten().to_numpy(zero_copy_only=False)
            yield part, _whole_numbers(values.reshape(part.num_rows, length), scale)


def nearest_entries(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every row of ``values`` and its squared distance; ties go to the first entry."""
    distances = np.zeros((len(values), len(entries)), np.int64)
    for column, entry_column in zip(values.T, entries.T):
        dictionary, codes = np.unique(column, return_inverse=True)
        squares = (dictionary[:, None] - entry_column) ** 2
        distances += squares[codes]
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(values)), nearest]


def _parts(values: np.ndarray, codebooks: Codebooks) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    start = 0
    for entries in codebooks:
        yield values[:, start : start + entries.shape[1]], entries
        start += entries.shape[1]


def _sum_parts(codebooks: Codebooks, scale: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each entry, the number of parts next to it in this task and their sums by dimension."""
    length = sum(entries.shape[1] for entries in codebooks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(entries), entries.shape[1] + 1), np.int64) for entries in codebooks]
        for _, values in _chunks(batches, length, scale):
            for total, (part, entries) in zip(sums, _parts(values, codebooks)):
                nearest, _ = nearest_entries(part, entries)
                np.add.at(total, nearest, np.column_stack([np.ones(len(part), np.int64), part]))
        found = [(part, entry) for part, total in enumerate(sums) for entry in np.flatnonzero(total[:, 0]).tolist()]
        yield pa.record_batch(
            {
                "part": pa.array([part for part, _ in found], pa.int32()),
                "entry": pa.array([entry for _, entry in found], pa.int32()),
                "sums": pa.array([sums[part][entry] for part, entry in found], pa.list_(pa.int64())),
            }
        )

    return run


def _encode(codebooks: Codebooks, scale: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    length = sum(entries.shape[1] for entries in codebooks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values in _chunks(batches, length, scale):
            found = [nearest_entries(part, entries) for part, entries in _parts(values, codebooks)]
            codes = np.column_stack([nearest for nearest, _ in found]).astype(np.uint8)
            errors = np.sum([distance for _, distance in found], axis=0)
            yield pa.record_batch(
                {
                    "id": batch.column("id"),
                    "code": pa.array([code.tobytes() for code in codes], pa.binary()),
                    "error": pa.array(errors, pa.int64()),
                }
            )

    return run
