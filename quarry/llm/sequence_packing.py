"""Training sequences of equal length, in which documents stand next to related ones.

What is left of a document after its whole windows is filed in an inverted index.
A seed document opens a window, the index names its closest unused neighbours by
BM25, and these fill the window.  The last of them is cut where the window ends,
and its rest is the next seed, so that no window needs padding.

The index is sharded: every task files its documents in shards of a fixed size
and looks for neighbours within a shard.  So documents are never shuffled, and
the work per document does not depend on the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokens import CachedTokenizer, shared_tokenizer
from quarry.llm.words import slices

#: Usual constants of BM25: how fast repeated terms stop to count, and how much long texts are marked down.
K1, B = 1.2, 0.75

#: Pieces that a task hands on at a time.
BATCH_PIECES = 4096


class Piece(NamedTuple):
    """Consecutive ids of one document."""

    document: object
    start: int
    ids: np.ndarray
    document_ids: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(start=self.start + length, ids=self.ids[length:])


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 1024,
    end_id: int = 0,
    shard_ids: int = 1 << 18,
) -> DataFrame:
    """``<id_column>, start, ids, document_ids, sequence_id, offset`` for every piece of a document.

    A document is its token ids and ``end_id``.  ``ids`` holds those of the piece as
    little-endian 32-bit numbers, ``start`` counts the document's ids before them
    and ``document_ids`` all of the document.  ``offset`` is the place in the
    sequence.  Every sequence has ``window`` ids.  Only what is left at the end of a
    task goes to shorter ones, whose lengths are powers of two and which fit batches
    by length without padding.

    A null or empty text is its ``end_id`` alone.  Repeated rows are packed each,
    and other columns are ignored.  Sequence ids are unique, with gaps.  The
    tokenizer's file is read here and sent to the tasks; see
    :class:`~quarry.llm.tokens.CachedTokenizer` for what it may be.
    """
    if window < 1 or window & (window - 1):
        raise ValueError("the window must be a power of two")
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    packed = rows.mapInArrow(
        _pack(tokenizer, window, end_id, shard_ids),
        f"id {id_type}, start long, ids binary, document_ids long, sequence_id long, offset long",
    )
    return packed.withColumnRenamed("id", id_column)


class LexicalIndex:
    """An inverted index of a shard's pieces, whose terms are token ids.

    Terms found in more than half of the pieces tell nothing and are left out.
    """

    def __init__(self, pieces: list[np.ndarray]):
        self.size = len(pieces)
        lengths = np.array([len(ids) for ids in pieces])
        owners = np.repeat(np.arange(self.size), lengths)
        postings, counts = np.unique(np.concatenate(pieces).astype(np.int64) * self.size + owners, return_counts=True)
        terms, owners = np.divmod(postings, self.size)
        _, term, frequency = np.unique(terms, return_inverse=True, return_counts=True)
        rarity = np.log((self.size - frequency + 0.5) / (frequency + 0.5))[term]
        damped = counts + K1 * (1 - B + B * lengths[owners] / lengths.mean())
        telling = rarity > 0
        self._owners = owners[telling]
        self._weights = (rarity * counts * (K1 + 1) / damped)[telling]
        self._terms = terms[telling]

    def scores(self, ids: np.ndarray) -> np.ndarray:
        """How well each piece matches the distinct terms of ``ids``."""
        wanted = np.unique(ids).astype(np.int64)
        ends = np.searchsorted(self._terms, wanted, "right")
        lengths = ends - np.searchsorted(self._terms, wanted)
        places = np.arange(lengths.sum()) + np.repeat(ends - np.cumsum(lengths), lengths)
        return np.bincount(self._owners[places], self._weights[places], self.size)


def fill_windows(pieces: list[Piece], window: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows, and the pieces of the last one if it is not full.

    A window takes the closest neighbours of its seed that fit as a whole.  If
    no related one does, the closest of the others is cut.
    """
    if not pieces:
        return [], []
    index = LexicalIndex([piece.ids for piece in pieces])
    lengths = np.array([len(piece.ids) for piece in pieces])
    unused = np.ones(len(pieces), bool)
    full: list[list[Piece]] = []
    seed = None
    while seed or unused.any():
        if seed is None:
            at = int(unused.argmax())
            seed, unused[at] = pieces[at], False
        current, room = [seed], window - len(seed.ids)
        scores = index.scores(seed.ids) + 1.0  # above zero, also without a common term
        seed = None
        while room and unused.any():
            left = scores * unused
            fitting = left * (lengths <= room)
            at = int((fitting if fitting.max() > 1.0 else left).argmax())
            unused[at] = False
            taken, rest = pieces[at].cut(room)
            current.append(taken)
            room -= len(taken.ids)
            seed = rest if len(rest.ids) else None
        if room:
            return full, current
        full.append(current)
    return full, []


def powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """The pieces cut into sequences whose lengths are different powers of two, the longest first."""
    left = sum(len(piece.ids) for piece in pieces)
    waiting = pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        current = []
        while room:
            taken, rest = waiting.pop().cut(room)
            current.append(taken)
            room -= len(taken.ids)
            if len(rest.ids):
                waiting.append(rest)
        yield current


def _sequences(
    batches: Iterable[pa.RecordBatch], tokenizer: CachedTokenizer, window: int, end_id: int, shard_ids: int
) -> Iterator[list[Piece]]:
    shard: list[Piece] = []
    held = 0
    for batch in slices(batches, "text"):
        encoded = tokenizer.encode(batch.column("text"))
        for document, ids in zip(batch.column("id").to_pylist(), encoded):
            rest = Piece(document, 0, np.append(ids, np.uint32(end_id)), len(ids) + 1)
            while len(rest.ids) >= window:
                whole, rest = rest.cut(window)
                yield [whole]
            if len(rest.ids):
                shard.append(rest._replace(ids=rest.ids.copy()))  # lets go of the rest of a long document
                held += len(rest.ids)
            if held >= shard_ids:
                full, shard = fill_windows(shard, window)
                yield from full
                held = sum(len(piece.ids) for piece in shard)
    full, shard = fill_windows(shard, window)
    yield from full
    yield from powers_of_two(shard)


def _pack(tokenizer, window: int, end_id: int, shard_ids: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None

        def observed() -> Iterator[pa.RecordBatch]:
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field("id").type
                yield batch

        first = TaskContext.get().partitionId() << 32
        found: list[tuple] = []
        sequences = _sequences(observed(), shared_tokenizer(tokenizer.value), window, end_id, shard_ids)
        for number, pieces in enumerate(sequences):
            offset = 0
            for piece in pieces:
                found.append((*piece, first + number, offset))
                offset += len(piece.ids)
            if len(found) >= BATCH_PIECES:
                yield _batch(found, kind)
                found = []
        if found:
            yield _batch(found, kind)

    return run


def _batch(found: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    documents, starts, ids, totals, sequences, offsets = zip(*found)
    return pa.record_batch(
        {
            "id": pa.array(documents, kind),
            "start": pa.array(starts, pa.int64()),
            "ids": pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
            "document_ids": pa.array(totals, pa.int64()),
            "sequence_id": pa.array(sequences, pa.int64()),
            "offset": pa.array(offsets, pa.int64()),
        }
    )
