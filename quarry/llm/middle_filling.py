"""Training texts for filling in the middle: a text is cut in three and the middle moved to the end.

A text is never rebuilt in one piece.  Its lines leave the reading task in pieces
that know their document and their place in the new text.  One shuffle brings the
pieces of a document together, sorted by place, and they stream by in that order.
Sorting the same partitions again, by the old places, restores the original
without another shuffle.  A task holds a few pieces at a time, however long a
text is.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from quarry.llm.words import slices

#: Marks in front of prefix, middle and suffix, in the order of the original text.
PREFIX, MIDDLE, SUFFIX = MARKS = ("<P>", "<M>", "<S>")

PLAIN, PSM, SPM = "plain", "psm", "spm"
ORDERS = {PSM: (PREFIX, SUFFIX, MIDDLE), SPM: (SUFFIX, PREFIX, MIDDLE)}

LINES = re.compile(r"[^\n]*\n|[^\n]+")

#: Characters of a piece at most.
PIECE_CHARS = 1 << 13

#: Characters of the texts that a task hands on at a time; bounds its memory.
BATCH_CHARS = 1 << 22

_KEY = ("id", "hash", "task")
_DOCUMENT = "struct<n_lines: long, form: string, prefix_chars: long, middle_chars: long>"

Rows = Iterable[dict]


def fill_in_middle(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    percent: int = 100,
    suffix_first_percent: int = 50,
    seed: int = 7,
) -> DataFrame:
    """The new texts in pieces: ``id, hash, task, document, position, text``.

    All pieces of a text are in one partition, sorted by ``position``; joined,
    they are the new text.  ``document`` holds ``n_lines, form, prefix_chars,
    middle_chars``.  A text is cut between lines at two places drawn from
    ``seed`` and its id, and ``percent`` of the texts are rearranged, of these
    ``suffix_first_percent`` with the suffix in front of the prefix.  The rest
    stays plain, as do empty texts and those that contain a mark.

    A null text is an empty one, and a null id is drawn for like an empty name.
    Repeated rows give repeated pieces next to each other, which
    :func:`join_pieces` and :func:`digest_pieces` turn into repeated rows.
    ``hash`` and ``task`` keep documents with equal ids apart, and spread large
    groups of equal rows over the cluster.  Other columns are ignored.
    """
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
        F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("name"),
    ).withColumns({"hash": F.xxhash64("id", "text"), "task": F.spark_partition_id()})
    pieces = _map_rows(
        rows,
        lambda rows: _cut(rows, percent, suffix_first_percent, seed),
        f"hash long, task int, document {_DOCUMENT}, position int, text string",
    )
    return pieces.repartition(*_KEY).sortWithinPartitions(*_KEY, "position")


def join_pieces(pieces: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``<id_column>, form, text``: the new texts from the pieces of :func:`fill_in_middle`."""
    return _map_rows(pieces, _join, "form string, text string").withColumnRenamed("id", id_column)


def digest_pieces(pieces: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``<id_column>, document, output_sha256, restored_sha256`` from the pieces of :func:`fill_in_middle`.

    The second digest is that of the original text, restored from the new text
    and its form alone.
    """
    end = f"struct<copies: long, document: {_DOCUMENT}, output_sha256: string>"
    placed = _map_rows(pieces, _digest_output, f"hash long, task int, place long, text string, end {end}")
    restored = _map_rows(
        placed.sortWithinPartitions(*_KEY, "place"),
        _digest_restored,
        f"document {_DOCUMENT}, output_sha256 string, restored_sha256 string",
    )
    return restored.withColumnRenamed("id", id_column)


def rearrange(text: str, name: str, percent: int, suffix_first_percent: int, seed: int) -> tuple[dict, list[str]]:
    """What is known of a text and its form, and the parts of its new text with their marks."""
    lines = LINES.findall(text)
    cuts = struct.unpack(">4I", hashlib.sha256(f"{seed}:{name}".encode()).digest()[:16])
    about = {"n_lines": len(lines), "form": PLAIN, "prefix_chars": None, "middle_chars": None}
    if not text or any(mark in text for mark in MARKS) or cuts[2] % 100 >= percent:
        return about, [text]
    first, second = sorted(cut % (len(lines) + 1) for cut in cuts[:2])
    parts = {
        PREFIX: "".join(lines[:first]),
        MIDDLE: "".join(lines[first:second]),
        SUFFIX: "".join(lines[second:]),
    }
    form = SPM if cuts[3] % 100 < suffix_first_percent else PSM
    about.update(form=form, prefix_chars=len(parts[PREFIX]), middle_chars=len(parts[MIDDLE]))
    return about, [mark + parts[mark] for mark in ORDERS[form]]


def _map_rows(df: DataFrame, function: Callable[[Rows], Rows], columns: str) -> DataFrame:
    """The rows that ``function`` makes of those of each partition: the column ``id`` and ``columns``."""
    kinds = f"id {df.schema['id'].dataType.simpleString()}, {columns}"
    schema = to_arrow_schema(DataType.fromDDL(kinds))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, chars = [], 0
        for row in function(row for batch in slices(batches, "text") for row in batch.to_pylist()):
            held.append(row)
            chars += len(row.get("text", "")) + 100
            if chars > BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(held, schema)
                held, chars = [], 0
        yield pa.RecordBatch.from_pylist(held, schema)

    return df.mapInArrow(run, kinds)


def _cut(rows: Rows, percent: int, suffix_first_percent: int, seed: int) -> Rows:
    for row in rows:
        about, parts = rearrange(row["text"], row["name"], percent, suffix_first_percent, seed)
        key = {name: row[name] for name in _KEY}
        pieces = (part[i : i + PIECE_CHARS] for part in parts for i in range(0, max(len(part), 1), PIECE_CHARS))
        for position, piece in enumerate(pieces):
            yield {**key, "document": about, "position": position, "text": piece}


def _documents(rows: Rows) -> Iterator[tuple[dict, Iterator[dict]]]:
    """Each document's key, and its rows in order."""
    for values, own in groupby(rows, key=lambda row: [row[name] for name in _KEY]):
        yield dict(zip(_KEY, values)), own


def _in_order(pieces: Iterator[dict]) -> Iterator[tuple[dict, int]]:
    """The pieces of one document, each with the number of equal documents that share it."""
    for _, same in groupby(pieces, key=lambda row: row["position"]):
        first = next(same)
        yield first, 1 + sum(1 for _ in same)


def _join(rows: Rows) -> Rows:
    for key, own in _documents(rows):
        texts = []
        for piece, copies in _in_order(own):
            texts.append(piece["text"])
        joined = {"id": key["id"], "form": piece["document"]["form"], "text": "".join(texts)}
        yield from repeat(joined, copies)


def _digest_output(rows: Rows) -> Rows:
    """The pieces without marks, each with its place in the original text, and a last row with the digest."""
    for key, own in _documents(rows):
        digest, part = hashlib.sha256(), 0
        for piece, copies in _in_order(own):
            text, document = piece["text"], piece["document"]
            digest.update(text.encode())
            if document["form"] != PLAIN and text[:3] in MARKS:
                part, text = MARKS.index(text[:3]), text[3:]
            yield {**key, "place": (part << 32) + piece["position"], "text": text}
        end = {"copies": copies, "document": document, "output_sha256": digest.hexdigest()}
        yield {**key, "place": len(MARKS) << 32, "text": "", "end": end}


def _digest_restored(rows: Rows) -> Rows:
    digest = hashlib.sha256()
    for row in rows:
        digest.update(row["text"].encode())
        if end := row["end"]:
            found = {"document": end["document"], "output_sha256": end["output_sha256"]}
            yield from repeat({"id": row["id"], **found, "restored_sha256": digest.hexdigest()}, end["copies"])
            digest = hashlib.sha256()
