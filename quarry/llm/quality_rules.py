"""Quality rules for documents: counts inside each text, and lines that a host repeats everywhere.

Menus, notices and other boilerplate show up as lines that many documents of
one host share.  Such lines are found by counting distinct documents per host
and line, and are removed.  A document that consists of little else is rejected.

Copies of one document share all their lines as well, but they are a matter for
de-duplication.  Equal texts therefore count as one, and so do near copies, which
agree in one of two lowest five-word hashes.  The hashes are taken from a
document's own lines only: the lines that many documents share would make all
pages with the same menu look like copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import covered, hash_windows, hash_words, slices, split_words, texts, window_starts
from quarry.session import cut_lineage

WINDOW = 5
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"

#: Most repeated lines that are sent to every task; a line takes about 100 bytes there.
BROADCAST_LINES = 1 << 20

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    min_words: int = 10,
    max_repeat_percent: int = 20,
    max_documents: int = 20,
    min_left_percent: int = 20,
    broadcast_lines: int = BROADCAST_LINES,
) -> DataFrame:
    """``<id_column>``, the counts, ``n_boilerplate_words, base_failed, kept, text`` for every document.

    ``text`` is the text without its boilerplate lines; the counts are those of
    the whole text.

    ``base_failed`` holds for texts with fewer than ``min_words`` words or with
    more than ``max_repeat_percent`` of their words in five-word windows that
    occur more than once.  A line found in more than ``max_documents`` distinct
    documents of its host is boilerplate, and a document is depleted if less
    than ``min_left_percent`` of its words lie in other lines.  ``kept`` is
    false for failed and for depleted documents.

    Lines are compared in lower case with single spaces.  A null or empty text
    has no words and fails.  A null host is a host of its own, shared with the
    empty name.  Repeated rows each get a row, and count as one document.
    Other columns are ignored.

    Up to ``broadcast_lines`` repeated lines of all hosts go to every task.  If
    there are more, the texts are shuffled to meet theirs.
    """
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(host_column).cast("string"), F.lit("")).alias("host"),
        F.col(text_column).cast("string").alias("text"),
    ).withColumn("copy", F.xxhash64("text"))
    lines = "lines array<struct<line: long, lowest: long, other_lowest: long>>"
    by_text = cut_lineage(rows.select("host", "copy", "text").mapInArrow(_find_lines, f"host string, copy long, {lines}"))
    repeated = cut_lineage(_boilerplate(by_text, max_documents))
    id_type = rows.schema["id"].dataType.simpleString()
    kinds = f"id {id_type}, {', '.join(f'{c} long' for c in _COUNTS)}, n_boilerplate_words long, text string"
    if repeated.count() <= broadcast_lines:
        by_host: dict[str, set[int]] = {}
        for host, line in repeated.collect():
            by_host.setdefault(host, set()).add(line)
        measured = rows.mapInArrow(_measure(docs.sparkSession.sparkContext.broadcast(by_host)), kinds)
    else:
        own = by_text.dropDuplicates(["host", "copy"]).select("host", "copy", F.inline("lines"))
        own = own.join(repeated, ["host", "line"]).groupBy("host", "copy").agg(F.collect_set("line").alias("removed"))
        measured = rows.join(own, ["host", "copy"], "left").mapInArrow(_measure(None), kinds)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    enough = 100 * (F.col("n_words") - F.col("n_boilerplate_words")) >= min_left_percent * F.col("n_words")
    return measured.select(
        F.col("id").alias(id_column),
        *_COUNTS,
        "n_boilerplate_words",
        failed.alias("base_failed"),
        (~failed & enough).alias("kept"),
        "text",
    )


def _boilerplate(by_text: DataFrame, max_documents: int) -> DataFrame:
    """``host, line`` of all lines in more than ``max_documents`` distinct documents of their host."""
    lines = by_text.dropDuplicates(["host", "copy"]).select("host", "copy", F.inline("lines"))
    shared = lines.groupBy("host", "line").count().where(F.col("count") > max_documents)
    own = F.col("count").isNull()
    # A text without lines of its own is told by all of them.
    lowest = lambda name: F.coalesce(F.min(F.when(own, F.col(name))), F.min(name)).alias(name)
    documents = cut_lineage(
        lines.join(shared, ["host", "line"], "left")
        .groupBy("host", "copy")
        .agg(lowest("lowest"), lowest("other_lowest"), F.collect_list(F.when(~own, F.col("line"))).alias("shared"))
        .where(F.size("shared") > 0)
    )
    # An edit rarely changes both hashes, so near copies end up with one identity.
    first = documents.groupBy("host", "other_lowest").agg(F.min("lowest").alias("first"))
    identity = (
        documents.select("host", "lowest", "other_lowest")
        .distinct()
        .join(first, ["host", "other_lowest"])
        .groupBy("host", "lowest")
        .agg(F.min("first").alias("identity"))
    )
    return (
        documents.join(identity, ["host", "lowest"])
        .select("host", "identity", F.explode("shared").alias("line"))
        .distinct()
        .groupBy("host", "line")
        .count()
        .where(F.col("count") > max_documents)
        .select("host", "line")
    )


def _find_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct lines of each text, and the lowest window hashes inside them; a short line stands for itself."""
    for batch in slices(batches, "text"):
        found = [[own for line in text.split(b"\n") if (own := line.split())] for text in texts(batch.column("text"))]
        lengths = np.array([len(own) for lines in found for own in lines], np.int64)
        keys = np.array([_line_key(own) for lines in found for own in lines], np.int64)
        hashes = hash_words([word for lines in found for own in lines for word in own])
        values = [keys, *(np.where(lengths < WINDOW, keys, low) for low in _lowest(hashes, lengths))]
        line = pa.StructArray.from_arrays([pa.array(v) for v in values], ["line", "lowest", "other_lowest"])
        offsets = np.concatenate([[0], np.cumsum([len(lines) for lines in found])])
        listed = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), line)
        yield pa.record_batch([batch.column("host"), batch.column("copy"), listed], ["host", "copy", "lines"])


def _measure(by_host: Broadcast | None) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts each text and removes the lines that are repeated on its host, or those in its column ``removed``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            raw = texts(batch.column("text"))
            words = [split_words(t) for t in raw]
            lengths = np.array([len(w) for w in words], np.int64)
            ends = np.cumsum(lengths)
            repeats = _repeats(hash_words([w for own in words for w in own]), lengths)
            sums = np.concatenate([[0], np.cumsum(repeats)])
            if by_host:
                removed = [by_host.value.get(host) for host in batch.column("host").to_pylist()]
            else:
                removed = [set(lines or ()) for lines in batch.column("removed").to_pylist()]
            duplicates, boilerplate, left = zip(*map(_split_lines, raw, removed))
            spaces = [len(t) - len(t.translate(None, SPACES)) for t in raw]
            characters = [len(t.decode("utf-8", "replace")) for t in raw]
            columns = {
                "n_words": lengths,
                "word_chars": [c - s for c, s in zip(characters, spaces)],
                "n_symbols": [len(t) - len(t.translate(None, SYMBOLS)) for t in raw],
                "n_dup_lines": duplicates,
                "n_repeat_words": sums[ends] - sums[ends - lengths],
                "n_boilerplate_words": boilerplate,
            }
            new = pc.if_else(batch.column("text").is_valid(), pa.array([t.decode() for t in left], pa.string()), None)
            arrays = {name: pa.array(values, pa.int64()) for name, values in columns.items()}
            yield pa.record_batch({"id": batch.column("id"), **arrays, "text": new})

    return run


def _split_lines(text: bytes, removed: set[int] | None) -> tuple[int, int, bytes]:
    """How many lines equal an earlier one, the words in removed lines, and the text without these."""
    lines = text.split(b"\n")
    filled = [line for line in lines if line and not line.isspace()]
    duplicates = len(filled) - len(set(filled))
    if not removed:
        return duplicates, 0, text
    gone = {line: len(own) for line in set(filled) if _line_key(own := line.split()) in removed}
    if not gone:
        return duplicates, 0, text
    return duplicates, sum(gone.get(line, 0) for line in filled), b"\n".join(line for line in lines if line not in gone)


def _line_key(words: list[bytes]) -> int:
    return xxhash.xxh64_intdigest(b" ".join(words).lower()) - (1 << 63)


def _repeats(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Which words lie in a window that its text repeats."""
    starts = window_starts(lengths, WINDOW)
    windows = hash_windows(hashes, WINDOW)[starts]
    document = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)[starts]
    keys = windows ^ (document * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    return covered(starts[repeated], WINDOW, len(hashes))


def _lowest(hashes: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """The lowest hashes of windows inside each line, by two hash functions, as signed numbers; 0 for short lines."""
    filled = np.flatnonzero(lengths >= WINDOW)
    starts = window_starts(lengths, WINDOW)
    windows = hash_windows(hashes, WINDOW)[starts] if len(filled) else np.zeros(0, np.uint64)
    for own in (windows, (windows ^ (windows >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)):
        lowest = np.zeros(len(lengths), np.int64)
        if len(filled):
            signed = (own ^ np.uint64(1 << 63)).view(np.int64)
            lowest[filled] = np.minimum.reduceat(signed, np.searchsorted(starts, (np.cumsum(lengths) - lengths)[filled]))
        yield lowest
