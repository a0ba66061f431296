"""Benchmark passages inside documents, found by winnowing.

A fingerprint is the smallest hash among the k-grams of a sliding window.  Two
texts that share a whole window share its fingerprint, so a join of document
and benchmark fingerprints misses no shared passage of that length.  Every hit
is then extended to the whole window, and windows are compared word by word.

Many items may share a common phrase that is too short for a passage.  Documents
therefore meet the distinct fingerprints and windows of the benchmark, and the
items only once a window has been found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import covered, hash_windows, hash_words, slices, split_alphanumeric, texts
from quarry.session import cut_lineage

#: Text bytes that a task turns into windows at a time; each word begins a window of several words.
ITEM_BYTES = 1 << 19

#: A word as ``split_alphanumeric`` cuts texts into.
WORD_PATTERN = r"[0-9A-Za-z[^\x00-\x7F]]+"


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    window_words: int = 10,
) -> DataFrame:
    """``<id_column>, n_words, n_hit, item_ids, spans`` for every document.

    A passage is ``window_words`` consecutive words of a benchmark item, or the
    whole of an item with fewer words.  ``n_hit`` counts the document words
    inside any passage, ``spans`` holds these stretches as ``(start, length)``
    in words, and ``item_ids`` names the items as sorted strings.  Case and
    punctuation are ignored.

    Null and empty texts have no words and neither hit nor are hit.  Repeated
    document rows each get a row; benchmark rows with equal ids count as one
    item; a null item id is reported as an empty string.  Other columns are
    ignored.
    """
    items = benchmark.select(
        F.coalesce(F.col(item_id_column).cast("string"), F.lit("")).alias("item"),
        F.col(item_text_column).cast("string").alias("text"),
    ).distinct()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    rows = rows.withColumn("row", F.xxhash64("id", "text"))

    windows = cut_lineage(
        items.mapInArrow(_item_windows(window_words), "item string, window string, size long, mark long")
        .groupBy("window", "size", "mark")
        .agg(F.collect_set("item").alias("items"))
    )
    lengths = sorted(r.size for r in windows.select("size").distinct().collect())  # window_words values at most
    marked = rows.mapInArrow(_mark(lengths), "row long, marks array<long>")
    marks = (
        marked.select("row", F.explode("marks").alias("mark"))
        .join(windows.select("mark").distinct(), "mark")
        .groupBy("row")
        .agg(F.collect_set("mark").alias("marks"))
    )
    places = rows.join(cut_lineage(marks), "row").select("row", "text", "marks")
    found = (
        places.mapInArrow(_places(lengths), "row long, start long, size long, window string")
        .join(windows.select("window", "items"), "window")
        .groupBy("row")
        .agg(
            F.collect_set(F.struct("start", "size")).alias("places"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"),
        )
    )
    id_type = rows.schema["id"].dataType.simpleString()
    # The texts themselves are no longer needed, so they are not moved to what was found in them.
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    return (
        rows.select("row", "id", n_words.alias("n_words"))
        .join(cut_lineage(found), "row", "left")
        .select("id", "n_words", "places", F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
        .mapInArrow(
            _spans,
            f"id {id_type}, n_words long, n_hit long, item_ids array<string>,"
            " spans array<struct<start: long, length: long>>",
        )
        .withColumnRenamed("id", id_column)
    )


def lowest_grams(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The start and the hash of the smallest k-gram in every window of ``length`` words."""
    size = (length + 1) // 2
    grams = hash_windows(hashes, size) + np.uint64(length)
    span = length - size + 1
    if len(grams) < span:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    lowest = grams[: len(grams) - span + 1].copy()
    chosen = np.arange(len(lowest))
    for shift in range(1, span):
        later = grams[shift : shift + len(lowest)]
        lower = later <= lowest
        lowest[lower] = later[lower]
        chosen[lower] = np.flatnonzero(lower) + shift
    return chosen, lowest


def winnow(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and fingerprints chosen so that every window of ``length`` words contains one."""
    chosen, lowest = lowest_grams(hashes, length)
    keep = np.diff(chosen, prepend=-1) != 0
    return chosen[keep], lowest[keep]


def _words(batch: pa.RecordBatch) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """The words of each text and their hashes."""
    words = [split_alphanumeric(t) for t in texts(batch.column("text"))]
    hashes = hash_words([w for own in words for w in own])
    yield from zip(words, np.split(hashes, np.cumsum([len(w) for w in words])[:-1]))


def _item_windows(most: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every window of each item with its fingerprint; a short item is one window."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", ITEM_BYTES):
            found = []
            for item, (words, hashes) in zip(batch.column("item").to_pylist(), _words(batch)):
                size = min(most, len(words))
                marks = lowest_grams(hashes, size)[1].view(np.int64).tolist() if words else []
                found += [(item, b" ".join(words[i : i + size]).decode(), size, m) for i, m in enumerate(marks)]
            yield _batch(found, {"item": pa.string(), "window": pa.string(), "size": pa.int64(), "mark": pa.int64()})

    return run


def _mark(lengths: list[int]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The fingerprints of each text for every window length in use."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            marks = []
            for words, hashes in _words(batch):
                found = [winnow(hashes, n)[1] for n in lengths if n <= len(words)]
                marks.append(np.unique(np.concatenate(found)).view(np.int64) if found else np.zeros(0, np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(m) for m in marks])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(marks)))
            yield pa.record_batch({"row": batch.column("row"), "marks": lists})

    return run


def _places(lengths: list[int]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The windows of each text whose fingerprint is among its ``marks``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"row": pa.int64(), "start": pa.int64(), "size": pa.int64(), "window": pa.string()}
        for batch in slices(batches, "text", ITEM_BYTES):
            found = []
            for row, marks, (words, hashes) in zip(batch.column("row").to_pylist(), batch.column("marks"), _words(batch)):
                wanted = marks.values.to_numpy().view(np.uint64)
                for size in lengths:
                    for i in np.flatnonzero(np.isin(lowest_grams(hashes, size)[1], wanted)).tolist():
                        found.append((row, i, size, b" ".join(words[i : i + size]).decode()))
            yield _batch(found, kinds)

    return run


def _batch(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in kinds]
    return pa.record_batch({name: pa.array(own, kind) for own, (name, kind) in zip(columns, kinds.items())})


def _spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of each text that the windows at its ``places`` cover, and the words in them."""
    span = pa.struct([("start", pa.int64()), ("length", pa.int64())])
    for batch in batches:
        hits, spans = [], []
        for total, places in zip(batch.column("n_words").to_pylist(), batch.column("places").to_pylist()):
            hit = np.zeros(total, bool)
            for size in {p["size"] for p in places or []}:
                hit |= covered(np.array([p["start"] for p in places if p["size"] == size]), size, total)
            edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]))).reshape(-1, 2).tolist()
            hits.append(int(hit.sum()))
            spans.append([{"start": a, "length": b - a} for a, b in edges])
        yield pa.record_batch(
            {
                "id": batch.column("id"),
                "n_words": batch.column("n_words"),
                "n_hit": pa.array(hits, pa.int64()),
                "item_ids": batch.column("item_ids"),
                "spans": pa.array(spans, pa.list_(span)),
            }
        )
