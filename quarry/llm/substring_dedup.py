"""Removal of passages that occur more than once in a corpus.

The corpus is cut into reference blocks, and every word window of every block is
indexed by its hash.  A word is removed if a window that covers it is found at
another place, in its own block or in any other.  What is removed is reported as
factors: stretches of words whose windows were found in the same block.  They
need not be one passage there, nor the longest possible match.

The index is itself distributed by fingerprint range.  A block sends each range
one packed, sorted array of distinct fingerprints, so a passage that occurs a
million times reaches a range at most once per block, and no task holds more
than one block or one range.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.packed import pack, range_bounds, unpack
from quarry.llm.words import covered, hash_windows, hash_words, split_words, texts, window_starts

#: Text bytes in a reference block, and the share of the index that one task searches.
BLOCK_BYTES = 6 << 20

_SENT = "range long, block long, fingerprints binary"
_FOUND = "block long, range long, sources binary"


def remove_repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = 35,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Each text without the passages of ``min_words`` words or more that occur anywhere else.

    Returns ``<id_column>, text, n_words, n_removed, factors``: the words that
    are kept, joined by one space, and the repeated stretches as
    ``(start, length, block)`` in words.  All copies of a passage go, the first
    included, and two copies may overlap.

    A null or empty text has no words and gives an empty text.  A text shorter
    than a window is kept whole.  Rows that repeat an id are documents of their
    own, so their passages repeat each other.  Other columns are ignored.
    Passages are compared by 64-bit fingerprints: among n windows, about
    n / 2^64 of them are taken for repeats by chance.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = total // block_bytes + 1
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks))).repartition("block")
    sent = blocks.groupBy("block").applyInArrow(_send_fingerprints(min_words, n_blocks), _SENT)
    found = sent.groupBy("range").applyInArrow(_search_range, _FOUND)
    id_type = rows.schema["id"].dataType.simpleString()
    parsed = blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        _parse_block(min_words, n_blocks),
        f"id {id_type}, text string, n_words long, n_removed long,"
        " factors array<struct<start: long, length: long, block: long>>",
    )
    return parsed.withColumnRenamed("id", id_column)


def _block_windows(table: pa.Table, size: int) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    """The words of each text, the positions of their windows in the joined words, and the fingerprints."""
    words = [split_words(t) for t in texts(table.column("text"))]
    starts = window_starts(np.array([len(w) for w in words], np.int64), size)
    hashes = hash_windows(hash_words([w for own in words for w in own]), size)
    return words, starts, hashes[starts]


def _send_fingerprints(size: int, n_ranges: int) -> Callable[[pa.Table], pa.Table]:
    def send(table: pa.Table) -> pa.Table:
        fingerprints = np.unique(_block_windows(table, size)[2])
        bounds = range_bounds(fingerprints, n_ranges)
        filled = np.flatnonzero(np.diff(bounds))
        return pa.table(
            {
                "range": pa.array(filled, pa.int64()),
                "block": pa.array([table.column("block")[0].as_py() if table.num_rows else 0] * len(filled), pa.int64()),
                "fingerprints": pa.array([pack(fingerprints[bounds[i] : bounds[i + 1]]) for i in filled], pa.binary()),
            }
        )

    return send


def _search_range(table: pa.Table) -> pa.Table:
    """For each block's fingerprints in this range, another block that holds the same one, or -1."""
    table = table.sort_by("block")
    blocks = table.column("block").to_numpy()
    parts = [unpack(p) for p in table.column("fingerprints").to_pylist()]
    owner = np.repeat(blocks, [len(p) for p in parts])
    joined = np.concatenate(parts)
    order = np.argsort(joined, kind="stable")
    joined, owner_sorted = joined[order], owner[order]
    same = np.flatnonzero(joined[1:] == joined[:-1])
    source = np.full(len(joined), -1, np.int64)
    source[same] = owner_sorted[same + 1]
    source[same + 1] = owner_sorted[same]
    # Later copies point at the first block that holds the window, so that neighbours agree.
    group = np.concatenate([[0], np.cumsum(joined[1:] != joined[:-1])])
    first = np.flatnonzero(np.concatenate([[True], joined[1:] != joined[:-1]]))
    later = np.ones(len(joined), bool)
    later[first] = False
    source[later] = owner_sorted[first[group[later]]]
    unsorted = np.empty_like(source)
    unsorted[order] = source
    ends = np.cumsum([len(p) for p in parts])
    return pa.table(
        {
            "block": table.column("block"),
            "range": table.column("range"),
            "sources": pa.array([unsorted[e - len(p) : e].tobytes() for e, p in zip(ends, parts)], pa.binary()),
        }
    )


def _parse_block(size: int, n_ranges: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def parse(table: pa.Table, found: pa.Table) -> pa.Table:
        words, starts, hashes = _block_windows(table, size)
        fingerprints, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        source = np.full(len(fingerprints), -1, np.int64)
        bounds = range_bounds(fingerprints, n_ranges)
        for i, sources in zip(found.column("range").to_pylist(), found.column("sources").to_pylist()):
            source[bounds[i] : bounds[i + 1]] = np.frombuffer(sources, np.int64)
        own = table.column("block")[0].as_py() if table.num_rows else 0
        source[(source < 0) & (counts > 1)] = own
        source = source[inverse]
        hit = source >= 0
        starts, source = starts[hit], source[hit]

        lengths = np.array([len(w) for w in words], np.int64)
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        removed = covered(starts, size, int(offsets[-1]))
        document = np.searchsorted(offsets, starts, "right") - 1
        begins = np.ones(len(starts), bool)
        begins[1:] = (np.diff(starts) != 1) | (np.diff(source) != 0) | (np.diff(document) != 0)
        first = np.flatnonzero(begins)
        last = np.append(first[1:], len(starts)) - 1
        per_document = np.searchsorted(document[first], np.arange(len(words) + 1))
        factors = pa.StructArray.from_arrays(
            [
                pa.array(starts[first] - offsets[document[first]], pa.int64()),
                pa.array(starts[last[: len(first)]] - starts[first] + size, pa.int64()),
                pa.array(source[first], pa.int64()),
            ],
            ["start", "length", "block"],
        )
        kept = []
        for own_words, start in zip(words, offsets):
            gone = removed[start : start + len(own_words)]
            kept.append(b" ".join([w for w, g in zip(own_words, gone) if not g] if gone.any() else own_words))
        sums = np.concatenate([[0], np.cumsum(removed)])
        return pa.table(
            {
                "id": table.column("id"),
                "text": pa.array(kept, pa.binary()).cast(pa.string()),
                "n_words": pa.array(lengths, pa.int64()),
                "n_removed": pa.array(sums[offsets[1:]] - sums[offsets[:-1]], pa.int64()),
                "factors": pa.ListArray.from_arrays(pa.array(per_document, pa.int32()), factors),
            }
        )

    return parse
