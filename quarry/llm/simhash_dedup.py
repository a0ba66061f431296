"""Groups of near-duplicate texts by SimHash fingerprints within a few bits of each other.

Two fingerprints that differ in up to three bits meet half-way: flipping a few
bits of each gives a common variant.  Every distinct fingerprint therefore
emits its variants, the variants are shuffled, and fingerprints that share one
are verified by counting the bits in which they differ.

Each flip changes the parity of the number of set bits, which halves the work:
a pair with an odd difference has one even member, and only that one needs to
flip two bits.  Of three differing bits, two always lie in the same half of
the fingerprint, so no other pairs of bits have to be flipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.packed import pack, range_bounds, unpack
from quarry.llm.words import slices, split_words, texts
from quarry.session import cut_lineage

BITS = 64

#: Fingerprints whose variants a task makes at a time, and variants that one task compares.
FINGERPRINTS_AT_ONCE = 4096
VARIANTS_PER_RANGE = 1_500_000

#: Ranges for whose variants there is one task that makes them.
RANGES_PER_TASK = 4


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """``<id_column>, fingerprint, component_id`` for every document.

    The fingerprint is a signed 64-bit integer.  Documents are linked if their
    fingerprints differ in at most ``max_distance`` bits (0 to 3), and the
    component is the smallest id that a document reaches over such links.

    A null or empty text has no words and fingerprint 0, and is linked like any
    other.  A text of fewer words than a shingle is one shingle.  Rows that
    repeat an id each get a row.  A null id never names a component, unless all
    ids of the component are null.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    marked = cut_lineage(rows.mapInArrow(_fingerprint_batches(shingle_words), f"id {id_type}, fingerprint long"))
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("lowest_id"))
    links = connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance))
    links = links.withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(links, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = grouped.groupBy("component").agg(F.min("lowest_id").alias("component_id"))
    components = grouped.join(lowest, "component").select("fingerprint", "component_id")
    return marked.join(components, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def fingerprint(words: list[bytes], shingle_words: int) -> int:
    """The SimHash of the word shingles, each counted as often as it occurs."""
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[s:e], 42) for s, e in zip(starts, ends[min(shingle_words, len(words)) - 1 :].tolist())), ">u8"
    )
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 17):
        counts += np.unpackbits(hashes[i : i + (1 << 17)].view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def _fingerprint_batches(shingle_words: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            marks = [fingerprint(split_words(t.lower()), shingle_words) for t in texts(batch.column("text"))]
            yield pa.record_batch({"id": batch.column("id"), "fingerprint": pa.array(marks, pa.int64())})

    return run


def fingerprint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Edges ``a, b`` that connect all distinct fingerprints within ``max_distance`` bits.

    Not every close pair gets an edge of its own: those that share a variant are
    all linked to the one that is nearest to it, which is enough to connect them.
    """
    even, odd = flip_masks(max_distance)
    variants = fingerprints.count() * (len(even) + len(odd)) // 2
    n_ranges = variants // VARIANTS_PER_RANGE + 1
    # Fingerprints are small and their variants are not, so they are spread by the size of these.
    spread = fingerprints.repartition(n_ranges // RANGES_PER_TASK + 1, "fingerprint")
    sent = spread.mapInArrow(_send_variants(even, odd, n_ranges), "range long, variants binary, flips binary")
    return sent.groupBy("range").applyInArrow(_meet(even, max_distance), "a long, b long").distinct()


def flip_masks(max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Bits to flip in fingerprints with an even and with an odd number of set bits.

    The second is a part of the first.  Fewer flips come first.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be 0 to 3")
    single = [1 << i for i in range(BITS)]
    halves = (range(BITS // 2), range(BITS // 2, BITS))
    double = [1 << i | 1 << j for half in halves for i, j in combinations(half, 2)]
    even = [0] + single * (max_distance >= 1) + double * (max_distance == 3)
    return np.array(even, np.uint64), np.array(single if max_distance else [], np.uint64)


def _send_variants(
    even: np.ndarray, odd: np.ndarray, n_ranges: int
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(batch.column(0).to_numpy().view(np.uint64))
            while sum(map(len, held)) >= FINGERPRINTS_AT_ONCE:
                joined = np.concatenate(held)
                yield joined[:FINGERPRINTS_AT_ONCE]
                held = [joined[FINGERPRINTS_AT_ONCE:]]
        if held and sum(map(len, held)):
            yield np.concatenate(held)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for marks in chunks(batches):
            parity = np.bitwise_count(marks) & 1
            variants = np.concatenate(
                [(marks[parity == 0, None] ^ even).ravel(), (marks[parity == 1, None] ^ odd).ravel()]
            )
            # An odd fingerprint's flips are numbered as in the even table, where they follow the empty one.
            flips = np.concatenate(
                [
                    np.tile(np.arange(len(even), dtype=np.uint16), int((parity == 0).sum())),
                    np.tile(np.arange(1, len(odd) + 1, dtype=np.uint16), int((parity == 1).sum())),
                ]
            )
            order = np.argsort(variants)
            variants, flips = variants[order], flips[order]
            bounds = range_bounds(variants, n_ranges)
            filled = np.flatnonzero(np.diff(bounds))
            yield pa.record_batch(
                {
                    "range": pa.array(filled, pa.int64()),
                    "variants": pa.array([pack(variants[bounds[i] : bounds[i + 1]]) for i in filled], pa.binary()),
                    "flips": pa.array([flips[bounds[i] : bounds[i + 1]].tobytes() for i in filled], pa.binary()),
                }
            )

    return run


def _meet(masks: np.ndarray, max_distance: int) -> Callable[[pa.Table], pa.Table]:
    def meet(table: pa.Table) -> pa.Table:
        variants = np.concatenate([np.zeros(0, np.uint64), *map(unpack, table.column("variants").to_pylist())])
        flips = np.frombuffer(b"".join(table.column("flips").to_pylist()), np.uint16)
        order = np.argsort(variants)
        variants, flips = variants[order], flips[order]
        same = variants[1:] == variants[:-1]
        shared = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        variants, flips = variants[shared], flips[shared]
        if not len(variants):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        first = np.flatnonzero(np.concatenate([[True], variants[1:] != variants[:-1]]))
        nearest = np.repeat(np.minimum.reduceat(flips, first), np.diff(np.append(first, len(variants))))
        a, b = variants ^ masks[nearest], variants ^ masks[flips]
        close = (a != b) & (np.bitwise_count(a ^ b) <= max_distance)
        pairs = np.unique(np.stack([a[close], b[close]], 1).view(np.int64), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return meet
