"""Dot products of many items and clusters, formed block by block.

Joined rater by rater, every rater of ten items brings ten items to each of the
clusters with that rater, and nearly all of these pairs are far apart.  Here the
ratings and canopies of some thousand items, and those of some thousand clusters,
are packed in one row each.  A task multiplies two such blocks and gives back only
pairs with a common canopy, and of these only the nearest if no more are asked for.
So what is shuffled grows with the ratings and not with the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage

# Ratings and ids of a block.
BLOCK_RATINGS = 1 << 21
BLOCK_IDS = 1 << 12

# Products, or words of canopy sets, that a task handles at once.
PRODUCTS = 1 << 22

# Share by which sums in doubles may be off, at most, where they only rule out clusters.
ROUNDING = 1e-9

PACKED = "block int, ids array<string>, weights array<bigint>, canopies binary, users binary, places binary, totals binary"
PRODUCT = "item_id string, cluster_id string, dot bigint"


@dataclass
class Blocks:
    """Packed ``rows``, of which the first ``whole`` blocks hold all ratings of their ids.

    The ids of ``large`` have too many ratings for a block.  Theirs are spread over
    the other blocks by rater, so their products are sums over several blocks.
    """

    rows: DataFrame
    whole: int
    large: DataFrame


def block_of(column: str, blocks: int) -> Column:
    """The block, out of ``blocks``, of an id."""
    return F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")


def hashes_are_unique(users: DataFrame) -> bool:
    """Whether no two ``user_id`` have the same hash, by which blocks know them."""
    users = users.select("user_id").distinct()
    return users.count() == users.select(F.xxhash64("user_id")).distinct().count()


def pack(cells: DataFrame, canopies: DataFrame, n_canopies: int) -> Blocks:
    """Blocks of ``cells``, which holds ``id, user_id, total, weight`` in whole numbers.

    ``canopies`` holds ``id, canopy``, with canopies numbered from 1 to ``n_canopies``.
    """
    sizes = cut_lineage(cells.groupBy("id").agg(F.count(F.lit(1)).alias("n")))
    fits = F.col("n") <= BLOCK_RATINGS
    n_ids, n, n_large = sizes.agg(F.count(F.when(fits, 1)), F.sum(F.when(fits, F.col("n"))), F.sum(F.when(~fits, F.col("n")))).first()
    whole = max(1, -(-(n or 0) // BLOCK_RATINGS), -(-n_ids // BLOCK_IDS))
    parts = -(-(n_large or 0) // BLOCK_RATINGS)
    large = sizes.where(~fits).select("id")
    own, every = block_of("id", whole), F.array(block_of("id", whole))
    if parts:
        marks = F.broadcast(large.withColumn("large", F.lit(True)))
        cells, canopies = cells.join(marks, "id", "left"), canopies.join(marks, "id", "left")
        own = F.when(F.col("large"), whole + block_of("user_id", parts)).otherwise(own)
        every = F.when(F.col("large"), F.sequence(F.lit(whole), F.lit(whole + parts - 1))).otherwise(every)
    cells = cells.select(own.alias("block"), "id", F.xxhash64("user_id").alias("user"), "total", "weight")
    canopies = canopies.select(F.explode(every).alias("block"), "id", "canopy")
    words = n_canopies // 64 + 1

    def one_row(cells: pa.Table, canopies: pa.Table) -> pa.Table:
        return _pack(cells, canopies, words)

    rows = cells.groupBy("block").cogroup(canopies.groupBy("block")).applyInArrow(one_row, PACKED)
    return Blocks(cut_lineage(rows), whole, large)


def _pack(cells: pa.Table, canopies: pa.Table, words: int) -> pa.Table:
    ids = cells["id"].combine_chunks().dictionary_encode()
    places, users = ids.indices.to_numpy(), cells["user"].to_numpy()
    weights = np.zeros(len(ids.dictionary), np.int64)
    weights[places] = cells["weight"].to_numpy()
    sets = np.zeros((len(weights), words * 64), bool)
    members = pa.compute.index_in(canopies["id"], value_set=ids.dictionary)
    known = members.is_valid().to_numpy()
    sets[members.fill_null(0).to_numpy()[known], canopies["canopy"].to_numpy()[known]] = True
    order = np.argsort(users)
    one = 1 if len(cells) else 0
    return pa.table({
        "block": cells["block"][:1].cast(pa.int32()),
        "ids": pa.array([ids.dictionary.to_pylist()][:one], pa.list_(pa.string())),
        "weights": pa.array([weights][:one], pa.list_(pa.int64())),
        "canopies": pa.array([np.packbits(sets, axis=1).tobytes()][:one], pa.binary()),
        "users": pa.array([users[order].tobytes()][:one], pa.binary()),
        "places": pa.array([places[order].astype(np.int32).tobytes()][:one], pa.binary()),
        "totals": pa.array([cells["total"].to_numpy()[order].tobytes()][:one], pa.binary()),
    })


def open_products(items: Blocks, clusters: Blocks, limits: DataFrame | None = None) -> DataFrame:
    """``item_id, cluster_id, dot`` of items and clusters with a common canopy.

    Without ``limits`` these are all such pairs.  ``limits`` holds one number per item,
    ``item_id, limit``, and is sent to every task.  Then only clusters with a common
    rater are given back that may be as near as the limit and the nearest of their block.
    """
    others = clusters.rows.select(*[F.col(c).alias(f"cluster_{c}") for c in clusters.rows.columns])
    rows, multiply = items.rows, _all_open
    if limits is not None:
        near = limits.groupBy(block_of("item_id", items.whole).alias("block")).agg(
            F.collect_list("item_id").alias("limited"), F.collect_list("limit").alias("limits")
        )
        rows, multiply = rows.join(F.broadcast(near), "block", "left"), _nearest
    whole = (F.col("block") < items.whole) & (F.col("cluster_block") < clusters.whole)
    products = rows.where(F.col("block") < items.whole).crossJoin(others.where(F.col("cluster_block") < clusters.whole))
    products = products.mapInArrow(multiply, PRODUCT)
    if items.large.isEmpty() and clusters.large.isEmpty():
        return products
    parts = items.rows.crossJoin(others).where(~whole).mapInArrow(_all_open, PRODUCT)
    return products.unionByName(parts.groupBy("item_id", "cluster_id").agg(F.sum("dot").alias("dot")))


@dataclass
class _Side:
    """One block in a task."""

    ids: pa.Array
    weights: np.ndarray
    canopies: np.ndarray
    ratings: tuple[np.ndarray, ...]

    @staticmethod
    def of(row: dict, prefix: str = "") -> "_Side":
        weights = np.array(row[f"{prefix}weights"])
        kinds = (("users", np.int64), ("places", np.int32), ("totals", np.int64))
        return _Side(
            pa.array(row[f"{prefix}ids"], pa.string()),
            weights,
            np.frombuffer(row[f"{prefix}canopies"], np.uint64).reshape(len(weights), -1),
            (weights, *(np.frombuffer(row[prefix + name], kind) for name, kind in kinds)),
        )


def dot_products(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...]) -> np.ndarray:
    """The dot products of all ids of two blocks, given as weights, sorted users, places of ids and totals."""
    (a_weights, a_users, a_places, a_totals), (b_weights, b_users, b_places, b_totals) = a, b
    first = np.searchsorted(a_users, b_users)
    n = np.searchsorted(a_users, b_users, "right") - first
    met = np.flatnonzero(n)
    first, n = first[met], n[met]
    ends = np.cumsum(n)
    dots = np.zeros(len(a_weights) * len(b_weights), np.int64)
    start = 0
    while start < len(n):
        done = ends[start] - n[start]
        stop = max(start + 1, int(np.searchsorted(ends, done + PRODUCTS, "right")))
        k = n[start:stop]
        at = np.arange(k.sum()) + np.repeat(first[start:stop] - (ends[start:stop] - k - done), k)
        other = np.repeat(met[start:stop], k)
        np.add.at(dots, a_places[at].astype(np.int64) * len(b_weights) + b_places[other], a_totals[at] * b_totals[other])
        start = stop
    return dots.reshape(len(a_weights), len(b_weights))


def _sides(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Side, _Side, dict]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns)}
            yield _Side.of(row), _Side.of(row, "cluster_"), row


def _with_common_canopy(items: _Side, clusters: _Side, pairs: np.ndarray) -> Iterator[np.ndarray]:
    """Those of ``pairs``, places in the table of all products, that share a canopy."""
    step = max(1, PRODUCTS // items.canopies.shape[1])
    for start in range(0, len(pairs), step):
        some = pairs[start : start + step]
        item, cluster = np.divmod(some, len(clusters.weights))
        yield some[(items.canopies[item] & clusters.canopies[cluster]).any(axis=1)]


def _rows(items: _Side, clusters: _Side, dots: np.ndarray, pairs: np.ndarray) -> pa.RecordBatch:
    item, cluster = np.divmod(pairs, len(clusters.weights))
    columns = [items.ids.take(pa.array(item)), clusters.ids.take(pa.array(cluster)), pa.array(dots.ravel()[pairs])]
    return pa.RecordBatch.from_arrays(columns, ["item_id", "cluster_id", "dot"])


def _all_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for items, clusters, _ in _sides(batches):
        dots = dot_products(items.ratings, clusters.ratings)
        for pairs in _with_common_canopy(items, clusters, np.arange(dots.size)):
            yield _rows(items, clusters, dots, pairs)


def _nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for items, clusters, row in _sides(batches):
        dots = dot_products(items.ratings, clusters.ratings)
        limit_of = dict(zip(row["limited"] or (), row["limits"] or ()))
        limits = np.array([limit_of.get(x, -np.inf) for x in row["ids"]])[:, None]
        _, _, places, totals = clusters.ratings
        norms = np.bincount(places, totals.astype(float) ** 2, len(clusters.weights)) / clusters.weights.astype(float) ** 2
        shares = 2.0 * dots / clusters.weights / items.weights[:, None]
        least, most = (norms - shares + sign * ROUNDING * (norms + shares) for sign in (-1, 1))
        near = np.flatnonzero((dots > 0) & (least <= limits + ROUNDING * np.maximum(limits, 0)))
        pairs = np.concatenate([near[:0], *_with_common_canopy(items, clusters, near)])
        item = pairs // len(clusters.weights)
        best = np.full(len(items.weights), np.inf)
        np.minimum.at(best, item, most.ravel()[pairs])
        yield _rows(items, clusters, dots, pairs[least.ravel()[pairs] <= best[item]])
