"""Common users of many pairs of items, counted block by block.

Joined user by user, someone who rated a thousand items brings a million pairs, and
nearly all of these have too few users in common to matter.  Here the users of some
thousand items are packed in one row.  A task counts the common users of all pairs of
two such blocks and gives back only the pairs that have enough.  So what is shuffled
grows with the ratings and not with the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.blocks import BLOCK_IDS, BLOCK_RATINGS, PRODUCTS, ROUNDING, block_of, dot_products
from quarry.session import cut_lineage

PACKED = "block int, ids array<string>, users binary, places binary"
COUNTED = "item_a string, item_b string, n bigint"


@dataclass
class Packed:
    """Packed ``rows``, of which the first ``whole`` blocks hold all users of their items.

    Items with too many users for a block are spread over the ``parts`` blocks after
    these by user, so their counts are sums over several blocks.
    """

    rows: DataFrame
    whole: int
    parts: int


def pack(cells: DataFrame, block_ratings: int = BLOCK_RATINGS) -> Packed:
    """Blocks of ``cells``, which holds ``item_id, user_id`` with each pair once."""
    cells = cells.where(F.col("user_id").isNotNull())
    sizes = cut_lineage(cells.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")))
    fits = F.col("n") <= block_ratings
    n_ids, n, n_large = sizes.agg(F.count(F.when(fits, 1)), F.sum(F.when(fits, F.col("n"))), F.sum(F.when(~fits, F.col("n")))).first()
    whole = max(1, -(-(n or 0) // block_ratings), -(-n_ids // BLOCK_IDS))
    parts = -(-(n_large or 0) // block_ratings)
    block = block_of("item_id", whole)
    if parts:
        # Each of these items has more ratings than a block, so there are few of them.
        large = F.broadcast(sizes.where(~fits).select("item_id", F.lit(True).alias("large")))
        cells = cells.join(large, "item_id", "left")
        block = F.when(F.col("large"), whole + block_of("user_id", parts)).otherwise(block)
    cells = cells.select(block.alias("block"), "item_id", F.xxhash64("user_id").alias("user"))
    return Packed(cut_lineage(cells.groupBy("block").applyInArrow(_one_row, PACKED)), whole, parts)


def _one_row(cells: pa.Table) -> pa.Table:
    ids = cells["item_id"].combine_chunks().dictionary_encode()
    users = cells["user"].to_numpy()
    order = np.argsort(users)
    return pa.table({
        "block": cells["block"][:1].cast(pa.int32()),
        "ids": pa.array([ids.dictionary.to_pylist()], pa.list_(pa.string())),
        "users": pa.array([users[order].tobytes()], pa.binary()),
        "places": pa.array([ids.indices.to_numpy()[order].astype(np.int32).tobytes()], pa.binary()),
    })


def common_users(left: Packed, right: Packed, at_least: int = 1, least_share: float = 0.0) -> DataFrame:
    """``item_a, item_b, n`` of the pairs with ``at_least`` or more common users.

    If ``right`` is ``left``, each pair of two items is counted once, with
    ``item_a < item_b``.  Pairs that have less than ``least_share`` of all their users
    in common may be left out as well.
    """
    same = right is left
    others = right.rows.select(*[F.col(c).alias(f"other_{c}") for c in right.rows.columns])
    pairs = left.rows.crossJoin(others)
    pairs = pairs.where(F.col("block") <= F.col("other_block")) if same else pairs

    def counted(pairs: DataFrame, at_least: int, least_share: float) -> DataFrame:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _count(batches, same, at_least, least_share)

        found = pairs.mapInArrow(count, COUNTED)
        return found.select(F.least("item_a", "item_b").alias("item_a"), F.greatest("item_a", "item_b").alias("item_b"), "n") if same else found

    whole = (F.col("block") < left.whole) & (F.col("other_block") < right.whole)
    found = counted(pairs.where(whole), at_least, least_share)
    if not left.parts and not right.parts:
        return found
    sums = counted(pairs.where(~whole), 1, 0.0).groupBy("item_a", "item_b").agg(F.sum("n").alias("n"))
    return found.unionByName(sums.where(F.col("n") >= at_least))


def _side(row: dict, prefix: str = "") -> tuple[pa.Array, tuple[np.ndarray, ...]]:
    ids = pa.array(row[f"{prefix}ids"], pa.string())
    users, places = np.frombuffer(row[f"{prefix}users"], np.int64), np.frombuffer(row[f"{prefix}places"], np.int32)
    return ids, (np.ones(len(ids), np.int64), users, places, np.ones(len(users), np.int64))


def _count(batches: Iterator[pa.RecordBatch], same: bool, at_least: int, least_share: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns)}
            (a_ids, a), (b_ids, b) = _side(row), _side(row, "other_")
            counts = dot_products(a, b)
            enough = counts >= at_least
            if least_share:
                users = np.bincount(a[2], minlength=len(a_ids))[:, None] + np.bincount(b[2], minlength=len(b_ids))
                enough &= counts * (1 + least_share) >= users * least_share * (1 - ROUNDING)
            if same and row["block"] == row["other_block"]:
                enough = np.triu(enough, 1)
            found = np.flatnonzero(enough)
            for start in range(0, len(found), PRODUCTS):
                some = found[start : start + PRODUCTS]
                at_a, at_b = np.divmod(some, len(b_ids))
                columns = [a_ids.take(pa.array(at_a)), b_ids.take(pa.array(at_b)), pa.array(counts.ravel()[some])]
                yield pa.RecordBatch.from_arrays(columns, ["item_a", "item_b", "n"])
