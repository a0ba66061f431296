"""Canopy clustering of items by their shared raters.

Two items are *weakly* associated when at least ``weak`` (2) users rated both,
and *strongly* when at least ``strong`` (8) did.  Canopy centres are chosen
greedily in ascending item id order: an item becomes a centre unless it is
strongly associated with an earlier centre.  Every item then joins the canopy
of each centre it is weakly associated with, so canopies overlap.

The greedy pass is sequential by definition.  It goes through ranges of item ids,
so that most items are covered by a centre before they are compared with each
other.  Within a range its result is the lexicographically first maximal independent set of the "strong" graph, which
is computed here in parallel rounds:

1. every undecided item with no smaller undecided strong neighbour becomes a
   centre (an anti join);
2. the new centres and their strong neighbours leave the undecided set.

Each round works only on the shrinking set of strong edges among undecided
items, and both sides are checkpointed, so the plan never grows with the
number of rounds.  The number of rounds is the longest chain of items each
blocked by a smaller one.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ratings import STRONG, WEAK, item_users, often_rated_together, strong_pairs
from quarry.session import cut_lineage, with_positions

# Items in the first range of ids among which centres are chosen.
FIRST_RANGE = 256

# Blocks of the two-level centre choice.
DEFAULT_BLOCKS = 8


def rated_items(clean: DataFrame) -> DataFrame:
    """Every item with at least one rating: ``item_id``."""
    return clean.select("item_id").distinct()


def greedy_independent_set(
    items: DataFrame, edges: DataFrame, group: str | None = None
) -> DataFrame:
    """The lexicographically first maximal independent set: ``item_id`` (plus ``group``).

    ``items`` holds ``item_id`` (and ``group`` when given); ``edges`` holds
    ``item_a < item_b`` pairs (with their ``group``), and only edges within one
    group count.  Items are taken in ascending id order within each group.
    """
    keys = [group] if group else []
    undecided = cut_lineage(items.select(*keys, "item_id").distinct())
    live = cut_lineage(edges.select(*keys, "item_a", "item_b").distinct())
    chosen: list[DataFrame] = []
    # Every round decides at least the smallest undecided item.
    while not live.isEmpty():
        # An item may have many smaller neighbours; distinct pre-aggregates them.
        blocked = live.select(*keys, F.col("item_b").alias("item_id")).distinct()
        # Centres stay a lazy plan over this round's written tables.
        centres = undecided.join(blocked, keys + ["item_id"], "left_anti")
        chosen.append(centres)
        # A new centre has no smaller undecided neighbour, so its neighbours
        # are the larger ends of its edges.
        covered = live.join(
            centres.select(*keys, F.col("item_id").alias("item_a")), keys + ["item_a"], "left_semi"
        ).select(*keys, F.col("item_b").alias("item_id")).distinct()
        gone = centres.unionByName(covered)
        g = gone.select(*keys, F.col("item_id").alias("g"))
        next_live = live.join(g.withColumnRenamed("g", "item_a"), keys + ["item_a"], "left_anti")
        next_live = next_live.join(g.withColumnRenamed("g", "item_b"), keys + ["item_b"], "left_anti")
        undecided = cut_lineage(undecided.join(gone, keys + ["item_id"], "left_anti"))
        live = cut_lineage(next_live)
    # No strong edge is left among undecided items: all are centres.
    result = undecided
    for c in chosen:
        result = result.unionByName(c)
    return result


def canopy_centers(clean: DataFrame, strong: int = STRONG, first_range: int = FIRST_RANGE) -> DataFrame:
    """Canopy centres chosen greedily in item id order: ``item_id``.

    Items are taken in ranges of ids, each four times as long as the one before.
    Items strongly associated with a centre of an earlier range are gone by
    then, so pairs are only counted within what is left of a range and between
    its centres and later items.  Items with too few raters for a strong
    association are all centres.
    """
    cells = item_users(clean)
    raters = cells.groupBy("item_id").agg(F.count(F.lit(1)).alias("k"))
    lone = raters.where(F.col("k") < strong).select("item_id")
    places = with_positions(raters.where(F.col("k") >= strong).select("item_id"), "item_id")
    left = cut_lineage(cells.join(places, "item_id"))
    centres, end = [lone], first_range
    while (last := left.agg(F.max("position")).first()[0]) is not None:
        part = left.where(F.col("position") <= end)
        pairs = strong_pairs(part, strong)
        chosen = cut_lineage(greedy_independent_set(part.select("item_id"), pairs))
        centres.append(chosen)
        if end >= last:
            break
        later = left.where(F.col("position") > end)
        by_centre = often_rated_together(item_users(later), item_users(part.join(chosen, "item_id", "left_semi")), strong)
        # Written first, this short list is sent to the ratings and not joined by a shuffle of them.
        covered = cut_lineage(by_centre.select(F.col("item_a").alias("item_id")).distinct())
        left, end = cut_lineage(later.join(covered, "item_id", "left_anti")), end * 4
    return reduce(DataFrame.unionByName, centres)


def canopy_centers_two_level(
    clean: DataFrame,
    strong: int = STRONG,
    n_blocks: int = DEFAULT_BLOCKS,
) -> DataFrame:
    """Centres chosen greedily within blocks of items, then among the block winners.

    Items are spread over ``n_blocks`` blocks by a hash of their id.  Inside a
    block only strong pairs within the block count; the survivors then go
    through the global greedy rule.  The result has no strong pair, but may
    differ from ``canopy_centers``: an item dropped locally by a centre that
    later loses globally is not reconsidered.
    """
    block = F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)).cast("int")
    items = rated_items(clean).withColumn("block", block)
    pairs = strong_pairs(clean, strong).persist(StorageLevel.MEMORY_AND_DISK)
    ba = items.select(F.col("item_id").alias("item_a"), F.col("block").alias("ba"))
    bb = items.select(F.col("item_id").alias("item_b"), F.col("block").alias("bb"))
    within = (
        pairs.join(ba, "item_a").join(bb, "item_b")
        .where(F.col("ba") == F.col("bb"))
        .select(F.col("ba").alias("block"), "item_a", "item_b")
    )
    local = greedy_independent_set(items, within, group="block").select("item_id")
    la = local.select(F.col("item_id").alias("item_a"))
    lb = local.select(F.col("item_id").alias("item_b"))
    among = pairs.join(la, "item_a", "left_semi").join(lb, "item_b", "left_semi")
    result = greedy_independent_set(local, among)
    pairs.unpersist()
    return result


def canopy_membership(clean: DataFrame, centres: DataFrame, weak: int = WEAK) -> DataFrame:
    """Every ``(item_id, canopy_id)`` with the centre weakly associated with the item.

    A centre with at least ``weak`` raters is in its own canopy.  Only the
    centres are joined against all items, never all item pairs.
    """
    cells = item_users(clean)
    return membership_of(cells, cells.join(centres.select("item_id"), "item_id", "left_semi"), weak)


def membership_of(cells: DataFrame, centre_cells: DataFrame, weak: int = WEAK) -> DataFrame:
    """``canopy_membership`` from the ``item_id, user_id`` of the items and those of the centres."""
    return often_rated_together(cells, centre_cells, weak).select(
        F.col("item_a").alias("item_id"), F.col("item_b").alias("canopy_id")
    )


def canopy_lists(items: DataFrame, membership: DataFrame) -> DataFrame:
    """Sorted canopy ids per item, empty when it has none: ``item_id, canopies``.

    The list of an item holds at most one entry per centre, so its size is
    bounded by the number of canopies, not by the data.
    """
    lists = membership.groupBy("item_id").agg(F.sort_array(F.collect_list("canopy_id")).alias("c"))
    return items.select("item_id").join(lists, "item_id", "left").select(
        "item_id", F.coalesce("c", F.array().cast("array<string>")).alias("canopies")
    )


def center_lists(centres: DataFrame, membership: DataFrame) -> DataFrame:
    """Each centre's seed canopies, the centres weakly associated with it:
    ``center_id, canopies`` (symmetric)."""
    among = membership.join(centres.select("item_id"), "item_id", "left_semi")
    return canopy_lists(centres, among).select(F.col("item_id").alias("center_id"), "canopies")


def canopy_clustering(clean: DataFrame, centres: DataFrame, membership: DataFrame) -> DataFrame:
    """Every rated item with its centre flag and sorted canopies:
    ``item_id, is_center, canopies``."""
    flagged = rated_items(clean).join(
        centres.select("item_id", F.lit(True).alias("c")), "item_id", "left"
    ).select("item_id", F.coalesce("c", F.lit(False)).alias("is_center"))
    return flagged.join(canopy_lists(flagged, membership), "item_id").select(
        "item_id", "is_center", "canopies"
    )


def canopy_sizes(centres: DataFrame, membership: DataFrame) -> DataFrame:
    """Members of every canopy, and those in no other canopy:
    ``canopy_id, n_members, n_exclusive``."""
    per_item = membership.groupBy("item_id").agg(F.count(F.lit(1)).alias("k"))
    tagged = membership.join(per_item, "item_id")
    counts = tagged.groupBy("canopy_id").agg(
        F.count(F.lit(1)).alias("n_members"),
        F.count(F.when(F.col("k") == 1, 1)).alias("n_exclusive"),
    )
    return centres.select(F.col("item_id").alias("canopy_id")).join(counts, "canopy_id", "left").select(
        "canopy_id",
        F.coalesce("n_members", F.lit(0)).cast("bigint").alias("n_members"),
        F.coalesce("n_exclusive", F.lit(0)).cast("bigint").alias("n_exclusive"),
    )
