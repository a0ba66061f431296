"""Rating-file parsing, cleaning, per-item and per-user summaries.

The input is one row per line of a per-movie rating file
(``file_name, line_no, text, file_modified``; see ``quarry.sources.tables``).
Each line is classified once by ``parsed_lines``; every other operator works
from that table, so a corpus is parsed in a single narrow stage.

Everything here is a group-by with map-side partial aggregation or a join on
hashed keys.  The only per-group state is a fixed-size aggregate buffer, so a
blockbuster file holding a large share of all lines is pre-aggregated in every
task before the shuffle instead of being gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.ratings import HEADER_PATTERN, item_id, parse_date, parsed, rejection_reason
from quarry.operators import overlap
from quarry.session import cut_lineage
from quarry.sources.snapshots import Snapshots

# Association thresholds: items sharing this many raters are weakly/strongly associated.
WEAK = 2
STRONG = 8

# Pairs a single task may emit for one rater before that rater's items are
# split into buckets (see ``co_rating_counts``).
PAIR_BUDGET = 1 << 22

# Pairs formed by all raters together from which on common raters are counted in
# blocks.  With fewer, joining the items of each rater is faster.
BLOCKED_PAIRS = 1 << 26


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every line with the fields of its rating, NULL unless the line is valid:
    the input columns plus ``item_id, user_id, rating, date_text, valid``."""
    p = parsed(F.col("file_name"), F.col("text"))
    return lines.select(*lines.columns, p.alias("p")).select(
        *lines.columns, "p.*", F.col("p").isNotNull().alias("valid")
    )


def parse_ratings(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Valid rating lines: ``file_name, line_no, item_id, user_id, rating``.

    Other lines are dropped, or with ``strict`` make the call raise.
    """
    if strict and not parsed_lines(lines).where(~F.col("valid")).isEmpty():
        raise ValueError("the rating files hold lines that yield no rating")
    return parsed_lines(lines).where("valid").select(
        "file_name", "line_no", "item_id", "user_id", "rating"
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that yield no rating, with the first reason that applies:
    ``file_name, line_no, text, reason``."""
    reason = rejection_reason(F.col("file_name"), F.col("text"))
    return lines.select("file_name", "line_no", "text", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def clean_ratings(parsed_ratings: DataFrame) -> DataFrame:
    """One rating per ``(item_id, user_id)``: the highest of its valid lines.

    Columns ``item_id, user_id, rating, n_lines``.
    """
    return parsed_ratings.groupBy("item_id", "user_id").agg(
        F.max("rating").alias("rating"), F.count(F.lit(1)).alias("n_lines")
    )


def item_vectors(clean: DataFrame) -> DataFrame:
    """One sparse vector per item: ``item_id, ratings map<user, rating>, weight, n_users``.

    The map form is for interchange and storage; the clustering operators keep
    vectors in long form (one row per cell) so that no row grows with the
    number of raters.
    """
    return clean.groupBy("item_id").agg(
        F.map_from_entries(F.collect_list(F.struct("user_id", "rating"))).alias("ratings"),
        F.lit(1).cast("bigint").alias("weight"),
        F.count(F.lit(1)).alias("n_users"),
    )


def movie_rating_stats(parsed_ratings: DataFrame) -> DataFrame:
    """Per item: raters, mean, min and max of their ratings, and valid lines."""
    per_cell = clean_ratings(parsed_ratings)
    return per_cell.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.sum("n_lines").alias("n_lines"),
    )


def user_activity(clean: DataFrame) -> DataFrame:
    """Per rater: distinct items rated and the mean of those ratings."""
    return clean.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.avg("rating").alias("mean_rating")
    )


def ratings_by_month(lines: DataFrame) -> DataFrame:
    """Valid lines per calendar month of their date: ``month, n_lines, n_items, mean_rating``."""
    dated = (
        parsed_lines(lines)
        .where("valid")
        .select("item_id", "rating", parse_date(F.col("date_text")).alias("day"))
        .where(F.col("day").isNotNull())
    )
    return dated.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("item_id").alias("n_items"),
        F.avg("rating").alias("mean_rating"),
    )


def _line_order() -> Column:
    # Which of two valid lines of one (item, user) is later: files by
    # modification time then name, lines within a file by number.
    return F.struct("file_modified", "file_name", "line_no")


def current_line_candidates(lines: DataFrame) -> DataFrame:
    """Valid lines with their order key and date: ``item_id, user_id, file_name,
    line_no, file_modified, rating, rated_on``."""
    return parsed_lines(lines).where("valid").select(
        "item_id", "user_id", "file_name", "line_no", "file_modified", "rating",
        parse_date(F.col("date_text")).alias("rated_on"),
    )


def current_ratings(valid: DataFrame) -> DataFrame:
    """Each pair's current rating, the one on its latest valid line.

    ``valid`` is ``current_line_candidates``.  Columns ``item_id, user_id,
    rating, rated_on, n_lines`` plus ``last`` (the order key of the current
    line), which a merge compares against.
    """
    return valid.groupBy("item_id", "user_id").agg(
        F.max_by(F.struct("rating", "rated_on"), _line_order()).alias("cur"),
        F.max(_line_order()).alias("last"),
        F.count(F.lit(1)).alias("n_lines"),
    ).select("item_id", "user_id", "cur.rating", "cur.rated_on", "n_lines", "last")


def merge_current_ratings(table: DataFrame, new_lines: DataFrame) -> DataFrame:
    """The current-rating table after merging lines not seen before.

    ``table`` has the columns of ``current_ratings``; ``new_lines`` are
    ``current_line_candidates`` rows that were not merged earlier (callers
    drop lines already recorded, so merging the same input twice changes
    nothing).  A key's line count grows by its new lines, and its current
    rating moves to a new line only if that line is later.
    """
    delta = current_ratings(new_lines)
    cols = ["rating", "rated_on", "n_lines", "last"]
    old = table.select("item_id", "user_id", *[F.col(c).alias(f"o_{c}") for c in cols])
    new = delta.select("item_id", "user_id", *[F.col(c).alias(f"n_{c}") for c in cols])
    j = old.join(new, ["item_id", "user_id"], "full_outer")
    take_new = F.col("o_last").isNull() | (
        F.col("n_last").isNotNull() & (F.col("n_last") > F.col("o_last"))
    )

    def pick(c: str) -> Column:
        return F.when(take_new, F.col(f"n_{c}")).otherwise(F.col(f"o_{c}"))

    return j.select(
        "item_id", "user_id",
        pick("rating").alias("rating"),
        pick("rated_on").alias("rated_on"),
        (F.coalesce("o_n_lines", F.lit(0)) + F.coalesce("n_n_lines", F.lit(0))).alias("n_lines"),
        pick("last").alias("last"),
    )


def rating_file_report(lines: DataFrame) -> DataFrame:
    """Per rating file: id, lines, valid, header and rejected lines, raters, dates."""
    p = parsed_lines(lines).select(
        "file_name", "item_id", "valid", "user_id",
        F.col("text").rlike(HEADER_PATTERN).alias("is_header"),
        F.when(F.col("valid"), parse_date(F.col("date_text"))).alias("day"),
    )
    return p.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("valid"), 1)).alias("n_valid"),
        F.count(F.when(F.col("is_header"), 1)).alias("n_header"),
        F.count_distinct("user_id").alias("n_users"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    ).select(
        "file_name",
        item_id(F.col("file_name")).alias("item_id"),
        "n_lines", "n_valid", "n_header",
        (F.col("n_lines") - F.col("n_valid") - F.col("n_header")).alias("n_rejected"),
        "n_users", "first_date", "last_date",
    )


def rating_duplicates(parsed_ratings: DataFrame) -> DataFrame:
    """Pairs rated on two or more valid lines, with their distinct values."""
    return (
        parsed_ratings.groupBy("item_id", "user_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("rating").alias("n_values"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .where(F.col("n_lines") >= 2)
    )


def approx_movie_raters(parsed_ratings: DataFrame) -> DataFrame:
    """Distinct raters per item: ``item_id, n_users_est``.

    The counts are exact.  A sketch would be off by more than a few percent for
    movies with few raters, and larger than the raters themselves.  Pairs are
    made distinct first, so a blockbuster's raters are never gathered in one place.
    """
    pairs = parsed_ratings.select("item_id", "user_id").distinct()
    return pairs.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_users_est"))


# ---------------------------------------------------------------------------
# Co-rating counts


def co_rating_counts(
    left: DataFrame, right: DataFrame, ordered: bool = False, budget: int = PAIR_BUDGET
) -> DataFrame:
    """Users shared by every item of ``left`` and every item of ``right``.

    Both inputs are ``(item_id, user_id)`` with each pair at most once.
    Returns ``item_a, item_b, n`` for every pair sharing at least one user
    (``item_a < item_b`` when ``ordered``, for a self join).

    The pairs of one rater form a product of that rater's left and right
    items.  A rater whose product exceeds ``budget`` has its left items
    spread over several buckets by hash, with its right items copied to each
    bucket, so every task emits at most about ``budget`` pairs for one rater
    however many items that rater rated.  Each pair still meets exactly once.
    """
    l_n = left.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_l"))
    if right is left:
        sizes = l_n.withColumn("n_r", F.col("n_l"))
    else:
        r_n = right.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_r"))
        sizes = l_n.join(r_n, "user_id")
    # Only raters whose pair product exceeds the budget are split.
    buckets = sizes.select(
        "user_id",
        F.least(F.col("n_l"), F.ceil(F.col("n_l") * F.col("n_r") / F.lit(budget))).cast("int").alias("nb"),
    ).where(F.col("nb") > 1)
    nb = F.coalesce(F.col("nb"), F.lit(1))
    a = left.join(buckets, "user_id", "left").select(
        F.col("item_id").alias("item_a"), "user_id",
        F.pmod(F.xxhash64("item_id"), nb).cast("int").alias("salt"),
    )
    b = right.join(buckets, "user_id", "left").select(
        F.col("item_id").alias("item_b"), "user_id",
        F.explode(F.sequence(F.lit(0), nb - 1)).alias("salt"),
    )
    cond = ["user_id", "salt"]
    pairs = a.join(b, cond)
    pairs = pairs.where(F.col("item_a") < F.col("item_b")) if ordered else pairs
    return pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("n"))


def often_rated_together(
    left: DataFrame, right: DataFrame, at_least: int, least_share: float = 0.0, blocked_pairs: int = BLOCKED_PAIRS
) -> DataFrame:
    """``item_a, item_b, n`` of the pairs with ``at_least`` or more common raters.

    Both inputs are ``(item_id, user_id)`` with each pair at most once, and are read
    several times.  If ``right`` is ``left``, each pair of two items comes once, with
    ``item_a < item_b``.  Pairs that have less than ``least_share`` of all their raters
    in common may be left out as well.
    """
    same = right is left
    if not same:
        # Other raters form no pairs.  Written first, a small right side is sent to every task.
        right = cut_lineage(right)
        left = cut_lineage(left.join(right.select("user_id").distinct(), "user_id", "left_semi"))
    sides = left.select("user_id", F.lit(1).alias("l"), F.lit(int(same)).alias("r"))
    if not same:
        sides = sides.unionByName(right.select("user_id", F.lit(0).alias("l"), F.lit(1).alias("r")))
    raters = sides.groupBy("user_id").agg((F.sum("l") * F.sum("r")).alias("pairs"))
    # Blocks know raters by their hash, so no two may have the same.
    hashes = raters.groupBy(F.xxhash64("user_id")).agg(F.count(F.lit(1)).alias("n"), F.sum("pairs").alias("pairs"))
    most, pairs = hashes.agg(F.max("n"), F.sum("pairs")).first()
    if most == 1 and pairs >= blocked_pairs:
        packed = overlap.pack(left)
        return overlap.common_users(packed, packed if same else overlap.pack(right), at_least, least_share)
    return co_rating_counts(left, right, ordered=same).where(F.col("n") >= at_least)


def item_users(clean: DataFrame) -> DataFrame:
    """The ``(item_id, user_id)`` cells of the clean ratings."""
    return clean.select("item_id", "user_id")


def item_associations(clean: DataFrame, weak: int = WEAK, strong: int = STRONG) -> DataFrame:
    """Item pairs with ``weak`` or more common raters: ``item_a, item_b, n, is_strong``."""
    cells = cut_lineage(item_users(clean))
    return often_rated_together(cells, cells, weak).withColumn("is_strong", F.col("n") >= strong)


def strong_pairs(clean: DataFrame, strong: int = STRONG) -> DataFrame:
    """Ordered item pairs with ``strong`` or more common raters: ``item_a, item_b, n``.

    An item with fewer than ``strong`` raters has no strong partner, so such
    items are dropped before pairs are counted.
    """
    cells = item_users(clean)
    big = cells.groupBy("item_id").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= strong)
    cells = cut_lineage(cells.join(big.select("item_id"), "item_id", "left_semi"))
    return often_rated_together(cells, cells, strong)


# Pairs kept by the similarity search: every pair at or above this Jaccard
# value, none below it.  It lies between the recall and precision thresholds
# of the search's purpose (0.6 and 0.4).
JACCARD_CUT = 0.5


def similar_items(clean: DataFrame, threshold: float = JACCARD_CUT) -> DataFrame:
    """Item pairs whose rater sets have Jaccard similarity ``threshold`` or more.

    Columns ``item_a, item_b, jaccard`` with the exact similarity.  Two items
    can reach ``threshold`` only if the smaller rater set has at least
    ``threshold`` times the size of the larger, and each item needs two
    raters; the co-rating counts then give the exact intersection.
    """
    cells = cut_lineage(item_users(clean))
    sizes = cut_lineage(cells.groupBy("item_id").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= 2))
    cells = cells.join(sizes.select("item_id"), "item_id", "left_semi")
    pairs = often_rated_together(cells, cells, 1, threshold)
    sa = sizes.select(F.col("item_id").alias("item_a"), F.col("k").alias("ka"))
    sb = sizes.select(F.col("item_id").alias("item_b"), F.col("k").alias("kb"))
    j = pairs.join(sa, "item_a").join(sb, "item_b")
    jac = F.col("n") / (F.col("ka") + F.col("kb") - F.col("n"))
    return j.select("item_a", "item_b", jac.alias("jaccard")).where(F.col("jaccard") >= threshold)


class CurrentRatingsTable:
    """A current-rating table kept in ``folder`` and merged into batch by batch.

    Each version holds the table and a ledger of the ``(file_name,
    line_no)`` lines merged so far; lines already in the ledger are skipped,
    so applying the same input twice leaves the table unchanged, and inputs
    may arrive in any order or split.  Versions are numbered snapshots, so an
    interrupted merge leaves the previous version intact.
    """

    def __init__(self, spark, folder: str):
        self.spark = spark
        self.table = Snapshots(spark, f"{folder}/current")
        self.ledger = Snapshots(spark, f"{folder}/ledger")

    def _version(self) -> int:
        steps = set(self.table.complete_steps()) & set(self.ledger.complete_steps())
        return max(steps) if steps else 0

    def current(self) -> DataFrame:
        """The table: ``item_id, user_id, rating, rated_on, n_lines``."""
        v = self._version()
        if v == 0:
            return self.spark.createDataFrame(
                [], "item_id string, user_id string, rating double, rated_on date, n_lines bigint"
            )
        return self.table.read(v).drop("last")

    def merge(self, lines: DataFrame) -> DataFrame:
        """Merge rating lines (``file_name, line_no, text, file_modified``)."""
        v = self._version()
        candidates = current_line_candidates(lines.dropDuplicates(["file_name", "line_no"]))
        if v:
            seen = self.ledger.read(v)
            new_lines = candidates.join(seen, ["file_name", "line_no"], "left_anti")
            merged = merge_current_ratings(self.table.read(v), new_lines)
            ledger = seen.unionByName(new_lines.select("file_name", "line_no"))
        else:
            merged = current_ratings(candidates)
            ledger = candidates.select("file_name", "line_no")
        self.ledger.write(ledger, v + 1)
        self.table.write(merged, v + 1)
        return self.current()
