"""Training mixtures of several sources, by temperature.

Raising every source's share of the corpus to a power below one makes the
mixture more even than the corpus, at the price of repeating small sources.  The
power is found by bisection, so that the mixture is as even as the entropy and
the number of passes allow.  Each pass over a source is a permutation of its own,
and a last, partial pass ends where the source's budget of words is spent.
"""

from __future__ import annotations

import math
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from pyspark.sql.window import Window

from quarry.llm.words import split_words, texts
from quarry.session import cut_lineage

#: Parts of a permutation whose words are summed before the end of a partial pass is looked for in one of them.
PARTS = 1 << 16

#: Powers whose mixtures are measured in one pass over the sources.
POWERS = 32


def mix_sources(
    docs: DataFrame,
    text_column: str = "text",
    source_column: str = "source",
    target_evenness: float = 0.95,
    max_passes: float = 4.0,
    word_budget: int | None = None,
    block_words: int = 1_000_000,
    seed: int = 0,
) -> DataFrame:
    """The rows of a mixture: all columns of ``docs``, and ``mix_weight, mix_words, mix_pass, mix_block, mix_order``.

    ``target_evenness`` is the entropy of the sources' weights as a part of the
    largest possible one, and ``max_passes`` limits how often any source is
    repeated for every pass over the least repeated one.  A corpus that is more
    even than that keeps its own shares.  By default every row is used at least
    once; a ``word_budget`` makes the mixture larger or smaller.

    Sorting by ``mix_block, mix_order`` gives the order for training, in which
    every block of about ``block_words`` words holds each source by its weight.

    A null source is a source of its own.  Texts that are null or empty take part
    and cost nothing.  Equal rows take part together.  Columns of ``docs`` that
    have the name of a new column are replaced.
    """
    new = ["mix_weight", "mix_words", "mix_pass", "mix_block", "mix_order"]
    docs = docs.drop(*new)
    hashable = [F.col(f"`{name}`") for name, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    key = F.xxhash64(F.lit(seed), *hashable)
    source = F.struct(F.col(source_column).cast("string").alias("name"))
    counted = docs.select(F.struct("*").alias("doc"), source.alias("source"), key.alias("key"))
    counted = counted.withColumn("words", count_words(F.col("doc")[text_column].cast("string")))
    narrow = cut_lineage(counted.select("source", "key", "words"))
    plan = plan_passes(narrow, target_evenness, max_passes, word_budget)
    plan = cut_lineage(plan.join(_partial_ends(narrow, plan, seed), "source", "left"))

    blocks = F.ceil(F.col("total") / block_words)
    mixed = (
        counted.join(plan, "source")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("full"))))
        .withColumn("turn", _turn(F.col("key"), F.col("pass"), seed))
        .where("pass < full or turn <= end")
        .withColumn("at", (F.col("pass") + _fraction(F.col("turn"))) / F.greatest("passes", F.lit(1e-9)))
    )
    values = {
        "mix_weight": F.col("weight"),
        "mix_words": F.col("words"),
        "mix_pass": F.col("pass"),
        "mix_block": F.least(F.floor(F.col("at") * blocks), blocks - 1).cast("long"),
        "mix_order": F.xxhash64("key", "pass", F.lit(seed)),
    }
    return mixed.select("doc.*", *(values[name].alias(name) for name in new))


@F.arrow_udf(LongType())
def count_words(text: pa.Array) -> pa.Array:
    """Words between ASCII white space; a null has none."""
    return pa.array([len(split_words(t)) for t in texts(text)], pa.int64())


def plan_passes(counted: DataFrame, target_evenness: float, max_passes: float, word_budget: int | None) -> DataFrame:
    """``source, weight, passes, full, total``: how often each source is gone through, and the words of all together."""
    sources = cut_lineage(counted.groupBy("source").agg(F.sum("words").alias("words")))
    whole = sources.agg(F.sum("words"), F.max("words"), F.min(F.when(F.col("words") > 0, F.col("words"))), F.count("*"))
    total, largest, smallest, n_sources = whole.first()
    ratio = F.col("words") / F.lit(float(largest or 1))

    share = lambda power: F.when(F.col("words") > 0, F.pow(ratio, F.lit(power)))

    def first_fit(powers: list[float]) -> int:
        """The place of the lowest power that keeps both limits, by bisection; sorted powers are fits from there on."""
        sums = [F.sum(s) for p in powers for s in (share(p), share(p) * F.log(share(p)))]
        found = sources.agg(*(s.alias(f"s{i}") for i, s in enumerate(sums))).first()

        def fits(i: int) -> bool:
            mass, spread = found[2 * i], found[2 * i + 1]
            if not mass:
                return True
            evenness = (math.log(mass) - spread / mass) / math.log(max(n_sources, 2))
            return evenness <= target_evenness and (smallest / largest) ** (powers[i] - 1) <= max_passes

        return bisect_left(range(len(powers) - 1), True, key=fits)

    low, high = 0.0, 1.0
    for _ in range(3):
        powers = [low + (high - low) * i / POWERS for i in range(POWERS + 1)]
        at = first_fit(powers)
        low, high = powers[max(at - 1, 0)], powers[at]

    relative = F.when(F.col("words") > 0, F.pow(ratio, F.lit(high - 1))).otherwise(F.lit(1.0))
    mixed_words = sources.agg(F.sum(relative * F.col("words"))).first()[0] or 1.0
    scale = word_budget / mixed_words if word_budget else 1.0
    return sources.select(
        "source",
        (relative * F.col("words") / mixed_words).alias("weight"),
        (relative * scale).alias("passes"),
        F.floor(relative * scale).cast("int").alias("full"),
        F.lit(mixed_words * scale).alias("total"),
    )


def _turn(key: Column, number: Column, seed: int) -> Column:
    """The place of a row in the permutation of one pass, as a signed 64-bit integer."""
    return F.xxhash64(key, number, F.lit(seed + 1))


def _fraction(turn: Column) -> Column:
    return turn / F.lit(2.0**64) + 0.5


def _partial_ends(counted: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """``source, end``: the last place in each source's partial pass that its budget still pays for.

    The words are summed by parts of the permutation first, so that only the rows
    of one part in each source have to be put in order.
    """
    rows = counted.join(plan.select("source", "passes", "full"), "source").where("passes > full")
    rows = rows.withColumn("turn", _turn(F.col("key"), F.col("full"), seed))
    rows = rows.withColumn("part", F.floor(_fraction(F.col("turn")) * PARTS))
    parts = rows.groupBy("source", "part").agg(F.sum("words").alias("words"))
    budgets = counted.groupBy("source").agg(F.sum("words").alias("all")).join(plan, "source")
    budgets = budgets.select("source", (F.col("all") * (F.col("passes") - F.col("full"))).alias("budget"))
    in_order = Window.partitionBy("source").orderBy("part")
    reached = parts.withColumn("before", F.sum("words").over(in_order) - F.col("words")).join(budgets, "source")
    last = reached.where("before < budget and before + words >= budget").select("source", "part", "before", "budget")
    near = rows.select("source", "part", "turn", "words").join(cut_lineage(last), ["source", "part"])
    spent = F.sum("words").over(Window.partitionBy("source").orderBy("turn")) - F.col("words") + F.col("before")
    paid = near.withColumn("spent", spent).where("spent < budget")
    return paid.groupBy("source").agg(F.max("turn").alias("end"))
