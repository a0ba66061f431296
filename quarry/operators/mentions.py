"""Pages named in the text of other pages.

Texts and titles are cut into terms and single characters between them.  A title
then occurs where its parts follow each other in the text, and comparing whole
parts sees to it that no title is found inside a longer word.

A text is not compared with every title.  The first parts at each place tell how
long the titles are that begin with them, and only stretches of these lengths are
looked up among the titles.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from quarry.functions.text import TERM_PATTERN
from quarry.functions.wiki import LINK_PATTERN, body, title
from quarry.operators.graph import page_lines, resolve_links
from quarry.session import cut_lineage

# Characters between terms.
BETWEEN = " \t\n\r\f!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# Parts of a title that are looked up before its whole.
FIRST_PARTS = 3


def _parts(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(rf"{TERM_PATTERN}|[ \t\n\r\f\p{{Punct}}]"), 0)


def plain_pieces(text: Column) -> Column:
    """The text of a page line after its title, cut at the links.

    A link that begins inside the title ends in the text, which then starts after it.
    """
    after = body(text)
    head = F.substring(text, F.lit(1), F.length(text) - F.length(after))
    open_link = F.contains(F.regexp_replace(head, LINK_PATTERN, " "), F.lit("[[")) & F.contains(after, F.lit("]]"))
    return F.split(F.when(open_link, F.substring(after, F.locate("]]", after) + 2, F.length(after))).otherwise(after), LINK_PATTERN)


def _is_free(part: Column) -> Column:
    """Whether a title may stand next to this part, which is null at the ends of a piece."""
    return part.isNull() | F.contains(F.lit(BETWEEN), part)


def _stretches(pieces: DataFrame, titles: DataFrame) -> DataFrame:
    """Stretches of the pieces that begin like a title and are as long: ``at, start, size, target``."""
    parts = titles.select(_parts(F.col("title")).alias("parts"))
    sizes = parts.select(F.xxhash64(F.slice("parts", 1, FIRST_PARTS)).alias("key"), F.size("parts").alias("size")).distinct()
    keys = lambda i: F.array(*(F.xxhash64(F.slice("parts", i + 1, n)) for n in range(1, FIRST_PARTS + 1)))
    at_place = lambda part, i: F.when(_is_free(F.get("parts", i - 1)), F.array_distinct(keys(i)))
    begins = pieces.select("at", F.posexplode(F.transform("parts", at_place)).alias("start", "keys"))
    begins = begins.select("at", "start", F.explode("keys").alias("key")).join(sizes, "key")
    places = begins.groupBy("at").agg(F.collect_set(F.struct("start", "size")).alias("places"))

    fits = lambda p: (p["start"] + p["size"] <= F.size("parts")) & _is_free(F.get("parts", p["start"] + p["size"]))
    whole = lambda p: F.struct(
        p["start"].alias("start"),
        p["size"].alias("size"),
        F.array_join(F.slice("parts", p["start"] + 1, p["size"]), "").alias("target"),
    )
    found = pieces.join(places, "at").select("at", F.explode(F.transform(F.filter("places", fits), whole)).alias("found"))
    return found.select("at", "found.*")


@F.pandas_udf(ArrayType(IntegerType()))
def _without_overlaps(starts: pd.Series, sizes: pd.Series) -> pd.Series:
    """Which of the stretches, in order of their starts, begin after the end of the last one taken."""

    def taken(own_starts, own_sizes) -> list[int]:
        chosen, end = [], 0
        for i, (start, size) in enumerate(zip(own_starts, own_sizes)):
            if start >= end:
                chosen.append(i)
                end = start + size
        return chosen

    return pd.Series([taken(*own) for own in zip(starts, sizes)])


def title_mentions(lines: DataFrame) -> DataFrame:
    """How often each page names others, or itself, outside of links: ``id, target, n``.

    ``lines`` are distinct dump lines.  Each piece of text is read from left to
    right.  The longest title at a place counts, and reading goes on after it.
    """
    own = lines.where(title(F.col("text")).isNotNull())
    pieces = own.select(title(F.col("text")).alias("id"), F.explode(plain_pieces(F.col("text"))).alias("piece"))
    pieces = pieces.where(F.col("piece") != "").select(
        F.monotonically_increasing_id().alias("at"), "id", _parts(F.col("piece")).alias("parts")
    )
    pieces = cut_lineage(pieces)
    titles = cut_lineage(own.select(title(F.col("text")).alias("title")).distinct())
    named = _stretches(pieces, titles).join(titles.withColumnRenamed("title", "target"), "target", "left_semi")
    longest = named.groupBy("at", "start").agg(F.max(F.struct("size", "target")).alias("best"))
    in_order = longest.groupBy("at").agg(F.sort_array(F.collect_list(F.struct("start", "best.size", "best.target"))).alias("found"))
    taken = in_order.select("at", "found", F.explode(_without_overlaps("found.start", "found.size")).alias("i"))
    targets = taken.select("at", F.get("found.target", F.col("i")).alias("target"))
    per_piece = targets.groupBy("at", "target").agg(F.count(F.lit(1)).alias("n"))
    return per_piece.join(pieces.select("at", "id"), "at").groupBy("id", "target").agg(F.sum("n").alias("n"))


def link_suggestions(lines: DataFrame) -> DataFrame:
    """Pages that a page names but has no link to: ``id, target, n``, with the number of times.

    A link counts for the page that its target means, whichever of the lines of
    the page it is on.
    """
    linked = resolve_links(page_lines(lines).select("title", "links"))
    linked = linked.where(F.col("page").isNotNull()).select(F.col("src").alias("id"), F.col("page").alias("target")).distinct()
    mentions = title_mentions(lines).where(F.col("id") != F.col("target"))
    return mentions.join(linked, ["id", "target"], "left_anti")
