"""Licences named in texts, by ordered signature rules, as Spark column expressions.

A rule is only tried on a text that contains its key word.  Where detections
overlap, one that lies inside another of the same or a higher priority is
suppressed, so "licensed under CC BY-NC" is one detection, not three.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.license_rules import GATE, SCORES, rules

_RULE = "struct<priority: int, label: string, word: string, pattern: string>"
_SPAN = "struct<start: long, until: long, priority: int, label: string>"


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``<id_column>, n_words, base, detections, score`` for every document.

    ``base`` lists all places of the base phrases and ``detections`` the other
    licences found and not suppressed, as ``(start, until, priority, label)``
    in words counted from 0.  ``score`` is the trust in the best of them, 0 if
    there is none.

    Case and punctuation are ignored.  A null or empty text has no words.
    Repeated rows each get a row, and other columns are ignored.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    words = F.trim(F.regexp_replace(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    found = docs.select(F.col(id_column).alias("id"), words.alias("words"))
    n_words = F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) + 1
    found = found.select(
        "id",
        F.when(F.col("words") == "", 0).otherwise(n_words).cast("long").alias("n_words"),
        _detect(F.concat(F.lit(" "), "words", F.lit(" "))).alias("all"),
    )
    best = F.lit(0.0)
    for priority in sorted(SCORES, reverse=True):
        best = F.when(F.array_contains(F.col("all")["priority"], priority), SCORES[priority]).otherwise(best)
    return found.select(
        F.col("id").alias(id_column),
        "n_words",
        F.filter("all", lambda d: d["priority"] == 0).alias("base"),
        _unsuppressed(F.filter("all", lambda d: d["priority"] > 0)).alias("detections"),
        best.alias("score"),
    )


def _detect(words: Column) -> Column:
    """Places of all rules; ``words`` has a space before and after every word."""
    known = F.from_json(F.lit(json.dumps(rules())), f"array<{_RULE}>")
    keywords = F.array(*(F.lit(word) for word in sorted({r["word"] for r in rules()})))
    gate = F.lit(False)
    for part in GATE:
        gate = gate | F.contains(words, F.lit(part))
    present = F.array_intersect(keywords, F.split(words, " "))
    tried = _bind(present, lambda own: F.filter(known, lambda r: F.array_contains(own, r["word"])))
    found = _bind(words, lambda text: F.flatten(F.transform(tried, lambda r: _places(text, r))))
    return F.when(gate, found).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, and not again for every element that ``body`` goes through."""
    return F.transform(F.array(value), body)[0]


def _places(words: Column, rule: Column) -> Column:
    """Each match is put between two marks, and the marked words tell its place."""
    pattern = F.concat(F.lit("(?<= )(?:"), rule["pattern"], F.lit(")(?= )"))
    marked = F.split(F.regexp_replace(words, pattern, F.lit("\x01$0\x02")), " ")
    at = lambda found: F.filter(
        F.transform(marked, lambda w, i: F.when(found(w), i.cast("long"))), lambda i: i.isNotNull()
    )
    starts = at(lambda w: F.startswith(w, F.lit("\x01")))
    ends = at(lambda w: F.endswith(w, F.lit("\x02")))
    # The first piece is the empty one before the leading space.
    place = lambda s, e: F.struct(
        (s - 1).alias("start"), e.alias("until"), rule["priority"].alias("priority"), rule["label"].alias("label")
    ).cast(_SPAN)
    return F.when(F.rlike(words, pattern), F.zip_with(starts, ends, place)).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _unsuppressed(found: Column) -> Column:
    """Detections that lie in no other of the same or a higher priority, in order.

    Sorted by start and then from long to short, a detection lies in an earlier
    one exactly if the farthest end so far is not before its own.
    """
    levels = [p for p in sorted(SCORES) if p]
    key = lambda d: F.struct(d["start"], (-d["until"]).alias("size"), d["priority"], d["label"], d["until"])
    ordered = F.array_sort(F.transform(found, key))

    def step(state: Column, d: Column) -> Column:
        above = F.lit(-1).cast("long")
        for p in levels:
            above = F.when(d["priority"] >= p, F.greatest(above, state[f"end{p}"])).otherwise(above)
        plain = F.struct(d["start"], d["until"], d["priority"], d["label"]).cast(_SPAN)
        ends = [
            F.when(d["priority"] == p, F.greatest(state[f"end{p}"], d["until"])).otherwise(state[f"end{p}"]).alias(f"end{p}")
            for p in levels
        ]
        kept = F.when(above >= d["until"], state["kept"]).otherwise(F.concat(state["kept"], F.array(plain)))
        return F.struct(kept.alias("kept"), *ends)

    start = F.struct(
        F.array().cast(f"array<{_SPAN}>").alias("kept"), *(F.lit(-1).cast("long").alias(f"end{p}") for p in levels)
    )
    return F.aggregate(ordered, start, step, lambda s: s["kept"])
