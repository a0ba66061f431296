"""All credentials in this file are made up for the test."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from quarry.llm.secret_scan import find_secrets, redact, secret_spans, window_entropy

ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def known_spans(text):
    text = text or ""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def spans_of(spark, texts):
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    return [[tuple(s) for s in r.spans] for r in find_secrets(df).orderBy("doc_id").collect()]


def test_known_formats_match_plain_search(spark):
    rng = random.Random(1)
    parts = ["token", "API_KEY", "apikey", "secret", "PassWd", "=", ":", " ", '"', "'", "é", "😀", "\n", "abc", "9f" * 7]
    parts += ["AKIA", "Z9" * 9, "0123abcdef", "==", "token=token:"]
    texts = [None, "", "token=" + "a" * 5000, "token = 12345 token = 123456"]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(300)]
    for text, found in zip(texts, spans_of(spark, texts)):
        assert [s for s in found if s[3] != "entropy"] == known_spans(text), text


def test_random_tokens_are_found_and_ordinary_ones_are_not(spark):
    secret = "kT9vQ2xLr8ZpW4mYb7Hc3NdS"
    ordinary = [
        "Donaudampfschifffahrtsgesellschaft",
        "1234567890123456789012",
        "the-10-best-places-to-visit-in-2024",
        "550e8400-e29b-41d4-a716-446655440000",
        "YOUR_EXAMPLE_KEY_abc123abc123",
        "zzzzzzzzzzzzzzzzzzzzzzzz1",
        "-" * 50,
    ]
    found = spans_of(spark, [f"é {secret}.", *ordinary])
    assert found == [[(2, 3, 26, "entropy")]] + [[]] * len(ordinary)


def test_window_entropy_matches_counting_each_window(spark):
    rng = random.Random(2)
    tokens = ["a" * 19, "a" * 20] + ["".join(rng.choices("abcXYZ019+/=_-", k=rng.randint(20, 60))) for _ in range(20)]

    def plain(t):
        bits = [-sum(n / 20 * math.log2(n / 20) for n in Counter(t[i : i + 20]).values()) for i in range(len(t) - 19)]
        return max(bits, default=None)

    df = spark.createDataFrame([(t,) for t in tokens], "t string").select("t", window_entropy(F.col("t")).alias("e"))
    for t, e in df.collect():
        assert (e is None) == (plain(t) is None) and (e is None or math.isclose(e, plain(t), abs_tol=1e-9))


def test_redaction_replaces_overlapping_spans_once(spark):
    key = "0af3" * 8
    rows = [(f"é token = {key}! end",), (f"{key} x {key}",), ("clean",), (None,)]
    text = F.col("t")
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(redact(text, secret_spans(text))).collect()]
    assert got == ["é [SECRET]! end", "[SECRET] x [SECRET]", "clean", None]


def test_long_lists_and_tokens(spark):
    sums = [f"{i:040x}" for i in range(1, 20_001)]
    listed, joined, random_token = spans_of(spark, ["\n".join(sums), "a-1-" * 250_000, "kT9vQ2xL" * 5_000])
    assert listed == [(41 * i, 2, 41 * i + 40, "hex") for i in range(20_000)]
    assert joined == [] and random_token == []
    df = spark.createDataFrame([("é ".join(sums),)], "t string")
    masked = df.select(redact(F.col("t"), secret_spans(F.col("t")))).first()[0]
    assert masked == "é ".join(["[SECRET]"] * 20_000)


def test_tokens_inside_an_assignment_are_part_of_it(spark):
    secret = "kT9vQ2xLr8ZpW4mYb7Hc3NdS"
    texts = [f"my_token: '{secret}'", f"token={secret}.{secret}", f"token: x {secret}"]
    assert [[s[3] for s in found] for found in spans_of(spark, texts)] == [["assign"], ["assign"], ["entropy"]]


def test_empty_table(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
