import random
import re

import numpy as np
import pytest

from quarry.llm import decontamination
from quarry.llm.decontamination import benchmark_passages, winnow


def words_of(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(text, items, most):
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        size = min(most, len(own))
        passages = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1 if own else 0):
            if tuple(words[i : i + size]) in passages:
                hit.update(range(i, i + size))
                found.add(item or "")
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("most", [4, 10])
def test_matches_brute_force(spark, most):
    rng = random.Random(most)
    draw = lambda n: " ".join(rng.choices(["Aa", "b", "ç", "d4", "E", "f", "g-h", "I'm"], k=n))
    items = [("q%d" % i, draw(rng.choice([1, 3, 7, 10, 25, 30]))) for i in range(8)]
    items = [x for x in items if len(words_of(x[1])) > 2] + [("n", None), ("e", " .,"), (None, "w x y z"), ("q0", "only here")]
    texts = [None, "", "...", "W x, Y z!", "only HERE"] + [draw(rng.randint(0, 60)) for _ in range(30)]
    texts += [draw(5) + " " + (t or "") + ". " + draw(5) for _, t in items] * 2
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, items int")
    bench = spark.createDataFrame([(*x, 0) for x in items], "item_id string, text string, row int")
    got = benchmark_passages(docs, bench, window_words=most).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r.item_ids) for r in got] == [brute_force(t, items, most) for t in texts]
    assert all(sum(s.length for s in r.spans) == r.n_hit for r in got)


def test_every_window_contains_a_chosen_gram():
    rng = np.random.default_rng(1)
    for length in range(1, 12):
        hashes = rng.integers(0, 5, 200).astype(np.uint64)
        starts, _ = winnow(hashes, length)
        size = (length + 1) // 2
        assert all(((starts >= i) & (starts + size <= i + length)).any() for i in range(200 - length + 1))


def test_a_phrase_that_all_items_share_adds_no_rows_per_item(spark, monkeypatch):
    phrase = "which of these answers is the only right one"
    items = [(i, f"{phrase} {i} a{i}") for i in range(3000)]
    docs = [(i, f"x{i} {phrase} y{i} z{i}") for i in range(200)] + [(200, f"so {phrase} 7 a7")]
    written = []
    monkeypatch.setattr(decontamination, "cut_lineage", lambda df: written.append(df.cache()) or written[-1])
    found = benchmark_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert [(r.doc_id, r.n_hit, r.item_ids) for r in found.where("n_hit > 0").collect()] == [(200, 11, ["7"])]
    windows, marks, hits = written
    assert windows.count() == 2 * len(items) and marks.count() <= len(docs) and hits.count() == 1
    for df in written:
        df.unpersist()


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_passages(docs, bench).first().n_hit == 0
    assert benchmark_passages(docs.limit(0), bench).count() == 0
