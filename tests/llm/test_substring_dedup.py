import random
from collections import Counter

from quarry.llm.substring_dedup import remove_repeated_passages


def brute_force(texts, size):
    words = [(t or "").split() for t in texts]
    seen = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - size + 1):
            if seen[tuple(w[i : i + size])] > 1:
                gone.update(range(i, i + size))
        out.append((" ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    return out


def check(spark, texts, size, block_bytes):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, factors string")
    got = remove_repeated_passages(df, min_words=size, block_bytes=block_bytes).orderBy("doc_id").collect()
    assert [(r.text, r.n_words, r.n_removed) for r in got] == brute_force(texts, size)
    for r in got:
        gone = {i for f in r.factors for i in range(f.start, f.start + f.length)}
        assert len(gone) == r.n_removed and all(f.length >= size for f in r.factors)


def test_matches_brute_force_across_blocks(spark):
    rng = random.Random(5)
    passages = [" ".join(rng.choices("abcdefgh", k=rng.randint(3, 20))) for _ in range(12)]
    texts = [None, "", " \n ", "a", "é ß a b c d", "x " * 400]
    for _ in range(120):
        own = [" ".join(str(rng.random()) for _ in range(rng.randint(0, 9))) for _ in range(3)]
        texts.append("\n".join(x for pair in zip(own, rng.choices(passages, k=3)) for x in pair))
    texts += [texts[10]] * 40
    check(spark, texts, 5, 1 << 30)
    check(spark, texts, 5, 900)


def test_copies_inside_one_text_may_overlap(spark):
    check(spark, ["a a a a a a b", "c d e f"], 4, 100)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(df).count() == 0
