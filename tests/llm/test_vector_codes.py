import hashlib
import math
import random

import duckdb
import numpy as np
import pytest

from conftest import data_dir
from quarry.llm.queries import vector_codes
from quarry.llm.vector_codes import encode_vectors, train_codebooks


def brute_force(rows, n_parts, n_entries, n_rounds, scale=256):
    """Codebooks and ``(id, code, error)``, from loops over plain integers."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: r[0])
    width = len(kept[0][1]) // n_parts
    parts = [(i, [v[p * width : (p + 1) * width] for p in range(n_parts)]) for i, v in kept]
    books = [[own[p] for _, own in parts[:n_entries]] for p in range(n_parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, part: min(range(len(books[p])), key=lambda e: (distance(part, books[p][e]), e))
    for _ in range(n_rounds):
        chosen = [[nearest(p, own[p]) for p in range(n_parts)] for _, own in parts]
        for p in range(n_parts):
            for e in range(len(books[p])):
                members = [own[p] for (_, own), c in zip(parts, chosen) if c[p] == e]
                if members:
                    books[p][e] = [sum(m[d] for m in members) // len(members) for d in range(width)]
    coded = []
    for i, own in parts:
        code = [nearest(p, own[p]) for p in range(n_parts)]
        coded.append((i, bytes(code), sum(distance(own[p], books[p][c]) for p, c in enumerate(code))))
    return books, coded


def test_matches_plain_loops(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-1.5, -0.1, 0.0, 0.25, rng.gauss(0, 1)]) for _ in range(12)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(40)]
    odd = [(-1, None), (-2, [0.5] * 11 + [None]), (-3, [0.5] * 11 + [math.nan]), (-4, [math.inf] + [0.5] * 11)]
    rng.shuffle(rows)
    df = spark.createDataFrame([(*r, "clash") for r in odd + rows], "vec_id long, embedding array<float>, code string")
    single = [(i, [float(np.float32(x)) for x in v]) for i, v in rows]
    books, coded = brute_force(single, 4, 8, 2)
    found = train_codebooks(df.repartition(5), n_parts=4, n_entries=8, n_rounds=2)
    assert [entries.tolist() for entries in found] == books
    got = encode_vectors(df, found).orderBy("vec_id").collect()
    assert [(r.vec_id, bytes(r.code), r.error) for r in got] == coded


def test_odd_tables(spark):
    kinds = "vec_id long, embedding array<double>"
    empty = spark.createDataFrame([(1, None)], kinds)
    assert train_codebooks(empty) == [] and encode_vectors(empty, []).count() == 0
    rows = [(None, [3.0, 1.0]), (1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0]), (3, [1e300, -1e300])]
    df = spark.createDataFrame(rows, kinds)
    books = train_codebooks(df, n_parts=4)
    got = encode_vectors(df, books).collect()
    # Four parts of two components: two of them are empty.  The shorter vector has no code.
    assert sorted((r.vec_id is None, r.vec_id, len(r.code), r.error) for r in got if r.vec_id) == [
        (False, 1, 4, 0), (False, 1, 4, 0), (False, 3, 4, 0)
    ] and len(got) == 4


def test_more_entries_than_a_byte_holds(spark):
    with pytest.raises(ValueError):
        train_codebooks(spark.createDataFrame([], "vec_id long, embedding array<double>"), n_entries=257)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_codes_of_a_table(spark, scale):
    table = duckdb.sql(f"select vec_id, embedding, label from '{data_dir(scale)}/embeddings.parquet'").fetchall()
    books, coded = brute_force([r[:2] for r in table], 16, 64, 2)
    label = {r[0]: r[2] for r in table}
    total = {}
    for i, _, error in coded:
        total[label[i]] = total.get(label[i], 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    want = [(i, code.hex(), error, total[label[i]], digest) for i, code, error in coded]
    assert [tuple(r) for r in vector_codes(spark, data_dir(scale)).orderBy("vec_id").collect()] == want
