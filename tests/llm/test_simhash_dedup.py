import random

import pytest
import xxhash

from quarry.llm.components import connected_components
from quarry.llm.simhash_dedup import fingerprint_links, near_duplicate_groups


def components_of(nodes, linked):
    """Smallest reachable node of each node, by brute force over all pairs."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def plain_simhash(text, size):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_connect_exactly_the_close_fingerprints(spark, distance):
    rng = random.Random(distance)
    nodes = {0, (1 << 64) - 1}
    for _ in range(40):
        base = rng.getrandbits(64)
        nodes.add(base)
        for _ in range(4):
            value = base
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                value ^= 1 << bit
            nodes.add(value)
    signed = sorted(n - (1 << 64) if n >> 63 else n for n in nodes)
    df = spark.createDataFrame([(n,) for n in signed], "fingerprint long").repartition(3)
    links = fingerprint_links(df, distance)
    assert all(bin((r.a ^ r.b) & ((1 << 64) - 1)).count("1") <= distance for r in links.collect())
    got = {n: n for n in signed} | {r.node: r.component for r in connected_components(links).collect()}
    assert got == components_of(signed, lambda a, b: bin((a ^ b) & ((1 << 64) - 1)).count("1") <= distance)


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", "  \n", "Ab", "aB", "ÉCOLE école x y z"]
    for _ in range(15):
        words = [rng.choice("abcdefghij") * rng.randint(1, 6) for _ in range(120)]
        texts += [" ".join(words), " ".join(words), " ".join(words[:-1]).upper(), "\t".join(words + ["z"])]
    rows = [(i + 7, t, "clash") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.fingerprint & ((1 << 64) - 1), r.component_id) for r in near_duplicate_groups(df).collect()}
    marks = {i: plain_simhash(t, 3) for i, t, _ in rows}
    labels = components_of(list(marks), lambda a, b: bin(marks[a] ^ marks[b]).count("1") <= 3)
    assert got == {i: (marks[i], labels[i]) for i in marks}


def test_components_of_a_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(1, i) for i in range(2, 50)]
    df = spark.createDataFrame(path + star + [(5, 5), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 1 for i in range(1, 50)}


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(df).collect() == []
