"""The jobs over a folder of tables, against plain Python versions of what they promise."""

import base64
import hashlib
import re
from collections import Counter, defaultdict

import duckdb
import pytest
import xxhash

from conftest import data_dir
from quarry.llm import queries

SCALE = "odd"


def table(name, columns):
    return duckdb.sql(f"select {columns} from '{data_dir(SCALE)}/{name}.parquet' order by 1").fetchall()


@pytest.fixture(scope="module")
def documents():
    return [(i, text or "") for i, text in table("documents", "doc_id, text")]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def lowered_words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def windows(own, size):
    return [tuple(own[i : i + size]) for i in range(len(own) - size + 1)]


def rows_of(df, *columns):
    return [tuple(r) for r in df.select(*columns).orderBy(columns[0]).collect()]


def test_repeated_passages(spark, documents):
    split = [words(text) for _, text in documents]
    seen = Counter(w for own in split for w in windows(own, 35))
    want = []
    for (i, _), own in zip(documents, split):
        gone = {j for at, w in enumerate(windows(own, 35)) if seen[w] > 1 for j in range(at, at + 35)}
        want.append((i, len(own), len(gone), sha256(" ".join(w for j, w in enumerate(own) if j not in gone))))
    found = queries.repeated_passages(spark, data_dir(SCALE))
    assert rows_of(found, "doc_id", "n_words", "n_removed", "kept_sha256") == want


def test_benchmark_contamination(spark, documents):
    passages = defaultdict(set)
    for item, text in table("benchmark", "item_id, text"):
        own = lowered_words(text or "")
        for window in windows(own, min(10, len(own))) if own else []:
            passages[window].add("" if item is None else str(item))
    sizes = sorted({len(p) for p in passages})
    want = []
    for i, text in documents:
        own, hit, items = lowered_words(text), set(), set()
        for size in sizes:
            for at, window in enumerate(windows(own, size)):
                if window in passages:
                    hit.update(range(at, at + size))
                    items |= passages[window]
        want.append((i, len(own), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit)))
    found = queries.benchmark_contamination(spark, data_dir(SCALE))
    assert rows_of(found, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_simhash_groups(spark, documents):
    prints = {}
    for i, text in documents:
        own = words("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text))
        shingles = [" ".join(w) for w in windows(own, min(3, len(own)))] if own else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(prints)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if (prints[a] ^ prints[b]).bit_count() <= 3 and root(a) != root(b):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    want = [(i, f"{prints[i]:016x}", root(i)) for i in ids]
    assert rows_of(queries.simhash_groups(spark, data_dir(SCALE)), "doc_id", "fingerprint", "component_id") == want


def test_archived_pages(spark):
    first, want = {}, []
    for page, html in table("pages", "page_id, html"):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        origin = first.setdefault(payload, page)
        want.append((page, len(payload), digest, *(("response", None) if origin == page else ("revisit", origin))))
    found = queries.archived_pages(spark, data_dir(SCALE))
    assert rows_of(found, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == want


def test_document_secrets(spark, documents):
    assign = re.compile(
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    want = []
    for i, text in documents:
        kinds = [[m for m in assign.finditer(text) if len(m[1]) >= 6]]
        kinds += [[m for m in re.finditer(p, text) if len(m[0]) >= n] for p, n in (("AKIA[A-Z0-9]+", 20), ("[0-9a-f]+", 24))]
        places = sorted((m.start(), k, m.end()) for k, found in enumerate(kinds) for m in found)
        listed = ",".join(f"{('assign', 'access', 'hex')[k]}:{start}:{end}" for start, k, end in places)
        want.append((i, *map(len, kinds), sha256(listed)))
    found = queries.document_secrets(spark, data_dir(SCALE))
    assert rows_of(found, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == want
