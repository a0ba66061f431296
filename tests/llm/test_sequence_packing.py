import math
import os
import random
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from conftest import data_dir
from quarry.llm.queries import training_sequences
from quarry.llm.sequence_packing import B, K1, LexicalIndex, Piece, fill_windows, pack_documents
from quarry.llm.tokens import CachedTokenizer

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


WHOLE = Tokenizer.from_file(FILE)


def plain_ids(text):
    return WHOLE.encode(text or "", add_special_tokens=False).ids


def test_cached_words_have_the_ids_of_whole_texts():
    rng = random.Random(1)
    parts = [" ", "  ", "\n", " \n", " ", "　", "\x1c", "\x0b", "\x85", " ", "a", "hello", "don't", "'s", "é"]
    parts += ["世界", "12", "!", ",", ".", "...", "<|endoftext|>", "😀", "\t", "\0", "\r\n", "́"]
    tokenizer = CachedTokenizer(open(FILE, encoding="utf-8").read(), cache_chars=300)
    for _ in range(200):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(rng.choice([1, 9]))]
        got = [ids.tolist() for ids in tokenizer.encode(pa.array(texts, pa.string()))]
        assert got == [plain_ids(text) for text in texts]


def test_scores_are_bm25():
    rng = random.Random(2)
    pieces = [rng.choices(range(30), weights=range(1, 31), k=rng.randint(1, 9)) for _ in range(40)]
    index = LexicalIndex([np.array(p, np.uint32) for p in pieces])
    mean = sum(map(len, pieces)) / 40
    for query in pieces[:10]:
        for score, piece in zip(index.scores(np.array(query, np.uint32)), pieces):
            want = 0.0
            for term in set(query) & set(piece):
                found = sum(term in other for other in pieces)
                n = piece.count(term)
                rarity = max(0.0, math.log((40 - found + 0.5) / (found + 0.5)))
                want += rarity * n * (K1 + 1) / (n + K1 * (1 - B + B * len(piece) / mean))
            assert math.isclose(score, want, abs_tol=1e-9)


def test_windows_hold_related_documents():
    rng = random.Random(3)
    topics = [range(100 * t, 100 * t + 60) for t in range(20)]
    pieces = [Piece(t, 0, np.array(rng.choices(topics[t], k=200), np.uint32), 200) for t in range(20) for _ in range(25)]
    rng.shuffle(pieces)
    full, rest = fill_windows(pieces, 1024)
    assert all(sum(len(p.ids) for p in window) == 1024 for window in full)
    assert sum(len(p.ids) for window in [*full, rest] for p in window) == 500 * 200
    same = [Counter(p.document for p in window).most_common(1)[0][1] / len(window) for window in full]
    assert sum(same) / len(same) > 0.8


def check(rows, texts, window):
    """``rows`` of ``(doc_id, start, ids digest, length, total, sequence, offset)`` cover every document once."""
    ids = {i: [*plain_ids(t), 0] for i, t in texts}
    own, sequences = defaultdict(list), defaultdict(list)
    for doc_id, start, length, digest, total, sequence, offset in rows:
        assert total == len(ids[doc_id]) and length > 0
        assert digest == zlib.crc32(np.array(ids[doc_id][start : start + length], "<u4").tobytes())
        own[doc_id].append((start, length))
        sequences[sequence].append((offset, length))
    for groups, ends in ((own, {i: {len(v)} for i, v in ids.items()}), (sequences, None)):
        for key, parts in groups.items():
            at = 0
            for start, length in sorted(parts):
                assert start == at
                at += length
            assert at in ends[key] if ends else at <= window and at & (at - 1) == 0
    assert set(own) == set(ids)
    return [sum(length for _, length in parts) for parts in sequences.values()]


@pytest.mark.parametrize("shard_ids", [200, 1 << 18])
def test_every_id_lies_in_one_piece(spark, shard_ids):
    rng = random.Random(4)
    texts = [(0, None), (1, ""), (2, "word " * 900), (3, "x"), (4, " ")]
    texts += [(i, " ".join(rng.choices(["red", "green", "blue", "é", "7"], k=rng.randint(0, 90)))) for i in range(5, 90)]
    df = spark.createDataFrame([(*t, "clash") for t in texts], "doc_id long, text string, ids string").repartition(3)
    packed = pack_documents(df, FILE, window=64, shard_ids=shard_ids).collect()
    rows = [(r.doc_id, r.start, len(r.ids) // 4, zlib.crc32(r.ids), r.document_ids, r.sequence_id, r.offset) for r in packed]
    lengths = check(rows, texts, 64)
    assert sum(n < 64 for n in lengths) <= 3 * 6


def test_repeated_rows_are_packed_each(spark):
    df = spark.createDataFrame([(None, "the same text")] * 50, "doc_id long, text string").coalesce(1)
    packed = pack_documents(df, FILE, window=16).collect()
    assert sum(len(r.ids) // 4 for r in packed) == 50 * 4


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0


def test_window_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError):
        pack_documents(spark.createDataFrame([], "doc_id long, text string"), FILE, window=1000)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sequences_of_a_table(spark, scale):
    table = duckdb.sql(f"select doc_id, text from '{data_dir(scale)}/documents.parquet'").fetchall()
    check([tuple(r) for r in training_sequences(spark, data_dir(scale)).collect()], table, 1024)
