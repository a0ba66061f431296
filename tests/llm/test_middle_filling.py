import hashlib
import random
import re

import duckdb
import pytest

from conftest import data_dir
from quarry.llm.middle_filling import PIECE_CHARS, digest_pieces, fill_in_middle, join_pieces
from quarry.llm.queries import middle_filling_texts


def plain(doc_id, text):
    """``n, form, prefix_chars, middle_chars`` and the new text, straight from the rules."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    name = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, _, h4 = (int(name[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or "<P>" in text or "<S>" in text or "<M>" in text:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h4 % 100 < 50:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def digest(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def test_pieces_join_to_the_new_text_and_restore_the_original(spark):
    rng = random.Random(4)
    texts = [None, "", "\n", "\n\n\n", "one line", "a <M> b\nc", "é😀\nß", "<P", "x\r\ny\n", "long " * 3 * PIECE_CHARS]
    texts += ["".join(rng.choices(["a", "é ", "\n", "<", "P>", "word "], k=rng.randint(1, 60))) for _ in range(150)]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(None, "no id\nat all"), (None, "other\ntext"), *[(None, "the\nsame\n")] * 30, *[rows[-1]] * 9]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, position string").repartition(6)
    pieces = fill_in_middle(df)
    order = lambda row: tuple((x is not None, x) for x in row)
    want = sorted(((i, plain(i, t)[1], plain(i, t)[4]) for i, t in rows), key=order)
    assert sorted((tuple(r) for r in join_pieces(pieces).collect()), key=order) == want
    want = sorted(((i, *plain(i, t)[:4], digest(plain(i, t)[4]), digest(t)) for i, t in rows), key=order)
    assert sorted(((r.doc_id, *r.document, r[2], r[3]) for r in digest_pieces(pieces).collect()), key=order) == want


def test_share_of_plain_texts(spark):
    df = spark.createDataFrame([(i, "a\nb\nc") for i in range(400)], "doc_id long, text string")
    forms = [r.form for r in join_pieces(fill_in_middle(df, percent=50, suffix_first_percent=0)).collect()]
    assert 150 < forms.count("plain") < 250 and forms.count("psm") == 400 - forms.count("plain")


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id string, text string")
    assert digest_pieces(fill_in_middle(df)).count() == 0


def test_restoring_needs_no_second_shuffle(spark):
    df = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = digest_pieces(fill_in_middle(df))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Repartition") == 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_texts_of_a_table(spark, scale):
    table = duckdb.sql(f"select doc_id, text from '{data_dir(scale)}/documents.parquet' order by doc_id").fetchall()
    want = [(i, *plain(i, t)[:4], digest(plain(i, t)[4]), digest(t)) for i, t in table]
    assert [tuple(r) for r in middle_filling_texts(spark, data_dir(scale)).orderBy("doc_id").collect()] == want
