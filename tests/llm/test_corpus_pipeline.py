"""All texts and credentials in this file are made up for the test."""

import random

import corpus_pipeline

KEY = "AKIA" + "Q7" * 9
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))


def test_stages_drop_mask_and_mix(spark, scratch_dir):
    rng = random.Random(4)
    clean = [words(rng, 80) for _ in range(30)]
    leak = words(rng, 12)
    texts = [*clean, clean[3], clean[4] + ".", "too short", f"{words(rng, 50)} {leak} {words(rng, 50)}", f"{words(rng, 60)} {KEY}", None, None]
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, words(rng, 70), None, None, None), (None, words(rng, 70), None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch_dir}/documents.parquet"
    )
    spark.createDataFrame([(1, leak), (2, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == COLUMNS
    kept = docs.collect()
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == [*range(30), 34]
    assert sum(r.doc_id is None for r in kept) == 2
    assert all(r.text == clean[r.doc_id] for r in kept if r.doc_id is not None and r.doc_id < 30)
    masked = next(r for r in kept if r.doc_id == 34)
    assert masked.text.endswith(" [SECRET]") and masked.n_chars == len(masked.text)

    mixed = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in mixed.collect()} == {r.doc_id for r in kept}


def test_kept_documents_lose_the_lines_that_their_source_repeats(spark):
    rng = random.Random(8)
    own = [f"{words(rng, 20)}\n\n{words(rng, 20)}" for _ in range(30)]
    notice = words(rng, 12)
    texts = [f"{notice}\n{text}\n {notice.upper()}" for text in own]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    rows += [rows[0], (99, notice, "en", "s", len(notice))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    kept = corpus_pipeline.drop_low_quality(spark, docs, "")
    assert kept.schema == docs.schema
    expected = [(i, t, "en", "s", len(t)) for i, t in enumerate(own)]
    assert sorted(map(tuple, kept.collect())) == sorted([*expected, expected[0]])


def test_empty_tables(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch_dir}/documents.parquet"
    )
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
