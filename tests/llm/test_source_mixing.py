import math

import pytest
from pyspark.sql import functions as F

from quarry.llm.source_mixing import mix_sources

SIZES = {"a": 2000, "b": 600, "c": 100, None: 20}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(s, f"{s} {i}", "w " * (5 + i % 9), "clash") for s, n in SIZES.items() for i in range(n)]
    return spark.createDataFrame(rows, "source string, doc_id string, text string, mix_pass string").cache()


def shares(mixed):
    found = mixed.groupBy("source").agg(F.sum("mix_words").alias("n"), F.first("mix_weight").alias("w")).collect()
    total = sum(r.n for r in found)
    return {r.source: r.n / total for r in found}, {r.source: r.w for r in found}


def test_weights_meet_the_entropy_and_are_realised(docs):
    mixed = mix_sources(docs, target_evenness=0.8, max_passes=50)
    real, weights = shares(mixed)
    assert math.isclose(-sum(w * math.log(w) for w in weights.values()), 0.8 * math.log(4), rel_tol=1e-2)
    assert all(math.isclose(real[s], weights[s], abs_tol=0.01) for s in SIZES)
    assert mixed.select("doc_id").distinct().count() == sum(SIZES.values())


def test_repetition_limit(docs):
    passes = mix_sources(docs, target_evenness=1.0, max_passes=3).groupBy("doc_id").count().agg(F.max("count")).first()[0]
    assert passes == 3


def test_every_pass_is_a_permutation_and_the_budget_is_kept(docs):
    mixed = mix_sources(docs, word_budget=60_000, block_words=6000)
    assert mixed.groupBy("doc_id", "mix_pass").count().where("count > 1").count() == 0
    assert abs(mixed.agg(F.sum("mix_words")).first()[0] - 60_000) < 14 * len(SIZES)
    blocks = mixed.groupBy("mix_block").agg(F.sum("mix_words").alias("n"), F.sum(F.expr("if(source = 'a', mix_words, 0)")).alias("a"))
    _, weights = shares(mixed)
    assert blocks.count() == 10
    assert all(abs(r.n - 6000) < 900 and abs(r.a / r.n - weights["a"]) < 0.1 for r in blocks.collect())


def test_even_corpus_keeps_its_shares(spark):
    rows = [(i, s, "one two") for s in "ab" for i in range(10)] + [(0, "empty", None), (0, "empty", "")]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), target_evenness=0.5)
    assert mixed.count() == len(rows) and mixed.agg(F.max("mix_pass")).first()[0] == 0


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0
