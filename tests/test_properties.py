"""Properties that hold for any input, checked on generated text and the line tables."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_dir
from quarry.functions.ratings import parsed, rejection_reason
from quarry.functions.text import terms, tokens
from quarry.operators import canopy, ratings
from quarry.operators import text as text_ops
from quarry.plans import clusters, text, wiki
from quarry.sources.tables import corpus_lines

TOKEN_DELIMS = " \t\n\r\f"
PUNCT = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def split_on(s, delims):
    return [t for t in re.split("[" + re.escape(delims) + "]+", s) if t]


# Characters that matter to the tokenizers: delimiters, punctuation, vertical
# tab, no-break space, accents, dashes, quotes and plain letters.
ALPHABET = TOKEN_DELIMS + PUNCT + "\x0b\xa0éß—“”«»ab"


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=30))
def test_tokenizers_match_plain_splitting(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = df.select(tokens(F.col("text")).alias("a"), terms(F.col("text")).alias("b")).collect()
    for t, row in zip(texts, got):
        assert row.a == split_on(t, TOKEN_DELIMS)
        assert row.b == split_on(t, TOKEN_DELIMS + PUNCT)


def test_tokenizer_cases(spark):
    cases = [
        ("Spark spark, spark", ["Spark", "spark,", "spark"], ["Spark", "spark", "spark"]),
        ("it's a_b\t3.14", ["it's", "a_b", "3.14"], ["it", "s", "a", "b", "3", "14"]),
        ("café—bar", ["café—bar"], ["café—bar"]),
        ("x\x0by", ["x\x0by"], ["x\x0by"]),
        ("?!", ["?!"], []),
        ("", [], []),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "text string")
    rows = df.select(tokens(F.col("text")).alias("a"), terms(F.col("text")).alias("b")).collect()
    for (_, a, b), row in zip(cases, rows):
        assert row.a == a and row.b == b


def test_counts_sum_to_totals(spark):
    lines = corpus_lines(spark, data_dir("odd"))
    n_tokens = lines.select(F.sum(F.size(tokens(F.col("text"))))).first()[0]
    assert text_ops.word_count(lines).agg(F.sum("n")).first()[0] == n_tokens
    per_doc = text_ops.term_occurrences(lines).agg(F.sum("n")).first()[0]
    assert text_ops.term_frequencies(lines).agg(F.sum("n")).first()[0] == per_doc


def test_index_and_stop_words_partition_the_vocabulary(spark):
    tables = data_dir("odd")
    vocab = {r.term for r in text.term_frequencies(spark, tables).collect()}
    index = text.inverted_index(spark, tables).collect()
    stop = {r.term for r in text.stop_word_discovery(spark, tables).collect()}
    indexed = {r.term for r in index}
    assert indexed | stop == vocab and not indexed & stop
    assert max(len(r.doc_ids) for r in index) <= 19


def test_ranks_are_at_least_one_minus_damping(spark):
    ranks = wiki.pagerank(spark, data_dir("odd"))
    assert ranks.agg(F.min("rank")).first()[0] >= 0.15 - 1e-12


def test_centres_are_pairwise_not_strong_and_every_item_is_covered(spark):
    model = clusters.canopy_model(spark, data_dir("odd"))
    strong = ratings.strong_pairs(model.clean)
    ids = model.centres.select("item_id")
    between = strong.join(ids.withColumnRenamed("item_id", "item_a"), "item_a", "left_semi").join(
        ids.withColumnRenamed("item_id", "item_b"), "item_b", "left_semi"
    )
    assert between.isEmpty()
    # Maximality: every non-centre is strongly associated with a smaller centre.
    others = canopy.rated_items(model.clean).join(ids, "item_id", "left_anti")
    blocked = strong.join(ids.withColumnRenamed("item_id", "item_a"), "item_a", "left_semi").select(
        F.col("item_b").alias("item_id")
    )
    assert others.join(blocked, "item_id", "left_anti").isEmpty()


def test_each_item_lands_in_one_cluster(spark):
    tables = data_dir("odd")
    members = [m for r in clusters.cluster_items(spark, tables).collect() for m in r.members]
    items = {r.item_id for r in canopy.rated_items(clusters.clean_ratings(spark, tables)).collect()}
    assert sorted(members) == sorted(items)


def test_repartitioning_changes_nothing(spark):
    lines = corpus_lines(spark, data_dir("odd"))
    a = sorted(map(tuple, text_ops.inverted_index(lines).collect()))
    b = sorted(map(tuple, text_ops.inverted_index(lines.repartition(7, "text")).collect()))
    assert a == b


def test_two_level_centres_have_no_strong_pair(spark):
    tables = data_dir("odd")
    clean = clusters.clean_ratings(spark, tables)
    centres = canopy.canopy_centers_two_level(clean, n_blocks=3)
    strong = ratings.strong_pairs(clean)
    ids = centres.select("item_id")
    between = strong.join(ids.withColumnRenamed("item_id", "item_a"), "item_a", "left_semi").join(
        ids.withColumnRenamed("item_id", "item_b"), "item_b", "left_semi"
    )
    assert between.isEmpty()
    assert centres.count() == centres.distinct().count() > 0


# Made-up rating-line fragments: ids, numbers in several spellings, white
# space, dates, separators and junk.
PIECES = ["7", "07", "4", " 4", "3.5", "-2", "1e1", "four", "?", "", " ", "\t", "2005-01-01", "2005-13-40", ",", ",,", ":", "web"]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=7).map("".join), min_size=1, max_size=40))
def test_rating_validity_agrees_with_rejection_reasons(spark, texts):
    df = spark.createDataFrame([("mv_0000001.txt", t) for t in texts], "file_name string, text string")
    rows = df.select(
        parsed(F.col("file_name"), F.col("text")).isNotNull().alias("valid"),
        rejection_reason(F.col("file_name"), F.col("text")).alias("reason"),
    ).collect()
    for t, r in zip(texts, rows):
        assert r.valid == (r.reason is None), t
