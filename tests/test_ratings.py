"""Rating jobs over the line tables, compared with their SQL statements on DuckDB."""

import datetime

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_dir, duckdb_rows
from quarry.operators import overlap
from quarry.operators import ratings as ops
from quarry.plans import ratings
from quarry.session import cut_lineage
from test_plans import plan_text

CASES = [
    ("rating_parse", ratings.rating_parse, ratings.RATING_PARSE_SQL),
    ("rating_rejected_lines", ratings.rating_rejected_lines, ratings.RATING_REJECTED_LINES_SQL),
    ("ratings_clean", ratings.ratings_clean, ratings.RATINGS_CLEAN_SQL),
    ("item_associations", ratings.item_associations, ratings.ITEM_ASSOCIATIONS_SQL),
    ("movie_rating_stats", ratings.movie_rating_stats, ratings.MOVIE_RATING_STATS_SQL),
    ("user_activity", ratings.user_activity, ratings.USER_ACTIVITY_SQL),
    ("ratings_by_month", ratings.ratings_by_month, ratings.RATINGS_BY_MONTH_SQL),
    ("current_ratings_upsert", ratings.current_ratings_upsert, ratings.CURRENT_RATINGS_UPSERT_SQL),
    ("rating_file_report", ratings.rating_file_report, ratings.RATING_FILE_REPORT_SQL),
    ("rating_duplicates", ratings.rating_duplicates, ratings.RATING_DUPLICATES_SQL),
    ("similar_items", ratings.similar_items, ratings.SIMILAR_ITEMS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, job, sql):
    tables = data_dir(scale)
    assert_same(job(spark, tables), sql, tables)


def test_item_vectors_match_clean_ratings(spark):
    tables = data_dir("odd")
    got = {r.item_id: (dict(r.ratings), r.weight, r.n_users) for r in ratings.item_vectors(spark, tables).collect()}
    _, rows = duckdb_rows(ratings.RATINGS_CLEAN_SQL, tables)
    want = {}
    for item, user, rating, _ in rows:
        want.setdefault(item, {})[user] = rating
    assert got == {i: (v, 1, len(v)) for i, v in want.items()}


def test_rater_estimates_within_bounds(spark):
    tables = data_dir("sf0.1")
    got = {r.item_id: r.n_users_est for r in ratings.approx_movie_raters(spark, tables).collect()}
    _, rows = duckdb_rows(ratings.MOVIE_RATERS_SQL, tables)
    exact = dict(rows)
    assert got.keys() == exact.keys()
    errors = [abs(got[i] - n) / n for i, n in exact.items()]
    assert max(errors) <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.99 * len(errors)


# Made-up rating lines covering every rejection reason and the accepted forms.
LINES = [
    ("mv_0000001.txt", 1, "1:"),
    ("mv_0000001.txt", 2, "7,5,2005-01-01"),
    ("mv_0000001.txt", 3, "7,4,2005-02-01,"),
    ("mv_0000001.txt", 4, "8, 3 ,2005-13-01"),
    ("mv_0000001.txt", 5, "9,,"),
    ("mv_0000001.txt", 6, "9,four,2005-01-01"),
    ("mv_0000001.txt", 7, "9,5,2005-01-01,web"),
    ("mv_0000001.txt", 8, " \t"),
    ("mv_0000001.txt", 9, "10,3.5,2006-01-01"),
    ("mv_0000001.txt", 10, "12,4,"),
    ("x.txt", 1, "11,5,2005-01-01"),
]


def test_line_rules(spark):
    ts = datetime.datetime(2020, 1, 1)
    lines = spark.createDataFrame(
        [(f, n, t, ts) for f, n, t in LINES],
        "file_name string, line_no bigint, text string, file_modified timestamp",
    )
    reasons = {r.line_no if r.file_name != "x.txt" else 0: r.reason for r in ops.rejected_lines(lines).collect()}
    assert reasons == {
        1: "header", 5: "field_count", 6: "rating", 7: "field_count", 8: "blank", 10: "field_count",
        0: "file_name",
    }
    parsed = {r.line_no: (r.user_id, r.rating) for r in ops.parse_ratings(lines).collect()}
    assert parsed == {2: ("7", 5.0), 3: ("7", 4.0), 4: ("8", 3.0), 9: ("10", 3.5)}
    current = {(r.user_id): (r.rating, r.rated_on, r.n_lines)
               for r in ops.current_ratings(ops.current_line_candidates(lines)).collect()}
    assert current["7"] == (4.0, datetime.date(2005, 2, 1), 2)
    assert current["8"] == (3.0, None, 1)


def test_merge_is_idempotent_and_order_free(spark):
    ts = datetime.datetime(2020, 1, 1)
    lines = spark.createDataFrame(
        [(f, n, t, ts) for f, n, t in LINES],
        "file_name string, line_no bigint, text string, file_modified timestamp",
    )
    cand = ops.current_line_candidates(lines)
    empty = ops.current_ratings(cand).limit(0)
    late, early = cand.where(F.col("line_no") >= 3), cand.where(F.col("line_no") < 3)
    merged = ops.merge_current_ratings(ops.merge_current_ratings(empty, late), early)
    whole = ops.current_ratings(cand)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))


def test_similar_items_prefix_filter_matches_brute_force(spark):
    import random

    rng = random.Random(3)
    rows = set()
    # Made-up raters: a few hundred items, some large enough to be cut by the sketch,
    # near-copies of each other, and heavy raters who rate almost everything.
    base = [set(rng.sample(range(5000), rng.randint(2, 400))) for _ in range(60)]
    for i, users in enumerate(base):
        for copy in range(3):
            kept = {u for u in users if rng.random() < 0.85} | set(rng.sample(range(5000), 5))
            kept |= {9000 + h for h in range(8) if rng.random() < 0.9}
            for u in kept:
                rows.add((f"i{i:03d}_{copy}", str(u), 1.0))
    clean = spark.createDataFrame(sorted(rows), "item_id string, user_id string, rating double")
    got = {(r.item_a, r.item_b): r.jaccard for r in ops.similar_items(clean).collect()}
    users = {}
    for item, user, _ in rows:
        users.setdefault(item, set()).add(user)
    want = {}
    items = sorted(i for i in users if len(users[i]) >= 2)
    for x in range(len(items)):
        for y in range(x + 1, len(items)):
            a, b = users[items[x]], users[items[y]]
            j = len(a & b) / len(a | b)
            if j >= 0.5:
                want[(items[x], items[y])] = j
    assert got.keys() == want.keys()
    for k, j in want.items():
        assert got[k] == pytest.approx(j, rel=1e-12)


def test_split_raters_give_the_same_pair_counts(spark):
    clean = ratings.clean_ratings(spark, data_dir("odd"))
    cells = ops.item_users(clean)
    whole = sorted(map(tuple, ops.co_rating_counts(cells, cells, ordered=True).collect()))
    split = sorted(map(tuple, ops.co_rating_counts(cells, cells, ordered=True, budget=16).collect()))
    assert split == whole
    centres = cells.where(F.col("item_id") < "0005").select("item_id").distinct()
    right = cells.join(centres, "item_id", "left_semi")
    a = sorted(map(tuple, ops.co_rating_counts(cells, right).collect()))
    b = sorted(map(tuple, ops.co_rating_counts(cells, right, budget=16).collect()))
    assert a == b


def test_rater_counts_of_rarely_rated_movies(spark):
    rows = [(f"m{n}", f"u{u}") for n in range(1, 31) for u in range(n) for _ in range(2)]
    counts = ops.approx_movie_raters(spark.createDataFrame(rows, "item_id string, user_id string")).collect()
    assert {r.item_id: r.n_users_est for r in counts} == {f"m{n}": n for n in range(1, 31)}


def test_common_raters_counted_in_blocks(spark):
    # Made-up ratings: one rater of everything, one item that everyone rated and a few more of both.
    users = {f"{i:02}": {str(u) for u in range(60) if u == 0 or i == 7 or (i * u) % 11 in (1, 2)} for i in range(20)}
    common = {(a, b): len(users[a] & users[b]) for a in users for b in users}
    rows = [(i, u) for i in users for u in users[i]]
    cells = cut_lineage(spark.createDataFrame(rows, "item_id string, user_id string").coalesce(1))
    some = cells.where("item_id < '05'")
    every = sorted((a, b, n) for (a, b), n in common.items() if a < b and n >= 2)
    with_some = sorted((a, b, n) for (a, b), n in common.items() if b < "05" and n >= 8)
    assert every and with_some
    pairs = ops.often_rated_together(cells, cells, 2, blocked_pairs=0)
    assert "Exchange" not in plan_text(pairs).replace("BroadcastExchange", "")  # no pair is shuffled
    assert sorted(map(tuple, pairs.collect())) == every
    assert sorted(map(tuple, ops.often_rated_together(cells, some, 8, blocked_pairs=0).collect())) == with_some
    # The item that everyone rated is too large for blocks of this size.
    small = overlap.pack(cells, block_ratings=40)
    assert small.parts and small.whole > 1
    assert sorted(map(tuple, overlap.common_users(small, small, 2).collect())) == every
    assert sorted(map(tuple, overlap.common_users(small, overlap.pack(some), 8).collect())) == with_some


def test_blocks_give_back_only_similar_items(spark):
    rows = [("a", u) for u in "123456"] + [("b", u) for u in "12345"] + [("c", u) for u in "1789"]
    packed = overlap.pack(spark.createDataFrame(rows, "item_id string, user_id string"))
    assert [tuple(r) for r in overlap.common_users(packed, packed, least_share=5 / 6).collect()] == [("a", "b", 5)]
