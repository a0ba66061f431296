"""Canopy clustering and k-means against a direct Python model of the rules."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duckdb_rows
from quarry.operators import blocks, canopy
from quarry.plans import clusters, ratings


class Model:
    """The clustering rules applied one item at a time, with exact arithmetic."""

    def __init__(self, cells, strong=8, weak=2):
        self.vec = defaultdict(dict)
        for item, user, rating in cells:
            self.vec[item][user] = rating
        self.items = sorted(self.vec)
        self.users = {i: set(v) for i, v in self.vec.items()}
        self.centres = []
        for i in self.items:
            if all(self.n(i, c) < strong for c in self.centres):
                self.centres.append(i)
        self.canopies = {i: {c for c in self.centres if self.n(i, c) >= weak} for i in self.items}

    def n(self, a, b):
        return len(self.users[a] & self.users[b])

    def seeds(self):
        return {c: (dict(self.vec[c]), 1, set(self.canopies[c])) for c in self.centres}

    def distance(self, item, s, w):
        # Ratings are whole or half stars: doubled, every term is an integer.
        x = self.vec[item]
        num = sum((w * 2 * x.get(u, 0) - 2 * s.get(u, 0)) ** 2 for u in set(x) | set(s))
        return num, 4 * w * w

    def assign(self, clusters):
        out = {}
        fallback = min(clusters)
        for i in self.items:
            best = None
            for cid, (s, w, can) in clusters.items():
                if not (self.canopies[i] & can):
                    continue
                num, den = self.distance(i, s, w)
                key = (_Exact(num, den), cid)
                if best is None or key < best:
                    best = key
            out[i] = (best[1], best[0].value()) if best else (fallback, None)
        return out

    def update(self, assignment):
        groups = defaultdict(list)
        for i, (c, _) in assignment.items():
            groups[c].append(i)
        new = {}
        for c, members in groups.items():
            s = defaultdict(float)
            for i in members:
                for u, x in self.vec[i].items():
                    s[u] += x
            common = set.intersection(*[self.canopies[i] for i in members])
            can = common or set().union(*[self.canopies[i] for i in members])
            new[c] = (dict(s), len(members), can)
        return new

    def run(self, rounds=6):
        clusters = self.seeds()
        history = []
        for _ in range(rounds):
            a = self.assign(clusters)
            history.append(a)
            clusters = self.update(a)
        final = self.assign(clusters)
        return clusters, history, final


class _Exact:
    """A non-negative rational ``num / den`` compared exactly."""

    def __init__(self, num, den):
        self.num, self.den = num, den

    def __lt__(self, other):
        return self.num * other.den < other.num * self.den

    def __eq__(self, other):
        return self.num * other.den == other.num * self.den

    def value(self):
        return self.num / self.den


def clean_cells(scale):
    _, rows = duckdb_rows(ratings.RATINGS_CLEAN_SQL, data_dir(scale))
    return [(r[0], r[1], r[2]) for r in rows]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale_model(request):
    return request.param, Model(clean_cells(request.param))


def test_centres_membership_and_lists(spark, scale_model):
    scale, m = scale_model
    tables = data_dir(scale)
    model = clusters.canopy_model(spark, tables)
    assert sorted(r.item_id for r in model.centres.collect()) == m.centres
    got = sorted((r.item_id, r.canopy_id) for r in model.membership.collect())
    want = sorted((i, c) for i in m.items for c in m.canopies[i])
    assert got == want
    lists = {r.center_id: r.canopies for r in canopy.center_lists(model.centres, model.membership).collect()}
    assert lists == {c: sorted(m.canopies[c]) for c in m.centres}


def test_kmeans_rounds(spark, scale_model):
    scale, m = scale_model
    final_clusters, history, final = m.run()
    space, centroids, got_history, got_final = clusters._final(spark, data_dir(scale), keep=True)
    first = {r.item_id: (r.cluster_id, r.distance) for r in got_history[0].collect()}
    for i, (c, d) in history[0].items():
        assert first[i][0] == c
        assert first[i][1] == (None if d is None else pytest.approx(d, rel=1e-12))
    last = {r.item_id: (r.cluster_id, r.distance) for r in got_final.collect()}
    assert {i: c for i, (c, _) in last.items()} == {i: c for i, (c, _) in final.items()}
    means = {(r.cluster_id, r.user_id): (r.weight, r.mean) for r in centroids.means().collect()}
    want = {(c, u): (w, s / w) for c, (sums, w, _) in final_clusters.items() for u, s in sums.items()}
    assert means.keys() == want.keys()
    for k, (w, mean) in want.items():
        assert means[k][0] == w
        assert means[k][1] == pytest.approx(mean, rel=1e-12)
    canopies = {r.cluster_id: r.canopies for r in centroids.summary().collect()}
    assert canopies == {c: sorted(can) for c, (_, _, can) in final_clusters.items()}


def _cells(spark, rows):
    return spark.createDataFrame(rows, "item_id string, user_id string, rating double")


def _f4_rows():
    rows = []
    rows += [("1", str(u), 5.0) for u in range(1, 9)]
    rows += [("2", str(u), 1.0) for u in range(1, 9)]
    rows += [("3", str(u), 2.0) for u in range(2, 11)]
    rows += [("4", str(u), 3.0) for u in range(2, 11)]
    rows += [("5", str(u), 4.0) for u in range(20, 28)]
    rows += [("6", str(u), 5.0) for u in range(20, 28)] + [("6", "1", 1.0), ("6", "2", 1.0)]
    rows += [("7", "8", 3.0), ("7", "30", 3.0)]
    rows += [("8", "40", 2.0)]
    rows += [("9", str(u), 4.0) for u in range(1, 9)]
    return rows


@pytest.mark.parametrize("first_range", [2, 64])
def test_centres_do_not_depend_on_the_ranges(spark, first_range):
    rng = random.Random(3)
    rows = [(str(i), str(u), 1.0) for i in range(10, 50) for u in rng.sample(range(24), rng.randint(5, 16))]
    got = canopy.canopy_centers(_cells(spark, rows), first_range=first_range)
    assert sorted(r.item_id for r in got.collect()) == Model(rows).centres


def test_centres_of_no_ratings(spark):
    assert canopy.canopy_centers(_cells(spark, [])).isEmpty()


def test_two_level_centres_match_brute_force(spark):
    tables = data_dir("odd")
    clean = clusters.clean_ratings(spark, tables)
    got = sorted(r.item_id for r in canopy.canopy_centers_two_level(clean, n_blocks=3).collect())
    blocks = {
        r.item_id: r.b
        for r in canopy.rated_items(clean)
        .select("item_id", F.pmod(F.xxhash64("item_id"), F.lit(3)).alias("b"))
        .collect()
    }
    m = Model(clean_cells("odd"))
    local = []
    for b in sorted(set(blocks.values())):
        chosen = []
        for i in m.items:
            if blocks[i] == b and all(m.n(i, c) < 8 for c in chosen):
                chosen.append(i)
        local += chosen
    want = []
    for i in sorted(local):
        if all(m.n(i, c) < 8 for c in want):
            want.append(i)
    assert got == want
