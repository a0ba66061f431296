"""Recommendations and new movies, against a direct Python model of the rules."""

import random
from collections import defaultdict
from datetime import datetime, timezone
from fractions import Fraction

import duckdb
import pytest

from conftest import data_dir
from quarry.plans import clusters
from test_clusters import Model, clean_cells

SINCE = datetime(2008, 1, 25, tzinfo=timezone.utc)


def plain_recommendations(cells, cluster_of, k):
    raters, rated, members = defaultdict(int), defaultdict(dict), defaultdict(list)
    for item, user, rating in cells:
        raters[item] += 1
        rated[user][item] = Fraction(rating)
    for item, cluster in cluster_of.items():
        members[cluster].append(item)
    rows = []
    for user, own in rated.items():
        known = defaultdict(list)
        for item, rating in own.items():
            known[cluster_of[item]].append(rating)
        means = {cluster: sum(found) / len(found) for cluster, found in known.items()}
        open_to = [(-mean, -raters[i], i) for cluster, mean in means.items() for i in members[cluster] if i not in own]
        rows += [(user, n, item, float(-mean)) for n, (mean, _, item) in enumerate(sorted(open_to)[:k], 1)]
    return sorted(rows)


def test_recommendations_of_a_table(spark):
    cells = clean_cells("sf0.001")
    cluster_of = {item: cluster for item, (cluster, _) in Model(cells).run()[2].items()}
    got = sorted(map(tuple, clusters.movie_recommendations(spark, data_dir("sf0.001")).collect()))
    assert got == plain_recommendations(cells, cluster_of, 10)


def plain_placement(old, new):
    """The model clusters the old items; each new one is then assigned alone."""
    if not old:
        return {item: (None, None) for item, _, _ in new}
    model = Model(old)
    final, placed = model.run()[0], {}
    for item in sorted({i for i, _, _ in new}):
        model.vec[item] = {u: x for i, u, x in new if i == item}
        model.users[item] = set(model.vec[item])
        model.canopies[item] = {c for c in model.centres if model.n(item, c) >= 2}
        model.items = [item]
        placed[item] = model.assign(final)[item]
    return placed


def new_items(scale):
    path = f"{data_dir(scale)}/rating_lines.parquet"
    query = f"select substr(file_name, 4, 7) from '{path}' where len(file_name) > 9 group by 1 having min(file_modified) >= '2008-01-25'"
    return {row[0] for row in duckdb.sql(query).fetchall()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_new_movies_of_a_table(spark, scale):
    cells, young = clean_cells(scale), new_items(scale)
    want = plain_placement([c for c in cells if c[0] not in young], [c for c in cells if c[0] in young])
    assert want
    got = {r.item_id: (r.cluster_id, r.distance) for r in clusters.new_movie_clusters(spark, data_dir(scale)).collect()}
    assert {i: c for i, (c, _) in got.items()} == {i: c for i, (c, _) in want.items()}
    for item, (_, distance) in want.items():
        assert got[item][1] == (None if distance is None else pytest.approx(distance, rel=1e-12))
