"""Reports on canopies and k-means rounds, against a direct Python model of the rules."""

import pytest

from conftest import data_dir
from quarry.plans import clusters
from test_clusters import Model, clean_cells

SCALE = "sf0.001"


@pytest.fixture(scope="module")
def model():
    return Model(clean_cells(SCALE))


def test_canopy_sizes(spark, model):
    members = {c: [i for i in model.items if c in model.canopies[i]] for c in model.centres}
    want = {(c, len(own), sum(len(model.canopies[i]) == 1 for i in own)) for c, own in members.items()}
    assert {tuple(r) for r in clusters.canopy_sizes(spark, data_dir(SCALE)).collect()} == want


def test_candidate_distances(spark, model):
    want = {}
    for centre, (totals, weight, canopies) in model.seeds().items():
        for item in model.items:
            if model.canopies[item] & canopies:
                over, under = model.distance(item, totals, weight)
                want[item, centre] = over / under
    rows = clusters.canopy_candidate_distances(spark, data_dir(SCALE)).collect()
    assert {(r.item_id, r.center_id): r.distance for r in rows} == pytest.approx(want)


def test_changes_and_cost(spark, model):
    _, history, final = model.run()
    rounds = [{i: c for i, (c, _) in a.items()} for a in [*history, final]]
    want = [
        (n, sum(new[i] != old[i] for i in new), len(set(new.values())))
        for n, (old, new) in enumerate(zip(rounds, rounds[1:]), 1)
    ]
    assert sorted(map(tuple, clusters.kmeans_round_changes(spark, data_dir(SCALE)).collect())) == want
    distances = [d for _, d in final.values()]
    cost = clusters.kmeans_cost(spark, data_dir(SCALE)).first()
    assert cost.cost == pytest.approx(sum(d for d in distances if d is not None))
    assert (cost.n_items, cost.n_unmatched, cost.n_clusters) == (len(final), distances.count(None), len(set(rounds[-1].values())))


def test_rounds_until_stable(spark, model):
    seen, n = None, 0
    while True:
        n += 1
        assigned = {i: c for i, (c, _) in model.run(n)[1][-1].items()}
        if assigned == seen:
            break
        seen = assigned
    rows = clusters.kmeans_converged(spark, data_dir(SCALE)).collect()
    assert {tuple(r) for r in rows} == {(i, c, n) for i, c in seen.items()}
