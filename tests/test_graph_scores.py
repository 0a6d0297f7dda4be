"""Importance, partners and communities over small graphs, and against dense computations."""

import numpy as np
import pytest

from quarry.operators.centrality import page_rank, partner_closeness
from quarry.operators.graph import connected_components
from quarry.plans.hero_groups import communities, hero_communities, hero_pagerank
from tests.compare import duck_over
from tests.conftest import data_dir

EDGES = "src bigint, dst bigint"


def dense_scores(n, src, dst):
    out, score = np.bincount(src, minlength=n), np.full(n, 1 / n)
    for _ in range(300):
        score = 0.15 / n + 0.85 * (np.bincount(dst, score[src] / out[src], n) + score[out == 0].sum() / n)
    return score


@pytest.mark.parametrize("edges", [
    [(0, 1), (0, 2), (1, 2), (2, 0)], [(0, 1), (0, 1), (0, 2), (3, 3)], [(i, i + 1) for i in range(60)], [(0, 1), (1, 0)], [(i, 0) for i in range(1, 40)],
])
def test_scores_solve_their_equation(spark, edges):
    n = max(map(max, edges)) + 2
    got = dict(page_rank(spark.range(n), spark.createDataFrame(edges, EDGES)).collect())
    want = dense_scores(n, *np.array(edges).T)
    assert np.allclose([got[i] for i in range(n)], want, rtol=1e-3, atol=0)


def test_scores_of_heroes(spark):
    got = hero_pagerank(spark, data_dir("odd")).toPandas().sort_values("id")
    links = duck_over(data_dir("odd")).execute("SELECT hero_id, unnest(neighbors) AS n FROM hero_links").df()
    src, dst = (np.searchsorted(got["id"], links[c]) for c in ("hero_id", "n"))
    assert np.allclose(got["score"], dense_scores(len(got), src, dst), rtol=1e-3, atol=0)


def test_partners_of_a_small_graph(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4), (4, 3), (3, 4), (5, 5)], EDGES)
    got = {r.id: tuple(r)[1:] for r in partner_closeness(edges).collect()}
    assert got == {1: (2, 1, 1.0), 2: (2, 1, 1.0), 3: (3, 1, pytest.approx(1 / 3)), 4: (1, 0, None)}


def test_communities(spark):
    links = spark.createDataFrame([(5, [4, 4]), (4, [9]), (7, [7]), (8, []), (20, [5])], "hero_id bigint, neighbors array<bigint>")
    names = spark.createDataFrame([(8, "alone"), (3, None)], "hero_id bigint, name string")
    got = {tuple(r) for r in communities(links, names).collect()}
    assert got == {(5, 4, 4), (4, 4, 4), (9, 4, 4), (20, 4, 4), (7, 7, 1), (8, 8, 1), (3, 3, 1)}


def test_communities_are_closed_under_links(spark):
    found = dict((r.id, r.community) for r in hero_communities(spark, data_dir("sf0.01")).collect())
    links = duck_over(data_dir("sf0.01")).execute("SELECT hero_id, unnest(neighbors) FROM hero_links").fetchall()
    assert links and all(found[a] == found[b] for a, b in links)


def test_unfinished_components_are_an_error(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(50)], EDGES)
    with pytest.raises(RuntimeError, match="still change"):
        connected_components(chain, max_rounds=1)
