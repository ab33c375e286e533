"""Connected components against a plain union of sets."""

from __future__ import annotations

import random

from matchcast.operators.components import connected_components
from matchcast.operators.ratings import team_components


def _plain(edges):
    label = {}
    for a, b in edges:
        label.setdefault(a, {a}), label.setdefault(b, {b})
        if label[a] is not label[b]:
            both = label[a] | label[b]
            for x in both:
                label[x] = both
    return {x: min(group) for x, group in label.items()}


def test_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    order = list(range(500))
    rng.shuffle(order)
    chain = list(zip(order, order[1:]))
    star = [(1000, 1000 + i) for i in range(1, 300)]
    loose = [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(180)] + [(5000, 5000)]
    edges = chain + star + loose
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == _plain(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_a_league_whose_clubs_form_a_chain_of_500(spark):
    rows = [("chain", f"club {i:03d}", f"club {i + 1:03d}") for i in range(499)] + [("other", "club 001", "club 700")]
    got = team_components(spark.createDataFrame(rows, "league string, home_team string, away_team string")).collect()
    assert len(got) == 502
    assert {r.component for r in got if r.league == "chain"} == {"club 000"}
    assert {r.component for r in got if r.league == "other"} == {"club 001"}
