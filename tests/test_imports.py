"""Imports, entity linking and future forecasts against independent computations."""

from collections import defaultdict

import duckdb
import numpy as np
import pytest

from tessera.operators.series_models import ridge_features
from tessera.plans import forecast, imports
from tessera.plans.wiki import pagerank_ranks
from tessera.sources.files import parse_adjacency


def test_adjacency_ranks(spark):
    lines = spark.createDataFrame([(1, "A\tB\tB\tX\t\t"), (2, "B"), (3, ""), (4, "\t")], "line_id long, line string")
    ranks = {r.title: r.rank for r in pagerank_ranks(*parse_adjacency(lines))[0][8].collect()}
    assert ranks == pytest.approx({"A": 0.075, "B": 0.1175})
    assert pagerank_ranks(*parse_adjacency(lines.where("line_id > 2")))[0][8].count() == 0


def test_adjacency_pagerank_matches_a_plain_loop(spark, sf01):
    targets = defaultdict(list)
    for (line,) in duckdb.sql(f"SELECT line FROM '{sf01}/adjacency_lines.parquet'").fetchall():
        if line.rstrip("\t"):
            title, *rest = line.rstrip("\t").split("\t")
            targets[title] += rest
    rank = dict.fromkeys(targets, 1 / len(targets))
    for _ in range(8):
        new = dict.fromkeys(targets, 0.15 / len(targets))
        for title, to in targets.items():
            for t in to:
                if t in new:
                    new[t] += 0.85 * rank[title] / len(to)
        rank = new
    assert {r.title: r.rank for r in imports.adjacency_pagerank(spark, sf01).collect()} == pytest.approx(rank)


def test_ridge_matches_normal_equations(spark):
    rng = np.random.default_rng(1)
    rows = [(s, y, *map(float, rng.normal(50, 20, 2)), int(rng.integers(0, 30))) for s in range(7) for y in range(2003, 2017) if (s + y) % 5]
    panel = spark.createDataFrame([*rows, (9, 2015, 1.0, 1.0, 3)], "s long, year int, f double, g double, n long")
    got = {(r.s, r.year): r.forecast for r in ridge_features(panel, ["s"], ["f", "g"], 2003, 2013, [2015, 2016], 1.0).collect()}
    assert got.pop((9, 2015)) is None  # a series without training years
    for s in range(7):
        train = np.array([r[1:] for r in rows if r[0] == s and r[1] <= 2013], float)
        x = np.c_[train[:, :-1], np.ones(len(train))]
        beta = np.linalg.solve(x.T @ x + np.diag([1.0, 1.0, 1.0, 0.0]), x.T @ train[:, -1])
        for r in rows:
            if r[0] == s and r[1] > 2014:
                assert got.pop((s, r[1])) == pytest.approx(np.r_[r[1:4], 1.0] @ beta, abs=1e-5)
    assert not got


def test_future_forecasts_cover_every_assigned_box(spark, sf01):
    rows = forecast.future_event_forecast(spark, sf01).collect()
    zones = {r.trial_id: r.zone_id for r in forecast.trial_zone_assignment(spark, sf01).collect()}
    assert len(rows) == len(zones) * 12 and {(r.trial_id, r.zone_id) for r in rows} == set(zones.items())
    seen = {(r.trial_id, r.event_type) for r in forecast.yearly_panel(spark, sf01).where("n > 0 and year < 2014").collect()}
    assert all(r.forecast == 0 for r in rows if (r.trial_id, r.event_type) not in seen)
