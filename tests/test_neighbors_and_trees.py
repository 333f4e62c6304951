"""Nearest neighbours and tree forecasts against plain Python."""

import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest

from tessera.operators.neighbors import PIVOTS, RINGS, candidate_groups, knn_join
from tessera.operators.series_models import tree_forecast

VECTORS = "vec_id long, pixels array<int>"


def clustered(rng, n, first_id):
    """Vectors around a few centres; a third of all rows are the same vector."""
    rows = []
    for i in range(n):
        centre = [200 * (rng.randrange(8) >> b & 1) for b in range(3)] * 2
        rows.append((first_id + i, [9] * 6 if i % 3 == 0 else [c + rng.randint(0, 6) for c in centre]))
    return rows


def nearest(queries, candidates, k):
    found = []
    for q, v in queries:
        near = sorted((sum((a - b) ** 2 for a, b in zip(v, w)), c) for c, w in candidates)[:k]
        found += [(q, rank, c, d ** 0.5) for rank, (d, c) in enumerate(near, 1)]
    return found


@pytest.mark.parametrize("size", [3, 700])
def test_neighbours_equal_brute_force(spark, size):
    rng = random.Random(size)
    queries, candidates = clustered(rng, 60, 10_000), clustered(rng, size, 0)
    got = knn_join(spark.createDataFrame(queries, VECTORS), spark.createDataFrame(candidates, VECTORS), 4, block_rows=16).collect()
    assert sorted(map(tuple, got)) == sorted(nearest(queries, candidates, 4))


@pytest.mark.parametrize("scale", [1.0, 0.5, 0.1])
def test_vectors_are_stored_not_shuffled_for_each_block(spark, scale):
    rng = random.Random(3)
    queries, candidates = ([(i, [x * scale for x in v]) for i, v in clustered(rng, 90, first)] for first in (1000, 0))
    queries, candidates = ([(i, list(map(float, v))) for i, v in rows] for rows in (queries, candidates))
    schema = "vec_id long, pixels array<double>"
    got = knn_join(spark.createDataFrame(queries, schema), spark.createDataFrame(candidates, schema), 4, block_rows=16)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Exchange" not in plan[plan.index("CartesianProduct"):].split("== Initial Plan ==")[0]
    found = sorted((r.query_id, r.rank, round(r.distance, 6)) for r in got.collect())
    assert found == sorted((q, rank, round(d, 6)) for q, rank, _, d in nearest(queries, candidates, 4))


def test_no_candidates_or_queries(spark):
    some, none = spark.createDataFrame([(1, [1, 2])], VECTORS), spark.createDataFrame([], VECTORS)
    assert knn_join(some, none, 4).collect() == knn_join(none, some, 4).collect() == []


def test_far_groups_are_left_out(spark):
    rng = random.Random(5)
    candidates = clustered(rng, 700, 0)
    groups = candidate_groups(spark.createDataFrame(candidates, VECTORS), "vec_id", "pixels", 8)
    assert groups.sizes.sum() == 700 and len(groups.sizes) <= PIVOTS * RINGS
    vectors = pa.array([v for _, v in candidates])
    home, reached = groups.home(vectors).to_pylist(), groups.reached(vectors, pa.array([4] * 700)).to_pylist()
    assert all(h in r for h, r in zip(home, reached))
    visited = sum(groups.sizes[r].sum() for r in reached)
    assert visited < 700 * 700 / 2


def tree(points, depth):
    """Class at the right end of a tree, grown node by node with exact fractions."""
    def impurity(part):
        return len(part) - Fraction(sum(n * n for n in Counter(y for _, y in part).values()), len(part))

    points = sorted(points)
    for _ in range(depth):
        cuts = [c for c in range(1, len(points)) if points[c][0] != points[c - 1][0]]
        if len({y for _, y in points}) == 1 or not cuts:
            break
        points = points[min(cuts, key=lambda c: (impurity(points[:c]) + impurity(points[c:]), c)):]
    counts = Counter(y for _, y in points)
    return min(counts, key=lambda y: (-counts[y], y))


@pytest.mark.parametrize("depth", [0, 1, 8])
def test_trees_equal_brute_force(spark, depth):
    rng = random.Random(depth)
    series = {s: [(rng.randint(2003, 2013) if s % 2 else 2003 + i, rng.choice([0, 0, 1, 2, 5])) for i in range(rng.randint(1, 11))]
              for s in range(300)}
    series[300] = list(zip(range(2003, 2014), [1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 7]))
    rows = [(s, x, y) for s, points in series.items() for x, y in points] + [(s, 2014, 9) for s in range(302)]
    got = tree_forecast(spark.createDataFrame(rows, "s long, year int, n long"), ["s"], 2003, 2013, 2014, depth).collect()
    assert {r.s: r.forecast for r in got} == {s: tree(p, depth) for s, p in series.items()} | {301: None}
    assert {r.actual for r in got} == {9}
