"""Counts of points in boxes, and the first point of each, against plain comparisons."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.operators.spatial import count_in_boxes, first_in_boxes
from tessera.plans.forecast import assign_zones, carry_season, pad_with_mean

POINTS = "event_id long, kind string, month int, latitude double, longitude double"
BOXES = "trial_id long, nw_lat double, nw_lon double, se_lat double, se_lon double"


@pytest.mark.parametrize("limits", [{}, {"slice_rows": 40, "block_rows": 7}])
def test_counts_equal_brute_force(spark, limits):
    rng = random.Random(4)
    # Whole degrees put many points on edges and corners, and many on each other.
    points = [(i, rng.choice("aab"), rng.randint(1, 2), float(rng.randint(-4, 4)), float(rng.randint(-4, 4))) for i in range(300)]
    points += [(300, "a", 1, None, 0.0), (301, "a", 1, float("nan"), 0.0), (302, "c", 1, 90.0, 0.0)]
    boxes = [(i, *[float(rng.randint(-5, 5)) for _ in range(4)]) for i in range(40)]  # some have swapped corners
    expected = Counter((b, kind) for b, north, west, south, east in boxes for _, kind, _, lat, lon in points
                       if lat is not None and south <= lat <= north and west <= lon <= east)
    got = count_in_boxes(spark.createDataFrame(points, POINTS), spark.createDataFrame(boxes, BOXES), ["kind"], **limits).collect()
    assert {(r.trial_id, r.kind): r.n for r in got} == expected and len(got) == len(expected)


def test_boxes_count_points_that_agree_with_them(spark):
    points = spark.createDataFrame([(1, "a", 1, 0.0, 0.0), (2, "a", 2, 0.0, 0.0), (3, "a", 2, 0.0, 0.0)], POINTS)
    boxes = spark.createDataFrame([(7, 1.0, -1.0, -1.0, 1.0, 2), (8, 1.0, -1.0, -1.0, 1.0, 3)], BOXES + ", month int")
    assert [tuple(r) for r in count_in_boxes(points, boxes, ["kind", "month"]).collect()] == [(7, "a", 2, 2)]


def test_no_points_or_boxes(spark):
    points, boxes = spark.createDataFrame([(1, "a", 1, 0.0, 0.0)], POINTS), spark.createDataFrame([(7, 1.0, -1.0, -1.0, 1.0)], BOXES)
    assert count_in_boxes(points.limit(0), boxes, ["kind"]).collect() == count_in_boxes(points, boxes.limit(0), ["kind"]).collect() == []


@pytest.mark.parametrize("limits", [{}, {"slice_rows": 9, "block_rows": 7}])
def test_first_points_equal_brute_force(spark, limits):
    rng = random.Random(6)
    points = [(i, rng.choice("ab"), 1, float(rng.randint(-6, 6)), float(rng.randint(-6, 6))) for i in rng.sample(range(99), 37)]
    points += [(-1, "a", 1, None, 0.0), (-2, "a", 1, float("nan"), 0.0), (None, "a", 1, 90.0, 0.0)]
    boxes = [(i, *[float(rng.randint(-7, 7)) for _ in range(4)]) for i in range(60)] + [(60, 91.0, -1.0, 89.0, 1.0)]
    inside = {b: [(i, kind) for i, kind, _, lat, lon in points if i is not None and lat is not None and south <= lat <= north and west <= lon <= east]
              for b, north, west, south, east in boxes}
    got = first_in_boxes(spark.createDataFrame(points, POINTS), spark.createDataFrame(boxes, BOXES), "event_id", **limits).collect()
    expected = {(b, *min(found)) for b, found in inside.items() if found} | {(60, None, None)}
    assert sorted(map(str, ((r.trial_id, r.event_id, r.kind) for r in got))) == sorted(map(str, expected))


def test_zones_are_found_without_pairs(spark):
    lanes = spark.createDataFrame([(2, 7, 0.0, 0.0), (1, 8, 0.5, 0.5), (3, 9, 5.0, 5.0)], "lane_id int, zone_id int, latitude double, longitude double")
    zones = assign_zones(spark.createDataFrame([(7, 1.0, -1.0, -1.0, 1.0), (8, 9.0, 8.0, 8.0, 9.0)], BOXES), lanes)
    assert "Join" not in zones._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in zones.collect()] == [(7, 1, 8)] and first_in_boxes(lanes.limit(0), spark.createDataFrame([(7, 1.0, -1.0, -1.0, 1.0)], BOXES), "lane_id").collect() == []


@pytest.mark.parametrize("extend", [pad_with_mean, carry_season])
def test_covariates_are_computed_once(spark, extend):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def flow(month):
        computed.add(1)
        return float(month)

    months = spark.createDataFrame([(1, 2014, m, 1.0, 1.0) for m in range(1, 13)], "zone_id int, year int, month int, mean_speed double, mean_occupancy double")
    assert extend(months.withColumn("mean_flow", flow("month"))).count() > 12
    assert computed.value == 12
