"""Plan shape: no Cartesian products in the joins that replace nested loops, no table
funnelled into one partition, filters and column pruning pushed into the scans, and
results that do not depend on how the input is partitioned."""

import pytest
from pyspark.sql import functions as F

from tessera.operators.ordering import with_position
from tessera.operators.spatial import box_join
from tessera.plans import events, sensors, weblog
from tessera.sources.tables import read_events, read_trials


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_flagship_pushes_filters_and_prunes_columns(spark, sf01, capsys):
    plan = plan_text(events.event_box_year_counts(spark, sf01), capsys)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PushedFilters: [In(event_type" in plan
    scan_schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scan_schemas and not any("event_description" in s or "agency" in s for s in scan_schemas)


@pytest.mark.parametrize("job", [events.event_box_pairs])
def test_similarity_and_range_joins_are_equi_joins(spark, sf01, capsys, job):
    plan = plan_text(job(spark, sf01), capsys)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("job", [
    sensors.flow_impute, sensors.temporal_estimate, sensors.reading_probability, sensors.hourly_profile,
    sensors.plausibility_sample, sensors.cross_lane_confidence, sensors.measurement_describe,
    weblog.weblog_size_stats_by_status, events.event_dense_series,
])
def test_no_table_goes_through_one_partition(spark, sf01, capsys, job):
    assert "SinglePartition" not in plan_text(job(spark, sf01), capsys)


def test_box_join_does_not_depend_on_partitioning(spark, sf01):
    ev = events.typed_events(read_events(spark, sf01)).select("event_id", "latitude", "longitude")
    boxes = events.trial_boxes(read_trials(spark, sf01))
    base = sorted(tuple(r) for r in box_join(ev, boxes).select("event_id", "trial_id").collect())
    for parts in (1, 3, 17):
        got = box_join(ev.repartition(parts), boxes.repartition(parts)).select("event_id", "trial_id")
        assert sorted(tuple(r) for r in got.collect()) == base
    coarse = box_join(ev, boxes, cell_size=0.5, broadcast_rows=0).select("event_id", "trial_id")
    assert sorted(tuple(r) for r in coarse.collect()) == base


def test_positions_are_consecutive_per_group(spark):
    rows = [(g, i) for g in range(4) for i in range(250 * (g + 1))]
    df = spark.createDataFrame(rows, "g long, v long").repartition(7)
    numbered = with_position(df, [F.col("v").desc()], ["g"], partitions=5).collect()
    for g in range(4):
        got = sorted((r.position, r.v) for r in numbered if r.g == g)
        n = 250 * (g + 1)
        assert [p for p, _ in got] == list(range(n))
        assert [v for _, v in got] == list(range(n - 1, -1, -1))


def test_neighbors_stitched_across_ranges_equal_lag_lead(spark):
    from pyspark.sql import Window

    from tessera.operators.ordering import with_neighbors

    # One hot key with most rows, so it is cut into several ranges, plus small keys.
    rows = [(0, i, float(i) * 2) for i in range(3000)] + [(k, i, float(-i)) for k in (1, 2, 3) for i in range(7)]
    df = spark.createDataFrame(rows, "k long, t long, v double").repartition(4)
    got = {(r.k, r.t): (r._prev_v, r._next_v, r._has_prev, r._has_next)
           for r in with_neighbors(df, "k", "t", ["v"], partitions=9).collect()}
    w = Window.partitionBy("k").orderBy("t")
    want = {(r.k, r.t): (r.p, r.n, r.p is not None, r.n is not None)
            for r in df.select("k", "t", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n")).collect()}
    assert got == want


def test_status_count_filters_in_the_scan(spark, sf01, capsys):
    plan = plan_text(weblog.weblog_status_count(spark, sf01), capsys)
    assert "EqualTo(log_date," in plan and "EqualTo(response_code,404)" in plan
