"""Inputs at the edge of what the jobs promise, written as small tables."""

import os

from pyspark.sql import functions as F

from tessera.plans import digits, events, sensors, wiki
from tessera.sources.tables import SCHEMAS


def save(spark, folder, name, rows, columns):
    schema = SCHEMAS[name]
    frame = spark.createDataFrame([dict(zip(columns, row, strict=True)) for row in rows], schema)
    frame.write.parquet(os.path.join(str(folder), f"{name}.parquet"))
    return str(folder)


def test_density_cells_just_below_an_edge(spark, tmp_path):
    rows = [("a", 38.89999999, -77.00000001), ("b", 38.9, -77.0)]
    folder = save(spark, tmp_path, "traffic_events", rows, ["event_id", "latitude", "longitude"])
    assert sorted(map(tuple, events.event_density_grid(spark, folder).collect())) == [(388, -771, 1), (389, -770, 1)]


def test_quantiles_prefer_the_nearer_value(spark, tmp_path):
    speeds = [10.0] * 245 + [20.0] * 600 + [30.0] * 155
    rows = [(1, i, "2010-01-01T00:00:00", s) for i, s in enumerate(speeds)]
    folder = save(spark, tmp_path, "lane_readings", rows, ["zone_id", "lane_id", "measurement_start", "speed"])
    assert tuple(sensors.speed_quantiles_approx(spark, folder).first()) == (1, 1000, 10.0, 20.0, 20.0)


def test_pages_with_nested_or_late_elements(spark):
    pages = [
        (1, "<page><title>A</title><revision><id>1</id></revision><revision><text>x &amp; y</text></revision></page>"),
        (2, '<?xml version="1.0"?><page><title>B</title><text/></page>'),
        (3, "<page><meta><title>C</title></meta><revision><text> z </text><text>no</text></revision></page>"),
        (4, "<page><title>D</title></page>"), (5, "<page><title>E</title><text>cut"), (6, "plain"), (7, ""),
        (8, "<other><page><title>F</title><text>f</text></page></other>"), (9, "<page><title>G</title><text>g</text></page> <more>"),
    ]
    got = wiki.parse_pages(spark.createDataFrame(pages, "page_id long, page_xml string")).collect()
    assert sorted(map(tuple, got)) == [(1, "A", "x & y"), (2, "B", ""), (3, "C", " z ")]


def test_missing_pages(spark, tmp_path):
    text = "<page><title>{}</title><text>{}</text></page>"
    rows = [(1, text.format("A", "[[Gone]] [[ Gone|x]] [[b]] [[B]]")), (2, text.format("B", "[[Gone]] [[A]]"))]
    folder = save(spark, tmp_path, "wiki_pages", rows, ["page_id", "page_xml"])
    assert sorted(map(tuple, wiki.wiki_missing_pages(spark, folder).collect())) == [("Gone", 2), ("b", 1)]


def test_naive_bayes_without_training_rows(spark, odd):
    some = digits.well_formed(spark, odd)
    assert digits.gaussian_nb(some.where(F.lit(False)), some).count() == 0


def test_slices(spark, odd):
    rows = {r.vec_id: r.pixels for r in digits.well_formed(spark, odd).collect()}
    assert {r.vec_id: (r.value_300, r.last_ten) for r in digits.digit_vector_slice(spark, odd).collect()} == {
        i: (p[299], p[-10:]) for i, p in rows.items()}
    listed = {(r.created_tstamp is None, r.created_tstamp or "", r.event_id) for r in spark.read.parquet(odd + "/traffic_events.parquet").collect()}
    want = sorted(listed)[1:3]
    got = sorted(events.event_row_range(spark, odd).collect())
    assert [(r.position, r.event_id) for r in got] == [(1, want[0][2]), (2, want[1][2])]
