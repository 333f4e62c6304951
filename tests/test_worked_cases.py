"""Small hand-made inputs with results worked out by hand."""

import pytest
from pyspark.sql import functions as F

from tessera.functions.columns import right_closed_bin
from tessera.operators.series_models import ridge_trend, adaptive_alpha, tree_forecast
from tessera.operators.spatial import box_join
from tessera.plans import digits, forecast, sensors, wiki
from tessera.plans.forecast import cross_correlation

READING = "zone_id long, lane_id long, measurement_start string, flow double, speed double, occupancy double, prob double"


def test_point_on_shared_corner_counts_in_both_boxes(spark):
    boxes = spark.createDataFrame(
        [(1, 39.0, -77.0, 38.5, -76.5), (2, 39.5, -76.5, 39.0, -76.0),
         (3, 38.0, -77.0, 38.5, -76.5)],  # swapped north/south: holds nothing
        "trial_id long, nw_lat double, nw_lon double, se_lat double, se_lon double")
    points = spark.createDataFrame(
        [("corner", 39.0, -76.5), ("nan", float("nan"), -76.7), ("none", None, -76.7), ("out", 40.0, -76.0)],
        "event_id string, latitude double, longitude double")
    got = sorted((r.event_id, r.trial_id) for r in box_join(points, boxes).collect())
    assert got == [("corner", 1), ("corner", 2)]


def test_box_join_equals_nested_loop(spark):
    import random

    rnd = random.Random(7)
    boxes, points = [], []
    for i in range(60):
        lat, lon = 38 + rnd.random() * 2, -78 + rnd.random() * 2
        h, w = rnd.choice([0.01, 0.1, 0.3, 0.8, 1.7]), rnd.choice([0.02, 0.2, 0.5, 0.9])
        boxes.append((i, lat + h, lon, lat, lon + w))
    for j in range(800):
        points.append((j, round(38 + rnd.random() * 2.5, 2), round(-78 + rnd.random() * 2.5, 2)))
    for b in boxes[:10]:
        points.append((10_000 + b[0], b[1], b[2]))  # exactly on a corner
    bdf = spark.createDataFrame(boxes, "trial_id long, nw_lat double, nw_lon double, se_lat double, se_lon double")
    pdf = spark.createDataFrame(points, "pid long, latitude double, longitude double")
    got = sorted((r.pid, r.trial_id) for r in box_join(pdf, bdf, cell_size=0.05).collect())
    want = sorted((p[0], b[0]) for p in points for b in boxes
                  if b[2] <= p[2] <= b[4] and b[3] <= p[1] <= b[1])
    assert got == want


def test_right_closed_speed_bins(spark):
    df = spark.createDataFrame([(-100.0,), (-80.0,), (0.0,), (180.0,), (181.0,), (-79.9999,)], "speed double")
    got = [r.k for r in df.select(right_closed_bin("speed", -100.0, 20.0, 14).alias("k")).collect()]
    assert got == [None, 0, 4, 13, None, 1]


def _readings(spark, rows):
    return spark.createDataFrame(rows, READING)


def test_chi2_scores_and_probabilities(spark):
    rows = [(1, 1, "2010-01-01T00:00:00", 10.0, 50.0, 10.0, 1.0),
            (1, 2, "2010-01-01T00:00:00", 10.0, 50.0, 10.0, 1.0),
            (1, 3, "2010-01-01T00:00:00", 40.0, 20.0, 40.0, 1.0),
            (1, 4, "2010-01-01T00:00:00", 5.0, 0.0, 10.0, 1.0)]
    out = {r.lane_id: r for r in sensors.reading_probabilities(_readings(spark, rows)).collect()}
    assert [out[i].score for i in (1, 2, 3)] == pytest.approx([12.5, 12.5, 50.0])
    assert out[4].score is None and out[4].valid is False
    assert [out[i].probability for i in (1, 2, 3, 4)] == pytest.approx([2 / 3, 2 / 3, 1 / 3, 0.0])


def test_damped_occupancy_mean(spark, tmp_path):
    rows = [(1, 1, "2010-01-01T00:00:00", 1.0, 50.0, 10.0, 1.0), (1, 1, "2010-01-01T00:05:00", 1.0, 55.0, 20.0, 1.0)]
    r = _readings(spark, rows).withColumn("_k", right_closed_bin("speed", -100.0, 20.0, 14))
    occ = F.col("occupancy")
    value = r.groupBy("_k").agg((F.sum(occ) / (F.count(occ) + 1)).alias("v")).first().v
    assert value == 10.0


@pytest.mark.parametrize("probs, fill, prob", [((0.5, 0.25, 0.25), 10, 0.25), ((0.5, None, 0.25), 14, 0.375)])
def test_flow_fill_from_other_lanes(spark, probs, fill, prob):
    flows = (10.0, None, 20.0)
    rows = [(1, i + 1, "2010-01-01T00:00:00", flows[i], 50.0, 5.0, probs[i]) for i in range(3)]
    out = {r.lane_id: r for r in sensors.impute(_readings(spark, rows)).collect()}
    assert out[2].flow == fill and out[2].flow_was_missing
    assert out[2].prob == pytest.approx(prob)


@pytest.mark.parametrize("next_start, expected", [("2010-01-01T00:10:00", (18, 0.5)), ("2010-01-01T00:15:00", (10, 0.5))])
def test_temporal_estimate_cases(spark, next_start, expected):
    rows = [(1, 1, "2010-01-01T00:00:00", 10.0, 50.0, 5.0, 0.5),
            (1, 1, "2010-01-01T00:05:00", 14.0, 50.0, 5.0, 0.9),
            (1, 1, next_start, 20.0, 50.0, 5.0, 0.5)]
    out = sensors.with_temporal_estimate(sensors.impute(_readings(spark, rows)))
    mid = out.where(F.col("measurement_start") == "2010-01-01T00:05:00").first()
    assert (mid.f2, mid.p2) == (expected[0], pytest.approx(expected[1]))


def test_last_reading_has_no_near_successor(spark):
    rows = [(1, 1, "2010-01-01T00:00:00", 10.0, 50.0, 5.0, 0.5), (1, 1, "2010-01-01T00:05:00", 20.0, 50.0, 5.0, 0.5)]
    out = {r.measurement_start: r for r in sensors.lane_gaps(_readings(spark, rows)).collect()}
    last = out["2010-01-01T00:05:00"]
    assert last.prev_near and not last.next_near and last.next_gap_s is None


def test_blend_example(spark):
    df = spark.createDataFrame([(12, 0.25, 18, 0.5, 10, 0.25), (1, None, 2, None, 3, None)],
                               "f1 long, p1 double, f2 long, p2 double, f3 long, p3 double")
    c = [F.col(x) for x in ("f1", "p1", "f2", "p2", "f3", "p3")]
    assert [r.b for r in df.select(sensors.blend_estimates(*c).alias("b")).collect()] == [15, 0]


def _panel(spark, counts, years=range(2003, 2015)):
    rows = [(1, "roadwork", y, n) for y, n in zip(years, counts)]
    return spark.createDataFrame(rows, "trial_id long, event_type string, year int, n long")


def test_trend_ridge_examples(spark):
    panel = _panel(spark, list(range(1, 12)) + [0])
    one = ridge_trend(panel, ["trial_id", "event_type"], 2003, 2013, 2014, 1.0).first()
    assert one.forecast == pytest.approx(11.945946, abs=1e-6)
    adaptive = forecast.adaptive_forecast(panel).first()
    assert adaptive.alpha == 15.0 and adaptive.forecast == pytest.approx(11.28, abs=1e-9)
    sparse = forecast.adaptive_forecast(_panel(spark, [9, 6, 3] + [0] * 9)).first()
    assert sparse.alpha == 30.0 and sparse.forecast == 0.0
    raw = ridge_trend(_panel(spark, [9, 6, 3] + [0] * 9), ["trial_id", "event_type"], 2003, 2013, 2014,
                      adaptive_alpha()).first()
    assert raw.forecast == pytest.approx(-1.706494, abs=1e-6)


def test_tree_extrapolates_right_most_leaf(spark):
    def last_leaf(counts, depth):
        return tree_forecast(_panel(spark, counts + [0]), ["trial_id", "event_type"], 2003, 2013, 2014, depth).first().forecast

    assert last_leaf([1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 7], 8) == 7.0
    # Depth 1: the best Gini split isolates {1, 1}; the right leaf ties 2, 3, 4, 5 -> 2.
    assert last_leaf([1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 7], 1) == 2.0
    assert last_leaf([0] * 11, 8) == 0.0


def test_cross_correlation_example(spark):
    df = spark.createDataFrame([("t", 0, 1.0, 0.0), ("t", 1, 2.0, 1.0), ("t", 2, 3.0, 2.0)],
                               "g string, i long, a double, b double")
    for block in (1, 2, 4096):
        got = {r.lag: r.c for r in cross_correlation(df, "g", "i", "a", "b", block=block).collect()}
        assert got == {-2: 2.0, -1: 5.0, 0: 8.0, 1: 3.0, 2: 0.0}


def test_knn_vote_ties_to_smaller_label(spark):
    nn = spark.createDataFrame([(1, l) for l in (7, 7, 2, 2)], "test_id long, train_label int")
    test = spark.createDataFrame([(1, 7)], "vec_id long, label int")
    assert digits.vote(nn, test).first().prediction == 2


def test_most_confused_pair_ties_to_last(spark):
    pred = spark.createDataFrame([(1, 7), (7, 1), (4, 9), (9, 4), (0, 0)], "label int, prediction int")
    top = digits.most_confused(digits.confusion(pred)).first()
    assert (top.label_i, top.label_j, top.n) == (4, 9, 2)


def _wiki(spark, pages):
    rows = []
    for i, (title, text) in enumerate(pages):
        rows.append((i, f"<page><title>{title}</title><ns>0</ns><id>{i}</id><revision><id>{i}</id>"
                        f"<text xml:space=\"preserve\">{text}</text></revision></page>"))
    rows.append((99, "<page><title>Broken</title><revision><text>no end"))
    return spark.createDataFrame(rows, "page_id long, page_xml string")


def test_link_graph_and_pagerank_example(spark):
    raw = _wiki(spark, [("A", "[[B]] [[B|x]] [[C c]] [[A]] [[Gone]]"), ("B", "[[ C c ]]"), ("C c", "[[A]]"), ("D", "none")])
    pages = wiki.parse_pages(raw)
    assert pages.count() == 4
    nodes, edges = wiki.graph(pages)
    assert sorted(tuple(r) for r in edges.collect()) == [("A", "B"), ("A", "C_c"), ("B", "C_c"), ("C_c", "A")]
    history, n = wiki.pagerank_ranks(nodes, edges)
    assert n == 4
    step1 = {r.title: r.rank for r in history[1].collect()}
    step8 = {r.title: r.rank for r in history[8].collect()}
    assert step1 == pytest.approx({"A": 0.25, "B": 0.14375, "C_c": 0.35625, "D": 0.0375})
    assert step8 == pytest.approx({"A": 0.2901467, "B": 0.1626219, "C_c": 0.2972314, "D": 0.0375}, abs=1e-7)
    assert sum(step8.values()) <= 1.0
    assert wiki.rank_report(history[8], n).count() == 0


def test_link_pattern_variants(spark):
    raw = _wiki(spark, [("P", "[[X|y]] [[ X ]] [[Line\nbreak]] [[Sec#tion]] [[]] [[A b|[[C]]"), ("X", "")])
    links = [r.dst for r in wiki.extract_links(wiki.parse_pages(raw)).collect()]
    assert sorted(links) == sorted(["X", "X", "Sec#tion", "A_b", "C"])


def test_entities_are_decoded(spark):
    raw = _wiki(spark, [("Q &amp; A", "x &lt;y&gt; [[R&amp;D]]")])
    page = wiki.parse_pages(raw).first()
    assert page.title == "Q & A" and page.text == "x <y> [[R&D]]"


def test_word_split_keeps_case_and_punctuation(spark):
    from tessera.plans.text import word_counts

    # A no-break space (U+00A0) is not ASCII white space, so it stays inside a word.
    lines = spark.createDataFrame([("The the, the\tThe\r\n",), ("  ",), ("caf\u00e9\u00a0bar x\x0b",)], "line string")
    got = {r.word: r.n for r in word_counts(lines).collect()}
    assert got == {"The": 2, "the,": 1, "the": 1, "caf\u00e9\u00a0bar": 1, "x": 1}


def test_log_ingest_quarantines_unparseable_lines(spark):
    from tessera.plans.weblog import ingest_log

    # Made-up log lines; the last three are deliberately malformed.
    rows = [(1, "01/May/2016", "10:00:00", "/a", 200, 5), (2, "01/may/2016", "23:59:59", "/b", None, None),
            (3, "1/May/2016", "10:00:00", "/c", 200, 1), (4, "31/Feb/2016", "10:00:00", "/d", 200, 1),
            (5, "01/May/2016", "25:00:00", "/e", 404, None)]
    log = spark.createDataFrame(rows, "client_id long, log_date string, log_time string, url string, "
                                      "response_code int, size long")
    good, bad = ingest_log(log)
    assert sorted((r.client_id, str(r.ts)) for r in good.collect()) == [
        (1, "2016-05-01 10:00:00"), (2, "2016-05-01 23:59:59")]
    assert sorted(r.client_id for r in bad.collect()) == [3, 4, 5]
