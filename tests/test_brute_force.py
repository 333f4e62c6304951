"""Jobs without a SQL statement, checked against plain Python / NumPy brute force."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.plans import digits, forecast, sensors
from tessera.sources.tables import read_readings


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def lcs(a, b):
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b, 1):
            cur.append(prev[j - 1] + 1 if ca == cb else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def _random_strings(n, seed):
    rnd = random.Random(seed)
    base = ["Fenelka Noodle Bar", "Café Kamun Diner", "The Grill", "ab", "", "x", "Joper's Steakhouse"]
    out = set()
    while len(out) < n:
        s = list(rnd.choice(base))
        for _ in range(rnd.randint(0, 5)):
            op = rnd.random()
            pos = rnd.randint(0, len(s))
            if op < 0.4 and s:
                s[min(pos, len(s) - 1)] = rnd.choice("aeioué Z")
            elif op < 0.7:
                s.insert(pos, rnd.choice("aeioué Z"))
            elif s:
                del s[min(pos, len(s) - 1)]
        out.add("".join(s))
    return sorted(out)


def _listing_pairs(rows):
    pairs = []
    for i, x in enumerate(rows):
        for y in rows[i + 1:]:
            hi, lo = (x, y) if x["listing_id"] > y["listing_id"] else (y, x)
            pairs.append((hi, lo))
    return pairs


def test_cross_lane_estimate_equals_least_squares(spark, sf01):
    imputed = sensors.impute(read_readings(spark, sf01)).toPandas()
    got = sensors.cross_lane_estimate(spark, sf01).toPandas().set_index(["lane_id", "measurement_start"])["f1"]
    for zone, part in imputed.groupby("zone_id"):
        wide = part.pivot(index="measurement_start", columns="lane_id", values="flow").fillna(0.0).astype(float)
        lanes = list(wide.columns)
        for j, lane in enumerate(lanes):
            present = part[part.lane_id == lane].measurement_start
            if len(lanes) == 1:
                expected = np.zeros(len(present))
            else:
                x = np.column_stack([np.ones(len(wide))] + [wide[c].to_numpy() for c in lanes if c != lane])
                beta = np.linalg.lstsq(x, wide[lane].to_numpy(), rcond=None)[0]
                fitted = x @ beta
                expected = np.ceil(np.round(fitted[wide.index.get_indexer(present)], 6))
            actual = got.loc[[(lane, m) for m in present]].to_numpy()
            assert np.array_equal(actual, expected), (zone, lane)


def test_covariate_ridge_equals_numpy(spark, sf01):
    got = forecast.covariate_ridge_forecast(spark, sf01).toPandas().set_index(["trial_id", "event_type"])
    zones = forecast.assign_zones(forecast.read_trials(spark, sf01), forecast.read_lanes(spark, sf01))
    panel = forecast.with_covariates(forecast.yearly_panel(spark, sf01), zones,
                                     forecast.zone_covariates(read_readings(spark, sf01)), ["year"]).toPandas()
    assert len(got) == len(panel.groupby(["trial_id", "event_type"]))
    for (trial, etype), part in panel.groupby(["trial_id", "event_type"]):
        train = part[part.year <= 2013].sort_values("year")
        x = train[["year", "mean_flow", "mean_speed", "mean_occupancy"]].to_numpy(float)
        y = train["n"].to_numpy(float)
        # Ridge with an unpenalised intercept as an augmented least-squares problem.
        xa = np.vstack([np.column_stack([np.ones(len(x)), x]),
                        np.column_stack([np.zeros(4), np.eye(4)])])
        ya = np.concatenate([y, np.zeros(4)])
        coef = np.linalg.lstsq(xa, ya, rcond=None)[0]
        target = part[part.year == 2014][["year", "mean_flow", "mean_speed", "mean_occupancy"]].to_numpy(float)[0]
        assert got.loc[(trial, etype), "forecast"] == pytest.approx(coef[0] + target @ coef[1:], rel=1e-6, abs=1e-6)


def test_gaussian_nb_equals_numpy(spark, sf01):
    wf = digits.well_formed(spark, sf01).toPandas()
    train, test = wf[wf.split == "train"], wf[wf.split == "test"]
    xtr, ytr = np.vstack(train.pixels.to_numpy()), train.label.to_numpy()
    eps = 1e-9 * xtr.var(axis=0).max()
    classes = np.unique(ytr)
    xte = np.vstack(test.pixels.to_numpy())
    scores = []
    for c in classes:
        xc = xtr[ytr == c]
        m, v = xc.mean(0), xc.var(0) + eps
        ll = np.log(len(xc) / len(xtr)) - (np.log(2 * np.pi * v) / 2 + (xte - m) ** 2 / (2 * v)).sum(1)
        scores.append(ll)
    want = dict(zip(test.vec_id, classes[np.argmax(np.vstack(scores), axis=0)]))
    got = {r.test_id: r.prediction for r in digits.digit_gaussian_nb(spark, sf01).collect()}
    assert got == want


def test_linear_models_reach_accuracy_floor(spark, data_root):
    sf = f"{data_root}/sf0.1"
    wf = digits.well_formed(spark, sf)
    train, test = digits.split(wf, "train"), digits.split(wf, "test")
    assert train.count() >= 500
    for fit in (digits.logistic, digits.linear_svm):
        err = digits.error_rate(fit(train, test)).first().error_rate
        assert err <= 0.2


def test_flow_repair_blanks_missing_cells_and_writes_matrices(spark, sf01):
    repaired = sensors.flow_repair(spark, sf01)
    missing = sensors.missing_cells(spark, sf01).select("lane_id", "measurement_start")
    nulls = repaired.where(F.col("repaired").isNull()).select("lane_id", "measurement_start")
    assert nulls.exceptAll(missing).count() == 0 and missing.exceptAll(nulls).count() == 0
    assert repaired.count() == sensors.readings_table(spark, sf01).count()


def test_nested_series_flatten_to_box_counts(spark, odd):
    from tessera.plans import events

    nested = events.event_box_series(spark, odd)
    trials = events.read_trials(spark, odd).count()
    assert nested.count() == 6 * trials
    assert nested.where(F.col("series").isNull()).count() == 0
    flat = nested.select("trial_id", "event_type", F.inline("series"))
    counts = events.event_box_year_counts(spark, odd)
    assert flat.exceptAll(counts).count() == 0 and counts.exceptAll(flat).count() == 0
    years = [[e.year for e in r.series] for r in nested.collect()]
    assert all(y == sorted(y) for y in years)
