"""The whole flow repair against a plain computation, and its matrices read back."""

import math
from collections import defaultdict
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F
from tessera.operators.ordering import with_near_neighbors
from tessera.plans import sensors
from tessera.session import output_root
from tessera.sources.tables import read_readings


def known(x):
    return None if x is None or math.isnan(x) else x


def up(x):
    return math.ceil(round(x, 6))


def plain_repair(readings):
    """(lane, time) -> repaired flow and blended flow, zone by zone."""
    zones = defaultdict(lambda: defaultdict(dict))
    for r in readings:
        zones[r.zone_id][r.measurement_start][r.lane_id] = (known(r.flow), known(r.prob))
    out = {}
    for times in zones.values():
        lanes = sorted({lane for row in times.values() for lane in row})
        flow, prob, missing = {}, {}, set()
        for time, row in times.items():
            probs = [p for _, p in row.values() if p is not None]
            fill = sum(f * p for f, p in row.values() if f is not None and p is not None) / sum(probs) if sum(probs) > 0 else 0
            for lane, (f, p) in row.items():
                flow[lane, time] = up(fill if f is None else f)
                prob[lane, time] = p if p is not None else sum(probs) / len(probs) if probs else None
                missing |= {(lane, time)} if f is None else set()
        order = sorted(times)
        x = np.array([[flow.get((lane, time), 0) for lane in lanes] for time in order], float)
        for j, lane in enumerate(lanes):
            others = np.column_stack([np.ones(len(x)), np.delete(x, j, axis=1)])
            fit = others @ np.linalg.lstsq(others, x[:, j], rcond=None)[0]
            own = [i for i, time in enumerate(order) if (lane, time) in flow]
            for at, i in enumerate(own):
                key = lane, order[i]
                rest = [prob[other, order[i]] for other in lanes if other != lane and prob.get((other, order[i])) is not None]
                f1, p1 = (0, 0) if len(lanes) == 1 else (up(fit[i]), sum(rest) / len(rest) if rest else 0)
                near = []
                for k in (at - 1, at + 1):
                    if 0 <= k < len(own) and abs((datetime.fromisoformat(order[own[k]]) - datetime.fromisoformat(order[i])).total_seconds()) < 600:
                        near.append((flow[lane, order[own[k]]], prob[lane, order[own[k]]] or 0))
                f2, p2 = near[0] if near else (flow[key], prob[key] or 0)
                if len(near) == 2:
                    (fa, pa), (fb, pb) = near
                    w = pa / (pa + pb + 1)
                    f2, p2 = up(w * fa + (1 - w) * fb), min(pa, pb)
                parts = [(f1, p1), (f2, p2), (flow[key], prob[key] or 0)]
                weight = sum(p for _, p in parts)
                blended = up(sum(f * p for f, p in parts) / weight) if weight else 0
                out[key] = None if key in missing else blended, blended
    return out


def test_repair_equals_a_plain_computation(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    want = plain_repair(read_readings(spark, data_dir).collect())
    blended = {(r.lane_id, r.measurement_start): r.blended for r in sensors.flow_blend(spark, data_dir).collect()}
    assert blended == {key: b for key, (_, b) in want.items()}
    rows = sensors.flow_repair(spark, data_dir).collect()
    assert {(r.lane_id, r.measurement_start): r.repaired for r in rows} == {key: r for key, (r, _) in want.items()}

    folders = spark._jvm.org.apache.hadoop.fs.Path(output_root(spark) + "/flow_repair").getFileSystem(
        spark._jsc.hadoopConfiguration()).listStatus(spark._jvm.org.apache.hadoop.fs.Path(output_root(spark) + "/flow_repair"))
    newest = max(str(f.getPath()) for f in folders)
    written = defaultdict(list)
    for r in spark.read.text(newest + "/matrices").select("zone_id", "value", F.col("_metadata.file_path").alias("file"),
                                                          F.monotonically_increasing_id().alias("row")).collect():
        written[r.zone_id].append((r.file, r.row, r.value))
    cells = defaultdict(dict)
    for r in rows:
        cells[r.zone_id][r.measurement_start, r.lane_id] = r.repaired
    for zone, repaired in cells.items():
        lanes = sorted({lane for _, lane in repaired})
        lines = ["\t".join("" if repaired.get((time, lane)) is None else str(repaired[time, lane]) for lane in lanes)
                 for time in sorted({time for time, _ in repaired})]
        assert [value for *_, value in sorted(written[zone])] == lines


def test_near_neighbors_across_spans(spark):
    span = 30 * 86_400
    seconds = [0, 599, 1199, span - 300, span, span + 600, 2 * span - 1, 2 * span + 598, None]
    rows = with_near_neighbors(spark.createDataFrame([(1, s) for s in seconds], "k int, s long"), "k", "s", ["s"], 600).collect()
    assert sorted(((r.s, r._prev_s, r._next_s) for r in rows), key=str) == sorted([
        (0, None, 599), (599, 0, None), (1199, None, None), (span - 300, None, span), (span, span - 300, None), (span + 600, None, None),
        (2 * span - 1, None, 2 * span + 598), (2 * span + 598, 2 * span - 1, None), (None, None, None)], key=str)
