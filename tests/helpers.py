"""Comparison helpers: run reference SQL in DuckDB and compare result multisets."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "traffic_events", "prediction_trials", "lane_inventory", "lane_readings", "wiki_pages",
    "access_log", "restaurant_listings", "digit_vectors", "text_lines",
    "zone_matrix_lines", "adjacency_lines", "event_export_lines",
)


def duck_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalized(rows, digits=9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_rows, duck, digits=9):
    a = normalized([tuple(r) for r in spark_rows], digits)
    b = normalized(duck, digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs oracle {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
