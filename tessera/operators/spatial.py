"""Point-in-box range join on a multi-level grid.

Spark plans a range predicate as a nested loop over all pairs. Here every box is cut
into the cells of a grid level fine enough for its size (at most ``cells_per_axis``
squared cells), every point gets one cell per level in use, and the join is an
equi-join on ``(level, cell_lat, cell_lon)`` followed by the exact inclusive test.
A box lives on exactly one level and a point falls in exactly one cell per level, so no
(point, box) pair can be produced twice, and a point on a shared edge or corner still
meets every box that holds it.

The exploded box side is small (boxes x a few cells). It is broadcast when its counted
row count is under ``broadcast_rows`` (250k rows, about 20 MB); otherwise the join
shuffles on the cell key and adaptive execution splits hot cells (skew join).

The number of pairs grows with points times boxes. ``count_in_boxes`` gives the number of points
in each box, and ``first_in_boxes`` the first of them, without making the pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import in_box, present
from tessera.operators.partitioning import spread_count

CORNERS = ("nw_lat", "nw_lon", "se_lat", "se_lon")


def valid_boxes(boxes: DataFrame) -> DataFrame:
    """Boxes that can hold a point: corners present and not swapped."""
    return boxes.where(
        present("nw_lat") & present("nw_lon") & present("se_lat") & present("se_lon")
        & (F.col("se_lat") <= F.col("nw_lat")) & (F.col("nw_lon") <= F.col("se_lon"))
    )


def default_cell_size(boxes: DataFrame, fallback: float = 0.1) -> float:
    """Base cell size near the median box side (one small aggregate over the boxes)."""
    side = F.greatest(F.col("nw_lat") - F.col("se_lat"), F.col("se_lon") - F.col("nw_lon"))
    row = valid_boxes(boxes).agg(F.percentile_approx(side, 0.5).alias("s")).first()
    s = row["s"] if row is not None else None
    if s is None or s <= 0:
        return fallback
    return max(float(s), 1e-4)


def _cell(value: str, size: F.Column) -> F.Column:
    return F.floor(F.col(value) / size).cast("long")


def box_join(
    points: DataFrame,
    boxes: DataFrame,
    lat: str = "latitude",
    lon: str = "longitude",
    cell_size: float | None = None,
    cells_per_axis: int = 4,
    broadcast_rows: int = 250_000,
    keep_corners: bool = False,
) -> DataFrame:
    """All (point, box) pairs with ``nw_lon <= lon <= se_lon`` and ``se_lat <= lat <= nw_lat``.

    ``points`` carries ``lat``/``lon``; ``boxes`` carries the four corners and any id
    columns. Null or NaN points and swapped boxes produce no pair. The result has every
    point column and every box column (corners dropped unless ``keep_corners``).
    """
    boxes = valid_boxes(boxes)
    base = cell_size if cell_size is not None else default_cell_size(boxes)
    span = F.greatest(F.col("nw_lat") - F.col("se_lat"), F.col("se_lon") - F.col("nw_lon"))
    # Smallest level whose cells make a box span at most ``cells_per_axis`` cells per axis.
    level = F.greatest(
        F.lit(0),
        F.coalesce(F.ceil(F.log2(span / F.lit(base * (cells_per_axis - 1)))), F.lit(0)),
    ).cast("int")
    size = F.lit(base) * F.pow(F.lit(2.0), F.col("_level"))
    leveled = boxes.withColumn("_level", level)
    # One small job over the boxes: the grid levels in use and the exploded box-side size.
    span_lat = _cell("nw_lat", size) - _cell("se_lat", size) + 1
    span_lon = _cell("se_lon", size) - _cell("nw_lon", size) + 1
    plan = leveled.agg(F.sort_array(F.collect_set("_level")).alias("levels"),
                       F.sum(span_lat * span_lon).alias("cells")).first()
    levels = list(plan["levels"] or [0])
    n_cells = plan["cells"] or 0

    box_cells = (
        leveled
        .withColumn("_size", size)
        .withColumn("_clat", F.explode(F.sequence(_cell("se_lat", F.col("_size")),
                                                  _cell("nw_lat", F.col("_size")))))
        .withColumn("_clon", F.explode(F.sequence(_cell("nw_lon", F.col("_size")),
                                                  _cell("se_lon", F.col("_size")))))
        .drop("_size")
    )
    point_cells = (
        points.where(present(lat) & present(lon))
        .withColumn("_level", F.explode(F.array(*[F.lit(v) for v in levels])))
        .withColumn("_size", size)
        .withColumn("_clat", _cell(lat, F.col("_size")))
        .withColumn("_clon", _cell(lon, F.col("_size")))
        .drop("_size")
    )
    if n_cells <= broadcast_rows:
        box_cells = F.broadcast(box_cells)
    joined = point_cells.join(box_cells, ["_level", "_clat", "_clon"], "inner")
    joined = joined.where(in_box(lat, lon)).drop("_level", "_clat", "_clon")
    return joined if keep_corners else joined.drop(*CORNERS)


def on_box_edge(lat: str = "latitude", lon: str = "longitude") -> F.Column:
    """True when a contained point lies on the boundary of its box."""
    return (
        (F.col(lat) == F.col("se_lat")) | (F.col(lat) == F.col("nw_lat"))
        | (F.col(lon) == F.col("nw_lon")) | (F.col(lon) == F.col("se_lon"))
    )


# ------------------------------------------------------------------------------ counts and first points without pairs

def _ranked_below(rank: np.ndarray, first: np.ndarray, last: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """For each range ``first <= place < last`` of ``rank``, how many of its values are below ``limit``.

    Values are parted by one bit after another, highest first. A range stays a range in each part, so
    every step handles all ranges at once.
    """
    found = np.zeros(len(limit), np.int64)
    for bit in reversed(range(len(rank).bit_length())):
        low = (rank >> bit & 1) == 0
        lows = np.r_[0, np.cumsum(low)]
        above = (limit >> bit & 1) == 1
        first_low, last_low = lows[first], lows[last]
        found += np.where(above, last_low - first_low, 0)
        first = np.where(above, lows[-1] + first - first_low, first_low)
        last = np.where(above, lows[-1] + last - last_low, last_low)
        rank = np.r_[rank[low], rank[~low]]
    return found


def _count_inside(lat: np.ndarray, lon: np.ndarray, nw_lat: np.ndarray, nw_lon: np.ndarray,
                  se_lat: np.ndarray, se_lon: np.ndarray) -> np.ndarray:
    """How many of the points lie in each box, edges included."""
    order = np.argsort(lon)
    lon, lat = lon[order], lat[order]
    by_lat = np.argsort(lat)
    rank = np.empty(len(lat), np.int64)
    rank[by_lat] = np.arange(len(lat))
    first, last = np.searchsorted(lon, nw_lon, "left"), np.searchsorted(lon, se_lon, "right")
    south, north = np.searchsorted(lat[by_lat], se_lat, "left"), np.searchsorted(lat[by_lat], nw_lat, "right")
    below = _ranked_below(rank, np.tile(first, 2), np.tile(last, 2), np.r_[south, north])
    return below[len(south):] - below[:len(south)]


def count_in_boxes(points: DataFrame, boxes: DataFrame, by: list[str], box_id: str = "trial_id", lat: str = "latitude",
                   lon: str = "longitude", slice_rows: int = 1_000_000, block_rows: int = 100_000) -> DataFrame:
    """``box_id``, the columns ``by`` and ``n``: how many points of each kind lie in each box, where there are any.

    A point's kind is its values of ``by``, none of them null. Where ``boxes`` has one of these columns too, a
    box only counts points that agree with it. Other columns of ``points`` tell equal points apart when a large
    kind is dealt over tasks. A task sorts up to about ``slice_rows`` points of one kind and looks up to about
    ``block_rows`` boxes up in them, so the work grows with points plus boxes, not with the pairs.
    """
    spark = points.sparkSession
    boxes = valid_boxes(boxes)
    blocks = max(1, -(-boxes.count() // block_rows))
    points = points.where(present(lat) & present(lon))
    kinds = points.groupBy(*by).agg(F.ceil(F.count(F.lit(1)) / slice_rows).cast("int").alias("_slices"))
    kinds = F.broadcast(kinds)  # one row for each kind
    shared = [c for c in by if c in boxes.columns]
    block = F.pmod(F.xxhash64(box_id, *CORNERS), F.lit(blocks)).cast("int")
    asked = boxes.select(box_id, *CORNERS, *shared, block.alias("_block"))
    if shared:
        asked = asked.join(kinds, shared)
    else:  # every box asks for every kind: the kinds are one short list
        known, columns = kinds.collect(), dict(kinds.dtypes)  # one row for each kind
        listed = F.arrays_zip(*[F.lit([row[c] for row in known]).cast(f"array<{columns[c]}>") for c in kinds.columns])
        asked = asked.select(box_id, *CORNERS, "_block", F.inline(listed)).toDF(box_id, *CORNERS, "_block", *kinds.columns)
    asked = asked.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)))
    dealt = points.withColumn("_hash", F.xxhash64(*points.columns)).join(kinds, by).select(
        *by, F.pmod("_hash", "_slices").cast("int").alias("_slice"), F.col(lat).alias("_lat"), F.col(lon).alias("_lon"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block"))
    keys = [*by, "_slice", "_block"]
    types = dict(asked.dtypes)
    schema = ", ".join(f"`{c}` {types[c]}" for c in [box_id, *by]) + ", n long"
    asked = asked.select(*[F.col(c).alias(c) for c in [box_id, *CORNERS, *keys]])  # both sides come from ``points``: tell their columns apart

    def count(key: tuple[pa.Scalar, ...], held: pa.Table, wanted: pa.Table) -> pa.Table:
        if not held.num_rows or not wanted.num_rows:
            n = np.zeros(wanted.num_rows, np.int64)
        else:
            n = _count_inside(held["_lat"].to_numpy(), held["_lon"].to_numpy(), *[wanted[c].to_numpy() for c in CORNERS])
        some = np.flatnonzero(n)
        kind = {c: pa.repeat(value, len(some)) for c, value in zip(by, key)}
        return pa.table({box_id: wanted[box_id].take(pa.array(some)), **kind, "n": pa.array(n[some])})

    # The tables are small in bytes and the counting is not: deal them over all cores.
    sides = [side.repartition(spread_count(spark), *keys).groupBy(*keys) for side in (dealt, asked)]
    counted = sides[0].cogroup(sides[1]).applyInArrow(count, schema)
    return counted.groupBy(box_id, *by).agg(F.sum("n").alias("n"))


def _first_inside(lat: np.ndarray, lon: np.ndarray, nw_lat: np.ndarray, nw_lon: np.ndarray,
                  se_lat: np.ndarray, se_lon: np.ndarray) -> np.ndarray:
    """Place of the first of the points that lies in each box, or -1.

    The places that may hold it are halved again and again for all boxes at once: the first half
    stays if a point of it is in the box.
    """
    n = len(lat)
    by_lon, by_lat = np.argsort(lon), np.argsort(lat)
    column, row = np.empty(n, np.int64), np.empty(n, np.int64)
    column[by_lon], row[by_lat] = np.arange(n), np.arange(n)
    west, east = np.searchsorted(lon[by_lon], nw_lon, "left"), np.searchsorted(lon[by_lon], se_lon, "right")
    south, north = np.searchsorted(lat[by_lat], se_lat, "left"), np.searchsorted(lat[by_lat], nw_lat, "right")
    found, half = np.zeros(len(west), np.int64), 1 << (n - 1).bit_length() >> 1
    while half:
        key = np.arange(n) // half * n + column  # the points of each stretch of places, from west to east
        order = np.argsort(key)
        begins = found // half * n
        first, last = np.searchsorted(key[order], begins + west), np.searchsorted(key[order], begins + east)
        below = _ranked_below(row[order], np.tile(first, 2), np.tile(last, 2), np.r_[south, north])
        found += np.where(below[len(south):] > below[:len(south)], 0, half)
        half >>= 1
    found = np.minimum(found, n - 1)
    inside = (nw_lon <= lon[found]) & (lon[found] <= se_lon) & (se_lat <= lat[found]) & (lat[found] <= nw_lat)
    return np.where(inside, found, -1)


def first_in_boxes(points: DataFrame, boxes: DataFrame, order: str, box_id: str = "trial_id", lat: str = "latitude",
                   lon: str = "longitude", slice_rows: int = 1_000_000, block_rows: int = 100_000) -> DataFrame:
    """``box_id`` and the columns of the point with the smallest ``order`` in each box that holds a point.

    Coordinates are left out. Tasks look up to about ``block_rows`` boxes up in up to about
    ``slice_rows`` points, so the work grows with points plus boxes, not with the pairs.
    """
    boxes, points = valid_boxes(boxes), points.where(present(lat) & present(lon))
    slices, blocks = max(1, -(-points.count() // slice_rows)), max(1, -(-boxes.count() // block_rows))
    kept = [c for c in points.columns if c not in (lat, lon)]
    dealt = points.withColumn("_slice", F.pmod(F.xxhash64(*points.columns), F.lit(slices)).cast("int")).withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = boxes.select(box_id, *CORNERS, F.pmod(F.xxhash64(box_id, *CORNERS), F.lit(blocks)).cast("int").alias("_block"),
                         F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("_slice"))
    types = dict(boxes.dtypes + points.dtypes)

    def find(held: pa.Table, wanted: pa.Table) -> pa.Table:
        held = held.sort_by(order)  # nulls last
        at = np.full(wanted.num_rows, -1)
        if held.num_rows and wanted.num_rows:
            at = _first_inside(held[lat].to_numpy(), held[lon].to_numpy(), *[wanted[c].to_numpy() for c in CORNERS])
        some = np.flatnonzero(at >= 0)
        point = held.select(kept).take(pa.array(at[some]))
        return pa.table([wanted[box_id].take(pa.array(some)), *point.columns], names=[box_id, *kept])

    sides = [side.groupBy("_slice", "_block") for side in (dealt, asked)]
    found = sides[0].cogroup(sides[1]).applyInArrow(find, ", ".join(f"`{c}` {types[c]}" for c in [box_id, *kept]))
    return found.groupBy(box_id).agg(F.min_by(F.struct(*kept), order).alias("_first")).select(box_id, "_first.*")
