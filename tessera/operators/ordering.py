"""Distributed row numbering, every-nth sampling and ordered slices.

``row_number()`` over a window without ``partitionBy`` pulls a whole table into one task.
``with_position`` instead range-partitions on the sort key, counts rows per range (one
small row per range and group), turns the counts into offsets, and numbers rows inside
each range. Every range partition stays bounded and the numbering is exact and
consecutive. The ranged table is checkpointed so counting and numbering see the same
range boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir


def _sort_cols(order: list[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def with_position(df: DataFrame, order: list[str | Column], group: list[str] | None = None,
                  name: str = "position", partitions: int | None = None, weight: str | None = None) -> DataFrame:
    """Adds a zero-based consecutive row number by ``order`` (within ``group`` if given).

    ``order`` must be a total order (end it with a unique key) for the numbering to be
    deterministic. With ``weight``, a row stands for so many, and gets the number of the first.
    """
    group = list(group or [])
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_dir(spark)
    keys = [F.col(g).asc_nulls_last() for g in group] + _sort_cols(order)
    ranged = (df.repartitionByRange(n, *keys)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))
    size = F.col(weight) if weight else F.lit(1)
    counts = ranged.groupBy("_range", *group).agg(F.sum(size).alias("_n"))
    # One row per (range, group): the running total over earlier ranges is the offset.
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    numbered = ranged.join(F.broadcast(offsets), ["_range", *group]) if _small(offsets) else \
        ranged.join(offsets, ["_range", *group])
    so_far = Window.partitionBy("_range", *group).orderBy(*_sort_cols(order)).rowsBetween(Window.unboundedPreceding, 0)
    return numbered.withColumn(name, (F.sum(size).over(so_far) - size + F.col("_offset")).cast("long")).drop("_range", "_offset")


def _small(offsets: DataFrame, limit: int = 1_000_000) -> bool:
    return offsets.count() <= limit


def every_nth(df: DataFrame, order: list[str | Column], n: int, group: list[str] | None = None,
              name: str = "position") -> DataFrame:
    """Rows numbered 0, n, 2n, ... by ``order`` (within ``group``), with their number."""
    return with_position(df, order, group, name).where(F.col(name) % n == 0)


def slice_rows(df: DataFrame, order: list[str | Column], start: int, stop: int, name: str = "position") -> DataFrame:
    """Rows numbered ``start`` to ``stop - 1`` by ``order``, with their number."""
    return with_position(df, order, name=name).where(F.col(name).between(start, stop - 1))


def top_k(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """First k rows by ``order`` with a 1-based rank (a top-k report: the limit is the feature)."""
    head = df.orderBy(*order).limit(k)
    # ``head`` holds at most k rows, so this unpartitioned window runs over k rows only.
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_neighbors(df: DataFrame, key: str, order: str, cols: list[str],
                   partitions: int | None = None) -> DataFrame:
    """Adds the previous and next row's values of ``cols`` within ``key`` by ``order``.

    Output columns: ``_prev_<c>``, ``_next_<c>`` and the flags ``_has_prev``,
    ``_has_next``. ``(key, order)`` must be unique and ``order`` non-null. Rows are range-partitioned on
    ``(key, order)``, so a key with a very long history is split over several ranges;
    lag/lead run inside each range and the first and last row of every range are
    stitched to the neighbouring ranges through a small boundary table (one row per
    range and key).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_dir(spark)
    ranged = (df.repartitionByRange(n, F.col(key), F.col(order))
              .withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))
    w = Window.partitionBy("_range", key).orderBy(order)
    # ``order`` is never null within a key, so the last row of a range is the one without a lead.
    local = (ranged.withColumn("_rn", F.row_number().over(w))
             .withColumn("_is_last", F.lead(order).over(w).isNull()))
    for c in cols:
        local = local.withColumn(f"_in_prev_{c}", F.lag(c).over(w)).withColumn(f"_in_next_{c}", F.lead(c).over(w))
    firsts = local.where(F.col("_rn") == 1).select("_range", key, *[F.col(c).alias(f"_first_{c}") for c in cols])
    lasts = local.where(F.col("_is_last")).select(
        "_range", key, *[F.col(c).alias(f"_last_{c}") for c in cols])
    across = Window.partitionBy(key).orderBy("_range")
    bounds = firsts.join(lasts, ["_range", key]).select(
        "_range", key,
        F.lag("_range").over(across).isNotNull().alias("_b_has_prev"),
        F.lead("_range").over(across).isNotNull().alias("_b_has_next"),
        *[F.lag(f"_last_{c}").over(across).alias(f"_b_prev_{c}") for c in cols],
        *[F.lead(f"_first_{c}").over(across).alias(f"_b_next_{c}") for c in cols])
    out = local.join(bounds, ["_range", key])
    first, last = F.col("_rn") == 1, F.col("_is_last")
    out = (out.withColumn("_has_prev", F.when(first, F.col("_b_has_prev")).otherwise(F.lit(True)))
           .withColumn("_has_next", F.when(last, F.col("_b_has_next")).otherwise(F.lit(True))))
    for c in cols:
        out = (out.withColumn(f"_prev_{c}", F.when(first, F.col(f"_b_prev_{c}")).otherwise(F.col(f"_in_prev_{c}")))
               .withColumn(f"_next_{c}", F.when(last, F.col(f"_b_next_{c}")).otherwise(F.col(f"_in_next_{c}"))))
    helpers = ["_range", "_rn", "_is_last", "_b_has_prev", "_b_has_next"]
    helpers += [f"{p}{c}" for c in cols for p in ("_in_prev_", "_in_next_", "_b_prev_", "_b_next_")]
    return out.drop(*helpers)


SPAN_SECONDS = 30 * 86_400  # a key's rows of so long a time come together in one task


def with_near_neighbors(df: DataFrame, key: str, seconds: str, cols: list[str], within: int) -> DataFrame:
    """Adds ``_prev_<c>`` and ``_next_<c>``: the values of ``cols`` in the rows before and after within
    ``key``, where these are less than ``within`` seconds away, else null.

    ``seconds`` is a row's time as a number, unique within its key; rows without one have no
    neighbours. A key is cut into spans of time, and rows near a border are also sent to the
    other side, so a long history is spread over tasks and no borders have to be joined.
    """
    own = F.floor(F.col(seconds) / SPAN_SECONDS)
    reached = [F.floor((F.col(seconds) + shift) / SPAN_SECONDS) for shift in (-within, 0, within)]
    spans = df.withColumn("_span", F.explode(F.array_distinct(F.array(*reached))))
    order = Window.partitionBy(key, "_span").orderBy(seconds)
    found = []
    for name, beside in (("_prev_", F.lag), ("_next_", F.lead)):
        near = F.abs(F.col(seconds) - beside(seconds).over(order)) < within
        found += [F.when(near, beside(c).over(order)).alias(name + c) for c in cols]
    return spans.select("*", *found).where(F.col("_span").eqNullSafe(own)).drop("_span")
