"""Many small per-series models, fitted in one pass.

A series is a handful of (year, features, count) points. One-feature ridge is closed
form and runs as built-in aggregates (``regr_sxx``/``regr_sxy``). Multi-feature ridge and
the classification tree collect each series' training points (a bounded list: one row
per training year) and solve whole Arrow batches of series at once in a pandas UDF.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.partitioning import spread


# --------------------------------------------------------------------------- one-feature ridge

def ridge_trend(panel: DataFrame, keys: list[str], first: int, last: int, target: int,
                alpha: float | Column = 1.0, x: str = "year", y: str = "n") -> DataFrame:
    """Ridge of y on year alone, fitted per series on first..last and evaluated at ``target``.

    With an unpenalised intercept the forecast is ybar + (target - xbar) * Sxy / (Sxx + alpha).
    ``alpha`` may be a column expression over the aggregates ``_positive`` (training years
    with y > 0). Returns keys, alpha, forecast and actual (y at ``target``).
    """
    train = F.col(x).between(first, last)
    yt, xt = F.when(train, F.col(y).cast("double")), F.when(train, F.col(x).cast("double"))
    moments = panel.groupBy(*keys).agg(
        F.avg(xt).alias("_xbar"), F.avg(yt).alias("_ybar"),
        F.regr_sxx(yt, xt).alias("_sxx"), F.regr_sxy(yt, xt).alias("_sxy"),
        F.count_if(train & (F.col(y) > 0)).alias("_positive"),
        F.max(F.when(F.col(x) == target, F.col(y))).alias("actual"),
    )
    a = alpha if isinstance(alpha, Column) else F.lit(float(alpha))
    moments = moments.withColumn("alpha", a.cast("double"))
    forecast = F.col("_ybar") + (F.lit(float(target)) - F.col("_xbar")) * F.col("_sxy") / (F.col("_sxx") + F.col("alpha"))
    return moments.select(*keys, "alpha", forecast.alias("forecast"), F.col("actual").cast("long"))


def adaptive_alpha(min_positive_years: int = 5, dense_alpha: float = 15.0, sparse_alpha: float = 30.0) -> Column:
    """Penalty chosen by how many training years saw events (more than five: the smaller one)."""
    return F.when(F.col("_positive") > min_positive_years, F.lit(dense_alpha)).otherwise(F.lit(sparse_alpha))


# --------------------------------------------------------------------------- multi-feature ridge

@F.arrow_udf(T.DoubleType())
def ridge_predict(points: pa.Array, target: pa.Array, alpha: pa.Array) -> pa.Array:
    """Solve a batch of ridge problems at once. ``points`` lists rows [x_1..x_p, y] of each
    series, ``target`` has the x to predict at; ``alpha`` is above 0. Null without points."""
    series = pc.list_parent_indices(points).to_numpy()
    fit, series = np.unique(series, return_inverse=True)
    if not len(fit):
        return pa.nulls(len(points), pa.float64())
    rows = points.flatten().flatten().to_numpy(zero_copy_only=False).reshape(len(series), -1)
    first = np.searchsorted(series, np.arange(len(fit)))
    mean = np.add.reduceat(rows, first) / np.bincount(series)[:, None]
    centred = rows - mean[series]
    x, y = centred[:, :-1], centred[:, -1]
    gram = np.add.reduceat(x[:, :, None] * x[:, None, :], first)
    gram += alpha.take(pa.array(fit)).to_numpy()[:, None, None] * np.eye(x.shape[1])
    beta = np.linalg.solve(gram, np.add.reduceat(x * y[:, None], first)[:, :, None])[:, :, 0]
    at = target.take(pa.array(fit)).flatten().to_numpy(zero_copy_only=False).reshape(len(fit), -1)
    out = np.full(len(points), np.nan)
    out[fit] = mean[:, -1] + ((at - mean[:, :-1]) * beta).sum(axis=1)
    return pa.array(out, from_pandas=True)


def ridge_features(panel: DataFrame, keys: list[str], features: list[str], first: int, last: int,
                   targets: list[int], alpha: float, x: str = "year", y: str = "n") -> DataFrame:
    """Ridge of y on (year, features) with an unpenalised intercept, per series, unclamped:
    ``keys``, year, forecast and actual for each of the ``targets`` that the panel has."""
    at = F.array(*[F.col(c).cast("double") for c in [x, *features]])
    grouped = panel.groupBy(*keys).agg(
        F.collect_list(F.when(F.col(x).between(first, last), F.concat(at, F.array(F.col(y).cast("double"))))).alias("_points"),
        F.collect_list(F.when(F.col(x).isin(targets), F.struct(F.col(x).alias("year"), at.alias("at"), F.col(y).alias("actual")))).alias("_targets"))
    wanted = spread(grouped).select(*keys, "_points", F.explode("_targets").alias("_target"))
    return wanted.select(*keys, "_target.year", ridge_predict("_points", "_target.at", F.lit(float(alpha))).alias("forecast"),
                         F.col("_target.actual").cast("long").alias("actual"))


# --------------------------------------------------------------------------- classification tree

@F.arrow_udf(T.DoubleType())
def tree_predict(points: pa.Array, depth: pa.Array) -> pa.Array:
    """Class that a Gini classification tree on one feature gives to a value beyond every x, for a
    batch of series at once. ``points`` lists rows [x, y] of each series. Null without points.

    Such a value always takes the right branch, so only the right-most path is grown: at each
    impure node the split with the lowest weighted Gini (ties to the lowest threshold) is chosen,
    until the depth limit or a pure node. The leaf predicts its most frequent class, ties to the
    smallest. A node is the end of its series from ``start`` on, and the sum of squared class
    counts on either side of a cut, which gives the Gini, is a running sum over its points.
    """
    out = np.full(len(points), np.nan)
    series = pc.list_parent_indices(points).to_numpy()
    if not len(series):
        return pa.array(out, from_pandas=True)
    x, y = points.flatten().flatten().to_numpy(zero_copy_only=False).reshape(len(series), 2).T
    order = np.lexsort((x, series))
    x, y, series = x[order], y[order], series[order]
    fit, series = np.unique(series, return_inverse=True)
    first = np.searchsorted(series, np.arange(len(fit)))
    end = np.r_[first[1:], len(x)]
    values, kind = np.unique(y, return_inverse=True)
    kind = np.unique(series * len(values) + kind, return_inverse=True)[1]  # a number for each class of each series
    by_kind = np.argsort(kind, kind="stable")
    seen = np.empty(len(x), np.int64)  # earlier points of the same series and class
    seen[by_kind] = np.arange(len(x)) - np.searchsorted(kind[by_kind], kind[by_kind])
    at, start = np.arange(len(x)), first.copy()
    limit = depth.take(pa.array(fit)).to_numpy()

    def before(steps: np.ndarray) -> np.ndarray:
        """Sum of the earlier steps in the series."""
        total = np.cumsum(steps) - steps
        return total - total[first][series]

    for level in range(int(limit.max())):
        inside = at >= start[series]
        size = np.bincount(kind[inside], minlength=kind.max() + 1)[kind]
        earlier = seen - np.bincount(kind[~inside], minlength=kind.max() + 1)[kind]
        left = before(np.where(inside, 2 * earlier + 1, 0))
        after = np.where(inside, 2 * (size - earlier) - 1, 0)
        right = np.add.reduceat(after, first)[series] - before(after)
        cut = inside & (at > start[series]) & np.r_[False, x[1:] != x[:-1]]
        purity = np.where(cut, left / np.maximum(at - start[series], 1) + right / (end[series] - at), -1.0)
        best = np.maximum.reduceat(purity, first)
        impure = np.add.reduceat(inside & (size < (end - start)[series]), first) > 0
        chosen = np.minimum.reduceat(np.where(purity >= best[series] - 1e-9, at, len(x)), first)
        grows = impure & (best >= 0) & (level < limit)
        if not grows.any():
            break
        start = np.where(grows, chosen, start)
    size = np.bincount(kind[at >= start[series]], minlength=kind.max() + 1)[kind]
    leaf = np.lexsort((y, -size, series))
    out[fit] = y[leaf[first]]
    return pa.array(out, from_pandas=True)


def tree_forecast(panel: DataFrame, keys: list[str], first: int, last: int, target: int,
                  max_depth: int = 8, x: str = "year", y: str = "n") -> DataFrame:
    train = F.col(x).between(first, last)
    grouped = panel.groupBy(*keys).agg(
        F.collect_list(F.when(train, F.array(F.col(x).cast("double"), F.col(y).cast("double")))).alias("_points"),
        F.max(F.when(F.col(x) == target, F.col(y))).alias("actual"),
    )
    return spread(grouped).select(*keys, tree_predict("_points", F.lit(max_depth)).alias("forecast"),
                          F.col("actual").cast("long"))
