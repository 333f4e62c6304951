"""Event forecasting per map box and type: trend and covariate ridge, tree, and their scores.

The whole job is one lazy plan for every box and type: box counts -> dense yearly panel
-> per-series model -> residuals -> error per type -> pooled error.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import present, year_prefix, two_digit_field
from tessera.operators.ordering import with_position
from tessera.operators.partitioning import spread
from tessera.operators.series_models import (
    adaptive_alpha,
    ridge_features,
    ridge_trend,
    tree_forecast as _tree_forecast,
)
from tessera.operators.spatial import first_in_boxes
from tessera.plans.events import box_year_counts, dense_series, month_counts
from tessera.plans.sensors import distinct_readings
from tessera.session import checkpoint_dir, run_dir
from tessera.sources.sinks import write_delimited
from tessera.sources.tables import read_events, read_lanes, read_readings, read_trials

TRAIN = (2003, 2013)
TARGET = 2014
FUTURE = (2015, 2016)
SERIES = ["trial_id", "event_type"]
COVARIATES = ["mean_flow", "mean_speed", "mean_occupancy"]


def yearly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    trials = read_trials(spark, data_dir)
    return dense_series(box_year_counts(read_events(spark, data_dir), trials), trials, TRAIN[0], TARGET)


# --------------------------------------------------------------------------- trend forecasts

def trend_forecast(panel: DataFrame, alpha: float = 1.0) -> DataFrame:
    return ridge_trend(panel, SERIES, TRAIN[0], TRAIN[1], TARGET, alpha)


def adaptive_forecast(panel: DataFrame) -> DataFrame:
    """Trend ridge with alpha 15 when more than five training years saw events, else 30; clamped at 0."""
    fit = ridge_trend(panel, SERIES, TRAIN[0], TRAIN[1], TARGET, adaptive_alpha())
    return fit.withColumn("forecast", F.greatest(F.col("forecast"), F.lit(0.0)))


def residuals(forecasts: DataFrame) -> DataFrame:
    err = F.col("forecast") - F.col("actual")
    return forecasts.select(*SERIES, "forecast", "actual", (err * err).alias("sq_error"))


def rmse_by_type(res: DataFrame) -> DataFrame:
    return res.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("n_series"), F.sqrt(F.avg("sq_error")).alias("rmse"))


def pooled_rmse(rmse: DataFrame, periods: int = 12) -> DataFrame:
    pooled = F.sqrt(F.avg(F.col("rmse") * F.col("rmse")))
    return rmse.agg(pooled.alias("pooled_rmse"), (pooled / periods).alias("pooled_rmse_per_month"))


def trend_ridge_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per box and type, the 2014 count forecast by a ridge line on year (alpha 1)."""
    return trend_forecast(yearly_panel(spark, data_dir)).select(*SERIES, "forecast", "actual")


def adaptive_ridge_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per box and type, ridge trend forecast whose penalty depends on how many years saw events; clamped at 0."""
    return adaptive_forecast(yearly_panel(spark, data_dir)).select(*SERIES, "alpha", "forecast", "actual")


def forecast_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adaptive ridge forecast, actual 2014 count and squared error per box and type."""
    return residuals(adaptive_forecast(yearly_panel(spark, data_dir)))


def forecast_rmse_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole trend job: panel, adaptive ridge per series, written forecasts and per-type RMSE."""
    out = run_dir(spark, "forecast_rmse_by_type")
    res = residuals(adaptive_forecast(yearly_panel(spark, data_dir)))
    res.write.mode("errorifexists").partitionBy("event_type").parquet(out + "/forecasts")
    written = spark.read.parquet(out + "/forecasts")
    rmse = rmse_by_type(written)
    rmse.write.mode("errorifexists").parquet(out + "/rmse_by_type")
    return spark.read.parquet(out + "/rmse_by_type").select("event_type", "n_series", "rmse")


def forecast_pooled_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root of the mean squared per-type RMSE of the adaptive forecast, and that per month."""
    return pooled_rmse(rmse_by_type(residuals(adaptive_forecast(yearly_panel(spark, data_dir)))))


# --------------------------------------------------------------------------- cross-correlation

def _block_correlate(a_idx, a_val, b_idx, b_val):
    """Partial c[k] = sum a[i+k] b[i] between one block of a and one block of b."""
    a_idx, b_idx = np.asarray(a_idx, dtype=np.int64), np.asarray(b_idx, dtype=np.int64)
    a0, b0 = a_idx.min(), b_idx.min()
    a = np.zeros(a_idx.max() - a0 + 1)
    b = np.zeros(b_idx.max() - b0 + 1)
    a[a_idx - a0] = a_val
    b[b_idx - b0] = b_val
    full = np.correlate(a, b, mode="full")  # full[j] pairs a[i + j - (len(b) - 1)] with b[i]
    lags = np.arange(len(full)) - (len(b) - 1) + (a0 - b0)
    return lags, full


def _correlate_batch(a_idx: pd.Series, a_val: pd.Series, b_idx: pd.Series, b_val: pd.Series) -> pd.Series:
    out = []
    for ai, av, bi, bv in zip(a_idx, a_val, b_idx, b_val):
        lags, vals = _block_correlate(ai, av, bi, bv)
        out.append([{"lag": int(k), "c": float(v)} for k, v in zip(lags, vals)])
    return pd.Series(out)


correlate_blocks = F.pandas_udf(_correlate_batch, T.ArrayType(T.StructType([
    T.StructField("lag", T.LongType()), T.StructField("c", T.DoubleType())])))


def cross_correlation(df: DataFrame, group: str, index: str, a: str, b: str, block: int = 4096) -> DataFrame:
    """Unnormalised c[k] = sum_i a[i+k] * b[i] at every lag -(m-1)..(m-1), per group.

    Indices start at 0 and are cut into blocks of ``block`` values; every pair of blocks of one
    group is correlated in numpy and the partial sums are added per lag in Spark. A block is sent
    to each partner by number, so the pairs of a large group are spread over tasks. Work is
    quadratic in the series length, as the full set of lags is.
    """
    sides = df.groupBy(group, F.floor(F.col(index) / block).alias("_block")).agg(
        F.collect_list(F.col(index)).alias("_idx"),
        F.collect_list(F.col(a).cast("double")).alias("_a"),
        F.collect_list(F.col(b).cast("double")).alias("_b"))
    m = df.groupBy(group).agg(F.count(F.lit(1)).alias("_m"), F.floor(F.max(index) / block).alias("_last"))
    left = sides.join(m, group).select(group, F.explode(F.sequence(F.lit(0).cast("long"), "_last")).alias("_block"),
                                       F.col("_idx").alias("_ai"), F.col("_a").alias("_av"))
    right = sides.select(group, "_block", F.col("_idx").alias("_bi"), F.col("_b").alias("_bv"))
    partial = spread(left.join(right, [group, "_block"])).select(
        group, F.explode(correlate_blocks("_ai", "_av", "_bi", "_bv")).alias("_p"))
    return (partial.groupBy(group, F.col("_p.lag").alias("lag")).agg(F.sum("_p.c").alias("c"))
            .join(m, group).where(F.abs("lag") < F.col("_m")).drop("_m", "_last"))


def forecast_cross_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-correlation of adaptive forecasts and actual counts over boxes, at every lag, per type."""
    trials = with_position(read_trials(spark, data_dir).select("trial_id"), ["trial_id"], name="_i")
    fc = adaptive_forecast(yearly_panel(spark, data_dir)).join(trials, "trial_id")
    return cross_correlation(fc, "event_type", "_i", "forecast", "actual").select(
        "event_type", F.col("lag").cast("long"), "c")


# --------------------------------------------------------------------------- zones and covariates

def assign_zones(trials: DataFrame, lanes: DataFrame) -> DataFrame:
    """Zone of the lane with the smallest lane_id inside each box; boxes with no lane drop out."""
    pts = lanes.select("lane_id", "zone_id", "latitude", "longitude")
    boxes = trials.select("trial_id", "nw_lat", "nw_lon", "se_lat", "se_lon")
    return first_in_boxes(pts, boxes, "lane_id")


def trial_zone_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each box's zone: that of the lane with the smallest id inside it; boxes without a lane drop out."""
    return assign_zones(read_trials(spark, data_dir), read_lanes(spark, data_dir)).select(
        "trial_id", "lane_id", "zone_id")


def zone_covariates(readings: DataFrame, monthly: bool = False) -> DataFrame:
    """Mean flow, speed and occupancy per zone and year (and month), NaN and null skipped."""
    r = distinct_readings(readings)
    keys = [F.col("zone_id"), year_prefix("measurement_start").alias("year")]
    if monthly:
        keys.append(two_digit_field("measurement_start", 6).alias("month"))
    out = r.groupBy(*keys).agg(
        F.avg(F.when(present("flow"), F.col("flow"))).alias("mean_flow"),
        F.avg(F.when(present("speed"), F.col("speed"))).alias("mean_speed"),
        F.avg(F.when(present("occupancy"), F.col("occupancy"))).alias("mean_occupancy"),
    )
    # A reading whose year (or month) cannot be read belongs to no period.
    periods = ["year", "month"] if monthly else ["year"]
    return out.dropna(subset=periods)


def zone_yearly_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean flow, speed and occupancy per zone and year, the yearly forecast covariates."""
    return zone_covariates(read_readings(spark, data_dir))


def zone_monthly_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean flow, speed and occupancy per zone, year and month, the monthly forecast covariates."""
    return zone_covariates(read_readings(spark, data_dir), monthly=True)


def _stored(covariates: DataFrame) -> DataFrame:
    """A few rows for each zone that come from all readings: stored, so that several uses read those once."""
    checkpoint_dir(covariates.sparkSession)
    return covariates.checkpoint()


def pad_with_mean(yearly: DataFrame, years=FUTURE) -> DataFrame:
    """Adds each missing future year of a zone with the zone's column means."""
    yearly = _stored(yearly)
    means = yearly.groupBy("zone_id").agg(*[F.avg(c).alias(c) for c in COVARIATES])
    wanted = means.withColumn("year", F.explode(F.array(*[F.lit(y) for y in years])))
    missing = wanted.join(yearly.select("zone_id", "year"), ["zone_id", "year"], "left_anti")
    cols = ["zone_id", "year", *COVARIATES, "padded"]
    return (yearly.withColumn("padded", F.lit(False)).select(*cols)
            .unionByName(missing.withColumn("padded", F.lit(True)).select(*cols)))


def covariates_mean_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly zone covariates extended to 2015 and 2016 with each zone's column means."""
    return pad_with_mean(zone_covariates(read_readings(spark, data_dir)))


def carry_season(monthly: DataFrame, periods=((2015, 12), (2016, 6))) -> DataFrame:
    """Copies each zone's last full year into the wanted future months, never replacing rows."""
    monthly = _stored(monthly)
    full = (monthly.groupBy("zone_id", "year").agg(F.count_distinct("month").alias("_months"))
            .where(F.col("_months") == 12).groupBy("zone_id").agg(F.max("year").alias("_src")))
    wanted = [(y, m) for y, last in periods for m in range(1, last + 1)]
    grid = full.withColumn("_p", F.explode(F.array(*[
        F.struct(F.lit(y).alias("year"), F.lit(m).alias("month")) for y, m in wanted])))
    grid = grid.select("zone_id", "_src", F.col("_p.year").alias("year"), F.col("_p.month").alias("month"))
    src = monthly.select("zone_id", F.col("year").alias("_src"), "month", *COVARIATES)
    carried = grid.join(src, ["zone_id", "_src", "month"]).drop("_src")
    carried = carried.join(monthly.select("zone_id", "year", "month"), ["zone_id", "year", "month"], "left_anti")
    cols = ["zone_id", "year", "month", *COVARIATES, "carried"]
    return (monthly.withColumn("carried", F.lit(False)).select(*cols)
            .unionByName(carried.withColumn("carried", F.lit(True)).select(*cols)))


def covariates_season_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly zone covariates with 2015 and early 2016 copied from each zone's last full year."""
    return carry_season(zone_covariates(read_readings(spark, data_dir), monthly=True))


# --------------------------------------------------------------------------- covariate ridge

def with_covariates(panel: DataFrame, zones: DataFrame, covariates: DataFrame, on: list[str]) -> DataFrame:
    """Attach a zone's covariates to each (trial, year); absent or null values become 0."""
    p = panel.join(zones.select("trial_id", "zone_id"), "trial_id")
    p = p.join(covariates.select("zone_id", *on, *COVARIATES), ["zone_id", *on], "left")
    return p.select(*[c for c in p.columns if c not in COVARIATES],
                    *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in COVARIATES])


def covariate_forecasts(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    zones = assign_zones(read_trials(spark, data_dir), read_lanes(spark, data_dir))
    panel = with_covariates(yearly_panel(spark, data_dir), zones,
                            zone_covariates(read_readings(spark, data_dir)), ["year"])
    fit = ridge_features(panel, [*SERIES, "zone_id"], COVARIATES, TRAIN[0], TRAIN[1], [TARGET], alpha)
    return fit.select(*SERIES, "zone_id", "forecast", "actual")


def covariate_ridge_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per box and type, ridge forecast of 2014 on year and the zone's yearly covariates (alpha 1)."""
    return covariate_forecasts(spark, data_dir)


def covariate_forecast_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole covariate job: per-series forecasts written with type labels, per-type and pooled RMSE."""
    out = run_dir(spark, "covariate_forecast_rmse")
    covariate_forecasts(spark, data_dir).write.mode("errorifexists").parquet(out + "/forecasts")
    per_type = rmse_by_type(residuals(spark.read.parquet(out + "/forecasts")))
    pool = per_type.agg(F.lit(None).cast("string").alias("event_type"),
                        F.sum("n_series").cast("long").alias("n_series"),
                        F.sqrt(F.avg(F.col("rmse") * F.col("rmse"))).alias("rmse"))
    return per_type.select("event_type", F.col("n_series").cast("long"), "rmse").unionByName(pool)


def future_event_forecast(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Expected events per box and type in the years still to come, by the covariate ridge
    on the zones' padded covariates; written as delimited text with a header as well."""
    trials = read_trials(spark, data_dir)
    zones = assign_zones(trials, read_lanes(spark, data_dir))
    panel = dense_series(box_year_counts(read_events(spark, data_dir), trials), trials, TRAIN[0], max(FUTURE))
    panel = with_covariates(panel, zones, pad_with_mean(zone_covariates(read_readings(spark, data_dir)), FUTURE), ["year"])
    fit = ridge_features(panel, [*SERIES, "zone_id"], COVARIATES, TRAIN[0], TRAIN[1], list(FUTURE), alpha)
    out = run_dir(spark, "future_event_forecast")
    fit.select(*SERIES, "year", "zone_id", "forecast").write.mode("errorifexists").parquet(out + "/forecasts")
    written = spark.read.parquet(out + "/forecasts")
    write_delimited(written, out + "/forecasts_csv")
    return written


def forecast_nonnegative_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every covariate ridge forecast of a type is non-negative, and how many are not."""
    fc = covariate_forecasts(spark, data_dir)
    return fc.groupBy("event_type").agg(
        F.bool_and(F.col("forecast") >= 0).alias("all_nonnegative"),
        F.count_if(F.col("forecast") < 0).alias("n_negative"))


def monthly_covariate_ridge_forecast(spark: SparkSession, data_dir: str, alpha: float = 30.0) -> DataFrame:
    """Per box and type, ridge forecast of the box's month in 2014 on year and monthly covariates (alpha 30)."""
    trials = read_trials(spark, data_dir)
    zones = assign_zones(trials, read_lanes(spark, data_dir))
    panel = month_counts(read_events(spark, data_dir), trials, TRAIN[0], TARGET)
    panel = with_covariates(panel, zones, zone_covariates(read_readings(spark, data_dir), monthly=True),
                            ["year", "month"])
    fit = ridge_features(panel, [*SERIES, "zone_id", "month"], COVARIATES, TRAIN[0], TRAIN[1], [TARGET], alpha)
    return fit.select(*SERIES, "zone_id", "month", "forecast", "actual")


# --------------------------------------------------------------------------- tree

def tree_forecast(spark: SparkSession, data_dir: str, max_depth: int = 8) -> DataFrame:
    """Per-series classification tree on year; the holdout year is scored by squared error."""
    fit = _tree_forecast(yearly_panel(spark, data_dir), SERIES, TRAIN[0], TRAIN[1], TARGET, max_depth)
    return residuals(fit)


def tree_forecast_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE per event type of the per-series classification-tree forecast."""
    return rmse_by_type(tree_forecast(spark, data_dir))
