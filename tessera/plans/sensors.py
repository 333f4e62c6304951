"""Detector lane readings: ingest, plausibility scoring, profiles and flow repair.

Readings are a long table ``(zone_id, lane_id, measurement_start, flow, speed, occupancy,
prob)``. Windows run over one zone *time* (its lanes) or one *lane* (its time line),
never over a whole zone, because a single zone may hold a large share of all rows.
Per-zone statistics are aggregated (map-side combined) and joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import ceil6, hour_after_t, nan_to_null, present, right_closed_bin
from tessera.operators.lanes import cross_lane_fit, rows_by_time
from tessera.operators.ordering import every_nth, top_k, with_near_neighbors, with_neighbors
from tessera.operators.stats import exact_quantiles
from tessera.session import run_dir
from tessera.sources.sinks import write_delimited, write_zone_matrices
from tessera.sources.tables import read_lanes, read_readings

MEASURES = ("flow", "speed", "occupancy")
# Histogram edges per measure: (first edge, bin width, number of bins).
HISTOGRAM_EDGES = {
    "flow": (-50.0, 20.0, 17),
    "speed": (-100.0, 20.0, 14),
    "occupancy": (-10.0, 20.0, 15),
}
SPEED_BINS = HISTOGRAM_EDGES["speed"]
NEAR_SECONDS = 600

ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})$"


# --------------------------------------------------------------------------- basics

def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per (lane_id, measurement_start); repeats are verbatim copies, NaN-safe."""
    return readings.distinct()


def parse_start(c: str = "measurement_start") -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` as a zone-less timestamp (null when malformed); one format
    check, then fixed-position fields, so no time zone or daylight-saving rule applies."""
    text = F.col(c)
    fields = [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)]
    parts = [F.substring(text, pos, n).cast("int") for pos, n in fields]
    return F.when(text.rlike(ISO), F.try_make_timestamp_ntz(*parts))


def complete() -> Column:
    return present("flow") & present("speed") & present("occupancy")


def plausible() -> Column:
    """Physically plausible complete reading: moving traffic, or an idle or jammed detector."""
    f, s, o = F.col("flow"), F.col("speed"), F.col("occupancy")
    moving = (f > 0) & (s > 0) & (o >= 0) & (o <= 100)
    stopped = (f == 0) & (s == 0) & ((o == 0) | (o == 100))
    return complete() & (moving | stopped)


def readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_readings(read_readings(spark, data_dir))


# --------------------------------------------------------------------------- ingest and validity

def ingest_readings(readings: DataFrame) -> DataFrame:
    r = distinct_readings(readings)
    return r.select(
        "zone_id", "lane_id", parse_start().alias("ts"),
        *[nan_to_null(c).alias(c) for c in (*MEASURES, "prob")],
        F.coalesce(plausible(), F.lit(False)).alias("valid"))


def readings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings written partitioned by zone; returns the written table."""
    out = run_dir(spark, "readings_ingest") + "/readings"
    ingest_readings(read_readings(spark, data_dir)).write.mode("errorifexists").partitionBy("zone_id").parquet(out)
    back = spark.read.parquet(out)
    return back.select(F.col("zone_id").cast("long"), "lane_id", "ts", *MEASURES, "prob", "valid")


def reading_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, distinct readings split into incomplete, plausible and implausible."""
    r = readings_table(spark, data_dir)
    return r.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~complete()).alias("n_incomplete"),
        F.count_if(plausible()).alias("n_valid"),
        F.count_if(complete() & ~plausible()).alias("n_invalid"))


def missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading cells whose flow is missing, with whether the confidence is missing too."""
    r = readings_table(spark, data_dir).where(~present("flow"))
    return r.select("zone_id", "lane_id", "measurement_start", (~present("prob")).alias("prob_missing"))


def top_roads_by_lanes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k roads with the most detector lanes (a top-k report), ties by road name."""
    lanes = read_lanes(spark, data_dir).where(F.col("road").isNotNull())
    counts = lanes.groupBy("road").agg(F.count(F.lit(1)).alias("n_lanes"))
    return top_k(counts, [F.desc("n_lanes"), F.asc("road")], k).select("rank", "road", "n_lanes")


def lane_reading_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per inventory lane, the first and last reading, reading count and missing flows."""
    r = readings_table(spark, data_dir)
    per_lane = r.groupBy("lane_id").agg(
        F.min("measurement_start").alias("first_start"), F.max("measurement_start").alias("last_start"),
        F.count(F.lit(1)).alias("n_readings"), F.count_if(~present("flow")).alias("n_missing_flow"))
    lanes = read_lanes(spark, data_dir).select("lane_id", "zone_id", "road")
    return lanes.join(per_lane, "lane_id", "left").select(
        "lane_id", "zone_id", "road", "first_start", "last_start",
        F.coalesce("n_readings", F.lit(0)).cast("long").alias("n_readings"),
        F.coalesce("n_missing_flow", F.lit(0)).cast("long").alias("n_missing_flow"))


# --------------------------------------------------------------------------- plausibility scores

def _chi2_term(value: str, mean: str) -> Column:
    d = F.col(value) - F.col(mean)
    return d * d / F.col(mean)


def chi2_scores(readings: DataFrame) -> DataFrame:
    """Complete readings with validity and, for valid ones, the chi-square style score."""
    r = distinct_readings(readings).where(complete()).withColumn("valid", plausible())
    means = r.where("valid").groupBy("zone_id").agg(
        F.avg("flow").alias("_mf"), F.avg("speed").alias("_ms"), F.avg("occupancy").alias("_mo"))
    # One row per zone joined back (adaptive execution broadcasts it when small) instead of
    # a window over a whole, possibly hot, zone.
    r = r.join(means, "zone_id", "left")
    score = _chi2_term("flow", "_mf") + _chi2_term("speed", "_ms") + _chi2_term("occupancy", "_mo")
    return r.withColumn("score", F.when(F.col("valid"), score)).drop("_mf", "_ms", "_mo")


def score_bin(score: str = "score", width: float = 10.0) -> Column:
    """k with width*k < score <= width*(k+1), k >= 0; a zero or negative score has no bin."""
    s = F.col(score)
    guess = F.ceil(s / F.lit(width)).cast("long") - 1
    k = (F.when(s <= guess * F.lit(width), guess - 1)
         .when(s > (guess + 1) * F.lit(width), guess + 1).otherwise(guess))
    return F.when(s > 0, k)


def reading_probabilities(readings: DataFrame, width: float = 10.0, upper: float | None = None) -> DataFrame:
    scored = chi2_scores(readings)
    b = score_bin("score", width)
    if upper is not None:
        b = F.when(F.col("score") <= upper, b)
    scored = scored.withColumn("_bin", F.when(F.col("valid"), b))
    valid = scored.where("valid")
    per_zone = valid.groupBy("zone_id").agg(F.count(F.lit(1)).alias("_zone_valid"))
    per_bin = valid.where(F.col("_bin").isNotNull()).groupBy("zone_id", "_bin").agg(F.count(F.lit(1)).alias("_bin_n"))
    out = (scored.join(per_zone, "zone_id", "left")
           .join(per_bin, ["zone_id", "_bin"], "left"))
    prob = (F.when(~F.col("valid"), F.lit(0.0))
            .when(F.col("_bin").isNotNull(), F.col("_bin_n") / F.col("_zone_valid")))
    return out.select("zone_id", "lane_id", "measurement_start", "valid", "score", prob.alias("probability"),
                      *MEASURES)


def reading_chi2_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square style deviation of each plausible reading from its zone's mean measures."""
    s = chi2_scores(read_readings(spark, data_dir)).where("valid")
    return s.select("zone_id", "lane_id", "measurement_start", "score")


def reading_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the zone's plausible readings in a reading's score bin; implausible readings get 0."""
    p = reading_probabilities(read_readings(spark, data_dir))
    return p.select("zone_id", "lane_id", "measurement_start", "valid", "score", "probability")


def sample_for_review(probabilities: DataFrame, every: int = 100) -> DataFrame:
    """Every n-th reading per zone: invalid first, then valid by rising probability."""
    order = [F.col("valid").asc(), F.col("probability").asc_nulls_last(),
             F.col("lane_id").asc(), F.col("measurement_start").asc()]
    sampled = every_nth(probabilities, order, every, group=["zone_id"])
    return sampled.select(
        "zone_id", "position", "lane_id", "measurement_start", "valid", "probability",
        *[F.col(c).cast("long").alias(c) for c in MEASURES])


def plausibility_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 100th complete reading per zone, implausible first, for manual review."""
    return sample_for_review(reading_probabilities(read_readings(spark, data_dir)))


def reading_plausibility_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole scoring job: scores written as delimited text with header, plus the review sample."""
    out = run_dir(spark, "reading_plausibility_scores")
    probs = reading_probabilities(read_readings(spark, data_dir))
    cols = ["zone_id", "lane_id", "measurement_start", "valid", "score", "probability"]
    probs.select(*cols).write.mode("errorifexists").parquet(out + "/scores.parquet")
    scores = spark.read.parquet(out + "/scores.parquet")
    write_delimited(scores, out + "/scores_tsv", sep="\t")
    full = scores.join(distinct_readings(read_readings(spark, data_dir)).select(
        "lane_id", "measurement_start", *MEASURES), ["lane_id", "measurement_start"])
    write_delimited(sample_for_review(full), out + "/review_sample", sep="\t")
    return scores.select(*cols)


# --------------------------------------------------------------------------- profiles and bins

def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed, flow and occupancy per hour of day over all readings."""
    r = readings_table(spark, data_dir)
    return r.groupBy(hour_after_t("measurement_start").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.avg(F.when(present(c), F.col(c))).alias(f"mean_{c}") for c in ("speed", "flow", "occupancy")],
    ).where(F.col("hour").isNotNull())


def _bin_grid(spark: SparkSession, edges: dict[str, tuple[float, float, int]]) -> DataFrame:
    rows = [(m, k, lo + k * w, lo + (k + 1) * w) for m, (lo, w, n) in edges.items() for k in range(n)]
    return spark.createDataFrame(rows, "measure string, _k long, bin_lo double, bin_hi double")


def measurement_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of readings per right-closed width-20 bin of flow, speed and occupancy, empty bins included."""
    r = readings_table(spark, data_dir)
    tagged = r.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), right_closed_bin(m, lo, w, n).alias("_k"))
        for m, (lo, w, n) in HISTOGRAM_EDGES.items()])).alias("_t")).select("_t.*")
    counts = tagged.where(F.col("_k").isNotNull()).groupBy("measure", "_k").agg(F.count(F.lit(1)).alias("count"))
    total = r.agg(F.count(F.lit(1)).alias("_total")).withColumn("_one", F.lit(1))
    grid = _bin_grid(spark, HISTOGRAM_EDGES).withColumn("_one", F.lit(1))
    out = grid.join(counts, ["measure", "_k"], "left").join(F.broadcast(total), "_one")
    c = F.coalesce("count", F.lit(0)).cast("long")
    return out.select("measure", "bin_lo", "bin_hi", c.alias("count"), (c / F.col("_total")).alias("share"))


def _speed_bins(r: DataFrame) -> DataFrame:
    lo, w, n = SPEED_BINS
    return r.withColumn("_k", right_closed_bin("speed", lo, w, n)).where(F.col("_k").isNotNull())


def speed_binned_flow_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and mean flow per width-20 speed bin: the speed-flow relation."""
    per_bin = _speed_bins(readings_table(spark, data_dir)).groupBy("_k").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.when(present("flow"), F.col("flow"))).alias("mean_flow"))
    grid = _bin_grid(spark, {"speed": SPEED_BINS})
    return grid.join(per_bin, "_k", "left").select(
        "bin_lo", "bin_hi", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean_flow")


def speed_binned_damped_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy sum over (count + 1) per width-20 speed bin."""
    occ = F.when(present("occupancy"), F.col("occupancy"))
    per_bin = _speed_bins(readings_table(spark, data_dir)).groupBy("_k").agg(
        (F.coalesce(F.sum(occ), F.lit(0.0)) / (F.count(occ) + 1)).alias("value"))
    grid = _bin_grid(spark, {"speed": SPEED_BINS})
    return grid.join(per_bin, "_k", "left").select(
        "bin_lo", "bin_hi", F.coalesce("value", F.lit(0.0)).alias("value"))


def speed_normal_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's speed density under a normal fitted to all speeds."""
    r = readings_table(spark, data_dir).where(present("speed"))
    fit = r.agg(F.avg("speed").alias("_mu"), F.stddev_pop("speed").alias("_sigma")).withColumn("_one", F.lit(1))
    z = (F.col("speed") - F.col("_mu"))
    density = F.exp(-z * z / (2 * F.col("_sigma") * F.col("_sigma"))) / (F.col("_sigma") * F.sqrt(F.lit(2 * 3.141592653589793)))
    return (r.withColumn("_one", F.lit(1)).join(F.broadcast(fit), "_one")
            .select("lane_id", "measurement_start", "speed", density.alias("density")))


def measurement_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of each measure."""
    r = readings_table(spark, data_dir)
    long = r.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES])).alias("_m")
    ).select("_m.*").where(present("value"))
    basic = long.groupBy("measure").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_quantiles(long, "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75}, ["measure"])
    names = spark.createDataFrame([(m,) for m in MEASURES], "measure string")
    out = names.join(basic, "measure", "left").join(q, "measure", "left")
    return out.select("measure", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                      "mean", "std", "min", "q25", "q50", "q75", "max")


def speed_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per zone, cheap on hot zones: the share of speeds up to each is
    within 0.01 of its aim wherever the data has such a value.

    A value that many readings share can jump far past the aim while the value before it is
    close, so a candidate just below the aim is ranked as well and the nearer one is kept.
    """
    r = readings_table(spark, data_dir).where(present("speed")).select("zone_id", "speed")
    aims = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    q = F.percentile_approx("speed", [p for aim in aims.values() for p in (aim, aim - 0.0099)], accuracy)
    candidates = r.groupBy("zone_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    ranks = r.join(candidates, "zone_id").groupBy("zone_id").agg(
        *[F.count_if(F.col("speed") <= F.col("_q")[i]).alias(f"_r{i}") for i in range(2 * len(aims))])

    def nearer(i: int, aim: float) -> Column:
        error = [F.abs(F.col(f"_r{j}") - F.col("n") * aim) for j in (i, i + 1)]
        return F.when(error[1] < error[0], F.col("_q")[i + 1]).otherwise(F.col("_q")[i])

    return candidates.join(ranks, "zone_id").select(
        "zone_id", "n", *[nearer(2 * k, aim).alias(name) for k, (name, aim) in enumerate(aims.items())])


def zone_lanes(readings: DataFrame) -> DataFrame:
    """Distinct (zone, lane) with the lane's zero-based index by lane_id within its zone."""
    lanes = readings.select("zone_id", "lane_id").distinct()
    # The lane table is small (one row per detector lane), so a zone window over it is cheap.
    idx = F.row_number().over(Window.partitionBy("zone_id").orderBy("lane_id")) - 1
    n = F.count(F.lit(1)).over(Window.partitionBy("zone_id"))
    return lanes.select("zone_id", "lane_id", idx.cast("int").alias("lane_idx"), n.cast("int").alias("n_lanes"))


def readings_lane_pivot(spark: SparkSession, data_dir: str, measure: str = "flow") -> DataFrame:
    """Wide time x lane table per zone: lane_1..lane_k are the zone's lanes in lane_id order."""
    r = readings_table(spark, data_dir)
    lanes = zone_lanes(r)
    width = lanes.agg(F.max("n_lanes")).first()[0] or 0
    keyed = r.join(lanes, ["zone_id", "lane_id"]).select(
        "zone_id", "measurement_start", "lane_idx", nan_to_null(measure).alias("_v"))
    wide = keyed.groupBy("zone_id", "measurement_start").pivot("lane_idx", list(range(width))).agg(F.first("_v"))
    return wide.select("zone_id", "measurement_start",
                       *[F.col(str(i)).alias(f"lane_{i + 1}") for i in range(width)])


# --------------------------------------------------------------------------- flow repair

AT_TIME = ["zone_id", "measurement_start"]


def impute(readings: DataFrame) -> DataFrame:
    """Confidence-weighted fill of missing flow across the lanes of one time, then rounded up."""
    r = distinct_readings(readings).select(
        "zone_id", "lane_id", "measurement_start", nan_to_null("flow").alias("flow"),
        nan_to_null("prob").alias("prob"))
    w = Window.partitionBy(*AT_TIME)
    s_fp = F.sum(F.when(F.col("flow").isNotNull() & F.col("prob").isNotNull(), F.col("flow") * F.col("prob"))).over(w)
    s_p = F.sum("prob").over(w)
    fill = F.when(s_p > 0, F.coalesce(s_fp, F.lit(0.0)) / s_p).otherwise(F.lit(0.0))
    return r.select(
        "zone_id", "lane_id", "measurement_start",
        ceil6(F.coalesce(F.col("flow"), fill)).alias("flow"),
        F.coalesce(F.col("prob"), F.avg("prob").over(w)).alias("prob"),
        F.col("flow").isNull().alias("flow_was_missing"))


def flow_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing flows filled from the other lanes of the same time, weighted by confidence; confidences filled by their mean."""
    return impute(read_readings(spark, data_dir))


def others_confidence() -> Column:
    """Mean imputed confidence of the other lanes at the same time."""
    w = Window.partitionBy(*AT_TIME)
    others_sum = F.sum("prob").over(w) - F.coalesce(F.col("prob"), F.lit(0.0))
    others_n = F.count("prob").over(w) - F.when(F.col("prob").isNotNull(), 1).otherwise(0)
    return F.try_divide(others_sum, others_n.cast("double"))


def one_lane_confidence() -> Column:
    """``p1``, but 0 in a zone with a single lane."""
    return F.when(F.col("n_lanes") == 1, F.lit(0.0)).otherwise(F.col("p1"))


def cross_lane_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence of the cross-lane estimate: mean imputed confidence of the other lanes at that time."""
    imputed = impute(read_readings(spark, data_dir))
    lanes = zone_lanes(imputed).select("zone_id", "lane_id", "n_lanes")
    conf = imputed.withColumn("p1", others_confidence()).join(lanes, ["zone_id", "lane_id"])
    return conf.select("zone_id", "lane_id", "measurement_start", one_lane_confidence().alias("p1"))


def lane_gaps(df: DataFrame) -> DataFrame:
    """Gaps in seconds to the previous and next reading of the same lane and whether each is near.

    Neighbours come from ``with_neighbors``, which splits a lane with a long history over
    several tasks.
    """
    nb = with_neighbors(df.withColumn("_ts", parse_start()), "lane_id", "measurement_start", ["_ts"])
    nb = (nb.withColumn("prev_gap_s", F.timestamp_diff("SECOND", F.col("_prev__ts"), F.col("_ts")))
          .withColumn("next_gap_s", F.timestamp_diff("SECOND", F.col("_ts"), F.col("_next__ts"))))
    nb = (nb.withColumn("prev_near", F.coalesce(F.col("prev_gap_s") < NEAR_SECONDS, F.lit(False)))
          .withColumn("next_near", F.coalesce(F.col("next_gap_s") < NEAR_SECONDS, F.lit(False))))
    return nb.drop("_ts", "_prev__ts", "_next__ts", "_has_prev", "_has_next")


def neighbor_gap_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps to the previous and next reading of the same lane and whether each is under ten minutes."""
    r = readings_table(spark, data_dir).select("lane_id", "measurement_start")
    return lane_gaps(r).select("lane_id", "measurement_start", F.col("prev_gap_s").cast("long"),
                               F.col("next_gap_s").cast("long"), "prev_near", "next_near")


def with_temporal_estimate(imputed: DataFrame) -> DataFrame:
    """Adds ``f2`` and ``p2``: flow and confidence estimated from the lane's near readings in time."""
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), parse_start())
    df = imputed.withColumn("_s", seconds).withColumn("_p", F.coalesce(F.col("prob"), F.lit(0.0)))
    df = with_near_neighbors(df, "lane_id", "_s", ["flow", "_p"], NEAR_SECONDS)
    fa, fb, pa, pb = (F.col(c) for c in ("_prev_flow", "_next_flow", "_prev__p", "_next__p"))
    both = pa.isNotNull() & pb.isNotNull()
    wgt = pa / (pa + pb + 1)
    f2 = F.when(both, ceil6(wgt * fa + (1 - wgt) * fb)).otherwise(F.coalesce(fa, fb, F.col("flow")))
    p2 = F.when(both, F.least(pa, pb)).otherwise(F.coalesce(pa, pb, F.col("_p")))
    return df.withColumn("f2", f2.cast("long")).withColumn("p2", p2).drop("_s", "_p", "_prev_flow", "_next_flow", "_prev__p", "_next__p")


def temporal_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow and confidence estimated from the lane's near previous and next readings."""
    out = with_temporal_estimate(impute(read_readings(spark, data_dir)))
    return out.select("zone_id", "lane_id", "measurement_start", "f2", "p2")


def with_cross_lane_estimate(imputed: DataFrame, readings: DataFrame) -> DataFrame:
    """The readings, as ``imputed``, with ``f1``, their flow estimated from the other lanes, and ``n_lanes``."""
    return cross_lane_fit(rows_by_time(imputed), readings.select("zone_id", "lane_id").distinct())


def cross_lane_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's flow estimated by least squares on the zone's other lanes, rounded up."""
    readings = read_readings(spark, data_dir)
    return with_cross_lane_estimate(impute(readings), readings).select("zone_id", "lane_id", "measurement_start", "f1")


def blend_estimates(f1: Column, p1: Column, f2: Column, p2: Column, f3: Column, p3: Column) -> Column:
    """ceil(round(sum f_i p_i / sum p_i, 6)); missing confidences count 0; 0 when the weights are 0."""
    w1, w2, w3 = (F.coalesce(p, F.lit(0.0)) for p in (p1, p2, p3))
    weight = w1 + w2 + w3
    num = f1 * w1 + f2 * w2 + f3 * w3
    return F.when(weight == 0, F.lit(0)).otherwise(ceil6(num / weight))


def blend(readings: DataFrame) -> DataFrame:
    """Confidence-weighted blend of cross-lane, temporal and own readings, rounded up.

    The lanes of one time are one row until the cross-lane estimate is there; the readings then
    carry it, and its confidence, into the estimate in time, so no estimates are joined.
    """
    imputed = impute(readings).withColumn("p1", others_confidence())
    fitted = with_cross_lane_estimate(imputed, readings).withColumn("p1", one_lane_confidence())
    blended = blend_estimates(F.col("f1"), F.col("p1"), F.col("f2"), F.col("p2"), F.col("flow"), F.col("prob"))
    return with_temporal_estimate(fitted).withColumn("blended", blended.cast("long"))


def flow_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence-weighted blend of cross-lane, temporal and own estimates, rounded up."""
    out = blend(read_readings(spark, data_dir))
    return out.select("zone_id", "lane_id", "measurement_start", "blended")


def repair(readings: DataFrame) -> DataFrame:
    b = blend(readings)
    repaired = F.when(~F.col("flow_was_missing"), F.col("blended"))
    return b.select("zone_id", "lane_id", "measurement_start", repaired.alias("repaired"))


def zone_matrix_lines(repaired: DataFrame, lanes: DataFrame) -> DataFrame:
    """One tab-separated line per (zone, time): repaired flow per lane in lane_id order, blank if missing.
    The lines come in ranges of zone and time."""
    keyed = repaired.join(lanes, ["zone_id", "lane_id"]).repartitionByRange("zone_id", "measurement_start")
    per_time = keyed.groupBy("zone_id", "measurement_start").agg(
        F.map_from_entries(F.collect_list(F.struct("lane_idx", F.col("repaired").cast("string")))).alias("_m"),
        F.max("n_lanes").alias("_n"))
    cells = F.transform(F.sequence(F.lit(0), F.col("_n") - 1), lambda i: F.try_element_at("_m", i))
    return per_time.select("zone_id", "measurement_start",
                           F.array_join(cells, "\t", null_replacement="").alias("value"))


def flow_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole repair job; writes one headerless time x lane TSV matrix per zone."""
    readings = read_readings(spark, data_dir)
    out = run_dir(spark, "flow_repair")
    fixed = repair(readings)
    fixed.write.mode("errorifexists").parquet(out + "/repaired.parquet")
    fixed = spark.read.parquet(out + "/repaired.parquet")
    write_zone_matrices(zone_matrix_lines(fixed, zone_lanes(fixed)), out + "/matrices")
    return fixed.select("zone_id", "lane_id", "measurement_start", "repaired")
