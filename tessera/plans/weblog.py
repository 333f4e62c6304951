"""Web access log jobs: ingest, hourly traffic and users, status counts and size statistics.

Days are compared as the log writes them (``dd/MMM/yyyy``); the hour is the integer in
the first two characters of ``log_time``. Every line counts, repeats included, because
two equal requests in one second are possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import two_digit_field
from tessera.operators.stats import exact_quantiles
from tessera.session import run_dir
from tessera.sources.sinks import write_delimited
from tessera.sources.tables import read_access_log

DAY = "01/May/2016"
# English month abbreviations of the log's date field, January to December.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
DATE = r"^([0-9]{2})/([A-Za-z]{3})/([0-9]{4})$"
TIME = r"^([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def hour_of(c: str = "log_time") -> Column:
    return two_digit_field(c, 1)


def parse_log_ts(date: str = "log_date", time: str = "log_time") -> Column:
    """``dd/MMM/yyyy`` + ``HH:mm:ss`` as a zone-less timestamp, null when either does not parse."""
    d, t = F.col(date), F.col(time)
    month_no = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    month = F.try_element_at(month_no, F.initcap(F.regexp_extract(d, DATE, 2)))
    parts = [F.regexp_extract(d, DATE, 3), month, F.regexp_extract(d, DATE, 1),
             F.regexp_extract(t, TIME, 1), F.regexp_extract(t, TIME, 2), F.regexp_extract(t, TIME, 3)]
    ts = F.try_make_timestamp_ntz(*[p.cast("int") for p in parts])
    return F.when(d.rlike(DATE) & t.rlike(TIME), ts)


def dash_as_null(df: DataFrame) -> DataFrame:
    """Raw logs write a missing field as ``-``."""
    return df.select(*[F.when(F.col(n) != "-", F.col(n)).alias(n) if t == "string" else F.col(n)
                       for n, t in df.dtypes])


def read_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return dash_as_null(read_access_log(spark, data_dir))


def on_day(log: DataFrame, day: str) -> DataFrame:
    return log.where(F.col("log_date") == day).withColumn("hour", hour_of()).where(F.col("hour").isNotNull())


# --------------------------------------------------------------------------- ingest

def ingest_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    staged = log.withColumn("ts", parse_log_ts())
    good = staged.where(F.col("ts").isNotNull()).select("client_id", "ts", "url", "response_code", "size")
    bad = staged.where(F.col("ts").isNull()).drop("ts").withColumn("reason", F.lit("unparsed_timestamp"))
    return good, bad


def weblog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed requests written partitioned by day, unparseable lines quarantined."""
    good, bad = ingest_log(read_raw_log(spark, data_dir))
    out = run_dir(spark, "weblog_ingest")
    good.withColumn("day", F.to_date("ts")).write.mode("errorifexists").partitionBy("day").parquet(out + "/requests")
    bad.write.mode("errorifexists").parquet(out + "/quarantine")
    return spark.read.parquet(out + "/requests").select("client_id", "ts", "url", "response_code", "size")


# --------------------------------------------------------------------------- one day

def hourly_traffic(log: DataFrame, day: str = DAY) -> DataFrame:
    return on_day(log, day).groupBy("hour").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("size").alias("bytes"))


def hourly_users(log: DataFrame, day: str = DAY) -> DataFrame:
    return on_day(log, day).groupBy("hour").agg(F.count_distinct("client_id").alias("users"))


def weblog_hourly_traffic(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    """Requests and bytes per hour of one day of the log."""
    return hourly_traffic(read_access_log(spark, data_dir), day)


def weblog_hourly_users(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    """Distinct clients per hour of one day of the log."""
    return hourly_users(read_access_log(spark, data_dir), day)


def weblog_status_count(spark: SparkSession, data_dir: str, day: str = DAY, code: int = 404) -> DataFrame:
    """Requests with one response code on one day."""
    log = read_access_log(spark, data_dir)
    return log.where((F.col("log_date") == day) & (F.col("response_code") == code)).agg(F.count(F.lit(1)).alias("n"))


def weblog_users_traffic_corr(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    """Pearson correlation across one day's hours between distinct users and bytes."""
    log = read_access_log(spark, data_dir)
    hours = hourly_traffic(log, day).join(hourly_users(log, day), "hour").where(F.col("bytes").isNotNull())
    ok = (F.count(F.lit(1)) >= 2) & (F.var_pop("users") > 0) & (F.var_pop("bytes") > 0)
    return hours.agg(F.count(F.lit(1)).alias("n_hours"),
                     F.when(ok, F.corr(F.col("users").cast("double"), F.col("bytes").cast("double"))).alias("corr"))


def weblog_client_hours(spark: SparkSession, data_dir: str, day: str = DAY, n: int = 100) -> DataFrame:
    """Active hours of the n lowest client ids seen that day (an ordered top-n report)."""
    day_log = on_day(read_access_log(spark, data_dir), day)
    chosen = day_log.select("client_id").distinct().orderBy("client_id").limit(n)
    return (day_log.join(F.broadcast(chosen), "client_id", "left_semi")
            .select("client_id", F.col("hour").cast("int")).distinct())


def day_summary(log: DataFrame, day: str = DAY) -> DataFrame:
    return on_day(log, day).groupBy("hour").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("size").alias("bytes"),
        F.count_distinct("client_id").alias("users"),
        F.count_if(F.col("response_code") == 404).alias("not_found"))


def weblog_day_summary(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    """Hourly summary of one day, written as delimited text with a header."""
    summary = day_summary(dash_as_null(read_access_log(spark, data_dir).where(F.col("log_date") == day)), day)
    out = run_dir(spark, "weblog_day_summary")
    summary.write.mode("errorifexists").parquet(out + "/summary.parquet")
    written = spark.read.parquet(out + "/summary.parquet")
    write_delimited(written.orderBy("hour").coalesce(1), out + "/summary_csv")
    return written.select(F.col("hour").cast("int"), "requests", "bytes", "users", "not_found")


# --------------------------------------------------------------------------- whole log

def weblog_size_stats_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, total, mean and exact median size per response code (distributed median)."""
    log = read_access_log(spark, data_dir).where(F.col("response_code").isNotNull())
    basic = log.groupBy("response_code").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("size").alias("total"), F.avg("size").alias("mean"))
    sizes = log.where(F.col("size").isNotNull()).select("response_code", F.col("size").cast("double").alias("size"))
    median = exact_quantiles(sizes, "size", {"median": 0.5}, ["response_code"])
    return basic.join(median, "response_code", "left").select("response_code", "requests", "total", "mean", "median")


def weblog_hourly_users_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact requests and HyperLogLog++ distinct clients per (day, hour) over the whole log."""
    log = read_access_log(spark, data_dir).withColumn("hour", hour_of()).where(F.col("hour").isNotNull())
    return log.groupBy("log_date", "hour").agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("client_id", rsd).alias("users_est"))


# --------------------------------------------------------------------------- visits

PAUSE_MINUTES = 30


def _number_runs(rows: DataFrame, keys: list[str], pause: int) -> DataFrame:
    """Adds ``_run``: rises where more than ``pause`` minutes lie between a row's ``first_ts`` and
    the ``last_ts`` before it."""
    order = Window.partitionBy(*keys).orderBy("first_ts")
    gap = F.col("first_ts") - F.lag("last_ts").over(order)
    rows = rows.withColumn("_new", (gap > F.expr(f"interval '{pause}' minute")).cast("int"))
    return rows.withColumn("_run", F.coalesce(F.sum("_new").over(order), F.lit(0)))


def visits(requests: DataFrame, pause: int = PAUSE_MINUTES) -> DataFrame:
    """(client_id, first_ts, last_ts, requests, bytes): runs of a client's requests without a pause of
    more than ``pause`` minutes. Rows without ``ts`` are left out.

    A client may hold a large share of all requests. They are counted per second first, then joined
    to runs within each day, and only the runs of a day meet those of other days.
    """
    seconds = requests.where("ts is not null").groupBy("client_id", F.col("ts").alias("first_ts")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("size").alias("bytes")).withColumn("last_ts", F.col("first_ts"))
    runs = seconds.withColumn("_day", F.to_date("first_ts"))
    for keys in (["client_id", "_day"], ["client_id"]):
        runs = _number_runs(runs, keys, pause).groupBy(*keys, "_run").agg(
            F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
            F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))
    return runs.select("client_id", "first_ts", "last_ts", "requests", "bytes")


def weblog_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole access log as visits: requests of one client without a pause of over 30 minutes."""
    return visits(ingest_log(read_raw_log(spark, data_dir))[0])
