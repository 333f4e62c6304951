"""Traffic event jobs: ingest, exploration and the per-box counts behind the forecasts.

Rows repeated under one event_id are identical, so row-level filters are applied before
the de-duplication (they give the same result and shrink the shuffle on event_id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import (
    EVENT_TYPES,
    exact_decimal,
    finite,
    present,
    two_digit_field,
    year_prefix,
)
from tessera.operators.ordering import slice_rows
from tessera.operators.spatial import box_join, count_in_boxes, on_box_edge
from tessera.session import run_dir
from tessera.sources.tables import read_events, read_trials

FORECAST_YEARS = (2003, 2014)


# --------------------------------------------------------------------------- building blocks

def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id.

    Rows sharing an event_id are verbatim copies, so a plain ``distinct`` over the
    projected columns is exact; it runs as a hash aggregate with map-side combining.
    """
    return events.distinct()


def typed_events(events: DataFrame, types=EVENT_TYPES) -> DataFrame:
    """Distinct events of the given exact type names, with located points and a closing year."""
    return distinct_events(
        events.select(
            "event_id", "event_type", "latitude", "longitude", "closed_tstamp",
            year_prefix("closed_tstamp").alias("year"),
        ).where(
            F.col("event_type").isin(*types) & F.col("year").isNotNull()
            & present("latitude") & present("longitude")
        )
    )


def trial_boxes(trials: DataFrame) -> DataFrame:
    return trials.select("trial_id", "nw_lat", "nw_lon", "se_lat", "se_lon")


def box_year_counts(events: DataFrame, trials: DataFrame) -> DataFrame:
    """Events per (box, type, closing year); only observed combinations."""
    ev = typed_events(events).select("event_id", "event_type", "year", "latitude", "longitude")
    return count_in_boxes(ev, trial_boxes(trials), ["event_type", "year"])


def type_year_grid(trials: DataFrame, first: int, last: int) -> DataFrame:
    """Every trial x the six types x years first..last (generators, no join)."""
    return (
        trials.select("trial_id")
        .withColumn("event_type", F.explode(F.array(*[F.lit(t) for t in EVENT_TYPES])))
        .withColumn("year", F.explode(F.sequence(F.lit(first), F.lit(last))))
    )


def dense_series(counts: DataFrame, trials: DataFrame,
                 first: int = FORECAST_YEARS[0], last: int = FORECAST_YEARS[1]) -> DataFrame:
    """Full trial x type x year panel with zeros where nothing happened."""
    grid = type_year_grid(trials, first, last)
    c = counts.where(F.col("year").between(first, last))
    return (
        grid.join(c, ["trial_id", "event_type", "year"], "left")
        .select("trial_id", "event_type", "year", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    )


def month_counts(events: DataFrame, trials: DataFrame,
                 first: int = FORECAST_YEARS[0], last: int = FORECAST_YEARS[1]) -> DataFrame:
    """Per trial with a month: events of each type closed in that month of each year."""
    ev = typed_events(events).withColumn("month", two_digit_field("closed_tstamp", 6))
    ev = ev.where(F.col("month").isNotNull()).select(
        "event_id", "event_type", "year", "month", "latitude", "longitude")
    boxes = trials.where(F.col("month").isNotNull()).select(
        "trial_id", "month", "nw_lat", "nw_lon", "se_lat", "se_lon")
    counts = count_in_boxes(ev, boxes, ["event_type", "year", "month"])
    counts = counts.groupBy("trial_id", "event_type", "year").agg(F.sum("n").alias("n"))
    monthly = trials.where(F.col("month").isNotNull()).select("trial_id", "month")
    panel = dense_series(counts, monthly, first, last)
    return panel.join(monthly, "trial_id").select("trial_id", "month", "event_type", "year", "n")


def type_totals(events: DataFrame, trials: DataFrame) -> DataFrame:
    """One row per trial with a count column per event type, zeros included."""
    ev = distinct_events(
        events.select("event_id", "event_type", "latitude", "longitude")
        .where(F.col("event_type").isin(*EVENT_TYPES))
    )
    counts = count_in_boxes(ev, trial_boxes(trials), ["event_type"])
    per_box = counts.groupBy("trial_id").agg(
        *[F.sum(F.when(F.col("event_type") == t, F.col("n"))).alias(t) for t in EVENT_TYPES])
    out = trials.select("trial_id").join(per_box, "trial_id", "left")
    return out.select("trial_id", *[F.coalesce(t, F.lit(0)).cast("long").alias(t) for t in EVENT_TYPES])


def nest_series(counts: DataFrame, trials: DataFrame) -> DataFrame:
    """Per trial and type: year-ordered list of (year, n), empty when the type never occurs."""
    nested = counts.groupBy("trial_id", "event_type").agg(
        F.sort_array(F.collect_list(F.struct(F.col("year").cast("int").alias("year"),
                                             F.col("n").cast("long").alias("n")))).alias("series"))
    grid = trials.select("trial_id").withColumn(
        "event_type", F.explode(F.array(*[F.lit(t) for t in EVENT_TYPES])))
    empty = F.array().cast("array<struct<year:int,n:bigint>>")
    return (grid.join(nested, ["trial_id", "event_type"], "left")
            .select("trial_id", "event_type", F.coalesce("series", empty).alias("series")))


# --------------------------------------------------------------------------- jobs

def event_box_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: events of the six types per box and closing year."""
    return box_year_counts(read_events(spark, data_dir), read_trials(spark, data_dir))


def event_box_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (event, box) pair with the event's point inside the box, and whether it is on the edge."""
    ev = distinct_events(read_events(spark, data_dir).select("event_id", "latitude", "longitude"))
    pairs = box_join(ev, trial_boxes(read_trials(spark, data_dir)), keep_corners=True)
    return pairs.select("event_id", "trial_id", on_box_edge().alias("on_edge"))


def event_box_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per box, its number of events of each of the six types over all years, zeros included."""
    return type_totals(read_events(spark, data_dir), read_trials(spark, data_dir))


def event_dense_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full box x type x year (2003-2014) panel of event counts with zeros."""
    trials = read_trials(spark, data_dir)
    return dense_series(box_year_counts(read_events(spark, data_dir), trials), trials)


def event_box_month_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per box with a month, events closed in that month of each year 2003-2014, zeros included."""
    return month_counts(read_events(spark, data_dir), read_trials(spark, data_dir))


def event_box_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested per-box series, written as Parquet, read back and checked to round-trip."""
    trials = read_trials(spark, data_dir)
    nested = nest_series(box_year_counts(read_events(spark, data_dir), trials), trials)
    path = run_dir(spark, "event_box_series") + "/series"
    written = Observation()  # taken while the table is written, so that it is computed once
    nested.observe(written, *_checksum(nested)).write.mode("errorifexists").parquet(path)
    back = spark.read.parquet(path)
    if written.get != back.agg(*_checksum(back)).first().asDict():
        raise AssertionError("nested series did not round-trip")
    return back


def _checksum(df: DataFrame) -> list[Column]:
    """Aggregates that don't depend on the order of rows: their number and the sum of their hashes."""
    hashed = F.xxhash64(*df.columns).cast("decimal(38,0)")
    return [F.count(F.lit(1)).alias("rows"), F.sum(hashed).alias("hashes")]


def count_map_text(panel: DataFrame) -> DataFrame:
    """Per (trial, type): the year -> count map as JSON text, the form count files keep in one cell."""
    m = F.map_from_entries(F.collect_list(F.struct(F.col("year").cast("string"), F.col("n").cast("long"))))
    return panel.groupBy("trial_id", "event_type").agg(F.to_json(m).alias("counts"))


def expand_count_map(df: DataFrame, col: str, years: list[int]) -> DataFrame:
    """JSON year -> count text to one column per year (``y2003`` ...), 0 where a year is absent."""
    parsed = F.from_json(F.col(col), "map<string,bigint>")
    return df.withColumn("_m", parsed).select(
        *[c for c in df.columns if c != col],
        *[F.coalesce(F.try_element_at("_m", F.lit(str(y))), F.lit(0)).cast("long").alias(f"y{y}") for y in years])


def event_year_panel_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide yearly panel (one column per year 2003..2014) per box and type, kept as count-map
    text in a delimited file and expanded back when read."""
    trials = read_trials(spark, data_dir)
    panel = dense_series(box_year_counts(read_events(spark, data_dir), trials), trials)
    out = run_dir(spark, "event_year_panel_wide") + "/count_maps"
    count_map_text(panel).write.mode("errorifexists").option("header", True).csv(out)
    text = spark.read.schema("trial_id long, event_type string, counts string").option("header", True).csv(out)
    return expand_count_map(text, "counts", list(range(FORECAST_YEARS[0], FORECAST_YEARS[1] + 1)))


def events_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events per closing-year string, for closing times that start with 20."""
    ev = read_events(spark, data_dir).select("event_id", "closed_tstamp").where(
        F.col("closed_tstamp").startswith("20"))
    return (distinct_events(ev)
            .groupBy(F.substring("closed_tstamp", 1, 4).alias("year"))
            .agg(F.count(F.lit(1)).alias("n")))


def mean_responders_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean responder count per event type as written, over finite counts only."""
    ev = read_events(spark, data_dir).select("event_id", "event_type", "number_of_responders").where(
        F.col("event_type").isNotNull() & finite("number_of_responders"))
    return distinct_events(ev).groupBy("event_type").agg(
        F.count(F.lit(1)).alias("n"), F.avg("number_of_responders").alias("mean_responders"))


def type_counts(events: DataFrame) -> DataFrame:
    ev = distinct_events(events.select("event_id", "event_type"))
    return ev.groupBy("event_type").agg(F.count(F.lit(1)).alias("n"))


def top_event_types(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five most frequent event types with their counts (ties by name)."""
    counts = type_counts(read_events(spark, data_dir)).where(F.col("event_type").isNotNull())
    top = counts.orderBy(F.desc("n"), F.asc("event_type")).limit(k)
    # ``top`` holds at most k rows, so the unpartitioned window below is over k rows.
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("event_type")))
    return top.select(rank.cast("int").alias("rank"), "event_type", "n")


def event_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event type's share of all distinct events, events without a type in the denominator."""
    counts = type_counts(read_events(spark, data_dir))
    # One row per distinct type value: the window total runs over that small table.
    total = F.sum("n").over(Window.partitionBy())
    return (counts.withColumn("share", F.col("n") / total)
            .where(F.col("event_type").isNotNull())
            .select("event_type", "n", "share"))


def event_geo_extent(spark: SparkSession, data_dir: str, pad: float = 0.5) -> DataFrame:
    """Centroid and half-degree padded bounding box of event locations per type, for map framing."""
    ev = read_events(spark, data_dir).select("event_id", "event_type", "latitude", "longitude").where(
        F.col("event_type").isin(*EVENT_TYPES) & present("latitude") & present("longitude"))
    return distinct_events(ev).groupBy("event_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("latitude").alias("center_lat"),
        F.avg("longitude").alias("center_lon"),
        (F.min("latitude") - pad).alias("south"),
        (F.max("latitude") + pad).alias("north"),
        (F.min("longitude") - pad).alias("west"),
        (F.max("longitude") + pad).alias("east"),
    )


def event_density_grid(spark: SparkSession, data_dir: str, cells_per_degree: int = 10) -> DataFrame:
    """Event counts on a 0.1-degree grid, the table behind a density map."""
    ev = read_events(spark, data_dir).select("event_id", "latitude", "longitude").where(
        present("latitude") & present("longitude"))
    k = F.lit(cells_per_degree).cast("decimal(3,0)")

    def cell(coordinate: str) -> Column:
        # 24 and 3 digits leave room for all 18 places of the product.
        return F.floor(exact_decimal(coordinate).cast("decimal(24,18)") * k).cast("long")

    return (distinct_events(ev)
            .groupBy(cell("latitude").alias("lat_cell"), cell("longitude").alias("lon_cell"))
            .agg(F.count(F.lit(1)).alias("n")))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type name and the number of present values (NaN counts as missing)."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for name, dtype in df.dtypes:
        cond = present(name) if dtype in ("double", "float") else F.col(name).isNotNull()
        aggs.append(F.count_if(cond).alias(name))
    wide = df.agg(*aggs)
    names = [n for n, _ in df.dtypes]
    long = wide.unpivot("__rows", names, "column_name", "non_null")
    types = df.sparkSession.createDataFrame([(n, t) for n, t in df.dtypes], "column_name string, data_type string")
    return long.join(F.broadcast(types), "column_name").select(
        "column_name", "data_type", F.col("non_null").cast("long"), F.col("__rows").cast("long").alias("rows"))


def event_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and number of present (non-null, non-NaN) values of every raw event column."""
    return column_profile(read_events(spark, data_dir))


# --------------------------------------------------------------------------- ingest

def _ntz_from_fields(text: F.Column, pattern: str) -> F.Column:
    parts = [F.regexp_extract(text, pattern, i) for i in range(1, 7)]
    return F.when(text.rlike(pattern), F.try_make_timestamp_ntz(
        *[p.cast("int") for p in parts[:5]], parts[5].cast("decimal(8,6)")))


DASHED = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
SLASHED = r"^([0-9]{4})/([0-9]{2})/([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def parse_closed_time(c: str) -> F.Column:
    """Closing time as a zone-less timestamp from either export format, else null."""
    text = F.col(c)
    return F.coalesce(_ntz_from_fields(text, DASHED), _ntz_from_fields(text, SLASHED))


def ingest_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct events into accepted typed rows and rejected rows with a reason."""
    ts = parse_closed_time("closed_tstamp")
    staged = distinct_events(events).select(
        "*", ts.alias("closed_ts"), F.year(ts).alias("year"))
    reason = (
        F.when(~F.col("event_type").isin(*EVENT_TYPES) | F.col("event_type").isNull(), "unknown_type")
        .when(~(present("latitude") & present("longitude")), "missing_location")
        .when(F.col("closed_ts").isNull(), "unparsed_closed_time")
        .when(~F.col("year").between(2000, 2099), "year_out_of_range")
    )
    staged = staged.withColumn("reason", reason)
    accepted = staged.where(F.col("reason").isNull()).select(
        "event_id", "event_type", "closed_ts", F.col("year").cast("int").alias("year"),
        "latitude", "longitude",
        F.when(finite("number_of_responders"), F.col("number_of_responders")).alias("responders"))
    rejected = staged.where(F.col("reason").isNotNull()).drop("closed_ts", "year")
    return accepted, rejected


def events_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted events and a quarantine table; return the accepted table as written."""
    accepted, rejected = ingest_events(read_events(spark, data_dir))
    out = run_dir(spark, "events_ingest")
    accepted.write.mode("errorifexists").partitionBy("year").parquet(out + "/events")
    rejected.write.mode("errorifexists").parquet(out + "/quarantine")
    back = spark.read.parquet(out + "/events")
    return back.select("event_id", "event_type", "closed_ts", F.col("year").cast("int"),
                       "latitude", "longitude", "responders")


def event_row_range(spark: SparkSession, data_dir: str, start: int = 1, stop: int = 3) -> DataFrame:
    """The events at positions ``start`` to ``stop - 1`` of the list in order of creation, one page of it."""
    ev = distinct_events(read_events(spark, data_dir).select("event_id", "created_tstamp", "event_type"))
    return slice_rows(ev, ["created_tstamp", "event_id"], start, stop).select("position", "event_id", "created_tstamp", "event_type")
