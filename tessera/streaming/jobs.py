"""Structured Streaming forms of the incremental jobs.

Each job reads a table as a stream of files, keeps exact running aggregates in the
state store, and writes every micro-batch's updated rows to an upsert log keyed by
batch id. The write of a batch is idempotent (a retried batch overwrites its own
folder), and the checkpoint records which files were consumed, so a stop and restart
neither loses nor double-counts rows. The current table is the latest row per key; for
box counts, whose batches hold the counts of new events only, it is their sum.

A batch takes files up to a total size, not one file: every batch has a fixed cost, which
many small files would multiply.

Exact de-duplication of repeated rows needs one state entry per distinct key for as
long as repeats may arrive (no watermark: late rows must still count); use the RocksDB
state store provider for large state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tessera.functions.columns import EVENT_TYPES, hour_after_t, present, year_prefix
from tessera.operators.spatial import count_in_boxes
from tessera.plans.events import trial_boxes
from tessera.plans.weblog import hour_of
from tessera.session import run_dir, table_path
from tessera.sources.tables import SCHEMAS, read_trials

BATCH_BYTES = 1 << 28  # files taken into one batch


def read_table_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table of ``data_dir`` as a file stream (a single file or a folder of part files)."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    reader = reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader.option("maxBytesPerTrigger", BATCH_BYTES)
    files = spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + f"{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def upsert_log_writer(out: str, summary: Callable[[DataFrame], DataFrame] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        if summary is None:
            batch.write.mode("overwrite").parquet(f"{out}/updates/batch={batch_id}")
            return
        batch.persist()  # a summary may read the batch more than once, the state only moves on once
        try:
            summary(batch).write.mode("overwrite").parquet(f"{out}/updates/batch={batch_id}")
        finally:
            batch.unpersist()
    return write


def run_to_end(updates: DataFrame, out: str, checkpoint: str, schema: str | StructType | None = None,
               summary: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Processes everything available now, then stops; resumable from ``checkpoint``.

    The log takes the updates of each batch, or their ``summary``, which has the given ``schema``."""
    spark = updates.sparkSession
    # An empty first entry gives the log its schema even before any batch has rows.
    empty = spark.createDataFrame([], schema or updates.schema)
    empty.write.mode("overwrite").parquet(f"{out}/updates/batch=-1")
    query = (updates.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(upsert_log_writer(out, summary))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query


def current_table(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """Latest row of every key in the upsert log."""
    log = spark.read.parquet(out + "/updates")
    latest = F.max("batch").over(Window.partitionBy(*keys))
    return log.withColumn("_latest", latest).where(F.col("batch") == F.col("_latest")).drop("batch", "_latest")


# --------------------------------------------------------------------------- events per box

def new_events(events: DataFrame) -> DataFrame:
    """Located events of the six types with a closing year, each when it first arrives."""
    return (events.select("event_id", "event_type", "latitude", "longitude",
                          year_prefix("closed_tstamp").alias("year"))
            .where(F.col("event_type").isin(*EVENT_TYPES) & F.col("year").isNotNull()
                   & present("latitude") & present("longitude"))
            .dropDuplicates(["event_id"]))


def stream_box_counts(spark: SparkSession, data_dir: str, out: str, checkpoint: str,
                      files_per_batch: int | None = None) -> DataFrame:
    events = read_table_stream(spark, data_dir, "traffic_events", files_per_batch)
    boxes = trial_boxes(read_trials(spark, data_dir))
    run_to_end(new_events(events), out, checkpoint, "trial_id long, event_type string, year int, n long",
               lambda batch: count_in_boxes(batch, boxes, ["event_type", "year"]))
    return spark.read.parquet(out + "/updates").groupBy("trial_id", "event_type", "year").agg(F.sum("n").alias("n"))


# --------------------------------------------------------------------------- hourly reading profile

def hourly_profile_updates(readings: DataFrame) -> DataFrame:
    r = readings.dropDuplicates(["lane_id", "measurement_start"])
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for m in ("speed", "flow", "occupancy"):
        v = F.when(present(m), F.col(m))
        aggs += [F.sum(v).alias(f"_sum_{m}"), F.count(v).alias(f"_n_{m}")]
    return r.groupBy(hour_after_t("measurement_start").alias("hour")).agg(*aggs).where(F.col("hour").isNotNull())


def stream_hourly_profile(spark: SparkSession, data_dir: str, out: str, checkpoint: str,
                          files_per_batch: int | None = None) -> DataFrame:
    readings = read_table_stream(spark, data_dir, "lane_readings", files_per_batch)
    run_to_end(hourly_profile_updates(readings), out, checkpoint)
    cur = current_table(spark, out, ["hour"])
    means = [F.when(F.col(f"_n_{m}") > 0, F.col(f"_sum_{m}") / F.col(f"_n_{m}")).alias(f"mean_{m}")
             for m in ("speed", "flow", "occupancy")]
    return cur.select(F.col("hour").cast("int"), "n_rows", *means)


# --------------------------------------------------------------------------- hourly web traffic

def hourly_traffic_updates(log: DataFrame) -> DataFrame:
    return (log.withColumn("hour", hour_of()).where(F.col("hour").isNotNull())
            .groupBy("log_date", "hour").agg(F.count(F.lit(1)).alias("requests"), F.sum("size").alias("bytes")))


def stream_hourly_traffic(spark: SparkSession, data_dir: str, out: str, checkpoint: str,
                          files_per_batch: int | None = None) -> DataFrame:
    log = read_table_stream(spark, data_dir, "access_log", files_per_batch)
    run_to_end(hourly_traffic_updates(log), out, checkpoint)
    return current_table(spark, out, ["log_date", "hour"]).select(
        "log_date", F.col("hour").cast("int"), "requests", "bytes")


# --------------------------------------------------------------------------- jobs over a data folder

def _locations(spark: SparkSession, job: str) -> tuple[str, str]:
    out = run_dir(spark, job)
    return out, out + "/_checkpoint"


def events_stream_box_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box counts maintained by a restartable stream over the event table."""
    return stream_box_counts(spark, data_dir, *_locations(spark, "events_stream_box_counts"))


def readings_stream_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly reading profile maintained by a restartable stream, repeats counted once."""
    return stream_hourly_profile(spark, data_dir, *_locations(spark, "readings_stream_hourly_profile"))


def weblog_stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes per day and hour maintained by a restartable stream, late lines included."""
    return stream_hourly_traffic(spark, data_dir, *_locations(spark, "weblog_stream_hourly_traffic"))
