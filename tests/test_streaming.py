"""Streaming jobs: batches in any order, a stop and a restart, equal the batch result."""

import os

from pyspark.sql import functions as F

from helpers import assert_same_rows
from tessera.plans import events, sensors, weblog
from tessera.sources.tables import SCHEMAS, read_table
from tessera.streaming import jobs


PIECES = 3


def _land(spark, src, dst, name, parts):
    """Appends the given pieces (of three, split by row hash) of a table of ``src`` under ``dst``."""
    df = read_table(spark, src, name).withColumn("_part", F.pmod(F.xxhash64("*"), F.lit(PIECES)))
    for i in parts:
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(
            os.path.join(dst, f"{name}.parquet"))


def test_box_counts_survive_restart(spark, sf01, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    read_table(spark, sf01, "prediction_trials").write.parquet(os.path.join(landing, "prediction_trials.parquet"))
    # Later files repeat events of earlier ones: repeats must still count once.
    _land(spark, sf01, landing, "traffic_events", [2, 0])
    jobs.stream_box_counts(spark, landing, out, out + "/_checkpoint")
    _land(spark, sf01, landing, "traffic_events", [1])
    again = read_table(spark, sf01, "traffic_events").limit(50)
    again.write.mode("append").parquet(os.path.join(landing, "traffic_events.parquet"))
    result = jobs.stream_box_counts(spark, landing, out, out + "/_checkpoint")
    expected = events.event_box_year_counts(spark, sf01)
    assert_same_rows(result.collect(), [tuple(r) for r in expected.collect()])


def test_hourly_profile_stream_dedups_across_batches(spark, sf01, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(spark, sf01, landing, "lane_readings", [0, 1])
    jobs.stream_hourly_profile(spark, landing, out, out + "/_checkpoint", files_per_batch=1)
    _land(spark, sf01, landing, "lane_readings", [1, 2])  # part 1 arrives twice
    result = jobs.stream_hourly_profile(spark, landing, out, out + "/_checkpoint", files_per_batch=1)
    expected = sensors.hourly_profile(spark, sf01)
    assert_same_rows(result.collect(), [tuple(r) for r in expected.collect()])


def test_hourly_traffic_stream_counts_every_line(spark, sf01, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(spark, sf01, landing, "access_log", [1])
    jobs.stream_hourly_traffic(spark, landing, out, out + "/_checkpoint")
    _land(spark, sf01, landing, "access_log", [0, 2])
    result = jobs.stream_hourly_traffic(spark, landing, out, out + "/_checkpoint")
    log = read_table(spark, sf01, "access_log")
    expected = (log.withColumn("hour", weblog.hour_of()).groupBy("log_date", "hour")
                .agg(F.count(F.lit(1)).alias("requests"), F.sum("size").alias("bytes")))
    assert_same_rows(result.collect(), [tuple(r) for r in expected.collect()])


def test_small_files_share_a_batch(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    rows = [(1, lane, f"2014-01-01T0{lane}:00:00", 1.0, 2.0, 3.0, None) for lane in range(6)]
    readings = spark.createDataFrame(rows, SCHEMAS["lane_readings"])
    readings.repartition(6, "lane_id").write.option("maxRecordsPerFile", 1).parquet(os.path.join(landing, "lane_readings.parquet"))
    assert jobs.stream_hourly_profile(spark, landing, out, out + "/_checkpoint").count() == 6
    batches = [name for name in os.listdir(out + "/updates") if name.startswith("batch=") and name != "batch=-1"]
    assert len(batches) == 1


def test_box_counts_come_without_pairs(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    event = dict.fromkeys(SCHEMAS["traffic_events"].names) | {
        "event_type": "roadwork", "closed_tstamp": "2014-01-01 00:00:00", "latitude": 1.0, "longitude": 1.0}
    for part in range(2):  # event 1 arrives twice
        rows = [tuple((event | {"event_id": str(i + part)}).values()) for i in range(2)]
        spark.createDataFrame(rows, SCHEMAS["traffic_events"]).coalesce(1).write.mode("append").parquet(os.path.join(landing, "traffic_events.parquet"))
    spark.createDataFrame([(5, 2.0, 0.0, 0.0, 2.0, 1)], SCHEMAS["prediction_trials"]).write.parquet(os.path.join(landing, "prediction_trials.parquet"))
    result = jobs.stream_box_counts(spark, landing, out, out + "/_checkpoint", files_per_batch=1)
    assert [tuple(r) for r in result.collect()] == [(5, "roadwork", 2014, 3)]
