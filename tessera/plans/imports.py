"""Imports of data in the text forms it is delivered in: event exports with damaged lines,
per-zone measure files, access logs and link graphs kept as adjacency lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.wiki import STEPS, pagerank_ranks
from tessera.session import run_dir
from tessera.sources.files import parse_adjacency, parse_export_lines, parse_zone_matrices, read_access_log_csv, read_plain_access_log
from tessera.sources.sinks import write_access_log_csv, write_plain_access_log
from tessera.sources.tables import ACCESS_LOG, TRAFFIC_EVENTS, read_access_log, read_table


def events_tolerant_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events of a raw tab-separated export. Lines with too many fields are skipped and
    written to a report beside the job's other output."""
    events, too_long = parse_export_lines(read_table(spark, data_dir, "event_export_lines"), TRAFFIC_EVENTS)
    too_long.write.mode("errorifexists").json(run_dir(spark, "events_tolerant_ingest") + "/skipped_lines")
    return events


def zone_matrix_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long lane readings from each zone's time by lane measure files."""
    readings = parse_zone_matrices(read_table(spark, data_dir, "zone_matrix_lines"))
    written = F.col("ts").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return readings.withColumn("ts", F.when(written, F.col("ts").try_cast("timestamp_ntz")))


def weblog_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The access log written as headerless comma-separated text and read back from it."""
    path = run_dir(spark, "weblog_csv_ingest") + "/log"
    write_access_log_csv(read_access_log(spark, data_dir).select(ACCESS_LOG.names), path)
    return read_access_log_csv(spark, path)


def weblog_plain_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The access log written as one file of plain lines and read back from it; damaged lines
    are written to a report beside it."""
    out = run_dir(spark, "weblog_plain_ingest")
    write_plain_access_log(read_access_log(spark, data_dir), out + "/log")
    requests, damaged = read_plain_access_log(spark, out + "/log")
    damaged.write.mode("errorifexists").text(out + "/damaged_lines")
    return requests


def adjacency_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank after eight damped steps of a link graph that comes as adjacency lines."""
    ranks, _ = pagerank_ranks(*parse_adjacency(read_table(spark, data_dir, "adjacency_lines")))
    return ranks[STEPS]
