"""Explicit schemas and readers for the input tables.

Every reader passes a ``StructType`` so no job depends on schema inference, and every
reader returns a lazy DataFrame: column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.session import table_path

TRAFFIC_EVENTS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_description", T.StringType()),
    T.StructField("created_tstamp", T.StringType()),
    T.StructField("confirmed_tstamp", T.StringType()),
    T.StructField("closed_tstamp", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("number_of_responders", T.DoubleType()),
    T.StructField("agency", T.StringType()),
    T.StructField("road", T.StringType()),
])

PREDICTION_TRIALS = T.StructType([
    T.StructField("trial_id", T.LongType()),
    T.StructField("nw_lat", T.DoubleType()),
    T.StructField("nw_lon", T.DoubleType()),
    T.StructField("se_lat", T.DoubleType()),
    T.StructField("se_lon", T.DoubleType()),
    T.StructField("month", T.IntegerType()),
])

LANE_INVENTORY = T.StructType([
    T.StructField("lane_id", T.LongType()),
    T.StructField("zone_id", T.LongType()),
    T.StructField("lane_number", T.IntegerType()),
    T.StructField("road", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

LANE_READINGS = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("lane_id", T.LongType()),
    T.StructField("measurement_start", T.StringType()),
    T.StructField("flow", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("occupancy", T.DoubleType()),
    T.StructField("prob", T.DoubleType()),
])

WIKI_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("page_xml", T.StringType()),
])

ACCESS_LOG = T.StructType([
    T.StructField("client_id", T.LongType()),
    T.StructField("log_date", T.StringType()),
    T.StructField("log_time", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("response_code", T.IntegerType()),
    T.StructField("size", T.LongType()),
])

RESTAURANT_LISTINGS = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("cluster_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("addr", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("cuisine", T.StringType()),
    T.StructField("phone", T.StringType()),
])

DIGIT_VECTORS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("pixels", T.ArrayType(T.DoubleType())),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

ZONE_MATRIX_LINES = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("measure", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "traffic_events": TRAFFIC_EVENTS,
    "prediction_trials": PREDICTION_TRIALS,
    "lane_inventory": LANE_INVENTORY,
    "lane_readings": LANE_READINGS,
    "wiki_pages": WIKI_PAGES,
    "access_log": ACCESS_LOG,
    "restaurant_listings": RESTAURANT_LISTINGS,
    "digit_vectors": DIGIT_VECTORS,
    "text_lines": TEXT_LINES,
    "zone_matrix_lines": ZONE_MATRIX_LINES,
    "adjacency_lines": TEXT_LINES,
    "event_export_lines": TEXT_LINES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "traffic_events")


def read_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_trials")


def read_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lane_inventory")


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lane_readings")


def read_wiki(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wiki_pages")


def read_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "restaurant_listings")


def read_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "digit_vectors")


def read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")
