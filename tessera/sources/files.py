"""Readers for delimited text inputs: exports with headers, tolerant exports, per-zone
measure matrices and adjacency lines. Each takes an explicit schema or produces a fixed
one, so no job depends on inference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import decimal_number
from tessera.sources.tables import ACCESS_LOG

EXTRA = "_extra_fields"


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   header: bool = True, null_value: str | None = None) -> DataFrame:
    """CSV or TSV with an explicit schema; an unnamed index column is just another field."""
    reader = spark.read.schema(schema).option("header", header).option("sep", sep).option("mode", "PERMISSIVE")
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def read_access_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless six-column access log; ``-`` marks a missing field. Quoted fields may hold
    commas, doubled quotes and line breaks, so one task reads a whole file."""
    return spark.read.schema(ACCESS_LOG).options(nullValue="-", escape='"', multiLine=True, lineSep="\n").csv(path)


def read_plain_access_log(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(requests, damaged lines) of an access log without quoting, see ``parse_plain_log``. Every line
    stands alone, so Spark deals a large file over many tasks."""
    return parse_plain_log(spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line"))


def parse_plain_log(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Six comma-separated fields (column ``line``) -> (typed requests, damaged lines).

    Commas beyond the first three and the last two belong to the url; ``-`` is a missing field.
    Lines with fewer than six fields, or with something else than a fitting whole number where
    one belongs, are damaged. All other text stays as it is.
    """
    parts = F.split("line", ",", -1)
    n = F.size(parts)
    texts = [parts[0], parts[1], parts[2], F.array_join(F.slice(parts, 4, F.greatest(n - 5, F.lit(0))), ","),
             F.get(parts, n - 2), F.get(parts, n - 1)]
    known, fits = [], n >= 6
    for text, field in zip(texts, ACCESS_LOG, strict=True):
        text = F.when(text != "-", text)
        if not isinstance(field.dataType, T.StringType):
            number = F.when(text.rlike(r"^-?[0-9]+\z"), text).try_cast(field.dataType)
            fits &= text.isNull() | number.isNotNull()
            text = number
        known.append(text.alias(field.name))
    judged = lines.withColumn("_fits", fits)
    return judged.where("_fits").select(*known), judged.where("not _fits").drop("_fits")


def read_wiki_dump(spark: SparkSession, path: str) -> DataFrame:
    """Records (column ``page_xml``) of a wiki dump: from ``<page>`` to the nearest ``</page>``.

    The end tag is used as the line separator, so Spark deals a large dump over many tasks. Text
    between records is left out. A record cut short runs on to the next end tag; at the end of
    the dump, where none is left, it is closed after the last character.
    """
    chunks = spark.read.option("lineSep", "</page>").text(path).where(F.contains("value", F.lit("<page>")))
    return chunks.select(F.concat(F.expr("substring(value, locate('<page>', value))"), F.lit("</page>")).alias("page_xml"))


def read_tolerant(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                  header: bool = True) -> DataFrame:
    """Delimited text where over-long lines are skipped and short lines are padded with nulls.

    One extra string field is appended to the schema: a line with more fields than the
    schema fills it and is dropped. (``DROPMALFORMED`` would also drop short and
    mistyped lines.)
    """
    wide = T.StructType(schema.fields + [T.StructField(EXTRA, T.StringType())])
    df = read_delimited(spark, path, wide, sep=sep, header=header)
    return df.where(F.col(EXTRA).isNull()).drop(EXTRA)


def parse_export_lines(lines: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Tab-separated export lines (column ``line``) -> (typed rows, over-long lines).

    Headers and blank lines are skipped. A line with more fields than the schema is damaged
    and goes to the second table with its ``n_fields``; the missing last fields of a shorter
    one are null, as are empty fields, ``-``, ``NULL`` and ``NaN``. Numbers that don't parse
    are null; other text stays as it is.
    """
    split = lines.where((F.col("line") != "\t".join(schema.names)) & F.col("line").rlike(r"\S")).withColumn(
        "_fields", F.split("line", "\t", -1))

    def field(i: int, kind: T.DataType) -> Column:
        text = F.get("_fields", F.lit(i))
        text = F.when(~text.isin("", "-", "NULL", "NaN"), text)
        return decimal_number(text) if isinstance(kind, T.DoubleType) else text

    kept = split.where(F.size("_fields") <= len(schema)).select(*[field(i, f.dataType).alias(f.name) for i, f in enumerate(schema)])
    too_long = split.where(F.size("_fields") > len(schema)).select(*lines.columns, F.size("_fields").alias("n_fields"))
    return kept, too_long


MEASURE_FILES = ("flow", "speed", "occupancy", "prob")


def parse_zone_matrices(lines: DataFrame) -> DataFrame:
    """Lines of measure files (zone_id, measure, line_no, line) -> one row per zone, line and lane.

    A line of ``flow``, ``speed``, ``occupancy`` or ``prob`` has one tab-separated cell per
    lane, one of ``timestamp`` has the time. A zone has as many lanes as its longest line;
    missing lines and cells, and cells that hold no number, are null. Repeated lines count
    once. Returns (zone_id, line_no, lane_number, ts, flow, speed, occupancy, prob), ts as text.
    """
    cells = F.when(F.col("measure").isin(*MEASURE_FILES), F.size(F.split("line", "\t", -1)))
    lanes = lines.groupBy("zone_id").agg(F.max(cells).alias("_lanes"))
    aligned = lines.groupBy("zone_id", "line_no").agg(
        *[F.max(F.when(F.col("measure") == m, F.col("line"))).alias(m) for m in ("timestamp", *MEASURE_FILES)])
    wide = aligned.join(lanes.where("_lanes > 0"), "zone_id").withColumn("lane_number", F.explode(F.sequence(F.lit(1), "_lanes")))
    return wide.select("zone_id", "line_no", "lane_number", F.col("timestamp").alias("ts"), *[
        decimal_number(F.get(F.split(m, "\t", -1), F.col("lane_number") - 1)).alias(m) for m in MEASURE_FILES])


def read_zone_matrices(spark: SparkSession, path: str, zone_pattern: str = r"zone_id=([0-9]+)") -> DataFrame:
    """Per-zone folders of headerless measure matrices -> long readings.

    Each zone folder holds ``flow``, ``speed``, ``occupancy``, ``prob`` (one tab-separated
    row per time, one column per lane, empty cells missing) and ``timestamp`` (one value
    per line); files are aligned by line number. Large files are read in blocks, whose lines
    are numbered from the counts of the blocks before. Returns (zone_id, seq, lane, ts, flow,
    speed, occupancy, prob); seq is the zero-based line, lane the zero-based column.
    """
    block = ["_path", "_block"]
    read = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line"))
    sizes = read.groupBy(*block).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("_path").orderBy("_block")) - F.col("_n")
    starts = sizes.select(*block, (before - F.col("_first")).alias("_shift"))
    lines = read.join(starts, block).select(
        F.regexp_extract("_path", zone_pattern, 1).cast("long").alias("zone_id"),
        F.regexp_extract("_path", r"([A-Za-z_]+)(\.[a-z]+)?$", 1).alias("measure"),
        (F.col("_row") + F.col("_shift")).alias("line_no"), "line")
    return parse_zone_matrices(lines).select(
        "zone_id", F.col("line_no").alias("seq"), (F.col("lane_number") - 1).alias("lane"), "ts", *MEASURE_FILES)


def read_adjacency(spark: SparkSession, path: str, ranked: bool = False) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of a text file of adjacency lines, see ``parse_adjacency``."""
    return parse_adjacency(spark.read.text(path).withColumnRenamed("value", "line"), ranked)


def parse_adjacency(lines: DataFrame, ranked: bool = False) -> tuple[DataFrame, DataFrame]:
    """Tab-separated adjacency lines (column ``line``) -> (nodes, edges).

    A line is a title, an optional rank (``ranked``), then any number of targets; empty
    fields at its end and empty lines are dropped. Every title is a node (a bare title is a
    sink); edges keep repeated, unknown and blank targets as written, since they count
    toward a node's out-degree.
    """
    full = lines.select(F.regexp_replace("line", r"\t+\z", "").alias("_line")).where("_line <> ''")
    parts = full.select(F.split("_line", "\t", -1).alias("_p"))
    first_target = 3 if ranked else 2
    nodes = parts.select(F.col("_p")[0].alias("title")).distinct()
    targets = F.slice("_p", first_target, F.greatest(F.size("_p") - first_target + 1, F.lit(0)))
    edges = parts.select(F.col("_p")[0].alias("src"), F.explode(targets).alias("dst"))
    return nodes, edges
