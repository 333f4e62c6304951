"""Word counts over free text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_dir
from tessera.sources.tables import read_text_lines

# Runs of ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]+"


def word_counts(lines: DataFrame, col: str = "line") -> DataFrame:
    """Occurrences of every word; words are exact (case and punctuation kept)."""
    words = lines.select(F.explode(F.split(F.col(col), ASCII_WHITESPACE)).alias("word")).where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts written as tab-separated text."""
    counts = word_counts(read_text_lines(spark, data_dir))
    out = run_dir(spark, "word_count")
    counts.write.mode("errorifexists").parquet(out + "/counts.parquet")
    written = spark.read.parquet(out + "/counts.parquet")
    written.select(F.concat_ws("\t", "word", F.col("n").cast("string")).alias("value")).write.text(out + "/counts_tsv")
    return written
