"""Partition helpers for CPU-heavy steps over small tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def spread_count(spark: SparkSession) -> int:
    """Partitions for CPU-heavy work: two for each core, or the session's shuffle setting if larger."""
    return max(spark.sparkContext.defaultParallelism * 2, int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin over all cores before CPU-heavy per-row work or a large expansion.

    Adaptive execution sizes partitions by bytes, so a small table (a few thousand
    series or strings) lands in a single partition; a Python model fit per row, or an
    expansion into millions of candidate pairs, would then run in one task.
    """
    return df.repartition(spread_count(df.sparkSession))


def widen(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than cores (a few large files) before
    CPU-heavy parsing; a scan of many files is left as it is."""
    spark = df.sparkSession
    if df.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism:
        return spread(df)
    return df
