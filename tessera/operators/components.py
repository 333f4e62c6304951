"""Connected components of a link table, by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``links (a, b)``; a component is named by its
    smallest node. Rounds of large and small stars: each node's neighbours move to the
    smallest of them until every node points to its component's smallest. A round keeps at
    most as many links as the one before, and no list of neighbours is ever built."""
    checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    before = None
    while (mark := links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()) != before:
        before = mark
        both = links.union(links.select("v", "u"))
        large = both.join(_smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        small = large.join(_smallest(large), "u")
        links = small.select(F.col("v").alias("u"), F.col("least").alias("v")).where("u <> v").union(
            small.select("u", "least")).distinct().checkpoint()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(links.select("v", "v").distinct())


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
