"""Distributed statistics that Spark has no single exact built-in for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import with_position


def exact_quantiles(df: DataFrame, value: str, probs: dict[str, float], group: list[str]) -> DataFrame:
    """Linearly interpolated quantiles at zero-based position (n - 1) * p, per group.

    Equal values are counted first, so only distinct values are sorted, each with the
    positions it covers; a value that half of all rows share is one row.
    """
    counted = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    placed = with_position(counted, [value], group, name="_from", weight="_n")
    # A group's size is the end of its last value. Few rows: one for each group.
    sizes = counted.groupBy(*[F.col(g).alias(f"_{g}") for g in group]).agg((F.sum("_n") - 1).alias("_last"))
    same = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in group]

    def at(position: Column) -> Column:
        return F.max(F.when((F.col("_from") <= position) & (position < F.col("_from") + F.col("_n")), F.col(value)))

    ends = []
    for name, p in probs.items():
        position = F.col("_last") * F.lit(p)
        ends += [at(F.floor(position)).alias(f"_{name}_lo"), at(F.ceil(position)).alias(f"_{name}_hi")]
    found = placed.join(sizes, same).groupBy(*group).agg(F.max("_last").alias("_last"), *ends)
    share = {name: F.col("_last") * F.lit(p) - F.floor(F.col("_last") * F.lit(p)) for name, p in probs.items()}
    return found.select(*group, *[
        (F.col(f"_{name}_lo") + (F.col(f"_{name}_hi") - F.col(f"_{name}_lo")) * share[name]).alias(name) for name in probs])
