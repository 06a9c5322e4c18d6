"""Connected components of a large graph given as pairs, with Spark joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.workspace import scratch_dir


def _state(pairs: DataFrame) -> tuple:
    """Changes whenever the set of pairs does."""
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (its least reachable node) for every node that a link names.

    Every step ties each node's neighbours to the least of them, first the
    larger neighbours, then the smaller ones.  A chain halves with every step,
    and the number of pairs never grows.  Pairs with a null are left out.
    """
    spark = links.sparkSession
    folder, step = scratch_dir(spark, "components"), 0
    pairs = links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).where(f"{left} <> {right}").distinct()

    def stored(found: DataFrame) -> DataFrame:
        nonlocal step
        step += 1
        found.write.parquet(f"{folder}/{step}")
        return spark.read.parquet(f"{folder}/{step}")

    pairs = stored(pairs)
    before = None
    while (now := _state(pairs)) != before:
        before = now
        both = pairs.union(pairs.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large.where("u <> v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        pairs = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))
        pairs = stored(pairs.where("u <> v").distinct())
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
