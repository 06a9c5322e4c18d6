"""Levels, tops and numbers of nodes below in a hierarchy of any depth, given as nodes with their parents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.workspace import scratch_dir


def measure_hierarchy(nodes: DataFrame, key: str, parent: str) -> DataFrame:
    """``key``, ``level``, ``top`` and ``n_below`` of every node; keys are unique and never null.

    A parent that is no node's key counts as none.  ``top`` is the node without a
    parent in which a chain ends, and ``n_below`` the number of other nodes whose
    chain passes through this one.  A chain that runs into a circle has neither
    level nor top.

    Each step doubles how far every node sees up its chain, so a chain of a
    million nodes takes 20 steps.  Every step stores one row for each node.
    """
    spark = nodes.sparkSession
    folder, step = scratch_dir(spark, "hierarchy"), 0

    def stored(frame: DataFrame) -> DataFrame:
        frame.write.parquet(f"{folder}/{step}")
        return spark.read.parquet(f"{folder}/{step}")

    known = nodes.select(F.col(key).alias("up"))
    linked = nodes.select(F.col(key).alias("node"), F.col(parent).alias("up")).join(known, "up", "left_semi")
    # After k steps: ``up`` is the node 2**k places up the chain, ``least`` the least key before it,
    # and ``below`` how many nodes lie fewer than 2**k places below, the node itself included.
    state = stored(nodes.select(F.col(key).alias("node")).join(linked, "node", "left").select(
        "node", "up", F.col("up").isNotNull().cast("long").alias("level"), F.when(F.col("up").isNull(), F.col("node")).alias("top"), F.col("node").alias("least"), F.lit(1).cast("long").alias("below")
    ))
    total = state.count()
    while 1 << step < total and not state.where("up is not null").isEmpty():
        step += 1
        above = state.select(F.col("node").alias("up"), F.col("up").alias("up2"), F.col("level").alias("level2"), F.col("top").alias("top2"), F.col("least").alias("least2"))
        more = state.where("up is not null").groupBy(F.col("up").alias("node")).agg(F.sum("below").alias("more"))
        state = stored(state.join(above, "up", "left").join(more, "node", "left").select(
            "node", F.col("up2").alias("up"), (F.col("level") + F.coalesce("level2", F.lit(0))).alias("level"), F.coalesce("top", "top2").alias("top"),
            F.least("least", "least2").alias("least"), (F.col("below") + F.coalesce("more", F.lit(0))).alias("below"),
        ))
    # Chains that still go on never end, and by now all of them are inside their circle.
    circles = state.where("up is not null").groupBy("up").agg(F.count("*").alias("n"))
    circles = circles.join(state.select(F.col("node").alias("up"), F.col("least").alias("circle")), "up")
    sizes = circles.groupBy("circle").agg(F.sum("n").alias("size"))
    inside = circles.join(sizes, "circle").select(F.col("up").alias("node"), "size")
    ends = F.col("up").isNull()
    return state.join(inside, "node", "left").select(
        F.col("node").alias(key), F.when(ends, F.col("level")).cast("int").alias("level"), F.when(ends, F.col("top")).alias("top"), (F.coalesce("size", "below") - 1).alias("n_below")
    )
