"""How often two items occur in the same group, such as two products in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.workspace import scratch_dir

#: Items of a group that one task pairs with each other, about.
BLOCK_ITEMS = 1000


def pairs_in_groups(rows: DataFrame, group: str, item: str, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``item_a < item_b``, the groups that hold both, and those groups' share of all that hold the one or the other.

    An item counts once for each group.  The items of a large group are dealt to
    blocks, and every two blocks meet in a task of their own, so no task gets the
    whole group and no pair is lost.  Rows without a group or item have no pairs.
    """
    spark = rows.sparkSession
    folder = scratch_dir(spark, "pairs") + "/items"
    rows.select(F.col(group).alias("group"), F.col(item).alias("item")).dropna().distinct().write.parquet(folder)
    items = spark.read.parquet(folder)

    large = items.groupBy("group").agg(F.count("*").alias("n")).where(F.col("n") > block_items)
    blocks = F.coalesce(F.ceil(F.col("n") / block_items), F.lit(1))
    dealt = items.join(large, "group", "left").select("group", "item", blocks.alias("blocks"), F.pmod(F.xxhash64("item"), blocks).alias("own"))
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.struct(F.least("own", x).alias("low"), F.greatest("own", x).alias("high")))
    a = dealt.select("group", F.col("item").alias("item_a"), F.col("own").alias("own_a"), F.inline(meets))
    b = a.withColumnsRenamed({"item_a": "item_b", "own_a": "own_b"})
    # Two items of one block meet wherever that block does, and count where it meets itself.
    once = (F.col("own_a") != F.col("own_b")) | (F.col("low") == F.col("high"))
    pairs = a.join(b, ["group", "low", "high"]).where((F.col("item_a") < F.col("item_b")) & once)
    pairs = pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("n_groups"))
    totals = items.groupBy("item").agg(F.count("*").alias("n"))
    for side in "ab":
        pairs = pairs.join(totals.select(F.col("item").alias(f"item_{side}"), F.col("n").alias(f"n_{side}")), f"item_{side}")
    shares = [(F.col("n_groups") / F.col(f"n_{side}")).alias(f"share_of_{side}") for side in "ab"]
    return pairs.select("item_a", "item_b", "n_groups", *shares)
