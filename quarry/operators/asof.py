"""The latest event at or before each row's time, such as the price in force when an order came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.order import range_partitions
from quarry.workspace import cut_lineage


def with_latest_event(rows: DataFrame, events: DataFrame, key: str, row_time: str, event_time: str, tie: str, output: str = "event", tasks: int | None = None) -> DataFrame:
    """``rows`` with a struct ``output``: the event of the same ``key`` that was the latest at the row's time; null if none was.

    Rows and events are sorted together by key and time, and dealt to ``tasks``
    ranges (by their number, if not given).  Inside a range each row takes the
    event before it; where there is none, it takes the last one of the ranges
    before.  So a key with a large part of all rows or events is spread over many
    tasks, and rows are never multiplied by events.

    Events at the same time follow each other by ``tie``, and one at a row's own
    time counts.  An event without a time comes before all others.  Events without
    a key belong to no row.
    """
    order = ["__at", "__is_row", "__tie"]
    a = rows.select(F.col(key).alias("__key"), F.col(row_time).alias("__at"), F.lit(True).alias("__is_row"), F.monotonically_increasing_id().alias("__tie"), F.struct(*rows.columns).alias("__row"))
    b = events.where(F.col(key).isNotNull()).select(F.col(key).alias("__key"), F.col(event_time).alias("__at"), F.lit(False).alias("__is_row"), F.col(tie).cast("long").alias("__tie"), F.struct(*events.columns).alias("__event"))
    both = a.unionByName(b, allowMissingColumns=True)
    ranged = cut_lineage(both.repartitionByRange(tasks or range_partitions(both), "__key", *order).withColumn("__range", F.spark_partition_id()))

    inside = Window.partitionBy("__range", "__key").orderBy(*order)
    found = ranged.withColumn("__found", F.last("__event", ignorenulls=True).over(inside)).where("__is_row")
    # One row for each key of a range.
    last = ranged.groupBy("__range", "__key").agg(F.max(F.when(~F.col("__is_row"), F.struct("__at", "__tie", "__event")))["__event"].alias("__last"))
    before = Window.partitionBy("__key").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.withColumn("__carried", F.last("__last", ignorenulls=True).over(before)).where("__carried is not null").drop("__last")
    return found.join(carried, ["__range", "__key"], "left").select("__row.*", F.coalesce("__found", "__carried").alias(output))
