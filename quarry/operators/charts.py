"""Statistics behind common charts: box plots, histograms, series points, shares and heat maps.

Each chart statistic is computed by Spark over the whole table; only the small
result (a handful of numbers per chart) is meant to leave the cluster.  Global
scalars (quartile fences, value ranges, grand totals) are one-row scalar
subqueries, which Spark evaluates once and inlines as literals, so no join
with the full table is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.aggregate import exact_quantiles, to_long
from quarry.operators.order import with_position


def box_stats(df: DataFrame, column: str) -> DataFrame:
    """n, q1, median, q3 (linear interpolation), whiskers at 1.5 IQR and the outlier count.

    Three passes: exact quartiles, the whiskers (the furthest values inside the
    fences) and the counts.  Each later pass sees the earlier results as a
    scalar subquery attached to every row by a projection.
    """
    vals = df.select(F.lit(column).alias("__g"), F.col(column).cast("double").alias("__v"))
    qs = exact_quantiles(vals, "__g", "__v", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    # An empty column gives no quantile row; the scalar is then null.
    with_q = df.select(F.col(column).alias("__x"), qs.select(F.struct("q1", "median", "q3")).scalar().alias("__q"))
    x, q1, q3 = F.col("__x"), F.col("__q.q1"), F.col("__q.q3")
    iqr = q3 - q1
    whiskers = with_q.agg(
        F.struct(
            F.min(F.when(x >= q1 - F.lit(1.5) * iqr, x)).alias("lo"),
            F.max(F.when(x <= q3 + F.lit(1.5) * iqr, x)).alias("hi"),
        )
    ).scalar()
    with_w = with_q.withColumn("__w", whiskers)
    lw, uw = F.col("__w.lo"), F.col("__w.hi")
    return with_w.agg(
        F.count(x).alias("n"),
        F.first(F.col("__q.q1")).alias("q1"),
        F.first(F.col("__q.median")).alias("median"),
        F.first(F.col("__q.q3")).alias("q3"),
        F.first(lw).alias("lower_whisker"),
        F.first(uw).alias("upper_whisker"),
        F.count(F.when((x < lw) | (x > uw), F.lit(1))).alias("n_outliers"),
    )


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width bins per numeric column; the last bin also holds the maximum.

    Every bin of a column with values is present (count 0 when empty).  When a
    column's minimum equals its maximum the range is widened by 0.5 each way.
    """
    long_df = to_long(df, columns).filter(F.col("value").isNotNull())
    ranges = long_df.groupBy("column_name").agg(F.min("value").alias("__lo0"), F.max("value").alias("__hi0"))
    same = F.col("__lo0") == F.col("__hi0")
    ranges = ranges.select(
        "column_name",
        F.when(same, F.col("__lo0") - 0.5).otherwise(F.col("__lo0")).alias("__lo"),
        F.when(same, F.col("__hi0") + 0.5).otherwise(F.col("__hi0")).alias("__hi"),
    ).withColumn("__w", (F.col("__hi") - F.col("__lo")) / F.lit(bins))
    # One row per column: bounded by the number of columns asked for.
    cells = long_df.join(F.broadcast(ranges), "column_name")
    raw = F.floor((F.col("value") - F.col("__lo")) / F.col("__w")).cast("int") + 1
    b = F.least(F.greatest(raw, F.lit(1)), F.lit(bins))
    lower = F.col("__lo") + (b - 1) * F.col("__w")
    upper = F.col("__lo") + b * F.col("__w")
    # Correct floating-point drift so that each value falls in [lower, upper).
    b = F.when((F.col("value") < lower) & (b > 1), b - 1).when(
        (F.col("value") >= upper) & (b < bins), b + 1
    ).otherwise(b)
    counts = cells.select("column_name", b.alias("bin")).groupBy("column_name", "bin").agg(
        F.count(F.lit(1)).alias("count")
    )
    grid = ranges.select(
        "column_name", "__lo", "__hi", "__w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    out = grid.join(counts, ["column_name", "bin"], "left")
    return out.select(
        "column_name",
        "bin",
        (F.col("__lo") + (F.col("bin") - 1) * F.col("__w")).alias("lower_edge"),
        F.when(F.col("bin") == bins, F.col("__hi"))
        .otherwise(F.col("__lo") + F.col("bin") * F.col("__w"))
        .alias("upper_edge"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def series_points(df: DataFrame, order: str, value: str, width: int = 1) -> DataFrame:
    """Chart points by row position (from 0 in ``order``), bucketed by ``width`` rows."""
    if width < 1:
        raise ValueError("width must be a positive integer")
    pos = with_position(df.select(order, value), [F.col(order).asc()], name="__pos", start=0)
    bucket = F.floor(F.col("__pos") / F.lit(width)).cast("long")
    return pos.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(value).alias(f"min_{value}"),
        F.avg(value).alias(f"avg_{value}"),
        F.max(value).alias(f"max_{value}"),
    )


def share_of_total(df: DataFrame, key: str, value: str, scale: int = 1) -> DataFrame:
    """Each key's total of ``value`` and its percentage of the grand total, rounded half up."""
    totals = df.groupBy(key).agg(F.coalesce(F.sum(value), F.lit(0.0)).alias("total_sales"))
    grand = totals.agg(F.sum("total_sales")).scalar()
    pct = F.when(grand == 0, F.lit(None)).otherwise(F.round(F.lit(100.0) * F.col("total_sales") / grand, scale))
    return totals.select(key, "total_sales", pct.cast("double").alias("percent"))


def heatmap_cells(df: DataFrame, key: str, vector: str) -> DataFrame:
    """One cell per (row, element position) with the value scaled by the global range."""
    cells = df.filter(F.col(vector).isNotNull()).select(
        key, F.posexplode(vector).alias("position", "__x")
    ).select(key, F.col("position").cast("int").alias("position"), F.col("__x").cast("double").alias("value"))
    rng = cells.agg(F.struct(F.min("value").alias("lo"), F.max("value").alias("hi"))).scalar()
    lo, hi = rng.getField("lo"), rng.getField("hi")
    intensity = F.when(hi == lo, F.lit(0.0)).otherwise((F.col("value") - lo) / (hi - lo))
    return cells.withColumn("intensity", intensity)
