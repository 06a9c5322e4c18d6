"""Aggregations: totals, group sums, the sales summary, counts, profiles and quantiles.

All of them are declared with Spark's aggregate functions, so each is planned as
a partial aggregate before the shuffle and a final aggregate after it.  Exact
quantiles are computed by counting each distinct value and locating the wanted
ranks in the sorted counts, which never holds a column's values in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quarry.operators.order import with_position
from quarry.workspace import cut_lineage, ship_package


def total_and_average(df: DataFrame, column: str) -> DataFrame:
    """One row: the sum of non-null values and that sum over their count."""
    total = F.sum(column)
    return df.agg(
        total.alias("total_sales"),
        F.try_divide(total, F.count(column)).alias("average_sales"),
    )


def group_sum(df: DataFrame, key: str, column: str, name: str = "total") -> DataFrame:
    """Sum of non-null ``column`` per ``key`` (null when the key has none)."""
    return df.groupBy(key).agg(F.sum(column).alias(name))


def sales_summary(
    df: DataFrame,
    measure: str = "sales",
    dimensions: Sequence[str] = ("category", "segment", "region"),
) -> DataFrame:
    """Grand total and per-member totals of ``measure`` for several dimensions in one pass.

    Planned as a single scan with grouping sets (Spark's ``Expand``), so the
    table is read once for all dimensions.  Output columns: dimension, member,
    n_lines, n_sales, total_sales, average_sales.  The grand total has
    dimension ``'all'`` and a null member; a null member elsewhere is the
    group of rows whose dimension value is null.
    """
    dims = list(dimensions)
    gid = F.grouping_id(*dims)
    # grouping_id has bit (len - 1 - i) set when dims[i] is aggregated away.
    full = (1 << len(dims)) - 1
    dim_name = F.when(gid == F.lit(full), F.lit("all"))
    member = F.lit(None).cast("string")
    for i, d in enumerate(dims):
        only_d = full ^ (1 << (len(dims) - 1 - i))
        dim_name = dim_name.when(gid == F.lit(only_d), F.lit(d))
        member = F.when(gid == F.lit(only_d), F.col(d).cast("string")).otherwise(member)
    sets = [[]] + [[d] for d in dims]
    total = F.sum(measure)
    n_sales = F.count(measure)
    grouped = df.groupingSets(sets, *dims).agg(
        dim_name.alias("dimension"),
        member.alias("member"),
        F.count(F.lit(1)).alias("n_lines"),
        n_sales.alias("n_sales"),
        total.alias("total_sales"),
        F.try_divide(total, n_sales).alias("average_sales"),
    )
    return grouped.select("dimension", "member", "n_lines", "n_sales", "total_sales", "average_sales")


def value_counts(
    df: DataFrame, column: str, dropna: bool = True, count_name: str = "n", position: str | None = "position"
) -> DataFrame:
    """Rows per distinct value, most frequent first, ties by value (code point order)."""
    src = df.filter(F.col(column).isNotNull()) if dropna else df
    counts = src.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    if position is None:
        return counts
    ranked = with_position(counts, [F.col(count_name).desc(), F.col(column).asc_nulls_last()], name=position)
    return ranked.withColumn(position, F.col(position).cast("int"))


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: ordinal, name, Spark type, non-null count, plus table row and column counts.

    All counts come from a single aggregation pass over the table.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"__nn{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("ordinal"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"__nn{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(entries), F.col("__rows").alias("n_rows")).withColumn(
        "n_columns", F.lit(len(fields))
    )


def to_long(df: DataFrame, columns: Sequence[str], key_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric columns to (column_name, value double), one row per cell."""
    return df.select(
        *key_cols,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                    for c in columns
                ]
            )
        ).alias("__cell"),
    ).select(*key_cols, "__cell.column_name", "__cell.value")


def exact_quantiles(long_df: DataFrame, group: str, value: str, probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Linear-interpolation quantiles (position p * (n - 1) from 0) per group, exactly.

    Rows are first counted per distinct value, so a common value costs one
    row.  The counts are dealt to ranges of values and stored; running totals
    inside each range, after the totals of the ranges before it, give the
    ranks that each value covers.  Groups without values give no row; null is a group.
    """
    vals = long_df.select(F.col(group).alias("__g"), F.col(value).cast("double").alias("__v")).where("__v is not null")
    counts = vals.groupBy("__g", "__v").agg(F.count(F.lit(1)).alias("__c"))
    counts = cut_lineage(counts.repartitionByRange("__g", "__v").withColumn("__part", F.spark_partition_id()))
    in_order = Window.partitionBy("__g").orderBy("__part")
    parts = counts.groupBy("__g", "__part").agg(F.sum("__c").alias("__rows")).select(
        "__g", "__part",
        (F.sum("__rows").over(in_order) - F.col("__rows")).alias("__before"),
        F.sum("__rows").over(Window.partitionBy("__g")).alias("__n"),
    )
    upto = F.sum("__c").over(Window.partitionBy("__g", "__part").orderBy("__v"))
    parts = parts.withColumnsRenamed({"__g": "__pg", "__part": "__pp"})
    ranked = counts.withColumn("__upto", upto).join(parts, (F.col("__part") == F.col("__pp")) & F.col("__g").eqNullSafe(F.col("__pg")))
    end = F.col("__before") + F.col("__upto")
    # A value covers the 0-based ranks from ``end - count`` to before ``end``.
    at = lambda rank: F.max(F.when((end - F.col("__c") <= rank) & (rank < end), F.col("__v")))
    found, out = [F.first("__n").alias("__n")], [F.col("__g").alias(group)]
    for i, (prob, name) in enumerate(zip(probs, names)):
        place = F.lit(prob) * (F.col("__n") - 1)
        found += [at(F.floor(place)).alias(f"__lo{i}"), at(F.ceil(place)).alias(f"__hi{i}")]
        low, high = F.col(f"__lo{i}"), F.col(f"__hi{i}")
        out.append((low + (high - low) * (place - F.floor(place))).alias(name))
    return ranked.groupBy("__g").agg(*found).select(*out)


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, std (sample), min, p25, p50, p75, max for each column, one row per column.

    Mean and deviation are computed on values shifted by the column minimum:
    for large keys (around 1e15) the unshifted double moments lose whole
    percents to cancellation, while the shifted ones are exact to the last
    digits.  The per-column minima are one row per column, so broadcasting
    them is bounded by the column count.
    """
    long_df = to_long(df, columns)
    mins = long_df.groupBy("column_name").agg(F.min("value").alias("__shift"))
    shifted = long_df.join(F.broadcast(mins), "column_name").withColumn(
        "__d", F.col("value") - F.col("__shift")
    )
    stats = shifted.groupBy("column_name").agg(
        F.count("value").alias("count"),
        (F.first("__shift") + F.avg("__d")).alias("mean"),
        F.stddev_samp("__d").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    qs = exact_quantiles(long_df, "column_name", "value", [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
    out = stats.join(qs, on="column_name", how="left")
    std = F.when(F.col("count") >= 2, F.col("std"))
    return out.select(
        "column_name", "count", "mean", std.alias("std"), "min", "p25", "p50", "p75", "max"
    )


def fold_column(df: DataFrame, column: str, initial: int = 0, name: str = "total") -> DataFrame:
    """``initial`` plus the sum of ``column``; an empty or all-null column gives ``initial``."""
    return df.agg((F.lit(initial).cast("long") + F.coalesce(F.sum(column), F.lit(0)).cast("long")).alias(name))


def approx_quantiles(
    df: DataFrame, group: str, column: str, probs: Sequence[float], names: Sequence[str], accuracy: int = 10000
) -> DataFrame:
    """Approximate per-group percentiles (values that occur, rank error about n / accuracy) and exact n."""
    vals = df.filter(F.col(column).isNotNull())
    q = F.percentile_approx(column, list(probs), accuracy)
    agg = vals.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return agg.select(group, "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct(df: DataFrame, group: str, column: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct estimate of ``column`` per group."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct(column, rsd).alias("approx_customers"),
    )


#: Keys that a task of a keyed reduce holds before it passes them on.
KEYS_IN_MEMORY = 100_000


def keyed_reduce(
    df: DataFrame,
    key: str,
    column: str,
    func: Callable,
    result_type: str,
    name: str = "reduced",
) -> DataFrame:
    """Fold each key's values with a caller's associative, commutative binary function.

    The fold runs in two steps like a built-in aggregate: every input partition
    folds its own rows per key (``mapInArrow``), so only one partial value per
    key and partition crosses the shuffle; after a hash repartition on the key
    the same fold combines the partials, each key's partials now sitting in
    one partition.  A key holding a third of all rows is therefore reduced in
    every partition before it is shuffled.  Missing values are skipped; a key
    with only missing values reduces to null.  Partials are combined in key
    order, so a task holds few keys at a time.
    """
    key_type = dict(df.dtypes)[key]
    schema = f"`{key}` {key_type}, `{name}` {result_type}"

    arrow_schema = to_arrow_schema(T.StructType.fromDDL(schema))

    def rows(acc: dict) -> pa.RecordBatch:
        columns = [pa.array(x, f.type) for x, f in zip((acc.keys(), acc.values()), arrow_schema)]
        return pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    def fold(batches):
        acc: dict = {}
        for batch in batches:
            for k, v in zip(batch[key].to_pylist(), batch[name].to_pylist()):
                if v is None or v != v:
                    acc.setdefault(k, None)
                    continue
                cur = acc.get(k)
                acc[k] = v if cur is None else func(cur, v)
            if len(acc) > KEYS_IN_MEMORY:
                # Only the last key can go on in the next batch when keys are in order.
                last = {k: acc.pop(k)}
                yield rows(acc)
                acc = last
        if acc:
            yield rows(acc)

    ship_package(df.sparkSession)
    partial = df.select(key, F.col(column).alias(name)).mapInArrow(fold, schema)
    return partial.repartition(key).sortWithinPartitions(key).mapInArrow(fold, schema)
