"""Row order: sorting with a position column, top-k, head, tail and ranks in groups.

Spark tables have no row order, so every operator here takes explicit order
columns.  Positions are computed without pulling rows into one task:

* ``with_position`` range-partitions the rows on the order, numbers them inside
  each partition and adds the row counts of the earlier partitions.  A hot
  group (one item with a third of all rows) is split over many partitions by
  the range partitioner, so no task has to hold it whole.
* ``top_rows`` uses ``orderBy().limit(k)``, which Spark plans as a per-partition
  top-k followed by a merge of at most ``k`` rows per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.workspace import cut_lineage

_PID = "__pid"
_IDX = "__idx"
_TIE = "__tie"


def _as_columns(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def sort_key(column: str, ascending: bool = True) -> Column:
    """Sort expression that puts missing values last in either direction."""
    c = F.col(column)
    return c.asc_nulls_last() if ascending else c.desc_nulls_last()


ROWS_PER_RANGE = 2_000_000


def range_partitions(df: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> int:
    """How many sorted ranges to cut ``df`` into: at least the shuffle partition count, and
    enough that each range holds about ``rows_per_range`` rows.

    A fixed range count cannot be split later by adaptive execution, so it is
    sized from the data: one count, which Parquet answers from file metadata
    when ``df`` is a plain scan.
    """
    base = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(base, -(-df.count() // rows_per_range))


def with_position(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "position",
    by: Sequence[str] = (),
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in ``order``, restarting for each ``by`` group.

    Rows that tie on every order expression receive consecutive numbers in an
    unspecified order among themselves.  The ranged rows are stored once, so
    that the per-partition counts and the numbered rows always come from the
    same range shuffle.
    """
    n = num_partitions or range_partitions(df)
    # A unique tie-breaker lets the range partitioner split even a run of
    # identical rows (one hot value holding a third of the table).
    df = df.withColumn(_TIE, F.monotonically_increasing_id())
    keys = [F.col(b).asc_nulls_first() for b in by] + _as_columns(order) + [F.col(_TIE)]
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        # Ids are assigned after the sort, in sorted order, inside each partition.
        .withColumn(_IDX, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33))
    )
    ranged = cut_lineage(ranged)
    stats = ranged.groupBy(_PID, *by).agg(
        F.min(_IDX).alias("__first"), F.count(F.lit(1)).alias("__n")
    )
    earlier = Window.partitionBy(*by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("__offset", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    renamed = {b: f"__by{i}" for i, b in enumerate(by)}
    stats = stats.select(
        F.col(_PID).alias("__spid"), *[F.col(b).alias(renamed[b]) for b in by], "__first", "__offset"
    )
    if not by:
        # One row per partition: the size is bounded by the partition count.
        stats = F.broadcast(stats)
    # With groups, the statistics hold one row per (partition, group); adaptive
    # execution broadcasts them when their measured size is small.
    cond = [F.col(_PID) == F.col("__spid")] + [F.col(b).eqNullSafe(F.col(renamed[b])) for b in by]
    joined = ranged.join(stats, on=cond)
    pos = F.col(_IDX) - F.col("__first") + F.col("__offset") + F.lit(start)
    drop = [_PID, _IDX, _TIE, "__spid", "__first", "__offset", *renamed.values()]
    return joined.withColumn(name, pos).drop(*drop)


def top_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    k: int,
    name: str = "position",
) -> DataFrame:
    """The first ``k`` rows in ``order`` (all if fewer), numbered 1 ... k.

    The limit is the feature here; Spark keeps only ``k`` rows per partition
    before the final merge, so the numbering window sees at most ``k`` rows.
    """
    cols = _as_columns(order)
    limited = df.orderBy(*cols).limit(k)
    return limited.withColumn(name, F.row_number().over(Window.orderBy(*cols)))


def sort_rows(
    df: DataFrame, column: str, key: str, ascending: bool = True, name: str = "position"
) -> DataFrame:
    """All rows sorted on ``column`` (missing last either way), ties by ``key``, with positions."""
    return with_position(df, [sort_key(column, ascending), F.col(key).asc()], name=name)


def top_k(
    df: DataFrame, column: str, key: str, k: int = 10, largest: bool = True, name: str = "rank"
) -> DataFrame:
    """The ``k`` largest (or smallest) non-null values of ``column``, ties by ``key``."""
    order = [sort_key(column, not largest), F.col(key).asc()]
    return top_rows(df.filter(F.col(column).isNotNull()), order, k, name=name)


def head_rows(df: DataFrame, key: str, n: int = 5, name: str = "position") -> DataFrame:
    """First ``n`` rows by ``key`` ascending."""
    return top_rows(df, [F.col(key).asc()], n, name=name)


def tail_rows(df: DataFrame, key: str, n: int = 5, name: str = "position") -> DataFrame:
    """Last ``n`` rows by ``key``, numbered in ascending order."""
    last = df.orderBy(F.col(key).desc()).limit(n)
    return last.withColumn(name, F.row_number().over(Window.orderBy(F.col(key).asc())))


def rank_in_group(
    df: DataFrame, group: str, order: Sequence[Column | str], name: str = "position"
) -> DataFrame:
    """Number the rows of each group 1, 2, ... in ``order`` (a stacking position)."""
    return with_position(df, order, name=name, by=[group])
