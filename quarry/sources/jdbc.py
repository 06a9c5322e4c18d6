"""Database tables through JDBC: create, append, replace, publish and parallel column scans.

Connection settings always come from the caller.  ``connection`` reads them
from session settings (``spark.quarry.jdbc.url``, ``.user``, ``.password``,
``.driver``) so that a scheduled job carries no credentials in code.  When no
URL is set and the session runs in local mode, an embedded Derby database in a
fresh scratch folder stands in; it lives inside the Spark JVM, opens no port and
is seen only by that process, which is why it is refused on a cluster.
"""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.workspace import scratch_dir

_PREFIX = "spark.quarry.jdbc."

#: Rows that one task reads from a database table, on average.
ROWS_PER_READ = 50_000

_LOCAL_DATABASES: dict[str, str] = {}


def _one_process(spark: SparkSession) -> bool:
    """Tasks run inside the driver's JVM (``local-cluster`` starts executors of its own)."""
    return spark.sparkContext.master.split("[")[0] == "local"


def available(spark: SparkSession) -> bool:
    """Whether ``connection`` finds a database: one is named, or the session is local."""
    return bool(spark.conf.get(_PREFIX + "url", None)) or _one_process(spark)


def connection(spark: SparkSession) -> tuple[str, dict[str, str]]:
    """(url, properties) for the warehouse database named in the session settings."""
    url = spark.conf.get(_PREFIX + "url", None)
    props: dict[str, str] = {}
    for key in ("user", "password", "driver"):
        v = spark.conf.get(_PREFIX + key, None)
        if v:
            props[key] = v
    if url:
        return url, props
    if not _one_process(spark):
        raise RuntimeError(f"set {_PREFIX}url (and user, password, driver) to the warehouse database")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_DATABASES:
        # One embedded database per application: booting one costs about a second.
        # Only the path is taken from a file:// URL, as jdbc:derby:// means a network server.
        path = urlparse(scratch_dir(spark, "derby")).path
        _LOCAL_DATABASES[app] = f"jdbc:derby:{path}/db;create=true"
    return _LOCAL_DATABASES[app], {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def _props(props: Mapping[str, str], batch_size: int | None = None, connections: int | None = None) -> dict[str, str]:
    """Writer properties: rows per insert batch and the most parallel connections.

    Each write task holds one connection, so ``connections`` caps the load a
    large frame puts on the database (Spark coalesces to that many tasks).
    """
    out = dict(props)
    if batch_size:
        out["batchsize"] = str(batch_size)
    if connections:
        out["numPartitions"] = str(connections)
    return out


def create_table(df: DataFrame, url: str, table: str, props: Mapping[str, str], batch_size: int = 10000,
                 connections: int | None = 32) -> None:
    """Create and load ``table``; raises if it already exists (the table is left unchanged)."""
    df.write.jdbc(url, table, mode="errorifexists", properties=_props(props, batch_size, connections))


def append_rows(df: DataFrame, url: str, table: str, props: Mapping[str, str], batch_size: int = 10000,
                connections: int | None = 32) -> None:
    """Append every row; running it again appends the rows again."""
    df.write.jdbc(url, table, mode="append", properties=_props(props, batch_size, connections))


def replace_table(df: DataFrame, url: str, table: str, props: Mapping[str, str], batch_size: int = 10000,
                  connections: int | None = 32) -> None:
    """Replace ``table`` with the frame's rows and columns."""
    df.write.jdbc(url, table, mode="overwrite", properties=_props(props, batch_size, connections))


def read_table(spark: SparkSession, url: str, table: str, props: Mapping[str, str]) -> DataFrame:
    """Whole table as one partition (for small tables and read-backs)."""
    return spark.read.jdbc(url, table, properties=dict(props))


def read_columns(
    spark: SparkSession,
    url: str,
    table: str,
    columns: list[str],
    props: Mapping[str, str],
    partition_column: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Selected columns read in parallel ranges of a numeric key.

    The table's size and the key's bounds come from one query pushed to the
    database.  Each task then reads its own key range, ``ROWS_PER_READ`` rows on
    average unless ``num_partitions`` is given, and only the selected columns are
    fetched (Spark prunes the column list).
    """
    pushed = {**props, "pushDownAggregate": "true"}
    bounds = spark.read.jdbc(url, table, properties=pushed).agg(
        F.min(partition_column).alias("lo"), F.max(partition_column).alias("hi"), F.count("*").alias("n")
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=dict(props)).select(*columns)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions or bounds["n"] // ROWS_PER_READ + 1,
        properties=dict(props),
    ).select(*columns)


def restore_types(df: DataFrame, like: DataFrame) -> DataFrame:
    """Cast a read-back frame to another frame's column types (databases widen some types)."""
    types = dict(like.dtypes)
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])
