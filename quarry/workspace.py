"""Shared locations for staged tables, stream checkpoints and written outputs.

Jobs that write (sinks, table upkeep, streams) need a folder every executor can
reach.  The cluster names that folder in ``spark.checkpoint.dir``; this module
reads it from the session and hands out a fresh sub-folder per run, so two runs
never share files and nothing written by one run is ever removed by another.
A machine-local folder is used only when the setting is absent and the session
runs in local mode (tests, a laptop).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a temporary one only in local mode when none is set.

    ``spark.checkpoint.dir`` is fixed when the session starts, so an unset
    folder is given to the running context with ``setCheckpointDir``.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CONF_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{_CONF_KEY} is not set; point it at a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="quarry-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the checkpoint root, unique to this call."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/quarry/{purpose}-{uuid.uuid4().hex[:12]}"
    local = _strip_scheme(path)
    if "://" not in path:
        os.makedirs(local, exist_ok=True)
    return path


def output_mode(path_from_caller: bool) -> str:
    """Write mode for an output folder: a folder the caller named is never replaced.

    Folders this run made itself (fresh scratch folders) may be overwritten;
    a caller's folder is written only if it does not exist yet.
    """
    return "errorifexists" if path_from_caller else "overwrite"


def scratch_name(purpose: str) -> str:
    """A fresh identifier for a table or view that no other run uses."""
    return f"{purpose}_{uuid.uuid4().hex[:10]}"


def table_path(data_dir: str, table: str) -> str:
    """Location of one Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, table))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a frame in the shared checkpoint folder.

    A reliable checkpoint survives the loss of the executors that computed it,
    unlike a cached or locally checkpointed frame.
    """
    checkpoint_root(df.sparkSession)
    # Keep the rows while they are written, so the checkpoint does not compute them twice.
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable in executor Python workers (once per application).

    Functions that run inside tasks (pandas UDFs, ``mapInPandas``) refer to
    this package by module name; executors that were not installed with it
    receive a zip of it through ``addPyFile``.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    # The archive is code, not data: Spark serves it from the driver to every
    # executor, so a driver-side folder is enough.
    archive = os.path.join(tempfile.mkdtemp(prefix="quarry-pyfiles-"), "quarry.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
