"""Running streaming queries: sinks, output modes, triggers and checkpoints.

Every query gets its own checkpoint folder, which records the source offsets
and the state of stateful operators.  Restarting a query with the same
checkpoint resumes after the last committed batch: files already read are not
read again, and sinks that are idempotent per batch (file sinks, and the
overwrite-per-batch sink below) add nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(
    df: DataFrame,
    checkpoint: str,
    sink: str = "parquet",
    path: str | None = None,
    output_mode: str = "append",
    trigger: dict | None = None,
    query_name: str | None = None,
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start ``df`` towards a sink.

    ``sink`` is a file format (``parquet``, ``json``, ``csv``, ``text``), ``memory``
    (a table queryable by ``query_name`` on the driver; for small results),
    ``console`` or ``foreachBatch``.  ``trigger`` takes the keyword of
    ``DataStreamWriter.trigger``, e.g. ``{"processingTime": "2 seconds"}`` or
    ``{"availableNow": True}``.
    """
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if trigger:
        w = w.trigger(**trigger)
    if sink == "foreachBatch":
        if foreach_batch is None:
            raise ValueError("foreachBatch sink needs a batch function")
        return w.foreachBatch(foreach_batch).start()
    if sink in ("memory", "console"):
        return w.format(sink).start()
    if path is None:
        raise ValueError(f"{sink} sink needs a path")
    return w.format(sink).start(path)


def run_available(df: DataFrame, checkpoint: str, **kwargs) -> StreamingQuery:
    """Process everything available now, then stop (``availableNow`` trigger)."""
    kwargs.setdefault("trigger", {"availableNow": True})
    q = start(df, checkpoint, **kwargs)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def overwrite_each_batch(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that replaces ``path`` with each batch.

    Suits complete-mode results, where each batch is the whole table; a
    retried batch writes the same rows again, so the folder never doubles.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(path)

    return write
