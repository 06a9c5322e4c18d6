"""Streaming sources: table files, CSV and text folders, and counter streams.

File sources discover new files in a folder on every trigger; options such as
``maxFilesPerTrigger`` bound each micro-batch.  Schemas are always declared, so
no stream scans its input to infer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.workspace import table_path


def table_stream(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table of a data folder read as a stream.

    A table stored as a folder of part files is watched as that folder; a
    table stored as one file is picked out of the data folder by name.
    """
    path = table_path(data_dir, table)
    batch = spark.read.parquet(path)
    files = batch.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{table}.parquet")
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if single_file:
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir)
    return reader.parquet(path)


def parquet_stream(spark: SparkSession, folder: str, schema: T.StructType | str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in a folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def csv_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType | str,
    header: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """CSV files arriving in a folder, read with a declared schema; each file's header line is skipped."""
    reader = spark.readStream.schema(schema).option("header", str(header).lower())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(folder)


def text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files arriving in a folder, one ``value`` row per line."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket (for demonstrations; it offers no replay after failure)."""
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()


def counter_stream(spark: SparkSession, rows_per_batch: int, start_ms: int = 0) -> DataFrame:
    """A counter: ``rows_per_batch`` new ``value`` rows (0, 1, ...) per micro-batch, with timestamps."""
    return (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", str(rows_per_batch))
        .option("startTimestamp", str(start_ms))
        .load()
    )
