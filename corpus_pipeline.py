"""Cleans a document table for language-model training, stage by stage.

Each stage reads what the one before it kept, stored as Parquet, and works on all
of it.  All stages but the last return the columns of the documents table; the
last adds the token ids of each text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.byte_pair import encode_text, read_ranks
from quarry.llm.host_quality import judge
from quarry.llm.leaks import find_leaks
from quarry.llm.near_copies import near_copies
from quarry.llm.personal_data import mask
from quarry.workspace import read_table, scratch_dir


ROW_ID = "__row_id"


def with_row_id(docs: DataFrame) -> DataFrame:
    """Stored rows with a number that is unique and the same on every read: that of the file, and the place in it."""
    files = docs.select(F.col("_metadata.file_path").alias("__file")).distinct().collect()
    numbers = docs.sparkSession.createDataFrame([(r[0], i) for i, r in enumerate(sorted(files))], "__file string, __number long")
    placed = docs.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__place"))
    row_id = F.shiftleft("__number", 40) + F.col("__place")
    return placed.join(F.broadcast(numbers), "__file").select(*docs.columns, row_id.alias(ROW_ID))


def drop_poor_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps documents that pass the quality rules, given the record of their host."""
    return judge(docs).where("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the least id of each group of near copies.

    Every row is a document of its own.  Of rows that share the least id one
    stays, and a row without an id stays only if its whole group has none.
    """
    rows = with_row_id(docs)
    groups = near_copies(rows, ROW_ID).select(F.col("doc_id").alias(ROW_ID), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW_ID))[ROW_ID]
    kept = groups.join(rows.select(ROW_ID, "doc_id"), ROW_ID).groupBy("component_id").agg(first.alias(ROW_ID)).select(ROW_ID)
    return rows.join(kept, ROW_ID, "left_semi").select(docs.columns)


def drop_leaked_tests(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item, with or without an id of their own."""
    rows = with_row_id(docs)
    leaks = find_leaks(rows, read_table(spark, data_dir, "benchmark"), ROW_ID).select(F.col("doc_id").alias(ROW_ID)).distinct()
    return rows.join(leaks, ROW_ID, "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind and keeps every document."""
    return mask(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the byte-level BPE ids of each text as ``token_ids``."""
    return encode_text(docs, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality rules", drop_poor_text),
    ("near-copy removal", drop_near_copies),
    ("benchmark decontamination", drop_leaked_tests),
    ("personal data", mask_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table of a data folder."""
    folder = scratch_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
