"""Jobs over point-of-sale documents: stacking ranks, tag lists and sets, revenue and counts."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import arrays as A
from quarry.functions.dates import in_interval
from quarry.operators.order import rank_in_group
from quarry.sources import files
from quarry.workspace import read_table, scratch_dir

DOCS = "pos_documents"
YEAR_2024 = (datetime(2024, 1, 1, tzinfo=timezone.utc), datetime(2025, 1, 1, tzinfo=timezone.utc))
DAY_2024_04_04 = (datetime(2024, 4, 4, tzinfo=timezone.utc), datetime(2024, 4, 5, tzinfo=timezone.utc))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The point-of-sale documents table."""
    return read_table(spark, data_dir, DOCS)


def item_rank_in_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers each item's documents 1, 2, ... by sale time then id, to stack a dot chart."""
    src = documents(spark, data_dir).select("doc_id", "item", "sold_at")
    ranked = rank_in_group(src, "item", [F.col("sold_at").asc(), F.col("doc_id").asc()])
    return ranked.select("doc_id", "item", F.col("position").cast("int"))


ITEM_RANK_IN_GROUP_SQL = """
SELECT doc_id, item, CAST(row_number() OVER (PARTITION BY item ORDER BY sold_at, doc_id) AS INTEGER) AS position
FROM pos_documents
"""


def document_tag_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """List operations on tags: ends, slice, membership, sort, reverse, length, append, replace."""
    t = F.col("tags")
    return documents(spark, data_dir).select(
        "doc_id",
        A.at(t, 0).alias("first_tag"),
        A.at(t, -1).alias("last_tag"),
        A.head(t, 2).alias("first_two"),
        F.array_contains(t, "promo").alias("has_promo"),
        F.array_sort(t).alias("sorted_tags"),
        F.reverse(t).alias("reversed_tags"),
        F.size(t).alias("n_tags"),
        F.array_append(t, F.col("item")).alias("with_item"),
        A.set_element(t, 0, F.lit("seen")).alias("first_replaced"),
    )


DOCUMENT_TAG_ARRAYS_SQL = """
SELECT doc_id, tags[1] AS first_tag, tags[-1] AS last_tag, tags[1:2] AS first_two,
       list_contains(tags, 'promo') AS has_promo, list_sort(tags) AS sorted_tags, list_reverse(tags) AS reversed_tags,
       CAST(len(tags) AS INTEGER) AS n_tags, list_append(tags, item) AS with_item,
       CASE WHEN len(tags) = 0 THEN tags ELSE list_concat(['seen'], tags[2:]) END AS first_replaced
FROM pos_documents
"""


def document_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set operations on tags: unique values, add, union, remove and membership."""
    t = F.col("tags")
    return documents(spark, data_dir).select(
        "doc_id",
        A.as_set(t).alias("unique_tags"),
        A.set_add(t, ["audited"]).alias("added"),
        A.set_add(t, ["bulk", "web"]).alias("merged"),
        A.set_remove(t, "promo").alias("removed"),
        F.array_contains(t, "gift").alias("has_gift"),
    )


DOCUMENT_TAG_SETS_SQL = """
SELECT doc_id, list_sort(list_distinct(tags)) AS unique_tags,
       list_sort(list_distinct(list_append(tags, 'audited'))) AS added,
       list_sort(list_distinct(list_concat(tags, ['bulk', 'web']))) AS merged,
       list_sort(list_filter(list_distinct(tags), lambda x: x <> 'promo')) AS removed,
       list_contains(tags, 'gift') AS has_gift
FROM pos_documents
"""


def revenue_by_item(docs: DataFrame) -> DataFrame:
    """Documents and revenue (price x quantity over documents with a quantity) per item."""
    return docs.groupBy("item").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.coalesce(F.sum(F.col("price") * F.col("quantity")), F.lit(0.0)).alias("revenue"),
    )


def pos_revenue_by_item(spark: SparkSession, data_dir: str, lo: datetime = YEAR_2024[0], hi: datetime = YEAR_2024[1]) -> DataFrame:
    """Revenue per item over the documents sold in ``[lo, hi)``."""
    docs = documents(spark, data_dir).filter(in_interval(F.col("sold_at"), lo, hi))
    return revenue_by_item(docs)


POS_REVENUE_BY_ITEM_SQL = """
SELECT item, count(*) AS n_docs, coalesce(sum(price * quantity), 0.0) AS revenue FROM pos_documents
WHERE sold_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND sold_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
GROUP BY item
"""


def pos_daily_count(spark: SparkSession, data_dir: str, lo: datetime = DAY_2024_04_04[0], hi: datetime = DAY_2024_04_04[1]) -> DataFrame:
    """Number of documents sold in ``[lo, hi)``, one day by default."""
    docs = documents(spark, data_dir).filter(in_interval(F.col("sold_at"), lo, hi))
    return docs.agg(F.count(F.lit(1)).alias("n_docs"))


POS_DAILY_COUNT_SQL = """
SELECT count(*) AS n_docs FROM pos_documents
WHERE sold_at >= TIMESTAMPTZ '2024-04-04 00:00:00+00' AND sold_at < TIMESTAMPTZ '2024-04-05 00:00:00+00'
"""


def pos_document_append(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Append the documents to a JSON document folder and read it back with the declared schema."""
    src = documents(spark, data_dir)
    target = folder or scratch_dir(spark, "pos-documents")
    files.append_documents(src, target)
    return files.read_documents(spark, target, src.schema)


POS_DOCUMENT_APPEND_SQL = """
SELECT doc_id, item, price, quantity, sold_at, store_code, attrs, tags FROM pos_documents
"""


def pos_documents_range_read(
    spark: SparkSession, data_dir: str, lo: datetime = YEAR_2024[0], hi: datetime = YEAR_2024[1], folder: str | None = None
) -> DataFrame:
    """Append the documents to a folder laid out by day, and read back those sold in ``[lo, hi)`` without opening the rest."""
    src = documents(spark, data_dir)
    target = folder or scratch_dir(spark, "pos-documents-by-day")
    files.append_documents_by_day(src, target, "sold_at")
    return files.read_documents_between(spark, target, src.schema, "sold_at", lo, hi)


POS_DOCUMENTS_RANGE_READ_SQL = POS_DOCUMENT_APPEND_SQL + """
WHERE sold_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND sold_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""
