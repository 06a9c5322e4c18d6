"""What each quality filter removes, in every order that the filters could run in.

The work on texts doesn't depend on the order: it gives each document a mask of the
filters that it fails.  A mask settles what happens to the document at every step
of every order.  So each mask has one big integer with a 64-bit field for every
order, step and outcome, which is 1 where the outcome occurs.  The integers of all
documents of a part are added up, and the fields of the sum are its counts.  No
count reaches 64 bits, so no field runs into the next.

Documents with equal masks are counted before their integers are added, so a part
of any size is a few rows when it meets in one task.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.workspace import read_table, scratch_dir, ship_package

#: The filters, by the condition that fails a document: short, repetitive, loud, full of symbols, a copy.
FILTERS = "ABCDE"

_COPY = 1 << FILTERS.index("E")
_KEPT, _REMOVED, _REDUNDANT = range(3)
_BLANKS = " \t\n\x0b\f\r"
_KEY = ["part", "mask", "good", "toxic"]

_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_mask(text: Column) -> Column:
    """Bits of the filters that a text fails by itself; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(_BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    sizes = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    fails = [sizes["all"] < 100, 100 * sizes["distinct"] < 80 * sizes["all"], 100 * capitals > 10 * F.length(text), text.rlike("[#$%&*|]")]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))


def _orders(filters: int) -> list[tuple[int, ...]]:
    return list(permutations(range(filters)))


def step_integers(filters: int) -> list[int]:
    """For each mask, the integer whose fields hold its outcomes, by order, step and kind of outcome."""
    orders = _orders(filters)
    found = np.zeros((1 << filters, len(orders), filters, 3), "<u8")
    for mask in range(1 << filters):
        for i, order in enumerate(orders):
            gone = False
            for step, f in enumerate(order):
                fails = bool(mask >> f & 1)
                found[mask, i, step] = not gone and not fails, fails and not gone, fails and gone
                gone |= fails
    return [int.from_bytes(x.tobytes(), "little") for x in found]


def unpack(total: int, filters: int) -> np.ndarray:
    """The counts in a sum of step integers, by order, step and kind of outcome."""
    orders = len(_orders(filters))
    return np.frombuffer(total.to_bytes(orders * filters * 3 * 8, "little"), "<u8").reshape(orders, filters, 3).astype(np.int64)


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row for each part, order of the filters and step, from the documents' masks.

    ``counts`` has ``part``, ``mask``, ``good``, ``toxic`` and ``n``, the number of such documents.
    """
    ship_package(counts.sparkSession)
    integers = step_integers(len(filters))
    orders = np.array(_orders(len(filters)))

    def run(rows: pa.Table) -> pa.Table:
        every = good = toxic = 0
        for row in rows.to_pylist():
            packed = row["n"] * integers[row["mask"]]
            every += packed
            good += packed * row["good"]
            toxic += packed * row["toxic"]
        every, good, toxic = (unpack(x, len(filters)) for x in (every, good, toxic))
        removed = every[:, :, _REMOVED]
        last = np.zeros(len(filters), np.int64)
        # What the last filter of an order removes, no other filter would.
        last[orders[:, -1]] = removed[:, -1]
        share = np.zeros(len(filters), np.int64)
        np.add.at(share, orders, removed)
        names = np.repeat(["".join(filters[f] for f in o) for o in orders], len(filters))
        columns = [every[:, :, _KEPT], removed, every[:, :, _REDUNDANT], last[orders], good[:, :, _REMOVED], toxic[:, :, _REMOVED], share[orders]]
        steps = np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders))
        part = pa.array([rows["part"][0].as_py()] * len(steps), pa.string())
        return pa.table([part, pa.array(names.tolist(), pa.string()), pa.array(steps), *(pa.array(c.ravel()) for c in columns)], _SCHEMA_NAMES)

    return counts.groupBy("part").applyInArrow(run, _SCHEMA)


_SCHEMA_NAMES = [c.split()[0] for c in _SCHEMA.split(", ")]


def count_masks(docs: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """Documents by part and mask, and by whether a label calls them good or toxic.

    Texts are read once; what is known of each document is then stored as a short
    row with the digest of its text.  Of the rows with one text, the one with the
    smallest ``doc_id`` is the original and all others are copies, also where they
    repeat that id or have none.  A null ``part`` counts as empty.  A document has
    a label if any row of ``labels`` for its id says so.
    """
    spark = docs.sparkSession
    facts = docs.select(
        F.col("doc_id").alias("id"), F.coalesce(part, F.lit("")).alias("part"), text_mask(F.col("text")).alias("mask"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
    )
    flag = lambda name: F.max(F.coalesce((F.col(name) == 1).cast("int"), F.lit(0)))
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(flag("quality").alias("good"), flag("toxic").alias("toxic"))
    folder = scratch_dir(spark, "filter-audit") + "/facts"
    facts.join(known, "id", "left").fillna(0, ["good", "toxic"]).write.parquet(folder)
    facts = spark.read.parquet(folder)

    first = facts.groupBy("digest").agg(F.min(F.struct(F.col("id").isNull(), "id", *_KEY)).alias("first")).select("first.*")
    originals = first.groupBy(_KEY).agg(F.count("*").alias("n"))
    fail = F.col("mask").bitwiseOR(F.lit(_COPY)).alias("mask")
    # Every row counts as a copy, and each original is then moved from the copies to the others.
    copies = facts.groupBy(_KEY).agg(F.count("*").alias("n")).select("part", fail, "good", "toxic", "n")
    moved = originals.select("part", fail, "good", "toxic", (-F.col("n")).alias("n"))
    return copies.union(moved).union(originals).groupBy(_KEY).agg(F.sum("n").alias("n"))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents, by language."""
    docs = read_table(spark, data_dir, "documents")
    return audit_orders(count_masks(docs, read_table(spark, data_dir, "labels"), "lang"))
