"""Near-duplicate documents through an inverted join of MinHash signatures.

1. Each text's set of five-word shingles gets a signature of ``COORDINATES``
   numbers.  Equal sets stand as one node from here on.
2. Signatures are posted under their coordinate-value pairs.  Two sets as
   similar as the threshold agree in at least ``MATCHES`` coordinates, so they
   also meet in one of each other's rarest ``COORDINATES - MATCHES + 1`` pairs;
   the frequent pairs are skipped.
3. The most central node of each posting list is compared with the others, by
   matching coordinates and then on the full sets.  That ties nearly all copies
   together with a number of comparisons that is linear in the postings.
4. Nodes that a list shares but step 3 left apart are compared with the whole
   list, block by block, so that no link is lost.  A block returns only the
   links that join groups, never all pairs.

Null texts and texts without words have no shingles and are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.words import shingle_sets
from quarry.workspace import read_table, scratch_dir, ship_package

COORDINATES = 64

#: A pair of similarity 0.75 agrees in 48 coordinates on average and in fewer than 34 about once in 20,000 cases.
MATCHES = 34

#: Least similarity of a link, in percent.
SIMILARITY = 75

#: Nodes of one list compared in a task.
BLOCK = 256

_FACTORS = np.random.default_rng(20240229).integers(0, 1 << 62, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _lists(bounds: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, two 64-bit sums that identify the set, and the signature."""
    for batch in batches:
        for lo, bounds, found in shingle_sets(batch["text"]):
            texts, h = len(bounds) - 1, found.astype(np.uint64)
            some = np.flatnonzero(np.diff(bounds))
            signature = np.zeros((texts, COORDINATES), np.int32)
            keys = np.zeros((2, texts), np.uint64)
            if len(some):
                at = bounds[some]
                for k, factor in enumerate(_FACTORS):
                    values = h * factor
                    signature[some, k] = np.minimum.reduceat(values >> np.uint64(33), at)
                    if k < 2:
                        keys[k, some] = np.add.reduceat(values ^ (values >> np.uint64(29)), at)
            columns = [batch["doc_id"].slice(lo, texts), pa.array(np.diff(bounds)), *(pa.array(k.astype(np.int64)) for k in keys)]
            yield pa.RecordBatch.from_arrays([*columns, _lists(np.arange(texts + 1) * COORDINATES, signature.ravel(), pa.int32())], ["doc_id", "n_shingles", "key_a", "key_b", "signature"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, bounds, found in shingle_sets(batch["text"]):
            yield pa.RecordBatch.from_arrays([batch["node"].slice(lo, len(bounds) - 1), _lists(bounds, found, pa.int64())], ["node", "shingles"])


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= SIMILARITY * (len(a) + len(b) - both)


def _compare_blocks(table: pa.Table) -> pa.Table:
    """Links between the probing nodes and the members of a block, as few as join the same groups."""
    nodes, labels, probe = (table[c].to_numpy() for c in ("node", "label", "probe"))
    signature = table["signature"].combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
    column = table["shingles"].combine_chunks()
    at, values = column.offsets.to_numpy() - column.offsets[0].as_py(), column.flatten().to_numpy()
    group: dict[int, int] = {}

    def top(x: int) -> int:
        while x in group:
            x = group[x]
        return x

    members, found = np.flatnonzero(~probe), []
    for i in np.flatnonzero(probe).tolist():
        for j in members[(signature[members] == signature[i]).sum(1) >= MATCHES].tolist():
            a, b = top(labels[i]), top(labels[j])
            if a != b and _similar(values[at[i] : at[i + 1]], values[at[j] : at[j + 1]]):
                group[a] = b
                found.append((nodes[i], nodes[j]))
    return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})


def _stars(nodes: DataFrame) -> DataFrame:
    """Pairs of ``hub`` and ``node``: every node with the most central node of each list that it is posted to."""
    values = nodes.select("node", F.posexplode("signature").alias("k", "value"))
    postings = values.select("node", (F.shiftleft(F.col("k").cast("long"), 32) + F.col("value")).alias("pair"))
    shared = postings.groupBy("pair").agg(F.count("*").alias("nodes")).where("nodes > 1")
    own = Window.partitionBy("node")
    posted = (
        postings.join(shared, "pair")
        .withColumn("rank", F.row_number().over(own.orderBy("nodes", "pair")) + COORDINATES - F.count("*").over(own))
        .withColumn("weight", F.sum(F.log2("nodes")).over(own))
        .where(F.col("rank") <= COORDINATES - MATCHES + 1)
        .select("pair", "node", "weight")
    )
    folder = scratch_dir(nodes.sparkSession, "postings")
    posted.write.parquet(folder + "/posted")
    posted = nodes.sparkSession.read.parquet(folder + "/posted")
    hubs = posted.groupBy("pair").agg(F.max(F.struct("weight", "node"))["node"].alias("hub"))
    return posted.join(hubs, "pair").where("node <> hub").select("hub", "node").distinct()


def _likely_among(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Rows whose ``column`` may be in the one-column table ``ids``; drops nearly all others without a shuffle.

    The bitmap of id hashes has ``256 * 32768`` bits (1 MB) however many ids there are.
    """
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(256 * 32768))
    bits = ids.select(slot(F.col(ids.columns[0])).alias("slot")).groupBy(F.floor(F.col("slot") / 32768).alias("bucket"))
    bits = bits.agg(F.bitmap_construct_agg(F.col("slot") % 32768).alias("bits"))
    at = slot(F.col(column)) % 32768
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    joined = rows.join(F.broadcast(bits), F.floor(slot(F.col(column)) / 32768) == F.col("bucket"))
    return joined.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(rows.columns)


def near_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    The component is the least document id that links lead to.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = scratch_dir(spark, "near-copies")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text].alias("text"))
    signed = stored(texts.mapInArrow(_sign, "doc_id long, n_shingles long, key_a long, key_b long, signature array<int>"), "signed")
    same = ["key_a", "key_b", "n_shingles"]
    nodes = stored(signed.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature")), "nodes")
    stars = stored(_stars(nodes), "stars")

    hub = nodes.select(F.col("node").alias("hub"), F.col("signature").alias("hub_signature"))
    matches = F.size(F.filter(F.arrays_zip("signature", "hub_signature"), lambda x: x["signature"] == x["hub_signature"]))
    near = stars.join(nodes.select("node", "signature"), "node").join(hub, "hub").where(matches >= MATCHES).select("hub", "node")
    named = stars.select("node").union(stars.select("hub")).distinct()
    sets = stored(_likely_among(texts, "doc_id", named).join(named, F.col("doc_id") == F.col("node")).select("node", "text").mapInArrow(_sets, "node long, shingles array<long>"), "sets")
    hub_sets = sets.select(F.col("node").alias("hub"), F.col("shingles").alias("hub_shingles"))
    both = F.size(F.array_intersect("shingles", "hub_shingles"))
    confirmed = 100 * both >= SIMILARITY * (F.size("shingles") + F.size("hub_shingles") - both)
    links = stored(near.join(sets, "node").join(hub_sets, "hub").where(confirmed).select("hub", "node"), "links")

    labels = stored(connected_components(links, "hub", "node"), "labels")
    rest = stored(_rest_links(stars, labels, nodes, sets), "rest")
    merged = labels.select("node", "component").union(rest.select("a", "b"))
    final = connected_components(merged, "node", "component")

    whole = nodes.join(final, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    return signed.drop("signature").join(whole, same, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _rest_links(stars: DataFrame, labels: DataFrame, nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Links of nodes that are apart from their hub, found by comparing them with all nodes of that hub."""
    label = labels.select("node", F.col("component").alias("label"))
    hub_label = labels.select(F.col("node").alias("hub"), F.col("component").alias("hub_label"))
    known = (
        stars.join(label, "node", "left").join(hub_label, "hub", "left")
        .select("hub", "node", F.coalesce("label", "node").alias("label"), (F.coalesce("label", "node") != F.coalesce("hub_label", "hub")).alias("apart"))
    )
    size = known.groupBy("hub").agg(F.count("*").alias("n"), F.count_if("apart").alias("n_apart")).where("n > 1 and n_apart > 0")
    blocks = size.select("hub", F.ceil(F.col("n") / BLOCK).alias("blocks"), F.ceil(F.col("n_apart") / BLOCK).alias("probes"))
    known = known.join(blocks, "hub")
    member = known.select("hub", "node", "label", F.lit(False).alias("probe"), F.pmod(F.xxhash64("node"), "blocks").alias("block"), F.explode(F.sequence(F.lit(0), F.col("probes") - 1)).alias("part"))
    probe = known.where("apart").select("hub", "node", "label", F.lit(True).alias("probe"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.pmod(F.xxhash64("node"), "probes").alias("part"))
    rows = member.union(probe).join(nodes.select("node", "signature"), "node").join(sets, "node")
    return rows.groupBy("hub", "block", "part").applyInArrow(_compare_blocks, "a long, b long")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of distinct shingles, its group of near copies, and whether it stays for the group."""
    found = near_copies(read_table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
