"""Filter audit, sequence packing and clusters against plain Python, on tables that the tests build."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import centroid_clusters, filter_audit, sequence_packing

DOCS = "doc_id long, text string, lang string, part string, digest string"
VECTORS = "vec_id long, embedding array<float>, vector string, cluster int"
VARIED = " ".join(f"word{i}" for i in range(150))
TEXTS = [
    VARIED, VARIED, VARIED, VARIED + "&", VARIED.upper(), "LOUD " * 120, "", None, " \t", "one two", "x" * 30_000, VARIED + " <|endoftext|>",
    "ünïcödé \U0001f389  text　, it's 12.5%", "same again " * 3000, VARIED * 30,
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with odd rows: nulls, copies, very long texts, extra columns with clashing names, labels that repeat."""
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = [(i * 3, t, [None, "", "de", "en"][i % 4], "clash", "clash") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(docs, DOCS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(0, 1, 0), (0, 1, 0), (3, 1, 1), (6, 0, 1), (12, None, 1), (15, 1, None), (None, 1, 1), (999, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    # Rows around a few points, with exact copies, ties, and rows that aren't usable.
    random = np.random.default_rng(2)
    vectors = [(i, (random.normal(size=64) * 0.3 + i % 5).astype(np.float32).tolist()) for i in range(200)]
    vectors += [(300 + i, vectors[i % 3][1]) for i in range(20)] + [(400, [0.5] * 64), (401, [-0.5] * 64)]
    odd = [(500, None), (501, [1.0] * 63), (502, [1.0] * 65), (503, [1.0] * 63 + [None]), (504, [math.nan] * 64), (505, [1.0] * 63 + [-math.inf]), (506, [])]
    spark.createDataFrame([(i, v, "clash", 9) for i, v in vectors + odd], VECTORS).repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return folder, dict(vectors)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in (("documents", DOCS), ("labels", "doc_id long, quality int, toxic int"), ("embeddings", VECTORS)):
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def failures(texts):
    """The letters of the filters that each document fails."""
    found = {}
    for i, text in texts.items():
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text)}
        fails |= {"D": bool(re.search(r"[#$%&*|]", text)), "E": any(j < i and (other or "") == text for j, other in texts.items())}
        found[i] = {f for f, bad in fails.items() if bad}
    return found


def test_filter_audit_equals_running_every_order(spark, tables):
    folder, _ = tables
    texts = {i * 3: t for i, t in enumerate(TEXTS)}
    fails, good, toxic = failures(texts), {0, 3, 15}, {3, 6, 12}
    want, share = {}, Counter()
    for part in ("", "de", "en"):
        own = [i for i in texts if ([None, "", "de", "en"][i // 3 % 4] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = set(own)
            for step, f in enumerate(order, 1):
                removed = {i for i in left if f in fails[i]}
                redundant = {i for i in own if f in fails[i]} - left
                left -= removed
                want[part, order, step] = (len(left), len(removed), len(redundant), sum(fails[i] == {f} for i in own), len(removed & good), len(removed & toxic))
                share[part, f] += len(removed)
    rows = filter_audit.document_filter_audit(spark, folder).collect()
    assert len(rows) == len(want) == 3 * 600
    assert {(r.part, r.filter_order, r.step): tuple(r[3:9]) for r in rows} == want
    assert all(r.shapley == share[r.part, r.filter_order[r.step - 1]] for r in rows)


def test_filter_audit_counts_one_original_for_each_text(spark):
    rows = [(5, "a", "en"), (5, "a", "en"), (7, "a", "en"), (None, "a", "en"), (None, "b", "en")]
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    counts = filter_audit.count_masks(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels, "lang")
    assert {r["mask"]: r.n for r in counts.where("n > 0").collect()} == {1: 2, 1 | 16: 3}


def test_step_integers_hold_large_counts_side_by_side():
    n = (1 << 40) + 7
    total = sum(n * x for x in filter_audit.step_integers(3))
    found = filter_audit.unpack(total, 3)
    assert (found[:, 0] == [4 * n, 4 * n, 0]).all() and (found[:, 2] == [n, n, 3 * n]).all()


def test_packed_sequences_hold_every_id_once(spark, tables):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i * 3: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in enumerate(TEXTS)}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in sequence_packing.packed_documents(spark, tables[0]).collect():
        assert r.doc_tokens == len(ids[r.doc_id]) and r.length > 0
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == ids.keys()
    for spans, size in [(p, len(ids[i])) for i, p in pieces.items()] + [(s, None) for s in sequences.values()]:
        end = 0
        for start, length in sorted(spans):
            assert start == end
            end += length
        assert end == size or size is None and end <= 2048 and end & end - 1 == 0


def test_packing_evens_out_cost_and_cuts_no_more_than_joining_in_order():
    lengths = np.random.default_rng(1).integers(50, 1500, 4000)
    doc, start, length, sequence, _ = sequence_packing.pack(lengths).T
    cuts = np.union1d(np.append(0, np.cumsum(lengths)), np.arange(0, lengths.sum(), 2048))
    spread = lambda of, size: np.bincount(of, size + size**2 / sequence_packing.EVEN_LENGTH)[: lengths.sum() // 2048].std()
    assert spread(sequence, length) < spread(cuts[:-1] // 2048, np.diff(cuts)) / 2 and len(doc) < len(cuts)
    assert sequence_packing.pack(np.zeros(0, np.int64)).shape == (0, 5)
    assert sequence_packing.sequence_sizes(2048 + 11).tolist() == [2048, 8, 2, 1]


def plain_clusters(vectors):
    points = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}
    first = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]
    centroids = [points[i] for i in first]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda: {i: min((distance(p, c), k) for k, c in enumerate(centroids)) for i, p in points.items()}
    for _ in range(3):
        own = defaultdict(list)
        for i, (_, k) in nearest().items():
            own[k].append(points[i])
        centroids = [[sum(x) // len(own[k]) for x in zip(*own[k])] if own[k] else c for k, c in enumerate(centroids)]
    return nearest(), centroids


@pytest.mark.parametrize("size", [None, 9])
def test_clusters_equal_brute_force(spark, tables, tmp_path, size):
    folder, vectors = tables
    if size:
        vectors = dict(list(vectors.items())[:size])
        folder = str(tmp_path)
        spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    found, centroids = plain_clusters(vectors)
    inertia = Counter()
    for distance, k in found.values():
        inertia[k] += distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    rows = centroid_clusters.clustered_embeddings(spark, folder).collect()
    assert {r.vec_id: tuple(r[1:]) for r in rows} == {i: (k, d, inertia[k], inertia.total(), digest[k]) for i, (d, k) in found.items()}
    assert len(rows) == len(vectors)


def test_clusters_of_very_large_components_are_exact(spark):
    vectors = {i: [x, 3.0] for i, x in enumerate((1e12, 1e12 + 131072, -1e12, 0.0, 5.0))}
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<double>")
    found, centroids = centroid_clusters.cluster_vectors(frame, dimensions=2, k=2, rounds=2)
    assert all(isinstance(x, int) for c in centroids for x in c) and found.count() == 5


def test_empty_tables_give_empty_reports(spark, empty_tables):
    for report in (filter_audit.document_filter_audit, sequence_packing.packed_documents, centroid_clusters.clustered_embeddings):
        assert report(spark, empty_tables).count() == 0
