"""Toxicity by compression: which of two dictionaries shortens a passage more?

One Zstandard dictionary is trained on ordinary text and holds its most common
words.  The other is trained on toxic text: it has the same common words, so that
these cancel out, and before them the words that mark toxic text.  These are found
by their beginnings, as endings vary in many languages.  Each window of ``WORDS``
words is compressed with both; where the toxic dictionary saves bytes, the window
resembles toxic text.  A logistic curve over a document's most suspicious windows,
fitted to labelled documents, turns the savings into a score from 0 to 1.

Texts are scored whole.  Null and empty texts have no suspicious window.  If the
labels lack one of the two classes, nothing can be learnt and every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.workspace import read_table, ship_package

WORDS = 6

#: Labelled documents that the dictionaries and the curve are fitted to, at most.
TRAINING_ROWS = 20_000

#: Words that mark toxic text, and common words, in the dictionaries.
TYPICAL, SHARED = 500, 300

#: Different contexts in toxic text that a telling word has at least, and how many times more than in ordinary text.
LEAST_CONTEXTS, SURPLUS = 8, 5

_SCHEMA = "doc_id long, features array<double>"


@dataclass(frozen=True)
class Dictionaries:
    toxic: bytes
    ordinary: bytes

    def lengths(self) -> tuple:
        """Compressed length of a window with each dictionary."""
        parameters = zstandard.ZstdCompressionParameters.from_level(6, min_match=4)

        def measure(words: bytes):
            data = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            compress = zstandard.ZstdCompressor(compression_params=parameters, dict_data=data).compress
            return lambda window: len(compress(window))

        return measure(self.toxic), measure(self.ordinary)


def _typical_words(contexts: DataFrame) -> list[str]:
    """Beginnings of words that mark toxic text, and the words that start with them."""
    bad, good = F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)
    # With a space after it, a short word is a beginning of its own and not of longer words.
    form = F.concat("word", F.lit(" "))
    starts = F.transform(F.sequence(F.least(F.lit(4), F.length(form)), F.least(F.lit(8), F.length(form))), lambda n: F.left(form, n))
    stems = contexts.select("toxic", F.explode(F.array_distinct(F.concat(starts, F.array(form)))).alias("stem"))
    stems = stems.groupBy("stem").agg(bad.alias("bad"), good.alias("good")).where((F.col("bad") >= LEAST_CONTEXTS) & (F.col("bad") >= SURPLUS * (F.col("good") + 1)))
    chosen: list[str] = []
    for row in stems.orderBy(F.desc("bad"), F.desc(F.length("stem")), "stem").limit(20 * TYPICAL).collect():
        if not any(row.stem.startswith(x) or x.startswith(row.stem) for x in chosen):
            chosen.append(row.stem)
    if not chosen:
        return []
    marked = F.exists(F.array(*map(F.lit, chosen)), lambda x: F.startswith(form, x))
    forms = contexts.where(marked & (F.col("toxic") == 1)).groupBy("word").count()
    return [x.rstrip() for x in chosen] + [r.word for r in forms.orderBy(F.desc("count"), "word").limit(TYPICAL).collect()]


def train_dictionaries(labelled: DataFrame) -> Dictionaries | None:
    """Dictionaries from rows of ``text`` and ``toxic``; none unless both classes occur.

    A word counts once for each different word after it, so copies of a text add nothing.
    """
    totals = labelled.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    if not all(totals):
        return None
    words = F.split(F.lower("text"), r"[\x20\x09-\x0D.,!?;:]+")
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.struct(a.alias("word"), b.alias("next")))
    contexts = labelled.select("toxic", F.inline(pairs)).where("word <> ''").distinct().persist()
    bad = _typical_words(contexts)
    ordinary = contexts.where("toxic = 0").groupBy("word").count().orderBy(F.desc("count"), "word").limit(SHARED)
    common = [r.word for r in ordinary.collect()]
    contexts.unpersist()
    # The most telling words stand last, where references to them are shortest.
    text = lambda found: " ".join(["", *found[::-1], ""]).encode()
    return Dictionaries(text(bad) + text(common), text(common))


def window_features(docs: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """``doc_id`` and ``features``: the three largest savings of the toxic dictionary, and the logarithm of the number of windows."""
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, ordinary = shared.value.lengths()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = (text.as_py() or "").lower().encode().split()
                windows = [b" " + b" ".join(words[i : i + WORDS]) + b" " for i in range(0, len(words), WORDS)]
                best = sorted((ordinary(w) - toxic(w) for w in windows), reverse=True)[:3]
                rows.append([*map(float, best), *[0.0] * (3 - len(best)), float(np.log1p(len(windows)))])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "features"])

    return docs.select("doc_id", "text").mapInArrow(run, _SCHEMA)


def fit_curve(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression by Newton steps, with a slight pull to zero; the first is the constant."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - 0.1 * weights
        weights += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(len(weights)), slope)
    return weights


def training_texts(docs: DataFrame, labels: DataFrame, size: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id``, ``toxic`` and ``text`` of at most ``size`` labelled documents, the same ones on every run.

    They are drawn by id, so no other text leaves its place.  Rows that repeat an id count as one document.
    """
    labels = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = labels.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").groupBy("doc_id").agg(F.first("toxic").alias("toxic"), F.min("text").alias("text"))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` for every row of ``docs`` (``doc_id``, ``text``).

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  Half of the documents
    used make the dictionaries and the other half the curve, so that the curve
    meets words which the dictionaries haven't seen.
    """
    ship_package(docs.sparkSession)
    # Dealt to a fixed number of tasks, as few rows would else meet in one.
    sample = training_texts(docs, labels).repartition(docs.sparkSession.sparkContext.defaultParallelism, "doc_id").persist()
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2))
    dictionaries = train_dictionaries(sample.where(half == 0))
    rest = sample.where(half == 1)
    fitted = window_features(rest, dictionaries).join(rest.select("doc_id", "toxic"), "doc_id").select("features", "toxic").collect() if dictionaries else []
    sample.unpersist()
    if len({r.toxic for r in fitted}) < 2:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    weights = fit_curve(np.array([r.features for r in fitted]), np.array([r.toxic for r in fitted], float))
    total = sum((F.get("features", F.lit(i)) * float(w) for i, w in enumerate(weights[1:])), F.lit(float(weights[0])))
    return window_features(docs, dictionaries).select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels, by a checksum of the id, is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out)
    scored = score_toxicity(docs, labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
