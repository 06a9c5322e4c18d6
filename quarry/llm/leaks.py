"""Benchmark items that leaked into training documents, by BM25 retrieval with block-max pruning.

The test items form a small inverted index that every task holds.  Each passage
of each document is a query against it:

* An item's BM25 weights are divided by their sum, so that a passage with all of
  its words scores 1, whatever the item.
* Items stand in blocks, and a term's block maximum bounds what it can add to any
  item there.  Only blocks whose bound reaches the threshold are scored.
* What is retrieved is verified: runs of words of the item's question and answer
  have to occur in the document.

Case and punctuation don't count, in any alphabet: an item printed in capitals or
with other signs between its words is still the item.

An item's last sentence counts as its answer and the rest as its question; a
single sentence is all question.  Null texts and items, and those without words,
match nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.memo import ragged
from quarry.llm.words import WIDTH, find_words, hash_spans, string_buffer, text_groups, windows
from quarry.workspace import read_table, ship_package

#: Share of an item's weight that a passage has to hold to be looked at.
SCORE = 0.4

#: Share of the item's runs of words that the document has to hold.
OVERLAP = 0.5

BLOCK_ITEMS = 8

#: Items and bytes in one index, at most.
INDEX_ITEMS, INDEX_BYTES = 512, 2 << 20

#: Bytes of items that a task holds, about, as several indexes.  Only a larger benchmark takes another pass over the documents.
PASS_BYTES = 32 << 20

_K1, _B = 1.2, 0.75
_LAST_SENTENCE = re.compile(r"(?<=[.!?])\s+(?=\S[^.!?]*[.!?]*\s*$)")

#: Punctuation, and the spaces that aren't ASCII.
_BETWEEN_WORDS = r"[^\pL\pM\pN\pS\pC ]+"


def _hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each word, without its case and punctuation."""
    folded = [(t or b"").decode(errors="replace").casefold() for t in texts.cast(pa.binary()).to_pylist()]
    raw, at = string_buffer(pc.replace_substring_regex(pa.array(folded, pa.string()), _BETWEEN_WORDS, " "))
    text, starts, ends = find_words(raw, at)
    return text, hash_spans(raw, starts, ends)


def _runs(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return np.unique(windows(text, hashes, WIDTH)[1])


@dataclass
class ItemIndex:
    """Postings of normalised BM25 weights with block maxima."""

    items: list[int]
    parts: list[tuple[np.ndarray, np.ndarray, int]]  # runs of words of question and answer, and the width of the answer's
    terms: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    posted: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray  # by term and block
    reach: int  # words of the longest item

    @classmethod
    def of(cls, items: list[tuple[int, str]]) -> ItemIndex:
        item, hashes = _hashes(pa.array([t for _, t in items], pa.string()))
        terms, term = np.unique(hashes, return_inverse=True)
        pairs, tf = np.unique(term * len(items) + item, return_counts=True)
        term, item_of = pairs // len(items), pairs % len(items)
        length = np.bincount(item, minlength=len(items))
        df = np.bincount(term, minlength=len(terms))
        idf = np.log1p((len(items) - df + 0.5) / (df + 0.5))
        weight = idf[term] * tf * (_K1 + 1) / (tf + _K1 * (1 - _B + _B * length[item_of] / max(length.mean(), 1)))
        weight /= np.bincount(item_of, weight, len(items))[item_of]
        bounds = np.zeros((len(terms), -(-len(items) // BLOCK_ITEMS)), np.float32)
        np.maximum.at(bounds, (term, item_of // BLOCK_ITEMS), weight)
        parts = []
        for _, text in items:
            halves = pa.array(_LAST_SENTENCE.split(text, maxsplit=1), pa.string())
            answer = _hashes(halves[1:])
            width = min(WIDTH, max(1, len(answer[1])))
            parts.append((_runs(*_hashes(halves[:1])), np.unique(windows(*answer, width)[1]), width))
        return cls([i for i, _ in items], parts, terms, np.cumsum(df) - df, df, item_of, weight, bounds, int(length.max(initial=1)))

    def search(self, text: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Text, item position and best score of every retrieved pair.

        Passages are twice as long as the longest item and overlap by half, so
        each occurrence of an item lies within one of them.
        """
        if not len(self.terms):
            return
        first = np.searchsorted(text, text)
        part = (np.arange(len(text)) - first) // self.reach
        term = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = self.terms[term] == hashes
        text, part, term = text[known], part[known], term[known]
        span = int(part.max(initial=0)) + 2
        passage = text * span + part
        keys = np.sort(np.concatenate([passage * len(self.terms) + term, (passage + 1) * len(self.terms) + term]))
        keys = keys[np.diff(keys, prepend=-1) > 0]
        if not len(keys):
            return
        passage, term = keys // len(self.terms), keys % len(self.terms)
        begin = np.flatnonzero(np.diff(passage, prepend=-1))
        hopeful = np.add.reduceat(self.bounds[term], begin) >= SCORE
        row, block = np.nonzero(hopeful)
        if not len(row):
            return
        rows = np.unique(row)
        sizes = np.diff(np.append(begin, len(keys)))[rows]
        term = ragged(term, begin[rows], sizes)
        owner = np.repeat(np.repeat(np.arange(len(rows)), sizes), self.counts[term])
        item = ragged(self.posted, self.starts[term], self.counts[term])
        weight = ragged(self.weights, self.starts[term], self.counts[term])
        scored = hopeful[rows[owner], item // BLOCK_ITEMS]
        score = np.bincount(owner[scored] * len(self.items) + item[scored], weight[scored], len(rows) * len(self.items))
        best: dict[tuple[int, int], float] = {}
        for k in np.flatnonzero(score >= SCORE).tolist():
            pair = int(passage[begin[rows[k // len(self.items)]]] // span), k % len(self.items)
            best[pair] = max(best.get(pair, 0.0), float(score[k]))
        for (t, i), s in best.items():
            yield t, i, s

    def overlaps(self, item: int, hashes: np.ndarray) -> tuple[float, float, float]:
        """Shares of the question's, the answer's and all runs of words that a document has."""
        question, answer, width = self.parts[item]
        one = np.zeros(len(hashes), np.int64)
        asked = np.isin(question, windows(one, hashes, WIDTH)[1]).sum()
        answered = np.isin(answer, windows(one, hashes, width)[1]).sum()
        return asked / max(1, len(question)), answered / max(1, len(answer)), (asked + answered) / max(1, len(question) + len(answer))


def _indexes(items: DataFrame, id_column: str, text: str) -> Iterator[list[ItemIndex]]:
    """Indexes of all items, in lists of those that are searched together."""
    found, held, size, total = [], [], 0, 0
    for row in items.select(id_column, text).where(F.col(text).rlike(r"[^\x20\x09-\x0D]")).toLocalIterator():
        held.append((row[0], row[1]))
        size += len(row[1].encode())
        if len(held) >= INDEX_ITEMS or size >= INDEX_BYTES:
            found.append(ItemIndex.of(held))
            held, size, total = [], 0, total + size
        if total >= PASS_BYTES:
            yield found
            found, total = [], 0
    if held:
        found.append(ItemIndex.of(held))
    if found:
        yield found


def find_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``doc_id``, ``item_id``, ``score``, ``question_overlap`` and ``answer_overlap`` of every verified leak."""
    spark = docs.sparkSession
    ship_package(spark)
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    texts = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text].alias("text"))
    found = spark.createDataFrame([], schema)

    def searching(indexes: list[ItemIndex]) -> DataFrame:
        shared = spark.sparkContext.broadcast(indexes)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for lo, hi in text_groups(string_buffer(batch["text"])[1]):
                    word_text, hashes = _hashes(batch["text"].slice(lo, hi - lo))
                    for index in shared.value:
                        for t, i, score in index.search(word_text, hashes):
                            a, b = np.searchsorted(word_text, [t, t + 1])
                            asked, answered, both = index.overlaps(i, hashes[a:b])
                            if both >= OVERLAP:
                                rows.append((batch["doc_id"][lo + t].as_py(), index.items[i], score, asked, answered))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        return texts.mapInArrow(run, schema)

    for indexes in _indexes(items, item_id, item_text):
        found = found.union(searching(indexes))
    return found


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it was found."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
