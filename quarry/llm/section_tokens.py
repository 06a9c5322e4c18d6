"""Token counts of the sections of a document, from one encoding of the whole text.

Encoding sections alone gives other tokens than encoding the document, and costs
as much again.  Here each document is encoded once; tokens keep their character
offsets and are joined with the sections by interval.  A token that crosses a
boundary goes, by ``rule``, to

* ``first``: the section that holds its first character, or
* ``most``: the section that holds most of its characters, the earlier on a tie.

So every token counts in at most one section, and sections that cover the text
add up to the document's tokens.  Null and empty texts have no sections.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.byte_pair import PATTERN, read_ranks
from quarry.llm.running import let, running
from quarry.workspace import read_table, ship_package

RULES = ("first", "most")


def attribute(starts: np.ndarray, ends: np.ndarray, section_starts: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """The number of the section each token span counts in, or -1.  Sections ascend and don't overlap."""
    first = np.searchsorted(section_starts, starts, "right") - 1
    inside = (first >= 0) & (starts < section_ends[np.maximum(first, 0)])
    if rule == "first" or not len(section_starts):
        return np.where(inside, first, -1)
    best, size = np.full(len(starts), -1), np.zeros(len(starts), np.int64)
    # Candidates run from the section at a token's start to the one at its end.
    last = np.searchsorted(section_starts, ends, "left") - 1
    lo = np.maximum(first, 0)
    for step in range(int((last - lo).max(initial=-1)) + 1):
        k = np.minimum(lo + step, len(section_starts) - 1)
        both = np.minimum(ends, section_ends[k]) - np.maximum(starts, section_starts[k])
        better = (lo + step <= last) & (both > size)
        best[better], size[better] = k[better], both[better]
    return best


class _Encoder:
    """Token ids and the character span of each token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encode = tiktoken.Encoding("sections", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(t) for t in ranks]

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """A character that spans several tokens counts as begun in the first and is in all of them."""
        ends = np.cumsum(self.sizes[self.encode(text)])
        chars = np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80)
        begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(ends)]
        return chars[begins] - 1, chars[ends - 1]


_WORKER: dict[str, _Encoder] = {}


def section_tokens(docs: DataFrame, ranks: dict[bytes, int], rule: str = "first") -> DataFrame:
    """``doc_id``, ``section``, ``start``, ``end`` and ``n_tokens`` for each section.

    ``docs`` has ``doc_id``, ``text`` and ``sections``, an array of structs of
    ``start`` and ``end`` (characters, end exclusive) in ascending order.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")
    spark = docs.sparkSession
    ship_package(spark)
    shared, name = spark.sparkContext.broadcast(ranks), uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _WORKER:
            _WORKER.clear()
            _WORKER[name] = _Encoder(shared.value)
        for batch in batches:
            sections = batch["sections"].fill_null([])
            at, flat = sections.offsets.to_numpy() - sections.offsets[0].as_py(), sections.flatten()
            starts, ends = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in flat.flatten())
            counts = np.zeros(len(starts), np.int64)
            for i, text in enumerate(batch["text"]):
                a, b = at[i], at[i + 1]
                if b > a and text.as_py():
                    of = attribute(*_WORKER[name].spans(text.as_py()), starts[a:b], ends[a:b], rule)
                    counts[a:b] = np.bincount(of[of >= 0], minlength=b - a)
            doc = np.repeat(np.arange(len(at) - 1), np.diff(at))
            columns = [batch["doc_id"].take(pa.array(doc)), np.arange(len(doc)) - at[doc], starts, ends, counts]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "section", "start", "end", "n_tokens"])

    return docs.select("doc_id", "text", "sections").mapInArrow(run, "doc_id long, section long, start long, end long, n_tokens long")


def paragraphs(text: str) -> Column:
    """Spans of a text's lines, each with its line break."""
    lines = F.split(F.col(text), "\n")

    def spans(starts: Column) -> Column:
        size = F.element_at(starts, -1) - 1  # no line break follows the last line
        ends = F.slice(starts, F.lit(2), F.size(starts))
        return F.zip_with(F.slice(starts, F.lit(1), F.size(starts) - 1), ends, lambda start, end: F.struct(start.alias("start"), F.least(size, end).alias("end")))

    found = let(running(F.transform(lines, lambda line: F.char_length(line) + 1)), spans)
    return F.filter(found, lambda s: s["start"] < s["end"])


def paragraph_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens in each line of every document."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return section_tokens(docs.withColumn("sections", paragraphs("text")), ranks)
