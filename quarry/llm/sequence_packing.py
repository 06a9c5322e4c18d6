"""Training sequences of equal attention cost, filled to the last token.

Attention costs the square of a document's length, so two full sequences can
differ in cost: one long document costs more than many short ones.  Each task
encodes its documents and packs them in groups of about ``GROUP_TOKENS`` ids.
Documents are taken in descending order; each goes to the cheapest sequence that
still has room for it, and is cut only where none has.

The room of a group's sequences adds up to its ids exactly: full sequences, and
a few shorter ones whose sizes are powers of two, which need no padding.  No data
is shuffled, and a task holds one group (or one longer document) at a time.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.byte_pair import PATTERN, read_ranks
from quarry.workspace import read_table, ship_package

SEQUENCE_TOKENS = 2048
GROUP_TOKENS = 1 << 20

#: Length of a document at which attention costs as much as all other work on its tokens.
EVEN_LENGTH = 4096

_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def attention_cost(tokens: int) -> float:
    """Work on a piece of a document, in units of the work on one token outside attention."""
    return tokens + tokens * tokens / EVEN_LENGTH


def sequence_sizes(tokens: int, size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Sizes of sequences that ``tokens`` ids fill exactly: full ones, then the rest in powers of two."""
    full, rest = divmod(tokens, size)
    powers = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
    return np.array([size] * full + powers, np.int64)


def pack(lengths: np.ndarray, size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Places documents of the given lengths; rows of document, start, length, sequence and offset.

    Equal documents are taken in the given order, and equal sequences too.
    """
    sizes = sequence_sizes(int(lengths.sum()), size)
    room, cost, pieces = sizes.copy(), np.zeros(len(sizes)), []
    for doc in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[doc])
        while left:
            length = min(left, size)
            at = int(np.where(room >= length, cost, np.inf).argmin())
            if room[at] < length:
                # No sequence has room for the whole piece; the emptiest takes what it can.
                at = int(room.argmax())
                length = int(room[at])
            pieces.append((doc, start, length, at, int(sizes[at] - room[at])))
            room[at] -= length
            cost[at] += attention_cost(length)
            start, left = start + length, left - length
    return np.array(pieces, np.int64).reshape(-1, 5)


def _groups(batches: Iterator[pa.RecordBatch], encode, end_id: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Document ids and token ids of about ``GROUP_TOKENS`` tokens at a time."""
    doc_ids, found, tokens = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            doc_ids.append(doc_id)
            found.append(np.append(encode(text.as_py() or ""), end_id).astype("<u4"))
            tokens += len(found[-1])
            if tokens >= GROUP_TOKENS:
                yield doc_ids, found
                doc_ids, found, tokens = [], [], 0
    if found:
        yield doc_ids, found


def pack_documents(docs: DataFrame, ranks: dict[bytes, int], special: dict[str, int], end_id: int, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document (``doc_id``, ``text``) with its place in a sequence of at most ``size`` tokens.

    ``ids`` holds the piece's ids as little-endian 32-bit numbers.  ``end_id``
    ends each document.  Strings in ``special`` become single ids.  A null or
    empty text has only its end.  Rows are packed one by one, so repeated or null
    ids do no harm, though only ``sequence_id`` and ``offset`` tell their pieces apart.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding(uuid.uuid4().hex, pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens=special)
        encode = lambda text: encoding.encode_to_numpy(text, allowed_special="all")
        # Sequences of one task follow each other; tasks are 2**32 sequences apart.
        sequence = TaskContext.get().partitionId() << 32
        for doc_ids, found in _groups(batches, encode, end_id):
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            doc, start, length, at, offset = pack(lengths, size).T
            ids = pa.array((found[d][s : s + n].tobytes() for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist())), pa.binary())
            columns = [pa.array(doc_ids, pa.int64()).take(pa.array(doc)), start, length, ids, lengths[doc], sequence + at, offset]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            sequence += int(at.max()) + 1

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(run, _SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents into training sequences and returns each piece's place, length and checksum.

    A document's ids end with id 1.  The rank file holds the vocabulary of
    ``byte_bpe_50k.json``, whose one special string is given beside it.
    """
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pieces = pack_documents(read_table(spark, data_dir, "documents"), ranks, {"<|endoftext|>": 50256}, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
