"""Byte-level BPE as SQL: recursive DuckDB queries merge tokens inside each Spark task.

Encoding keeps one row for every token of every distinct piece of text.  Each
step of a recursive query joins neighbouring tokens with the merge table and
contracts each piece's leftmost pair of least rank, until no piece has a pair
left.  Decoding joins ids with the vocabulary and concatenates their bytes in
order of position.  Spark deals out the documents; a task holds one Arrow batch.

Null text counts as empty, and empty text has no ids.
"""

from __future__ import annotations

import base64
import gc
import os
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.memo import Memo, ragged
from quarry.llm.words import EXACT, find_words, hash_spans, mix, string_buffer, text_groups
from quarry.workspace import read_table, ship_package

#: The split pattern that belongs to the vocabulary: contractions, letters, digits, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space for the split pattern that isn't ASCII, as the numbers that its two or three bytes spell.
_WIDE_SPACES = [int.from_bytes(c.encode(), "big") for c in "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))]

#: Bytes of text encoded together.  More text repeats more of its words.
BATCH_BYTES = 4 << 20

#: The recursive query costs the square of a piece's length, so the few pieces
#: beyond this many bytes (runs of letters without a space) take tiktoken's own merge loop.
LONG_PIECE = 256

#: ``place`` is the number of a token's piece times 512 plus its first byte's position there.
MERGE_PAIRS_SQL = """
WITH RECURSIVE state AS (
    SELECT place, 1 AS size, id, false AS done FROM symbols
  UNION ALL
    SELECT s.place, if(s.place = b.place, b.size, s.size), if(s.place = b.place, b.id, s.id), b.place IS NULL
    FROM state s LEFT JOIN (
        SELECT piece, best.id AS id, best.place AS place, best.gone AS gone, best.size AS size
        FROM (
            SELECT l.place // 512 AS piece, min({'id': m.id, 'place': l.place, 'gone': r.place, 'size': m.size}) AS best
            FROM state l JOIN state r ON r.place = l.place + l.size
            JOIN merges m ON m.pair = l.id * 4294967296 + r.id
            WHERE NOT l.done AND r.place // 512 = l.place // 512
            GROUP BY 1
        )
    ) b ON s.place // 512 = b.piece
    WHERE NOT s.done AND s.place IS DISTINCT FROM b.gone
)
SELECT list(id ORDER BY place) AS value FROM state WHERE done GROUP BY place // 512 ORDER BY place // 512
"""

JOIN_BYTES_SQL = """
SELECT unhex(string_agg(hex, '' ORDER BY place)) AS value
FROM ids JOIN vocabulary USING (id) GROUP BY word ORDER BY word
"""


def _flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Number of values in each list or binary value of a column, and all values in order."""
    column = column.combine_chunks()
    if pa.types.is_binary(column.type):
        column = column.cast(pa.large_binary())
        at = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1)
        return np.diff(at), np.frombuffer(column.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
    return np.diff(column.offsets.to_numpy()).astype(np.int64), column.flatten().to_numpy()


def _after_wide_space(raw: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the character before each position is white space that isn't ASCII."""
    a, b, c = (raw[np.maximum(ends - k, 0)].astype(np.int64) for k in (3, 2, 1))
    return np.isin(b << 8 | c, _WIDE_SPACES) | np.isin(a << 16 | b << 8 | c, _WIDE_SPACES)


class BytePairs:
    """Encoder and decoder over one DuckDB connection, for a vocabulary ``token bytes -> rank``."""

    def __init__(self, ranks: dict[bytes, int]):
        self.pattern = regex.compile(PATTERN)
        self.long = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        pairs = [(ranks[t[:k]] << 32 | ranks[t[k:]], i, len(t)) for t, i in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
        self._store("merges", dict(zip(("pair", "id", "size"), np.array(pairs, np.int64).reshape(-1, 3).T)))
        self._store("vocabulary", {"id": np.fromiter(ranks.values(), np.int32), "hex": [t.hex() for t in ranks]})
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        spaced = [i for t, i in ranks.items() if t[0] in b" \t\n\v\f\r"]
        self.opens_word = np.isin(np.arange(max(ranks.values()) + 1), spaced)
        self.id_hash = mix(np.arange(len(self.opens_word), dtype=np.uint64) + np.uint64(1 << 40))
        self.chunks, self.pieces, self.words = Memo(self._encode_chunks), Memo(self._merge_pairs), Memo(self._join_bytes, np.uint8)

    def _store(self, name: str, columns: dict) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _ask(self, query: str, name: str, columns: dict) -> tuple[np.ndarray, np.ndarray]:
        self.db.register(name, pa.table(columns))
        found = self.db.sql(query).to_arrow_table()["value"]
        self.db.unregister(name)
        return _flat(found)

    def _merge_pairs(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of matches of the split pattern: short ones by the recursive query."""
        sizes = ends - starts
        short = np.flatnonzero(sizes <= LONG_PIECE)
        counts, ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if len(short):
            n = sizes[short]
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(np.arange(len(n)) * 512, n)
            counts, ids = self._ask(MERGE_PAIRS_SQL, "symbols", {"place": place, "id": self.single[ragged(raw, starts[short], n)]})
        if len(short) == len(sizes):
            return counts, ids
        split = dict(zip(short.tolist(), np.split(ids, np.cumsum(counts)[:-1])))
        for i in np.flatnonzero(sizes > LONG_PIECE).tolist():
            split[i] = np.array(self.long.encode_ordinary(raw[starts[i] : ends[i]].tobytes().decode()))
        found = [split[i] for i in range(len(sizes))]
        return np.fromiter(map(len, found), np.int64, len(found)), np.concatenate(found)

    def _encode_chunks(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of chunks, each a word with the white space before it.

        No match of the split pattern runs from a word into the white space
        after it, so chunks can be split on their own.  Words end in a character
        that the pattern doesn't take for white space.
        """
        text = raw.tobytes()
        split = [self.pattern.findall(text[a:b].decode()) for a, b in zip(starts.tolist(), ends.tolist())]
        pieces = [p.encode() for parts in split for p in parts]
        stop = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        start = np.concatenate([[0], stop[:-1]])
        joined = np.frombuffer(b"".join(pieces), np.uint8)
        counts, ids = self.pieces.lookup(joined, start, stop, hash_spans(joined, start, stop, EXACT))
        chunk = np.repeat(np.arange(len(split)), np.fromiter(map(len, split), np.int64, len(split)))
        return np.bincount(chunk, counts, len(split)).astype(np.int64), ids

    def _join_bytes(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of runs of ids."""
        n = ends - starts
        columns = {"word": np.repeat(np.arange(len(n)), n), "place": np.arange(n.sum()), "id": ragged(raw, starts, n)}
        return self._ask(JOIN_BYTES_SQL, "ids", columns)

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Ids of texts, in groups: the number of the first text, the bounds of each text's ids, and the ids."""
        raw, at = string_buffer(column)
        for lo, hi in text_groups(at, BATCH_BYTES):
            own, cuts = raw[at[lo] : at[hi]], at[lo : hi + 1] - at[lo]
            _, _, ends = find_words(own, cuts)
            ends = ends[~_after_wide_space(own, ends)]
            # A chunk begins where the one before it ended; white space at a text's end is a chunk too.
            ends = np.union1d(ends, cuts[1:][np.diff(cuts) > 0])
            starts = np.concatenate([[0], ends[:-1]])[: len(ends)]
            text = np.searchsorted(cuts, starts, "right") - 1
            counts, ids = self.chunks.lookup(own, starts, ends, hash_spans(own, starts, ends, EXACT))
            per_text = np.bincount(text, counts, hi - lo).astype(np.int64)
            yield lo, np.concatenate([[0], np.cumsum(per_text)]), ids

    def decode(self, bounds: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of each text's bytes, and the bytes, from the bounds of its ids and the ids.

        Ids are looked up in runs that start at a token with white space in front.
        """
        first = self.opens_word[ids]
        first[bounds[:-1][bounds[:-1] < len(ids)]] = True
        starts = np.flatnonzero(first)
        ends = np.concatenate([starts[1:], [len(ids)]])[: len(starts)]
        counts, data = self.words.lookup(ids, starts, ends, hash_spans(ids, starts, ends, self.id_hash))
        text = np.searchsorted(bounds, starts, "right") - 1
        per_text = np.bincount(text, counts, len(bounds) - 1).astype(np.int64)
        return np.concatenate([[0], np.cumsum(per_text)]), data


def read_ranks(path: str) -> dict[bytes, int]:
    """A tiktoken rank file: base64 of the token's bytes and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


#: Seconds for which a Python worker keeps an encoder that no task uses.  It takes hundreds of MB, which other jobs need.
IDLE_SECONDS = 5.0

_WORKER: dict[str, BytePairs] = {}
_RELEASES: list[threading.Timer] = []


def _release() -> None:
    _WORKER.clear()
    gc.collect()  # an encoder and its memories refer to each other


@contextmanager
def _in_worker(name: str, ranks: Broadcast) -> Iterator[BytePairs]:
    """This Python worker's encoder; it stays for the tasks that follow soon."""
    while _RELEASES:
        _RELEASES.pop().cancel()
    pairs = _WORKER.get(name)
    if pairs is None:
        _WORKER.clear()
        pairs = _WORKER[name] = BytePairs(ranks.value)
    try:
        yield pairs
    finally:
        del pairs
        timer = threading.Timer(IDLE_SECONDS, _release)
        timer.daemon = True
        timer.start()
        _RELEASES.append(timer)


def _lists(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int32()))


def encode_text(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", output: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """Every row of ``docs`` with the ids of its text in column ``output``.

    With ``decoded``, a column of that name holds the bytes that the ids decode
    to.  Input columns of these names are replaced.  Null and empty texts get an
    empty array.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared, name = spark.sparkContext.broadcast(ranks), uuid.uuid4().hex
    kept = docs.drop(output, *[decoded] * bool(decoded))
    schema = T.StructType([*kept.schema, T.StructField(output, T.ArrayType(T.IntegerType()))])
    if decoded:
        schema.add(decoded, T.BinaryType())
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _in_worker(name, shared) as pairs:
            for batch in batches:
                for lo, bounds, ids in pairs.encode(batch["__text"]):
                    rows = batch.slice(lo, len(bounds) - 1).drop_columns("__text")
                    new = [_lists(bounds, ids)]
                    if decoded:
                        at, data = pairs.decode(bounds, ids)
                        new.append(pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)]))
                    yield pa.RecordBatch.from_arrays([*rows.columns, *new], names)

    return kept.withColumn("__text", docs[text]).mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", output: str = "text") -> DataFrame:
    """Every row with the text of its ids, as bytes; null and empty arrays give no bytes."""
    spark = encoded.sparkSession
    ship_package(spark)
    shared, name = spark.sparkContext.broadcast(ranks), uuid.uuid4().hex
    kept = encoded.drop(output)
    schema = T.StructType([*kept.schema, T.StructField(output, T.BinaryType())])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _in_worker(name, shared) as pairs:
            for batch in batches:
                column = batch[ids].fill_null([])
                offsets = column.offsets.to_numpy().astype(np.int64)
                at, data = pairs.decode(offsets - offsets[0], column.flatten().to_numpy())
                new = pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*batch.columns, new], names)

    return kept.mapInArrow(run, schema)


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes and decodes every document; returns its number of ids and digests of the ids and of the decoded bytes.

    The digest of the ids covers their decimal numbers, joined by one space.
    """
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    both = encode_text(docs, ranks, decoded="decoded").drop("text")
    return both.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
