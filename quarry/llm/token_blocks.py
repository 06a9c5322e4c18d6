"""Token ids in compressed block files: interleaved asymmetric numeral systems with one shared table.

Writing takes two passes.  The first turns texts into ids and counts them; the
counts of all documents give one static frequency table.  The second sorts the
documents by id and writes blocks of about a million ids, each on its own:

* ids are dealt to interleaved lanes, which numpy codes side by side;
* every ``CHECKPOINT`` steps the block records the lanes' states and its place
  in the code, so that a reader can start there or share a block between tasks;
* each stretch between checkpoints has a checksum of its ids.

Tasks write files under names that no other attempt uses and return the place of
every block.  Only blocks in that list, which Spark commits, are ever read, so
files of lost or repeated tasks do no harm.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.memo import Memo, ragged
from quarry.llm.words import EXACT, FOLDED, find_words, hash_spans, string_buffer, text_groups
from quarry.workspace import read_table, scratch_dir, ship_package

BLOCK_IDS = 1 << 20
LANES = 2048
CHECKPOINT = 128

#: Bytes of blocks that one task reads, about.
READ_BYTES = 8 << 20

#: The frequencies of the shared table add up to 2 to this power.
PRECISION = 20

_LOW = np.uint64(1 << 31)
_HEADER = struct.Struct("<4sIIIIII")  # mark, ids, lanes, documents, 32-bit code words, checkpoints, bytes of the document list
_MARK = b"IDB1"


@dataclass(frozen=True)
class Frequencies:
    """Share of each id in a total of ``2**PRECISION``, and where its share begins."""

    share: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> Frequencies:
        """Scaled counts; every id that occurs keeps a share of at least one."""
        total, seen = 1 << PRECISION, counts > 0
        share = np.zeros(len(counts), np.int64)
        if not seen.any():
            share[0] = total
        else:
            spare = total - seen.sum()
            share[seen] = 1 + counts[seen] * spare // counts.sum()
            share[np.argmax(share)] += total - share.sum()
        return cls(share.astype(np.uint64), (np.cumsum(share) - share).astype(np.uint64))

    def symbols(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.share), dtype=np.int32), self.share.astype(np.int64))


def pack_block(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray, table: Frequencies) -> bytes:
    """One block: the ids of whole documents, with their document ids and lengths."""
    lanes = int(min(LANES, max(1, len(ids) // 64)))
    steps = -(-len(ids) // lanes)
    grid = np.concatenate([ids, np.full(steps * lanes - len(ids), ids[-1])]).reshape(steps, lanes)
    state = np.full(lanes, _LOW)
    words: list[np.ndarray] = []
    marks = []
    shift = np.uint64(PRECISION)
    room = np.uint64((1 << 31 >> PRECISION) << 32)
    for step in range(steps - 1, -1, -1):
        share = table.share[grid[step]]
        full = state >= room * share
        words.append((state[full] & np.uint64(0xFFFFFFFF)).astype(np.uint32))
        state[full] >>= np.uint64(32)
        whole, rest = np.divmod(state, share)
        state = (whole << shift) + rest + table.start[grid[step]]
        if step % CHECKPOINT == 0:
            marks.append(state.copy())
    sizes = np.cumsum([len(w) for w in words])
    code = np.concatenate(words[::-1])
    places = np.array([len(code) - sizes[steps - 1 - s] for s in range(0, steps, CHECKPOINT)], np.uint32)
    sums = [zlib.crc32(grid[s : s + CHECKPOINT].astype("<u4").tobytes()) for s in range(0, steps, CHECKPOINT)]
    listed = zlib.compress(np.concatenate([np.diff(doc_ids, prepend=0), counts]).astype("<i8").tobytes(), 1)
    head = _HEADER.pack(_MARK, len(ids), lanes, len(doc_ids), len(code), len(places), len(listed))
    states = np.concatenate(marks[::-1])
    return b"".join([head, listed, places.tobytes(), np.array(sums, "<u4").tobytes(), states.tobytes(), code.tobytes()])


def unpack_block(block: bytes, table: Frequencies, symbols: np.ndarray, first: int = 0, last: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, lengths and ids of a block, or the ids between two checkpoints.

    Raises ``ValueError`` if a stretch doesn't match its checksum.
    """
    mark, n, lanes, docs, n_code, n_marks, listed = _HEADER.unpack_from(block)
    if mark != _MARK:
        raise ValueError("not a block of token ids")
    at = _HEADER.size
    both = np.frombuffer(zlib.decompress(block[at : at + listed]), "<i8")
    at += listed
    places = np.frombuffer(block, "<u4", n_marks, at)
    sums = np.frombuffer(block, "<u4", n_marks, at + 4 * n_marks)
    states = np.frombuffer(block, "<u8", n_marks * lanes, at + 8 * n_marks).reshape(n_marks, lanes)
    code = np.frombuffer(block, "<u4", n_code, at + 8 * n_marks + 8 * n_marks * lanes).astype(np.uint64)
    steps, last = -(-n // lanes), n_marks if last is None else last
    low = np.uint64((1 << PRECISION) - 1)
    found = []
    for k in range(first, last):
        state, place = states[k].copy(), int(places[k])
        grid = np.empty((min(CHECKPOINT, steps - k * CHECKPOINT), lanes), np.int32)
        for row in grid:
            slot = state & low
            row[:] = symbols[slot]
            state = table.share[row] * (state >> np.uint64(PRECISION)) + slot - table.start[row]
            short = np.flatnonzero(state < _LOW)
            state[short] = state[short] << np.uint64(32) | code[place : place + len(short)]
            place += len(short)
        if zlib.crc32(grid.astype("<u4").tobytes()) != sums[k]:
            raise ValueError(f"the ids after checkpoint {k} don't match their checksum")
        found.append(grid.ravel())
    ids = np.concatenate(found)[: n - first * CHECKPOINT * lanes]
    return np.cumsum(both[:docs]), both[docs:], ids


def squeeze_ids(ids: np.ndarray) -> bytes:
    """A document's ids with equal bytes of all ids side by side, compressed."""
    return zlib.compress(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unsqueeze_ids(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int32)


#: ASCII letters, and signs that the tokenizer never joins with a letter before them.
_LETTER, _SIGN = (np.isin(np.arange(256), np.frombuffer(x, np.uint8)) for x in (b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"))

#: Parts of words that are encoded as one text.
_JOINED = 4096


class WordTokens:
    """A tokenizer that drops white space and lower-cases, asked only once for each distinct word."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        (self.mark,) = self.tokenizer.encode("\0", add_special_tokens=False).ids
        self.parts, self.words = Memo(self._encode_parts), Memo(self._encode_words)

    def _encode_parts(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of parts, joined to long texts with a zero character after each, which has an id of its own."""
        n = ends - starts
        if not raw.all():
            # The text itself holds that character.
            found = self._ask([raw[a:b].tobytes().decode() for a, b in zip(starts.tolist(), ends.tolist())])
            return np.fromiter(map(len, found), np.int64, len(found)), np.concatenate(found)
        joined = np.full(n.sum() + 3 * len(n), ord(" "), np.uint8)
        joined[np.arange(n.sum()) + np.repeat(3 * np.arange(len(n)), n)] = ragged(raw, starts, n)
        stops = np.cumsum(n + 3)
        joined[stops - 2] = 0
        cuts = [0, *stops[_JOINED - 1 : -1 : _JOINED].tolist(), len(joined)]
        ids = np.concatenate(self._ask([joined[a:b].tobytes().decode() for a, b in zip(cuts, cuts[1:])]))
        marks = np.flatnonzero(ids == self.mark)
        return np.diff(marks, prepend=-1) - 1, np.delete(ids, marks)

    def _ask(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.int32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words; signs at a word's end are encoded apart, so that the word is known with other signs too."""
        last = np.maximum.accumulate(np.where(_SIGN[raw], -1, np.arange(len(raw))))[ends - 1]
        special = np.flatnonzero((raw[:-1] == ord("<")) & (raw[1:] == ord("|")))
        whole = np.searchsorted(special, starts) != np.searchsorted(special, ends)
        tailed = (last >= starts) & (last < ends - 1) & _LETTER[raw[last]] & ~whole
        word = np.repeat(np.arange(len(starts)), 1 + tailed)
        a, b = starts[word], ends[word]
        tail = np.flatnonzero(np.diff(word, prepend=-1) == 0)
        a[tail] = b[tail - 1] = last[tailed] + 1
        counts, ids = self.parts.lookup(raw, a, b, hash_spans(raw, a, b, EXACT))
        return np.bincount(word, counts, len(starts)).astype(np.int64), ids

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Groups of texts: the number of the first, the number of ids of each, and the ids."""
        raw, at = string_buffer(column)
        for lo, hi in text_groups(at, 4 << 20):
            own = raw[at[lo] : at[hi]]
            text, starts, ends = find_words(own, at[lo : hi + 1] - at[lo])
            # Special tokens, written <|name|>, are the only text whose case counts.
            table = EXACT if b"<|" in own.tobytes() else FOLDED
            counts, ids = self.words.lookup(own, starts, ends, hash_spans(own, starts, ends, table))
            yield lo, np.bincount(text, counts, hi - lo).astype(np.int64), ids


_WORKER: dict[str, WordTokens] = {}


def tokenize(docs: DataFrame, definition: str, end_id: int, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Ids of every text with ``end_id`` after them, as columns ``doc_id`` and ``ids`` (squeezed).

    ``counts`` holds how often each id occurs in a group of rows, on the group's first row.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared, name = spark.sparkContext.broadcast(definition), uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _WORKER:
            _WORKER.clear()
            _WORKER[name] = WordTokens(shared.value)
        for batch in batches:
            for lo, counts, ids in _WORKER[name].encode(batch["text"]):
                ids = np.insert(ids, np.cumsum(counts), end_id)
                lists = pa.array(map(squeeze_ids, np.split(ids, np.cumsum(counts + 1)[:-1])), pa.binary())
                seen = [np.bincount(ids).astype("<i8").tobytes(), *[None] * (len(counts) - 1)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(lo, len(counts)), lists, pa.array(seen, pa.binary())], ["doc_id", "ids", "counts"])

    return docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text].alias("text")).mapInArrow(run, "doc_id long, ids binary, counts binary")


def count_ids(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in all rows; as long as the largest id, whatever the number of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for x in batch["counts"]:
                n = np.frombuffer(x.as_py(), "<i8")
                total = np.pad(total, (0, max(0, len(n) - len(total))))
                total[: len(n)] += n
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["id", "n"])

    rows = tokens.where("counts is not null").select("counts").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(max((r.id for r in rows), default=0) + 1, np.int64)
    for r in rows:
        out[r.id] = r.n
    return out


def write_blocks(tokens: DataFrame, table: Frequencies, folder: str) -> DataFrame:
    """Writes ``ids`` in ascending ``doc_id`` order; returns the list of blocks.

    File ``part`` holds the ids after those of lower parts.  The list is itself
    stored in ``folder``, beside the files.
    """
    spark = tokens.sparkSession
    shared = spark.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place, rows = TaskContext.get().partitionId(), 0, []
        files, path = pa.fs.FileSystem.from_uri(folder)
        name = f"part-{part:05d}-{uuid.uuid4().hex}.ids"
        with files.open_output_stream(f"{path}/{name}") as out:
            for doc_ids, counts, ids in _whole_documents(batches):
                block = pack_block(doc_ids, counts, ids, shared.value)
                out.write(block)
                rows.append({"part": part, "file": name, "place": place, "size": len(block), "n_ids": len(ids)})
                place += len(block)
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    ordered = tokens.select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, "part long, file string, place long, size long, n_ids long").write.parquet(f"{folder}/blocks")
    return spark.read.parquet(f"{folder}/blocks")


def _whole_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, lengths and ids of whole documents, about ``BLOCK_IDS`` ids at a time."""
    doc_ids, lists, size = [], [], 0
    for batch in batches:
        for doc_id, squeezed in zip(batch["doc_id"].to_pylist(), batch["ids"]):
            doc_ids.append(doc_id)
            lists.append(unsqueeze_ids(squeezed.as_py()))
            size += len(lists[-1])
            if size >= BLOCK_IDS:
                yield np.array(doc_ids), np.fromiter(map(len, lists), np.int64), np.concatenate(lists)
                doc_ids, lists, size = [], [], 0
    if lists:
        yield np.array(doc_ids), np.fromiter(map(len, lists), np.int64), np.concatenate(lists)


def read_blocks(blocks: DataFrame, table: Frequencies, folder: str) -> DataFrame:
    """Every document of the listed blocks: ``doc_id``, ``start`` (ids before it) and ``ids`` (little-endian 32-bit)."""
    spark = blocks.sparkSession
    shared = spark.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = pa.fs.FileSystem.from_uri(folder)
        symbols = shared.value.symbols()
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_input_file(f"{path}/{row['file']}") as source:
                    block = source.read_at(row["size"], row["place"])
                doc_ids, counts, ids = unpack_block(block, shared.value, symbols)
                ends = np.cumsum(counts)
                at = np.concatenate([[0], ends]).astype(np.int64) * 4
                data = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(at), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids), pa.array(row["start"] + ends - counts), data.cast(pa.binary())], ["doc_id", "start", "ids"])

    # Only one row for each file meets in a single task here.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).withColumn("before", F.sum("n").over(Window.orderBy("part")) - F.col("n")).drop("n")
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("place")) - F.col("n_ids")
    placed = blocks.withColumn("inside", inside).join(parts, "part").select("file", "place", "size", (F.col("before") + F.col("inside")).alias("start"))
    stored = blocks.agg(F.sum("size")).first()[0] or 0
    return placed.repartition(stored // READ_BYTES + 1, "file", "place").mapInArrow(run, "doc_id long, start long, ids binary")


def document_token_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the ids of all documents as block files, reads them back, and returns each document's place, length and checksum.

    A document's ids end with id 2; a null text has only that one.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    folder = scratch_dir(spark, "token-blocks")
    tokenize(read_table(spark, data_dir, "documents"), definition, end_id=2).write.parquet(f"{folder}/ids")
    tokens = spark.read.parquet(f"{folder}/ids")
    table = Frequencies.of(count_ids(tokens))
    found = read_blocks(write_blocks(tokens, table, folder), table, folder)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
