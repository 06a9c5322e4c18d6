"""Words and word shingles of many texts at once, hashed in numpy.

Words are runs of bytes other than the six ASCII white-space characters.  An
Arrow string column already holds its texts side by side in one buffer, so the
functions here work on that buffer, in groups of bounded size, and never touch
a single word in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Words in a shingle; a text with fewer words has one shingle, its whole sequence.
WIDTH = 5
GROUP_BYTES = 1 << 20
_GROUP_TEXTS = 1 << 12
_SHINGLE_BITS = np.uint64(52)

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_STEP = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that close inputs get unrelated outputs."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


#: A random-looking value for each byte; in the second table A-Z count as a-z.
EXACT = mix(np.arange(256, dtype=np.uint64) + np.uint64(0x1234567))
FOLDED = EXACT.copy()
FOLDED[65:91] = EXACT[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, np.uint64(base))
    steps[0] = 1
    return np.multiply.accumulate(steps)


class _Powers:
    """Powers of the base and of its inverse, grown when a longer span needs them."""

    up = down = _powers(1, 1)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)
        return cls.up[:n], cls.down[:n]


def string_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def text_groups(at: np.ndarray, size: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes each; a longer text stands alone."""
    lo, texts = 0, len(at) - 1
    while lo < texts:
        hi = int(np.searchsorted(at, at[lo] + size, "right")) - 1
        hi = min(max(hi, lo + 1), lo + _GROUP_TEXTS, texts)
        yield lo, hi
        lo = hi


def find_words(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and end of every word; a word never runs into the next text."""
    inside = ~_SPACE[raw]
    cuts = at[:-1][at[:-1] < len(raw)]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[cuts] = inside[cuts]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    before = cuts[cuts > 0] - 1
    last[before] = inside[before]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return np.searchsorted(at, starts, "right") - 1, starts, ends


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray = FOLDED) -> np.ndarray:
    """64-bit hashes of ascending, non-empty spans of bytes."""
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + GROUP_BYTES, "right")))
        lo, hi = starts[i], ends[j - 1]
        up, down = _Powers.of(hi - lo)
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(table[raw[lo:hi]] * up, out=sums[1:])
        at = starts[i:j] - lo
        out[i:j] = mix((sums[ends[i:j] - lo] - sums[at]) * down[at])
        i = j
    return out


def windows(text: np.ndarray, hashes: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each run of ``width`` words, or of a shorter text's whole sequence."""
    n = len(hashes)
    total = hashes.copy()
    for k, factor in enumerate(_powers(_STEP, width)[1:n], 1):
        total[: n - k] += hashes[k:] * factor * (text[k:] == text[: n - k])
    keep = np.ones(n, bool)
    keep[1:] = text[1:] != text[:-1]
    if n >= width:
        keep[: n - width + 1] |= text[width - 1 :] == text[: n - width + 1]
    first = np.flatnonzero(keep)
    return first, mix(total[first])


def shingle_sets(column: pa.Array, width: int = WIDTH) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingles of each text as 52-bit hashes, A-Z lower-cased, in groups of bounded size.

    Yields ``(first text, bounds, shingles)``: the set of text ``first + i`` is
    ``shingles[bounds[i]:bounds[i + 1]]``, in ascending order.
    """
    raw, at = string_buffer(column)
    for lo, hi in text_groups(at):
        own = raw[at[lo] : at[hi]]
        text, starts, ends = find_words(own, at[lo : hi + 1] - at[lo])
        first, found = windows(text, hash_spans(own, starts, ends), width)
        keys = np.sort(text[first].astype(np.uint64) << _SHINGLE_BITS | found >> np.uint64(12))
        keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
        # The last bound isn't searched for, as the number of a full group's texts has one bit too many.
        bounds = np.append(np.searchsorted(keys, np.arange(hi - lo, dtype=np.uint64) << _SHINGLE_BITS), len(keys))
        yield lo, bounds, (keys & np.uint64((1 << 52) - 1)).astype(np.int64)
