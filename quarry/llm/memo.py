"""Encodings of short spans, kept by hash between the batches of a Python worker.

Natural text repeats its words, so an encoder that treats each word on its own
need only see every distinct one once.  All lookups run on whole arrays.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Spans and encoded values kept; beyond either, the memory starts anew, which bounds it and changes no result.
SPANS, VALUES = 1_000_000, 12_000_000


def ragged(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The concatenation of ``values[starts[i] : starts[i] + counts[i]]``."""
    before = np.cumsum(counts) - counts
    return values[np.repeat(starts - before, counts) + np.arange(counts.sum())]


class Memo:
    """Encoded values by span hash.

    ``encode(raw, starts, ends)`` gets ascending spans of an array that are not known
    yet and returns how many values each has, and all values in order.
    """

    def __init__(self, encode: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]], dtype: type = np.int32):
        self.encode, self.dtype = encode, dtype
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = self.counts = np.zeros(0, np.int64)
        self.values = np.zeros(0, self.dtype)

    def lookup(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of values of each span, and the values of all spans in order."""
        keys, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > SPANS or len(self.values) > VALUES:
            self._clear()
        near = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        new = self.keys[near] != keys if len(self.keys) else np.ones(len(keys), bool)
        if new.any():
            found = np.flatnonzero(new)[np.argsort(first[new])]  # in the order of the spans
            counts, values = self.encode(raw, starts[first[found]], ends[first[found]])
            at = len(self.values) + np.cumsum(counts) - counts
            self.values = np.concatenate([self.values, values.astype(self.dtype)])
            merged = np.concatenate([self.keys, keys[found]])
            order = np.argsort(merged, kind="stable")
            self.keys = merged[order]
            self.starts = np.concatenate([self.starts, at])[order]
            self.counts = np.concatenate([self.counts, counts])[order]
        slot = np.searchsorted(self.keys, keys)[back]
        return self.counts[slot], ragged(self.values, self.starts[slot], self.counts[slot])
