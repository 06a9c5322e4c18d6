"""Text encoders for distributed batch inference.

``encode_texts`` returns a column expression backed by an iterator pandas UDF:
each task builds its encoder once and encodes Arrow batches of texts, so a
model is loaded per task rather than per row.

Two encoders are offered.  ``HashingEncoder`` is a deterministic bag-of-terms
encoder: every term is hashed to a signed bucket and the vector is
L2-normalised.  It needs no model files and gives the same vector for the same
text on every machine, which makes batching and shape testable; it captures
shared words, not meaning.  When the ``sentence_transformers`` package and a
model name are available, ``SentenceModelEncoder`` loads that model instead.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.workspace import ship_package

_TERM = re.compile(r"[^\W]{2,}", re.UNICODE)


class HashingEncoder:
    """Signed feature hashing of lower-cased terms into ``dim`` buckets, L2-normalised."""

    def __init__(self, dim: int = 64):
        self.dim = dim

    def _bucket(self, term: str) -> tuple[int, float]:
        h = int.from_bytes(hashlib.blake2b(term.encode("utf-8"), digest_size=8).digest(), "little")
        return h % self.dim, (1.0 if (h >> 63) & 1 == 0 else -1.0)

    def encode(self, texts: list[str | None]) -> list[list[float] | None]:
        import numpy as np

        out: list[list[float] | None] = []
        for t in texts:
            if t is None:
                out.append(None)
                continue
            v = np.zeros(self.dim)
            for term in _TERM.findall(t.lower()):
                b, sign = self._bucket(term)
                v[b] += sign
            n = float(np.linalg.norm(v))
            out.append((v / n if n > 0 else v).tolist())
        return out


class SentenceModelEncoder:
    """A sentence-transformers model, loaded once per task."""

    def __init__(self, model_name: str):
        from sentence_transformers import SentenceTransformer

        self.model = SentenceTransformer(model_name)

    def encode(self, texts: list[str | None]) -> list[list[float] | None]:
        idx = [i for i, t in enumerate(texts) if t is not None]
        vecs = self.model.encode([texts[i] for i in idx]) if idx else []
        out: list[list[float] | None] = [None] * len(texts)
        for i, v in zip(idx, vecs):
            out[i] = [float(x) for x in v]
        return out


def make_encoder(model_name: str | None = None, dim: int = 64):
    """The named sentence model, or the hashing encoder if none is named.  A model that can't be loaded is an error."""
    return SentenceModelEncoder(model_name) if model_name else HashingEncoder(dim)


def encode_texts(text: Column, model_name: str | None = None, dim: int = 64) -> Column:
    """One dense vector per text (null for null text), encoded in Arrow batches."""

    ship_package()

    @F.pandas_udf("array<double>")
    def _encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = make_encoder(model_name, dim)
        for s in batches:
            yield pd.Series(encoder.encode([None if v is None else str(v) for v in s.tolist()]))

    return _encode(text)
