"""Compact document fingerprints by one-permutation MinHash.

Each run of five words is hashed once. The hash's top bits choose a bin, and
each bin keeps its smallest hash. An empty bin copies a full one, chosen by a
sequence that depends on the bin alone (optimal densification). The lowest
bits of each bin are packed; likeness corrects for bits that agree by chance.

Null and empty texts share a fingerprint of zeros, like nothing else.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from stratus.llm.words import mix, shingle_hashes

SHINGLE_WORDS = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
TRIES = 64


def _donors(attempt: int) -> np.ndarray:
    """For every bin, the bins to copy from in this block of attempts."""
    numbers = np.arange(BINS * TRIES, dtype=np.uint64) + np.uint64((attempt + 1) * BINS * TRIES)
    return (mix(numbers) >> np.uint64(64 - BIN_BITS)).astype(np.int64).reshape(BINS, TRIES)


FIRST_DONORS = _donors(0)


def minhash(text: str) -> bytes:
    """One byte for each of 256 bins."""
    hashes = shingle_hashes(text, SHINGLE_WORDS)
    if len(hashes) == 0:
        return bytes(BINS)
    smallest = np.full(BINS, np.iinfo(np.uint64).max)
    np.minimum.at(smallest, (hashes >> np.uint64(64 - BIN_BITS)).astype(np.int64), hashes)
    full = np.zeros(BINS, dtype=bool)
    full[(hashes >> np.uint64(64 - BIN_BITS)).astype(np.int64)] = True
    empty, attempt, source = np.flatnonzero(~full), 0, np.arange(BINS)
    while len(empty):
        donors = (FIRST_DONORS if attempt == 0 else _donors(attempt))[empty]
        usable = full[donors]
        found = usable.any(axis=1)
        source[empty[found]] = donors[found, usable[found].argmax(axis=1)]
        empty, attempt = empty[~found], attempt + 1
    return mix(smallest[source]).astype(np.uint8).tobytes()


@F.pandas_udf(BinaryType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The packed fingerprint of each text."""
    return pd.Series([minhash(text or "") for text in texts], dtype=object)


@F.pandas_udf(DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Estimated share of common word runs of two texts, 0 to 1; null if either fingerprint is."""

    def compare(a: bytes | None, b: bytes | None) -> float | None:
        if a is None or b is None:
            return None
        if a == b:
            return 1.0
        if not any(a) or not any(b):
            return 0.0
        same = np.mean(np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8))
        return float(max(0.0, (same - 1 / 256) / (1 - 1 / 256)))

    return pd.Series(map(compare, left, right), dtype="float64")


def add_fingerprint(docs: DataFrame, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """``docs`` with each text's fingerprint in ``into``, which replaces a column of that name."""
    return docs.withColumn(into, fingerprint(F.col(text)))


def fingerprint_hex(packed: str) -> Column:
    return F.lower(F.hex(packed))
