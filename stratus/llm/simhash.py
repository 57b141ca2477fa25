"""Near-duplicate texts by SimHash fingerprints and Golay fuzzy keys.

Each 64-bit fingerprint is cut into three segments. If two fingerprints
differ in at most three bits, at least two of their segments differ in at
most one bit each. So for every pair of segments, one side is stored under
the code words nearest to its segments and the other side looks up all code
words near its own; they meet at least once. Each meeting is verified by
counting the differing bits.

Equal fingerprints are joined first, so copies of a text never meet each
other. Null and empty texts have the fingerprint zero and are linked like
any other.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from stratus.llm.components import connected_components
from stratus.llm.golay import near_codes

SEED = 42
BLOCK_WORDS = 1 << 16
#: First bit and number of bits of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: The segments guarantee a meeting up to this many differing bits.
MOST_BITS = 3


def simhash(text: str, shingle_length: int) -> int:
    """A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Shingles are runs of words in ASCII lower case, repeats included. A text
    with fewer words is one shingle.
    """
    words = text.encode().lower().split()
    length = min(shingle_length, len(words))
    ones, total = np.zeros(64, dtype=np.int64), len(words) - length + 1
    if not words:
        return 0
    for at in range(0, total, BLOCK_WORDS):
        size = min(BLOCK_WORDS, total - at)
        runs = zip(*(words[at + i : at + i + size] for i in range(length)), strict=True)
        hashes = np.fromiter((xxhash.xxh64_intdigest(run, SEED) for run in map(b" ".join, runs)), "<u8", size)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def add_simhash(docs: DataFrame, shingle_length: int, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """``docs`` with each text's fingerprint as a signed 64-bit integer in ``into``."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(value, shingle_length) for value in texts], dtype="int64")

    return docs.withColumn(into, fingerprint(F.coalesce(F.col(text), F.lit(""))))


def _segment_codes(fingerprints: pd.Series) -> list[np.ndarray]:
    values = fingerprints.to_numpy(dtype=np.int64).view(np.uint64)
    cut = lambda start, bits: (values >> np.uint64(start) & np.uint64((1 << bits) - 1)).astype(np.int64)
    return [near_codes(cut(start, bits)) for start, bits in SEGMENTS]


@F.pandas_udf(ArrayType(LongType()))
def stored_keys(fingerprints: pd.Series) -> pd.Series:
    codes = [near[:, 0] for near in _segment_codes(fingerprints)]
    keys = [pair << 24 | codes[i] << 12 | codes[j] for pair, (i, j) in enumerate(combinations(range(3), 2))]
    return pd.Series(list(np.stack(keys, axis=1)))


@F.pandas_udf(ArrayType(LongType()))
def lookup_keys(fingerprints: pd.Series) -> pd.Series:
    codes = _segment_codes(fingerprints)
    keys = [
        (pair << 24 | codes[i][:, :, None] << 12 | codes[j][:, None, :]).reshape(len(fingerprints), -1)
        for pair, (i, j) in enumerate(combinations(range(3), 2))
    ]
    return pd.Series([np.unique(row) for row in np.concatenate(keys, axis=1)])


def link_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a < b`` of distinct ``fingerprint`` values that differ in at most ``max_bits`` bits."""
    if max_bits > MOST_BITS:
        raise ValueError(f"at most {MOST_BITS} differing bits can be found")
    stored = fingerprints.select(F.col("fingerprint").alias("a"), F.explode(stored_keys("fingerprint")).alias("key"))
    looking = fingerprints.select(F.col("fingerprint").alias("b"), F.explode(lookup_keys("fingerprint")).alias("key"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return stored.join(looking, (stored["key"] == looking["key"]) & (F.col("a") != F.col("b")) & near).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_length: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    A component holds all documents reachable over links of at most
    ``max_bits`` differing bits; its id is the smallest ``doc_id`` in it.
    """
    marked = add_simhash(docs.select("doc_id", "text"), shingle_length).select("doc_id", "fingerprint").checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    linked = connected_components(link_fingerprints(distinct, max_bits))
    grouped = distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_length: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` with the smallest id of their component, all columns kept.

    Rows that share an id are judged as one document. Rows without an id stay.
    """
    groups = near_duplicate_groups(docs, shingle_length, max_bits)
    dropped = groups.groupBy("doc_id").agg(F.min("component_id").alias("keep")).where("keep < doc_id")
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def fingerprint_hex(fingerprint: str = "fingerprint") -> Column:
    """A fingerprint as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
