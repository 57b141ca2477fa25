"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pre-tokens by the vocabulary's split pattern. Pre-tokens
that are vocabulary entries are resolved by a minimal perfect hash; the rest
are merged with a heap over linked bytes. Both run once per distinct
pre-token and worker, whose answers a bounded cache keeps.

Null and empty texts have no tokens. A text of any length is encoded whole.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Callable

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_TOKENS = 300_000


def merge_bytes(piece: bytes, rank_of: Callable[[bytes, bytes], int | None]) -> list[bytes]:
    """Merge neighbouring parts of ``piece``, lowest rank and leftmost first.

    ``rank_of`` gives the rank of joining two parts, or None if they never
    join. The heap holds one entry per joinable pair; an entry whose parts
    have changed since is skipped.
    """
    size = len(piece)
    parts: list[bytes | None] = [piece[i : i + 1] for i in range(size)]
    following = list(range(1, size + 1))
    preceding = list(range(-1, size - 1))
    heap = []

    def propose(left: int, right: int) -> None:
        rank = rank_of(parts[left], parts[right])
        if rank is not None:
            heapq.heappush(heap, (rank, left, len(parts[left]), len(parts[right])))

    for i in range(size - 1):
        propose(i, i + 1)
    while heap:
        _, left, left_size, right_size = heapq.heappop(heap)
        right = following[left]
        if parts[left] is None or right >= size or (len(parts[left]), len(parts[right])) != (left_size, right_size):
            continue
        parts[left] += parts[right]
        parts[right] = None
        after = following[left] = following[right]
        if after < size:
            preceding[after] = left
            propose(left, after)
        if preceding[left] >= 0:
            propose(preceding[left], left)
    return [part for part in parts if part is not None]


class PerfectHash:
    """Minimal perfect hash: each of ``n`` keys has its own slot below ``n``.

    Keys that collide on one level are placed on the next, smaller one. A
    string that is no key gets some slot or -1, so callers compare the key.
    """

    def __init__(self, keys: list[bytes]):
        self.levels: list[array] = []
        left = np.array([xxhash.xxh3_64_intdigest(key) for key in keys], dtype=np.uint64)
        if len(np.unique(left)) != len(left):
            raise ValueError("keys must be distinct")
        taken = 0
        while len(left):
            size = 2 * len(left)
            place = self._scatter(left, len(self.levels)) % np.uint64(size)
            count = np.bincount(place.astype(np.int64), minlength=size)
            alone = count == 1
            slots = np.where(alone, np.cumsum(alone) - 1 + taken, -1).astype(np.int32)
            self.levels.append(array("i", slots.tobytes()))
            taken += int(alone.sum())
            left = left[~alone[place.astype(np.int64)]]

    @staticmethod
    def _scatter(hashes, level: int):
        return hashes >> np.uint64(3 * level % 32)

    def slot(self, key: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(key)
        for level, slots in enumerate(self.levels):
            found = slots[(value >> 3 * level % 32) % len(slots)]
            if found >= 0:
                return found
        return -1


class Vocabulary:
    """Token byte strings with their ids, which are also their merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.index = PerfectHash(list(ranks))
        self.keys: list[bytes] = [b""] * len(ranks)
        for key in ranks:
            self.keys[self.index.slot(key)] = key
        self.packed = [ranks[key].to_bytes(4, "little") for key in self.keys]
        self.by_id = {number: key for key, number in ranks.items()}

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a rank file: one base64 token and its rank per line."""
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in pairs})


class PackedIds(dict):
    """Maps a pre-token to its ids, each packed as four little-endian bytes."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, token: str) -> bytes:
        known = self.vocabulary
        piece = token.encode()
        slot = known.index.slot(piece)
        if slot >= 0 and known.keys[slot] == piece:
            packed = known.packed[slot]
        else:
            ranks = known.ranks
            parts = merge_bytes(piece, lambda left, right: ranks.get(left + right))
            packed = b"".join(ranks[part].to_bytes(4, "little") for part in parts)
        if len(self) >= CACHED_TOKENS:
            self.clear()
        self[token] = packed
        return packed


def per_worker(broadcast, make: Callable):
    """What ``make`` builds from a broadcast value, kept for the worker's later tasks."""
    held = broadcast.value
    if not hasattr(held, "_made"):
        held._made = make(held)
    return held._made


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each text in ``into``, as packed little-endian 32-bit integers.

    A column that already has the name ``into`` is replaced.
    """
    shared = SparkSession.active().sparkContext.broadcast(vocabulary)

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        packed = per_worker(shared, PackedIds).__getitem__
        split = regex.compile(SPLIT_PATTERN).findall
        return pd.Series([b"".join(map(packed, split(value))) for value in texts], dtype=object)

    return docs.withColumn(into, ids(F.coalesce(F.col(text), F.lit(""))))


def decode(docs: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the packed ``ids`` stand for in ``into``; null ids give no bytes."""
    shared = SparkSession.active().sparkContext.broadcast(vocabulary)

    @F.pandas_udf("binary")
    def content(packed: pd.Series) -> pd.Series:
        token = shared.value.by_id.__getitem__
        return pd.Series([b"".join(map(token, np.frombuffer(value, "<u4").tolist())) for value in packed], dtype=object)

    return docs.withColumn(into, content(F.coalesce(F.col(ids), F.lit(b""))))
