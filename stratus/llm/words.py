"""Words of a text as 64-bit hashes, computed on whole byte arrays."""

from __future__ import annotations

import numpy as np

CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_powers = np.ones((2, 1), dtype=np.uint64)


def _power_tables(size: int) -> np.ndarray:
    """Powers of the base and of its inverse modulo 2**64, for positions below ``size``."""
    global _powers
    if _powers.shape[1] < size:
        factors = np.full((2, 2 * size), _BASE, dtype=np.uint64)
        factors[1] = pow(_BASE, -1, 1 << 64)
        factors[:, 0] = 1
        _powers = np.multiply.accumulate(factors, axis=1)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def byte_sums(raw: np.ndarray) -> np.ndarray:
    """Running sums from which ``range_hash`` takes the hash of any range."""
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((raw + np.uint64(1)) * _power_tables(len(raw) + 1)[0, : len(raw)], out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of the bytes in each range, equal wherever the bytes are."""
    return (sums[ends] - sums[starts]) * _power_tables(len(sums))[1][starts]


def word_hashes(text: str) -> np.ndarray:
    """A hash for each word, in order; words are parted by ASCII white space.

    Long texts are taken in pieces that end at white space.
    """
    content = text.encode() + b" "
    hashes, at = [], 0
    while at < len(content):
        end = at + CHUNK_BYTES
        if end < len(content):
            piece = np.frombuffer(content, np.uint8, offset=at)
            while not _SPACE[piece[end - at - 1]]:
                end += 1
        end = min(end, len(content))
        raw = np.frombuffer(content, np.uint8, end - at, at)
        space = np.concatenate(([True], _SPACE[raw]))
        edges = np.flatnonzero(space[1:] != space[:-1])
        starts, ends = edges[0::2], edges[1::2]
        hashes.append(range_hash(byte_sums(raw), starts, ends))
        at = end
    return mix(np.concatenate(hashes))


def shingle_hashes(text: str, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words; a shorter text is one run, an empty one has none."""
    words = word_hashes(text)
    length = min(length, len(words))
    if length == 0:
        return words
    runs = words[: len(words) - length + 1].copy()
    for i in range(1, length):
        runs = runs * np.uint64(_BASE) + words[i : len(words) - length + 1 + i]
    return mix(runs)
