"""Fuzzy hash keys from the binary Golay code.

The code has 4,096 words of 23 bits, and every 23-bit string is within 3 bits
of exactly one of them. If two strings differ in at most one bit, then the
code word nearest to one of them is within 4 bits of the other.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

BITS, CHECK_BITS = 23, 11
GENERATOR = 0b110001110101
NEAR = 6


def _remainder(word: int) -> int:
    for bit in range(BITS - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << bit - CHECK_BITS
    return word


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The remainder of every 23-bit string by halves, and the error patterns of each remainder.

    A remainder has one pattern of up to 3 bits. Where that has 3 bits, five
    patterns of 4 bits follow; elsewhere the first one is repeated.
    """
    of_bit = [_remainder(1 << bit) for bit in range(BITS)]
    remainders = np.zeros((2, 4096), dtype=np.int64)
    for half in range(2):
        for bit in range(12 - half):
            held = (np.arange(4096) >> bit & 1).astype(bool)
            remainders[half, held] ^= of_bit[12 * half + bit]
    patterns: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for weight in range(5):
        for bits in combinations(range(BITS), weight):
            remainder = 0
            for bit in bits:
                remainder ^= of_bit[bit]
            patterns[remainder].append(sum(1 << bit for bit in bits))
    return remainders, np.array([(found + found[:1] * NEAR)[:NEAR] for found in patterns])


def near_codes(words: np.ndarray) -> np.ndarray:
    """Indices of the code words within 4 bits of each string, the nearest first.

    The result has six columns; where only one code word is that near, it
    fills them all.
    """
    remainders, patterns = _tables()
    found = patterns[remainders[0, words & 4095] ^ remainders[1, words >> 12]]
    return (words[:, None] ^ found) >> CHECK_BITS
