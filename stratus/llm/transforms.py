"""Find repeated passages by merging the Burrows-Wheeler transforms of shards.

Each shard of text is sorted and transformed on its own. To merge, the
transforms are interleaved, first one after the other. Each step moves every
suffix to the one that starts two bytes ahead of it and orders the interleave
stably by those two bytes, which the transforms hold; so after ``k`` steps it
is in order of the first ``2 * k`` bytes. Neighbours that share as many bytes
form an interval. A suffix alone in its interval shares too little with any
other and leaves, as do those that start ahead of it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Ends each piece of text; the byte never occurs in UTF-8.
END = 0xFF
STEP = 2
ENDED = 0xFFFF


@dataclass
class Transform:
    """A shard's suffixes in order.

    ``place`` is where each starts, ``ahead`` the two bytes in front of it,
    and ``previous`` the rank of the suffix that starts with those.
    """

    place: np.ndarray
    ahead: np.ndarray
    previous: np.ndarray


def transform(text: np.ndarray, depth: int) -> Transform:
    """Transform a shard, its end joined to its start; suffixes equal in ``depth`` bytes may be in any order."""
    size = len(text)
    key = np.zeros(size, dtype=np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | np.roll(text, -i)
    sorted_bytes = 8
    while True:
        place = np.argsort(key)
        ordered = key[place]
        changes = ordered[1:] != ordered[:-1]
        if sorted_bytes >= depth or changes.all():
            break
        rank = np.empty(size, dtype=np.uint64)
        rank[place] = np.concatenate(([0], np.cumsum(changes)))
        key = rank << np.uint64(32) | np.roll(rank, -sorted_bytes)
        sorted_bytes *= 2
    rank = np.empty(size, dtype=np.int32)
    rank[place] = np.arange(size, dtype=np.int32)
    pairs = np.roll(text, 2).astype(np.uint16) << 8 | np.roll(text, 1)
    pairs[(np.roll(text, 2) == END) | (np.roll(text, 1) == END)] = ENDED
    return Transform(place.astype(np.int32), pairs[place], rank[place - STEP])


def repeated_passages(shards: list[Transform], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where passages start that occur more than once, and a number for each passage.

    Places count on from one shard to the next. ``length`` is a multiple of ``STEP``.
    """
    begins = np.cumsum([0] + [len(shard.place) for shard in shards])[:-1].astype(np.int32)
    place = np.concatenate([shard.place + begin for shard, begin in zip(shards, begins)])
    ahead = np.concatenate([shard.ahead for shard in shards])
    previous = np.concatenate([shard.previous + begin for shard, begin in zip(shards, begins)])
    merged = np.arange(len(place), dtype=np.int32)
    interval = np.zeros(len(place), dtype=np.int32)
    for _ in range(length // STEP):
        pair = ahead[merged]
        inside = pair != ENDED
        merged, interval, pair = merged[inside], interval[inside], pair[inside]
        refined = np.argsort(pair, kind="stable")
        merged, interval, pair = previous[merged[refined]], interval[refined], pair[refined]
        opens = np.ones(len(merged) + 1, dtype=bool)
        opens[1:-1] = (pair[1:] != pair[:-1]) | (interval[1:] != interval[:-1])
        shared = ~(opens[:-1] & opens[1:])
        interval = np.cumsum(opens[:-1], dtype=np.int32)[shared]
        merged = merged[shared]
    return place[merged], interval
