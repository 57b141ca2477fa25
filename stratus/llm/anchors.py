"""Cut texts into pieces such that equal passages fall into comparable pieces.

Every passage of a fixed length names its gram with the smallest hash as its
anchor, so equal passages have equal anchors wherever they occur. Neighbouring
passages mostly share an anchor; together they form one piece of text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from stratus.llm.words import byte_sums, mix, range_hash

GRAM = 24
PLACE_BITS = np.uint64(32)


@dataclass
class Pieces:
    """Runs of passages with one anchor. ``first`` and ``last`` are where its first and last passage start."""

    anchor: np.ndarray
    content: np.ndarray
    first: np.ndarray
    last: np.ndarray


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values, by running minima of fixed blocks."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def cut_pieces(content: bytes, passage: int, gram: int = GRAM, begins: np.ndarray | None = None) -> Pieces:
    """The pieces of a text in order; one shorter than a passage has none.

    ``content`` may join many texts, which start at ``begins``; no passage crosses from one to the next.
    """
    raw = np.frombuffer(content, np.uint8)
    if len(raw) < passage:
        none = np.zeros(0, dtype=np.int64)
        return Pieces(none, none, none, none)
    sums = byte_sums(raw)
    starts = np.arange(len(raw) - gram + 1)
    hashes = mix(range_hash(sums, starts, starts + gram))
    ranked = hashes >> PLACE_BITS << PLACE_BITS | starts.astype(np.uint64)  # of equal grams the leftmost
    lowest = _window_minimum(ranked, passage - gram + 1)
    opens = np.concatenate(([True], lowest[1:] != lowest[:-1], [True]))
    if begins is not None:
        ends = np.append(begins[1:], len(raw))
        opens[np.concatenate((begins, ends - passage + 1)).clip(0, len(lowest))] = True
    edges = np.flatnonzero(opens)
    first, last = edges[:-1], edges[1:] - 1
    if begins is not None:
        inside = first + passage <= ends[np.searchsorted(begins, first, side="right") - 1]
        first, last = first[inside], last[inside]
    at = (lowest[first] & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    whole = range_hash(sums, first, last + passage)
    shape = ((at - first) << 32 | last - first).astype(np.uint64)
    return Pieces(hashes[at].view(np.int64), mix(whole ^ mix(shape)).view(np.int64), first, last)
