"""Token counts of whole texts under a byte-level BPE vocabulary with a merge list.

Which vocabulary strings encode alone as one token is worked out once, by
merging each of them. Pre-tokens among those count one; only the others are
merged. Special tokens inside a text count one each and part the text around
them. Null and empty texts have no tokens.
"""

from __future__ import annotations

import json

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.bpe import CACHED_TOKENS, SPLIT_PATTERN, merge_bytes, per_worker


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class MergeList:
    """The merges, whole-token strings and special tokens of a vocabulary."""

    def __init__(self, vocabulary: list[bytes], merges: list[tuple[bytes, bytes]], specials: list[str]):
        self.pairs = {pair: rank for rank, pair in enumerate(merges)}
        self.specials = specials
        self.whole = {}
        for token in vocabulary:
            if self.count(token) == 1:
                try:
                    self.whole[token.decode()] = 1
                except UnicodeDecodeError:
                    pass  # part of a character, never a pre-token

    def count(self, piece: bytes) -> int:
        return len(merge_bytes(piece, lambda left, right: self.pairs.get((left, right))))

    @classmethod
    def load(cls, path: str) -> MergeList:
        """Read a JSON tokenizer file that holds a byte-level BPE model."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = byte_letters()
        raw = lambda token: bytes(letters[letter] for letter in token)
        specials = [token["content"] for token in content["added_tokens"]]
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in content["model"]["merges"]]
        vocabulary = [raw(token) for token in content["model"]["vocab"] if token not in specials]
        return cls(vocabulary, [(raw(left), raw(right)) for left, right in merges], specials)


class Counts(dict):
    """Maps a pre-token to its number of tokens."""

    def __init__(self, merges: MergeList):
        super().__init__(merges.whole)
        self.merges = merges

    def __missing__(self, token: str) -> int:
        if len(self) >= len(self.merges.whole) + CACHED_TOKENS:
            self.clear()
            self.update(self.merges.whole)
        self[token] = number = self.merges.count(token.encode())
        return number


def count_tokens(docs: DataFrame, merges: MergeList, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each text in ``into``, which replaces a column of that name."""
    shared = SparkSession.active().sparkContext.broadcast(merges)

    @F.pandas_udf("long")
    def number(texts: pd.Series) -> pd.Series:
        counts = per_worker(shared, Counts).__getitem__
        split = regex.compile(SPLIT_PATTERN).findall
        special = regex.compile("|".join(map(regex.escape, shared.value.specials)) or r"(?!)")
        totals = []
        for value in texts:
            parts = special.split(value)
            totals.append(len(parts) - 1 + sum(sum(map(counts, split(part))) for part in parts))
        return pd.Series(totals, dtype="int64")

    return docs.withColumn(into, number(F.coalesce(F.col(text), F.lit(""))))
