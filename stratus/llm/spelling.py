"""Spelling variants: words one edit apart, grouped under the most common form.

All words form a trie whose nodes are the places where words part or end. The
search starts with every word at the root and moves one edge down at a time:
states of ``(word, position, node, edits)`` are joined to the edges of their
level, and an edge is taken when it continues the word exactly or after the
one edit allowed. States that end both their word and a word of the trie with
one edit are neighbours. An edit replaces a character by one that sorts later
or skips one; the opposite edits give the same pairs from the other word.

Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with ``A-Z`` in
lower case. Null and empty texts have none; ids and other columns are not
looked at. An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.words import byte_sums, mix, range_hash
from stratus.session import checkpoint_root

#: Words counted in a task before it passes them on.
COUNTED_WORDS = 200_000
#: Edges of one level are sent to all tasks up to this size, and shuffled beyond it.
BROADCAST_BYTES = 8 << 20
FORWARDS, BACKWARDS = ">", "<"
#: Asks for all edges of a node.
ANY = ""
_LETTERS = bytes(ord(chr(c).lower()) if c < 128 and chr(c).isalpha() else c if c >= 0xC0 else 32 for c in range(256))


def lowered_words(text: str) -> bytes:
    """The text in Latin-1, as long as before, with ``A-Z`` in lower case and spaces for all that is no letter."""
    return text.encode("latin-1", "replace").translate(_LETTERS)


def word_counts(docs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n``, how often it occurs, for words that are long and common enough."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            found = [(word.decode("latin-1"), n) for word, n in seen.items() if len(word) >= least_length]
            seen.clear()
            return pa.RecordBatch.from_pydict(
                {"word": pa.array([word for word, _ in found], pa.string()), "n": pa.array([n for _, n in found], pa.int64())}
            )

        for batch in batches:
            for text in batch["text"]:
                seen.update(lowered_words(text.as_py()).split())
                if len(seen) > COUNTED_WORDS:
                    yield rows()
        yield rows()

    partial = docs.where("text is not null").select("text").mapInArrow(counts, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def prefix_hashes(words: pd.Series) -> pd.Series:
    """For each word the hashes of its beginnings, from one character up to the whole word."""
    if words.empty:
        return pd.Series([], dtype=object)
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    lengths = words.str.len().to_numpy()
    ends = np.cumsum(lengths)
    hashes = mix(range_hash(byte_sums(codes), np.repeat(ends - lengths, lengths), np.arange(1, len(codes) + 1)))
    return pd.Series(np.split(hashes.view(np.int64), ends[:-1]), dtype=object)


def trie_edges(words: DataFrame) -> DataFrame:
    """``level``, ``node`` (the beginning that leads to it), ``label`` and ``ends``, whether a word ends with the edge.

    Beginnings after which only one character can follow are no nodes, so
    long words have few. Beginnings are compared by a hash; two that share
    one by chance only add a node where none is needed.
    """

    @F.pandas_udf("array<long>")
    def prefixes(words: pd.Series) -> pd.Series:
        return prefix_hashes(words)

    beginnings = words.select("word", F.posexplode(prefixes("word")).alias("at", "prefix"))
    beginnings = beginnings.select("word", "prefix", (F.col("at") + 1).alias("depth"))
    # The code of the next character, 0 at the end: numbers are aggregated without sorting.
    following = F.ascii(F.substring("word", F.col("depth") + 1, F.lit(1)))
    nodes = beginnings.groupBy("prefix").agg(F.min(following).alias("first"), F.max(following).alias("last"))
    nodes = nodes.where((F.col("first") != F.col("last")) | (F.col("first") == 0))
    paths = beginnings.join(nodes, "prefix", "left_semi").groupBy("word").agg(F.sort_array(F.collect_set("depth")).alias("ends"))
    starts = F.concat(F.array(F.lit(0)), F.col("ends"))
    steps = paths.select("word", F.posexplode(F.arrays_zip(F.slice(starts, F.lit(1), F.size("ends")).alias("start"), "ends")).alias("level", "step"))
    start, end = F.col("step")["start"], F.col("step")["ends"]
    edges = steps.select(
        "level",
        F.substring("word", F.lit(1), start).alias("node"),
        F.substring("word", start + 1, end - start).alias("label"),
        (end == F.length("word")).alias("ends"),
    )
    return edges.groupBy("level", "node", "label").agg(F.max("ends").alias("ends"))


def _lookups() -> Column:
    """The edges a state asks for: by first character or, to replace that, any.

    Each lookup holds the position where the label must go on and the edits
    then made. Of equal characters in a row only the last is skipped.
    """
    here, following = (F.substring("word", F.col("position") + at, F.lit(1)) for at in (1, 2))
    may_edit = (F.col("edits") == 0) & (F.col("position") >= F.col("edit_from"))

    def lookup(wanted: Column, start: Column, edits: Column) -> Column:
        return F.struct(wanted.alias("wanted"), start.alias("start"), edits.alias("edits"))

    return F.array_compact(
        F.array(
            lookup(here, F.col("position"), F.col("edits")),
            F.when(may_edit & (here != following) & (following != ""), lookup(following, F.col("position") + 1, F.lit(1))),
            F.when(may_edit, lookup(F.lit(ANY), F.col("position"), F.lit(1))),
        )
    )


def _follow(states: DataFrame, edges: DataFrame) -> DataFrame:
    """The states one edge further down."""
    first = F.substring("label", F.lit(1), F.lit(1))
    edges = edges.select("node", "label", "ends", F.explode(F.array(first, F.lit(ANY))).alias("wanted"))
    asked = states.where(F.col("position") < F.length("word")).select("word", "edit_from", "node", F.explode(_lookups()).alias("lookup"))
    asked = asked.select("word", "edit_from", "node", "lookup.*")
    size = F.length("label")
    replaced = F.col("wanted") == ANY
    exact = F.substring("word", F.col("start") + 1, size) == F.col("label")
    other = (F.substring("word", F.col("start") + 1, F.lit(1)) < first) & (
        F.substring("word", F.col("start") + 2, size - 1) == F.substring("label", F.lit(2), size)
    )
    taken = asked.join(edges, ["node", "wanted"]).where(F.when(replaced, other).otherwise(exact))
    return taken.select(
        "word", "edit_from", (F.col("start") + size).alias("position"), F.concat("node", "label").alias("node"), "edits", "ends"
    )


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs ``word`` and ``near`` of different words that are one edit apart.

    The trie holds every word forwards and backwards. Edits are tried only in
    the second half of either, where few words still share a beginning.
    """
    checkpoint_root(words.sparkSession)
    half = F.floor(F.length("word") / 2).cast("int")
    forwards = F.struct(F.concat(F.lit(FORWARDS), "word").alias("word"), (half + 1).alias("edit_from"))
    backwards = F.struct(F.concat(F.lit(BACKWARDS), F.reverse("word")).alias("word"), (F.length("word") - half + 1).alias("edit_from"))
    starts = words.select(F.explode(F.array(forwards, backwards)).alias("start")).select("start.*")
    states = starts.select("*", F.lit(0).alias("position"), F.lit("").alias("node"), F.lit(0).alias("edits"), F.lit(False).alias("ends")).checkpoint()
    edges = trie_edges(starts).checkpoint()
    size = F.sum(F.octet_length("node") + F.octet_length("label") + 64)
    pairs = states.where("false").select("word", F.col("node").alias("near"))
    for level, level_bytes in sorted(edges.groupBy("level").agg(size).collect()):
        steps = edges.where(F.col("level") == level)
        states = _follow(states, F.broadcast(steps) if level_bytes <= BROADCAST_BYTES else steps).checkpoint()
        # One edit was made, or is when the last character is skipped.
        left = F.length("word") - F.col("position")
        found = states.where(F.col("ends") & (left == 1 - F.col("edits")))
        pairs = pairs.union(found.select("word", F.col("node").alias("near")))
    word, near = _unmarked("word"), _unmarked("near")
    both = F.array(*[F.struct(a.alias("word"), b.alias("near")) for a, b in ((word, near), (near, word))])
    return pairs.select(F.explode(both).alias("pair")).select("pair.*").distinct()


def _unmarked(name: str) -> Column:
    word = F.substring(name, F.lit(2), F.length(name))
    return F.when(F.substring(name, 1, 1) == FORWARDS, word).otherwise(F.reverse(word))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, reached by following ``form`` to its end; each round doubles the steps followed."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        followed = roots.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved"))
        followed = followed.checkpoint()
        roots = followed.select("word", "root")
        if followed.where("moved").isEmpty():
            return roots


def group_variants(counts: DataFrame, least_ratio: int = 5) -> DataFrame:
    """Every word of ``counts`` (``word``, ``n``) with its nearest common form.

    ``form`` is the most frequent word one edit away, the first in code-point
    order among equals, if it is at least ``least_ratio`` (above 1) times as
    frequent, and ``form_n`` its count. ``root`` is the last form reached from
    the word, or the word itself; ``n_near`` counts the words one edit away.
    """
    checkpoint_root(counts.sparkSession)
    words = counts.select("word", "n").checkpoint()
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    described = words.join(near.groupBy("word").agg(F.count("*").alias("n_near"), best), "word", "left")
    frequent = -F.col("best.order") >= F.col("n") * least_ratio
    described = described.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"),
        F.when(frequent, -F.col("best.order")).alias("form_n"),
    ).checkpoint()
    roots = last_forms(described.where("form is not null"))
    return described.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
