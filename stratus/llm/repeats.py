"""Remove passages that already occur earlier in the corpus.

A byte goes if a passage of a fixed length that covers it also starts
earlier: in a document with a smaller id, or further ahead in the same one.

1. Texts are cut into pieces by anchor, so that equal passages meet. A piece
   that equals an earlier one as a whole is a repeat; most are found before
   the shuffle, among the texts of one batch. The others are sorted by anchor
   and content over all tasks, so an anchor that many texts share, such as a
   common phrase, is not gathered in one.
2. Pieces that share an anchor but differ are cut again by longer anchors,
   which parts common phrases by what surrounds them. Of pieces with the same
   bytes the earliest stays; where it meets others that differ, they are
   compared by merging the Burrows-Wheeler transforms of shards.
3. The repeats of a document are joined to its text and cut out.

Null and empty texts have nothing to remove. Rows that share an id but not
the text are ordered by a hash of the text; rows that share both are one
document and keep the same bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.anchors import Pieces, cut_pieces
from stratus.llm.transforms import STEP, repeated_passages, transform
from stratus.llm.words import mix

PASSAGE_BYTES = 100
#: Pieces are compared once they hold this many bytes, in shards of at most ``SHARD_BYTES`` or one piece.
MERGED_BYTES = 1 << 21
SHARD_BYTES = 1 << 18
#: Length of the second anchors, as a share of the passage.
LONG_ANCHOR = 0.64
#: Stands for a missing id, so that such documents come first.
NO_ID = -(1 << 63)
SPREAD = 1_000_003
SMALL_ANCHORS = (1 << 24) - 1
KEY = ["doc_id", "text_key"]
PLACED = "doc_id long, text_key long, span long"


def pack(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Where the first and the last passage of a run start, as one number in the order of the first."""
    return first.astype(np.int64) << 32 | last


def unpack(span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return span >> 32, span & 0xFFFFFFFF


def known_repeats(pieces: Pieces, document: np.ndarray) -> np.ndarray:
    """Which pieces equal one that starts earlier, with the documents numbered in ``document`` by their order."""
    place = document << 32 | pieces.first
    order = np.lexsort((place, pieces.content))
    content, place = pieces.content[order], place[order]
    opens = np.flatnonzero(np.concatenate(([True], content[1:] != content[:-1])))[: len(content)]
    earliest = np.repeat(place[opens], np.diff(np.append(opens, len(content))))
    known = np.zeros(len(content), dtype=bool)
    known[order] = place != earliest
    return known


def cut_batch(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """The pieces of a batch of documents; neighbouring known repeats are one row without content.

    Those have one of many small numbers for an anchor, so that they spread.
    """
    found = [cut_pieces(content.as_py(), length) for content in batch.column("content")]
    rows = np.repeat(np.arange(len(found)), [len(pieces.first) for pieces in found])
    anchor, content, first, last = (np.concatenate([getattr(own, name) for own in found]) for name in Pieces.__annotations__)
    documents = batch.select(KEY)
    rank = documents.to_pandas().groupby(KEY).ngroup().to_numpy()
    known = known_repeats(Pieces(anchor, content, first, last), rank[rows])
    goes_on = known[1:] & known[:-1] & (rows[1:] == rows[:-1])
    opens, closes = np.append(True, ~goes_on)[: len(rows)], np.append(~goes_on, True)[: len(rows)]
    small = mix((content + rows * SPREAD + first).view(np.uint64)).view(np.int64) & SMALL_ANCHORS
    anchor = np.where(known, small, anchor)[opens]
    return pa.RecordBatch.from_arrays(
        [*documents.take(pa.array(rows[opens])).columns, pa.array(anchor)]
        + [pa.array(content[opens], mask=known[opens]), pa.array(pack(first[opens], last[closes]))],
        names=[*KEY, "anchor", "content", "span"],
    )


def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Tell repeats from pieces to compare, among pieces sorted by anchor, content and place, some ``known`` repeats.

    The earliest of equal pieces is compared if its anchor has other content
    too; the others are repeats. Where the rows begin and end, an anchor may
    go on in another task and counts as having other content.
    """
    head, met = None, True
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if head is None else pd.concat([head, batch], ignore_index=True)
        known, anchor, content = (rows[name].to_numpy() for name in ("known", "anchor", "content"))
        opens = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1]))))
        same = anchor[opens][1:] == anchor[opens][:-1]
        before, after = np.append(met, same), np.append(same, False)
        earliest = np.repeat(opens, np.diff(np.append(opens, len(rows))))
        place = rows[[*KEY, "span"]].to_numpy()
        repeat = known | (place != place[earliest]).any(axis=1)
        compared = np.zeros(len(rows), dtype=bool)
        compared[opens] = (before | after) & ~known[opens]
        head, met = rows.iloc[opens[-1:]], before[-1]
        repeat[opens[-1]] = compared[opens[-1]] = False
        yield rows.loc[repeat | compared, [*KEY, "span"]].assign(repeat=repeat[repeat | compared])
    if head is not None:
        yield head[[*KEY, "span"]].assign(repeat=head["known"])


def cut_again(pieces: pd.DataFrame, length: int) -> pd.DataFrame:
    """Cut the bytes in ``piece``, which start at ``first`` of their document, by longer anchors."""
    begins = np.cumsum([0, *map(len, pieces["piece"])])[:-1]
    joined = b"".join(pieces["piece"])
    found = cut_pieces(joined, length, int(length * LONG_ANCHOR), begins)
    owner = np.searchsorted(begins, found.first, side="right") - 1
    return pd.DataFrame(
        {name: pieces[name].to_numpy()[owner] for name in KEY}
        | {"anchor": found.anchor, "first": pieces["first"].to_numpy()[owner] + found.first - begins[owner]}
        | {"piece": [joined[first : last + length] for first, last in zip(found.first.tolist(), found.last.tolist())]}
    )


def later_passages(pieces: pd.DataFrame, length: int) -> pd.DataFrame:
    """Runs of passages in ``pieces`` that have an equal passage starting earlier.

    ``pieces`` has the document, ``anchor``, ``first`` (where the piece starts) and its bytes in ``piece``,
    and is in order of anchor and place. Pieces with the same bytes as an earlier one are repeats as a whole.
    """
    pieces = pieces.drop_duplicates(["anchor", *KEY, "first"])
    copied = pieces["piece"].duplicated()
    copies = pieces[copied]
    first = copies["first"].to_numpy()
    copies = copies[KEY].assign(span=pack(first, first + copies["piece"].map(len).to_numpy(np.int64) - length))
    return pd.concat([copies, merged_passages(pieces[~copied], length)])


def merged_passages(pieces: pd.DataFrame, length: int) -> pd.DataFrame:
    """The same for pieces that all differ, by merging transforms.

    Equal passages have equal anchors and never lie in one piece, so pieces alone with their anchor are left out.
    """
    pieces = pieces[pieces["anchor"].duplicated(keep=False)]
    if not len(pieces):
        return pd.DataFrame({name: np.zeros(0, np.int64) for name in [*KEY, "span"]})
    begins = np.concatenate(([0], np.cumsum(pieces["piece"].str.len().to_numpy() + 1)))
    text = np.frombuffer(b"".join(piece + b"\xff" for piece in pieces["piece"]), np.uint8)
    cuts = np.unique(begins[np.searchsorted(begins, np.arange(0, len(text), SHARD_BYTES))])
    shards = [transform(shard, length) for shard in np.split(text, cuts[(cuts > 0) & (cuts < len(text))])]
    starts, passage = repeated_passages(shards, length)
    owner = np.searchsorted(begins, starts, side="right") - 1
    document = pieces.groupby(KEY, sort=True).ngroup().to_numpy()
    at = pieces["first"].to_numpy()[owner] + starts - begins[owner]
    by_passage = np.lexsort((at, document[owner], passage))
    owner, at, passage = owner[by_passage], at[by_passage], passage[by_passage]
    opens = np.flatnonzero(np.concatenate(([True], passage[1:] != passage[:-1])))[: len(passage)]
    earliest = np.repeat(opens, np.diff(np.append(opens, len(passage))))
    later = (document[owner] != document[owner[earliest]]) | (at != at[earliest])
    owner, at = owner[later], at[later]
    in_order = np.lexsort((at, owner))
    owner, at = owner[in_order], at[in_order]
    goes_on = (owner[1:] == owner[:-1]) & (at[1:] == at[:-1] + 1)
    first, last = np.append(True, ~goes_on)[: len(at)], np.append(~goes_on, True)[: len(at)]
    return pieces.iloc[owner[first]][KEY].assign(span=pack(at[first], at[last]))


def compare(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Compare pieces that come sorted by anchor and place, some whole anchors at a time."""
    waiting, size, enough = [], 0, MERGED_BYTES
    for batch in batches:
        waiting.append(batch)
        size += int(batch["piece"].str.len().sum())
        if size >= enough:
            pieces = pd.concat(waiting)
            unfinished = pieces["anchor"] == pieces["anchor"].iloc[-1]
            if not unfinished.all():
                yield later_passages(pieces[~unfinished], length)
            waiting = [pieces[unfinished]]
            size = int(waiting[0]["piece"].str.len().sum())
            enough = max(MERGED_BYTES, 2 * size)
    if waiting:
        yield later_passages(pd.concat(waiting), length)


def cut_out(text: bytes, span: np.ndarray, length: int) -> tuple[int, int, bytes]:
    """Bytes removed, maximal removed stretches, and what remains without the passages of each run in ``span``."""
    first, last = unpack(span)
    change = np.zeros(len(text) + 1, dtype=np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, last + length, -1)
    gone = np.cumsum(change[:-1]) > 0
    stretches = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(len(gone) > 0 and gone[0])
    return int(gone.sum()), stretches, np.frombuffer(text, np.uint8)[~gone].tobytes()


def remove_repeats(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the remaining bytes in ``kept``, per document."""
    if length % STEP or length < 40:
        raise ValueError("the passage length must be even and at least 40 bytes")
    content = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), content.alias("content"))
    texts = texts.select("doc_id", F.xxhash64("content").alias("text_key"), "content")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (cut_batch(batch, length) for batch in batches if batch.num_rows)

    def cut_pieces_again(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (cut_again(batch, length) for batch in batches if len(batch))

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def remaining(contents: pd.Series, spans: pd.Series) -> pd.DataFrame:
        cut = [cut_out(text, span.astype(np.int64), length) for text, span in zip(contents, spans, strict=True)]
        return pd.DataFrame(cut, columns=["n_removed", "n_spans", "kept"])

    pieces = texts.mapInArrow(cut, "doc_id long, text_key long, anchor long, content long, span long")
    settled = (
        pieces.repartitionByRange("anchor", "content")
        .sortWithinPartitions("anchor", "content", *KEY, "span")
        .select(*KEY, "anchor", F.coalesce("content", F.lit(0)).alias("content"), "span", F.isnull("content").alias("known"))
        .mapInPandas(settle, f"{PLACED}, repeat boolean")
    )
    # Both joins below read the same shuffled texts and the same shuffled runs.
    runs = settled.groupBy(*KEY).agg(F.collect_list(F.struct("span", "repeat")).alias("runs"))
    repeats = F.transform(F.filter("runs", lambda run: run["repeat"]), lambda run: run["span"])
    open_runs = F.filter("runs", lambda run: ~run["repeat"])
    unsettled = texts.join(runs, KEY).select(*KEY, "content", F.explode(open_runs).alias("run"))
    unsettled = unsettled.select(*KEY, "content", F.expr("run.span >> 32").alias("first"), F.expr("run.span & 4294967295").alias("last"))
    bytes_of_piece = F.expr(f"substring(content, cast(first as int) + 1, cast(last - first as int) + {length})")
    later = (
        unsettled.select(*KEY, "first", bytes_of_piece.alias("piece"))
        .mapInPandas(cut_pieces_again, "doc_id long, text_key long, anchor long, first long, piece binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor", *KEY, "first")
        .mapInPandas(lambda batches: compare(batches, length), PLACED)
        .groupBy(*KEY)
        .agg(F.collect_list("span").alias("later"))
    )
    none = F.array().cast("array<long>")
    joined = texts.join(runs, KEY, "left").join(later, KEY, "left")
    return joined.select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"),
        F.octet_length("content").cast("long").alias("n_bytes"),
        remaining("content", F.concat(F.coalesce(repeats, none), F.coalesce("later", none))).alias("cut"),
    ).select("doc_id", "n_bytes", "cut.*")
