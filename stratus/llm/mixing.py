"""Mix sources to target weights in whole blocks of words.

The sizes of all texts are summed by source and shard. Sainte-Laguë
apportionment gives each source, then each of its shards, a whole number of
equal blocks. Within a shard the documents lie in a seeded order on a ring,
and the shard's blocks are taken from a seeded place on. A source that is to
give more than it has goes round again, twice at most.

Words are runs of anything but ASCII white space. Null texts have none. Rows
that repeat an id lie next to each other and are taken like any other.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_WORDS = 32
SHARDS = 256
MOST_REPEATS = 2


def apportion(weights: list[float], seats: int, limits: list[int]) -> list[int]:
    """Give out ``seats`` one by one to the highest quotient ``weight / (2 * given + 1)``.

    Nobody gets more than its limit. A common divisor finds all but the last
    few seats at once.
    """
    weight, limit = np.asarray(weights, dtype=float), np.asarray(limits, dtype=np.int64)
    limit = np.where(weight > 0, limit, 0)
    seats = min(seats, int(limit.sum()))
    if seats <= 0:
        return [0] * len(weights)
    given = lambda divisor: np.minimum(limit, np.floor(weight / divisor + 0.5)).astype(np.int64)
    low, high = weight[weight > 0].min() / (2.0 * seats + 2), 2 * weight.max() + 1
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if given(middle).sum() > seats else (low, middle)
    quotas = given(high)
    waiting = [(-weight[i] / (2 * quotas[i] + 1), i) for i in np.flatnonzero(quotas < limit)]
    heapq.heapify(waiting)
    for _ in range(seats - int(quotas.sum())):
        _, i = heapq.heappop(waiting)
        quotas[i] += 1
        if quotas[i] < limit[i]:
            heapq.heappush(waiting, (-weight[i] / (2 * quotas[i] + 1), i))
    return quotas.tolist()


def source_targets(sizes: list[int], weights: list[float], total: float) -> list[float]:
    """Share ``total`` by weight; what a source has over twice its size goes to the others."""
    targets, open_sources = [0.0] * len(sizes), set(range(len(sizes)))
    while open_sources:
        share = total / sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if weights[i] * share > MOST_REPEATS * sizes[i]}
        for i in full or open_sources:
            targets[i] = float(MOST_REPEATS * sizes[i]) if full else weights[i] * share
            total -= targets[i]
        open_sources -= full or open_sources
    return targets


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, seed: int = 1) -> DataFrame:
    """``docs`` with a struct ``mix`` of ``size``, ``source_size``, ``target`` and ``taken``.

    Sources in code point order, null last, take ``weights`` in turn. Together
    they aim at ``share`` times the words of all documents. One row per source
    and shard comes to the driver; the number of sources is taken to be small.
    """
    own = {name: f"column_{i}" for i, name in enumerate(docs.columns) if name != "mix"}
    sized = docs.select(
        F.col("source").alias("source"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SHARDS)).cast("int").alias("shard"),
        F.xxhash64(F.lit(seed), "doc_id").alias("place"),
        F.col("doc_id").alias("id"),
        *[docs[name].alias(held) for name, held in own.items()],
    )
    shards = defaultdict(dict)
    for source, shard, words in sized.groupBy("source", "shard").agg(F.sum("size")).collect():
        shards[source][shard] = words
    sources = sorted(shards, key=lambda source: (source is None, source or ""))
    sizes = [sum(shards[source].values()) for source in sources]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sources))], share * sum(sizes))
    blocks = lambda words: -(-MOST_REPEATS * words // BLOCK_WORDS)
    quotas = apportion(targets, round(sum(targets) / BLOCK_WORDS), [blocks(size) for size in sizes])
    rows = []
    for source, size, target, quota in zip(sources, sizes, targets, quotas, strict=True):
        numbers, words = zip(*sorted(shards[source].items()), strict=True)
        given = apportion(list(words), quota, [blocks(count) for count in words])
        rows += [
            (source, number, count, size, target, min(taken * BLOCK_WORDS, MOST_REPEATS * count))
            for number, count, taken in zip(numbers, words, given, strict=True)
        ]
    plan = docs.sparkSession.createDataFrame(
        rows, "of string, number int, ring long, source_size long, target double, quota long"
    )
    planned = sized.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("number")))
    order = W.partitionBy("source", "shard").orderBy("place", "id", "size").rowsBetween(W.unboundedPreceding, -1)
    start = F.coalesce(F.sum("size").over(order), F.lit(0))
    blocks_in_ring = F.greatest(F.ceil(F.col("ring") / BLOCK_WORDS), F.lit(1))
    first = F.pmod(F.xxhash64("of", "number", F.lit(seed)), blocks_in_ring) * BLOCK_WORDS
    rounds = F.when(F.col("ring") > 0, F.expr("quota div ring")).otherwise(0)
    placed = planned.withColumns({"start": start, "first": first, "rounds": rounds})
    placed = placed.withColumn("last", F.col("first") + F.col("quota") - F.col("rounds") * F.col("ring"))

    def overlap(shift: object) -> object:
        low = F.greatest(F.col("start"), F.col("first") - shift)
        return F.greatest(F.least(F.col("start") + F.col("size"), F.col("last") - shift) - low, F.lit(0))

    taken = F.col("rounds") * F.col("size") + overlap(F.lit(0)) + overlap(F.col("ring"))
    mix = F.struct("size", "source_size", "target", taken.alias("taken")).alias("mix")
    return placed.select(*[F.col(held).alias(name) for name, held in own.items()], mix)


def whole_copies(documents: list[tuple[int, int, float]]) -> list[int]:
    """How often to take each document of ``(size, taken, chance)`` as a whole, so that all give the words taken.

    A share is rounded up with its fraction as the probability, ``chance``
    being uniform in [0, 1). What rounding adds or leaves out is carried to the
    next document, so the sum is never off by more than the largest size.
    """
    copies, owed = [], 0
    for size, taken, chance in documents:
        owed += taken % size
        up = owed > chance * size
        copies.append(taken // size + up)
        owed -= up * size
    return copies


def repeat_documents(docs: DataFrame, seed: int = 1, **settings: object) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, in whole copies.

    Only the documents at the two ends of what a shard gives are taken in
    part. They come to the driver, two at most per source and shard, and are
    rounded source by source, the longest first, so that shorter ones make up
    for them. Columns are those of ``docs``.
    """
    mixed = mix_sources(docs, seed=seed, **settings)
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed), F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    part = mixed.select("source", "doc_id", "mix.size", "mix.taken", chance.alias("chance"))
    ends = Counter(part.where("taken % greatest(size, 1) <> 0").collect())
    by_source = defaultdict(list)
    for end in sorted(ends, key=lambda end: (-end.size, end.chance, end.taken)):
        by_source[end.source].append(end)
    rows = []
    for own in by_source.values():
        copies = whole_copies([(ends[end] * end.size, ends[end] * end.taken, end.chance) for end in own])
        rows += [(end.source, end.doc_id, end.size, end.taken, times) for end, times in zip(own, copies, strict=True)]
    schema = T.StructType([*part.drop("chance").schema, T.StructField("times", T.LongType())])
    rounded = F.broadcast(docs.sparkSession.createDataFrame(rows, schema).alias("rounded"))
    keys = {"source": "source", "doc_id": "doc_id", "mix.size": "size", "mix.taken": "taken"}
    same = [F.col(f"docs.{own}").eqNullSafe(F.col(f"rounded.{end}")) for own, end in keys.items()]
    times = F.coalesce("rounded.times", F.expr("docs.mix.taken div greatest(docs.mix.size, 1)")).cast("int")
    copies = F.explode(F.array_repeat(F.lit(0), times)).alias("copy_number")
    return mixed.alias("docs").join(rounded, same, "left").select("docs.*", copies).select(docs.columns)
