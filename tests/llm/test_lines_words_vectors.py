"""Common lines, spelling variants and whitening on small made-up rows, against plain restatements."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.llm import line_dedup, spelling, whitening

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LICENCE = "All rights reserved by the authors."

#: Made-up documents whose lines repeat in several forms; ids and rows repeat too.
LINES = [
    (1, f"one\n{LICENCE}\nend"),
    (2, f"  {LICENCE.upper()}\t\n\n"),
    (3, LICENCE),
    (4, f"{LICENCE}\n{LICENCE}\nlast \n"),
    (5, None),
    (6, ""),
    (7, "short line\nTwice in the same text only\nTwice in the same text only"),
    (8, "short line\nÀ line with accents, shared by three"),
    (9, "short line\nÀ line with accents, shared by three\r\n"),
    (10, "short line\nà line with accents, shared by three\nÀ LINE with accents, shared by three"),
    (10, f"another text of the same id\n{LICENCE}"),
    (10, f"another text of the same id\n{LICENCE}"),
    (None, f"no id\n{LICENCE}"),
    (None, f"no id either\n{LICENCE}\nmore"),
    (11, "\n".join(f"line number {i} of a very long text" for i in range(3000))),
    (12, "\n".join(f"line number {i} of a very long text" for i in range(2000))),
    (13, "\n".join(f"line number {i} of a very long text" for i in range(1000))),
]


def line_key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWER)


def plain_line_dedup(rows):
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(line_key(line)) >= 20:
                holders[line_key(line)].add(doc_id)
    keepers = {key: max(i for i in ids if i is not None) for key, ids in holders.items() if len(ids) >= 3}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if keepers.get(line_key(line), doc_id) == doc_id]
        yield doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)


def test_common_lines_go_from_all_documents_but_the_last(spark):
    docs = spark.createDataFrame(LINES, "doc_id long, text string").withColumns({"hash": F.lit("x"), "row": F.lit(1), "lines": F.lit(2)})
    cut = line_dedup.drop_common_lines(docs)
    assert cut.columns == docs.columns
    got = Counter(tuple(row) for row in cut.select("doc_id", "text", "lines.before", "lines.dropped", "hash").collect())
    assert got == Counter((*row, "x") for row in plain_line_dedup(LINES))
    assert line_dedup.drop_common_lines(docs.where("false")).count() == 0


def edits_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(counts):
    near = {word: [other for other in counts if edits_one(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        yield word, form[word], root, counts[word], len(near[word]), counts.get(form[word])


def test_variants_equal_a_comparison_of_all_words(spark):
    """Made-up words over few letters have many neighbours; long ones share nearly all of their letters."""
    chance = random.Random(3)
    words = {"".join(chance.choice("aabé") for _ in range(chance.randint(1, 6))) for _ in range(150)}
    long_word = "".join(chance.choice("xyz") for _ in range(400))
    words |= {long_word, long_word[:200] + long_word[201:], long_word[:-1] + "w", "q" * 30, "q" * 31, "中文字", "中文"}
    counts = {word: 5 ** chance.randint(0, 5) for word in sorted(words)}
    counts |= {"chain": 1, "chains": 5, "chainso": 25, "chainsof": 125, "chainsofx": 625}
    table = spark.createDataFrame(list(counts.items()), "word string, n long").withColumn("root", F.lit("x"))
    got = spelling.group_variants(table).collect()
    assert len(got) == len(counts) and {tuple(row) for row in got} == set(plain_variants(counts))
    assert spelling.group_variants(table.where("false")).count() == 0


def test_words_are_counted_over_all_texts(spark):
    texts = ["Straße,straße STRASSE", None, "", "x1straße\x00中straße×÷ÀB àb", "aB " * 9000, "e\u0301cole"]
    docs = spark.createDataFrame([(text,) for text in texts], "text string").withColumn("n", F.lit(1))
    got = {tuple(row) for row in spelling.word_counts(docs, least_length=2, least_count=1).collect()}
    assert got == {("straße", 3), ("strasse", 1), ("straße×÷Àb", 1), ("àb", 1), ("ab", 9000), ("cole", 1)}


def odd_vectors():
    """Made-up vectors: repeated, nearly equal, and unusable ones."""
    draw = np.random.default_rng(5)
    usable = (draw.standard_normal((3000, 6)) * [1, 2, 3, 4, 5, 0]).astype(np.float32).tolist()
    rows = [*usable, *[usable[0]] * 500, [entry + 1e-5 for entry in usable[1]]]
    return rows, [None, [], [1.0], [None, 1.0, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [math.inf] * 6]


def test_whitening_equals_a_local_decomposition(spark):
    usable, unusable = odd_vectors()
    frame = spark.createDataFrame(list(enumerate(usable + unusable)), "id long, embedding array<float>").withColumn("hash", F.lit("x"))
    got = whitening.whiten(frame).select("id", "hash", "whitening.*").orderBy("id", "component").toPandas()
    x = np.floor(np.array(usable, dtype=np.float32).astype(np.float64) * 256).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    want = (x - sums / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert got.id.tolist() == np.repeat(np.arange(len(usable)), 4).tolist() and set(got.vectors) == {n}
    assert np.allclose(np.abs(got.whitened.to_numpy(dtype=float).reshape(-1, 4)), np.abs(want), atol=1e-9)
    assert [int(value) for value in got.deviation[::4]] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose(got.explained[:4].to_numpy(dtype=float), values[::-1][:4] / values.sum()) and got.identity_error.max() < 1e-9


@pytest.mark.parametrize("vectors, components", [([], 0), ([[1.0, 2.0]] * 3, 6), ([[1.0, 2.0], [2.0, 4.0], None], 4)])
def test_whitening_without_enough_variance(spark, vectors, components):
    frame = spark.createDataFrame([(i, vector) for i, vector in enumerate(vectors)], "id long, embedding array<double>")
    rows = whitening.whiten(frame).select("whitening.*").collect()
    assert len(rows) == components
    assert all(row.whitened is None for row in rows if row.component == 2 or vectors[0] == vectors[1])
