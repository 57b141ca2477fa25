"""Corpus operators on small made-up rows, against plain restatements of what they compute."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from stratus.llm import bpe, exact_dedup, fingerprints, mixing, pii, quality, repeats, simhash, token_counts, url_filter

PASSAGE = "the same long passage of words that several of these documents share with one another, word for word, again"

#: Made-up documents with missing, empty, repeated, odd and long texts.
TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog."),
    (2, None),
    (3, ""),
    (4, "The quick brown fox jumps over the lazy dog."),
    (5, f"first {PASSAGE} end"),
    (6, f"Another start; {PASSAGE}!"),
    (7, " \n\t  "),
    (8, "naïve 🙂🙂 café — 12345 it's  <|endoftext|> x\x00y 中文字"),
    (9, "word " * 5000),
    (10, "a" * 3000),
    (11, f"{PASSAGE} {PASSAGE}"),
    (11, f"{PASSAGE} {PASSAGE}"),
    (None, "a text without an id"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """The documents with extra columns whose names the operators use themselves."""
    frame = spark.createDataFrame(TEXTS, "doc_id long, text string")
    return frame.selectExpr(
        "*", "concat('s', doc_id % 3) as source", "'x' as digest", "'x' as winner", "'x' as fingerprint", "'x' as score", "map('k', 1) as size"
    )


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_equals_the_library_and_decodes_to_the_text(docs, empty):
    tiktoken = pytest.importorskip("tiktoken")
    vocabulary = bpe.Vocabulary.load(tokenizer("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    rows = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).select("text", "token_ids", "decoded").collect()
    assert len(rows) == len(TEXTS)
    for text, ids, decoded in rows:
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(decoded) == (text or "").encode()
    assert bpe.encode(empty, vocabulary).count() == 0


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = [str(number).encode() for number in range(5000)]
    index = bpe.PerfectHash(keys)
    assert sorted(map(index.slot, keys)) == list(range(5000))


def test_token_counts_equal_the_library(docs, empty):
    tokenizers = pytest.importorskip("tokenizers")
    path = tokenizer("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    merges = token_counts.MergeList.load(path)
    for text, number in token_counts.count_tokens(docs, merges).select("text", "n_tokens").collect():
        assert number == len(library.encode(text or "", add_special_tokens=False).ids)
    assert token_counts.count_tokens(empty, merges).count() == 0


def test_personal_data_spans(spark):
    # Invented addresses and numbers; the card and account numbers only satisfy their checksums.
    text = (
        "😀 mail a.b@c.example.org_d@e.example, host 10.0.0.256 or 010.1.2.3.4.5.6.7, card 4111 1111 1111 1111, "
        "card 4111 1111 1111 1112, call +1 (555) 010-9999, account GB82 WEST 1234 5698 7654 32, ssn 123-45-6789, id 123-45-6789"
    )
    rows = [(1, text), (2, None), (3, ""), (4, "9" * 50_000), (5, "1.2.3.4 " * 500)]
    found = {
        row["doc_id"]: row["pii"] for row in pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    }
    texts = {kind: [text[span["start"] : span["end"]] for span in found[1] if span["kind"] == kind] for kind in ("email", "ip", "card", "phone", "iban")}
    assert texts == {
        "email": ["a.b@c.example.org", "_d@e.example"],
        "ip": ["010.1.2.3", "4.5.6.7"],
        "card": ["4111 1111 1111 1111"],
        "phone": ["+1 (555) 010-9999"],
        "iban": ["GB82 WEST 1234 5698 7654 32"],
    }
    assert [text[: span["start"]][-4:] for span in found[1] if span["kind"] == "ssn"][0] == "ssn "
    assert found[2] == found[3] == found[4] == []
    assert [(span["start"], span["end"]) for span in found[5]] == [(8 * i, 8 * i + 7) for i in range(500)]


def test_urls_follow_the_longest_rule_and_else_the_model(spark):
    rules = [url_filter.Rule("org", "/", "allow"), url_filter.Rule("site.org", "/x/", "block")]
    urls = {
        "https://A.Site.org/x/1?q": ("a.site.org", "/x/1", "site.org/x/", "block"),
        "https://site.org/y#f": ("site.org", "/y", "org/", "allow"),
        "https://notsite.org/x/": ("notsite.org", "/x/", "org/", "allow"),
        "https://site.org": ("site.org", "", None, None),
        "no address": ("", "", None, None),
        None: ("", "", None, None),
        "http://cheap-casino-pills.example/": ("cheap-casino-pills.example", "/", None, "block"),
        "http://www.town-library.example/en/5": ("www.town-library.example", "/en/5", None, "allow"),
    }
    pages = spark.createDataFrame([(url, url) for url in urls], "page string, url string")
    model = url_filter.train_url_model(url_filter.example_urls(spark))
    for row in url_filter.judge_urls(pages, rules, model, "page").collect():
        host, path, rule, verdict = urls[row["page"]]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdict or verdict is None and row["verdict"] in ("allow", "block")


def test_exact_copies_keep_the_largest_id(docs, empty):
    groups = {}
    for number, text in TEXTS:
        groups.setdefault(text or "", []).append(number)
    rows = exact_dedup.copy_groups(docs).collect()
    assert Counter((row["doc_id"], row["keep_id"], row["group_size"], row["text_sha256"]) for row in rows) == Counter(
        (number, max((n for n in members if n is not None), default=None), len(members), hashlib.sha256(text.encode()).hexdigest())
        for text, members in groups.items()
        for number in members
    )
    assert sum(row["kept"] for row in rows) == len(groups)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(row["text"] or "" for row in kept.collect()) == sorted(groups)
    assert exact_dedup.copy_groups(empty).count() == exact_dedup.drop_copies(empty).count() == 0


def test_repeated_passages_equal_brute_force(docs, empty):
    seen, expected = {}, Counter()
    for number, text in sorted({(n if n is not None else -1, t or "") for n, t in TEXTS}):
        content = text.encode()
        gone = bytearray(len(content))
        for at in range(len(content) - 99):
            if seen.setdefault(content[at : at + 100], (number, at)) != (number, at):
                gone[at : at + 100] = b"\1" * 100
        stretches = len(re.findall(b"\1+", bytes(gone)))
        kept = bytes(byte for byte, cut in zip(content, gone) if not cut)
        expected[(None if number < 0 else number, len(content), sum(gone), stretches, kept)] += 1 + (number == 11)
    found = Counter(tuple(map(lambda x: bytes(x) if isinstance(x, bytearray) else x, row)) for row in repeats.remove_repeats(docs).collect())
    assert found == expected
    assert repeats.remove_repeats(empty).count() == 0


def test_fingerprints_estimate_common_runs(spark):
    words = [f"w{i}" for i in range(600)]
    rows = [(" ".join(words), " ".join(words[:450] + [f"v{i}" for i in range(150)])), (None, ""), ("", "one"), ("one", "one")]
    marked = spark.createDataFrame(rows, "a string, b string").select(
        fingerprints.fingerprint("a").alias("a"), fingerprints.fingerprint("b").alias("b")
    )
    likeness = [row[0] for row in marked.select(fingerprints.likeness("a", "b")).collect()]
    assert likeness[0] == pytest.approx(446 / 746, abs=0.12)
    assert likeness[1:] == [1.0, 0.0, 1.0]


def test_apportionment_gives_seats_to_the_highest_quotients():
    weights, limits = [53.0, 24.0, 23.0, 0.0], [100, 100, 2, 9]
    expected = [0, 0, 0, 0]
    for _ in range(11):
        best = max((i for i in range(4) if expected[i] < limits[i]), key=lambda i: weights[i] / (2 * expected[i] + 1))
        expected[best] += 1
    assert mixing.apportion(weights, 11, limits) == expected


def test_mix_meets_targets_and_repeats(spark, docs, empty):
    rows = [(i, "w " * (1 + i % 700), "a" if i % 3 else None) for i in range(3000)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(corpus).select("doc_id", "source", "mix.*")
    assert mixed.where("taken > 2 * size or taken < 0").count() == 0
    for row in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert row["taken"] == pytest.approx(row["target"], rel=0.02)
    assert sorted(mixed.collect(), key=str) == sorted(mixing.mix_sources(corpus).select("doc_id", "source", "mix.*").collect(), key=str)
    assert mixing.mix_sources(docs).count() == len(TEXTS)
    assert mixing.repeat_documents(docs).columns == docs.columns
    assert mixing.mix_sources(empty).count() == 0


def test_whole_copies_give_the_words_of_the_mix(spark):
    """Few documents in each shard, and in one source some that are far longer than the others."""
    size = lambda i: 4000 if i % 100 == 7 else 20 + i % 50
    rows = [(i, "w " * size(i), "abc"[i % 3] if i % 100 != 7 else "a") for i in range(1500)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, source string")
    wanted = mixing.mix_sources(corpus).groupBy("source").agg(F.first("mix.target")).collect()
    given, copies = Counter(), Counter()
    for row in mixing.repeat_documents(corpus).select("doc_id", "source").collect():
        given[row.source] += size(row.doc_id)
        copies[row.doc_id] += 1
    assert max(copies.values()) <= mixing.MOST_REPEATS
    for source, target in wanted:
        assert given[source] == pytest.approx(target, rel=0.02)


def test_rounding_to_copies_is_fair_to_long_documents():
    documents = lambda draw: [(9000, 3600, draw / 100), *[(10 + i, 5, i * 0.37 % 1) for i in range(50)]]
    assert sum(mixing.whole_copies(documents(draw))[0] for draw in range(100)) == 40


def test_near_duplicates_equal_brute_force(spark, empty):
    base = [f"word{i}" for i in range(400)]
    rows = [(i, " ".join(base[: 400 - i % 7] + [f"tail{i}"])) for i in range(60)] + [(70, None), (71, ""), (72, "one two")]

    def plain(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").lower().encode())
        runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
        return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))

    marks = {number: plain(text) for number, text in rows}
    component = {number: number for number in marks}
    for _ in marks:
        for a in marks:
            component[a] = min(component[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 3)
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    found = simhash.near_duplicate_groups(corpus).collect()
    assert {row["doc_id"]: (row["fingerprint"] % (1 << 64), row["component_id"]) for row in found} == {
        number: (marks[number], component[number]) for number in marks
    }
    assert {row["doc_id"] for row in simhash.drop_near_duplicates(corpus).collect()} == set(component.values())
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_quality_is_learnt_from_other_texts(spark, docs, empty):
    rows = [(i, " ".join(f"{w}{'' if i % 2 else '###'}" for w in ("some", "plain", "words", f"n{i}", f"m{i % 17}") * 9)) for i in range(400)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    labels = corpus.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    space = quality.fit_quality(corpus, labels)
    scored = quality.score_quality(corpus.where("doc_id >= 200"), space).collect()
    assert all((row["score"] > 0.5) == bool(row["doc_id"] % 2) for row in scored)
    assert all(0 <= row["score"] <= 1 for row in quality.score_quality(docs, space).collect())
    assert quality.score_quality(empty, space).count() == 0
    assert {row["score"] for row in quality.score_quality(docs, quality.fit_quality(docs, labels.where("false"))).collect()} == {0.5}
