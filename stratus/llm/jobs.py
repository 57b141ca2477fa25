"""Ready-made corpus jobs over a folder of tables, with production settings.

Each takes a session and the folder, and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import bpe, exact_dedup, line_dedup, mixing, pii, quality, repeats, simhash, token_counts, url_filter, whitening
from stratus.session import checkpoint_root
from stratus.sources.tables import read_table

QUALITY_THRESHOLD = 0.3
CONTEXT_TOKENS = 1024
URL_RULES = [
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
]


def tokenizer_file(name: str) -> str:
    """A file in the folder of public tokenizers that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def limit_batches(spark: SparkSession) -> None:
    """Hand at most 2,000 rows at a time to Python, as whole texts can be long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2000)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both."""
    limit_batches(spark)
    vocabulary = bpe.Vocabulary.load(tokenizer_file("byte_bpe_50k.tiktoken"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, vocabulary).select("doc_id", "token_ids")
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        F.expr("cast(length(token_ids) / 4 as long)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate personal data in every text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs, into="found").select("doc_id", "found")
    base_kinds = len(pii.BASE_KINDS)
    counts = [pii.count_spans("found", kind.name).alias(f"n_{kind.name}") for kind in pii.BASE_KINDS]
    base = pii.span_list(F.filter("found", lambda span: span["order"] < base_kinds))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), pii.span_list(F.col("found")).alias("spans"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL by rule or, without one, by the trained model."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = url_filter.train_url_model(url_filter.example_urls(spark))
    return url_filter.judge_urls(pages, URL_RULES, model, "page_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut out of every text the passages of 100 bytes that occur earlier."""
    cut = repeats.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs).select("doc_id", "mix.*")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of its group of identical texts."""
    return exact_dedup.copy_groups(read_table(spark, data_dir, "documents"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every text, and whether they exceed a context of 1,024."""
    limit_batches(spark)
    merges = token_counts.MergeList.load(tokenizer_file("byte_bpe_50k.json"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, merges).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near-identical texts."""
    checkpoint_root(spark)
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_length=3, max_bits=3)
    return groups.select("doc_id", simhash.fingerprint_hex().alias("fingerprint"), "component_id")


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for testing: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text; labels of held-out documents are not used."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels)).select("doc_id", "score")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    )


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut out of every text the lines that three or more documents share."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_common_lines(docs).select(
        "doc_id", F.col("lines.before").alias("n_lines"), F.col("lines.dropped").alias("n_dropped"), F.sha2("text", 256).alias("kept_sha256")
    )


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four strongest whitened components of every embedding."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return whitening.whiten(rows).select(
        "vec_id",
        "whitening.component",
        F.col("whitening.vectors").alias("n"),
        F.col("whitening.deviation").cast("long").alias("deviation"),
        "whitening.whitened",
        "whitening.explained",
        "whitening.identity_error",
    )
