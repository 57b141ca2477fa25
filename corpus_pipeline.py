"""From raw documents to token ids, in five stages.

Texts of low quality go, then exact copies, then near copies; the rest is
mixed to the sources' target weights and encoded. Each stage writes its
result as Parquet, which the next one reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import bpe, exact_dedup, mixing, quality, simhash
from stratus.llm.jobs import QUALITY_THRESHOLD, limit_batches, tokenizer_file
from stratus.session import checkpoint_root, scratch_path
from stratus.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that score below the threshold, learning from the folder's ``labels``."""
    space = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    row = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"))
    return quality.score_quality(row, space).where(F.col("score") >= QUALITY_THRESHOLD).select("row.*")


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of identical texts."""
    return exact_dedup.drop_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of texts whose fingerprints are linked."""
    checkpoint_root(spark)
    return simhash.drop_near_duplicates(docs, shingle_length=3, max_bits=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mixing.repeat_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's ids as packed 32-bit integers in ``token_ids``, and their number."""
    limit_batches(spark)
    vocabulary = bpe.Vocabulary.load(tokenizer_file("byte_bpe_50k.tiktoken"))
    return bpe.encode(docs, vocabulary).withColumn("n_tokens", F.expr("cast(length(token_ids) / 4 as long)"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", keep_one_of_copies),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("mixing sources", mix_to_weights),
    ("BPE encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
