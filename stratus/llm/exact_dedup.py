"""Exact duplicate texts, found without gathering a group of copies in one task.

Copies are combined in three steps: within each task, among the tasks that
share a salt, and over all salts. Every step groups by the digest and the
full text, so only identical texts meet. A text copied a million times sends
one row per task.

Null counts as the empty text. Of equal texts the row with the largest
``doc_id`` stays; null ids come last. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

SALTS = 16


def text_digest(text: str = "text") -> Column:
    """SHA-256 of the text's UTF-8 bytes as lowercase hex."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def _combined(docs: DataFrame, winner: Column, best: Callable[[str], Column]) -> DataFrame:
    """One row per distinct text: ``digest``, ``content``, ``copies`` and the ``best`` of ``winner``."""
    rows = docs.select(
        text_digest().alias("digest"),
        F.coalesce("text", F.lit("")).alias("content"),
        (F.spark_partition_id() % SALTS).alias("salt"),
        winner.alias("winner"),
    )
    salted = rows.groupBy("digest", "content", "salt").agg(
        best("winner").alias("winner"), F.count(F.lit(1)).alias("copies")
    )
    return salted.groupBy("digest", "content").agg(best("winner").alias("winner"), F.sum("copies").alias("copies"))


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per document with the row that stays of its group of copies.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256``. Of rows that repeat both id and text, one is kept.
    """
    groups = _combined(docs, F.col("doc_id"), F.max).select(
        F.col("digest").alias("text_sha256"), F.col("winner").alias("keep_id"), F.col("copies").alias("group_size")
    )
    members = docs.select("doc_id", text_digest().alias("text_sha256")).join(groups, "text_sha256")
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    # Repeated ids are told apart after a shuffle by id, so that the join above can still split a hot digest.
    repeat = F.row_number().over(W.partitionBy("doc_id", "text_sha256").orderBy("keep_id"))
    return members.repartition("doc_id").select(
        "doc_id", "keep_id", "group_size", (stays & (repeat == 1)).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one per distinct text, with all their columns."""
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    row = F.struct("doc_id", F.col("text").isNotNull().alias("has_text"), F.struct(F.lit(0), *others).alias("others"))
    kept = _combined(docs, row, lambda rows: F.max_by(rows, F.struct(F.col(rows)["doc_id"])))
    columns = {name: F.col("winner.others").getField(name) for name in others} | {
        "doc_id": F.col("winner.doc_id"),
        "text": F.when(F.col("winner.has_text"), F.col("content")),
    }
    return kept.select(*[columns[name].alias(name) for name in docs.columns])
