"""Lines that many documents repeat, such as licences, menus and footers.

Lines are compared by a normalised form: without white space at both ends,
``A-Z`` in lower case. A line is common when its form has at least
``least_length`` characters and at least ``least_documents`` documents hold it.
Common lines go from every document but the one with the largest ``doc_id``
that holds them. What stays is joined again in its old order.

Only a 128-bit hash, the id and the position of each line are shuffled to find
the common ones; the text of a document moves once, to meet the positions it
loses. A line that a third of all documents share is counted and matched in
many tasks.

Null and empty texts are one empty line. Rows with equal ids count as one
document, as do all rows without an id, which come before every id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_lines(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def long_lines(docs: DataFrame, least_length: int) -> DataFrame:
    """Place and hash of every line that is long enough to count."""
    lines = docs.select("doc_id", "version", F.posexplode(split_lines(F.col("text"))).alias("position", "line"))
    lines = lines.withColumn("line", F.trim("line", F.lit(WHITE_SPACE))).where(F.length("line") >= least_length)
    lines = lines.withColumn("line", F.translate("line", CAPITALS, CAPITALS.lower()))
    hashes = F.struct(F.xxhash64("line").alias("a"), F.xxhash64(F.lit("second"), "line").alias("b"))
    return lines.select("doc_id", "version", "position", hashes.alias("hash"))


def common_lines(lines: DataFrame, least_documents: int) -> DataFrame:
    """Hashes held by enough documents, with the document that keeps the line."""
    without_id = F.max(F.col("doc_id").isNull().cast("int"))
    found = lines.groupBy("hash").agg((F.count_distinct("doc_id") + without_id).alias("documents"), F.max("doc_id").alias("keeper"))
    return found.where(F.col("documents") >= least_documents).select("hash", "keeper")


def without_positions(lines: Column, dropped: Column) -> Column:
    """The lines joined again but for those at the ``dropped`` positions, in time linear in their number."""
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
    # The one-element array binds the lines to a name, so that they are split once and not for every position.
    return F.transform(F.array(lines), lambda all_lines: F.array_join(F.transform(kept, lambda at: all_lines[at]), "\n"))[0]


def drop_common_lines(docs: DataFrame, least_length: int = 20, least_documents: int = 3) -> DataFrame:
    """``docs`` with common lines cut out of ``text``, and the struct ``lines`` with their numbers.

    ``lines`` holds ``before``, the lines of the old text, and ``dropped``; it
    replaces a column of that name. A document that loses all lines keeps an
    empty text, and a null text becomes an empty one.
    """
    # Rows with the same id are told apart by their text.
    version = F.xxhash64("text")
    lines = long_lines(docs.select("doc_id", "text", version.alias("version")), least_length)
    lost = lines.join(common_lines(lines, least_documents), "hash").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    lost = lost.groupBy(F.col("doc_id").alias("id"), F.col("version").alias("text_version")).agg(F.collect_set("position").alias("positions"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_id"), version.alias("row_version"))
    matched = rows.join(lost, F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_version") == F.col("text_version")), "left")
    text = F.col("row.text")
    positions = F.coalesce("positions", F.array().cast("array<int>"))
    cut = F.when(F.col("positions").isNull(), F.coalesce(text, F.lit(""))).otherwise(without_positions(split_lines(text), F.col("positions")))
    counts = F.struct(F.size(split_lines(text)).cast("long").alias("before"), F.size(positions).cast("long").alias("dropped"))
    columns = {name: F.col("row").getField(name) for name in docs.columns} | {"text": cut, "lines": counts}
    return matched.select(*[column.alias(name) for name, column in columns.items()])
