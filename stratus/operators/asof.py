"""As-of joins: the latest earlier row of another table for each row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stratus.operators.ranking import Order, top_per_group


def latest_before(rows: DataFrame, readings: DataFrame, by: Sequence[str], at: str, max_age: int, order: Sequence[Order]) -> DataFrame:
    """``rows`` with the struct ``reading``: the latest of ``readings`` at or before ``at`` that is not older than ``max_age``.

    Both tables have the columns ``by`` and the whole number ``at``. Of
    readings equal in all of them, the first under ``order`` counts. Rows
    without such a reading, or with a null key, get null.

    Time is cut into spans of ``max_age``, and each place and span is a group
    of its own, so a place that holds a third of all readings is spread over
    many tasks. A reading of the span before can only be the latest one there,
    so each group needs a single row of its neighbour.
    """
    span = F.floor(F.col(at) / max_age)
    complete = readings.dropna(subset=[*by, at])
    carry = [name for name in readings.columns if name not in (*by, at)]
    latest = top_per_group(complete, [*by, at], order, carry)
    latest = latest.select(*by, at, span.alias("span"), F.struct(at, *carry).alias("reading"))
    handed_on = latest.groupBy(*by, "span").agg(F.max(at).alias(at), F.max_by("reading", at).alias("reading"))
    known = latest.unionByName(handed_on.withColumn("span", F.col("span") + 1)).withColumn("row", F.lit(None))
    # Rows without a time match nothing; a hash keeps them from meeting in one group.
    asking = rows.select(*by, at, F.coalesce(span, F.xxhash64(*rows.columns)).alias("span"), F.struct("*").alias("row"))
    before = W.partitionBy(*by, "span").orderBy(at, F.col("row").isNotNull()).rowsBetween(W.unboundedPreceding, W.currentRow)
    found = known.unionByName(asking.withColumn("reading", F.lit(None))).withColumn("last", F.last("reading", ignorenulls=True).over(before))
    usable = F.col(at) - F.col("last").getField(at) <= max_age
    return found.where("row is not null").select("row.*", F.when(usable, F.col("last")).alias("reading"))
