"""Key-based batch operators: deduplication, key matching, key statistics and unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from stratus.operators.ranking import Order, desc, top_per_group


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Order]) -> DataFrame:
    """One row per key, the first under ``order``, with all columns unchanged.

    Planned as a partially combined ``min(struct)`` aggregation, so repeated
    keys never need a sort of a whole group in one task.
    """
    carry = [c for c in df.columns if c not in keys]
    best = top_per_group(df, list(keys), order, carry)
    return best.select(*df.columns)


def deduplicate(batch: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """One row per key: the one with the highest ``version`` (the latest correction)."""
    return latest_per_key(batch, keys, [desc(version)])


def any_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One stored row per key, unchanged.

    When the rows of a key differ, the smallest of them as a whole row is
    kept, so the choice is the same on every run.
    """
    carry = [c for c in df.columns if c not in keys]
    out = df.groupBy(*keys).agg(F.min(F.struct(*[F.col(c) for c in carry])).alias("_row"))
    return out.select(*keys, "_row.*").select(*df.columns)


def key_flags(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, Column]:
    """Mark target rows whose value of each key column occurs among the batch's
    values of that column, each column tested on its own.

    Returns the target with helper columns and the condition that all of them
    hold. Each distinct value list is joined separately; a list is as long as
    the batch's distinct values of one column, so adaptive execution can
    broadcast it when it is small.
    """
    out = target
    flags = []
    for k in keys:
        flag = f"_in_{k}"
        values = batch.select(F.col(k).alias(f"_v_{k}")).distinct().withColumn(flag, F.lit(True))
        out = out.join(values, out[k] == values[f"_v_{k}"], "left").drop(f"_v_{k}")
        flags.append(F.coalesce(F.col(flag), F.lit(False)))
    cond = flags[0]
    for f in flags[1:]:
        cond = cond & f
    return out, cond


def delete_matching_per_column(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows removed by a delete that matches every key column separately.

    One semi-join per column, the last key column first: put the one there
    that leaves the fewest rows for the other joins.
    """
    out = target
    for k in reversed(keys):
        out = out.join(batch.select(k).distinct(), k, "left_semi")
    return out.select(*target.columns)


def keep_after_per_column_delete(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows that survive the per-column delete."""
    flagged, cond = key_flags(target, batch, keys)
    return flagged.where(~cond).select(*target.columns)


def collateral_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows the per-column delete removes although the batch holds no row for their key."""
    removed = delete_matching_per_column(target, batch, keys)
    batch_keys = batch.select(*keys).distinct()
    return removed.join(batch_keys, list(keys), "left_anti").select(*target.columns)


def distinct_keys(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct values of each key column on its own, as (key_column, value double)."""
    parts = [batch.select(F.lit(k).alias("key_column"), F.col(k).cast("double").alias("value")).distinct() for k in keys]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_distinct(df: DataFrame, columns: dict[str, Sequence[str]], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct values, one output column per entry.

    Each entry maps an output name to the columns whose combination is
    counted. Estimates are exact-count free: memory per task is fixed by
    ``rsd`` whatever the data size.
    """
    exprs = []
    for name, cols in columns.items():
        target = F.col(cols[0]) if len(cols) == 1 else F.struct(*[F.col(c) for c in cols])
        exprs.append(F.approx_count_distinct(target, rsd).cast("double").alias(name))
    return df.agg(*exprs)


def count_while_writing(batch: DataFrame, keys: Sequence[str], path: str, partition_by: Sequence[str] = ()) -> dict:
    """Write ``batch`` to ``path`` and count its rows and distinct keys during the write.

    A key's first row is marked by a window over the key, which also clusters
    the rows by key for the files; the counts are gathered by an
    ``Observation`` of that same write, so no second pass reads the batch.
    """
    from pyspark.sql import Window

    obs = Observation("batch_count")
    w = Window.partitionBy(*keys).orderBy(*[F.col(k) for k in keys])
    marked = batch.withColumn("_first", F.row_number().over(w) == 1)
    observed = marked.observe(
        obs, F.count(F.lit(1)).alias("batch_rows"), F.count_if(F.col("_first")).alias("distinct_keys")
    ).drop("_first")
    writer = observed.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    got = obs.get
    return {"batch_rows": int(got["batch_rows"]), "distinct_keys": int(got["distinct_keys"])}


def union_by_name(frames: Sequence[DataFrame], order: Sequence[str] | None = None) -> DataFrame:
    """Stack frames matching columns by name; a column missing from a frame is null there.

    ``order`` fixes the output column order; columns it does not name follow.
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    if order:
        rest = [c for c in out.columns if c not in order]
        out = out.select(*order, *rest)
    return out


def row_changes(before: DataFrame, after: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The rows to remove from ``before`` and to add to it so that it becomes ``after``, led by ``change``.

    Tables are compared as collections in which repeated rows count; nulls
    equal each other. A row that is surplus several times is listed as often.
    With ``by``, every combination of these columns is a comparison of its own.
    """
    rows = union_by_name([before.withColumn("_copies", F.lit(-1)), after.withColumn("_copies", F.lit(1))])
    columns = [name for name in rows.columns if name != "_copies"]
    surplus = rows.groupBy(*columns).agg(F.sum("_copies").alias("_copies")).where(F.col("_copies") != 0)
    change = F.when(F.col("_copies") < 0, "removed").otherwise("added").alias("change")
    listed = surplus.select("*", change, F.explode(F.array_repeat(F.lit(0), F.abs("_copies").cast("int"))))
    return listed.select(*by, "change", *[name for name in columns if name not in by])
