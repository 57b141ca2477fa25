"""Top-1-per-group and in-group ranking.

``top_per_group`` is the workhorse of the reports. It is a hash aggregation of
``min(struct(sort keys..., payload...))``: each task keeps only its current
winner per group before the shuffle (partial aggregation), so a group holding
a third of all rows costs one small partial row per task instead of a sort of
all its rows in one task, which a ``row_number`` window would need.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType, NumericType, TimestampNTZType, TimestampType

from stratus.session import scratch_path


@dataclass(frozen=True)
class Order:
    """One sort term: a column name, its direction and where nulls go."""

    column: str
    descending: bool = False
    nulls_last: bool = True

    def spark_order(self) -> Column:
        c = F.col(self.column)
        if self.descending:
            return c.desc_nulls_last() if self.nulls_last else c.desc_nulls_first()
        return c.asc_nulls_last() if self.nulls_last else c.asc_nulls_first()


def asc(column: str, nulls_last: bool = False) -> Order:
    return Order(column, descending=False, nulls_last=nulls_last)


def desc(column: str, nulls_last: bool = True) -> Order:
    return Order(column, descending=True, nulls_last=nulls_last)


def _sort_fields(df: DataFrame, order: Sequence[Order]) -> list[Column]:
    """Struct fields whose ascending order equals the requested order.

    Every term contributes a null flag (false sorts first) and its value;
    descending numeric terms are negated, with an extra NaN flag because
    negation would move NaN (the largest double) to the wrong end.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    fields: list[Column] = []
    for i, term in enumerate(order):
        c = F.col(term.column)
        null_flag = c.isNull() if term.nulls_last else c.isNotNull()
        fields.append(null_flag.alias(f"_n{i}"))
        if term.descending:
            dtype = types[term.column]
            if isinstance(dtype, (TimestampType, TimestampNTZType)):
                c = F.unix_micros(c.cast("timestamp"))
                dtype = NumericType()
            elif isinstance(dtype, DateType):
                c = F.unix_date(c)
                dtype = NumericType()
            if not isinstance(dtype, NumericType):
                raise TypeError(f"descending top-1 needs a numeric column, got {term.column}: {dtype}")
            if isinstance(dtype, (DoubleType, FloatType)):
                fields.append((~F.isnan(F.coalesce(c, F.lit(0.0)))).alias(f"_nan{i}"))
            fields.append((-c).alias(f"_v{i}"))
        else:
            fields.append(c.alias(f"_v{i}"))
    return fields


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str | Column],
    order: Sequence[Order],
    carry: Sequence[str],
    prefix: str = "",
) -> DataFrame:
    """Keep the first row of each group under ``order``, returning the group
    columns plus the ``carry`` columns of that row (named ``prefix + name``).

    ``order`` must end in enough tie-breakers that the winner's carried
    columns are fixed; the aggregation itself is deterministic.
    """
    sort = _sort_fields(df, order)
    payload = [F.col(c).alias(f"_p_{c}") for c in carry]
    best = F.min(F.struct(*sort, *payload)).alias("_best")
    out = df.groupBy(*group_cols).agg(best)
    keys = [c for c in out.columns if c != "_best"]
    return out.select(*keys, *[F.col(f"_best._p_{c}").alias(prefix + c) for c in carry])


def top_struct(order_df: DataFrame, order: Sequence[Order], carry: Sequence[str], where: Column | None = None) -> Column:
    """An aggregate expression picking the carried fields of the best row.

    Use it inside ``groupBy().agg`` next to other aggregates so one pass
    computes statistics and winners together. Rows where ``where`` is false
    never win; if no row qualifies the result is null.
    """
    sort = _sort_fields(order_df, order)
    value = F.struct(*sort, *[F.col(c).alias(f"_p_{c}") for c in carry])
    if where is not None:
        value = F.when(where, value)
    return F.min(value)


def rank_spread(df: DataFrame, partition_cols: Sequence[str], order: Sequence[Order], name: str = "rn") -> DataFrame:
    """``row_number`` within groups, for groups that may not fit one task.

    A window puts each group in one task. Here the rows are range-partitioned
    by (group, order), so a group holding a third of all rows spans many
    tasks, and sorted within each task. Every row gets its position in its
    task; a small aggregate per (task, group) gives where the group's run
    starts in that task and how many of its rows earlier tasks hold, and the
    rank is the sum of the two. The aggregate has at most one row per task
    and group; adaptive execution broadcasts it when its measured size
    allows.

    Task numbers and positions depend on how the rows were split, so the
    tagged rows are written to the session's shared folder before they are
    used twice: a recomputed task can never give a row another position.
    """
    path = scratch_path(df.sparkSession, "ranked-rows")
    terms = [F.col(c).asc_nulls_first() for c in partition_cols] + [o.spark_order() for o in order]
    spread = df.repartitionByRange(*terms).sortWithinPartitions(*terms)
    tagged = spread.withColumn("_task", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id())
    tagged.write.parquet(path)
    tagged = df.sparkSession.read.parquet(path)
    runs = tagged.groupBy("_task", *partition_cols).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*partition_cols).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    runs = runs.select(
        F.col("_task").alias("_r_task"),
        *[F.col(c).alias(f"_r_{i}") for i, c in enumerate(partition_cols)],
        "_first",
        "_before",
    )
    cond = F.col("_task") == F.col("_r_task")
    for i, c in enumerate(partition_cols):
        cond = cond & F.col(c).eqNullSafe(F.col(f"_r_{i}"))
    joined = tagged.join(runs, cond)
    rank = (F.col("_pos") - F.col("_first") + F.col("_before") + 1).cast("int")
    return joined.select(*df.columns, rank.alias(name))
