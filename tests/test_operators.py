"""Operators on small rows built here, odd rows included, against brute force."""

import itertools
import math
import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from stratus.functions import time as T
from stratus.operators import keys as K
from stratus.operators import nested as N
from stratus.operators.ranking import asc, desc, top_per_group


def _sort_key(value, descending, nulls_last):
    """Python sort key of one order term; NaN is the largest double, as in Spark."""
    if value is None:
        return (1 if nulls_last else -1, 0)
    if isinstance(value, float) and math.isnan(value):
        value = math.inf if not descending else -math.inf
        return (0, value)
    return (0, -value if descending else value)


def _brute_force_top():
    random.seed(7)
    rows = []
    for i in range(400):
        temp = random.choice([None, float("nan"), 1.5, 2.0, -3.0, 2.0, 10.25])
        rows.append((random.choice(["a", "b", "c", None]), temp, random.randint(0, 3), i))
    order = [desc("temp"), asc("t"), asc("i")]
    want = {}
    for g, group in itertools.groupby(sorted(rows, key=lambda r: str(r[0])), key=lambda r: r[0]):
        best = min(group, key=lambda r: (_sort_key(r[1], True, True), r[2], r[3]))
        want[g] = best[3]
    return want, rows, order


def test_top_per_group(spark):
    want, rows, order = _brute_force_top()
    df = spark.createDataFrame(rows, "g string, temp double, t int, i int")
    got = {r["g"]: r["i"] for r in top_per_group(df, ["g"], order, ["i"]).collect()}
    assert got == want


def test_top_per_group_nulls_first(spark):
    df = spark.createDataFrame([("a", 1.0, 1), ("a", None, 2), ("a", 5.0, 3), ("b", 2.0, 4)], "g string, temp double, i int")
    got = {r["g"]: r["i"] for r in top_per_group(df, ["g"], [desc("temp", nulls_last=False), asc("i")], ["i"]).collect()}
    assert got == {"a": 2, "b": 4}


def test_flatten_struct_and_explode(spark):
    df = spark.createDataFrame(
        [Row(id=1, cur=Row(dt=10, snow=Row(h1=0.5)), weather=[Row(id=800, main="Clear"), Row(id=500, main="Rain")]),
         Row(id=2, cur=None, weather=[]),
         Row(id=3, cur=Row(dt=None, snow=None), weather=None)],
        "id int, cur struct<dt:bigint, snow:struct<h1:double>>, weather array<struct<id:int, main:string>>",
    )
    flat = N.flatten_nested(df)
    assert flat.columns == ["id", "cur_dt", "cur_snow_h1", "weather_id", "weather_main"]
    got = sorted(tuple(r) for r in flat.collect())
    assert got == sorted([
        (1, 10, 0.5, 800, "Clear"), (1, 10, 0.5, 500, "Rain"),
        (2, None, None, None, None), (3, None, None, None, None),
    ], key=str)
    one_level = N.flatten_struct(df.drop("weather"))
    assert one_level.columns == ["id", "cur_dt", "cur_snow"]


def test_explode_keeps_rows_without_elements(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, []), (3, None)], "id int, xs array<int>")
    assert sorted(N.explode_array(df, "xs").collect(), key=str) == sorted(
        [Row(id=1, xs=1), Row(id=1, xs=2), Row(id=2, xs=None), Row(id=3, xs=None)], key=str
    )


def test_flatten_refuses_name_clash(spark):
    df = spark.createDataFrame([(1, (2,), 3)], "id int, a struct<b:int>, a_b int")
    with pytest.raises(ValueError):
        N.flatten_struct(df)


def test_per_column_delete_and_collateral(spark):
    target = spark.createDataFrame(
        [(1.0, 1.0, 10), (1.0, 2.0, 20), (2.0, 1.0, 20), (2.0, 2.0, 10), (1.0, 1.0, 10), (3.0, 3.0, 30)],
        "latitude double, longitude double, dt bigint",
    )
    batch = spark.createDataFrame([(1.0, 1.0, 10), (2.0, 2.0, 20)], "latitude double, longitude double, dt bigint")
    keys = ["latitude", "longitude", "dt"]
    lats, lons, dts = {1.0, 2.0}, {1.0, 2.0}, {10, 20}
    rows = [tuple(r) for r in target.collect()]
    removed = [r for r in rows if r[0] in lats and r[1] in lons and r[2] in dts]
    whole = {(1.0, 1.0, 10), (2.0, 2.0, 20)}
    assert sorted(tuple(r) for r in K.delete_matching_per_column(target, batch, keys).collect()) == sorted(removed)
    assert sorted(tuple(r) for r in K.collateral_rows(target, batch, keys).collect()) == sorted(
        r for r in removed if r not in whole
    )


def test_deduplicate_keeps_latest_version(spark):
    batch = spark.createDataFrame(
        [(1.0, 1.0, 10, 1, "old"), (1.0, 1.0, 10, 3, "new"), (1.0, 1.0, 10, 2, "mid"), (2.0, 1.0, 10, 4, "only")],
        "latitude double, longitude double, dt bigint, update_id bigint, v string",
    )
    got = sorted(r["v"] for r in K.deduplicate(batch, ["latitude", "longitude", "dt"], "update_id").collect())
    assert got == ["new", "only"]


def test_union_by_name_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "k int, a string")
    b = spark.createDataFrame([(2, 0.5)], "k int, p double")
    got = K.union_by_name([a, b], order=["k", "a", "p"])
    assert got.columns == ["k", "a", "p"]
    assert sorted(got.collect(), key=str) == sorted([Row(k=1, a="x", p=None), Row(k=2, a=None, p=0.5)], key=str)


def test_rank_spread_numbers_a_hot_group_across_tasks(spark):
    """One group holds most rows and repeated rows; ranks must equal a plain sort."""
    from stratus.operators.ranking import rank_spread

    random.seed(11)
    rows = [("hot", random.choice([None, 1.0, 2.5, 3.0, float(i % 17)]), i % 50) for i in range(3000)]
    rows += [("cold", 1.0, 1), ("cold", 1.0, 1), (None, 2.0, 3), ("warm", None, 2)]
    df = spark.createDataFrame(rows, "g string, temp double, t int").repartition(7)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = sorted(((r["g"], r["temp"], r["t"], r["rn"]) for r in rank_spread(df, ["g"], [desc("temp"), asc("t")]).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want = []
    for g, group in itertools.groupby(sorted(rows, key=lambda r: str(r[0])), key=lambda r: r[0]):
        ordered = sorted(group, key=lambda r: (_sort_key(r[1], True, True), r[2]))
        want += [(r[0], r[1], r[2], i + 1) for i, r in enumerate(ordered)]
    assert got == sorted(want, key=repr)


def test_dates_and_timestamps_become_epochs(spark):
    times = spark.range(1).select(
        F.expr("date '2024-02-29'").alias("day"), F.expr("timestamp_ntz '2024-02-29 12:00:01.9'").alias("time"),
        F.expr("timestamp '1969-12-31 23:59:59'").alias("early"), F.lit(None).cast("date").alias("none"),
    )
    assert tuple(times.select(*[T.date_to_epoch(name) for name in times.columns]).first()) == (1709164800, 1709208001, -1, None)


def test_map_columns_are_flattened_over_named_keys(spark):
    names = spark.sql("select 1 as id, map('de', 'Wien', 'en', 'Vienna') as name union all select 2, null")
    flat = N.flatten_nested(names, map_keys={"name": ["en", "fr"]})
    assert flat.columns == ["id", "name_en", "name_fr"] and {tuple(row) for row in flat.collect()} == {(1, "Vienna", None), (2, None, None)}
    with pytest.raises(ValueError, match="map_keys"):
        N.flatten_struct(names)
