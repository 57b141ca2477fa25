"""Reports over the stored observation history.

Every "top row of a group" here is a hash aggregation of
``min(struct(sort keys..., payload...))`` (see ``operators.ranking``), not a
``row_number`` window: Spark combines it partially in every task before the
shuffle, so a city or timestamp holding a third of all rows costs one small
partial row per task, and statistics and winners come out of one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.time import month_key
from stratus.operators.ranking import asc, desc, rank_spread, top_per_group, top_struct

# Reference SQL (DuckDB) for the monthly hottest reading per city name.
HIGHEST_TEMP_SQL = """
select city_name, dt_weather, temp from (
  select city_name, dt_weather, temp,
         row_number() over (partition by city_name, strftime(dt_weather, '%Y-%m')
                            order by temp desc nulls last, dt_weather, latitude, longitude) rn
  from weather) where rn = 1
order by city_name, dt_weather
"""

# Reference SQL (DuckDB) for the same report where a null temperature ranks first.
HIGHEST_TEMP_NULLS_FIRST_SQL = HIGHEST_TEMP_SQL.replace("temp desc nulls last", "temp desc nulls first")

# Reference SQL (DuckDB) for the monthly hottest reading per place.
HIGHEST_TEMP_BY_PLACE_SQL = """
select city_name, country_code, latitude, longitude, dt_weather, temp from (
  select *, row_number() over (partition by city_name, country_code, latitude, longitude, strftime(dt_weather, '%Y-%m')
                               order by temp desc nulls last, dt_weather) rn
  from weather) where rn = 1
"""

# Reference SQL (DuckDB) for statistics and hottest city per observation timestamp.
WEATHER_DATE_STATS_SQL = """
with ranked as (
  select dt_weather, city_name,
         row_number() over (partition by dt_weather order by temp desc nulls last, city_name, latitude, longitude) rn
  from weather where dt_weather is not null)
select w.dt_weather, avg(temp) avg_temp, min(temp) min_temp, max(temp) max_temp,
       any_value(r.city_name) city_with_max_temp_of_day
from weather w join ranked r on r.dt_weather = w.dt_weather and r.rn = 1
group by w.dt_weather
"""

# Reference SQL (DuckDB) for the same report where a null temperature is taken as the hottest.
WEATHER_DATE_STATS_NULLS_FIRST_SQL = WEATHER_DATE_STATS_SQL.replace("temp desc nulls last", "temp desc nulls first")

# Reference SQL (DuckDB) for the per-day statistics with coldest and hottest place.
DAILY_EXTREMES_SQL = """
with d as (select cast(dt_weather as date) obs_date, * from weather where dt_weather is not null)
select obs_date, avg(temp) avg_temp, min(temp) min_temp,
       arg_min(city_name, (temp, city_name, latitude, longitude)) filter (where temp is not null) city_with_min_temp,
       max(temp) max_temp,
       arg_min(city_name, (-temp, city_name, latitude, longitude)) filter (where temp is not null) city_with_max_temp
from d group by obs_date
"""

# Reference SQL (DuckDB) for plain statistics per observation timestamp.
TEMP_STATS_SQL = """
select dt_weather, avg(temp) avg_temp, min(temp) min_temp, max(temp) max_temp, count(temp) readings
from weather where dt_weather is not null group by dt_weather
"""

# Reference SQL (DuckDB) for the hottest city of each observation timestamp.
HOTTEST_CITY_BY_TIMESTAMP_SQL = """
select dt_weather, city_name, temp from (
  select dt_weather, city_name, temp,
         row_number() over (partition by dt_weather order by temp desc nulls last, city_name, latitude, longitude) rn
  from weather where dt_weather is not null) where rn = 1
"""

# Reference SQL (DuckDB) attaching each timestamp's hottest city to its readings.
JOIN_HOTTEST_CITY_SQL = """
with h as (""" + HOTTEST_CITY_BY_TIMESTAMP_SQL + """)
select w.city_name, w.dt_weather, w.temp, h.city_name city_with_max_temp_of_day
from weather w join h on w.dt_weather = h.dt_weather
"""

# Reference SQL (DuckDB) ranking readings within city name and month.
RANK_IN_CITY_MONTH_SQL = """
select city_name, latitude, longitude, dt_weather, temp, strftime(dt_weather, '%Y-%m') as month,
       cast(row_number() over (partition by city_name, strftime(dt_weather, '%Y-%m')
                               order by temp desc nulls last, dt_weather, latitude, longitude) as integer) rn
from weather
"""

# Reference SQL (DuckDB) ranking places within an observation timestamp.
RANK_IN_TIMESTAMP_SQL = """
select dt_weather, city_name, latitude, longitude, temp,
       cast(row_number() over (partition by dt_weather
                               order by temp desc nulls last, city_name, latitude, longitude) as integer) rn
from weather where dt_weather is not null
"""

# Reference SQL (DuckDB) for the month bucket of each timestamp.
MONTH_KEY_SQL = """
select distinct dt_weather, strftime(dt_weather, '%Y-%m') as month from weather where dt_weather is not null
"""

_CITY_MONTH = [asc("dt_weather"), asc("latitude"), asc("longitude")]
#: The order in which readings of a city and month compete for the monthly report.
HOTTEST_FIRST = [desc("temp"), *_CITY_MONTH]
_TIMESTAMP_TIES = [asc("city_name"), asc("latitude"), asc("longitude")]


def _month_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("_month", F.year("dt_weather") * 100 + F.month("dt_weather"))


def highest_temp(weather: DataFrame, nulls_first: bool = False) -> DataFrame:
    """Hottest reading of each city name in each calendar month, ordered by city and time.

    Same-named places share a group: the report identifies a place by its
    name. ``nulls_first`` ranks a missing temperature above every number.
    """
    df = _month_bucket(weather)
    order = [desc("temp", nulls_last=not nulls_first), *_CITY_MONTH]
    best = top_per_group(df, ["city_name", "_month"], order, ["dt_weather", "temp"])
    return best.select("city_name", "dt_weather", "temp")


def sort_report(report: DataFrame) -> DataFrame:
    """The monthly report in its published order."""
    return report.orderBy("city_name", "dt_weather")


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The cities and months whose hottest reading differs between two versions of ``highest_temp``."""

    def version(report: DataFrame, name: str) -> DataFrame:
        return report.select(
            "city_name", month_key("dt_weather").alias("month"), *[F.col(c).alias(f"{name}_{c}") for c in ("dt_weather", "temp")]
        )

    both = version(before, "old").join(version(after, "new"), ["city_name", "month"], "full")
    same = F.col("old_dt_weather").eqNullSafe(F.col("new_dt_weather")) & F.col("old_temp").eqNullSafe(F.col("new_temp"))
    return both.where(~same)


def highest_temp_by_place(weather: DataFrame) -> DataFrame:
    """Hottest reading per place (name, country and coordinates) and month."""
    df = _month_bucket(weather)
    keys = ["city_name", "country_code", "latitude", "longitude"]
    best = top_per_group(df, [*keys, "_month"], [desc("temp"), asc("dt_weather")], ["dt_weather", "temp"])
    return best.select(*keys, "dt_weather", "temp")


def _stamped(weather: DataFrame) -> DataFrame:
    return weather.where(F.col("dt_weather").isNotNull())


def weather_date_stats(weather: DataFrame, nulls_first: bool = False) -> DataFrame:
    """Average, minimum and maximum temperature and the hottest city per timestamp.

    Ties go to the smallest city name, then coordinates. With
    ``nulls_first`` a reading without temperature counts as the hottest.
    """
    df = _stamped(weather)
    order = [desc("temp", nulls_last=not nulls_first), *_TIMESTAMP_TIES]
    out = df.groupBy("dt_weather").agg(
        F.avg("temp").alias("avg_temp"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        top_struct(df, order, ["city_name"]).alias("_hot"),
    )
    return out.select("dt_weather", "avg_temp", "min_temp", "max_temp", F.col("_hot._p_city_name").alias("city_with_max_temp_of_day"))


def daily_extremes(weather: DataFrame) -> DataFrame:
    """Per UTC calendar day: statistics with the coldest and the hottest place.

    A reading without temperature never wins; a day without any gives nulls.
    """
    df = _stamped(weather).withColumn("obs_date", F.to_date("dt_weather"))
    has_temp = F.col("temp").isNotNull()
    out = df.groupBy("obs_date").agg(
        F.avg("temp").alias("avg_temp"),
        F.min("temp").alias("min_temp"),
        top_struct(df, [asc("temp"), *_TIMESTAMP_TIES], ["city_name"], where=has_temp).alias("_cold"),
        F.max("temp").alias("max_temp"),
        top_struct(df, [desc("temp"), *_TIMESTAMP_TIES], ["city_name"], where=has_temp).alias("_hot"),
    )
    return out.select(
        "obs_date",
        "avg_temp",
        "min_temp",
        F.col("_cold._p_city_name").alias("city_with_min_temp"),
        "max_temp",
        F.col("_hot._p_city_name").alias("city_with_max_temp"),
    )


def temp_stats(weather: DataFrame) -> DataFrame:
    """Average, minimum, maximum and count of temperatures per timestamp."""
    return _stamped(weather).groupBy("dt_weather").agg(
        F.avg("temp").alias("avg_temp"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        F.count("temp").alias("readings"),
    )


def hottest_city_by_timestamp(weather: DataFrame) -> DataFrame:
    """The hottest city of each timestamp, with its temperature."""
    order = [desc("temp"), *_TIMESTAMP_TIES]
    return top_per_group(_stamped(weather), ["dt_weather"], order, ["city_name", "temp"])


def join_hottest_city(weather: DataFrame) -> DataFrame:
    """Every reading with the hottest city of its timestamp.

    The hottest-city side has one row per timestamp; it is joined on the
    timestamp, and adaptive execution broadcasts it when its measured size
    allows and splits skewed timestamps otherwise.
    """
    hot = hottest_city_by_timestamp(weather).select("dt_weather", F.col("city_name").alias("city_with_max_temp_of_day"))
    return _stamped(weather).select("city_name", "dt_weather", "temp").join(hot, "dt_weather").select(
        "city_name", "dt_weather", "temp", "city_with_max_temp_of_day"
    )


def rank_in_city_month(weather: DataFrame) -> DataFrame:
    """Number the readings of each city name and month, hottest first."""
    df = weather.select("city_name", "latitude", "longitude", "dt_weather", "temp", month_key("dt_weather").alias("month"))
    return rank_spread(df, ["city_name", "month"], [desc("temp"), *_CITY_MONTH])


def rank_in_timestamp(weather: DataFrame) -> DataFrame:
    """Number the places reporting at each timestamp, hottest first."""
    df = _stamped(weather).select("dt_weather", "city_name", "latitude", "longitude", "temp")
    return rank_spread(df, ["dt_weather"], [desc("temp"), *_TIMESTAMP_TIES])


def month_key_table(weather: DataFrame) -> DataFrame:
    """Each distinct observation timestamp with its 'yyyy-MM' bucket."""
    return _stamped(weather).select("dt_weather").distinct().select("dt_weather", month_key("dt_weather").alias("month"))
