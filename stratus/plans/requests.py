"""The requests a run makes and the stored responses that answer them.

A run asks, for every resolved location and every UTC date of its window,
for the observation at that date's midnight in metric units. Stored
responses stand in for the web service: a response answers a request when
its coordinates (exact doubles), ``request_dt`` and units are equal.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stratus import schemas as S
from stratus.functions import location as L
from stratus.functions import time as T
from stratus.functions import urls as U
from stratus.operators.asof import latest_before
from stratus.operators.ranking import desc, top_per_group, top_struct
from stratus.plans import locations
from stratus.sources import responses as R

REQUEST_UNITS = "metric"

# Reference SQL (DuckDB) for the requests of the window 2024-06-26 .. 2024-06-30,
# over the resolved locations given as a view ``resolved``.
REQUEST_GRID_SQL = """
select r.location_id, r.place_id, r.latitude, r.longitude,
       cast(epoch(d.day) as bigint) as request_dt, 'metric' as units
from resolved r,
     (select unnest(generate_series(date '2024-06-26', date '2024-06-30', interval 1 day)) as day) d
"""

# Reference SQL (DuckDB) for the stored responses answering each request of the
# window, over the requests given as a view ``grid``.
OBSERVATION_LOOKUP_SQL = """
select distinct g.location_id, g.request_dt, h.response_id, h.fetched_at
from grid g left join history_responses h
  on h.lat = g.latitude and h.lon = g.longitude and h.request_dt = g.request_dt and h.units = g.units
"""
DEFAULT_BASE_URL = "https://weather.example.invalid"


def window_bounds(as_of: str, days: int) -> tuple[int, int]:
    """Unix seconds of the first and last requested midnight of a window."""
    if days < 0:
        raise ValueError(f"days must be >= 0, got {days}")
    end = _dt.date.fromisoformat(as_of)
    start = end - _dt.timedelta(days=days)
    epoch = _dt.date(1970, 1, 1)
    return (start - epoch).days * 86400, (end - epoch).days * 86400


def request_grid(resolved: DataFrame, as_of: str, days: int, carry: Sequence[str] = ()) -> DataFrame:
    """Every resolved location paired with every date of the window.

    The dates are generated per row with ``explode(sequence(...))``; no join
    is needed and the grid grows linearly with the locations. ``carry``
    names further columns of ``resolved`` to keep on every request.
    """
    days_col = resolved.select(
        "location_id", "place_id", "latitude", "longitude", *carry, F.explode(T.window_dates(as_of, days)).alias("_day")
    )
    return days_col.select(
        "location_id",
        "place_id",
        "latitude",
        "longitude",
        T.date_to_epoch("_day").alias("request_dt"),
        F.lit(REQUEST_UNITS).alias("units"),
        *carry,
    )


ANSWER_KEY = ["lat", "lon", "request_dt", "units"]
OK_COLUMNS = ["response_id", "fetched_at", *R.CURRENT_COLUMNS, *R.NESTED_COLUMNS]


def window_responses(responses: DataFrame, as_of: str, days: int, units: str = REQUEST_UNITS) -> DataFrame:
    """Responses that can answer a request of the window.

    The range and unit filters reach the Parquet scan as pushed filters.
    """
    lo, hi = window_bounds(as_of, days)
    return responses.where((F.col("units") == units) & F.col("request_dt").between(lo, hi))


def match_responses(grid: DataFrame, resp: DataFrame, how: str = "left", extra: tuple[str, ...] = ()) -> DataFrame:
    """Join requests to the responses answering them (equal coordinates, time and units)."""
    r = resp.withColumnRenamed("units", "r_units").withColumnRenamed("request_dt", "r_request_dt")
    for c in extra:
        r = r.withColumnRenamed(c, f"r_{c}")
    cond = (
        (grid["latitude"] == r["lat"])
        & (grid["longitude"] == r["lon"])
        & (grid["request_dt"] == r["r_request_dt"])
        & (grid["units"] == r["r_units"])
    )
    for c in extra:
        cond = cond & (grid[c] == r[f"r_{c}"])
    return grid.join(r, cond, how)


def observation_lookup(grid: DataFrame, responses: DataFrame, as_of: str, days: int) -> DataFrame:
    """All distinct stored responses answering each request; a request with
    none gives one row with null ``response_id``."""
    resp = window_responses(responses, as_of, days).select("response_id", "lat", "lon", "request_dt", "units", "fetched_at")
    m = match_responses(grid, resp)
    return m.select("location_id", "request_dt", "response_id", "fetched_at").distinct()


def decided_cells(grid: DataFrame, responses: DataFrame, as_of: str, days: int, carry: Sequence[str] = ()) -> DataFrame:
    """One row per request with its outcome and, when ok, the decoded members.

    A request is ok with its latest ok response (``fetched_at``, then
    ``response_id``); otherwise it takes the status of its latest response,
    or ``no_response`` when nothing answers it.

    Bodies are decoded where they are read and reduced to one row per place
    and time before the join, so no shuffle carries a body and a place that
    is polled many times a day costs one partial row per task. Re-delivered
    copies are identical, so they cannot change a winner. ``carry`` names
    grid columns that depend on the location only.
    """
    answers = best_responses(R.decode(window_responses(responses, as_of, days)), ANSWER_KEY)
    return decide(match_responses(grid, answers), ["location_id", "place_id", "latitude", "longitude", "request_dt", *carry])


def best_responses(decoded: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per ``key`` with its latest ok response in ``_ok`` and its latest response in ``_last``."""
    order = [desc("fetched_at"), desc("response_id")]
    return decoded.groupBy(*key).agg(
        top_struct(decoded, order, OK_COLUMNS, where=F.col("status") == S.STATUS_OK).alias("_ok"),
        top_struct(decoded, order, ["response_id", "status"], where=F.col("response_id").isNotNull()).alias("_last"),
    )


def decide(matched: DataFrame, cell_cols: list[str]) -> DataFrame:
    """The outcome of each request joined to the best responses for its place and time."""
    status = (
        F.when(F.col("_ok").isNotNull(), F.lit(S.STATUS_OK))
        .when(F.col("_last").isNull(), F.lit(S.STATUS_NO_RESPONSE))
        .otherwise(F.col("_last._p_status"))
    )
    response_id = F.when(F.col("_ok").isNotNull(), F.col("_ok._p_response_id")).otherwise(F.col("_last._p_response_id"))
    return matched.select(
        *cell_cols,
        status.alias("status"),
        response_id.alias("response_id"),
        *[F.col(f"_ok._p_{c}").alias(c) for c in OK_COLUMNS if c != "response_id"],
    )


def response_status(grid: DataFrame, responses: DataFrame, as_of: str, days: int) -> DataFrame:
    """The outcome of every request of the window and the response used for it."""
    return decided_cells(grid, responses, as_of, days).select("location_id", "request_dt", "status", "response_id")


def request_urls(specs: DataFrame, gazetteer: DataFrame, as_of: str, days: int, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Geocoder and history addresses of every request of the window.

    The geocoder text and unit system come from the spec itself, so they are
    computed on the spec rows and travel with the grid.
    """
    resolved = locations.geocode_lookup(specs, gazetteer)
    grid = request_grid(resolved, as_of, days)
    p = specs.select(
        "location_id",
        L.geocode_query(L.spec_part("spec", 1), L.spec_part("spec", 2), L.spec_part("spec", 3)).alias("query"),
        L.normalize_units("units").alias("units_norm"),
    )
    g = grid.join(p, "location_id")
    return g.select(
        "location_id",
        "request_dt",
        U.geocoder_url(base_url, F.col("query")).alias("geocoder_url"),
        U.history_url(base_url, F.col("latitude"), F.col("longitude"), F.col("request_dt"), F.col("units_norm")).alias("history_url"),
    )


def year_cells(specs: DataFrame, gazetteer: DataFrame, first: str, last: str) -> DataFrame:
    """Every place that some spec resolves to, once, with every date from ``first`` to ``last``."""
    days = (_dt.date.fromisoformat(last) - _dt.date.fromisoformat(first)).days
    places = locations.geocode_lookup(specs, gazetteer).select("place_id", "latitude", "longitude").distinct()
    dated = places.select("*", F.explode(T.window_dates(last, days)).alias("_day"))
    return dated.select("place_id", "latitude", "longitude", T.date_to_epoch("_day").alias("request_dt"))


def missing_requests(specs: DataFrame, gazetteer: DataFrame, responses: DataFrame, year_start: str, year_end: str) -> DataFrame:
    """Place-days without a usable stored response: the refetch plan of a backfill.

    Places are those some spec resolves to, each once. The good responses are
    reduced to their (lat, lon, request_dt) keys before the anti-join, so only
    keys are shuffled.
    """
    days = (_dt.date.fromisoformat(year_end) - _dt.date.fromisoformat(year_start)).days
    cells = year_cells(specs, gazetteer, year_start, year_end)
    resp = R.decode(window_responses(responses, year_end, days))
    answered = resp.groupBy(F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), "request_dt").agg(
        F.max(F.col("status") == S.STATUS_OK).alias("_ok")
    )
    good = answered.where("_ok").drop("_ok")
    return cells.join(good, ["latitude", "longitude", "request_dt"], "left_anti").select(
        "place_id", "latitude", "longitude", "request_dt"
    )


def refetch_ranges(missing: DataFrame) -> DataFrame:
    """Missing place-days as unbroken ranges of dates, both ends included.

    Within a place, the dates of one range all differ from their row number
    by the same number of days. A place has one row per date at most, so a
    group grows with the period and not with the data.
    """
    dated = missing.select("place_id", "latitude", "longitude", T.obs_date_of_epoch("request_dt").alias("day"))
    number = F.row_number().over(W.partitionBy("place_id").orderBy("day"))
    ranges = dated.withColumn("start", F.date_sub("day", number)).groupBy("place_id", "latitude", "longitude", "start")
    bounds = ranges.agg(F.min("day").alias("first_date"), F.max("day").alias("last_date"), F.count("*").alias("days"))
    return bounds.drop("start")


def typed_responses(responses: DataFrame) -> DataFrame:
    """Place, times, temperature and status of the responses in the requested units, without their bodies."""
    return R.decode(responses.where(F.col("units") == REQUEST_UNITS)).select(
        F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), "request_dt", "response_id", "fetched_at", "dt", "temp", "status"
    )


def complete_series(cells: DataFrame, usable: DataFrame, max_age: int) -> DataFrame:
    """One reading for every requested place and time: its answer, else the latest earlier reading, else none.

    ``usable`` is read twice and should be a stored table. An answer is the
    latest response for the request, even without a temperature; an earlier
    reading has one and is at most ``max_age`` seconds older than the request.
    ``source`` says which was taken: ``answer``, ``earlier`` or ``none``.
    """
    place, latest = ["latitude", "longitude"], [desc("fetched_at"), desc("response_id")]
    answers = top_per_group(usable, [*place, "request_dt"], latest, ["response_id", "dt", "temp"])
    answers = answers.select(*place, "request_dt", F.struct("response_id", "dt", "temp").alias("answer"))
    readings = usable.where("temp is not null").select(*place, F.col("dt").alias("request_dt"), "fetched_at", "response_id", "temp")
    cells = cells.join(answers, [*place, "request_dt"], "left")
    series = latest_before(cells, readings, place, "request_dt", max_age, latest)
    earlier = F.struct("reading.response_id", F.col("reading.request_dt").alias("dt"), "reading.temp")
    source = F.when(F.col("answer").isNotNull(), "answer").when(F.col("reading").isNotNull(), "earlier").otherwise("none")
    taken = F.when(F.col("answer").isNotNull(), F.col("answer")).when(F.col("reading").isNotNull(), earlier)
    return series.select("place_id", *place, "request_dt", source.alias("source"), taken.alias("taken")).select(
        "place_id", *place, "request_dt", "source", "taken.*"
    )
