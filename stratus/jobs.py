"""Ready-to-run jobs: each reads the tables of a data folder and returns one result.

Every function takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet
table per name (``<data_dir>/<table>.parquet``). Jobs that write (the store,
reports, quarantines, streams) work below the session's checkpoint folder
(``spark.checkpoint.dir``) in a fresh sub-folder per call and return what
they read back. The default daily window is the five UTC dates ending
2024-06-30.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import schemas as S
from stratus.operators import keys as K
from stratus.operators import nested as N
from stratus.operators.ranking import asc, desc
from stratus.plans import daily, diagnostics, ingest, locations, new_members, reports, requests, summaries
from stratus.session import ensure_utc, scratch_path
from stratus.sources import responses as R
from stratus.sources import store
from stratus.sources.tables import read_table

AS_OF = "2024-06-30"
DAYS = 4
YEAR_START = "2024-01-01"
YEAR_END = "2024-12-31"
#: Oldest reading, in seconds, that may stand in for a missing one.
MAX_READING_AGE = 48 * 3600
NEAREST_MAX_KM = 500.0
KEY = ["latitude", "longitude", "dt"]
STORE_COLUMNS_WITH_POP = [*S.WEATHER_COLUMNS, "pop"]

_WEATHER_COLS = ", ".join(S.WEATHER_COLUMNS)
_UPDATE_COLS = ", ".join("null as " + c if c in ("visibility", "wind_gust") else c for c in S.WEATHER_COLUMNS)

# Reference SQL (DuckDB) for the latest correction per key.
DEDUPLICATE_SQL = """
select * exclude (rn) from (
  select *, row_number() over (partition by latitude, longitude, dt order by update_id desc) rn
  from weather_updates) where rn = 1
"""

# Reference SQL (DuckDB) for the stored rows a per-column delete removes.
DELETE_MATCHING_SQL = """
select * from weather
where latitude in (select latitude from weather_updates)
  and longitude in (select longitude from weather_updates)
  and dt in (select dt from weather_updates)
"""

# Reference SQL (DuckDB) for the rows removed by the per-column rule but not by the whole-key rule.
UPSERT_COLLATERAL_ROWS_SQL = DELETE_MATCHING_SQL + """
  and not exists (select 1 from weather_updates u
                  where u.latitude = weather.latitude and u.longitude = weather.longitude and u.dt = weather.dt)
"""

# Reference SQL (DuckDB) for the store after a whole-key upsert of the latest corrections.
UPSERT_SQL = (
    "with b as (" + DEDUPLICATE_SQL + ")\n"
    "select " + _WEATHER_COLS + ", null::double as pop from weather w\n"
    "where not exists (select 1 from b where b.latitude = w.latitude and b.longitude = w.longitude and b.dt = w.dt)\n"
    "union all select " + _UPDATE_COLS + ", pop from b"
)

# Reference SQL (DuckDB) for the store after a per-column upsert of the latest corrections.
UPSERT_PER_COLUMN_SQL = (
    "with b as (" + DEDUPLICATE_SQL + ")\n"
    "select " + _WEATHER_COLS + ", null::double as pop from weather w\n"
    "where not (latitude in (select latitude from b) and longitude in (select longitude from b) and dt in (select dt from b))\n"
    "union all select " + _UPDATE_COLS + ", pop from b"
)

# Reference SQL (DuckDB) for appending every correction row to the store.
CREATE_OR_APPEND_SQL = (
    "select " + _WEATHER_COLS + ", null::double as pop from weather\n"
    "union all select " + _UPDATE_COLS + ", pop from weather_updates"
)

# Reference SQL (DuckDB) for stacking the store and the corrections by column name.
UNION_BATCHES_SQL = (
    "select " + _WEATHER_COLS + ", null::double as pop, null::bigint as update_id from weather\n"
    "union all select " + _UPDATE_COLS + ", pop, update_id from weather_updates"
)

# Reference SQL (DuckDB) for the whole stored history.
TABLE_SCAN_SQL = "select * from weather"

# Reference SQL (DuckDB) for the corrections ordered by place and time.
SORT_BATCH_SQL = "select * from weather_updates order by latitude, longitude, dt"

# Reference SQL (DuckDB) for the distinct values of each key column.
DISTINCT_KEYS_SQL = """
select distinct 'latitude' key_column, latitude::double value from weather_updates
union all select distinct 'longitude', longitude::double from weather_updates
union all select distinct 'dt', dt::double from weather_updates
"""

# Reference SQL (DuckDB) for the row and key counts of the corrections batch.
BATCH_COUNT_SQL = """
select count(*) batch_rows, (select count(*) from (select distinct latitude, longitude, dt from weather_updates)) distinct_keys
from weather_updates
"""


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, name)


def _updates_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corrections batch reduced to the latest correction per key, without its id."""
    return K.deduplicate(_t(spark, data_dir, "weather_updates"), KEY, "update_id").drop("update_id")


def _seeded_store(spark: SparkSession, data_dir: str, name: str) -> str:
    """A fresh store holding the stored history of ``data_dir``."""
    path = scratch_path(spark, name)
    store.write_new(_t(spark, data_dir, "weather"), path)
    return path


# ---- reports -------------------------------------------------------------

def highest_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly hottest readings, published as table ``highest_temp`` and read back in order."""
    root = scratch_path(spark, "reports")
    store.publish_report(spark, reports.highest_temp(_t(spark, data_dir, "weather")), root, "highest_temp", ["city_name", "dt_weather"])
    return reports.sort_report(store.read_report(spark, root, "highest_temp"))


def highest_temp_nulls_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.highest_temp(_t(spark, data_dir, "weather"), nulls_first=True)


def report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the corrections change in the monthly hottest readings."""
    before, after = _t(spark, data_dir, "weather"), upsert(spark, data_dir)
    return reports.report_changes(reports.highest_temp(before), reports.highest_temp(after))


def highest_temp_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.highest_temp_by_place(_t(spark, data_dir, "weather"))


def weather_date_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics per timestamp, published as table ``weather_date_stats`` and read back."""
    root = scratch_path(spark, "reports")
    store.publish_report(spark, reports.weather_date_stats(_t(spark, data_dir, "weather")), root, "weather_date_stats")
    return store.read_report(spark, root, "weather_date_stats")


def weather_date_stats_nulls_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weather_date_stats(_t(spark, data_dir, "weather"), nulls_first=True)


def daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_extremes(_t(spark, data_dir, "weather"))


def temp_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.temp_stats(_t(spark, data_dir, "weather"))


def hottest_city_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hottest_city_by_timestamp(_t(spark, data_dir, "weather"))


def join_hottest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.join_hottest_city(_t(spark, data_dir, "weather"))


def rank_in_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rank_in_city_month(_t(spark, data_dir, "weather"))


def rank_in_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rank_in_timestamp(_t(spark, data_dir, "weather"))


def month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.month_key_table(_t(spark, data_dir, "weather"))


# ---- locations -----------------------------------------------------------

def location_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.location_source(_t(spark, data_dir, "location_specs"))


def parse_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.parse_location(_t(spark, data_dir, "location_specs"))


def geocode_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.geocode_query(_t(spark, data_dir, "location_specs"))


def normalize_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.normalize_units(_t(spark, data_dir, "location_specs"))


def geocode_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each location; those without one go to a quarantine table."""
    tables = _t(spark, data_dir, "location_specs"), _t(spark, data_dir, "gazetteer")
    locations.unresolved_locations(*tables).write.parquet(scratch_path(spark, "unresolved-locations"))
    return locations.geocode_lookup(*tables)


def repair_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested specs for the locations that resolve nowhere."""
    return locations.repair_locations(_t(spark, data_dir, "location_specs"), _t(spark, data_dir, "gazetteer"))


def geocode_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.geocode_candidates(_t(spark, data_dir, "location_specs"), _t(spark, data_dir, "gazetteer"))


# ---- requests and responses ---------------------------------------------

def _grid(spark: SparkSession, data_dir: str) -> DataFrame:
    resolved = locations.geocode_lookup(_t(spark, data_dir, "location_specs"), _t(spark, data_dir, "gazetteer"))
    return requests.request_grid(resolved, AS_OF, DAYS)


def request_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return _grid(spark, data_dir)


def request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.request_urls(_t(spark, data_dir, "location_specs"), _t(spark, data_dir, "gazetteer"), AS_OF, DAYS)


def observation_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.observation_lookup(_grid(spark, data_dir), _t(spark, data_dir, "history_responses"), AS_OF, DAYS)


def response_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.response_status(_grid(spark, data_dir), _t(spark, data_dir, "history_responses"), AS_OF, DAYS)


def missing_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.missing_requests(
        _t(spark, data_dir, "location_specs"), _t(spark, data_dir, "gazetteer"), _t(spark, data_dir, "history_responses"),
        YEAR_START, YEAR_END,
    )


def refetch_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The missing place-days of the year as unbroken ranges of dates."""
    return requests.refetch_ranges(missing_requests(spark, data_dir))


def complete_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reading for every configured place and date of the year, taken from up to two days earlier where none answers."""
    path = scratch_path(spark, "typed-responses")
    requests.typed_responses(_t(spark, data_dir, "history_responses")).write.parquet(path)
    usable = spark.read.parquet(path).where(F.col("status") == S.STATUS_OK)
    cells = requests.year_cells(_t(spark, data_dir, "location_specs"), _t(spark, data_dir, "gazetteer"), YEAR_START, YEAR_END)
    return requests.complete_series(cells, usable, MAX_READING_AGE)


def nearest_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest known place of every usable response whose coordinates match none."""
    from stratus.streaming import observations

    gazetteer = _t(spark, data_dir, "gazetteer")
    path = scratch_path(spark, "unresolved-responses")
    located = observations.locate(observations.classify(_t(spark, data_dir, "history_responses")), locations.places_by_coordinates(gazetteer))
    unresolved = located.select("response_id", "lat", "lon", "status").dropDuplicates(["response_id"])
    unresolved.where(F.col("status") == S.STATUS_UNRESOLVED).write.parquet(path)
    return locations.nearest_place(spark.read.parquet(path), gazetteer, NEAREST_MAX_KM)


def json_response_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classified responses, staged once; unusable ones go to a quarantine with their raw text."""
    path = scratch_path(spark, "response-scan")
    R.scan(_t(spark, data_dir, "history_responses")).write.parquet(path)
    staged = spark.read.parquet(path)
    staged.where(F.col("status") != S.STATUS_OK).select("response_id", "fetched_at", "status", F.col("rejected_body").alias("body")).write.parquet(
        path + "-quarantine"
    )
    return staged.drop("rejected_body")


def response_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.response_schema_inference(_t(spark, data_dir, "history_responses"))


def duplicate_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.duplicate_fetches(_t(spark, data_dir, "history_responses"))


def late_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.late_fetches(_t(spark, data_dir, "history_responses"), DAYS)


def hourly_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.hourly_observations(_t(spark, data_dir, "history_responses"))


def hourly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly readings of every place, written as a table of their own and read back."""
    path = scratch_path(spark, "hourly-history")
    places = locations.places_by_coordinates(_t(spark, data_dir, "gazetteer"))
    diagnostics.hourly_history(_t(spark, data_dir, "history_responses"), places).write.parquet(path)
    return spark.read.parquet(path)


def store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history checked against the rows the responses of the year give."""
    return diagnostics.store_audit(_t(spark, data_dir, "weather"), weather_backfill(spark, data_dir))


# ---- flattening ----------------------------------------------------------

def extract_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.ok_current(_t(spark, data_dir, "history_responses"))


def drop_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_current(spark, data_dir).drop("rain", "weather")


def flatten_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.flatten_struct(drop_nested_fields(spark, data_dir))


def explode_array(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = extract_current(spark, data_dir).select("response_id", "dt", "temp", "weather")
    return N.explode_array(cur, "weather")


def flatten_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.flatten_nested(extract_current(spark, data_dir))


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    from stratus.functions.time import epoch_to_timestamp as e2t

    cur = extract_current(spark, data_dir)
    return cur.select(
        "response_id", "dt", "sunrise", "sunset",
        e2t("dt").alias("dt_weather"), e2t("sunrise").alias("dt_sunrise"), e2t("sunset").alias("dt_sunset"),
    )


# ---- ingest --------------------------------------------------------------

def _written_ingest(spark: SparkSession, data_dir: str, as_of: str, days: int) -> tuple[DataFrame, DataFrame]:
    """The batch and the quarantine of an ingest, written beside each other and read back."""
    root = scratch_path(spark, "ingest")
    result = ingest.ingest(
        _t(spark, data_dir, "location_specs"), _t(spark, data_dir, "gazetteer"), _t(spark, data_dir, "history_responses"),
        as_of, days, os.path.join(root, "requests"),
    )
    batch_path, rejects_path = os.path.join(root, "weather"), os.path.join(root, "quarantine")
    ingest.write_ingest(result, batch_path, rejects_path)
    return store.scan(spark, batch_path, S.WEATHER).select(*S.WEATHER_COLUMNS), spark.read.parquet(rejects_path)


def weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written_ingest(spark, data_dir, AS_OF, DAYS)[0].orderBy(*KEY)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written_ingest(spark, data_dir, AS_OF, DAYS)[1]


def weather_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest over every date of 2024, partitioned by observation date."""
    return _written_ingest(spark, data_dir, YEAR_END, 365)[0]


def ingest_new_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat rows of the later release's responses with every member of ``current``, declared or not."""
    places = locations.places_by_coordinates(_t(spark, data_dir, "gazetteer"))
    return new_members.flat_rows_with_new_members(
        spark, _t(spark, data_dir, "later_responses"), places, scratch_path(spark, "new-members")
    )


# ---- store ---------------------------------------------------------------

def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return store.scan(spark, os.path.join(data_dir, "weather.parquet"))


def weather_load(spark: SparkSession, data_dir: str) -> DataFrame:
    path = _seeded_store(spark, data_dir, "weather-load")
    batch = weather_ingest(spark, data_dir)
    store.upsert(spark, batch, path, match="key")
    return store.scan(spark, path).select(*S.WEATHER_COLUMNS)


def create_or_append(spark: SparkSession, data_dir: str) -> DataFrame:
    path = _seeded_store(spark, data_dir, "weather-append")
    store.create_or_append(spark, _t(spark, data_dir, "weather_updates").drop("update_id"), path)
    return store.scan(spark, path).select(*STORE_COLUMNS_WITH_POP)


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    path = _seeded_store(spark, data_dir, "weather-upsert")
    store.upsert(spark, _updates_batch(spark, data_dir), path, match="key")
    return store.scan(spark, path).select(*STORE_COLUMNS_WITH_POP)


def upsert_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    path = _seeded_store(spark, data_dir, "weather-upsert-per-column")
    store.upsert(spark, _updates_batch(spark, data_dir), path, match="per_column")
    return store.scan(spark, path).select(*STORE_COLUMNS_WITH_POP)


def delete_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.delete_matching_per_column(_t(spark, data_dir, "weather"), _t(spark, data_dir, "weather_updates"), KEY)


def upsert_collateral_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.collateral_rows(_t(spark, data_dir, "weather"), _t(spark, data_dir, "weather_updates"), KEY)


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.deduplicate(_t(spark, data_dir, "weather_updates"), KEY, "update_id")


def store_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history after its repeated keys were reduced to one row each, in place."""
    path = _seeded_store(spark, data_dir, "weather-deduped")
    store.remove_repeats(spark, path)
    return store.scan(spark, path).select(*S.WEATHER_COLUMNS)


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.distinct_keys(_t(spark, data_dir, "weather_updates"), KEY)


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.approx_distinct(
        _t(spark, data_dir, "weather"),
        {"latitudes": ["latitude"], "longitudes": ["longitude"], "dts": ["dt"], "keys": KEY},
    )


def batch_count(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = K.count_while_writing(_t(spark, data_dir, "weather_updates"), KEY, scratch_path(spark, "batch"))
    return spark.createDataFrame([(counts["batch_rows"], counts["distinct_keys"])], "batch_rows bigint, distinct_keys bigint")


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.union_by_name(
        [_t(spark, data_dir, "weather"), _t(spark, data_dir, "weather_updates")], order=[*STORE_COLUMNS_WITH_POP, "update_id"]
    )


def sort_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "weather_updates").orderBy(*KEY)


# ---- runs ----------------------------------------------------------------

def refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "reports")
    return daily.refresh_reports(spark, _t(spark, data_dir, "weather"), root)


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly report as published from the stored history, after a load and after the corrections."""
    path, root = _seeded_store(spark, data_dir, "report-history"), scratch_path(spark, "reports")
    times = [_dt.datetime(2024, 12, day) for day in (29, 30, 31)]
    daily.refresh_reports(spark, store.scan(spark, path), root, times[0])
    for batch, time in zip((weather_ingest(spark, data_dir), _updates_batch(spark, data_dir)), times[1:]):
        store.upsert(spark, batch, path, match="key")
        daily.refresh_reports(spark, store.scan(spark, path), root, time)
    return store.report_history(spark, root, "highest_temp")


def weather_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return _daily_run(spark, data_dir, AS_OF)


def weather_run_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily run of the five dates up to the current UTC date."""
    return _daily_run(spark, data_dir, None)


def _daily_run(spark: SparkSession, data_dir: str, as_of: str | None) -> DataFrame:
    path = _seeded_store(spark, data_dir, "weather-daily")
    return daily.daily_run(
        spark, _t(spark, data_dir, "location_specs"), _t(spark, data_dir, "gazetteer"), _t(spark, data_dir, "history_responses"),
        path, scratch_path(spark, "daily-work"), as_of, DAYS,
    ).select(*S.WEATHER_COLUMNS)


def replay_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    path = _seeded_store(spark, data_dir, "weather-replay")
    return daily.replay_daily_runs(
        spark, _t(spark, data_dir, "location_specs"), _t(spark, data_dir, "gazetteer"), _t(spark, data_dir, "history_responses"),
        path, scratch_path(spark, "replay-work"), YEAR_START, YEAR_END, DAYS,
    ).select(*S.WEATHER_COLUMNS)


def _replay_runs(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The rows of each daily run of the year, staged."""
    return daily.replay_runs(
        spark, _t(spark, data_dir, "location_specs"), _t(spark, data_dir, "gazetteer"), _t(spark, data_dir, "history_responses"),
        scratch_path(spark, name), YEAR_START, YEAR_END, DAYS,
    )[0]


def observation_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each observation with the time it was valid."""
    from stratus.streaming import observations

    path = scratch_path(spark, "located-responses")
    places = locations.places_by_coordinates(_t(spark, data_dir, "gazetteer"))
    located = observations.locate(observations.classify(_t(spark, data_dir, "history_responses")), places)
    located.drop("body").withColumnsRenamed({"lat": "latitude", "lon": "longitude"}).write.parquet(path)
    return daily.observation_versions(spark.read.parquet(path).where(F.col("status") == S.STATUS_OK))


def rolling_temp_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and high temperatures of the 30 days up to each date, from stored summaries per date."""
    path = scratch_path(spark, "date-summaries")
    summaries.store_summaries(_t(spark, data_dir, "weather"), path)
    return summaries.trailing_figures(spark.read.parquet(path), 30)


def load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rows that each daily load of the year removed and added, kept as a log by run date."""
    path = scratch_path(spark, "load-changes")
    changes = daily.load_changes(_t(spark, data_dir, "weather"), _replay_runs(spark, data_dir, "changes-work"))
    return daily.staged(spark, changes, path, "run_date").select("run_date", "change", *S.WEATHER_COLUMNS)


def report_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each monthly hottest reading stood during the daily loads of the year."""
    return daily.report_timeline(_t(spark, data_dir, "weather"), _replay_runs(spark, data_dir, "timeline-work"), YEAR_START, YEAR_END)


# ---- streams -------------------------------------------------------------

def weather_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored response streamed through the continuous ingest into a fresh store."""
    from stratus.streaming import observations

    root = scratch_path(spark, "ingest-stream")
    observations.start_ingest_stream(
        spark, data_dir, os.path.join(root, "weather"), os.path.join(root, "quarantine"), os.path.join(root, "_checkpoint")
    )
    return observations.stored_observations(spark, os.path.join(root, "weather"))


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the continuous ingest rejects of all stored responses, with the reason and the raw text."""
    from stratus.streaming import observations

    root = scratch_path(spark, "ingest-stream")
    quarantine = os.path.join(root, "quarantine")
    observations.start_ingest_stream(spark, data_dir, os.path.join(root, "weather"), quarantine, os.path.join(root, "_checkpoint"))
    return observations.rejected_responses(spark, quarantine)


def weather_updates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corrections streamed into a copy of the stored history."""
    from stratus.streaming import updates

    path = _seeded_store(spark, data_dir, "updates-stream")
    updates.start_updates_stream(spark, data_dir, path, path + "-checkpoint")
    return updates.merged_history(spark, path)


def response_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of distinct responses by requested date and status, kept by a stream."""
    from stratus.streaming import status

    root = scratch_path(spark, "status-stream")
    status.start_status_stream(spark, data_dir, os.path.join(root, "reports"), os.path.join(root, "_checkpoint"))
    return status.current_counts(spark, os.path.join(root, "reports"))


def overdue_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily requests of the year that no response answered within five days, reported by a stream."""
    from stratus.streaming import overdue

    root = scratch_path(spark, "overdue")
    cells = requests.year_cells(_t(spark, data_dir, "location_specs"), _t(spark, data_dir, "gazetteer"), YEAR_START, YEAR_END)
    asked = daily.staged(spark, cells.withColumn("asked_at", F.timestamp_seconds("request_dt")), os.path.join(root, "asked"))
    stored = daily.staged(spark, overdue.answers(_t(spark, data_dir, "history_responses")), os.path.join(root, "stored"))
    return overdue.replay_overdue(spark, asked, stored, os.path.join(root, "stream"), ["2024-05-01", "2024-09-01"], DAYS + 1)


# ---- relational store ----------------------------------------------------

def jdbc_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history written to an embedded database table and read back."""
    from stratus.sources import jdbc

    return jdbc.roundtrip(_t(spark, data_dir, "weather"), jdbc.embedded_url(), "WEATHER", split_column="dt")
