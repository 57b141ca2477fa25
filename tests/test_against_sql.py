"""Every job whose result SQL can state is compared with that SQL run by DuckDB."""

import pytest

from helpers import assert_same_rows, duckdb_over
from stratus import jobs
from stratus.plans import locations, reports, requests

GRID_SQL = "with resolved as (" + locations.GEOCODE_LOOKUP_SQL + ")\n" + requests.REQUEST_GRID_SQL

CASES = {
    "highest_temp": (jobs.highest_temp, reports.HIGHEST_TEMP_SQL),
    "highest_temp_nulls_first": (jobs.highest_temp_nulls_first, reports.HIGHEST_TEMP_NULLS_FIRST_SQL),
    "highest_temp_by_place": (jobs.highest_temp_by_place, reports.HIGHEST_TEMP_BY_PLACE_SQL),
    "weather_date_stats": (jobs.weather_date_stats, reports.WEATHER_DATE_STATS_SQL),
    "weather_date_stats_nulls_first": (jobs.weather_date_stats_nulls_first, reports.WEATHER_DATE_STATS_NULLS_FIRST_SQL),
    "daily_extremes": (jobs.daily_extremes, reports.DAILY_EXTREMES_SQL),
    "temp_stats": (jobs.temp_stats, reports.TEMP_STATS_SQL),
    "hottest_city_by_timestamp": (jobs.hottest_city_by_timestamp, reports.HOTTEST_CITY_BY_TIMESTAMP_SQL),
    "join_hottest_city": (jobs.join_hottest_city, reports.JOIN_HOTTEST_CITY_SQL),
    "rank_in_city_month": (jobs.rank_in_city_month, reports.RANK_IN_CITY_MONTH_SQL),
    "rank_in_timestamp": (jobs.rank_in_timestamp, reports.RANK_IN_TIMESTAMP_SQL),
    "month_key": (jobs.month_key, reports.MONTH_KEY_SQL),
    "location_source": (jobs.location_source, locations.LOCATION_SOURCE_SQL),
    "parse_location": (jobs.parse_location, locations.PARSE_LOCATION_SQL),
    "geocode_query": (jobs.geocode_query, locations.GEOCODE_QUERY_SQL),
    "normalize_units": (jobs.normalize_units, locations.NORMALIZE_UNITS_SQL),
    "geocode_lookup": (jobs.geocode_lookup, locations.GEOCODE_LOOKUP_SQL),
    "geocode_candidates": (jobs.geocode_candidates, locations.GEOCODE_CANDIDATES_SQL),
    "request_grid": (jobs.request_grid, GRID_SQL),
    "observation_lookup": (jobs.observation_lookup, "with grid as (" + GRID_SQL + ")\n" + requests.OBSERVATION_LOOKUP_SQL),
    "deduplicate": (jobs.deduplicate, jobs.DEDUPLICATE_SQL),
    "delete_matching": (jobs.delete_matching, jobs.DELETE_MATCHING_SQL),
    "upsert_collateral_rows": (jobs.upsert_collateral_rows, jobs.UPSERT_COLLATERAL_ROWS_SQL),
    "upsert": (jobs.upsert, jobs.UPSERT_SQL),
    "upsert_per_column": (jobs.upsert_per_column, jobs.UPSERT_PER_COLUMN_SQL),
    "weather_updates_stream": (jobs.weather_updates_stream, jobs.UPSERT_SQL),
    "create_or_append": (jobs.create_or_append, jobs.CREATE_OR_APPEND_SQL),
    "union_batches": (jobs.union_batches, jobs.UNION_BATCHES_SQL),
    "table_scan": (jobs.table_scan, jobs.TABLE_SCAN_SQL),
    "jdbc_store_roundtrip": (jobs.jdbc_store_roundtrip, jobs.TABLE_SCAN_SQL),
    "sort_batch": (jobs.sort_batch, jobs.SORT_BATCH_SQL),
    "distinct_keys": (jobs.distinct_keys, jobs.DISTINCT_KEYS_SQL),
    "batch_count": (jobs.batch_count, jobs.BATCH_COUNT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, data_dir, name):
    job, sql = CASES[name]
    got = job(spark, data_dir).toPandas()
    want = duckdb_over(data_dir).execute(sql).df()
    assert_same_rows(got, want)


def test_sorted_outputs_are_ordered(spark, data_dir):
    rows = jobs.highest_temp(spark, data_dir).select("city_name", "dt_weather").collect()
    assert rows == sorted(rows, key=lambda r: (r[0], r[1]))
    batch = jobs.sort_batch(spark, data_dir).select("latitude", "longitude", "dt").collect()
    assert batch == sorted(batch)
