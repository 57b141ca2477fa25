"""Loads, audits, rejects and flattened members over whole tables, against plain Python."""

import datetime
import json
import math
from collections import Counter, defaultdict

import pandas as pd
import pytest

import brute_force as B
from helpers import assert_same_rows, canonical, duckdb_over
from stratus import jobs
from stratus.plans import reports

KEY = ["latitude", "longitude", "dt"]


def query(data_dir, sql):
    return duckdb_over(data_dir).execute(sql).df()


@pytest.fixture(scope="module")
def weather(data_dir):
    return query(data_dir, "select * from weather")


@pytest.fixture(scope="module")
def responses(data_dir):
    return query(data_dir, "select * from history_responses").drop_duplicates("response_id")


def keys(frame):
    return list(zip(*(frame[name] for name in KEY)))


def texts(frame):
    """The rows of a frame by key, each as comparable texts."""
    found = defaultdict(list)
    for key, row in zip(keys(frame), canonical(frame, sort=False).itertuples(index=False, name=None)):
        found[key].append(row)
    return found


def test_loads_replace_the_keys_of_the_batch(spark, data_dir, weather):
    batch = jobs.weather_ingest(spark, data_dir).toPandas()
    replaced = set(keys(batch))
    kept = weather[[key not in replaced for key in keys(weather)]]
    want = pd.concat([kept.astype(object), batch.astype(object)])[list(batch.columns)]
    assert_same_rows(jobs.weather_load(spark, data_dir).toPandas(), want)
    assert_same_rows(jobs.weather_daily_run(spark, data_dir).toPandas(), want)


def test_a_run_for_today_without_responses_changes_nothing(spark, data_dir, weather):
    assert_same_rows(jobs.weather_run_today(spark, data_dir).toPandas(), weather)


def test_removing_repeats_keeps_one_unaltered_row_per_key(spark, data_dir, weather):
    stored, left = texts(weather), texts(jobs.store_dedupe(spark, data_dir).toPandas())
    assert left.keys() == stored.keys()
    assert all(len(rows) == 1 and rows[0] in stored[key] for key, rows in left.items())


def test_audit_of_the_store(spark, data_dir, weather):
    stored, expected = texts(weather), texts(jobs.weather_backfill(spark, data_dir).toPandas())
    assert all(len(rows) == 1 for rows in expected.values())
    want = {}
    for key in stored.keys() | expected.keys():
        if key not in stored or key not in expected:
            outcome = "missing" if key in expected else "unexplained"
        else:
            outcome = "equal" if set(stored[key]) == set(expected[key]) else "differs"
        want[key] = (len(stored.get(key, [])), outcome)
    found = jobs.store_audit(spark, data_dir).collect()
    assert len(found) == len(want)
    assert {(row["latitude"], row["longitude"], row["dt"]): (row["stored_rows"], row["outcome"]) for row in found} == want


def test_report_changes(spark, data_dir):
    con = duckdb_over(data_dir)
    before = con.execute(reports.HIGHEST_TEMP_SQL).df()
    con.execute("create table merged as " + jobs.UPSERT_SQL)
    con.execute("create or replace view weather as select * from merged")
    after = con.execute(reports.HIGHEST_TEMP_SQL).df()

    def version(report):
        return {
            (row.city_name, f"{row.dt_weather:%Y-%m}"): (row.dt_weather, None if pd.isna(row.temp) else row.temp)
            for row in report.itertuples()
        }

    old, new, none = version(before), version(after), (None, None)
    rows = [(*key, *old.get(key, none), *new.get(key, none)) for key in old.keys() | new.keys() if old.get(key) != new.get(key)]
    got = jobs.report_changes(spark, data_dir)
    assert_same_rows(got.toPandas(), pd.DataFrame(rows, columns=got.columns, dtype=object))


def test_report_history(spark, data_dir):
    con = duckdb_over(data_dir)
    loaded = jobs.weather_load(spark, data_dir).toPandas()
    versions = [con.execute(reports.HIGHEST_TEMP_SQL).df()]
    con.execute("create or replace view weather as select * from loaded")
    versions.append(con.execute(reports.HIGHEST_TEMP_SQL).df())
    con.execute("create table merged as " + jobs.UPSERT_SQL)
    con.execute("create or replace view weather as select * from merged")
    versions.append(con.execute(reports.HIGHEST_TEMP_SQL).df())
    for day, version in enumerate(versions, 29):
        version.insert(0, "published_at", pd.Timestamp(2024, 12, day))
    assert_same_rows(jobs.report_history(spark, data_dir).toPandas(), pd.concat(versions))


def test_hourly_history(spark, data_dir, responses):
    places = {(p.lat, p.lon): p for p in query(data_dir, "select * from gazetteer order by place_id desc").itertuples()}
    names = ["temp", "feels_like", "pressure", "humidity", "clouds", "wind_speed", "wind_deg"]

    def number(value):
        good = isinstance(value, (int, float)) and not isinstance(value, bool) and not math.isnan(value)
        return value if good else None

    best = {}
    for r in responses[responses["units"] == "metric"].itertuples():
        hours = (B.parse(r.body) or {}).get("hourly")
        for at, hour in enumerate(hours if isinstance(hours, list) else []):
            if (r.lat, r.lon) in places and number(hour.get("dt")) is not None:
                key, rank = (r.lat, r.lon, hour["dt"]), (r.fetched_at, r.response_id, at)
                if key not in best or rank > best[key][0]:
                    best[key] = (rank, [number(hour.get(name)) for name in names])
    rows = []
    for (lat, lon, dt), (_, members) in best.items():
        place = places[(lat, lon)]
        state = place.state if isinstance(place.state, str) else ""
        time = datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=dt)
        rows.append((place.name, state, place.country, lat, lon, dt, *members, time))
    got = jobs.hourly_history(spark, data_dir)
    assert_same_rows(got.toPandas(), pd.DataFrame(rows, columns=got.columns, dtype=object))


def test_stream_quarantine(spark, data_dir, responses):
    places = set(query(data_dir, "select distinct lat, lon from gazetteer").itertuples(index=False, name=None))
    rows = []
    for r in responses[responses["units"] == "metric"].itertuples():
        status = B.status(r.body)
        if status == "ok" and (r.lat, r.lon) not in places:
            status = "unresolved"
        if status != "ok":
            rows.append((r.response_id, r.lat, r.lon, r.request_dt, r.fetched_at, r.http_status, status, r.body))
    got = jobs.stream_quarantine(spark, data_dir)
    assert_same_rows(got.toPandas(), pd.DataFrame(rows, columns=got.columns, dtype=object))


def test_members_of_current(spark, data_dir, responses):
    good = {r.response_id: r.body for r in responses.itertuples() if B.status(r.body) == "ok"}
    whole = jobs.extract_current(spark, data_dir)
    flat = jobs.flatten_struct(spark, data_dir)
    assert jobs.drop_nested_fields(spark, data_dir).columns == [name for name in whole.columns if name not in ("rain", "weather")]
    members = [{"response_id": number, **B.current_members(body)} for number, body in good.items()]
    assert_same_rows(flat.toPandas(), pd.DataFrame(members, dtype=object)[flat.columns])
    conditions = Counter(
        (number, condition["id"], condition["description"])
        for number, body in good.items()
        for condition in json.loads(body)["current"].get("weather") or []
    )
    exploded = jobs.explode_array(spark, data_dir).select("response_id", "weather.id", "weather.description")
    assert Counter(map(tuple, exploded.where("id is not null").collect())) == conditions
