"""The set-based replay of a year of daily runs against running them one by one in Python."""

import datetime
from collections import Counter, defaultdict

import pandas as pd

import brute_force as B
from helpers import assert_same_rows, canonical, duckdb_over
from stratus import jobs, schemas
from stratus.plans import locations

EPOCH = datetime.date(1970, 1, 1)


def _ts(v):
    return None if v is None else datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=int(v))


def _flat(place, lat, lon, m):
    return {
        "city_name": place.city_name, "state_name": place.state_name, "country_code": place.country_code,
        "latitude": lat, "longitude": lon, "dt": m["dt"], "sunrise": m["sunrise"], "sunset": m["sunset"],
        "temp": m["temp"], "feels_like": m["feels_like"], "pressure": m["pressure"], "humidity": m["humidity"],
        "dew_point": m["dew_point"], "uvi": m["uvi"], "clouds": m["clouds"], "visibility": m["visibility"],
        "wind_speed": m["wind_speed"], "wind_deg": m["wind_deg"], "wind_gust": m["wind_gust"], "snow_1h": m["snow_1h"],
        "dt_weather": _ts(m["dt"]), "dt_sunrise": _ts(m["sunrise"]), "dt_sunset": _ts(m["sunset"]),
    }


def runs_in_order(data_dir):
    """The store by key, changed in place, and after each daily run its date and the rows that it replaced."""
    con = duckdb_over(data_dir)
    resolved = con.execute(locations.GEOCODE_LOOKUP_SQL).df()
    responses = con.execute("select * from history_responses where units = 'metric'").df().drop_duplicates("response_id")
    by_cell = defaultdict(list)
    for r in responses.itertuples():
        row = r._asdict()
        row["status"] = B.status(r.body)
        by_cell[(r.lat, r.lon, int(r.request_dt), r.fetched_at.date())].append(row)
    weather = con.execute("select * from weather").df()
    store = defaultdict(list)
    for row in weather.to_dict("records"):
        store[(row["latitude"], row["longitude"], row["dt"])].append(row)
    day = datetime.date(2024, 1, 1)
    while day <= datetime.date(2024, 12, 31):
        batch = {}
        for place in resolved.itertuples():
            for back in range(5):
                request_dt = (day - datetime.timedelta(days=back) - EPOCH).days * 86400
                ok = B.latest([m for m in by_cell[(place.latitude, place.longitude, request_dt, day)] if m["status"] == "ok"])
                if ok is None:
                    continue
                members = B.current_members(ok["body"])
                key = (place.latitude, place.longitude, members["dt"])
                rank = (ok["fetched_at"], ok["response_id"], -place.place_id)
                if key not in batch or rank > batch[key][0]:
                    batch[key] = (rank, _flat(place, place.latitude, place.longitude, members))
        replaced = {key: store[key] for key in batch}
        for key, (_, row) in batch.items():
            store[key] = [row]
        yield day, replaced, store
        day += datetime.timedelta(days=1)


def test_replay_daily_runs_equals_runs_in_order(spark, data_dir):
    for _, _, store in runs_in_order(data_dir):
        pass
    got = jobs.replay_daily_runs(spark, data_dir)
    want = pd.DataFrame([r for rows in store.values() for r in rows], columns=got.columns)
    assert_same_rows(got.toPandas(), want)


def as_text(rows, columns):
    return Counter(canonical(pd.DataFrame(rows, columns=columns), sort=False).itertuples(index=False, name=None))


def test_load_changes_are_the_difference_that_each_run_makes(spark, data_dir):
    want = Counter()
    for day, replaced, store in runs_in_order(data_dir):
        before = as_text([row for rows in replaced.values() for row in rows], schemas.WEATHER_COLUMNS)
        after = as_text([row for key in replaced for row in store[key]], schemas.WEATHER_COLUMNS)
        for change, surplus in (("removed", before - after), ("added", after - before)):
            want.update({(str(pd.Timestamp(day)), change, *row): count for row, count in surplus.items()})
    got = jobs.load_changes(spark, data_dir).toPandas()
    assert Counter(canonical(got, sort=False).itertuples(index=False, name=None)) == want


def hottest(store):
    """The monthly report over the whole store, in plain Python."""
    best = {}
    for row in (row for rows in store.values() for row in rows):
        temp = None if pd.isna(row["temp"]) else row["temp"]
        group = (row["city_name"], f"{row['dt_weather']:%Y-%m}")
        rank = (temp is None, -(temp or 0), pd.Timestamp(row["dt_weather"]), row["latitude"], row["longitude"])
        entry = (rank, row["city_name"], pd.Timestamp(row["dt_weather"]), temp)
        best[group] = min(best.get(group, entry), entry, key=lambda entry: entry[0])
    return {entry[1:] for entry in best.values()}


def test_report_timeline_gives_the_report_after_every_run(spark, data_dir):
    timeline = [tuple(row) for row in jobs.report_timeline(spark, data_dir).collect()]
    reports = {day: hottest(store) for day, _, store in runs_in_order(data_dir)}
    for day, report in reports.items():
        standing = [(city, pd.Timestamp(at), temp) for city, at, temp, first, last in timeline if first <= day <= last]
        assert len(standing) == len(report) and set(standing) == report, day
    one = datetime.timedelta(days=1)
    ends = {(*row[:3], row[4] + one) for row in timeline}
    assert not ends & {(*row[:3], row[3]) for row in timeline}, "a series was cut although its row stayed"
