"""Response decoding and the window ingest, checked row by row against plain Python."""

import datetime

import pandas as pd
import pytest

import brute_force as B
from helpers import assert_same_rows, duckdb_over
from stratus import jobs
from stratus.plans import locations, requests

GRID_SQL = "with resolved as (" + locations.GEOCODE_LOOKUP_SQL + ")\n" + requests.REQUEST_GRID_SQL


@pytest.fixture(scope="module")
def responses(data_dir):
    con = duckdb_over(data_dir)
    df = con.execute("select * from history_responses").df()
    return df.drop_duplicates("response_id").reset_index(drop=True)


def _epoch_ts(v):
    return None if v is None else datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=int(v))


def test_json_response_scan(spark, data_dir, responses):
    rows = []
    for r in responses.itertuples():
        st = B.status(r.body)
        m = B.current_members(r.body) if st == "ok" else {}
        rows.append({
            "response_id": r.response_id, "fetched_at": r.fetched_at, "status": st,
            "dt": m.get("dt"), "sunrise": m.get("sunrise"), "sunset": m.get("sunset"), "temp": m.get("temp"),
            "hourly_count": None if st == "bad_json" else B.hourly_count(r.body),
        })
    want = pd.DataFrame(rows, columns=["response_id", "fetched_at", "status", "dt", "sunrise", "sunset", "temp", "hourly_count"])
    got = jobs.json_response_scan(spark, data_dir).toPandas()
    assert_same_rows(got, want)


def _cells(data_dir):
    return duckdb_over(data_dir).execute(GRID_SQL).df()


def _matches(cell, responses):
    m = responses[
        (responses.lat == cell.latitude) & (responses.lon == cell.longitude)
        & (responses.request_dt == cell.request_dt) & (responses.units == "metric")
    ]
    return [dict(r._asdict(), status=B.status(r.body)) for r in m.itertuples()]


def test_response_status(spark, data_dir, responses):
    rows = []
    for cell in _cells(data_dir).itertuples():
        matched = _matches(cell, responses)
        ok = B.latest([m for m in matched if m["status"] == "ok"])
        if ok is not None:
            rows.append((cell.location_id, cell.request_dt, "ok", ok["response_id"]))
        elif not matched:
            rows.append((cell.location_id, cell.request_dt, "no_response", None))
        else:
            last = B.latest(matched)
            rows.append((cell.location_id, cell.request_dt, last["status"], last["response_id"]))
    want = pd.DataFrame(rows, columns=["location_id", "request_dt", "status", "response_id"])
    assert_same_rows(jobs.response_status(spark, data_dir).toPandas(), want)


def test_weather_ingest(spark, data_dir, responses):
    names = duckdb_over(data_dir).execute(locations.GEOCODE_LOOKUP_SQL).df().set_index("location_id")
    candidates = []
    for cell in _cells(data_dir).itertuples():
        ok = B.latest([m for m in _matches(cell, responses) if m["status"] == "ok"])
        if ok is not None:
            candidates.append((cell, ok))
    best = {}
    for cell, ok in candidates:
        members = B.current_members(ok["body"])
        key = (cell.latitude, cell.longitude, members["dt"])
        rank = (ok["fetched_at"], ok["response_id"], -cell.place_id)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, cell, members)
    rows = []
    for (lat, lon, dt), (_, cell, m) in best.items():
        place = names.loc[cell.location_id]
        rows.append({
            "city_name": place.city_name, "state_name": place.state_name, "country_code": place.country_code,
            "latitude": lat, "longitude": lon, "dt": dt, "sunrise": m["sunrise"], "sunset": m["sunset"],
            "temp": m["temp"], "feels_like": m["feels_like"], "pressure": m["pressure"], "humidity": m["humidity"],
            "dew_point": m["dew_point"], "uvi": m["uvi"], "clouds": m["clouds"], "visibility": m["visibility"],
            "wind_speed": m["wind_speed"], "wind_deg": m["wind_deg"], "wind_gust": m["wind_gust"],
            "snow_1h": m["snow_1h"], "dt_weather": _epoch_ts(dt), "dt_sunrise": _epoch_ts(m["sunrise"]),
            "dt_sunset": _epoch_ts(m["sunset"]),
        })
    got = jobs.weather_ingest(spark, data_dir)
    want = pd.DataFrame(rows, columns=got.columns)
    assert_same_rows(got.toPandas(), want)
    keys = got.select("latitude", "longitude", "dt").collect()
    assert keys == sorted(keys)


def test_ingest_rejects_complete_the_grid(spark, data_dir):
    """Accepted cells plus rejected cells equal resolved locations times dates."""
    grid = jobs.request_grid(spark, data_dir)
    rejects = jobs.ingest_rejects(spark, data_dir)
    failed = rejects.where("status <> 'unresolved'")
    ok = jobs.response_status(spark, data_dir).where("status = 'ok'")
    assert failed.count() + ok.count() == grid.count()
    status = jobs.response_status(spark, data_dir).where("status <> 'ok'").select("location_id", "request_dt", "status", "response_id")
    assert sorted(failed.select("location_id", "request_dt", "status", "response_id").collect()) == sorted(status.collect())
    unresolved = {r[0] for r in rejects.where("status = 'unresolved'").select("location_id").collect()}
    resolved = {r[0] for r in jobs.geocode_lookup(spark, data_dir).select("location_id").collect()}
    specs = {r[0] for r in jobs.location_source(spark, data_dir).select("location_id").collect()}
    assert unresolved == specs - resolved


def test_negative_window_is_refused(spark, data_dir):
    from stratus.plans import ingest
    from stratus.sources.tables import read_table

    with pytest.raises(ValueError):
        ingest.ingest(*(read_table(spark, data_dir, t) for t in ("location_specs", "gazetteer", "history_responses")), "2024-06-30", -1)


def test_bodies_that_are_not_one_json_object_are_rejected(spark):
    from stratus.sources.responses import decode

    current = '{"dt":1,"sunrise":1,"sunset":2,"temp":%s}'
    good = '{"lat":1,"current":' + current % "3.5" + "}"
    # Bodies corrupted on purpose.
    bodies = {
        good: "ok",
        good + " \n": "ok",
        good.replace("3.5", "NaN"): "ok",
        good + " trailing": "bad_json",
        good + good: "bad_json",
        good.replace('"', "'"): "bad_json",
        good.replace("3.5", '"NaN"'): "bad_json",
        '{"lat":1,"current":"' + (current % "3.5").replace('"', '\\"') + '"}': "no_current",
        good[:-1]: "bad_json",
        "[1]": "bad_json",
        "null": "bad_json",
    }
    rows = decode(spark.createDataFrame([(body,) for body in bodies], "body string")).select("body", "status").collect()
    assert {row["body"]: row["status"] for row in rows} == bodies


def test_no_shuffle_of_the_ingest_carries_a_body(spark, data_dir):
    plan = jobs.weather_ingest(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString()
    for line in plan.splitlines():
        if "Join" in line or "Repartition" in line:
            assert "body" not in line
    physical = jobs.response_status(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    above_join = physical[: physical.index("from_json")]
    assert "Join" in above_join and "body#" not in above_join[: above_join.rindex("Exchange")]


GOOD_BODY = '{"current": {"dt": 86400, "temp": 1.5, "weather": []}, "hourly": [{"dt": 86400, "weather": [{"id": 800}]}]}'

#: Made-up text around a good body, with the status it leads to.
AROUND = {
    "%s": "ok", " %s\n": "ok", "": "bad_json", "null": "bad_json", "[%s]": "bad_json", "%s %s": "bad_json", "%s, %s": "bad_json",
    '%s, "x": 1': "bad_json", "%s}": "bad_json", "%s} junk": "bad_json", "%s junk": "bad_json", "%s]": "bad_json", "%s,": "bad_json",
    '%s, {"size": 5}]}': "bad_json", "x%s": "bad_json",
}
