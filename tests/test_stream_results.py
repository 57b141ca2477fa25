"""Final results of the response streams over whole tables, against plain Python."""

import datetime
from collections import Counter

import pandas as pd

import brute_force as B
from helpers import assert_same_rows, duckdb_over
from stratus import jobs


def _ts(v):
    return None if v is None else datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=int(v))


def test_weather_ingest_stream(spark, data_dir):
    con = duckdb_over(data_dir)
    places = {}
    for p in con.execute("select * from gazetteer order by place_id desc").df().itertuples():
        places[(p.lat, p.lon)] = p
    best = {}
    for r in con.execute("select * from history_responses where units = 'metric'").df().itertuples():
        place = places.get((r.lat, r.lon))
        if place is None or B.status(r.body) != "ok":
            continue
        m = B.current_members(r.body)
        key = (r.lat, r.lon, m["dt"])
        rank = (r.fetched_at, r.response_id)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, place, m)
    rows = []
    for (lat, lon, dt), (_, p, m) in best.items():
        rows.append({
            "city_name": p.name, "state_name": p.state if isinstance(p.state, str) else "", "country_code": p.country,
            "latitude": lat, "longitude": lon, **{k: m[k] for k in (
                "dt", "sunrise", "sunset", "temp", "feels_like", "pressure", "humidity", "dew_point", "uvi", "clouds",
                "visibility", "wind_speed", "wind_deg", "wind_gust", "snow_1h")},
            "dt_weather": _ts(m["dt"]), "dt_sunrise": _ts(m["sunrise"]), "dt_sunset": _ts(m["sunset"]),
        })
    got = jobs.weather_ingest_stream(spark, data_dir)
    assert_same_rows(got.toPandas(), pd.DataFrame(rows, columns=got.columns))


def test_response_status_stream(spark, data_dir):
    df = duckdb_over(data_dir).execute("select * from history_responses").df().drop_duplicates("response_id")
    counts = Counter(
        ((datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=int(r.request_dt))).date(), B.status(r.body))
        for r in df.itertuples()
    )
    want = pd.DataFrame([(d, s, n) for (d, s), n in counts.items()], columns=["obs_date", "status", "responses"])
    assert_same_rows(jobs.response_status_stream(spark, data_dir).toPandas(), want)
