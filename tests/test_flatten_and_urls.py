"""Flattened responses, epochs, request addresses and distinct-count estimates against plain Python."""

import datetime

import numpy as np
import pandas as pd
import pytest

import brute_force as B
from helpers import assert_same_rows, duckdb_over
from stratus import jobs
from stratus.plans import locations, requests

BASE = "https://weather.example.invalid"
MEMBERS = ["dt", "sunrise", "sunset", "temp", "feels_like", "pressure", "humidity", "dew_point", "uvi", "clouds",
           "visibility", "wind_speed", "wind_deg", "wind_gust"]


@pytest.fixture(scope="module")
def ok_responses(data_dir):
    df = duckdb_over(data_dir).execute("select * from history_responses").df().drop_duplicates("response_id")
    return [r for r in df.itertuples() if B.status(r.body) == "ok"]


def _rain(cur, name):
    v = cur.get(name)
    return B._number(v.get("1h")) if isinstance(v, dict) else None


def test_flatten_nested(spark, data_dir, ok_responses):
    rows = []
    for r in ok_responses:
        m = B.current_members(r.body)
        cur = B.parse(r.body)["current"]
        base = {"response_id": r.response_id, **{k: m[k] for k in MEMBERS}}
        weather = cur.get("weather") if isinstance(cur.get("weather"), list) and cur.get("weather") else [None]
        for w in weather:
            w = w if isinstance(w, dict) else {}
            rows.append({**base, "weather_id": B._bigint(w.get("id")), "weather_main": w.get("main"),
                         "weather_description": w.get("description"), "weather_icon": w.get("icon"),
                         "rain_1h": _rain(cur, "rain"), "snow_1h": _rain(cur, "snow")})
    got = jobs.flatten_nested(spark, data_dir)
    assert_same_rows(got.toPandas(), pd.DataFrame(rows, columns=got.columns))


def test_epoch_to_timestamp(spark, data_dir, ok_responses):
    def ts(v):
        return None if v is None else datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=v)

    rows = []
    for r in ok_responses:
        m = B.current_members(r.body)
        rows.append((r.response_id, m["dt"], m["sunrise"], m["sunset"], ts(m["dt"]), ts(m["sunrise"]), ts(m["sunset"])))
    got = jobs.epoch_to_timestamp(spark, data_dir)
    assert_same_rows(got.toPandas(), pd.DataFrame(rows, columns=got.columns))


def _form(text: str) -> str:
    out = []
    for b in text.encode("utf-8"):
        c = chr(b)
        if c.isascii() and (c.isalnum() or c in ".-*_"):
            out.append(c)
        elif c == " ":
            out.append("+")
        else:
            out.append(f"%{b:02X}")
    return "".join(out)


def _decimal(x: float) -> str:
    return np.format_float_positional(x, unique=True, trim="0")


def test_request_urls(spark, data_dir):
    con = duckdb_over(data_dir)
    grid = con.execute("with resolved as (" + locations.GEOCODE_LOOKUP_SQL + ")\n" + requests.REQUEST_GRID_SQL).df()
    query = con.execute(locations.GEOCODE_QUERY_SQL).df().set_index("location_id")["query"]
    units = con.execute(locations.NORMALIZE_UNITS_SQL).df().set_index("location_id")["units_norm"]
    rows = []
    for c in grid.itertuples():
        rows.append((
            c.location_id, c.request_dt,
            f"{BASE}/geo/1.0/direct?q={_form(query[c.location_id])}&limit=1",
            f"{BASE}/data/2.5/onecall/timemachine?lat={_decimal(c.latitude)}&lon={_decimal(c.longitude)}"
            f"&dt={c.request_dt}&units={units[c.location_id]}",
        ))
    got = jobs.request_urls(spark, data_dir)
    assert_same_rows(got.toPandas(), pd.DataFrame(rows, columns=got.columns))


def test_approx_distinct_keys_within_five_percent(spark, data_dir):
    exact = duckdb_over(data_dir).execute(
        "select count(distinct latitude), count(distinct longitude), count(distinct dt),"
        " (select count(*) from (select distinct latitude, longitude, dt from weather)) from weather"
    ).fetchone()
    got = jobs.approx_distinct_keys(spark, data_dir).first()
    for estimate, truth in zip(got, exact):
        assert abs(estimate - truth) <= 0.05 * truth
