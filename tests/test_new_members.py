"""Flat rows with members that no schema declares, against plain Python."""

import json
import math

import pandas as pd
from pyspark.sql import functions as F

import brute_force as B
from helpers import assert_same_rows, duckdb_over
from stratus import jobs, schemas
from stratus.plans import new_members

NESTED = ("rain", "weather", "snow")


def leaves(member, prefix=""):
    """The values of a member at any depth; null and NaN count as absent."""
    for name, value in member.items():
        if isinstance(value, dict):
            yield from leaves(value, f"{prefix}{name}_")
        elif value is not None and not (isinstance(value, float) and math.isnan(value)):
            yield prefix + name, value


def test_every_member_becomes_a_column(spark, data_dir):
    con = duckdb_over(data_dir)
    places = {(p.lat, p.lon): p for p in con.execute("select * from gazetteer order by place_id desc").df().itertuples()}
    best, found = {}, set()
    for r in con.execute("select * from later_responses where units = 'metric'").df().itertuples():
        if B.status(r.body) != "ok" or (r.lat, r.lon) not in places:
            continue
        current = json.loads(r.body)["current"]
        declared = [name for name, _ in schemas.CURRENT_MEMBERS]
        new = dict(leaves({name: value for name, value in current.items() if name not in (*declared, *NESTED)}))
        found |= new.keys()
        key, rank = (r.lat, r.lon, int(current["dt"])), (r.fetched_at, r.response_id)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, {**B.current_members(r.body), **new})
    rows = []
    for (lat, lon, dt), (_, members) in best.items():
        place = places[(lat, lon)]
        names = {"city_name": place.name, "state_name": place.state if isinstance(place.state, str) else "", "country_code": place.country}
        times = {
            f"dt_{label}": None if members[name] is None else pd.Timestamp(members[name], unit="s")
            for label, name in (("weather", "dt"), ("sunrise", "sunrise"), ("sunset", "sunset"))
        }
        rows.append({**names, "latitude": lat, "longitude": lon, **dict.fromkeys(found), **members, **times})
    got = jobs.ingest_new_members(spark, data_dir)
    assert got.columns == [*schemas.WEATHER_COLUMNS, *sorted(found)]
    assert_same_rows(got.toPandas(), pd.DataFrame(rows, dtype=object)[got.columns])


def test_types_of_found_members(spark):
    texts = [
        r'{"whole": 1, "part": 2, "text": " NaN, \"NaN\" ", "deep": {"er": {"n": NaN}}, "none": null}',
        r'{"whole": NaN, "part": 2.50, "deep": {"er": {"n": 3}}, "power": 1e2, "empty": {}}',
    ]
    frame = spark.createDataFrame([(text,) for text in texts], "text string").select(new_members.without_nan(F.col("text")).alias("text"))
    assert json.loads(frame.first()[0])["text"] == ' NaN, "NaN" '
    found = new_members.found_members(frame, "text").simpleString()
    assert found == "struct<deep:struct<er:struct<n:bigint>>,empty:struct<>,none:string,part:double,power:double,text:string,whole:bigint>"
    assert len(new_members.found_members(frame.where("false"), "text")) == 0
