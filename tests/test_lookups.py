"""Nearest readings in time and nearest places, against comparisons of all rows in plain Python."""

import datetime
import math
import os
import random
import unicodedata

import pandas as pd
import pytest

import brute_force as B
from helpers import assert_same_rows, duckdb_over
from stratus import jobs
from stratus.operators.asof import latest_before
from stratus.operators.nearest import nearest_places
from stratus.operators.ranking import desc
from stratus.plans import daily, ingest, locations, requests, summaries
from stratus.sources.tables import read_table


def test_latest_earlier_reading_equals_a_nested_loop(spark):
    """Made-up readings with repeated times, one busy place, and rows with null keys."""
    chance = random.Random(1)
    places = ["hot"] * 6 + ["a", "b", None]
    readings = [(chance.choice(places), chance.choice([None, *range(-50, 300)]), chance.randint(1, 5), i) for i in range(600)]
    rows = [(i, chance.choice([*places, "unknown"]), chance.choice([None, *range(-60, 330)])) for i in range(500)]
    got = latest_before(
        spark.createDataFrame(rows, "id int, place string, at long"),
        spark.createDataFrame(readings, "place string, at long, version int, number int"),
        ["place"], "at", 10, [desc("version"), desc("number")],
    )
    assert got.columns == ["id", "place", "at", "reading"]

    def best(place, at):
        known = [r for r in readings if place is not None and r[0] == place and at is not None and r[1] is not None and at - 10 <= r[1] <= at]
        return max((r[1:] for r in known), default=None)

    assert {row.id: row.reading and tuple(row.reading) for row in got.collect()} == {i: best(place, at) for i, place, at in rows}


def km(a, b):
    up, other = math.radians(a[0]), math.radians(b[0])
    half = math.sin((other - up) / 2) ** 2 + math.cos(up) * math.cos(other) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(half)))


@pytest.mark.parametrize("max_km", [60.0, 2500.0, 30000.0])
def test_nearest_places_equal_a_comparison_of_all_pairs(spark, max_km):
    """Made-up places around the poles, the date line and one crowded town."""
    chance = random.Random(2)
    spots = [(chance.uniform(-90, 90), chance.uniform(-180, 180)) for _ in range(60)]
    spots += [(chance.choice([-1, 1]) * chance.uniform(88, 90), chance.uniform(-180, 180)) for _ in range(40)]
    spots += [(chance.uniform(-5, 5), chance.choice([-1, 1]) * chance.uniform(179, 180)) for _ in range(40)]
    spots += [(50 + chance.gauss(0, 0.1), 10 + chance.gauss(0, 0.1)) for _ in range(200)]
    places = {number: spot for number, spot in enumerate(spots[::2] + spots[:20:2])}
    points = spots[1::2] + [(lat, lon + 360) for lat, lon in spots[1::2]] + [(90.0, 0.0), (0.0, 180.0), (0.0, 90.0)]
    got = nearest_places(
        spark.createDataFrame(points + points[:5], "lat double, lon double"),
        spark.createDataFrame([(number, *spot) for number, spot in places.items()], "place_id long, lat double, lon double"),
        max_km,
    ).collect()
    want = {}
    for point in points:
        distance, place = min((round(km(point, spot), 6), number) for number, spot in places.items())
        if distance <= max_km:
            want[point] = (place, pytest.approx(distance, abs=1e-5))
    assert len(got) == len(want) and {(row.lat, row.lon): (row.place_id, row.distance_km) for row in got} == want


@pytest.fixture(scope="module")
def usable(data_dir):
    """The good responses in metric units, each once, with the members of ``current``."""
    df = duckdb_over(data_dir).execute("select * from history_responses where units = 'metric'").df().drop_duplicates("response_id")
    good = [row for row in df.to_dict("records") if B.status(row["body"]) == "ok"]
    return [row | {name: value for name, value in B.current_members(row["body"]).items() if name in ("dt", "temp")} for row in good]


def test_complete_daily_series(spark, data_dir, usable):
    places = duckdb_over(data_dir).execute("select distinct place_id, latitude, longitude from (" + locations.GEOCODE_LOOKUP_SQL + ")").fetchall()
    by_place = {}
    for row in usable:
        by_place.setdefault((row["lat"], row["lon"]), []).append(row)
    rows = []
    for place_id, *place in places:
        known = by_place.get(tuple(place), [])
        for day in range(366):
            at = 1704067200 + day * 86400
            answer = max((r for r in known if r["request_dt"] == at), key=lambda r: (r["fetched_at"], r["response_id"]), default=None)
            earlier = [r for r in known if r["temp"] is not None and at - 48 * 3600 <= r["dt"] <= at]
            taken = answer or max(earlier, key=lambda r: (r["dt"], r["fetched_at"], r["response_id"]), default=None)
            source = "answer" if answer else "earlier" if taken else "none"
            rows.append((place_id, *place, at, source, *([taken[c] for c in ("response_id", "dt", "temp")] if taken else [None] * 3)))
    got = jobs.complete_daily_series(spark, data_dir).toPandas()
    assert_same_rows(got, pd.DataFrame(rows, columns=got.columns))


def test_nearest_place(spark, data_dir, usable):
    gazetteer = duckdb_over(data_dir).execute("select place_id, name, lat, lon from gazetteer").fetchall()
    known = {place[2:] for place in gazetteer}
    want = {}
    for row in usable:
        point = (row["lat"], row["lon"])
        if point not in known:
            distance, place_id, name = min((round(km(point, place[2:]), 6), *place[:2]) for place in gazetteer)
            want[row["response_id"]] = (place_id, name, pytest.approx(distance, abs=1e-5)) if distance <= 500 else (None, None, None)
    got = jobs.nearest_place(spark, data_dir).collect()
    assert want and len(got) == len(want) and {row[0]: tuple(row[3:]) for row in got} == want


def test_missing_days_as_ranges(spark, data_dir):
    missing = {(row.place_id, row.request_dt) for row in jobs.missing_requests(spark, data_dir).collect()}
    ranges = jobs.refetch_ranges(spark, data_dir).collect()
    epoch = datetime.date(1970, 1, 1)
    listed = [(row.place_id, ((row.first_date - epoch).days + i) * 86400) for row in ranges for i in range(row.days)]
    assert len(listed) == len(missing) and set(listed) == missing
    assert all((row.last_date - row.first_date).days == row.days - 1 for row in ranges)
    after = {(row.place_id, row.last_date + datetime.timedelta(days=1)) for row in ranges}
    assert not after & {(row.place_id, row.first_date) for row in ranges}
    assert requests.refetch_ranges(jobs.missing_requests(spark, data_dir).where("false")).count() == 0


def test_versions_give_what_was_known_at_each_moment(spark, data_dir, usable):
    known_places = set(duckdb_over(data_dir).execute("select lat, lon from gazetteer").fetchall())
    located = [row for row in usable if (row["lat"], row["lon"]) in known_places]
    fetched = sorted(row["fetched_at"].to_pydatetime() for row in located)
    moments = [fetched[0] - datetime.timedelta(seconds=1), *fetched[:: len(fetched) // 5], fetched[-1]]
    versions = jobs.observation_versions(spark, data_dir).persist()
    got = {}
    for row in daily.known_at(versions, [*moments, moments[1]]).select("moment", "latitude", "longitude", "dt", "response_id", "temp").collect():
        assert (row.moment, *row[1:4]) not in got, "one version of a key is known at a time"
        got[row.moment, *row[1:4]] = (row.response_id, row.temp)
    want = {}
    for moment in moments:
        for row in sorted((row for row in located if row["fetched_at"] <= moment), key=lambda row: (row["fetched_at"], row["response_id"])):
            want[moment, row["lat"], row["lon"], row["dt"]] = (row["response_id"], row["temp"])
    assert got == want
    assert versions.count() == len({(row["lat"], row["lon"], row["dt"], row["fetched_at"]) for row in located})


def test_figures_from_date_summaries_are_close_to_exact_ones(spark, data_dir):
    rows = duckdb_over(data_dir).execute("select dt_weather::date, temp, (latitude, longitude) from weather").fetchall()
    got = jobs.rolling_temp_summary(spark, data_dir).collect()
    assert {row.end_date for row in got} == {row[0] for row in rows} and len(got) == len({row[0] for row in rows})
    for row in got:
        window = [r for r in rows if 0 <= (row.end_date - r[0]).days < 30]
        temps = [temp for _, temp, _ in window if temp is not None]
        assert row.readings == len(temps) and row.places == pytest.approx(len({str(place) for *_, place in window}), rel=0.05)
        for value, rank in ((row.median_temp, 0.5), (row.p90_temp, 0.9)) if temps else ():
            assert sum(t < value for t in temps) <= (rank + 0.02) * len(temps) and sum(t <= value for t in temps) >= (rank - 0.02) * len(temps)


def test_summaries_of_other_dates_stay(spark, tmp_path):
    """Made-up history; the second load holds one date only, without temperatures."""
    path, schema = str(tmp_path / "summaries"), "latitude double, longitude double, dt_weather timestamp_ntz, temp double"
    day = datetime.datetime(2024, 3, 1)
    later = day + datetime.timedelta(days=1)
    summaries.store_summaries(spark.createDataFrame([(1.0, 2.0, day, 3.0), (1.0, 2.0, later, 5.0), (1.0, 3.0, later, 7.0)], schema), path)
    summaries.store_summaries(spark.createDataFrame([(1.0, 2.0, later, None)], schema), path)
    stored = spark.read.parquet(path)
    assert [tuple(row)[1:4] for row in summaries.trailing_figures(stored, 1).orderBy("end_date").collect()] == [(1, 3.0, 3.0), (0, None, None)]
    assert [tuple(row)[1:4] for row in summaries.trailing_figures(stored, 2).orderBy("end_date").collect()] == [(1, 3.0, 3.0)] * 2


def test_overdue_requests(spark, data_dir, usable):
    places = duckdb_over(data_dir).execute("select distinct place_id, latitude, longitude from (" + locations.GEOCODE_LOOKUP_SQL + ")").fetchall()
    start, five = datetime.datetime(2024, 1, 1), datetime.timedelta(days=5)
    in_time = {(r["lat"], r["lon"], r["request_dt"]) for r in usable if r["fetched_at"] < pd.Timestamp(r["request_dt"], unit="s") + five}
    want = {
        (*place, 1704067200 + day * 86400, start + datetime.timedelta(days=day) + five)
        for place in places for day in range(366) if (*place[1:], 1704067200 + day * 86400) not in in_time
    }
    got = [tuple(row) for row in jobs.overdue_requests(spark, data_dir).collect()]
    assert len(got) == len(want) and set(got) == want


def plain_edits(a, b):
    """0, 1 or 2 for more edits between two texts."""
    if a == b:
        return 0
    short, long = sorted((a, b), key=len)
    replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    return 1 if replaced or any(long[:i] + long[i + 1 :] == short for i in range(len(long))) else 2


def test_repaired_locations(spark, data_dir):
    con = duckdb_over(data_dir)
    resolved = {row[0] for row in con.execute("select location_id from (" + locations.GEOCODE_LOOKUP_SQL + ")").fetchall()}
    places = con.execute("select place_id, name, state, country, map_values(local_names) from gazetteer").fetchall()
    extra = spark.createDataFrame([(-1, " , ,"), (-2, None), (-3, f"  {places[0][1].upper()}x ,,")], "location_id long, spec string")
    specs = read_table(spark, data_dir, "location_specs").select("location_id", "spec").union(extra)

    def plain(text):
        return unicodedata.normalize("NFC", text or "").lower().strip(" ")

    want = {}
    for location_id, spec in specs.collect():
        if location_id in resolved:
            continue
        city, state, country = map(plain, [*(spec or "").split(","), "", ""][:3])
        fitting = [
            (min(plain_edits(city, plain(name)) for name in [place[1], *(place[4] or [])] if name is not None), *place[:4])
            for place in places
            if city and (not state or place[2] is not None and state == plain(place[2])) and (not country or country == plain(place[3]))
        ]
        edits, place_id, name, in_state, in_country = min((f for f in fitting if f[0] < 2), default=[None] * 5)
        want[location_id] = (spec, place_id, edits, None if place_id is None else f"{name},{in_state or ''},{in_country}")
    got = locations.repair_locations(specs, read_table(spark, data_dir, "gazetteer")).collect()
    assert len(got) == len(want) and {row[0]: tuple(row[1:]) for row in got} == want and want[-3][2] == 1


def test_an_ingest_decodes_each_response_once(spark, data_dir, tmp_path):
    tables = [read_table(spark, data_dir, name) for name in ("location_specs", "gazetteer", "history_responses")]
    result = ingest.ingest(*tables, "2024-06-30", 4, str(tmp_path / "requests"))
    read = {os.path.basename(os.path.dirname(file)) for file in (*result.batch.inputFiles(), *result.rejects.inputFiles())}
    assert "requests" in read and not any("history_responses" in file for file in (*result.batch.inputFiles(), *result.rejects.inputFiles()))
