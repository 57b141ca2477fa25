"""Response diagnostics and the refetch plan against plain Python over the same rows."""

import datetime
from collections import Counter, defaultdict

import pandas as pd
import pytest

import brute_force as B
from helpers import assert_same_rows, duckdb_over
from stratus import jobs
from stratus.plans import locations


@pytest.fixture(scope="module")
def responses(data_dir):
    df = duckdb_over(data_dir).execute("select * from history_responses").df()
    return df.drop_duplicates("response_id").reset_index(drop=True)


def test_duplicate_fetches(spark, data_dir, responses):
    groups = defaultdict(list)
    for r in responses.itertuples():
        groups[(r.lat, r.lon, r.request_dt, r.units)].append(r)
    rows = []
    for (lat, lon, request_dt, units), rs in groups.items():
        if len(rs) >= 2:
            rows.append((lat, lon, request_dt, units, len(rs), sum(B.status(r.body) == "ok" for r in rs),
                         min(r.fetched_at for r in rs), max(r.fetched_at for r in rs)))
    got = jobs.duplicate_fetches(spark, data_dir)
    assert_same_rows(got.toPandas(), pd.DataFrame(rows, columns=got.columns))


def test_missing_requests(spark, data_dir, responses):
    places = duckdb_over(data_dir).execute(locations.GEOCODE_LOOKUP_SQL).df()[["place_id", "latitude", "longitude"]].drop_duplicates()
    good = {(r.lat, r.lon, r.request_dt) for r in responses.itertuples() if r.units == "metric" and B.status(r.body) == "ok"}
    rows = []
    day = datetime.date(2024, 1, 1)
    while day.year == 2024:
        midnight = (day - datetime.date(1970, 1, 1)).days * 86400
        for p in places.itertuples():
            if (p.latitude, p.longitude, midnight) not in good:
                rows.append((p.place_id, p.latitude, p.longitude, midnight))
        day += datetime.timedelta(days=1)
    got = jobs.missing_requests(spark, data_dir)
    assert_same_rows(got.toPandas(), pd.DataFrame(rows, columns=got.columns))


def test_hourly_observations(spark, data_dir, responses):
    rows = []
    for r in responses.itertuples():
        for h in B.hourly_rows(r.body):
            rows.append({"response_id": r.response_id, "lat": r.lat, "lon": r.lon, "units": r.units, **h})
    got = jobs.hourly_observations(spark, data_dir)
    assert_same_rows(got.toPandas(), pd.DataFrame(rows, columns=got.columns))


def test_response_schema_inference(spark, data_dir, responses):
    counts = Counter()
    for r in responses.itertuples():
        counts.update(B.json_paths(r.body))
    want = pd.DataFrame([(p, t, n) for (p, t), n in counts.items()], columns=["path", "json_type", "bodies"])
    assert_same_rows(jobs.response_schema_inference(spark, data_dir).toPandas(), want)
