"""The store's ordered upsert and the streams' restart behaviour, on rows built here."""

import json
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from helpers import assert_same_rows
from stratus import schemas as S
from stratus.operators.ranking import desc
from stratus.sources import store
from stratus.streaming import status, updates


def _rows(spark, rows):
    return spark.createDataFrame(rows, "latitude double, longitude double, dt bigint, fetched_at bigint, v string")


def test_ordered_upsert_keeps_newest_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "store")
    order = [desc("fetched_at")]
    store.upsert(spark, _rows(spark, [(1.0, 1.0, 86400, 5, "a5"), (1.0, 1.0, 86400, 7, "a7"), (2.0, 2.0, 86400, 1, "b1")]), path, order=order)
    late = _rows(spark, [(1.0, 1.0, 86400, 6, "a6 arrives late"), (3.0, 3.0, 172800, 1, "c1")])
    store.upsert(spark, late, path, order=order)
    store.upsert(spark, late, path, order=order)
    got = sorted(r["v"] for r in store.scan(spark, path).collect())
    assert got == ["a7", "b1", "c1"]


def test_whole_key_upsert_keeps_untouched_repeats(spark, tmp_path):
    path = str(tmp_path / "store")
    store.write_new(_rows(spark, [(1.0, 1.0, 86400, 1, "x"), (1.0, 1.0, 86400, 1, "x"), (2.0, 2.0, 86400, 1, "y"), (2.0, 2.0, 86400, 2, "y2")]), path)
    store.upsert(spark, _rows(spark, [(2.0, 2.0, 86400, 3, "z")]), path)
    assert sorted(r["v"] for r in store.scan(spark, path).collect()) == ["x", "x", "z"]


def _write_updates(folder, name, frame):
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pandas(frame, schema=pa.schema([(f.name, _arrow(f.dataType)) for f in S.WEATHER_UPDATES.fields]), preserve_index=False)
    pq.write_table(table, os.path.join(folder, name))


def _arrow(dtype):
    return {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string(), "timestamp_ntz": pa.timestamp("us")}[dtype.simpleString()]


def _update(update_id, lat, dt, temp):
    row = {f.name: None for f in S.WEATHER_UPDATES.fields}
    row.update(update_id=update_id, city_name="Testville", state_name="", country_code="XA", latitude=lat, longitude=0.0,
               dt=dt, temp=temp, dt_weather=pd.Timestamp(dt, unit="s"))
    return row


def test_updates_stream_resumes_without_loss_or_repeats(spark, tmp_path):
    """Corrections arrive in two files; the stream is restarted between them."""
    data = str(tmp_path / "data")
    path = str(tmp_path / "store")
    ckpt = str(tmp_path / "ckpt")
    seed = spark.createDataFrame(
        [("Testville", "", "XA", 1.0, 0.0, 86400, 1.0), ("Testville", "", "XA", 1.0, 0.0, 86400, 1.0),
         ("Testville", "", "XA", 2.0, 0.0, 86400, 2.0)],
        "city_name string, state_name string, country_code string, latitude double, longitude double, dt bigint, temp double",
    )
    store.write_new(seed, path)
    os.makedirs(os.path.join(data, "weather_updates.parquet"))
    _write_updates(os.path.join(data, "weather_updates.parquet"), "part-1.parquet",
                   pd.DataFrame([_update(5, 1.0, 86400, 50.0), _update(3, 1.0, 86400, 30.0)]))
    updates.start_updates_stream(spark, data, path, ckpt)
    _write_updates(os.path.join(data, "weather_updates.parquet"), "part-2.parquet",
                   pd.DataFrame([_update(4, 1.0, 86400, 40.0), _update(6, 3.0, 86400, 60.0)]))
    updates.start_updates_stream(spark, data, path, ckpt)
    updates.start_updates_stream(spark, data, path, ckpt)
    got = sorted((r["latitude"], r["temp"]) for r in store.scan(spark, path).collect())
    assert got == [(1.0, 50.0), (2.0, 2.0), (3.0, 60.0)]


def test_status_stream_equals_batch_counts(spark, data_dir, tmp_path):
    root = str(tmp_path / "reports")
    status.start_status_stream(spark, data_dir, root, str(tmp_path / "ckpt"))
    status.start_status_stream(spark, data_dir, root, str(tmp_path / "ckpt"))
    from stratus.sources.tables import read_table

    want = status.status_counts(read_table(spark, data_dir, "history_responses")).toPandas()
    got = status.current_counts(spark, root).toPandas()
    assert_same_rows(got, want)
    total = read_table(spark, data_dir, "history_responses").select("response_id").distinct().count()
    assert int(got["responses"].sum()) == total


def test_interrupted_load_is_finished_by_the_next_load(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "store")
    store.write_new(_rows(spark, [(1.0, 1.0, 86400, 1, "old"), (2.0, 2.0, 86400, 1, "keep")]), path)

    def stop(*_args, **_kwargs):
        raise RuntimeError("stopped before the commit")

    real_commit = store._commit
    monkeypatch.setattr(store, "_commit", stop)
    try:
        store.upsert(spark, _rows(spark, [(1.0, 1.0, 86400, 2, "new")]), path)
    except RuntimeError:
        pass
    monkeypatch.setattr(store, "_commit", real_commit)
    assert store.replay_pending(spark, path) == 1
    assert sorted(r["v"] for r in store.scan(spark, path).collect()) == ["keep", "new"]
    assert store.replay_pending(spark, path) == 0


def test_empty_batch_changes_nothing_and_loads_are_idempotent(spark, tmp_path):
    path = str(tmp_path / "store")
    store.write_new(_rows(spark, [(1.0, 1.0, 86400, 1, "a"), (1.0, 1.0, 86400, 1, "a")]), path)
    store.upsert(spark, _rows(spark, []), path)
    assert sorted(r["v"] for r in store.scan(spark, path).collect()) == ["a", "a"]
    batch = _rows(spark, [(1.0, 1.0, 86400, 2, "b"), (3.0, 3.0, 172800, 2, "c")])
    store.upsert(spark, batch, path)
    once = sorted(tuple(r) for r in store.scan(spark, path).collect())
    store.upsert(spark, batch, path)
    assert sorted(tuple(r) for r in store.scan(spark, path).collect()) == once


def test_missing_store_is_created_and_broken_check_raises(spark, tmp_path):
    path = str(tmp_path / "absent")
    assert not store.table_exists(spark, path)
    store.upsert(spark, _rows(spark, [(1.0, 1.0, 86400, 1, "a")]), path)
    assert [r["v"] for r in store.scan(spark, path).collect()] == ["a"]
    not_parquet = tmp_path / "text"
    not_parquet.mkdir()
    (not_parquet / "part-0.parquet").write_text("made up for the test: not a Parquet file")
    import pytest

    with pytest.raises(Exception):
        store.table_exists(spark, str(not_parquet))


def _body(dt, temp):
    """A made-up weather response body for the test."""
    return json.dumps({"lat": 10.0, "lon": 20.0, "current": {"dt": dt, "sunrise": dt + 100, "sunset": dt + 200, "temp": temp,
                                                            "weather": [{"id": 800, "main": "Clear"}]}})


def _responses(rows):
    ts = pa.timestamp("us")
    schema = pa.schema([("response_id", pa.int64()), ("lat", pa.float64()), ("lon", pa.float64()), ("request_dt", pa.int64()),
                        ("units", pa.string()), ("fetched_at", ts), ("http_status", pa.int32()), ("body", pa.string())])
    frame = pd.DataFrame(rows, columns=schema.names)
    frame["fetched_at"] = pd.to_datetime(frame["fetched_at"])
    return pa.Table.from_pandas(frame, schema=schema, preserve_index=False)


def test_ingest_stream_restart_keeps_latest_fetch_and_quarantines(spark, tmp_path):
    from stratus.streaming import observations

    data = tmp_path / "data"
    (data / "history_responses.parquet").mkdir(parents=True)
    gaz = pa.table({"place_id": pa.array([7, 3], pa.int64()), "name": ["Made Up", "Also Made Up"], "state": [None, "S"],
                    "country": ["XA", "XB"], "lat": [10.0, 10.0], "lon": [20.0, 20.0],
                    "local_names": pa.array([None, None], pa.map_(pa.string(), pa.string()))})
    pq.write_table(gaz, str(data / "gazetteer.parquet"))
    day1, day2 = 1717200000, 1717286400
    pq.write_table(_responses([
        (1, 10.0, 20.0, day1, "metric", "2024-06-02 10:00", 200, _body(day1, 10.0)),
        (2, 10.0, 20.0, day1, "metric", "2024-06-03 10:00", 200, _body(day1, 12.0)),
        (3, 10.0, 20.0, day2, "metric", "2024-06-03 11:00", 200, "<html>made up error page</html>"),
        (9, 10.0, 20.0, day2, "imperial", "2024-06-03 12:00", 200, _body(day2, 99.0)),
    ]), str(data / "history_responses.parquet" / "part-1.parquet"))
    root = tmp_path / "out"
    args = (str(data), str(root / "store"), str(root / "quarantine"), str(root / "ckpt"))
    observations.start_ingest_stream(spark, *args)
    pq.write_table(_responses([
        (4, 10.0, 20.0, day1, "metric", "2024-06-01 09:00", 200, _body(day1, 5.0)),
        (2, 10.0, 20.0, day1, "metric", "2024-06-03 10:00", 200, _body(day1, 12.0)),
        (5, 10.0, 20.0, day2, "metric", "2024-06-04 10:00", 200, _body(day2, 15.0)),
    ]), str(data / "history_responses.parquet" / "part-2.parquet"))
    observations.start_ingest_stream(spark, *args)
    observations.start_ingest_stream(spark, *args)
    got = sorted((r["dt"], r["temp"], r["city_name"], r["state_name"]) for r in observations.stored_observations(spark, args[1]).collect())
    assert got == [(day1, 12.0, "Also Made Up", "S"), (day2, 15.0, "Also Made Up", "S")]
    rejected = spark.read.parquet(args[2]).select("response_id", "status").collect()
    assert [(r["response_id"], r["status"]) for r in rejected] == [(3, "bad_json")]
