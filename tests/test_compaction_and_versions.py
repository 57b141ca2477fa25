"""Rewriting a store's small files, and reports whose versions stay."""

import datetime
import os

import pytest

from stratus.sources import fs, store


def rows(spark, *values):
    frame = spark.createDataFrame([(1.0, 1.0, dt, temp) for dt, temp in values], "latitude double, longitude double, dt long, temp double")
    return frame.coalesce(1)


def stored(spark, path):
    return sorted(((row["dt"], row["temp"]) for row in store.scan(spark, path).collect()), key=str)


def data_files(spark, path):
    return len(store.scan(spark, path).inputFiles())


@pytest.fixture
def many_loads(spark, tmp_path):
    path = str(tmp_path / "store")
    for temp in (1.0, 2.0, 2.0, None):
        store.create_or_append(spark, rows(spark, (0, temp), (86400, temp)), path)
    return path


def test_compaction_keeps_rows_in_fewer_files(spark, many_loads):
    before, planned = stored(spark, many_loads), store.scan(spark, many_loads)
    assert data_files(spark, many_loads) == 8
    for _ in range(2):
        store.compact(spark, many_loads)
        assert stored(spark, many_loads) == before
        assert data_files(spark, many_loads) == 2
        assert all("/obs_date=" in name for name in store.scan(spark, many_loads).inputFiles())
    assert planned.count() == len(before)


def test_loads_after_a_compaction(spark, many_loads):
    store.compact(spark, many_loads)
    store.upsert(spark, rows(spark, (0, 9.0)), many_loads)
    store.create_or_append(spark, rows(spark, (172800, 5.0)), many_loads)
    assert stored(spark, many_loads) == sorted([(0, 9.0), (86400, 1.0), (86400, 2.0), (86400, 2.0), (86400, None), (172800, 5.0)], key=str)


def test_a_stopped_compaction_changes_nothing(spark, many_loads, monkeypatch):
    before = stored(spark, many_loads)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(fs, "write_text", stop)
        with pytest.raises(RuntimeError):
            store.compact(spark, many_loads)
    assert stored(spark, many_loads) == before
    store.compact(spark, many_loads)
    assert stored(spark, many_loads) == before


def test_compacting_an_absent_store_creates_none(spark, tmp_path):
    store.compact(spark, str(tmp_path / "none"))
    assert not os.path.exists(tmp_path / "none")


def test_versions_of_a_report_stay(spark, tmp_path):
    root, first, second = str(tmp_path), datetime.datetime(2024, 3, 1), datetime.datetime(2024, 3, 2, 6, 30)
    with pytest.raises(FileNotFoundError):
        store.report_history(spark, root, "report")
    store.publish_report(spark, rows(spark, (0, 2.0)), root, "report", published_at=second)
    store.publish_report(spark, rows(spark, (0, 1.0), (1, 1.0)), root, "report", published_at=first)
    history = store.report_history(spark, root, "report").select("published_at", "dt", "temp").collect()
    assert sorted(map(tuple, history)) == [(first, 0, 1.0), (first, 1, 1.0), (second, 0, 2.0)]
    assert [row["temp"] for row in store.read_report(spark, root, "report").collect()] == [2.0]
