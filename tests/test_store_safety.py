"""Loads that are empty, stopped halfway or mixed with appends; report counts."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from stratus import jobs, schemas
from stratus.operators import keys
from stratus.plans import daily, reports
from stratus.session import checkpoint_root
from stratus.sources import fs, store
from stratus.sources.tables import read_table


def batch(spark, *rows):
    return spark.createDataFrame(list(rows), "latitude double, longitude double, dt long, temp double")


def rows(spark, path):
    return sorted(tuple(row) for row in store.scan(spark, path).select("latitude", "longitude", "dt", "temp").collect())


def test_an_empty_first_batch_creates_nothing(spark, tmp_path):
    path = str(tmp_path / "store")
    assert store.upsert(spark, batch(spark).limit(0), path)["status"] == "unchanged"
    assert not store.table_exists(spark, path)
    assert store.create_or_append(spark, batch(spark).limit(0), path) == "created"
    assert store.scan(spark, path, schemas.WEATHER).count() == 0
    assert store.upsert(spark, batch(spark, (1.0, 2.0, 3, 4.0)), path)["status"] == "created"
    assert rows(spark, path) == [(1.0, 2.0, 3, 4.0)]


@pytest.mark.parametrize("stored", [[], [(1.0, 2.0, 3, 4.0)]])
def test_a_stopped_load_is_finished_before_an_append(spark, tmp_path, monkeypatch, stored):
    path = str(tmp_path / "store")
    if stored:
        store.write_new(batch(spark, *stored), path)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(store, "_commit", stop)
        store.upsert(spark, batch(spark, (1.0, 2.0, 3, 5.0)), path)
    store.create_or_append(spark, batch(spark, (9.0, 9.0, 4, 6.0)), path)
    store.upsert(spark, batch(spark, (8.0, 8.0, 5, 7.0)), path)
    assert rows(spark, path) == [(1.0, 2.0, 3, 5.0), (8.0, 8.0, 5, 7.0), (9.0, 9.0, 4, 6.0)]


def test_a_daily_run_without_usable_responses_leaves_an_empty_history(spark, data_dir, tmp_path):
    tables = [read_table(spark, data_dir, name) for name in ("location_specs", "gazetteer", "history_responses")]
    tables[2] = tables[2].where(F.lit(False))
    history = daily.daily_run(spark, *tables, str(tmp_path / "store"), str(tmp_path / "work"))
    assert history.count() == 0


def test_report_counts_equal_the_report_tables(spark, data_dir):
    counts = {row["report"]: row["row_count"] for row in jobs.refresh_reports(spark, data_dir).collect()}
    assert counts == {
        "highest_temp": jobs.highest_temp(spark, data_dir).count(),
        "weather_date_stats": jobs.weather_date_stats(spark, data_dir).count(),
    }


def test_a_small_file_is_replaced_in_one_step(spark, tmp_path):
    path = str(tmp_path / "pointer")
    for text in ("one\n", "two\n"):
        fs.write_text(spark, path, text)
        assert fs.read_text(spark, path).strip() == text.strip()
    assert not os.path.exists(path + ".tmp")


def test_the_checkpoint_folder_of_the_session_is_kept(spark):
    before = spark.sparkContext.getCheckpointDir()
    checkpoint_root(spark)
    assert before is None or spark.sparkContext.getCheckpointDir() == before


@pytest.mark.parametrize("match", ["key", "per_column"])
def test_logged_changes_turn_the_store_before_a_load_into_the_store_after_it(spark, tmp_path, monkeypatch, match):
    """The second load is stopped before its commit and finished by the third."""
    path = str(tmp_path / "store")
    store.write_new(batch(spark, (1.0, 2.0, 3, 4.0), (1.0, 2.0, 3, 4.0), (1.0, 2.0, 3, None), (5.0, 5.0, 3, 1.0)), path)
    held = Counter(rows_as_text(spark, path))
    loads = [[(1.0, 2.0, 3, 4.0), (7.0, 7.0, 200_000, None)], [(1.0, 2.0, 3, 8.0)], [(5.0, 5.0, 3, 1.0), (1.0, 2.0, 3, 8.0)]]
    store.upsert(spark, batch(spark, *loads[0]), path, match=match, log_changes=True)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(store, "_commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        store.upsert(spark, batch(spark, *loads[1]), path, match=match, log_changes=True)
    store.upsert(spark, batch(spark, *loads[2]), path, match=match, log_changes=True)
    logged = store.changes(spark, path).orderBy("load", "change").collect()
    assert len({row.load for row in logged}) == 2, "the last load changes nothing"
    for row in logged:
        held[str(tuple(row)[2:])] += 1 if row.change == "added" else -1
    assert +held == Counter(rows_as_text(spark, path)) and min(held.values()) >= 0


def rows_as_text(spark, path):
    return [str(tuple(row)) for row in store.scan(spark, path).select("latitude", "longitude", "dt", "temp").collect()]


def test_reports_updated_from_changes_equal_a_rebuild(spark, data_dir, tmp_path):
    path, root = str(tmp_path / "store"), str(tmp_path / "reports")
    store.write_new(read_table(spark, data_dir, "weather"), path)
    daily.refresh_reports(spark, store.scan(spark, path), root)
    corrections = keys.deduplicate(read_table(spark, data_dir, "weather_updates"), store.KEY, "update_id")
    store.upsert(spark, corrections.select(*[c for c in schemas.WEATHER_COLUMNS if c in corrections.columns]), path, log_changes=True)
    history = store.scan(spark, path)
    daily.update_reports(spark, history, store.changes(spark, path), root)
    for name in ("highest_temp", "weather_date_stats"):
        assert_same_rows(store.read_report(spark, root, name).toPandas(), getattr(reports, name)(history).toPandas())
