"""The daily job and its replay over a year.

A daily run ingests the trailing window, loads the batch into the store by
whole-key upsert, and then republishes both reports from the whole store.
Rerunning it on the same inputs changes nothing: the load replaces exactly
the keys of the batch and the reports are recomputed from the store.
"""

from __future__ import annotations

import datetime as _dt
import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stratus import schemas as S
from stratus.functions import time as T
from stratus.functions.time import month_key
from stratus.operators import keys as K
from stratus.operators.ranking import asc, desc, top_per_group
from stratus.plans import ingest as I
from stratus.plans import locations, reports, requests
from stratus.session import ensure_utc
from stratus.sources import fs, store
from stratus.sources import responses as R

log = logging.getLogger(__name__)

NAMES = ["city_name", "state_name", "country_code"]


def refresh_reports(
    spark: SparkSession, weather: DataFrame, reports_root: str, published_at: _dt.datetime | None = None
) -> DataFrame:
    """Republish both reports from the whole history; returns (report, row_count)."""
    counts = {
        "highest_temp": store.publish_report(
            spark, reports.highest_temp(weather), reports_root, "highest_temp", ["city_name", "dt_weather"], published_at
        ),
        "weather_date_stats": store.publish_report(
            spark, reports.weather_date_stats(weather), reports_root, "weather_date_stats", published_at=published_at
        ),
    }
    return spark.createDataFrame([(k, v) for k, v in counts.items()], "report string, row_count bigint")


def daily_run(
    spark: SparkSession,
    specs: DataFrame,
    gazetteer: DataFrame,
    responses: DataFrame,
    store_path: str,
    work_root: str,
    as_of: str | None = None,
    days: int = 4,
) -> DataFrame:
    """Ingest the window ending at ``as_of``, load it, rebuild the reports.

    Without ``as_of`` the window ends at the current UTC date, read once.

    The batch and its quarantine are written under ``work_root/runs/<as_of>``
    before the load, the store is written before the reports, and the stored
    history is returned.
    """
    ensure_utc(spark)
    as_of = as_of or _dt.datetime.now(_dt.timezone.utc).date().isoformat()
    log.info("daily run for %s to %s", _dt.date.fromisoformat(as_of) - _dt.timedelta(days=days), as_of)
    run_dir = os.path.join(work_root, "runs", as_of)
    result = I.ingest(specs, gazetteer, responses, as_of, days, os.path.join(run_dir, "requests"))
    batch_path = os.path.join(run_dir, "batch")
    rejects_path = os.path.join(run_dir, "quarantine")
    I.write_ingest(result, batch_path, rejects_path)
    batch = store.scan(spark, batch_path) if store.table_exists(spark, batch_path) else result.batch.limit(0)
    store.upsert(spark, batch.select(*S.WEATHER_COLUMNS), store_path, match="key")
    history = store.scan(spark, store_path, S.WEATHER)
    refresh_reports(spark, history, os.path.join(work_root, "reports"))
    return history


def replay_cells(specs: DataFrame, gazetteer: DataFrame, responses: DataFrame, year_start: str, year_end: str, days: int = 4) -> DataFrame:
    """Every request of every daily run of a period with its outcome, in one plan.

    A run on date D sees only the responses fetched on D, for requests of
    D - days .. D; the run date is one more grouping column of the ordinary
    request decision, so the whole period costs one scan and one shuffle.
    """
    resolved = locations.geocode_lookup(specs, gazetteer)
    first = _dt.date.fromisoformat(year_start)
    last = _dt.date.fromisoformat(year_end)
    lo = (first - _dt.timedelta(days=days) - _dt.date(1970, 1, 1)).days * 86400
    hi = (last - _dt.date(1970, 1, 1)).days * 86400
    resp = responses.where((F.col("units") == requests.REQUEST_UNITS) & F.col("request_dt").between(lo, hi))
    resp = resp.withColumn("run_date", F.to_date("fetched_at"))
    lag = F.datediff(F.col("run_date"), T.obs_date_of_epoch("request_dt"))
    resp = resp.where(
        (lag >= 0) & (lag <= days) & F.col("run_date").between(F.lit(year_start).cast("date"), F.lit(year_end).cast("date"))
    )
    # Requests of every run: each resolved location times each run date times each window date.
    runs = resolved.select(
        "location_id", "place_id", "latitude", "longitude", *NAMES,
        F.explode(T.window_dates(year_end, (last - first).days)).alias("run_date"),
    )
    grid = runs.select(
        "*", F.explode(F.sequence(F.date_sub("run_date", days), F.col("run_date"))).alias("_day")
    ).select(
        "location_id", "place_id", "latitude", "longitude", *NAMES, "run_date",
        T.date_to_epoch("_day").alias("request_dt"), F.lit(requests.REQUEST_UNITS).alias("units"),
    )
    answers = requests.best_responses(R.decode(resp), [*requests.ANSWER_KEY, "run_date"])
    return requests.decide(
        requests.match_responses(grid, answers, extra=("run_date",)),
        ["run_date", "location_id", "place_id", "latitude", "longitude", "request_dt", *NAMES],
    )


def replay_outputs(cells: DataFrame, specs: DataFrame):
    """Per-run rows, per-run quarantine and the final row per key, from the decided cells.

    Within a run a key keeps its latest fetch, then lowest place_id; across
    runs the last run with a row for a key wins, which is what applying the
    runs in date order leaves in the store.
    """
    ok_cells = cells.where(F.col("status") == S.STATUS_OK)
    carry = [c for c in ok_cells.columns if c not in I.KEY and c != "status" and c != "run_date"]
    run_rows = top_per_group(ok_cells, ["run_date", *I.KEY], [desc("fetched_at"), desc("response_id"), asc("place_id")], carry)
    carry_final = [c for c in run_rows.columns if c not in I.KEY]
    final = top_per_group(run_rows, I.KEY, [desc("run_date")], carry_final)
    flat_runs = I.flat_rows(run_rows, extra=["run_date"])
    final_rows = I.flat_rows(final)
    spec_text = specs.select("location_id", "spec")
    quarantine = cells.where(F.col("status") != S.STATUS_OK).join(spec_text, "location_id").select("run_date", *I.REJECT_COLUMNS)
    return flat_runs, quarantine, final_rows


def staged(spark: SparkSession, plan: DataFrame, path: str, partition: str | None = None) -> DataFrame:
    """``plan`` written to ``path`` and read back; a table that an earlier attempt finished is taken as it is."""
    if not fs.exists(spark, os.path.join(path, "_SUCCESS")):
        rows = plan.hint("rebalance", partition) if partition else plan
        writer = rows.write.mode("overwrite")
        (writer.partitionBy(partition) if partition else writer).parquet(path)
    return spark.read.schema(plan.schema).parquet(path)


def replay_runs(
    spark: SparkSession,
    specs: DataFrame,
    gazetteer: DataFrame,
    responses: DataFrame,
    work_root: str,
    year_start: str,
    year_end: str,
    days: int = 4,
) -> tuple[DataFrame, DataFrame]:
    """The rows of every daily run of a period by ``run_date``, and each key's last row.

    Each run's batch and quarantine are kept, partitioned by run date, under
    ``work_root/replay``. A replay that stopped goes on after the last table
    it finished when it is started again with the same folder.
    """
    ensure_utc(spark)
    root = os.path.join(work_root, "replay")
    # The decided cells are written once: the outputs below read them
    # instead of decoding the responses three times, and a lost executor
    # never sends the replay back to the response scan.
    cells = staged(spark, replay_cells(specs, gazetteer, responses, year_start, year_end, days), os.path.join(root, "cells"))
    runs, quarantine, final = replay_outputs(cells, specs)
    runs = staged(spark, runs, os.path.join(root, "runs"), "run_date")
    staged(spark, quarantine, os.path.join(root, "quarantine"), "run_date")
    return runs, staged(spark, final, os.path.join(root, "final"))


def replay_daily_runs(
    spark: SparkSession,
    specs: DataFrame,
    gazetteer: DataFrame,
    responses: DataFrame,
    store_path: str,
    work_root: str,
    year_start: str,
    year_end: str,
    days: int = 4,
) -> DataFrame:
    """Replay a daily run per date of a period and return the store they leave.

    The store receives every key's row from the last run that produced it.
    """
    final = replay_runs(spark, specs, gazetteer, responses, work_root, year_start, year_end, days)[1]
    store.upsert(spark, final.select(*S.WEATHER_COLUMNS), store_path, match="key")
    return store.scan(spark, store_path)


def with_next_run(runs: DataFrame) -> DataFrame:
    """Each run's rows with ``next_run``, the date of the next run that replaces them, if any."""
    return runs.withColumn("next_run", F.lead("run_date").over(W.partitionBy(*I.KEY).orderBy("run_date")))


def replaced_history(history: DataFrame, runs: DataFrame) -> DataFrame:
    """The stored rows with ``next_run``, the date of the first run that replaces them, if any."""
    return history.join(runs.groupBy(*I.KEY).agg(F.min("run_date").alias("next_run")), I.KEY, "left")


def load_changes(history: DataFrame, runs: DataFrame) -> DataFrame:
    """The stored rows that each run's load removes and adds, by ``run_date``.

    A load replaces what an earlier run, or else ``history``, holds for its
    keys. All loads are compared in one aggregation, so a year of runs costs
    one pass and not one per day.
    """
    rows = [F.col("next_run").alias("run_date"), *S.WEATHER_COLUMNS]
    replaced = with_next_run(runs).select(*rows).unionByName(replaced_history(history, runs).select(*rows))
    return K.row_changes(replaced.where("run_date is not null"), runs.select("run_date", *S.WEATHER_COLUMNS), by=["run_date"])


def report_timeline(history: DataFrame, runs: DataFrame, first: str, last: str) -> DataFrame:
    """``highest_temp`` after every daily run from ``first`` to ``last``, as rows with the runs they stood.

    Every stored row lives from one run to another. Of the rows of a city and
    month with the same lifetime only the hottest can ever be reported, so a
    group is first reduced to one row per lifetime, however many readings it
    has. Its winner is then chosen again only for runs at which a lifetime
    begins or ends.
    """
    start, after = F.lit(first).cast("date"), F.date_add(F.lit(last).cast("date"), 1)
    old = replaced_history(history, runs).withColumn("run_date", start)
    lived = old.unionByName(with_next_run(runs), allowMissingColumns=True).withColumn("until", F.coalesce("next_run", after))
    lived = lived.where(F.col("run_date") < F.col("until")).withColumn("month", month_key("dt_weather"))
    group = ["city_name", "month"]
    best = top_per_group(lived, [*group, "run_date", "until"], reports.HOTTEST_FIRST, ["dt_weather", "temp", "latitude", "longitude"])

    dates = best.select(*group, F.explode(F.array("run_date", "until")).alias("date")).distinct()
    turns = dates.withColumn("next_date", F.lead("date").over(W.partitionBy(*group).orderBy("date"))).where("next_date is not null")
    alive = best.withColumnsRenamed({name: f"_{name}" for name in group}).join(
        turns, F.col("_city_name").eqNullSafe(F.col("city_name")) & F.col("_month").eqNullSafe(F.col("month"))
        & (F.col("run_date") <= F.col("date")) & (F.col("date") < F.col("until")),
    )
    winners = top_per_group(alive, [*group, "date", "next_date"], reports.HOTTEST_FIRST, ["dt_weather", "temp"])

    # A series goes on while the row stays the same and no run lies between.
    order = W.partitionBy(*group).orderBy("date")
    row = F.struct("dt_weather", "temp", F.col("date").alias("at"))
    before = F.lag(F.struct("dt_weather", "temp", F.col("next_date").alias("at"))).over(order)
    series = winners.withColumn("new", (~before.eqNullSafe(row)).cast("int")).withColumn("series", F.sum("new").over(order))
    stood = series.groupBy("city_name", "month", "series", "dt_weather", "temp").agg(
        F.min("date").alias("first_run"), F.date_sub(F.max("next_date"), 1).alias("last_run")
    )
    return stood.select("city_name", "dt_weather", "temp", "first_run", "last_run")


def update_reports(spark: SparkSession, history: DataFrame, changes: DataFrame, reports_root: str) -> None:
    """Bring both published reports up to date with ``history`` after a load that made ``changes`` to it.

    Only groups with changed rows are touched. A city and month is ranked
    again from the history only if its reported row may have been removed;
    otherwise that row competes with the added ones alone. Statistics are
    computed again for the timestamps with changes.
    """
    changes = changes.withColumn("month", month_key("dt_weather"))
    report = store.read_report(spark, reports_root, "highest_temp").withColumn("month", month_key("dt_weather"))
    row, group = ["city_name", "month", "dt_weather", "temp"], ["city_name", "month"]
    removed = changes.where("change = 'removed'").select(*row).distinct().withColumnRenamed("temp", "old_temp")
    lost = report.join(removed, ["city_name", "month", "dt_weather"]).where(F.col("temp").eqNullSafe(F.col("old_temp"))).select(*group).distinct()
    ranked_again = history.withColumn("month", month_key("dt_weather")).join(lost, group, "left_semi").select(*row)
    competing = report.unionByName(changes.where("change = 'added'").select(*row)).join(lost, group, "left_anti")
    updated = top_per_group(competing.select(*row).unionByName(ranked_again), group, reports.HOTTEST_FIRST[:2], ["dt_weather", "temp"])
    store.publish_report(spark, updated.drop("month"), reports_root, "highest_temp", ["city_name", "dt_weather"])

    stamps = changes.select("dt_weather").distinct()
    stats = store.read_report(spark, reports_root, "weather_date_stats")
    fresh = reports.weather_date_stats(history.join(stamps, "dt_weather", "left_semi"))
    store.publish_report(spark, stats.join(stamps, "dt_weather", "left_anti").unionByName(fresh), reports_root, "weather_date_stats")


def observation_versions(located: DataFrame) -> DataFrame:
    """Every version of each observation with the time from which and until which it was the latest fetch.

    ``located`` holds usable responses with their place. Of several responses
    fetched for a key at the same moment the one with the highest
    ``response_id`` counts. The current version has no ``valid_to``.
    """
    rows = I.flat_rows(located, extra=["fetched_at", "response_id"])
    carry = [name for name in rows.columns if name not in (*I.KEY, "fetched_at")]
    versions = top_per_group(rows, [*I.KEY, "fetched_at"], [desc("response_id")], carry)
    following = F.lead("fetched_at").over(W.partitionBy(*I.KEY).orderBy("fetched_at"))
    return versions.withColumn("valid_to", following).select(
        F.col("fetched_at").alias("valid_from"), "valid_to", "response_id", *S.WEATHER_COLUMNS
    )


def known_at(versions: DataFrame, moments: Sequence[_dt.datetime]) -> DataFrame:
    """The rows known at each of a list of moments (UTC), led by ``moment``.

    Every version finds its moments in the list itself, without a join.
    """
    listed = F.array(*[F.lit(moment).cast("timestamp_ntz") for moment in sorted(set(moments))]).cast("array<timestamp_ntz>")
    known = F.filter(listed, lambda moment: (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (moment < F.col("valid_to"))))
    return versions.select(F.explode(known).alias("moment"), "*")
