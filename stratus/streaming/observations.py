"""Continuous ingest: arriving API responses become flat observation rows.

The responses table is read as a file stream. Each micro-batch is decoded
and classified on the executors; usable responses are located through the
gazetteer (the place whose coordinates equal the requested ones, the lowest
place_id when several share them) and upserted into the observation store,
where a key keeps the row of its latest fetch, then highest response_id. A
response that arrives days late is still merged, and loses only to a newer
fetch. Unusable responses go to a quarantine with their status, written per
micro-batch so a retried batch overwrites its own files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import schemas as S
from stratus.operators.ranking import desc
from stratus.plans import locations
from stratus.plans.ingest import flat_rows
from stratus.session import ensure_utc
from stratus.sources import responses as R
from stratus.sources import store
from stratus.sources.tables import read_table
from stratus.streaming.runs import drain, table_stream

LATEST_FETCH = [desc("fetched_at"), desc("response_id")]
REJECT_COLUMNS = ["response_id", "lat", "lon", "request_dt", "fetched_at", "http_status", "status", "body"]


def classify(responses: DataFrame, units: str = "metric") -> DataFrame:
    """Decoded responses of the requested unit system with their status."""
    return R.decode(responses.where(F.col("units") == units))


def locate(decoded: DataFrame, places: DataFrame) -> DataFrame:
    """Attach the place of each response; a usable response of no place is unresolved."""
    located = decoded.join(places, ["lat", "lon"], "left")
    status = F.when((F.col("status") == S.STATUS_OK) & F.col("city_name").isNull(), F.lit(S.STATUS_UNRESOLVED)).otherwise(
        F.col("status")
    )
    return located.withColumn("status", status)


def load_batch(spark: SparkSession, batch: DataFrame, places: DataFrame, store_path: str, quarantine_path: str, batch_id: int) -> None:
    """Upsert the usable responses of one micro-batch, quarantine the rest."""
    located = locate(batch, places).persist()
    try:
        rejected = located.where(F.col("status") != S.STATUS_OK).select(*REJECT_COLUMNS).dropDuplicates(["response_id"])
        rejected.write.mode("overwrite").parquet(os.path.join(quarantine_path, f"batch={batch_id}"))
        ok = located.where(F.col("status") == S.STATUS_OK).select(
            F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), "*"
        ).drop("lat", "lon")
        rows = flat_rows(ok, extra=["fetched_at", "response_id"])
        store.upsert(spark, rows, store_path, match="key", order=LATEST_FETCH)
    finally:
        located.unpersist()


def start_ingest_stream(spark: SparkSession, data_dir: str, store_path: str, quarantine_path: str, checkpoint: str,
                        files_per_batch: int = 64) -> None:
    """Process every response file present now; resumable on the same checkpoint."""
    ensure_utc(spark)
    places = locations.places_by_coordinates(read_table(spark, data_dir, "gazetteer"))
    decoded = classify(table_stream(spark, data_dir, "history_responses", S.HISTORY_RESPONSES, files_per_batch))
    writer = decoded.writeStream.foreachBatch(
        lambda df, batch_id: load_batch(spark, df, places, store_path, quarantine_path, batch_id)
    )
    drain(writer, checkpoint, name=None)


def stored_observations(spark: SparkSession, store_path: str) -> DataFrame:
    """The store's rows in the flat observation layout, bookkeeping columns dropped."""
    return store.scan(spark, store_path).select(*S.WEATHER_COLUMNS)


def rejected_responses(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The quarantine's rows, one per response however often it was delivered."""
    return spark.read.parquet(quarantine_path).select(*REJECT_COLUMNS).dropDuplicates(["response_id"])
