"""Corrections merged into the stored history as they arrive.

Each micro-batch of correction rows is upserted with the correction id as
the version: for every key it touches, the store keeps the single row with
the highest ``update_id`` among its stored rows (original rows carry none
and lose) and the batch, so a correction that arrives after a later one
for its key changes nothing. Keys the batch does not touch stay as stored,
repeats included. The store's schema widens by the batch's new columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus import schemas as S
from stratus.operators.ranking import desc
from stratus.session import ensure_utc
from stratus.sources import store
from stratus.streaming.runs import drain, table_stream

VERSION = [desc("update_id")]


def start_updates_stream(spark: SparkSession, data_dir: str, store_path: str, checkpoint: str, files_per_batch: int = 64) -> None:
    """Merge every correction file present now into the store at ``store_path``."""
    ensure_utc(spark)
    updates = table_stream(spark, data_dir, "weather_updates", S.WEATHER_UPDATES, files_per_batch)
    writer = updates.writeStream.foreachBatch(
        lambda df, batch_id: store.upsert(spark, df, store_path, match="key", order=VERSION)
    )
    drain(writer, checkpoint)


def merged_history(spark: SparkSession, store_path: str) -> DataFrame:
    """The stored history with the corrections' extra column, without their ids."""
    return store.scan(spark, store_path).select(*S.WEATHER_COLUMNS, "pop")
