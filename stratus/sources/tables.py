"""Readers for the input tables of a data folder, each with its declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stratus import schemas

DECLARED: dict[str, StructType] = {
    "gazetteer": schemas.GAZETTEER,
    "location_specs": schemas.LOCATION_SPECS,
    "history_responses": schemas.HISTORY_RESPONSES,
    "later_responses": schemas.HISTORY_RESPONSES,
    "weather": schemas.WEATHER,
    "weather_updates": schemas.WEATHER_UPDATES,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Tables with a declared schema are read with it, so a file whose columns
    drifted fails at the scan instead of deep inside a plan.
    """
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(data_dir, name))
