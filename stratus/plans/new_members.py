"""Flat observation rows that keep members of ``current`` which no schema declares.

The service may add members at any release. Usable responses are decoded and
staged once. One aggregation over them finds the members that occur and their
types; these become columns beside the declared ones.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from stratus import schemas as S
from stratus.operators.ranking import desc, top_per_group
from stratus.plans.ingest import KEY, flat_rows
from stratus.sources import responses as R

log = logging.getLogger(__name__)

DROPPED = ("rain", "weather")
DECLARED = {name for name, _ in S.CURRENT_MEMBERS} | {"snow_1h"}
#: A NaN literal after any other text, whole strings included, so that NaN inside a string is left alone.
_NAN = r'\G((?:[^"N]|"(?:[^"\\]|\\.)*+")*+)NaN'


def without_nan(text: Column) -> Column:
    """JSON text with null for every NaN literal, which strict parsers reject."""
    return F.regexp_replace(text, _NAN, "$1null")


def member_type(found: DataType) -> DataType:
    """The column type for an inferred one: whole numbers, other numbers, and texts for the rest."""
    if isinstance(found, StructType):
        return StructType([StructField(field.name, member_type(field.dataType)) for field in found])
    if isinstance(found, LongType):
        return found
    return DoubleType() if isinstance(found, (DecimalType, DoubleType, FloatType)) else StringType()


def _leaves(schema: StructType, value: Column, prefix: str = "") -> Iterator[tuple[str, Column, DataType]]:
    """Every member that is no object, at any depth, under its parents' names and its own."""
    for field in schema:
        name, member = prefix + field.name, value.getField(field.name)
        if isinstance(field.dataType, StructType):
            yield from _leaves(field.dataType, member, f"{name}_")
        else:
            yield name, member, field.dataType


def found_members(texts: DataFrame, column: str) -> StructType:
    """The members that occur in a column of JSON objects, with the types of their columns."""
    found = texts.agg(F.schema_of_variant_agg(F.try_parse_json(column))).first()[0]
    if not found.startswith("OBJECT<"):
        return StructType()
    return member_type(DataType.fromDDL(found.replace("OBJECT<", "STRUCT<")))


def flat_rows_with_new_members(
    spark: SparkSession, responses: DataFrame, places: DataFrame, staging_path: str, units: str = "metric"
) -> DataFrame:
    """One flat row per place and time from the latest usable response, with a column for every member found.

    ``places`` has one row per pair of coordinates. Columns beyond the
    declared ones follow them in alphabetical order, members of objects as
    ``parent_child``. Two members that lead to the same name raise
    ``ValueError``. The decoded responses are written to ``staging_path``.
    """
    decoded = R.decode(responses.where(F.col("units") == units))
    current = F.when(F.col("status") == S.STATUS_OK, without_nan(R.current_text(F.col("body"))))
    decoded.select(
        "lat", "lon", "fetched_at", "response_id", "status", *R.CURRENT_COLUMNS, "snow", current.alias("_current")
    ).join(places, ["lat", "lon"]).withColumnsRenamed({"lat": "latitude", "lon": "longitude"}).write.parquet(staging_path)
    used = spark.read.parquet(staging_path).where(F.col("status") == S.STATUS_OK)

    members = StructType([field for field in found_members(used, "_current") if field.name not in DROPPED])
    new = {}
    for name, value, dtype in _leaves(members, F.from_json("_current", members)):
        if name in DECLARED:
            continue
        if name in new or name in S.WEATHER_COLUMNS:
            raise ValueError(f"two members lead to the column name {name!r}")
        new[name] = (value, dtype)
    log.info("members beyond the declared ones: %s", {name: dtype.simpleString() for name, (_, dtype) in new.items()})

    rows = used.select("*", *[value.alias(name) for name, (value, _) in new.items()])
    carry = [name for name in rows.columns if name not in (*KEY, "status", "_current")]
    latest = top_per_group(rows, KEY, [desc("fetched_at"), desc("response_id")], carry)
    return flat_rows(latest, extra=list(new))
