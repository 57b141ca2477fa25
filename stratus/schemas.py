"""Declared schemas of the input tables, the stored history and the API payload."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


GAZETTEER = _schema(
    ("place_id", LongType()),
    ("name", StringType()),
    ("state", StringType()),
    ("country", StringType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("local_names", MapType(StringType(), StringType())),
)

LOCATION_SPECS = _schema(
    ("location_id", LongType()),
    ("spec", StringType()),
    ("units", StringType()),
    ("added_at", TimestampNTZType()),
)

HISTORY_RESPONSES = _schema(
    ("response_id", LongType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("request_dt", LongType()),
    ("units", StringType()),
    ("fetched_at", TimestampNTZType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

# Members of the response's ``current`` object that become observation columns,
# with their stored types, in output order.
CURRENT_MEMBERS: list[tuple[str, object]] = [
    ("dt", LongType()),
    ("sunrise", LongType()),
    ("sunset", LongType()),
    ("temp", DoubleType()),
    ("feels_like", DoubleType()),
    ("pressure", LongType()),
    ("humidity", LongType()),
    ("dew_point", DoubleType()),
    ("uvi", DoubleType()),
    ("clouds", LongType()),
    ("visibility", LongType()),
    ("wind_speed", DoubleType()),
    ("wind_deg", LongType()),
    ("wind_gust", DoubleType()),
]

WEATHER_CONDITION = _schema(
    ("id", LongType()),
    ("main", StringType()),
    ("description", StringType()),
    ("icon", StringType()),
)
PRECIPITATION = _schema(("1h", DoubleType()))

LOCATION_COLUMNS = ["city_name", "state_name", "country_code", "latitude", "longitude"]
TIMESTAMP_COLUMNS = ["dt_weather", "dt_sunrise", "dt_sunset"]

# The flat observation history: place, the passed-through members of
# ``current`` (snow flattened to snow_1h), then the epochs as timestamps.
WEATHER = _schema(
    ("city_name", StringType()),
    ("state_name", StringType()),
    ("country_code", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    *CURRENT_MEMBERS,
    ("snow_1h", DoubleType()),
    ("dt_weather", TimestampNTZType()),
    ("dt_sunrise", TimestampNTZType()),
    ("dt_sunset", TimestampNTZType()),
)
WEATHER_COLUMNS = WEATHER.fieldNames()

# A batch of corrected flat rows: the history's columns without visibility and
# wind_gust, plus the precipitation probability and a correction id.
WEATHER_UPDATES = _schema(
    ("update_id", LongType()),
    *[(f.name, f.dataType) for f in WEATHER.fields if f.name not in ("visibility", "wind_gust", *TIMESTAMP_COLUMNS)],
    ("pop", DoubleType()),
    *[(c, TimestampNTZType()) for c in TIMESTAMP_COLUMNS],
)

# How a response body is decoded, in two steps. The first step reads the
# top level, keeping ``current`` and ``hourly`` as raw JSON text, so a body
# that is not a JSON object is told apart from a ``current`` that is not an
# object. The second step reads ``current``: only dt, sunrise, sunset and
# temp are typed, so a value of another JSON type there marks the body as
# unusable; every other member is captured as text and converted afterwards,
# so an odd value in it only nulls that member.
CRITICAL_MEMBERS = ["dt", "sunrise", "sunset", "temp"]
CORRUPT_FIELD = "_malformed"
BODY_DECODE = _schema(
    ("current", StringType()),
    ("hourly", StringType()),
    (CORRUPT_FIELD, StringType()),
)
CURRENT_DECODE = _schema(
    *[(m, DoubleType()) for m in CRITICAL_MEMBERS],
    *[(n, StringType()) for n, _ in CURRENT_MEMBERS if n not in CRITICAL_MEMBERS],
    ("weather", StringType()),
    ("rain", StringType()),
    ("snow", StringType()),
    (CORRUPT_FIELD, StringType()),
)
WEATHER_LIST = ArrayType(WEATHER_CONDITION)

HOURLY_MEMBERS: list[tuple[str, object]] = [
    ("dt", LongType()),
    ("temp", DoubleType()),
    ("feels_like", DoubleType()),
    ("pressure", LongType()),
    ("humidity", LongType()),
    ("clouds", LongType()),
    ("wind_speed", DoubleType()),
    ("wind_deg", LongType()),
]
# One element of the top-level ``hourly`` list, members kept as text.
HOURLY_ELEMENT = _schema(
    *[(n, StringType()) for n, _ in HOURLY_MEMBERS],
    ("weather", StringType()),
)

# Outcome of a request or a response, tested in this order.
STATUS_OK = "ok"
STATUS_BAD_JSON = "bad_json"
STATUS_NO_CURRENT = "no_current"
STATUS_NO_DT = "no_dt"
STATUS_NO_RESPONSE = "no_response"
STATUS_UNRESOLVED = "unresolved"

