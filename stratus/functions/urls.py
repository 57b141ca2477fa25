"""Request addresses for an outside fetcher. The API key never enters a column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_decimal(x: Column) -> Column:
    """A double as plain decimal text with at least one digit after the point.

    Spark prints the shortest round-tripping digits but switches to
    scientific notation outside [1e-3, 1e7); those values are re-expressed
    through an exact decimal and trailing zeros are stripped.
    """
    text = x.cast("string")
    expanded = F.regexp_replace(x.cast("string").cast("decimal(38,18)").cast("string"), r"0+$", "")
    expanded = F.regexp_replace(expanded, r"\.$", ".0")
    return F.when(F.instr(text, "E") > 0, expanded).otherwise(text)


def geocoder_url(base: str, query: Column) -> Column:
    """Direct-geocoding address asking for one candidate."""
    return F.concat(F.lit(base.rstrip("/") + "/geo/1.0/direct?q="), F.url_encode(query), F.lit("&limit=1"))


def history_url(base: str, lat: Column, lon: Column, request_dt: Column, units: Column) -> Column:
    """Historical-weather address for one coordinate, time and unit system."""
    return F.concat(
        F.lit(base.rstrip("/") + "/data/2.5/onecall/timemachine?lat="),
        plain_decimal(lat),
        F.lit("&lon="),
        plain_decimal(lon),
        F.lit("&dt="),
        request_dt.cast("string"),
        F.lit("&units="),
        units,
    )
