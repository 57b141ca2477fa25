"""Column expressions over location specs: splitting, geocoder text, unit systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit systems the weather service accepts; anything else falls back to the first.
ACCEPTED_UNITS = ("standard", "metric", "imperial")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def spec_part(spec: Column | str, n: int) -> Column:
    """Part ``n`` (1-based) of a comma-separated spec, untrimmed; '' when missing.

    A null spec gives null.
    """
    return F.split_part(_c(spec), F.lit(","), F.lit(n))


def spec_parts(spec: Column | str) -> list[Column]:
    """City, state and country columns of a ``city,state,country`` spec."""
    return [spec_part(spec, 1).alias("city"), spec_part(spec, 2).alias("state"), spec_part(spec, 3).alias("country")]


def geocode_query(city: Column | str, state: Column | str, country: Column | str) -> Column:
    """The geocoder's search text.

    No state but a city and a country: ``city,country``. Neither state nor
    country: ``city``. Otherwise all three parts, even when some are empty.
    """
    city, state, country = _c(city), _c(state), _c(country)
    return (
        F.when((state == "") & (city != "") & (country != ""), F.concat_ws(",", city, country))
        .when((state == "") & (country == ""), city)
        .otherwise(F.concat_ws(",", city, state, country))
    )


def normalize_units(units: Column | str) -> Column:
    """Lower-case the requested unit system; unknown or null values become 'standard'."""
    low = F.lower(_c(units))
    return F.when(low.isin(*ACCEPTED_UNITS), low).otherwise(F.lit(ACCEPTED_UNITS[0]))


def spec_is_valid(spec: Column | str) -> Column:
    """A spec can be processed when it is not null and names a city before the first comma."""
    s = _c(spec)
    return F.coalesce(s.isNotNull() & (spec_part(s, 1) != ""), F.lit(False))
