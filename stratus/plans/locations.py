"""Location specs: validation, parsing, unit systems and geocoding against a gazetteer.

The gazetteer replaces the remote geocoder: a spec resolves to the lowest
``place_id`` whose name equals the spec's city and whose state and country
equal the spec's when those are given. Matching is exact (case, spaces and
Unicode code points). The join is an equi-join on the name with the optional
parts as a residual filter, so Spark may broadcast whichever side its size
statistics show to be small and shuffle otherwise.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions import location as L
from stratus.operators.nearest import nearest_places

# Reference SQL (DuckDB) for the spec parser, run over a view ``location_specs``.
PARSE_LOCATION_SQL = """
select location_id,
       case when spec is null then null else coalesce(split_part(spec, ',', 1), '') end as city,
       case when spec is null then null else coalesce(split_part(spec, ',', 2), '') end as state,
       case when spec is null then null else coalesce(split_part(spec, ',', 3), '') end as country
from location_specs
"""

# Reference SQL (DuckDB) for the validity flag of each configured line.
LOCATION_SOURCE_SQL = """
select location_id, spec, units, coalesce(spec is not null and split_part(spec, ',', 1) <> '', false) as valid
from location_specs
"""

# Reference SQL (DuckDB) for the unit system requested per location.
NORMALIZE_UNITS_SQL = """
select location_id, units,
       case when lower(units) in ('standard', 'metric', 'imperial') then lower(units) else 'standard' end as units_norm
from location_specs
"""

# Reference SQL (DuckDB) for the candidate count of each spec.
GEOCODE_CANDIDATES_SQL = """
with p as (
  select location_id, split_part(spec, ',', 1) c, split_part(spec, ',', 2) s, split_part(spec, ',', 3) k
  from location_specs
)
select p.location_id, count(g.place_id) candidates, min(g.place_id) place_id
from p left join gazetteer g on g.name = p.c and (p.s = '' or g.state = p.s) and (p.k = '' or g.country = p.k)
group by p.location_id
"""

# Reference SQL (DuckDB) for the geocoder search text.
GEOCODE_QUERY_SQL = """
with p as (
  select location_id, split_part(spec, ',', 1) c, split_part(spec, ',', 2) s, split_part(spec, ',', 3) k
  from location_specs
)
select location_id,
       case when s = '' and c <> '' and k <> '' then c || ',' || k
            when s = '' and k = '' then c
            else c || ',' || s || ',' || k end as query
from p
"""

# Reference SQL (DuckDB) for the lookup of each spec's place.
GEOCODE_LOOKUP_SQL = """
with p as (
  select location_id, split_part(spec, ',', 1) c, split_part(spec, ',', 2) s, split_part(spec, ',', 3) k
  from location_specs where spec is not null
), m as (
  select p.location_id, g.*, row_number() over (partition by p.location_id order by g.place_id) rn
  from p join gazetteer g on g.name = p.c and (p.s = '' or g.state = p.s) and (p.k = '' or g.country = p.k)
)
select location_id, place_id, name as city_name, coalesce(state, '') as state_name,
       country as country_code, lat as latitude, lon as longitude
from m where rn = 1
"""


def location_source(specs: DataFrame) -> DataFrame:
    """Every configured line as stored, flagged ``valid`` when it names a city."""
    return specs.select("location_id", "spec", "units", L.spec_is_valid("spec").alias("valid"))


def parse_location(specs: DataFrame) -> DataFrame:
    """City, state and country parts of each spec; a null spec gives nulls."""
    return specs.select("location_id", *L.spec_parts("spec"))


def geocode_query(specs: DataFrame) -> DataFrame:
    """The geocoder search text of each spec."""
    p = parse_location(specs)
    return p.select("location_id", L.geocode_query("city", "state", "country").alias("query"))


def normalize_units(specs: DataFrame) -> DataFrame:
    """The stored unit text and the unit system the service will be asked for."""
    return specs.select("location_id", "units", L.normalize_units("units").alias("units_norm"))


def _candidates(specs: DataFrame, gazetteer: DataFrame, how: str) -> DataFrame:
    """Specs joined to the gazetteer's distinct names, each with its number of places and the first of them.

    Places that share name, state and country are one candidate, so a common
    name does not pair every spec with every place.
    """
    p = parse_location(specs).alias("p")
    first = F.min(F.struct("place_id", "lat", "lon")).alias("first")
    g = gazetteer.groupBy("name", "state", "country").agg(first, F.count(F.lit(1)).alias("places")).alias("g")
    cond = (
        (F.col("g.name") == F.col("p.city"))
        & ((F.col("p.state") == "") | (F.col("g.state") == F.col("p.state")))
        & ((F.col("p.country") == "") | (F.col("g.country") == F.col("p.country")))
    )
    return p.join(g, cond, how)


def geocode_lookup(specs: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Resolve each spec to at most one place: the lowest matching ``place_id``.

    The winner is chosen with ``min(struct(place_id, ...))``, which Spark
    combines partially before the shuffle, so an ambiguous name with many
    candidates costs one partial row per task.
    """
    m = _candidates(specs, gazetteer, "inner")
    best = F.min(F.struct("g.first.place_id", "g.name", "g.state", "g.country", "g.first.lat", "g.first.lon")).alias("b")
    return m.groupBy(F.col("p.location_id").alias("location_id")).agg(best).select(
        "location_id",
        F.col("b.place_id").alias("place_id"),
        F.col("b.name").alias("city_name"),
        F.coalesce(F.col("b.state"), F.lit("")).alias("state_name"),
        F.col("b.country").alias("country_code"),
        F.col("b.lat").alias("latitude"),
        F.col("b.lon").alias("longitude"),
    )


def unresolved_locations(specs: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Specs that resolve to no place, null specs included."""
    resolved = geocode_lookup(specs, gazetteer).select("location_id")
    return specs.join(resolved, "location_id", "left_anti")


def geocode_candidates(specs: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """How many places each spec could mean, and the one it resolves to."""
    m = _candidates(specs, gazetteer, "left")
    return m.groupBy(F.col("p.location_id").alias("location_id")).agg(
        F.coalesce(F.sum("g.places"), F.lit(0)).alias("candidates"), F.min("g.first.place_id").alias("place_id")
    )


def places_by_coordinates(gazetteer: DataFrame) -> DataFrame:
    """One place per exact coordinate pair: the one with the lowest place_id."""
    best = F.min(F.struct("place_id", "name", "state", "country")).alias("p")
    return gazetteer.groupBy("lat", "lon").agg(best).select(
        "lat",
        "lon",
        F.col("p.name").alias("city_name"),
        F.coalesce(F.col("p.state"), F.lit("")).alias("state_name"),
        F.col("p.country").alias("country_code"),
    )


def nearest_place(responses: DataFrame, gazetteer: DataFrame, max_km: float) -> DataFrame:
    """Each response with the nearest gazetteer place within ``max_km``, or nulls.

    Only distinct coordinates are searched, so a place that is asked for many
    times costs one search.
    """
    nearest = nearest_places(responses, gazetteer, max_km).join(gazetteer.select("place_id", F.col("name").alias("city_name")), "place_id")
    return responses.select("response_id", "lat", "lon").join(nearest, ["lat", "lon"], "left").select(
        "response_id", "lat", "lon", "place_id", "city_name", "distance_km"
    )


def _comparable(text: Column) -> Column:
    """A text in composed Unicode form and lower case, without outer spaces; null counts as empty."""

    @F.pandas_udf("string")
    def composed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: unicodedata.normalize("NFC", text).lower().strip(" "))

    return composed(F.coalesce(text, F.lit("")))


def _shortened(text: str) -> Column:
    """The text itself and all texts that lack one of its characters.

    Two texts that are one edit apart always have one of these in common.
    """
    at = F.sequence(F.lit(1), F.length(text))
    return F.array_distinct(F.concat(F.array(text), F.transform(at, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))))


def repair_locations(specs: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """A corrected spec for each location that resolves nowhere, from the most similar place name.

    Case, outer spaces and Unicode form are ignored. A name, or one of a
    place's local names, may be one edit away from the city; state and
    country must agree where the spec gives them. Fewer edits win, then the
    lowest ``place_id``. Without a similar place the suggestion is null.
    """
    unresolved = unresolved_locations(specs, gazetteer).select("location_id", "spec")
    parts = unresolved.where("spec is not null").select(
        "location_id", *[_comparable(L.spec_part("spec", i)).alias(name) for i, name in enumerate(("city", "state", "country"), 1)]
    )
    names = F.concat(F.array("name"), F.coalesce(F.map_values("local_names"), F.array().cast("array<string>")))
    place = F.struct("place_id", F.concat_ws(",", "name", F.coalesce("state", F.lit("")), "country").alias("corrected_spec"))
    known = gazetteer.select(place.alias("place"), "state", "country", F.explode(names).alias("known")).where("known is not null")
    known = known.select(
        "place", _comparable(F.col("known")).alias("known"), _comparable(F.col("country")).alias("g_country"),
        F.when(F.col("state").isNotNull(), _comparable(F.col("state"))).alias("g_state"),
    ).distinct()
    longest = known.agg(F.max(F.length("known"))).first()[0] or 0
    asked = parts.where((F.col("city") != "") & (F.length("city") <= longest + 1)).select("*", F.explode(_shortened("city")).alias("part"))
    pairs = asked.join(known.select("*", F.explode(_shortened("known")).alias("part")), "part")
    fits = ((F.col("state") == "") | (F.col("state") == F.col("g_state"))) & ((F.col("country") == "") | (F.col("country") == F.col("g_country")))
    pairs = pairs.where(fits).withColumn("edits", F.levenshtein("city", "known")).where("edits <= 1")
    best = pairs.groupBy("location_id").agg(F.min(F.struct("edits", "place.place_id", "place.corrected_spec")).alias("best"))
    return unresolved.join(best, "location_id", "left").select("location_id", "spec", "best.place_id", "best.edits", "best.corrected_spec")
