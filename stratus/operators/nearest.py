"""The nearest place on a sphere, found through grid cells."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.session import checkpoint_root

EARTH_KM = 6371.0
#: Places whose distances differ by less are equally near (a millimetre).
SAME_KM = 1e-6
SEARCHES = 4
WIDENING = 4


def _on_sphere(lat: str, lon: str) -> Column:
    """The point on a unit sphere; longitudes that differ by full turns give the same one."""
    up, around = F.radians(lat), F.radians(lon)
    return F.struct((F.cos(up) * F.cos(around)).alias("x"), (F.cos(up) * F.sin(around)).alias("y"), F.sin(up).alias("z"))


def _straight(km: float) -> float:
    """The length of the straight line through the unit sphere that a distance along its surface spans."""
    return 2 * math.sin(min(km / EARTH_KM, math.pi) / 2)


def _cell(point: str, size: float, *moved: Column) -> list[Column]:
    steps = moved or [F.lit(0)] * 3
    return [(F.floor(F.col(point)[axis] / size) + step).alias(f"cell_{axis}") for axis, step in zip("xyz", steps)]


def _near(points: DataFrame, places: DataFrame, km: float) -> DataFrame:
    """The nearest place of each point that has one in the cells around its own; finds all within ``km``."""
    size = _straight(km)
    step = F.explode(F.array(*[F.lit(i) for i in (-1, 0, 1)]))
    spread = places.select("*", step.alias("i")).select("*", step.alias("j")).select("*", step.alias("k"))
    around = spread.select("place_id", "place", *_cell("place", size, F.col("i"), F.col("j"), F.col("k")))
    pairs = points.select("*", *_cell("point", size)).join(around, [f"cell_{axis}" for axis in "xyz"])
    line = F.sqrt(sum((F.col("point")[axis] - F.col("place")[axis]) ** 2 for axis in "xyz"))
    distance = 2 * EARTH_KM * F.asin(F.least(line / 2, F.lit(1.0)))
    near = F.struct(F.round(distance / SAME_KM).alias("order"), "place_id", distance.alias("distance_km"))
    return pairs.groupBy("lat", "lon", "point").agg(F.min(near).alias("near")).select("lat", "lon", "point", "near.place_id", "near.distance_km")


def nearest_places(points: DataFrame, places: DataFrame, max_km: float) -> DataFrame:
    """Each distinct ``lat`` and ``lon`` of ``points`` with the nearest place within ``max_km``.

    Returns ``lat``, ``lon``, ``place_id`` and ``distance_km`` (great-circle)
    for points that have one; of equally near places the lowest ``place_id``.

    Points and places meet in cells of a cubic grid around the globe, which
    has no seam at the date line and no narrow cells at the poles. The search
    starts with small cells and only points without a place nearby go on to
    larger ones, so that dense regions do not pair every point with thousands
    of places.
    """
    checkpoint_root(points.sparkSession)
    left = points.select("lat", "lon").distinct().select("lat", "lon", _on_sphere("lat", "lon").alias("point"))
    left = left.where(~F.isnan("point.x") & ~F.isnan("point.z")).checkpoint()
    known = places.groupBy("lat", "lon").agg(F.min("place_id").alias("place_id"))
    known = known.select("place_id", _on_sphere("lat", "lon").alias("place")).checkpoint()
    found = []
    for search in reversed(range(SEARCHES)):
        km = max_km / WIDENING**search
        # Margins let a place at the very edge meet those that are equally near.
        near = _near(left, known, km + 2 * SAME_KM).where(F.col("distance_km") <= (km if search == 0 else km - SAME_KM)).checkpoint()
        found.append(near.select("lat", "lon", "place_id", "distance_km"))
        left = left.join(near.select("lat", "lon"), ["lat", "lon"], "left_anti")
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result
