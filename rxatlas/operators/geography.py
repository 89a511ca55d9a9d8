"""Places of areas and stations, and the nearest station of each area.

Nearest neighbours are joined by cells of a grid over the unit sphere, never all
against all.  A round compares places in the same or touching cells.  Whoever
finds a site closer than one cell width is done, as all sites farther out are in
cells that do not touch; the others look again in wider cells.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxatlas.session import materialize

EARTH_RADIUS_KM = 6371.0
SMALLEST_CELL = 1e-4  # in earth radii, about 600 m
WIDER = 3.0


def area_points(boundaries: DataFrame) -> DataFrame:
    """The mean longitude and latitude of the corners of each area's outer ring.

    ``geometry`` is GeoJSON polygon text; the corner that closes the ring counts
    once.  Areas without a ring drop out.
    """
    shape = F.from_json("geometry", "struct<coordinates: array<array<array<double>>>>")
    corners = boundaries.select("lsoa21cd", F.get(shape["coordinates"], F.lit(0)).alias("ring")).where(F.size("ring") > 0)
    closed = (F.size("ring") > 1) & (F.get("ring", F.lit(0)) == F.element_at("ring", -1))
    corners = corners.withColumn("ring", F.when(closed, F.slice("ring", 1, F.size("ring") - 1)).otherwise(F.col("ring")))

    def mean(axis: int) -> Column:
        return F.aggregate("ring", F.lit(0.0), lambda total, corner: total + F.get(corner, F.lit(axis))) / F.size("ring")

    return corners.select("lsoa21cd", mean(0).alias("longitude"), mean(1).alias("latitude"))


def great_circle_km(longitude: Column, latitude: Column, other_longitude: Column, other_latitude: Column) -> Column:
    """Distance on a sphere between two places given in degrees (haversine formula)."""
    across = F.sin(F.radians(other_longitude - longitude) / 2)
    up = F.sin(F.radians(other_latitude - latitude) / 2)
    h = up * up + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * across * across
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def _cell(size: float) -> list[Column]:
    """The cube of the grid that holds a place, by its three axes."""
    longitude, latitude = F.radians("longitude"), F.radians("latitude")
    axes = (F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude))
    return [F.floor(a / F.lit(size)) for a in axes]


def _first_cell_size(sites: DataFrame, name: str) -> float:
    """About the distance between neighbouring sites, in earth radii."""
    bounds = sites.agg(
        F.approx_count_distinct(name).alias("n"),
        *[(F.max(c) - F.min(c)).alias(c) for c in ("longitude", "latitude")],
    ).first()
    if not bounds["n"]:
        return 2.0
    area = math.radians(max(bounds["longitude"], 0.01)) * math.radians(max(bounds["latitude"], 0.01))
    return max(math.sqrt(area / bounds["n"]), SMALLEST_CELL)


def nearest_sites(points: DataFrame, sites: DataFrame, key: str, name: str, by: Sequence[str]) -> DataFrame:
    """The nearest site of every group of sites for each point.

    ``points`` has one row per ``key`` with ``longitude`` and ``latitude`` (degrees).
    ``sites`` has them too, with the site's ``name``, the columns ``by`` that
    group sites (few distinct values, such as calendar months) and further ones.
    Returns ``key``, ``by``, ``name``, ``distance_km`` and the further columns; equal
    distances go to the smaller name.  Points or sites without a place drop out.
    """
    placed = "longitude is not null and latitude is not null"
    points, sites = points.where(placed), materialize(sites.where(placed))
    further = [c for c in sites.columns if c not in (*by, name, "longitude", "latitude")]
    groups = sites.agg(F.collect_set(F.struct(*by))).scalar()
    waiting = points.select(key, "longitude", "latitude", F.explode(groups).alias("_group"))
    waiting = materialize(waiting.select(key, "longitude", "latitude", *[F.col("_group")[c].alias(c) for c in by]))
    size, done = _first_cell_size(sites, name), []
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    while True:
        cells = ["_x", "_y", "_z"]
        here = sites.withColumns(dict(zip(cells, _cell(size))))
        here = here.withColumnRenamed("longitude", "_longitude").withColumnRenamed("latitude", "_latitude")
        asked = waiting.withColumns(dict(zip(cells, _cell(size))))
        for c in cells:
            asked = asked.withColumn("_step", F.explode(around)).withColumn(c, F.col(c) + F.col("_step")).drop("_step")
        distance = great_circle_km(F.col("longitude"), F.col("latitude"), F.col("_longitude"), F.col("_latitude"))
        site = F.struct(distance.alias("distance_km"), F.col(name), *further)
        best = asked.join(here, [*by, *cells]).groupBy(key, *by).agg(F.min(site).alias("_site"))
        reach = 2 * EARTH_RADIUS_KM * math.asin(min(size / 2, 1.0)) * (1 - 1e-9)
        found = materialize(best.where(F.lit(size >= 2.0) | (F.col("_site.distance_km") <= reach)))
        done.append(found)
        waiting = materialize(waiting.join(found, [key, *by], "left_anti"))
        if size >= 2.0 or waiting.isEmpty():
            break
        size *= WIDER
    every = done[0]
    for more in done[1:]:
        every = every.union(more)
    return every.select(key, *by, F.col("_site")[name].alias(name), "_site.distance_km", *[f"_site.{c}" for c in further])


def exposure_by_nearest_station(practice_areas: DataFrame, boundaries: DataFrame, stations: DataFrame, air: DataFrame) -> DataFrame:
    """Each practice's monthly exposure from the nearest station that measured it.

    ``practice_areas`` has ``organisation_code`` and ``lsoa21cd``; a practice stands
    at its area's point.  ``stations`` holds the places and ``air`` the monthly means.
    Stations without a mean for a pollutant and month are passed over.  Distances
    are computed once for each area, however many practices it has.
    """
    areas = practice_areas.select("lsoa21cd").where("lsoa21cd is not null").distinct()
    points = area_points(boundaries.join(areas, "lsoa21cd", "left_semi"))
    means = air.where("mean_concentration is not null").select("station", "pollutant", "year", "month", "mean_concentration")
    sites = means.join(stations.select("station", "longitude", "latitude"), "station")
    nearest = nearest_sites(points, sites, "lsoa21cd", "station", ["pollutant", "year", "month"])
    return practice_areas.select("organisation_code", "lsoa21cd").join(nearest, "lsoa21cd").select(
        "organisation_code", "pollutant", "year", "month", "station", "distance_km", "mean_concentration"
    )


def neighbours_within(points: DataFrame, key: str, radius_km: float) -> DataFrame:
    """All pairs of points at most ``radius_km`` apart, each point with itself too: ``key, other``.

    ``points`` has one row per ``key`` with ``longitude`` and ``latitude``.  Only points
    in the same or touching cells of a grid are compared.
    """
    # A cell is as wide as the straight line between places that far apart.
    angle = min(radius_km / (2 * EARTH_RADIUS_KM), math.pi / 2)
    size = max(2 * math.sin(angle) * (1 + 1e-9), SMALLEST_CELL)
    cells = ["_x", "_y", "_z"]
    placed = points.where("longitude is not null and latitude is not null").withColumns(dict(zip(cells, _cell(size))))
    asked, around = placed, F.array(*[F.lit(i) for i in (-1, 0, 1)])
    for c in cells:
        asked = asked.withColumn("_step", F.explode(around)).withColumn(c, F.col(c) + F.col("_step")).drop("_step")
    here = placed.select(*cells, F.col(key).alias("other"), F.col("longitude").alias("_longitude"), F.col("latitude").alias("_latitude"))
    distance = great_circle_km(F.col("longitude"), F.col("latitude"), F.col("_longitude"), F.col("_latitude"))
    return asked.join(here, cells).where(distance <= radius_km).select(key, "other")
