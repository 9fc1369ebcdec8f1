"""The nearest other places of every place on the globe, exact and without comparing all pairs.

Places become points on the unit sphere in three dimensions, where neither the
poles nor the 180th meridian are special and a shorter straight line means a
shorter way over ground.  The search has two steps:

1. along a curve that keeps close places close, a few places before and after
   each one give an upper bound for the distance of its k-th neighbour;
2. the ball of that radius touches at most eight cubes of a grid as wide as the
   ball, and only places in these cubes are compared.

Crowded areas have small balls and so small cubes.  Records at one and the same
spot are searched for once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerflow.functions import parse_number
from layerflow.session import stored_once

EARTH_RADIUS_KM = 6371.0
# Below this distance two places count as one spot.
SAME_SPOT_KM = 0.001
# Steps of the curve per axis (two to this power), and places per sorted stretch of it.
CURVE_BITS, STRETCH_ROWS = 24, 200_000
# Radii below this one, about six centimetres, share the finest grid.
SMALLEST_RADIUS = 1e-8
AXES = ("x", "y", "z")


def _curve(lon: Column, lat: Column) -> Column:
    """The place's position on a curve through ever smaller quarters of the map."""
    top = (1 << CURVE_BITS) - 1
    out = F.lit(0).cast("bigint")
    for axis, share in enumerate(((lon + 180) / 360, (lat + 90) / 180)):
        step = F.floor(share * top).cast("bigint")
        for bit in range(CURVE_BITS):
            out = out + F.shiftleft(F.shiftright(step, bit).bitwiseAND(F.lit(1).cast("bigint")), 2 * bit + axis)
    return out


def _chord(a: dict[str, Column], b: dict[str, Column]) -> Column:
    return F.sqrt(sum(((a[c] - b[c]) * (a[c] - b[c]) for c in AXES), F.lit(0.0)))


def located(records: DataFrame, key: str, longitude: str, latitude: str) -> DataFrame:
    """Records whose coordinates are numbers in range: (key, lon, lat)."""
    number = lambda c: parse_number(F.col(c).cast("string")).alias(c)
    rows = records.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), number(longitude), number(latitude))
    rows = rows.select("key", (F.col(longitude) + 0.0).alias("lon"), (F.col(latitude) + 0.0).alias("lat"))
    return rows.where(F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90))


def _with_radius(spots: DataFrame, k: int) -> DataFrame:
    """Each spot with a radius that surely holds k other records."""
    stretches = max(1, math.ceil(spots.count() / STRETCH_ROWS))
    sorted_spots = spots.withColumn("curve", _curve(F.col("lon"), F.col("lat"))).repartitionByRange(stretches, "curve", "lon", "lat")
    sorted_spots = stored_once(sorted_spots.withColumn("stretch", F.spark_partition_id()), "sorted-spots")
    along = Window.partitionBy("stretch").orderBy("curve", "lon", "lat")
    near = F.array_distinct(
        F.concat(*[F.collect_list(F.struct(*AXES)).over(along.rowsBetween(*span)) for span in ((-2 * k, -1), (1, 2 * k))])
    )
    own = {c: F.col(c) for c in AXES}
    distances = F.array_sort(F.transform("near", lambda p: _chord(own, {c: p[c] for c in AXES})))
    # The widest possible ball serves spots with too few others on their stretch.
    radius = F.when(F.size("keys") > k, 0.0).otherwise(F.coalesce(F.try_element_at(distances, F.lit(k)), F.lit(2.0)))
    return sorted_spots.withColumn("near", near).select("lon", "lat", *AXES, "keys", (radius * (1 + 1e-9) + 1e-12).alias("radius"))


def nearest_places(records: DataFrame, key: str = "id", longitude: str = "longitude", latitude: str = "latitude", k: int = 5) -> DataFrame:
    """The ``k`` nearest other records of every record: (key, rank, neighbour, distance_km).

    Records without valid coordinates take no part.  Equally distant ones rank
    by their keys.  Fewer rows come back only where there are fewer others.
    """
    places = stored_once(located(records, key, longitude, latitude), "places")
    ranked = Window.partitionBy("lon", "lat").orderBy("key")
    # One key more than asked for is enough, since a record skips only itself.
    few = places.withColumn("_n", F.row_number().over(ranked)).where(F.col("_n") <= k + 1)
    lon, lat = F.radians("lon"), F.radians("lat")
    position = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    spots = few.groupBy("lon", "lat").agg(F.sort_array(F.collect_list("key")).alias("keys")).withColumns(position)
    spots = stored_once(_with_radius(stored_once(spots, "spots"), k), "spots-with-radius")

    # Cubes at least twice as wide as the radius: a ball reaches into two along each axis at most.
    level = F.floor(F.log2(F.lit(2.0) / F.greatest("radius", F.lit(SMALLEST_RADIUS)))).cast("int")
    width = F.lit(4.0) / F.pow(F.lit(2.0), F.col("level"))
    cube = lambda at: F.floor((at + 1) / width).cast("bigint")
    asking = spots.withColumn("level", level)
    for c in AXES:
        reach = F.array_distinct(F.array(cube(F.col(c) - F.col("radius")), cube(F.col(c) + F.col("radius"))))
        asking = asking.select("*", F.explode(reach).alias(f"c{c}"))
    asking = asking.select("lon", "lat", "radius", "level", *AXES, *[f"c{c}" for c in AXES])
    # At most thirty grids, each twice as fine as the one before.
    levels = [r["level"] for r in spots.select(level.alias("level")).distinct().collect()]
    posted = spots.select("keys", *AXES, F.explode(F.array(*[F.lit(v) for v in levels]).cast("array<int>")).alias("level"))
    posted = posted.select("keys", "level", *[F.col(c).alias(f"p{c}") for c in AXES], *[cube(F.col(c)).alias(f"c{c}") for c in AXES])

    chord = _chord({c: F.col(c) for c in AXES}, {c: F.col(f"p{c}") for c in AXES})
    met = asking.join(posted, ["level", *[f"c{c}" for c in AXES]]).withColumn("chord", chord).where("chord <= radius")
    km = F.asin(F.least(F.col("chord") / 2, F.lit(1.0))) * (2 * EARTH_RADIUS_KM)
    met = met.select("lon", "lat", F.when(km >= SAME_SPOT_KM, km).otherwise(0.0).alias("distance_km"), F.explode("keys").alias("neighbour"))
    by_distance = Window.partitionBy("lon", "lat").orderBy("distance_km", "neighbour")
    best = met.withColumn("_n", F.row_number().over(by_distance)).where(F.col("_n") <= k + 1)
    lists = best.groupBy("lon", "lat").agg(F.sort_array(F.collect_list(F.struct("distance_km", "neighbour"))).alias("best"))
    others = F.slice(F.filter("best", lambda b: b["neighbour"] != F.col("key")), 1, k)
    found = places.join(lists, ["lon", "lat"]).select("key", F.posexplode(others).alias("_pos", "_other"))
    return found.select(
        F.col("key").alias(key), (F.col("_pos") + 1).alias("rank"), F.col("_other.neighbour").alias(f"neighbour_{key}"), F.col("_other.distance_km").alias("distance_km")
    )
