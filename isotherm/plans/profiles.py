"""Cities compared by their profile: the twelve normals of the months from January to December."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.plans.climate import monthly_values
from isotherm.plans.typed import readings
from isotherm.schema import KEYS
from isotherm.sinks import write_once

#: Axes that distances are bounded by: the year's mean, and the strength of its wave in two phases.
#: Each has length 1 and stands upright on the others, so no distance along them exceeds the true one.
AXES = [
    [12**-0.5] * 12,
    [6**-0.5 * math.cos(math.pi * month / 6) for month in range(12)],
    [6**-0.5 * math.sin(math.pi * month / 6) for month in range(12)],
]
#: Edges, in degrees, of the cubes in which twins are looked for. The last one holds everything.
EDGES = [2.0**power for power in range(-4, 9)] + [float("inf")]
#: Room that a search leaves for rounding.
ROUNDING = 1e-9
#: How much farther than from another zone's centre a city may be from its own: half of what users are promised.
SLACK = 1.0005


def city_profiles(rows: DataFrame) -> DataFrame:
    """(City, Country, profile) of every city that has readings of all twelve months."""
    normals = monthly_values(rows).where("month is not null").groupBy(*KEYS, F.month("month").alias("month")).agg(F.avg("value").alias("normal"))
    months = normals.groupBy(*KEYS).agg(F.array_sort(F.collect_list(F.struct("month", "normal"))).alias("months"))
    return months.where(F.size("months") == 12).select(*KEYS, F.col("months.normal").alias("profile"))


def distance(left: Column, right: Column) -> Column:
    """Straight-line distance between two arrays of numbers."""
    squares = F.zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, square: total + square))


def _along(profile: Column, axis: list[float]) -> Column:
    return reduce(Column.__add__, [F.get(profile, F.lit(i)) * weight for i, weight in enumerate(axis)])


def _cube(edge: Column) -> Column:
    """Number of the cube of this edge along each axis; the endless one is number 0."""
    return F.transform("place", lambda at: F.when(edge < float("inf"), F.floor(at / edge).cast("double")).otherwise(0.0))


def climate_twins(spark: SparkSession, tables_dir: str, work_path: str) -> DataFrame:
    """For each city the city abroad with the nearest profile, and the distance in degrees.

    Cities of one country with equal profiles are searched for once. A first city abroad comes from the
    smallest cube around a city that holds another country; its distance bounds the search to cubes
    that can hold a nearer one, whose cities are then compared exactly. Intermediate tables go to
    ``work_path``, a folder that must not exist.
    """
    cities = write_once(city_profiles(readings(spark, tables_dir)), f"{work_path}/profiles")
    place = F.array(*[_along(F.col("profile"), axis) for axis in AXES]).alias("place")
    distinct = cities.groupBy("Country", "profile").agg(F.min("City").alias("City")).select(*KEYS, "profile", place)
    distinct = write_once(distinct, f"{work_path}/distinct-profiles")

    edges = F.array(*[F.lit(edge) for edge in EDGES])
    cubes = distinct.withColumn("edge", F.explode(edges)).withColumn("cube", _cube(F.col("edge")))
    entry = F.struct("Country", "City", "profile")
    known = cubes.groupBy("edge", "cube").agg(F.min(entry).alias("low"), F.max(entry).alias("high")).where("low.Country != high.Country")
    abroad = F.when(F.col("low.Country") != F.col("Country"), F.col("low")).otherwise(F.col("high"))
    first = cubes.join(known, ["edge", "cube"]).groupBy(*KEYS, "profile", "place").agg(F.min_by(abroad, "edge").alias("twin"))
    first = first.withColumn("reach", distance(F.col("profile"), F.col("twin.profile")) * (1 + ROUNDING) + ROUNDING)

    # A cube at least twice as wide as the search touches at most two cubes along each axis.
    edge = F.array_min(F.filter(edges, lambda width: width >= 2 * F.col("reach")))
    wanted = write_once(first.withColumn("edge", edge), f"{work_path}/searches")
    near = wanted
    for axis in range(len(AXES)):
        at = F.get("place", F.lit(axis))
        ends = [F.when(F.col("edge") < float("inf"), F.floor((at + side * F.col("reach")) / F.col("edge")).cast("double")).otherwise(0.0) for side in (-1, 1)]
        near = near.withColumn(f"cube_{axis}", F.explode(F.array_distinct(F.array(*ends))))
    near = near.withColumn("cube", F.array(*[f"cube_{axis}" for axis in range(len(AXES))]))
    others = cubes.join(F.broadcast(wanted.select("edge").distinct()), "edge").select(
        "edge", "cube", F.col("place").alias("other_place"), F.struct("Country", "City", "profile").alias("other")
    )
    pairs = near.join(others, ["edge", "cube"]).where(F.col("Country") != F.col("other.Country"))
    pairs = pairs.where(distance(F.col("place"), F.col("other_place")) <= F.col("reach"))
    apart = distance(F.col("profile"), F.col("other.profile"))
    nearest = pairs.select("Country", "profile", F.struct(apart.alias("distance"), F.col("other.City").alias("City"), F.col("other.Country").alias("Country")).alias("twin"))
    nearest = nearest.groupBy("Country", "profile").agg(F.min("twin").alias("twin"))
    found = cities.join(nearest, ["Country", "profile"], "left")
    return found.select(*KEYS, F.col("twin.City").alias("twin_city"), F.col("twin.Country").alias("twin_country"), F.col("twin.distance").alias("distance"))


def _apart(centres: list[list[float]]) -> Column:
    """Distance of ``profile`` from each of the centres."""
    return F.array(*[distance(F.col("profile"), F.array(*[F.lit(x) for x in centre])) for centre in centres])


def _spread_out(profiles: DataFrame, zones: int, centres: list[list[float]]) -> list[list[float]]:
    """``centres`` and further profiles, each the farthest from those before it, until there are ``zones``.

    Fewer if there are fewer different profiles.
    """
    while len(centres) < zones:
        apart = F.array_min(_apart(centres)) if centres else F.lit(1.0)
        farthest = profiles.agg(F.max(F.struct(apart.alias("apart"), "profile")).alias("f")).first()["f"]
        if farthest is None or farthest["apart"] == 0:
            break
        centres = [*centres, farthest["profile"]]
    return centres


def climate_zones(spark: SparkSession, tables_dir: str, work_path: str, zones: int = 5) -> DataFrame:
    """Cities in ``zones`` groups of similar profiles, or as many as there are different profiles.

    Centres move to the mean profile of their cities until no city is nearer to another zone's centre
    than to its own. A zone that loses its last city starts again at the city farthest from all
    centres. Only the centres, ``zones`` times twelve numbers, reach the driver. Profiles go to
    ``work_path``, a folder that must not exist.
    """
    cities = write_once(city_profiles(readings(spark, tables_dir)), f"{work_path}/profiles")
    centres = _spread_out(cities, zones, [])
    while centres:
        apart = _apart(centres)
        placed = cities.withColumn("zone", (F.array_position(apart, F.array_min(apart)) - 1).cast("int"))
        means = [F.avg(F.get("profile", F.lit(month))) for month in range(12)]
        moved = [list(row[1:]) for row in sorted(placed.groupBy("zone").agg(*means).collect())]
        apart = _apart(moved)
        if len(moved) == len(centres) and placed.where(F.get(apart, F.col("zone")) > SLACK * F.array_min(apart)).isEmpty():
            return placed.select(*KEYS, "zone")
        centres = _spread_out(cities, len(centres), moved)
    return cities.select(*KEYS, F.lit(0).alias("zone"))
