"""Temperatures by place: the world's anomaly by area, and missing months filled from cities nearby."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.plans.climate import latest_readings, month_of, monthly_anomalies
from isotherm.plans.typed import readings
from isotherm.schema import KEYS
from isotherm.sinks import write_once

#: Kilometres.
EARTH_RADIUS = 6371.0
#: Degrees of a cell of the map.
CELL = 5
#: Cities that a missing month is estimated from, and the distances in km within which they are looked
#: for, one after the other. The last one is the farthest that counts.
NEIGHBOURS, DISTANCES = 5, (150.0, 450.0, 1200.0)


def degrees(text: Column, positive: str, negative: str, most: int) -> Column:
    """A coordinate such as ``48.37N`` in degrees, negative in the south and west; null if unreadable."""
    number = F.when(text.rlike(rf"^[0-9]+(\.[0-9]+)?[{positive}{negative}]\z"), F.regexp_replace(text, "[A-Z]", "").try_cast("double"))
    return F.when(number <= most, F.when(text.endswith(negative), -number).otherwise(number))


def _latitude() -> Column:
    return degrees(F.col("Latitude"), "N", "S", 90)


def _longitude() -> Column:
    return degrees(F.col("Longitude"), "E", "W", 180)


def global_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The world's mean anomaly per year, and the number of months behind it.

    Cities count together in cells of five by five degrees, and cells by their area, so regions with
    many cities do not dominate. A city lies at the first of its readable places in text order.
    """
    rows = readings(spark, tables_dir)
    place = F.when(_latitude().isNotNull() & _longitude().isNotNull(), F.struct("Latitude", "Longitude"))
    places = rows.groupBy(*KEYS).agg(F.min(place).alias("place")).where("place is not null").select(*KEYS, "place.*")
    row = F.least(F.floor((_latitude() + 90) / CELL), F.lit(180 // CELL - 1)).alias("row")
    column = (F.floor((_longitude() + 180) / CELL) % (360 // CELL)).alias("column")
    months = monthly_anomalies(rows).where("month is not null").join(places.select(*KEYS, row, column), list(KEYS))
    cells = months.groupBy("month", "row", "column").agg(F.avg("anomaly").alias("anomaly"))
    area = F.cos(F.radians((F.col("row") + 0.5) * CELL - 90))
    world = cells.groupBy("month").agg((F.sum(F.col("anomaly") * area) / F.sum(area)).alias("anomaly"))
    return world.groupBy(F.year("month").alias("year")).agg(F.avg("anomaly").alias("anomaly"), F.count("*").cast("int").alias("months"))


def _with_point(rows: DataFrame) -> DataFrame:
    """Add ``point``, the place on a sphere of radius 1, from ``latitude`` and ``longitude``."""
    north, east = F.radians("latitude"), F.radians("longitude")
    return rows.withColumn("point", F.when(F.isnotnull(north + east), F.array(F.cos(north) * F.cos(east), F.cos(north) * F.sin(east), F.sin(north))))


def _distance() -> Column:
    """Great-circle distance in km between (latitude, longitude) and (other_latitude, other_longitude)."""
    north, other = F.radians("latitude"), F.radians("other_latitude")
    half_north, half_east = (other - north) / 2, F.radians(F.col("other_longitude") - F.col("longitude")) / 2
    square = F.pow(F.sin(half_north), 2) + F.cos(north) * F.cos(other) * F.pow(F.sin(half_east), 2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(square, F.lit(1.0))))


def _join_shuffled(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """A join that sends neither side to the driver and on to every executor.

    Spark judges a table by its files, and months of readings take many times that room in memory.
    """
    return left.join(right.hint("merge"), on, how)


def _nearest(missing: DataFrame, known: DataFrame, reach: float) -> DataFrame:
    """The anomalies of the nearest cities up to ``reach`` km away, at most ``NEIGHBOURS`` for each row of ``missing``.

    Cells are cubes whose edge is the straight distance that corresponds to ``reach``, so whatever
    lies within it is in the same cell or one next to it, at the poles and the date line too.
    """
    edge = 2 * math.sin(reach / EARTH_RADIUS / 2) * (1 + 1e-9)
    cell = [F.floor(F.get("point", F.lit(axis)) / edge) for axis in range(3)]
    near = [F.explode(F.sequence(place - 1, place + 1)).alias(name) for place, name in zip(cell, "xyz", strict=True)]
    around = reduce(lambda rows, column: rows.select("*", column), near, missing)
    others = known.select(
        "month", *[place.alias(name) for place, name in zip(cell, "xyz", strict=True)], F.struct(*KEYS).alias("other"),
        F.col("latitude").alias("other_latitude"), F.col("longitude").alias("other_longitude"), F.col("anomaly").alias("other_anomaly"),
    )
    pairs = _join_shuffled(around, others, ["month", "x", "y", "z"]).where(F.struct(*KEYS) != F.col("other")).withColumn("distance", _distance())
    order = Window.partitionBy(*KEYS, "month").orderBy("distance", "other")
    ranked = pairs.where(F.col("distance") <= reach).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEIGHBOURS)
    return ranked.groupBy(*KEYS, "month").agg(F.avg("other_anomaly").alias("estimate"), F.count("*").alias("found"))


def filled_readings(spark: SparkSession, tables_dir: str, work_path: str) -> DataFrame:
    """Every city's temperature in each month from its first to its last reading, missing ones estimated.

    An estimate is the city's normal for that month of the year plus the mean anomaly, in that very
    month, of the nearest cities that have one. It is null without a normal, readable coordinates or
    such a city. Nearby cities are looked for first, so that a dense region compares few of its cities;
    only months that lack neighbours there are looked for in a wider circle. Intermediate tables go to
    ``work_path``, a folder that must not exist.
    """
    rows = write_once(latest_readings(spark, tables_dir), f"{work_path}/readings")
    place = F.max_by(F.struct(_latitude().alias("latitude"), _longitude().alias("longitude")), F.when(month_of("dt").isNotNull(), F.col("dt")))
    places = _with_point(rows.groupBy(*KEYS).agg(place.alias("place")).select(*KEYS, "place.*"))
    values = monthly_anomalies(rows).where("month is not null")
    known = write_once(values.join(places, list(KEYS)), f"{work_path}/anomalies")

    spans = known.groupBy(*KEYS).agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = spans.select(*KEYS, F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    gaps = _join_shuffled(months, known.select(*KEYS, "month"), [*KEYS, "month"], "left_anti")
    normals = known.groupBy(*KEYS, F.month("month").alias("season")).agg(F.avg("value").alias("normal"))
    gaps = gaps.withColumn("season", F.month("month")).join(normals, [*KEYS, "season"], "left").join(places, list(KEYS))
    gaps = write_once(gaps.select(*KEYS, "month", "normal", "latitude", "longitude", "point"), f"{work_path}/gaps")

    missing, estimates = gaps.where("normal is not null and point is not null"), []
    for reach in DISTANCES:
        found = write_once(_nearest(missing, known.where("point is not null"), reach), f"{work_path}/within-{reach:.0f}-km")
        enough = found if reach == DISTANCES[-1] else found.where(F.col("found") == NEIGHBOURS)
        estimates.append(enough.select(*KEYS, "month", "estimate"))
        missing = _join_shuffled(missing, enough, [*KEYS, "month"], "left_anti")
    filled = _join_shuffled(gaps, reduce(DataFrame.union, estimates), [*KEYS, "month"], "left")
    filled = filled.select(*KEYS, "month", (F.col("normal") + F.col("estimate")).alias("temperature"), F.lit(True).alias("estimated"))
    return known.select(*KEYS, "month", F.col("value").alias("temperature"), F.lit(False).alias("estimated")).union(filled)
