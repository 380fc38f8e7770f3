"""Nearest neighbours on the globe, found through cells of a grid instead of all pairs.

Places are points on the unit sphere, cut into cubes at several levels, each half as wide as the
one before.  This has no seam at the date line or the poles.  A target in a place's own cube
bounds the distance to the nearest one; the search then looks only at cubes of about that width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
LEVELS = 11  # the widest cube holds the whole sphere, the narrowest is about 12 km wide
# The sphere meets fewer than 30,000 cubes of the first seven levels together, however many
# places there are, so one target for each of these fits in every task.
BOUND_LEVELS = 7


def _on_sphere(places: DataFrame) -> DataFrame:
    """Places with a position on Earth, with `_x`, `_y` and `_z` on the unit sphere."""
    known = places.where(F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90))
    lon, lat = F.radians("longitude"), F.radians("latitude")
    return known.withColumns({"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)})


def _cell(level: Column, steps: tuple[Column | int, ...] = (0, 0, 0)) -> Column:
    """The cube of a place at a level, or one some steps away along each axis."""
    per_axis = F.pow(F.lit(2.0), level)
    at = [F.least(F.floor((F.col(c) + 1) / 2 * per_axis), per_axis.cast("bigint") - 1) + step for c, step in zip(("_x", "_y", "_z"), steps)]
    return F.struct(level.cast("int").alias("level"), *[a.cast("int").alias(n) for a, n in zip(at, "xyz")])


def _km(a: str, b: str) -> Column:
    """Great-circle distance between the positions of two structs."""
    lat_a, lat_b = F.radians(F.col(f"{a}.latitude")), F.radians(F.col(f"{b}.latitude"))
    lon = F.radians(F.col(f"{b}.longitude")) - F.radians(F.col(f"{a}.longitude"))
    h = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(lon / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearest_place(places: DataFrame, targets: DataFrame) -> DataFrame:
    """(id, nearest_id, distance_km): for each place the nearest target with another id.

    Both sides have `id`, `longitude` and `latitude` in degrees, one row per id.  On equal
    distances the smallest id wins.  A place without a position on Earth, or without any other
    target, has nulls.
    """
    place = F.struct("id", "longitude", "latitude")
    from_ = _on_sphere(places).withColumn("_from", place)
    to = _on_sphere(targets).withColumn("_to", place)

    def levels(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_level")

    # Two targets of each wide cube: if one is the place itself, the other bounds the distance.
    wide = to.select("_to", "_x", "_y", "_z", levels(BOUND_LEVELS)).groupBy(_cell(F.col("_level")).alias("_cell"))
    wide = wide.agg(F.array(F.min("_to"), F.max("_to")).alias("_some"))
    seen = from_.select("_from", "_x", "_y", "_z", levels(BOUND_LEVELS)).withColumn("_cell", _cell(F.col("_level")))
    seen = seen.join(F.broadcast(wide), "_cell").select("_from", "_x", "_y", "_z", F.explode("_some").alias("_to"))
    seen = seen.where(F.col("_to.id") != F.col("_from.id"))
    bound = seen.groupBy("_from", "_x", "_y", "_z").agg(F.min(_km("_from", "_to")).alias("_km"))

    # A straight line through the Earth is shorter than the way around it; the last term covers rounding.
    width = F.col("_km") / EARTH_KM * (1 + 1e-9) + 1e-9
    level = F.greatest(F.lit(0), F.least(F.lit(LEVELS - 1), F.floor(1 - F.log2(width))))
    step = lambda n: F.explode(F.array(*[F.lit(i) for i in (-1, 0, 1)])).alias(n)
    around = bound.withColumn("_level", level).select("*", step("_i")).select("*", step("_j")).select("*", step("_k"))
    around = around.select("_from", _cell(F.col("_level"), (F.col("_i"), F.col("_j"), F.col("_k"))).alias("_cell"))
    held = to.select("_to", "_x", "_y", "_z", levels(LEVELS)).select("_to", _cell(F.col("_level")).alias("_cell"))
    pairs = around.join(held, "_cell").where(F.col("_to.id") != F.col("_from.id"))
    best = pairs.groupBy(F.col("_from.id").alias("id")).agg(F.min(F.struct(_km("_from", "_to").alias("km"), F.col("_to.id").alias("id"))).alias("_best"))
    return places.select("id").join(best, "id", "left").select("id", F.col("_best.id").alias("nearest_id"), F.col("_best.km").alias("distance_km"))
