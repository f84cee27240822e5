"""Why a train's profile doesn't fit a track's: by how much, and where.

A profile's half-width at a height is its greatest x there. Between corners it is
linear, so the train sticks out furthest at an end of a height range that one edge
of each profile spans, or at the height of one of the train's own corners.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railfit.operators.profiles import DEFAULT_BAND_MM, chain_edges, profile_extent

_DIGITS = 6  # overhangs that agree to a millionth of a millimetre are equal


def _banded(pieces: DataFrame, side: str, band_mm: float) -> DataFrame:
    """``pieces`` once per height band that they touch, columns prefixed by ``side``."""
    band = lambda y: F.floor(F.col(y) / band_mm).cast("long")
    return pieces.select(*[F.col(c).alias(f"{side}_{c}") for c in pieces.columns],
                         F.explode(F.sequence(band("y1"), band("y2"))).alias("band"))


def _width(side: str, y: Column) -> Column:
    """Half-width of one side's piece at height ``y``."""
    x1, x2, y1, y2 = (F.col(f"{side}_{c}") for c in ("x1", "x2", "y1", "y2"))
    return F.when(y == y2, x2).when(y == y1, x1).otherwise(x1 + (x2 - x1) * (y - y1) / (y2 - y1))


def overhangs(profiles: DataFrame, band_mm: float = DEFAULT_BAND_MM) -> DataFrame:
    """our_train, the_track, overhang, height for each pair that shares a height.

    ``overhang`` is negative where the train is narrower everywhere; ``height`` is the
    lowest at which it is reached or approached.
    """
    edges = chain_edges(profiles).distinct()
    corners = (profiles.select("gauge_name", F.explode("ring").alias("p"))
               .groupBy("gauge_name", F.col("p.y").alias("y1")).agg(F.max("p.x").alias("x1"))
               .select("gauge_name", "x1", "y1", F.col("x1").alias("x2"), F.col("y1").alias("y2")))
    names = [F.col("t_gauge_name").alias("our_train"), F.col("k_gauge_name").alias("the_track")]

    spans = (_banded(edges, "t", band_mm).join(_banded(edges, "k", band_mm), "band")
             .withColumns({"lo": F.greatest("t_y1", "k_y1"), "hi": F.least("t_y2", "k_y2")}).filter("hi > lo"))
    at_ends = spans.select(*names, F.inline(F.array(*[
        F.struct((_width("t", F.col(y)) - _width("k", F.col(y))).alias("over"), F.col(y).alias("height"))
        for y in ("lo", "hi")])))

    height = F.col("t_y1")
    at_corners = (_banded(corners, "t", band_mm).join(_banded(edges.unionByName(corners), "k", band_mm), "band")
                  .filter(height.between(F.col("k_y1"), F.col("k_y2")))
                  .groupBy(*names, height.alias("height"))
                  .agg((F.max("t_x1") - F.max(_width("k", height))).alias("over"))
                  .select("our_train", "the_track", "over", "height"))

    worst = F.max(F.struct(F.round("over", _DIGITS), (-F.col("height")).alias("down"), "over"))
    return (at_ends.unionByName(at_corners).groupBy("our_train", "the_track").agg(worst.alias("w"))
            .select("our_train", "the_track", F.col("w.over").alias("overhang"), (-F.col("w.down")).alias("height")))


def profile_clashes(profiles: DataFrame, fits: DataFrame) -> DataFrame:
    """One row for each ordered pair of different profiles that ``fits`` lacks.

    overhang: how far the train sticks out sideways, at least 0, and the lowest height
    where it does so most (null at 0). too_high, too_low: how far its top and bottom
    pass the track's. All in millimetres.
    """
    extent = profile_extent(profiles).groupBy("gauge_name").agg(F.min("ymin").alias("lo"), F.max("ymax").alias("hi"))
    train = extent.select(F.col("gauge_name").alias("our_train"), F.col("lo").alias("t_lo"), F.col("hi").alias("t_hi"))
    track = extent.select(F.col("gauge_name").alias("the_track"), F.col("lo").alias("k_lo"), F.col("hi").alias("k_hi"))
    both = ["our_train", "the_track"]
    sticks_out = F.col("overhang") > 0
    return (train.join(track, F.col("our_train") != F.col("the_track"))  # the answer itself has a row per pair
            .join(fits, both, "left_anti").join(overhangs(profiles), both, "left")
            .select(*both, F.when(sticks_out, F.col("overhang")).otherwise(0.0).alias("overhang"),
                    F.when(sticks_out, F.col("height")).alias("height"),
                    F.greatest(F.col("t_hi") - F.col("k_hi"), F.lit(0.0)).alias("too_high"),
                    F.greatest(F.col("k_lo") - F.col("t_lo"), F.lit(0.0)).alias("too_low")))
