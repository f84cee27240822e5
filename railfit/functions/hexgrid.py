"""Hexagonal grid cells as Spark column expressions.

The default cell function projects a point onto a Lambert azimuthal
equal-area plane (spherical form, authalic earth radius) around a chosen
centre and rounds the projected point to the nearest hexagon of a regular
pointy-top tiling. Because the projection preserves area, every cell covers
the same ground area. Cell sizes follow the usual hierarchy of mean areas,
4*pi*R^2 / (2 + 120 * 7^r): about 12,400 km2, 253 km2 and 0.105 km2 at
resolutions 3, 5 and 9.

Cell ids look like ``"5:-12:40"`` (resolution, then the two axial
coordinates). They are not H3 indexes and H3 viewers cannot read them; pass
another grid object to the operators to use a different cell scheme.
"""

from __future__ import annotations

import math
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Authalic (equal-area) radius of the WGS84 ellipsoid, metres.
AUTHALIC_RADIUS_M = 6371007.181
# Default projection centre: roughly the middle of Europe (lat, lon).
DEFAULT_CENTRE = (52.0, 10.0)



def cell_area_m2(resolution: int) -> float:
    """Mean cell area at a resolution, in square metres."""
    return 4 * math.pi * AUTHALIC_RADIUS_M ** 2 / (2 + 120 * 7 ** resolution)


def hex_side_m(resolution: int) -> float:
    """Side (= circumradius) of a regular hexagon with the mean cell area."""
    return math.sqrt(2 * cell_area_m2(resolution) / (3 * math.sqrt(3)))


class HexGrid:
    """Equal-area hexagonal grid around a projection centre.

    ``assign(df, lat, lon, resolution, out)`` adds the cell id column
    ``out``. Any object with the same method (for example one backed by an
    H3 binding) can replace it in the operators. The arithmetic is staged over
    several projections so each expression stays small enough for
    whole-stage code generation.
    """

    def __init__(self, centre: tuple[float, float] = DEFAULT_CENTRE):
        self.centre = centre

    def assign(self, df: DataFrame, lat: str, lon: str, resolution: int, out: str) -> DataFrame:
        return self.assign_many(df, lat, lon, {resolution: out})

    def assign_many(self, df: DataFrame, lat: str, lon: str,
                    outputs: dict[int, str]) -> DataFrame:
        phi0, lam0 = (math.radians(c) for c in self.centre)
        df = (df.withColumn("_hphi", F.radians(F.col(lat)))
              .withColumn("_hdlam", F.radians(F.col(lon)) - F.lit(lam0)))
        df = df.withColumn("_hcos", F.lit(math.sin(phi0)) * F.sin("_hphi")
                           + F.lit(math.cos(phi0)) * F.cos("_hphi") * F.cos("_hdlam"))
        df = df.withColumn("_hk", F.lit(AUTHALIC_RADIUS_M)
                           * F.sqrt(F.lit(2.0) / (F.lit(1.0) + F.col("_hcos"))))
        df = (df.withColumn("_hx", F.col("_hk") * F.cos("_hphi") * F.sin("_hdlam"))
              .withColumn("_hy", F.col("_hk") * (F.lit(math.cos(phi0)) * F.sin("_hphi")
                                                 - F.lit(math.sin(phi0)) * F.cos("_hphi")
                                                 * F.cos("_hdlam"))))
        temps = ["_hphi", "_hdlam", "_hcos", "_hk", "_hx", "_hy"]
        for res, out in outputs.items():
            side = hex_side_m(res)
            q, r = f"_hq{res}", f"_hr{res}"
            df = (df.withColumn(q, (F.lit(math.sqrt(3) / 3) * F.col("_hx")
                                    - F.lit(1 / 3) * F.col("_hy")) / F.lit(side))
                  .withColumn(r, F.lit(2 / 3) * F.col("_hy") / F.lit(side)))
            rq, rr, rs = f"_hrq{res}", f"_hrr{res}", f"_hrs{res}"
            df = (df.withColumn(rq, F.round(q)).withColumn(rr, F.round(r))
                  .withColumn(rs, F.round(-F.col(q) - F.col(r))))
            dq = F.abs(F.col(rq) - F.col(q))
            dr = F.abs(F.col(rr) - F.col(r))
            ds = F.abs(F.col(rs) - (-F.col(q) - F.col(r)))
            df = df.withColumn(f"_hfix{res}", F.when((dq > dr) & (dq > ds), F.lit(1))
                               .when(dr > ds, F.lit(2)).otherwise(F.lit(3)))
            fix = F.col(f"_hfix{res}")
            cq = F.when(fix == 1, -F.col(rr) - F.col(rs)).otherwise(F.col(rq)).cast("long")
            cr = F.when(fix == 2, -F.col(rq) - F.col(rs)).otherwise(F.col(rr)).cast("long")
            df = df.withColumn(out, F.when(
                F.col(lat).isNotNull() & F.col(lon).isNotNull(),
                F.concat_ws(":", F.lit(str(res)), cq.cast("string"), cr.cast("string"))))
            temps += [q, r, rq, rr, rs, f"_hfix{res}"]
        return df.drop(*temps)


DEFAULT_GRID = HexGrid()
