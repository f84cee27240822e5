"""British National Grid to WGS84 as Spark column expressions.

The grid is a transverse Mercator projection of the OSGB36 datum on the Airy
1830 ellipsoid. Eastings and northings go back to OSGB36 latitude and
longitude by the inverse series of the Ordnance Survey's published guide to
coordinate systems in Great Britain, then to WGS84 by the guide's seven-parameter
Helmert shift through Cartesian coordinates. Both latitudes that are usually found
by iteration have closed forms here: the footpoint latitude is a series in the
rectifying latitude, and Bowring's formula gives the latitude of a Cartesian point;
both are good to less than a millimetre. The Helmert step is good to a few metres,
like any datum shift without the national grid correction files.

The functions work on Spark columns, so they can run on a row's columns or
inside ``transform`` over an array of vertices (no shuffle, no Python).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TransverseMercator:
    """Ellipsoid and projection constants of a transverse Mercator grid."""

    a: float
    b: float
    scale: float
    lat0_deg: float
    lon0_deg: float
    false_easting: float
    false_northing: float


@dataclass(frozen=True)
class Helmert:
    """Seven-parameter shift (metres, arc-seconds, ppm), position-vector form."""

    tx: float
    ty: float
    tz: float
    rx_sec: float
    ry_sec: float
    rz_sec: float
    s_ppm: float


# British National Grid on Airy 1830 (Ordnance Survey constants).
NATIONAL_GRID = TransverseMercator(a=6377563.396, b=6356256.909, scale=0.9996012717,
                                   lat0_deg=49.0, lon0_deg=-2.0,
                                   false_easting=400000.0, false_northing=-100000.0)
# OSGB36 to WGS84 (the negated WGS84-to-OSGB36 parameters of the same guide).
OSGB36_TO_WGS84 = Helmert(tx=446.448, ty=-125.157, tz=542.060,
                          rx_sec=0.1502, ry_sec=0.2470, rz_sec=0.8421, s_ppm=-20.4894)
# WGS84 ellipsoid semi-axes.
WGS84_A = 6378137.0
WGS84_B = 6356752.314245



def _steps(line: Column, *steps) -> Column:
    """Apply functions from a struct to named columns to each element, one after another.

    A value that a step needs several times is a field made by the step before it,
    so it is computed once.
    """
    for step in steps:
        line = F.transform(line, lambda p: F.struct(*[c.alias(name) for name, c in step(p).items()]))
    return line


def _rectifying(g: TransverseMercator) -> tuple[float, float]:
    """(metres of meridian per radian of rectifying latitude, metres from the equator to the grid's origin)."""
    n, phi = (g.a - g.b) / (g.a + g.b), math.radians(g.lat0_deg)
    radius = g.a / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64)
    waves = (-3 / 2 * n + 9 / 16 * n ** 3, 15 / 16 * n ** 2 - 15 / 32 * n ** 4, -35 / 48 * n ** 3, 315 / 512 * n ** 4)
    return radius, radius * (phi + sum(w * math.sin(2 * k * phi) for k, w in enumerate(waves, 1)))


def _to_geodetic(g: TransverseMercator):
    """Steps from grid points to ``lat`` and ``lon`` in radians on the grid's ellipsoid."""
    e2, n = 1 - (g.b / g.a) ** 2, (g.a - g.b) / (g.a + g.b)
    radius, origin = _rectifying(g)
    waves = (3 / 2 * n - 27 / 32 * n ** 3, 21 / 16 * n ** 2 - 55 / 32 * n ** 4, 151 / 96 * n ** 3, 1097 / 512 * n ** 4)

    def rectifying(p):
        return {"de": p["x"] - g.false_easting,
                "mu": (p["y"] - (g.false_northing - origin * g.scale)) / (radius * g.scale)}

    def footpoint(p):
        return {"de": p["de"], "phi": p["mu"] + sum(F.sin(p["mu"] * (2 * k)) * w for k, w in enumerate(waves, 1))}

    def curvature(p):
        return {"de": p["de"], "phi": p["phi"], "t": F.tan(p["phi"]),
                "w": 1 - F.pow(F.sin(p["phi"]), 2) * e2}

    def offset(p):  # q: easting in radii of curvature, r: ratio of the two radii
        return {"phi": p["phi"], "t": p["t"], "t2": p["t"] * p["t"], "r": p["w"] / (1 - e2),
                "q": p["de"] * F.sqrt(p["w"]) / (g.a * g.scale)}

    def squares(p):
        return {"phi": p["phi"], "t": p["t"], "t2": p["t2"], "r": p["r"], "q": p["q"], "q2": p["q"] * p["q"]}

    def geodetic(p):
        t2, r, q2 = p["t2"], p["r"], p["q2"]
        north = q2 * (0.5 - q2 * ((t2 * 3 + r + 4 - t2 * (r - 1) * 9) / 24 - q2 * (61 + t2 * (90 + t2 * 45)) / 720))
        east = 1 - q2 * ((r + t2 * 2) / 6 - q2 * ((5 + t2 * (28 + t2 * 24)) / 120
                                                 - q2 * (61 + t2 * (662 + t2 * (1320 + t2 * 720))) / 5040))
        return {"lat": p["phi"] - p["t"] * r * north,
                "lon": p["q"] * F.sqrt(1 + t2) * east + math.radians(g.lon0_deg)}

    return rectifying, footpoint, curvature, offset, squares, geodetic


def _shifted(g: TransverseMercator, h: Helmert):
    """Steps from ``lat`` and ``lon`` on the grid's ellipsoid to WGS84 degrees."""
    e2, sec = 1 - (g.b / g.a) ** 2, math.pi / (180 * 3600)
    rx, ry, rz, s1 = h.rx_sec * sec, h.ry_sec * sec, h.rz_sec * sec, 1 + h.s_ppm * 1e-6
    own_e2, other_e2 = 1 - (WGS84_B / WGS84_A) ** 2, (WGS84_A / WGS84_B) ** 2 - 1

    def radius(p):
        return {"sin": F.sin(p["lat"]), "cos": F.cos(p["lat"]), "lon": p["lon"],
                "nu": g.a / F.sqrt(1 - F.pow(F.sin(p["lat"]), 2) * e2)}

    def cartesian(p):
        flat = p["nu"] * p["cos"]
        return {"x": flat * F.cos(p["lon"]), "y": flat * F.sin(p["lon"]), "z": p["nu"] * p["sin"] * (1 - e2)}

    def helmert(p):
        x, y, z = p["x"], p["y"], p["z"]
        return {"x": x * s1 - y * rz + z * ry + h.tx, "y": x * rz + y * s1 - z * rx + h.ty,
                "z": y * rx - x * ry + z * s1 + h.tz}

    def reduced(p):
        flat = F.sqrt(p["x"] * p["x"] + p["y"] * p["y"])
        return {"lon": F.atan2(p["y"], p["x"]), "z": p["z"], "flat": flat, "beta": F.atan2(p["z"] * WGS84_A, flat * WGS84_B)}

    def degrees(p):
        return {"x": F.degrees(p["lon"]), "y": F.degrees(F.atan2(
            p["z"] + F.pow(F.sin(p["beta"]), 3) * (other_e2 * WGS84_B),
            p["flat"] - F.pow(F.cos(p["beta"]), 3) * (own_e2 * WGS84_A)))}

    return radius, cartesian, helmert, reduced, degrees


def grid_to_wgs84_line(line: Column, g: TransverseMercator = NATIONAL_GRID,
                       h: Helmert = OSGB36_TO_WGS84) -> Column:
    """Reproject an array of grid points (x = easting, y = northing) to WGS84.

    Returns ``array<struct<x: longitude, y: latitude>>`` in degrees, same
    length and order.
    """
    return _steps(line, *_to_geodetic(g), *_shifted(g, h))


def grid_to_wgs84_columns(rows: DataFrame, points: Sequence[tuple[str, str]], g: TransverseMercator = NATIONAL_GRID,
                          h: Helmert = OSGB36_TO_WGS84) -> DataFrame:
    """Reproject grid points held in pairs of columns (easting, northing), which become longitude and latitude.

    Gives the same degrees as ``grid_to_wgs84_line``. Spark compiles arithmetic on columns
    but interprets it inside arrays, so this is many times faster per point.
    """
    others = [c for c in rows.columns if not any(c in p for p in points)]
    names = {i: {"x": x, "y": y} for i, (x, y) in enumerate(points)}
    for step in (*_to_geodetic(g), *_shifted(g, h)):
        made = {i: step({field: F.col(c) for field, c in known.items()}) for i, known in names.items()}
        rows = rows.select(*others, *[c.alias(f"_{name}{i}") for i, fields in made.items() for name, c in fields.items()])
        names = {i: {name: f"_{name}{i}" for name in fields} for i, fields in made.items()}
    return rows.select(*others, *[F.col(names[i][field]).alias(c) for i, p in enumerate(points) for field, c in zip("xy", p)])


def grid_to_osgb36_line(line: Column, g: TransverseMercator = NATIONAL_GRID) -> Column:
    """Grid points to OSGB36 (x = longitude, y = latitude) in degrees, no datum shift."""
    return _steps(line, *_to_geodetic(g), lambda p: {"x": F.degrees(p["lon"]), "y": F.degrees(p["lat"])})
