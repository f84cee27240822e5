"""WKT parsing and planar geometry as Spark column expressions.

Geometry stays in plain Spark types: a point is ``struct<x:double,y:double>``
(x = longitude or easting), a line or ring is an array of such structs.
Parsing uses regular expressions and higher-order array functions, so no row
leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT_TYPE = T.StructType([T.StructField("x", T.DoubleType()),
                           T.StructField("y", T.DoubleType())])
LINE_TYPE = T.ArrayType(POINT_TYPE)

_NUM = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
# POINT (x y), any spacing, exactly two numbers.
POINT_WKT = rf"^\s*POINT\s*\(\s*({_NUM})\s+({_NUM})\s*\)\s*$"
# POLYGON ((...)) with one ring; the ring text is group 1.
POLYGON_WKT = r"^\s*POLYGON\s*\(\s*\((.*)\)\s*\)\s*$"
# LINESTRING (...) or LINESTRING EMPTY; the vertex text is group 1.
LINESTRING_WKT = r"^\s*LINESTRING\s*\((.*)\)\s*$"
LINESTRING_EMPTY = r"^\s*LINESTRING\s+EMPTY\s*$"
_PAIR = rf"^\s*({_NUM})\s+({_NUM})\s*$"


def point(x: Column, y: Column) -> Column:
    """A point struct from two double columns."""
    return F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"))


def parse_point_wkt(wkt: Column) -> Column:
    """``POINT (x y)`` text to a point struct; NULL unless exactly two numbers."""
    ok = wkt.rlike(POINT_WKT)
    return F.when(ok, point(F.regexp_extract(wkt, POINT_WKT, 1).try_cast("double"),
                            F.regexp_extract(wkt, POINT_WKT, 2).try_cast("double")))


def _parse_vertex_list(body: Column) -> Column:
    """``"x y, x y, ..."`` to an array of points; NULL if any pair is bad."""
    tokens = F.split(body, ",")
    pts = F.transform(tokens, lambda t: F.when(
        t.rlike(_PAIR),
        point(F.regexp_extract(t, _PAIR, 1).try_cast("double"),
              F.regexp_extract(t, _PAIR, 2).try_cast("double"))))
    # An array of one list gives the parsed list a name, so that it is parsed once.
    return F.get(F.transform(F.array(pts), lambda ps: F.when(F.forall(ps, lambda p: p.isNotNull()), ps)), 0)


def parse_polygon_wkt(wkt: Column) -> Column:
    """Single-ring ``POLYGON ((x y, ...))`` text to its vertex array, or NULL."""
    body = F.regexp_extract(wkt, POLYGON_WKT, 1)
    return F.when(wkt.rlike(POLYGON_WKT), _parse_vertex_list(body))


def parse_linestring_wkt(wkt: Column) -> Column:
    """``LINESTRING (x y, ...)`` text to its vertices; EMPTY gives ``[]``.

    NULL text or text that does not parse gives NULL.
    """
    body = F.regexp_extract(wkt, LINESTRING_WKT, 1)
    return (F.when(wkt.rlike(LINESTRING_EMPTY), F.array().cast(LINE_TYPE))
            .when(wkt.rlike(LINESTRING_WKT), _parse_vertex_list(body)))


def ring_area(ring: Column) -> Column:
    """Area enclosed by a closed ring (shoelace formula), always positive."""
    n = F.size(ring)
    idx = F.sequence(F.lit(1), n - 1)
    twice = F.aggregate(
        idx, F.lit(0.0),
        lambda acc, i: acc + (F.element_at(ring, i)["x"] * F.element_at(ring, i + 1)["y"]
                              - F.element_at(ring, i + 1)["x"] * F.element_at(ring, i)["y"]))
    return F.when(n >= 2, F.abs(twice) / 2.0)


def step_pairs(line: Column) -> Column:
    """Consecutive vertex pairs of a line as ``array<struct<a, b>>``.

    Lines with fewer than two vertices give an empty array.
    """
    n = F.size(line)
    return F.when(n >= 2, F.arrays_zip(F.slice(line, 1, n - 1).alias("a"),
                                       F.slice(line, 2, n - 1).alias("b"))) \
        .otherwise(F.array().cast(T.ArrayType(T.StructType([
            T.StructField("a", POINT_TYPE), T.StructField("b", POINT_TYPE)]))))


def squared_step_sum(line: Column) -> Column:
    """Sum over consecutive points of ``dx^2 + dy^2``; 0 for short lines."""
    return F.aggregate(step_pairs(line), F.lit(0.0),
                       lambda acc, s: acc + F.pow(s["b"]["x"] - s["a"]["x"], 2)
                       + F.pow(s["b"]["y"] - s["a"]["y"], 2))
