"""Column functions: numbers, WKT, projection, hex cells, rounding."""

import math

from pyspark.sql import functions as F

from railfit.functions import geometry as geo
from railfit.functions import numbers as num
from railfit.functions.hexgrid import DEFAULT_GRID, cell_area_m2
from railfit.functions.projection import grid_to_osgb36_line, grid_to_wgs84_line


def test_decimal_and_codes(spark):
    rows = [("+45.5",), ("45,51",), (None,), ("-3",), ("1e3",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(num.parse_decimal(F.col("t"))).collect()]
    assert got == [45.5, None, None, -3.0, None]
    codes = spark.createDataFrame([("10",), ("",), ("70000",), ("x1",)], "t string")
    assert [r[0] for r in codes.select(num.parse_u16(F.col("t"))).collect()] == [10, None, None, None]


def test_round_significant(spark):
    df = spark.createDataFrame([(1.2879,), (0.62444,), (0.0,), (12345.0,)], "v double")
    got = [r[0] for r in df.select(num.round_significant(F.col("v"), 3)).collect()]
    assert got == [1.29, 0.624, 0.0, 12300.0]


def test_point_and_line_wkt(spark):
    df = spark.createDataFrame([("POINT (2.5 48.1)",), ("POINT(17.5)",), ("LINESTRING EMPTY",),
                                ("LINESTRING (1 2, 3 4)",)], "w string")
    pts = [r[0] for r in df.select(geo.parse_point_wkt(F.col("w"))).collect()]
    assert pts[0] == (2.5, 48.1) and pts[1] is None
    lines = [r[0] for r in df.select(geo.parse_linestring_wkt(F.col("w"))).collect()]
    assert lines[2] == [] and [tuple(p) for p in lines[3]] == [(1.0, 2.0), (3.0, 4.0)]


def test_squared_steps(spark):
    df = spark.createDataFrame([([(0.0, 0.0), (3.0, 4.0), (3.0, 6.0)],)],
                               "line array<struct<x:double,y:double>>")
    assert df.select(geo.squared_step_sum(F.col("line"))).first()[0] == 29.0


def test_national_grid_worked_example(spark):
    # Ordnance Survey's worked example: E 651409.903, N 313177.270 is
    # 52 39' 27.2531" N, 1 43' 4.5177" E on OSGB36.
    df = spark.createDataFrame([([(651409.903, 313177.270)],)],
                               "line array<struct<x:double,y:double>>")
    p = df.select(grid_to_osgb36_line(F.col("line"))).first()[0][0]
    assert abs(p.y - (52 + 39 / 60 + 27.2531 / 3600)) < 1e-6
    assert abs(p.x - (1 + 43 / 60 + 4.5177 / 3600)) < 1e-6
    w = df.select(grid_to_wgs84_line(F.col("line"))).first()[0][0]
    # The same point on WGS84 is 52 39' 28.72" N, 1 42' 57.79" E.
    dy = (w.y - (52 + 39 / 60 + 28.72 / 3600)) * 111_000
    dx = (w.x - (1 + 42 / 60 + 57.79 / 3600)) * 111_000 * math.cos(math.radians(52.66))
    assert math.hypot(dx, dy) < 5


def test_hex_cells_share_area_and_nearest_centre(spark):
    assert abs(cell_area_m2(5) / 1e6 - 253) < 1.0
    df = spark.createDataFrame([(50.0, 8.0), (50.0001, 8.0001), (None, 8.0)], "lat double, lon double")
    cells = [r.c for r in DEFAULT_GRID.assign(df, "lat", "lon", 5, "c").collect()]
    assert cells[0] == cells[1] and cells[2] is None
