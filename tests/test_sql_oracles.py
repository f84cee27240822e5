"""Queries whose result plain SQL can state equal that SQL run by DuckDB."""

import math
import os

import duckdb
import pytest

from railfit.operators import clearance as clr
from railfit.operators import graph as gr
from railfit.operators import register as reg
from railfit.plans import queries as q

CASES = {
    "parse_op_points": (q.parse_op_points, reg.PARSED_POINTS_SQL),
    "build_crosswalk": (q.build_crosswalk, clr.CROSSWALK_PAIRS_SQL),
    "identify_links": (q.identify_links, clr.NUMBERED_LINKS_SQL),
    "extract_speeds": (q.extract_speeds, gr.TRACK_SPEEDS_SQL),
    "max_speed": (q.max_speed, gr.MAX_SPEED_SQL),
    "extract_platforms": (q.extract_platforms, gr.PLATFORMS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _bag(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_sql(spark, data_dir, folder, name):
    tables = os.path.join(data_dir, folder)
    query, sql = CASES[name]
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables}/{f}')")
    expected = con.execute(sql).fetchall()
    got = query(spark, tables).collect()
    assert _bag(got) == _bag(expected)
