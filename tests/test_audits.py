"""Gaps between parts of the network, doubtful clearances and the gauge dictionary, on made-up rows."""

import math
import random

import pytest

from railfit.operators.clearance import FLAG_COLUMNS, clearance_doubts
from railfit.operators.register import gauge_dictionary


def _metres(a, b):
    (p, q), (r, s) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def test_doubts_count_cells_and_measure_lines(spark):
    cells = [("L1", "p2", "Y", "Y"), ("L1", "p1", "N", "Y"), ("L1", "p1", "N", None), ("L2", "p0", "N", ""), ("L3", "p9", "N", "N")]
    table = spark.createDataFrame([(route, page, w6a, w7, *["n"] * 6) for route, page, w6a, w7 in cells],
                                  "line_of_route string, page_path string, " + ", ".join(f"{c} string" for c in FLAG_COLUMNS))
    crosswalk = spark.createDataFrame([("L1", "AAA"), ("L2", "AAA"), ("L1", "BBB"), ("L3", "CCC")], "line_of_route string, elr string")
    lines = ["LINESTRING (0 0, 3 4, 3 5)", "LINESTRING (0 0, 3 4, 3 5)", "LINESTRING (1 1, 1 3)", "LINESTRING EMPTY", "what", None]
    links = spark.createDataFrame([("AAA", w) for w in lines], "elr string, link_wkt string")
    got = sorted(tuple(r[c] for c in ("elr", "gauge_label", "cleared", "refused", "other", "refused_pages", "length_m"))
                 for r in clearance_doubts(table, crosswalk, links).collect())
    assert got == [("AAA", "W6A", 1, 3, 0, ["p0", "p1"], 8.0), ("BBB", "W6A", 1, 2, 0, ["p1"], 0.0)]
    assert clearance_doubts(table.limit(0), crosswalk, links).count() == 0


def test_gauge_dictionary_prefers_listed_names(spark):
    sections = spark.createDataFrame(
        [([10, None, 20], ["GA", "GB", ""]), ([20, 20], ["b", "a"]), ([30], [None]), ([10], ["ga"]), ([10], ["GA"]), (None, None)],
        "gauges array<int>, gauge_names array<string>")
    codes = spark.createDataFrame([("GA", 10), ("G1", 40)], "gauge_label string, gauge_number int")
    graph = spark.createDataFrame([(20, "z"), (20, "y"), (40, "G1")], "gauge_number int, gauge_label string")
    got = {r.gauge_number: tuple(r)[1:] for r in gauge_dictionary(sections, codes, graph).collect()}
    assert got == {10: ("GA", "GA", None, "GA", 3, True), 20: ("y", None, "y", "a", 3, False),
                   30: (None, None, None, None, 1, True), 40: ("G1", "G1", "G1", None, 0, True)}
