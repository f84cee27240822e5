"""Queries and jobs over one small made-up network, against rows worked out by hand.

Profiles are boxes, so one fits another if it is neither wider nor higher:
FS < G1 < W6A < GA < GC. Points a, b and c have a place, d has none.
"""

from datetime import datetime

import pytest

from railfit.operators.graph import VOCAB as V
from railfit.plans import jobs, queries as q
from railfit.sinks.files import read_csv
from railfit.sources.tables import SCHEMAS

BOXES = {"FS": (900, 3000), "G1": (1000, 3000), "W6A": (1100, 3000), "GA": (1200, 3000), "GC": (1500, 4000)}
A, B, C = (50.0, 1.0), (50.0, 2.0), (51.0, 2.0)
SECTIONS = [("a", "b", ["10", "20"]), ("b", "c", ["50"]), ("a", "c", ["40"]), ("c", "b", ["30"]), ("a", "d", ["10"]),
            ("a", "b", ["wide"])]
PAGE = "Route\tPage\tLine Of Route\tW6\tW7\nR1\t1\tL1\tY\tN\nR1\t1\tL2\tN\tY *\n"
LINE = "LINESTRING (651409.903 313177.270, 651509.903 313177.270, 651609.903 313177.270)"


def _triples():
    rows = [("g1", V.as_wkt, "POINT (1 50)"), ("g2", V.as_wkt, "POINT (2 50)"), ("10", V.pref_label, "G1"), ("20", V.pref_label, "GA")]
    for point, geometry in (("p1", "g1"), ("p2", "g2")):
        rows += [(point, V.canonical, point), (point, V.has_geometry, geometry), (point, V.rdf_type, V.point_class)]
    for section, start, end in (("s1", "p1", "p2"), ("s2", "p2", "p1")):
        rows += [(section, V.rdf_type, V.section_class), (section, V.op_start, start), (section, V.op_end, end), (section, V.track, f"{section}t")]
    rows += [("s1t", V.speed, "80"), ("s1t", V.speed, "120"), ("s1t", V.gauging, "x/10"), ("s2t", V.speed, "60"), ("x/10", V.pref_label, "G1")]
    for edge, length, height in (("e1", "100", "550"), ("e2", "250.5", "300-380"), ("e3", "70", "high")):
        rows += [("p1", V.track, f"t{edge}"), (f"t{edge}", V.platform_edge, edge), (edge, V.platform_length, length),
                 (edge, V.platform_height, f"h{edge}"), (f"h{edge}", V.notation, height)]
    return [(s, p, o, "en" if p == V.pref_label else None) for s, p, o in rows]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("network"))
    content = {
        "gauge_shapes": [(name, "upper", f"POLYGON ((0 0, {w} 0, {w} {h}, 0 {h}, 0 0))") for name, (w, h) in BOXES.items()],
        "gauge_codes": [(10, "G1"), (20, "GA"), (30, "GC"), (40, "FS"), (50, "XX"), (60, None)],
        "op_points": [(name, "f", str(lat), str(lon), None) for name, (lat, lon) in {"a": A, "b": B, "c": C}.items()] + [("d", "f", "north", "3", None)],
        "line_sections": [("f", start, end, [("t", [("ILL_Gauging", code, None) for code in codes])], None) for start, end, codes in SECTIONS],
        "kg_triples": _triples(),
        "route_crosswalk": [("L1", "E1", None, "s"), ("L2", "E2", None, "s")],
        "track_links": [("E1", LINE), ("E1", None), ("E2", LINE), ("E3", LINE)],
        "clearance_pages": [("nesa_ocr/R1/tsv/page_1.tsv", PAGE)],
    }
    for name, rows in content.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_fit_lists(spark, tables, tmp_path):
    tracks = {"FS": ["FS", "G1", "GA", "GC", "W6A"], "G1": ["G1", "GA", "GC", "W6A"], "W6A": ["GA", "GC", "W6A"], "GA": ["GA", "GC"], "GC": ["GC"]}
    assert [tuple(r) for r in q.tracks_for_train(spark, tables).collect()] == list(tracks.items())
    trains = {r.our_tracks: r.possible_trains for r in q.trains_for_track(spark, tables).collect()}
    assert trains == {track: sorted(t for t in tracks if track in tracks[t]) for track in BOXES}
    written = {r.our_train: r.possible_tracks for r in jobs.fit_lists_csv(spark, tables, str(tmp_path)).collect()}
    assert written == {train: f"[{', '.join(fits)}]" for train, fits in tracks.items()}


def test_register_segments(spark, tables):
    labelled = [(*A, *B, 10, "G1", 3.0e6), (*A, *B, 20, "GA", 3.6e6), (*A, *C, 40, "FS", 2.7e6), (*B, *C, 50, "XX", None), (*C, *B, 30, "GC", 6.0e6)]
    assert _rows(q.label_segments(spark, tables)) == sorted(labelled, key=repr)
    assert {r.gauge for r in q.segments_with_labels(spark, tables).collect()} == {10, 20, 30}
    assert _rows(q.best_train_per_segment(spark, tables)) == [(*A, *B, "GA", 2), (*C, *B, "GC", 1)]
    assert _rows(q.labels_without_shape(spark, tables)) == [("XX", 1)]
    for train, ways in (("GC", {(*C, *B)}), ("G1", {(*A, *B), (*C, *B)})):
        got = {tuple(r[:4]): r.passable for r in q.passable_segments(spark, tables, train).collect()}
        assert got == {way: way in ways for way in [(*A, *B), (*A, *C), (*B, *C), (*C, *B)]}


def test_sections_keep_codes_without_a_place(spark, tables):
    got = _rows(q.section_gauges(spark, tables).select("latitude_end", "gauge"))
    assert got == sorted([(50.0, 10), (50.0, 20), (51.0, 50), (51.0, 40), (50.0, 30), (None, 10), (50.0, None)], key=repr)


def test_speed_next_to_class(spark, tables):
    assert _rows(q.segment_speed_and_class(spark, tables)) == [(*A, *B, 120, "G1"), (*B, *A, 60, None)]


def test_centre_lines_take_the_flags_of_their_elr(spark, tables):
    got = {(r.elr, r.link_no): (len(r.line), r.w6a, r.w7) for r in q.attach_links(spark, tables).collect()}
    assert got == {("E1", 1): (3, True, False), ("E2", 1): (3, False, False)}
    assert [(r.elr, r.link_no, r.vertex, r.gauge_label) for r in q.links_to_segments(spark, tables).orderBy("vertex").collect()] \
        == [("E1", 1, 1, "W6A"), ("E1", 1, 2, "W6A")]


def test_register_job_sets_rejects_aside_and_restarts(spark, tables, tmp_path):
    expected = [(*A, *B, "GA", 2), (*C, *B, "GC", 1)]
    assert _rows(jobs.register_map_job(spark, tables, str(tmp_path))) == expected
    assert [r.op_id for r in spark.read.parquet(f"{tmp_path}/quarantine/points").collect()] == ["d"]
    assert [r.tracks[0].params[0].value for r in spark.read.parquet(f"{tmp_path}/quarantine/sections").collect()] == ["wide"]
    # Finished stages count for the tables that they were made from only.
    empty = str(tmp_path / "empty")
    for name in ("op_points", "line_sections", "gauge_codes", "gauge_shapes"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{empty}/{name}.parquet")
    assert _rows(jobs.register_map_job(spark, empty, str(tmp_path))) == []


def test_repeated_merge_changes_nothing(spark, tmp_path):
    table, schema = str(tmp_path / "points"), SCHEMAS["op_points"]
    old = spark.createDataFrame([("a", "f", "1", "1", datetime(2025, 1, 1)), ("b", "f", "2", "2", datetime(2025, 1, 1))], schema)
    new = spark.createDataFrame([("a", "f", "1.5", "1", datetime(2025, 2, 1))], schema)
    sizes = [_rows(jobs.merge_points(spark, batch, table).select("op_id", "latitude")) for batch in (old, new, new, old)]
    assert sizes[0] == [("a", 1.0), ("b", 2.0)] and sizes[1] == sizes[2] == sizes[3] == [("a", 1.5), ("b", 2.0)]


def test_clearance_job_files(spark, tables, tmp_path):
    segments = jobs.uk_clearance_job(spark, tables, str(tmp_path))
    assert _rows(segments) == _rows(q.links_to_segments(spark, tables))
    assert [r.value for r in spark.read.text(f"{tmp_path}/regions/region=R1").collect()] \
        == ["ROUTE,PAGE,LINE OF ROUTE,W6,W7", "R1,1,L1,Y,N", "R1,1,L2,N,Y *"]
    assert _rows(read_csv(spark, f"{tmp_path}/elr_to_line_of_route", "line_of_route string, elr string")) == [("L1", "E1"), ("L2", "E2")]


def test_outlines_and_trails_as_features(spark, tables, tmp_path):
    rings = {r.gauge_name: r.coordinates for r in jobs.export_profiles(spark, tables, str(tmp_path / "profiles")).collect()}
    assert {name: max(map(tuple, ring)) for name, ring in rings.items()} == BOXES
    written = [jobs.trail_map_job(spark, tables, str(tmp_path / "map")), jobs.export_trails(spark, tables, str(tmp_path / "trails"))]
    for trails in written:
        ends = {(r.gauge_label, r.value, frozenset((tuple(r.coordinates[0]), tuple(r.coordinates[-1])))) for r in trails.collect() if r.gauge_label != "W6A"}
        place = lambda *points: frozenset((lon, lat) for lat, lon in points)
        assert ends == {("GA", 7.2, place(A, B)), ("FS", 5.4, place(A, C)), ("GC", 12.0, place(C, B))}
        assert sorted(round(r.weight, 9) for r in trails.collect() if r.gauge_label != "W6A") == [1.0, 1.0, 2.0]
