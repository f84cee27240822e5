"""What gets lost between the register, the graph and the map (made-up rows)."""

from railfit.operators.graph import decode_graph_segments, graph_best_class, given_classes, labels_without_class, missing_sections
from railfit.operators.graph import VOCAB as V
from railfit.operators.register import register_coverage
from railfit.streaming.ingest import ingest_register_dumps, read_ingested
from railfit.sources.tables import SCHEMAS


def test_register_coverage(spark):
    sections = spark.createDataFrame(
        [("f", "a", "b", [10, None])] * 2 + [("f", "a", "b", [20]), ("f", "a", "b", [99]), ("f", "a", "b", [None]),
         ("f", "a", "c", [10]), ("f", "a", None, [10]), (None, "a", "b", [10]), ("g", "a", "b", [])],
        "source_file string, op_start string, op_end string, gauges array<int>")
    points = spark.createDataFrame([("f", "a", 1.0, 1.0), ("f", "a", 2.0, 2.0), ("f", "b", 1.0, 1.0), ("f", "c", 1.0, None)],
                                   "source_file string, op_id string, latitude double, longitude double")
    codes = spark.createDataFrame([(10, "GA"), (10, "GA"), (20, "odd")], "gauge_number int, gauge_label string")
    best = spark.createDataFrame([("GA", "GA", 3), ("x", "odd", None)],
                                 "our_train string, the_track string, universality long")
    got = {r[0]: tuple(r[1:]) for r in register_coverage(sections, points, codes, best).collect()}
    assert got == {"f": (7, 5, 4, 3, 2), "g": (1, 0, 0, 0, 0), None: (1, 0, 0, 0, 0)}


def _graph(spark):
    """Sections named after what is wrong with them."""
    rows = [("p1", V.canonical, "A"), ("p1", V.has_geometry, "g1"), ("g1", V.as_wkt, "POINT (1 2)"),
            ("p2", V.canonical, "B"), ("p2", V.has_geometry, "g2"), ("g2", V.as_wkt, "nowhere"),
            ("t", V.gauging, "x/10"), ("bad", V.gauging, "x/ten"), ("x/10", V.pref_label, "GA")]
    for name, start, end, track in [("good", "A", "A", "t"), ("no_start", "C", "A", "t"), ("no_end", "A", None, "t"),
                                    ("no_gauge", "A", "A", "bare"), ("wkt", "A", "B", "t"), ("code", "A", "A", "bad"),
                                    ("all", None, "C", None)]:
        rows += [(name, V.rdf_type, V.section_class), (name, V.op_start, start), (name, V.op_end, end), (name, V.track, track)]
    rows = [(s, p, o, "en" if p == V.pref_label else None) for s, p, o in rows if o]
    return spark.createDataFrame(rows * 2, SCHEMAS["kg_triples"])


def test_missing_sections(spark):
    graph = _graph(spark)
    got = {r[0]: tuple(r[1:]) for r in missing_sections(graph).collect()}
    yes, no = True, False
    assert got == {"no_start": (yes, no, no, no), "no_end": (no, yes, no, no), "no_gauge": (no, no, yes, no),
                   "wkt": (no, no, no, yes), "code": (no, no, no, yes), "all": (yes, yes, yes, no)}
    assert {r.sol for r in decode_graph_segments(graph).collect()} == {"good"}


def test_given_classes(spark):
    graph = _graph(spark)
    classes = given_classes(spark, [("GA", "G1"), ("GA", "GB"), ("GA", "GA")])
    assert [tuple(r) for r in graph_best_class(graph, classes).collect()] == [(2.0, 1.0, 2.0, 1.0, 3, "GB")]
    assert labels_without_class(graph, classes).collect() == []
    assert [tuple(r) for r in labels_without_class(graph, given_classes(spark, [("ga", "GA")])).collect()] == [("GA", 1)]


def test_points_may_arrive_after_their_section(spark, tmp_path):
    points, sections, out = (str(tmp_path / name) for name in ("points", "sections", "out"))

    def arrive(path, table, rows):
        spark.createDataFrame(rows, SCHEMAS[table]).write.mode("append").parquet(path)

    def ingest():
        ingest_register_dumps(spark, points, sections, out, str(tmp_path / "checkpoint"), max_files_per_trigger=1)
        return sorted((r.source_file or "", r.latitude_start or 0, r.latitude_end or 0) for r in read_ingested(spark, out).collect())

    track = [("t", [("ILL_Gauging", "10", "GA")])]
    arrive(sections, "line_sections", [("f", "a", "b", track, None), ("", "a", "b", track, None), (None, "a", "b", track, None)])
    arrive(points, "op_points", [("a", "f", "1", "1", None)])
    assert ingest() == [("", 0, 0), ("", 0, 0), ("f", 1, 0)]
    arrive(points, "op_points", [("b", "f", "2", "2", None), ("b", "f", "3", "3", None), ("a", "", "5", "5", None)])
    assert ingest() == [("", 0, 0), ("", 5, 0), ("f", 1, 2), ("f", 1, 3)]
    assert ingest() == [("", 0, 0), ("", 5, 0), ("f", 1, 2), ("f", 1, 3)]
