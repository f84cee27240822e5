"""Graph reductions: the per-section fast path equals grouping the full extract."""

import os

import pytest
from pyspark.sql import functions as F

from railfit.operators import graph as gr
from railfit.sources.tables import read_table


def _same(a, b):
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fast_reductions_equal_full_extract(spark, data_dir, folder):
    triples = read_table(spark, os.path.join(data_dir, folder), "kg_triples")
    decoded = gr.decode_segments(gr.extract_gauges(triples))
    _same(gr.decode_graph_segments(triples), decoded)
    _same(gr.segment_lowest_code(triples).drop("sol"), gr.lowest_code(decoded))
    _same(gr.graph_label_dictionary(triples), gr.label_dictionary(decoded))
    _same(gr.graph_max_speed(triples), gr.max_speed(gr.extract_speeds(triples)))
    with_sol = gr.segment_lowest_code(triples)
    lowest = with_sol.drop("sol")
    _same(gr.graph_lowest_code_by_latitude(triples),
          gr.lowest_code_by_latitude(with_sol.withColumnRenamed("gp", "gp_code")))
    _same(gr.graph_gauge_frequency(triples), gr.gauge_frequency(lowest))
    # Made-up class table: every label present gets a rank by its name.
    labels = gr.label_dictionary(decoded).select(F.col("gauge_label").alias("gpLabel"))
    classes = labels.select("gpLabel", F.col("gpLabel").alias("_class"),
                            (F.abs(F.hash("gpLabel")) % 7 + 1).alias("_rank"))
    _same(gr.graph_best_class(triples, classes), gr.best_class(lowest, classes))
    by_lat = gr.lowest_code_by_latitude(with_sol.withColumnRenamed("gp", "gp_code"))
    _same(gr.graph_class_by_latitude(triples, classes),
          gr.best_class(by_lat, classes, keys=("latitude_start", "latitude_end")))


def test_graph_is_a_set_and_labels_optional(spark):
    v = gr.VOCAB
    d = "http://rail.example/def/"
    rows = [("s1", v.rdf_type, v.section_class, None), ("s1", v.rdf_type, v.section_class, None),
            ("s1", v.op_start, "c1", None), ("s1", v.op_end, "c2", None),
            ("p1", v.canonical, "c1", None), ("p2", v.canonical, "c1", None),
            ("p3", v.canonical, "c2", None),
            ("p1", v.has_geometry, "g1", None), ("p2", v.has_geometry, "g2", None),
            ("p3", v.has_geometry, "g3", None),
            ("g1", v.as_wkt, "POINT (1 2)", None), ("g2", v.as_wkt, "POINT (1 2)", None),
            ("g3", v.as_wkt, "POINT (3 4)", None),
            ("s1", v.track, "t1", None), ("t1", v.gauging, f"{d}gaugings/40", None),
            ("t1", v.gauging, f"{d}gaugings/10", None),
            (f"{d}gaugings/10", v.pref_label, "GA", "en"), (f"{d}gaugings/40", v.pref_label, "G1", "fr"),
            ("t1", v.speed, "120", None)]
    triples = spark.createDataFrame(rows, "s string, p string, o string, lang string")
    extract = gr.extract_gauges(triples).collect()
    # two points share the start canonical IRI: every binding gives its own row
    assert len(extract) == 4
    assert {r.gpLabel for r in extract} == {"GA", None}
    low = gr.segment_lowest_code(triples).collect()
    assert [(r.gp, r.gpLabel) for r in low] == [(10, "GA")]
    assert gr.graph_max_speed(triples).collect()[0].speed == 120
