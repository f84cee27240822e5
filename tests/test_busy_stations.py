"""Stations with many points: reductions stay small where their results are small."""

from railfit.operators import graph as gr


def _busy_graph(spark, points: int, sections: int):
    """Made-up triples: sections from a busy station to itself, and one from a quiet station that shares a point with it."""
    v = gr.VOCAB
    rows = []
    for i in range(points + 1):
        name = "quiet" if i == points else "busy"
        x = i % points
        rows += [(f"p{i}", v.canonical, name), (f"p{i}", v.has_geometry, f"g{i}"), (f"g{i}", v.as_wkt, f"POINT ({x} {x % 7})")]
    for i in range(sections + 1):
        start = "quiet" if i == sections else "busy"
        rows += [(f"s{i}", v.rdf_type, v.section_class), (f"s{i}", v.op_start, start), (f"s{i}", v.op_end, "busy"),
                 (f"s{i}", v.track, f"t{i}"), (f"t{i}", v.gauging, f"gauging/{10 + i % 2}"), (f"t{i}", v.speed, str(100 + i))]
    rows += [("gauging/10", v.pref_label, "GA"), ("gauging/11", v.pref_label, "GB")]
    return spark.createDataFrame([(*r, "en" if r[1] == v.pref_label else None) for r in rows], "s string, p string, o string, lang string")


def test_a_dictionary_needs_no_pairs_of_points(spark):
    triples = _busy_graph(spark, 3000, 3000)  # 27 thousand million pairs
    assert [tuple(r) for r in gr.graph_label_dictionary(triples).collect()] == [(10, "GA"), (11, "GB")]


def test_no_join_reads_the_finished_product(spark):
    found = gr.segment_lowest_code(_busy_graph(spark, 5, 2))
    assert found.count() == 2 * 25 + 5
    node = found._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Join":
        node = node.children().apply(0)
    for side in (node.left(), node.right()):
        held = side.output().mkString(" ")
        assert not ("latitude_start" in held and "latitude_end" in held)


def test_segments_are_counted_without_pairs_of_points(spark):
    triples = _busy_graph(spark, 3000, 3000)
    assert [tuple(r) for r in gr.graph_gauge_frequency(triples).collect()] == [
        (10, "GA", 1500 * 3000**2 + 3000), (11, "GB", 1500 * 3000**2)]


def test_pairs_of_points_are_crossed_after_the_last_shuffle(spark, monkeypatch):
    monkeypatch.setattr(gr, "POINT_BLOCK", 16)
    triples = _busy_graph(spark, 60, 4).cache()
    classes = gr.given_classes(spark, [("GA", "GA"), ("GB", "GB")])
    speeds, best = gr.graph_max_speed(triples), gr.graph_best_class(triples, classes)
    assert sorted(map(tuple, speeds.collect())) == sorted(map(tuple, gr.max_speed(gr.extract_speeds(triples)).collect()))
    assert best.count() == 3600 and {r.gpLabel for r in best.collect()} == {"GB"}
    both = gr.graph_speed_and_class(triples, classes)
    assert sorted(map(tuple, both.collect())) == sorted(map(tuple, gr.speed_and_class(speeds, best).collect()))
    compared = gr.graph_compared_classes(triples, gr.given_classes(spark, [("GA", "GC")]), classes)
    assert compared.groupBy("given_class", "computed_class").count().collect() == [("GC", "GB", 3600)]
    for found in (speeds, best, both, compared):
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("Generate explode") < plan.index("Repartition")


def test_a_written_product_takes_little_room(spark, tmp_path):
    speeds = gr.graph_max_speed(_busy_graph(spark, 1500, 1))
    speeds.write.parquet(str(tmp_path / "speeds"))
    assert spark.read.parquet(str(tmp_path / "speeds")).count() == 1500**2
    size = sum(part.stat().st_size for part in (tmp_path / "speeds").glob("*.parquet"))
    assert size < 0.25 * 1500**2, size / 1500**2
