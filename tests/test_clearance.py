"""OCR page assembly, rollup rules and line cutting on made-up rows."""

from railfit.operators import clearance as clr


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_path string, page_text string")


def test_pages_skip_pad_and_unquote(spark):
    # made-up OCR pages for the test
    head = "Route\tPage\tLine Of Route\tW6\tW7\tNotes\n"
    rows = [("nesa_ocr/R1/tsv/page_1.tsv", head + 'R1\t1\tL1\t"a ""b""\tc"\tY\n\nR1\t1\n'),
            ("nesa_ocr/R1/tsv/page_2.tsv", head + "R1\t2\tL2\tY *\tN\tnote\textra\n"),
            ("nesa_ocr/R1/archive/tsv/page_3.tsv", head + "R1\t3\tL3\tY\tY\t\n"),
            ("nesa_ocr/R1/tsv/page_0.tsv", "CONTENTS\tPAGE\nx\t1\n")]
    lines = clr.page_lines(_pages(spark, rows)).orderBy("page_path", "line_no").collect()
    assert [(r.page_path[-10:], r.line_no) for r in lines] == [
        ("page_1.tsv", 1), ("page_1.tsv", 3), ("page_2.tsv", 1)]
    assert all(len(r.fields) == 7 for r in lines)
    assert lines[0].fields[3] == 'a "b"\tc'
    assert lines[1].fields[2:] == [None] * 5
    assert lines[0].header[:4] == ["ROUTE", "PAGE", "LINE OF ROUTE", "W6"]
    table = clr.clearance_table(clr.page_lines(_pages(spark, rows))).orderBy("page_path", "line_no")
    first = table.first()
    assert first.w6a == 'a "b"\tc' and first.w7 == "Y" and first.w8 is None


def test_rollup_accepts_only_exact_y(spark):
    table = spark.createDataFrame(
        [("L1", "Y *", None), ("L1", "N", "Y"), ("L2", None, None), ("L3", "Y", "N")],
        "line_of_route string, w6a string, w7 string")
    for c in clr.FLAG_COLUMNS[2:]:
        table = table.withColumn(c, table["w7"].cast("string").substr(0, 0))
    cross = spark.createDataFrame([("L1", "E1"), ("L2", "E2"), ("L3", "E1"), ("L3", "E3")],
                                  "line_of_route string, elr string")
    got = {r.elr: (r.w6a, r.w7) for r in clr.clearance_rollup(table, cross).collect()}
    assert got == {"E1": (True, True), "E2": (False, False), "E3": (True, False)}


def test_links_to_segments_counts(spark):
    rows = [("E", 1, [(0.0, 0.0), (1.0, 1.0), (2.0, 2.0)], True, True),
            ("E", 2, [(5.0, 5.0)], True, False),
            ("F", 1, [(0.0, 0.0), (1.0, 1.0)], False, False)]
    schema = ("elr string, link_no int, line array<struct<x:double,y:double>>, "
              "w6a boolean, w7 boolean")
    df = spark.createDataFrame(rows, schema)
    for c in clr.FLAG_COLUMNS[2:]:
        df = df.withColumn(c, df["w7"] & df["w6a"].isNull())
    segs = clr.links_to_segments(df).collect()
    assert len(segs) == 4
    assert {(s.vertex, s.gauge_label) for s in segs} == {(1, "W6A"), (1, "W7"), (2, "W6A"), (2, "W7")}


def test_rows_are_as_wide_as_a_wide_header(spark):
    # made-up OCR page for the test
    rows = [("nesa_ocr/R2/tsv/page_1.tsv", "Route\tW7\tW8\tNotes\nR2\tY\n")]
    line = clr.page_lines(_pages(spark, rows)).first()
    assert line.fields == ["R2", "Y", None, None] and len(line.header) == 4


def test_only_the_largest_cleared_class_is_kept(spark):
    flags = {"AAA": {"W6A", "W7", "W8"}, "BBB": {"W9"}, "CCC": set()}
    rollup = spark.createDataFrame([(elr, *[n in has for n in clr.FLAG_LABELS]) for elr, has in flags.items()],
                                   "elr string, " + ", ".join(f"{c} boolean" for c in clr.FLAG_COLUMNS))
    areas = spark.createDataFrame([("W6A", 1.0), ("W8", 2.0), ("W7", 2.0), ("W9", None)], "gauge_name string, area double")
    assert [tuple(r) for r in clr.flags_to_labels(clr.largest_class(rollup, areas)).collect()] == [("AAA", ["W7"])]


def test_grid_lines_are_reprojected_as_columns(spark):
    lines = [("LINESTRING (651409.903 313177.27, 530000 180000, 530010.5 180020)", True), ("LINESTRING (1 2)", True),
             ("LINESTRING EMPTY", True), ("LINESTRING (1 2, x)", True), (None, True), ("LINESTRING (1 2, 3 4)", False)]
    flags = ", ".join(f"{c} boolean" for c in clr.FLAG_COLUMNS)
    links = spark.createDataFrame([("AAA", wkt, *[cleared] * len(clr.FLAG_COLUMNS)) for wkt, cleared in lines],
                                  f"elr string, link_wkt string, {flags}")
    found = clr.links_to_segments(links, keys=["elr"])
    expected = clr.links_to_segments(clr.reproject_links(links), keys=["elr"])
    assert found.count() == 2 * len(clr.FLAG_COLUMNS)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.select(found.columns).collect()))
    # Compiled: trigonometry isn't left to functions that are interpreted per array element.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "ATAN2(" in plan and not any("transform(" in line and "ATAN2(" in line for line in plan.splitlines())
