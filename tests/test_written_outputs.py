"""What jobs write: exact text, finished stages that are not built again, and row numbers.

All rows are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from railfit.functions.numbers import parse_u16
from railfit.operators.clearance import tsv_fields
from railfit.operators.graph import platform_heights, platform_rejects
from railfit.operators.joins import number_within_groups
from railfit.plans import jobs, queries
from railfit.session import run_folder
from railfit.sinks.files import feature_json, fingerprint, read_csv, read_features, resumed, write_csv, write_features


def test_csv_keeps_spaces_quotes_and_lists(spark):
    rows = [("  SV-d ", 1.5), ("G2 ", None), ('say "x", y', 0.0), ("é\ttab", 2.0)]
    path = write_csv(spark.createDataFrame(rows, "label string, area double"), run_folder(spark, "csv"))
    assert {tuple(r) for r in read_csv(spark, path, "label string, area double").collect()} == set(rows)


def test_crosswalk_csv_reads_back_unchanged(spark):
    folder = run_folder(spark, "tables")
    rows = [("LR1 ", "ABC", None, "a"), ("LR1 ", "ABC", None, "b"), (" LR2", None, "ABC, DEF ", "supplement.csv")]
    spark.createDataFrame(rows, "line_of_route string, elr string, elr_list string, sheet string") \
        .write.parquet(f"{folder}/route_crosswalk.parquet")
    got = jobs.crosswalk_job(spark, folder, run_folder(spark, "out")).collect()
    assert sorted(map(tuple, got)) == [(" LR2", "ABC"), (" LR2", "DEF "), ("LR1 ", "ABC")]


def test_finished_stage_is_built_again_for_other_inputs_only(spark):
    table, path, calls = run_folder(spark, "table"), run_folder(spark, "stage"), []

    def run(**options):
        def build():
            calls.append(1)
            return spark.read.parquet(table)
        return resumed(spark, path, build, fingerprint(spark, [table], "parameter"), **options).count()

    spark.range(3).write.parquet(table)
    assert [run(), run()] == [3, 3] and len(calls) == 1
    spark.range(2).write.mode("append").parquet(table)
    assert [run(), run()] == [5, 5] and len(calls) == 2
    assert run(reuse=False) == 5 and len(calls) == 3
    assert fingerprint(spark, [table], "parameter") != fingerprint(spark, [table], "other")


def test_features_of_one_collection_are_read_by_line(spark):
    made = spark.range(50).select(feature_json({"name": F.col("id").cast("string")}, "Point", F.array(F.col("id"))).alias("feature"))
    for options in ({"shards": 1}, {}, {"collection": False}):
        path = write_features(made, run_folder(spark, "features"), **options)
        back = read_features(spark, path, "name:string", "array<double>").select("properties.name", "geometry.coordinates")
        assert sorted((int(r.name), r.coordinates) for r in back.collect()) == [(i, [float(i)]) for i in range(50)]


@pytest.mark.parametrize("line, fields", [
    ("\tfoo\tbar\tbaz", ["", "foo", "bar", "baz"]), ("", [""]), ("\t\t", ["", "", ""]), ("a\t", ["a", ""]),
    ('"a ""b""\tc"\td', ['a "b"\tc', "d"]), ('"open\td', ['"open', "d"]), ('"' + "long note " * 10_000 + '"\tx', ["long note " * 10_000, "x"]),
])
def test_page_fields(spark, line, fields):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(tsv_fields(F.col("line")).alias("f")).first().f == fields


def test_leading_zeros_do_not_count(spark):
    texts = ["0000010", "65535", "65536", "0" * 60 + "7", "9" * 60, "", "-1", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.v for r in df.select(parse_u16(F.col("t")).alias("v")).collect()] == [10, 65535, None, 7, None, None, None, None]


def test_platform_heights_take_one_value_or_a_range(spark):
    rows = [(h, 100, "POINT (5.5 50.1)") for h in ("550", "300-380", "", "300-380-550", "x")]
    df = spark.createDataFrame(rows, "height string, length int, WKT string")
    assert sorted(r.height for r in platform_heights(df).collect()) == [300, 380, 550]
    assert {r.height for r in platform_rejects(df).collect()} == {"300-380-550", "x"}


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_numbering_does_not_depend_on_exchange_reuse(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        df = spark.range(20_000).select((F.col("id") % 3 == 0).cast("int").alias("g"), F.xxhash64("id").alias("o"))
        rows = number_within_groups(df.repartition(7), ["g"], ["o"], "n").orderBy("g", "o").collect()
        for g in (0, 1):
            own = [r.n for r in rows if r.g == g]
            assert own == list(range(1, len(own) + 1)) and len(own) > 6000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_changed_shapes_change_the_result(spark):
    folder, ring = run_folder(spark, "shapes"), "POLYGON ((0 0, {0} 0, {0} {1}, 0 {1}, 0 0))"
    schema = "gauge_name string, catalogue string, wkt string"

    def areas(width):
        rows = [(name, "upper", ring.format(width, 3000)) for name in ("G1", "GA")]
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/gauge_shapes.parquet")
        return {r["universality"] for r in queries.universality(spark, folder).collect()}, queries.profile_areas(spark, folder).first()[1]

    first, second = areas(1000), areas(1500)
    assert first[1] == 3_000_000 and second[1] == 4_500_000
