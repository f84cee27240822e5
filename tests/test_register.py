"""Register parsing, endpoint lookup, upsert and numbering on made-up rows."""

from datetime import datetime

from pyspark.sql import functions as F

from railfit.operators import register as reg
from railfit.operators.joins import number_within_groups
from railfit.sources.tables import SCHEMAS


def test_sections_pool_gauges(spark):
    rows = [("f", "a", "b", [("t1", [("ILL_Gauging", "10", "GA"), ("IPP_MaxSpeed", "90", None)]),
                             ("t2", [("ILL_Gauging", "", None)]), ("t3", None)], datetime(2025, 1, 1)),
            ("f", "a", "", [], datetime(2025, 1, 1))]
    df = spark.createDataFrame(rows, SCHEMAS["line_sections"])
    got = reg.parse_sections(df).collect()
    assert got[0].gauges == [10, None] and got[0].gauge_names == ["GA", None]
    assert got[0].track_name == "t3"
    assert got[1].gauges == [] and got[1].track_name is None and got[1].op_end == ""


def test_locate_within_file_and_multiply(spark):
    pts = spark.createDataFrame(
        [("f1", "a", 1.0, 2.0, None), ("f1", "a", 1.5, 2.5, None), ("f2", "b", 3.0, 4.0, None)],
        "source_file string, op_id string, latitude double, longitude double, published_at timestamp")
    secs = spark.createDataFrame([("f1", "a", "b", "t", [10], ["GA"])],
                                 "source_file string, op_start string, op_end string, "
                                 "track_name string, gauges array<int>, gauge_names array<string>")
    got = reg.locate_sections(secs, pts).collect()
    assert len(got) == 2 and all(r.latitude_end is None for r in got)


def test_latest_points_in_any_batches(spark):
    rows = [("f", "a", "1.0", "2.0", datetime(2025, 1, 1)), ("f", "a", "1.1", "2.0", datetime(2025, 2, 1)),
            ("f", "a", "1.1", "2.0", datetime(2025, 2, 1)), ("f", "b", "5", "6", datetime(2025, 1, 1)),
            ("f", None, "7", "8", datetime(2025, 1, 1))]
    raw = spark.createDataFrame(rows, SCHEMAS["op_points"])
    once = sorted(reg.latest_points(reg.parse_points(raw)).collect())
    first = reg.latest_points(reg.parse_points(raw.filter(F.col("latitude") != "1.1")))
    second = reg.latest_points(first.unionByName(reg.parse_points(raw.filter(F.col("latitude") == "1.1"))))
    again = reg.latest_points(second.unionByName(reg.parse_points(raw)))
    assert once == sorted(second.collect()) == sorted(again.collect())
    assert len(once) == 2


def test_numbering_with_hot_group(spark):
    rows = [("hot", f"{i:05d}") for i in range(2000)] + [("cold", "b"), ("cold", "a"), ("cold", "a")]
    df = spark.createDataFrame(rows, "g string, o string")
    got = number_within_groups(df, ["g"], ["o"], "n", num_partitions=7).collect()
    hot = sorted((r.o, r.n) for r in got if r.g == "hot")
    assert [n for _, n in hot] == list(range(1, 2001))
    assert sorted(r.n for r in got if r.g == "cold") == [1, 2, 3]
    assert [r.o for r in sorted((r for r in got if r.g == "cold"), key=lambda r: r.n)] == ["a", "a", "b"]
