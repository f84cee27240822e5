"""Infrastructure register: operational points, sections of line, segments.

Register dumps describe operational points (located nodes) and sections of
line between them; each section holds tracks, and each track carries
parameters such as its gauging profile code. These operators turn the raw
rows into located, labelled segments and answer per-segment questions.

Scale notes: sections and points are the largest inputs. Endpoint lookup is
two equi-joins on (source_file, op id), which Spark runs as shuffle joins;
NULL endpoint ids never match and AQE splits skewed partitions. Code and
profile lookups are small dictionaries, broadcast after a bounded row count.
Per-segment reductions are hash aggregations with map-side partial
aggregation, so a hot gauge code or segment does not overload one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railfit.functions.numbers import (is_malformed_decimal, parse_decimal,
                                       parse_int, parse_u16)
from railfit.operators.profiles import INTERNATIONAL_GAUGES

COORDS = ["latitude_start", "longitude_start", "latitude_end", "longitude_end"]
# Track parameter that carries the gauging profile code and label.
GAUGE_PARAM = "ILL_Gauging"


def parse_points(raw: DataFrame) -> DataFrame:
    """Typed points: source_file, op_id, latitude, longitude, published_at.

    Ids are kept exactly as written. Coordinates must be plain signed
    decimals; anything else becomes NULL (see ``point_rejects``).
    """
    return raw.select("source_file", "op_id",
                      parse_decimal(F.col("latitude")).alias("latitude"),
                      parse_decimal(F.col("longitude")).alias("longitude"),
                      "published_at")


def point_rejects(raw: DataFrame) -> DataFrame:
    """Raw point rows whose latitude or longitude text is malformed."""
    bad = is_malformed_decimal(F.col("latitude")) | is_malformed_decimal(F.col("longitude"))
    return raw.filter(bad).withColumn("reason", F.lit("malformed coordinate"))


def _gauge_params(tracks):
    """All gauging parameters of all tracks, in track then parameter order."""
    params = F.flatten(F.transform(
        tracks, lambda t: F.coalesce(t["params"], F.array().cast("array<struct<param_id:string,value:string,optional_value:string>>"))))
    return F.filter(params, lambda p: p["param_id"] == GAUGE_PARAM)


def parse_sections(raw: DataFrame) -> DataFrame:
    """One row per section with the pooled gauge codes and names of its tracks.

    Output: source_file, op_start, op_end, track_name (id of the last track),
    gauges (int codes, NULL where the text is empty or not an integer) and
    gauge_names (labels as written).
    """
    tracks = F.coalesce(F.col("tracks"), F.array().cast(raw.schema["tracks"].dataType))
    gp = _gauge_params(tracks)
    return raw.select(
        "source_file", "op_start", "op_end",
        F.when(F.size(tracks) > 0, F.element_at(tracks, -1)["track_id"]).alias("track_name"),
        F.transform(gp, lambda p: parse_int(p["value"])).alias("gauges"),
        F.transform(gp, lambda p: p["optional_value"]).alias("gauge_names"))


def gauge_rejects(raw: DataFrame) -> DataFrame:
    """Raw sections with a gauge value that is present but not a code in 0..65535."""
    tracks = F.coalesce(F.col("tracks"), F.array().cast(raw.schema["tracks"].dataType))
    bad = F.exists(_gauge_params(tracks),
                   lambda p: (F.coalesce(p["value"], F.lit("")) != "") & parse_u16(p["value"]).isNull())
    return raw.filter(bad).withColumn("reason", F.lit("malformed gauge code"))


def locate_sections(sections: DataFrame, points: DataFrame) -> DataFrame:
    """Attach start and end coordinates from points of the same dump file.

    Left joins: an endpoint with no point keeps NULL coordinates; several
    matching points multiply the section row.
    """
    pts = points.filter(F.col("op_id").isNotNull()).select("source_file", "op_id",
                                                          "latitude", "longitude")
    start = pts.select("source_file", F.col("op_id").alias("op_start"),
                       F.col("latitude").alias("latitude_start"),
                       F.col("longitude").alias("longitude_start"))
    end = pts.select("source_file", F.col("op_id").alias("op_end"),
                     F.col("latitude").alias("latitude_end"),
                     F.col("longitude").alias("longitude_end"))
    located = (sections.join(start, ["source_file", "op_start"], "left")
               .join(end, ["source_file", "op_end"], "left"))
    return located.select("source_file", "op_start", "op_end", "track_name", "gauges",
                          "gauge_names", *COORDS)


def section_gauges(located: DataFrame) -> DataFrame:
    """One row per gauge code of each section (NULL codes kept, names dropped)."""
    return located.select("source_file", "track_name", *COORDS,
                          F.explode("gauges").alias("gauge"))


def gauge_dictionary(sections: DataFrame, codes: DataFrame, graph_labels: DataFrame) -> DataFrame:
    """A name for every gauge code that the register, the code table or the graph knows.

    The code table's name comes first, then the graph's, then the one that sections
    use most. ``uses`` counts the sections' entries with the code, and ``agree`` is
    false where the sources name it differently.
    """
    used = (sections.select(F.inline(F.arrays_zip("gauges", "gauge_names"))).filter(F.col("gauges").isNotNull())
            .groupBy(F.col("gauges").alias("gauge_number"), "gauge_names").agg(F.count("*").alias("n")))
    named = F.col("gauge_names") != ""
    register = used.groupBy("gauge_number").agg(
        F.sum("n").alias("uses"),
        F.min(F.when(named, F.struct(-F.col("n"), F.col("gauge_names"))))["gauge_names"].alias("register_label"))
    smallest = lambda labels, name: (labels.groupBy(F.col("gauge_number").cast("int").alias("gauge_number"))
                                     .agg(F.min("gauge_label").alias(name)))
    found = (register.join(smallest(codes, "listed_label"), "gauge_number", "full")
             .join(smallest(graph_labels, "graph_label"), "gauge_number", "full"))
    labels = ["listed_label", "graph_label", "register_label"]
    return found.filter(F.col("gauge_number").isNotNull()).select(
        "gauge_number", F.coalesce(*labels).alias("gauge_label"), *labels, F.coalesce("uses", F.lit(0)).alias("uses"),
        (F.size(F.array_distinct(F.array_compact(F.array(*labels)))) <= 1).alias("agree"))


def label_segments(gauges: DataFrame, codes: DataFrame, areas: DataFrame) -> DataFrame:
    """Label located gauge rows and add the label's profile area.

    Rows missing a coordinate, a code or a label are dropped first; only then
    the area is looked up, so labels without a shape keep a NULL area.
    """
    lookup = codes.select(F.col("gauge_number").alias("gauge"), "gauge_label")
    complete = gauges.dropna(subset=COORDS + ["gauge"])
    labelled = complete.join(lookup, "gauge", "inner").dropna(subset=["gauge_label"])
    area = areas.select(F.col("gauge_name").alias("gauge_label"), "area")
    return labelled.join(area, "gauge_label", "left") \
        .select(*COORDS, "gauge", "gauge_label", "area")


def segments_with_labels(segments: DataFrame,
                         labels: Sequence[str] = INTERNATIONAL_GAUGES) -> DataFrame:
    """Segments whose gauge label is exactly one of ``labels``."""
    return segments.filter(F.col("gauge_label").isin(list(labels)))


def best_train_per_segment(segments: DataFrame, best_per_track: DataFrame) -> DataFrame:
    """Per coordinate quadruple, the biggest international train allowed.

    Each row's label is looked up as a track profile; labels without a ranked
    candidate drop out. The lowest universality wins, ties to the smaller name.
    """
    ranked = best_per_track.filter(F.col("universality").isNotNull()).select(
        F.col("the_track").alias("gauge_label"), "our_train", "universality")
    joined = segments.select(*COORDS, "gauge_label").join(ranked, "gauge_label", "inner")
    best = F.min(F.struct("universality", "our_train"))
    return (joined.groupBy(*COORDS).agg(best.alias("b"))
            .select(*COORDS, F.col("b.our_train").alias("gauge_label"),
                    F.col("b.universality").alias("universality")))


def labels_without_shape(segments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Labels in use with no valid profile shape, with their row counts."""
    counts = segments.groupBy("gauge_label").agg(F.count("*").alias("n"))
    names = profiles.select(F.col("gauge_name").alias("gauge_label"))
    return counts.join(names, "gauge_label", "left_anti")


def register_coverage(sections: DataFrame, points: DataFrame, codes: DataFrame,
                      best_per_track: DataFrame) -> DataFrame:
    """Per dump, how many sections survive each step on the way to the map.

    A section counts once, however many points or gauges it meets: points only say
    whether an end can be located, and labels are looked up once per distinct list of
    gauges, after sections with the same dump and list are counted together.
    """
    known = (points.filter(F.col("op_id").isNotNull()).dropna(subset=["latitude", "longitude"])
             .select("source_file", "op_id", F.lit(True).alias("found")).distinct())
    rows = sections.select("source_file", "op_start", "op_end", "gauges")
    for end in ("op_start", "op_end"):
        rows = rows.join(known.withColumnsRenamed({"op_id": end, "found": f"has_{end}"}), ["source_file", end], "left")
    groups = rows.groupBy("source_file", "gauges").agg(
        F.count("*").alias("sections"), F.count_if(F.col("has_op_start") & F.col("has_op_end")).alias("located"))
    ranked = (best_per_track.filter(F.col("universality").isNotNull())
              .select(F.col("the_track").alias("gauge_label"), F.lit(True).alias("ranked")).distinct())
    labels = (codes.dropna(subset=["gauge_number", "gauge_label"]).join(ranked, "gauge_label", "left")
              .groupBy(F.col("gauge_number").alias("gauge"))
              .agg(F.coalesce(F.bool_or("ranked"), F.lit(False)).alias("ranked")))
    lists = (rows.select("gauges").distinct().select("gauges", F.explode("gauges").alias("gauge"))
             .join(labels, "gauge").groupBy("gauges").agg(F.bool_or("ranked").alias("ranked")))
    count = lambda when: F.sum(F.when(when, F.col("located")).otherwise(0)).cast("long")
    return (groups.join(lists, "gauges", "left").groupBy("source_file").agg(
        F.sum("sections").cast("long").alias("sections"), F.sum("located").cast("long").alias("located"),
        count(F.exists("gauges", lambda g: g.isNotNull())).alias("gauged"),
        count(F.col("ranked").isNotNull()).alias("labelled"), count(F.col("ranked")).alias("mapped")))


def latest_points(points: DataFrame) -> DataFrame:
    """Keep, per (source_file, op_id), the rows of the latest publication.

    Rows without an id are left out; exact copies collapse to one; distinct
    rows tied on the latest time all stay. The result does not depend on how
    the input was split into batches, so merging is idempotent.
    """
    keyed = points.filter(F.col("op_id").isNotNull())
    newest = keyed.groupBy("source_file", "op_id").agg(F.max("published_at").alias("_latest"))
    current = keyed.join(newest, ["source_file", "op_id"], "inner") \
        .filter(F.col("published_at") == F.col("_latest")).drop("_latest")
    return current.select("source_file", "op_id", "latitude", "longitude",
                          "published_at").distinct()



# DuckDB SQL stating the result of ``parse_points``: the same rows from the raw table.
PARSED_POINTS_SQL = r"""
SELECT source_file, op_id,
       CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(latitude AS DOUBLE) END AS latitude,
       CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(longitude AS DOUBLE) END AS longitude,
       published_at
FROM op_points
"""
