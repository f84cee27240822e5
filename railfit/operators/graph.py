"""Knowledge-graph extracts of the register and the reductions built on them.

The register is also published as RDF triples ``(s, p, o, lang)``. The three
graph patterns (section gauges, track speeds, platforms) become chains of
equi-joins over predicate slices of one triples table. The graph is a set, so
each slice drops repeated triples before joining; matches themselves are not
de-duplicated, as in a SPARQL SELECT without DISTINCT.

Every slice is a filter on ``p`` that Spark pushes into the Parquet scan; a
triples table sorted or partitioned by predicate then reads only the row
groups each slice needs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railfit.functions.geometry import parse_point_wkt
from railfit.functions.numbers import parse_int, parse_u16
from railfit.operators.profiles import INTERNATIONAL_GAUGES

COORDS = ["latitude_start", "longitude_start", "latitude_end", "longitude_end"]
PLACES = ["_ps", "_pe"]
POINT_BLOCK = 1024  # points that are crossed with as many others at once
END_RUN = 256  # end points that each start point of a block is crossed with in turn


@dataclass(frozen=True)
class Vocabulary:
    """Predicate and class IRIs of the register graph."""

    rdf_type: str = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
    section_class: str = "http://rail.example/def/SectionOfLine"
    point_class: str = "http://rail.example/def/OperationalPoint"
    op_start: str = "http://rail.example/def/opStart"
    op_end: str = "http://rail.example/def/opEnd"
    canonical: str = "http://rail.example/def/canonicalURI"
    track: str = "http://rail.example/def/track"
    gauging: str = "http://rail.example/def/gaugingProfile"
    speed: str = "http://rail.example/def/maximumPermittedSpeed"
    platform_edge: str = "http://rail.example/def/platformEdge"
    platform_length: str = "http://rail.example/def/lengthOfPlatform"
    platform_height: str = "http://rail.example/def/platformHeight"
    has_geometry: str = "http://www.opengis.net/ont/geosparql#hasGeometry"
    as_wkt: str = "http://www.opengis.net/ont/geosparql#asWKT"
    pref_label: str = "http://www.w3.org/2004/02/skos/core#prefLabel"
    notation: str = "http://www.w3.org/2004/02/skos/core#notation"


VOCAB = Vocabulary()


def _slice(triples: DataFrame, predicate: str, s: str, o: str,
           lang: str | None = None) -> DataFrame:
    """Distinct triples of one predicate as two named columns."""
    rows = triples.filter(F.col("p") == predicate)
    if lang is not None:
        rows = rows.filter(F.col("lang") == lang)
    return rows.select("s", "o", "lang").distinct().select(
        F.col("s").alias(s), F.col("o").alias(o))


def _instances(triples: DataFrame, cls: str, name: str, v: Vocabulary) -> DataFrame:
    return (triples.filter((F.col("p") == v.rdf_type) & (F.col("o") == cls))
            .select(F.col("s").alias(name)).distinct())


def _endpoint_geometry(triples: DataFrame, v: Vocabulary) -> DataFrame:
    """canonical IRI -> WKT, one row per (point, geometry node, WKT) binding."""
    canon = _slice(triples, v.canonical, "_op", "_canon")
    geom = _slice(triples, v.has_geometry, "_op", "_g")
    wkt = _slice(triples, v.as_wkt, "_g", "_wkt")
    return canon.join(geom, "_op").join(wkt, "_g").select("_canon", "_wkt")


def _with_endpoints(per_section: DataFrame, triples: DataFrame, v: Vocabulary) -> DataFrame:
    """``per_section`` rows (keyed by sol) crossed with the section's endpoint WKTs.

    Shared canonical IRIs multiply rows by (start bindings x end bindings).
    The product is formed last, by joins on ``sol`` only, so it is never
    shuffled again: everything keyed otherwise (tracks, profiles, labels) is
    joined while the rows are still one per section track.
    """
    ends = _endpoint_geometry(triples, v)
    start = (_slice(triples, v.op_start, "sol", "_canon").join(ends, "_canon")
             .select("sol", F.col("_wkt").alias("startWKT")))
    end = (_slice(triples, v.op_end, "sol", "_canon").join(ends, "_canon")
           .select("sol", F.col("_wkt").alias("endWKT")))
    return per_section.join(start, "sol").join(end, "sol")


def _section_tracks(triples: DataFrame, v: Vocabulary) -> DataFrame:
    """sol, track for every track of a typed section."""
    sols = _instances(triples, v.section_class, "sol", v)
    return sols.join(_slice(triples, v.track, "sol", "track"), "sol")


def extract_gauges(triples: DataFrame, lang: str = "en",
                   v: Vocabulary = VOCAB) -> DataFrame:
    """sol, startWKT, endWKT, track, gp, gpLabel; the label is optional."""
    gp = _slice(triples, v.gauging, "track", "gp")
    labels = _slice(triples, v.pref_label, "gp", "gpLabel", lang=lang)
    per_track = _section_tracks(triples, v).join(gp, "track").join(labels, "gp", "left")
    return _with_endpoints(per_track, triples, v).select(
        "sol", "startWKT", "endWKT", "track", "gp", "gpLabel")


def extract_speeds(triples: DataFrame, v: Vocabulary = VOCAB) -> DataFrame:
    """startWKT, endWKT, speed (int) for every track with a permitted speed."""
    speed = _slice(triples, v.speed, "track", "_speed")
    per_track = _section_tracks(triples, v).join(speed, "track") \
        .select("sol", parse_int(F.col("_speed")).alias("speed"))
    return _with_endpoints(per_track, triples, v).select("startWKT", "endWKT", "speed")


def extract_platforms(triples: DataFrame, v: Vocabulary = VOCAB) -> DataFrame:
    """length (double), height (text), WKT for every platform edge of a point."""
    ops = _instances(triples, v.point_class, "_op", v)
    tracks = _slice(triples, v.track, "_op", "_t")
    edges = _slice(triples, v.platform_edge, "_t", "_pe")
    length = _slice(triples, v.platform_length, "_pe", "_len")
    height_node = _slice(triples, v.platform_height, "_pe", "_hn")
    height = _slice(triples, v.notation, "_hn", "height")
    geom = _slice(triples, v.has_geometry, "_op", "_g")
    wkt = _slice(triples, v.as_wkt, "_g", "WKT")
    per_edge = edges.join(length, "_pe").join(height_node, "_pe").join(height, "_hn")
    located = ops.join(geom, "_op").join(wkt, "_g")
    return (located.join(tracks, "_op").join(per_edge, "_t")
            .select(F.col("_len").try_cast("double").alias("length"), "height", "WKT"))


def decode_endpoints(df: DataFrame) -> DataFrame:
    """Replace startWKT/endWKT by the four coordinates (NULL if undecodable)."""
    s = parse_point_wkt(F.col("startWKT"))
    e = parse_point_wkt(F.col("endWKT"))
    return (df.withColumn("_s", s).withColumn("_e", e)
            .withColumn("latitude_start", F.col("_s.y")).withColumn("longitude_start", F.col("_s.x"))
            .withColumn("latitude_end", F.col("_e.y")).withColumn("longitude_end", F.col("_e.x"))
            .drop("_s", "_e", "startWKT", "endWKT"))


def _gp_code(col):
    return parse_u16(F.substring_index(col, "/", -1))


def decode_segments(extract: DataFrame) -> DataFrame:
    """Numeric coordinates and integer gauge codes; undecodable rows drop out."""
    decoded = decode_endpoints(extract).withColumn("gp_code", _gp_code(F.col("gp")))
    return (decoded.dropna(subset=COORDS + ["gp_code"])
            .select("sol", *COORDS, "gp_code", "gpLabel"))


def decode_graph_segments(triples: DataFrame, lang: str = "en",
                          v: Vocabulary = VOCAB) -> DataFrame:
    """The gauge extract decoded, with each WKT and code parsed once.

    Equals ``decode_segments(extract_gauges(triples, lang))``. Parsing text is
    the costly step, and every endpoint binding repeats across the section's
    (start x end) product, so points are decoded per station binding and
    codes per track before the product is formed.
    """
    gp = _slice(triples, v.gauging, "track", "gp")
    labels = _slice(triples, v.pref_label, "gp", "gpLabel", lang=lang)
    per_track = (_section_tracks(triples, v).join(gp, "track").join(labels, "gp", "left")
                 .select("sol", _gp_code(F.col("gp")).alias("gp_code"), "gpLabel")
                 .filter(F.col("gp_code").isNotNull()))
    p = parse_point_wkt(F.col("_wkt"))
    points = (_endpoint_geometry(triples, v).select("_canon", p.alias("p"))
              .filter(F.col("p.x").isNotNull() & F.col("p.y").isNotNull()))
    start = (_slice(triples, v.op_start, "sol", "_canon").join(points, "_canon")
             .select("sol", F.col("p.y").alias("latitude_start"),
                     F.col("p.x").alias("longitude_start")))
    end = (_slice(triples, v.op_end, "sol", "_canon").join(points, "_canon")
           .select("sol", F.col("p.y").alias("latitude_end"), F.col("p.x").alias("longitude_end")))
    return (per_track.join(start, "sol").join(end, "sol")
            .select("sol", *COORDS, "gp_code", "gpLabel"))


def segment_rejects(extract: DataFrame) -> DataFrame:
    """Gauge extract rows whose WKT is not a point or whose code is not 0..65535."""
    bad = (parse_point_wkt(F.col("startWKT")).isNull()
           | parse_point_wkt(F.col("endWKT")).isNull()
           | _gp_code(F.col("gp")).isNull())
    return extract.filter(bad).withColumn("reason", F.lit("undecodable"))


def label_dictionary(segments: DataFrame) -> DataFrame:
    """Distinct (gauge_number, gauge_label) pairs with a label, in code order."""
    return (segments.filter(F.col("gpLabel").isNotNull())
            .select(F.col("gp_code").alias("gauge_number"), F.col("gpLabel").alias("gauge_label"))
            .distinct().orderBy("gauge_number", "gauge_label"))


def _lowest_code():
    """Smallest code, and the smallest non-NULL label among that code's rows."""
    return F.min(F.struct(F.col("gp_code"), F.col("gpLabel").isNull().alias("_nolabel"),
                          F.col("gpLabel")))


def lowest_code(segments: DataFrame) -> DataFrame:
    """Per section and coordinate quadruple: lowest gauge code and its label."""
    return (segments.groupBy("sol", *COORDS).agg(_lowest_code().alias("m"))
            .select(*COORDS, F.col("m.gp_code").alias("gp"), F.col("m.gpLabel").alias("gpLabel")))


def lowest_code_by_latitude(segments: DataFrame) -> DataFrame:
    """As ``lowest_code`` but grouped by section and latitudes only.

    The longitude pair comes from the row with the smallest (start, end)
    longitudes of the group.
    """
    lon = F.min(F.struct("longitude_start", "longitude_end"))
    return (segments.groupBy("sol", "latitude_start", "latitude_end")
            .agg(lon.alias("lon"), _lowest_code().alias("m"))
            .select("latitude_start", F.col("lon.longitude_start").alias("longitude_start"),
                    "latitude_end", F.col("lon.longitude_end").alias("longitude_end"),
                    F.col("m.gp_code").alias("gp"), F.col("m.gpLabel").alias("gpLabel")))


def gauge_frequency(lowest: DataFrame) -> DataFrame:
    """Rows per lowest code with its smallest label, most frequent first."""
    return (lowest.groupBy("gp").agg(F.min("gpLabel").alias("gpLabel"),
                                     F.count("*").alias("n"))
            .orderBy(F.desc("n"), "gp"))


def class_table(best_per_track: DataFrame,
                ranked_classes: Sequence[str] = INTERNATIONAL_GAUGES) -> DataFrame:
    """label -> (class, rank): a track label's biggest ranked international train."""
    ranks = F.array_position(F.array(*[F.lit(c) for c in ranked_classes]),
                             F.col("our_train")).cast("int")
    return (best_per_track.filter(F.col("universality").isNotNull())
            .select(F.col("the_track").alias("gpLabel"), F.col("our_train").alias("_class"),
                    ranks.alias("_rank"))
            .filter(F.col("_rank") > 0))


# National gauge labels and the international class that a network's own rules give them.
LABEL_CLASSES = {
    "GC": ("PTc", "SEc", "GEC16", "GC"),
    "GB2": ("NL2", "GB2", "FIN1"),
    "GB1": ("PTb+", "GB1"),
    "G2": ("G2", "NL1", "BE3", "DE3", "SEa"),
    "GB": ("GB", "GEB16", "PTb", "BE2", "EBV1", "EBV2"),
    "GA": ("GEA16", "GA", "DE2", "BE1"),
    "G1": ("FR-3.3", "G1", "GHE16"),
}


def given_classes(spark: SparkSession, pairs: Iterable[tuple[str, str]],
                  ranked_classes: Sequence[str] = INTERNATIONAL_GAUGES) -> DataFrame:
    """A class table from (label, class) pairs; of several classes of a label the highest counts."""
    ranks = {name: rank for rank, name in enumerate(ranked_classes, 1)}
    best = {}
    for label, name in pairs:
        best[label] = max(best.get(label, (0, "")), (ranks[name], name))
    return spark.createDataFrame([(label, name, rank) for label, (rank, name) in best.items()],
                                 "gpLabel string, _class string, _rank int")


def best_class(lowest: DataFrame, classes: DataFrame,
               keys: Sequence[str] = tuple(COORDS)) -> DataFrame:
    """Per key, the highest-ranked international class among its labels.

    ``keys`` defaults to the coordinate quadruple; with the two latitudes only,
    the longitude pair is the smallest one of the group.
    """
    joined = lowest.select(*COORDS, "gpLabel").join(classes, "gpLabel", "inner")
    best = F.max(F.struct("_rank", "_class"))
    keys = list(keys)
    extra = [c for c in COORDS if c not in keys]
    aggs = [best.alias("b")]
    if extra:
        aggs.append(F.min(F.struct(*extra)).alias("lon"))
    out = joined.groupBy(*keys).agg(*aggs)
    cols = [F.col(c) if c in keys else F.col(f"lon.{c}").alias(c) for c in COORDS]
    return out.select(*cols, F.col("b._rank").alias("val"), F.col("b._class").alias("gpLabel"))


def max_speed(speeds: DataFrame) -> DataFrame:
    """Greatest permitted speed per decoded coordinate quadruple."""
    decoded = decode_endpoints(speeds).dropna(subset=COORDS)
    return decoded.groupBy(*COORDS).agg(F.max("speed").alias("speed"))


def speed_rejects(speeds: DataFrame) -> DataFrame:
    """Speed extract rows with an undecodable endpoint."""
    bad = parse_point_wkt(F.col("startWKT")).isNull() | parse_point_wkt(F.col("endWKT")).isNull()
    return speeds.filter(bad).withColumn("reason", F.lit("undecodable"))


def speed_and_class(speeds: DataFrame, classes: DataFrame, keys: Sequence[str] = tuple(COORDS)) -> DataFrame:
    """Full outer join of max speed and best class on ``keys``, by default the coordinate quadruple."""
    keys = list(keys)
    return (speeds.select(*keys, "speed")
            .join(classes.select(*keys, "gpLabel"), keys, "full")
            .select(*keys, "speed", "gpLabel"))


def _height_tokens():
    h = F.col("height")
    return F.when(h == "", F.array().cast("array<string>")).otherwise(F.split(h, "-"))


def platform_heights(platforms: DataFrame) -> DataFrame:
    """One row per height value: a range 'a-b' gives both ends, '' gives none."""
    loc = parse_point_wkt(F.col("WKT"))
    tokens = _height_tokens()
    ok = loc.isNotNull() & (F.size(tokens) <= 2) & F.forall(tokens, lambda t: parse_u16(t).isNotNull())
    return (platforms.filter(ok)
            .select(loc["y"].alias("latitude"), loc["x"].alias("longitude"), "length",
                    F.explode(F.transform(tokens, lambda t: parse_u16(t))).alias("height")))


def platform_rejects(platforms: DataFrame) -> DataFrame:
    """Platform rows with an undecodable location or a height that is not 0..65535."""
    loc = parse_point_wkt(F.col("WKT"))
    tokens = _height_tokens()
    tokens = F.coalesce(tokens, F.array(F.lit(None).cast("string")))
    ok = loc.isNotNull() & (F.size(tokens) <= 2) & F.forall(tokens, lambda t: parse_u16(t).isNotNull())
    return platforms.filter(~ok).withColumn("reason", F.lit("undecodable"))



# ------------------------------------------------------------------
# Reductions that aggregate per section before the endpoint joins.
#
# Shared canonical IRIs multiply every section row by (start bindings x end
# bindings), and that product grows faster than the graph. The per-segment
# answers do not depend on which binding a row came from, so each section's
# tracks are reduced first and only then crossed with the section's distinct
# decoded endpoints. The results equal grouping the full extract.

def endpoint_bindings(triples: DataFrame, v: Vocabulary = VOCAB) -> DataFrame:
    """sol, role ('start' or 'end'), wkt for every endpoint binding of a section."""
    sols = _instances(triples, v.section_class, "sol", v)
    ends = _endpoint_geometry(triples, v)
    start = (_slice(triples, v.op_start, "sol", "_canon").join(ends, "_canon")
             .select("sol", F.lit("start").alias("role"), F.col("_wkt").alias("wkt")))
    end = (_slice(triples, v.op_end, "sol", "_canon").join(ends, "_canon")
           .select("sol", F.lit("end").alias("role"), F.col("_wkt").alias("wkt")))
    return start.unionByName(end).join(sols, "sol", "left_semi")


def endpoint_rejects(triples: DataFrame, v: Vocabulary = VOCAB) -> DataFrame:
    """Endpoint bindings whose WKT is not a two-number point."""
    return (endpoint_bindings(triples, v).filter(parse_point_wkt(F.col("wkt")).isNull())
            .withColumn("reason", F.lit("undecodable point")))


def _section_points(triples: DataFrame, v: Vocabulary) -> DataFrame:
    """sol, role, p: distinct decoded endpoint points of each section."""
    return (endpoint_bindings(triples, v)
            .select("sol", "role", parse_point_wkt(F.col("wkt")).alias("p"))
            .filter(F.col("p").isNotNull()).distinct())


def _with_points(per_section: DataFrame, triples: DataFrame, v: Vocabulary) -> DataFrame:
    """``per_section`` rows on every distinct decoded start x end pair of their section.

    The product is formed by the last join: a join that looked sections up in the
    finished product would have to hold all pairs of a section at once.
    """
    pts = _section_points(triples, v)
    starts = pts.filter(F.col("role") == "start").select(
        "sol", F.col("p.y").alias("latitude_start"), F.col("p.x").alias("longitude_start"))
    ends = pts.filter(F.col("role") == "end").select(
        "sol", F.col("p.y").alias("latitude_end"), F.col("p.x").alias("longitude_end"))
    return per_section.join(starts, "sol").join(ends, "sol")


def section_codes(triples: DataFrame, lang: str = "en", v: Vocabulary = VOCAB) -> DataFrame:
    """sol, gp_code, gpLabel for every track gauging of a section (valid codes)."""
    sols = _instances(triples, v.section_class, "sol", v)
    tracks = _slice(triples, v.track, "sol", "track")
    gp = _slice(triples, v.gauging, "track", "gp")
    labels = _slice(triples, v.pref_label, "gp", "gpLabel", lang=lang)
    rows = sols.join(tracks, "sol").join(gp, "track").join(labels, "gp", "left")
    return (rows.select("sol", _gp_code(F.col("gp")).alias("gp_code"), "gpLabel")
            .filter(F.col("gp_code").isNotNull()))


def code_rejects(triples: DataFrame, v: Vocabulary = VOCAB) -> DataFrame:
    """Track gaugings whose profile IRI does not end in a code in 0..65535."""
    sols = _instances(triples, v.section_class, "sol", v)
    rows = sols.join(_slice(triples, v.track, "sol", "track"), "sol") \
        .join(_slice(triples, v.gauging, "track", "gp"), "track")
    return rows.filter(_gp_code(F.col("gp")).isNull()).withColumn("reason", F.lit("bad code"))


def segment_lowest_code(triples: DataFrame, v: Vocabulary = VOCAB) -> DataFrame:
    """Per section and coordinate quadruple: lowest gauge code and its label.

    Equals ``lowest_code(decode_segments(extract_gauges(triples)))``.
    """
    per_section = (section_codes(triples, v=v).groupBy("sol")
                   .agg(_lowest_code().alias("m")))
    return (_with_points(per_section, triples, v)
            .select("sol", *COORDS, F.col("m.gp_code").alias("gp"), F.col("m.gpLabel").alias("gpLabel")))


def graph_lowest_code_by_latitude(triples: DataFrame, v: Vocabulary = VOCAB) -> DataFrame:
    """Lowest code per section and latitude pair, reduced before the product.

    Equals ``lowest_code_by_latitude`` over ``segment_lowest_code`` rows. A
    section's code is fixed, and a (sol, start latitude, end latitude) group
    is the full product of its starts at that latitude and its ends at that
    latitude, so the smallest longitude pair is (smallest start longitude,
    smallest end longitude): both are taken per section before crossing.
    """
    pts = _section_points(triples, v)
    starts = (pts.filter(F.col("role") == "start")
              .groupBy("sol", F.col("p.y").alias("latitude_start"))
              .agg(F.min("p.x").alias("longitude_start")))
    ends = (pts.filter(F.col("role") == "end")
            .groupBy("sol", F.col("p.y").alias("latitude_end"))
            .agg(F.min("p.x").alias("longitude_end")))
    return (_section_lowest(triples, v).join(starts, "sol").join(ends, "sol")
            .select(*COORDS, F.col("m.gp_code").alias("gp"), F.col("m.gpLabel").alias("gpLabel")))


def graph_label_dictionary(triples: DataFrame, v: Vocabulary = VOCAB) -> DataFrame:
    """Distinct code and English label pairs of sections with decodable endpoints.

    Equals ``label_dictionary(decode_segments(extract_gauges(triples)))``. It only
    matters whether an end has a point, so points are never crossed.
    """
    located = station_points(triples, v).select("_canon").distinct()
    codes = section_codes(triples, v=v)
    for end in (v.op_start, v.op_end):
        found = _slice(triples, end, "sol", "_canon").join(located, "_canon", "left_semi")
        codes = codes.join(found, "sol", "left_semi")
    return label_dictionary(codes)


# ------------------------------------------------------------------
# Reductions that merge sections per pair of endpoint stations.
#
# A per-coordinate answer that is a maximum over sections (highest speed,
# highest class) does not depend on which section a row came from. Many
# sections share a start and end station (canonical IRI), and a busy station
# has hundreds of located points, so crossing each section with its endpoint
# points repeats the same (points x points) block once per section. Merging
# sections per (start station, end station) first crosses each block once:
# at the test scale 0.1 that is 190 thousand rows instead of 98 million. Points of
# the same stations then form one place, and only places are merged and joined.

def section_station_pairs(triples: DataFrame, v: Vocabulary = VOCAB) -> DataFrame:
    """sol, _cs, _ce: every (start, end) canonical IRI pair of a section."""
    sols = _instances(triples, v.section_class, "sol", v)
    start = _slice(triples, v.op_start, "sol", "_cs")
    end = _slice(triples, v.op_end, "sol", "_ce")
    return start.join(end, "sol").join(sols, "sol", "left_semi")


def station_points(triples: DataFrame, v: Vocabulary = VOCAB) -> DataFrame:
    """_canon, latitude, longitude: distinct decodable points of each station."""
    p = parse_point_wkt(F.col("_wkt"))
    return (_endpoint_geometry(triples, v).select("_canon", p.alias("p"))
            .filter(F.col("p").isNotNull())
            .select("_canon", F.col("p.y").alias("latitude"), F.col("p.x").alias("longitude"))
            .distinct())


def station_places(triples: DataFrame, v: Vocabulary = VOCAB) -> tuple[DataFrame, DataFrame]:
    """(_canon, _place) and (_place, latitude, longitude): points by the stations that hold them.

    A place is a largest set of points that belong to the same stations. Each
    point is in one place, so what holds for a pair of places holds for each pair
    of their points, and no pair of points comes from two pairs of places. A place
    is known by two 64-bit hashes of its set of stations.
    """
    points = station_points(triples, v)
    place = F.struct(F.bit_xor(F.xxhash64("_canon")).alias("a"), F.bit_xor(F.xxhash64(F.lit(1), "_canon")).alias("b"))
    placed = points.groupBy("latitude", "longitude").agg(place.alias("_place"))
    stations = points.join(placed, ["latitude", "longitude"]).select("_canon", "_place").distinct()
    return stations, placed


def place_max(per_section: DataFrame, value: str, stations: DataFrame, triples: DataFrame,
              v: Vocabulary = VOCAB) -> DataFrame:
    """_ps, _pe, ``value``: greatest per-section ``value`` between two places.

    ``per_section`` holds one ``value`` per ``sol``. Sections are merged per
    station pair (a partial aggregation, so a busy pair is not one task's work).
    """
    pairs = (per_section.join(section_station_pairs(triples, v), "sol")
             .groupBy("_cs", "_ce").agg(F.max(value).alias(value)))
    start = stations.select(F.col("_canon").alias("_cs"), F.col("_place").alias("_ps"))
    end = stations.select(F.col("_canon").alias("_ce"), F.col("_place").alias("_pe"))
    return pairs.join(start, "_cs").join(end, "_ce").groupBy(*PLACES).agg(F.max(value).alias(value))


def spread_over_points(per_pair: DataFrame, points: DataFrame) -> DataFrame:
    """Rows of place pairs on every coordinate quadruple from one place to the other.

    Points travel in blocks and are crossed after the last shuffle, block by block:
    the product itself is never shuffled, and a busy pair of places spreads over all tasks.
    Within a block the same few end points follow each start point, so that a written
    product repeats itself at short distance and compresses to a fraction of a byte per row.
    """
    parts = points.groupBy("_place").agg(F.ceil(F.count("*") / POINT_BLOCK).alias("_parts"))
    blocks = (points.join(parts, "_place")
              .groupBy("_place", F.pmod(F.xxhash64("latitude", "longitude"), F.col("_parts")).alias("_part"))
              .agg(F.collect_list(F.struct("latitude", "longitude")).alias("_points")))
    start = blocks.select(F.col("_place").alias("_ps"), F.col("_points").alias("_starts"))
    end = blocks.select(F.col("_place").alias("_pe"), F.col("_points").alias("_ends"))
    values = [c for c in per_pair.columns if c not in PLACES]
    tasks = int(per_pair.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = F.transform(F.sequence(F.lit(1), F.size("_ends"), F.lit(END_RUN)), lambda i: F.slice("_ends", i, END_RUN))
    return (per_pair.join(start, "_ps").join(end, "_pe").select(*values, "_starts", "_ends").repartition(tasks)
            .select(*values, "_starts", F.explode(runs).alias("_run"))
            .select(*values, "_run", F.explode("_starts").alias("_s"))
            .select(*values, "_s", F.explode("_run").alias("_e"))
            .select(F.col("_s.latitude").alias("latitude_start"), F.col("_s.longitude").alias("longitude_start"),
                    F.col("_e.latitude").alias("latitude_end"), F.col("_e.longitude").alias("longitude_end"), *values))


def _section_speeds(triples: DataFrame, v: Vocabulary) -> DataFrame:
    """sol, speed: the greatest permitted speed of each section's tracks."""
    return (_section_tracks(triples, v).join(_slice(triples, v.speed, "track", "_speed"), "track")
            .groupBy("sol").agg(F.max(parse_int(F.col("_speed"))).alias("speed")))


def _section_classes(triples: DataFrame, classes: DataFrame, v: Vocabulary) -> DataFrame:
    """sol, b: rank and class of each section's lowest label."""
    return (_section_lowest(triples, v).select("sol", F.col("m.gpLabel").alias("gpLabel"))
            .join(classes, "gpLabel").select("sol", F.struct("_rank", "_class").alias("b")))


def graph_max_speed(triples: DataFrame, v: Vocabulary = VOCAB) -> DataFrame:
    """Greatest permitted speed per coordinate quadruple.

    Equals ``max_speed(extract_speeds(triples))``: each section's tracks are
    reduced to one maximum, then spread over its endpoint pairs.
    """
    stations, points = station_places(triples, v)
    return spread_over_points(place_max(_section_speeds(triples, v), "speed", stations, triples, v), points)


def graph_start_speeds(triples: DataFrame, v: Vocabulary = VOCAB) -> DataFrame:
    """latitude_start, longitude_start, speed: greatest permitted speed of the segments that start at a point.

    Equals the maximum of ``graph_max_speed`` per start point. The ends of a place's
    segments are merged first, so points are never crossed.
    """
    stations, points = station_places(triples, v)
    speeds = place_max(_section_speeds(triples, v), "speed", stations, triples, v)
    return (speeds.groupBy(F.col("_ps").alias("_place")).agg(F.max("speed").alias("speed")).join(points, "_place")
            .select(F.col("latitude").alias("latitude_start"), F.col("longitude").alias("longitude_start"), "speed"))


def _section_lowest(triples: DataFrame, v: Vocabulary) -> DataFrame:
    """sol, m: the lowest code of each section's tracks and that code's label."""
    return section_codes(triples, v=v).groupBy("sol").agg(_lowest_code().alias("m"))


def graph_best_class(triples: DataFrame, classes: DataFrame,
                     v: Vocabulary = VOCAB) -> DataFrame:
    """Per coordinate quadruple, the highest-ranked class of its sections' lowest labels.

    Equals ``best_class(segment_lowest_code(triples), classes)``: a section's
    class is fixed by its lowest label, so it is looked up once per section
    and then spread over the section's endpoint pairs.
    """
    stations, points = station_places(triples, v)
    best = place_max(_section_classes(triples, classes, v), "b", stations, triples, v)
    return spread_over_points(best, points).select(*COORDS, F.col("b._rank").alias("val"), F.col("b._class").alias("gpLabel"))


def graph_speed_and_class(triples: DataFrame, classes: DataFrame, v: Vocabulary = VOCAB) -> DataFrame:
    """Highest speed next to the highest class per coordinate quadruple.

    Equals ``speed_and_class(graph_max_speed(triples), graph_best_class(triples,
    classes))``; both are joined per pair of places, before those are spread.
    """
    stations, points = station_places(triples, v)
    speeds = place_max(_section_speeds(triples, v), "speed", stations, triples, v)
    best = place_max(_section_classes(triples, classes, v), "b", stations, triples, v)
    both = speed_and_class(speeds, best.withColumn("gpLabel", F.col("b._class")), PLACES)
    return spread_over_points(both, points)


def graph_compared_classes(triples: DataFrame, given: DataFrame, computed: DataFrame,
                           v: Vocabulary = VOCAB) -> DataFrame:
    """given_class, computed_class: ``graph_best_class`` by two class tables, where either has a class."""
    stations, points = station_places(triples, v)
    given, computed = (
        place_max(_section_classes(triples, classes, v), "b", stations, triples, v)
        .select(*PLACES, F.col("b._class").alias(name))
        for classes, name in ((given, "given_class"), (computed, "computed_class")))
    return spread_over_points(given.join(computed, PLACES, "full"), points)


def graph_class_by_latitude(triples: DataFrame, classes: DataFrame,
                            v: Vocabulary = VOCAB) -> DataFrame:
    """Highest class per latitude pair, merged per station pair first.

    Equals ``best_class`` with latitude keys over
    ``graph_lowest_code_by_latitude``. Classes merge per (start station,
    end station) pair; each station's points are reduced to the smallest
    longitude per latitude; rows of one latitude pair then hold full
    products of those, so their smallest (start, end) longitude pair is the
    same as over the section rows.
    """
    pairs = (_section_classes(triples, classes, v).join(section_station_pairs(triples, v), "sol")
             .groupBy("_cs", "_ce").agg(F.max("b").alias("b")))
    by_lat = (station_points(triples, v).groupBy("_canon", "latitude")
              .agg(F.min("longitude").alias("longitude")))
    start = by_lat.select(F.col("_canon").alias("_cs"), F.col("latitude").alias("latitude_start"),
                          F.col("longitude").alias("longitude_start"))
    end = by_lat.select(F.col("_canon").alias("_ce"), F.col("latitude").alias("latitude_end"),
                        F.col("longitude").alias("longitude_end"))
    out = (pairs.join(start, "_cs").join(end, "_ce")
           .groupBy("latitude_start", "latitude_end")
           .agg(F.max("b").alias("b"),
                F.min(F.struct("longitude_start", "longitude_end")).alias("lon")))
    return out.select("latitude_start", F.col("lon.longitude_start").alias("longitude_start"),
                      "latitude_end", F.col("lon.longitude_end").alias("longitude_end"),
                      F.col("b._rank").alias("val"), F.col("b._class").alias("gpLabel"))


def _segments_per_section(triples: DataFrame, v: Vocabulary) -> DataFrame:
    """gp, gpLabel, n: how many ``segment_lowest_code`` rows each section gives.

    A section gives one row per (distinct start point, distinct end point) pair.
    Points are counted once per place, not for each section that reaches them.
    """
    stations, points = station_places(triples, v)
    sizes = points.groupBy("_place").agg(F.count("*").alias("_n"))

    def reached(predicate: str, name: str) -> DataFrame:
        return (_slice(triples, predicate, "sol", "_canon").join(stations, "_canon").select("sol", "_place").distinct()
                .join(sizes, "_place").groupBy("sol").agg(F.sum("_n").alias(name)))

    return (_section_lowest(triples, v).join(reached(v.op_start, "_ns"), "sol").join(reached(v.op_end, "_ne"), "sol")
            .select(F.col("m.gp_code").alias("gp"), F.col("m.gpLabel").alias("gpLabel"),
                    (F.col("_ns") * F.col("_ne")).alias("n")))


def graph_gauge_frequency(triples: DataFrame, v: Vocabulary = VOCAB) -> DataFrame:
    """Rows of ``segment_lowest_code`` per lowest code, counted without building them.

    Equals ``gauge_frequency(segment_lowest_code(triples))``.
    """
    return (_segments_per_section(triples, v).groupBy("gp")
            .agg(F.min("gpLabel").alias("gpLabel"), F.sum("n").cast("long").alias("n"))
            .orderBy(F.desc("n"), "gp"))


def labels_without_class(triples: DataFrame, classes: DataFrame, v: Vocabulary = VOCAB) -> DataFrame:
    """gpLabel, n: labels of ``segment_lowest_code`` that ``classes`` lacks, with their rows there."""
    return (_segments_per_section(triples, v).filter(F.col("gpLabel").isNotNull())
            .groupBy("gpLabel").agg(F.sum("n").cast("long").alias("n"))
            .join(classes.select("gpLabel"), "gpLabel", "left_anti"))


def missing_sections(triples: DataFrame, v: Vocabulary = VOCAB) -> DataFrame:
    """Sections of line without a row in ``decode_graph_segments``, and why.

    no_start, no_end: no geometry text is reached from that end. no_gauge: no track
    has a gauging profile. undecodable: all is there, but an end or every code can't
    be decoded. Stations are reduced to one flag each before sections look them up.
    """
    point = parse_point_wkt(F.col("_wkt"))
    stations = (_endpoint_geometry(triples, v).groupBy("_canon")
                .agg(F.bool_or(point["x"].isNotNull() & point["y"].isNotNull()).alias("_ok")))

    def end(predicate: str, name: str) -> DataFrame:
        return (_slice(triples, predicate, "sol", "_canon").join(stations, "_canon")
                .groupBy("sol").agg(F.bool_or("_ok").alias(name)))

    gauges = (_slice(triples, v.track, "sol", "track").join(_slice(triples, v.gauging, "track", "gp"), "track")
              .groupBy("sol").agg(F.bool_or(_gp_code(F.col("gp")).isNotNull()).alias("_gauge")))
    found = (_instances(triples, v.section_class, "sol", v).join(end(v.op_start, "_start"), "sol", "left")
             .join(end(v.op_end, "_end"), "sol", "left").join(gauges, "sol", "left"))
    parts = {"no_start": F.col("_start"), "no_end": F.col("_end"), "no_gauge": F.col("_gauge")}
    lost = found.filter(~F.coalesce(F.col("_start") & F.col("_end") & F.col("_gauge"), F.lit(False)))
    complete = F.col("_start").isNotNull() & F.col("_end").isNotNull() & F.col("_gauge").isNotNull()
    return lost.select("sol", *[c.isNull().alias(name) for name, c in parts.items()], complete.alias("undecodable"))


# DuckDB SQL for the graph extracts, over the de-duplicated graph.
_GRAPH_CTES = r"""
WITH t AS (SELECT DISTINCT s, p, o, lang FROM kg_triples),
sol AS (SELECT DISTINCT s AS sol FROM t
        WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
          AND o = 'http://rail.example/def/SectionOfLine'),
ep AS (SELECT c.o AS canon, w.o AS wkt
       FROM t c
       JOIN t g ON g.s = c.s AND g.p = 'http://www.opengis.net/ont/geosparql#hasGeometry'
       JOIN t w ON w.s = g.o AND w.p = 'http://www.opengis.net/ont/geosparql#asWKT'
       WHERE c.p = 'http://rail.example/def/canonicalURI'),
st AS (SELECT x.s AS sol, ep.wkt AS startWKT FROM t x JOIN ep ON ep.canon = x.o
       WHERE x.p = 'http://rail.example/def/opStart'),
en AS (SELECT x.s AS sol, ep.wkt AS endWKT FROM t x JOIN ep ON ep.canon = x.o
       WHERE x.p = 'http://rail.example/def/opEnd'),
tr AS (SELECT s AS sol, o AS track FROM t WHERE p = 'http://rail.example/def/track')
"""

TRACK_SPEEDS_SQL = _GRAPH_CTES + r"""
SELECT st.startWKT, en.endWKT, TRY_CAST(sp.o AS INTEGER) AS speed
FROM sol JOIN st USING (sol) JOIN en USING (sol) JOIN tr USING (sol)
JOIN t sp ON sp.s = tr.track AND sp.p = 'http://rail.example/def/maximumPermittedSpeed'
"""

MAX_SPEED_SQL = r"""
WITH speeds AS (""" + TRACK_SPEEDS_SQL + r"""),
dec AS (
  SELECT CAST(regexp_extract(startWKT, '^\s*POINT\s*\(\s*(\S+)\s+(\S+)\s*\)\s*$', 2) AS DOUBLE) AS latitude_start,
         CAST(regexp_extract(startWKT, '^\s*POINT\s*\(\s*(\S+)\s+(\S+)\s*\)\s*$', 1) AS DOUBLE) AS longitude_start,
         CAST(regexp_extract(endWKT, '^\s*POINT\s*\(\s*(\S+)\s+(\S+)\s*\)\s*$', 2) AS DOUBLE) AS latitude_end,
         CAST(regexp_extract(endWKT, '^\s*POINT\s*\(\s*(\S+)\s+(\S+)\s*\)\s*$', 1) AS DOUBLE) AS longitude_end,
         speed
  FROM speeds
  WHERE regexp_full_match(startWKT, '\s*POINT\s*\(\s*\S+\s+\S+\s*\)\s*')
    AND regexp_full_match(endWKT, '\s*POINT\s*\(\s*\S+\s+\S+\s*\)\s*'))
SELECT latitude_start, longitude_start, latitude_end, longitude_end, max(speed) AS speed
FROM dec GROUP BY ALL
"""

PLATFORMS_SQL = r"""
WITH t AS (SELECT DISTINCT s, p, o, lang FROM kg_triples)
SELECT TRY_CAST(ln.o AS DOUBLE) AS length, h.o AS height, w.o AS WKT
FROM t op
JOIN t tr ON tr.s = op.s AND tr.p = 'http://rail.example/def/track'
JOIN t pe ON pe.s = tr.o AND pe.p = 'http://rail.example/def/platformEdge'
JOIN t ln ON ln.s = pe.o AND ln.p = 'http://rail.example/def/lengthOfPlatform'
JOIN t hn ON hn.s = pe.o AND hn.p = 'http://rail.example/def/platformHeight'
JOIN t h ON h.s = hn.o AND h.p = 'http://www.w3.org/2004/02/skos/core#notation'
JOIN t g ON g.s = op.s AND g.p = 'http://www.opengis.net/ont/geosparql#hasGeometry'
JOIN t w ON w.s = g.o AND w.p = 'http://www.opengis.net/ont/geosparql#asWKT'
WHERE op.p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
  AND op.o = 'http://rail.example/def/OperationalPoint'
"""
