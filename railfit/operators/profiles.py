"""Loading-gauge profiles: parsing, containment, areas and rankings.

A profile is the right half of a train's (or a track's) permitted
cross-section, in millimetres: x is the distance from the centre line, y the
height above the rail. Every valid profile is bounded by the line x = 0 and
one chain of edges from the bottom-right corner to the top whose height never
decreases, so it is a width w(y) as a function of height.

A train profile T fits a track profile K when K's polygon covers T's:
T's height range lies inside K's and w_T(y) <= w_K(y) at every height. Both
widths are linear between break points, so it suffices to compare them at
both ends of every height interval where a non-horizontal edge of T overlaps
a non-horizontal edge of K (by more than a point). Comparisons are
cross-multiplied, which is exact in doubles for half-millimetre coordinates.

Edge pairs are found with a range join: each edge is exploded into the fixed
height bands it touches and edges are equi-joined on the band, so the work
grows with the number of overlapping edge pairs, not with a cross product of
all edges.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railfit.functions.geometry import LINE_TYPE, parse_polygon_wkt, ring_area
from railfit.session import checkpoint_root

# The standard international train gauges, from the smallest to the largest
# class; the candidates for "biggest international train".
INTERNATIONAL_GAUGES = ("G1", "GA", "GB", "G2", "GB1", "GB2", "GC")
# Height of one band of the edge range join, in millimetres.
DEFAULT_BAND_MM = 500.0


@F.udf(LINE_TYPE)
def _chain(ring):
    """The edges of a closed ring off x = 0, as one chain that starts lower than it ends.

    None unless those edges stand together, with both ends on x = 0 at different
    heights. Where the ring starts and which way it turns makes no difference.
    """
    points = [p for before, p in zip(ring or [], (ring or [])[1:]) if p != before]
    off = [a.x != 0 or b.x != 0 for a, b in zip(points, points[1:] + points[:1])]
    starts = [i for i in range(len(off)) if off[i] and not off[i - 1]]
    if len(starts) != 1 or any(p.x < 0 for p in points):
        return None
    turned = points[starts[0]:] + points[:starts[0]]
    chain = turned[:sum(off) + 1]
    if chain[0].y == chain[-1].y:
        return None
    return chain if chain[0].y < chain[-1].y else chain[::-1]


def _outlines(shapes: DataFrame) -> DataFrame:
    """gauge_name, catalogue, ring, chain and reason of each outline; the catalogue is small."""
    rises = F.forall(F.sequence(F.lit(1), F.size("chain") - 1),
                     lambda i: F.get("chain", i - 1)["y"] <= F.get("chain", i)["y"])
    return (shapes.select("gauge_name", "catalogue", parse_polygon_wkt(F.col("wkt")).alias("ring"))
            .withColumn("chain", _chain("ring"))
            .withColumn("reason", F.when(F.col("ring").isNull(), "parse")
                        .when(F.element_at("ring", 1) != F.element_at("ring", -1), "open")
                        .when(F.col("chain").isNull(), "shape")
                        .when(~rises, "descends")))


def profile_rings(shapes: DataFrame) -> DataFrame:
    """Parse ``wkt`` outlines into rings and flag the ones fit for analysis.

    Output: gauge_name, catalogue, ring, valid, reason. ``ring`` has the vertices
    in text order. ``reason`` is 'parse' (text is not a one-ring polygon of number
    pairs), 'open' (last vertex differs from the first), 'shape' (a vertex has
    x < 0, or the edges off x = 0 are not one chain with both ends on x = 0 at
    different heights) or 'descends' (that chain loses height somewhere), else
    NULL. Invalid rows stay, flagged.
    """
    return _outlines(shapes).select("gauge_name", "catalogue", "ring", F.col("reason").isNull().alias("valid"), "reason")


def valid_profiles(shapes: DataFrame, catalogue: str = "upper") -> DataFrame:
    """Valid outlines of one catalogue: gauge_name, ring, chain.

    ``ring`` keeps the order of the text. ``chain`` is the outline off x = 0, from
    the bottom up, wherever the ring starts and whichever way it turns.
    """
    return (_outlines(shapes.filter(F.col("catalogue") == catalogue)).filter("reason is null")
            .select("gauge_name", "ring", "chain"))


def profile_areas(profiles: DataFrame) -> DataFrame:
    """Half-profile area in mm2 per profile, largest first."""
    return (profiles.select("gauge_name", ring_area(F.col("ring")).alias("area"))
            .orderBy(F.desc("area"), "gauge_name"))


def chain_edges(profiles: DataFrame) -> DataFrame:
    """Non-horizontal chain edges (x1, y1) -> (x2, y2) with y2 > y1."""
    n = F.size("chain")
    pairs = F.arrays_zip(F.slice("chain", 1, n - 1).alias("a"), F.slice("chain", 2, n - 1).alias("b"))
    return (profiles.select("gauge_name", F.explode(pairs).alias("e"))
            .select("gauge_name",
                    F.col("e.a.x").alias("x1"), F.col("e.a.y").alias("y1"),
                    F.col("e.b.x").alias("x2"), F.col("e.b.y").alias("y2"))
            .filter(F.col("y2") > F.col("y1")))


def profile_extent(profiles: DataFrame) -> DataFrame:
    """Height range and widest point of each profile."""
    return profiles.select(
        "gauge_name",
        F.array_min(F.transform("ring", lambda p: p["y"])).alias("ymin"),
        F.array_max(F.transform("ring", lambda p: p["y"])).alias("ymax"),
        F.array_max(F.transform("ring", lambda p: p["x"])).alias("xmax"))


def profile_fits(trains: DataFrame, tracks: DataFrame | None = None,
                 band_mm: float = DEFAULT_BAND_MM) -> DataFrame:
    """All (our_train, the_track) pairs where the track's profile covers the train's.

    ``trains`` and ``tracks`` come from ``valid_profiles``; by default a
    catalogue is compared with itself. Touching counts, so a profile fits
    itself.
    """
    tracks = trains if tracks is None else tracks

    def banded(profiles: DataFrame, p: str) -> DataFrame:
        e = chain_edges(profiles)
        band = F.explode(F.sequence(F.floor(F.col("y1") / band_mm).cast("long"),
                                    F.floor(F.col("y2") / band_mm).cast("long")))
        return e.select(*[F.col(c).alias(f"{p}{c}") for c in e.columns],
                        band.alias("band"))

    t = banded(trains, "t_")
    k = banded(tracks, "k_")
    # The train's height range must lie inside the track's (and, as a cheap
    # necessary condition, it is no wider).
    te = profile_extent(trains).select(*[F.col(c).alias(f"t_{c}") for c in
                                  ("gauge_name", "ymin", "ymax", "xmax")])
    ke = profile_extent(tracks).select(*[F.col(c).alias(f"k_{c}") for c in
                                  ("gauge_name", "ymin", "ymax", "xmax")])
    pairs = t.join(k, "band")
    lo = F.greatest("t_y1", "k_y1")
    hi = F.least("t_y2", "k_y2")
    pairs = pairs.withColumn("lo", lo).withColumn("hi", hi).filter(F.col("hi") > F.col("lo"))

    def train_side(y):
        return ((F.col("t_x1") * (F.col("t_y2") - F.col("t_y1"))
                 + (F.col("t_x2") - F.col("t_x1")) * (y - F.col("t_y1")))
                * (F.col("k_y2") - F.col("k_y1")))

    def track_side(y):
        return ((F.col("k_x1") * (F.col("k_y2") - F.col("k_y1"))
                 + (F.col("k_x2") - F.col("k_x1")) * (y - F.col("k_y1")))
                * (F.col("t_y2") - F.col("t_y1")))

    ok = ((train_side(F.col("lo")) <= track_side(F.col("lo")))
          & (train_side(F.col("hi")) <= track_side(F.col("hi"))))
    verdict = (pairs.groupBy("t_gauge_name", "k_gauge_name")
               .agg(F.bool_and(ok).alias("ok")))
    fits = verdict.filter("ok").join(te, "t_gauge_name", "inner").join(ke, "k_gauge_name", "inner")
    fits = (fits.filter((F.col("t_ymin") >= F.col("k_ymin")) & (F.col("t_ymax") <= F.col("k_ymax"))
                    & (F.col("t_xmax") <= F.col("k_xmax"))))
    return fits.select(F.col("t_gauge_name").alias("our_train"),
                       F.col("k_gauge_name").alias("the_track"))


def tracks_for_train(fits: DataFrame) -> DataFrame:
    """Per train, the sorted list of tracks it fits: our_train, possible_tracks."""
    return (fits.groupBy("our_train")
            .agg(F.sort_array(F.collect_set("the_track")).alias("possible_tracks"))
            .orderBy(F.desc(F.size("possible_tracks")), "our_train"))


def trains_for_track(fits: DataFrame) -> DataFrame:
    """Per track, the sorted list of trains it takes: our_tracks, possible_trains."""
    return (fits.groupBy("the_track")
            .agg(F.sort_array(F.collect_set("our_train")).alias("possible_trains"))
            .withColumnRenamed("the_track", "our_tracks")
            .orderBy(F.desc(F.size("possible_trains")), "our_tracks"))


def universality(fits: DataFrame,
                 candidates: Sequence[str] = INTERNATIONAL_GAUGES) -> DataFrame:
    """For each candidate train present, how many profiles it fits (lower = bigger)."""
    return (fits.filter(F.col("our_train").isin(list(candidates)))
            .groupBy("our_train").agg(F.count("the_track").alias("universality")))


def best_train_per_track(fits: DataFrame, univ: DataFrame) -> DataFrame:
    """Per track, the fitting candidate with the lowest universality.

    Ties go to the smaller name. A track that takes no candidate gets its
    smallest-named fitting train and a NULL universality.
    """
    ranked = fits.join(univ, "our_train", "left")
    best = F.min(F.struct(F.col("universality").isNull().alias("missing"),
                          F.col("universality"), F.col("our_train")))
    return (ranked.groupBy("the_track").agg(best.alias("b"))
            .select(F.col("b.our_train").alias("our_train"), "the_track",
                    F.col("b.universality").alias("universality")))


def passable(segments: DataFrame, fits: DataFrame, train: str,
             label_col: str = "gauge_label") -> DataFrame:
    """Per coordinate quadruple, whether ``train`` fits any track label on it."""
    tracks = (fits.filter(F.col("our_train") == train)
              .select(F.col("the_track").alias(label_col), F.lit(True).alias("_fits")))
    coords = ["latitude_start", "longitude_start", "latitude_end", "longitude_end"]
    marked = segments.select(*coords, label_col).join(tracks, label_col, "left")
    return (marked.groupBy(*coords)
            .agg(F.coalesce(F.bool_or(F.col("_fits")), F.lit(False)).alias("passable")))


@dataclass(frozen=True)
class Catalogue:
    """A profile catalogue and everything derived from its containment pairs."""

    profiles: DataFrame
    fits: DataFrame
    universality: DataFrame
    best_per_track: DataFrame
    areas: DataFrame


def build_catalogue(shapes: DataFrame, catalogue: str = "upper",
                    candidates: Sequence[str] = INTERNATIONAL_GAUGES,
                    materialize: bool = True) -> Catalogue:
    """Validate one catalogue and derive fits, rankings and areas once.

    With ``materialize`` the small derived tables are checkpointed to the
    session's shared checkpoint folder, so the containment join runs once
    however many queries reuse it, and size checks on them are cheap.
    """
    def keep(df: DataFrame) -> DataFrame:
        return df.checkpoint(eager=True) if materialize else df

    if materialize:
        checkpoint_root(shapes.sparkSession)
    profiles = keep(valid_profiles(shapes, catalogue))
    fits = keep(profile_fits(profiles))
    univ = keep(universality(fits, candidates))
    best = keep(best_train_per_track(fits, univ))
    areas = keep(profile_areas(profiles))
    return Catalogue(profiles, fits, univ, best, areas)
