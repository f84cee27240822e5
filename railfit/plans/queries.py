"""One callable per named query: ``(spark, tables_dir) -> DataFrame``.

Each function reads the input tables it needs from ``tables_dir`` (one
Parquet table per name) and composes operators. These are the entry points a
scheduler or notebook calls; the operators underneath take DataFrames and can
be composed differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railfit.operators import clearance as clr
from railfit.operators import graph as gr
from railfit.operators import profiles as prof
from railfit.operators import register as reg
from railfit.operators import trails as trl
from railfit.sources.tables import read_table

# Profile the passability queries ask about unless told otherwise.
DEFAULT_TRAIN = "GC"


# ---------------------------------------------------------------- profiles

def profile_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed outlines of both catalogues with validity and rejection reason."""
    return prof.profile_rings(read_table(spark, tables_dir, "gauge_shapes"))


def _profiles(spark: SparkSession, tables_dir: str, catalogue: str = "upper") -> DataFrame:
    return prof.valid_profiles(read_table(spark, tables_dir, "gauge_shapes"), catalogue)


def _catalogue(spark: SparkSession, tables_dir: str) -> prof.Catalogue:
    return prof.build_catalogue(read_table(spark, tables_dir, "gauge_shapes"))


def profile_fits(spark: SparkSession, tables_dir: str, catalogue: str = "upper") -> DataFrame:
    """Ordered (train, track) profile pairs where the train fits the track."""
    return prof.profile_fits(_profiles(spark, tables_dir, catalogue))


def profile_areas(spark: SparkSession, tables_dir: str, catalogue: str = "upper") -> DataFrame:
    """Half-profile area in mm2 of each valid profile, largest first."""
    return prof.profile_areas(_profiles(spark, tables_dir, catalogue))


def tracks_for_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per train profile, the sorted list of track profiles it fits."""
    return prof.tracks_for_train(profile_fits(spark, tables_dir))


def trains_for_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track profile, the sorted list of train profiles it takes."""
    return prof.trains_for_track(profile_fits(spark, tables_dir))


def universality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many catalogue profiles each international candidate fits."""
    return _catalogue(spark, tables_dir).universality


def best_train_per_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track profile, the biggest international train that fits it."""
    return _catalogue(spark, tables_dir).best_per_track


# ---------------------------------------------------------------- register

def parse_op_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register points with signed decimal coordinates."""
    return reg.parse_points(read_table(spark, tables_dir, "op_points"))


def parse_line_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sections of line with the pooled gauge codes and names of their tracks."""
    return reg.parse_sections(read_table(spark, tables_dir, "line_sections"))


def locate_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sections with start and end coordinates from points of the same dump."""
    return reg.locate_sections(parse_line_sections(spark, tables_dir),
                               parse_op_points(spark, tables_dir))


def section_gauges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per gauge code of each located section."""
    return reg.section_gauges(locate_sections(spark, tables_dir))


def _label_segments(spark: SparkSession, tables_dir: str, cat: prof.Catalogue) -> DataFrame:
    return reg.label_segments(section_gauges(spark, tables_dir),
                              read_table(spark, tables_dir, "gauge_codes"), cat.areas)


def label_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete located register segments with gauge label and profile area."""
    return _label_segments(spark, tables_dir, _catalogue(spark, tables_dir))


def segments_with_labels(spark: SparkSession, tables_dir: str,
                         labels=prof.INTERNATIONAL_GAUGES) -> DataFrame:
    """Register segments whose label is one of the given labels."""
    return reg.segments_with_labels(label_segments(spark, tables_dir), labels)


def best_train_per_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per located register segment, the biggest international train allowed."""
    cat = _catalogue(spark, tables_dir)
    return reg.best_train_per_segment(_label_segments(spark, tables_dir, cat), cat.best_per_track)


def labels_without_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register gauge labels that have no valid profile shape, with counts."""
    cat = _catalogue(spark, tables_dir)
    return reg.labels_without_shape(_label_segments(spark, tables_dir, cat), cat.profiles)


def passable_segments(spark: SparkSession, tables_dir: str,
                      train: str = DEFAULT_TRAIN) -> DataFrame:
    """Register segments marked passable or not for one train profile."""
    cat = _catalogue(spark, tables_dir)
    return prof.passable(_label_segments(spark, tables_dir, cat), cat.fits, train)


def register_latest_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current point table: the latest publication of each point (one merge)."""
    return reg.latest_points(parse_op_points(spark, tables_dir))


def register_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump, how many sections of line are located, gauged, labelled and mapped."""
    return reg.register_coverage(parse_line_sections(spark, tables_dir), parse_op_points(spark, tables_dir),
                                 read_table(spark, tables_dir, "gauge_codes"),
                                 _catalogue(spark, tables_dir).best_per_track)


# ------------------------------------------------------------------- graph

def _triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kg_triples")


def extract_gauges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Section, endpoint geometries, track, gauging profile and English label."""
    return gr.extract_gauges(_triples(spark, tables_dir))


def extract_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Endpoint geometries and permitted speed of every section track."""
    return gr.extract_speeds(_triples(spark, tables_dir))


def extract_platforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, height text and location of every platform edge."""
    return gr.extract_platforms(_triples(spark, tables_dir))


def decode_graph_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gauge extract with numeric coordinates and integer codes."""
    return gr.decode_graph_segments(_triples(spark, tables_dir))


def graph_missing_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sections of line that the graph's gauge extract loses, with the reason."""
    return gr.missing_sections(_triples(spark, tables_dir))


def label_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct gauge code and English label pairs of the graph."""
    return gr.graph_label_dictionary(_triples(spark, tables_dir))


def _lowest_with_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.segment_lowest_code(_triples(spark, tables_dir))


def segment_lowest_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest gauge code and label per section and coordinate quadruple."""
    return _lowest_with_section(spark, tables_dir).drop("sol")


def gauge_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reduced graph segments per lowest gauge code."""
    return gr.graph_gauge_frequency(_triples(spark, tables_dir))


def _classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gr.class_table(_catalogue(spark, tables_dir).best_per_track)


def best_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest international class per coordinate quadruple of the graph."""
    return gr.graph_best_class(_triples(spark, tables_dir), _classes(spark, tables_dir))


def max_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest permitted speed per coordinate quadruple of the graph."""
    return gr.graph_max_speed(_triples(spark, tables_dir))


def lowest_code_by_latitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest gauge code per section and latitude pair (longitudes merged)."""
    return gr.graph_lowest_code_by_latitude(_triples(spark, tables_dir))


def class_by_latitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest international class per latitude pair."""
    return gr.graph_class_by_latitude(_triples(spark, tables_dir), _classes(spark, tables_dir))


def segment_speed_and_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest speed next to the highest international class per quadruple."""
    return gr.graph_speed_and_class(_triples(spark, tables_dir), _classes(spark, tables_dir))


def platform_heights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per platform height value with the platform's location and length."""
    return gr.platform_heights(extract_platforms(spark, tables_dir))


# --------------------------------------------------------------- clearance

def clearance_page_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body rows of every kept OCR page, padded to the region's widest row."""
    return clr.page_lines(read_table(spark, tables_dir, "clearance_pages"))


def clearance_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All regions' clearance rows with columns aligned by header name."""
    return clr.clearance_table(clearance_page_lines(spark, tables_dir))


def build_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct line-of-route to ELR pairs."""
    return clr.build_crosswalk(read_table(spark, tables_dir, "route_crosswalk"))


def clearance_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ELR, whether each clearance class is cleared on any of its routes."""
    return clr.clearance_rollup(clearance_table(spark, tables_dir),
                                build_crosswalk(spark, tables_dir))


def flags_to_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ELR, the names of the cleared classes."""
    return clr.flags_to_labels(clearance_rollup(spark, tables_dir))


def identify_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centre lines with geometry numbered within their ELR."""
    return clr.identify_links(read_table(spark, tables_dir, "track_links"))


def reproject_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centre-line vertices in WGS84 degrees."""
    return clr.reproject_links(identify_links(spark, tables_dir))


def attach_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centre lines with their ELR's clearance flags."""
    flagged = clr.attach_links(identify_links(spark, tables_dir), clearance_rollup(spark, tables_dir))
    return clr.reproject_links(flagged).select("elr", "link_no", "line", *clr.FLAG_COLUMNS)


def links_to_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged centre lines cut into labelled vertex pairs."""
    return clr.links_to_segments(attach_links(spark, tables_dir))


# ----------------------------------------------------------------- network


# ------------------------------------------------------------------ trails

__all__ = [name for name, value in list(globals().items())
           if callable(value) and not name.startswith("_")
           and getattr(value, "__module__", None) == __name__]

