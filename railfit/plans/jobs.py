"""Whole jobs: read the inputs, run the pipeline, write every output.

Each job takes ``(spark, tables_dir)`` plus an optional output folder (a
fresh folder under the shared output root by default) and returns the rows
of its main output, read back from what it wrote. Jobs with several stages
store each stage and, with ``resume=True``, reuse stages that a stopped run
already finished from the same tables and parameters.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date as _date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railfit.operators import clearance as clr
from railfit.operators import clashes
from railfit.operators import graph as gr
from railfit.operators import network as net
from railfit.operators import profiles as prof
from railfit.operators import register as reg
from railfit.operators import trails as trl
from railfit.plans import queries as q
from railfit.session import run_folder
from railfit.sinks import files as out
from railfit.sources.dump_documents import document_points, document_sections, dump_records
from railfit.sources.tables import read_table, table_path

# Topic (output folder) of each platform layer: (measure, resolution) -> topic.
PLATFORM_TOPICS = {("height", 5): "platform_heights", ("height", 9): "platform_heights_hires",
                   ("length", 3): "platform_lengths_lowres", ("length", 5): "platform_lengths",
                   ("length", 9): "platform_lengths_hires"}


def _folder(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return (out_dir or run_folder(spark, name)).rstrip("/")


def _made_from(spark: SparkSession, tables_dir: str, *tables: str) -> str:
    return out.fingerprint(spark, [table_path(tables_dir, name) for name in tables])


# ------------------------------------------- rows with a rejects file beside them

def _beside(rejects: dict[str, DataFrame], rows: DataFrame, folder: str) -> DataFrame:
    """``rows``, after each kind of rejects was written to ``<folder>/<kind>``."""
    for kind, rejected in rejects.items():
        rejected.write.mode("overwrite").parquet(f"{folder}/{kind}")
    return rows


def parse_op_points(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed register points; raw rows with malformed coordinates go to ``rejected_points``."""
    raw = read_table(spark, tables_dir, "op_points")
    return _beside({"rejected_points": reg.point_rejects(raw)}, reg.parse_points(raw),
                   _folder(spark, "parse_op_points", out_dir))


def profile_rings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parsed outlines of both catalogues; the invalid ones also go to ``rejected_outlines``."""
    rings = q.profile_rings(spark, tables_dir)
    return _beside({"rejected_outlines": rings.filter(~F.col("valid"))}, rings,
                   _folder(spark, "profile_rings", out_dir))


def decode_graph_segments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decoded graph segments; what can't be decoded goes to ``rejected_endpoints`` and ``rejected_codes``."""
    triples = read_table(spark, tables_dir, "kg_triples")
    return _beside({"rejected_endpoints": gr.endpoint_rejects(triples), "rejected_codes": gr.code_rejects(triples)},
                   gr.decode_graph_segments(triples), _folder(spark, "decode_graph_segments", out_dir))


def platform_heights(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Platform height values; platforms that can't be decoded go to ``rejected_platforms``."""
    platforms = q.extract_platforms(spark, tables_dir)
    return _beside({"rejected_platforms": gr.platform_rejects(platforms)}, gr.platform_heights(platforms),
                   _folder(spark, "platform_heights", out_dir))


# ---------------------------------------------------------------- profiles

def _polygon_features(profiles: DataFrame) -> DataFrame:
    coords = F.array(F.transform("ring", lambda p: F.array(p["x"], p["y"])))
    return profiles.select(out.feature_json({"gauge_name": F.col("gauge_name")},
                                            "Polygon", coords).alias("feature"))


def export_profiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    collection: bool = False) -> DataFrame:
    """Write valid outlines as GeoJSON polygons; return them read back."""
    folder = _folder(spark, "export_profiles", out_dir)
    cat = prof.valid_profiles(read_table(spark, tables_dir, "gauge_shapes"))
    out.write_features(_polygon_features(cat), f"{folder}/polygons", collection=collection)
    back = out.read_features(spark, f"{folder}/polygons", "gauge_name:string", "array<array<array<double>>>")
    return back.select(F.col("properties.gauge_name").alias("gauge_name"),
                       F.element_at("geometry.coordinates", 1).alias("coordinates"))


def fit_lists_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write tracks-per-train and trains-per-track CSVs; return the first as text."""
    folder = _folder(spark, "fit_lists", out_dir)
    cat = prof.build_catalogue(read_table(spark, tables_dir, "gauge_shapes"))
    out.write_csv(prof.tracks_for_train(cat.fits), f"{folder}/train_to_possible_tracks")
    out.write_csv(prof.trains_for_track(cat.fits), f"{folder}/track_to_possible_trains")
    return out.read_csv(spark, f"{folder}/train_to_possible_tracks",
                        "our_train string, possible_tracks string")


def profile_compatibility_job(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Outlines to fit lists, best train per track, areas and polygons."""
    folder = _folder(spark, "profile_compatibility", out_dir)
    shapes = read_table(spark, tables_dir, "gauge_shapes")
    rings = prof.profile_rings(shapes)
    rings.filter(~F.col("valid")).select("gauge_name", "catalogue", "reason") \
        .write.mode("overwrite").parquet(f"{folder}/rejected_outlines")
    cat = prof.build_catalogue(shapes)
    out.write_csv(prof.tracks_for_train(cat.fits), f"{folder}/train_to_possible_tracks")
    out.write_csv(prof.trains_for_track(cat.fits), f"{folder}/track_to_possible_trains")
    out.write_csv(cat.best_per_track, f"{folder}/track_to_biggest_international_train")
    out.write_csv(cat.areas, f"{folder}/gauge_areas")
    out.write_features(_polygon_features(cat.profiles), f"{folder}/polygons", collection=False)
    return out.read_csv(spark, f"{folder}/track_to_biggest_international_train",
                        "our_train string, the_track string, universality bigint")


def fit_clash_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  catalogue: str = "upper", names: Iterable[str] | None = None) -> DataFrame:
    """Where and by how much profiles exceed those they don't fit; writes the outlines for drawing."""
    folder = _folder(spark, "fit_clashes", out_dir)
    chosen = prof.valid_profiles(read_table(spark, tables_dir, "gauge_shapes"), catalogue)
    if names is not None:
        chosen = chosen.filter(F.col("gauge_name").isin(list(names)))
    out.write_features(_polygon_features(chosen), f"{folder}/polygons", collection=False)
    return out.materialize(clashes.profile_clashes(chosen, prof.profile_fits(chosen)), f"{folder}/clashes")


# ---------------------------------------------------------------- register

def register_map_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     resume: bool = True) -> DataFrame:
    """Dumps to the best international train per segment, with stored stages."""
    return _map_register(spark, read_table(spark, tables_dir, "op_points"),
                         read_table(spark, tables_dir, "line_sections"), tables_dir,
                         _folder(spark, "register_map", out_dir),
                         _made_from(spark, tables_dir, "op_points", "line_sections", "gauge_codes", "gauge_shapes"), resume)


def dump_map_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 resume: bool = True) -> DataFrame:
    """XML dump documents to the best international train per segment, with stored stages.

    Documents that aren't well-formed are listed in ``quarantine/documents``.
    """
    folder = _folder(spark, "dump_map", out_dir)
    dumps = _made_from(spark, tables_dir, "register_dumps")
    records = out.resumed(spark, f"{folder}/records",
                          lambda: dump_records(read_table(spark, tables_dir, "register_dumps")), dumps, resume)
    out.resumed(spark, f"{folder}/quarantine/documents",
                lambda: records.filter("kind = 'malformed'").select("source_file"), dumps, resume)
    return _map_register(spark, document_points(records), document_sections(records), tables_dir, folder,
                         _made_from(spark, tables_dir, "register_dumps", "gauge_codes", "gauge_shapes"), resume)


def _map_register(spark: SparkSession, raw_points: DataFrame, raw_sections: DataFrame, tables_dir: str,
                  folder: str, inputs: str, resume: bool) -> DataFrame:
    """Best train per segment of raw register rows; stages and rejects go to ``folder``."""
    catalogue = cache(lambda: prof.build_catalogue(read_table(spark, tables_dir, "gauge_shapes")))

    def label():
        reg.point_rejects(raw_points).write.mode("overwrite").parquet(f"{folder}/quarantine/points")
        reg.gauge_rejects(raw_sections).write.mode("overwrite").parquet(f"{folder}/quarantine/sections")
        located = reg.locate_sections(reg.parse_sections(raw_sections), reg.parse_points(raw_points))
        return reg.label_segments(reg.section_gauges(located), read_table(spark, tables_dir, "gauge_codes"),
                                  catalogue().areas)

    labelled = out.resumed(spark, f"{folder}/label_segments", label, inputs, resume)
    return out.resumed(spark, f"{folder}/best_train_per_segment",
                       lambda: reg.best_train_per_segment(labelled, catalogue().best_per_track), inputs, resume)


def register_upsert(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Merge the dump rows into a stored current point table; return the table."""
    return merge_points(spark, read_table(spark, tables_dir, "op_points"),
                        table or run_folder(spark, "current_points"))


def merge_points(spark: SparkSession, raw_batch: DataFrame, table: str) -> DataFrame:
    """Merge one batch of raw point rows into the current table at ``table``.

    The table is a series of snapshots ``<table>/v=<n>``; a merge writes the
    next one from the latest complete snapshot plus the batch, so a failed
    merge leaves the previous snapshot untouched and re-running a batch
    changes nothing.
    """
    version = 0
    while out.path_exists(spark, f"{table}/v={version + 1}/_SUCCESS"):
        version += 1
    batch = reg.parse_points(raw_batch)
    if version:
        batch = spark.read.parquet(f"{table}/v={version}").unionByName(batch)
    merged = reg.latest_points(batch)
    merged.write.mode("overwrite").parquet(f"{table}/v={version + 1}")
    return spark.read.parquet(f"{table}/v={version + 1}")


def stage_resume(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the labelled-segment stage, then run again reusing the stored copy."""
    folder = _folder(spark, "stage", out_dir)
    inputs = _made_from(spark, tables_dir, "op_points", "line_sections", "gauge_codes", "gauge_shapes")
    for _ in range(2):
        stage = out.resumed(spark, f"{folder}/label_segments", lambda: q.label_segments(spark, tables_dir), inputs)
    return stage


# ------------------------------------------------------------------- graph

def graph_gauge_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Graph to reduced segment gauges, label dictionary and class table."""
    folder = _folder(spark, "graph_gauges", out_dir)
    triples = read_table(spark, tables_dir, "kg_triples")
    gr.endpoint_rejects(triples).write.mode("overwrite").parquet(f"{folder}/quarantine/endpoints")
    gr.code_rejects(triples).write.mode("overwrite").parquet(f"{folder}/quarantine/codes")
    lowest = out.materialize(gr.segment_lowest_code(triples).drop("sol"),
                             f"{folder}/segment_lowest_code")
    out.write_csv(gr.graph_label_dictionary(triples), f"{folder}/gauge_labels", single_file=True)
    cat = prof.build_catalogue(read_table(spark, tables_dir, "gauge_shapes"))
    gr.graph_best_class(triples, gr.class_table(cat.best_per_track)) \
        .write.mode("overwrite").parquet(f"{folder}/best_class")
    return lowest


def class_table_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    classes: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """Each graph segment's class by a hand-made table, next to the one computed from profiles.

    ``classes`` holds (label, class) pairs. Labels in use that it lacks are written to
    ``labels_without_class`` with their number of segments.
    """
    folder = _folder(spark, "class_table", out_dir)
    triples = read_table(spark, tables_dir, "kg_triples")
    if classes is None:
        classes = [(label, name) for name, labels in gr.LABEL_CLASSES.items() for label in labels]
    given = gr.given_classes(spark, classes)
    out.write_csv(gr.labels_without_class(triples, given), f"{folder}/labels_without_class")
    cat = prof.build_catalogue(read_table(spark, tables_dir, "gauge_shapes"))
    both = gr.graph_compared_classes(triples, given, gr.class_table(cat.best_per_track))
    return out.materialize(both.select(*gr.COORDS, "given_class", "computed_class"), f"{folder}/classes")


def graph_speed_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Graph to the highest permitted speed per segment."""
    folder = _folder(spark, "graph_speeds", out_dir)
    triples = read_table(spark, tables_dir, "kg_triples")
    gr.endpoint_rejects(triples).write.mode("overwrite").parquet(f"{folder}/quarantine/endpoints")
    return out.materialize(gr.graph_max_speed(triples), f"{folder}/speeds")


def platform_layers_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        run_date: str | None = None) -> DataFrame:
    """Graph to five dated hex layers of platform height and length."""
    folder = _folder(spark, "platform_layers", out_dir)
    run_date = run_date or _date.today().isoformat()
    platforms = out.materialize(gr.extract_platforms(read_table(spark, tables_dir, "kg_triples")),
                                f"{folder}/extract")
    gr.platform_rejects(platforms).write.mode("overwrite").parquet(f"{folder}/quarantine")
    layers = out.materialize(net.platform_hex_layers(gr.platform_heights(platforms)),
                             f"{folder}/layers")
    for (measure, res), topic in PLATFORM_TOPICS.items():
        out.write_hex_layer(layers.filter((F.col("layer") == measure)
                                          & (F.col("resolution") == res)),
                            folder, topic, run_date)
    return layers


# --------------------------------------------------------------- clearance

def uk_clearance_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """OCR pages, crosswalk and centre lines to labelled WGS84 segments."""
    folder = _folder(spark, "uk_clearance", out_dir)
    lines = out.materialize(clr.page_lines(read_table(spark, tables_dir, "clearance_pages")),
                            f"{folder}/page_lines")
    write_regional_tables(lines, f"{folder}/regions")
    crosswalk = out.materialize(clr.build_crosswalk(read_table(spark, tables_dir,
                                                               "route_crosswalk")),
                                f"{folder}/crosswalk_stage")
    out.write_csv(crosswalk, f"{folder}/elr_to_line_of_route", single_file=True)
    rollup = clr.clearance_rollup(clr.clearance_table(lines), crosswalk)
    links = clr.attach_links(clr.identify_links(read_table(spark, tables_dir, "track_links")), rollup)
    segments = clr.links_to_segments(clr.reproject_links(links))
    return out.materialize(segments, f"{folder}/segments")


def crosswalk_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The distinct route-to-ELR pairs, written as headed CSV and read back."""
    folder = _folder(spark, "crosswalk", out_dir)
    path = out.write_csv(clr.build_crosswalk(read_table(spark, tables_dir, "route_crosswalk")),
                         f"{folder}/elr_to_line_of_route")
    return out.read_csv(spark, path, "line_of_route string, elr string")


def write_regional_tables(lines: DataFrame, path: str) -> str:
    """One headed CSV per region (folder ``region=<name>``), rows in page order."""
    header = lines.groupBy("region").agg(F.first("header").alias("fields")) \
        .select("region", F.lit("").alias("page_path"), F.lit(0).alias("line_no"), "fields")
    rows = header.unionByName(lines.select("region", "page_path", "line_no", "fields"))
    (rows.repartition("region").sortWithinPartitions("region", "page_path", "line_no")
     .select("region", out.csv_line(F.col("fields")).alias("value"))
     .write.mode("overwrite").partitionBy("region").text(path))
    return path


# ----------------------------------------------------------------- network

def hex_layer_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  topic: str = "gauges", run_date: str | None = None,
                  title: str | None = "Largest loading gauge relative to GC",
                  credit: str | None = "Infrastructure registers and clearance tables") -> DataFrame:
    """All segments to the per-cell gauge summary, written with a sidecar."""
    folder = _folder(spark, "hex_layer", out_dir)
    run_date = run_date or _date.today().isoformat()
    summary = q.hex_gauge_summary(spark, tables_dir)
    path = out.write_hex_layer(summary, folder, topic, run_date, title, credit)
    return out.read_csv(spark, path, "index string, value double, gauges string")


def hex_speed_layer(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    topic: str = "speeds", run_date: str | None = None, resolution: int = 5) -> DataFrame:
    """The highest permitted speed per hex cell, written as a dated map layer."""
    folder = _folder(spark, "hex_speed", out_dir)
    speeds = net.hex_speeds(gr.graph_start_speeds(read_table(spark, tables_dir, "kg_triples")), resolution)
    path = out.write_hex_layer(speeds, folder, topic, run_date or _date.today().isoformat())
    return out.read_csv(spark, path, "index string, value double").withColumnRenamed("index", "cell")


def train_reach_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    trains: Iterable[str] = prof.INTERNATIONAL_GAUGES) -> DataFrame:
    """The connected areas that each train can reach within clearance, written as a table."""
    return out.materialize(q.train_reach(spark, tables_dir, trains),
                           f"{_folder(spark, 'train_reach', out_dir)}/areas")


def network_gaps_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     max_gap: float = 500.0) -> DataFrame:
    """Where the map breaks off although an unconnected part lies within ``max_gap`` metres, written as a table."""
    return out.materialize(net.network_gaps(q.union_networks(spark, tables_dir), max_gap),
                           f"{_folder(spark, 'network_gaps', out_dir)}/gaps")


def clearance_doubt_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        accept: Iterable[str] = ("Y",)) -> DataFrame:
    """Lines that the map shows as cleared although table rows refuse them, with the pages to check."""
    doubts = clr.clearance_doubts(q.clearance_table(spark, tables_dir), q.build_crosswalk(spark, tables_dir),
                                  read_table(spark, tables_dir, "track_links"), tuple(accept))
    return out.materialize(doubts, f"{_folder(spark, 'clearance_doubts', out_dir)}/doubts")


def gauge_dictionary_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """A name for every gauge code from all sources; codes and names also go to ``gauge_codes`` as CSV."""
    folder = _folder(spark, "gauge_dictionary", out_dir)
    found = out.materialize(reg.gauge_dictionary(
        q.parse_line_sections(spark, tables_dir), read_table(spark, tables_dir, "gauge_codes"),
        q.label_dictionary(spark, tables_dir)), f"{folder}/dictionary")
    out.write_csv(found.select("gauge_number", "gauge_label"), f"{folder}/gauge_codes")
    return found


def _trail_features(simplified: DataFrame) -> DataFrame:
    coords = F.transform("line", lambda p: F.array(p["x"], p["y"]))
    return simplified.select(out.feature_json(
        {"gauge_label": F.col("gauge_label"), "value": F.col("value"), "weight": F.col("weight")},
        "LineString", coords).alias("feature"))


def _read_trail_features(spark: SparkSession, path: str) -> DataFrame:
    back = out.read_features(spark, path, "gauge_label:string,value:double,weight:double", "array<array<double>>")
    return back.select(F.col("properties.gauge_label").alias("gauge_label"),
                       F.col("properties.value").alias("value"),
                       F.col("properties.weight").alias("weight"),
                       F.col("geometry.coordinates").alias("coordinates"))


def export_trails(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  shards: int | None = None, tolerance: float = 0.001) -> DataFrame:
    """Write simplified trails as LineString feature collections; read them back."""
    folder = _folder(spark, "export_trails", out_dir)
    trails = out.materialize(q.stitch_trails(spark, tables_dir), f"{folder}/trails")
    simplified = trl.simplify_trails(trails, tolerance)
    out.write_features(_trail_features(simplified), f"{folder}/features", shards)
    return _read_trail_features(spark, f"{folder}/features")


def trail_map_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  shards: int | None = None, tolerance: float = 0.001, resume: bool = True) -> DataFrame:
    """All segments to largest profile per segment, stitched and simplified trails."""
    folder = _folder(spark, "trail_map", out_dir)
    inputs = _made_from(spark, tables_dir, "op_points", "line_sections", "gauge_codes", "gauge_shapes",
                        "clearance_pages", "route_crosswalk", "track_links")
    largest = out.resumed(spark, f"{folder}/largest_profile", lambda: q.largest_profile(spark, tables_dir), inputs, resume)
    trails = out.resumed(spark, f"{folder}/trails", lambda: trl.stitch_trails(largest), inputs, resume)
    simplified = trl.simplify_trails(trails, tolerance)
    out.write_features(_trail_features(simplified), f"{folder}/features", shards)
    return _read_trail_features(spark, f"{folder}/features")
