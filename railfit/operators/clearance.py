"""UK clearance: OCR'd route tables, route crosswalk and track centre lines.

Regional clearance tables list, per line of route, whether each clearance
class (W6A ... W12) is cleared. A crosswalk maps lines of route to the line
codes (ELRs) used by the centre-line geometry. The job rolls the flags up per
ELR *before* touching geometry, reprojects the centre lines from the national
grid to WGS84 and cuts them into labelled segments.

Everything is row-parallel except three aggregations: per region (header
and widest row of the OCR pages), per line of route and per ELR. The flags
are pre-aggregated per line of route before the many-to-many crosswalk join,
so the join never sees more than one row per route.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railfit.functions.geometry import parse_linestring_wkt, step_pairs
from railfit.functions.projection import grid_to_wgs84_columns, grid_to_wgs84_line
from railfit.operators.joins import number_within_groups

# Clearance classes in table order, as output columns and as label names.
FLAG_COLUMNS = ("w6a", "w7", "w8", "w9", "w9plus", "w10", "w10a", "w12")
FLAG_LABELS = ("W6A", "W7", "W8", "W9", "W9PLUS", "W10", "W10A", "W12")
# Upper-cased header text -> clearance table column. W6 is an older name of W6A.
HEADER_COLUMNS = {
    "ROUTE": "route",
    "PAGE": "page",
    "LINE OF ROUTE": "line_of_route",
    "LINE OF ROUTE / SECTOR DESCRIPTION": "description",
    "W6A": "w6a", "W6": "w6a", "W7": "w7", "W8": "w8", "W9": "w9",
    "W9PLUS": "w9plus", "W10": "w10", "W10A": "w10a", "W12": "w12",
    "NOTES": "notes",
}
TABLE_COLUMNS = ("route", "page", "line_of_route", "description") + FLAG_COLUMNS + ("notes",)

# A tab and its field: a double-quoted field (may hold tabs, "" is a quote) that
# runs up to the next tab or the end, else any run of non-tabs. Possessive, so
# a long quoted note needs no deep backtracking.
_FIELD = r'\t("[^"]*+(?:""[^"]*+)*+"(?=\t|$)|[^\t]*+)'


def _unquote(f):
    inner = F.substring(f, F.lit(2), F.length(f) - 2)
    return F.when(f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
                  F.regexp_replace(inner, '""', '"')).otherwise(f)


def tsv_fields(line):
    """Fields of a tab-separated line; quoted fields lose their quotes."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit("\t"), line), F.lit(_FIELD), 1), _unquote)


def page_lines(pages: DataFrame, marker: str = "W7", exclude: str = "archive",
               root: str = "nesa_ocr/") -> DataFrame:
    """Assemble each region's table from its OCR pages, padding ragged rows.

    Pages under ``exclude`` or whose header lacks ``marker`` (any case) are
    skipped. Output: region, page_path, line_no, header, fields; ``header``
    is the upper-cased first line of the region's first kept page by path. All
    rows of a region are as wide as its widest row or its header.
    """
    region = F.regexp_extract("page_path", rf"{root}([^/]+)", 1)
    lines = F.split("page_text", "\n")
    kept = (pages.select("page_path", region.alias("region"), lines.alias("_lines"))
            .withColumn("_head", F.element_at("_lines", 1))
            .filter(~F.col("page_path").contains(exclude)
                    & F.upper("_head").contains(marker.upper())))
    headers = (kept.groupBy("region")
               .agg(F.min_by("_head", "page_path").alias("_head"))
               .select("region", tsv_fields(F.upper("_head")).alias("header")))
    body = (kept.select("region", "page_path", F.posexplode("_lines").alias("_pos", "_line"))
            .filter((F.col("_pos") >= 1) & (F.col("_line") != ""))
            .select("region", "page_path", F.col("_pos").cast("int").alias("line_no"),
                    tsv_fields(F.col("_line")).alias("fields")))
    widths = body.groupBy("region").agg(F.max(F.size("fields")).alias("_width"))
    # One row per region; AQE broadcasts it from its runtime size.
    shape = headers.join(widths, "region", "inner")
    padded = body.join(shape, "region", "inner").withColumn(
        "fields", F.concat("fields", F.array_repeat(F.lit(None).cast("string"),
                                                    F.greatest("_width", F.size("header")) - F.size("fields"))))
    return padded.select("region", "page_path", "line_no", "header", "fields")


def clearance_table(lines: DataFrame) -> DataFrame:
    """Align each row's fields to named columns by the region's header."""
    cols = {}
    for target in TABLE_COLUMNS:
        names = [h for h, c in HEADER_COLUMNS.items() if c == target]
        pos = F.lit(0)
        for name in reversed(names):
            p = F.array_position("header", name)
            pos = F.when(p > 0, p).otherwise(pos)
        cols[target] = F.when(pos > 0, F.try_element_at("fields", pos.cast("int")))
    return lines.select("region", "page_path", "line_no",
                        *[cols[c].alias(c) for c in TABLE_COLUMNS])


def build_crosswalk(crosswalk: DataFrame) -> DataFrame:
    """Distinct (line_of_route, elr) pairs from sheet rows and supplement lists."""
    sheets = crosswalk.filter(F.col("elr").isNotNull()).select("line_of_route", "elr")
    supplement = (crosswalk.filter(F.col("elr_list").isNotNull())
                  .select("line_of_route", F.explode(F.split("elr_list", ", ")).alias("elr")))
    return sheets.unionByName(supplement).distinct()


def clearance_rollup(table: DataFrame, crosswalk: DataFrame,
                     accept: Sequence[str] = ("Y",)) -> DataFrame:
    """Per ELR, whether each class is cleared (an accepted cell) on any route."""
    accepted = list(accept)
    per_route = table.groupBy("line_of_route").agg(*[
        F.coalesce(F.bool_or(F.col(c).isin(accepted)), F.lit(False)).alias(c)
        for c in FLAG_COLUMNS])
    joined = per_route.join(crosswalk, "line_of_route", "inner")
    return joined.groupBy("elr").agg(*[
        F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in FLAG_COLUMNS])


def clearance_doubts(table: DataFrame, crosswalk: DataFrame, links: DataFrame,
                     accept: Sequence[str] = ("Y",)) -> DataFrame:
    """ELRs and classes that ``clearance_rollup`` clears although some cell says 'N'.

    ``cleared``, ``refused`` and ``other`` count the cells of the ELR's rows,
    ``refused_pages`` are those to check, and ``length_m`` is the length of the ELR's
    different centre lines in grid metres. Cells are counted per route before routes
    meet their ELRs.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(n).alias("gauge_label"), F.col(c).alias("cell"))
                                for c, n in zip(FLAG_COLUMNS, FLAG_LABELS)])).alias("c")
    accepted = F.coalesce(F.col("cell").isin(list(accept)), F.lit(False))
    refused = F.coalesce(F.col("cell") == "N", F.lit(False))
    per_route = (table.select("line_of_route", "page_path", cells)
                 .select("line_of_route", "page_path", "c.gauge_label", "c.cell")
                 .groupBy("line_of_route", "gauge_label").agg(
                     F.count_if(accepted).alias("cleared"), F.count_if(refused).alias("refused"),
                     F.count_if(~accepted & ~refused).alias("other"),
                     F.collect_set(F.when(refused, F.col("page_path"))).alias("pages")))
    doubts = (per_route.join(crosswalk, "line_of_route").groupBy("elr", "gauge_label").agg(
        *[F.sum(c).alias(c) for c in ("cleared", "refused", "other")],
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("pages")))).alias("refused_pages"))
        .filter("cleared > 0 and refused > 0"))
    steps = F.transform(step_pairs(parse_linestring_wkt(F.col("link_wkt"))),
                        lambda s: F.hypot(s["b"]["x"] - s["a"]["x"], s["b"]["y"] - s["a"]["y"]))
    lengths = (links.select("elr", "link_wkt").distinct()
               .withColumn("length_m", F.aggregate(steps, F.lit(0.0), lambda total, step: total + step))
               .groupBy("elr").agg(F.sum("length_m").alias("length_m")))
    return doubts.join(lengths, "elr", "left").fillna(0.0, ["length_m"])


def flag_labels():
    """Names of the true flags, in class order (no shuffle, no unpivot)."""
    return F.array_compact(F.array(*[F.when(F.col(c), F.lit(n))
                                     for c, n in zip(FLAG_COLUMNS, FLAG_LABELS)]))


def flags_to_labels(rollup: DataFrame) -> DataFrame:
    """Per ELR, the list of cleared class names."""
    return rollup.select("elr", flag_labels().alias("labels"))


def largest_class(rollup: DataFrame, areas: DataFrame) -> DataFrame:
    """The rollup with only the cleared class of the greatest profile area per ELR (ties: smaller label).

    ELRs that clear no class with an area drop.
    """
    area = areas.filter(F.col("area").isNotNull()).select(F.col("gauge_name").alias("gauge_label"), "area")
    best = (rollup.select("elr", F.explode(flag_labels()).alias("gauge_label")).join(area, "gauge_label")
            .groupBy("elr").agg(F.min(F.struct(-F.col("area"), F.col("gauge_label")))["gauge_label"].alias("best")))
    return best.select("elr", *[(F.col("best") == n).alias(c) for c, n in zip(FLAG_COLUMNS, FLAG_LABELS)])


def identify_links(links: DataFrame) -> DataFrame:
    """Number the centre lines with geometry within each ELR, by WKT text."""
    present = links.filter(F.col("link_wkt").isNotNull()).select("elr", "link_wkt")
    return number_within_groups(present, ["elr"], ["link_wkt"], "link_no") \
        .select("elr", "link_no", "link_wkt")


def reproject_links(links: DataFrame) -> DataFrame:
    """Vertices from national grid metres to WGS84 (x = lon, y = lat), as ``line``."""
    line = grid_to_wgs84_line(parse_linestring_wkt(F.col("link_wkt")))
    return links.withColumn("line", line).drop("link_wkt")


def attach_links(links: DataFrame, rollup: DataFrame) -> DataFrame:
    """Give every centre line its ELR's flags; lines without a rollup row drop.

    Attach before reprojecting, so that only lines that stay are reprojected.
    """
    return links.join(rollup, "elr", "inner").select(*links.columns, *FLAG_COLUMNS)


def links_to_segments(attached: DataFrame, keys: Sequence[str] = ("elr", "link_no")) -> DataFrame:
    """One row per consecutive vertex pair and cleared class of each line.

    Lines come reprojected as ``line``, or as ``link_wkt`` in grid metres. The latter are
    reprojected vertex by vertex here, before a pair is repeated for each class.
    """
    on_grid = "link_wkt" in attached.columns
    line = parse_linestring_wkt(F.col("link_wkt")) if on_grid else F.col("line")
    labelled = attached.select(*keys, line.alias("line"), flag_labels().alias("_labels")).filter(F.size("_labels") > 0)
    pairs = labelled.select(*keys, "_labels", F.posexplode(step_pairs(F.col("line"))).alias("_i", "_p")).select(
        *keys, (F.col("_i") + 1).cast("int").alias("vertex"), "_labels",
        F.col("_p.a.y").alias("latitude_start"), F.col("_p.a.x").alias("longitude_start"),
        F.col("_p.b.y").alias("latitude_end"), F.col("_p.b.x").alias("longitude_end"))
    if on_grid:
        pairs = grid_to_wgs84_columns(pairs, [("longitude_start", "latitude_start"), ("longitude_end", "latitude_end")])
    return pairs.select(*keys, "vertex", F.explode("_labels").alias("gauge_label"),
                        "latitude_start", "longitude_start", "latitude_end", "longitude_end")


# DuckDB SQL stating the result of ``build_crosswalk``.
CROSSWALK_PAIRS_SQL = """
SELECT DISTINCT line_of_route, elr FROM (
    SELECT line_of_route, elr FROM route_crosswalk WHERE elr IS NOT NULL
    UNION ALL
    SELECT line_of_route, unnest(string_split(elr_list, ', ')) AS elr
    FROM route_crosswalk WHERE elr_list IS NOT NULL)
"""

# DuckDB SQL stating the result of ``identify_links``.
NUMBERED_LINKS_SQL = """
SELECT elr,
       CAST(row_number() OVER (PARTITION BY elr ORDER BY link_wkt) AS INTEGER) AS link_no,
       link_wkt
FROM track_links WHERE link_wkt IS NOT NULL
"""
