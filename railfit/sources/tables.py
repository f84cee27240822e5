"""Named input tables stored as Parquet, one file or folder per table.

``read_table(spark, folder, name)`` reads ``<folder>/<name>.parquet``. The
schemas below are the ones the operators rely on; reading with an explicit
schema keeps a wrong or drifting input from being silently re-typed, and lets
Spark prune columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PARAM = T.StructType([T.StructField("param_id", T.StringType()),
                       T.StructField("value", T.StringType()),
                       T.StructField("optional_value", T.StringType())])
_TRACK = T.StructType([T.StructField("track_id", T.StringType()),
                       T.StructField("params", T.ArrayType(_PARAM))])


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "gauge_shapes": _schema(("gauge_name", T.StringType()), ("catalogue", T.StringType()),
                            ("wkt", T.StringType())),
    "gauge_codes": _schema(("gauge_number", T.IntegerType()), ("gauge_label", T.StringType())),
    "op_points": _schema(("op_id", T.StringType()), ("source_file", T.StringType()),
                         ("latitude", T.StringType()), ("longitude", T.StringType()),
                         ("published_at", T.TimestampType())),
    "line_sections": _schema(("source_file", T.StringType()), ("op_start", T.StringType()),
                             ("op_end", T.StringType()), ("tracks", T.ArrayType(_TRACK)),
                             ("published_at", T.TimestampType())),
    "kg_triples": _schema(("s", T.StringType()), ("p", T.StringType()),
                          ("o", T.StringType()), ("lang", T.StringType())),
    "route_crosswalk": _schema(("line_of_route", T.StringType()), ("elr", T.StringType()),
                               ("elr_list", T.StringType()), ("sheet", T.StringType())),
    "track_links": _schema(("elr", T.StringType()), ("link_wkt", T.StringType())),
    "clearance_pages": _schema(("page_path", T.StringType()), ("page_text", T.StringType())),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table; known tables get their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
