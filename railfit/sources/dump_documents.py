"""Register dumps held as XML documents in a table, one document a row.

Records are taken with an event parser inside the task that holds the document,
so no element tree is built. Elements match by local name. A document counts only
as a whole: one that isn't well-formed gives no records, just a ``malformed`` row.
"""

from __future__ import annotations

from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from railfit.sources.register_xml import RECORD, RecordEvents, points_among, sections_among


def parse_dump(xml: str) -> list[dict]:
    """All point and section records of one document, each with its ``kind``.

    Raises ``expat.ExpatError`` if the document isn't well-formed.
    """
    parser = expat.ParserCreate()
    events = RecordEvents(parser)
    parser.Parse(xml, True)
    return events.records


def dump_records(dumps: DataFrame, name: str = "dump_path", xml: str = "dump_xml") -> DataFrame:
    """One row per record of every document; ``source_file`` is the document's name.

    ``kind`` is ``point``, ``section`` or ``malformed`` (one row for such a document,
    and for a null one). Store the result before reading points and sections from it.
    """
    spark = dumps.sparkSession
    schema = spark.createDataFrame([], RECORD).schema
    arrow = to_arrow_schema(schema)

    def parse(batches):
        for batch in batches:
            for source, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                try:
                    records = parse_dump(text.as_py() or "")
                except expat.ExpatError:
                    records = [{"kind": "malformed"}]
                yield pa.RecordBatch.from_pylist([r | {"source_file": source} for r in records], arrow)

    return dumps.select(name, xml).mapInArrow(parse, schema)


def document_points(records: DataFrame) -> DataFrame:
    """The points among ``records``, shaped like ``op_points``; their publication time is null."""
    return points_among(_undated(records))


def document_sections(records: DataFrame) -> DataFrame:
    """The sections among ``records``, shaped like ``line_sections``; their publication time is null."""
    return sections_among(_undated(records))


def _undated(records: DataFrame) -> DataFrame:
    return records.withColumn("published_at", F.lit(None).cast("timestamp"))
