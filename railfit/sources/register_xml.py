"""Register dumps in XML: operational points and sections of line.

A register dump is an XML file that holds ``OperationalPoint`` and
``SectionOfLine`` records. Values sit in attributes:

* a point has ``UniqueOPID Value=...`` and ``OPGeographicLocation
  Latitude=... Longitude=...``;
* a section has ``SOLOPStart Value=...``, ``SOLOPEnd Value=...`` and repeated
  ``SOLTrack`` children, each with ``SOLTrackIdentification Value=...`` and
  repeated ``SOLTrackParameter ID=... Value=... OptionalValue=...``.

The readers return the same raw rows as the ``op_points`` and
``line_sections`` tables (text kept exactly as written, absent attributes as
NULL), so ``railfit.operators.register`` applies unchanged. Element names
match by local name; namespace prefixes are ignored.

``source_file`` is the dump's path relative to the folder read (endpoints
resolve within one dump); ``recursive`` also reads dumps in sub-folders.
When dumps are stored in Hive-style ``source_file=<name>/`` folders, as Spark
writes them when partitioning by dump, the folder value is the name instead.
``published_at`` is the file's modification time.

Scale: dumps run to gigabytes each and mix record kinds. A Spark data source deals
a file over tasks in byte ranges. A task looks for the first record that starts in
its range and parses from there as a stream, so it never holds more than one record
and a few hundred kilobytes of text, whatever the size of the file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from fnmatch import fnmatch
from urllib.parse import unquote
from xml.parsers import expat

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

from railfit.sources.tables import SCHEMAS

POINT_TAG = "OperationalPoint"
SECTION_TAG = "SectionOfLine"
RANGE_BYTES = 64 << 20
_CHUNK = 1 << 18
_ROWS = 1000
# A comment's start or end, or the start of a record.
_MARK = re.compile(rf"<!--|-->|<(?:[\w.-]+:)?(?:{POINT_TAG}|{SECTION_TAG})(?=[\s/>])".encode())
_MARK_BYTES = 256  # a mark with its prefix is shorter

_POINT, _SECTION = SCHEMAS["op_points"], SCHEMAS["line_sections"]
RECORD = ("kind string, source_file string, op_id string, latitude string, longitude string, op_start string, "
          f"op_end string, tracks {_SECTION['tracks'].dataType.simpleString()}")


class RecordEvents:
    """Collects points and sections from the events of an XML parser.

    Elements match by local name. A record is in ``records`` once it has ended.
    """

    def __init__(self, parser, started=lambda depth: None):
        self.records, self.path, self.record, self.started = [], [], None, started
        parser.StartElementHandler, parser.EndElementHandler = self.start, self.end

    def start(self, name: str, attributes: dict[str, str]) -> None:
        self.started(len(self.path))
        name = name.rpartition(":")[2]
        parent, value = self.path[-1] if self.path else None, attributes.get("Value")
        self.path.append(name)
        if name == POINT_TAG:
            self.record = {"kind": "point"}
        elif name == SECTION_TAG:
            self.record = {"kind": "section", "tracks": []}
        elif (parent, name) == (POINT_TAG, "UniqueOPID"):
            self.record["op_id"] = value
        elif (parent, name) == (POINT_TAG, "OPGeographicLocation"):
            self.record.update(latitude=attributes.get("Latitude"), longitude=attributes.get("Longitude"))
        elif (parent, name) == (SECTION_TAG, "SOLOPStart"):
            self.record["op_start"] = value
        elif (parent, name) == (SECTION_TAG, "SOLOPEnd"):
            self.record["op_end"] = value
        elif (parent, name) == (SECTION_TAG, "SOLTrack"):
            self.record["tracks"].append({"track_id": None, "params": []})
        elif self.path[-3:-1] == [SECTION_TAG, "SOLTrack"]:
            track = self.record["tracks"][-1]
            if name == "SOLTrackIdentification":
                track["track_id"] = value
            elif name == "SOLTrackParameter":
                track["params"].append({"param_id": attributes.get("ID"), "value": value,
                                        "optional_value": attributes.get("OptionalValue")})

    def end(self, name: str) -> None:
        if self.path.pop() in (POINT_TAG, SECTION_TAG):
            self.records.append(self.record)


class _PastRange(Exception):
    """The parser has met an element that starts after the range."""


def _next_record(file, at: int, end: int, unsure: bool) -> int | None:
    """Where the first record outside comments starts in ``[at, end)``.

    With ``unsure``, ``at`` itself may lie inside a comment: then the first
    comment mark in the range is an end, and records before it don't count.
    """
    first, inside = None, False
    while at < end:
        file.seek(at)
        data = file.read(min(_CHUNK, end - at) + _MARK_BYTES)
        for mark in _MARK.finditer(data):
            start = at + mark.start()
            if start >= min(end, at + _CHUNK):
                break
            if mark[0] == b"<!--":
                if first is not None:
                    return first
                inside, unsure = True, False
            elif mark[0] == b"-->":
                if unsure:
                    first, unsure = None, False
                inside = False
            elif not inside and first is None:
                first = start
            if first is not None and not unsure:
                return first
        at += _CHUNK
    return first


def range_records(file, start: int, end: int) -> Iterator[dict]:
    """The records that start in bytes ``[start, end)`` of an open XML file.

    A record that isn't well-formed, or breaks off, is left out. A comment must
    not be longer than a range.
    """
    at = _next_record(file, start, end, unsure=start > 0)
    while at is not None:
        parser, base = expat.ParserCreate(), at - 3

        def started(depth):
            if depth == 1 and base + parser.CurrentByteIndex >= end:
                raise _PastRange

        events = RecordEvents(parser, started)
        parser.Parse(b"<r>", False)
        file.seek(at)
        try:
            while data := file.read(_CHUNK):
                parser.Parse(data, False)
                yield from events.records
                events.records.clear()
            return
        except _PastRange:
            yield from events.records
            return
        except expat.ExpatError:  # the end of an element around the records, or a broken record
            yield from events.records
            at = _next_record(file, max(at + 1, base + parser.ErrorByteIndex), end, unsure=False)


@dataclass
class _Range(InputPartition):
    path: str
    name: str
    modified: datetime
    start: int
    end: int


class RegisterXml(DataSource):
    """``spark.read.format("register_xml")``: points and sections of register dumps.

    Options: ``path``, a folder or file that pyarrow can open; ``glob`` for file
    names; ``recursive``; ``rangeBytes``, how much of a file a task reads.
    """

    @classmethod
    def name(cls) -> str:
        return "register_xml"

    def schema(self) -> str:
        return f"{RECORD}, published_at timestamp"

    def reader(self, schema) -> DataSourceReader:
        return _RangeReader(schema, dict(self.options))


class _RangeReader(DataSourceReader):
    def __init__(self, schema, options: dict[str, str]):
        self.schema, self.options = schema, options

    def _open(self) -> tuple[pafs.FileSystem, str]:
        path = self.options["path"]
        return pafs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path) if ":/" in path else path)

    def partitions(self) -> list[_Range]:
        files, root = self._open()
        size = int(self.options.get("rangebytes", RANGE_BYTES))
        found = files.get_file_info(root)
        if found.type == pafs.FileType.Directory:
            found = files.get_file_info(pafs.FileSelector(root, recursive=True))
        elif found.type == pafs.FileType.File:
            found, root = [found], root.rpartition("/")[0]
        else:
            raise FileNotFoundError(self.options["path"])
        out = []
        for info in found:
            *folders, base = name = info.path[len(root):].strip("/").split("/")
            if (info.type != pafs.FileType.File or not fnmatch(base, self.options.get("glob", "*.xml"))
                    or any(part[0] in "._" for part in name)
                    or self.options.get("recursive") != "true" and any("=" not in f for f in folders)):
                continue
            given = [f.partition("=")[2] for f in folders if f.startswith("source_file=")]
            label = unquote(given[0]) if given else "/".join(name)
            modified = datetime.fromtimestamp(info.mtime_ns / 1e9, UTC)
            out += [_Range(info.path, label, modified, at, min(at + size, info.size)) for at in range(0, info.size, size)]
        return out

    def read(self, partition: _Range) -> Iterator[pa.RecordBatch]:
        schema, held = to_arrow_schema(self.schema), []
        own = {"source_file": partition.name, "published_at": partition.modified}
        with self._open()[0].open_input_file(partition.path) as file:
            for record in range_records(file, partition.start, partition.end):
                held.append(record | own)
                if len(held) == _ROWS:
                    yield pa.RecordBatch.from_pylist(held, schema)
                    held = []
        if held:
            yield pa.RecordBatch.from_pylist(held, schema)


def read_dump_records(spark: SparkSession, path: str, glob: str = "*.xml", recursive: bool = False,
                      range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Points and sections of every dump under ``path``, one row each, told apart by ``kind``."""
    spark.dataSource.register(RegisterXml)
    return spark.read.format("register_xml").options(
        glob=glob, recursive=str(recursive).lower(), rangeBytes=range_bytes).load(path)


def points_among(records: DataFrame) -> DataFrame:
    """The points among records, shaped like ``op_points``."""
    return records.filter("kind = 'point'").select(*_POINT.names)


def sections_among(records: DataFrame) -> DataFrame:
    """The sections among records, shaped like ``line_sections``; one without tracks has an empty list."""
    return records.filter("kind = 'section'").select(*_SECTION.names)


def read_point_dumps(spark: SparkSession, path: str, **options) -> DataFrame:
    """Operational points of every dump under ``path``; options as for ``read_dump_records``."""
    return points_among(read_dump_records(spark, path, **options))


def read_section_dumps(spark: SparkSession, path: str, **options) -> DataFrame:
    """Sections of line of every dump under ``path``; options as for ``read_dump_records``."""
    return sections_among(read_dump_records(spark, path, **options))
