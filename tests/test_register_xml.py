"""XML register dumps read into the raw point and section tables."""

import io
import os

import pytest

from railfit.operators import register as reg
from railfit.sources.register_xml import range_records, read_point_dumps, read_section_dumps

# Made-up dumps for the test; both record kinds share a file, as in real dumps.
DUMP_A = """<?xml version="1.0" encoding="UTF-8"?>
<RINFData>
  <OperationalPoints>
    <OperationalPoint>
      <OPName Value="North"/>
      <UniqueOPID Value="P1"/>
      <OPGeographicLocation Latitude="+45.500000" Longitude="-1.250000"/>
    </OperationalPoint>
    <OperationalPoint>
      <UniqueOPID Value="P2 "/>
      <OPGeographicLocation Longitude="2.5"/>
    </OperationalPoint>
    <OperationalPoint>
      <OPGeographicLocation Latitude="45,51" Longitude="3.0"/>
    </OperationalPoint>
  </OperationalPoints>
  <SectionsOfLine>
    <SectionOfLine>
      <SOLOPStart Value="P1"/>
      <SOLOPEnd Value="P2 "/>
      <SOLTrack>
        <SOLTrackIdentification Value="T1"/>
        <SOLTrackParameter ID="ILL_Gauging" Value="10" OptionalValue="GA"/>
        <SOLTrackParameter ID="IPP_MaxSpeed" Value="120"/>
      </SOLTrack>
      <SOLTrack>
        <SOLTrackIdentification Value="T2"/>
        <SOLTrackParameter ID="ILL_Gauging" Value="" OptionalValue="&quot;GB&quot; &amp; more"/>
        <SOLTrackParameter ID="ILL_Gauging" Value="40"/>
      </SOLTrack>
    </SectionOfLine>
    <SectionOfLine>
      <SOLOPStart Value="P2 "/>
      <SOLOPEnd Value=""/>
    </SectionOfLine>
    <SectionOfLine>
      <SOLOPEnd Value="P1"/>
      <SOLTrack>
        <SOLTrackIdentification Value="T9"/>
      </SOLTrack>
    </SectionOfLine>
  </SectionsOfLine>
</RINFData>
"""

# A second made-up dump, with namespace prefixes on every element.
DUMP_B = """<?xml version="1.0" encoding="UTF-8"?>
<rinf:RINFData xmlns:rinf="http://rail.example/rinf">
<rinf:OperationalPoint><rinf:UniqueOPID Value="P1"/><rinf:OPGeographicLocation Latitude="50.0" Longitude="4.0"/></rinf:OperationalPoint>
<rinf:SectionOfLine><rinf:SOLOPStart Value="P1"/><rinf:SOLOPEnd Value="P1"/><rinf:SOLTrack><rinf:SOLTrackIdentification Value="X"/><rinf:SOLTrackParameter ID="ILL_Gauging" Value="70" OptionalValue="GC"/></rinf:SOLTrack></rinf:SectionOfLine>
</rinf:RINFData>
"""


@pytest.fixture(scope="module")
def dumps(tmp_path_factory):
    root = tmp_path_factory.mktemp("dumps")
    os.makedirs(root / "north")
    (root / "north" / "a.xml").write_text(DUMP_A, encoding="utf-8")
    (root / "b.xml").write_text(DUMP_B, encoding="utf-8")
    (root / "notes.txt").write_text("<OperationalPoint></OperationalPoint>")
    return str(root)


def _sorted(rows):
    return sorted(rows, key=repr)


def _points(spark, root, **kw):
    return _sorted(tuple(r) for r in read_point_dumps(spark, root, **kw)
                   .select("source_file", "op_id", "latitude", "longitude").collect())


@pytest.mark.parametrize("range_bytes", [1 << 26, 97])
def test_points_from_dumps(spark, dumps, range_bytes):
    kw = {"range_bytes": range_bytes}
    a = _points(spark, os.path.join(dumps, "north"), **kw)
    assert a == _sorted([("a.xml", "P1", "+45.500000", "-1.250000"),
                         ("a.xml", "P2 ", None, "2.5"),
                         ("a.xml", None, "45,51", "3.0")])
    # Names are relative to the folder read, through sub-folders.
    nested = _points(spark, dumps, glob="a.xml", recursive=True, **kw)
    assert nested == [("north/" + r[0],) + r[1:] for r in a]
    prefixed = _points(spark, dumps, glob="b.xml", **kw)
    assert prefixed == [("b.xml", "P1", "50.0", "4.0")]


def test_whole_folder(spark, dumps):
    both = _points(spark, dumps, recursive=True)
    assert ("b.xml", "P1", "50.0", "4.0") in both
    assert ("north/a.xml", "P2 ", None, "2.5") in both
    assert len(both) == 4


def test_points_keep_table_schema_and_time(spark, dumps):
    df = read_point_dumps(spark, os.path.join(dumps, "north"))
    assert [f.name for f in df.schema.fields] == [
        "op_id", "source_file", "latitude", "longitude", "published_at"]
    assert df.filter("published_at is null").count() == 0
    parsed = {r.op_id: (r.latitude, r.longitude) for r in reg.parse_points(df).collect()}
    assert parsed["P1"] == (45.5, -1.25)
    assert parsed["P2 "] == (None, 2.5)


@pytest.mark.parametrize("range_bytes", [1 << 26, 97])
def test_sections_from_dumps(spark, dumps, range_bytes):
    raw = read_section_dumps(spark, os.path.join(dumps, "north"), range_bytes=range_bytes)
    rows = {(r.op_start, r.op_end): r for r in reg.parse_sections(raw).collect()}
    assert len(rows) == 3
    full = rows[("P1", "P2 ")]
    assert full.track_name == "T2"
    assert full.gauges == [10, None, 40]
    assert full.gauge_names == ["GA", '"GB" & more', None]
    bare = rows[("P2 ", "")]
    assert bare.track_name is None and bare.gauges == []
    no_params = rows[(None, "P1")]
    assert no_params.track_name == "T9" and no_params.gauges == []


def test_sections_with_namespace_prefix(spark, dumps):
    raw = read_section_dumps(spark, dumps, glob="b.xml")
    got = {r.source_file: r for r in reg.parse_sections(raw).collect()}
    assert got["b.xml"].gauges == [70] and got["b.xml"].gauge_names == ["GC"]
    assert got["b.xml"].op_start == "P1" and got["b.xml"].track_name == "X"


def test_ranges_of_any_size_give_each_record_once():
    # Made-up dump: record kinds in turn, a self-closing record, withdrawn ones in a comment, a broken one, no end.
    point = '<rg:OperationalPoint><rg:UniqueOPID Value="{}"/></rg:OperationalPoint>'
    parts = ["<rg:Dump xmlns:rg='http://rail.example/register/'>\n<rg:Points>", *map(point.format, ["a", "é &gt; b"]),
             "</rg:Points><!-- ", point.format("withdrawn"), " --><SectionOfLine/>", point.format("c"),
             "<SectionOfLine><SOLOPStart Value='c'></SectionOfLine>", point.format("d"), "<!---->",
             "<SectionOfLine><SOLOPEnd Value='d'/></SectionOfLine>", "<OperationalPoint><UniqueOPID Value='lost'/>"]
    data = "".join(parts).encode()
    expected = ["a", "é > b", "section", "c", "d", "section"]
    for size in (len(data), 1000, 300, 150, 120):
        found = [r.get("op_id") or r["kind"] for at in range(0, len(data), size)
                 for r in range_records(io.BytesIO(data), at, min(at + size, len(data)))]
        assert found == expected, size
