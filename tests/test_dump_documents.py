"""Register dumps as XML documents, from records to the map (made-up documents)."""

import pytest
from pyspark.sql import functions as F

from railfit.plans import jobs
from railfit.sources.dump_documents import document_points, document_sections, dump_records

GOOD = """<?xml version="1.0" encoding="UTF-8"?>
<x:Export xmlns:x="urn:x"><!-- <x:OperationalPoint/> -->
<x:SectionOfLine><x:SOLOPStart Value="a"/><x:SOLOPEnd Value=""/>
  <x:SOLTrack><x:SOLTrackIdentification Value="1"/>
    <x:SOLTrackParameter OptionalValue="GA" Value="10" ID="ILL_Gauging"/><x:SOLTrackParameter ID="Speed"/></x:SOLTrack>
</x:SectionOfLine>
<x:OperationalPoint><x:UniqueOPID Value=" a &amp; b "/><x:OPGeographicLocation Longitude="2" Latitude="+1"/></x:OperationalPoint>
<OperationalPoint/></x:Export>"""


def test_records_of_documents(spark):
    rows = [("good", GOOD), ("cut", GOOD[:-5]), ("null", None), ("empty", "<a/>")]
    records = dump_records(spark.createDataFrame(rows, "dump_path string, dump_xml string"))
    assert {r.source_file for r in records.filter("kind = 'malformed'").collect()} == {"cut", "null"}
    points = document_points(records).collect()
    assert [(p.source_file, p.op_id, p.latitude, p.longitude) for p in points] == [
        ("good", " a & b ", "+1", "2"), ("good", None, None, None)]
    section, = document_sections(records).collect()
    assert (section.op_start, section.op_end) == ("a", "")
    assert [tuple(p) for p in section.tracks[0].params] == [("ILL_Gauging", "10", "GA"), ("Speed", None, None)]


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_documents_give_the_same_map_as_tables(spark, data_dir, folder, tmp_path):
    source, tables = f"{data_dir}/{folder}", str(tmp_path / "tables")
    got = jobs.dump_map_job(spark, source, str(tmp_path / "documents"))
    records = spark.read.parquet(str(tmp_path / "documents/records"))
    document_points(records).write.parquet(f"{tables}/op_points.parquet")
    document_sections(records).write.parquet(f"{tables}/line_sections.parquet")
    for name in ("gauge_shapes", "gauge_codes"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
    want = jobs.register_map_job(spark, tables, str(tmp_path / "from-tables"))
    assert got.count() > 0 and sorted(got.collect()) == sorted(want.collect())

    stage = tmp_path / "documents/label_segments/_SUCCESS"
    written = stage.stat().st_mtime_ns
    jobs.dump_map_job(spark, source, str(tmp_path / "documents"))
    assert stage.stat().st_mtime_ns == written
    assert records.filter("kind = 'malformed'").count() == spark.read.parquet(
        str(tmp_path / "documents/quarantine/documents")).select(F.col("source_file")).count()
