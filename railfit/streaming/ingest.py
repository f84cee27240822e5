"""Incremental ingest of register dumps with Structured Streaming.

Section files and point files arrive in two folders, in any order. A section is
located only against points of its own dump, so a dump's result depends on nothing
but its own rows. Both folders are read as one stream of dump names. Each micro-batch
computes the dumps named in it afresh, from all their files, and replaces their rows
in the result, which is partitioned by dump.

Progress lives in the checkpoint folder. A restarted query resumes after the last
committed batch; a batch that runs again replaces the same dumps, so rows are neither
lost nor repeated. If the two folders are partitioned by ``source_file``, a batch
reads only the folders of its own dumps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railfit.operators import register as reg
from railfit.sources.tables import SCHEMAS

# A digest keeps empty and odd dump names apart in folder names.
_DUMP = "md5(coalesce('=' || source_file, ''))"


def _replace_dumps(points_path: str, sections_path: str, out_path: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = batch.select("source_file").distinct()

        def whole(name: str, path: str) -> DataFrame:
            rows = spark.read.schema(SCHEMAS[name]).parquet(path)
            return rows.alias("r").join(arrived.alias("a"), F.expr("r.source_file <=> a.source_file"), "left_semi")

        located = reg.locate_sections(reg.parse_sections(whole("line_sections", sections_path)),
                                      reg.parse_points(whole("op_points", points_path)))
        (reg.section_gauges(located).withColumn("dump", F.expr(_DUMP)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("dump").parquet(out_path))
    return run


def ingest_register_dumps(spark: SparkSession, points_path: str, sections_path: str,
                          out_path: str, checkpoint_path: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Bring the result up to date with every point and section file that has arrived.

    Both folders must exist. Runs the streaming query with an ``availableNow`` trigger
    (all pending files, in bounded micro-batches) and waits for it to finish; schedule
    it again to keep up with new dumps.
    """
    def names(name: str, path: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path).select("source_file")

    query = (names("line_sections", sections_path).union(names("op_points", points_path)).writeStream
             .foreachBatch(_replace_dumps(points_path, sections_path, out_path))
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_ingested(spark: SparkSession, out_path: str) -> DataFrame:
    """All segment gauges ingested so far."""
    return spark.read.parquet(out_path).select("source_file", "track_name", *reg.COORDS, "gauge")
