"""Writers: headed CSV, stored stages, hex layers and geographic JSON.

All writers run on the executors and produce folders of part files; nothing
is gathered on the driver. Paths may be any Hadoop-supported file system.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railfit.session import run_folder


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its (Hadoop) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


# Spark trims text at both ends unless told not to.
_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _printable(df: DataFrame) -> DataFrame:
    """Arrays and structs as text; lists print as ``[a, b]``."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Headed CSV with lists printed in brackets; overwrites ``path``."""
    out = _printable(df)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**_CSV).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a headed CSV written by ``write_csv`` (or any headed extract)."""
    return spark.read.schema(schema).options(**_CSV).csv(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Store a stage as Parquet, replacing what is there, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def fingerprint(spark: SparkSession, paths: Iterable[str], *parameters: object) -> str:
    """Changes with the files under ``paths`` (names, sizes, times) and with the parameters.

    Executors list the files; their contents are not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    found = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return hashlib.sha256(repr((tuple(found), parameters)).encode()).hexdigest()[:32]


def resumed(spark: SparkSession, path: str, build: Callable[[], DataFrame], inputs: str, reuse: bool = True) -> DataFrame:
    """The finished stage at ``path``, or that of ``build()``, which is called only if needed.

    ``inputs`` is the ``fingerprint`` of all that the stage is made from. It is
    kept in the stage's folder once the stage is complete, so a stage of other
    inputs, or one that a stopped job left behind, is built again.
    """
    mark = f"{path.rstrip('/')}/_inputs-{inputs}"
    if not (reuse and path_exists(spark, mark)):
        stage = materialize(build(), path)
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(mark)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath).close()
        return stage
    return spark.read.parquet(path)


def store_stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared root and read it back.

    Cuts lineage, survives lost executors, and gives the planner real sizes.
    """
    return materialize(df, run_folder(df.sparkSession, name))


def write_sidecar(spark: SparkSession, path: str, title: str | None, credit: str | None) -> str:
    """One JSON object ``{"t": title, "c": credit}`` in a folder of one part."""
    spark.createDataFrame([(title, credit)], "t string, c string").coalesce(1) \
        .write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return path


def write_hex_layer(df: DataFrame, root: str, topic: str, date: str,
                    title: str | None = None, credit: str | None = None) -> str:
    """Write a layer as ``<root>/<topic>/<date>`` CSV (index, value[, gauges]).

    With a title or credit, a JSON sidecar goes to ``<root>/<topic>/<date>.json``.
    """
    path = f"{root.rstrip('/')}/{topic}/{date}"
    cols = ["cell", "value"] + (["gauges"] if "gauges" in df.columns else [])
    write_csv(df.select(*cols).withColumnRenamed("cell", "index"), path)
    if title is not None or credit is not None:
        write_sidecar(df.sparkSession, f"{path}.json", title, credit)
    return path


def csv_line(fields) -> F.Column:
    """Join an array of strings into one CSV line, quoting where needed."""
    def quote(f):
        needs = f.rlike('[",\\r\\n]')
        return F.when(f.isNull(), F.lit("")).when(
            needs, F.concat(F.lit('"'), F.regexp_replace(f, '"', '""'), F.lit('"'))).otherwise(f)
    return F.array_join(F.transform(fields, quote), ",")


_COLLECTION_HEAD = '{"type":"FeatureCollection","features":['
_COLLECTION_TAIL = "]}"


def _collections(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Wrap one partition's feature lines into a single FeatureCollection."""
    yield pd.DataFrame({"value": [_COLLECTION_HEAD]})
    first = True
    for batch in batches:
        lines = batch["feature"].tolist()
        if not lines:
            continue
        out = [("" if first and i == 0 else ",") + line for i, line in enumerate(lines)]
        first = False
        yield pd.DataFrame({"value": out})
    yield pd.DataFrame({"value": [_COLLECTION_TAIL]})


def write_features(features: DataFrame, path: str, shards: int | None = None,
                   collection: bool = True) -> str:
    """Write GeoJSON features (one JSON text per row in column ``feature``).

    With ``collection`` every output part is one FeatureCollection with a line
    for each feature, streamed batch by batch; otherwise JSON lines. Without a
    number of ``shards``, parts are as large as adaptive execution advises.
    """
    df = features.select("feature")
    df = df.repartition(shards) if shards else df.hint("rebalance")
    if collection:
        df = df.mapInPandas(_collections, "value string")
    else:
        df = df.withColumnRenamed("feature", "value")
    df.write.mode("overwrite").text(path)
    return path


def read_features(spark: SparkSession, path: str, properties: str, coordinates: str) -> DataFrame:
    """Read written features back as rows with ``properties`` and ``geometry``.

    ``properties`` lists their names and types, ``coordinates`` is a type. Files are
    read by line, so a large collection spreads over tasks.
    """
    schema = f"type string, properties struct<{properties}>, geometry struct<type:string,coordinates:{coordinates}>"
    feature = F.from_json(F.ltrim("value", F.lit(",")), schema)
    return spark.read.text(path).select(feature.alias("f")).filter("f.type = 'Feature'").select("f.properties", "f.geometry")


def feature_json(properties: dict[str, F.Column], geometry_type: str,
                 coordinates: F.Column) -> F.Column:
    """A GeoJSON Feature as JSON text, with NULL properties kept."""
    struct = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(*[c.alias(k) for k, c in properties.items()]).alias("properties"),
        F.struct(F.lit(geometry_type).alias("type"), coordinates.alias("coordinates"))
        .alias("geometry"))
    return F.to_json(struct, {"ignoreNullFields": "false"})

