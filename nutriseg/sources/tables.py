"""Scanning tables by name from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, target = file_system(spark, path)
    return fs.exists(target)


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``: ``name.parquet`` if present, else ``name``."""
    base = f"{folder.rstrip('/')}/{name}"
    return f"{base}.parquet" if path_exists(spark, f"{base}.parquet") else base


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazy scan of a Parquet table; filters and projections push into the scan."""
    return spark.read.parquet(table_path(spark, folder, name))


def scan_table(spark: SparkSession, ref: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Lazy full scan of a table reference.

    ``ref`` is a catalog table name when ``fmt`` is ``"table"``, otherwise a
    path or connector target read with ``spark.read.format(fmt)``. A keyed
    database such as Cassandra is reached by passing its connector format and
    ``keyspace``/``table`` options (the connector jar must be on the classpath).
    """
    if fmt == "table":
        return spark.table(ref)
    reader = spark.read.format(fmt).options(**options)
    return reader.load(ref) if ref else reader.load()


#: Bytes of files that a micro-batch reads, about.
BATCH_BYTES = 16 << 30


def stream_table(spark: SparkSession, folder: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A stream over the files of a table, the oldest file first, and over files that are added to it.

    The source takes folders and patterns only, so that a table of a single
    file is named by a pattern that matches nothing else.
    """
    path = table_path(spark, folder, name)
    schema = spark.read.parquet(path).schema
    return read_feed(spark, f"{path[:-1]}[{path[-1]}]", schema, batch_bytes)


def read_feed(spark: SparkSession, path: str, schema: T.StructType, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A streaming DataFrame over the Parquet files in ``path``.

    A micro-batch takes whole files up to a total size, so a feed of many small files needs
    few batches.
    """
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(path)


@dataclass(frozen=True)
class Column:
    position: int
    name: str
    type_name: str


def table_layout(schema: T.StructType) -> list[Column]:
    """Positions (1-based), names and simple type names of a table's columns."""
    return [
        Column(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)
    ]


def food_export_layout(spark: SparkSession, food_path: str) -> list[Column]:
    """The export's field layout: the product table's columns except the label.

    An export line holds the product table's columns in table order, minus the
    trailing ``prediction`` that only the clustering job fills. The layout is
    read from the target table's schema, so the loader binds to it exactly.
    """
    schema = spark.read.parquet(food_path).schema
    return [c for c in table_layout(schema) if c.name != "prediction"]
