"""Readers for the stored tables, in batch and as streams.

A table lives either in a folder of Parquet files or in one Parquet file named
``<table>.parquet`` inside a folder of tables. Both readers apply the declared
schema, so a changed file cannot silently shift or retype columns.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uvlake.sources import schemas

T = TypeVar("T")


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of a stored table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


# Settings under which Spark answers minimum, maximum and count from Parquet footers.
_FOOTER_AGGREGATES = {"spark.sql.sources.useV1SourceList": "", "spark.sql.parquet.aggregatePushdown": "true"}


def with_footer_aggregates(spark: SparkSession, action: Callable[[], T]) -> T:
    """The result of ``action``, whose plain aggregates over stored tables read footers only."""
    before = {name: spark.conf.get(name) for name in _FOOTER_AGGREGATES}
    try:
        for name, value in _FOOTER_AGGREGATES.items():
            spark.conf.set(name, value)
        return action()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def greatest_value(spark: SparkSession, tables_dir: str, name: str, column: str):
    """The greatest value of a column of a stored table, from the footers of its files."""
    return with_footer_aggregates(
        spark, lambda: read_table(spark, tables_dir, name).agg(F.max(column)).first()[0])


def read_files(spark: SparkSession, path: str, schema, source_format: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Batch read of the files at ``path`` in any format Spark reads."""
    return spark.read.format(source_format).schema(schema).options(**(options or {})).load(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(location) and fs.getFileStatus(location).isFile()


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None,
                source_format: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Stream the files at ``path`` with a declared schema.

    ``path`` may be a folder that receives new files, or a single file; a single
    file is streamed through its folder with a name filter.
    """
    reader = spark.readStream.format(source_format).schema(schema).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream a stored table with its declared schema."""
    return read_stream(spark, table_path(tables_dir, name), schemas.TABLES[name])
