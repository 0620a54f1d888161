"""Reading the corpus tables and writing intermediate ones."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uvlake.session import fresh_folder, share_library


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    share_library(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# Remove the shuffle files of a query as soon as it has ended.
_TIDY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(frame: DataFrame, name: str, parts: Iterable[DataFrame] = ()) -> DataFrame:
    """Write ``frame`` to a fresh table under the shared folder and read it back.

    This cuts lineage: an executor lost later costs a file read, not the work
    that led to the table. So nothing needs the shuffle files of the write any more,
    and they go at once. The declared schema is kept, so an empty frame works.
    ``parts`` are further rows, written one after the other: the disk then holds the
    shuffle files of one part at a time.
    """
    spark = frame.sparkSession
    path, before = fresh_folder(spark, name), spark.conf.get(_TIDY)
    spark.conf.set(_TIDY, "true")
    try:
        for part in (frame, *parts):
            part.write.mode("append").parquet(path)
    finally:
        spark.conf.set(_TIDY, before)
    return spark.read.schema(frame.schema).parquet(path)


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``frame`` has it."""
    taken = {column.lower() for column in frame.columns}
    while name in taken:
        name += "_"
    return name


def text_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and the UTF-8 bytes of each text, under fixed names; other columns go."""
    return docs.select(F.col(key).alias("doc_id"), F.col(text).cast("binary").alias("text"))


def decoded(texts: pa.Array) -> pa.Array:
    """UTF-8 bytes as strings; null counts as empty, and invalid bytes are replaced."""
    texts = texts.fill_null(b"")
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.string())
