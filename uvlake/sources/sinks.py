"""Writers for the stored tables: append, idempotent append, partition replace.

Tables are folders of Parquet files, optionally partitioned by a date column.
``append_new`` makes loads idempotent without a table format that supports
MERGE: it anti-joins the incoming rows with the keys already stored in the
partitions the batch touches, so a rerun or a replayed micro-batch adds nothing
twice, and only those partitions are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    if not fs.exists(hpath):
        return False
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")) or any(
        not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(hpath))


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) if it does not exist; existing content is untouched."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        fs.mkdirs(hpath)


def gathered(df: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
    """Rows of one table partition in few tasks, so that it gets few files.

    Adaptive execution splits large partitions over several tasks and puts small
    ones together.
    """
    return df.hint("rebalance", *[F.col(c) for c in partition_by]) if partition_by else df


def append(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), in_order: bool = False) -> None:
    """Append rows, creating the table if absent.

    Rows that are ``in_order`` of the partitions already are not moved.
    """
    writer = (df if in_order else gathered(df, partition_by)).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace the whole table with ``df``."""
    writer = gathered(df, partition_by).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Replace only the partitions present in ``df``; all others stay as they are."""
    (gathered(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def days_of(df: DataFrame, time: str) -> list[dt.date]:
    """The UTC dates of a timestamp column; one row for each reaches the driver."""
    return [row.day for row in df.select(F.to_date(time).alias("day")).distinct().collect() if row.day]


def replace_days(df: DataFrame, path: str, days: list[dt.date], column: str = "day") -> None:
    """Replace the given days of a table partitioned by ``column``, also those without rows in ``df``.

    A day that ``df`` has no rows for is emptied if the table has it.
    """
    replace_partitions(df, path, (column,))
    spark = df.sparkSession
    stored = [day for day in days if table_exists(spark, f"{path}/{column}={day}")]
    if stored:
        rest = {row[0] for row in df.select(column).distinct().collect()}
        for day in set(stored) - rest:
            df.drop(column).limit(0).coalesce(1).write.mode("overwrite").parquet(f"{path}/{column}={day}")


def append_new(df: DataFrame, path: str, key: str, partition_col: str,
               range_col: str | None = None, in_order: bool = False) -> None:
    """Append rows whose ``key`` is not yet stored, creating the table if absent.

    ``df`` must hold one row per key, and a stored copy of a row must carry the
    same ``partition_col`` (and ``range_col``) values. The stored keys are read
    only from the partitions that ``df`` touches (a short list of dates,
    collected from the batch) and, with ``range_col``, only within the batch's
    range of that column, which Parquet statistics use to skip files and row
    groups. The check therefore costs a pass over a slice of the key column,
    not over the table. Rows that are ``in_order`` of ``partition_col`` are moved only
    if there are stored keys to compare them with.
    """
    spark = df.sparkSession
    if table_exists(spark, path):
        in_order = False
        # One small aggregate: the partitions the batch touches and its range.
        aggs = [F.collect_set(partition_col).alias("touched")]
        if range_col is not None:
            aggs += [F.min(range_col).alias("lo"), F.max(range_col).alias("hi")]
        summary = df.agg(*aggs).first()
        if not summary["touched"]:
            return
        stored = spark.read.parquet(path).filter(F.col(partition_col).isin(summary["touched"]))
        if range_col is not None:
            stored = stored.filter(F.col(range_col).between(summary["lo"], summary["hi"]))
        df = df.join(stored.select(partition_col, key), [partition_col, key], "left_anti")
    append(df, path, (partition_col,), in_order)


def append_missing(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows whose ``keys`` an unpartitioned table does not hold yet."""
    if table_exists(df.sparkSession, path):
        df = df.join(df.sparkSession.read.parquet(path).select(*keys), keys, "left_anti")
    append(df, path)


def read_parquet(spark: SparkSession, path: str, columns: list[str], schema=None) -> DataFrame:
    """Read a stored table and return ``columns`` in that order.

    Pass ``schema`` when the table may hold no rows yet, so that reading does
    not depend on finding a data file to take the schema from.
    """
    if schema is not None:
        if not table_exists(spark, path):
            return spark.createDataFrame([], schema).select(*columns)
        return spark.read.schema(schema).parquet(path).select(*columns)
    return spark.read.parquet(path).select(*columns)
