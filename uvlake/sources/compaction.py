"""Merging the small files of tables that streams append to, without changing a row.

The tables are folders of Parquet files partitioned by a date. The days to merge are
first copied in few files to a folder beside the table. Once the copy holds the same
rows, the days are entered as copied, replaced from the copy, and entered as merged. A
run that stops before the first entry has changed nothing, and one that stops after it
is finished by the next run from the copy. Nothing else may write to these days in the
meantime, so leave out the days that streams still write to.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uvlake.sources import sinks

TARGET_BYTES = 128 * 1024 * 1024
COPIED, MERGED = "copied", "merged"
_ENTRY = "day date, step string, files long, bytes long, copy string, at timestamp"
_REPORT = "day date, rows long, files_before long, files_after long"


def stored_files(spark: SparkSession, path: str, day: str) -> dict[dt.date, tuple[int, int]]:
    """Number and bytes of the data files of each day. Only the listing is read."""
    if not sinks.table_exists(spark, path):
        return {}
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    if day not in files.columns:
        return {}
    sizes = files.groupBy(F.col(day).cast("date").alias("day")).agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("bytes"))
    return {row.day: (row.n, row.bytes) for row in sizes.where("day is not null").collect()}


def _files_needed(size: int, target_bytes: int) -> int:
    return max(1, math.ceil(size / target_bytes))


def _write_days(rows: DataFrame, path: str, day: str, order: list[str], files: dict[dt.date, int]) -> None:
    """Replace the days named in ``files``, each by at most that many files in ``order``."""
    # One row for each day.
    slices = rows.sparkSession.createDataFrame(list(files.items()), f"{day} date, _slices int")
    dealt = rows.join(F.broadcast(slices), day).withColumn("_slice", F.pmod(F.xxhash64(*order), "_slices"))
    (dealt.repartition(day, "_slice").sortWithinPartitions(day, *order).select(*rows.columns)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(path))


def _content(rows: DataFrame, day: str) -> dict:
    """Number of rows and sum of their hashes for each day, whatever their order and files."""
    hashes = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    return {row[0]: tuple(row)[1:] for row in rows.groupBy(day).agg(F.count(F.lit(1)), hashes).collect()}


class _Log:
    """The steps taken for each day of a table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, f"{path.rstrip('/')}-merges"

    def enter(self, step: str, files: dict[dt.date, tuple[int, int]], copy: str) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(day, step, count, size, copy, now) for day, (count, size) in files.items()]
        sinks.append(self.spark.createDataFrame(rows, _ENTRY).coalesce(1), self.path)

    def latest(self) -> dict:
        entries = sinks.read_parquet(self.spark, self.path, ["*"], self.spark.createDataFrame([], _ENTRY).schema)
        last = entries.groupBy("day").agg(F.max_by(F.struct("step", "files", "bytes", "copy"), "at").alias("last"))
        return {row.day: row.last for row in last.collect()}


def _remove_copy(spark: SparkSession, copy: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(copy)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def merge_small_files(spark: SparkSession, path: str, schema, day: str, order: list[str],
                      target_bytes: int = TARGET_BYTES, until: dt.date | None = None) -> DataFrame:
    """Merge the files of each day before ``until``; returns rows and files of every day.

    ``order`` sorts the rows of a file, so that readers can skip parts of it. A day with
    no more files than its size needs, or unchanged since it was merged, is left alone.
    """
    def table(at: str) -> DataFrame:
        return spark.read.schema(schema).parquet(at)

    def replace_from(copy: str, days: list[dt.date]) -> None:
        copied = {d: _files_needed(size, target_bytes) for d, (_, size) in stored_files(spark, copy, day).items() if d in days}
        _write_days(table(copy).where(F.col(day).isin(days)), path, day, order, copied)
        after = stored_files(spark, path, day)
        log.enter(MERGED, {d: after[d] for d in days}, copy)

    log = _Log(spark, path)
    entries, before = log.latest(), stored_files(spark, path, day)
    stopped = {d: entry for d, entry in entries.items() if entry.step == COPIED}
    for copy in {entry.copy for entry in stopped.values()}:
        replace_from(copy, [d for d, entry in stopped.items() if entry.copy == copy])
    before |= {d: (entry.files, entry.bytes) for d, entry in stopped.items()}

    merged = {d: (entry.files, entry.bytes) for d, entry in entries.items() if entry.step == MERGED}
    todo = {d: (count, size) for d, (count, size) in before.items()
            if d not in stopped and (until is None or d < until)
            and count > _files_needed(size, target_bytes) and merged.get(d) != (count, size)}
    if todo:
        copy, days = f"{path.rstrip('/')}-copy-{uuid.uuid4().hex[:12]}", list(todo)
        rows = table(path).where(F.col(day).isin(days))
        _write_days(rows, copy, day, order, {d: _files_needed(size, target_bytes) for d, (_, size) in todo.items()})
        if _content(table(copy), day) != _content(rows, day):
            raise RuntimeError(f"{path} has changed while it was copied; its files are as they were")
        log.enter(COPIED, todo, copy)
        replace_from(copy, days)
        _remove_copy(spark, copy)

    after = stored_files(spark, path, day)
    counts = table(path).groupBy(day).count().where(F.col(day).isNotNull()).collect()
    return spark.createDataFrame([(d, rows, before[d][0], after[d][0]) for d, rows in counts], _REPORT)
