"""Per-sensor window averages that late readings still correct.

Sums and counts can be merged, averages cannot. So each batch stores the sum and
the number of its readings per sensor and window, and a window's average is made
from all of them once the window has closed. A reading that arrives later adds to
the stored sums, and the average is published anew, without reading the readings
again.

Three folders belong to a curated table at ``path``: ``path`` has the published
averages, ``path-sums`` the sums, and ``path-progress`` the newest publish time up
to each batch. All are written per batch, so a repeated batch replaces its own rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from uvlake.sources import load_log, schemas, sinks
from uvlake.sources.tables import read_stream
from uvlake.streaming.runner import with_trigger

VALUES = ("window_start", "window_end", "sensor_id")


def window_sums(readings: DataFrame, window: str) -> DataFrame:
    """Sum and number of readings per sensor and window of publish time."""
    return (readings.groupBy(F.window("publish_time", window).alias("w"), "sensor_id")
            .agg(F.sum("uv_index").alias("uv_sum"), F.count(F.lit(1)).alias("readings"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "sensor_id", "uv_sum", "readings", F.to_date("w.start").alias("day")))


def _latest_before(spark: SparkSession, path: str, batch_id: int) -> dt.datetime | None:
    earlier = f"{path}-progress/batch={batch_id - 1}"
    return spark.read.parquet(earlier).first()["latest"] if batch_id and sinks.table_exists(spark, earlier) else None


def publish_batch(readings: DataFrame, path: str, batch_id: int, latest: dt.datetime, delay: str, window: str) -> None:
    """Add the ``readings`` of a batch and publish each average that is new or has changed.

    ``latest`` is their newest publish time. A window is closed when it ended
    ``delay`` or longer before the newest publish time of this and all earlier batches.
    """
    spark, batch = readings.sparkSession, F.lit(batch_id).cast("long").alias("batch")
    sinks.replace_partitions(window_sums(readings, window).select("*", batch), f"{path}-sums", ("day", "batch"))

    before = _latest_before(spark, path, batch_id)
    latest = max(latest, before or latest)
    closed, closed_before = (F.lit(time).cast("timestamp") - F.expr(f"INTERVAL {delay}") for time in (latest, before))
    sums = spark.read.schema(schemas.WINDOW_SUMS).parquet(f"{path}-sums").where(F.col("batch") <= batch_id)
    touched = [row.day for row in sums.where(F.col("batch") == batch_id).select("day").distinct().collect()]
    # Windows that closed since the last batch lie on few days; older days only count if touched.
    since = F.lit(True) if before is None else F.col("day") >= F.date_sub(closed_before, 1)
    merged = (sums.where(since | F.col("day").isin(touched)).where(F.col("window_end") <= closed)
              .groupBy(*VALUES, "day")
              .agg((F.sum("uv_sum") / F.sum("readings")).alias("avg_uv_index"), F.max("batch").alias("last")))
    changed = F.col("last") == batch_id
    if before is not None:
        changed |= F.col("window_end") > closed_before
    sinks.replace_partitions(merged.where(changed).select(*VALUES, "avg_uv_index", "day", batch), path, ("day", "batch"))
    sinks.replace(spark.createDataFrame([(latest,)], "latest timestamp").coalesce(1), f"{path}-progress/batch={batch_id}")


def read_averages(spark: SparkSession, path: str) -> DataFrame:
    """The current averages of a curated table, one row per window and sensor."""
    if not sinks.table_exists(spark, path):
        return spark.createDataFrame([], schemas.CURATED)
    return (spark.read.schema(schemas.PUBLISHED).parquet(path).groupBy(*VALUES)
            .agg(F.max_by("avg_uv_index", "batch").alias("avg_uv_index")))


def start_averages(spark: SparkSession, enriched_path: str, path: str, checkpoint: str, delay: str,
                   window: str, available_now: bool = True, max_loads: int = 100) -> StreamingQuery:
    """Keep the curated table at ``path`` up to date with the loads of an enriched table."""
    sinks.ensure_folder(spark, load_log.log_path(enriched_path))
    loads = read_stream(spark, load_log.log_path(enriched_path), schemas.LOADS, max_loads)

    def write(batch: DataFrame, batch_id: int) -> None:
        entries = batch.collect()
        if entries:
            readings = load_log.read_loads(batch.sparkSession, enriched_path, entries)
            publish_batch(readings, path, batch_id, max(entry.latest for entry in entries), delay, window)

    writer = loads.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return with_trigger(writer, available_now).start()
