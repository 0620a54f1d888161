"""Alerts for sensors that have stopped sending usable readings.

A sensor's readings form spans of activity: successive ones lie no further apart than
the limit. A silence is what lies between two spans, or between the last one and the
newest reading of any sensor. Spark keeps the spans as session windows without a
watermark, so a reading that arrives late, however late, extends a span, joins two or
makes a new one, and thereby shortens, withdraws or splits an alert. State grows with
the number of silences, not with the readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from uvlake.operators import messages as M
from uvlake.sources import schemas, sinks
from uvlake.streaming.runner import with_trigger

DEFAULT_LIMIT = "10 minutes"


def activity_spans(readings: DataFrame, limit: str = DEFAULT_LIMIT) -> DataFrame:
    """First and last publish time of each span of activity. Copies of a reading change nothing."""
    return (readings.groupBy(F.session_window("publish_time", limit), "sensor_id")
            .agg(F.min("publish_time").alias("active_from"), F.max("publish_time").alias("active_until"))
            .select("sensor_id", "active_from", "active_until"))


def silences(spans: DataFrame, latest: dt.datetime | None, limit: str = DEFAULT_LIMIT) -> DataFrame:
    """One row per sensor and silence up to ``latest``; ``silent_until`` is null while it lasts."""
    following = F.lead("active_from").over(Window.partitionBy("sensor_id").orderBy("active_from"))
    lasting = F.lit(latest).cast("timestamp") > F.col("silent_from") + F.expr(f"INTERVAL {limit}")
    return (spans.select("sensor_id", F.col("active_until").alias("silent_from"), following.alias("silent_until"))
            .where(F.col("silent_until").isNotNull() | lasting))


def start_silence_alerts(messages: DataFrame, alerts_path: str, checkpoint: str, limit: str = DEFAULT_LIMIT,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the alerts table at ``alerts_path`` in line with all clean readings so far.

    Batches take turns between two slots, so readers find a whole table at any time.
    A row without a sensor tells the batch of a slot, also if it holds no alerts.
    """
    clean = M.clean_readings(M.classify_messages(messages)).select("publish_time", "sensor_id")

    def write(spans: DataFrame, batch_id: int) -> None:
        spans.persist()
        try:
            latest = spans.agg(F.max("active_until")).first()[0]
            mark = spans.sparkSession.createDataFrame([(None, None, None)], schemas.SILENCES)
            rows = silences(spans, latest, limit).unionByName(mark).withColumn("batch", F.lit(batch_id).cast("long"))
            sinks.replace(rows, f"{alerts_path}/slot={batch_id % 2}")
        finally:
            spans.unpersist()

    writer = (activity_spans(clean, limit).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    return with_trigger(writer, available_now).start()


def read_silence_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The alerts as of the last finished batch."""
    columns = schemas.SILENCES.fieldNames()
    slots = [f"{alerts_path}/slot={slot}" for slot in (0, 1)]
    written = [spark.read.parquet(slot) for slot in slots if sinks.table_exists(spark, slot)]
    if not written:
        return spark.createDataFrame([], schemas.SILENCES)
    newest = max(written, key=lambda rows: rows.agg(F.max("batch")).first()[0])
    return newest.where("sensor_id is not null").select(*columns)
