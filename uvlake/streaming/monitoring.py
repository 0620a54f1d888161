"""Streaming failure alerts over job logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from uvlake.operators import monitoring as MO
from uvlake.streaming.runner import with_trigger

DEFAULT_DELAY = "10 minutes"


def streaming_alerts(logs: DataFrame, interval: str = MO.DEFAULT_INTERVAL, threshold: int = 0,
                     delay: str = DEFAULT_DELAY) -> DataFrame:
    """Alerts per job and interval, emitted once when the watermark passes the interval.

    The watermark is declared on failure entries, so it follows the latest
    failure. Copies of an entry share insert id and time; de-duplicating on both
    keeps the state bounded by the watermark.
    """
    failures = (MO.failure_entries(logs).withWatermark("ts", delay)
                .dropDuplicates(["insert_id", "ts"]))
    return MO.alerts(MO.count_failures(failures, interval), threshold)


def start_alerts(logs: DataFrame, alerts_path: str, checkpoint: str,
                 interval: str = MO.DEFAULT_INTERVAL, threshold: int = 0,
                 delay: str = DEFAULT_DELAY, available_now: bool = True) -> StreamingQuery:
    writer = (streaming_alerts(logs, interval, threshold, delay).writeStream.format("parquet")
              .outputMode("append").option("checkpointLocation", checkpoint))
    return with_trigger(writer, available_now).start(alerts_path)
