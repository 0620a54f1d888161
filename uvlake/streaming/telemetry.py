"""Streaming jobs over the sensor message stream.

``start_layered_pipeline`` fans one message stream out to three layers, each a
streaming query with its own checkpoint:

- raw: every message, bytes unchanged, partitioned by publish date, with its
  one-minute window;
- enriched: clean readings, with no watermark, so late rows are kept;
- curated: per-sensor one-minute averages, published when their window closes and
  again if a late reading changes them. It follows the finished loads of the
  enriched table rather than the broker, so every message is parsed once.

The raw, enriched and quarantine layers write through ``foreachBatch`` with
``append_new``: a message copy arriving in a later micro-batch, or a batch
replayed after a restart, finds its ``seq`` already stored and is skipped. Jobs
that aggregate the messages directly use the exactly-once file sink of an
append-mode aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from uvlake.operators import messages as M
from uvlake.sources import load_log, schemas, sinks
from uvlake.sources.tables import read_stream
from uvlake.streaming.averages import start_averages
from uvlake.streaming.runner import with_trigger

DEFAULT_DELAY = "2 minutes"
DEFAULT_WINDOW = "60 seconds"


def message_stream(spark: SparkSession, input_path: str, spread: int | None = None,
                   max_files: int | None = None, source_format: str = "parquet",
                   options: dict[str, str] | None = None) -> DataFrame:
    """Messages as a stream in the envelope schema (seq, publish_time, payload).

    ``spread`` redistributes each micro-batch over that many partitions before
    parsing, for sources with fewer partitions than the cluster has cores (a
    few large files); a source that is already split widely needs none.
    ``max_files`` bounds the files of a micro-batch, so that a backlog is worked
    off in steps. ``source_format`` and ``options`` go to Spark's stream reader.
    """
    stream = read_stream(spark, input_path, schemas.MESSAGES, max_files, source_format, options)
    return stream.repartition(spread) if spread else stream


def _keyed_append(path: str, partition_col: str):
    """foreachBatch writer: append the batch's rows whose seq is not yet stored.

    The de-duplicated batch is persisted while the writer reads it (summary,
    key check, write), so each micro-batch is parsed once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = M.distinct_seq(batch).persist()
        try:
            sinks.append_new(rows, path, "seq", partition_col, "publish_time")
        finally:
            rows.unpersist()
    return write


def start_raw_archive(messages: DataFrame, raw_path: str, checkpoint: str,
                      available_now: bool = True, window_seconds: int = 60) -> StreamingQuery:
    """Archive every message unparsed, by publish date and window; each seq once."""
    archived = M.archive_layout(messages, window_seconds)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = M.distinct_in_order(batch)
        # Only the check against stored keys reads the rows more than once.
        stored = sinks.table_exists(batch.sparkSession, raw_path)
        if stored:
            rows.persist()
        try:
            sinks.append_new(rows, raw_path, "seq", "ingest_date", "publish_time", in_order=True)
        finally:
            if stored:
                rows.unpersist()

    writer = (archived.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    return with_trigger(writer, available_now).start()


def _with_ingest_date(df: DataFrame) -> DataFrame:
    return df.withColumn("ingest_date", F.to_date("publish_time"))


def start_enriched(messages: DataFrame, enriched_path: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Load clean readings into the enriched table; late rows included, each seq once."""
    clean = _with_ingest_date(M.clean_readings(M.classify_messages(messages)))

    def write(batch: DataFrame, batch_id: int) -> None:
        load = load_log.load_name(batch.sparkSession, checkpoint, batch_id)
        rows = M.distinct_seq(batch).withColumn("load", F.lit(load)).persist()
        try:
            sinks.append_new(rows, enriched_path, "seq", "ingest_date", "publish_time")
            load_log.enter_load(rows, enriched_path, load)
        finally:
            rows.unpersist()

    writer = clean.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return with_trigger(writer, available_now).start()


def start_quarantine(messages: DataFrame, quarantine_path: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Write messages that fail parsing or validation to the quarantine; each seq once."""
    bad = _with_ingest_date(M.rejected(M.classify_messages(messages)))
    writer = (bad.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_keyed_append(quarantine_path, "ingest_date")))
    return with_trigger(writer, available_now).start()


def watermarked_clean(messages: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Clean readings under a publish-time watermark, export copies dropped.

    The watermark is declared after cleaning, so it follows the latest clean
    reading. Copies share seq and publish time, so de-duplicating on both keeps
    the state bounded by the watermark.
    """
    clean = M.clean_readings(M.classify_messages(messages)).select(
        "seq", "publish_time", "sensor_id", "uv_index")
    return (clean.withWatermark("publish_time", delay)
            .dropDuplicates(["seq", "publish_time"]))


def window_averages(clean: DataFrame, window: str = DEFAULT_WINDOW) -> DataFrame:
    return (clean.groupBy(F.window("publish_time", window).alias("w"), "sensor_id")
            .agg(F.avg("uv_index").alias("avg_uv_index"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "sensor_id", "avg_uv_index"))


def window_peaks(clean: DataFrame, window: str = DEFAULT_WINDOW) -> DataFrame:
    return (clean.groupBy(F.window("publish_time", window).alias("w"), "sensor_id")
            .agg(F.max("uv_index").alias("max_uv_index"),
                 F.count(F.lit(1)).alias("reading_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "sensor_id", "max_uv_index", "reading_count"))


def start_window_table(rows: DataFrame, path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append each closed window's row once to a Parquet table (exactly-once file sink)."""
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, available_now).start(path)


def start_curated(messages: DataFrame, curated_path: str, checkpoint: str,
                  delay: str = DEFAULT_DELAY, window: str = DEFAULT_WINDOW,
                  available_now: bool = True) -> StreamingQuery:
    """Per-sensor window averages, appended once each window closes."""
    return start_window_table(window_averages(watermarked_clean(messages, delay), window),
                              curated_path, checkpoint, available_now)


def start_peaks(messages: DataFrame, peaks_path: str, checkpoint: str,
                delay: str = DEFAULT_DELAY, window: str = DEFAULT_WINDOW,
                available_now: bool = True) -> StreamingQuery:
    """Per-sensor window peaks and counts, appended once each window closes."""
    return start_window_table(window_peaks(watermarked_clean(messages, delay), window),
                              peaks_path, checkpoint, available_now)


def start_layered_pipeline(spark: SparkSession, input_path: str, raw_path: str,
                           enriched_path: str, curated_path: str, checkpoint_root: str,
                           delay: str = DEFAULT_DELAY, window_seconds: int = 60,
                           available_now: bool = True, spread: int | None = None,
                           curated_from: str = "enriched", max_files: int | None = None,
                           source_format: str = "parquet",
                           options: dict[str, str] | None = None) -> list[StreamingQuery]:
    """Start the raw, enriched and curated layers over one message source.

    Raw and enriched read the message source. With ``curated_from="enriched"``
    (the default) the curated layer follows the loads of the enriched table, so
    messages are parsed once and late readings correct windows that were closed;
    with ``available_now`` the enriched layer is then drained before the curated
    layer starts. Read it with ``averages.read_averages``. With
    ``curated_from="messages"`` the source is parsed again and each window is
    written once, without readings that come after it has closed. ``max_files``,
    ``source_format`` and ``options`` are those of ``message_stream``.
    """
    def messages(parts: int | None = None) -> DataFrame:
        return message_stream(spark, input_path, parts, max_files, source_format, options)

    window = f"{window_seconds} seconds"
    root = checkpoint_root.rstrip("/")
    raw = start_raw_archive(messages(), raw_path, f"{root}/raw",
                            available_now, window_seconds)
    enriched = start_enriched(messages(spread), enriched_path,
                              f"{root}/enriched", available_now)
    if curated_from == "messages":
        curated = start_curated(messages(spread), curated_path,
                                f"{root}/curated", delay, window, available_now)
        return [raw, enriched, curated]
    if available_now:
        enriched.awaitTermination()
    curated = start_averages(spark, enriched_path, curated_path, f"{root}/curated", delay, window,
                             available_now)
    return [raw, enriched, curated]
