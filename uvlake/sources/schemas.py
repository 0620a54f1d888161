"""Declared schemas of every stored table. Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# Broker envelope: the opaque payload plus the metadata the broker assigns.
MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
])

# The keys a sensor message carries. Every field is read as text first, so that
# numbers written as strings, NaN tokens and booleans can be judged afterwards.
PAYLOAD_FIELDS = ["timestamp", "sensor_id", "uv_index", "latitude", "longitude",
                  "temperature", "error_code"]
MEASURE_FIELDS = ["uv_index", "latitude", "longitude", "temperature"]
REQUIRED_FIELDS = ["timestamp", "sensor_id", "uv_index", "latitude", "longitude",
                   "temperature"]
PAYLOAD_TEXT = T.StructType([T.StructField(k, T.StringType()) for k in PAYLOAD_FIELDS])

# Enriched layer: one clean reading per message.
ENRICHED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("uv_index", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("error_code", T.StringType()),
])

DEVICE_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("url", T.StringType()),
])

READING_ARRIVALS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

READING_LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("uv_index", T.DoubleType()),
    T.StructField("sensor_value", T.DoubleType()),
    T.StructField("date", T.DateType()),
    T.StructField("time", T.StringType()),
    T.StructField("device_id", T.LongType()),
])

# Hourly history: the five declared columns plus the station code.
HISTORY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("indiceuv", T.IntegerType()),
    T.StructField("hora", T.StringType()),
    T.StructField("dia", T.DateType()),
    T.StructField("diasemana", T.StringType()),
    T.StructField("station", T.StringType()),
])

FORECAST_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("date", T.StringType()),
    T.StructField("time", T.StringType()),
])

JOB_LOGS = T.StructType([
    T.StructField("insert_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("severity", T.StringType()),
    T.StructField("text_payload", T.StringType()),
    T.StructField("labels", T.MapType(T.StringType(), T.StringType())),
])

TABLES = {
    "uv_messages": MESSAGES,
    "device_requests": DEVICE_REQUESTS,
    "reading_log": READING_LOG,
    "reading_arrivals": READING_ARRIVALS,
    "uv_history": HISTORY,
    "forecast_requests": FORECAST_REQUESTS,
    "job_logs": JOB_LOGS,
}

# Output tables of the streaming and batch jobs, for reading them back even
# before any row has been written.
CURATED = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("avg_uv_index", T.DoubleType()),
])

PEAKS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("max_uv_index", T.DoubleType()),
    T.StructField("reading_count", T.LongType()),
])

ARCHIVE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("ingest_date", T.DateType()),
])

QUARANTINE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("reject_reason", T.StringType()),
    T.StructField("ingest_date", T.DateType()),
])

# ``load`` names the streamed batch that stored the row.
ENRICHED_TABLE = T.StructType([*ENRICHED.fields, T.StructField("load", T.StringType()),
                               T.StructField("ingest_date", T.DateType())])

LOADS = T.StructType([
    T.StructField("days", T.ArrayType(T.DateType())),
    T.StructField("latest", T.TimestampType()),
    T.StructField("load", T.StringType()),
])

_BATCH = [T.StructField("day", T.DateType()), T.StructField("batch", T.LongType())]
PUBLISHED = T.StructType([*CURATED.fields, *_BATCH])
WINDOW_SUMS = T.StructType([*CURATED.fields[:3], T.StructField("uv_sum", T.DoubleType()),
                            T.StructField("readings", T.LongType()), *_BATCH])

ALERTS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("job_id", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("message", T.StringType()),
])

SILENCES = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("silent_from", T.TimestampType()),
    T.StructField("silent_until", T.TimestampType()),
])

RECENT_SNAPSHOTS = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("id", T.LongType()),
    T.StructField("sensor_value", T.DoubleType()),
    T.StructField("uv_index", T.DoubleType()),
])

STATUS_UPDATES = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("sensor_value", T.DoubleType()),
    T.StructField("uv_index", T.DoubleType()),
])

# A reading log that also holds readings loaded from requests.
LOADED_LOG = T.StructType([*READING_LOG.fields, T.StructField("request_seq", T.LongType())])

LIVE_READINGS = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("sensor_value", T.DoubleType()),
    T.StructField("uv_index", T.DoubleType()),
    T.StructField("risk", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])
