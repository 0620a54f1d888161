"""Batch jobs over the sensor message table.

Each function takes a session and the folder holding the tables and returns the
job's result as a DataFrame. Every job parses each message once
(``classify_messages``), keeps only the columns it needs, and removes export
copies with one ``distinct`` over those columns, so the shuffles carry narrow
rows and aggregates are combined map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from uvlake.operators import history as H
from uvlake.operators import messages as M
from uvlake.operators import sensors as S
from uvlake.operators import windows as W
from uvlake.plans import job
from uvlake.session import fresh_folder
from uvlake.sources import schemas, sinks
from uvlake.sources.tables import read_files, read_table, table_path
from uvlake.sources.text_archive import read_text_archive, write_text_archive


@job
def load_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message table, dealt over as many partitions as the session asks for.

    Parsing costs more than moving, so a table stored in few large files gains
    from ``spark.uvlake.parsePartitions``. Unset, the scan stays as it is.
    """
    messages = read_table(spark, tables_dir, "uv_messages")
    partitions = spark.conf.get("spark.uvlake.parsePartitions", None)
    return messages.repartition(int(partitions)) if partitions else messages


@job
def load_classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with its parsed fields and reject reason (export copies kept)."""
    return M.classify_messages(load_messages(spark, tables_dir))


@job
def clean_columns(spark: SparkSession, tables_dir: str, *columns: str,
                  enriched_path: str | None = None) -> DataFrame:
    """Chosen columns of the clean readings, one row per distinct ``seq``.

    With ``enriched_path`` the readings come from the enriched table, which
    already holds each ``seq`` once: no parsing and no de-duplication shuffle,
    and only the chosen columns are read. Otherwise the raw messages are parsed
    and their export copies removed.
    """
    cols = list(dict.fromkeys(("seq",) + columns))
    if enriched_path:
        return spark.read.schema(schemas.ENRICHED_TABLE).parquet(enriched_path).select(*cols)
    return M.distinct_seq(M.clean_readings(load_classified(spark, tables_dir)).select(*cols))


@job
def clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings in the enriched layout, one per distinct ``seq``."""
    return clean_columns(spark, tables_dir, *M.ENRICHED_COLUMNS)


def load_enriched(clean: DataFrame, enriched_path: str) -> None:
    """Append clean readings to the enriched table (partitioned by publish date).

    Creates the table if absent; readings whose ``seq`` is already stored are
    skipped, so a second run over the same input adds nothing.
    """
    sinks.append_new(clean.withColumn("ingest_date", F.to_date("publish_time")),
                     enriched_path, "seq", "ingest_date", "publish_time")


@job
def enriched_readings(spark: SparkSession, tables_dir: str, enriched_path: str | None = None
                      ) -> DataFrame:
    """Load clean readings into the enriched table and return what it holds."""
    enriched_path = enriched_path or fresh_folder(spark, "enriched")
    load_enriched(clean_readings(spark, tables_dir), enriched_path)
    return sinks.read_parquet(spark, enriched_path, M.ENRICHED_COLUMNS,
                              schemas.ENRICHED_TABLE)


@job
def rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that fail parsing or validation, one per ``seq``, with the first reason."""
    return M.distinct_seq(M.rejected(load_classified(spark, tables_dir)))


@job
def rejected_messages(spark: SparkSession, tables_dir: str,
                      quarantine_path: str | None = None) -> DataFrame:
    """Write failing messages to the quarantine table and return what it holds."""
    quarantine_path = quarantine_path or fresh_folder(spark, "quarantine")
    bad = rejects(spark, tables_dir).withColumn("ingest_date", F.to_date("publish_time"))
    sinks.append_new(bad, quarantine_path, "seq", "ingest_date", "publish_time")
    return sinks.read_parquet(spark, quarantine_path,
                              ["seq", "publish_time", "payload", "reject_reason"],
                              schemas.QUARANTINE)


ARCHIVE_COLUMNS = ["seq", "publish_time", "ingest_date", "window_start", "payload"]


@job
def raw_message_archive(spark: SparkSession, tables_dir: str, window_seconds: int = 60,
                        raw_path: str | None = None) -> DataFrame:
    """Archive every distinct message unparsed, as files partitioned by publish date."""
    messages = read_table(spark, tables_dir, "uv_messages")
    archived = M.archive_layout(M.distinct_in_order(messages), window_seconds)
    raw_path = raw_path or fresh_folder(spark, "raw-archive")
    sinks.append_new(archived, raw_path, "seq", "ingest_date", "publish_time", in_order=True)
    return sinks.read_parquet(spark, raw_path, ARCHIVE_COLUMNS, schemas.ARCHIVE)


@job
def sensor_minute_avg_uv(spark: SparkSession, tables_dir: str, window_seconds: int = 60,
                         enriched_path: str | None = None) -> DataFrame:
    """Mean UV per sensor and one-minute publish-time window."""
    clean = clean_columns(spark, tables_dir, "publish_time", "sensor_id", "uv_index",
                          enriched_path=enriched_path)
    return W.window_avg_uv(clean, "publish_time", window_seconds)


@job
def sensor_minute_avg_closed(spark: SparkSession, tables_dir: str, delay_seconds: int = 120,
                             window_seconds: int = 60, enriched_path: str | None = None) -> DataFrame:
    """Batch averages of the windows that a stream with this watermark has closed."""
    clean = clean_columns(spark, tables_dir, "publish_time", "sensor_id", "uv_index", enriched_path=enriched_path)
    # Each window keeps its newest publish time, so the readings are gone through once.
    averages = (W.with_window(clean, "publish_time", window_seconds).groupBy("window_start", "sensor_id")
                .agg(F.avg("uv_index").alias("avg_uv_index"), F.max("publish_time").alias("latest")))
    path = fresh_folder(spark, "window-averages")
    averages.write.parquet(path)
    averages = spark.read.schema(averages.schema).parquet(path)
    latest = averages.agg(F.max("latest")).first()[0]
    closed = F.lit(latest).cast("timestamp") - F.make_dt_interval(secs=F.lit(delay_seconds))
    return (averages.select("window_start", W.window_end(window_seconds), "sensor_id", "avg_uv_index")
            .filter(F.col("window_end") <= closed))


def reconcile_curated(spark: SparkSession, curated_path: str, expected: DataFrame) -> DataFrame:
    """Compare a stored curated table with the ``expected`` averages and correct it.

    Returns the windows that were ``missing``, ``extra`` or ``different``, with both
    averages. Of a table partitioned by ``day`` only the days with such windows are
    replaced; any other table is replaced as a whole, if it has any.
    """
    report_path = fresh_folder(spark, "reconciliation")
    stored = (spark.read.parquet(curated_path) if sinks.table_exists(spark, curated_path)
              else spark.createDataFrame([], schemas.CURATED))
    report = W.compare_averages(stored, expected)
    report.write.parquet(report_path)
    report = spark.read.schema(report.schema).parquet(report_path)
    day = F.to_date("window_start").alias("day")
    if "day" in stored.columns:
        days = [row.day for row in report.select(day).distinct().collect()]
        corrected = expected.select("*", day)
        sinks.replace_days(corrected.where(F.col("day").isin(days)), curated_path, days)
    elif not report.isEmpty():
        sinks.replace(expected, curated_path)
    return report


@job
def sensor_minute_peak_uv(spark: SparkSession, tables_dir: str, window_seconds: int = 60,
                          enriched_path: str | None = None) -> DataFrame:
    """Peak UV and reading count per sensor and one-minute publish-time window."""
    clean = clean_columns(spark, tables_dir, "publish_time", "sensor_id", "uv_index",
                          enriched_path=enriched_path)
    return W.window_peak_uv(clean, "publish_time", window_seconds)


@job
def sensor_minute_readings(spark: SparkSession, tables_dir: str, window_seconds: int = 60,
                           enriched_path: str | None = None) -> DataFrame:
    """Each sensor's clean readings per one-minute window, as one ordered list."""
    clean = clean_columns(spark, tables_dir, "sensor_id", *W.READING_STRUCT_FIELDS,
                          enriched_path=enriched_path)
    return W.window_reading_lists(clean, "publish_time", window_seconds)


@job
def sensor_minute_avg_event_time(spark: SparkSession, tables_dir: str,
                                 window_seconds: int = 60, enriched_path: str | None = None
                                ) -> DataFrame:
    """Mean UV per sensor and one-minute window of the device's own timestamp."""
    clean = clean_columns(spark, tables_dir, "timestamp", "sensor_id", "uv_index",
                          enriched_path=enriched_path)
    timed = S.with_event_time(clean).filter(F.col("event_time").isNotNull())
    return W.window_avg_uv(timed, "event_time", window_seconds)


@job
def sensor_minute_risk(spark: SparkSession, tables_dir: str, enriched_path: str | None = None
                       ) -> DataFrame:
    """One-minute averages rounded and graded into UV bands."""
    return W.minute_risk(sensor_minute_avg_uv(spark, tables_dir, enriched_path=enriched_path))


@job
def sensor_daily_risk_minutes(spark: SparkSession, tables_dir: str,
                              enriched_path: str | None = None) -> DataFrame:
    """Minutes per sensor and day spent in each exposure band."""
    return W.daily_risk_minutes(sensor_minute_risk(spark, tables_dir, enriched_path))


@job
def sensor_daily_peak_minute(spark: SparkSession, tables_dir: str,
                             enriched_path: str | None = None) -> DataFrame:
    """Per sensor and day, the minute with the highest average UV."""
    return W.daily_peak_minute(sensor_minute_avg_uv(spark, tables_dir,
                                                    enriched_path=enriched_path))


@job
def sensor_hourly_uv_summary(spark: SparkSession, tables_dir: str,
                             enriched_path: str | None = None) -> DataFrame:
    """Hourly count, mean, extremes and malfunction reports per sensor."""
    clean = clean_columns(spark, tables_dir, "publish_time", "sensor_id", "uv_index",
                          "error_code",
                          enriched_path=enriched_path)
    return S.hourly_uv_summary(clean)


@job
def sensor_hourly_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour and sensor: messages, clean, rejected and malfunction reports."""
    return S.hourly_quality(load_classified(spark, tables_dir))


@job
def sensor_latest_reading(spark: SparkSession, tables_dir: str,
                          enriched_path: str | None = None) -> DataFrame:
    """Current reading of every sensor with its rounded UV band."""
    clean = clean_columns(spark, tables_dir, "publish_time", "sensor_id", "uv_index",
                          enriched_path=enriched_path)
    return S.latest_per_sensor(clean)


@job
def sensor_clock_skew(spark: SparkSession, tables_dir: str, enriched_path: str | None = None
                     ) -> DataFrame:
    """Per sensor, the spread between publish time and the device's own clock."""
    clean = clean_columns(spark, tables_dir, "publish_time", "timestamp", "sensor_id",
                          enriched_path=enriched_path)
    return S.clock_skew(clean)


@job
def late_reading_report(spark: SparkSession, tables_dir: str, delay_seconds: int = 120,
                        window_seconds: int = 60) -> DataFrame:
    """Per sensor, readings that arrive behind a watermark of ``delay_seconds``."""
    clean = M.clean_readings(load_classified(spark, tables_dir))
    # Sized from the stored seq column alone, so the payloads are parsed once.
    return S.late_readings(clean, delay_seconds, window_seconds)


def rebuild_layers(spark: SparkSession, archive_path: str, enriched_path: str, curated_path: str,
                   days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Replace the enriched and curated tables by what the text archive gives.

    With ``days``, the first and the last one, only these publish dates are read and
    replaced. Returns, per publish date, the archived, clean and rejected messages,
    the sensors heard and the curated windows.
    """
    midnight = [dt.datetime(day.year, day.month, day.day) for day in days or ()]
    archive = (read_text_archive(spark, archive_path, midnight[0], midnight[1] + dt.timedelta(days=1)) if days
               else read_text_archive(spark, archive_path))
    archived = sinks.days_of(archive, "publish_time") if days else []

    def stored(rows: DataFrame, path: str, day: str) -> DataFrame:
        if days:
            sinks.replace_days(rows, path, archived, day)
        else:
            sinks.replace(rows, path, (day,))
        table = sinks.read_parquet(spark, path, rows.columns, rows.schema)
        return table.where(F.col(day).between(*days)) if days else table

    day = F.to_date("publish_time").alias("ingest_date")
    enriched = stored(M.clean_readings(M.classify_messages(archive)).select("*", day), enriched_path, "ingest_date")
    averages = W.window_avg_uv(enriched).withColumn("day", F.to_date("window_start"))
    curated = stored(averages, curated_path, "day")

    heard = (enriched.groupBy(day, "sensor_id").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("ingest_date").agg(F.sum("n").alias("clean"), F.count("sensor_id").alias("sensors")))
    windows = (curated.groupBy(F.col("day").alias("ingest_date"))
               .agg(F.count(F.lit(1)).alias("curated_windows")))
    return (archive.groupBy(day).agg(F.count(F.lit(1)).alias("messages"))
            .join(heard, "ingest_date", "left").join(windows, "ingest_date", "left")
            .na.fill(0, ["clean", "sensors", "curated_windows"])
            .select("ingest_date", "messages", "clean", (F.col("messages") - F.col("clean")).alias("rejected"),
                    "sensors", "curated_windows"))


@job
def layers_rebuild_from_raw(spark: SparkSession, tables_dir: str, root: str | None = None,
                            source_format: str = "parquet", options: dict[str, str] | None = None
                            ) -> DataFrame:
    """Archive the messages as text, then rebuild both tables from the archive alone."""
    root = root or fresh_folder(spark, "rebuild")
    messages = read_files(spark, table_path(tables_dir, "uv_messages"), schemas.MESSAGES, source_format,
                          options)
    write_text_archive(messages, f"{root}/archive")
    return rebuild_layers(spark, f"{root}/archive", f"{root}/enriched", f"{root}/curated")


@job
def message_delay_alerts(spark: SparkSession, tables_dir: str, interval: str = "1 hour",
                         limit: str = "2 minutes", share: str = "0.02",
                         alerts_path: str | None = None) -> DataFrame:
    """Hours in which too many messages came late, written to an alerts table.

    A rerun replaces all days of its messages, also those that have no alert any more.
    """
    messages = read_table(spark, tables_dir, "uv_messages")
    alerts = S.delay_alerts(messages, interval, limit, share)
    alerts_path = alerts_path or fresh_folder(spark, "delay-alerts")
    sinks.replace_days(alerts.withColumn("day", F.to_date("window_start")), alerts_path,
                       sinks.days_of(messages, "publish_time"))
    return sinks.read_parquet(spark, alerts_path, alerts.columns, alerts.schema)


@job
def area_protection_advice(spark: SparkSession, tables_dir: str, advice_path: str | None = None,
                           enriched_path: str | None = None) -> DataFrame:
    """Peak UV and protective advice per area and hour, as a table replaced on each run."""
    advice = S.area_advice(clean_columns(spark, tables_dir, "publish_time", "sensor_id", "uv_index",
                                         "latitude", "longitude", enriched_path=enriched_path))
    advice_path = advice_path or fresh_folder(spark, "area-advice")
    sinks.replace(advice, advice_path)
    return sinks.read_parquet(spark, advice_path, advice.columns, advice.schema)


@job
def sensor_daily_uv_dose(spark: SparkSession, tables_dir: str, longest_seconds: int = 60,
                         enriched_path: str | None = None) -> DataFrame:
    """Skin-reddening UV dose per sensor and day in the sensor's local time."""
    clean = clean_columns(spark, tables_dir, "publish_time", "sensor_id", "uv_index", "longitude",
                          enriched_path=enriched_path)
    return H.daily_dose(clean, longest_seconds)


@job
def approx_active_sensors_per_hour(spark: SparkSession, tables_dir: str,
                                   enriched_path: str | None = None) -> DataFrame:
    """Readings and estimated distinct reporting sensors per UTC hour."""
    clean = clean_columns(spark, tables_dir, "publish_time", "sensor_id",
                          enriched_path=enriched_path)
    return S.approx_active_sensors(clean)


@job
def approx_hourly_uv_percentiles(spark: SparkSession, tables_dir: str,
                                 enriched_path: str | None = None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of finite UV per UTC hour."""
    clean = clean_columns(spark, tables_dir, "publish_time", "uv_index",
                          enriched_path=enriched_path)
    return S.approx_uv_percentiles(clean)


@job
def sensor_position_spread(spark: SparkSession, tables_dir: str,
                           enriched_path: str | None = None) -> DataFrame:
    """Per sensor id, how many distinct positions it reports from."""
    clean = clean_columns(spark, tables_dir, "sensor_id", "latitude", "longitude",
                          enriched_path=enriched_path)
    return S.position_spread(clean)


@job
def message_replay(spark: SparkSession, tables_dir: str, output_path: str | None = None
                   ) -> DataFrame:
    """Publish clean readings back as JSON messages, in the format the stream reads.

    The messages are written as Parquet files in the envelope schema, which
    ``streaming.telemetry.message_stream`` reads as a source. Messages that the
    folder holds already are not published again.
    """
    replay = S.replay_messages(clean_readings(spark, tables_dir))
    output_path = output_path or fresh_folder(spark, "replay")
    sinks.append_missing(replay, output_path, ["seq"])
    return sinks.read_parquet(spark, output_path, ["seq", "publish_time", "payload"],
                              schemas.MESSAGES)


CURATED_TABLE_COLUMNS = ["window_start", "window_end", "sensor_id", "avg_uv_index"]


@job
def curated_backfill_by_day(spark: SparkSession, tables_dir: str, first_day=None,
                            last_day=None, curated_path: str | None = None,
                            window_seconds: int = 60) -> DataFrame:
    """Recompute one-minute averages for a range of UTC days and replace those days.

    The curated table is partitioned by the day of ``window_start``; a dynamic
    partition overwrite replaces exactly the recomputed days and leaves all
    others untouched, so running twice leaves the same table. A stored day that
    has no readings any more is emptied. Without bounds every day is recomputed.
    """
    messages = load_messages(spark, tables_dir)
    # Bounds on the stored column itself reach the scan (file and row-group
    # skipping); a bound on a derived date would not.
    if first_day is not None:
        messages = messages.filter(F.col("publish_time") >= F.to_timestamp(F.lit(first_day)))
    if last_day is not None:
        messages = messages.filter(
            F.col("publish_time") < F.to_timestamp(F.date_add(F.lit(last_day), 1)))
    clean = M.distinct_seq(M.clean_readings(M.classify_messages(messages)).select(
        "seq", "publish_time", "sensor_id", "uv_index"))
    averages = W.window_avg_uv(clean, "publish_time", window_seconds).withColumn(
        "day", F.to_date("window_start"))
    curated_path = curated_path or fresh_folder(spark, "curated")
    if sinks.table_exists(spark, curated_path):
        stored = spark.read.schema(T_CURATED_DAY).parquet(curated_path).select("day").distinct()
        if first_day is not None:
            stored = stored.filter(F.col("day") >= F.lit(first_day))
        if last_day is not None:
            stored = stored.filter(F.col("day") <= F.lit(last_day))
        sinks.replace_days(averages, curated_path, [row.day for row in stored.collect()])
    else:
        sinks.replace_partitions(averages, curated_path, ("day",))
    out = spark.read.schema(T_CURATED_DAY).parquet(curated_path) \
        if sinks.table_exists(spark, curated_path) else spark.createDataFrame([], T_CURATED_DAY)
    if first_day is not None:
        out = out.filter(F.col("day") >= F.lit(first_day))
    if last_day is not None:
        out = out.filter(F.col("day") <= F.lit(last_day))
    return out.select(*CURATED_TABLE_COLUMNS)


T_CURATED_DAY = StructType(schemas.CURATED.fields + [StructField("day", DateType())])


# Reference SQL (DuckDB dialect) over the stored tables as views of the same
# names; tests compare each with the job of the same name. DuckDB's JSON reader
# accepts NaN and Infinity tokens and rejects text after the document, as the
# cleaning rules do.
def _measure_sql(key: str) -> str:
    v = f"json_extract_string(txt, '$.{key}')"
    trimmed = rf"regexp_replace({v}, '^\s+|\s+$', '', 'g')"
    return rf"""CASE
      WHEN t_{key} = 'BOOLEAN' THEN CASE WHEN {v} = 'true' THEN 1.0 ELSE 0.0 END
      WHEN t_{key} IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'UHUGEINT', 'DOUBLE')
        THEN TRY_CAST({v} AS DOUBLE)
      WHEN t_{key} = 'VARCHAR' THEN CASE
        WHEN regexp_full_match({trimmed},
          '[+-]?([0-9](_?[0-9])*(\.([0-9](_?[0-9])*)?)?|\.[0-9](_?[0-9])*)([eE][+-]?[0-9](_?[0-9])*)?')
          THEN TRY_CAST(replace({trimmed}, '_', '') AS DOUBLE)
        WHEN regexp_full_match(lower({trimmed}), '[+-]?(nan|inf|infinity)')
          THEN TRY_CAST({trimmed} AS DOUBLE) END
    END"""


def _text_sql(key: str) -> str:
    return (f"CASE WHEN t_{key} = 'VARCHAR' THEN json_extract_string(txt, '$.{key}') "
            f"WHEN t_{key} IS NOT NULL AND t_{key} <> 'NULL' "
            f"THEN CAST(json_extract(txt, '$.{key}') AS VARCHAR) END")


_KEYS = ["timestamp", "sensor_id", "uv_index", "latitude", "longitude", "temperature",
         "error_code"]
_MEASURES = ["uv_index", "latitude", "longitude", "temperature"]
_REQUIRED = ["timestamp", "sensor_id", "uv_index", "latitude", "longitude", "temperature"]

JUDGED_MESSAGES_SQL = f"""
WITH m AS (SELECT DISTINCT seq, publish_time, payload FROM uv_messages),
t AS (SELECT *, TRY(decode(payload)) AS txt FROM m),
o AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt)
                     THEN json_type(txt) = 'OBJECT' ELSE FALSE END AS is_object FROM t),
k AS (SELECT *, {", ".join(f"CASE WHEN is_object THEN json_type(txt, '$.{key}') END AS t_{key}"
                           for key in _KEYS)} FROM o),
v AS (SELECT *, {", ".join(f"{_measure_sql(key)} AS {key}" for key in _MEASURES)},
             {", ".join(f"{_text_sql(key)} AS {key}"
                        for key in ["timestamp", "sensor_id", "error_code"])} FROM k)
SELECT *,
  CASE WHEN txt IS NULL THEN 'not_utf8'
       WHEN NOT is_object THEN 'not_json_object'
       WHEN {" OR ".join(f"t_{key} IS NULL OR t_{key} = 'NULL'" for key in _REQUIRED)}
         THEN 'missing_field'
       WHEN {" OR ".join(f"{key} IS NULL" for key in _MEASURES)} THEN 'not_numeric'
  END AS reject_reason
FROM v
"""

ENRICHED_READINGS_SQL = f"""
SELECT seq, publish_time, timestamp, sensor_id, uv_index, latitude, longitude, temperature,
       error_code
FROM ({JUDGED_MESSAGES_SQL}) WHERE reject_reason IS NULL
"""

REJECTED_MESSAGES_SQL = f"""
SELECT seq, publish_time, payload, reject_reason
FROM ({JUDGED_MESSAGES_SQL}) WHERE reject_reason IS NOT NULL
"""

RAW_MESSAGE_ARCHIVE_SQL = """
SELECT DISTINCT seq, publish_time, CAST(publish_time AT TIME ZONE 'UTC' AS DATE) AS ingest_date,
       to_timestamp(floor(epoch_us(publish_time) / 60000000) * 60) AS window_start, payload
FROM uv_messages
"""

_CLEAN_WINDOWED_SQL = f"""
SELECT *, to_timestamp(floor(epoch_us(publish_time) / 60000000) * 60) AS window_start,
       to_timestamp(floor(epoch_us(publish_time) / 3600000000) * 3600) AS hour_start
FROM ({ENRICHED_READINGS_SQL})
"""

SENSOR_MINUTE_AVG_UV_SQL = f"""
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, sensor_id,
       avg(uv_index) AS avg_uv_index
FROM ({_CLEAN_WINDOWED_SQL}) GROUP BY window_start, sensor_id
"""

CURATED_BACKFILL_BY_DAY_SQL = SENSOR_MINUTE_AVG_UV_SQL

SENSOR_MINUTE_AVG_CLOSED_SQL = f"""
SELECT * FROM ({SENSOR_MINUTE_AVG_UV_SQL}) WHERE window_end <=
  (SELECT max(publish_time) FROM ({ENRICHED_READINGS_SQL})) - INTERVAL 120 SECOND
"""

SENSOR_MINUTE_PEAK_UV_SQL = f"""
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, sensor_id,
       max(uv_index) AS max_uv_index, count(*) AS reading_count
FROM ({_CLEAN_WINDOWED_SQL}) GROUP BY window_start, sensor_id
"""

_RISK_OF_ROUNDED_SQL = """
CASE WHEN rounded_uv IS NULL OR isnan(rounded_uv) OR isinf(rounded_uv) OR rounded_uv < 0
       THEN NULL
     WHEN rounded_uv <= 2.9 THEN 'low' WHEN rounded_uv <= 5.9 THEN 'moderate'
     WHEN rounded_uv <= 7.9 THEN 'high' WHEN rounded_uv <= 10.9 THEN 'very_high'
     ELSE 'extreme' END
"""

_COLOUR_OF_RISK_SQL = """
CASE risk WHEN 'low' THEN 'green' WHEN 'moderate' THEN '#f0e223' WHEN 'high' THEN 'orange'
          WHEN 'very_high' THEN 'red' WHEN 'extreme' THEN 'purple' END
"""

_ROUNDED_SQL = ("CASE WHEN isnan({x}) OR isinf({x}) THEN {x} "
                "ELSE round_even({x} * 100, 0) / 100 END")

SENSOR_MINUTE_RISK_SQL = f"""
SELECT window_start, sensor_id, avg_uv_index, rounded_uv, risk, {_COLOUR_OF_RISK_SQL} AS colour
FROM (SELECT *, {_RISK_OF_ROUNDED_SQL} AS risk
      FROM (SELECT *, {_ROUNDED_SQL.format(x="round(avg_uv_index, 9)")} AS rounded_uv
            FROM ({SENSOR_MINUTE_AVG_UV_SQL})))
"""

SENSOR_DAILY_RISK_MINUTES_SQL = f"""
SELECT sensor_id, CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) FILTER (WHERE risk = 'low') AS low,
       count(*) FILTER (WHERE risk = 'moderate') AS moderate,
       count(*) FILTER (WHERE risk = 'high') AS high,
       count(*) FILTER (WHERE risk = 'very_high') AS very_high,
       count(*) FILTER (WHERE risk = 'extreme') AS extreme,
       count(*) FILTER (WHERE risk IS NULL) AS unbanded
FROM ({SENSOR_MINUTE_RISK_SQL}) GROUP BY sensor_id, day
"""

SENSOR_DAILY_PEAK_MINUTE_SQL = f"""
WITH a AS (SELECT *, CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS day
           FROM ({SENSOR_MINUTE_AVG_UV_SQL})),
ranked AS (SELECT *, row_number() OVER (PARTITION BY sensor_id, day
                                        ORDER BY avg_uv_index DESC, window_start) AS rn
           FROM a WHERE NOT isnan(avg_uv_index)),
counts AS (SELECT sensor_id, day, count(*) AS windows FROM a GROUP BY sensor_id, day)
SELECT r.sensor_id, r.day, r.window_start AS peak_window_start, r.avg_uv_index AS peak_avg_uv,
       c.windows
FROM ranked r JOIN counts c USING (sensor_id, day) WHERE rn = 1
"""

SENSOR_HOURLY_UV_SUMMARY_SQL = f"""
SELECT sensor_id, hour_start, count(*) AS readings,
       avg(uv_index) AS avg_uv,
       min(uv_index) AS min_uv, max(uv_index) AS max_uv,
       count(*) FILTER (WHERE error_code = 'SENSOR_MALFUNCTION') AS malfunctions
FROM ({_CLEAN_WINDOWED_SQL}) GROUP BY sensor_id, hour_start
"""

SENSOR_HOURLY_QUALITY_SQL = f"""
SELECT to_timestamp(floor(epoch_us(publish_time) / 3600000000) * 3600) AS hour_start,
       CASE WHEN t_sensor_id = 'VARCHAR' THEN sensor_id END AS sid,
       count(*) AS messages, count(*) FILTER (WHERE reject_reason IS NULL) AS clean,
       count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE t_error_code = 'VARCHAR' AND error_code = 'SENSOR_MALFUNCTION')
         AS malfunction
FROM ({JUDGED_MESSAGES_SQL}) GROUP BY hour_start, sid
"""

SENSOR_LATEST_READING_SQL = f"""
SELECT sensor_id, seq, publish_time, uv_index, rounded_uv, risk, {_COLOUR_OF_RISK_SQL} AS colour
FROM (SELECT *, {_RISK_OF_ROUNDED_SQL} AS risk
      FROM (SELECT *, {_ROUNDED_SQL.format(x="uv_index")} AS rounded_uv,
                   row_number() OVER (PARTITION BY sensor_id
                                      ORDER BY publish_time DESC, seq DESC) AS rn
            FROM ({ENRICHED_READINGS_SQL})))
WHERE rn = 1
"""

_EVENT_TIME_SQL = r"""
CASE WHEN regexp_full_match(timestamp,
       '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|\+00:00)?')
     THEN TRY_CAST(regexp_replace(timestamp, '(Z|\+00:00)$', '') AS TIMESTAMP) END
"""

SENSOR_CLOCK_SKEW_SQL = f"""
SELECT sensor_id, count(*) AS readings, count(*) FILTER (WHERE event_time IS NULL) AS unparsed,
       min(offset_s) AS min_offset_seconds, max(offset_s) AS max_offset_seconds
FROM (SELECT *, (epoch_us(publish_time) - epoch_us(event_time)) / 1e6 AS offset_s
      FROM (SELECT *, {_EVENT_TIME_SQL} AS event_time FROM ({ENRICHED_READINGS_SQL})))
GROUP BY sensor_id
"""

SENSOR_MINUTE_AVG_EVENT_TIME_SQL = f"""
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, sensor_id,
       avg(uv_index) AS avg_uv_index
FROM (SELECT *, to_timestamp(floor(epoch_us(event_time) / 60000000) * 60) AS window_start
      FROM (SELECT *, {_EVENT_TIME_SQL} AS event_time FROM ({ENRICHED_READINGS_SQL}))
      WHERE event_time IS NOT NULL)
GROUP BY window_start, sensor_id
"""

LATE_READING_REPORT_SQL = f"""
SELECT sensor_id, count(*) AS readings, count(*) FILTER (WHERE late) AS late_readings,
       max(lag_s) FILTER (WHERE late) AS max_lag_seconds
FROM (SELECT *,
        m IS NOT NULL AND to_timestamp(floor(epoch_us(publish_time) / 60000000) * 60 + 60)
                          <= m - INTERVAL 2 MINUTE AS late,
        (epoch_us(m) - epoch_us(publish_time)) / 1e6 AS lag_s
      FROM (SELECT *, max(publish_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                                              AND 1 PRECEDING) AS m
            FROM ({ENRICHED_READINGS_SQL})))
GROUP BY sensor_id
"""

SENSOR_POSITION_SPREAD_SQL = f"""
SELECT sensor_id, sum(n) AS readings, count(*) AS positions, count(*) > 1 AS shared
FROM (SELECT sensor_id, round(latitude, 2) AS lat, round(longitude, 2) AS lon, count(*) AS n
      FROM ({ENRICHED_READINGS_SQL}) GROUP BY ALL)
GROUP BY sensor_id
"""

SENSOR_MINUTE_READINGS_SQL = f"""
SELECT window_start, sensor_id,
       list({{'seq': seq, 'publish_time': publish_time, 'uv_index': uv_index,
              'latitude': latitude, 'longitude': longitude, 'temperature': temperature,
              'error_code': error_code}} ORDER BY publish_time, seq) AS readings
FROM ({_CLEAN_WINDOWED_SQL}) GROUP BY window_start, sensor_id
"""

# The job estimates the distinct count with a sketch; this states the exact
# count it estimates (the sketch is exact below a few thousand ids).
APPROX_ACTIVE_SENSORS_PER_HOUR_SQL = f"""
SELECT hour_start, count(*) AS readings, count(DISTINCT sensor_id) AS active_sensors
FROM ({_CLEAN_WINDOWED_SQL}) GROUP BY hour_start
"""

MESSAGE_DELAY_ALERTS_SQL = """
WITH m AS (SELECT DISTINCT seq, publish_time FROM uv_messages),
a AS (SELECT publish_time, max(publish_time) OVER (ORDER BY seq) AS arrived FROM m),
d AS (SELECT date_trunc('hour', arrived AT TIME ZONE 'UTC') AS h,
             (epoch_us(arrived) - epoch_us(publish_time)) / 1e6 AS delay FROM a)
SELECT h AT TIME ZONE 'UTC' AS window_start, (h + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS window_end,
       count(*) AS messages, count(*) FILTER (WHERE delay > 120) AS delayed,
       max(delay) AS max_delay_seconds
FROM d GROUP BY h HAVING count(*) FILTER (WHERE delay > 120) * 100 > count(*) * 2
"""

AREA_PROTECTION_ADVICE_SQL = f"""
WITH a AS (
  SELECT CAST(floor(latitude) AS INTEGER) AS lat_cell, CAST(floor(longitude) AS INTEGER) AS lon_cell,
    date_trunc('hour', publish_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(*) AS readings, count(DISTINCT sensor_id) AS sensors, max(uv_index) AS peak_uv
  FROM ({ENRICHED_READINGS_SQL})
  WHERE isfinite(uv_index) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  GROUP BY ALL),
g AS (
  SELECT *, {_RISK_OF_ROUNDED_SQL} AS risk
  FROM (SELECT *, {_ROUNDED_SQL.format(x="round(peak_uv, 9)")} AS rounded_uv FROM a))
SELECT lat_cell, lon_cell, hour_start, readings, sensors, peak_uv, risk, {_COLOUR_OF_RISK_SQL} AS colour,
  CASE risk WHEN 'low' THEN 'no measures' WHEN 'moderate' THEN 'sunscreen'
            WHEN 'high' THEN 'sunscreen, hat' WHEN 'very_high' THEN 'sunscreen, hat, UV-A/B glasses'
            WHEN 'extreme' THEN 'sunscreen, hat, UV-A/B glasses, limited time in the sun'
  END AS advice
FROM g
"""

LAYERS_REBUILD_FROM_RAW_SQL = f"""
WITH m AS (
  SELECT CAST(publish_time AT TIME ZONE 'UTC' AS DATE) AS ingest_date, count(*) AS messages
  FROM (SELECT DISTINCT seq, publish_time FROM uv_messages) GROUP BY ALL),
c AS (
  SELECT CAST(publish_time AT TIME ZONE 'UTC' AS DATE) AS ingest_date, count(*) AS clean,
    count(DISTINCT sensor_id) AS sensors
  FROM ({ENRICHED_READINGS_SQL}) GROUP BY ALL),
w AS (
  SELECT CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS ingest_date, count(*) AS windows
  FROM ({SENSOR_MINUTE_AVG_UV_SQL}) GROUP BY ALL)
SELECT ingest_date, messages, coalesce(clean, 0), messages - coalesce(clean, 0), coalesce(sensors, 0),
  coalesce(windows, 0)
FROM m LEFT JOIN c USING (ingest_date) LEFT JOIN w USING (ingest_date)
"""

USABLE_READINGS_SQL = f"""
SELECT *, (publish_time AT TIME ZONE 'UTC')
    + to_hours(CAST(round_even(longitude / 15, 0) AS BIGINT)) AS local_time
FROM ({ENRICHED_READINGS_SQL}) WHERE isfinite(uv_index) AND longitude BETWEEN -180 AND 180
"""

SENSOR_DAILY_UV_DOSE_SQL = f"""
SELECT sensor_id, CAST(local_time AS DATE) AS day, count(*) AS readings, sum(held) AS covered_seconds,
       sum(greatest(uv_index, 0) * held * 0.025) AS dose
FROM (SELECT *, least(60, coalesce((epoch_us(lead(publish_time) OVER (PARTITION BY sensor_id ORDER BY publish_time, seq))
                                    - epoch_us(publish_time)) / 1e6, 60)) AS held
      FROM ({USABLE_READINGS_SQL}))
GROUP BY ALL
"""
