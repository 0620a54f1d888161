"""Batch jobs over device requests and the stored reading log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uvlake.operators import devices as D
from uvlake.operators import readings as R
from uvlake.plans import job
from uvlake.session import fresh_folder
from uvlake.sources import schemas, sinks
from uvlake.sources.tables import greatest_value, read_table


@job
def load_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reading_log")


@job
def load_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "device_requests")


VALIDATED_COLUMNS = ["seq", "device_id", "received_at", "status", "sensor_value", "uv_index",
                     "id", "date", "time"]


@job
def device_request_ingest(spark: SparkSession, tables_dir: str, reading_log_path: str | None = None,
                          rejects_path: str | None = None) -> DataFrame:
    """Validate every request; accepted ones are appended to a reading log."""
    folder = fresh_folder(spark, "device-ingest")
    # Requests are parsed once; the log, the rejects and the result read the outcome.
    outcome = D.validate_requests(load_requests(spark, tables_dir))
    sinks.append(outcome, f"{folder}/validated")
    validated = sinks.read_parquet(spark, f"{folder}/validated", VALIDATED_COLUMNS, outcome.schema)
    write_ingest(validated, reading_log_path or f"{folder}/reading_log",
                 rejects_path or f"{folder}/rejected_requests")
    return validated


@job
def reading_log_load(spark: SparkSession, tables_dir: str, log_path: str | None = None) -> DataFrame:
    """Load accepted requests into the log at ``log_path`` and return the whole log.

    A log that does not exist yet starts as a copy of the stored readings. New
    readings get ids above all those in the log, in the order of their requests,
    and keep the request's ``seq``, by which a rerun knows them.
    """
    log_path = log_path or fresh_folder(spark, "reading-log")
    if not sinks.table_exists(spark, log_path):
        sinks.append(load_readings(spark, tables_dir).withColumn("request_seq", F.lit(None).cast("long")),
                     log_path)
    log = spark.read.schema(schemas.LOADED_LOG).parquet(log_path)
    accepted = D.accepted_readings(D.validate_requests(load_requests(spark, tables_dir)))
    known = log.where("request_seq is not null").select("request_seq")
    new = accepted.withColumnRenamed("id", "request_seq").join(known, "request_seq", "left_anti").persist()
    try:
        highest, first = log.agg(F.max("id")).first()[0] or 0, new.agg(F.min("request_seq")).first()[0]
        if first is not None:
            ids = F.col("request_seq") + F.lit(highest + 1 - first)
            sinks.append(new.withColumn("id", ids).select(*schemas.LOADED_LOG.fieldNames()), log_path)
    finally:
        new.unpersist()
    return spark.read.schema(schemas.LOADED_LOG).parquet(log_path)


def write_ingest(validated: DataFrame, reading_log_path: str, rejects_path: str) -> None:
    """Append ok rows to the reading log and the others to the rejects table.

    Both tables are keyed by the request ``seq`` (the reading id) and partitioned
    by day, so a rerun over the same requests appends nothing twice.
    """
    accepted = D.accepted_readings(validated)
    sinks.append_new(accepted, reading_log_path, "id", "date")
    rejected = D.rejected_requests(validated).withColumn("day", F.to_date("received_at"))
    sinks.append_new(rejected, rejects_path, "seq", "day")


@job
def device_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and day: request outcomes and UV exposure."""
    return D.daily_summary(D.validate_requests(load_requests(spark, tables_dir)))


@job
def adc_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored reading with its recomputed UV index and agreement flag."""
    return R.adc_calibration(load_readings(spark, tables_dir))


@job
def device_calibration_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device, how often stored UV disagrees with the ADC calibration."""
    return R.calibration_mismatch_by_device(load_readings(spark, tables_dir))


@job
def device_daily_calibration_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and day of arrival, the share of readings that calibration disagrees with."""
    return R.daily_calibration_drift(load_readings(spark, tables_dir),
                                     read_table(spark, tables_dir, "reading_arrivals"))


@job
def latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reading with the highest id.

    The id comes from the footers of the log's files, so that only the part of the
    log that can hold it is read.
    """
    newest = greatest_value(spark, tables_dir, "reading_log", "id")
    return R.latest_reading(load_readings(spark, tables_dir).where(F.col("id") == F.lit(newest)))


@job
def recent_readings(spark: SparkSession, tables_dir: str, n: int = R.DEFAULT_RECENT
                    ) -> DataFrame:
    """The ``n`` newest readings, numbered from the newest."""
    return R.recent_readings(load_readings(spark, tables_dir), n)


@job
def recent_readings_as_shown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recent list as the dashboard shows it, one entry shorter than it keeps room for."""
    return R.recent_readings(load_readings(spark, tables_dir), R.SHOWN_RECENT)


@job
def reading_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device, whether readings were stored in the order in which they came in."""
    return R.reading_order(load_readings(spark, tables_dir),
                           read_table(spark, tables_dir, "reading_arrivals"))


@job
def recent_readings_per_device(spark: SparkSession, tables_dir: str,
                               n: int = R.DEFAULT_RECENT) -> DataFrame:
    """For every device, its ``n`` newest readings numbered from the newest."""
    return R.recent_readings_per_key(load_readings(spark, tables_dir), n)


@job
def reading_risk_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored reading graded into a band with colour and advice."""
    return R.graded(load_readings(spark, tables_dir))


@job
def device_status_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's latest graded reading and its reading count."""
    return R.status_board(load_readings(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the stored tables as views of the same
# names; tests compare each with the job of the same name.
_CALIBRATED_SQL = """
SELECT *,
  CASE WHEN sensor_value IS NULL OR isnan(sensor_value) THEN NULL
       ELSE CAST(CASE WHEN trunc(sensor_value) >= 0 THEN floor(trunc(sensor_value) * 15 / 4095)
                      ELSE -floor(-trunc(sensor_value) * 15 / 4095) END AS INTEGER)
  END AS calibrated_uv
FROM reading_log
"""

ADC_CALIBRATION_SQL = f"""
SELECT id, device_id, sensor_value, uv_index, calibrated_uv,
  CASE WHEN calibrated_uv IS NULL THEN NULL WHEN isnan(uv_index) THEN FALSE
       ELSE calibrated_uv = uv_index END AS matches
FROM ({_CALIBRATED_SQL})
"""

DEVICE_DAILY_CALIBRATION_DRIFT_SQL = f"""
SELECT device_id, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS readings,
  count(matches) AS checked, count(*) FILTER (WHERE NOT matches) AS mismatches,
  CASE WHEN count(matches) > 0
       THEN (count(*) FILTER (WHERE NOT matches))::DOUBLE / count(matches) END AS mismatch_share
FROM ({ADC_CALIBRATION_SQL}) LEFT JOIN reading_arrivals USING (id) GROUP BY ALL
"""

DEVICE_CALIBRATION_MISMATCH_SQL = f"""
SELECT device_id, count(*) AS readings, count(matches) AS checked,
  count(*) FILTER (WHERE matches = FALSE) AS mismatches,
  CASE WHEN count(matches) > 0
       THEN (count(*) FILTER (WHERE matches = FALSE))::DOUBLE / count(matches) END
    AS mismatch_share,
  max(sensor_value) FILTER (WHERE NOT isnan(sensor_value)) AS max_sensor_value
FROM ({ADC_CALIBRATION_SQL}) GROUP BY device_id
"""

LATEST_READING_SQL = """
SELECT (SELECT sensor_value FROM reading_log ORDER BY id DESC LIMIT 1) AS sensor_value,
       (SELECT uv_index FROM reading_log ORDER BY id DESC LIMIT 1) AS uv_index
"""

RECENT_READINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS position, id, sensor_value,
       uv_index
FROM reading_log ORDER BY id DESC LIMIT 10
"""

RECENT_READINGS_AS_SHOWN_SQL = f"SELECT * FROM ({RECENT_READINGS_SQL}) WHERE position <= 9"

READING_ORDER_AUDIT_SQL = """
WITH r AS (
  SELECT device_id, id, received_at,
    max(received_at) OVER (PARTITION BY device_id ORDER BY id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM reading_log LEFT JOIN reading_arrivals USING (id)),
d AS (
  SELECT device_id, count(*) AS readings, count(received_at) AS timed,
    max(id) FILTER (WHERE received_at IS NOT NULL) AS latest_by_id,
    (list(id ORDER BY received_at DESC, id DESC) FILTER (WHERE received_at IS NOT NULL))[1]
      AS latest_by_time,
    count(*) FILTER (WHERE received_at < before) AS out_of_order
  FROM r GROUP BY device_id)
SELECT device_id, readings, timed, latest_by_id, latest_by_time,
  latest_by_id = latest_by_time AS agrees, out_of_order FROM d
"""

RECENT_READINGS_PER_DEVICE_SQL = """
SELECT device_id, position, id, sensor_value, uv_index FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY device_id ORDER BY id DESC) AS INTEGER)
    AS position
  FROM reading_log) WHERE position <= 10
"""

_GRADED_SQL = """
SELECT *,
  CASE risk WHEN 'low' THEN 'green' WHEN 'moderate' THEN '#f0e223' WHEN 'high' THEN 'orange'
            WHEN 'very_high' THEN 'red' WHEN 'extreme' THEN 'purple' END AS colour,
  CASE risk WHEN 'low' THEN 'no measures' WHEN 'moderate' THEN 'sunscreen'
            WHEN 'high' THEN 'sunscreen, hat'
            WHEN 'very_high' THEN 'sunscreen, hat, UV-A/B glasses'
            WHEN 'extreme' THEN 'sunscreen, hat, UV-A/B glasses, limited time in the sun'
  END AS advice
FROM (
  SELECT *,
    CASE WHEN sensor_value IS NULL OR uv_index IS NULL THEN 'no_data'
         WHEN isnan(sensor_value) OR sensor_value < 0 THEN NULL
         WHEN sensor_value <= 819 THEN 'low' WHEN sensor_value <= 1638 THEN 'moderate'
         WHEN sensor_value <= 2457 THEN 'high' WHEN sensor_value <= 3276 THEN 'very_high'
         WHEN sensor_value <= 4095 THEN 'extreme' END AS risk
  FROM reading_log)
"""

READING_RISK_STATUS_SQL = f"""
SELECT id, device_id, sensor_value, uv_index, risk, colour, advice FROM ({_GRADED_SQL})
"""

DEVICE_STATUS_BOARD_SQL = f"""
SELECT device_id, id, sensor_value, uv_index, risk, colour, advice, readings FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY id DESC) AS rn,
         count(*) OVER (PARTITION BY device_id) AS readings
  FROM ({_GRADED_SQL})) WHERE rn = 1
"""

_REQUEST_PAIRS_SQL = r"""
SELECT seq, device_id, received_at,
  list_transform(
    string_split(regexp_extract(url, '^[^?#]*\?([^#]*)', 1), '&'),
    lambda x: {'name': url_decode(replace(CASE WHEN strpos(x, '=') > 0
                                          THEN substr(x, 1, strpos(x, '=') - 1) ELSE x END,
                                     '+', ' ')),
          'value': url_decode(replace(CASE WHEN strpos(x, '=') > 0
                                           THEN substr(x, strpos(x, '=') + 1) ELSE '' END,
                                      '+', ' '))}) AS pairs
FROM device_requests
"""

_NUMBER_SQL = r"""
CASE WHEN regexp_full_match(trim({v}),
       '[+-]?([0-9](_?[0-9])*(\.([0-9](_?[0-9])*)?)?|\.[0-9](_?[0-9])*)([eE][+-]?[0-9](_?[0-9])*)?')
     THEN CAST(replace(trim({v}), '_', '') AS DOUBLE)
     WHEN regexp_full_match(lower(trim({v})), '[+-]?(nan|inf|infinity)')
     THEN CAST(trim({v}) AS DOUBLE) END
"""

_VALIDATED_SQL = f"""
SELECT seq, device_id, received_at,
  CASE WHEN NOT sv_present OR NOT uv_present THEN 'missing'
       WHEN sv IS NULL OR uv IS NULL THEN 'invalid' ELSE 'ok' END AS status,
  sv, uv
FROM (
  SELECT seq, device_id, received_at,
    len(list_filter(pairs, lambda p: p.name = 'sensor_value')) > 0 AS sv_present,
    len(list_filter(pairs, lambda p: p.name = 'uv_index')) > 0 AS uv_present,
    {_NUMBER_SQL.format(v="list_filter(pairs, lambda p: p.name = 'sensor_value')[1].value")} AS sv,
    {_NUMBER_SQL.format(v="list_filter(pairs, lambda p: p.name = 'uv_index')[1].value")} AS uv
  FROM ({_REQUEST_PAIRS_SQL}))
"""

DEVICE_REQUEST_INGEST_SQL = f"""
SELECT seq, device_id, received_at, status,
  CASE WHEN status = 'ok' THEN sv END AS sensor_value,
  CASE WHEN status = 'ok' THEN uv END AS uv_index,
  CASE WHEN status = 'ok' THEN seq END AS id,
  CASE WHEN status = 'ok' THEN CAST(received_at AT TIME ZONE 'UTC' AS DATE) END AS date,
  CASE WHEN status = 'ok' THEN strftime(received_at AT TIME ZONE 'UTC', '%H:%M:%S.%f') END
    AS time
FROM ({_VALIDATED_SQL})
"""

DEVICE_DAILY_SUMMARY_SQL = f"""
SELECT device_id, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS requests,
  count(*) FILTER (WHERE status = 'ok') AS ok,
  count(*) FILTER (WHERE status = 'missing') AS missing,
  count(*) FILTER (WHERE status = 'invalid') AS invalid,
  max(uv) FILTER (WHERE status = 'ok' AND NOT isnan(uv)) AS max_uv_index,
  avg(CASE WHEN status = 'ok' AND NOT isnan(uv) THEN uv END)
    AS avg_uv_index,
  CASE WHEN max(sv) FILTER (WHERE status = 'ok' AND sv BETWEEN 0 AND 4095) IS NULL THEN NULL
       WHEN max(sv) FILTER (WHERE status = 'ok' AND sv BETWEEN 0 AND 4095) <= 819 THEN 'low'
       WHEN max(sv) FILTER (WHERE status = 'ok' AND sv BETWEEN 0 AND 4095) <= 1638
         THEN 'moderate'
       WHEN max(sv) FILTER (WHERE status = 'ok' AND sv BETWEEN 0 AND 4095) <= 2457 THEN 'high'
       WHEN max(sv) FILTER (WHERE status = 'ok' AND sv BETWEEN 0 AND 4095) <= 3276
         THEN 'very_high'
       ELSE 'extreme' END AS peak_risk
FROM ({_VALIDATED_SQL}) GROUP BY device_id, day
"""

READING_LOG_LOAD_SQL = f"""
WITH ok AS (SELECT * FROM ({DEVICE_REQUEST_INGEST_SQL}) WHERE status = 'ok')
SELECT id, uv_index, sensor_value, date, time, device_id, NULL AS request_seq FROM reading_log
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM reading_log) + 1 + seq - (SELECT min(seq) FROM ok),
  uv_index, sensor_value, date, time, device_id, seq FROM ok
"""

LIVE_DEVICE_TABLE_SQL = f"""
WITH ok AS (SELECT * FROM ({DEVICE_REQUEST_INGEST_SQL}) WHERE status = 'ok'),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY device_id ORDER BY received_at DESC, seq DESC)
                 AS INTEGER) AS position
  FROM ok WHERE received_at > (SELECT max(received_at) FROM ok) - INTERVAL 24 HOUR)
SELECT device_id, position, seq, received_at, sensor_value, uv_index,
  CASE WHEN isnan(sensor_value) OR sensor_value < 0 THEN NULL
       WHEN sensor_value <= 819 THEN 'low' WHEN sensor_value <= 1638 THEN 'moderate'
       WHEN sensor_value <= 2457 THEN 'high' WHEN sensor_value <= 3276 THEN 'very_high'
       WHEN sensor_value <= 4095 THEN 'extreme' END AS risk
FROM r WHERE position <= 10
"""
