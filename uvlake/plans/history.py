"""Batch jobs over the hourly UV history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uvlake.operators import history as H
from uvlake.plans import job
from uvlake.session import fresh_folder
from uvlake.sources import sinks
from uvlake.sources.tables import read_table


@job
def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "uv_history")


@job
def history_load(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None
                 ) -> DataFrame:
    """Typed history rows, one per id; those that cannot be used go to a quarantine, once."""
    typed = H.history_load(load_history(spark, tables_dir))
    quarantine_path = quarantine_path or fresh_folder(spark, "history-quarantine")
    sinks.append_missing(typed.filter(~F.col("usable")), quarantine_path, ["id"])
    return typed


@job
def history_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: completeness of the hourly history."""
    return H.coverage(load_history(spark, tables_dir))


@job
def history_daily_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's daily peak UV and the first second it was reached."""
    return H.daily_peak(load_history(spark, tables_dir))


@job
def hourly_uv_climatology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean observed UV per station and hour of day."""
    return H.climatology(load_history(spark, tables_dir))


@job
def weekday_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, stored weekday names against the calendar."""
    return H.weekday_label_audit(load_history(spark, tables_dir))


@job
def forecast_training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daylight training rows with features and label, in day and time order."""
    return H.training_features(load_history(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the stored tables as views of the same
# names; tests compare each with the job of the same name.
_TYPED_SQL = """
SELECT DISTINCT id, station, dia, diasemana, indiceuv,
  CASE WHEN regexp_full_match(hora, '([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?')
       THEN CAST(split_part(hora, ':', 1) AS INTEGER) * 3600
            + CAST(split_part(hora, ':', 2) AS INTEGER) * 60
            + COALESCE(TRY_CAST(NULLIF(split_part(hora, ':', 3), '') AS INTEGER), 0)
  END AS second_of_day,
  CAST(isodow(dia) - 1 AS INTEGER) AS weekday,
  CASE diasemana WHEN 'Monday' THEN 0 WHEN 'Tuesday' THEN 1 WHEN 'Wednesday' THEN 2
       WHEN 'Thursday' THEN 3 WHEN 'Friday' THEN 4 WHEN 'Saturday' THEN 5
       WHEN 'Sunday' THEN 6 END AS label_weekday
FROM uv_history
"""

_USABLE_SQL = f"""
SELECT * FROM ({_TYPED_SQL}) WHERE second_of_day IS NOT NULL AND indiceuv IS NOT NULL
"""

HISTORY_LOAD_SQL = f"""
SELECT id, station, dia, second_of_day, indiceuv, weekday, label_weekday,
       second_of_day IS NOT NULL AND indiceuv IS NOT NULL AS usable
FROM ({_TYPED_SQL})
"""

HISTORY_COVERAGE_SQL = f"""
WITH t AS ({_TYPED_SQL}),
     raw AS (SELECT station, count(*) AS n FROM uv_history GROUP BY station),
     per AS (
       SELECT station, count(DISTINCT dia) AS days, min(dia) AS first_day,
              max(dia) AS last_day,
              count(DISTINCT CASE WHEN second_of_day IS NOT NULL
                                  THEN CAST(dia AS VARCHAR) || '/' || (second_of_day // 3600)
                             END) AS observed_hours,
              count(*) FILTER (WHERE indiceuv IS NULL) AS null_labels,
              count(*) AS rows
       FROM t GROUP BY station)
SELECT per.station, days, first_day, last_day, observed_hours,
       days * 24 - observed_hours AS missing_hours, null_labels,
       raw.n - per.rows AS duplicate_rows
FROM per JOIN raw USING (station)
"""

HISTORY_DAILY_PEAK_SQL = f"""
WITH u AS ({_USABLE_SQL}),
     p AS (SELECT station, dia, max(indiceuv) AS peak_uv, count(*) AS hours_observed
           FROM u GROUP BY station, dia)
SELECT p.station, p.dia, p.peak_uv, CAST(min(u.second_of_day) AS INTEGER) AS peak_second,
       p.hours_observed
FROM p JOIN u ON u.station = p.station AND u.dia = p.dia AND u.indiceuv = p.peak_uv
GROUP BY p.station, p.dia, p.peak_uv, p.hours_observed
"""

HOURLY_UV_CLIMATOLOGY_SQL = f"""
SELECT station, CAST(second_of_day // 3600 AS INTEGER) AS hour, count(*) AS observations,
       avg(indiceuv) AS mean_uv, max(indiceuv) AS max_uv,
       (count(*) FILTER (WHERE indiceuv = 0))::DOUBLE / count(*) AS zero_share
FROM ({_USABLE_SQL}) GROUP BY station, hour
"""

WEEKDAY_LABEL_AUDIT_SQL = f"""
SELECT station, count(*) AS rows,
       count(*) FILTER (WHERE label_weekday IS NULL) AS unknown_labels,
       count(*) FILTER (WHERE label_weekday IS NOT NULL AND label_weekday <> weekday)
         AS mismatches,
       count(DISTINCT diasemana) AS distinct_labels
FROM ({_TYPED_SQL}) GROUP BY station
"""

FORECAST_TRAINING_FEATURES_SQL = f"""
SELECT id, station, day_ordinal, decimal_hour, weekday, label FROM (
  SELECT id, station, dia, second_of_day,
         CAST((dia - DATE '0001-01-01') + 1 AS INTEGER) AS day_ordinal,
         (second_of_day // 3600) + ((second_of_day % 3600) // 60) / 60.0 AS decimal_hour,
         weekday, CAST(indiceuv AS DOUBLE) AS label
  FROM ({_USABLE_SQL}) WHERE second_of_day BETWEEN 32400 AND 57600)
WHERE NOT (label = 0 AND decimal_hour > 9 AND decimal_hour < 16)
ORDER BY dia, second_of_day, id
"""
