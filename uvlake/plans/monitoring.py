"""Batch jobs over job logs and the table audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uvlake.operators import audit as A
from uvlake.operators import monitoring as MO
from uvlake.plans import job
from uvlake.session import fresh_folder
from uvlake.sources import sinks
from uvlake.sources.tables import read_table

ALERT_COLUMNS = ["window_start", "window_end", "job_id", "failures", "message"]


@job
def job_failure_alerts(spark: SparkSession, tables_dir: str,
                       interval: str = MO.DEFAULT_INTERVAL, threshold: int = 0,
                       alerts_path: str | None = None) -> DataFrame:
    """Failure alerts per job and interval, written to an alerts table.

    The table is partitioned by day. A rerun replaces all days of its logs, so each
    alert stands there once, with its latest count, and alerts that no longer hold go.
    """
    logs = read_table(spark, tables_dir, "job_logs")
    alerts = MO.failure_alerts(logs, interval, threshold)
    alerts_path = alerts_path or fresh_folder(spark, "job-alerts")
    sinks.replace_days(alerts.withColumn("day", F.to_date("window_start")), alerts_path, sinks.days_of(logs, "ts"))
    return sinks.read_parquet(spark, alerts_path, ALERT_COLUMNS, alerts.schema)


@job
def job_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job: failure entries, first and last failure, hours with an alert."""
    return MO.failure_summary(read_table(spark, tables_dir, "job_logs"))


@job
def job_error_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The errors of all jobs by kind, with their number, jobs, first and latest entry."""
    return MO.error_groups(read_table(spark, tables_dir, "job_logs"))


@job
def table_constraint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the declared key, not-null and length rules, one row per rule."""
    return A.constraint_audit(read_table(spark, tables_dir, "reading_log"),
                              read_table(spark, tables_dir, "uv_history"))


# Reference SQL (DuckDB dialect) over the stored tables as views of the same
# names; tests compare each with the job of the same name.
JOB_FAILURE_ALERTS_SQL = """
WITH f AS (
  SELECT DISTINCT insert_id, ts, map_extract(labels, 'job_id')[1] AS job_id
  FROM job_logs
  WHERE severity = 'ERROR' AND contains(text_payload, 'Workflow failed. Causes:'))
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       (date_trunc('hour', ts AT TIME ZONE 'UTC') + INTERVAL 1 HOUR) AT TIME ZONE 'UTC'
         AS window_end,
       job_id, count(*) AS failures,
       'A job has failed. Job ID: ' || coalesce(job_id, '') AS message
FROM f GROUP BY ALL HAVING count(*) > 0
"""

JOB_FAILURE_SUMMARY_SQL = """
WITH f AS (
  SELECT DISTINCT insert_id, ts, map_extract(labels, 'job_id')[1] AS job_id
  FROM job_logs
  WHERE severity = 'ERROR' AND contains(text_payload, 'Workflow failed. Causes:'))
SELECT job_id, count(*) AS failures, min(ts) AS first_failure, max(ts) AS last_failure,
       count(DISTINCT date_trunc('hour', ts AT TIME ZONE 'UTC')) AS intervals_alerted
FROM f GROUP BY job_id
"""

TABLE_CONSTRAINT_AUDIT_SQL = """
SELECT 'reading_log' AS table_name, 'id_unique' AS rule,
       coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM reading_log WHERE id IS NOT NULL
                                     GROUP BY id HAVING count(*) > 1)), 0) AS violations
UNION ALL
SELECT 'reading_log', 'uv_index_not_null', count(*) FILTER (WHERE uv_index IS NULL)
FROM reading_log
UNION ALL
SELECT 'uv_history', 'id_unique',
       coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM uv_history WHERE id IS NOT NULL
                                     GROUP BY id HAVING count(*) > 1)), 0)
UNION ALL
SELECT 'uv_history', 'id_not_null', count(*) FILTER (WHERE id IS NULL) FROM uv_history
UNION ALL
SELECT 'uv_history', 'diasemana_length', count(*) FILTER (WHERE length(diasemana) > 10)
FROM uv_history
"""

JOB_ERROR_GROUPS_SQL = r"""
WITH e AS (
  SELECT DISTINCT insert_id, ts, labels['job_id'] AS job_id,
    regexp_replace(regexp_extract(text_payload, '^[^,\n]*'), '[0-9]+', '#', 'g') AS signature
  FROM job_logs WHERE severity IN ('ERROR', 'CRITICAL'))
SELECT signature, count(*) AS entries, count(DISTINCT job_id) AS jobs, min(ts) AS first_ts, max(ts) AS last_ts,
  (list(insert_id ORDER BY ts DESC, insert_id))[1] AS latest_insert_id
FROM e GROUP BY signature
"""
