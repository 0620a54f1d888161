"""Job-log monitoring: failure entries, counts per job and interval, alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAILURE_SEVERITY = "ERROR"
FAILURE_PHRASE = "Workflow failed. Causes:"
JOB_ID_LABEL = "job_id"
ALERT_PREFIX = "A job has failed. Job ID: "
DEFAULT_INTERVAL = "1 hour"


def failure_entries(logs: DataFrame, severity: str = FAILURE_SEVERITY,
                    phrase: str = FAILURE_PHRASE, label: str = JOB_ID_LABEL) -> DataFrame:
    """Entries of exactly ``severity`` whose text contains ``phrase`` (case-sensitive).

    Output: insert_id, ts, job_id (the label, null when it or the map is absent).
    """
    hit = (F.col("severity") == F.lit(severity)) & F.col("text_payload").contains(phrase)
    return logs.filter(hit).select(
        "insert_id", "ts", F.try_element_at(F.col("labels"), F.lit(label)).alias("job_id"))


def count_failures(failures: DataFrame, interval: str = DEFAULT_INTERVAL) -> DataFrame:
    """Failure entries per job and epoch-aligned window of ``ts``."""
    return (failures.groupBy(F.window("ts", interval).alias("w"), "job_id")
            .agg(F.count(F.lit(1)).alias("failures"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "job_id", "failures"))


def alerts(counts: DataFrame, threshold: int = 0) -> DataFrame:
    """One alert row per job and window whose failures exceed ``threshold``."""
    message = F.concat(F.lit(ALERT_PREFIX), F.coalesce(F.col("job_id"), F.lit("")))
    return (counts.filter(F.col("failures") > threshold)
            .select("window_start", "window_end", "job_id", "failures",
                    message.alias("message")))


def failure_alerts(logs: DataFrame, interval: str = DEFAULT_INTERVAL, threshold: int = 0
                   ) -> DataFrame:
    """Alerts from raw log entries; entries exported twice count once."""
    entries = failure_entries(logs).distinct()
    return alerts(count_failures(entries, interval), threshold)


def failure_summary(logs: DataFrame, interval_unit: str = "hour") -> DataFrame:
    """Per job (null its own group): failure entries, first and last failure time,
    and how many ``interval_unit`` intervals held a failure (and so raised an
    alert at the default threshold)."""
    entries = failure_entries(logs).distinct()
    per_interval = (entries.groupBy("job_id",
                                    F.date_trunc(interval_unit, "ts").alias("interval"))
                    .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"),
                         F.max("ts").alias("last")))
    return (per_interval.groupBy("job_id")
            .agg(F.sum("n").cast("bigint").alias("failures"),
                 F.min("first").alias("first_failure"),
                 F.max("last").alias("last_failure"),
                 F.count(F.lit(1)).alias("intervals_alerted")))


def error_groups(logs: DataFrame) -> DataFrame:
    """Error entries by kind: how many, in how many jobs, since when, and the latest one.

    The kind is the text up to the first comma or line end with each number
    replaced by ``#``. Entries exported twice count once.
    """
    signature = F.regexp_replace(F.regexp_extract("text_payload", r"^[^,\n]*", 0), "[0-9]+", "#")
    entries = (logs.where(F.col("severity").isin("ERROR", "CRITICAL"))
               .select("insert_id", "ts", signature.alias("signature"),
                       F.try_element_at("labels", F.lit(JOB_ID_LABEL)).alias("job_id")).distinct())
    groups = entries.groupBy("signature").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("job_id").alias("jobs"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    # Among entries of the same time the lowest id counts as the latest.
    latest = (entries.groupBy(F.col("signature").alias("kind"), "ts").agg(F.min("insert_id").alias("insert_id"))
              .groupBy("kind").agg(F.max_by("insert_id", "ts").alias("latest_insert_id")))
    return groups.join(latest, F.col("signature").eqNullSafe(F.col("kind"))).drop("kind")
