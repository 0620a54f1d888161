"""Setting up a new installation: the stored tables, created and filled."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uvlake.functions import timeparse as TP
from uvlake.operators import readings as R
from uvlake.plans import job
from uvlake.session import fresh_folder
from uvlake.sources import sinks
from uvlake.sources.catalog import TABLE_DDL, create_tables
from uvlake.sources.tables import read_table

LONGEST_DAY_NAME = 10
REPORT = "table_name string, source_rows long, loaded long, copies long, rejected long"


def storable_history(history: DataFrame) -> DataFrame:
    """One row per id with ``hora`` as HH:MM:SS and a ``reason`` if it cannot be stored."""
    second = TP.history_second_of_day(F.col("hora"))
    reason = (F.when(second.isNull(), "hora")
              .when(F.char_length("diasemana") > LONGEST_DAY_NAME, "diasemana"))
    clock = F.format_string("%02d:%02d:%02d", F.floor(second / 3600), F.floor(second / 60) % 60, second % 60)
    return (history.distinct().withColumn("reason", reason)
            .withColumn("hora", F.when(F.col("reason").isNull(), clock).otherwise(F.col("hora"))))


@job
def store_setup(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Create the reading, recent-reading and history tables under ``location`` and fill them.

    Tables that exist are kept, and rows that they hold are not added again.
    History rows that cannot be stored go to ``uv_history_rejected`` with the reason.
    Returns what was offered to each table and what it holds.
    """
    location = (location or fresh_folder(spark, "store")).rstrip("/")
    database = re.sub(r"\W", "_", f"store_{location.rsplit('/', 1)[-1]}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    names = dict(zip(TABLE_DDL, create_tables(spark, location, database), strict=True))

    readings, history = read_table(spark, tables_dir, "reading_log"), read_table(spark, tables_dir, "uv_history")
    judged = storable_history(history)
    refused = judged.where("reason is not null")
    sinks.append_missing(refused, f"{location}/uv_history_rejected", ["id"])
    recent = R.recent_readings(readings)
    offered = {"reading_log": (readings, readings.dropDuplicates(["id"])), "recent_readings": (recent, recent),
               "uv_history": (history, judged.where("reason is null"))}
    report = []
    for table, (source, rows) in offered.items():
        columns = spark.table(names[table]).columns
        sinks.append_missing(rows.select(*columns), f"{location}/{table}", ["id"])
        spark.catalog.refreshTable(names[table])
        total, ids = source.agg(F.count(F.lit(1)), F.count_distinct("id")).first()
        rejected = refused.count() if table == "uv_history" else 0
        report.append((table, total, spark.table(names[table]).count(), total - ids, rejected))
    return spark.createDataFrame(report, REPORT)


# Reference SQL (DuckDB dialect) over the stored tables as views of the same names.
STORE_SETUP_SQL = r"""
WITH h AS (
  SELECT DISTINCT id, regexp_full_match(hora, '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
    AND length(diasemana) <= 10 AS good FROM uv_history)
SELECT 'reading_log', count(*), count(DISTINCT id), count(*) - count(DISTINCT id), 0 FROM reading_log
UNION ALL SELECT 'recent_readings', least(10, count(*)), least(10, count(*)), 0, 0 FROM reading_log
UNION ALL SELECT 'uv_history', (SELECT count(*) FROM uv_history), count(*) FILTER (WHERE good),
  (SELECT count(*) - count(DISTINCT id) FROM uv_history), count(*) FILTER (WHERE NOT good) FROM h
"""
