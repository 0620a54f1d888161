"""A log of finished loads, so that the next layer takes whole batches in order.

A table that a stream appends to is no safe source for another stream: files of
one batch appear one by one, and those of different days in any order. So each
loaded row carries the name of its load, and a load is entered in the log once all
of its rows are stored. Whoever follows the log reads a load by its name and days.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uvlake.sources import schemas, sinks


def log_path(table_path: str) -> str:
    """Where the loads of a table are entered."""
    return f"{table_path.rstrip('/')}-loads"


def load_name(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """A name that a repeated batch gets again and no other batch of any stream gets."""
    stream = json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]
    return f"{stream}-{batch_id}"


def enter_load(rows: DataFrame, table_path: str, load: str) -> None:
    """Enter a load whose ``rows`` are stored; a second entry changes nothing."""
    path = f"{log_path(table_path)}/load={load}"
    spark = rows.sparkSession
    if sinks.table_exists(spark, path):
        return
    entry = rows.agg(F.collect_set("ingest_date").alias("days"), F.max("publish_time").alias("latest"))
    entry.where("latest is not null").coalesce(1).write.mode("overwrite").parquet(path)


def read_loads(spark: SparkSession, table_path: str, loads: list) -> DataFrame:
    """The rows of some entries of the log, read from the days they lie on."""
    days = sorted({day for load in loads for day in load.days})
    return (spark.read.schema(schemas.ENRICHED_TABLE).parquet(table_path)
            .where(F.col("ingest_date").isin(days) & F.col("load").isin([load.load for load in loads])))
