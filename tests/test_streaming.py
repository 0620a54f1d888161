"""Streaming jobs: final tables equal their batch counterparts; restarts add nothing."""

from __future__ import annotations

import datetime as dt
import json
from pyspark.sql import functions as F

from brute import norm_rows
from uvlake.plans import telemetry as T
from uvlake.sources import schemas
from uvlake.sources.tables import read_table
from uvlake.streaming import readings as SR
from uvlake.streaming.averages import publish_batch, read_averages


def _rows(df):
    return norm_rows(df)


def _closed(df, clean_max, delay):
    return df.filter(F.col("window_end") <= F.lit(clean_max) - F.expr(f"interval {delay}"))


def _split_table(spark, source_df, folder, parts):
    """Write a table as ``parts`` files, one per slice of ids, for several micro-batches."""
    key = source_df.columns[0]
    bounded = source_df.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(parts)))
    for p in range(parts):
        bounded.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode(
            "append").parquet(folder)


def test_partial_newest_keeps_n_per_device_across_chunks():
    import pandas as pd
    keep = SR.partial_newest_function(3)
    chunks = [pd.DataFrame({"device_id": [1, 1, 1, None, 2], "id": [5, 1, 9, 4, 3],
                            "sensor_value": [0.0] * 5, "uv_index": [0.0] * 5}),
              pd.DataFrame({"device_id": [1, 1, None, None], "id": [7, 8, 6, 2],
                            "sensor_value": [0.0] * 4, "uv_index": [0.0] * 4})]
    out = pd.concat(list(keep(iter(chunks))))
    per = {k if k == k else None: sorted(g["id"], reverse=True)
           for k, g in out.groupby("device_id", dropna=False)}
    assert per == {1: [9, 8, 7], 2: [3], None: [6, 4, 2]}


def test_layered_pipeline_reads_other_formats_in_bounded_batches(spark, odd_dir, scratch):
    messages = read_table(spark, odd_dir, "uv_messages")
    messages.repartition(3).write.orc(f"{scratch}/in")
    from uvlake.streaming import cli
    cli.main(["--input", f"{scratch}/in", "--raw", f"{scratch}/raw", "--enriched", f"{scratch}/enriched",
              "--curated", f"{scratch}/curated", "--checkpoints", f"{scratch}/ck", "--format", "orc",
              "--option", "recursiveFileLookup=true", "--max-files", "1", "--available-now"], spark)
    enriched = spark.read.parquet(f"{scratch}/enriched").drop("ingest_date", "load")
    assert _rows(enriched) == _rows(T.clean_readings(spark, odd_dir))
    assert spark.read.text(f"{scratch}/ck/enriched/commits").count() >= 3


def _messages_of(rows, folder, spark):
    """Store made-up readings (seconds after noon, UV index) as one file of messages."""
    base = dt.datetime(2024, 6, 3, 12)
    body = {"timestamp": "t", "sensor_id": "s", "latitude": 0, "longitude": 0, "temperature": 0}
    spark.createDataFrame(
        [(seq, base + dt.timedelta(seconds=second), bytearray(json.dumps(body | {"uv_index": uv}).encode()))
         for seq, second, uv in rows], schemas.MESSAGES).coalesce(1).write.mode("append").parquet(folder)


def test_a_repeated_batch_counts_once(spark, scratch):
    readings = spark.createDataFrame([(dt.datetime(2024, 6, 3, 12, 0, k), "s", float(k)) for k in (1, 2)],
                                     "publish_time timestamp, sensor_id string, uv_index double")
    for batch_id in (0, 1, 1):
        publish_batch(readings, f"{scratch}/curated", batch_id, dt.datetime(2024, 6, 3, 13), "2 minutes", "60 seconds")
    assert [row.avg_uv_index for row in read_averages(spark, f"{scratch}/curated").collect()] == [1.5]
    assert spark.read.parquet(f"{scratch}/curated-sums").agg(F.sum("readings")).first()[0] == 4
