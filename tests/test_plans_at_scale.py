"""Large tables are parsed, moved and stored no more often than needed."""

from __future__ import annotations

import datetime as dt

from uvlake.operators.messages import classify_messages
from uvlake.plans import telemetry
from uvlake.sources import schemas
from uvlake.sources.text_archive import read_text_archive, write_text_archive


def _plan(frame) -> str:
    return frame._jdf.queryExecution().optimizedPlan().toString()


def test_messages_are_parsed_without_lambda_functions(spark):
    messages = spark.createDataFrame([], schemas.MESSAGES)
    assert "lambda" not in _plan(classify_messages(messages))


def test_closed_averages_are_stored_once(spark, small_dir):
    plan = _plan(telemetry.sensor_minute_avg_closed(spark, small_dir))
    assert "parquet" in plan and "RDD" not in plan


def test_the_text_archive_leaves_copies_out(spark, scratch):
    # Made-up messages; the second payload is no valid UTF-8.
    rows = [(n, dt.datetime(2024, 6, 1 + n % 2, n), bytearray([n, 10, 255])) for n in range(6)]
    write_text_archive(spark.createDataFrame(rows * 3, schemas.MESSAGES).repartition(5), scratch)
    assert sorted(map(tuple, read_text_archive(spark, scratch).collect())) == rows
