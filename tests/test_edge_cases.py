"""Rare inputs and repeated runs. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from uvlake.functions.calibration import calibrate_adc
from uvlake.operators import messages as M
from uvlake.operators import readings as RD
from uvlake.operators import windows as W
from uvlake.plans import telemetry as T
from uvlake.sources import sinks

NOON = dt.datetime(2024, 6, 3, 12)
READING = ('{{"timestamp":"2024-06-03T12:00:00Z","sensor_id":{id},"uv_index":{uv},"latitude":1.0,'
           '"longitude":2.0,"temperature":3.0,"error_code":null{more}}}')


def classify(spark, *texts: str) -> list:
    rows = [(seq, NOON, text.encode()) for seq, text in enumerate(texts)]
    messages = spark.createDataFrame(rows, "seq long, publish_time timestamp, payload binary")
    return M.classify_messages(messages).orderBy("seq").collect()


def test_text_after_the_object_is_rejected(spark):
    good = READING.format(id='"a"', uv=1, more=',"x":[{"y":1}]')
    rows = classify(spark, good, good + "] {}", good + "],[{}", good + "," + good, good + " \n")
    assert [row.reject_reason for row in rows] == [None, *["not_json_object"] * 3, None]


def test_very_long_numbers_do_not_exhaust_the_stack(spark):
    long_value = '" ' + "1" * 20_000 + '"'
    row, = classify(spark, READING.format(id='"a"', uv=long_value, more=""))
    assert row.reject_reason is None and row.uv_index == math.inf


def test_values_keep_their_json_type(spark):
    rows = classify(
        spark, READING.format(id="1.50", uv="true", more=""),
        READING.format(id="NaN", uv='"true"', more=',"z":{"uv_index":true}'),
        READING.format(id='"1.50"', uv="+Infinity", more=""))
    assert [row.sensor_id for row in rows[:2]] == ["1.50", "NaN"]
    assert [row.reject_reason for row in rows] == [None, "not_numeric", "not_json_object"]
    assert rows[0].uv_index == 1.0


def test_means_are_not_cut(spark):
    rows = spark.createDataFrame([(NOON, "a", 1e-20)], "publish_time timestamp, sensor_id string, uv_index double")
    assert W.window_avg_uv(rows, "publish_time", 60).first().avg_uv_index == 1e-20


def test_any_count_can_be_calibrated(spark):
    counts = [273.0, 4095.0, -1.0, 1e12, 1e18, math.inf, math.nan, None]
    frame = spark.createDataFrame([(count,) for count in counts], "x double")
    found = [row[0] for row in frame.select(calibrate_adc(F.col("x"))).collect()]
    assert found[:3] == [1, 15, 0] and len(found) == len(counts) and found[-1] is None


def test_replay_and_emptied_day(spark, odd_dir, scratch):
    once = T.message_replay(spark, odd_dir, f"{scratch}/replay").count()
    assert T.message_replay(spark, odd_dir, f"{scratch}/replay").count() == once
    # A day before all readings, as if its messages had been withdrawn since.
    old = spark.createDataFrame([(NOON, NOON, "gone", 1.0, dt.date(2024, 6, 1))], T.T_CURATED_DAY)
    sinks.replace_partitions(old, f"{scratch}/curated", ("day",))
    table = T.curated_backfill_by_day(spark, odd_dir, curated_path=f"{scratch}/curated")
    assert table.where("sensor_id = 'gone'").isEmpty() and not table.isEmpty()


def test_alerts_stand_once_after_a_rerun(spark, odd_dir, scratch):
    from uvlake.plans.monitoring import job_failure_alerts
    once = job_failure_alerts(spark, odd_dir, alerts_path=f"{scratch}/alerts").count()
    assert job_failure_alerts(spark, odd_dir, alerts_path=f"{scratch}/alerts").count() == once


def test_stream_keeps_nan_null_and_large_ids_apart(spark, scratch):
    from uvlake.streaming import readings as SR
    rows = [(1, 2 ** 53, math.nan, None), (2, 2 ** 53 + 1, None, math.nan), (3, None, 1.0, 2.0)]
    schema = "id long, device_id long, sensor_value double, uv_index double"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema(schema).parquet(f"{scratch}/in")
    SR.start_recent_readings(stream, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    snapshots = SR.read_recent_readings(spark, f"{scratch}/out")
    found = snapshots.select("id", "device_id", "sensor_value", "uv_index").orderBy("id").collect()
    assert list(map(repr, map(tuple, found))) == list(map(repr, rows))


def test_latest_reading_needs_no_sort(spark, odd_dir):
    from uvlake.sources.tables import read_table
    frame = RD.status_board(read_table(spark, odd_dir, "reading_log"))
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_daily_peak_needs_no_sort(spark, odd_dir):
    from uvlake.plans.history import history_daily_peak
    plan = history_daily_peak(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
