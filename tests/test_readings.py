"""Reading log, device requests and grading, against plain-Python references."""

from __future__ import annotations

import collections
import datetime as dt
import math

from pyspark.sql import Row
from pyspark.sql import functions as F

import brute as B
from uvlake.functions.calibration import calibrate_adc
from uvlake.operators import devices as D
from uvlake.operators import readings as RD
from uvlake.plans import devices as PD
from uvlake.sources.schemas import DEVICE_REQUESTS, READING_LOG
from uvlake.sources.tables import read_table


def test_calibration_boundaries(spark):
    values = [0.0, 272.0, 273.0, 819.0, 4094.0, 4095.0, 4368.0, -1.0, 272.9, None,
              float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(calibrate_adc(F.col("v"))).collect()]
    assert got == [0, 0, 1, 3, 14, 15, 16, 0, 0, None, None]


def _log(spark, ids, device=None):
    rows = [Row(id=i, uv_index=float(i % 16), sensor_value=float(i * 100), date=dt.date(2024, 6, 3),
                time="00:00:00.000000", device_id=device) for i in ids]
    return spark.createDataFrame(rows, READING_LOG)


def test_recent_readings_positions(spark):
    log = _log(spark, [5, 1, 12, 3, 7, 2, 9, 11, 4, 6, 8, 10])
    got = RD.recent_readings(log).collect()
    assert [r.position for r in got] == list(range(1, 11))
    assert [r.id for r in got] == list(range(12, 2, -1))
    assert [r.id for r in RD.recent_readings(log, 9).collect()] == list(range(12, 3, -1))
    empty = RD.latest_reading(log.limit(0)).collect()
    assert len(empty) == 1 and empty[0].sensor_value is None and empty[0].uv_index is None


def test_recent_per_device_with_null_device(spark):
    log = _log(spark, range(1, 15), None).unionByName(_log(spark, range(20, 23), 7))
    got = RD.recent_readings_per_key(log, 10).collect()
    by_dev = collections.defaultdict(list)
    for r in got:
        by_dev[r.device_id].append((r.position, r.id))
    assert sorted(by_dev[None]) == [(p, 15 - p) for p in range(1, 11)]
    assert sorted(by_dev[7]) == [(1, 22), (2, 21), (3, 20)]


def test_reading_log_reports_match_reference(spark, odd_dir):
    rows = read_table(spark, odd_dir, "reading_log").collect()
    cal = {r.id: r for r in PD.adc_calibration(spark, odd_dir).collect()}
    per_dev = collections.defaultdict(list)
    for r in rows:
        c = B.calibrate(r.sensor_value)
        assert cal[r.id].calibrated_uv == c
        expected = None if c is None else (False if math.isnan(r.uv_index) else c == r.uv_index)
        assert cal[r.id].matches == expected
        per_dev[r.device_id].append((r, expected))
    for m in PD.device_calibration_mismatch(spark, odd_dir).collect():
        items = per_dev[m.device_id]
        checked = sum(e is not None for _, e in items)
        bad = sum(e is False for _, e in items)
        svs = [r.sensor_value for r, _ in items
               if r.sensor_value is not None and not math.isnan(r.sensor_value)]
        assert (m.readings, m.checked, m.mismatches) == (len(items), checked, bad)
        assert B.same_float(m.mismatch_share, bad / checked if checked else None)
        assert B.same_float(m.max_sensor_value, max(svs) if svs else None)
    latest = max(rows, key=lambda r: r.id)
    got = PD.latest_reading(spark, odd_dir).collect()
    assert len(got) == 1 and B.same_float(got[0].uv_index, latest.uv_index)
    recent = PD.recent_readings(spark, odd_dir).collect()
    assert [r.id for r in recent] == sorted((r.id for r in rows), reverse=True)[:10]
    board = {r.device_id: r for r in PD.device_status_board(spark, odd_dir).collect()}
    for dev, items in per_dev.items():
        best = max((r for r, _ in items), key=lambda r: r.id)
        assert board[dev].id == best.id and board[dev].readings == len(items)
        band = B.adc_band(best.sensor_value) if best.sensor_value is not None else "no_data"
        assert board[dev].risk == band
    per_device_recent = collections.defaultdict(list)
    for r in PD.recent_readings_per_device(spark, odd_dir).collect():
        per_device_recent[r.device_id].append((r.position, r.id))
    for dev, items in per_dev.items():
        ids = sorted((r.id for r, _ in items), reverse=True)[:10]
        assert sorted(per_device_recent[dev]) == list(enumerate(ids, start=1))


def test_request_validation_cases(spark):
    base = "http://uvhub.invalid:5000/save_sensor_data?"
    cases = [
        ("sensor_value=1234.00&uv_index=4.00", "ok", 1234.0, 4.0),
        ("uv_index=4.00&sensor_value=1234.00", "ok", 1234.0, 4.0),
        ("sensor_value=1234.00", "missing", None, None),
        ("sensor_value=&uv_index=4.00", "invalid", None, None),
        ("sensor_value=abc&uv_index=4.00", "invalid", None, None),
        ("sensor_value=abc", "missing", None, None),
        ("sensor_value=1e3&uv_index=nan", "ok", 1000.0, float("nan")),
        ("sensor_value=+12.5+&uv_index=1_0", "ok", 12.5, 10.0),
        ("sensor_value=12%2E5&uv_index=4&uv_index=9", "ok", 12.5, 4.0),
        ("sensor_value=-&uv_index=4", "invalid", None, None),
        ("sensor_value=12.00 trailing text&uv_index=4", "invalid", None, None),
        ("sensor_value=5&uv_index=4&fw=2.1", "ok", 5.0, 4.0),
    ]
    t = dt.datetime(2024, 6, 3, 1, 2, 3, 456789)
    df = spark.createDataFrame([Row(seq=i, device_id=1, received_at=t, url=base + q)
                                for i, (q, *_) in enumerate(cases)], DEVICE_REQUESTS)
    got = {r.seq: r for r in D.validate_requests(df).collect()}
    for i, (q, status, sv, uv) in enumerate(cases):
        assert got[i].status == status, q
        assert B.request_status(base + q)[0] == status, q
        assert B.same_float(got[i].sensor_value, sv) and B.same_float(got[i].uv_index, uv), q
        if status == "ok":
            assert got[i].id == i and got[i].time == "01:02:03.456789"


def test_request_ingest_and_daily_summary(spark, odd_dir):
    requests = read_table(spark, odd_dir, "device_requests").collect()
    got = {r.seq: r for r in PD.device_request_ingest(spark, odd_dir).collect()}
    assert len(got) == len(requests)
    days = collections.defaultdict(list)
    for r in requests:
        status, sv, uv = B.request_status(r.url)
        assert got[r.seq].status == status, r.url
        assert B.same_float(got[r.seq].sensor_value, sv) and B.same_float(got[r.seq].uv_index, uv)
        days[(r.device_id, r.received_at.date())].append((status, sv, uv))
    for s in PD.device_daily_summary(spark, odd_dir).collect():
        items = days[(s.device_id, s.day)]
        counts = collections.Counter(st for st, _, _ in items)
        assert (s.requests, s.ok, s.missing, s.invalid) == (
            len(items), counts["ok"], counts["missing"], counts["invalid"])
        uvs = [uv for st, _, uv in items if st == "ok" and not math.isnan(uv)]
        assert B.same_float(s.max_uv_index, max(uvs) if uvs else None)
        svs = [sv for st, sv, _ in items if st == "ok" and 0 <= sv <= 4095]
        assert s.peak_risk == (B.adc_band(max(svs)) if svs else None)


def test_ingest_appends_once(spark, odd_dir, scratch):
    from uvlake.plans.devices import write_ingest
    validated = D.validate_requests(read_table(spark, odd_dir, "device_requests"))
    write_ingest(validated, f"{scratch}/log", f"{scratch}/rejects")
    first = spark.read.parquet(f"{scratch}/log").count()
    write_ingest(validated, f"{scratch}/log", f"{scratch}/rejects")
    assert spark.read.parquet(f"{scratch}/log").count() == first
    assert first == validated.filter("status = 'ok'").count()


def test_latest_reading_comes_from_footers_and_a_slice(spark, odd_dir, scratch):
    from uvlake.plans import devices as PD
    from uvlake.sources.tables import read_table, table_path, with_footer_aggregates
    log = read_table(spark, odd_dir, "reading_log")
    log.repartitionByRange(4, "id").write.parquet(table_path(scratch, "reading_log"))

    def plan() -> str:
        frame = read_table(spark, scratch, "reading_log").agg({"id": "max"})
        return frame._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))

    assert "PushedAggregation: [MAX(id)]" in with_footer_aggregates(spark, plan)
    assert "PushedAggregation" not in plan()
    latest = PD.latest_reading(spark, scratch)
    assert "EqualTo(id," in latest._jdf.queryExecution().toString()
    assert latest.collect() == PD.latest_reading(spark, odd_dir).collect()
    log.limit(0).write.parquet(table_path(f"{scratch}/none", "reading_log"))
    assert [tuple(row) for row in PD.latest_reading(spark, f"{scratch}/none").collect()] == [(None, None)]
