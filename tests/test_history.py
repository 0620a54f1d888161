"""Hourly history, forecasting, job alerts and the table audit."""

from __future__ import annotations

import collections
import datetime as dt
import os

from pyspark.sql import Row
from pyspark.sql import functions as F

import brute as B
from uvlake.functions import timeparse as TP
from uvlake.operators import history as H
from uvlake.plans import history as PH
from uvlake.plans import monitoring as PM
from uvlake.sources.history_csv import load_history_csv
from uvlake.sources.schemas import HISTORY, JOB_LOGS
from uvlake.sources.tables import read_table

NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _distinct_history(spark, folder):
    rows = {}
    for r in read_table(spark, folder, "uv_history").collect():
        rows[r.id] = r
    return rows


def test_time_parsing_cases(spark):
    hours = ["09:00", "9:05", "16:00:01", "24:00", "12:60", "7:5", " 09:00", "23:59:59", "08:59"]
    df = spark.createDataFrame([(h,) for h in hours], "h string")
    got = [r[0] for r in df.select(TP.history_second_of_day(F.col("h"))).collect()]
    assert got == [B.history_second(h) for h in hours]
    day = spark.createDataFrame([(dt.date(2024, 6, 3),)], "d date")
    row = day.select(TP.date_ordinal(F.col("d")), TP.weekday_of_date(F.col("d"))).first()
    assert tuple(row) == (739040, 0) == (dt.date(2024, 6, 3).toordinal(), 0)
    names = spark.createDataFrame([("Sunday",), ("monday",), ("Monday ",)], "n string")
    assert [r[0] for r in names.select(TP.weekday_from_name(F.col("n"))).collect()] == [6, None,
                                                                                       None]


def test_history_load_and_reports(spark, odd_dir):
    rows = _distinct_history(spark, odd_dir)
    loaded = {r.id: r for r in PH.history_load(spark, odd_dir).collect()}
    assert set(loaded) == set(rows)
    for i, r in rows.items():
        sod = B.history_second(r.hora)
        label = NAMES.index(r.diasemana) if r.diasemana in NAMES else None
        assert (loaded[i].second_of_day, loaded[i].weekday, loaded[i].label_weekday) == (
            sod, r.dia.weekday(), label)
        assert loaded[i].usable == (sod is not None and r.indiceuv is not None)
    usable = [(r, B.history_second(r.hora)) for r in rows.values()
              if r.indiceuv is not None and B.history_second(r.hora) is not None]
    days = collections.defaultdict(list)
    clim = collections.defaultdict(list)
    for r, sod in usable:
        days[(r.station, r.dia)].append((r.indiceuv, sod))
        clim[(r.station, sod // 3600)].append(r.indiceuv)
    peaks = {(p.station, p.dia): p for p in PH.history_daily_peak(spark, odd_dir).collect()}
    assert set(peaks) == set(days)
    for k, items in days.items():
        top = max(u for u, _ in items)
        assert (peaks[k].peak_uv, peaks[k].peak_second, peaks[k].hours_observed) == (
            top, min(s for u, s in items if u == top), len(items))
    got = {(c.station, c.hour): c for c in PH.hourly_uv_climatology(spark, odd_dir).collect()}
    assert set(got) == set(clim)
    for k, uvs in clim.items():
        assert got[k].observations == len(uvs) and got[k].max_uv == max(uvs)
        assert B.same_float(got[k].mean_uv, sum(uvs) / len(uvs))
        assert B.same_float(got[k].zero_share, uvs.count(0) / len(uvs))


def test_coverage_and_weekday_audit(spark, odd_dir):
    raw = read_table(spark, odd_dir, "uv_history").collect()
    rows = _distinct_history(spark, odd_dir)
    per = collections.defaultdict(list)
    for r in rows.values():
        per[r.station].append(r)
    raw_count = collections.Counter(r.station for r in raw)
    cov = {c.station: c for c in PH.history_coverage(spark, odd_dir).collect()}
    audit = {a.station: a for a in PH.weekday_label_audit(spark, odd_dir).collect()}
    for st, items in per.items():
        days = {r.dia for r in items}
        hours = {(r.dia, B.history_second(r.hora) // 3600) for r in items
                 if B.history_second(r.hora) is not None}
        c = cov[st]
        assert (c.days, c.first_day, c.last_day, c.observed_hours, c.missing_hours) == (
            len(days), min(days), max(days), len(hours), len(days) * 24 - len(hours))
        assert c.null_labels == sum(r.indiceuv is None for r in items)
        assert c.duplicate_rows == raw_count[st] - len(items)
        labels = [NAMES.index(r.diasemana) if r.diasemana in NAMES else None for r in items]
        a = audit[st]
        assert (a.rows, a.unknown_labels, a.distinct_labels) == (
            len(items), labels.count(None), len({r.diasemana for r in items}))
        assert a.mismatches == sum(lab is not None and lab != r.dia.weekday()
                                   for lab, r in zip(labels, items))


def test_training_features_bounds_and_order(spark):
    rows = [Row(id=i, indiceuv=uv, hora=h, dia=dt.date(2024, 6, 3), diasemana="Monday",
                station="S") for i, (uv, h) in enumerate([
                    (0, "09:00"), (0, "09:00:30"), (0, "16:00"), (0, "09:01"), (0, "15:59"),
                    (None, "12:00"), (3, "08:59:59"), (4, "16:00:01"), (5, "12:30"),
                    (0, "09:00")])]
    df = spark.createDataFrame(rows, HISTORY)
    got = H.training_features(df).collect()
    assert [r.id for r in got] == [0, 9, 1, 8, 2]
    assert [r.decimal_hour for r in got] == [9.0, 9.0, 9.0, 12.5, 16.0]


def test_history_csv_load(spark, scratch):
    # Rows made up for the test: a trailing space, an empty UV field, H:mm and
    # HH:mm:ss hours, and a repeated line.
    lines = ["ID,IndiceUV,Hora,Dia,DiaSemana,Station",
             "1,0,00:00,2024-06-03,Monday,UVS-00001",
             "2,,9:00,2024-06-03,Monday ,UVS-00001",
             "3,7,12:00:00,2024-06-03,Monday,UVS-00001",
             "3,7,12:00:00,2024-06-03,Monday,UVS-00001"]
    os.makedirs(f"{scratch}/csv")
    with open(f"{scratch}/csv/part-0.csv", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    loaded = load_history_csv(spark, f"{scratch}/csv", f"{scratch}/table")
    got = sorted(tuple(r) for r in loaded.collect())
    day = dt.date(2024, 6, 3)
    assert got == [(1, 0, "00:00", day, "Monday", "UVS-00001"),
                   (2, None, "9:00", day, "Monday ", "UVS-00001"),
                   (3, 7, "12:00:00", day, "Monday", "UVS-00001"),
                   (3, 7, "12:00:00", day, "Monday", "UVS-00001")]


def test_job_alerts_rules(spark, scratch):
    # Log entries and job ids made up for the test.
    t = dt.datetime(2024, 6, 3, 10, 15)
    phrase = "Workflow failed. Causes: step x"
    logs = [("a", t, "ERROR", phrase, {"job_id": "j1"}),
            ("a", t, "ERROR", phrase, {"job_id": "j1"}),
            ("b", t, "INFO", phrase, {"job_id": "j1"}),
            ("c", t, "ERROR", "workflow failed. causes: x", {"job_id": "j1"}),
            ("d", t, "CRITICAL", phrase, {"job_id": "j1"}),
            ("e", t + dt.timedelta(minutes=50), "ERROR", phrase, {"region": "r"}),
            ("f", t, "ERROR", phrase, None),
            ("g", t + dt.timedelta(hours=1), "ERROR", phrase, {"job_id": "j2"})]
    df = spark.createDataFrame(logs, JOB_LOGS)
    from uvlake.operators.monitoring import failure_alerts
    got = sorted((r.window_start, r.job_id or "", r.failures, r.message)
                 for r in failure_alerts(df).collect())
    assert got == [
        (dt.datetime(2024, 6, 3, 10), "", 1, "A job has failed. Job ID: "),
        (dt.datetime(2024, 6, 3, 10), "j1", 1, "A job has failed. Job ID: j1"),
        (dt.datetime(2024, 6, 3, 11), "", 1, "A job has failed. Job ID: "),
        (dt.datetime(2024, 6, 3, 11), "j2", 1, "A job has failed. Job ID: j2"),
    ]


def test_job_alerts_on_tables(spark, odd_dir):
    logs = {r.insert_id: r for r in read_table(spark, odd_dir, "job_logs").collect()}
    counts = collections.Counter()
    for r in logs.values():
        if r.severity == "ERROR" and r.text_payload and "Workflow failed. Causes:" in r.text_payload:
            job = (r.labels or {}).get("job_id")
            counts[(r.ts.replace(minute=0, second=0, microsecond=0), job)] += 1
    got = {(a.window_start, a.job_id): a.failures
           for a in PM.job_failure_alerts(spark, odd_dir).collect()}
    assert got == dict(counts)


def test_constraint_audit(spark, odd_dir):
    log = read_table(spark, odd_dir, "reading_log").collect()
    hist = read_table(spark, odd_dir, "uv_history").collect()
    log_ids = collections.Counter(r.id for r in log)
    hist_ids = collections.Counter(r.id for r in hist if r.id is not None)
    expected = {
        ("reading_log", "id_unique"): sum(c for c in log_ids.values() if c > 1),
        ("reading_log", "uv_index_not_null"): sum(r.uv_index is None for r in log),
        ("uv_history", "id_unique"): sum(c for c in hist_ids.values() if c > 1),
        ("uv_history", "id_not_null"): sum(r.id is None for r in hist),
        ("uv_history", "diasemana_length"): sum(len(r.diasemana or "") > 10 for r in hist),
    }
    got = {(r.table_name, r.rule): r.violations
           for r in PM.table_constraint_audit(spark, odd_dir).collect()}
    assert got == expected


def test_time_patterns_reject_trailing_newline(spark):
    df = spark.createDataFrame([("09:00\n", "2024-06-03\n", "10:00\n",
                                 "2024-06-03T10:00:00\n")], "h string, d string, t string, e string")
    row = df.select(TP.history_second_of_day(F.col("h")), TP.request_time_parts(F.col("t"))[0],
                    TP.parse_event_time(F.col("e"))).first()
    assert tuple(row) == (None, None, None)


def test_history_csv_header_must_match(spark, odd_dir, scratch):
    import pytest
    history = read_table(spark, odd_dir, "uv_history").drop("station")
    history.write.option("header", "true").csv(f"{scratch}/five")
    from uvlake.sources.history_csv import read_history_csv
    with pytest.raises(Exception):
        read_history_csv(spark, f"{scratch}/five").collect()


def test_training_weekday_from_label(spark):
    rows = [Row(id=1, indiceuv=3, hora="10:00", dia=dt.date(2024, 6, 4), diasemana="Monday",
                station="S"),
            Row(id=2, indiceuv=4, hora="11:00", dia=dt.date(2024, 6, 4), diasemana="monday",
                station="S")]
    df = spark.createDataFrame(rows, HISTORY)
    assert [(r.id, r.weekday) for r in H.training_features(df).collect()] == [(1, 1), (2, 1)]
    assert [(r.id, r.weekday) for r in H.training_features(df, weekday_from="label")
            .collect()] == [(1, 0)]


def test_hours_follow_local_time(spark):
    import datetime as dt
    from uvlake.operators import history as H
    rows = [("a", dt.datetime(2024, 6, 3, 23, 30), 2.5, 22.5), ("a", dt.datetime(2024, 6, 3, 23, 59), 2.5, 37.4),
            ("b", dt.datetime(2024, 6, 3, 0, 10), -3.0, -180.0), ("c", dt.datetime(2024, 6, 3), 1e300, 0.0),
            ("d", dt.datetime(2024, 6, 3), float("nan"), 0.0), ("e", dt.datetime(2024, 6, 3), 1.0, 181.0)]
    readings = spark.createDataFrame(rows, "sensor_id string, publish_time timestamp, uv_index double, longitude double")
    found = {tuple(row) for row in H.hours_from_readings(readings).collect()}
    assert found == {("a", dt.date(2024, 6, 4), "01:00", "Tuesday", 2, 2), ("b", dt.date(2024, 6, 2), "12:00", "Sunday", 0, 1),
                     ("c", dt.date(2024, 6, 3), "00:00", "Monday", None, 1)}
