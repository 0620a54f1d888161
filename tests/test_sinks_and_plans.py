"""Writers (idempotent appends, partition replacement) and the shape of the plans."""

from __future__ import annotations

import pathlib

from pyspark.sql import functions as F

from brute import norm_rows
from uvlake.plans import devices as PD
from uvlake.plans import history as PH
from uvlake.plans import monitoring as PM
from uvlake.plans import telemetry as T
from uvlake.sources.history_csv import CSV_HEADER, load_history_csv
from uvlake.sources.text_archive import read_text_archive


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enriched_load_is_idempotent(spark, odd_dir, scratch):
    first = T.enriched_readings(spark, odd_dir, enriched_path=scratch).count()
    second = T.enriched_readings(spark, odd_dir, enriched_path=scratch).count()
    assert first == second == T.clean_readings(spark, odd_dir).count()


def test_quarantine_and_archive_are_idempotent(spark, odd_dir, scratch):
    q1 = T.rejected_messages(spark, odd_dir, quarantine_path=f"{scratch}/q").count()
    assert T.rejected_messages(spark, odd_dir, quarantine_path=f"{scratch}/q").count() == q1
    a1 = T.raw_message_archive(spark, odd_dir, raw_path=f"{scratch}/a").count()
    assert T.raw_message_archive(spark, odd_dir, raw_path=f"{scratch}/a").count() == a1
    parts = {p.name for p in pathlib.Path(f"{scratch}/a").iterdir()
             if p.name.startswith("ingest_date=")}
    assert len(parts) > 1


def test_backfill_replaces_only_chosen_days(spark, odd_dir, scratch):
    full_rows = T.curated_backfill_by_day(spark, odd_dir, curated_path=scratch).collect()
    days = sorted({r.window_start.date() for r in full_rows})

    def rows_of(day):
        return norm_rows(r for r in full_rows if r.window_start.date() == day)

    assert len(days) >= 3
    target = days[1]
    # Damage one untouched day and the target day, then backfill only the target.
    table = spark.read.parquet(scratch)
    damaged = table.filter(F.col("day").isin(days[0], target)).withColumn(
        "avg_uv_index", F.lit(-1.0))
    damaged = spark.createDataFrame(damaged.collect(), damaged.schema)
    damaged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("day").parquet(scratch)
    out = T.curated_backfill_by_day(spark, odd_dir, target, target,
                                    curated_path=scratch).collect()
    again = T.curated_backfill_by_day(spark, odd_dir, target, target,
                                      curated_path=scratch).collect()
    assert {r.window_start.date() for r in out} == {target}
    assert norm_rows(out) == norm_rows(again) == rows_of(target)
    after = spark.read.parquet(scratch)
    assert after.filter(F.col("day") == F.lit(days[0])).agg(F.max("avg_uv_index")).first()[0] \
        == -1.0
    assert after.filter(F.col("day") == F.lit(days[2])).count() == len(rows_of(days[2]))


def test_history_quarantine_written(spark, odd_dir, scratch):
    loaded = PH.history_load(spark, odd_dir, quarantine_path=scratch)
    assert spark.read.parquet(scratch).count() == loaded.filter(~F.col("usable")).count() > 0


def test_flagship_plan_shape(spark, small_dir):
    df = T.sensor_minute_avg_uv(spark, small_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    # The message is parsed once; other reads stand in branches for rare values only.
    assert optimized.count("from_json(ArrayType") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "partial_avg" in df._jdf.queryExecution().executedPlan().toString() or \
        "partial_avg" in str(df._jdf.queryExecution().toString())


def test_scans_prune_columns_and_push_filters(spark, small_dir):
    df = PD.latest_reading(spark, small_dir)
    text = df._jdf.queryExecution().toString()
    assert "ReadSchema: struct<id:bigint,uv_index:double,sensor_value:double>" in text or \
        "struct<id:bigint,uv_index:double,sensor_value:double>" in text
    recent = PD.recent_readings_per_device(spark, small_dir)
    assert "WindowGroupLimit" in recent._jdf.queryExecution().toString()


def test_jobs_work_in_utc_whatever_the_session_zone(spark, odd_dir):
    expected = norm_rows(T.sensor_hourly_quality(spark, odd_dir))
    spark.conf.set("spark.sql.session.timeZone", "America/Lima")
    try:
        got = norm_rows(T.sensor_hourly_quality(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == expected


def test_reports_from_the_enriched_table_match_raw(spark, odd_dir, scratch):
    T.enriched_readings(spark, odd_dir, enriched_path=scratch)
    for report in [T.sensor_minute_avg_uv, T.sensor_minute_peak_uv, T.sensor_hourly_uv_summary,
                   T.sensor_latest_reading, T.sensor_clock_skew,
                   T.approx_active_sensors_per_hour, T.sensor_daily_peak_minute,
                   T.sensor_daily_risk_minutes, T.sensor_minute_avg_event_time]:
        from_raw = norm_rows(report(spark, odd_dir))
        assert norm_rows(report(spark, odd_dir, enriched_path=scratch)) == from_raw, report


def test_loading_a_log_twice_adds_each_request_once(spark, odd_dir, scratch):
    first = norm_rows(PD.reading_log_load(spark, odd_dir, log_path=scratch).collect())
    assert norm_rows(PD.reading_log_load(spark, odd_dir, log_path=scratch).collect()) == first
    PD.device_request_ingest(spark, odd_dir, f"{scratch}-log", f"{scratch}-rejects")
    stored = spark.read.parquet(f"{scratch}-log").count()
    PD.device_request_ingest(spark, odd_dir, f"{scratch}-log", f"{scratch}-rejects")
    assert spark.read.parquet(f"{scratch}-log").count() == stored == sum(r[-1] is not None for r in first)


def test_history_quarantine_and_csv_load_rerun(spark, odd_dir, scratch):
    for _ in range(2):
        loaded = PH.history_load(spark, odd_dir, quarantine_path=f"{scratch}/q")
        assert spark.read.parquet(f"{scratch}/q").count() == loaded.filter(~F.col("usable")).count()
    rows = PH.load_history(spark, odd_dir).toDF(*CSV_HEADER)
    rows.write.option("header", True).csv(f"{scratch}/csv")
    for _ in range(2):
        assert load_history_csv(spark, f"{scratch}/csv", f"{scratch}/t").count() == rows.count()


def test_dated_writes_make_few_files(spark, small_dir, scratch):
    T.raw_message_archive(spark.newSession(), small_dir, raw_path=scratch)
    days = list(pathlib.Path(scratch).glob("ingest_date=*"))
    assert len(list(pathlib.Path(scratch).glob("*/*.parquet"))) == len(days)


def test_audit_scans_each_table_once(spark, small_dir):
    assert _plan(PM.table_constraint_audit(spark, small_dir)).count("FileScan") == 2


def test_text_archive_gives_every_byte_back(spark, odd_dir, scratch):
    first = norm_rows(T.layers_rebuild_from_raw(spark, odd_dir, root=scratch).collect())
    assert norm_rows(T.layers_rebuild_from_raw(spark, odd_dir, root=scratch).collect()) == first
    messages = T.load_messages(spark, odd_dir).distinct()
    archived = read_text_archive(spark, f"{scratch}/archive").select(*messages.columns)
    assert archived.exceptAll(messages).isEmpty() and messages.exceptAll(archived).isEmpty()
    clean = T.clean_readings(spark, odd_dir)
    assert norm_rows(spark.read.parquet(f"{scratch}/enriched").select(*clean.columns)) == norm_rows(clean)


def test_chosen_times_open_only_their_files(spark, odd_dir, scratch):
    import datetime as dt
    T.layers_rebuild_from_raw(spark, odd_dir, root=scratch)
    since, until = dt.datetime(2024, 6, 4, 22, 30), dt.datetime(2024, 6, 5, 1)
    chosen = read_text_archive(spark, f"{scratch}/archive", since, until)
    assert "PartitionFilters: [(struct(ingest_date" in _plan(chosen)
    messages = T.load_messages(spark, odd_dir).distinct()
    expected = messages.where((F.col("publish_time") >= F.lit(since)) & (F.col("publish_time") < F.lit(until)))
    assert not chosen.isEmpty() and norm_rows(chosen.select(*messages.columns)) == norm_rows(expected)


def test_chosen_days_are_rebuilt_alone(spark, odd_dir, scratch):
    import datetime as dt
    report = norm_rows(T.layers_rebuild_from_raw(spark, odd_dir, root=scratch).collect())
    enriched, curated = (f"{scratch}/{layer}" for layer in ("enriched", "curated"))
    before = [norm_rows(spark.read.parquet(path)) for path in (enriched, curated)]
    others = set(pathlib.Path(enriched).glob("ingest_date=2024-06-0[3679]/*.parquet"))
    days = dt.date(2024, 6, 4), dt.date(2024, 6, 5)
    for path, day in ((enriched, "ingest_date"), (curated, "day")):
        (spark.read.parquet(path).where(F.col(day) == days[0]).drop(day).limit(3).coalesce(1)
         .write.mode("append").parquet(f"{path}/{day}={days[0]}"))
    rebuilt = T.rebuild_layers(spark, f"{scratch}/archive", enriched, curated, days)
    assert norm_rows(rebuilt.collect()) == [row for row in report if row[0] in days or row[0] in map(str, days)]
    assert [norm_rows(spark.read.parquet(path)) for path in (enriched, curated)] == before
    assert others <= set(pathlib.Path(enriched).glob("*/*.parquet"))


def test_reconciliation_corrects_the_stored_table(spark, scratch):
    import datetime as dt

    from uvlake.plans.telemetry import reconcile_curated
    from uvlake.sources import schemas, sinks

    def table(rows):
        return spark.createDataFrame(
            [(dt.datetime(2024, 6, day), dt.datetime(2024, 6, day, 0, 1), sensor, value) for day, sensor, value in rows],
            schemas.CURATED)

    nan, inf = float("nan"), float("inf")
    stored = table([(1, "a", 1.0), (1, "b", 2.0), (2, "a", nan), (2, "b", inf), (3, "only", 1.0), (4, "a", 5.0), (4, "b", nan)])
    expected = table([(1, "a", 1.0 + 1e-12), (1, "b", 2.1), (2, "a", nan), (2, "b", inf), (4, "a", 5.0), (4, "b", 1.0), (5, "new", 0.0)])
    for name, days in (("by_day", ("day",)), ("plain", ())):
        path = f"{scratch}/{name}"
        rows = stored.withColumn("day", stored.window_start.cast("date")) if days else stored
        sinks.replace(rows, path, days)
        report = reconcile_curated(spark, path, expected)
        assert {(row.window_start.day, row.sensor_id, row.status) for row in report.collect()} == {
            (1, "b", "different"), (3, "only", "extra"), (4, "b", "different"), (5, "new", "missing")}
        assert reconcile_curated(spark, path, expected).isEmpty()
        assert spark.read.parquet(path).count() == 7


def test_alerts_that_no_longer_hold_go(spark, odd_dir, scratch):
    from uvlake.plans.monitoring import job_failure_alerts
    from uvlake.plans.telemetry import message_delay_alerts
    assert job_failure_alerts(spark, odd_dir, alerts_path=f"{scratch}/jobs").count() > 0
    assert job_failure_alerts(spark, odd_dir, threshold=10**6, alerts_path=f"{scratch}/jobs").count() == 0
    assert message_delay_alerts(spark, odd_dir, share="0.0001", alerts_path=f"{scratch}/delays").count() > 0
    assert message_delay_alerts(spark, odd_dir, share="1", alerts_path=f"{scratch}/delays").count() == 0
