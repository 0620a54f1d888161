"""Merging small files keeps every row, also when a run is interrupted."""

from __future__ import annotations

import datetime as dt

import pytest

from uvlake.sources import compaction as C

SCHEMA = "id long, value double, body binary, day date"
DAYS = [dt.date(2024, 6, day) for day in (1, 2, 3)]


@pytest.fixture()
def table(spark, scratch) -> str:
    rows = [(n % 40, [1.5, float("nan"), None, -0.0][n % 4], bytearray([n % 7, 255]), DAYS[n % 3]) for n in range(240)]
    path = f"{scratch}/table"
    spark.createDataFrame(rows, SCHEMA).repartition(6).write.partitionBy("day").parquet(path)
    return path


def _content(spark, path):
    return sorted(repr(tuple(row)) for row in spark.read.schema(SCHEMA).parquet(path).collect())


def _merge(spark, path, **options):
    return sorted(map(tuple, C.merge_small_files(spark, path, SCHEMA, "day", ["id"], **options).collect()))


def test_rows_stay_and_a_second_run_writes_nothing(spark, table):
    rows = _content(spark, table)
    assert _merge(spark, table) == [(day, 80, 6, 1) for day in DAYS]
    assert _content(spark, table) == rows
    files = spark.read.parquet(table).inputFiles()
    assert _merge(spark, table) == [(day, 80, 1, 1) for day in DAYS]
    assert sorted(spark.read.parquet(table).inputFiles()) == sorted(files)


def test_small_targets_and_open_days(spark, table):
    rows = _content(spark, table)
    size = C.stored_files(spark, table, "day")[DAYS[0]][1]
    report = _merge(spark, table, target_bytes=size // 3, until=DAYS[2])
    assert [files for *_, files in report][2] == 6 and all(1 <= files <= 4 for *_, files in report[:2])
    assert _content(spark, table) == rows
    files = spark.read.parquet(table).inputFiles()
    _merge(spark, table, target_bytes=size // 3, until=DAYS[2])
    assert sorted(spark.read.parquet(table).inputFiles()) == sorted(files)


@pytest.mark.parametrize("step", ["_write_days", "_content", "enter", "replace", "after"])
def test_interrupted_runs_lose_and_repeat_nothing(spark, table, monkeypatch, step):
    rows = _content(spark, table)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        if step in ("_write_days", "_content"):
            patch.setattr(C, step, stop)
        elif step == "enter":
            patch.setattr(C._Log, "enter", stop)
        else:
            write = C._write_days

            def write_or_stop(data, path, *rest):
                if path == table and step == "replace":
                    # The worst moment: old files are gone, new ones not there yet.
                    data.limit(0).write.mode("overwrite").parquet(f"{table}/day={DAYS[0]}")
                    stop()
                write(data, path, *rest)
                if path == table:
                    stop()
            patch.setattr(C, "_write_days", write_or_stop)
        with pytest.raises(KeyboardInterrupt):
            _merge(spark, table)
    assert _merge(spark, table) == [(day, 80, 6, 1) for day in DAYS]
    assert _content(spark, table) == rows


def test_a_missing_table_gives_no_rows(spark, scratch):
    from uvlake.sources import sinks
    sinks.ensure_folder(spark, f"{scratch}/none")
    assert _merge(spark, f"{scratch}/none") == []
