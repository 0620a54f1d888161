"""Catalog tables are declared once and accept appends in their declared layout."""

from __future__ import annotations

import datetime as dt

from uvlake.sources.catalog import TABLE_DDL, create_tables


def test_create_tables_twice(spark, scratch):
    names = create_tables(spark, scratch)
    assert create_tables(spark, scratch) == names
    for name, table in zip(names, TABLE_DDL):
        assert [f.name for f in spark.table(name).schema] == [
            c.split()[0] for c in TABLE_DDL[table].split(", ")]
    spark.createDataFrame([(1, 2.0, 100.0, dt.date(2024, 6, 3), "00:00:00.000000", 5)],
                          spark.table("default.reading_log").schema) \
        .write.insertInto("default.reading_log")
    assert spark.table("default.reading_log").count() == 1
    for name in names:
        spark.sql(f"DROP TABLE {name}")


def test_setup_runs_twice(spark, odd_dir, scratch):
    from uvlake.plans.store import store_setup
    once = store_setup(spark, odd_dir, scratch).collect()
    assert store_setup(spark, odd_dir, scratch).collect() == once
    assert all(row.loaded + row.copies + row.rejected == row.source_rows for row in once)
    assert spark.read.parquet(f"{scratch}/uv_history").where("length(hora) != 8").isEmpty()
    assert [row.reason for row in spark.read.parquet(f"{scratch}/uv_history_rejected").collect()].count(None) == 0
