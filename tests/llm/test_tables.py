"""Intermediate tables of the corpus jobs."""

from __future__ import annotations

import time

from uvlake.llm.tables import written


def test_shuffle_files_go_once_a_table_is_written(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[str]:
        files = disk.getAllFiles()
        return {name for name in (files.apply(k).getName() for k in range(files.size())) if name.startswith("shuffle_")}

    before = shuffled()
    parts = [spark.range(part, 900, 3).repartition(3, "id") for part in range(3)]
    table = written(parts[0], "numbers", parts[1:])
    assert sorted(row.id for row in table.collect()) == list(range(900))
    for _ in range(50):
        if not shuffled() - before:
            break
        time.sleep(0.2)
    assert not shuffled() - before
