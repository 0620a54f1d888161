"""A table of changes that stays about as large as the current state it describes.

Each batch adds the rows that changed. After every so many batches the rows that
still hold are carried into the other of two slots, which replaces what that slot
held, and later batches go there. Readers use the slot that was started last, so
they find a whole table at any time, and a repeated batch replaces its own rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from uvlake.sources import sinks

BATCHES_PER_SLOT = 3600
# ``batch`` says when a row came, ``step`` when it was written to its slot.
_STAMPS = [StructField(name, LongType()) for name in ("batch", "generation", "step")]


def _slot(path: str, generation: int) -> str:
    return f"{path}/slot={generation % 2}"


def keep_changes(path: str, current: Callable[[DataFrame], DataFrame], batches: int = BATCHES_PER_SLOT
                 ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer for the table at ``path``.

    ``current`` takes rows with their ``batch`` and returns those that still hold.
    """
    def write(rows: DataFrame, batch_id: int) -> None:
        spark, (generation, at) = rows.sparkSession, divmod(batch_id, batches)
        before = _slot(path, generation - 1)
        schema = StructType([*rows.schema.fields, *_STAMPS])
        rows = rows.withColumn("batch", F.lit(batch_id).cast("long"))
        if generation and not at and sinks.table_exists(spark, before):
            held = spark.read.schema(schema).parquet(before).where(F.col("generation") == generation - 1)
            rows = rows.unionByName(current(held.select(*rows.columns)))
        rows = rows.withColumns({"generation": F.lit(generation).cast("long"), "step": F.lit(batch_id).cast("long")})
        (sinks.replace_partitions if at else sinks.replace)(rows, _slot(path, generation), ("step",))
    return write


def read_changes(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of the slot started last, each with its ``batch``."""
    schema = StructType([*schema.fields, *_STAMPS])
    found, latest = spark.createDataFrame([], schema), -1
    for slot in (_slot(path, 0), _slot(path, 1)):
        if sinks.table_exists(spark, slot):
            rows = spark.read.schema(schema).parquet(slot)
            started = rows.agg(F.max("generation")).first()[0]
            if started is not None and started > latest:
                found, latest = rows, started
    return found.drop("generation", "step")
