"""Keeping the stored layers in few files."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from uvlake.plans import job
from uvlake.sources import schemas
from uvlake.sources.compaction import TARGET_BYTES, merge_small_files

# Per layer: columns, date that the table is partitioned by, and order within a file.
LAYERS = {
    "raw": (schemas.ARCHIVE, "ingest_date", ["publish_time", "seq"]),
    "enriched": (schemas.ENRICHED_TABLE, "ingest_date", ["publish_time", "seq"]),
    "curated": (StructType([*schemas.CURATED.fields, StructField("day", DateType())]), "day", ["window_start", "sensor_id"]),
}


@job
def compact_layers(spark: SparkSession, paths: dict[str, str], target_bytes: int = TARGET_BYTES,
                   until: dt.date | None = None) -> DataFrame:
    """Merge the small files of the layers at ``paths``: rows and files per layer and day."""
    reports = [merge_small_files(spark, path, *LAYERS[layer], target_bytes, until).withColumn("layer", F.lit(layer))
               for layer, path in paths.items()]
    return reduce(DataFrame.unionByName, reports).select("layer", "day", "rows", "files_before", "files_after")
