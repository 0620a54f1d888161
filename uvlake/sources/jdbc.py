"""Reading the hourly history from a relational database over JDBC.

The read is split into ``num_partitions`` ranges of the numeric ``id`` column,
so each executor pulls its own slice instead of one connection pulling the
whole table. Only the four history columns the forecast uses, plus the id and
station, are selected, so the database returns no other columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HISTORY_COLUMNS = ["id", "indiceuv", "hora", "dia", "diasemana", "station"]


def read_history_jdbc(spark: SparkSession, url: str, table: str, lower_id: int, upper_id: int,
                      num_partitions: int, properties: dict | None = None,
                      columns: list[str] | None = None) -> DataFrame:
    """Range-partitioned JDBC read of the history table.

    ``lower_id`` and ``upper_id`` set the partition stride only; rows outside
    them are still read, by the first and last partitions.
    """
    df = spark.read.jdbc(url, table, column="id", lowerBound=lower_id, upperBound=upper_id,
                         numPartitions=num_partitions, properties=properties or {})
    return df.select(*(columns or HISTORY_COLUMNS))
