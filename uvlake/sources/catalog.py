"""Catalog tables for the stored device readings and the hourly history.

``create_tables`` declares the reading log, the recent-readings list and the
history as Parquet tables in the session catalog, each at a folder under
``location``. Creating them again is a no-op.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Declared columns of each table, in order.
TABLE_DDL = {
    "reading_log": "id BIGINT, uv_index DOUBLE, sensor_value DOUBLE, date DATE, "
                   "time STRING, device_id BIGINT",
    "recent_readings": "id BIGINT, position INT, uv_index DOUBLE, sensor_value DOUBLE",
    "uv_history": "id BIGINT, indiceuv INT, hora STRING, dia DATE, diasemana STRING, "
                  "station STRING",
}


def create_tables(spark: SparkSession, location: str, database: str = "default") -> list[str]:
    """Create the three tables if absent and return their qualified names."""
    names = []
    for table, columns in TABLE_DDL.items():
        name = f"{database}.{table}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
                  f"LOCATION '{location.rstrip('/')}/{table}'")
        names.append(name)
    return names
