"""Bulk loading of hourly history from comma-separated files with a header.

All six columns are declared and read by position. The header is checked
against the declared names, so a file with more, fewer or reordered columns is
refused instead of silently shifting values into the wrong columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from uvlake.sources import sinks
from uvlake.sources.schemas import HISTORY

# Header of the history files, in column order.
CSV_HEADER = ["ID", "IndiceUV", "Hora", "Dia", "DiaSemana", "Station"]

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read history CSV files with the declared six-column schema.

    ``enforceSchema=false`` makes Spark compare each file's header with the
    declared column names (case-insensitively), so a mismatched file fails.
    """
    return (spark.read.schema(HISTORY).options(**CSV_OPTIONS)
            .option("enforceSchema", "false").csv(path))


def load_history_csv(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    """Append the CSV history whose ids the history table lacks, and return the table."""
    sinks.append_missing(read_history_csv(spark, csv_path), table_path, ["id"])
    return sinks.read_parquet(spark, table_path, HISTORY.fieldNames(), HISTORY)
