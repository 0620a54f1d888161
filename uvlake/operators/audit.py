"""Table audits against the declared key, not-null and length rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declared width of the weekday name column, in characters.
DIASEMANA_MAX_LENGTH = 10


def count_violations(df: DataFrame, table: str, key: str, rules: dict[str, Column]) -> DataFrame:
    """One row for each rule of a table, from one pass over it.

    ``id_unique`` counts the rows whose non-null key occurs more than once; the
    other rules are conditions that a violating row meets.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"),
                                  *[F.count_if(broken).alias(rule) for rule, broken in rules.items()])
    repeated = F.when(F.col(key).isNotNull() & (F.col("rows") > 1), F.col("rows"))
    totals = per_key.agg(F.sum(repeated).alias("id_unique"), *[F.sum(rule).alias(rule) for rule in rules])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                 F.coalesce(rule, F.lit(0)).cast("bigint").alias("violations"))
        for rule in ("id_unique", *rules)])))


def constraint_audit(reading_log: DataFrame, history: DataFrame) -> DataFrame:
    """Exactly five rows, one per rule, with the number of violating rows."""
    return count_violations(reading_log, "reading_log", "id", {
        "uv_index_not_null": F.col("uv_index").isNull(),
    }).unionByName(count_violations(history, "uv_history", "id", {
        "id_not_null": F.col("id").isNull(),
        "diasemana_length": F.char_length("diasemana") > DIASEMANA_MAX_LENGTH,
    }))
