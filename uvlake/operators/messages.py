"""Message cleaning: from broker envelopes to clean readings and rejects.

``classify_messages`` parses every payload once and attaches the converted
measures and the first reason the message fails, if any. The clean readings,
the quarantine and the raw archive are projections of that one frame, so batch
jobs and streaming queries share the same rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uvlake.functions import payload as P
from uvlake.sources.schemas import MEASURE_FIELDS, PAYLOAD_FIELDS

ENRICHED_COLUMNS = ["seq", "publish_time", "timestamp", "sensor_id", "uv_index", "latitude",
                    "longitude", "temperature", "error_code"]


def classify_messages(messages: DataFrame) -> DataFrame:
    """Attach parsed fields, converted measures and ``reject_reason`` to each message.

    Input columns: ``seq``, ``publish_time``, ``payload`` (and any others, kept).
    Added: ``timestamp``, ``sensor_id``, ``error_code`` (text), the four measures
    as doubles (null unless they convert), ``sensor_id_is_text`` and
    ``reject_reason`` (null for a clean message).

    The parse runs once per message: each stage is produced by a one-row
    ``inline`` generator, which keeps the optimizer from copying the JSON parse
    or the number rule into later filters.
    """
    parsed = messages.select(
        "*",
        F.inline(F.array(F.struct(
            P.decode_payload(F.col("payload")).alias("_text"),
        ))),
    ).select(
        "*",
        F.inline(F.array(F.struct(
            P.parse_payload_array(F.col("_text")).alias("_objs"),
        ))),
    )
    text = F.col("_text")
    obj = F.try_element_at(F.col("_objs"), F.lit(1))
    fields = {k: obj[k] for k in PAYLOAD_FIELDS}
    staged = parsed.select(
        "*",
        F.inline(F.array(F.struct(
            P.is_single_object(text, F.col("_objs")).alias("_single"),
            *[(fields[k] if k in MEASURE_FIELDS else P.json_text(text, fields[k], k)).alias(f"_{k}")
              for k in PAYLOAD_FIELDS],
            *[P.measure_to_double(text, fields[k], k).alias(f"_m_{k}") for k in MEASURE_FIELDS],
        ))),
    )
    single = F.coalesce(F.col("_single"), F.lit(False))
    raw_fields = {k: F.when(single, F.col(f"_{k}")) for k in PAYLOAD_FIELDS}
    measures = {k: F.when(single, F.col(f"_m_{k}")) for k in MEASURE_FIELDS}
    reason = P.reject_reason(text, single, raw_fields, measures)
    keep = [c for c in messages.columns]
    return staged.select(
        *keep,
        raw_fields["timestamp"].alias("timestamp"),
        raw_fields["sensor_id"].alias("sensor_id"),
        *[measures[k].alias(k) for k in MEASURE_FIELDS],
        raw_fields["error_code"].alias("error_code"),
        (single & P.is_text_value(text, raw_fields["sensor_id"], "sensor_id"))
        .alias("sensor_id_is_text"),
        reason.alias("reject_reason"),
    )


def is_clean() -> Column:
    return F.col("reject_reason").isNull()


def clean_readings(classified: DataFrame) -> DataFrame:
    """Clean readings in the enriched layout (duplicates by ``seq`` are kept)."""
    return classified.filter(is_clean()).select(*ENRICHED_COLUMNS)


def rejected(classified: DataFrame) -> DataFrame:
    """Messages that fail, with their original bytes and first reason."""
    return classified.filter(~is_clean()).select("seq", "publish_time", "payload",
                                                 "reject_reason")


def distinct_seq(df: DataFrame) -> DataFrame:
    """One row per ``seq``.

    Rows sharing a ``seq`` are exact copies in every column, and every derived
    column is a function of the row, so grouping on the projected columns keeps
    one row per ``seq``. Floating-point columns are carried with ``first``
    instead of being grouped, because grouping normalises -0.0 and NaN bit
    patterns. Unlike a de-duplication on ``seq`` alone, this runs as a hash
    aggregate with map-side combining and shuffles only the caller's columns.
    """
    floats = [f.name for f in df.schema.fields
              if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    if not floats:
        return df.distinct()
    keys = [c for c in df.columns if c not in floats]
    return (df.groupBy(*keys).agg(*[F.first(c).alias(c) for c in floats])
            .select(*df.columns))


def distinct_in_order(messages: DataFrame) -> DataFrame:
    """One row per ``seq``, dealt out by ranges of publish time.

    Copies of a message share its publish time. So each message is moved once, both to
    remove copies and to have the rows of a day in few tasks.
    """
    return distinct_seq(messages.repartitionByRange("publish_time"))


def archive_layout(messages: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Raw archive rows: bytes unchanged, with the publish date and window start."""
    return messages.select(
        "seq", "publish_time",
        F.to_date("publish_time").alias("ingest_date"),
        window_start(F.col("publish_time"), window_seconds).alias("window_start"),
        "payload",
    )


def window_start(ts: Column, window_seconds: int = 60) -> Column:
    """Start of the epoch-aligned window of ``window_seconds`` holding ``ts``."""
    micros = F.unix_micros(ts)
    size = F.lit(window_seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, size))
