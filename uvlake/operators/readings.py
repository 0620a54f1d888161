"""Stored device readings: calibration checks, latest and recent readings, grading.

Recency is the reading id, never the stored date and time: the log stamps rows
with the server's start time, so only the id orders readings reliably.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uvlake.functions import risk as R
from uvlake.functions.calibration import calibrate_adc
from uvlake.operators.running import with_latest_before

DEFAULT_RECENT = 10
# The dashboard's list drops its last entry before it takes a new one.
SHOWN_RECENT = 9


def with_calibration(readings: DataFrame) -> DataFrame:
    """Attach ``calibrated_uv`` from the ADC count and ``matches`` against the stored UV.

    ``matches`` is null when there is no calibrated value, false when the stored
    UV index is NaN or differs, true when they agree.
    """
    cal = calibrate_adc(F.col("sensor_value"))
    uv = F.col("uv_index")
    matches = (F.when(F.col("calibrated_uv").isNull(), F.lit(None).cast("boolean"))
               .when(F.isnan(uv), F.lit(False))
               .otherwise(F.col("calibrated_uv").cast("double") == uv))
    return readings.withColumn("calibrated_uv", cal).withColumn("matches", matches)


def adc_calibration(readings: DataFrame) -> DataFrame:
    """Every reading with its recomputed UV index and whether it agrees."""
    return with_calibration(readings).select(
        "id", "device_id", "sensor_value", "uv_index", "calibrated_uv", "matches")


def calibration_mismatch_by_device(readings: DataFrame) -> DataFrame:
    """Per device (null its own group): how often stored UV disagrees with calibration."""
    sv = F.col("sensor_value")
    checked = F.count_if(F.col("matches").isNotNull())
    mismatches = F.count_if(F.col("matches") == F.lit(False))
    return (with_calibration(readings)
            .groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("readings"), checked.alias("checked"),
                 mismatches.alias("mismatches"),
                 F.max(F.when(~F.isnan(sv), sv)).alias("max_sensor_value"))
            .withColumn("mismatch_share",
                        F.when(F.col("checked") > 0,
                               F.col("mismatches") / F.col("checked")))
            .select("device_id", "readings", "checked", "mismatches", "mismatch_share",
                    "max_sensor_value"))


def daily_calibration_drift(readings: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per device and UTC day of arrival: how often stored UV disagrees with calibration.

    Readings without an arrival form a group with a null day.
    """
    day = arrivals.select("id", F.to_date("received_at").alias("day"))
    return (with_calibration(readings).join(day, "id", "left").groupBy("device_id", "day")
            .agg(F.count(F.lit(1)).alias("readings"), F.count("matches").alias("checked"),
                 F.count_if(~F.col("matches")).alias("mismatches"))
            .withColumn("mismatch_share",
                        F.when(F.col("checked") > 0, F.col("mismatches") / F.col("checked"))))


def latest_reading(readings: DataFrame) -> DataFrame:
    """The reading with the highest id; one row of nulls for an empty table.

    A global ``max_by`` keeps one candidate per partition before the final
    merge, so no task sees more than a partition.
    """
    return readings.agg(F.max_by("sensor_value", "id").alias("sensor_value"),
                        F.max_by("uv_index", "id").alias("uv_index"))


def recent_readings(readings: DataFrame, n: int = DEFAULT_RECENT) -> DataFrame:
    """The ``n`` readings with the highest ids, numbered from 1 for the newest.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n and a merge of at
    most ``n`` rows per partition; the numbering then runs over those ``n``.
    """
    top = readings.select("id", "sensor_value", "uv_index").orderBy(F.desc("id")).limit(n)
    numbered = top.withColumn("position",
                              F.row_number().over(Window.orderBy(F.desc("id"))))
    return numbered.select("position", "id", "sensor_value", "uv_index").orderBy("position")


def recent_readings_per_key(readings: DataFrame, n: int = DEFAULT_RECENT,
                            keys: tuple[str, ...] = ("device_id",)) -> DataFrame:
    """Per key (nulls form their own group), the ``n`` newest readings by id.

    A rank filter over a window is planned with a partial group limit before
    the shuffle, so even a key holding most rows sends at most ``n`` rows per
    input partition.
    """
    w = Window.partitionBy(*keys).orderBy(F.desc("id"))
    return (readings.withColumn("position", F.row_number().over(w))
            .filter(F.col("position") <= n)
            .select(*keys, "position", "id", "sensor_value", "uv_index"))


def graded(readings: DataFrame) -> DataFrame:
    """Every reading graded by its ADC count into risk, colour and advice."""
    risk, colour, advice = R.reading_grade(F.col("sensor_value"), F.col("uv_index"))
    return readings.select("id", "device_id", "sensor_value", "uv_index",
                           risk.alias("risk"), colour.alias("colour"), advice.alias("advice"))


def latest_per_key(readings: DataFrame, keys: tuple[str, ...] = ("device_id",)) -> DataFrame:
    """Per key, the highest-id reading and the key's reading count."""
    return readings.groupBy(*keys).agg(
        F.max("id").alias("id"), F.max_by("sensor_value", "id").alias("sensor_value"),
        F.max_by("uv_index", "id").alias("uv_index"), F.count(F.lit(1)).alias("readings"))


def status_board(readings: DataFrame) -> DataFrame:
    """Each device's latest reading with its grade and the device's reading count."""
    latest = latest_per_key(readings)
    risk, colour, advice = R.reading_grade(F.col("sensor_value"), F.col("uv_index"))
    return latest.select("device_id", "id", "sensor_value", "uv_index", risk.alias("risk"),
                         colour.alias("colour"), advice.alias("advice"), "readings")


def reading_order(readings: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per device, whether ids follow the time of arrival.

    Readings without an arrival count in ``readings`` only.
    """
    timed = readings.select("device_id", "id").join(arrivals.select("id", "received_at"), "id", "left")
    rows = with_latest_before(timed, "id", "received_at", ("device_id",))
    by_time = F.when(F.col("received_at").isNotNull(), F.struct("received_at", "id"))
    return (rows.groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("readings"), F.count("received_at").alias("timed"),
                 F.max(F.when(F.col("received_at").isNotNull(), F.col("id"))).alias("latest_by_id"),
                 F.max(by_time)["id"].alias("latest_by_time"),
                 F.count_if(F.col("received_at") < F.col("latest_before")).alias("out_of_order"))
            .select("device_id", "readings", "timed", "latest_by_id", "latest_by_time",
                    (F.col("latest_by_id") == F.col("latest_by_time")).alias("agrees"), "out_of_order"))
