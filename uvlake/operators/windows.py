"""Per-sensor tumbling-window aggregates over clean readings.

Windows are epoch-aligned and half-open, ``[window_start, window_end)``. Each
aggregate is one ``groupBy`` on (window, sensor) with built-in aggregate
functions, so Spark combines partial aggregates before the shuffle and the
shuffle carries one small row per window and sensor per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uvlake.functions import risk as R
from uvlake.operators.messages import window_start as _window_start

DEFAULT_WINDOW_SECONDS = 60
SUMMATION_NOISE = 1e-12


def with_window(df: DataFrame, time_col: str = "publish_time",
                window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Attach ``window_start`` of the tumbling window of ``time_col``."""
    return df.withColumn("window_start", _window_start(F.col(time_col), window_seconds))


def window_end(window_seconds: int = DEFAULT_WINDOW_SECONDS) -> Column:
    """``window_end`` from ``window_start``; added after grouping to keep keys narrow."""
    return (F.col("window_start") + F.make_dt_interval(secs=F.lit(window_seconds))) \
        .alias("window_end")


def window_avg_uv(readings: DataFrame, time_col: str = "publish_time",
                  window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Unweighted mean UV per sensor and window; NaN and infinities propagate."""
    return (with_window(readings, time_col, window_seconds)
            .groupBy("window_start", "sensor_id")
            .agg(F.avg("uv_index").alias("avg_uv_index"))
            .select("window_start", window_end(window_seconds), "sensor_id", "avg_uv_index"))


def compare_averages(stored: DataFrame, expected: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Windows on which two tables of averages disagree, with a ``status``.

    ``missing`` ones are only in ``expected``, ``extra`` ones only in ``stored``.
    Averages are ``different`` if they differ by more than ``tolerance`` of the
    larger magnitude; NaN equals only NaN, and an infinity only itself. What the
    order of summation leaves of readings that cancel out makes no difference.
    """
    keys = ["window_start", "sensor_id"]
    sides = [frame.select(*keys, "window_end", F.col("avg_uv_index").alias(name), F.lit(True).alias(f"in_{name}"))
             for frame, name in ((stored, "stored_avg"), (expected, "batch_avg"))]
    a, b = F.col("stored_avg"), F.col("batch_avg")
    finite = ~F.isnan(a - b) & (F.abs(a - b) != float("inf"))
    close = finite & (F.abs(a - b) <= F.greatest(tolerance * F.greatest(F.abs(a), F.abs(b)), F.lit(SUMMATION_NOISE)))
    status = (F.when(F.col("in_stored_avg").isNull(), "missing").when(F.col("in_batch_avg").isNull(), "extra")
              .when(~(a.eqNullSafe(b) | F.coalesce(close, F.lit(False))), "different"))
    one, other = sides
    return (one.join(other.withColumnRenamed("window_end", "end"), keys, "full")
            .withColumn("status", status).where("status is not null")
            .select("window_start", F.coalesce("window_end", "end").alias("window_end"), "sensor_id", "status",
                    "stored_avg", "batch_avg"))


def window_peak_uv(readings: DataFrame, time_col: str = "publish_time",
                   window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Peak UV (NaN ranks highest) and reading count per sensor and window."""
    return (with_window(readings, time_col, window_seconds)
            .groupBy("window_start", "sensor_id")
            .agg(F.max("uv_index").alias("max_uv_index"),
                 F.count(F.lit(1)).alias("reading_count"))
            .select("window_start", window_end(window_seconds), "sensor_id", "max_uv_index",
                    "reading_count"))


READING_STRUCT_FIELDS = ["seq", "publish_time", "uv_index", "latitude", "longitude",
                         "temperature", "error_code"]


def window_reading_lists(readings: DataFrame, time_col: str = "publish_time",
                         window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Each sensor's readings per window as one list sorted by publish time, then seq.

    The list is the output itself; a group holds one sensor's readings of one
    window, so its size is bounded by the window length times the sensor's rate.
    """
    keyed = F.struct(F.col("publish_time").alias("k1"), F.col("seq").alias("k2"),
                     F.struct(*[F.col(c) for c in READING_STRUCT_FIELDS]).alias("r"))
    grouped = (with_window(readings, time_col, window_seconds)
               .groupBy("window_start", "sensor_id")
               .agg(F.sort_array(F.collect_list(keyed)).alias("_sorted")))
    return grouped.select("window_start", "sensor_id",
                          F.transform("_sorted", lambda x: x["r"]).alias("readings"))


def minute_risk(averages: DataFrame) -> DataFrame:
    """Round each window average to two decimals and grade it into a UV band."""
    # Nine decimals hide what the order of summation leaves in the last bits.
    rounded = R.round_half_even_2(F.round("avg_uv_index", 9)) + F.lit(0.0)
    return averages.select(
        "window_start", "sensor_id", "avg_uv_index",
        rounded.alias("rounded_uv"),
    ).withColumn("risk", R.uv_risk(F.col("rounded_uv"))) \
     .withColumn("colour", R.colour_of(F.col("risk")))


BAND_NAMES = [name for name, _, _ in R.UV_BANDS]


def daily_risk_minutes(graded: DataFrame) -> DataFrame:
    """Windows per sensor and UTC day in each band, plus those with no band."""
    counts = [F.count_if(F.col("risk") == F.lit(b)).alias(b) for b in BAND_NAMES]
    return (graded.withColumn("day", F.to_date("window_start"))
            .groupBy("sensor_id", "day")
            .agg(*counts, F.count_if(F.col("risk").isNull()).alias("unbanded")))


def daily_peak_minute(averages: DataFrame) -> DataFrame:
    """Per sensor and UTC day, the window with the highest non-NaN average.

    Ties go to the earliest window. Days whose windows are all NaN give no row;
    ``windows`` counts every window of the day, NaN ones included.
    """
    valid = ~F.isnan("avg_uv_index")
    # Largest average first, earliest window among equals: order by
    # (average, -start) and take the maximum.
    order_key = F.struct(F.col("avg_uv_index"), (-F.unix_micros("window_start")).alias("neg"))
    best = F.max_by(F.struct("window_start", "avg_uv_index"), F.when(valid, order_key))
    return (averages.withColumn("day", F.to_date("window_start"))
            .groupBy("sensor_id", "day")
            .agg(best.alias("best"), F.count(F.lit(1)).alias("windows"),
                 F.count_if(valid).alias("_valid"))
            .filter(F.col("_valid") > 0)
            .select("sensor_id", "day",
                    F.col("best.window_start").alias("peak_window_start"),
                    F.col("best.avg_uv_index").alias("peak_avg_uv"),
                    "windows"))


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return F.date_trunc("hour", ts)
