"""Hourly UV history: typed loading, coverage, peaks, climatology and features.

Rows sharing an id are exact copies from a double load, so one ``distinct``
keeps one row per id. Every per-station report pre-aggregates on a finer key
first (station and day, or station and hour), so a station with a large share
of the rows is combined map-side instead of landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uvlake.functions import timeparse as TP
from uvlake.functions.numbers import is_finite

DAYLIGHT_START = 9 * 3600
DAYLIGHT_END = 16 * 3600
MAX_INT = (1 << 31) - 1
# Skin-reddening irradiance of UV index 1, in watts per square metre.
ERYTHEMAL_WATTS = 0.025


def typed_history(history: DataFrame) -> DataFrame:
    """One row per id with seconds of day, weekdays and the usability flag."""
    dedup = history.distinct()
    sod = TP.history_second_of_day(F.col("hora"))
    out = dedup.select(
        "id", "station", "dia",
        sod.alias("second_of_day"),
        "indiceuv",
        TP.weekday_of_date(F.col("dia")).alias("weekday"),
        TP.weekday_from_name(F.col("diasemana")).alias("label_weekday"),
        "diasemana",
    )
    usable = F.col("second_of_day").isNotNull() & F.col("indiceuv").isNotNull()
    return out.withColumn("usable", usable)


HISTORY_LOAD_COLUMNS = ["id", "station", "dia", "second_of_day", "indiceuv", "weekday",
                        "label_weekday", "usable"]


def history_load(history: DataFrame) -> DataFrame:
    return typed_history(history).select(*HISTORY_LOAD_COLUMNS)


def usable_rows(history: DataFrame) -> DataFrame:
    return typed_history(history).filter("usable")


def coverage(history: DataFrame) -> DataFrame:
    """Per station: days covered, observed and missing station-hours, nulls, copies."""
    typed = typed_history(history).withColumn(
        "hour", F.floor(F.col("second_of_day") / 3600))
    per_day = (typed.groupBy("station", "dia")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if(F.col("indiceuv").isNull()).alias("nulls"),
                    F.count_distinct("hour").alias("observed")))
    per_station = (per_day.groupBy("station")
                   .agg(F.count(F.lit(1)).alias("days"),
                        F.min("dia").alias("first_day"), F.max("dia").alias("last_day"),
                        F.sum("observed").alias("observed_hours"),
                        F.sum("nulls").alias("null_labels"),
                        F.sum("rows").alias("distinct_rows")))
    raw_rows = history.groupBy("station").agg(F.count(F.lit(1)).alias("raw_rows"))
    return (per_station.join(raw_rows, "station")
            .select("station", "days", "first_day", "last_day",
                    F.col("observed_hours").cast("bigint").alias("observed_hours"),
                    (F.col("days") * 24 - F.col("observed_hours")).cast("bigint")
                    .alias("missing_hours"),
                    F.col("null_labels").cast("bigint").alias("null_labels"),
                    (F.col("raw_rows") - F.col("distinct_rows")).cast("bigint")
                    .alias("duplicate_rows")))


def daily_peak(history: DataFrame) -> DataFrame:
    """Per station and day: peak UV, the first second it was reached, rows observed."""
    # One number orders by UV, then by earlier second: a hash aggregate can keep its maximum.
    day = 24 * 60 * 60
    best = F.max(F.col("indiceuv").cast("bigint") * day + (day - 1 - F.col("second_of_day")))
    rest = F.pmod("best", F.lit(day))
    return (usable_rows(history).groupBy("station", "dia")
            .agg(best.alias("best"), F.count(F.lit(1)).alias("hours_observed"))
            .select("station", "dia", ((F.col("best") - rest) / day).cast("int").alias("peak_uv"),
                    (day - 1 - rest).cast("int").alias("peak_second"), "hours_observed"))


def climatology(history: DataFrame) -> DataFrame:
    """Per station and hour of day: observations, mean, max and share of zeros."""
    return (usable_rows(history)
            .withColumn("hour", F.floor(F.col("second_of_day") / 3600).cast("int"))
            .groupBy("station", "hour")
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.avg(F.col("indiceuv").cast("double")).alias("mean_uv"),
                 F.max("indiceuv").alias("max_uv"),
                 (F.count_if(F.col("indiceuv") == 0) / F.count(F.lit(1))).alias("zero_share")))


def weekday_label_audit(history: DataFrame) -> DataFrame:
    """Per station: rows, unknown day names, names that disagree with the calendar,
    and distinct names."""
    typed = typed_history(history)
    unknown = F.col("label_weekday").isNull()
    mismatch = ~unknown & (F.col("label_weekday") != F.col("weekday"))
    per_label = (typed.groupBy("station", "diasemana")
                 .agg(F.count(F.lit(1)).alias("rows"),
                      F.count_if(unknown).alias("unknown"),
                      F.count_if(mismatch).alias("mismatch")))
    return (per_label.groupBy("station")
            .agg(F.sum("rows").cast("bigint").alias("rows"),
                 F.sum("unknown").cast("bigint").alias("unknown_labels"),
                 F.sum("mismatch").cast("bigint").alias("mismatches"),
                 F.count(F.lit(1)).alias("distinct_labels")))


def local_time(publish_time: Column, longitude: Column) -> Column:
    """Solar time at a longitude in whole hours: 15 degrees make one, halves go to the even hour."""
    return publish_time + F.make_dt_interval(hours=F.rint(longitude / 15).cast("int"))


def usable_readings(clean: DataFrame) -> DataFrame:
    """Clean readings with a finite UV index and a longitude, with their ``local`` time."""
    return (clean.where(is_finite(F.col("uv_index")) & F.col("longitude").between(-180, 180))
            .withColumn("local", local_time(F.col("publish_time"), F.col("longitude"))))


def hours_from_readings(clean: DataFrame) -> DataFrame:
    """Hourly history rows from sensor readings, in each sensor's local time.

    The sensor is the station. The index is the mean of the hour's readings as an
    integer, 0 if negative and null if it is too large.
    """
    # Nine decimals hide what the order of summation leaves in the last bits.
    mean = F.greatest(F.rint(F.round(F.avg("uv_index"), 9)), F.lit(0.0))
    hour = F.date_format("local", "HH:00")
    return (usable_readings(clean)
            .groupBy(F.col("sensor_id").alias("station"), F.to_date("local").alias("dia"), hour.alias("hora"))
            .agg(mean.alias("mean"), F.count(F.lit(1)).alias("readings"))
            .select("station", "dia", "hora", F.date_format("dia", "EEEE").alias("diasemana"),
                    F.when(F.col("mean") <= MAX_INT, F.col("mean")).cast("int").alias("indiceuv"), "readings"))


def daily_dose(clean: DataFrame, longest_seconds: int = 60, part: str = "10 minutes") -> DataFrame:
    """Skin-reddening dose per sensor and local day, in joules per square metre.

    A reading holds until the sensor's next one, at most ``longest_seconds``. Only
    the next reading within that time matters, so a sensor's readings are gone
    through in parts; the first readings of each part are also seen by the one before.
    """
    time = F.col("publish_time")
    longest = F.make_dt_interval(secs=F.lit(longest_seconds))
    parts = [F.window(when, part).start for when in (time, time - longest)]
    seen = (usable_readings(clean).select("sensor_id", "seq", "publish_time", "uv_index", F.to_date("local").alias("day"),
                                          parts[0].alias("own"), parts[1].alias("other"))
            .withColumn("part", F.explode(F.array_distinct(F.array("own", "other")))))
    order = Window.partitionBy("sensor_id", "part").orderBy("publish_time", "seq")
    until = (F.unix_micros(F.lead("publish_time").over(order)) - F.unix_micros("publish_time")) / F.lit(1e6)
    # Without a next reading the least value is the longest time.
    held = seen.withColumn("seconds", F.least(until, F.lit(float(longest_seconds)))).where("part = own")
    return (held.groupBy("sensor_id", "day")
            .agg(F.count(F.lit(1)).alias("readings"), F.sum("seconds").alias("covered_seconds"),
                 F.sum(F.greatest("uv_index", F.lit(0.0)) * F.col("seconds") * ERYTHEMAL_WATTS).alias("dose")))


TRAINING_COLUMNS = ["id", "station", "day_ordinal", "decimal_hour", "weekday", "label"]


def training_features(history: DataFrame, start_second: int = DAYLIGHT_START,
                      end_second: int = DAYLIGHT_END, sort: bool = True,
                      weekday_from: str = "calendar") -> DataFrame:
    """Daylight rows as forecast features: day ordinal, decimal hour, weekday, label.

    Keeps seconds of day from ``start_second`` to ``end_second``, both included,
    then drops zero labels strictly inside the daylight span (outages); zeros at
    exactly the bounds stay. Sorted by day, second of day and id when ``sort``.
    The weekday is the calendar's by default; ``weekday_from="label"`` uses the
    stored day name instead and drops rows whose name is not a known day.
    """
    rows = usable_rows(history).filter(
        F.col("second_of_day").between(start_second, end_second))
    if weekday_from == "label":
        rows = rows.filter(F.col("label_weekday").isNotNull()).withColumn(
            "weekday", F.col("label_weekday"))
    elif weekday_from != "calendar":
        raise ValueError(f"weekday_from must be 'calendar' or 'label', not {weekday_from!r}")
    feats = rows.select(
        "id", "station", "dia", "second_of_day",
        TP.date_ordinal(F.col("dia")).alias("day_ordinal"),
        TP.decimal_hour_of_seconds(F.col("second_of_day")).alias("decimal_hour"),
        "weekday",
        F.col("indiceuv").cast("double").alias("label"),
    )
    lo, hi = start_second / 3600.0, end_second / 3600.0
    outage = (F.col("label") == 0) & (F.col("decimal_hour") > lo) & (F.col("decimal_hour") < hi)
    kept = feats.filter(~outage)
    if sort:
        kept = kept.orderBy("dia", "second_of_day", "id")
    return kept.select(*TRAINING_COLUMNS)
