"""Device reading requests: validation, stamping and daily summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uvlake.functions import risk as R
from uvlake.functions.numbers import text_to_double
from uvlake.functions.urls import first_param, query_pairs

OK = "ok"
MISSING = "missing"
INVALID = "invalid"

READING_LOG_COLUMNS = ["id", "uv_index", "sensor_value", "date", "time", "device_id"]


def request_status(sensor_present: Column, sensor_value: Column, uv_present: Column,
                   uv_value: Column) -> Column:
    """``missing`` if a parameter is absent, else ``invalid`` if one does not convert, else ok."""
    return (F.when(~sensor_present | ~uv_present, F.lit(MISSING))
            .when(sensor_value.isNull() | uv_value.isNull(), F.lit(INVALID))
            .otherwise(F.lit(OK)))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Judge each request and stamp accepted ones as reading-log rows.

    Output: seq, device_id, received_at, status, sensor_value, uv_index, and for
    ok rows id (the request's seq), the UTC date and the UTC time of day as
    ``HH:mm:ss.SSSSSS``. The query string is decoded into pairs once per row; the
    first occurrence of a repeated name counts. No range checks are made.
    """
    staged = requests.select(
        "*", F.inline(F.array(F.struct(query_pairs(F.col("url")).alias("_pairs")))))
    sv_present, sv_text = first_param(F.col("_pairs"), "sensor_value")
    uv_present, uv_text = first_param(F.col("_pairs"), "uv_index")
    converted = staged.select(
        "seq", "device_id", "received_at",
        sv_present.alias("_sv_present"), text_to_double(sv_text).alias("_sv"),
        uv_present.alias("_uv_present"), text_to_double(uv_text).alias("_uv"),
    )
    status = request_status(F.col("_sv_present"), F.col("_sv"), F.col("_uv_present"),
                            F.col("_uv"))
    ok = F.col("status") == F.lit(OK)
    return converted.withColumn("status", status).select(
        "seq", "device_id", "received_at", "status",
        F.when(ok, F.col("_sv")).alias("sensor_value"),
        F.when(ok, F.col("_uv")).alias("uv_index"),
        F.when(ok, F.col("seq")).alias("id"),
        F.when(ok, F.to_date("received_at")).alias("date"),
        F.when(ok, F.date_format("received_at", "HH:mm:ss.SSSSSS")).alias("time"),
    )


def accepted_readings(validated: DataFrame) -> DataFrame:
    """The ok requests in the reading-log layout."""
    return validated.filter(F.col("status") == F.lit(OK)).select(*READING_LOG_COLUMNS)


def rejected_requests(validated: DataFrame) -> DataFrame:
    """Requests that were not accepted, with their status."""
    return validated.filter(F.col("status") != F.lit(OK)).select(
        "seq", "device_id", "received_at", "status")


def daily_summary(validated: DataFrame) -> DataFrame:
    """Per device (null its own group) and UTC day: outcomes and UV exposure.

    UV statistics use ok rows with a non-NaN UV index. The peak risk is the band
    of the largest ADC count among ok rows with a count from 0 to 4095.
    """
    ok = F.col("status") == F.lit(OK)
    uv_ok = F.when(ok & ~F.isnan("uv_index"), F.col("uv_index"))
    sv = F.col("sensor_value")
    in_range = ok & (sv >= 0) & (sv <= 4095)
    return (validated.withColumn("day", F.to_date("received_at"))
            .groupBy("device_id", "day")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(ok).alias("ok"),
                 F.count_if(F.col("status") == F.lit(MISSING)).alias("missing"),
                 F.count_if(F.col("status") == F.lit(INVALID)).alias("invalid"),
                 F.max(uv_ok).alias("max_uv_index"),
                 F.avg(uv_ok).alias("avg_uv_index"),
                 F.max(F.when(in_range, sv)).alias("_peak_sv"))
            .withColumn("peak_risk", R.adc_risk(F.col("_peak_sv")))
            .drop("_peak_sv"))
