"""Device calibration: the linear rescale from ADC counts to a UV index."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The device's calibration: ADC 0..4095 maps to UV 0..15.
ADC_MIN, ADC_MAX = 0, 4095
UV_MIN, UV_MAX = 0, 15


def calibrate_adc(sensor_value: Column, in_lo: int = ADC_MIN, in_hi: int = ADC_MAX,
                  out_lo: int = UV_MIN, out_hi: int = UV_MAX) -> Column:
    """Integer rescale of an ADC count, truncating toward zero and never clamping.

    The count itself is first truncated toward zero. With the defaults, 273
    gives 1, 4095 gives 15, 4368 gives 16 and -1 gives 0. Null, NaN and counts whose
    result is no 32-bit integer give null.
    """
    a = F.when(~F.isnan(sensor_value), sensor_value.try_cast("bigint"))
    num = F.call_function("try_multiply", F.call_function("try_subtract", a, F.lit(in_lo)),
                          F.lit(out_hi - out_lo))
    quotient = F.call_function("div", num, F.lit(in_hi - in_lo))
    return (quotient + F.lit(out_lo)).try_cast("int")
