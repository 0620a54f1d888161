"""Date and time expressions: payload timestamps, history hours, features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date and time with an optional fraction of up to six digits; a trailing Z
# or +00:00 means UTC, as does no zone at all.
_ISO_EVENT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?(?:Z|\+00:00)?\z"

# Hour of day as H or HH (0-23), colon, MM (0-59), optionally colon and SS.
_HISTORY_HOUR = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9]))?\z"

# Requested time of day: H or HH (0-23), colon, M or MM (0-59), nothing else.
_REQUEST_TIME = r"^([01]?[0-9]|2[0-3]):([0-5]?[0-9])\z"

# Requested date: YYYY-M-D with one- or two-digit month and day.
_REQUEST_DATE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"

# Days from 0001-01-01 (day 1) to 1970-01-01, for proleptic Gregorian ordinals.
ORDINAL_OF_EPOCH = 719163

# English day names, Monday = 0 to Sunday = 6.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def parse_event_time(ts_text: Column) -> Column:
    """Payload timestamp text as a UTC timestamp; null when it does not parse."""
    bare = F.regexp_replace(ts_text, r"(?:Z|\+00:00)$", "")
    return F.when(
        ts_text.rlike(_ISO_EVENT_TIME),
        F.try_to_timestamp(bare, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")),
    )


def history_second_of_day(hora: Column) -> Column:
    """Seconds since midnight of an ``H:MM`` or ``HH:MM[:SS]`` hour; null otherwise."""
    matched = hora.rlike(_HISTORY_HOUR)
    h = F.regexp_extract(hora, _HISTORY_HOUR, 1).try_cast("int")
    m = F.regexp_extract(hora, _HISTORY_HOUR, 2).try_cast("int")
    s = F.regexp_extract(hora, _HISTORY_HOUR, 3)
    sec = F.when(s == "", F.lit(0)).otherwise(s.try_cast("int"))
    return F.when(matched, h * 3600 + m * 60 + sec)


def request_time_parts(time_text: Column) -> tuple[Column, Column]:
    """Hour and minute of a requested ``H:M`` time, both null when it is not one."""
    matched = time_text.rlike(_REQUEST_TIME)
    h = F.when(matched, F.regexp_extract(time_text, _REQUEST_TIME, 1).try_cast("int"))
    m = F.when(matched, F.regexp_extract(time_text, _REQUEST_TIME, 2).try_cast("int"))
    return h, m


def request_date(date_text: Column) -> Column:
    """A real calendar date written ``YYYY-M-D`` after trimming; null otherwise."""
    t = F.regexp_replace(date_text, r"(?U)^\s+|\s+$", "")
    y = F.regexp_extract(t, _REQUEST_DATE, 1).try_cast("int")
    mo = F.regexp_extract(t, _REQUEST_DATE, 2).try_cast("int")
    d = F.regexp_extract(t, _REQUEST_DATE, 3).try_cast("int")
    padded = F.format_string("%04d-%02d-%02d", y, mo, d)
    return F.when(t.rlike(_REQUEST_DATE), F.try_to_date(padded, "yyyy-MM-dd"))


def date_ordinal(day: Column) -> Column:
    """Proleptic Gregorian ordinal with 0001-01-01 = 1."""
    return (F.unix_date(day) + F.lit(ORDINAL_OF_EPOCH)).cast("int")


def decimal_hour_of_seconds(second_of_day: Column) -> Column:
    """Hour plus minute / 60 of a second of day; seconds are ignored."""
    h = F.floor(second_of_day / 3600)
    m = F.floor((second_of_day % 3600) / 60)
    return (h + m / F.lit(60.0)).cast("double")


def weekday_of_date(day: Column) -> Column:
    """Calendar weekday, Monday = 0 to Sunday = 6."""
    return F.weekday(day)


def weekday_from_name(name: Column) -> Column:
    """English day name to Monday = 0 ... Sunday = 6; exact match, else null."""
    pairs = []
    for i, n in enumerate(WEEKDAY_NAMES):
        pairs += [F.lit(n), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), name)
