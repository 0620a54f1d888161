"""Plain-Python statements of the job rules, used as independent references.

These work row by row on small tables pulled to the test process; they share
no code with the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import urllib.parse

REQUIRED = ["timestamp", "sensor_id", "uv_index", "latitude", "longitude", "temperature"]
MEASURES = ["uv_index", "latitude", "longitude", "temperature"]


def text_number(s: str):
    """The shared number rule through Python's own float(), ASCII text only."""
    if not isinstance(s, str) or not s.isascii():
        return None
    t = s.strip()
    if t == "" or not re.fullmatch(r"[0-9A-Za-z_.+\-]+", t):
        return None
    try:
        return float(t)
    except ValueError:
        return None


def measure(v):
    if isinstance(v, bool):
        return 1.0 if v else 0.0
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        return text_number(v)
    return None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def classify(payload: bytes):
    """(reason, fields) for one payload; reason is None for a clean message."""
    try:
        text = bytes(payload).decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json_object", None
    if not isinstance(obj, dict):
        return "not_json_object", None
    if any(obj.get(k) is None for k in REQUIRED):
        return "missing_field", obj
    values = {k: measure(obj[k]) for k in MEASURES}
    if any(v is None for v in values.values()):
        return "not_numeric", obj
    row = {"timestamp": as_text(obj["timestamp"]), "sensor_id": as_text(obj["sensor_id"]),
           "error_code": as_text(obj.get("error_code")), **values}
    return None, row


def same_float(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


def window_start(ts: dt.datetime, seconds: int = 60) -> dt.datetime:
    """Window start; naive datetimes (as Spark returns them) are read as UTC."""
    epoch = dt.datetime(1970, 1, 1, tzinfo=ts.tzinfo)
    micros = (ts - epoch) // dt.timedelta(microseconds=1)
    start = micros - micros % (seconds * 1_000_000)
    return epoch + dt.timedelta(microseconds=start)


def query_params(url: str) -> dict:
    query = url.split("?", 1)[1].split("#", 1)[0] if "?" in url else ""
    out = {}
    for part in query.split("&"):
        if part == "":
            continue
        name, _, value = part.partition("=")
        try:
            name = urllib.parse.unquote_plus(name, errors="strict")
        except UnicodeDecodeError:
            continue
        try:
            value = urllib.parse.unquote_plus(value, errors="strict")
        except UnicodeDecodeError:
            value = None
        out.setdefault(name, value)
    return out


def request_status(url: str):
    p = query_params(url)
    if "sensor_value" not in p or "uv_index" not in p:
        return "missing", None, None
    sv = text_number(p["sensor_value"]) if p["sensor_value"] is not None else None
    uv = text_number(p["uv_index"]) if p["uv_index"] is not None else None
    if sv is None or uv is None:
        return "invalid", None, None
    return "ok", sv, uv


def calibrate(sensor_value):
    if sensor_value is None or math.isnan(sensor_value):
        return None
    a = int(sensor_value)
    num = a * 15
    return int(num / 4095) if num >= 0 else -int(-num / 4095)


ADC_BANDS = [("low", 819, "green"), ("moderate", 1638, "#f0e223"), ("high", 2457, "orange"),
             ("very_high", 3276, "red"), ("extreme", 4095, "purple")]
UV_BANDS = [("low", 2.9, "green"), ("moderate", 5.9, "#f0e223"), ("high", 7.9, "orange"),
            ("very_high", 10.9, "red"), ("extreme", math.inf, "purple")]
ADVICE = {"low": "no measures", "moderate": "sunscreen", "high": "sunscreen, hat",
          "very_high": "sunscreen, hat, UV-A/B glasses",
          "extreme": "sunscreen, hat, UV-A/B glasses, limited time in the sun"}


def adc_band(v):
    if v is None or math.isnan(v) or v < 0:
        return None
    for name, upper, _ in ADC_BANDS:
        if v <= upper:
            return name
    return None


def uv_band(v):
    if v is None or math.isnan(v) or v < 0 or math.isinf(v):
        return None
    for name, upper, _ in UV_BANDS:
        if v <= upper:
            return name
    return None


COLOUR = {name: colour for name, _, colour in ADC_BANDS}


def round2(x: float) -> float:
    return float(round(x * 100.0)) / 100.0 if not math.isnan(x) and not math.isinf(x) else x


def history_second(hora: str):
    m = re.fullmatch(r"([01]?[0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9]))?", hora or "")
    if not m:
        return None
    return int(m.group(1)) * 3600 + int(m.group(2)) * 60 + int(m.group(3) or 0)


def norm(v):
    """A value made comparable: floats rounded (summation order varies), NaN named,
    lists and structs (Rows or dicts) turned into tuples of comparable values, and
    zone-aware times turned into naive UTC."""
    if isinstance(v, float):
        return "nan" if v != v else round(v, 9)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def norm_rows(rows) -> list:
    """Rows (or a DataFrame) as sorted tuples of comparable values."""
    if hasattr(rows, "collect"):
        rows = rows.collect()
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)
