"""Query-string parameters of request URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def query_string(url: Column) -> Column:
    """The text after the first ``?`` and before any ``#``; empty when there is none."""
    return F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)


def query_pairs(url: Column) -> Column:
    """The query string as an array of decoded ``(name, value)`` structs, in order.

    Pairs are separated by ``&``; each name and value is percent-decoded with
    ``+`` read as a space. A pair without ``=`` has an empty value; a value that
    cannot be decoded is null.
    """
    parts = F.split(query_string(url), "&")

    def pair(p: Column) -> Column:
        eq = F.instr(p, "=")
        name = F.when(eq > 0, F.substring_index(p, "=", 1)).otherwise(p)
        value = F.when(eq > 0, F.substr(p, eq + 1)).otherwise(F.lit(""))
        return F.struct(F.try_url_decode(name).alias("name"),
                        F.try_url_decode(value).alias("value"))

    return F.transform(F.filter(parts, lambda p: p != ""), pair)


def first_param(pairs: Column, name: str) -> tuple[Column, Column]:
    """(present, value) of the first pair called ``name``."""
    matches = F.filter(pairs, lambda p: p["name"] == F.lit(name))
    present = F.size(matches) > 0
    value = F.when(present, matches.getItem(0)["value"])
    return present, value
