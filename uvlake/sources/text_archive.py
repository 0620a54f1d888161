"""Messages archived as text files, from which every byte comes back.

A line holds a message's ``seq``, its publish time in microseconds and its payload
in base64, separated by tabs: payloads may hold line breaks and invalid UTF-8. There
is a folder per publish date and hour, so a chosen time opens only the files that hold it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOLDERS = ("ingest_date", "ingest_hour")


def write_text_archive(messages: DataFrame, path: str) -> None:
    """Replace the archive at ``path``, copies left out; the lines of a file are in order of time.

    Copies of a message share its publish time. So the messages are moved once, to the
    tasks that write their folders, and copies are removed there.
    """
    # Spark may wrap long base64 text.
    payload = F.translate(F.base64("payload"), "\r\n", "")
    line = F.concat_ws("\t", "seq", F.unix_micros("publish_time"), payload)
    dated = messages.withColumns({"ingest_date": F.to_date("publish_time"), "ingest_hour": F.hour("publish_time")})
    (dated.repartition(*FOLDERS).distinct().sortWithinPartitions(*FOLDERS, "publish_time", "seq")
     .select(line.alias("value"), *FOLDERS)
     .write.mode("overwrite").partitionBy(*FOLDERS).text(path))


def read_text_archive(spark: SparkSession, path: str, since: dt.datetime | None = None,
                      until: dt.datetime | None = None) -> DataFrame:
    """The archived messages as ``seq``, ``publish_time`` and ``payload``.

    With ``since`` (included) and ``until`` (excluded), both in UTC, only those
    published in between.
    """
    lines, part = spark.read.text(path), F.split("value", "\t", 3)
    folder, published = F.struct(*FOLDERS), F.timestamp_micros(part[1].cast("long"))
    for bound, first in ((since, True), (until, False)):
        if bound is not None:
            at = F.struct(F.lit(bound.date()).alias(FOLDERS[0]), F.lit(bound.hour).alias(FOLDERS[1]))
            micros = (bound.replace(tzinfo=dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
            time = F.timestamp_micros(F.lit(micros))
            lines = lines.where((folder >= at) & (published >= time) if first else (folder <= at) & (published < time))
    return lines.select(part[0].cast("long").alias("seq"), published.alias("publish_time"),
                        F.unbase64(part[2]).alias("payload"))
