"""Turn messages that quote each other into conversations without the quotes.

Mail and forum replies repeat earlier messages behind ">" marks, one mark for
each level. What a message quotes on one level is a passage. It is looked up, by the
hash of its normalised text, among the messages themselves. Only a passage that is
no whole message is looked up line by line. The first message that wrote a passage
or line is its original. The originals of the levels of one message follow each other in
a reply chain, so nested quotes also link messages whose own quotes were cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uvlake.llm.tables import written

MARKS = r"^\s*(?:>\s*)+"
# The line that mail programs put above a quote, in English, German, French and Spanish.
ATTRIBUTION = r"^.{0,200}(?:wrote|schrieb|a écrit|escribió)\s*:\s*$"


def _lines(text: Column) -> Column:
    """Each line as its quote level, its text without marks, and the level below it."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    level = F.transform(lines, lambda line: F.when(line.rlike(r"^\s*>"), F.length(F.regexp_replace(
        F.regexp_extract(line, MARKS, 0), r"\s", ""))).otherwise(0))
    return F.zip_with(lines, level, lambda line, n: F.struct(
        n.alias("level"), F.when(n > 0, F.regexp_replace(line, MARKS, "")).otherwise(line).alias("text")))


def _hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, r"\s+", " "))))


def split_quotes(messages: DataFrame) -> DataFrame:
    """Messages with ``text`` freed from quotes and their attribution lines, and
    ``lines``: the level and hash of every other line that has text."""
    lines = F.col("_lines")
    said = F.filter(lines, lambda line, at: ~(
        line["text"].rlike(ATTRIBUTION) & (F.coalesce(F.get(lines, at + 1)["level"], F.lit(0)) > line["level"])))
    own = F.filter(said, lambda line: line["level"] == 0)
    hashed = F.transform(F.filter(said, lambda line: F.trim(line["text"]) != ""), lambda line: F.struct(
        line["level"].alias("level"), _hash(line["text"]).alias("hash")))
    return (messages.withColumn("_lines", _lines(F.col("text")))
            .withColumn("lines", hashed)
            .withColumn("text", F.when(F.col("text").isNotNull(), F.regexp_replace(
                F.array_join(F.transform(own, lambda line: line["text"]), "\n"), r"^\n+|\n+$", "")))
            .drop("_lines"))


def link_quotes(parts: DataFrame) -> DataFrame:
    """The message that each message replies to: ``message_id``, ``parent_id``.

    ``parts`` comes from ``split_quotes``. A message without a quote of an earlier
    message of its mailbox has no row. A passage that is a whole message names it. If
    lines name several messages, the one with most lines counts, and the latest of equals.
    """
    levels = F.transform(F.array_distinct("lines.level"), lambda level: F.struct(
        level.alias("level"), F.filter("lines", lambda line: line["level"] == level)["hash"].alias("hashes")))
    passages = parts.select("mailbox", "sent", "message_id", F.explode(levels).alias("p")).select(
        "mailbox", "sent", "message_id", "p.level", F.xxhash64("p.hashes").alias("hash"),
        F.size("p.hashes").cast("long").alias("count"))
    messages = (passages.where("level = 0").groupBy("mailbox", "hash")
                .agg(F.min(F.struct("sent", "message_id")).alias("original")))
    whole = (passages.where("level > 0").join(messages, ["mailbox", "hash"])
             .where(F.col("original.sent") < F.col("sent"))
             .select("message_id", "sent", "level", "original", "count", F.lit(True).alias("whole")))
    lines = parts.select("mailbox", "sent", "message_id", F.explode(F.array_distinct("lines")).alias("l"))
    lines = lines.select("mailbox", "sent", "message_id", "l.level", "l.hash")
    # One original for each line, however many messages wrote the same.
    wrote = (lines.where("level = 0").groupBy("mailbox", "hash")
             .agg(F.min(F.struct("sent", "message_id")).alias("original")))
    found = (lines.where("level > 0").join(wrote, ["mailbox", "hash"])
             .where(F.col("original.sent") < F.col("sent"))
             .groupBy("message_id", "sent", "level", "original").count()
             .withColumn("whole", F.lit(False)).unionByName(whole)
             .groupBy("message_id", "sent", "level")
             .agg(F.max(F.struct("whole", "count", "original")).alias("best")))
    chain = F.array_sort(F.collect_list(F.struct("level", F.col("best.original").alias("original"),
                                                 F.col("best.count").alias("n"))))
    itself = F.struct(F.lit(0).alias("level"), F.struct("sent", "message_id").alias("original"),
                      F.lit(0).cast("long").alias("n"))
    links = (found.groupBy("message_id", "sent").agg(chain.alias("quoted"))
             .select(F.concat(F.array(itself), "quoted").alias("chain"))
             .select(F.explode(F.zip_with(
                 F.slice("chain", 1, F.size("chain") - 1), F.slice("chain", 2, F.size("chain") - 1),
                 lambda reply, parent: F.struct(reply["original"].alias("reply"),
                                                parent["original"].alias("parent"),
                                                (reply["level"] == 0).alias("direct"),
                                                parent["n"].alias("n")))).alias("k"))
             .where(F.col("k.parent.sent") < F.col("k.reply.sent")))
    # A message's own quotes decide; those of others only where it has none.
    return (links.groupBy(F.col("k.reply.message_id").alias("message_id"), "k.parent")
            .agg(F.max("k.direct").alias("direct"), F.sum("k.n").alias("n"))
            .groupBy("message_id").agg(F.max(F.struct("direct", "n", "parent")).alias("best"))
            .select("message_id", F.col("best.parent.message_id").alias("parent_id")))


def _roots(links: DataFrame) -> DataFrame:
    """First message of each reply chain and the number of replies up to it.

    Every round doubles the distance that a link spans, so a chain of n replies
    takes about log2(n) rounds.
    """
    up = written(links.select("message_id", F.col("parent_id").alias("root"), F.lit(1).cast("long")
                              .alias("depth"), F.lit(True).alias("moved")), "replies")
    while True:
        above = up.select(F.col("message_id").alias("root"), F.col("root").alias("next"),
                          F.col("depth").alias("more"))
        # Links that did not move have reached their root and only serve the others.
        up = written(up.where("moved").join(above, "root", "left").select(
            "message_id", F.coalesce("next", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNotNull().alias("moved")).unionByName(up.where("not moved")), "replies")
        if up.where("moved").isEmpty():
            return up.drop("moved")


def build_conversations(messages: DataFrame) -> DataFrame:
    """Conversations in reply order, without quotes.

    ``messages`` has ``mailbox`` (quotes are looked up within it), ``message_id``
    (unique), ``sent`` (any order of sending) and ``text``; other columns are left
    out, and so are rows without an id. Returns ``conversation_id`` (its first
    message), ``depth`` (replies since then), ``message_id``, ``parent_id`` and
    ``text``, sorted by the first three. A message that quotes nothing known starts
    a conversation. A null text stays null and links to nothing.
    """
    known = messages.where("message_id is not null").select("mailbox", "sent", "message_id", "text")
    parts = written(split_quotes(known), "messages")
    links = written(link_quotes(parts), "links")
    return (parts.select("message_id", "text").join(links, "message_id", "left")
            .join(_roots(links), "message_id", "left")
            .select(F.coalesce("root", "message_id").alias("conversation_id"),
                    F.coalesce("depth", F.lit(0).cast("long")).alias("depth"),
                    "message_id", "parent_id", "text")
            .orderBy("conversation_id", "depth", "message_id"))
