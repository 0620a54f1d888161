"""Remove passages of lines that repeat anywhere in the corpus.

Lines are hashed once; everything up to the comparison of the texts works on
those hashes. Lines that occur more than once are cut into chunks where the
content says so: where the number of occurrences changes, around long lines, and
where a rolling hash over the last two line hashes hits a fixed pattern. So a
passage is cut in the same way wherever it stands, whatever precedes it. Chunks
with equal hashes count as repeated only after their bytes have been compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uvlake.llm.tables import free_name, written

# Shorter repeated stretches, such as a license header, stay.
PASSAGE_WORDS = 50
# One in so many line ends is a boundary by the rolling hash.
CHUNK_LINES = 8
SPACES = " \t\n\x0b\x0c\r"


def _lines(text: Column) -> Column:
    """The lines of a text, each with the blank lines that follow it."""
    return F.split(text, r"\n(?=[^\S\n]*\S)", -1)


def _bare(line: Column) -> Column:
    return F.rtrim(line, F.lit(SPACES))


def _n_words(line: Column) -> Column:
    """Words of a line, counted by the spaces between them."""
    line = F.trim(line)
    spaces = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    return F.when(line == "", 0).otherwise(spaces + 1)


def _line_table(docs: DataFrame) -> DataFrame:
    """Hash and words of every line that has words, once for each document and place."""
    line = F.posexplode(F.transform(_lines(F.col("text")), lambda x: F.struct(
        F.xxhash64(_bare(x)).alias("hash"), _n_words(_bare(x)).alias("words"))))
    return (docs.where("doc_id is not null and text is not null")
            .select("doc_id", line.alias("at", "line"))
            .select("doc_id", "at", "line.hash", "line.words").where("words > 0")
            .dropDuplicates(["doc_id", "at", "hash"]))


def _repeated_chunks(lines: DataFrame, min_words: int) -> DataFrame:
    """Chunks of lines whose hash occurs at least twice, in stretches of ``min_words`` or more."""
    often = lines.groupBy("hash").count().where("count > 1")
    order = Window.partitionBy("doc_id").orderBy("at")
    before = {name: F.lag(name).over(order) for name in ("at", "hash", "words", "count")}
    rolling = F.shiftleft(before["hash"], 1).bitwiseXOR(F.col("hash"))
    cut = (before["at"].isNull() | (F.col("at") != before["at"] + 1)
           | (F.col("count") != before["count"])
           | (F.greatest(F.col("words"), before["words"]) >= min_words)
           | (F.pmod(rolling, F.lit(CHUNK_LINES)) == 0))
    chunks = (lines.join(often, "hash").withColumn("cut", cut.cast("int"))
              .withColumn("chunk", F.sum("cut").over(order))
              .groupBy("doc_id", "chunk")
              .agg(F.min("at").alias("start"), F.count("*").alias("n"), F.sum("words").alias("words"),
                   F.array_sort(F.collect_list(F.struct("at", "hash"))).alias("lines"))
              .select("doc_id", "start", "n", "words", F.xxhash64("lines.hash").alias("hash")))
    chunks = written(chunks, "chunks")
    again = chunks.groupBy("hash").count().where("count > 1").select("hash")
    order = Window.partitionBy("doc_id").orderBy("start")
    apart = F.coalesce(F.col("start") != F.lag(F.col("start") + F.col("n")).over(order), F.lit(True))
    stretch = Window.partitionBy("doc_id", "stretch")
    return (chunks.join(again, "hash").withColumn("apart", apart.cast("int"))
            .withColumn("stretch", F.sum("apart").over(order))
            .withColumn("total", F.sum("words").over(stretch)).where(F.col("total") >= min_words)
            .select("doc_id", "start", "n", "hash"))


def _compared(docs: DataFrame, chunks: DataFrame) -> DataFrame:
    """Chunk hashes that stand for one and the same text, with the place of the first one."""
    wanted = chunks.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "hash")).alias("chunks"))
    texts = (docs.select("doc_id", "text").join(wanted, "doc_id")
             .select("doc_id", _lines(F.col("text")).alias("lines"), "chunks")
             .select("doc_id", F.explode(F.transform("chunks", lambda c: F.struct(
                 c["hash"].alias("hash"), c["start"].alias("start"),
                 F.array_join(F.transform(F.slice("lines", c["start"] + 1, c["n"].cast("int")), _bare), "\n").alias("text")
             ))).alias("c")))
    place = F.struct("doc_id", "c.start")
    return (texts.groupBy("c.hash", "c.text").agg(F.min(place).alias("first"), F.count("*").alias("n"))
            .groupBy("hash").agg(F.count("*").alias("texts"), F.min("first").alias("first"),
                                 F.sum("n").alias("n"))
            .where("texts = 1 and n > 1").select("hash", "first"))


def remove_repeated_passages(docs: DataFrame, min_words: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` with each repeated passage left only where it occurs first.

    First means the smallest ``doc_id``, then the first line. A repeated passage
    is a stretch of at least ``min_words`` words in whole lines, all of which
    occur elsewhere in chunks with the same bytes. Blank lines and spaces at the end
    of a line make no difference; they go with the line before. All columns stay;
    the column ``removed_lines`` is added. Rows without text or ``doc_id`` are unchanged,
    and rows that share both count as one document. A document that is a whole
    copy ends up with an empty text.
    """
    columns = [name for name in docs.columns if name != "removed_lines"]
    gone, by_place = free_name(docs, "gone"), free_name(docs, "by_place")
    chunks = written(_repeated_chunks(_line_table(docs), min_words), "repeated")
    same = written(_compared(docs, chunks), "compared")
    extra = (chunks.join(same, "hash")
             .where((F.col("first.doc_id") != F.col("doc_id")) | (F.col("first.start") != F.col("start")))
             .select("doc_id", F.explode(F.sequence("start", (F.col("start") + F.col("n") - 1)
                                                    .cast("int"))).alias("at"))
             .groupBy("doc_id").agg(F.collect_set("at").alias(gone)))
    places = F.map_from_entries(F.transform(gone, lambda at: F.struct(at, F.lit(True))))
    kept = F.array_join(F.filter(_lines(F.col("text")), lambda _, at: F.col(by_place)[at].isNull()), "\n")
    return (docs.select(*columns).join(extra, "doc_id", "left")
            .withColumn(by_place, places)
            .withColumn("text", F.when(F.col(gone).isNull(), F.col("text"))
                        .when(_bare(kept) == "", "").otherwise(kept))
            .select(*columns, F.coalesce(F.size(gone), F.lit(0)).alias("removed_lines")))
