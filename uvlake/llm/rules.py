"""Quality rules whose cutoffs are chosen under a bound on false rejections.

Each rule rejects texts whose measure is too high. For every stratum, labelled
good documents show how many of them each cutoff would reject; an exact binomial
test says whether the true share can still exceed the allowed one. Cutoffs are
tried from the highest down to the first that fails, and the last one that passed
is used. The strata and rules share one error budget (Bonferroni); the cutoffs of
a rule need no share of their own, as each is tried only if all before it passed.
So with the stated confidence no chosen cutoff rejects more good documents than
allowed. Strata with too few labels for any proof are judged together as one, and
the bound then holds for them as a whole.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uvlake.llm.tables import written

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"

MEASURES = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_marks long, n_upper long"

# Shares in thousandths, each a rule that rejects high values.
RULES = {
    "symbols": "1000 * n_symbols / nullif(word_chars, 0)",
    "repeats": "1000 * n_repeat_words / nullif(n_words, 0)",
    "marks": "1000 * n_marks / nullif(word_chars, 0)",
    "upper": "1000 * n_upper / nullif(word_chars, 0)",
}
# Cutoffs tried for each rule, in thousandths.
CUTOFFS = tuple(range(20, 1000, 20))


def _repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    seen, twice = set(), set()
    for window in windows:
        (twice if window in seen else seen).add(window)
    count, covered = 0, 0
    for at, window in enumerate(windows):
        if window in twice:
            count += at + 3 - max(at, covered)
            covered = at + 3
    return count


def measure_text(text: bytes) -> tuple[int, ...]:
    """The counts of one UTF-8 text in the order of ``MEASURES``, without the key."""
    words = text.split()
    later_bytes = len(text) - len(text.decode("utf-8", "replace")) if not text.isascii() else 0
    chars = len(text) - later_bytes - sum(map(text.count, (bytes([s]) for s in SPACES)))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), chars, len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), _repeated_words(words),
            text.count(b"!") + text.count(b"?"),
            len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")))


def measure(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Counts of each whole text; null texts have no words. ``stratum`` comes along as text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure_text(text.as_py() or b"") for text in batch.column("text")]
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(column, pa.int64()) for column in columns),
                 batch.column("stratum")],
                [part.split()[0] for part in MEASURES.split(", ")] + ["stratum"])

    found = docs.select("doc_id", F.col("text").cast("binary").alias("text"),
                        F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"))
    return found.mapInArrow(count, MEASURES + ", stratum string")


def most_rejected(total: int, share: float, error: float) -> int:
    """Most rejections among ``total`` that still show a true share of at most ``share``.

    The chance of seeing so few when the share is higher is at most ``error``.
    -1 if even none would not show it.
    """
    below, count = 0.0, -1
    while count < total:
        k = count + 1
        below += math.exp(math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1)
                          + k * math.log(share) + (total - k) * math.log1p(-share))
        if below > error:
            break
        count = k
    return count


def choose_cutoffs(measured: DataFrame, good: DataFrame, share: float = 0.01,
                   error: float = 0.05) -> DataFrame:
    """The lowest safe cutoff of each rule in each stratum.

    ``good`` holds the ``doc_id`` of documents labelled as worth keeping; all of
    them count. A rule for which no cutoff is safe has a null ``cutoff`` and rejects
    nothing; so have all rules of a stratum without labels. Columns: ``stratum``,
    ``rule``, ``cutoff``.
    """
    values = F.array(*(F.struct(F.lit(name).alias("rule"), F.coalesce(F.expr(value), F.lit(0.0)).alias("value"))
                       for name, value in RULES.items()))
    step = CUTOFFS[1] - CUTOFFS[0]
    # A document counts in the class of the highest cutoff that its value exceeds.
    level = F.least(F.ceil(F.col("r.value") / step) * step - step, F.lit(CUTOFFS[-1]))
    levels = written(measured.where("n_words > 0").join(good.select("doc_id").distinct(), "doc_id")
                     .select("stratum", F.explode(values).alias("r"))
                     .groupBy("stratum", "r.rule", level.alias("level")).count(), "levels")
    labels = levels.where(F.col("rule") == next(iter(RULES))).groupBy("stratum").agg(F.sum("count").alias("labels"))
    # With fewer labels than this, not even a cutoff that rejects none of them is safe.
    enough = math.log(error / (max(1, labels.count()) * len(RULES))) / math.log1p(-share)
    pools = labels.select("stratum", F.when(F.col("labels") >= enough, F.concat(F.lit("="), "stratum"))
                          .otherwise("few labels").alias("pool"))
    each = error / (max(1, pools.select("pool").distinct().count()) * len(RULES))

    def choose(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        allowed = most_rejected(int(found["count"].sum()), share, each)
        lowest = None
        for cutoff in reversed(CUTOFFS):
            if found.loc[found["level"] >= cutoff, "count"].sum() > allowed:
                break
            lowest = cutoff
        return pd.DataFrame([(*key, lowest)] if lowest else [], columns=["pool", "rule", "cutoff"])

    chosen = (levels.join(pools, "stratum").groupBy("pool", "rule")
              .applyInPandas(choose, "pool string, rule string, cutoff long"))
    rules = measured.select("stratum").distinct().select(
        "stratum", F.explode(F.array(*map(F.lit, RULES))).alias("rule"))
    return (rules.join(pools, "stratum", "left").join(chosen, ["pool", "rule"], "left")
            .select("stratum", "rule", "cutoff"))


def judge(docs: DataFrame, good: DataFrame, stratum: str = "lang", share: float = 0.01,
          error: float = 0.05) -> DataFrame:
    """Measure every document and say which ones to keep.

    ``base_failed`` marks texts of under 50 words and texts of which more than
    half the words are repeated; they are not kept. Others are kept unless a rule
    of their stratum rejects them. A warning names strata in which no rule applies.
    """
    measured = written(measure(docs, stratum), "measures")
    usable = measured.where("n_words >= 50 and 100 * n_repeat_words <= 50 * n_words")
    chosen = written(choose_cutoffs(usable, good, share, error).groupBy("stratum")
                     .agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"),
                          F.count("cutoff").alias("n_rules")), "cutoffs")
    for row in chosen.where("n_rules = 0").select("stratum").toLocalIterator():
        logging.getLogger(__name__).warning("Too few good labels for any rule in stratum %r", row.stratum)
    rejects = [F.coalesce(F.expr(value) > F.col("cutoffs")[name], F.lit(False)) for name, value in RULES.items()]
    verdict = ~rejects[0]
    for reject in rejects[1:]:
        verdict = verdict & ~reject
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (measured.join(chosen, "stratum", "left")
            .withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & verdict)
            .drop("cutoffs", "n_rules"))
