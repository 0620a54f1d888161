"""Find personal data with several weak labelers that vote on candidate spans.

Fixed patterns give the certain spans. Looser patterns propose more: phone
numbers without a country code, spelled-out e-mail addresses, access keys.
Labelers vote on every span from its length, from word lists, from the words
before it and from how varied its characters are. Expectation-maximisation over the counts of all vote patterns in the
corpus estimates how reliable each labeler is, and a logistic classifier trained
on the resulting chances decides which proposed spans to add.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uvlake.llm.tables import text_bytes, written

KINDS = ("email", "ip", "card", "phone", "key")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

# Looser forms that only count if the classifier accepts them.
_PROPOSED = (
    ("phone", re.compile(r"(?<![\w.+-])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![\w-])")),
    ("key", re.compile(r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{20,64}(?![A-Za-z0-9_+/-])")),
)
_SPELLED = re.compile(
    r"(?<![\w.+-])[A-Za-z0-9._+-]{1,64}(?: at | ?[(\[]at[)\]] ?)[A-Za-z0-9-]{1,63}"
    r"(?: dot | ?[(\[]dot[)\]] ?)[A-Za-z]{2,}")

# Words that speak for personal data when they stand shortly before a span, and against it.
_NEAR = re.compile(r"\b(?:mail|e-mail|email|phone|tel|telephone|call|fax|mobile|contact|card|visa|"
                   r"ip|host|address|key|token|secret|password|login)\b[^\n]{0,20}\Z", re.IGNORECASE)
_AGAINST = re.compile(r"\b(?:isbn|issn|doi|page|pages|figure|table|section|version|commit|sha|"
                      r"checksum|price|order|item)\b[^\n]{0,12}\Z", re.IGNORECASE)
# Beginnings of access keys and endings of domains that are in common use.
_KNOWN_KEYS = ("AKIA", "ASIA", "ghp_", "gho_", "sk-", "sk_", "pk_", "xox", "AIza", "glpat-")
_KNOWN_ENDINGS = ("com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "it", "uk", "eu")

VOTERS = ("length", "list", "words", "variety")
SPANS = "doc_id long, spans array<struct<start:int,kind:int,end:int,base:boolean,votes:int>>"


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, leftmost first; each "@" is looked at once."""
    done = 0
    at = text.find("@")
    while at >= 0:
        found = _DOMAIN.match(text, at)
        local = text[done:at]
        start = done + len(local.rstrip(_LOCAL))
        if found and start < at:
            yield start, found.end()
            done = found.end()
        else:
            done = at + 1
        at = text.find("@", done)


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans of the fixed patterns as (start, kind, end) in characters."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    if not _DIGIT.search(text):
        return spans
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
               for part in found.group().split(".")):
            spans.append((found.start(), 1, found.end()))
    for found in _CARD.finditer(text):
        digits = found.group().replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append((found.start(), 2, found.end()))
    for found in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, found.group())) <= 15:
            spans.append((found.start(), 3, found.end()))
    return sorted(spans)


def _proposed_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    found = []
    if _DIGIT.search(text):
        found = [(hit.start(), KINDS.index(kind), hit.end())
                 for kind, pattern in _PROPOSED for hit in pattern.finditer(text)]
    if " dot " in text or "dot)" in text or "dot]" in text:
        found += [(hit.start(), 0, hit.end()) for hit in _SPELLED.finditer(text)]
    if not found:
        return found
    free, ends = [], 0
    others = sorted(taken)
    for span in sorted(found):
        while others and others[0][2] <= span[0]:
            others.pop(0)
        if span[0] >= ends and not (others and others[0][0] < span[2]):
            free.append(span)
            ends = span[2]
    return free


def votes(text: str, start: int, kind: int, end: int) -> tuple[int, ...]:
    """What each labeler says about a span: 1 personal, -1 not, 0 nothing."""
    span, before = text[start:end], text[max(0, start - 40):start]
    digits = [char for char in span if char.isdigit()]
    length = 1
    if KINDS[kind] == "phone":
        length = 1 if 9 <= len(digits) <= 15 else -1
    elif KINDS[kind] == "key":
        length = 1 if len(span) in (20, 32, 36, 40, 64) else 0
    known = 0
    if KINDS[kind] == "email":
        known = 1 if span.lower().endswith(_KNOWN_ENDINGS) else -1
    elif KINDS[kind] == "key":
        known = 1 if span.startswith(_KNOWN_KEYS) else 0
    words = 1 if _NEAR.search(before) else -1 if _AGAINST.search(before) else 0
    variety = 1 if len(set(span)) >= min(6, len(span) // 2) else -1
    return length, known, words, variety


def propose(docs: DataFrame) -> DataFrame:
    """All certain and proposed spans of each document with their votes, as one number."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()),
                                   ("base", pa.bool_()), ("votes", pa.int32())]))
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = (value.as_py() or b"").decode("utf-8", "replace")
                certain = certain_spans(text)
                both = [(*span, True) for span in certain]
                both += [(*span, False) for span in _proposed_spans(text, certain)]
                rows.append([(*span, sum((vote + 1) * 3 ** k for k, vote in enumerate(votes(text, *span[:3]))))
                             for span in sorted(both)])
            names = ("start", "kind", "end", "base", "votes")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0),
                 pa.array([[dict(zip(names, span, strict=True)) for span in row] for row in rows], kind)],
                ["doc_id", "spans"])

    return text_bytes(docs).mapInArrow(find, SPANS)


def _ballots(numbers: np.ndarray) -> np.ndarray:
    """Votes from the numbers that encode them, one column per labeler."""
    return numbers[:, None] // 3 ** np.arange(len(VOTERS)) % 3 - 1


def estimate(ballots: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Chance that each vote pattern marks personal data, with labelers weighted by merit.

    Labelers are taken as independent given the truth; each starts as right four
    times in five. One pseudo-count per answer keeps estimates away from 0 and 1.
    """
    answers = ballots + 1
    start = np.array([0.2, 0.3, 0.8])
    yes = np.tile(start, (ballots.shape[1], 1))
    no, share = yes[:, ::-1].copy(), 0.5
    columns = np.arange(ballots.shape[1])
    for _ in range(rounds):
        odds = np.log(share / (1 - share)) + np.log(yes[columns, answers] / no[columns, answers]).sum(axis=1)
        chance = 1 / (1 + np.exp(-np.clip(odds, -40, 40)))
        for table, weight in ((yes, counts * chance), (no, counts * (1 - chance))):
            for answer in range(3):
                table[:, answer] = ((answers == answer) * weight[:, None]).sum(axis=0) + start[answer if table is yes else 2 - answer]
            table /= table.sum(axis=1, keepdims=True)
        share = (counts @ chance + 1) / (counts.sum() + 2)
    return chance


def train(kinds: np.ndarray, ballots: np.ndarray, chances: np.ndarray, counts: np.ndarray,
          rounds: int = 300) -> np.ndarray:
    """Chance of each pattern under a logistic classifier fitted to the estimated chances."""
    inputs = np.hstack([np.ones((len(kinds), 1)), kinds[:, None] == np.arange(len(KINDS)), ballots])
    inputs, weights = inputs.astype(float), np.zeros(1 + len(KINDS) + ballots.shape[1])
    part = counts / counts.sum()
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-inputs @ weights))
        # Newton steps with a small penalty on the weights.
        slope = inputs.T @ (part * (chances - guess)) - 1e-4 * weights
        curve = (inputs * (part * guess * (1 - guess))[:, None]).T @ inputs + 1e-4 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step * min(1, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return 1 / (1 + np.exp(-inputs @ weights))


def find_personal_data(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``doc_id`` and ``spans`` (start, kind, end, base) of every document.

    ``kind`` is an index into ``KINDS``; offsets count characters, the end is
    exclusive. ``base`` marks spans of the fixed patterns, which always stay. A
    proposed span is added if the classifier gives it a chance of at least
    ``least``. Null and empty texts have no spans. Other columns are left out.
    """
    found = written(propose(docs), "spans")
    # Few rows however large the corpus: one for each kind and vote pattern.
    patterns = (found.select(F.explode("spans").alias("s"))
                .groupBy("s.kind", "s.votes").count().toPandas())
    accepted = []
    if len(patterns):
        kinds, counts = patterns["kind"].to_numpy(), patterns["count"].to_numpy(dtype=float)
        ballots = _ballots(patterns["votes"].to_numpy())
        chances = train(kinds, ballots, estimate(ballots, counts), counts)
        accepted = [int(kind + len(KINDS) * votes) for kind, votes, chance
                    in zip(kinds, patterns["votes"], chances, strict=True) if chance >= least]
    keys = F.array(*map(F.lit, accepted)) if accepted else F.array().cast("array<int>")
    kept = F.filter("spans", lambda s: s["base"] | F.array_contains(
        keys, s["kind"] + F.lit(len(KINDS)) * s["votes"]))
    return found.select("doc_id", F.transform(kept, lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
        s["base"].alias("base"))).alias("spans"))
