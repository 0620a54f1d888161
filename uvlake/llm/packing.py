"""Pack token sequences into training windows of a fixed size.

Only the number of pieces of each length matters for how they fit together, so
the plan is made from that histogram, which has at most ``window`` entries
however large the corpus is. Dominance reduction after Martello and Toth goes
first: a set of pieces that can take the place of any other set with the same
largest piece is fixed for good. Best fit, longest pieces first, places the
rest. The plan is a short list of patterns with counts; the pieces, ordered by
length, then find their places in it in parallel.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uvlake.llm.tables import free_name, text_bytes, written
from uvlake.llm.vocabulary import token_ids

WINDOW = 2048
END_ID = b"\0\0\0\0"

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """Token ids of each text, ended by id 0 and cut into pieces of ``window`` ids.

    A null text counts as empty and gives one piece with the end id alone.
    ``ids`` holds little-endian unsigned 32-bit integers. Columns of ``docs``
    other than ``doc_id`` and ``text`` are left out.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(tokenizer).encode
        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, whole.num_rows, 500)):
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode((text.as_py() or b"").decode("utf-8", "replace")) + END_ID
                for piece, at in enumerate(range(0, len(ids), 4 * window)):
                    part = ids[at:at + 4 * window]
                    rows.append((doc, piece, at // 4, len(part) // 4, part))
            if rows:
                columns = list(zip(*rows, strict=True))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)],
                    ["doc_id", "piece", "start", "length", "ids"])

    return text_bytes(docs).mapInArrow(cut, PIECES)


@dataclass
class Plan:
    """Patterns as (how many windows, [(length, pieces of it in each window), ...])."""

    window: int
    patterns: list[tuple[int, list[tuple[int, int]]]] = field(default_factory=list)

    def windows(self) -> int:
        return sum(count for count, _ in self.patterns)


def _largest_pair(sizes: list[int], counts: dict[int, int], room: int) -> int:
    """The largest sum of two of the pieces that fits into ``room``; 0 if none does."""
    best, low, high = 0, 0, len(sizes) - 1
    while low <= high:
        total = sizes[low] + sizes[high]
        if total > room or (low == high and counts[sizes[low]] < 2):
            high -= 1
        else:
            best = max(best, total)
            low += 1
    return best


def _reduce(counts: dict[int, int], window: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Fix the dominating sets, longest piece first, and take them out of ``counts``."""
    fixed = []
    sizes = sorted(counts)

    def take(size: int, number: int) -> None:
        counts[size] -= number
        if not counts[size]:
            del counts[size]
            del sizes[bisect_left(sizes, size)]

    for size in sorted(counts, reverse=True):
        while size in counts:
            room = window - size
            # The largest other piece that fits beside this one.
            at = bisect_left(sizes, room + 1) - 1
            if at >= 0 and sizes[at] == size and counts[size] < 2:
                at -= 1
            if at < 0:
                # Nothing fits beside it: it has a window of its own.
                fixed.append((counts[size], [(size, 1)]))
                take(size, counts[size])
                break
            mate = sizes[at]
            # {size, mate} dominates if mate fills the window, or if no more than
            # two others fit and no two of them together are longer than mate.
            smallest = []
            for other in sizes[:3]:
                smallest += [other] * min(3, counts[other])
            at_most_two = sum(smallest[:3]) > room or len(smallest) < 3
            if mate != room and not (at_most_two and _largest_pair(sizes, counts, room) <= mate):
                break
            number = counts[size] // 2 if mate == size else min(counts[size], counts[mate])
            if mate != room:
                # Taking the last of some pieces can change the test, so it is
                # made again before the counts of the short ones run out.
                number = min(number, max(1, counts[mate] - 3))
            if mate == size:
                fixed.append((number, [(size, 2)]))
                take(size, 2 * number)
            else:
                fixed.append((number, [(size, 1), (mate, 1)]))
                take(size, number)
                take(mate, number)
    return fixed


def _best_fit(counts: dict[int, int], window: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Each piece, longest first, goes to the fullest window that has room for it.

    Windows with the same content are handled together.
    """
    open_at: dict[int, list] = {}
    rooms: list[int] = []

    def keep(room: int, number: int, content: list) -> None:
        if number:
            if room not in open_at:
                open_at[room] = []
                insort(rooms, room)
            open_at[room].append((number, content))

    for size in sorted(counts, reverse=True):
        left, filled = counts[size], []
        while left:
            at = bisect_left(rooms, size)
            if at == len(rooms):
                room, number, content = window, -(-left // (window // size)), []
            else:
                room = rooms[at]
                number, content = open_at[room].pop()
                if not open_at[room]:
                    del open_at[room], rooms[at]
            each = room // size
            full = min(number, left // each)
            rest = min(left - full * each, each - 1) if full < number else 0
            filled.append((room - each * size, full, [*content, (size, each)]))
            if rest:
                filled.append((room - rest * size, 1, [*content, (size, rest)]))
            left -= full * each + rest
            if content:
                keep(room, number - full - bool(rest), content)
        for group in filled:
            keep(*group)
    return [(number, content) for groups in open_at.values() for number, content in groups]


def plan_windows(counts: dict[int, int], window: int = WINDOW) -> Plan:
    """How to fill windows with ``counts[length]`` pieces of each length."""
    if any(not 0 < size <= window for size in counts):
        raise ValueError(f"piece lengths must lie between 1 and {window}")
    rest = {size: number for size, number in counts.items() if number}
    fixed = _reduce(rest, window)
    return Plan(window, fixed + _best_fit(rest, window))


def _places(plan: Plan) -> dict[str, np.ndarray]:
    """The plan as runs: where the pieces go that follow each other in order of length."""
    runs, first = [], 0
    for number, content in plan.patterns:
        offset = 0
        for size, each in content:
            runs.append((size, number * each, each, first, offset))
            offset += size * each
        first += number
    runs.sort()
    columns = np.array(runs, dtype=np.int64).reshape(-1, 5).T
    starts = np.concatenate(([0], np.cumsum(columns[1])))[:-1]
    return {"start": starts, "size": columns[0], "each": columns[2],
            "sequence": columns[3], "offset": columns[4]}


def pack_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece; other columns stay.

    ``pieces`` has a column ``length`` between 1 and ``window``. Windows are
    filled from offset 0 without gaps. Pieces of equal length are
    interchangeable; which of them comes first is not defined. An empty table
    gives an empty result. Earlier columns of those two names are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row = free_name(pieces, "row")
    stored = written(pieces.withColumn(row, F.monotonically_increasing_id()), "pieces")
    places = written(_placed(stored.select(F.col(row).alias("row"), "length"), window), "places")
    return stored.join(places.withColumnRenamed("row", row), row).drop(row)


def _placed(pieces: DataFrame, window: int) -> DataFrame:
    """``row``, ``sequence_id`` and ``offset`` for rows of ``row`` and ``length``."""
    # Ordered by length, so each partition holds one stretch of the whole order.
    # The random number deals out a length that very many pieces share.
    ordered = written(
        pieces.withColumn("deal", F.rand(7)).repartitionByRange("length", "deal")
        .sortWithinPartitions("length").select("row", "length", F.monotonically_increasing_id().alias("place")),
        "ordered")
    sizes = (ordered.groupBy(F.shiftright("place", 33).alias("part"), "length").count()
             .groupBy("part").agg(F.sum("count").alias("n"),
                                  F.collect_list(F.struct("length", "count")).alias("lengths"))
             .orderBy("part"))
    starts, counts, total = {}, {}, 0
    for row in sizes.toLocalIterator():
        starts[row.part] = total
        total += row.n
        for length, count in row.lengths:
            counts[length] = counts.get(length, 0) + count
    runs = _places(plan_windows(counts, window))
    parts = np.array(list(starts), dtype=np.int64)
    before = np.array(list(starts.values()), dtype=np.int64)

    def place_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(1).to_numpy()
            rank = before[np.searchsorted(parts, place >> 33)] + (place & ((1 << 33) - 1))
            run = np.searchsorted(runs["start"], rank, side="right") - 1
            within = rank - runs["start"][run]
            each = runs["each"][run]
            sequence = runs["sequence"][run] + within // each
            offset = runs["offset"][run] + within % each * runs["size"][run]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sequence), pa.array(offset)],
                                             ["row", "sequence_id", "offset"])

    return ordered.select("row", "place").mapInArrow(place_pieces, "row long, sequence_id long, offset long")
