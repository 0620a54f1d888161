"""Cheapest repair of damaged conversations.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in alternation. What can be done to a turn depends on its role and
its fault only, so a conversation is reduced to a signature of one letter a turn.

Signatures with a common end share it in one automaton: a node stands for all
turns from some place to the end. For each node and each state of the grammar the
cheapest edits from there on are found once, for all conversations that end alike.
Sorted from the end, the signatures pass by in the order in which the automaton
grows, so only the nodes of the latest one are held.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from uvlake.llm.tables import written

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
# A truncated turn that stays.
TRUNCATED = 1
SPACES = " \t\n\x0b\x0c\r"

# The state after a role, from the start and after a system, user or assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = ({"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER})
# The role that a new or changed turn takes.
_WANTED = ("u", "u", "a", "u")

# For each state the cost from here to the end and the first edit on the way.
Node = list[tuple[float, str]]


def _with_inserts(node: Node) -> Node:
    """``node`` where new turns may come first; more than two in a row never pay."""
    for _ in range(2):
        node = [min(best, (COSTS[INSERT] + node[_AFTER[state][_WANTED[state]]][0], INSERT))
                for state, best in enumerate(node)]
    return node


END: Node = _with_inserts([(0, ""), (float("inf"), ""), (float("inf"), ""), (0, "")])


def node_before(symbol: str, after: Node) -> Node:
    """The node of a turn and all that ``after`` stands for.

    Equal costs are settled by the letters of the edits; each edit leads to one
    state only, so the first letter decides.
    """
    node = []
    for state in range(4):
        ways = [(COSTS[DELETE] + after[state][0], DELETE)]
        if symbol != "d":
            cut, role = TRUNCATED * symbol.isupper(), symbol.lower()
            ways.append((COSTS[REROLE] + cut + after[_AFTER[state][_WANTED[state]]][0], REROLE))
            if role in _AFTER[state]:
                ways.append((COSTS[KEEP] + cut + after[_AFTER[state][role]][0], KEEP))
        node.append(min(ways))
    return _with_inserts(node)


def _read_edits(signature: str, nodes: list[Node]) -> tuple[str, str]:
    """The cheapest edits and the role that each one gives (``-`` where none is given)."""
    state, left, edits, roles = _START, len(signature), [], []
    while edit := nodes[left][state][1]:
        role = _WANTED[state] if edit in (INSERT, REROLE) else "-"
        if edit != DELETE:
            state = _AFTER[state][signature[-left].lower() if edit == KEEP else role]
        edits.append(edit)
        roles.append(role)
        left -= edit != INSERT
    return "".join(edits), "".join(roles)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``cost``, ``audit`` and ``roles`` to rows (``conv_id``, ``signature``) sorted from the end."""
    last, nodes, found = "", [END], (0, "", "")
    for batch in batches:
        rows = []
        for signature in batch.column(1).to_pylist():
            if signature != last or not rows:
                backwards = signature[::-1]
                shared = len(os.path.commonprefix((backwards, last[::-1])))
                del nodes[shared + 1:]
                for symbol in backwards[shared:]:
                    nodes.append(node_before(symbol, nodes[-1]))
                last, found = signature, (int(nodes[-1][_START][0]), *_read_edits(signature, nodes))
            rows.append(found)
        columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate((pa.int64(), pa.string(), pa.string()))]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["conv_id", "cost", "audit", "roles"])


def judged_turns(turns: DataFrame) -> DataFrame:
    """``turns`` in order, each with its place ``at`` (from 1), ``fault`` and ``symbol``.

    Turns with equal numbers are ordered by role and text; those without a number
    come first. A null role or text counts as one space, and all turns without a
    ``conv_id`` as one conversation. A fault is ``blank``, ``duplicate`` (role and text occur earlier)
    or ``truncated`` (no full stop, exclamation or question mark at the end), the
    first that holds.
    """
    rows = turns.select("conv_id", "turn", *(F.coalesce(F.col(name), F.lit(" ")).alias(name) for name in ("role", "text")))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "again")
    end = F.rtrim(F.col("text"), F.lit(SPACES))
    fault = (F.when(end == "", "blank").when(F.col("again"), "duplicate")
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    before = F.lag(initial).over(order)
    return (rows.repartition("conv_id").withColumn("again", F.row_number().over(same) > 1)
            .withColumns({"at": F.row_number().over(order), "fault": fault,
                          "illegal": before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au"),
                          "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))})
            .withColumn("symbol", F.when(F.col("fault").isin("blank", "duplicate"), "d")
                        .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
            .drop("again"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and its turns after the cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    left out. The first table has a row for each ``conv_id``: ``gaps`` in the turn
    numbers, turns by ``fault``, ``illegal`` neighbours, and the ``cost`` and letters
    (``audit``) of the edits. The second one has the repaired turns: ``conv_id``,
    ``place`` (from 0), ``edit``, ``role`` and ``text``. An empty table gives empty ones.
    """
    judged = written(judged_turns(turns), "judged")
    symbols = F.array_sort(F.collect_list(F.struct("at", "symbol")))
    faults = written(judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"),
        F.array_join(F.transform(symbols, lambda row: row["symbol"]), "").alias("signature")), "faults")
    # Ordered by id too, so that a frequent signature is spread over several tasks.
    signatures = (faults.select("conv_id", "signature", F.reverse("signature").alias("backwards"))
                  .repartitionByRange("backwards", "conv_id").sortWithinPartitions("backwards", "conv_id")
                  .select("conv_id", "signature"))
    schema = StructType([turns.schema["conv_id"]]).add("cost", "long").add("audit", "string").add("roles", "string")
    repairs = written(signatures.mapInArrow(_repair, schema), "repairs").withColumnRenamed("conv_id", "id")
    summary = faults.drop("signature").join(repairs.drop("roles"), F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")

    letters = F.posexplode(F.split("audit", "")).alias("step", "edit")
    order = Window.partitionBy("id").orderBy("step")
    edits = (repairs.where("audit != ''").select("id", "roles", letters)
             .withColumns({"given": F.expr("substring(roles, step + 1, 1)"),
                           "taken": F.sum((F.col("edit") != INSERT).cast("int")).over(order),
                           "place": F.sum((F.col("edit") != DELETE).cast("long")).over(order) - 1})
             .where(F.col("edit") != DELETE)
             .withColumn("taken", F.when(F.col("edit") != INSERT, F.col("taken"))))
    kept = edits.join(judged, F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("at") == F.col("taken")), "left")
    role = F.when(F.col("given") == "u", "user").when(F.col("given") == "a", "assistant").otherwise(F.col("role"))
    return summary, kept.select(F.col("id").alias("conv_id"), "place", "edit", role.alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of its lines ``role:text`` in the order of ``place``.

    Lines are hashed one after the other, so no conversation is held as a whole.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        started, name, state, done = False, None, None, []

        def found() -> pa.RecordBatch:
            columns = [pa.array([row[0] for row in done], kind), pa.array([row[1] for row in done], pa.string())]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, ["conv_id", "sha256"])

        kind = None
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conversation, line in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if started and conversation == name:
                    state.update(b"\n")
                else:
                    if started:
                        done.append((name, state.hexdigest()))
                    started, name, state = True, conversation, sha256()
                state.update(line.as_py().encode())
            yield found()
        if started:
            done.append((name, state.hexdigest()))
            yield found()

    lines = (turns.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
             .repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "line"))
    return lines.mapInArrow(digest, StructType([turns.schema["conv_id"]]).add("sha256", "string"))
