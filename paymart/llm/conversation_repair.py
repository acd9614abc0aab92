"""Repairs the turn structure of conversations with the fewest changes.

A sound conversation is empty, or one optional system turn and then user and
assistant in turn, an answer last. Turns are kept, given another role, deleted
or inserted, at a cost each. A state tells what came last, so a node (turn,
state) knows the cost of all that may follow; edits that lie on a cheapest way
are its arcs. Cheapest ways are ranked by the initials of their edits: first by
one, then by two, four, eight, by joining the ranks of a node and of the node
its pointer leads to.

Turns are sorted once and cut into parts of bounded size, wherever
conversations begin or end. A part needs to know four costs and one state at
its edge to be repaired on its own. So a conversation may be of any length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.storage import stored

BLANKS = " \t\n\x0b\x0c\r"
CHANGE, DELETE, INSERT, LEAVE_TRUNCATED = 1, 2, 5, 5
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
SYSTEM, USER, ASSISTANT = 1, 2, 3
#: States: nothing yet, after a system turn, after a user's, after an assistant's. Each awaits one role besides.
AWAITED = np.array([USER, USER, ASSISTANT, USER])
AT_END = np.array([0, 2 * INSERT, INSERT, 0])
EDITS = np.frombuffer(b"DIKR", np.uint8)
_NEVER = 1 << 40
_RANGE = 18


class Edge(NamedTuple):
    """What a part of a conversation must know of the others."""

    after: tuple[int, ...]
    state: int = 0
    before: int = -1
    last: bool = True


WHOLE = Edge(tuple(AT_END.tolist()))


class Repaired(NamedTuple):
    turns: DataFrame
    conversations: DataFrame


def _arcs(role: np.ndarray, fault: np.ndarray, here: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The cost of the rest after each edit (deletion, insertion, keeping, change of role), by turn and state."""
    onward = after[:, AWAITED] + np.where(fault == TRUNCATED, LEAVE_TRUNCATED, 0)[:, None]
    onward[(fault == BLANK) | (fault == DUPLICATE)] = _NEVER
    keep = np.where(role[:, None] == AWAITED, onward, _NEVER)
    lead = (role == SYSTEM) & (fault != BLANK) & (fault != DUPLICATE)
    keep[lead, 0] = after[lead, SYSTEM] + np.where(fault[lead] == TRUNCATED, LEAVE_TRUNCATED, 0)
    return np.stack([DELETE + after, INSERT + here[:, AWAITED], keep, CHANGE + onward], axis=2)


def costs_to_go(role: np.ndarray, fault: np.ndarray, sizes: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The least cost from each turn and state to the end; one more row for the end of each of the parts."""
    first, node = np.cumsum(sizes) - sizes, np.cumsum(sizes + 1) - sizes - 1
    cost = np.zeros((len(role) + len(sizes), 4), np.int64)
    cost[node + sizes] = after
    by_size = np.argsort(-sizes)
    reaching = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(1, sizes.max(initial=0) + 1))
    for back, parts in enumerate(reaching, 1):
        part = by_size[:parts]
        turn, at = (first + sizes)[part] - back, (node + sizes)[part] - back
        best = _arcs(role[turn], fault[turn], np.full((parts, 4), _NEVER), cost[at + 1]).min(2)
        for _ in range(2):
            best = np.minimum(best, INSERT + best[:, AWAITED])
        cost[at] = best
    return cost


def _doubled(step: np.ndarray) -> list[np.ndarray]:
    """Where 1, 2, 4, ... steps lead, until all have arrived."""
    jumps = [step]
    while (jumps[-1] != jumps[-1][jumps[-1]]).any():
        jumps.append(jumps[-1][jumps[-1]])
    return jumps


def least_ways(edit: np.ndarray, to: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every node the edit that begins its least way, and where it leads; ``len(EDITS)`` marks no edit.

    Nodes are ranked by the edits ahead, twice as many each time. An edit leads
    to one node only, so pointers along the least first edits stay right.
    """
    lead = edit.argmin(1)[:, None]
    rank = np.take_along_axis(edit, lead, 1)[:, 0]
    for jump in _doubled(np.take_along_axis(to, lead, 1)[:, 0]):
        rank = np.unique(rank * (len(rank) + len(EDITS)) + rank[jump], return_inverse=True)[1]
    best = (edit * len(rank) + rank[to]).argmin(1)[:, None]
    return np.take_along_axis(edit, best, 1)[:, 0], np.take_along_axis(to, best, 1)[:, 0]


def repair_parts(
    role: np.ndarray, fault: np.ndarray, sizes: np.ndarray, edges: list[Edge]
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Costs to go, the edit of every node on its least way, and pointers along these ways; nodes are numbered turn by state."""
    cost = costs_to_go(role, fault, sizes, np.array([e.after for e in edges]).reshape(-1, 4))
    ends = np.cumsum(sizes + 1) - 1
    inner = np.ones(len(cost), bool)
    inner[ends] = False
    arcs = np.full((len(cost), 4, 4), _NEVER)
    arcs[inner] = _arcs(role, fault, cost[inner], cost[np.flatnonzero(inner) + 1])
    last = ends[[e.last for e in edges]]
    arcs[last, :, 1] = np.where(cost[last] > 0, INSERT + cost[last][:, AWAITED], _NEVER)
    row = np.arange(len(cost))[:, None, None] * 4
    state = np.broadcast_to(np.arange(4)[:, None], (4, 4)).copy()
    state[:, 1:] = AWAITED[:, None]
    to = np.broadcast_to(row + state + [4, 0, 4, 4], arcs.shape).copy()
    lead = np.flatnonzero(inner)[role == SYSTEM]
    to[lead, 0, 2] = lead * 4 + 4 + SYSTEM
    optimal = arcs == cost[:, :, None]
    edit = np.where(optimal, np.arange(4), len(EDITS)).reshape(-1, 4)
    own = np.arange(len(edit))[:, None]
    edit, step = least_ways(edit, np.where(optimal.reshape(-1, 4), to.reshape(-1, 4), own))
    return cost, edit, _doubled(step)


def _parts(batches: Iterable[pa.RecordBatch], rows: int = 1 << 16) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted turns in runs of whole parts, with the number of turns of each; a part is what one range has of a conversation."""
    held: list[pa.RecordBatch] = []
    for batch in chain((b for b in batches if b.num_rows), [None]):
        held += [batch] if batch else []
        if not held or batch and sum(b.num_rows for b in held) < rows:
            continue
        turns = pa.Table.from_batches(held).combine_chunks()
        columns = [turns.column(name).combine_chunks() for name in ("part", "group")]
        new = np.logical_or(*(pc.not_equal(c[1:], c[:-1]).to_numpy(zero_copy_only=False) for c in columns))
        edges = np.concatenate([[0], np.flatnonzero(new) + 1, [] if batch else [len(turns)]]).astype(np.int64)
        held = turns.slice(edges[-1]).combine_chunks().to_batches()
        if len(edges) > 1:
            yield turns.slice(0, edges[-1]), np.diff(edges)


def _edges_of_cut_conversations(facts: DataFrame) -> dict[tuple[int, int], Edge]:
    """What the parts of conversations that lie in several ranges must know of each other, by group and range.

    A range has at most two such parts, so the driver gets a few numbers for every ``1 << _RANGE`` turns at most.
    """
    spans = facts.groupBy("group").agg(F.min("part").alias("a"), F.max("part").alias("b")).filter("a < b").select("group")
    spans = stored(spans, "cut-conversations")
    if spans.isEmpty():
        return {}
    cut = facts.join(F.broadcast(spans), "group").repartition("part").sortWithinPartitions("at")

    def tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Costs of a part by state before and after it, and its last role."""
        for turns, sizes in _parts(batches):
            role, fault = (turns.column(name).to_numpy() for name in ("role", "fault"))
            start, ends = np.cumsum(sizes + 1) - sizes - 1, np.cumsum(sizes) - 1
            goals = np.where(np.eye(4, dtype=bool), 0, _NEVER)
            costs = [costs_to_go(role, fault, sizes, np.tile(goal, (len(sizes), 1)))[start] for goal in goals]
            yield _numbers(turns, sizes, np.column_stack([*costs, role[ends]]))

    def exits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The state after a part by the state before it."""
        for turns, sizes in _parts(batches):
            role, fault = (turns.column(name).to_numpy() for name in ("role", "fault"))
            keys = _keys(turns, sizes)
            arrive = repair_parts(role, fault, sizes, [known[key] for key in keys])[2][-1]
            start = (np.cumsum(sizes + 1) - sizes - 1)[:, None] * 4 + np.arange(4)
            yield _numbers(turns, sizes, arrive[start] % 4)

    schema = f"group {facts.schema['group'].dataType.simpleString()}, part long, numbers array<long>"
    rows = defaultdict(list)
    for r in cut.mapInArrow(tables, schema).collect():
        rows[r.group].append((r.part, r.numbers))
    known: dict[tuple[int, int], Edge] = {}
    for group, parts in rows.items():
        parts.sort()
        after = AT_END
        for i in range(len(parts) - 1, -1, -1):
            part, numbers = parts[i]
            before = parts[i - 1][1][16] if i else -1
            known[group, part] = Edge(tuple(int(x) for x in after), 0, before, i == len(parts) - 1)
            after = (np.array(numbers[:16]).reshape(4, 4) + after[:, None]).min(0)
    left = {(r.group, r.part): r.numbers for r in cut.mapInArrow(exits, schema).collect()}
    for group, parts in rows.items():
        state = 0
        for part, _ in parts:
            known[group, part] = known[group, part]._replace(state=state)
            state = left[group, part][state]
    return known


def _keys(turns: pa.Table, sizes: np.ndarray) -> list[tuple]:
    first = pa.array(np.cumsum(sizes) - sizes)
    return list(zip(*(turns.column(name).take(first).to_pylist() for name in ("group", "part"))))


def _numbers(turns: pa.Table, sizes: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
    first = pa.array(np.cumsum(sizes) - sizes)
    group, part = (turns.column(name).take(first).combine_chunks() for name in ("group", "part"))
    return pa.RecordBatch.from_arrays([group, part, pa.array(numbers.tolist())], names=["group", "part", "numbers"])


def _sorted_turns(rows: DataFrame) -> DataFrame:
    """Turns with ``at``, a number that follows the order of conversations and turns, and ``part``, the range of these numbers.

    Sorting ends with a number for each row, so that equal rows can lie in several ranges.
    """
    alike = lambda salt: F.xxhash64(F.lit(salt), "group", F.isnull("role"), "role", F.isnull("text"), "text")
    order = ["group", "turn", "role", "twin", "row"]
    rows = rows.select("*", alike(1).alias("twin"), alike(2).alias("twin2"), F.monotonically_increasing_id().alias("row"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("row")
    rows = stored(rows.withColumn("at", F.monotonically_increasing_id()), "turns")
    return rows.withColumn("part", F.shiftright("at", _RANGE))


def _facts(turns: DataFrame) -> DataFrame:
    """Role and first fault of every turn, as numbers."""
    repeated = turns.groupBy("twin", "twin2").agg(F.min("at").alias("earliest"), F.count("*").alias("n")).filter("n > 1").drop("n")
    end = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS)), F.lit(1))
    starts = lambda letter: F.startswith("role", F.lit(letter))
    fault = F.when(end == "", BLANK).when(F.col("at") > F.col("earliest"), DUPLICATE).when(~end.isin(".", "!", "?"), TRUNCATED)
    role = F.when(starts("s"), SYSTEM).when(starts("u"), USER).when(starts("a"), ASSISTANT)
    number = lambda value: F.coalesce(value, F.lit(0)).cast("long")
    return turns.join(repeated, ["twin", "twin2"], "left").select(
        "group", "turn", "part", "at", number(role).alias("role"), number(fault).alias("fault")
    )


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> Repaired:
    """Give every conversation a sound structure at the least cost.

    Turns are taken by number, nulls first, and equal numbers by role. Roles
    count by their first letter. A turn's first fault counts: ``blank`` (null or
    white space), ``duplicate`` (role and text seen before) or ``truncated``
    (no final mark). The first two must be deleted. Of equally cheap repairs
    that with the least ``audit`` is taken: the initials of deletions,
    insertions, turns kept and roles changed, in order.

    Returns two tables. ``turns``: the repaired turns with the id, ``place``
    (by which they are in order), role and text; inserted ones have an empty
    text. ``conversations``: one row per id with ``gaps`` (missing turn
    numbers), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbouring
    roles that may not follow each other), ``cost`` and ``audit``. Rows without
    an id are ignored, other columns are not read.
    """
    columns = {"group": id_col, "turn": turn_col, "role": role_col, "text": text_col}
    rows = _sorted_turns(turns.select(*(F.col(c).alias(k) for k, c in columns.items())).filter("group is not null"))
    facts = stored(_facts(rows), "turn-facts")
    edges = _edges_of_cut_conversations(facts)

    def repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turns, sizes in _parts(batches):
            role, fault, at = (turns.column(name).to_numpy() for name in ("role", "fault", "at"))
            known = [edges.get(key, WHOLE) for key in _keys(turns, sizes)] if edges else [WHOLE] * len(sizes)
            cost, edit, jumps = repair_parts(role, fault, sizes, known)
            first, node = np.cumsum(sizes) - sizes, np.cumsum(sizes + 1) - sizes - 1
            start = node * 4 + [e.state for e in known]
            steps = np.zeros(len(edit), np.int64)
            steps[edit < len(EDITS)] = 1
            for jump in jumps:
                steps = steps + steps[jump]
            length = steps[start]
            ends = np.concatenate([[0], np.cumsum(length)])
            ahead = np.arange(ends[-1]) - np.repeat(ends[:-1], length)
            way = np.repeat(start, length)
            for k, jump in enumerate(jumps):
                way = np.where(ahead >> k & 1, jump[way], way)
            letters = EDITS[edit[way]].tobytes().decode()
            turn = way // 4 - np.repeat(np.arange(len(sizes)), length)
            awaited = np.where(edit[way] % 2, AWAITED[way % 4], 0)
            inserted = edit[way] == 1
            origin = pa.array(np.where(inserted, 0, at[np.minimum(turn, len(at) - 1)]), mask=inserted)
            before = np.concatenate([[0], role[:-1]])
            before[first] = [e.before for e in known]
            follows = np.isin(before * 4 + role, [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER])
            follows[first] |= before[first] < 0
            edits = pa.StructArray.from_arrays([origin, pa.array(awaited)], names=["at", "role"])
            yield pa.RecordBatch.from_arrays(
                [
                    turns.column("group").take(pa.array(first)).combine_chunks(),
                    pa.array(at[first]),
                    pa.array(cost.reshape(-1)[start]),
                    pa.array(np.add.reduceat((~follows).astype(np.int64), first)),
                    pa.array([letters[i:j] for i, j in zip(ends[:-1], ends[1:])]),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), edits),
                ],
                names=["group", "first", "cost", "illegal", "audit", "edits"],
            )

    kind = rows.schema["group"].dataType.simpleString()
    facts_in_order = facts.repartition("part").sortWithinPartitions("at")
    schema = f"group {kind}, first long, cost long, illegal long, audit string, edits array<struct<at:long,role:long>>"
    parts = stored(facts_in_order.mapInArrow(repaired, schema), "repaired-parts")
    count = lambda fault: F.count_if(F.col("fault") == fault)
    faults = facts.groupBy("group").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        count(BLANK).alias("blank"),
        count(DUPLICATE).alias("duplicate"),
        count(TRUNCATED).alias("truncated"),
    )
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("first", "audit"))), lambda part: part["audit"]), "")
    audits = parts.groupBy("group").agg(F.sum("illegal").alias("illegal"), F.max("cost").alias("cost"), audit.alias("audit"))
    new_role = F.when(F.col("edit.role") == USER, "user").when(F.col("edit.role") == ASSISTANT, "assistant")
    edits = parts.select("group", "first", "audit", F.posexplode("edits").alias("step", "edit"))
    edits = edits.filter(F.substring("audit", F.col("step") + 1, F.lit(1)) != "D")
    edits = edits.select("group", F.struct("first", "step").alias("place"), "edit.at", new_role.alias("new"))
    whole = edits.join(rows.select("at", "role", "text"), "at", "left")
    return Repaired(
        whole.select(
            F.col("group").alias(id_col), "place", F.coalesce("new", "role").alias(role_col), F.coalesce("text", F.lit("")).alias(text_col)
        ),
        faults.join(audits, "group").withColumnRenamed("group", id_col),
    )
