"""Repair of conversations whose turns are missing, repeated, empty or in the wrong role.

A conversation should have an optional system turn and then pairs of a user
turn and a reply.  Turns can be kept, deleted, given the other role or
inserted, each at a cost, and the cheapest edits win.  The *audit* is the
string of their initials; among equally cheap edits the least audit wins.

1. From the last turn to the first, a dynamic program finds what the rest of
   the conversation costs from every state of the pattern.
2. A node is a turn together with a state, and its arcs are the edits that are
   cheapest there.  Arcs are ranked by their initials.  No two arcs of a node
   share one, so the first letter on which two audits differ settles which is
   less, and every node points to its successor on the least path.
3. Pointers are doubled: two steps, four, eight and so on.  They give every
   edit of all paths in a batch at once, in a logarithmic number of steps.

Turns stream through each task in order and a batch hands on a few numbers to
the next one, so a conversation of any length takes little memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: States: nothing yet, after the system turn, after a user turn, after a reply.  Where a user turn or reply leads:
_NEXT = (2, 2, 3, 2)
#: Where a turn that is kept leads, by state and initial of its role.
_KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
_ROLE = {2: "user", 3: "assistant"}
#: What is left to pay in each state after the last turn.
_END = (0, 2 * INSERT, INSERT, 0)

_SPACE = " \t\n\x0b\f\r"
_TURN = "conv_id bigint, turn bigint, role string, text string, fault string"
_EDIT = ("conv_id bigint, step bigint, edit string, turn bigint, old_role string, fault string, "
         "role string, text string")
_REPORT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
           "cost bigint, audit string, repaired_sha256 string")


@cache
def edits(after: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, str, int], ...]:
    """Per state before a turn: least cost, its first edit and the state that this leads to.

    ``after`` has the least cost per state once the turn is dealt with.
    """
    late = TRUNCATED if fault == "truncated" else 0
    options = []
    for state in range(4):
        found = [(DELETE + after[state], "D", state)]
        if fault not in ("blank", "duplicate"):
            found.append((late + REROLE + after[_NEXT[state]], "R", _NEXT[state]))
            if (state, initial) in _KEPT:
                to = _KEPT[state, initial]
                found.append((late + after[to], "K", to))
        options.append(found)
    least = [min(found)[0] for found in options]
    for _ in range(2):
        least = [min(cost, INSERT + least[_NEXT[state]]) for state, cost in enumerate(least)]
    for state, found in enumerate(options):
        found.append((INSERT + least[_NEXT[state]], "I", _NEXT[state]))
    return tuple(min(o for o in found if o[0] == cost) for found, cost in zip(options, least))


def _costs_ahead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each turn, last one first, how many follow and what they cost from every state."""
    conv, behind, base, after = object(), 0, 0, _END
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "fault")))
        place, ahead = np.empty(batch.num_rows, np.int64), np.empty((batch.num_rows, 4), np.int64)
        for k, (conv_id, role, fault) in enumerate(rows):
            if conv_id != conv:
                conv, behind, base, after = conv_id, 0, 0, _END
            place[k], ahead[k] = behind, after
            ahead[k] += base
            cost = [option[0] for option in edits(after, role[:1], fault)]
            behind, base, after = behind + 1, base + cost[0], tuple(c - cost[0] for c in cost)
        offsets = pa.array(np.arange(batch.num_rows + 1) * 4, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(place), pa.ListArray.from_arrays(offsets, pa.array(ahead.ravel()))],
            [*batch.schema.names, "behind", "ahead"])


def _graph(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """(node that each node leads to, initial of the edit); a node without an edit leads to itself.

    Node ``4 * row + state`` is a turn and the state before it.  Behind the last
    row come four nodes per conversation that ends here, and four for the state
    in which the batch leaves an unfinished one.
    """
    n = batch.num_rows
    behind = batch.column("behind").to_numpy()
    ahead = batch.column("ahead").flatten().to_numpy().reshape(n, 4)
    ends = np.flatnonzero(behind == 0)
    following = np.arange(1, n + 1)
    following[ends] = n + np.arange(len(ends))
    if behind[-1]:
        following[-1] = n + len(ends)

    to = np.arange(4 * (n + len(ends) + 1))
    letter = np.full(len(to), b"-", "S1")
    kinds: dict = {}
    for row, kind in enumerate(zip(map(tuple, (ahead - ahead[:, :1]).tolist()),
                                   batch.column("role").to_pylist(), batch.column("fault").to_pylist())):
        kinds.setdefault((kind[0], kind[1][:1], kind[2]), []).append(row)
    for kind, rows in kinds.items():
        rows = np.array(rows)
        for state, (_, edit, target) in enumerate(edits(*kind)):
            to[4 * rows + state] = 4 * (rows if edit == "I" else following[rows]) + target
            letter[4 * rows + state] = edit.encode()
    for state in (1, 2):
        nodes = 4 * (n + np.arange(len(ends))) + state
        to[nodes], letter[nodes] = nodes - state + _NEXT[state], b"I"
    return to, letter


def follow(to: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(path, node) for every node on the way from each start until a node that leads to itself.

    Pointers are doubled until all of them have arrived.
    """
    doubled, steps = [to], (to != np.arange(len(to))).astype(np.int64)
    while (to != to[to]).any():
        steps = steps + steps[to]
        to = to[to]
        doubled.append(to)
    path = np.repeat(np.arange(len(starts)), steps[starts])
    place = np.arange(len(path)) - np.repeat(np.cumsum(steps[starts]) - steps[starts], steps[starts])
    node = starts[path]
    for k, jump in enumerate(doubled):
        node = np.where(place >> k & 1, jump[node], node)
    return path, node


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of the least path, in order, with the turns they leave."""
    state, step = 0, 0
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        to, letter = _graph(batch)
        behind = batch.column("behind").to_numpy()
        firsts = np.concatenate([[0], np.flatnonzero(behind[:-1] == 0) + 1])
        starts = 4 * firsts
        starts[0] += state
        path, node = follow(to, starts)
        row, edit = node // 4, letter[node].astype("U1")
        # an insertion after the last turn belongs to the conversation that ends there
        owner = firsts[path]
        number = np.arange(len(path)) - np.searchsorted(path, path) + np.where(path == 0, step, 0)
        target = to[node] % 4

        conv, turn, role, fault, text = (batch.column(c) for c in ("conv_id", "turn", "role", "fault", "text"))
        old = pa.array(np.minimum(row, n - 1), mask=edit == "I")
        new_role = [_ROLE[t] if e in "IR" else None if e == "D" else r
                    for e, t, r in zip(edit.tolist(), target.tolist(), role.take(old).to_pylist())]
        new_text = [("" if e == "I" else None if e == "D" else t)
                    for e, t in zip(edit.tolist(), text.take(old).to_pylist())]
        yield pa.record_batch({
            "conv_id": conv.take(pa.array(owner)), "step": pa.array(number), "edit": pa.array(edit.tolist(), pa.string()),
            "turn": turn.take(old), "old_role": role.take(old), "fault": fault.take(old),
            "role": pa.array(new_role, pa.string()), "text": pa.array(new_text, pa.string())})

        state, step = 0, 0
        if behind[-1]:
            # where the unfinished conversation stands: its last edit leads out of the batch
            last = len(path) - 1
            state, step = int(to[node[last]] % 4), int(number[last]) + 1


def repair_turns(turns: DataFrame) -> DataFrame:
    """Every edit that repairs the conversations of ``turns``, in order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Returns ``conv_id``,
    ``step`` (from 0), ``edit`` (K keep, D delete, R other role, I insert), the
    ``turn``, ``old_role`` and ``fault`` of the row it applies to, and the ``role``
    and ``text`` it leaves (null if deleted).  What is left has the roles
    ``(system? (user assistant)+)?``.

    A turn has at most one fault: *blank* (white space only), *duplicate* (role
    and text were there before) or *truncated* (does not end in ``.``, ``!`` or
    ``?``).  Blank and duplicate turns must go, truncated ones cost extra.

    Null roles and texts are empty.  Turns are taken by ``turn``, null first, then
    by role and text; repeated rows are duplicates.  Rows without a ``conv_id``
    form one conversation.  Other columns are ignored.  Rows stay in order
    within each partition, so they can be read on without a sort.
    """
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    before = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    said = F.rtrim("text", F.lit(_SPACE))
    fault = (F.when(said == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated"))
    back = [F.desc_nulls_last(c) for c in ("conv_id", "turn", "role", "text", "copy")]
    return (rows.withColumn("copy", before).withColumn("fault", fault)
            .repartition("conv_id").sortWithinPartitions(*back)
            .select("conv_id", "turn", "role", "text", "fault")
            .mapInArrow(_costs_ahead, f"{_TURN}, behind bigint, ahead array<bigint>")
            .sortWithinPartitions("conv_id", F.desc("behind"))
            .mapInArrow(_edited, _EDIT))


class _Report:
    """Running figures of one conversation."""

    def __init__(self):
        self.low = self.high = self.turn = self.role = None
        self.turns = self.illegal = self.cost = self.left = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.audit, self.text = [], hashlib.sha256()

    def add(self, edit, turn, old_role, fault, role, text):
        self.audit.append(edit)
        self.cost += {"K": 0, "D": DELETE, "R": REROLE, "I": INSERT}[edit]
        if edit != "I":
            if turn is not None and turn != self.turn:
                self.low = turn if self.low is None else self.low
                self.high, self.turn, self.turns = turn, turn, self.turns + 1
            if self.role is not None and self.role[:1] + old_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.role = old_role
            if fault:
                self.faults[fault] += 1
        if edit != "D":
            self.cost += TRUNCATED if fault == "truncated" else 0
            self.text.update(f"{chr(10) if self.left else ''}{role}:{text}".encode())
            self.left += 1

    def row(self, conv_id) -> tuple:
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return (conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit),
                self.text.hexdigest())


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, kinds = zip(*(field.split() for field in _REPORT.split(", ")))
    types = [pa.int64() if kind == "bigint" else pa.string() for kind in kinds]

    def ready(rows):
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], list(names))

    conv, report, done = None, None, []
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in
                   ("conv_id", "edit", "turn", "old_role", "fault", "role", "text")]
        for conv_id, *edit in zip(*columns):
            if report is None or conv_id != conv:
                if report:
                    done.append(report.row(conv))
                conv, report = conv_id, _Report()
            report.add(*edit)
        if done:
            yield ready(done)
            done = []
    if report:
        yield ready([report.row(conv)])


def repair_reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation from the output of :func:`repair_turns`.

    ``gaps`` counts the turn numbers missing between the first and the last one,
    ``illegal`` the neighbours whose roles cannot follow each other; both, and
    the counts of faults, are as found before the repair.  ``cost`` and ``audit``
    tell the edits, and ``repaired_sha256`` digests the ``role:text`` lines left.
    """
    return repaired.mapInArrow(_reports, _REPORT)
