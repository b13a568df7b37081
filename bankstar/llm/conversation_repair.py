"""Repair of conversations: the cheapest edits that give each one a regular order of roles.

A regular conversation may start with a system turn and then alternates user and assistant,
ending with the assistant. Every turn is kept (K), given another role (R) or deleted (D), and
empty turns may be inserted (I). Blank and repeated turns must go.

Rows are dealt out by conversation and sorted by turn; one pass over them carries, across
Arrow batches, the cheapest way to every place in that order. What is carried has few different
forms, so each is worked out once. The way back is kept as one small number for each turn.
Numbers and turns of a very long conversation spill to a temporary file of the task, like the
rows of Spark's own sort, so memory stays bounded however long it is.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from tempfile import SpooledTemporaryFile

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", ""
# Places in the order of roles: at the start, and after a system, user or assistant turn. Per
# place, the roles that may follow (by initial) with the place that they lead to.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
NEXT_ROLE = ("user", "user", "assistant", "user")
COMPLETE = (0, 3)
DELETE, REROLE, INSERT, LEAVE_TRUNCATED = 3, 2, 2, 1
EDITS = ("D", "K", "R", "IK", "IR")  # all that can happen up to and with one turn

ROWS = 2_000  # turns that are held, or written out, together
IN_MEMORY = 16_000_000  # bytes of a conversation before it spills

REPAIRED = ("conv_id long, place long, turn string, edit string, fault string, old_role string, role string, "
            "text string")


class Ways:
    """The cheapest way to each place, and a number for every distinct step between ways.

    ``ways`` is a tuple with, for each place, its extra cost and its rank among the edits made
    so far in ASCII order, or None. All compared edits end with the same turn, so none is the
    beginning of another, and ranks settle every tie.
    """

    start = ((0, 0), None, None, None)

    def __init__(self):
        self.steps: list[tuple] = []  # per place: the place before and the edit
        self.numbers: dict[tuple, int] = {}
        self.step = lru_cache(None)(self.worked_out)

    def worked_out(self, ways: tuple, initial: str, fault: str) -> tuple[tuple, int, int]:
        """The ways after one more turn, what all of them cost more, and the step's number."""
        found: dict[int, list] = {}
        for place, way in enumerate(ways):
            if way is None:
                continue
            for edit in EDITS:
                at, cost = (FOLLOWS[place][NEXT_ROLE[place][0]], INSERT) if edit[0] == "I" else (place, 0)
                if edit == "D":
                    to, cost = place, DELETE
                elif fault in (BLANK, DUPLICATE) or edit[-1] == "K" and initial not in FOLLOWS[at]:
                    continue
                else:
                    to = FOLLOWS[at][initial if edit[-1] == "K" else NEXT_ROLE[at][0]]
                    cost += (edit[-1] == "R") * REROLE + (fault == TRUNCATED) * LEAVE_TRUNCATED
                found.setdefault(to, []).append((way[0] + cost, way[1], edit, place))
        best = {to: min(options) for to, options in found.items()}
        ranks = {order: i for i, order in enumerate(sorted(b[1:3] for b in best.values()))}
        least = min(b[0] for b in best.values())
        after = tuple((best[p][0] - least, ranks[best[p][1:3]]) if p in best else None for p in range(4))
        moves = tuple((best[p][3], EDITS.index(best[p][2])) if p in best else None for p in range(4))
        if moves not in self.numbers:
            self.numbers[moves] = len(self.steps)
            self.steps.append(moves)
        return after, least, self.numbers[moves]


def ending(ways: tuple) -> int:
    """The place where the cheapest complete conversation has its last given turn."""
    return min((way[0] + (0 if place in COMPLETE else INSERT if place == 2 else 2 * INSERT), way[1], place)
               for place, way in enumerate(ways) if way is not None)[2]


def repaired(conv_id: int, turns: Iterable[tuple], ways: Ways) -> Iterator[tuple]:
    """The turns of one conversation (turn, role, text, fault), with inserted ones, as rows of REPAIRED."""
    with SpooledTemporaryFile(IN_MEMORY) as held, SpooledTemporaryFile(IN_MEMORY) as back:
        state, part, numbers = ways.start, [], []

        def put_away() -> None:
            pickle.dump(part, held)
            back.write(np.array(numbers, np.int32).tobytes())
            part.clear()
            numbers.clear()

        for turn in turns:
            state, _, number = ways.step(state, turn[1][:1], turn[3])
            part.append(turn)
            numbers.append(number)
            if len(part) == ROWS:
                put_away()
        put_away()
        place = end = ending(state)
        size = back.tell() // 4
        for start in reversed(range(0, size, ROWS)):  # each step's number gives way to the edit chosen
            back.seek(4 * start)
            edits = np.frombuffer(back.read(4 * ROWS), np.int32).copy()
            for i in reversed(range(len(edits))):
                place, edits[i] = ways.steps[edits[i]][place]
            back.seek(4 * start)
            back.write(edits.tobytes())
        held.seek(0)
        back.seek(0)
        place, count = 0, 0
        for start in range(0, size, ROWS):
            edits = np.frombuffer(back.read(4 * ROWS), np.int32)
            for (turn, role, text, fault), edit in zip(pickle.load(held), edits):
                edit = EDITS[edit]
                if edit[0] == "I":
                    yield conv_id, count, None, "I", None, None, NEXT_ROLE[place], ""
                    place, count = FOLLOWS[place][NEXT_ROLE[place][0]], count + 1
                new = NEXT_ROLE[place] if edit[-1] == "R" else role
                yield conv_id, count, turn, edit[-1], fault, role, None if edit == "D" else new, text
                place, count = place if edit == "D" else FOLLOWS[place][new[:1]], count + 1
        while end not in COMPLETE:
            yield conv_id, count, None, "I", None, None, NEXT_ROLE[end], ""
            end, count = FOLLOWS[end][NEXT_ROLE[end][0]], count + 1


def in_frames(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    part = []
    for row in rows:
        part.append(row)
        if len(part) == ROWS:
            yield pd.DataFrame(part, columns=columns)
            part = []
    yield pd.DataFrame(part, columns=columns)


def rows_of(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for frame in frames:
        yield from frame.astype(object).where(frame.notna(), None).itertuples(index=False, name=None)


def with_faults(turns: DataFrame) -> DataFrame:
    """``turns`` in order, all of a conversation in one partition, with each one's first fault."""
    seen = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    end = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(end == "", BLANK).when(F.row_number().over(seen) > 1, DUPLICATE)
             .when(~end.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    return (turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).alias("text"))
            .repartition("conv_id").withColumn("fault", fault)
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text"))


def repair(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns`` (conv_id, turn, role, text) with its edit, and the inserted ones.

    Returns conv_id, place (from 0, in the repaired order), turn, edit (K, R, D or I), fault
    ('blank', 'duplicate', 'truncated' or ''), old_role, role (null if deleted) and text. All
    rows of a conversation stand in one partition, in order.

    A turn is blank without a visible character, a duplicate if its role and text stood there
    before, and truncated if it does not end in '.', '!' or '?'. Keeping costs nothing, another
    role 2, an insertion 2, a deletion 3, and a truncated turn that stays 1. Of equally cheap
    repairs, the one whose edits come first in ASCII order is taken.

    Null turns come first. Rows with the same turn are taken by role, then text. A null role or
    text counts as one space. An empty table gives no rows.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ways = Ways()
        rows = (row for conv_id, group in groupby(rows_of(frames), itemgetter(0))
                for row in repaired(conv_id, (turn[1:] for turn in group), ways))
        yield from in_frames(rows, [c.split()[0] for c in REPAIRED.split(", ")])

    ready = with_faults(turns).withColumn("turn", F.col("turn").cast("string"))  # pandas would make it a fraction
    return ready.mapInPandas(run, REPAIRED).withColumn("turn", F.col("turn").cast("long"))


SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")
COSTS = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}


def summarise(repaired_turns: DataFrame) -> DataFrame:
    """One row per conversation of the result of ``repair``: what was wrong, and what was done.

    ``gaps`` counts the turns missing between the first and the last, ``illegal`` the neighbours
    whose roles cannot follow each other, both before the repair; ``audit`` has the edits' letters,
    and ``repaired_sha256`` is the digest of the lines 'role:text' of the repaired conversation.
    """
    def summary(conv_id: int, rows: Iterable[tuple]) -> tuple:
        faults, cost, illegal, audit = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0, SOUND: 0}, 0, 0, []
        first = last = before = None
        distinct, digest, joint = 0, hashlib.sha256(), b""
        for turn, edit, fault, old_role, role, text in rows:
            audit.append(edit)
            cost += COSTS[edit]
            if edit != "I":
                faults[fault] += 1
                cost += fault == TRUNCATED and edit != "D"
                illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
                before = old_role[:1]
                if turn is not None and turn != last:
                    last, distinct = turn, distinct + 1
                    first = turn if first is None else first
            if edit != "D":
                digest.update(joint + f"{role}:{text}".encode())
                joint = b"\n"
        gaps = int(last) - int(first) + 1 - distinct if distinct else 0
        return (conv_id, gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, cost, "".join(audit),
                digest.hexdigest())

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (summary(conv_id, (row[1:] for row in group)) for conv_id, group in groupby(rows_of(frames), itemgetter(0)))
        yield from in_frames(rows, [c.split()[0] for c in SUMMARY.split(", ")])

    return repaired_turns.select("conv_id", F.col("turn").cast("string").alias("turn"), "edit", "fault", "old_role",
                                 "role", "text").mapInPandas(run, SUMMARY)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The summary of every conv_id in ``conversations``; one without turns has zeros and an
    empty repair."""
    found = conversations.select("conv_id").distinct().join(summarise(repair(turns)), "conv_id", "left")
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return found.fillna({c: nothing.get(c, 0) for c in found.columns[1:]})
