"""Repair of damaged conversations by the cheapest edits that put their roles in order again.

A sound conversation may start with a system turn and then alternates between user and assistant,
ending with the assistant. Rows are kept, given the other role or deleted, and empty turns inserted;
a Viterbi search over the last role finds the cheapest edits. It reads a conversation as a stream: the
best edits up to each state form a tree of back-pointers with reference counts, and as soon as all
surviving states share an ancestor, the edits before it are final and leave memory.
"""

from __future__ import annotations

import pickle
import tempfile
from collections import deque
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amicus.llm.row_streams import map_rows

WHITE_SPACE = " \t\n\x0b\x0c\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}

# States by the last role that stands: nothing yet, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
FOLLOWING = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ENDINGS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
WAITING_BYTES = 64 << 20

EDITS = "conv_id {key}, edit string, turn bigint, old_role string, role string, text string, fault string, cost bigint"


def _moves(initial: str, fault: str | None) -> list[tuple[int, int, int, str]]:
    """(from state, to state, cost, edits) of one row: the cheapest edits, the first in ASCII order if equal.

    The edits are up to two insertions and then what happens to the row.
    """
    kept = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}.get(initial, {})
    extra = fault == TRUNCATED
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for first in FOLLOWING:
        state = first
        for inserted in range(3):
            ends = {DELETE: state}
            if fault not in (BLANK, DUPLICATE):
                ends[REROLE] = FOLLOWING[state]
                if state in kept:
                    ends[KEEP] = kept[state]
            for edit, last in ends.items():
                cost = COSTS[INSERT] * inserted + COSTS[edit] + (extra and edit != DELETE)
                found = (cost, INSERT * inserted + edit)
                best[first, last] = min(best.get((first, last), found), found)
            state = FOLLOWING[state]
    return [(a, b, *found) for (a, b), found in best.items()]


MOVES = {(i, f): _moves(i, f) for i in ("s", "u", "a", "") for f in (None, BLANK, DUPLICATE, TRUNCATED)}


class _Edits:
    """A node of the tree: the edits up to and including one row. ``heirs`` are the references to it."""

    __slots__ = ("earlier", "edits", "heirs")

    def __init__(self, earlier: _Edits | None, edits: str):
        self.earlier, self.edits, self.heirs = earlier, edits, []


class Repair:
    """The search over one conversation, row by row; returns edits as soon as they are final.

    A survivor is (cost, rank, node). Ranks put the survivors' whole edit strings in ASCII order. The
    strings of two survivors end with an edit of the same row, so neither begins with the other, and
    whatever follows leaves their order as it is. One number thus stands for a comparison of all
    edits that are still open, however many there are.
    """

    def __init__(self):
        self.root = _Edits(None, "")
        self.survivors = {START: (0, 0, self.root)}

    def add(self, initial: str, fault: str | None) -> list[str]:
        """Take the next row; returns the edits of the earliest open rows that are final now, a string for each."""
        old, best = self.survivors, {}
        for first, last, cost, edits in MOVES[initial if initial in ("s", "u", "a") else "", fault]:
            if first in old:
                before, rank, _ = old[first]
                found = (before + cost, rank, edits, first)
                if last not in best or found < best[last]:
                    best[last] = found
        ranks = {state: i for i, state in enumerate(sorted(best, key=lambda s: best[s][1:3]))}
        costs = {state: (found[0], ranks[state]) for state, found in best.items()}
        self.survivors = {}
        for state, (cost, rank) in costs.items():
            if not self._beaten(state, cost, rank, costs):
                parent = old[best[state][3]][2]
                node = _Edits(parent, best[state][2])
                parent.heirs.append(node)
                self.survivors[state] = (cost, rank, node)
        for _, _, node in old.values():
            self._release(node)
        return self._final()

    @staticmethod
    def _beaten(state: int, cost: int, rank: int, costs: dict[int, tuple[int, int]]) -> bool:
        """Whether another survivor does at least as well whatever follows, insertions included."""
        for other in (USER, ASSISTANT):
            if other != state and other in costs:
                theirs, place = costs[other]
                if USER in (state, other):  # one of them is a turn behind, which an insertion makes up for
                    theirs += COSTS[INSERT]
                if state == START:  # it alone can still keep a system row, which costs others a deletion
                    if theirs + COSTS[DELETE] < cost:
                        return True
                elif (theirs, place) < (cost, rank):
                    return True
        return False

    def _release(self, node: _Edits) -> None:
        while not node.heirs and node.earlier is not None:
            earlier, node.earlier = node.earlier, None
            earlier.heirs.remove(node)
            node = earlier

    def _final(self) -> list[str]:
        done = []
        while len(self.root.heirs) == 1:
            self.root = self.root.heirs[0]
            self.root.earlier = None
            done.append(self.root.edits)
        return done

    def end(self) -> list[str]:
        """The edits of all rows that are still open, and last the insertions after them."""
        ends = [(cost + COSTS[INSERT] * len(ENDINGS[s]), rank, ENDINGS[s], node) for s, (cost, rank, node) in self.survivors.items()]
        _, _, ending, node = min(ends, key=lambda x: x[:3])
        open_edits = [ending]
        while node is not self.root:
            open_edits.append(node.edits)
            node = node.earlier
        return open_edits[::-1]


class _Waiting:
    """Rows that wait for their edits, first in, first out; beyond ``WAITING_BYTES`` they wait on disk."""

    def __init__(self):
        self.front, self.back, self.size = deque(), deque(), 0
        self.file, self.starts = None, deque()

    def push(self, row: tuple, size: int) -> None:
        self.back.append(row)
        self.size += size
        if self.size > WAITING_BYTES:
            self.file = self.file or tempfile.TemporaryFile()
            self.starts.append(self.file.seek(0, 2))
            pickle.dump(self.back, self.file)
            self.back, self.size = deque(), 0

    def pop(self) -> tuple:
        if not self.front and self.starts:
            self.file.seek(self.starts.popleft())
            self.front = pickle.load(self.file)
        if not self.front:
            self.front, self.back, self.size = self.back, deque(), 0
        return self.front.popleft()


def _edited(rows):
    """Edits of a stream of (conv_id, turn, role, text, fault) whose conversations lie together, in order."""
    key, search, waiting, state = None, None, None, START

    def apply(edits: str):
        nonlocal state
        for edit in edits:
            if edit == INSERT:
                state = FOLLOWING[state]
                yield key, edit, None, None, ROLES[state], "", None, COSTS[edit]
                continue
            turn, role, text, fault = waiting.pop()
            new = role
            if edit == DELETE:
                new = None
            else:
                state = SYSTEM if edit == KEEP and role[:1] == "s" else FOLLOWING[state]
                new = ROLES[state] if edit == REROLE else role
            yield key, edit, turn, role, new, text, fault, COSTS[edit] + (fault == TRUNCATED and edit != DELETE)

    for one, turn, role, text, fault in rows:
        if search is None or one != key:
            if search is not None:
                for edits in search.end():
                    yield from apply(edits)
            key, search, waiting, state = one, Repair(), _Waiting(), START
        waiting.push((turn, role, text, fault), len(text) + 200)
        for edits in search.add(role[:1], fault):
            yield from apply(edits)
    if search is not None:
        for edits in search.end():
            yield from apply(edits)


def fault(earlier: Column) -> Column:
    """A row's first fault: blank, an earlier row with its role and text, or no sentence mark at the end."""
    end = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    return (
        F.when(end == "", BLANK)
        .when(earlier, DUPLICATE)
        .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
    )


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row per edit, those of a conversation together and in order, from (conv_id, turn, role, text) rows.

    ``edit`` is K (keep), R (rerole), D (delete) or I (insert an empty turn); ``old_role`` is the row's own
    role and ``role`` the one it has in the repaired conversation, null if deleted. Keeping costs 0,
    reroling and inserting 2, deleting 3, and a truncated row that stays 1 more. Blank and duplicate rows
    are deleted. Of equally cheap repairs the one whose edits come first in ASCII order is taken.

    Rows go by turn, null first, rows of one turn by role and text. Null roles and texts count as one
    space; a row without any of the three roles is reroled or deleted; a null ``conv_id`` is a conversation like any other; other columns are ignored. An empty table
    stays empty. A conversation is one stream through one task, which holds only the rows whose edits are
    open; many texts among these wait on disk.
    """
    filled = rows.select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    )
    # The window and the sort both work inside the partitions of this one shuffle.
    together = filled.repartition("conv_id")
    by_turn = F.col("turn").asc_nulls_first()
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(by_turn)) > 1
    ordered = together.withColumn("earlier", earlier).sortWithinPartitions("conv_id", by_turn, "role", "text", "earlier")
    key = rows.schema["conv_id"].dataType.simpleString()
    return map_rows(ordered.select("conv_id", "turn", "role", "text", fault(F.col("earlier")).alias("fault")), _edited, EDITS.format(key=key))


REPORT = "conv_id {key}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"
_PAIRS = {"su", "ua", "au"}


def _reports(rows):
    key, report = None, None
    for one, edit, turn, old_role, role, text, fault, cost in rows:
        if report is None or one != key:
            if report is not None:
                yield report.row(key)
            key, report = one, _Report()
        report.add(edit, turn, old_role, role, text, fault, cost)
    if report is not None:
        yield report.row(key)


class _Report:
    def __init__(self):
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.turns, self.first, self.last = 0, None, None
        self.illegal, self.before, self.cost = 0, None, 0
        self.audit, self.hash, self.joint = [], sha256(), ""

    def add(self, edit, turn, old_role, role, text, fault, cost):
        self.audit.append(edit)
        self.cost += cost
        if edit != INSERT:
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.last:
                self.turns += 1
                self.first, self.last = turn if self.first is None else self.first, turn
            if self.before is not None:
                self.illegal += self.before + old_role[:1] not in _PAIRS
            self.before = old_role[:1]
        if role is not None:
            self.hash.update(f"{self.joint}{role}:{text}".encode("utf-8", "replace"))
            self.joint = "\n"

    def row(self, key):
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (key, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.hash.hexdigest())


def repair_reports(rows: DataFrame) -> DataFrame:
    """One row per conversation: its faults, what its repair costs and does, and the repaired text's SHA-256.

    ``gaps`` counts the turn numbers that are missing between the first and the last; ``illegal`` the
    neighbours whose roles may not follow each other. ``audit`` holds the edits of
    :func:`repair_conversations` in order, and the hash covers the repaired ``role:text`` lines.
    """
    key = rows.schema["conv_id"].dataType.simpleString()
    return map_rows(repair_conversations(rows), _reports, REPORT.format(key=key))
