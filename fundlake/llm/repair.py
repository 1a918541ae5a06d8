"""Cheapest repair of damaged conversations.

A repaired conversation is empty, or has pairs of a user's and an assistant's turn,
after a system turn or not. Each turn is kept, given another role or deleted, and
turns can be inserted. An item of the search is "so many turns are dealt with, and
this role came last"; each edit derives a further item at a cost. As an edit never
makes a derivation lighter, the lightest item on the agenda is always final (Knuth's
generalisation of Dijkstra's algorithm), and the goal's derivation is the repair.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.contracts import schema_of

WHITE = " \t\n\r\x0b\x0c"
ROLES = {"u": "user", "a": "assistant"}

#: The role that came last, by role before and role now; a conversation may end in GOALS.
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
GOALS = ("", "a")

#: Costs of edits (first letters of keep, rerole, delete, insert); a truncated turn that stays adds one.
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}

#: Turns searched at once; longer conversations are searched part by part.
PART = 256

#: Bytes of a conversation held in memory; the rest waits in a temporary file.
HELD = 8 << 20

#: The columns of a report.
REPORT = schema_of(
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)


def lightest(turns: list[tuple[str, str]], last: str) -> dict[str, tuple[int, str]]:
    """For each role that can end up last, the lightest (cost, edits) that deals
    with ``turns``, (first letter of the role, fault) each, after role ``last``."""
    agenda, final = [(0, "", 0, last)], {}
    while agenda:
        cost, edits, done, last = heapq.heappop(agenda)
        if (done, last) in final:
            continue
        final[done, last] = cost, edits
        steps = [("I", done, role) for role in NEXT[last] if role != "s"]
        if done < len(turns):
            role, fault = turns[done]
            steps.append(("D", done + 1, None))
            if fault not in ("blank", "duplicate"):
                steps += [("R", done + 1, r) for r in NEXT[last] if r != "s"]
                steps += [("K", done + 1, role)] if role in NEXT[last] else []
        for edit, now, role in steps:
            more = COSTS[edit] + (edit in "KR" and fault == "truncated")
            item = now, last if role is None else role
            if item not in final:
                heapq.heappush(agenda, (cost + more, edits + edit, *item))
    return {role: found for (done, role), found in final.items() if done == len(turns)}


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; of equally cheap ones, the first in
    ASCII order.

    Parts can be searched one by one: of two ways to the same item at the same
    cost, neither is the beginning of the other (it would lack a paid insertion),
    so the one that is first stays first whatever follows.
    """
    best = {"": (0, "")}
    for at in range(0, max(1, len(turns)), PART):
        found: dict[str, tuple[int, str]] = {}
        for last, (cost, edits) in best.items():
            for role, (more, further) in lightest(turns[at:at + PART], last).items():
                way = cost + more, edits + further
                found[role] = min(found.get(role, way), way)
        best = found
    return min(best[role] for role in GOALS if role in best)


class Conversation:
    """The turns of one conversation, in order, as they are read."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns: list[tuple[str, str]] = []
        self.texts: list[tuple[str, str]] = []
        self.bytes = 0
        self.file = None
        self.numbers = self.least = self.most = None

    def add(self, turn: int | None, role: str, text: str, again: bool) -> None:
        said = text.strip(WHITE)
        fault = "blank" if not said else "duplicate" if again else "" if said[-1] in ".!?" else "truncated"
        self.turns.append((role[:1], fault))
        if turn is not None:  # Turns come in order, NULL first.
            self.numbers = (self.numbers or 0) + (turn != self.most)
            self.least, self.most = turn if self.least is None else self.least, turn
        self.texts.append((role, text))
        self.bytes += len(role) + len(text)
        if self.bytes > HELD:
            self.file = self.file or tempfile.TemporaryFile()
            pickle.dump(self.texts, self.file)
            self.texts, self.bytes = [], 0

    def _texts(self) -> Iterator[tuple[str, str]]:
        if self.file:
            end = self.file.tell()
            self.file.seek(0)
            while self.file.tell() < end:
                yield from pickle.load(self.file)
            self.file.close()
        yield from self.texts

    def repaired(self, edits: str) -> Iterator[tuple[str, str]]:
        """Role and text of each turn that the edits give."""
        texts, last = self._texts(), ""
        for edit in edits:
            role, text = ("", "") if edit == "I" else next(texts)
            if edit == "D":
                continue
            if edit != "K":
                role = next(ROLES[r] for r in NEXT[last] if r != "s")
            last = role[:1]
            yield role, text

    def report(self) -> tuple:
        faults = [fault for _, fault in self.turns]
        first = [role for role, _ in self.turns]
        cost, edits = cheapest_edits(self.turns)
        digest = hashlib.sha256()
        for i, (role, text) in enumerate(self.repaired(edits)):
            digest.update(("\n" * (i > 0) + role + ":" + text).encode())
        return (
            self.conv_id, 0 if self.numbers is None else self.most - self.least + 1 - self.numbers,
            faults.count("blank"), faults.count("duplicate"), faults.count("truncated"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(first, first[1:])), cost, edits, digest.hexdigest(),
        )


def repair(conversations: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    Turns count in the order of ``turn`` (NULL first), then role and text. A NULL
    role or text is one space. Per conversation: missing turn numbers (``gaps``),
    turns by their first fault (``blank``, ``duplicate``: said before in the same
    role, ``truncated``: no ``.!?`` at the end), neighbours whose roles don't follow
    each other (``illegal``), the repair's ``cost`` and edits (``audit``), and the
    hash of the repaired turns. Conversations of ``listed`` (column ``conv_id``) with
    no turns get zeros, no edits and the hash of nothing. No rows give no rows.

    A conversation is read in order by one task, as its hash needs. The task holds
    two short marks a turn; texts beyond a few megabytes wait on its disk.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    text, real = F.coalesce("text", F.lit(" ")).alias("text"), F.lit(True).alias("real")
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), text, real)
    if listed is not None:
        none = [F.lit(None).cast("long").alias("turn"), *[F.lit("").alias(c) for c in ("role", "text")], F.lit(False).alias("real")]
        rows = rows.union(listed.select("conv_id").distinct().select("conv_id", *none))
    said = Window.partitionBy("conv_id", "real", "role", "text").orderBy("turn")
    # One shuffle: the window's groups and the conversations lie within its partitions.
    rows = rows.repartition("conv_id").withColumn("again", F.row_number().over(said) > 1)
    rows = rows.sortWithinPartitions("conv_id", "real", "turn", "role", "text")
    kind = to_arrow_type(REPORT)

    def table(reports: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(pa.array([dict(zip(REPORT.names, r)) for r in reports], kind))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for conv_id, turn, role, text, real, again in zip(*[c.to_pylist() for c in batch.columns]):
                if now is None or conv_id != now.conv_id:
                    if now:
                        done.append(now.report())
                    now = Conversation(conv_id)
                if real:
                    now.add(turn, role, text, again)
            yield table(done)
        if now:
            yield table([now.report()])

    return rows.mapInArrow(run, REPORT)
