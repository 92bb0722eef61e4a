"""Repair of conversations whose turns break the order of roles.

A conversation may begin with a system turn; then user and assistant alternate,
and the assistant speaks last. A generalised LR parser reads the turns with
error-correcting actions: keep, rerole and delete a turn, or insert an empty
one. Its graph-structured stack holds one top per grammar state: actions that
lead to the same top are merged, and the cheapest stays, of equally cheap ones
the first in the alphabet. Turns are read in order, one at a time, so a
conversation may be longer than memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendwatch.llm.blocks import in_blocks

# which state follows when a turn with this role initial is accepted; the first state and "a" may end
SHIFTS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
FINAL = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
IN_ORDER = ("su", "ua", "au")
REROLE, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1
WHITE = " \t\n\x0b\x0c\r"
DECIDE = 64
ROWS = 1 << 12


@dataclass(frozen=True)
class Turn:
    """A turn with its first fault, what the repair does to it, and its new role."""

    turn: int | None
    role: str
    text: str
    fault: str | None = None
    edit: str = "K"
    repaired: str | None = None

    @property
    def cost(self) -> int:
        return {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[self.edit] + UNFINISHED * (self.fault == "truncated" and self.edit != "D")


def fault_of(text: str, repeated: bool) -> str | None:
    said = text.rstrip(WHITE)
    return "blank" if not said else "duplicate" if repeated else "truncated" if said[-1] not in ".!?" else None


class RoleStack:
    """The tops of the graph-structured stack: per state the least (cost, actions) that leads there."""

    def __init__(self) -> None:
        self.state = ""
        self.tops = {"": (0, "")}

    @staticmethod
    def offer(tops: dict[str, tuple[int, str]], state: str, way: tuple[int, str]) -> bool:
        if state in tops and tops[state] <= way:
            return False
        tops[state] = way
        return True

    def insert(self) -> None:
        """Add the tops that empty turns lead to."""
        waiting = [*self.tops]
        while waiting:
            state = waiting.pop()
            cost, actions = self.tops[state]
            waiting += [after for initial, after in SHIFTS[state].items() if initial in ROLES and self.offer(self.tops, after, (cost + INSERT, actions + "I"))]

    def read(self, initial: str, fault: str | None) -> None:
        """Move every top over a turn."""
        self.insert()
        after: dict[str, tuple[int, str]] = {}
        more = UNFINISHED * (fault == "truncated")
        for state, (cost, actions) in self.tops.items():
            self.offer(after, state, (cost + DELETE, actions + "D"))
            if fault in ("blank", "duplicate"):
                continue
            for accepted, target in SHIFTS[state].items():
                if accepted == initial:
                    self.offer(after, target, (cost + more, actions + "K"))
                if accepted in ROLES:
                    self.offer(after, target, (cost + REROLE + more, actions + "R"))
        self.tops = after

    def decided(self) -> str:
        """Take off the actions that all tops have in common."""
        shared = commonprefix([actions for _, actions in self.tops.values()])
        self.tops = {state: (cost, actions[len(shared) :]) for state, (cost, actions) in self.tops.items()}
        return shared

    def end(self) -> str:
        """The actions left on the cheapest way to a complete conversation."""
        self.insert()
        return min(self.tops[state] for state in FINAL if state in self.tops)[1]

    def apply(self, actions: str, turns: list[Turn]) -> Iterator[Turn]:
        """Carry out decided actions; the turns that they use up are taken from the list."""
        used = 0
        for action in actions:
            old = Turn(None, "", "") if action == "I" else turns[used]
            used += action != "I"
            if action == "D":
                yield Turn(old.turn, old.role, old.text, old.fault, "D")
                continue
            initial = old.role[:1] if action == "K" else next(i for i in SHIFTS[self.state] if i in ROLES)
            self.state = SHIFTS[self.state][initial]
            yield Turn(old.turn, old.role, old.text, old.fault, action, old.role if action == "K" else ROLES[initial])
        del turns[:used]


def repair(turns: Iterator[Turn]) -> Iterator[Turn]:
    """The turns of one conversation with their edits, and the inserted ones, as soon as they are decided."""
    stack, waiting, limit = RoleStack(), [], DECIDE
    for turn in turns:
        waiting.append(turn)
        stack.read(turn.role[:1], turn.fault)
        if len(waiting) >= limit:
            yield from stack.apply(stack.decided(), waiting)
            limit = max(DECIDE, 2 * len(waiting))
    yield from stack.apply(stack.end(), waiting)


def in_conversations(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns side by side with the rest of their conversation and in order, marked if said before in the same role."""
    text = {name: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(" ")).alias(name) for name, c in (("role", role_col), ("text", text_col))}
    rows = turns.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{turn_col}`").cast("long").alias("turn"), *text.values())
    same = Window.partitionBy("id", "role", "text").orderBy("turn")
    marked = rows.repartition("id").withColumn("again", F.row_number().over(same) > 1)
    return marked.sortWithinPartitions("id", F.asc_nulls_first("turn"), "role", "text", "again")


def read_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[Turn]]]:
    """The conversations of a task, each with its turns as they are read."""
    rows = chain.from_iterable(block.to_pylist() for block in in_blocks(batches))
    for conversation, members in groupby(rows, key=lambda r: r["id"]):
        yield conversation, (Turn(r["turn"], r["role"], r["text"], fault_of(r["text"], r["again"])) for r in members)


def in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == ROWS:
            yield pa.RecordBatch.from_pylist(waiting, schema)
            waiting = []
    yield pa.RecordBatch.from_pylist(waiting, schema)


def repaired_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Every turn with what the cheapest repair does to it, and the turns it inserts.

    Columns: ``id``, ``place`` (from 1, in the repaired order), ``turn`` (null
    if inserted), ``fault`` (the first of blank, duplicate and truncated),
    ``edit`` (K keep, R rerole, D delete, I insert), ``role`` (null if deleted)
    and ``text``. Turns are read by number, null first, then by role and text.
    A null role or text counts as one space; rows with a null id are one
    conversation. Blank turns, and turns that repeat an earlier one, are always deleted.
    """
    rows = in_conversations(turns, id_col, turn_col, role_col, text_col)
    schema = StructType([rows.schema["id"]]).add("place", "long").add("turn", "long").add("fault", "string").add("edit", "string").add("role", "string").add("text", "string")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edited = (
            {"id": conversation, "place": place, "turn": t.turn, "fault": t.fault, "edit": t.edit, "role": t.repaired, "text": t.text}
            for conversation, members in read_turns(batches)
            for place, t in enumerate(repair(members), 1)
        )
        return in_batches(edited, arrow)

    return rows.mapInArrow(run, schema)


def report(turns: Iterator[Turn]) -> dict:
    """Faults, cost and actions of one repaired conversation, and a digest of its ``role:text`` lines."""
    found = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
    audit, digest, joint = [], hashlib.sha256(), ""
    least = last = before = None
    numbers = 0
    for t in turns:
        audit.append(t.edit)
        found["cost"] += t.cost
        if t.repaired is not None:
            digest.update(f"{joint}{t.repaired}:{t.text}".encode("utf-8", "surrogatepass"))
            joint = "\n"
        if t.edit == "I":
            continue
        if t.fault:
            found[t.fault] += 1
        found["illegal"] += before is not None and before + t.role[:1] not in IN_ORDER
        before = t.role[:1]
        if t.turn is not None and t.turn != last:
            least, last, numbers = t.turn if least is None else least, t.turn, numbers + 1
    if numbers:
        found["gaps"] = last - least + 1 - numbers
    return {**found, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def conversation_reports(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: what was wrong with it, what its repair costs, and a digest of the repaired text.

    Columns: the id, ``gaps`` (missing turn numbers), ``blank``, ``duplicate``,
    ``truncated``, ``illegal`` (neighbouring roles out of order), ``cost``,
    ``audit`` (the edits in order) and ``repaired_sha256``. Nulls and ties are
    treated as in :func:`repaired_turns`. An empty table gives an empty result.
    """
    rows = in_conversations(turns, id_col, turn_col, role_col, text_col)
    schema = StructType([rows.schema["id"]])
    for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"):
        schema = schema.add(name, "long")
    schema = schema.add("audit", "string").add("repaired_sha256", "string")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(({"id": conversation, **report(repair(members))} for conversation, members in read_turns(batches)), arrow)

    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
