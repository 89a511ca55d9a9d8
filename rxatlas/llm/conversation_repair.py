"""Conversations repaired by the cheapest edits.

A repaired conversation is empty or has an optional system turn and then pairs
of a user and an assistant turn.  Rows are kept, given another role or deleted,
and empty turns are inserted.  A dynamic program over the rows keeps the
cheapest edits for each state that the roles can be in.  Edits so far are linked
nodes that share their beginnings.  Ties take the alphabetically least edits: two
nodes are compared by searching the longest common beginning with hashes and
ancestors at power-of-two distances.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
# State that a turn leads to, by the initial of its role.  Conversations may end in EMPTY or ANSWERED.
EMPTY, INSTRUCTED, ASKED, ANSWERED = range(4)
STEPS = ({"s": INSTRUCTED, "u": ASKED}, {"u": ASKED}, {"a": ANSWERED}, {"u": ASKED})
ROLES = {"u": "user", "a": "assistant"}
LEGAL = ("su", "ua", "au")
SHORT = 64  # edits of conversations up to this length are remembered, as most share their pattern with many

_MODULUS, _BASE = (1 << 61) - 1, 0x1F3D5B79A2C4E681


class Edits:
    """The last of some edits, linked to those before it."""

    __slots__ = ("letter", "size", "hash", "up")

    def __init__(self, before: Edits | None, letter: str):
        self.letter = letter
        self.size = before.size + 1 if before else 0
        self.hash = (before.hash * _BASE + ord(letter)) % _MODULUS if before else 0
        self.up: list[Edits] = []  # ancestors 1, 2, 4, ... edits back
        while before is not None:
            self.up.append(before)
            level = len(self.up) - 1
            before = before.up[level] if level < len(before.up) else None

    def back(self, steps: int) -> Edits:
        """The node ``steps`` edits before this one."""
        node = self
        while steps:
            level = steps.bit_length() - 1
            node, steps = node.up[level], steps - (1 << level)
        return node

    def text(self) -> str:
        letters, node = [], self
        while node.size:
            letters.append(node.letter)
            node = node.up[0]
        return "".join(reversed(letters))


def _same(one: Edits, two: Edits) -> bool:
    """Whether two nodes with equal hashes and sizes really stand for equal edits."""
    while one is not two and one.size:
        if one.letter != two.letter:
            return False
        one, two = one.up[0], two.up[0]
    return True


def precedes(one: Edits, two: Edits) -> bool:
    """Whether the edits ``one`` come before ``two`` in alphabetical order."""
    size = min(one.size, two.size)
    a, b = one.back(one.size - size), two.back(two.size - size)
    if a.hash == b.hash and _same(a, b):
        return one.size < two.size
    for level in range(len(a.up) - 1, -1, -1):
        if level < len(a.up) and a.up[level].hash != b.up[level].hash:
            a, b = a.up[level], b.up[level]
    if a.size and a.letter != b.letter and _same(a.up[0], b.up[0]):
        return a.letter < b.letter
    return one.text() < two.text()  # different edits had equal hashes


def cheapest_edits(rows: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, ties to the alphabetically least.

    ``rows`` has a character for each row: the initial of its role, ``x`` for a
    role that fits nowhere, in upper case if its text is truncated, or ``-`` if
    it has to go.
    """
    best: dict[int, tuple[int, Edits]] = {EMPTY: (0, Edits(None, ""))}

    def offer(states: dict[int, tuple[int, Edits]], state: int, cost: int, before: Edits, letter: str) -> bool:
        now = states.get(state)
        if now and now[0] < cost:
            return False
        edits = Edits(before, letter)
        if now and now[0] == cost and not precedes(edits, now[1]):
            return False
        states[state] = (cost, edits)
        return True

    def with_inserts(states: dict[int, tuple[int, Edits]]) -> dict[int, tuple[int, Edits]]:
        pending = list(states)
        while pending:
            state = pending.pop(0)
            cost, edits = states[state]
            pending += [to for role, to in STEPS[state].items() if role in ROLES and offer(states, to, cost + COSTS[INSERT], edits, INSERT)]
        return states

    for row in rows:
        after: dict[int, tuple[int, Edits]] = {}
        for state, (cost, edits) in with_inserts(best).items():
            offer(after, state, cost + COSTS[DELETE], edits, DELETE)
            if row == "-":
                continue
            extra = TRUNCATED_COST * row.isupper()
            for role, to in STEPS[state].items():
                if role == row.lower():
                    offer(after, to, cost + COSTS[KEEP] + extra, edits, KEEP)
                if role in ROLES:
                    offer(after, to, cost + COSTS[REROLE] + extra, edits, REROLE)
        best = after
    ends = {}
    for state, (cost, edits) in with_inserts(best).items():
        if state in (EMPTY, ANSWERED) and (not ends or cost < ends[0][0] or cost == ends[0][0] and precedes(edits, ends[0][1])):
            ends[0] = (cost, edits)
    return ends[0][0], ends[0][1].text()


_remembered = functools.lru_cache(maxsize=1 << 14)(cheapest_edits)


class Message(NamedTuple):
    role: str
    text: str


def repaired(messages: list[Message], audit: str) -> list[Message]:
    """The messages after the edits ``audit``."""
    rows, out, state = iter(messages), [], EMPTY
    for letter in audit:
        message = Message("", "") if letter == INSERT else next(rows)
        if letter == DELETE:
            continue
        if letter != KEEP:
            role = next(r for r in STEPS[state] if r in ROLES)
            message = Message(ROLES[role], message.text)
        state = STEPS[state][message.role[:1]]
        out.append(message)
    return out


AUDITED = "struct<cost: long, audit: string, repaired: array<struct<role: string, text: string>>>"


def _audited(rows: pa.Array, roles: pa.Array, texts: pa.Array) -> pa.Array:
    found = []
    for codes, own, said in zip(rows.to_pylist(), roles.to_pylist(), texts.to_pylist()):
        cost, audit = (_remembered if len(codes) <= SHORT else cheapest_edits)(codes)
        messages = [m._asdict() for m in repaired([Message(*m) for m in zip(own, said)], audit)]
        found.append({"cost": cost, "audit": audit, "repaired": messages})
    message = pa.struct([("role", pa.string()), ("text", pa.string())])
    return pa.array(found, pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("repaired", pa.list_(message))]))


def repair_conversations(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest edits and repaired messages of every conversation.

    ``messages`` holds ``conv_id, turn, role, text``.  Rows are read by turn, nulls
    first, rows of one turn by role and text; null roles and texts count as
    empty.  Each row's first fault counts: ``blank`` (no text but white space),
    ``duplicate`` (role and text seen earlier in the conversation) or
    ``truncated`` (the last character that is not white space ends no sentence).
    Blank and duplicate rows are always deleted.  ``gaps`` counts missing turn
    numbers and ``illegal`` neighbours whose roles do not follow each other.

    Returns a row for each ``conv_id`` of ``messages`` and of ``conversations``,
    also for those without any message: ``conv_id``, the five counts, ``cost``,
    ``audit`` (a letter for each edit: Keep, Rerole, Delete, Insert) and
    ``repaired`` (role and text).  Rows without a conv_id form one conversation.

    An edit depends on all rows before it, so a conversation is repaired in one
    task, which needs memory for its longest one; conversations are spread by id.
    """
    conversation = Window.partitionBy("conv_id")
    order = conversation.orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    initial = F.substring("role", 1, 1)
    code = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    faulty = (
        messages.select("conv_id", "turn", role, text)
        .withColumn("place", F.row_number().over(order))
        .withColumn("again", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1)
        .withColumn("blank", ~F.col("text").rlike(r"[^\x20\x09-\x0D]"))
        .withColumn("duplicate", F.col("again") & ~F.col("blank"))
        .withColumn("truncated", ~F.col("again") & ~F.col("blank") & ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"))
        .withColumn("code", F.when(F.col("blank") | F.col("again"), "-").when(F.col("truncated"), F.upper(code)).otherwise(code))
    )
    if conversations is not None:
        faulty = faulty.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    numbers = F.max("turn").cast("long") - F.min("turn").cast("long") + 1 - F.size(F.collect_set("turn"))
    gathered = faulty.groupBy("conv_id").agg(
        F.coalesce(numbers, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(c).alias(c) for c in ("blank", "duplicate", "truncated")],
        F.sort_array(F.collect_list(F.when(F.col("code").isNotNull(), F.struct("place", "code", "role", "text")))).alias("rows"),
    )
    audited = F.arrow_udf(_audited, AUDITED)
    followed = F.transform("rows", lambda r, i: F.concat(F.substring(r["role"], 1, 1), F.substring(F.get("rows", i + 1)["role"], 1, 1)))
    return (
        gathered.withColumn("illegal", F.size(F.filter(followed, lambda pair: ~pair.isin(*LEGAL))).cast("long"))
        .withColumn("found", audited(F.array_join("rows.code", ""), F.col("rows.role"), F.col("rows.text")))
        .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "found.*")
    )
