"""Repairs of conversations against all edits tried.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from rxatlas.llm import conversation_repair, queries
from rxatlas.llm.conversation_repair import Edits, cheapest_edits, precedes

WANTED = re.compile(r"(s?(ua)+)?\Z")


def all_edits(rows, most=2):
    """The cheapest and alphabetically least edits, by trying up to ``most`` inserts in every place."""
    inserts = [list(map("".join, itertools.product("ua", repeat=n))) for n in range(most + 1)]
    gaps = [x for some in inserts for x in some]
    best = None
    for places in itertools.product(gaps, repeat=len(rows) + 1):
        for edits in itertools.product("KuaD", repeat=len(rows)):
            roles, audit, cost = places[0], "I" * len(places[0]), 2 * len(places[0])
            for row, edit, place in zip(rows, edits, places[1:]):
                if row == "-" and edit != "D":
                    break
                cost += {"K": 0, "D": 3}.get(edit, 2) + (edit != "D" and row.isupper()) + 2 * len(place)
                audit += (edit if edit in "KD" else "R") + "I" * len(place)
                roles += {"K": row.lower(), "D": ""}.get(edit, edit) + place
            else:
                if WANTED.match(roles) and (best is None or (cost, audit) < best):
                    best = (cost, audit)
    return best


def test_edits_equal_all_edits_tried():
    for n in range(4):
        for rows in itertools.product("suaUAx-", repeat=n):
            if n < 3 or random.Random(str(rows)).random() < 0.05:
                assert cheapest_edits("".join(rows)) == all_edits(rows), rows


def plain_edits(rows):
    """The same dynamic program with whole strings."""
    best = {0: (0, "")}
    for row in [*rows, None]:
        for _ in range(3):
            for state, (cost, audit) in list(best.items()):
                to = {0: 2, 1: 2, 2: 3, 3: 2}[state]
                best[to] = min(best.get(to, (9**9, "")), (cost + 2, audit + "I"))
        if row is None:
            return min(best[s] for s in (0, 3) if s in best)
        after = {}
        for state, (cost, audit) in best.items():
            steps = [(state, 3, "D")]
            if row != "-":
                to, role = {0: (2, "u"), 1: (2, "u"), 2: (3, "a"), 3: (2, "u")}[state]
                steps += [(to, 2 + row.isupper(), "R")] + [(to, row.isupper(), "K")] * (role == row.lower())
                steps += [(1, row.isupper(), "K")] * (state == 0 and row.lower() == "s")
            for to, more, letter in steps:
                after[to] = min(after.get(to, (9**9, "")), (cost + more, audit + letter))
        best = after


def test_long_conversations_and_equal_hashes(monkeypatch):
    draw = random.Random(2)
    rows = ["".join(draw.choices("suaUAx-", k=n)) for n in (30, 100, 400)] + ["u" * 300, "a" * 301, "s" * 50]
    want = [plain_edits(r) for r in rows]
    assert [cheapest_edits(r) for r in rows] == want
    monkeypatch.setattr(conversation_repair, "_MODULUS", 2)  # most different edits now have equal hashes
    assert [cheapest_edits(r) for r in rows] == want


def linked(text):
    node = Edits(None, "")
    for letter in text:
        node = Edits(node, letter)
    return node


def test_order_of_linked_edits():
    texts = ["", "K", "KD", "KDK", "KDR", "DDDDDDDDK", "DDDDDDDDR", "DDDDDDDDKI", "KDRKKKKKKKI"]
    for one, two in itertools.product(texts, repeat=2):
        assert precedes(linked(one), linked(two)) == (one < two)


ROWS = [
    (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."), (1, 5, "user", "Why"),
    (2, None, "system", "Be kind."), (2, 1, "assistant", "Yes!"), (2, None, None, None), (2, 3, "", "x."),
    (3, None, "user", " \n"), (None, 1, "user", "A?"), (None, 2, "assistant", "B."), (5, 1, "user", "word " * 50_000 + ". "),
]


def test_faults_repairs_and_conversations_without_messages(spark):
    messages = spark.createDataFrame(ROWS, "conv_id long, turn int, role string, text string").withColumn("place", F.lit("clash"))
    every = spark.createDataFrame([(1,), (4,), (4,)], "conv_id long")
    got = {r.conv_id: r for r in queries.repaired_conversations(messages, every).collect()}

    def values(conv_id):
        r = got[conv_id]
        return r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert len(got) == 6
    # Deleting the last question costs as much as keeping it with an empty answer, and comes first.
    assert values(1) == (2, 0, 1, 1, 1, 6, "KKDD")
    assert got[1].repaired_sha256 == digest("user:Hi.\nassistant:Hello.")
    assert values(2) == (1, 1, 0, 0, 3, 7, "DKRR")
    assert got[2].repaired_sha256 == digest("system:Be kind.\nuser:Yes!\nassistant:x.")
    assert values(3) == (0, 1, 0, 0, 0, 3, "D") and got[3].repaired_sha256 == digest("")
    assert values(4) == (0, 0, 0, 0, 0, 0, "") and got[4].repaired_sha256 == digest("")
    assert values(None) == (0, 0, 0, 0, 0, 0, "KK")
    assert values(5) == (0, 0, 0, 0, 0, 2, "KI")
    assert queries.repaired_conversations(messages.limit(0), every.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repaired_conversations_have_legal_roles(spark, data_root, folder):
    given = spark.read.parquet(f"{data_root}/{folder}/conversations.parquet")
    for r in conversation_repair.repair_conversations(given).collect():
        assert WANTED.match("".join(m.role[:1] for m in r.repaired)), r.audit
