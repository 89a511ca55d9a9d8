"""Runs of repeated words against a search that tries every period."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import pytest

from rxatlas.llm import queries
from rxatlas.llm.periodic_runs import Run, periodic_runs, runs_of_texts


def every_run(words, min_words=24, repeats=3):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(min_words, repeats * period):
                found.setdefault((start, length), period)
            at += at == start
    return sorted(Run(start, length, period) for (start, length), period in found.items())


def made_text(draw):
    """Made-up words, some of which repeat a passage a few times."""
    words = draw.choices("abcdefgh"[: draw.choice([1, 2, 3, 8])], k=draw.choice([0, 1, 5, 40, 150]))
    for _ in range(draw.randrange(4) if len(words) > 5 else 0):
        start, period = draw.randrange(len(words)), draw.randint(1, 12)
        for i in range(start + period, min(len(words), start + period * draw.randint(2, 6))):
            words[i] = words[i - period]
    return " ".join(words)


@pytest.mark.parametrize("min_words,repeats", [(24, 3), (2, 2), (10, 2), (6, 4)])
def test_runs_equal_every_period_tried(min_words, repeats):
    draw = random.Random(min_words)
    for _ in range(150):
        texts = [made_text(draw) for _ in range(draw.randint(1, 5))]
        for text, (runs, _) in zip(texts, runs_of_texts(texts, min_words, repeats)):
            assert runs == every_run(text.split(), min_words, repeats), text


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(text):
    words = (text or "").encode().split()
    words = [w.decode() for w in words]
    runs = every_run(words)
    best = min(runs, key=lambda r: (-Fraction(r.length, r.period), r.start, r.period), default=None)
    dropped = {i for r in runs for i in range(r.start + r.period, r.start + r.length)}
    lines = "".join(f"{s},{n},{p}\n" for s, n, p in sorted(runs, key=lambda r: (r.start, r.period)))
    numbers = (best.start, best.length, best.period, 1000 * best.length // best.period) if best else (None,) * 4
    return len(runs), *numbers, digest(lines), digest(" ".join(w for i, w in enumerate(words) if i not in dropped))


def test_documents_with_odd_texts(spark):
    draw = random.Random(5)
    texts = [None, "", " \n\t", "a", "é ß x " * 30, "a b\tc\n" * 9 + "d", "one two " * 3, "long " * 50_000, *(made_text(draw) for _ in range(60))]
    rows = [(i % 50, text, "clash", -1) for i, text in enumerate(texts * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, found int")
    got = sorted((tuple(r) for r in queries.collapsed_documents(docs).collect()), key=str)
    # The very long text is one run of a single word.
    long_ = (1, 0, 50_000, 1, 50_000_000, digest("0,50000,1\n"), digest("long"))
    want = [(i, *(long_ if (text or "").startswith("long") else expected(text))) for i, text, *_ in rows]
    assert got == sorted(want, key=str)
    assert queries.collapsed_documents(docs.limit(0)).count() == 0


def test_a_period_must_come_twice():
    with pytest.raises(ValueError):
        periodic_runs("text", repeats=1)
