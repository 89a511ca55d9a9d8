"""Repeated passages against a plain dictionary of all 100-byte strings."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from rxatlas.llm import buffers, queries, repeats


def plain_repeats(docs):
    seen, out = set(), Counter()
    for doc_id, text in docs:
        raw = text.encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - 99):
            s = raw[i : i + 100]
            if s in seen:
                gone[i : i + 100] = True
            seen.add(s)
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        gaps = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        out[doc_id, len(raw), int(gone.sum()), gaps, hashlib.sha256(kept).hexdigest()] += 1
    return out


def digests(found):
    rows = found.select("doc_id", repeats.removal(found["text"], found["spans"]).alias("r")).select("doc_id", "r.*")
    return Counter(tuple(r) for r in rows.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repeats_match_plain_search(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
    want = plain_repeats(sorted((r.doc_id, r.text or "") for r in rows))
    got = Counter(tuple(r) for r in queries.repeated_passages(spark, f"{data_root}/{folder}").collect())
    assert got == want
    assert sum(r[2] for r in got) > 0


@pytest.mark.parametrize("block", [1 << 10, 1 << 21])
def test_repeats_on_odd_texts(spark, monkeypatch, block):
    """Periodic, overlapping, empty and long made-up texts, also when texts are cut into small blocks."""
    monkeypatch.setattr(buffers, "BLOCK", block)
    draw = np.random.default_rng(3)
    noise = ["".join(draw.choice(list("abé \n"), 400)) for _ in range(6)]
    texts = [
        None, "", "x" * 99, "x" * 100, "x" * 350, "ab" * 300, noise[0], noise[0][:150] + noise[1], noise[1][37:] + noise[0][100:],
        noise[2] * 3, noise[3] + noise[3][:99], noise[4][:100], noise[4], noise[5][1:], noise[5], "é" * 120, *noise, noise[0] * 9,
    ]
    docs = spark.createDataFrame([(i * 3, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, start string")
    want = plain_repeats([(i * 3, t or "") for i, t in enumerate(texts)])
    assert digests(repeats.repeated_spans(docs.repartition(4))) == want
    assert repeats.repeated_spans(docs.limit(0)).count() == 0


def test_texts_that_share_an_id(spark):
    a, b = "first text " * 30, "other text, " * 30
    docs = spark.createDataFrame([(1, a), (1, b), (1, a), (None, b), (2, a)], "doc_id long, text string")
    want = plain_repeats([(None, b), (1, a), (1, b), (2, a)])
    again = next(k for k in want if k[0] == 1 and k[1] == len(a))
    want[again] += 1  # the row that repeats both id and text has the result of its twin
    assert digests(repeats.repeated_spans(docs)) == want
