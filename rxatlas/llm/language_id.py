"""Language identification by sparse multinomial logistic regression.

Texts become TF-IDF vectors of hashed character n-grams.  The weights are
trained with follow-the-regularised-leader under an elastic-net penalty, which
keeps most of them at zero, and a temperature fitted on held-back rows turns
scores into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxatlas.llm.common import chosen

TRAINING_ROWS = 3000  # dealt evenly over the languages
LEAST_ROWS = 20  # of each language, however many there are
BUCKETS = 1 << 14
LONGEST = 3
UNKNOWN = "und"
CHUNK = 1 << 18


def ngram_counts(text: str) -> np.ndarray:
    """How often the 1- to 3-grams of the lower-case text fall in each bucket."""
    out = np.zeros(BUCKETS)
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    for at in range(0, len(codes), CHUNK):  # long texts in overlapping pieces, to bound memory
        piece = codes[at : at + CHUNK + LONGEST - 1]
        key = np.zeros(len(piece), np.uint64)
        for n in range(1, LONGEST + 1):
            if len(piece) < n:
                break
            key = (key[: len(piece) - n + 1] + piece[n - 1 :] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
            own = key[:CHUNK]
            out += np.bincount((own >> np.uint64(20)).astype(np.int64) & (BUCKETS - 1), minlength=BUCKETS)
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # buckets x languages
    temperature: float = 1.0

    def vector(self, counts: np.ndarray) -> np.ndarray:
        x = np.log1p(counts) * self.idf
        return x / max(float(np.sqrt(x @ x)), 1e-12)

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        e = np.exp((scores - scores.max(-1, keepdims=True)) / self.temperature)
        return e / e.sum(-1, keepdims=True)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its probability; ``und`` and 0 for texts without a letter."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        p = self.probabilities(self.vector(ngram_counts(text)) @ self.weights)
        return self.languages[int(p.argmax())], float(p.max())


def fit_ftrl(x: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, classes: int, *, passes: int = 3,
             alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02) -> np.ndarray:
    """Weights after follow-the-regularised-leader steps over sparse rows (indices, values)."""
    z, n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def solved(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / alpha + l2)

    for turn in range(passes):
        for row in np.random.default_rng(turn).permutation(len(x)):
            at, values = x[row]
            zr, nr = z[at], n[at]
            w = solved(zr, nr)
            s = values @ w
            p = np.exp(s - s.max())
            p /= p.sum()
            p[y[row]] -= 1
            g = values[:, None] * p
            grown = nr + g * g
            z[at] = zr + g - (np.sqrt(grown) - np.sqrt(nr)) / alpha * w
            n[at] = grown
    return solved(z, n)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """How many texts have an n-gram in each bucket, summed up in each task first."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                present += ngram_counts(text.as_py()) > 0
        at = np.flatnonzero(present)
        yield pa.record_batch([pa.array(at), pa.array(present[at])], names=["bucket", "n"])

    out = np.zeros(BUCKETS)
    for r in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def fit_languages(docs: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """A model from a sample of each language, chosen by a hash of the document ids.

    ``docs`` holds ``doc_id``, ``text`` and ``lang``; rows without text or
    language are left out.  Each language gives about ``rows`` divided by the
    number of languages, at least ``LEAST_ROWS``, or all it has.  Document
    frequencies cover all rows.  Only they and n-gram counts of the sample reach
    the driver.  Every fifth sampled row of a language sets the temperature
    instead of the weights.
    """

    @F.arrow_udf("struct<at:array<int>,n:array<int>>")
    def counted(texts: pa.Array) -> pa.Array:
        counts = [ngram_counts(t.as_py()) for t in texts]
        at = [np.flatnonzero(c).astype(np.int32) for c in counts]
        n = [c[i].astype(np.int32) for c, i in zip(counts, at)]
        return pa.StructArray.from_arrays([pa.array(v, pa.list_(pa.int32())) for v in (at, n)], names=["at", "n"])

    known = docs.where("lang is not null and text is not null and doc_id is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.ones(BUCKETS), np.zeros((BUCKETS, 0)))
    each = max(rows // len(sizes), LEAST_ROWS)
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, each / n))])
    sample = known.where(chosen("doc_id", F.element_at(shares, F.col("lang")))).select("doc_id", "lang", counted("text").alias("c")).collect()
    sample = sorted(sample, key=lambda r: (r["doc_id"], r["lang"], r["c"]["at"]))
    languages = sorted({r["lang"] for r in sample})
    idf = np.log((1 + sum(sizes.values())) / (1 + document_frequencies(known))) + 1
    model = LanguageModel(languages, idf, np.zeros((BUCKETS, len(languages))))
    x = []
    for r in sample:
        at = np.array(r["c"]["at"], np.int64)
        v = np.log1p(np.array(r["c"]["n"], np.float64)) * model.idf[at]
        x.append((at, v / max(float(np.sqrt(v @ v)), 1e-12)))
    y = np.array([languages.index(r["lang"]) for r in sample], np.int64)
    held = np.zeros(len(x), bool)
    for own in range(len(languages)):
        held[np.flatnonzero(y == own)[4::5]] = True
    model.weights = fit_ftrl([v for v, h in zip(x, held) if not h], y[~held], len(languages))
    if held.any():
        scores = np.array([v @ model.weights[at] for (at, v), h in zip(x, held) if h])
        own = np.arange(len(scores)), y[held]

        def loss(temperature: float) -> float:
            s = scores / temperature
            top = s.max(1, keepdims=True)
            return float((np.log(np.exp(s - top).sum(1)) + top[:, 0] - s[own]).sum())

        model.temperature = float(min(np.geomspace(0.05, 5, 60), key=loss))
    return model


def language_of(model: LanguageModel) -> Callable:
    """Column function: text to a struct of ``lang`` and its probability ``score``."""

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
        return pa.StructArray.from_arrays(columns, names=["lang", "score"])

    return predict
