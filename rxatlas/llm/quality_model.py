"""Document quality by histogram gradient-boosted trees over text statistics.

The trees are grown on binned statistics of a bounded labelled sample and kept
as flat arrays, so scoring a batch of documents is a few numpy gathers for each
level of the trees.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxatlas.llm.common import hashed_sample

TRAINING_ROWS = 20_000
BINS = 64
DEPTH = 4
TREES = 80
RATE = 0.15

_CLASSES = (b"\n", b" \t", b"0123456789", b".,;:'\"()-", b"!?", b"#*$%&", b"|<>{}[]=_\\/~^+@")
_BYTE_CLASS = np.zeros((256, len(_CLASSES) + 1))
for _i, _chars in enumerate(_CLASSES):
    _BYTE_CLASS[list(_chars), _i] = 1
_BYTE_CLASS[128:, -1] = 1
STATISTICS = 8 + _BYTE_CLASS.shape[1]


def text_statistics(text: str | None) -> np.ndarray:
    """Length, vocabulary, case, repetition and character classes of a whole text."""
    out = np.zeros(STATISTICS)
    raw = (text or "").encode()
    if not raw:
        return out
    words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
    n = max(len(words), 1)
    out[0] = np.log1p(len(words))
    out[1] = len(text) / n
    out[2] = len(set(words)) / n
    out[3] = sum(map(str.isupper, words)) / n
    out[4] = sum(map(eq, words, words[1:])) / n
    out[5] = len(set(lines)) / max(len(lines), 1)
    out[6] = len(zlib.compress(raw, 1)) / len(raw)
    out[7] = len(lines) / n
    out[8:] = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _BYTE_CLASS / len(raw)
    return out


@dataclass
class BoostedTrees:
    """Complete trees of one depth as arrays: node i has the children 2i + 1 and 2i + 2."""

    start: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    leaf: np.ndarray  # trees x leaves

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each row of statistics."""
        trees, rows = np.arange(len(self.leaf)), np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(trees)), np.int64)
        inner = self.feature.shape[1]
        while node.size and node[0, 0] < inner:
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.threshold[trees, node])
        return 1 / (1 + np.exp(-self.start - self.leaf[trees, node - inner].sum(1)))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> BoostedTrees:
    """Grow trees by second-order logistic gain over histograms of binned statistics.

    Without rows, or with one label only, every score is the smoothed share of 1.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    start, inner = float(np.log(share / (1 - share))), 2**depth - 1
    model = BoostedTrees(start, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if len(np.unique(y)) < 2:
        return model
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T  # statistics x cuts
    binned = np.stack([np.searchsorted(e, v, side="left") for e, v in zip(edges, x.T)], 1)
    wide = binned + np.arange(x.shape[1]) * BINS
    raw = np.full(len(y), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-raw))
        grad, hess, node = p - y, p * (1 - p), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            slot = ((node - first)[:, None] * wide.shape[1] * BINS + wide).ravel()
            shape = (nodes, x.shape[1], BINS)
            g, h = (
                np.bincount(slot, np.repeat(v, x.shape[1]), nodes * x.shape[1] * BINS).reshape(shape).cumsum(2)
                for v in (grad, hess)
            )
            gt, ht = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + 1) + (gt - g) ** 2 / (ht - h + 1) - gt**2 / (ht + 1)
            gain[(h < 1) | (ht - h < 1)] = 0
            best = gain[:, :, :-1].reshape(nodes, -1).argmax(1)
            feature, cut = np.divmod(best, BINS - 1)
            split = gain[np.arange(nodes), feature, cut] > 1e-6
            model.feature[t, first : first + nodes] = feature
            model.threshold[t, first : first + nodes] = np.where(split, edges[feature, cut], np.inf)
            at = node - first
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[at]] > model.threshold[t, node])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (grad, hess))
        model.leaf[t] = -RATE * g / (h + 1)
        raw += model.leaf[t][node - inner]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Trees fitted to about ``rows`` labelled documents, chosen by a hash of their id.

    ``labels`` holds ``doc_id`` and ``quality`` (0 or 1); it may repeat a
    document, whose smallest label then counts.  The chosen ids are few by
    construction, so they are broadcast and the texts stay where they are; only
    the statistics of the sample reach the driver.
    """

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.array([text_statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))

    known = labels.where("doc_id is not null and quality is not null")
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = F.broadcast(hashed_sample(known, "doc_id", rows))
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "quality", statistics("text").alias("x"))
    found = sorted((r["doc_id"], r["quality"], *r["x"]) for r in sample.collect())
    table = np.array(found, np.float64).reshape(-1, STATISTICS + 2)
    return fit_trees(table[:, 2:], (table[:, 1] > 0).astype(np.float64))


def quality_score(model: BoostedTrees) -> Callable:
    """Column function: text to the probability that the document is good."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        x = np.array([text_statistics(t.as_py()) for t in texts]).reshape(-1, STATISTICS)
        return pa.array(model.score(x))

    return score

