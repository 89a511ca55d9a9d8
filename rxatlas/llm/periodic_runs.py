"""Stretches of text that repeat one passage again and again.

A run is a stretch of words with a period: words one period apart are equal, and
no neighbouring word continues that.  If two suffixes of a text share exactly
their first L words, have different words before them and start p <= L words
apart, then the L + p words from the first start on are a run of period p.  Such
maximal pairs are enumerated bottom-up in the tree of LCP intervals: intervals
keep their positions in order with the words to their left, and where two
intervals merge, only neighbouring positions can be one smallest period apart.
"""

from __future__ import annotations

import itertools
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rxatlas.llm.buffers import mixed

MIN_WORDS = 24
MIN_REPEATS = 3
SLICE_BYTES = 1 << 20  # texts that are searched together; a longer text is searched alone
OUT = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


class Run(NamedTuple):
    start: int
    length: int
    period: int


class Interval:
    """Suffixes with a common prefix: their positions in order and the words before them."""

    __slots__ = ("positions", "left")

    def __init__(self, position: int, left: int):
        self.positions = [position]
        self.left: int | None = left  # the one word that stands before all of them, if it is one


def _merge(one: Interval, two: Interval, lcp: int, before: list[int], min_words: int, repeats: int, found: list[Run]) -> Interval:
    """Both intervals as one, with the maximal pairs between them that are runs."""
    large, small = (one, two) if len(one.positions) >= len(two.positions) else (two, one)
    places = large.positions
    if large.left is None or large.left != small.left:
        for x in small.positions:
            at = bisect_left(places, x)
            for i, j in ((places[at - 1], x) if at else (x, x), (x, places[at]) if at < len(places) else (x, x)):
                period = j - i
                if 0 < period * (repeats - 1) <= lcp and lcp + period >= min_words and before[i] != before[j]:
                    found.append(Run(i, lcp + period, period))
        large.left = None
    if 8 * len(small.positions) < len(places):
        for x in small.positions:
            insort(places, x)
    else:
        places += small.positions
        places.sort()
    return large


def _prefix_ranks(words: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, until those ``at`` differ."""
    ranks = [np.unique(words, return_inverse=True)[1] + 1]
    while len(np.unique(ranks[-1][at])) < len(at):
        step, last = 1 << len(ranks) - 1, ranks[-1]
        further = np.zeros_like(last)
        further[:-step] = last[step:]
        ranks.append(np.unique(last * (len(words) + 1) + further, return_inverse=True)[1] + 1)
    return ranks


def _common_prefixes(ranks: list[np.ndarray], one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``one`` and ``two`` have in common."""
    lcp, size = np.zeros(len(one), np.int64), len(ranks[0])
    for k in range(len(ranks) - 1, -1, -1):
        a, b = one + lcp, two + lcp
        inside = np.maximum(a, b) < size
        lcp += np.where(inside & (ranks[k][np.where(inside, a, 0)] == ranks[k][np.where(inside, b, 0)]), 1 << k, 0)
    return lcp


def _repeated_places(words: np.ndarray, before: np.ndarray, width: int) -> np.ndarray:
    """Places whose next ``width`` words occur elsewhere with another word before them.

    Only those can be in a maximal pair.  Equal windows always have equal
    hashes; a chance match only adds places, which the ranks tell apart later.
    """
    hashes = mixed(words.astype(np.uint64) + np.uint64(1))
    step = 1
    while 2 * step <= width:
        hashes = mixed(hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:])
        step *= 2
    if not len(hashes):
        return np.zeros(0, np.int64)
    order = np.argsort(hashes)
    ordered, left = hashes[order], before[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    mixed_left = np.minimum.reduceat(left, first) != np.maximum.reduceat(left, first)
    return np.sort(order[np.repeat(mixed_left, np.diff(np.append(first, len(order))))])


def word_runs(words: np.ndarray, starts: np.ndarray, min_words: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> list[Run]:
    """All runs of at least ``min_words`` words and ``repeats`` periods, by place and period.

    ``words`` holds the numbers of the words of one or more texts, which begin at
    ``starts`` and have no number in common.  ``repeats`` is 2 or more.
    """
    if not len(words):
        return []
    before = np.concatenate([[-1], words[:-1]])
    before[starts[starts < len(words)]] = -1
    shared = -(-min_words * (repeats - 1) // repeats)  # words that the pair of a run has in common, at least
    places = _repeated_places(words, before, max(shared, 1))
    if not len(places):
        return []
    text = np.searchsorted(starts, np.arange(len(words)), "right")
    chosen = np.flatnonzero(np.isin(text, text[places]))  # texts without such places need no ranks
    at = np.searchsorted(chosen, places)
    ranks = _prefix_ranks(words[chosen], at)
    at = at[np.argsort(ranks[-1][at])]
    lcps = _common_prefixes(ranks, at[:-1], at[1:]).tolist()
    left = before[chosen].tolist()
    found: list[Run] = []
    open_: list[tuple[int, Interval]] = []
    for place, lcp in zip(at.tolist(), [*lcps, 0]):
        last = Interval(place, left[place])
        lcp = lcp if lcp >= shared else 0
        while open_ and open_[-1][0] >= max(lcp, 1):
            depth, interval = open_.pop()
            last = _merge(interval, last, depth, left, min_words, repeats, found)
        if lcp:
            open_.append((lcp, last))
    least: dict[tuple[int, int], int] = {}  # a stretch also has the multiples of its period
    for start, length, period in found:
        least[start, length] = min(period, least.get((start, length), period))
    return sorted(Run(int(chosen[start]), length, period) for (start, length), period in least.items())


def _collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by spaces, with only the first period of each run."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = list(itertools.compress(words, keep.tolist()))
    return b" ".join(words)


def runs_of_texts(texts: list[str | None], min_words: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> Iterator[tuple[list[Run], bytes]]:
    """Each text's runs and its collapsed form."""
    split = [(text or "").encode().split() for text in texts]
    starts = np.cumsum([0, *map(len, split)])
    numbers = [np.fromiter(map({}.setdefault, words, itertools.count(at)), np.int64, len(words)) for words, at in zip(split, starts.tolist())]
    runs = word_runs(np.concatenate(numbers), starts[:-1], min_words, repeats)
    owner = np.searchsorted(starts, [r.start for r in runs], "right") - 1
    own: dict[int, list[Run]] = {}
    for i, (start, length, period) in zip(owner.tolist(), runs):
        own.setdefault(i, []).append(Run(start - int(starts[i]), length, period))
    for i, words in enumerate(split):
        yield own.get(i, []), _collapsed(words, own.get(i, []))


def _slices(texts: list[str | None]) -> Iterator[list[str | None]]:
    part: list[str | None] = []
    size = 0
    for text in texts:
        if part and size + len(text or "") > SLICE_BYTES:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text or "")
    if part:
        yield part


def periodic_runs(text: str | Column, min_words: int = MIN_WORDS, repeats: int = MIN_REPEATS) -> Column:
    """The runs of a text and the text without their repetitions.

    Words are separated by ASCII white space.  ``runs`` lists every stretch of at
    least ``min_words`` words and ``repeats`` (2 or more) times its smallest
    period, by start (a word number from 0), then by length.  ``collapsed`` joins by single
    spaces all words that no run contains after its first period.  Null, empty
    and blank texts have no runs and collapse to an empty text.  Memory grows with the
    longest single text, not with the number of texts.
    """
    if repeats < 2 or min_words < 2:
        raise ValueError("repeats and min_words must be at least 2")

    @F.arrow_udf(OUT)
    def found(column: pa.Array) -> pa.Array:
        runs, sizes, collapsed = [], [0], []
        for part in _slices(column.to_pylist()):
            for own, kept in runs_of_texts(part, min_words, repeats):
                runs += own
                sizes.append(len(own))
                collapsed.append(kept)
        fields = [pa.array([r[i] for r in runs], pa.int64()) for i in range(3)]
        listed = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.StructArray.from_arrays(fields, Run._fields))
        return pa.StructArray.from_arrays([listed, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return found(text)
