"""Passages that repeat across documents, by ranks at growing lengths.

A byte is repeated if some string of ``LENGTH`` bytes that covers it also starts
earlier in the corpus.  Prefix doubling ranks text positions by their first 25,
50 and 100 bytes and drops a position as soon as its rank is unique.  A row for
every byte of the corpus would cost many times the input, so the first ranking
looks at sampled positions: of all starts inside a 100-byte string, the one with
the smallest 25-byte hash.  The choice depends on the string alone, so equal
strings choose the same start wherever they stand, and no repeat is missed.

1. Chosen positions are ranked by their first 25 bytes; unique ones drop out.
   The rest are ranked by the whole stretch of strings that chose them.  All but
   the first of a rank are repeated; a stretch that shares its 25 bytes with
   other stretches stays open.
2. The strings of open stretches choose again among ranks of 50 bytes.
3. Every string that is still open is ranked by its two halves of 50 bytes; all
   but the first of a rank are repeated.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxatlas.llm.buffers import BLOCK, Rolling, blocks
from rxatlas.llm.common import stored

LENGTH = 100
SHORTEST = LENGTH // 4
NO_ID = -(2**63)
SAMPLED, OPEN, REPEATED = 0, 1, 2
DOC = ["doc_id", "copy"]


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    span, out = 1, values
    while 2 * span <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def _first_of(keys: np.ndarray, *order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows come first for their key by ``order``, and which keys have more than one row."""
    at = np.lexsort((*reversed(order), keys))
    new = np.ones(len(keys), bool)
    new[1:] = keys[at][1:] != keys[at][:-1]
    alone = new & np.append(new[1:], True)
    first, several = np.empty(len(keys), bool), np.empty(len(keys), bool)
    first[at], several[at] = new, ~alone
    return first, several


def stretches(data: np.ndarray, starts: np.ndarray, length: int, wanted: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """Sampled positions of a block as (rank of ``length`` bytes, stretch rank, first string, number of strings).

    Only strings that start where ``wanted`` is true count (everywhere, if it is None).
    """
    empty = np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return empty
    rolling = Rolling(data)
    low = np.uint64(2 * BLOCK - 1)
    ranks = rolling.every(length)
    chosen = _smallest((ranks & ~low) | np.arange(len(ranks), dtype=np.uint64), LENGTH - length + 1) & low
    # Strings that cross into the next text do not count.
    inside = np.zeros(len(data) + 1, np.int8)
    whole = np.diff(starts) >= LENGTH
    np.add.at(inside, starts[:-1][whole], 1)
    np.add.at(inside, starts[1:][whole] - LENGTH + 1, -1)
    inside = np.cumsum(inside[: len(chosen)], dtype=np.int8).astype(bool)
    if wanted is not None:
        inside &= wanted[: len(chosen)]
    change = np.ones(len(chosen) + 1, bool)
    change[1:-1] = (chosen[1:] != chosen[:-1]) | (inside[1:] != inside[:-1])
    # Texts that touch without a gap between their strings cannot occur: each text ends with LENGTH - 1 starts outside.
    edges = np.flatnonzero(change)
    first, stop = edges[:-1], edges[1:]
    keep = inside[first]
    first, stop = first[keep], stop[keep]
    position = chosen[first].astype(np.int64)
    stretch = rolling.at(first, stop - 1 + LENGTH) + (position - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ranks[position], stretch, first, stop - first


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _encoded(batch: pa.RecordBatch) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    texts = [t.as_py().encode() for t in batch["text"]]
    return texts, np.asarray(batch["doc_id"]), np.asarray(batch["copy"])


RANKED = "kind int, key long, stretch long, doc_id long, copy int, start long, strings int, shared boolean"


def _wanted(open_: pa.Array, index: np.ndarray, begin: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where the strings of open stretches start in a block."""
    count = np.zeros(int(starts[-1]) + 1, np.int32)
    for i, b, s, e in zip(index.tolist(), begin.tolist(), starts[:-1].tolist(), starts[1:].tolist()):
        own = open_[i].values
        first = np.asarray(own.field("start")) - b
        stop = np.minimum(first + np.asarray(own.field("strings")), e - s - LENGTH + 1)
        first = np.maximum(first, 0)
        some = first < stop
        np.add.at(count, first[some] + s, 1)
        np.add.at(count, stop[some] + s, -1)
    return np.cumsum(count) > 0


def _ranked_positions(length: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sampled positions of all texts; what a block settles by itself is settled here.

    A key sends one row for each block to the shuffle at most, so a passage that
    a third of all documents share does not pile up in one task.
    """
    for batch in batches:
        texts, ids, copies = _encoded(batch)
        for data, index, begin, starts in blocks(texts, LENGTH - 1):
            wanted = _wanted(batch["open"], index, begin, starts) if "open" in batch.schema.names else None
            rank, stretch, first, strings = stretches(data, starts, length, wanted)
            segment = np.searchsorted(starts, first, side="right") - 1
            doc, copy = ids[index[segment]], copies[index[segment]]
            start = first - starts[segment] + begin[segment]
            kind = np.full(len(rank), SAMPLED, np.int32)
            leads, _ = _first_of(stretch, doc, copy, start)
            kind[~leads] = REPEATED
            own = np.flatnonzero(leads)
            first_of_rank, shared = _first_of(rank[own], doc[own], copy[own], start[own])
            kind[own[~first_of_rank]] = OPEN
            several = np.zeros(len(rank), bool)
            several[own] = shared
            key = np.where(kind == SAMPLED, _signed(rank), doc * 1_000_003 + start)
            columns = [kind, key, _signed(stretch), doc, copy, start, strings.astype(np.int32), several]
            yield pa.record_batch([pa.array(c) for c in columns], names=[c.split()[0] for c in RANKED.split(", ")])


STRINGS = "repeated boolean, key long, doc_id long, copy int, start long"


def _ranked_strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of the open stretches with its rank, from two ranks of half its length."""
    half = LENGTH // 2
    for batch in batches:
        texts, ids, copies = _encoded(batch)
        for data, index, begin, starts in blocks(texts, LENGTH - 1):
            if len(data) < LENGTH:
                continue
            at = np.flatnonzero(_wanted(batch["open"], index, begin, starts))
            ranks = Rolling(data).every(half)
            key = ranks[at] * np.uint64(0xD6E8FEB86659FD93) + ranks[at + half]
            segment = np.searchsorted(starts, at, side="right") - 1
            doc, copy = ids[index[segment]], copies[index[segment]]
            start = at - starts[segment] + begin[segment]
            leads, _ = _first_of(key, doc, copy, start)
            key = np.where(leads, _signed(key), doc * 1_000_003 + start)
            columns = [~leads, key, doc, copy, start]
            yield pa.record_batch([pa.array(c) for c in columns], names=[c.split()[0] for c in STRINGS.split(", ")])


def _numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``doc_id, copy, text`` without nulls; ``copy`` tells texts with the same id apart.

    The second frame has each document once.
    """
    own = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    if own.groupBy("doc_id").count().where("count > 1").isEmpty():
        own = own.withColumn("copy", F.lit(0))
        return own, own
    own = own.withColumn("copy", F.dense_rank().over(Window.partitionBy("doc_id").orderBy("text")))
    return own, own.dropDuplicates(DOC)


def _settled(texts: DataFrame, length: int) -> DataFrame:
    """Stretches of ``texts`` that repeat an earlier one or stay open after ranks of ``length`` bytes."""
    ranked = texts.mapInArrow(functools.partial(_ranked_positions, length), RANKED)
    group = Window.partitionBy("kind", "key")
    order = group.orderBy("stretch", *DOC, "start")
    several = F.max("shared").over(group) | (F.min("stretch").over(group) != F.max("stretch").over(group))
    again = F.coalesce(F.lag("stretch").over(order) == F.col("stretch"), F.lit(False))
    kind = F.when(F.col("kind") != SAMPLED, F.col("kind")).when(F.col("again"), REPEATED).when(F.col("several"), OPEN)
    rows = ranked.withColumn("again", again).withColumn("several", several).withColumn("kind", kind)
    return stored(rows.where("kind is not null").select("kind", *DOC, "start", "strings"), "repeated-stretches")


def _with_open(texts: DataFrame, settled: DataFrame) -> DataFrame:
    """Texts that have open stretches, with these."""
    stretch = F.collect_list(F.struct("start", "strings")).alias("open")
    return texts.join(settled.where(F.col("kind") == OPEN).groupBy(*DOC).agg(stretch), DOC)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """All texts with the byte ranges that repeat earlier text.

    ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty.  Earlier
    means a smaller doc_id, or an earlier start in the same document.  Texts that
    share an id are ordered by their text, equal ones count as one document.
    Returns ``doc_id, text, spans``: (start, stop) arrays in bytes, which may
    overlap, null where nothing repeats.
    """
    own, once = _numbered(docs)
    once = once.select("doc_id", "copy", "text")
    first = _settled(once, SHORTEST)
    second = _settled(_with_open(once, first), 2 * SHORTEST)
    strings = _with_open(once, second).mapInArrow(_ranked_strings, STRINGS)
    earlier = F.row_number().over(Window.partitionBy("repeated", "key").orderBy(*DOC, "start")) > 1
    single = strings.withColumn("earlier", earlier).where("repeated or earlier").select(*DOC, "start", F.lit(1).alias("strings"))
    spans = (
        first.union(second)
        .where(F.col("kind") == REPEATED)
        .select(*DOC, "start", "strings")
        .union(single)
        .groupBy(*DOC)
        .agg(F.collect_list(F.struct("start", (F.col("start") + F.col("strings") + LENGTH - 1).alias("stop"))).alias("spans"))
    )
    found = own.join(spans, DOC, "left")
    return found.select(F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "text", "spans")


def kept_bytes(text: bytes, start: np.ndarray, stop: np.ndarray) -> tuple[bytes, int]:
    """What is left of a text without its spans, and the number of separate gaps."""
    mark = np.zeros(len(text) + 1, np.int64)
    np.add.at(mark, start, 1)
    np.add.at(mark, stop, -1)
    gone = np.cumsum(mark[:-1]) > 0
    gaps = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), gaps


def removal(text: Column, spans: Column) -> Column:
    """Sizes and digest of each text without its repeated bytes."""

    @F.arrow_udf("struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string>")
    def removed(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for t, s in zip(texts, found):
            raw, gaps = t.as_py().encode(), 0
            kept = raw
            if s.is_valid:
                kept, gaps = kept_bytes(raw, np.asarray(s.values.field("start")), np.asarray(s.values.field("stop")))
            rows.append((len(raw), len(raw) - len(kept), gaps, hashlib.sha256(kept).hexdigest()))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
        return pa.StructArray.from_arrays(columns, names=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return removed(text, spans)
