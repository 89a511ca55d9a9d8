"""Sources mixed to target weights by pivotal dependent rounding.

Each source has a target in words and each of its documents the same
fractional number of copies.  Whole copies are certain.  The fractions are
rounded in pairs: words move at random from one side to the other until one of
them is taken or left whole, so a source's words never drift from its target by
more than one document.  Within groups of bounded size, the largest document is
paired with all smaller ones together, so that a small one stays open in the end,
and a reduction tree pairs those of all groups until one per source remains.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxatlas.llm.common import WORD, stored

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
GROUP_ROWS = 4000


def _words() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> dict:
    """Target words of each source.

    Sources in code point order, null last, take the weights in turn and share
    the total.  A target stops at ``most`` times its source's size; the excess
    goes to the others by weight until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), set()
    while True:
        free = [s for s in order if s not in capped]
        share = (total - most * sum(sizes[s] for s in capped)) / max(sum(weight[s] for s in free), 1e-300)
        over = {s for s in free if share * weight[s] > most * sizes[s]}
        if not over:
            return {s: float(most * sizes[s]) if s in capped else share * weight[s] for s in order}
        capped |= over


def round_pairs(mass: np.ndarray, size: np.ndarray, seed: int) -> np.ndarray:
    """Fractions of documents rounded in pairs; at most one entry stays open.

    Words move between the open document and the next until one holds 0 or 1;
    each fraction keeps its expected value and the words their sum.
    """
    mass, draws = mass.tolist(), np.random.default_rng(seed).random(len(mass)).tolist()
    size, at = size.tolist(), -1
    for i, m in enumerate(mass):
        if not 0.0 < m < 1.0:
            continue
        if at < 0:
            at = i
            continue
        a, b, sa, sb = mass[at], m, size[at], size[i]
        give, take = min(a * sa, (1 - b) * sb), min(b * sb, (1 - a) * sa)
        if draws[i] * (give + take) < take:
            a, b = (0.0, b + a * sa / sb) if a * sa <= (1 - b) * sb else (a - (1 - b) * sb / sa, 1.0)
        else:
            a, b = (a + b * sb / sa, 0.0) if b * sb <= (1 - a) * sa else (1.0, b - (1 - a) * sa / sb)
        mass[at], mass[i] = a, b
        if not 0.0 < a < 1.0:
            at = i if 0.0 < b < 1.0 else -1
    return np.array(mass)


def round_largest_first(mass: np.ndarray, size: np.ndarray, seed: int) -> np.ndarray:
    """Equal fractions of documents, largest document first, rounded; at most one entry stays open.

    Each document is paired with all later ones, which keep a common fraction:
    words move until the document or all of those hold 0 or 1.  Each fraction
    keeps its expected value and the words their sum.
    """
    mass, at = mass.copy(), np.flatnonzero((mass > 0) & (mass < 1))
    draws, sizes = np.random.default_rng(seed).random(len(at)).tolist(), size[at].astype(float)
    behind = (sizes.sum() - np.cumsum(sizes)).tolist()
    share = float(mass[at[0]]) if len(at) else 0.0
    for k, (i, own, rest) in enumerate(zip(at.tolist(), sizes.tolist(), behind)):
        if k == len(at) - 1:
            mass[i] = share
            break
        give, take = min(share * own, (1 - share) * rest), min(share * rest, (1 - share) * own)
        if draws[k] * (give + take) < take:
            mass[i], share = (0.0, share + give / rest) if share * own < (1 - share) * rest else (share - give / own, 1.0)
        else:
            mass[i], share = (1.0, share - take / rest) if (1 - share) * own < share * rest else (share + take / own, 0.0)
        if not 0.0 < share < 1.0:
            mass[at[k + 1 :]] = round(share)
            break
    return mass


def _round_groups(rows: DataFrame, groups: int, first: bool) -> DataFrame:
    """One level of the reduction tree: fractions rounded within hashed groups of a source.

    On the ``first`` level, the documents of a source still have equal fractions.
    """

    def rounded(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("draw", "ascending"), ("doc_id", "ascending")])
        seed = int(group["draw"][0].as_py()) & 0x7FFFFFFF
        mass = (round_largest_first if first else round_pairs)(group["mass"].to_numpy(), group["size"].to_numpy(), seed)
        return group.set_column(group.column_names.index("mass"), "mass", pa.array(mass))

    part = F.pmod(F.col("draw"), F.lit(groups)) if groups > 1 else F.lit(0).cast("long")
    keyed = rows.withColumn("part", part)
    return keyed.groupBy("source", "part").applyInArrow(rounded, keyed.schema).drop("part")


def mix_sources(docs: DataFrame) -> DataFrame:
    """How many copies of each document the mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; a document's size is its
    number of words, a null text has none.  Returns ``doc_id, source, size,
    source_size, target, copies``, a row for each row of ``docs``.  Documents without words get no copies.  The draws follow
    from the ids, so reruns agree.  The driver holds one number per source.
    """
    sized = stored(docs.select("doc_id", "source", _words().alias("size")), "mix-sizes")
    totals = {r["source"]: (r["words"], r["rows"]) for r in sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("rows")).collect()}
    targets = source_targets({s: w for s, (w, _) in totals.items()})
    table = [(s, w, targets[s]) for s, (w, _) in totals.items()]
    known = docs.sparkSession.createDataFrame(table, "s string, source_size long, target double")
    share = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        sized.join(known, F.expr("source <=> s"))
        .drop("s")
        .withColumn("whole", F.floor(share))
        .withColumn("mass", share - F.floor(share))
        .withColumn("draw", F.xxhash64(F.lit("mix"), "doc_id"))
    )
    most = max((n for _, n in totals.values()), default=0)
    groups = -(-most // GROUP_ROWS)
    done: list[DataFrame] = []
    while groups > 1:
        rows = stored(_round_groups(rows, groups, first=not done), "mix-level")
        still = (F.col("mass") > 0) & (F.col("mass") < 1)
        done.append(rows.where(~still))
        rows, groups = rows.where(still), -(-groups // GROUP_ROWS)
    last = _round_groups(rows, 1, first=not done)
    # The one document of a source that is still open is taken or left by its own draw.
    chance = F.pmod(F.xxhash64(F.lit("last"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    done.append(last.withColumn("mass", F.when(F.col("mass") > chance, 1.0).otherwise(0.0)))
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    copies = (F.col("whole") + F.col("mass")).cast("long").alias("copies")
    return out.select("doc_id", "source", "size", "source_size", "target", copies)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mix takes it, columns unchanged.

    Rows that share a doc_id are told apart by their size.
    """
    key = [F.coalesce("doc_id", F.lit(0)).alias("_id"), F.col("doc_id").isNull().alias("_none")]
    taken = mix_sources(docs).groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("size", "copies"))).alias("_taken"))
    nth = F.row_number().over(Window.partitionBy("_id", "_none").orderBy("_size"))
    rows = docs.select(F.struct("*").alias("_row"), *key, _words().alias("_size")).withColumn("_nth", nth)
    # One row of copies for each id: the join finds the documents dealt as the numbering left them.
    rows = rows.join(taken, ["_id", "_none"]).withColumn("copies", F.element_at("_taken", F.col("_nth"))["copies"])
    return rows.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")
