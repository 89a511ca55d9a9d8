"""Groups of near-duplicate documents by an exact Jaccard join on word shingles.

Two documents link when their shingle sets have a Jaccard similarity of at
least ``percent``.  With all sets in one order, rare shingles first, two linked
sets of size n share a shingle among their first n - ceil(n percent / 100) + 1,
and two shingles one place further.  So rare shingles are indexed alone.  A document
whose first shingles are all frequent is one of very many copies or composed of
common passages: its frequent ones are indexed by pairs, which fewer unrelated
documents share.  Candidates are then verified on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxatlas.llm.buffers import mixed
from rxatlas.llm.common import stored
from rxatlas.llm.components import connected_components
from rxatlas.llm.shingles import WORDS, shingle_sets

PERCENT = 85
FREQUENT = 4  # a shingle that as many documents of one batch have is frequent
FILTER_BITS = 1 << 25
PAIRED = 400  # larger sets index frequent shingles alone, as their pairs would be too many
BLOCK_DOCS = 4000
SLICE_ROWS = 1000
KEY = ["doc_id", "digest"]
NO_ID = 2**63 - 1


def _place(shingles: np.ndarray) -> np.ndarray:
    return (mixed(shingles) & np.uint64(FILTER_BITS - 1)).astype(np.int64)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts, so that few texts and index keys are in memory at once."""
    return (batch.slice(at, SLICE_ROWS) for at in range(0, len(batch), SLICE_ROWS))


def frequent_shingles(texts: DataFrame, words: int) -> np.ndarray:
    """A filter of ``FILTER_BITS`` bits that has every frequent shingle.

    Its size does not depend on the data.  Rare shingles that it holds by
    accident are treated as frequent everywhere, which changes no result.
    """

    def seen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([s for part in _slices(batch) for s in shingle_sets(part["text"].to_pylist(), words)])
            found.sort()
            again = found[FREQUENT - 1 :]
            again = np.unique(again[again == found[: len(again)]])
            yield pa.record_batch([pa.array(np.unique(_place(again)) + 1)], names=["place"])

    places = texts.select("text").mapInArrow(seen, "place long")
    parts = places.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")
    )
    out = np.zeros(FILTER_BITS, bool)
    for r in parts.collect():
        bits = np.unpackbits(np.frombuffer(r["bits"], np.uint8), bitorder="little")
        out[(r["part"] - 1) * len(bits) : r["part"] * len(bits)] = bits
    return np.packbits(out)


def marked(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """``df`` with a column ``marked``, true wherever ``keys`` has the row's values of ``on``.

    Few other rows are marked.  The keys are hashed to ``FILTER_BITS`` bits, which all
    tasks get, so rows without a match need not be shuffled to find that out.
    """
    place = F.pmod(F.xxhash64(*on), F.lit(FILTER_BITS)).alias("_place")
    bits = keys.select(place).groupBy(F.shiftright("_place", 6).alias("_word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(_place % 64 as int)))").alias("_bits")
    )
    found = df.select("*", place).join(F.broadcast(bits), F.shiftright("_place", 6) == F.col("_word"), "left")
    has = F.coalesce(F.expr("getbit(_bits, cast(_place % 64 as int))") == 1, F.lit(False))
    return found.select(*df.columns, has.alias("marked"))


def index_keys(shingles: np.ndarray, frequent: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Rare shingles, then keys of frequent ones, under which a set is indexed."""
    n = len(shingles)
    if (100 - percent) * n < percent:  # so small sets link only with equal ones
        return shingles[:0], shingles[:0]
    first = n + (-percent * n // 100) + 1
    rare, common = shingles[~frequent][:first], shingles[frequent][: max(first + 1 - int((~frequent).sum()), 0)]
    keys = []
    if n <= PAIRED:
        i, j = np.triu_indices(len(common), 1)
        keys.append(mixed(common[i] * np.uint64(0x9E3779B97F4A7C15) + common[j]))
    if 100 * n >= percent * PAIRED:
        keys.append(common[: max(first - len(rare), 0)])
    return rare, np.concatenate(keys)


INDEXED = "doc_id long, digest long, n_shingles long, node long, rare array<long>, common array<long>"


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts).view(np.int64)))


def indexed_sets(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Size, identity and index keys of every document's shingle set.

    Equal sets have the same ``node``; sets without shingles have node 0.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent_shingles(texts, words))

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(shared.value).astype(bool)
        for batch in (part for whole in batches for part in _slices(whole)):
            rare, common, nodes, sizes = [], [], [], []
            for s in shingle_sets(batch["text"].to_pylist(), words):
                r, c = index_keys(s, known[_place(s)], percent)
                rare.append(r)
                common.append(c)
                sizes.append(len(s))
                nodes.append(mixed(mixed(s).sum(keepdims=True) + np.uint64(len(s)))[0] if len(s) else np.uint64(0))
            columns = [batch["doc_id"], batch["digest"], pa.array(sizes, pa.int64()), pa.array(np.array(nodes, np.uint64).view(np.int64))]
            yield pa.record_batch([*columns, _lists(rare), _lists(common)], names=[c.split()[0] for c in INDEXED.split(", ")])

    return texts.mapInArrow(index, INDEXED)


def _pairs_of(keys: np.ndarray, nodes: np.ndarray, sizes: np.ndarray, places: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of nodes with a common key that can still reach the similarity.

    ``keys`` are sorted.  If the common key is the first shingle that two sets
    share, all others lie behind it in both.
    """
    found, lag = [np.zeros((0, 2), np.int64)], 1
    while lag < len(keys) and (same := np.flatnonzero(keys[lag:] == keys[:-lag])).size:
        a, b = same, same + lag
        n, m = sizes[a], sizes[b]
        most = 1 + np.minimum(n - places[a] - 1, m - places[b] - 1)
        able = similar(most, n, m, percent) & (nodes[a] != nodes[b])
        pair = np.stack([nodes[a][able], nodes[b][able]], 1)
        pair.sort(1)
        found.append(pair)
        lag += 1
    return np.unique(np.concatenate(found), axis=0)


def _candidates(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Candidate pairs from rows sorted by key; the last key of a batch waits for the next."""
    held = None
    for batch in batches:
        rows = np.stack([np.asarray(c) for c in batch.columns])
        rows = rows if held is None else np.concatenate([held, rows], 1)
        if not rows.size:
            continue
        cut = np.searchsorted(rows[0], rows[0, -1])
        held = rows[:, cut:]
        pairs = _pairs_of(*rows[:, :cut], percent)
        yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])
    if held is not None:
        pairs = _pairs_of(*held, percent)
        yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def similar(common: int | np.ndarray, n: int | np.ndarray, m: int | np.ndarray, percent: int = PERCENT) -> bool | np.ndarray:
    """Whether sets of sizes ``n`` and ``m`` with ``common`` shingles in common link."""
    return 100 * common >= percent * (n + m - common)


def spanning_links(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect the same sets as all links among ``sets``, at most one for each set.

    A set that has been reached is compared once with all that have not.
    """
    left = np.array([i for i, s in enumerate(sets) if len(s)], np.int64)
    links: list[tuple[int, int]] = []
    if len(left) < 2:
        return links
    words, flat = np.unique(np.concatenate([sets[i] for i in left]), return_inverse=True)
    sizes = np.array([len(sets[i]) for i in left])
    own = np.split(flat, np.cumsum(sizes)[:-1])
    numbers, reached = dict(zip(left.tolist(), range(len(left)))), []
    mark = np.zeros(len(words), np.int32)
    while len(left) or reached:
        if not reached:
            reached.append(int(left[0]))
            left, sizes, flat = left[1:], sizes[1:], flat[sizes[0] :]
        at = reached.pop()
        if len(left):
            mine = own[numbers[at]]
            mark[mine] = 1
            common = np.add.reduceat(mark[flat], np.cumsum(sizes) - sizes)
            mark[mine] = 0
            hit = similar(common, len(mine), sizes, percent)
            if hit.any():
                links += [(at, int(i)) for i in left[hit]]
                reached += left[hit].tolist()
                flat = flat[np.repeat(~hit, sizes)]
                left, sizes = left[~hit], sizes[~hit]
    return links


def _links_of_common(index: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links among sets that share keys of frequent shingles.

    Sets connected by such keys form clusters, which hold all their links.  A
    cluster is searched in pairs of blocks of bounded size.
    """
    keys = index.where(F.size("common") > 0).select("node", "common").dropDuplicates(["node"])
    keys = keys.select("node", F.explode("common").alias("key"))
    least = keys.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least != most")
    clusters = connected_components(keys.join(least, "key").select("node", "least"))
    sizes = clusters.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own"))))
    members = (
        clusters.join(sizes, "root").withColumn("own", own).withColumn("other", other)
        .select("node", "root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )

    def search(group: pa.Table) -> pa.Table:
        nodes = group["node"].to_pylist()
        links = spanning_links(list(shingle_sets(group["text"].to_pylist(), words)), percent)
        return pa.table([pa.array([nodes[i[k]] for i in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return members.join(texts, "node").select("root", "i", "j", "node", "text").groupBy("root", "i", "j").applyInArrow(search, "a long, b long")


def near_duplicate_components(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The near-duplicate group of every document.

    Documents link whose sets of shingles of ``words`` words have a Jaccard
    similarity of at least ``percent`` (above 50, as smaller sets may share only
    one shingle).
    ``docs`` needs ``doc_id`` and ``text``.  Returns a row for each row of
    ``docs``: ``doc_id, digest`` (a hash of the text), ``n_shingles`` and
    ``component_id``, the smallest doc_id that links lead to.  Documents without
    words link with nothing.  A null id is reported as null and counts as the
    largest.  Equal sets share one entry of the index, however many there are.
    """
    if not (words >= 1 and 50 < percent <= 100):
        raise ValueError("words must be at least 1 and percent above 50 and at most 100")
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.xxhash64(text).alias("digest"), text.alias("text"))
    sets = stored(indexed_sets(texts, words, percent), "shingle-index")
    classes = stored(
        sets.where("n_shingles > 0").groupBy("node").agg(F.min(F.struct(*KEY)).alias("first")).select("node", "first.*"), "shingle-classes"
    )
    index = sets.where("n_shingles > 0").select("node", "n_shingles", "rare", "common")  # equal sets have equal keys
    rare = index.dropDuplicates(["node"]).select("node", F.col("n_shingles").alias("n"), F.posexplode("rare").alias("place", "key"))
    ordered = rare.select("key", "node", "n", F.col("place").cast("long")).repartition("key").sortWithinPartitions("key")
    pairs = stored(ordered.mapInArrow(lambda rows: _candidates(rows, percent), "a long, b long").distinct(), "candidate-pairs")
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).union(index.where(F.size("common") > 0).select("node")).distinct()
    chosen = stored(classes.join(wanted, "node"), "candidate-keys")
    # A key belongs to one node, and the join has already dealt the texts by key.
    few = marked(texts, chosen, KEY).where("marked")
    needed = stored(few.join(chosen, KEY).dropDuplicates(KEY).select("node", "text"), "candidate-texts")

    @F.arrow_udf("boolean")
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        one, two = (shingle_sets(side.to_pylist(), words) for side in (left, right))
        return pa.array([bool(similar(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b), percent)) for a, b in zip(one, two)])

    left, right = (needed.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    links = pairs.join(left, "a").join(right, "b").where(linked("text_a", "text_b")).select("a", "b")
    roots = connected_components(links.union(_links_of_common(index, needed, words, percent)))
    groups = classes.join(roots, "node", "left").select("node", "doc_id", F.coalesce("root", "node").alias("root"))
    least = groups.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = sets.drop("rare", "common").join(groups.join(least, "root").select("node", "component_id"), "node", "left")

    def known(column: str):
        return F.when(F.col(column) != NO_ID, F.col(column)).alias(column)

    found = found.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return found.select(known("doc_id"), "digest", "n_shingles", known("component_id"))


def without_near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    ``words`` and ``percent`` are those of :func:`near_duplicate_components`.
    All columns stay.  Documents without words all stay, except that rows which
    repeat both id and text count as one.
    """
    found = stored(near_duplicate_components(docs, words, percent), "near-duplicates")
    alone = F.when(F.col("n_shingles") == 0, F.struct(*KEY))
    groups = found.groupBy(F.col("component_id").alias("_group"), alone.alias("alone")).agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), *KEY)).alias("f"), F.count("*").alias("n")
    )
    first = stored(groups.select("_group", "n", F.col("f.doc_id").alias("_id"), F.col("f.digest").alias("_digest")), "first-documents")
    # Most documents are alone in their group, so only the others are shuffled.
    grouped = found.join(first.where("n > 1"), F.expr("component_id <=> _group"), "left_semi")
    own = F.when(F.col("doc_id") != NO_ID, F.col("doc_id").cast("long")).alias("_own")
    rows = docs.select(F.struct("*").alias("_row"), own, F.xxhash64(F.coalesce("text", F.lit(""))).alias("_text"))
    rows = marked(rows, grouped.select(F.col("doc_id").alias("_own"), F.col("digest").alias("_text")), ["_own", "_text"])
    kept = rows.where("marked").join(first, F.expr("_own <=> _id and _text = _digest"), "left_semi").dropDuplicates(["_own", "_text"])
    return rows.where("not marked").union(kept).select("_row.*")
