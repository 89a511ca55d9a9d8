"""Near-duplicate groups against all pairs compared one by one.  All texts are made up."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from rxatlas.llm import near_duplicates, queries
from rxatlas.llm.components import connected_components

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return frozenset(tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))) if words else frozenset()


def plain_groups(docs, width=4, percent=85):
    sets = [(i, plain_set(t, width)) for i, t in docs]
    classes = defaultdict(list)
    for i, s in sets:
        classes[s].append(i)
    keys = [s for s in classes if s]
    root = {s: s for s in keys}

    def top(s):
        while root[s] is not s:
            s = root[s]
        return s

    where = defaultdict(list)
    for s in keys:
        for x in s:
            where[x].append(s)
    for s in keys:
        shared = Counter(id(o) for x in s for o in where[x])
        by_id = {id(o): o for x in s for o in where[x]}
        for o, n in shared.items():
            other = by_id[o]
            if 100 * n >= percent * (len(s) + len(other) - n):
                root[top(s)] = top(other)
    least = {}
    for s in keys:
        least[top(s)] = min([*classes[s], least.get(top(s), 2**63)])
    return Counter((i, len(s), least[top(s)] if s else i) for i, s in sets)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_groups_match_all_pairs(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
    got = Counter(tuple(r) for r in queries.near_duplicate_groups(spark, f"{data_root}/{folder}").collect())
    assert got == plain_groups([tuple(r) for r in rows])


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_groups_of_other_widths_and_similarities(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text")
    found = near_duplicates.near_duplicate_components(docs, 5, 80).select("doc_id", "n_shingles", "component_id")
    assert Counter(tuple(r) for r in found.collect()) == plain_groups([tuple(r) for r in docs.collect()], 5, 80)


def test_smallest_sets_that_link(spark):
    """Five shingles of which four are common reach 80%."""
    docs = [(1, "a b c d e f g h"), (2, "a b c d e f g h i"), (3, "q r s t u v w"), (4, "q r s t u v w x")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    found = near_duplicates.near_duplicate_components(df, 5, 80)
    assert {r.doc_id: r.component_id for r in found.collect()} == {1: 1, 2: 1, 3: 3, 4: 4}


@pytest.mark.parametrize("words", [30, 600])
def test_large_group_of_edited_copies(spark, words):
    """Copies of copies, so that links chain; all are frequent shingles, in short and in long texts."""
    draw = np.random.default_rng(words)
    texts = [[f"w{x}" for x in draw.integers(0, 9999, words)]]
    for _ in range(150):
        copy = list(texts[draw.integers(len(texts))])
        for at in draw.integers(0, words, max(1, words // 100)):
            copy[at] = f"w{draw.integers(0, 9999)}"
        texts.append(copy)
    docs = [(i, " ".join(t)) for i, t in enumerate(texts)]
    docs += [(1000, None), (1001, ""), (1002, "A b"), (1003, "a  B"), (1004, "a b c"), (1005, docs[3][1]), (1005, docs[3][1]), (1006, "é É")]
    df = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, node int").repartition(3)
    found = near_duplicates.near_duplicate_components(df).select("doc_id", "n_shingles", "component_id")
    want = plain_groups(docs)
    assert Counter(tuple(r) for r in found.collect()) == want
    kept = near_duplicates.without_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in want})
    assert near_duplicates.without_near_duplicates(df.limit(0)).count() == 0


def test_blocks_find_the_same_groups():
    draw = np.random.default_rng(5)
    base = np.unique(draw.integers(0, 2**60, 40).astype(np.uint64))
    sets = [np.unique(np.concatenate([base[draw.permutation(len(base))[:37]], draw.integers(0, 2**60, 2).astype(np.uint64)])) for _ in range(60)]
    sets += [base[:0], np.array([5], np.uint64)]
    root = list(range(len(sets)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a) and near_duplicates.similar(len(np.intersect1d(a, b)), len(a), len(b)):
                root[top(i)] = top(j)
    want = {frozenset(i for i in range(len(sets)) if top(i) == r) for r in map(top, range(len(sets)))}
    root = list(range(len(sets)))
    links = near_duplicates.spanning_links(sets)
    for i, j in links:
        root[top(i)] = top(j)
    assert {frozenset(i for i in range(len(sets)) if top(i) == r) for r in map(top, range(len(sets)))} == want
    assert len(links) < len(sets)


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200), (200, 250)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 250: 200, 300: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_only_rows_that_may_match_are_marked(spark):
    rows = spark.range(20_000).selectExpr("if(id = 7, null, id) as doc_id", "id * 3 as digest")
    keys = rows.where("digest % 300 = 0 or doc_id is null")
    found = near_duplicates.marked(rows, keys, ["doc_id", "digest"])
    wanted = {r.digest for r in keys.collect()}
    got = [r.digest for r in found.where("marked").collect()]
    assert found.count() == 20_000 and wanted <= set(got) and len(got) < len(wanted) + 10


def test_documents_alone_in_their_group_are_not_shuffled(spark):
    words = [" ".join(f"{a}{i}" for i in range(30)) for a in "abc"]
    docs = [(1, words[0]), (2, words[0] + " x"), (3, words[1]), (3, words[1]), (4, words[2]), (5, None), (6, " ")]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5, 6]
    alone = kept._jdf.queryExecution().optimizedPlan().children().apply(0).toString()
    assert "_row" in alone and not re.search(r"_text#\d+L = _digest", alone)
