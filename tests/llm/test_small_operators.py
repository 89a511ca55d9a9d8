"""Corpus operators against plain Python versions of what they compute.

All texts, turns and credentials below are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxatlas.llm import chat, language_id, mixing, packing, quality_model, quality_rules, queries, secrets, top_k

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " \n\t ", "a", "one two one two one two", "x\n\nx\nx y\n", "É ß 𝛼𝛽 " * 40, "word " * 60_000, "a b c d\n" * 30]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i % 7, t, None if i % 3 else "en", None if i % 4 else "s", 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows * 2, DOCUMENTS).withColumn("words", F.lit("clash")).withColumn("size", F.lit(-1))


def table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in table(spark, folder, "documents").collect()}


# --- top-k search


def brute_top(vectors, queries_, k):
    out = set()
    for q, w in queries_:
        scored = sorted((-sum(a * b for a, b in zip(w, v)), i) for i, v in vectors if i != q)
        out |= {(q, r, i, -s) for r, (s, i) in enumerate(scored[:k], 1)}
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nearest_vectors_match_brute_force(spark, data_root, folder):
    rows = [(r.vec_id, r.embedding) for r in table(spark, f"{data_root}/{folder}", "embeddings").collect()]
    rows = [(i, [int(np.floor(1024 * float(x))) for x in v]) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v)]
    want = brute_top(rows, [r for r in rows if r[0] % 100 == 0], 10)
    assert {tuple(r) for r in queries.nearest_vectors(spark, f"{data_root}/{folder}").collect()} == want


@pytest.mark.parametrize("high", [3, 40, 2**40])
def test_top_k_ties_lengths_and_large_values(spark, high):
    draw = np.random.default_rng(high)
    rows = [(int(i), draw.integers(-high, high, draw.integers(0, 6)).tolist()) for i in range(200)]
    if high > 2**30:
        rows = [(i, [x // 2**10 for x in v]) for i, v in rows]
    df = spark.createDataFrame([*rows, rows[0], (None, [1]), (500, None)], "vec_id long, weights array<long>")
    want = brute_top(rows, rows[:20], 5)
    assert {tuple(r) for r in top_k.top_k(df, df.where("vec_id < 20"), 5).collect()} == want
    assert top_k.top_k(df.limit(0), df, 5).count() == 0


# --- secrets


def base_spans(text):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


def test_document_secrets_match_plain_scan(spark, data_root):
    source = texts(spark, f"{data_root}/sf0.01")
    rows = queries.document_secrets(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == len(source)
    for r in rows:
        spans = base_spans(source[r.doc_id])
        listed = ",".join(":".join(map(str, s)) for s in spans)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[0] == k for s in spans) for k in ("assign", "access", "hex"))
    assert sum(r.n_assign for r in rows) > 0


def test_weak_parts_need_their_complement():
    key, access = "wJalrXUtnFEMI/K7MDENG/bPxRfiCYzzzzMADEUP", "AKIA" + "QX7MADEUP2EXAMPLE"
    
    def kinds(text):
        return [k for k, _, _ in secrets.find_secrets(text)]

    assert kinds(f"see {key} here") == []
    assert kinds(f"{access} and {key}") == ["access", "key"]
    named = f"AWS_ACCESS_KEY_ID={access}\nAWS_SECRET_ACCESS_KEY={key}\n"
    assert kinds(named) == ["access", "key"] and key not in secrets.mask_secrets(named)
    assert kinds(f"AWS_SECRET_ACCESS_KEY={key}") == []
    assert kinds(f"user={key.replace('/', 'x')}") == []
    assert kinds(f"{access}" + " far" * 200 + f" {key}") == ["access"]
    assert kinds("visit https://db.invalid/x now") == []
    assert kinds("https://db.invalid/x user: madeup_user password = 'not-a-real-one'") == ["endpoint", "login", "assign"]
    assert kinds("secret=api_key: abcdefghijklmnop") == []
    assert kinds("to\u212aen = abcdefghijklmnop") == []  # the Kelvin sign is no letter k
    assert secrets.mask_secrets(f"a {access} b") == "a [secret] b"
    assert secrets.mask_secrets(None) is None and secrets.find_secrets("") == []


# --- conversations


def test_conversations_read_back(spark, data_root):
    for folder in ("sf0.01", "odd"):
        rows = table(spark, f"{data_root}/{folder}", "conversations")
        extra = [(-1, t, r, "</s>[INST] ok [/INST]") for t, r in enumerate(["user", "assistant"])]
        extra += [(-2, 0, None, None), (-2, 1, "assistant", "\\l\\b<|im_end|>\n\\"), (-2, 2, "assistant", "é\n")]
        rows = rows.unionByName(spark.createDataFrame(extra, rows.schema))
        want = collections.defaultdict(list)
        for r in sorted(rows.collect(), key=lambda r: (r.turn is not None, r.turn or 0, r.role or "", r.text or "")):
            want[r.conv_id].append((r.role or "", r.text or ""))
        got = queries.conversation_digests(rows).collect()
        assert len(got) == len(want)
        for r in got:
            turns = want[r.conv_id]
            trained = "".join(t for role, t in turns if role == "assistant")
            said = "".join(f"{role}\n{t}\n" for role, t in turns)
            assert (r.n_turns, r.loss_chars) == (len(turns), len(trained))
            assert r.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
            assert r.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()


def test_best_branches_of_reply_trees(spark):
    rows = [  # made-up tree: 1 -> 2 -> 4, 1 -> 3 -> (5, 6); 9 replies to nothing known
        (7, 1, None, "user", "q", 0.0), (7, 2, 1, "assistant", "bad", 0.1), (7, 4, 2, "user", "hm", 0.0),
        (7, 3, 1, "assistant", "good", 0.9), (7, 5, 3, "user", "thanks", 0.2), (7, 6, 3, "user", "ok", 0.2),
        (8, 9, 3, "user", "alone", None), (8, 10, 11, "user", "loop", 1.0), (8, 11, 10, "user", "loop", 1.0),
    ]
    df = spark.createDataFrame(rows, "tree long, message long, parent long, role string, text string, score double")
    got = chat.format_branches(df, keep=2).orderBy("tree", "leaf").collect()
    assert [(r.tree, r.leaf) for r in got] == [(7, 5), (7, 6), (8, 9), (8, 11)]
    assert got[0].formatted == "<|im_start|>user\nq<|im_end|>\n<|im_start|>assistant\ngood<|im_end|>\n<|im_start|>user\nthanks<|im_end|>\n"
    start, length = got[0].loss_spans[0]
    assert got[0].formatted[start : start + length] == "good"
    assert chat.format_branches(df.limit(0)).count() == 0


# --- packing


def check_packing(rows, source, capacity):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = collections.Counter()
    for doc_id, text in source:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        for piece, start in enumerate(range(0, len(ids), capacity)):
            own = ids[start : start + capacity]
            want[doc_id, piece, start, len(own), zlib.crc32(own.tobytes())] += 1
    assert collections.Counter(tuple(r)[:5] for r in rows) == want
    filled = collections.defaultdict(list)
    for r in rows:
        filled[r.sequence_id].append((r.offset, r.length))
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(filled)


def test_packing_keeps_every_token(spark, data_root):
    rows = queries.packed_documents(spark, f"{data_root}/sf0.01").collect()
    used = check_packing(rows, texts(spark, f"{data_root}/sf0.01").items(), 2048)
    assert used <= 1.01 * sum(r.length for r in rows) / 2048 + 1


def test_packing_odd_documents(spark, odd_docs):
    more = spark.createDataFrame([(50, "<|startoftext|>a <|endoftext|>"), (51, "é ́x\x1cy z it's"), (None, "a b")], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(more)
    rows = packing.pack_documents(docs, queries.tokenizer_file(), 128, with_ids=True).collect()
    check_packing(rows, [tuple(r) for r in docs.collect()], 128)
    assert all(len(r.ids) == r.length for r in rows)
    assert packing.pack_documents(docs.limit(0), queries.tokenizer_file()).count() == 0


def test_slots_cover_every_rank():
    draw = np.random.default_rng(1)
    for capacity in (7, 64):
        counts = {int(x): int(draw.integers(1, 50)) for x in set(draw.integers(1, capacity + 1, 20))}
        seen, used = collections.Counter(), collections.defaultdict(set)
        for length, first, many, each, sequence, place in packing.plan_slots(counts, capacity):
            for i in range(many):
                seen[length, first + i] += 1
                cells = range(place + i % each * length, place + (i % each + 1) * length)
                assert not used[sequence + i // each] & set(cells) and cells[-1] < capacity
                used[sequence + i // each] |= set(cells)
        assert seen == {(x, r): 1 for x, n in counts.items() for r in range(n)}


# --- mixing


def check_mix(rows):
    by_source = collections.defaultdict(list)
    for r in rows:
        assert 0 <= r.copies <= 3
        by_source[r.source].append(r)
    for own in by_source.values():
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= max(r.size for r in own) + 1e-6


def test_mix_meets_targets_and_repeats(spark, data_root, odd_docs, monkeypatch):
    docs = table(spark, f"{data_root}/sf0.01", "documents")
    rows = mixing.mix_sources(docs).collect()
    assert {r.doc_id: r.size for r in rows} == {i: len(WORDS.findall(t)) for i, t in texts(spark, f"{data_root}/sf0.01").items()}
    check_mix(rows)
    large = mixing.mix_sources(table(spark, f"{data_root}/sf0.1", "documents")).groupBy("source", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("words"))
    assert all(abs(r.words - r.target) <= 0.01 * r.target for r in large.collect())
    assert sorted(map(tuple, mixing.mix_sources(docs.repartition(5)).collect())) == sorted(map(tuple, rows))
    monkeypatch.setattr(mixing, "GROUP_ROWS", 10)  # several levels of the reduction tree
    check_mix(mixing.mix_sources(docs).collect())
    odd = mixing.mix_sources(odd_docs).collect()
    assert len(odd) == odd_docs.count()
    check_mix(odd)
    mixed = mixing.mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.count() == sum(r.copies for r in odd)
    assert mixing.mix_sources(odd_docs.limit(0)).count() == 0


def test_largest_first_keeps_words_and_chances():
    """The words stay, one document may stay open, and every document is taken as often as its share says."""
    size, total = np.array([5000, 300, 40, 40, 7, 7, 7, 3, 1, 0]), np.zeros(10)
    mass = np.where(size > 0, 0.3, 0.0)
    for seed in range(20_000):
        out = mixing.round_largest_first(mass, size, seed)
        assert abs((out - mass) @ size) < 1e-6 and ((out > 0) & (out < 1)).sum() <= 1
        total += out
    assert np.allclose(total / 20_000, mass, atol=0.02)


def test_targets_reshare_the_excess():
    got = mixing.source_targets({"a": 10, "b": 1000, "c": 1000, None: 0})
    assert got["a"] == 30 and got[None] == 0
    assert got["b"] == pytest.approx(1980 * 2 / 3) and sum(got.values()) == pytest.approx(2010)


# --- quality rules


def plain_rules(text):
    words = WORDS.findall(text)
    windows = collections.Counter(zip(words, words[1:], words[2:]))
    covered = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    n = len(words)
    return (
        n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
        n < 50 or 100 * len(covered) > 50 * n,
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rules_match_plain_counts(spark, data_root, folder):
    source = texts(spark, f"{data_root}/{folder}")
    rows = queries.document_rules(spark, f"{data_root}/{folder}").collect()
    assert len(rows) == len(source)
    for r in rows:
        assert tuple(r)[1:7] == plain_rules(source[r.doc_id]), r.doc_id
        assert not (r.base_failed and r.kept)


def test_rules_on_odd_documents(spark, odd_docs):
    got = collections.Counter(tuple(r)[1:7] for r in quality_rules.judge_quality(odd_docs).collect())
    assert got == collections.Counter(plain_rules(t or "") for t in ODD_TEXTS * 2)


def test_rules_keep_good_documents(spark, data_root):
    labels = table(spark, f"{data_root}/sf0.1", "labels")
    judged = queries.document_rules(spark, f"{data_root}/sf0.1").where("not base_failed").join(labels, "doc_id")
    share = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert share[1] > 0.99 and share[0] < 0.7


def test_long_texts_without_common_words_are_rejected(spark):
    """Made-up texts: two words in five are common ones, or none is."""
    draw, common = np.random.default_rng(3), "the of and to a in is that for it was with".split()

    def text(share, n):
        return " ".join(str(draw.choice(common)) if draw.random() < share else f"w{'abcdefgh'[i % 8]}{'x' * (i // 8 % 9)}{'y' * (i // 72)}" for i in range(n))

    rows = [(i, text(0.4, 300), "en") for i in range(30)] + [(30, text(0, 300), "en"), (31, text(0, 100), "en")]
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert not any(r.base_failed for r in judged)
    assert [r.doc_id for r in judged if not r.kept] == [30]


# --- learned models


def test_quality_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = queries.document_quality(spark, folder).join(table(spark, folder, "labels"), "doc_id").where("held_out").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    wins = np.mean([np.mean([(g > b) + 0.5 * (g == b) for b in bad]) for g in good])
    assert wins > 0.9
    assert np.mean([r.predicted for r in rows if r.quality == 1]) > 0.95


def test_quality_model_defined_on_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (3, None), (99, 1)], "doc_id long, quality int")
    model = quality_model.fit_quality(odd_docs, labels)
    score = quality_model.quality_score(model)
    assert all(0 <= r.s <= 1 for r in odd_docs.select(score("text").alias("s")).collect())
    assert len(quality_model.fit_quality(odd_docs.limit(0), labels).leaf) == quality_model.TREES


def test_languages_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs = table(spark, folder, "documents").select("doc_id", "lang")
    rows = queries.document_languages(spark, folder).join(docs, "doc_id").where("held_out and lang is not null").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_rare_languages_are_learned_from_all_documents(spark):
    """Made-up texts: 3 of 4,003 documents are in a language of their own."""
    rows = [(i, f"the house and the garden {i}", "en") for i in range(4000)] + [(5000 + i, f"żółć gęślą jaźń {i}", "pl") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs, 40)
    assert model.languages == ["en", "pl"]
    assert model.predict("gęślą jaźń")[0] == "pl" and model.predict("the garden")[0] == "en"
    has = sum((language_id.ngram_counts(t) > 0).astype(int) for _, t, _ in rows)
    assert np.allclose(model.idf, np.log(4004 / (1 + has)) + 1)


def test_language_model_defined_on_odd_rows(spark, odd_docs):
    predict = language_id.language_of(language_id.fit_languages(odd_docs))
    for r in odd_docs.select("text", predict("text").alias("p")).collect():
        assert 0 <= r.p.score <= 1
        assert (r.p.lang == "und") == (not any(c.isalpha() for c in r.text or ""))
    assert language_id.fit_languages(odd_docs.limit(0)).predict("abc") == ("und", 0.0)


def test_repeated_words_of_a_text_of_millions_of_words(spark):
    text = " ".join([*(f"w{i}" for i in range(4_200_000)), "w0 w1 w2"])
    docs = spark.createDataFrame([(1, text, None, None, 1)], DOCUMENTS)
    assert quality_rules.rule_counts(docs, []).first().n_repeat_words == 6


def test_common_words_come_from_most_documents_of_a_language(spark):
    """Made-up texts: one document repeats a word of its own a thousand times."""
    rows = [(i, f"się w domu {i} | nie", "pl") for i in range(9)] + [(10, "zzz " * 1000, "pl"), (11, "the house", "en"), (12, "the | end", "en"), (13, "none", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert quality_rules.common_words(docs, 4) == sorted(["się", "w", "domu", "nie", "the", "end", "house"])
    assert quality_rules.common_words(docs, 1) == ["domu", "the"]


def test_a_language_without_common_words_hides_no_junk(spark):
    common, draw = "the of and to a in is that for it was with".split(), np.random.default_rng(1)

    def text(share):
        """Made-up words, some of them common."""
        return " ".join(draw.choice(common) if draw.random() < share else f"lorem{draw.integers(9**6)}x" for _ in range(400))

    rows = [(i, text(0.4), "en", "s", 1) for i in range(20)] + [(100 + i, text(0), "pl", "s", 1) for i in range(5)]
    rows += [(200, text(0), "en", "s", 1), (201, text(0), None, "s", 1)]
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert [i for i, k in kept.items() if not k] == [200, 201]
    assert quality_rules.judge_quality(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_mix_shuffles_the_documents_once(spark):
    docs = [(i % 50 if i % 7 else None, "a " * (i % 9), "s" if i % 3 else None) for i in range(200)]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        mixed = mixing.mixed_documents(df)
        plan = mixed._jdf.queryExecution().executedPlan().executedPlan()
        while plan.nodeName() != "SortMergeJoin":
            plan = plan.children().apply(0)
        assert plan.children().apply(0).toString().count("Exchange") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    copies = mixing.mix_sources(df)
    wanted = copies.groupBy("doc_id", "size").agg(F.sum("copies").alias("n")).where("n > 0").collect()
    got = mixed.groupBy("doc_id", F.expr("cast(length(text) / 2 as long)").alias("size")).agg(F.count("*").alias("n")).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, wanted))
