"""The corpus pipeline, stage by stage, on a small corpus."""

from __future__ import annotations

import corpus_pipeline
from rxatlas.llm import near_duplicates, secrets
from rxatlas.llm.common import stored


def test_extended_copies_leave_the_training_data(spark):
    """Made-up texts: the copy has a fifth more words, the third text is its own."""
    first, more, other = ([f"{c}{i}" for i in range(n)] for c, n in (("a", 100), ("b", 20), ("c", 100)))
    rows = [(1, " ".join(first)), (2, " ".join(first + more)), (3, " ".join(other))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()) == [1, 3]


def test_each_stage_decides(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline-test")
        kept[name] = docs
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    good = labels.where("quality = 1").join(kept["quality classifier"], "doc_id").count()
    assert good > 0.95 * labels.where("quality = 1").count()
    groups = near_duplicates.near_duplicate_components(kept["near duplicates"])
    assert groups.select("component_id").distinct().count() == kept["near duplicates"].count()
    texts = [r.text for r in kept["secret scan"].select("text").collect()]
    assert not any(secrets.find_secrets(t) for t in texts) and any(secrets.MASK in t for t in texts if t)
    assert kept["best-fit packing"].where("piece = 0").count() == kept["source mix"].count()


def test_stages_take_odd_rows(spark):
    """Made-up rows: null and empty texts, repeated rows, null keys and columns named like those of the stages."""
    key = "AKIA" + "Q7" * 8  # a made-up access id
    rows = [(1, "a b c d e f " + key, "s", 1), (1, "a b c d e f " + key, "s", 1), (2, None, "s", 2), (3, "", None, None), (None, "g h i", None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long").selectExpr("*", "7 as n_shingles", "'x' as digest", "0L as n_chars")
    for table, kept in ((docs, 4), (docs.limit(0), 0)):
        for name, stage in corpus_pipeline.STAGES[1:]:
            before, table = table, stored(stage(spark, table, ""), "odd-rows")
            if name == "near duplicates":
                assert table.count() == kept
            elif name == "secret scan":
                assert table.count() == before.count() and not any(key in (r.text or "") for r in table.collect())
            elif name == "best-fit packing":
                assert table.where("piece = 0").count() == before.count()
            if name != "best-fit packing":
                assert table.columns == docs.columns
