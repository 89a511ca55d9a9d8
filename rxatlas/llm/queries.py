"""The corpus operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)`` and returns one row per document,
piece, conversation or answer, with digests of what the operator produced.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxatlas.llm import (
    chat,
    conversation_repair,
    hamming_search,
    language_id,
    mixing,
    near_duplicates,
    packing,
    periodic_runs,
    quality_model,
    quality_rules,
    repeats,
    secrets,
    top_k,
)
from rxatlas.llm.common import key_remainder

SCALE = 1024
QUERY_STEP = 100
ANSWERS = 10
NEIGHBOUR_STEP = 20
NEIGHBOURS = 20
CAPACITY = 2048
GOOD = 0.7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _hex(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best vectors by integer inner product for every hundredth vector.

    Components are floor(1024 x); vectors with a null, infinite or undefined
    component take no part.
    """
    weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    rows = _table(spark, data_dir, "embeddings").where(F.forall("embedding", _finite)).select("vec_id", weights.alias("weights"))
    return top_k.top_k(rows, rows.where(F.col("vec_id") % QUERY_STEP == 0), ANSWERS)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def _of_kind(*kinds: str) -> Column:
    return F.filter("found", lambda s: s["kind"].isin(*kinds))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document: counts, a digest of the strong ones and all spans."""
    found = _table(spark, data_dir, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    return found.select(
        "doc_id",
        *[F.size(_of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in secrets.STRONG],
        _hex(_listed(_of_kind(*secrets.STRONG))).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Each conversation formatted for training, with digests read back from the result.

    Turns are replies to the turn before; rows that repeat a turn follow each other.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = conversations.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("message"))
    messages = turns.select(
        F.col("conv_id").alias("tree"), "message", (F.col("message") - 1).alias("parent"), "role", "text", F.lit(1.0).alias("score")
    )
    read = chat.format_branches(messages).select(
        F.col("tree").alias("conv_id"),
        "formatted",
        chat.parsed_turns(F.col("formatted")).alias("turns"),
        chat.trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _hex(said).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        _hex(F.col("trained")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file(), CAPACITY)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out of training."""
    docs = _table(spark, data_dir, "documents")
    held = key_remainder("doc_id", 4) == 2
    score = quality_model.quality_score(quality_model.fit_quality(docs, _table(spark, data_dir, "labels").where(~held)))
    scored = docs.select("doc_id", held.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts, divergence from language profiles and verdict for every document."""
    return quality_rules.judge_quality(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    mix = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out of training."""
    docs = _table(spark, data_dir, "documents")
    held = key_remainder("doc_id", 5) == 0
    predict = language_id.language_of(language_id.fit_languages(docs.where(~held)))
    found = docs.select("doc_id", held.alias("held_out"), predict("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that repeat earlier text of 100 bytes or more."""
    found = repeats.repeated_spans(_table(spark, data_dir, "documents"))
    return found.select("doc_id", repeats.removal(F.col("text"), F.col("spans")).alias("r")).select("doc_id", "r.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group and number of shingles of every document."""
    found = near_duplicates.near_duplicate_components(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id")


def collapsed_documents(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every document: their number, the strongest one and digests.

    The strongest run has the most periods; ties go to the smaller start, then period.
    """
    found = docs.select("doc_id", periodic_runs.periodic_runs("text").alias("found")).select("doc_id", "found.*")
    # Periods are below 2^31, so two different quotients differ in the first 62 binary places.
    strength = F.transform(
        "runs",
        lambda r: F.struct(
            (-F.floor(r["length"].cast("decimal(19,0)") * F.lit(2**62).cast("decimal(19,0)") / r["period"])).alias("weakness"),
            r["start"].alias("start"),
            r["period"].alias("period"),
            r["length"].alias("length"),
        ),
    )
    order = F.array_sort(F.transform("runs", lambda r: F.struct(r["start"], r["period"], r["length"])))
    lines = F.array_join(F.transform(order, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.withColumn("first", F.array_min(strength)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"first.{c}").alias(c) for c in ("start", "length", "period")],
        F.floor(1000 * F.col("first.length") / F.col("first.period")).alias("exponent_milli"),
        _hex(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")).alias("runs_sha256"),
        _hex(F.col("collapsed")).alias("collapsed_sha256"),
    )


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the twenty nearest vectors by inner product for every twentieth vector.

    Vectors that are zero or have a null, infinite or undefined component take no part.
    """
    usable = F.forall("embedding", _finite) & F.exists("embedding", lambda x: x != 0)
    rows = _table(spark, data_dir, "embeddings").where(usable).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    return hamming_search.nearest(rows, rows.where(F.col("vec_id") % NEIGHBOUR_STEP == 0), NEIGHBOURS)


def repaired_conversations(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation, with a digest of the repaired one."""
    lines = F.transform("repaired", lambda m: F.concat(m["role"], F.lit(":"), m["text"]))
    found = conversation_repair.repair_conversations(messages, conversations)
    return found.withColumn("repaired_sha256", _hex(F.array_join(lines, "\n"))).drop("repaired")
