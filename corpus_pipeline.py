"""A text corpus made ready for training, in five stages.

Low-quality documents go, one document of each near-duplicate group stays,
secrets are masked, sources are mixed to their target weights, and what is left
is tokenised and packed into sequences.  Each stage is written as Parquet to
the shared checkpoint folder and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxatlas.llm import mixing, near_duplicates, packing, quality_model, queries, secrets
from rxatlas.llm.common import stored

# Training texts are near duplicates from this share of common five-word shingles on.
SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, accepts."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    score = quality_model.quality_score(quality_model.fit_quality(docs, labels))
    return docs.where(score("text") >= queries.GOOD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs, SHINGLE_WORDS, SIMILAR_PERCENT)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    masked = docs.withColumn("text", secrets.without_secrets(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document with their places in the training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_file(), queries.CAPACITY, with_ids=True)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("secret scan", mask_secrets),
    ("source mix", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` table of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
