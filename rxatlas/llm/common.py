"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxatlas.session import scratch_path

# Separators between words: space and the ASCII control characters from tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    Intermediates that several steps read are computed once, and a lost
    executor rereads the files instead of repeating the text pass.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def key_remainder(key: str, modulus: int) -> Column:
    """CRC-32 of the key as text, modulo ``modulus`` (a null key counts as empty)."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % modulus


def hashed_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has fewer), chosen by a hash of ``key``.

    The same keys are chosen on every run, however the rows are partitioned.
    """
    return df.where(chosen(key, F.lit(min(1.0, rows / max(df.count(), 1)))))


def chosen(key: str, share: Column) -> Column:
    """Whether a hash of ``key`` falls in the first ``share`` (0 to 1) of all hashes."""
    grain = 1_000_000_000
    return F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(grain)) < F.floor(share * grain)
