"""Confidence intervals from practices drawn again and again, with replacement."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxatlas.session import materialize

BLOCK_PRACTICES = 2000
DRAWS_AT_ONCE = 250


def _seed(*parts: object) -> np.random.Generator:
    return np.random.default_rng(zlib.crc32(repr(parts).encode()))


def _drawn_blocks(blocks: DataFrame, draws: int, seed: int) -> DataFrame:
    """Summed rates and rows of the practices that each draw takes from each block.

    How many a draw takes from a block follows from the seed and the sizes of all
    blocks, so every task finds its own share of a draw without the others.
    """

    def drawn(group: pa.Table) -> Iterator[pa.RecordBatch]:
        group = group.sort_by("practice_code")
        category, band, block = (group[c][0].as_py() for c in ("drug_category", "band", "block"))
        sizes = np.array(group["sizes"][0].as_py(), float)
        own = np.stack([group["cents"].to_numpy(), group["rows"].to_numpy()], 1)
        shares, picks = _seed(seed, category, band), _seed(seed, category, band, block)
        for first in range(0, draws, DRAWS_AT_ONCE):
            n = min(DRAWS_AT_ONCE, draws - first)
            taken = shares.multinomial(int(sizes.sum()), sizes / sizes.sum(), n)[:, block]
            sums = picks.multinomial(taken, np.full(len(own), 1 / len(own))) @ own
            columns = [pa.array([category] * n), pa.array([band] * n, pa.int32()), pa.array(range(first, first + n), pa.int32())]
            yield pa.record_batch([*columns, pa.array(sums[:, 0]), pa.array(sums[:, 1])], names=["drug_category", "band", "draw", "cents", "rows"])

    def collected(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(drawn(group))

    schema = "drug_category string, band int, draw int, cents long, rows long"
    return blocks.groupBy("drug_category", "band", "block").applyInArrow(collected, schema)


def disparity_confidence(rates: DataFrame, bands: DataFrame, draws: int = 2000, seed: int = 1, low: int = 1, high: int = 5) -> DataFrame:
    """The ratio of two bands' mean rates per drug category, with a 95% confidence interval.

    ``rates`` are practice-month rates of at most two decimals and ``bands`` the practice
    band table; unranked practices are left out.  A draw takes as many practices
    of each band as it has, with all their rows.  Categories, and draws, whose mean in
    band ``high`` is 0 are left out.  The same rows and seed give the same interval.
    """
    ranked = bands.where(F.col("imd19").isNotNull() & F.col("imd_quintile").isin(low, high))
    ranked = ranked.select(F.col("organisation_code").alias("practice_code"), F.col("imd_quintile").cast("int").alias("band"))
    cents = F.rint(F.col("items_per_1000") * 100).cast("long")
    known = rates.where("items_per_1000 is not null").select("practice_code", "drug_category", "items_per_1000")
    rows = known.join(ranked, "practice_code").groupBy("drug_category", "band", "practice_code")
    rows = materialize(rows.agg(F.sum(cents).alias("cents"), F.count(F.lit(1)).alias("rows")))

    def ratio(of: DataFrame, by: list[str]) -> DataFrame:
        def mean(band: int):
            own = F.col("band") == band
            return F.try_divide(F.sum(F.when(own, F.col("cents"))).cast("double"), F.sum(F.when(own, F.col("rows"))))

        return of.groupBy(*by).agg(F.try_divide(mean(low), mean(high)).alias("ratio")).where("ratio is not null")

    whole = ratio(rows, ["drug_category"])
    counts = rows.groupBy("drug_category").agg(*[F.count_if(F.col("band") == b).alias(f"practices_band{b}") for b in (low, high)])
    blocks = rows.groupBy("drug_category", "band").agg(F.ceil(F.count(F.lit(1)) / BLOCK_PRACTICES).alias("blocks"))
    dealt = rows.join(blocks, ["drug_category", "band"]).withColumn("block", F.pmod(F.xxhash64("practice_code"), "blocks").cast("int"))
    filled = dealt.groupBy("drug_category", "band", "blocks", "block").agg(F.count(F.lit(1)).alias("n")).groupBy("drug_category", "band")
    found = filled.agg(F.map_from_entries(F.collect_list(F.struct("block", "n"))).alias("_n"), F.first("blocks").alias("_blocks"))
    sizes = F.transform(F.sequence(F.lit(0), F.col("_blocks").cast("int") - 1), lambda i: F.coalesce(F.try_element_at("_n", i), F.lit(0)))
    dealt = dealt.join(found.select("drug_category", "band", sizes.alias("sizes")), ["drug_category", "band"])
    drawn = ratio(_drawn_blocks(dealt, draws, seed), ["drug_category", "draw"])
    limits = drawn.groupBy("drug_category").agg(F.percentile("ratio", F.array(F.lit(0.025), F.lit(0.975))).alias("_limits"))
    return whole.join(counts, "drug_category").join(limits, "drug_category").select(
        "drug_category", f"practices_band{low}", f"practices_band{high}", "ratio", F.col("_limits")[0].alias("lower"), F.col("_limits")[1].alias("upper")
    )
