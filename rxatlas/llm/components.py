"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxatlas.session import materialize

TASK_LINKS = 250_000


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (its component's smallest node) for every linked node.

    ``links`` has two long columns.  Each round points every node's neighbours
    at the smallest node around it, first the larger ones, then the smaller
    ones, until nothing moves; the rounds grow with the logarithm of the
    longest chain.  Minima are pre-aggregated and joined back, so a hub with
    very many links is never gathered in one task.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = materialize(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    before = None

    def dealt(df: DataFrame) -> DataFrame:
        """As many tasks as the links need: few links in very many partitions leave mostly tiny files."""
        return df.coalesce(1 + before[0] // TASK_LINKS)

    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).union(edges.select("low", "low")).distinct()
        before = state
        edges = dealt(edges)
        around = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
        around = around.union(around.select("other", "node"))
        least = around.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        larger = around.where("other > node").join(least, "node")
        larger = dealt(larger.select(F.col("other").alias("high"), F.col("least").alias("low"))).distinct()
        larger = dealt(larger)
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high")
        moved = smaller.select("high", F.col("least").alias("low")).union(smaller.where("low != least").select("low", "least"))
        edges = materialize(dealt(dealt(moved).distinct()))
