"""Corrected reissues of extracts that have landed already.

Landing skips an extract whose name has landed, so a reissue under the same name
needs a step of its own.  Its rows go to a new folder, and a new manifest, written
last, makes them the unit's valid rows.  Until then readers see the old issue.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxatlas.functions.codes import sanitize_name
from rxatlas.operators.prepare import build_fact, filter_any_column
from rxatlas.schemas import ATLAS_KEY
from rxatlas.session import materialize
from rxatlas.sources.extracts import ISSUES, UNIT_COLUMN, landed_issues, read_units, typed, unit_folders
from rxatlas.sources.files import child_directories
from rxatlas.sources.sinks import _version_path


def reissued_extracts(resources: DataFrame, fmt: str = "CSV") -> DataFrame:
    """Names that several resources of a format carry, with the newest one: ``name, resource_id, location``."""
    location = F.coalesce(F.nullif(F.col("url"), F.lit("")), F.col("download_url"))
    newest = F.max(F.struct("created", "resource_id", location.alias("location")))
    issues = resources.where(F.upper("format") == fmt.upper()).groupBy("name").agg(F.count(F.lit(1)).alias("_issues"), newest.alias("_newest"))
    return issues.where("_issues > 1").select("name", "_newest.resource_id", "_newest.location")


def changed_items(spark: SparkSession, before: Collection[str | None], after: Collection[str | None]) -> DataFrame:
    """Practice-month figures that differ between two sets of unit folders.

    One row per year, month, practice and drug category whose summed items differ:
    ``items_before`` and ``items_after``, 0 where there are no rows.  Units that are
    in both sets are read once.
    """
    both = set(before) & set(after)
    sides = [(both, 1, 1), (set(before) - both, 1, 0), (set(after) - both, 0, 1)]
    parts = []
    for folders, old, new in sides:
        items = F.coalesce("items", F.lit(0))
        fact = build_fact(read_units(spark, folders))
        parts.append(fact.select(*ATLAS_KEY, (items * old).alias("_before"), (items * new).alias("_after")))
    sums = functools.reduce(DataFrame.unionByName, parts).groupBy(*ATLAS_KEY)
    sums = sums.agg(F.sum("_before").alias("items_before"), F.sum("_after").alias("items_after"))
    return sums.where("items_before <> items_after")


def apply_reissues(
    spark: SparkSession,
    resources: DataFrame,
    read_extract: Callable[[str, str], DataFrame],
    root: str,
    keywords: Sequence[str],
    fmt: str = "CSV",
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Replace landed extracts under ``root`` by their newest issue; return the figures that change.

    The region's rows of each reissue replace those of its unit, all units at once.
    An issue that is recorded as landed is skipped, and names that have not landed are
    left to the landing step.  ``keep`` stores the changes (see :func:`changed_items`)
    before the reissues take effect, so a run that stops in between repeats both.
    """
    before, issues = unit_folders(spark, root), landed_issues(spark, root)
    pending = {}
    for r in reissued_extracts(resources, fmt).collect():
        unit = sanitize_name(r["name"])
        if unit in before and issues.get(unit, (None,))[0] != r["resource_id"]:
            pending[unit] = r
    if not pending:
        return keep(changed_items(spark, (), ()))
    batches = [
        typed(filter_any_column(read_extract(r["name"], r["location"]), keywords)).withColumn(UNIT_COLUMN, F.lit(unit))
        for unit, r in pending.items()
    ]
    base = f"{root.rstrip('/')}/{ISSUES}"
    data = _version_path(base, "data")
    functools.reduce(DataFrame.unionByName, batches).write.mode("errorifexists").partitionBy(UNIT_COLUMN).parquet(data)
    written = set(child_directories(spark, data))
    for unit, r in pending.items():
        folder = f"{UNIT_COLUMN}={unit}"
        issues[unit] = (r["resource_id"], f"{data}/{folder}" if folder in written else None)
    after = before | {unit: folder for unit, (_, folder) in issues.items()}
    changes = keep(changed_items(spark, before.values(), after.values()))
    rows = [(unit, issue, folder) for unit, (issue, folder) in issues.items()]
    manifest = spark.createDataFrame(rows, "unit string, issue string, folder string")
    manifest.coalesce(1).write.json(_version_path(base, "manifest"))
    return changes
