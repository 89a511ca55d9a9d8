"""Table sinks: atomic replacement, serving reads, CSV export and key merges.

A named table is a catalog view of an immutable version folder.  A new version is
written to a fresh folder first, and replacing the view is one catalog change
after the write commits, so a failed write leaves readers on the old rows.

A merged table is a folder whose newest manifest lists the partition folders that
make it up.  A merge writes the partitions it touches to new folders and commits
by writing a new manifest, which swaps all of them at once.

Old folders are left in place for the storage's retention policy.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rxatlas.schemas import conform
from rxatlas.sources.files import child_directories, path_exists


# Partition column of merged tables: the merge that wrote a folder.
WRITE = "_write"


def _version_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}/v{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"


def _point_table(spark: SparkSession, name: str, location: str) -> None:
    """Let catalog table ``name`` read the files at ``location``, in one catalog change whatever its columns."""
    quoted = location.replace("\\", "\\\\").replace("'", "\\'")
    files = location.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('location' = '{quoted}') AS SELECT * FROM parquet.`{files}`")


def replace_table(spark: SparkSession, df: DataFrame, name: str, root: str) -> DataFrame:
    """Write ``df`` as the new version of table ``name`` and return the table."""
    location = _version_path(root, name)
    df.write.mode("errorifexists").parquet(location)
    _point_table(spark, name, location)
    return spark.table(name)


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    """The newest committed version folder of table ``name`` under ``root``.

    Version folders sort by creation time; only folders whose write committed
    (they hold ``_SUCCESS``) count, so a failed write is never picked up.
    """
    base = f"{root.rstrip('/')}/{name}"
    for version in sorted(child_directories(spark, base), reverse=True):
        if path_exists(spark, f"{base}/{version}/_SUCCESS"):
            return f"{base}/{version}"
    return None


def register_latest(spark: SparkSession, root: str, name: str) -> bool:
    """Point catalog table ``name`` at its newest committed version, if any."""
    location = latest_version(spark, root, name)
    if location is None:
        return False
    _point_table(spark, name, location)
    return True


def table_location(spark: SparkSession, name: str) -> str | None:
    """Current version folder of a table, or None when it does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    return spark.sql(f"SHOW TBLPROPERTIES {name} ('location')").first()["value"]


def read_serving_table(spark: SparkSession, path: str | None, schema: StructType) -> DataFrame:
    """A published table read with its declared schema; absent gives zero rows.

    Only absence is forgiven: any other read failure still raises.
    """
    if path is None or not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return conform(spark.read.schema(schema).parquet(path), schema)


def read_published(spark: SparkSession, name: str, schema: StructType) -> DataFrame:
    """Serving read of a catalog table by name."""
    return read_serving_table(spark, table_location(spark, name), schema)


def export_csv(df: DataFrame, path: str) -> str:
    """Headered CSV export, text untrimmed; returns the folder written.

    Each export is a new version folder under ``path`` (nothing is deleted);
    :func:`read_csv` on ``path`` reads the newest committed one.  Written in
    parallel: one headered part file per task.
    """
    location = _version_path(path, "csv")
    (
        df.write.mode("errorifexists")
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(location)
    )
    return location


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the newest CSV export under ``path`` (or ``path`` itself) with declared types."""
    location = latest_version(spark, path, "csv") or path
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(location)
    )


def _merged_parts(spark: SparkSession, path: str) -> list[str]:
    """Partition folders that make up the merged table at ``path``, relative to its data folder."""
    manifest = latest_version(spark, path, "manifest")
    return [] if manifest is None else sorted(r["value"] for r in spark.read.text(manifest).collect())


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """The merged table at ``path`` as of its last committed merge."""
    parts = _merged_parts(spark, path)
    if not parts:
        raise FileNotFoundError(f"nothing has been merged into {path}")
    data = f"{path.rstrip('/')}/data"
    return spark.read.option("basePath", data).parquet(*[f"{data}/{p}" for p in parts]).drop(WRITE)


def _partition_folders(spark: SparkSession, base: str, depth: int) -> list[str]:
    folders = [""]
    for _ in range(depth):
        folders = [f"{f}/{d}" for f in folders for d in child_directories(spark, base + f)]
    return folders


def merge_into_path(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: Sequence[str],
    partition_by: Sequence[str],
    null_safe: bool = False,
) -> None:
    """Merge ``updates`` into the merged table at ``path`` by ``keys``; the first merge creates it.

    An update replaces the row with its key or is inserted.  Only the partitions
    that updates touch are written again.  Readers see all of them change at once
    when the new manifest is complete, and the old rows if the merge fails at any
    step before.  With ``null_safe`` NULL keys match each other (group keys);
    otherwise a NULL key never matches.  Re-applying the same updates leaves the
    table unchanged.  One merge at a time may run on a table.
    """
    by, old = list(partition_by), _merged_parts(spark, path)
    merged = updates
    if old:
        target = read_merged(spark, path).select(*updates.columns)
        touched = updates.select(*by).distinct()
        in_scope = target.join(touched, [target[c].eqNullSafe(touched[c]) for c in by], "left_semi")
        upd_keys = updates.select(*keys).distinct()
        same = [in_scope[k].eqNullSafe(upd_keys[k]) if null_safe else in_scope[k] == upd_keys[k] for k in keys]
        merged = in_scope.join(upd_keys, same, "left_anti").select(*updates.columns).unionByName(updates)
    write = f"{WRITE}={int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    base = f"{path.rstrip('/')}/data/{write}"
    merged.write.mode("errorifexists").partitionBy(*by).parquet(base)
    new = _partition_folders(spark, base, len(by))
    kept = [p for p in old if p[p.index("/") :] not in new]
    if new:
        parts = spark.createDataFrame([(p,) for p in kept + [write + p for p in new]], "value string")
        parts.coalesce(1).write.text(_version_path(path, "manifest"))
