"""Session helpers: recommended settings and a shared scratch location."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins from
# measured sizes (broadcast only under the threshold, sort-merge beyond it),
# coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# For streaming jobs whose state (groups x substances, no watermark because
# late rows must never be dropped) outgrows executor memory: RocksDB keeps the
# state off-heap and on local disk, with changelog checkpoints.
LARGE_STATE_CONF: dict[str, str] = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "rxatlas", master: str | None = None, **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session without one gets a fresh local folder only when it runs in
    local mode; on a cluster the setting must name shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rxatlas-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/rxatlas/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the copy.

    Used for intermediates that several branches of a plan read (the rollup,
    the practice table, the atlas): they are computed once, and a lost
    executor re-reads the checkpoint instead of replaying the lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# Number of partitions that a task writes at once without sorting its rows.
OPEN_PARTITIONS = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def partition_writers(spark: SparkSession, most: int = 64) -> Iterator[None]:
    """Let tasks that write a partitioned table keep up to ``most`` partitions open.

    Otherwise each task first sorts all its rows by partition, in memory.  Only rows
    of further partitions are sorted within this block.
    """
    before = spark.conf.get(OPEN_PARTITIONS)
    spark.conf.set(OPEN_PARTITIONS, most)
    try:
        yield
    finally:
        spark.conf.set(OPEN_PARTITIONS, before)


def partition_writer_session(spark: SparkSession, most: int = 64) -> SparkSession:
    """A session like ``spark`` in which :func:`partition_writers` always holds.

    A stream writes under the settings that its session has at each batch.
    """
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if own.conf.isModifiable(name):
            own.conf.set(name, value)
    own.conf.set(OPEN_PARTITIONS, most)
    return own
