"""Session-level helpers: where jobs keep their outputs.

Jobs write profile snapshots, quarantine files, fitted models and index
versions under one *workspace* folder.  The workspace is a shared folder that
every executor can reach, taken from the session:

1. ``tagspark.workspace`` if the caller set it, else
2. ``<spark.checkpoint.dir>/tagspark``.

Only when neither is set and Spark runs in local mode (tests, notebooks) does
the library create a scratch folder of its own; on a cluster it refuses,
because a machine-local folder would not be visible to other executors.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

WORKSPACE_CONF = "tagspark.workspace"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext.getCheckpointDir()
    return jdir or None


def workspace(spark: SparkSession) -> str:
    """Root folder for everything the jobs write."""
    value = spark.conf.get(WORKSPACE_CONF, None)
    if value:
        return value.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if not ckpt:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir or tagspark.workspace to a shared folder"
            )
        ckpt = tempfile.mkdtemp(prefix="tagspark-ckpt-")
        spark.sparkContext.setCheckpointDir(ckpt)
        spark.conf.set("spark.checkpoint.dir", ckpt)
    ws = ckpt.rstrip("/") + "/tagspark"
    spark.conf.set(WORKSPACE_CONF, ws)
    return ws


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext.checkpoint`` has a directory; return it."""
    jdir = spark.sparkContext.getCheckpointDir()
    if jdir:
        return jdir
    ckpt = checkpoint_dir(spark)
    if not ckpt:
        workspace(spark)
        ckpt = checkpoint_dir(spark)
    spark.sparkContext.setCheckpointDir(ckpt)
    return ckpt


def checkpointed(spark: SparkSession, df):
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used where one result feeds several actions (a fit, a ranking and the
    final scoring): the upstream aggregations run once, and a lost executor
    re-reads the checkpoint instead of recomputing them.
    """
    ensure_checkpoint_dir(spark)
    return df.checkpoint(eager=True)


def cluster_settings(input_bytes: int, cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings sized to the input, for a job reading ``input_bytes``
    on ``cores`` executor cores.

    * Scans split files into ~``partition_bytes`` partitions.
    * The first shuffle gets enough partitions for ~``partition_bytes`` each
      (at least two waves of tasks); adaptive execution then coalesces small
      ones and splits skewed join partitions at run time.
    * Broadcasts stay at Spark's default size limit; the library broadcasts
      only tables whose row count it has checked.
    * Checkpoint files of DataFrames that are no longer referenced are
      removed by Spark's cleaner (a start-up setting: pass these to the
      session builder).
    """
    shuffle_parts = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle_parts),
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
