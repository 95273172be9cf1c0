"""Spark session settings and the shared work folder.

Every job runs on whatever session the caller hands in. ``build_session`` is a
convenience for command-line runs and tests; on a cluster, the cluster's own
session (with its ``spark.checkpoint.dir``) is used as it is.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and shuffle
# sizes at run time (size-checked broadcasts, skew splitting, partition
# coalescing); fair scheduling shares executors between the concurrent
# per-table jobs of the pipeline stages; the UI stays off because no job
# needs a web server.
DEFAULT_CONF = {
    "spark.scheduler.mode": "FAIR",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


# Bytes per task the sizing aims at: file splits read this much, and adaptive
# execution merges small shuffle partitions up to it.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def sizing_conf(shuffle_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Partition settings for a largest shuffle of about ``shuffle_bytes``
    (after pruning and map-side aggregation, usually a fraction of the
    input).

    The initial shuffle partition count gives each reduce task about
    ``target_bytes``; adaptive execution then merges partitions that turn
    out smaller and splits skewed ones, but it never splits an oversized
    partition up front, so the count must be large enough from the start.
    """
    partitions = max(1, -(-shuffle_bytes // target_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
    }


def build_session(
    app_name: str = "paddock",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
    shuffle_bytes: int | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    ``shuffle_bytes`` sizes partitions for data of that scale (see
    ``sizing_conf``); ``shuffle_partitions`` sets the count directly.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_bytes:
        settings.update(sizing_conf(shuffle_bytes))
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session without
    that setting gets a fresh private folder (set as its checkpoint folder);
    anywhere else a missing setting is an error, because a machine-local folder
    is invisible to the other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="paddock-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def settled(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared storage and read back.

    For tables that several later steps read: losing an executor then costs a
    re-read, not a recomputation, and the plan behind the table is cut.
    """
    path = f"{run_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
