"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall time for timestamp_ntz stamps, adaptive
# execution for join choice, partition coalescing and skewed-partition splits.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Start-up settings: remove checkpoint files once their DataFrames are gone.
STARTUP_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def scale_conf(input_bytes: int, cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings sized for an input of ``input_bytes`` on ``cores`` executor cores.

    Shuffles start with enough partitions for about ``partition_bytes`` each
    (at least two waves of tasks) and adaptive execution coalesces small ones;
    scans split files at the same size; a join partition well above the
    advisory size counts as skewed and is split.
    """
    shuffle = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    }


def build_session(master: str = "local[*]", app_name: str = "retailforge", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**STARTUP_CONF, **RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their written tables, checkpoints and stream progress under it, so
    every executor can read them after a task or executor is lost. When it is
    unset, a single-machine (local master) session gets a fresh scratch folder;
    any other session must name a shared folder.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path and spark.sparkContext.master.startswith("local"):
            path = tempfile.mkdtemp(prefix="run-")
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised in the shared checkpoint folder, its lineage cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_work_path(spark: SparkSession, job: str) -> str:
    """A fresh, never-used location under the shared folder for one job run."""
    return f"{shared_dir(spark)}/retailforge/{job}/{uuid.uuid4().hex}"
