"""Session settings and the shared storage location for written tables."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins and
# shuffle partition counts from runtime sizes and splits skewed join
# partitions (one seller or product can hold a large share of all lines).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "feira", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``conf`` entries override the recommendations.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[int, str] = {}


def storage_root(spark: SparkSession) -> str:
    """Shared folder for tables and stream checkpoints.

    Uses ``spark.checkpoint.dir`` from the session, which on a cluster must
    name a shared file system.  Only a local-mode session without that setting
    gets a fresh private folder of its own, which is then also registered as
    the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jroot = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jroot.get() if jroot.isDefined() else None
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for the cluster")
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="feira-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


def job_folder(spark: SparkSession, job: str, source_dir: str) -> str:
    """New folder for the tables that one run of a job writes for one source folder.

    Every call gets a folder of its own, so the result of an earlier run stays
    readable and runs at the same time do not disturb each other.
    """
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{storage_root(spark)}/feira/{job}-{tag}/{uuid.uuid4().hex[:12]}"


def materialize_once(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's checkpoint folder and cut its lineage.

    Used where one intermediate feeds several branches of a plan that would
    otherwise each recompute it from the raw tables.  The data lands in the
    shared checkpoint folder (never executor-local storage), so a lost
    executor does not force the upstream joins to run again.
    """
    sc = df.sparkSession.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(f"{storage_root(df.sparkSession)}/checkpoints")
    return df.checkpoint(eager=True)
