"""Session settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for window boundaries and
# timestamp text, adaptive execution for runtime broadcast decisions, skew
# splitting and partition coalescing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpoints go once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "stridecast", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only when unset.

    On a cluster ``spark.checkpoint.dir`` names a folder every executor can
    reach; it is used as is. A local session without the setting (tests, a
    laptop) gets a fresh private folder so lineage can still be cut.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="stridecast-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def state_folder(spark: SparkSession, name: str) -> str:
    """A named folder for tables and stream state that outlives the application.

    Spark checkpoints RDDs into a fresh per-application subfolder of
    ``spark.checkpoint.dir``; stream state and keyed tables must instead be
    found again by a restarted driver, so they sit directly under the
    configured folder. Only a local session without the setting falls back
    to its private checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = (configured or checkpoint_root(spark)).rstrip("/")
    checkpoint_root(spark)
    return f"{root}/{name}"


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and continue from there.

    Used where one intermediate result feeds several branches of a job, so
    its (possibly long) lineage is not recomputed per branch; being written
    to the shared folder, it also survives the loss of an executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
