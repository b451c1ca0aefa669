"""Session helpers: recommended settings and the shared folder for outputs and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings for large runs: adaptive execution re-plans joins and coalesces or splits skewed
# partitions from runtime statistics.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The HTML parser receives whole pages; 1,000 pages per Arrow batch bounds a Python worker's
    # memory where the default of 10,000 could hold gigabytes of page text.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    # Fingerprint state of the streaming dedup grows without bound; RocksDB keeps it off-heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "dealtrail", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints, from the session's ``spark.checkpoint.dir``.

    Only a local-mode session without the setting gets a fresh folder of its own, which is then
    also set as its checkpoint folder; a cluster session without it is an error, since a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d is None:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            sc.setCheckpointDir(conf)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="dealtrail-"))
        else:
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        d = sc.getCheckpointDir()
    return d


def fresh_output(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one job's output under :func:`shared_dir`."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, *partitions: str) -> DataFrame:
    """``df`` written once as Parquet in the cluster's shared folder and read back.

    With ``partitions``, a later filter on these columns reads only the folders that match.

    Used where a result feeds several later steps: nothing upstream runs again, and a lost executor
    costs only the tasks that it was running.
    """
    path = fresh_output(df.sparkSession, name)
    df.write.partitionBy(*partitions).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
