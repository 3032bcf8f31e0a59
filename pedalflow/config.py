"""Session helpers: where jobs keep their state, and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Size up to which a table is shipped to every executor, as its rows times the
# usual width of their columns. In memory a table takes about twice as much.
BROADCAST_BYTES = 128 << 20

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "pedalflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs keep streaming checkpoints, quarantines and published folders below
    it. It comes from ``spark.checkpoint.dir`` or the context's checkpoint
    directory; a job refuses to run without one rather than fall back to a
    machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (a folder every executor can reach) before running jobs")
    return root.rstrip("/")


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Point DataFrame.checkpoint() at the shared checkpoint folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/pedalflow/{job}/{uuid.uuid4().hex}"


def sized_broadcast(df: DataFrame, bound: DataFrame | None = None,
                    most_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df`` only after checking its size.

    ``bound`` is a table with at least as many rows as ``df``, cheap to count
    (a raw Parquet scan answers from file footers); by default ``df`` itself
    is counted. Above the limit the table is returned as is, so the join falls
    back to a shuffle join with adaptive skew handling instead of exhausting
    executor memory.
    """
    n = (bound if bound is not None else df).count()
    return F.broadcast(df) if n * df._jdf.schema().defaultSize() <= most_bytes else df
