"""Session helpers: a local session for development, and shared working folders.

Jobs that write intermediate or output tables put them under the folder the cluster names
in ``spark.checkpoint.dir`` (shared storage on a cluster). Only when it is unset, as in a
local session, a private temporary folder is created and registered as the checkpoint
directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Codec of the tables that jobs store and of their working folders: a row passes through several.
COMPRESSION = "zstd"


def local_session(app: str = "spendgrid", cores: str = "*", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Only a local-mode session without one gets a private temporary folder; on a cluster a
    machine-local folder would not be visible to other executors, so it is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder for jobs that write tables")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spendgrid-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write ``df`` once as Parquet under the checkpoint root and return it read back.

    For intermediate results that several later passes read: they are computed once, and
    the read-back plan has no lineage to recompute if an executor is lost.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def without_summary(spark: SparkSession, model):
    """A fitted pipeline as saved and loaded again, without the summaries of its training.

    A summary holds the session, which can't be sent to executors once the session has observed metrics.
    """
    path = work_dir(spark, "model")
    model.write().save(path)
    return type(model).load(path)
