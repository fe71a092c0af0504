"""Reading the crawl tables and locating the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` (a Parquet file or folder) under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table; projections and filters push down to the scan."""
    return spark.read.parquet(table_path(root, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``.

    Jobs write intermediate and published tables below it so executors on any
    machine can read them after a failure. When the session names none and runs
    in local mode (tests, a laptop), a fresh local folder is set as the
    checkpoint folder; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    current = sc.getCheckpointDir()
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current is not None:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="rookline-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one job run's output."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def work_dir(spark: SparkSession, job: str, root: str) -> str:
    """The folder below the shared folder where ``job`` keeps its state for the tables under ``root``.

    It is the same on every call, so a job can go on where its last call ended.
    """
    return f"{shared_dir(spark)}/{job}/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Cuts the lineage: later steps reread files that outlive any executor, do not
    compute ``df`` again, and plan with its measured size.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
