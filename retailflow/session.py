"""Session helpers: a local session for development and the shared work folder."""

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "retailflow") -> SparkSession:
    """A local session for development and tests. Clusters bring their own session."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a cluster this must be set, because every executor has to reach it. A local
    session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="retailflow-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


#: The setting that names a lasting shared folder for published tables, models, logs and progress.
STATE_SETTING = "spark.retailflow.state.dir"


def _new_folder(root: str, name: str) -> str:
    return os.path.join(root.removeprefix("file:"), f"{name}-{uuid.uuid4().hex[:12]}")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder for intermediate tables, under the shared checkpoint folder."""
    return _new_folder(checkpoint_root(spark), name)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for what one run of a writing job publishes.

    It lies in the lasting folder that spark.retailflow.state.dir names, so that later sessions can read
    the tables and models, else under the shared checkpoint folder.
    """
    return _new_folder(spark.conf.get(STATE_SETTING, None) or checkpoint_root(spark), name)


def written(df: DataFrame, name: str) -> DataFrame:
    """df written as Parquet to the shared checkpoint folder and read back, so later plans know its size."""
    path = os.path.join(scratch_dir(df.sparkSession, name), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def state_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """Where a resumable job keeps its log, progress and results for a data folder.

    The setting spark.retailflow.state.dir names a lasting shared folder, in which a later session finds
    the same state again. Without it the state lives as long as the session's checkpoint folder.
    """
    lasting = spark.conf.get(STATE_SETTING, None)
    if not lasting:
        return scratch_dir(spark, name)
    return os.path.join(lasting, f"{name}-{hashlib.sha256(os.path.normpath(data_dir).encode()).hexdigest()[:12]}")
