"""Input tables, and intermediate tables in the shared checkpoint folder."""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

import retailflow
from retailflow.session import checkpoint_root
from retailflow.sources.tables import read_table


def share_package(spark: SparkSession) -> None:
    """Lets Python workers that see the same folders import this package from where it was imported here.

    Elsewhere, install the package on the workers or pass it with --py-files.
    """
    environment = spark.sparkContext.environment
    home = os.path.dirname(os.path.dirname(os.path.abspath(retailflow.__file__)))
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if home not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([home, *filter(None, paths)])


def input_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, for operators that run Python on the workers."""
    share_package(spark)
    return read_table(spark, data_dir, name)


class Workspace:
    """Parquet tables that one run writes and reads back.

    A written table cuts the lineage of iterative jobs and outlives lost
    executors. Tables lie in a new folder below the session's shared checkpoint
    folder; `drop` removes one that this workspace wrote and that no later plan reads.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
        self._paths = {}

    def folder(self, name: str) -> str:
        """A path of its own below this workspace."""
        return f"{self.root}/{name}-{uuid.uuid4().hex[:8]}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Writes df and returns the table as read back."""
        path = self.folder(name)
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(saved)] = (saved, path)
        return saved

    def drop(self, saved: DataFrame) -> None:
        """Removes a table that `save` returned."""
        _, path = self._paths.pop(id(saved))
        jvm_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        jvm_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(jvm_path, True)
