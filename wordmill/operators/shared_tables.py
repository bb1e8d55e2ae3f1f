"""Intermediate tables of multi-step jobs, in the folder all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wordmill.session import checkpoint_dir


class SharedTables:
    """Stores steps of one run as Parquet, so that a lost executor costs no earlier step.

    Each run has a new folder under the session's checkpoint folder. ``drop`` removes a
    table once later steps no longer read it.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{checkpoint_dir(spark).rstrip('/')}/tables-{uuid.uuid4().hex}"

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as table ``name`` and return the stored rows."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this run stored."""
        jvm, context = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(context.hadoopConfiguration()).delete(path, True)
