"""Intermediate tables of one run, removed as soon as nothing reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagstream.plans.common import write_table
from tagstream.session import new_work_dir


class WorkTables:
    """Tables under a new folder of the shared work root."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder = spark, new_work_dir(spark, name)
        self._made: set[str] = set()

    def write(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` written and read again, which cuts their lineage."""
        write_table(rows, f"{self.folder}/{name}")
        self._made.add(name)
        return self.spark.read.schema(rows.schema).parquet(f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        """Remove tables that this object wrote.  What was made from them must be
        written too: a lost executor's part could not be made again."""
        jvm = self.spark.sparkContext._jvm
        for name in names:
            self._made.remove(name)
            path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
