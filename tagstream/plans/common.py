"""Shared plumbing for the named jobs: inputs and written outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagstream.session import new_work_dir
from tagstream.sources.tables import read_table


def session_log(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "session_events")


def product_log(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "product_changes")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a new Parquet table at ``path`` (an error if it exists)."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def written(spark: SparkSession, df: DataFrame, name: str,
            partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared work root and return the
    written table (which also cuts the lineage)."""
    path = new_work_dir(spark, name)
    write_table(df, path, partition_by)
    # The schema is declared, so a table without rows reads as an empty one.
    return spark.read.schema(df.schema).parquet(path)

