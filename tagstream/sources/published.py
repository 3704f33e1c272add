"""Tables that jobs replace in parts while others read them.

A table is a folder with the rows of every run under ``data`` and, under
``current``, a log of which runs hold each part's rows.  A run replaces a part
or adds rows to it.  It writes its rows first and then appends to that log, so
readers see all of the change or nothing, a replaced part without rows is
emptied, and a rerun leaves the same rows.  The log has one row per part and
run, never one per data row.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CURRENT = "part string, run string, version long, adds boolean"
WHOLE = "all"


def _current(spark: SparkSession, folder: str) -> DataFrame:
    """(part, run, version) in force: of each part the last run that replaced it and
    those that added to it since; no rows for a table that does not exist yet."""
    try:
        log = spark.read.schema(CURRENT).parquet(f"{folder}/current")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        log = spark.createDataFrame([], CURRENT)
    replaced = F.max(F.when(~F.coalesce("adds", F.lit(False)), F.col("version")))
    since = log.groupBy("part").agg(F.coalesce(replaced, F.lit(0)).alias("since"))
    return log.join(since, "part").where("version >= since").select("part", "run", "version")


def _next_version(spark: SparkSession, folder: str) -> int:
    return (_current(spark, folder).agg(F.max("version")).first()[0] or 0) + 1


def replace_parts(spark: SparkSession, folder: str, rows: DataFrame, part: str | None = None,
                  parts: Sequence[str] = (WHOLE,)) -> None:
    """Replace the ``parts`` of the table at ``folder`` by ``rows``.

    ``part`` names the column that says which part a row belongs to (as text);
    without it the table is one part.  Rows of other parts must not occur.
    ``rows`` may be computed from the table itself.
    """
    run = uuid.uuid4().hex
    name = F.col(part).cast("string") if part else F.lit(WHOLE)
    rows.withColumn("part", name).write.partitionBy("part").parquet(f"{folder}/data/run={run}")
    version = _next_version(spark, folder)
    (spark.createDataFrame([(p, run, version, False) for p in parts], CURRENT).coalesce(1)
     .write.mode("append").parquet(f"{folder}/current"))


def add_rows(spark: SparkSession, folder: str, rows: DataFrame, keys: Sequence[str], part: str | None = None) -> None:
    """Add the ``rows`` whose ``keys`` the table at ``folder`` lacks.

    Nothing that is there is written again, and a rerun adds nothing.  ``part``
    is as in ``replace_parts``; the parts need not be known before.
    """
    run = uuid.uuid4().hex
    path = f"{folder}/data/run={run}"
    present = read_published(spark, folder, rows.schema).select(*keys)
    name = F.col(part).cast("string") if part else F.lit(WHOLE)
    new = rows.join(present, list(keys), "left_anti").select(*rows.columns, name.alias("part"))
    new.write.partitionBy("part").parquet(path)
    (spark.read.schema(new.schema).parquet(path).select("part").distinct()
     .select("part", F.lit(run).alias("run"), F.lit(_next_version(spark, folder)).cast("long").alias("version"),
             F.lit(True).alias("adds"))
     .coalesce(1).write.mode("append").parquet(f"{folder}/current"))


def read_published(spark: SparkSession, folder: str, schema: T.StructType,
                   parts: Sequence[str] | None = None) -> DataFrame:
    """The rows in force, with the columns ``schema`` that they were written with;
    only those of ``parts`` are read if it is given."""
    current = _current(spark, folder)
    full = T.StructType([*schema.fields, T.StructField("run", T.StringType()), T.StructField("part", T.StringType())])
    try:
        rows = spark.read.schema(full).parquet(f"{folder}/data")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    if parts is not None:
        rows = rows.where(F.col("part").isin(*parts))
    return rows.join(current, ["run", "part"], "left_semi").select(*schema.fieldNames())
