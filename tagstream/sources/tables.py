"""Readers for the landed logs and tables, batch or streaming, with fixed schemas.

A landing folder holds one Parquet dataset per table (``<dir>/<name>.parquet``),
in the shape of the Kafka source: ``key``, ``value``, ``partition``, ``offset``
and the record time ``timestamp``.  Schemas are declared, never inferred, so a
drifting writer cannot silently change a column type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstream.schemas import HEADERS, TABLE_SCHEMAS


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(table_dir, name))


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None,
                      file_glob: str | None = None, headers: bool = False) -> DataFrame:
    """Stream a landed table from a folder of Parquet files.

    The file source starts from the earliest file on first run and, with a
    checkpoint, resumes after the last committed file.  ``file_glob`` selects
    the table when the folder holds several (for example
    ``session_events.parquet``), be it one file or a folder of files.
    ``max_files_per_trigger`` bounds a micro-batch, which bounds per-key work
    in stateful operators.
    """
    schema = TABLE_SCHEMAS[name]
    reader = spark.readStream.schema(T.StructType([*schema, HEADERS]) if headers else schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Spark streams from folders or patterns; the braces make any name a pattern.
    return reader.parquet(f"{folder.rstrip('/')}/{{{file_glob}}}" if file_glob else folder)


WIRE_TABLES = ("session_frames", "product_frames")


@dataclass(frozen=True)
class LogSource:
    """Where a streaming job reads one log.

    By default a folder of Parquet files (``folder``), with an optional
    pattern for the files or folders inside it and an optional per-batch file cap.  With
    ``fmt="kafka"`` the log is a topic: ``options`` are the Kafka source
    options (``kafka.bootstrap.servers``, ``subscribe``, ``startingOffsets``,
    ``maxOffsetsPerTrigger``, ...) and ``folder`` is unused.  Only wire logs
    (key and value bytes) can come from Kafka.  ``headers`` reads the record
    headers of a wire log as well.
    """
    folder: str = ""
    file_glob: str | None = None
    max_files: int | None = None
    fmt: str = "parquet"
    options: tuple[tuple[str, str], ...] = ()
    headers: bool = False

    def stream(self, spark: SparkSession, name: str) -> DataFrame:
        if self.fmt == "kafka":
            if name not in WIRE_TABLES:
                raise ValueError(f"{name} is a decoded table; only wire logs come from Kafka")
            opts = {"startingOffsets": "earliest", "includeHeaders": str(self.headers).lower(),
                    **dict(self.options)}
            return (spark.readStream.format("kafka").options(**opts).load()
                    .select("key", "value", "partition", "offset", "timestamp",
                            *["headers"] * self.headers))
        return read_table_stream(spark, self.folder, name, self.max_files, self.file_glob, self.headers)


def landed(table_dir: str, name: str) -> LogSource:
    """The source for ``<table_dir>/<name>.parquet`` in a landing folder."""
    return LogSource(table_dir, f"{name}.parquet")


def distinct_positions(df: DataFrame) -> DataFrame:
    """One row per log position (partition, offset).

    Rows landed twice at the same position are copies that agree in every
    column, so de-duplicating on the whole projected row is the same as
    de-duplicating on the position -- and plans as a hash aggregate with a
    map-side partial step.  Callers project and filter first, so only the
    columns they need travel through the shuffle.
    """
    return df.distinct()


def flat_session_events(df: DataFrame) -> DataFrame:
    """Decoded session log as flat columns (value fields, ``record_ts``)."""
    return df.select(
        "key",
        F.col("value").isNull().alias("value_null"),
        F.col("value.customerId").alias("customerId"),
        F.col("value.eventType").alias("eventType"),
        F.col("value.timestamp").alias("timestamp"),
        F.col("value.metadata").alias("metadata"),
        "partition", "offset",
        F.col("timestamp").alias("record_ts"),
    )

