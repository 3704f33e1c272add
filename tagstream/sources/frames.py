"""Decoding keyed wire logs of framed Avro values.

A frame is byte 0x00, a 4-byte big-endian schema id, then the Avro binary
body written with that schema.  The registry table maps schema ids to writer
schemas; it is a handful of rows, read once on the driver.

Decoding runs in ``mapInArrow`` tasks: Spark partitions the log, each task
walks its Arrow batches and decodes bodies with ``avro_body``.  Every record
gets a ``status``: ``ok``, ``null_value`` (a tombstone or absent value), or the
first failing check of a corrupt value -- ``short`` (under 5 bytes),
``bad_magic``, ``unknown_schema`` (an id outside the topic's set) or
``bad_body``.  Corrupt values are never tombstones; callers decide whether to
skip, count, quarantine or fail on them; ``schema_id`` is null unless the id is
a known one.  Keys are decoded JVM-side with malformed UTF-8 replaced by U+FFFD.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstream.schemas import HEADERS
from tagstream.sources import avro_body, avro_columns
from tagstream.sources.avro_body import (STRING, BodyError, parse_record_schema,
                                         read_record)
from tagstream.sources.tables import read_table

# Tasks receive the body decoder by value, so executors need no installed copy
# of this package.
cloudpickle.register_pickle_by_value(avro_body)
cloudpickle.register_pickle_by_value(avro_columns)

OK, NULL_VALUE = "ok", "null_value"
SHORT, BAD_MAGIC, UNKNOWN_SCHEMA, BAD_BODY = "short", "bad_magic", "unknown_schema", "bad_body"
CORRUPT_REASONS = (SHORT, BAD_MAGIC, UNKNOWN_SCHEMA, BAD_BODY)

_STATUS_NAMES = {avro_columns.OK: OK, avro_columns.NULL_VALUE: NULL_VALUE,
                 avro_columns.SHORT: SHORT, avro_columns.BAD_MAGIC: BAD_MAGIC,
                 avro_columns.UNKNOWN_SCHEMA: UNKNOWN_SCHEMA, avro_columns.BAD_BODY: BAD_BODY}
_STATUS_DICTIONARY = pa.array([_STATUS_NAMES[c] for c in range(len(_STATUS_NAMES))], pa.string())


def load_registry(spark: SparkSession, table_dir: str, subject: str) -> dict[int, list]:
    """Writer schemas of one subject: schema id -> [(field, kind), ...]."""
    rows = (read_table(spark, table_dir, "writer_schemas")
            .where(F.col("subject") == subject).select("schema_id", "schema").collect())
    return {int(r.schema_id): parse_record_schema(r.schema) for r in rows}


def union_fields(schemas: dict[int, list]) -> list[tuple[str, str]]:
    """All fields of the writer schemas, in first-seen order."""
    seen: dict[str, str] = {}
    for sid in sorted(schemas):
        for name, kind in schemas[sid]:
            if seen.setdefault(name, kind) != kind:
                raise ValueError(f"field {name!r} changes type between schema versions")
    return list(seen.items())


def _spark_type(kind: str) -> T.DataType:
    return T.StringType() if kind == STRING else T.ArrayType(T.StringType())


def _arrow_type(kind: str) -> pa.DataType:
    return pa.string() if kind == STRING else pa.list_(pa.string())


def _decoder(schemas: dict[int, list], fields: list[tuple[str, str]], keep_raw: bool,
             columnar: bool | None = None, carried: tuple[str, ...] = ()):
    """The per-partition function handed to ``mapInArrow``.

    String-only schemas are decoded column-wise (``avro_columns``); other
    schemas, and batches holding invalid UTF-8, go record by record.
    """
    names = [n for n, _ in fields]
    arrow_types = {n: _arrow_type(k) for n, k in fields}

    if columnar is None:
        columnar = avro_columns.strings_only(schemas)

    def decode_columns(batch: pa.RecordBatch):
        codes, ids, cols = avro_columns.decode_batch(batch.column("value"), schemas, names)
        status = pa.DictionaryArray.from_arrays(
            pa.array(codes, pa.int8()), _STATUS_DICTIONARY).dictionary_decode()
        schema_ids = pa.array(ids, pa.int32(), mask=ids < 0)
        return status, schema_ids, cols

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value_col = batch.column("value")
            lengths_arr = pc.binary_length(value_col).cast(pa.int32())
            if columnar:
                try:
                    status_arr, ids_arr, cols_arr = decode_columns(batch)
                except (UnicodeDecodeError, pa.ArrowInvalid):
                    status_arr = None
                if status_arr is not None:
                    arrays = {
                        "partition": batch.column("partition"),
                        "offset": batch.column("offset"),
                        "record_ts": batch.column("timestamp"),
                        "raw_key": batch.column("key"),
                        "status": status_arr,
                        "schema_id": ids_arr,
                        "value_length": lengths_arr,
                    }
                    if keep_raw:
                        arrays["raw_value"] = value_col
                    for n in names:
                        arrays[n] = cols_arr[n]
                    for n in carried:
                        arrays[n] = batch.column(n)
                    yield pa.RecordBatch.from_pydict(arrays)
                    continue
            values = value_col.to_pylist()
            status, schema_ids, lengths = [], [], []
            cols: dict[str, list] = {n: [] for n in names}
            for v in values:
                rec, sid, st = None, None, OK
                if v is None:
                    st = NULL_VALUE
                elif len(v) < 5:
                    st = SHORT
                elif v[0] != 0:
                    st = BAD_MAGIC
                else:
                    sid = int.from_bytes(v[1:5], "big")
                    if sid not in schemas:
                        st = UNKNOWN_SCHEMA
                    else:
                        try:
                            rec = read_record(v, 5, schemas[sid])
                        except BodyError:
                            st = BAD_BODY
                status.append(st)
                schema_ids.append(sid if st in (OK, BAD_BODY) else None)
                lengths.append(None if v is None else len(v))
                for n in names:
                    cols[n].append(rec.get(n) if rec else None)
            arrays = {
                "partition": batch.column("partition"),
                "offset": batch.column("offset"),
                "record_ts": batch.column("timestamp"),
                "raw_key": batch.column("key"),
                "status": pa.array(status, pa.string()),
                "schema_id": pa.array(schema_ids, pa.int32()),
                "value_length": pa.array(lengths, pa.int32()),
            }
            if keep_raw:
                arrays["raw_value"] = batch.column("value")
            for n in names:
                arrays[n] = pa.array(cols[n], arrow_types[n])
            for n in carried:
                arrays[n] = batch.column(n)
            yield pa.RecordBatch.from_pydict(arrays)

    return decode


def skips_logged(decode: Callable, name: str) -> Callable:
    """``decode`` with a warning in the executor's log for every corrupt value."""
    def logged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log = logging.getLogger(__name__)
        for batch in decode(batches):
            bad = batch.filter(pc.is_in(batch.column("status"), pa.array(CORRUPT_REASONS)))
            for partition, offset, reason in zip(*(bad.column(c).to_pylist() for c in (
                    "partition", "offset", "status"))):
                log.warning("skipped %s record at partition %s offset %s: %s", name, partition, offset, reason)
            yield batch
    return logged


def decode_frames(frames: DataFrame, schemas: dict[int, list], keep_raw: bool = False,
                  fields: list[tuple[str, str]] | None = None,
                  columnar: bool | None = None, log_skips: str | None = None) -> DataFrame:
    """Decode a wire log (key, value bytes, partition, offset, timestamp).

    Output: key (UTF-8 text), raw_key, status, schema_id, value_length, the
    union of the writer schemas' fields (null where the writer lacks them),
    partition, offset, record_ts, raw_value when ``keep_raw``, and the record
    headers if the log has them.  Works on batch and streaming DataFrames alike.
    ``log_skips`` names the log in a warning for each corrupt value.
    """
    fields = union_fields(schemas) if fields is None else fields
    headers = [f for f in frames.schema if f.name == HEADERS.name]
    out_schema = T.StructType(
        [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
         T.StructField("record_ts", T.TimestampType()), T.StructField("raw_key", T.BinaryType()),
         T.StructField("status", T.StringType()), T.StructField("schema_id", T.IntegerType()),
         T.StructField("value_length", T.IntegerType())]
        + ([T.StructField("raw_value", T.BinaryType())] if keep_raw else [])
        + [T.StructField(n, _spark_type(k)) for n, k in fields] + headers)
    carried = tuple(f.name for f in headers)
    decode = _decoder(schemas, fields, keep_raw, columnar, carried)
    decoded = frames.select("key", "value", "partition", "offset", "timestamp", *carried).mapInArrow(
        skips_logged(decode, log_skips) if log_skips else decode, out_schema)
    return decoded.select(
        F.make_valid_utf8(F.col("raw_key").cast("string")).alias("key"), "*")


def resolve_to_reader(decoded: DataFrame, reader_fields: list[tuple[str, str]],
                      defaults: dict[str, object] | None = None) -> DataFrame:
    """Project decoded records onto a reader schema by field name.

    Writer fields the reader lacks are dropped; a reader field no writer has
    takes its default (an empty list for ``tags``).  Tombstones keep null
    fields.  ``defaults`` maps a field to a function returning its default
    column.
    """
    defaults = defaults or {}
    cols = []
    for name, kind in reader_fields:
        c = F.col(name) if name in decoded.columns else F.lit(None).cast(_spark_type(kind))
        if name in defaults:
            c = F.when(F.col("status") == OK, F.coalesce(c, defaults[name]()))
        cols.append(c.alias(name))
    return decoded.select("key", "raw_key", "status", "schema_id", *cols,
                          "partition", "offset", "record_ts",
                          *[c for c in decoded.columns if c == HEADERS.name])
