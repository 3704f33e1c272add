"""The column-wise decoder agrees with the per-record decoder."""

import datetime as dt
import os
import random

import pytest

from compare import spark_rows
from tagstream.schemas import FRAMES, SESSION_SUBJECT
from tagstream.sources import frames as fr
from tagstream.sources.tables import read_table

COLS = ["key", "status", "schema_id", "value_length", "channel", "customerId", "eventType",
        "timestamp", "metadata", "partition", "offset", "record_ts"]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_same_as_per_record(spark, data_dir, folder):
    d = os.path.join(data_dir, folder)
    schemas = fr.load_registry(spark, d, SESSION_SUBJECT)
    frames = read_table(spark, d, "session_frames")
    a = fr.decode_frames(frames, schemas, columnar=True)
    b = fr.decode_frames(frames, schemas, columnar=False)
    assert spark_rows(a, COLS) == spark_rows(b, COLS)


def test_edge_values(spark):
    s = [("a", "string"), ("b", "string")]
    # Values made up for the test: each corruption, long and empty strings,
    # a varint running past the end, invalid UTF-8 (falls back per record).
    def frame(body: bytes, sid: int = 1) -> bytes:
        return b"\x00" + sid.to_bytes(4, "big") + body
    long_text = "é" * 200
    enc = long_text.encode()
    n = len(enc) * 2
    varint = bytes([(n & 0x7F) | 0x80, n >> 7])
    rows = [frame(b"\x02x" + varint + enc), frame(b"\x00\x00"), frame(b"\x02x"),
            frame(b"\x02x\xff"), frame(b"\x02x\x03"), None, b"", b"\x01abcd",
            frame(b"\x00\x00", 7), frame(b"\x02x\x02y" + b"trailing")]
    bad_utf8 = rows + [frame(b"\x02\xff\x00")]
    for values in (rows, bad_utf8):
        df = spark.createDataFrame(
            [(None, v, 0, i, dt.datetime(2026, 1, 1)) for i, v in enumerate(values)], FRAMES)
        a = fr.decode_frames(df, {1: s}, columnar=True)
        b = fr.decode_frames(df, {1: s}, columnar=False)
        cols = ["status", "schema_id", "value_length", "a", "b", "offset"]
        assert spark_rows(a, cols) == spark_rows(b, cols)
    got = {r.offset: (r.status, r.a, r.b) for r in fr.decode_frames(
        spark.createDataFrame([(None, v, 0, i, dt.datetime(2026, 1, 1))
                               for i, v in enumerate(rows)], FRAMES), {1: s}).collect()}
    assert got[0] == ("ok", "x", long_text) and got[1] == ("ok", "", "")
    assert [got[i][0] for i in range(2, 10)] == ["bad_body", "bad_body", "bad_body",
                                                 "null_value", "short", "bad_magic",
                                                 "unknown_schema", "ok"]


def test_any_bytes_give_one_status_per_record(spark):
    rng = random.Random(9)
    text, tags = [("a", "string"), ("b", "string")], [("a", "string"), ("tags", "array<string>")]
    # Random bytes made up for the test, most behind a valid header; ids up to
    # 2**32 - 1 and lengths near 2**63.
    huge = b"\x00\x00\x00\x00\x01" + b"\xfe" + b"\xff" * 8 + b"\x01"
    values = [b"\x00\xff\xff\xff\xffabc", b"\x00\x80\x00\x00\x00", huge, huge[:-1] + b"\x7e", huge[:-1]]
    for _ in range(3000):
        body = rng.randbytes(rng.randint(0, 24))
        values.append(rng.choice([b"", b"\x00", b"\x00\x00\x00\x00\x01", b"\x00\x00\x00\x00\x01\x02x"]) + body)
    frames = spark.createDataFrame([(None, v, 0, i, dt.datetime(2026, 1, 1)) for i, v in enumerate(values)], FRAMES)
    cols = ["status", "schema_id", "value_length", "a", "b", "offset"]
    by_column = spark_rows(fr.decode_frames(frames, {1: text}, columnar=True), cols)
    assert by_column == spark_rows(fr.decode_frames(frames, {1: text}, columnar=False), cols)
    for schemas in ({1: text}, {1: tags}):
        status = {r.offset: r.status for r in fr.decode_frames(frames, schemas).collect()}
        assert len(status) == len(values)
        assert [status[i] for i in range(5)] == ["unknown_schema"] * 2 + ["bad_body"] * 3
