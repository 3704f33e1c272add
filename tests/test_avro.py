"""Avro frames: fixed bytes, schema versions and corrupt values.

The records are the ones of the enrichment example; the hex bodies are
written out by hand from the Avro binary encoding rules.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagstream.functions.avro import encode_record
from tagstream.schemas import FRAMES
from tagstream.sources import avro_body, frames as fr

SESSION_BODY = ("06632D31" "1C6C6F6F6B75705F70726F64756374"
                "28323032362D30362D31325431303A30303A30305A"
                "3A73657373696F6E5F69643D732D313B70726F647563745F69643D313233")
PRODUCT_BODY = "06313233" "04" "0A7461672D61" "0A7461672D62" "00"
ENRICHED_BODY = ("06732D31" "28323032362D30362D31325431303A30303A30305A" "06313233"
                 "04" "0A7461672D61" "0A7461672D62" "00")

S = avro_body.STRING
A = avro_body.STRING_ARRAY
SESSION_V1 = [("customerId", S), ("eventType", S), ("timestamp", S), ("metadata", S)]
SESSION_V2 = [("channel", S)] + SESSION_V1
PRODUCT_V11 = [("productId", S)]
PRODUCT_V12 = [("productId", S), ("tags", A)]
PRODUCT_V13 = [("productId", S), ("brand", S), ("tags", A)]
ENRICHED = [("sessionId", S), ("timestamp", S), ("productId", S), ("tags", A)]
T0 = dt.datetime(2026, 6, 12, 10, 0, 0)


def frame(schema_id: int, body_hex: str) -> bytes:
    return b"\x00" + schema_id.to_bytes(4, "big") + bytes.fromhex(body_hex)


def test_encode_enriched_record_bytes(spark):
    df = spark.createDataFrame(
        [("s-1", "2026-06-12T10:00:00Z", "123", ["tag-a", "tag-b"])],
        "sessionId string, timestamp string, productId string, tags array<string>")
    got = df.select(encode_record(21, ENRICHED).alias("v")).first().v
    assert bytes(got) == frame(21, ENRICHED_BODY)


def test_encode_empty_tags_and_long_strings(spark):
    long_text = "x" * 300  # two-byte length varint
    df = spark.createDataFrame([("s", "t", long_text, [])],
                               "sessionId string, timestamp string, productId string, "
                               "tags array<string>")
    got = bytes(df.select(encode_record(21, ENRICHED).alias("v")).first().v)
    rec = avro_body.read_record(got, 5, ENRICHED)
    assert rec == {"sessionId": "s", "timestamp": "t", "productId": long_text, "tags": []}
    assert got.endswith(b"\x00") and got[5 + 2 + 2:5 + 2 + 2 + 2] == bytes([0xD8, 0x04])


def test_null_field_is_an_error(spark):
    df = spark.createDataFrame([(None, "t", "p", [])],
                               "sessionId string, timestamp string, productId string, "
                               "tags array<string>")
    with pytest.raises(Exception):
        df.select(encode_record(21, ENRICHED)).collect()


def test_read_fixed_bodies():
    assert avro_body.read_record(bytes.fromhex(SESSION_BODY), 0, SESSION_V1) == {
        "customerId": "c-1", "eventType": "lookup_product",
        "timestamp": "2026-06-12T10:00:00Z", "metadata": "session_id=s-1;product_id=123"}
    assert avro_body.read_record(bytes.fromhex(PRODUCT_BODY), 0, PRODUCT_V12) == {
        "productId": "123", "tags": ["tag-a", "tag-b"]}


def test_arrays_in_blocks_and_negative_counts():
    # two blocks of one item each
    two_blocks = bytes.fromhex("06313233" "02" "0A7461672D61" "02" "0A7461672D62" "00")
    assert avro_body.read_record(two_blocks, 0, PRODUCT_V12)["tags"] == ["tag-a", "tag-b"]
    # count -2 (zig-zag 03) followed by the block's byte size 12 (zig-zag 18)
    negative = bytes.fromhex("06313233" "03" "18" "0A7461672D61" "0A7461672D62" "00")
    assert avro_body.read_record(negative, 0, PRODUCT_V12)["tags"] == ["tag-a", "tag-b"]
    with pytest.raises(avro_body.BodyError):
        avro_body.read_record(bytes.fromhex("06313233" "04" "0A7461672D61"), 0, PRODUCT_V12)


def test_unsupported_schema_rejected():
    with pytest.raises(ValueError):
        avro_body.parse_record_schema('{"type":"record","name":"x","fields":'
                                      '[{"name":"n","type":"long"}]}')


def test_decode_statuses_and_versions(spark):
    schemas = {11: PRODUCT_V11, 12: PRODUCT_V12, 13: PRODUCT_V13}
    # Values made up for the test: good frames of each version, a tombstone
    # and one example of every kind of corruption.
    rows = [
        (b"123", frame(11, "06313233")),
        (b"123", frame(12, PRODUCT_BODY)),
        (b"123", frame(13, "06313233" "0261" "04" "0A7461672D61" "0A7461672D62" "00")),
        (b"123", None),
        (b"\xff", b""),
        (None, b"\x00\x00\x00"),
        (b"k", b'{"productId":"1"}'),
        (b"k", frame(99, PRODUCT_BODY)),
        (b"k", frame(12, "06313233" "04" "0A7461")),
    ]
    df = spark.createDataFrame([(k, v, 0, i, T0) for i, (k, v) in enumerate(rows)], FRAMES)
    out = {r.offset: r for r in fr.decode_frames(df, schemas).collect()}
    assert [out[i].status for i in range(len(rows))] == [
        "ok", "ok", "ok", "null_value", "short", "short", "bad_magic", "unknown_schema",
        "bad_body"]
    assert out[0].tags is None and out[1].tags == ["tag-a", "tag-b"]
    assert out[2].brand == "a" and out[2].tags == ["tag-a", "tag-b"]
    assert out[4].key == "�" and out[5].key is None
    resolved = {r.offset: r for r in fr.resolve_to_reader(
        fr.decode_frames(df, schemas), [("productId", S), ("tags", A)],
        {"tags": lambda: F.array().cast("array<string>")}).collect()}
    assert resolved[0].tags == [] and resolved[3].tags is None
