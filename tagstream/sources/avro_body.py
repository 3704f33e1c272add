"""Avro binary bodies of flat records of strings and string arrays.

This is the per-record helper that the Spark frame decoder runs inside
Arrow-batched tasks (``sources.frames``); it only handles the two field types
the session and product schemas use and rejects any other type up front.

Encoding rules (Avro 1.x binary): a long is a zig-zag varint (7 bits per byte,
low group first, high bit set on every byte but the last); a string is a long
byte length and UTF-8 bytes; an array is a series of blocks, each a long item
count n followed by n items, where a negative count -n is followed by the
block's byte size, and a zero count ends the array.
"""

from __future__ import annotations

import json

STRING = "string"
STRING_ARRAY = "array<string>"


class BodyError(ValueError):
    """The body ends before the record is complete, or a length is invalid."""


def parse_record_schema(schema_json: str) -> list[tuple[str, str]]:
    """Field names and kinds of a flat Avro record schema.

    Raises ``ValueError`` for anything but string and array-of-string fields.
    """
    schema = json.loads(schema_json)
    if schema.get("type") != "record":
        raise ValueError("only record schemas are supported")
    fields = []
    for f in schema["fields"]:
        t = f["type"]
        if t == "string" or t == {"type": "string"}:
            fields.append((f["name"], STRING))
        elif isinstance(t, dict) and t.get("type") == "array" and t.get("items") == "string":
            fields.append((f["name"], STRING_ARRAY))
        else:
            raise ValueError(f"unsupported type for field {f['name']!r}: {t!r}")
    return fields


def read_long(buf: bytes, pos: int) -> tuple[int, int]:
    acc = shift = 0
    while True:
        if pos >= len(buf):
            raise BodyError("truncated varint")
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if not b & 0x80:
            if acc >> 64:
                raise BodyError("varint over 64 bits")
            return (acc >> 1) ^ -(acc & 1), pos
        shift += 7
        if shift > 63:
            raise BodyError("varint too long")


def read_string(buf: bytes, pos: int) -> tuple[str, int]:
    n, pos = read_long(buf, pos)
    if n < 0 or pos + n > len(buf):
        raise BodyError("string runs past the end")
    return buf[pos:pos + n].decode("utf-8", "replace"), pos + n


def read_string_array(buf: bytes, pos: int) -> tuple[list[str], int]:
    items: list[str] = []
    while True:
        n, pos = read_long(buf, pos)
        if n == 0:
            return items, pos
        if n < 0:
            n = -n
            _, pos = read_long(buf, pos)
        for _ in range(n):
            s, pos = read_string(buf, pos)
            items.append(s)


def read_record(buf: bytes, pos: int, fields: list[tuple[str, str]]) -> dict:
    """Decode one record body starting at ``pos``; trailing bytes are ignored."""
    out = {}
    for name, kind in fields:
        if kind == STRING:
            out[name], pos = read_string(buf, pos)
        else:
            out[name], pos = read_string_array(buf, pos)
    return out
