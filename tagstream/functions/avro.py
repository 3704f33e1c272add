"""Avro binary encoding of flat records as Spark SQL expressions.

Strings and arrays of strings are all the output records need, and both
encode with plain column functions: a zig-zag varint length, the UTF-8 bytes,
and for arrays one block (item count, items, a closing 0).  Encoding therefore
stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes of a varint: 10 cover any 64-bit zig-zag value; lengths and counts
# (below 2**31, so zig-zag values below 2**32) need at most 5.
_MAX_VARINT_BYTES = 10
_LENGTH_VARINT_BYTES = 5


def varint(z: Column, max_bytes: int = _MAX_VARINT_BYTES) -> Column:
    """Unsigned LEB128 bytes of a non-negative long ``z`` (already zig-zagged)."""
    hex_parts = []
    for i in range(max_bytes):
        rest = F.shiftrightunsigned(z, 7 * i)
        group = rest.bitwiseAND(F.lit(0x7F))
        more = F.shiftrightunsigned(z, 7 * (i + 1)) != 0
        byte = F.when(more, group.bitwiseOR(F.lit(0x80))).otherwise(group)
        part = F.lpad(F.hex(byte), 2, "0")
        hex_parts.append(part if i == 0 else F.when(rest != 0, part).otherwise(F.lit("")))
    return F.unhex(F.concat(*hex_parts))


def zigzag(n: Column) -> Column:
    n = n.cast("long")
    return F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))


def avro_long(n: Column) -> Column:
    return varint(zigzag(n))


def avro_length(n: Column) -> Column:
    """A non-negative length or count (below 2**31) as an Avro long."""
    return varint(F.shiftleft(n.cast("long"), 1), _LENGTH_VARINT_BYTES)


def avro_string(s: Column, field: str = "field") -> Column:
    """Length-prefixed UTF-8 bytes; a null is an error (fields are required)."""
    b = s.cast("binary")
    enc = F.concat(avro_length(F.octet_length(b)), b)
    return F.when(s.isNull(), F.raise_error(F.lit(f"null in required Avro field {field}"))
                  ).otherwise(enc)


def avro_string_array(a: Column, field: str = "field") -> Column:
    """One block holding every item, then the closing 0; an empty array is one 0 byte."""
    items = F.aggregate(F.transform(a, lambda x: avro_string(x, field)),
                        F.lit(bytearray()), lambda acc, x: F.concat(acc, x))
    enc = F.when(F.size(a) == 0, F.lit(bytearray(b"\x00"))).otherwise(
        F.concat(avro_length(F.size(a)), items, F.lit(bytearray(b"\x00"))))
    return F.when(a.isNull(), F.raise_error(F.lit(f"null in required Avro field {field}"))
                  ).otherwise(enc)


def frame_header(schema_id: int) -> Column:
    """Magic byte 0 and the 4-byte big-endian schema id."""
    return F.lit(bytearray(b"\x00" + int(schema_id).to_bytes(4, "big")))


def encode_record(schema_id: int, fields: list[tuple[str, str]]) -> Column:
    """The framed value of a record whose fields are columns of the same names."""
    parts = [frame_header(schema_id)]
    for name, kind in fields:
        parts.append(avro_string(F.col(name), name) if kind == "string"
                     else avro_string_array(F.col(name), name))
    return F.concat(*parts)
