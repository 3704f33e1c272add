"""Column-wise decoding of framed records whose fields are all strings.

Works on the Arrow buffers of a whole batch of values at once: zig-zag
varint lengths are decoded for every record in parallel with numpy, one field
at a time, and each field's bytes are gathered into a new Arrow array in one
step.  Statuses follow the same checks, in the same order, as the per-record
decoder in ``avro_body``; records that fail leave null fields.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tagstream.sources.avro_body import STRING

SHORT, BAD_MAGIC, UNKNOWN_SCHEMA, BAD_BODY, OK, NULL_VALUE = range(6)
_MAX_VARINT_BYTES = 10


def strings_only(schemas: dict[int, list]) -> bool:
    return all(kind == STRING for fields in schemas.values() for _, kind in fields)


def _buffers(values: pa.Array):
    values = values.cast(pa.binary()) if values.type != pa.binary() else values
    n = len(values)
    _, off_buf, data_buf = values.buffers()
    offsets = np.frombuffer(off_buf, dtype=np.int32)[values.offset: values.offset + n + 1]
    data = (np.frombuffer(data_buf, dtype=np.uint8) if data_buf is not None
            else np.zeros(0, dtype=np.uint8))
    valid = ~np.asarray(values.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    return offsets.astype(np.int64), data, valid


def _read_varints(data: np.ndarray, pos: np.ndarray, end: np.ndarray, ok: np.ndarray):
    """Decode one zig-zag varint per row at ``pos``; returns (value, new pos, ok)."""
    acc = np.zeros(len(pos), dtype=np.uint64)
    used = np.zeros(len(pos), dtype=np.int64)
    active = ok.copy()
    last = max(len(data) - 1, 0)
    for k in range(_MAX_VARINT_BYTES):
        if not active.any():
            break
        idx = pos + k
        inside = idx < end
        ok &= ~(active & ~inside)
        active &= inside
        b = data[np.minimum(idx, last)].astype(np.uint64) if len(data) else np.zeros(len(pos), np.uint64)
        if k == _MAX_VARINT_BYTES - 1:  # only one bit is left of 64
            ok &= ~(active & (b > 1))
            active &= b <= 1
        acc = np.where(active, acc | ((b & np.uint64(0x7F)) << np.uint64(7 * k)), acc)
        stop = active & ((b & np.uint64(0x80)) == 0)
        used = np.where(stop, k + 1, used)
        active &= ~stop
    ok &= ~active
    signed = (acc >> np.uint64(1)).astype(np.int64) ^ -(acc & np.uint64(1)).astype(np.int64)
    return signed, pos + used, ok


def _gather(data: np.ndarray, starts: np.ndarray, lens: np.ndarray, present: np.ndarray):
    """A binary Arrow array of data[starts:starts+lens] per row (null where not present)."""
    lens = np.where(present, lens, 0)
    total = int(lens.sum())
    out_offsets = np.zeros(len(lens) + 1, dtype=np.int32)
    np.cumsum(lens, out=out_offsets[1:])
    if total:
        idx = np.repeat(starts - out_offsets[:-1], lens) + np.arange(total)
        body = data[idx]
    else:
        body = np.zeros(0, dtype=np.uint8)
    validity = pa.array(present, type=pa.bool_()).buffers()[1]
    arr = pa.Array.from_buffers(pa.binary(), len(lens),
                                [validity if not present.all() else None,
                                 pa.py_buffer(out_offsets.tobytes()), pa.py_buffer(body.tobytes())],
                                null_count=int((~present).sum()))
    return arr


def decode_batch(values: pa.Array, schemas: dict[int, list], fields: list[str]):
    """Statuses (codes above), schema ids and string columns for a batch.

    Raises ``UnicodeDecodeError`` when some string is not valid UTF-8, so the
    caller can fall back to the per-record decoder with replacement.
    """
    offsets, data, valid = _buffers(values)
    n = len(valid)
    starts, ends = offsets[:-1], offsets[1:]
    lengths = ends - starts
    status = np.full(n, OK, dtype=np.int8)
    status[~valid] = NULL_VALUE
    short = valid & (lengths < 5)
    status[short] = SHORT
    live = valid & ~short
    last = max(len(data) - 1, 0)
    first = data[np.minimum(starts, last)] if len(data) else np.zeros(n, np.uint8)
    bad_magic = live & (first != 0)
    status[bad_magic] = BAD_MAGIC
    live &= ~bad_magic
    sid = np.zeros(n, dtype=np.int64)
    for i in range(1, 5):
        sid = (sid << 8) | (data[np.minimum(starts + i, last)].astype(np.int64) if len(data)
                            else 0)
    known = np.isin(sid, np.array(sorted(schemas), dtype=np.int64))
    status[live & ~known] = UNKNOWN_SCHEMA
    live &= known

    field_starts = {f: np.zeros(n, dtype=np.int64) for f in fields}
    field_lens = {f: np.zeros(n, dtype=np.int64) for f in fields}
    field_present = {f: np.zeros(n, dtype=bool) for f in fields}
    for schema_id, writer_fields in schemas.items():
        rows = np.flatnonzero(live & (sid == schema_id))
        if len(rows) == 0:
            continue
        pos, end = starts[rows] + 5, ends[rows]
        ok = np.ones(len(rows), dtype=bool)
        spans = []
        for name, _ in writer_fields:
            length, pos, ok = _read_varints(data, pos, end, ok)
            ok &= (length >= 0) & (length <= end - pos)
            if name in field_starts:
                spans.append((name, pos.copy(), length))
            pos = pos + np.where(ok, length, 0)
        status[rows[~ok]] = BAD_BODY
        good = rows[ok]
        for name, s, length in spans:
            field_starts[name][good] = s[ok]
            field_lens[name][good] = length[ok]
            field_present[name][good] = True

    columns = {}
    for f in fields:
        raw = _gather(data, field_starts[f], field_lens[f], field_present[f])
        columns[f] = raw.cast(pa.string())
    ids = np.where(np.isin(status, [OK, BAD_BODY]), sid, -1)
    return status, ids, columns
