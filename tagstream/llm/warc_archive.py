"""WARC archives of web pages, with an index that finds records by byte range.

Tasks write gzip archives, one member per record, and return an index row for
each: file, offset, length, URL and digest.  A reader selects index rows,
sorts them by place, and fetches neighbours in one request.  Pages with equal
payloads are stored once; the others are revisit records that name it.

Archives are written and read with ``pyarrow.fs``, so the folder may lie in any
store that it opens and that all executors reach.  A task that is run again
writes a new file, and only files of finished tasks are in the index.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tagstream.llm.small_tables import broadcast_if_small
from tagstream.plans.common import written

#: Repeated payloads whose digests may be broadcast (about 100 bytes each).
BROADCAST_DIGESTS = 100_000
#: Records in one stretch of so many bytes are fetched by one task ...
STRETCH_BYTES = 8 << 20
#: ... and in one request, unless more than this lies between them.
GAP_BYTES = 64 << 10
_INDEX = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
                    ("url", pa.string()), ("digest", pa.string())])
_RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                      ("refers_to", pa.int64()), ("payload_digest", pa.string()),
                      ("payload_bytes", pa.int64()), ("payload", pa.binary())])
_PAGE = "urn:page:"
_GZIP = 16 + zlib.MAX_WBITS


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", folder))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header(text: str) -> str:
    """A header value on one line: control characters are percent-encoded."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", text)


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str,
            original: int | None, date: str) -> bytes:
    """One record, compressed: a response, or a revisit of page ``original``."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    name = "" if page_id is None else page_id
    lines = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
             f"WARC-Record-ID: <{_PAGE}{name}>", f"WARC-Date: {date}",
             "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {_header(url)}")
    if original is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{_PAGE}{original}>"]
        payload = b""
    lines.append(f"Content-Length: {len(http) + len(payload)}")
    packer = zlib.compressobj(3, wbits=_GZIP)
    head = "\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n"
    return packer.compress(head + http + payload + b"\r\n\r\n") + packer.flush()


def _parse(member: bytes) -> tuple:
    """The columns of ``_RECORDS`` from one compressed record."""
    head, _, rest = zlib.decompress(member, _GZIP).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    page = lambda name: int(s) if (s := fields.get(name, "")[len(_PAGE) + 1:-1]) else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or _digest(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (page("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"],
            page("WARC-Refers-To"), digest, size, None if revisit else payload)


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, least_bytes: int = 0,
                   id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html") -> DataFrame:
    """Write one record per page into archives under ``folder`` and return the index.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest id is stored, and the others refer to it; shorter payloads are all
    stored.  A null payload is empty, a null URL is left out.  A page without
    an id refers to a stored page but is never referred to.  Rows that repeat
    an id are records like others.
    """
    payload = F.coalesce(F.col(payload_column), F.lit(""))
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"),
                        payload.alias("payload"), F.sha1(payload.cast("binary")).alias("sha1"))
    repeated = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("sha1")
                .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
                .where("n > 1 and original is not null").select("sha1", "original"))
    repeated = broadcast_if_small(written(spark, repeated, "warc-repeated"), BROADCAST_DIGESTS)
    rows = rows.join(repeated, "sha1", "left").select(
        "page_id", "url", "payload",
        F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).alias("original"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = _open(folder)
        name, out, offset = f"{uuid4().hex}.warc.gz", None, 0
        try:
            for batch in batches:
                index = []
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    if out is None:
                        store.create_dir(top)
                        out = store.open_output_stream(f"{top}/{name}", compression=None)
                    body = row[2].encode()
                    digest = _digest(body)
                    record = _record(row[0], row[1], body, digest, row[3], date)
                    out.write(record)
                    index.append((name, offset, len(record), row[1], digest))
                    offset += len(record)
                if index:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(zip(*index), _INDEX)], schema=_INDEX)
        finally:
            if out is not None:
                out.close()

    return written(spark, rows.mapInArrow(run, from_arrow_schema(_INDEX)), "warc-index")


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """The records that the index rows ``selected`` point to, in any order.

    ``payload`` is null for revisits; their size and digest are those of the
    payload that they refer to.  Every stored payload is checked against its
    digest.  No index rows, no records.
    """
    stretches = (selected.groupBy("file", F.floor(F.col("offset") / STRETCH_BYTES).alias("stretch"))
                 .agg(F.array_sort(F.collect_list(F.struct("offset", "length"))).alias("places"))
                 .select("file", "places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = _open(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{top}/{row['file']}") as archive:
                    for places in _requests([(p["offset"], p["length"]) for p in row["places"]]):
                        start = places[0][0]
                        data = archive.read_at(places[-1][0] + places[-1][1] - start, start)
                        found = [_parse(data[o - start:o - start + n]) for o, n in places]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, f.type) for c, f in zip(zip(*found), _RECORDS)], schema=_RECORDS)

    return stretches.mapInArrow(run, from_arrow_schema(_RECORDS))


def _requests(places: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Sorted (offset, length) places in groups without wide gaps."""
    group: list[tuple[int, int]] = []
    for place in places:
        if group and place[0] - sum(group[-1]) > GAP_BYTES:
            yield group
            group = []
        group.append(place)
    if group:
        yield group
