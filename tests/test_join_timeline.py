"""Which product version a lookup sees: as-of, snapshot and stateful streaming
on one hand-made timeline (made up for the test)."""

import datetime as dt

import pytest

from tagstream.operators import changelog as cl
from tagstream.operators import enrich as en
from tagstream.schemas import PRODUCT_CHANGES, SESSION_EVENTS
from tagstream.streaming.held_versions import (HELD_SCHEMA, KIND_CHANGE, KIND_LOOKUP, batch_versions,
                                               batch_writer, enrich_batch)

DAY = dt.datetime(2026, 3, 1)


def at(h):
    return DAY + dt.timedelta(hours=h)


# (hour, key, value) product changes, offsets rising with time
CHANGES = [
    (2, "p1", ("p1", ["a"])),
    (4, "p1", ("p1", ["b", "a", "b"])),
    (5, "p1", None),
    (7, "p1", ("p1", [])),
    (9, "p2", ("other", ["z"])),
    (12, None, ("x", ["q"])),
    (14, "p3", ("p3", ["new"])),
    (13, "p3", ("p3", ["late-stamped"])),   # later offset, earlier record time
]
# (hour, product id in metadata)
LOOKUPS = [(1, "p1"), (3, "p1"), (4, "p1"), (6, "p1"), (8, "p1"), (10, "p2"), (11, "other"),
           (13.5, "p3"), (14, "p3"), (8, "p1")]

ASOF = {0: None, 1: ["a"], 2: ["b", "a", "b"], 3: None, 4: [], 5: ["z"], 6: None,
        7: None, 8: ["late-stamped"], 9: []}
SNAPSHOT = {0: [], 1: [], 2: [], 3: [], 4: [], 5: ["z"], 6: None, 7: ["late-stamped"],
            8: ["late-stamped"], 9: []}


@pytest.fixture(scope="module")
def logs(spark):
    changes = spark.createDataFrame(
        [(k, v, 0, 10 * i, at(h)) for i, (h, k, v) in enumerate(CHANGES)], PRODUCT_CHANGES)
    sessions = spark.createDataFrame(
        [("c", ("c", "lookup_product", f"t{i}", f"product_id={p}"), 1, i, at(h))
         for i, (h, p) in enumerate(LOOKUPS)], SESSION_EVENTS)
    return sessions, changes


@pytest.mark.parametrize("bucket_seconds", [60, 3600, 86400, None])
@pytest.mark.parametrize("segment_size", [1, 1 << 20, None])
def test_asof(logs, bucket_seconds, segment_size):
    sessions, changes = logs
    out = en.enrich_asof(en.lookup_rows(sessions), cl.change_records(changes),
                         bucket_seconds=bucket_seconds, segment_size=segment_size).collect()
    got = {r.offset: r.tags for r in out}
    assert got == {i: t for i, t in ASOF.items() if t is not None}
    assert all(r.key == r.productId == LOOKUPS[r.offset][1] for r in out)


def test_snapshot(logs):
    sessions, changes = logs
    out = en.enrich_snapshot(en.lookup_rows(sessions),
                             cl.change_records(changes, dedupe=False)).collect()
    assert {r.offset: r.tags for r in out} == {i: t for i, t in SNAPSHOT.items()
                                               if t is not None}


def test_miss_reasons(logs):
    sessions, changes = logs
    misses = en.miss_reasons(en.lookup_rows(sessions, keep_unkeyed=True),
                             cl.change_records(changes)).collect()
    assert {r.offset: r.reason for r in misses} == {
        0: "unknown_product", 3: "deleted", 6: "unknown_product", 7: "unknown_product"}


def test_batches_follow_held_versions(spark, tmp_path):
    schema = ("kind int, key string, partition int, offset long, record_ts timestamp, tombstone boolean, "
              "tags array<string>, sessionId string, timestamp string")
    change = lambda off, hour, tomb, tags: (KIND_CHANGE, "p", 0, off, at(hour), tomb, tags, None, None)
    lookup = lambda off, hour, key="p": (KIND_LOOKUP, key, 1, off, at(hour), None, None, "s", "t")
    seen = {}
    write = batch_writer(spark, str(tmp_path / "versions"), lambda rows, nr: seen.update(
        {nr: {r.offset: r.tags for r in rows.collect()}}))
    batches = [
        ([lookup(1, 10), change(1, 20, False, ["a"]), lookup(2, 20), lookup(2, 20)], {2: ["a"]}),
        ([lookup(3, 5)], {3: ["a"]}),  # late: it sees the held version
        ([change(2, 30, True, None), lookup(4, 31)], {}),
        ([change(3, 25, False, ["b"]), lookup(5, 29), lookup(6, 30)], {6: ["b"]}),  # stamped late
        ([change(1, 20, False, ["a"]), lookup(7, 40)], {7: ["b"]}),  # landed again
        ([lookup(8, 40, "q")], {}),
    ]
    for nr, (rows, want) in enumerate(batches):
        for _ in range(1 + (nr == 3)):  # one batch is run again, as after a crash
            write(spark.createDataFrame(rows, schema), nr)
            assert seen[nr] == want, nr


def test_a_hot_product_is_spread_over_hours(spark):
    rows = spark.range(10).selectExpr("1 kind", "'p' key", "0 partition", "id offset", "timestamp_seconds(id) record_ts",
                                      "false tombstone", "array('a') tags", "'s' sessionId", "'t' timestamp")
    held = spark.createDataFrame([], HELD_SCHEMA)
    plan = enrich_batch(rows, batch_versions(rows, held))._jdf.queryExecution().toString()
    assert "_bucket" in plan and "Python" not in plan and "Pandas" not in plan
