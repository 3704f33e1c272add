"""Behaviour of the lookup filter and the enrichment where a rule decides:
null keys, ties in time, product ids that differ from their key, copies.
All records are made up for the test."""

import datetime as dt

from tagstream.operators import changelog as cl
from tagstream.operators import enrich as en
from tagstream.operators import lookups as lk
from tagstream.schemas import PRODUCT_CHANGES, SESSION_EVENTS

NOON = dt.datetime(2026, 3, 5, 12)


def _at(seconds):
    return NOON + dt.timedelta(seconds=seconds)


def _lookup(offset, seconds, product, key="k", session="visit-9"):
    metadata = f'{{"session_id":"{session}","product_id":"{product}"}}'
    return (key, ("C0000000777", "Lookup_Product\t", "1772712000000", metadata), 3, offset, _at(seconds))


def _enriched(spark, lookups, changes):
    got = en.enrich_asof(en.lookup_rows(spark.createDataFrame(lookups, SESSION_EVENTS)),
                         cl.change_records(spark.createDataFrame(changes, PRODUCT_CHANGES)))
    return {r.offset: (r.key, r.productId, r.tags) for r in got.collect()}


def test_a_change_wins_a_tie_with_a_lookup(spark):
    changes = [("SKU-7", ("SKU-7", ["old"]), 0, 1, _at(0)), ("SKU-7", ("SKU-7", ["new"]), 0, 2, _at(60)),
               ("SKU-7", None, 0, 3, _at(90))]
    lookups = [_lookup(i, s, "SKU-7") for i, s in enumerate((-1, 0, 59, 60, 89, 90, 500))]
    assert {o: tags for o, (_, _, tags) in _enriched(spark, lookups, changes).items()} == {
        1: ["old"], 2: ["old"], 3: ["new"], 4: ["new"]}


def test_the_record_key_names_the_product(spark):
    changes = [("SKU-8", ("OLD-8", ["a", "a"]), 0, 1, _at(0)), ("SKU-9", (None, None), 0, 2, _at(0)),
               (None, ("SKU-1", ["lost"]), 0, 3, _at(0))]
    lookups = [_lookup(1, 5, "SKU-8", key=None), _lookup(2, 5, "OLD-8"), _lookup(3, 5, "SKU-9"),
               _lookup(4, 5, "SKU-1")]
    assert _enriched(spark, lookups, changes) == {1: ("SKU-8", "SKU-8", ["a", "a"]), 3: ("SKU-9", "SKU-9", [])}


def test_a_higher_offset_wins_over_an_older_time(spark):
    changes = [("SKU-7", ("SKU-7", ["first"]), 0, 1, _at(100)), ("SKU-7", ("SKU-7", ["second"]), 0, 2, _at(40))]
    got = _enriched(spark, [_lookup(1, 50, "SKU-7"), _lookup(2, 100, "SKU-7")], changes)
    assert got == {2: ("SKU-7", "SKU-7", ["second"])}


def test_records_without_value_or_type_are_not_lookups(spark):
    log = spark.createDataFrame([("a", None, 0, 0, NOON), ("b", ("c", None, "t", "m"), 0, 1, NOON),
                                 ("c", ("c", "lookup product", "t", "m"), 0, 2, NOON), _lookup(3, 0, "x")],
                                SESSION_EVENTS)
    assert [r.offset for r in lk.filter_event_type(log).collect()] == [3]
    flat = lk.session_records(log).select("offset", lk.is_lookup_flat().alias("found")).collect()
    assert {r.offset: r.found for r in flat} == {0: False, 1: False, 2: False, 3: True}


def test_copies_count_once_and_resends_twice(spark):
    log = spark.createDataFrame([_lookup(5, 0, "x"), _lookup(5, 0, "x"), _lookup(9, 0, "x")], SESSION_EVENTS)
    assert sorted(r.offset for r in lk.filter_event_type(log).collect()) == [5, 9]


def test_replay_reads_from_positions(spark):
    from tagstream.plans import sessions
    # Two log partitions: a late record after the start counts, an
    # early-offset record after the instant does not.
    v = ("c", "lookup_product", "t", "product_id=1")
    day = dt.datetime(2026, 6, 12)
    rows = [("a", v, 0, 1, day.replace(hour=10)), ("a", v, 0, 2, day.replace(hour=12)),
            ("a", v, 0, 3, day.replace(hour=9)), ("a", v, 1, 1, day.replace(hour=13)),
            ("a", v, 1, 2, day.replace(hour=1))]
    log = spark.createDataFrame(rows, SESSION_EVENTS)
    starts = sessions.replay_start_offsets(
        log.selectExpr("partition", "offset", "timestamp AS record_ts"), "2026-06-12T11:00:00Z")
    positions = sessions.start_positions(starts)
    assert positions == {0: 2, 1: 1}
    got = sorted((r.partition, r.offset) for r in
                 sessions.replay_from_offsets(log, positions).collect())
    assert got == [(0, 2), (0, 3), (1, 1), (1, 2)]
    assert sessions.kafka_starting_offsets("s", positions) == '{"s": {"0": 2, "1": 1}}'
