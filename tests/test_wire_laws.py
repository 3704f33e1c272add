"""Laws of the wire jobs: every record has one outcome, quarantine agrees with
the summary, decoded rows cover the rest, and encoded records decode back."""

import pytest
from pyspark.sql import functions as F

from tagstream.plans import enrichment, wire
from tagstream.sources import avro_body
from tagstream.sources.tables import read_table


@pytest.fixture(scope="module")
def summary(spark, sf_small):
    return {(r.topic, r.outcome): r.records
            for r in wire.corrupt_frame_summary(spark, sf_small).collect()}


def test_outcomes_sum_to_table_rows(spark, sf_small, summary):
    for topic, table in (("session", "session_frames"), ("product", "product_frames")):
        total = sum(n for (t, _), n in summary.items() if t == topic)
        assert total == read_table(spark, sf_small, table).count()


def test_quarantine_matches_summary(spark, sf_small, summary):
    q = wire.quarantine_corrupt_frames(spark, sf_small)
    got = {(r.topic, r.reason): r["count"] for r in q.groupBy("topic", "reason").count().collect()}
    want = {k: n for k, n in summary.items()
            if k[1] not in ("null_value",) and not k[1].startswith("schema_")}
    assert got == want
    assert q.where(F.col("value_length") != F.length("value")).count() == 0


def test_decoded_rows_cover_good_records(spark, sf_small, summary):
    good = sum(n for (t, o), n in summary.items()
               if t == "session" and (o == "null_value" or o.startswith("schema_")))
    assert wire.decode_session_frames(spark, sf_small).count() == good
    assert wire.resolve_session_versions(spark, sf_small).count() == good
    p_good = sum(n for (t, o), n in summary.items()
                 if t == "product" and (o == "null_value" or o.startswith("schema_")))
    assert wire.resolve_product_versions(spark, sf_small).count() == p_good


def test_encoded_enriched_records_decode_back(spark, sf_small):
    fields = wire.enriched_fields(spark, sf_small)
    rows = wire.encode_enriched(enrichment.enriched_lookups(spark, sf_small), fields).collect()
    assert rows
    for r in rows:
        v = bytes(r.value)
        assert v[:5] == b"\x00" + (21).to_bytes(4, "big")
        assert avro_body.read_record(v, 5, fields) == {
            "sessionId": r.sessionId, "timestamp": r.timestamp, "productId": r.productId,
            "tags": list(r.tags)}
        assert bytes(r.key) == r.productId.encode("utf-8")
