"""The metadata cascade on the example strings of its specification."""

import pytest
from pyspark.sql import functions as F

from tagstream.functions import metadata as md
from tagstream.functions.text import is_event_type, strip_control

# (metadata, product_id, session_id before the customer fallback)
CASES = [
    ("session_id=s-1;product_id=123", "123", "s-1"),
    ("sku=123", None, None),
    ("home", "home", "home"),
    ("  123 ", "123", "123"),
    ("", None, None),
    (" \t", None, None),
    (None, None, None),
    ('{"session_id":"s-1","product_id":"123"}', "123", "s-1"),
    ('{"product_id": 123 }', "123", None),
    ('{"product_id":null}', "null", None),
    ('{"product_id":""}', None, None),
    ('{"product_id": "", "x":{"product_id":"9"}}', None, None),
    ('{"product_id":"", "x":{"product_id":"9"}}', "9", None),
    ('{"a":{"product_id":"7"}}', "7", None),
    ('{"product_id":"a,b"}', "a", None),
    ('{"product_id":[1,2]}', "[1", None),
    ('{"PRODUCT_ID":"1"}', None, None),
    ("PRODUCT_ID : Ab&x=1", "Ab", None),
    ("product_id=1;product_id=2", "1", None),
    ('product_id=1 {"product_id":"2"}', "2", None),
    ('{"product_id":" "} product_id=5', "5", None),
    ('product_id="123"', '"123"', None),
    ("product_id=;x=1", None, None),
    ("product_id= session_id=s-1", "session_id=s-1", "s-1"),
    ("/p?product_id=1", None, None),
    ("/p?a=b&product_id=1%202", "1%202", None),
    ("old_product_id=1", None, None),
    ("{}", "{}", "{}"),
    ("red shoes", "red shoes", "red shoes"),
    ("product_id=\u2003", None, None),
    ("product_id=\u00a0", "\u00a0", None),
]


@pytest.fixture(scope="module")
def extracted(spark):
    df = spark.createDataFrame([(i, m) for i, (m, _, _) in enumerate(CASES)],
                               "i int, metadata string")
    rows = df.select("i", md.product_id(F.col("metadata")).alias("p"),
                     md.metadata_session_id(F.col("metadata")).alias("s")).collect()
    return {r.i: (r.p, r.s) for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_cascade(extracted, i):
    meta, product, session = CASES[i]
    assert extracted[i] == (product, session), meta


def test_session_id_falls_back_to_customer_then_empty(spark):
    df = spark.createDataFrame(
        [("sku=1", "c-1"), ("sku=1", None), ("sku=1", ""), (None, None)],
        "metadata string, customerId string")
    v = F.struct("customerId", F.lit("lookup_product").alias("eventType"),
                 F.lit("t").alias("timestamp"), "metadata")
    got = [r[0] for r in df.select(md.session_id(v)).collect()]
    assert got == ["c-1", "", "", ""]


def test_event_type_test(spark):
    # Spellings made up for the test: padding, case, Kelvin sign, decoys.
    cases = [("lookup_product", True), (" LOOKUP_PRODUCT ", True), ("\tLookup_Product\n", True),
             ("loo\u212aup_product", True), ("\x00lookup_product\x1f", True),
             ("lookup_product\u00a0", False), ("\u200blookup_product", False),
             ("lookup-product", False), ("lookup_products", False), ("LOOKUP PRODUCT", False),
             ("page_view", False), ("", False), (None, False)]
    df = spark.createDataFrame(cases, "t string, want boolean")
    got = df.select("want", is_event_type(F.col("t")).alias("got")).collect()
    assert all(r.got == r.want for r in got), [(c, r.got) for c, r in zip(cases, got)]


def test_strip_control_keeps_no_break_space(spark):
    df = spark.createDataFrame([("\x00\t x \n",), (" x",)], "s string")
    assert [r[0] for r in df.select(strip_control("s")).collect()] == ["x", " x"]
