"""Repairs of the published enrichment output and the published catalog."""

import datetime as dt

from pyspark.sql import functions as F

from compare import spark_rows
from tagstream.operators import changelog as cl
from tagstream.operators import enrich as en
from tagstream.plans import corrections, products
from tagstream.plans.common import product_log
from tagstream.plans.wire import PRODUCT_DEFAULTS, PRODUCT_READER
from tagstream.schemas import FRAMES, PRODUCT_CATALOG, PRODUCT_CHANGES, PRODUCT_SUBJECT, SESSION_EVENTS
from tagstream.session import new_work_dir
from tagstream.sources import frames as fr
from tagstream.sources.published import add_rows, read_published, replace_parts
from tagstream.sources.tables import read_table


def at(day, hour=0):
    return dt.datetime(2026, 3, day, hour)


def lookup(offset, product, day, hour=0):
    return ("c", ("c", "lookup_product", "t", f"product_id={product}"), 0, offset, at(day, hour))


def change(offset, product, tags, day, hour=0):
    return (product, None if tags is None else (product, tags), 0, offset, at(day, hour))


def rows_of(df):
    return sorted((r.offset, r.tags) for r in df.collect())


def test_added_rows_are_there_once_and_replaced_with_their_part(spark):
    folder, schema = new_work_dir(spark, "added"), "id int, day string, v string"
    table = lambda rows: spark.createDataFrame(rows, schema)
    read = lambda parts=None: sorted(tuple(r) for r in read_published(spark, folder, table([]).schema, parts).collect())
    add_rows(spark, folder, table([(1, "a", "x"), (2, "b", "x")]), ["id"], "day")
    add_rows(spark, folder, table([(1, "a", "new"), (3, "b", "y"), (4, "c", "y")]), ["id"], "day")
    add_rows(spark, folder, table([]), ["id"], "day")
    assert read() == [(1, "a", "x"), (2, "b", "x"), (3, "b", "y"), (4, "c", "y")]
    assert read(["b"]) == [(2, "b", "x"), (3, "b", "y")]
    replace_parts(spark, folder, table([(5, "b", "z")]), "day", ["b", "c"])
    assert read() == [(1, "a", "x"), (5, "b", "z")]
    add_rows(spark, folder, table([(3, "b", "y")]), ["id"], "day")
    assert read(["b"]) == [(3, "b", "y"), (5, "b", "z")]


def test_lost_lookups_get_the_first_version_that_came_later(spark):
    changes = cl.change_records(spark.createDataFrame([
        change(1, "late", None, 5), change(2, "late", ["x"], 4), change(3, "late", ["y"], 7),
        change(4, "known", ["k"], 1), change(5, "only-deleted", None, 5)], PRODUCT_CHANGES))
    lookups = en.lookup_rows(spark.createDataFrame([
        lookup(1, "late", 3), lookup(2, "late", 5), lookup(3, "known", 3), lookup(4, "only-deleted", 3),
        lookup(5, "never", 3)], SESSION_EVENTS))
    got = en.recoverable_lookups(lookups, en.effective_versions(changes))
    # The first version is stamped before the deletion ahead of it, so it counts from then on.
    assert [(r.offset, r.tags, r.known_from) for r in got.collect()] == [(1, ["x"], at(5))]


def test_late_changes_correct_only_what_they_alter(spark):
    log = spark.createDataFrame([lookup(10 * d + i, p, d, 12) for d in range(2, 9) for i, p in enumerate("abcd")],
                                SESSION_EVENTS)
    # a: a late version between two; b: late deletion; c: first version is late; d: none.
    late = [change(2, "a", ["late"], 4), change(5, "b", None, 6), change(6, "c", ["c"], 3)]
    early = [change(1, "a", ["old"], 1), change(3, "a", ["new"], 6), change(4, "b", ["b"], 1),
             change(7, "c", ["c"], 5), change(8, "d", ["d"], 1)]
    records = lambda rows: cl.change_records(spark.createDataFrame(rows, PRODUCT_CHANGES))
    lookups, everything = en.lookup_rows(log), records(early + late)
    folder = new_work_dir(spark, "corrected")
    corrections.add_enriched(spark, folder, en.enrich_asof(lookups, records(early)))
    correct = lambda: corrections.correct_published(spark, folder, log, everything, F.col("offset").isin(2, 5, 6))
    got = sorted((r.offset, r.change, r.tags) for r in correct().collect())
    assert got == [(32, "insert", ["c"]), (40, "update", ["late"]), (42, "insert", ["c"]), (50, "update", ["late"]),
                   (61, "delete", ["b"]), (71, "delete", ["b"]), (81, "delete", ["b"])]
    output = read_published(spark, folder, corrections.OUTPUT)
    assert rows_of(output) == rows_of(en.enrich_asof(lookups, everything))
    assert correct().collect() == []
    nothing = corrections.correct_published(spark, folder, log, everything, F.lit(False))
    assert nothing.collect() == []


def published_changes(spark, table_dir, records, first_offset):
    """Wire records decoded into changelog records after ``first_offset``."""
    offsets = F.monotonically_increasing_id() + first_offset
    frames = records.select("key", "value", F.lit(0).alias("partition"), offsets.alias("offset"),
                            F.lit(at(30)).alias("timestamp"))
    decoded = fr.decode_frames(spark.createDataFrame(frames.collect(), FRAMES),
                               fr.load_registry(spark, table_dir, PRODUCT_SUBJECT))
    assert decoded.where(~F.col("status").isin(fr.OK, fr.NULL_VALUE)).count() == 0
    r = fr.resolve_to_reader(decoded, PRODUCT_READER, PRODUCT_DEFAULTS)
    return r.select("key", (F.col("status") == fr.NULL_VALUE).alias("tombstone"), "productId", "tags",
                    "partition", "offset", "record_ts")


def test_published_catalog_becomes_the_live_table(spark, sf_small):
    changes = cl.change_records(product_log(spark, sf_small))
    catalog = read_table(spark, sf_small, "product_catalog")
    records = products.publish_catalog_changes(spark, sf_small)
    assert records.count() > 0
    top = changes.agg(F.max("offset")).first()[0] + 1
    after = cl.current_table(changes.unionByName(published_changes(spark, sf_small, records, top)))
    assert products.catalog_records(catalog, after).count() == 0
    want = catalog.select("key", F.coalesce("product_id", "key").alias("productId"))
    assert spark_rows(after, ["key", "productId"]) == spark_rows(want, ["key", "productId"])


def test_catalog_changes_by_hand(spark):
    row = lambda key, product, tags: (key, product, tags, 0, at(1))
    catalog = spark.createDataFrame([
        row("same", None, ["a", None]), row("order", "order", ["b", "a"]), row("id", "OLD-1", []),
        row("new", None, None)], PRODUCT_CATALOG)
    live = cl.current_table(cl.change_records(spark.createDataFrame([
        change(1, "same", [None, "a"], 1), change(2, "order", ["a", "b"], 1), change(3, "id", None, 1),
        change(4, "id", [], 1), change(5, "gone", ["x"], 1)], PRODUCT_CHANGES)))
    got = {r.key.decode(): (r.change, r.value and bytes(r.value)) for r in products.catalog_records(catalog, live).collect()}
    frame = b"\x00\x00\x00\x00\x0c"
    assert got == {"order": ("update", frame + b"\x0aorder\x04\x02b\x02a\x00"), "id": ("update", frame + b"\x0aOLD-1\x00"),
                   "new": ("insert", frame + b"\x06new\x00"), "gone": ("delete", None)}
