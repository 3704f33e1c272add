"""Merges, backfills and upsert logs are idempotent and touch only what they own."""

import datetime as dt
import os

from pyspark.sql import functions as F

from compare import spark_rows
from tagstream.operators import changelog as cl
from tagstream.plans import enrichment, products
from tagstream.plans.common import product_log, session_log
from tagstream.schemas import PRODUCT_CHANGES, SESSION_EVENTS
from tagstream.session import new_work_dir
from tagstream.sources.published import read_published, replace_parts
from tagstream.sources.tables import read_table
from tagstream.streaming import jobs


def test_merge_twice_changes_nothing(spark, sf_small):
    catalog = read_table(spark, sf_small, "product_catalog")
    changes = cl.change_records(product_log(spark, sf_small), dedupe=False)
    table = new_work_dir(spark, "merge-test")
    replace_parts(spark, table, catalog)
    once = spark_rows(products.merge_into_published(spark, table, changes), catalog.columns)
    assert once != spark_rows(catalog, catalog.columns)
    # Readers follow, and a second merge leaves the table as it is.
    assert spark_rows(read_published(spark, table, catalog.schema), catalog.columns) == once
    assert spark_rows(products.merge_into_published(spark, table, changes), catalog.columns) == once


def _event(hour, day, product="p"):
    return ("c", ("c", "lookup_product", "t", f"product_id={product}"), 0, day * 100 + hour,
            dt.datetime(2026, 3, day, hour))


def test_backfill_replaces_its_whole_window_only(spark):
    table = new_work_dir(spark, "backfill-test")
    changes = cl.change_records(spark.createDataFrame(
        [("p", ("p", ["x"]), 0, 0, dt.datetime(2026, 3, 1))], PRODUCT_CHANGES))

    def backfill(events, start, end):
        log = spark.createDataFrame(events, SESSION_EVENTS)
        got = enrichment.backfill_window(spark, log, changes, start, end, table)
        return sorted((r.record_ts.day, r.record_ts.hour) for r in got.collect())

    events = [_event(h, d) for d in (2, 3, 4) for h in (1, 13)]
    everything = [(d, h) for d in (2, 3, 4) for h in (1, 13)]
    assert backfill(events, "2026-03-02T00:00:00Z", "2026-03-05T00:00:00Z") == everything
    assert backfill(events, "2026-03-02T00:00:00Z", "2026-03-05T00:00:00Z") == everything
    # From noon of the 2nd to noon of the 4th nothing is left; the halves outside stay.
    assert backfill([], "2026-03-02T12:00:00Z", "2026-03-04T12:00:00Z") == [(2, 1), (4, 13)]
    assert backfill(events, "2026-03-03T00:00:00Z", "2026-03-04T00:00:00Z") == [(2, 1), (3, 1), (3, 13), (4, 13)]


def test_backfill_of_nothing(spark):
    log, changes = spark.createDataFrame([], SESSION_EVENTS), spark.createDataFrame([], PRODUCT_CHANGES)
    got = enrichment.backfill_window(spark, log, cl.change_records(changes), "2026-03-02T00:00:00Z",
                                     "2026-03-05T00:00:00Z", new_work_dir(spark, "backfill-test"))
    assert got.collect() == []


def test_jobs_with_nothing_to_report_are_empty(spark, tmp_path):
    from tagstream.plans import sessions, wire
    from tagstream.schemas import TABLE_SCHEMAS
    session = [_event(1, 2)]
    change = [("p", ("p", ["x"]), 0, 0, dt.datetime(2026, 3, 1))]
    for name, rows in (("session_events", session), ("product_changes", change), ("session_frames", []),
                       ("product_frames", []), ("writer_schemas", [])):
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (sessions.validate_session_events, enrichment.lookup_miss_report, wire.quarantine_corrupt_frames):
        assert job(spark, str(tmp_path)).collect() == []


def test_upsert_log_replay_is_idempotent(spark, sf_small):
    changes = cl.change_records(product_log(spark, sf_small), dedupe=False)
    cols = ["key", "productId", "tags", "offset", "record_ts"]
    want = spark_rows(cl.current_table(changes), cols)
    for compact_every in (100, 2):
        path = new_work_dir(spark, "upsert-test")
        write = jobs.current_products_batch_writer(path, compact_every)
        for batch in range(5):
            write(changes.where(F.col("offset") % 5 == batch), batch)
        write(changes.where(F.col("offset") % 5 == 4), 4)  # replayed after a crash
        assert spark_rows(jobs.read_current_products(spark, path), cols) == want


def test_command_line_entry_runs(spark, sf_small):
    from tagstream.__main__ import main
    root = new_work_dir(spark, "cli")
    main(["--landing", sf_small, "--out", f"{root}/out", "--checkpoint", f"{root}/ck"])
    assert spark.read.parquet(f"{root}/out").count() > 0
    assert os.path.isdir(f"{root}/ck")
