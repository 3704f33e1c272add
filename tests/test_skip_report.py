"""The report of skipped records while a stream runs."""

import logging

from pyspark.sql import functions as F

from compare import spark_rows
from tagstream.plans import streams, wire
from tagstream.schemas import SESSION_SUBJECT
from tagstream.session import new_work_dir
from tagstream.sources import frames as fr
from tagstream.sources.tables import read_table
from tagstream.streaming import skip_report

COLUMNS = skip_report.REPORT.fieldNames()


def counted(spark, table_dir, topic):
    return skip_report.skip_counts(wire.decoded_log(spark, table_dir, topic), topic)


def test_report_of_both_logs(spark, sf_small):
    got = streams.skipped_records_live(spark, sf_small)
    want = counted(spark, sf_small, "session").unionByName(counted(spark, sf_small, "product"))
    assert spark_rows(got, COLUMNS) == spark_rows(want, COLUMNS)
    bad = wire.quarantine_corrupt_frames(spark, sf_small).groupBy("topic").count()
    sums = got.groupBy("topic").agg(F.sum("skipped").alias("count"))
    assert spark_rows(sums, ["topic", "count"]) == spark_rows(bad, ["topic", "count"])


def test_repeated_batch_counts_once(spark, sf_small):
    path = new_work_dir(spark, "skips")
    frames = read_table(spark, sf_small, "session_frames")
    write = skip_report.report_writer(spark, "session", lambda: fr.load_registry(spark, sf_small, SESSION_SUBJECT), path)
    batches = [frames.where(F.col("offset") % 3 == i) for i in range(3)]
    seen = frames.limit(0)
    for i, batch in enumerate(batches):
        write(batch, i)
        write(batch, i)  # as after a crash before the batch was committed
        seen = seen.unionByName(batch)
        so_far = skip_report.skip_counts(
            fr.decode_frames(seen, fr.load_registry(spark, sf_small, SESSION_SUBJECT)), "session")
        assert spark_rows(skip_report.read_report(spark, path, ["session"]), COLUMNS) == spark_rows(so_far, COLUMNS)
    assert skip_report.read_report(spark, path, ["product"]).collect() == []


def test_each_skipped_record_is_logged(caplog):
    import pyarrow as pa
    batch = pa.RecordBatch.from_pydict({"partition": [1, 1, 2], "offset": [5, 6, 7],
                                        "status": [fr.OK, fr.BAD_MAGIC, fr.NULL_VALUE]})
    with caplog.at_level(logging.WARNING):
        assert list(fr.skips_logged(iter, "session")([batch])) == [batch]
    assert [r.getMessage() for r in caplog.records] == ["skipped session record at partition 1 offset 6: bad_magic"]
