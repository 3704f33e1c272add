"""Streams over tables that are stored as one file or as a folder of files."""

import pytest

from compare import spark_rows
from tagstream.plans import streams
from tagstream.schemas import TABLE_SCHEMAS
from tagstream.session import new_work_dir
from tagstream.sources.tables import read_table

STREAMS = [streams.skipped_records_live, streams.enrich_lookups_stream, streams.filter_lookups_keyed,
           streams.hourly_lookup_counts_stream, streams.read_session_log, streams.streaming_current_products]


@pytest.fixture(scope="module")
def in_folders(spark, sf_small):
    """The same tables, each a folder of several files."""
    root = new_work_dir(spark, "in-folders")
    for name in TABLE_SCHEMAS:
        read_table(spark, sf_small, name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_tables_in_folders_give_the_rows_of_single_files(spark, sf_small, in_folders, job):
    want = job(spark, sf_small)
    got = spark_rows(job(spark, in_folders), want.columns)
    assert got and got == spark_rows(want, want.columns)
