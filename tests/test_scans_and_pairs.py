"""Segmented scans and split pair generation equal their plain forms."""

import itertools

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tagstream.operators.ordered_scan import next_row, previous_row, running_max
from tagstream.operators.pairs import pairs_within_groups
from tagstream.sources.tables import read_table


@pytest.fixture(scope="module")
def log(spark, sf_mid):
    return (read_table(spark, sf_mid, "session_events")
            .select("partition", "offset", "timestamp").distinct())


@pytest.mark.parametrize("segment_size", [1, 1000, 1 << 40, None])
def test_running_max_matches_window(log, segment_size):
    w = Window.partitionBy("partition").orderBy("offset")
    want = log.withColumn(
        "m", F.max("timestamp").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    got = running_max(log, ["partition"], "offset", "timestamp", "m", inclusive=False,
                      segment_size=segment_size)
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert got.count() == want.count()


@pytest.mark.parametrize("segment_size", [1, 5000])
def test_previous_and_next_match_lag_and_lead(log, segment_size):
    w = Window.partitionBy("partition").orderBy("offset")
    want = log.select("partition", "offset",
                      F.lag("timestamp").over(w).alias("p"), F.lead("timestamp").over(w).alias("n"))
    got = next_row(previous_row(log, ["partition"], "offset", ["timestamp"], "prev",
                                segment_size),
                   ["partition"], "offset", ["timestamp"], "nxt", segment_size)
    got = got.select("partition", "offset", F.col("prev.timestamp").alias("p"),
                     F.col("nxt.timestamp").alias("n"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("block_size", [1, 2, 3, 1000])
def test_pairs_match_brute_force(spark, block_size):
    # Groups made up for the test, one much larger than the rest.
    groups = {"big": [f"p{i}" for i in range(23)], "small": ["a", "b", "c"], "one": ["z"]}
    members = spark.createDataFrame([(g, m) for g, ms in groups.items() for m in ms],
                                    "g string, item string")
    got = sorted(tuple(r) for r in pairs_within_groups(members, "g", "item",
                                                       block_size).collect())
    want = sorted((g, a, b) for g, ms in groups.items()
                  for a, b in itertools.combinations(sorted(ms), 2))
    assert got == want


def test_co_lookups_with_forced_blocks(spark, sf_small):
    from compare import assert_same
    from tagstream.plans import graphs
    assert_same(graphs.product_co_lookups(spark, sf_small, block_size=2), sf_small,
                graphs.PRODUCT_CO_LOOKUPS_SQL)
