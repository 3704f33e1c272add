"""Plan shape: the batch jobs stay JVM-side, prune columns at the scan and
form no nested-loop or cartesian joins."""

import pytest

from tagstream.plans import enrichment, products, sessions

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                "FlatMapGroupsInPandas", "PythonUDF")
PAIR_NODES = ("BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    sessions.lookup_events, sessions.rekey_lookups_by_product, sessions.extract_product_ids,
    sessions.late_events, products.current_products, products.product_version_history,
    enrichment.enrich_asof_join, enrichment.enrich_snapshot_join,
    enrichment.session_lookup_summary])
def test_jvm_only_and_no_pair_joins(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert not any(n in plan for n in PYTHON_NODES), plan
    assert not any(n in plan for n in PAIR_NODES), plan


def test_lookup_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(sessions.derive_session_ids(spark, sf_small))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "eventType" not in schema and "metadata" in schema


def test_product_id_cascade_not_duplicated(spark, sf_small):
    # One JSON rule shows its capture twice (blank test and trim); a filter on
    # the extracted id that inlined the cascade again would show it four times.
    plan = _plan(sessions.rekey_lookups_by_product(spark, sf_small))
    assert plan.count("product_id\\E\"\\s*:") == 2


def test_asof_main_shuffle_is_by_key_and_time_bucket(spark, sf_small):
    import re

    from tagstream.operators import changelog as cl
    from tagstream.operators import enrich as en
    from tagstream.plans.common import product_log, session_log
    lookups = en.lookup_rows(session_log(spark, sf_small))
    changes = cl.change_records(product_log(spark, sf_small))
    df = en.enrich_asof(lookups, changes, bucket_seconds=3600, segment_size=1 << 20)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(key#\d+, _bucket#\d+", plan), plan


def test_segmented_scan_and_block_pairs_shuffle_on_pieces(spark, sf_small):
    import re

    from tagstream.operators import changelog as cl
    from tagstream.operators.ordered_scan import running_max
    from tagstream.operators.pairs import pairs_within_groups
    from tagstream.plans.common import product_log
    changes = cl.change_records(product_log(spark, sf_small))
    scan = running_max(changes, ["key"], "offset", "record_ts", "m", segment_size=1000)
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(key#\d+, _segment#\d+", plan), plan
    members = changes.where("tags IS NOT NULL").selectExpr("key", "explode(tags) AS tag").distinct()
    pairs = pairs_within_groups(members, "tag", "key", block_size=4)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    # Joined on (tag, block, block); tiny inputs may be broadcast instead of shuffled.
    assert re.search(r"\[tag#\d+, _x#\d+, _y#\d+\]", plan), plan
