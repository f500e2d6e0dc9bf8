"""Physical plans: no pairing joins, no Python in table paths, pruned and filtered scans."""

import os

from hueline.plans import queries


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_plans_stay_in_the_jvm(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for name in ["enrich_distinct", "enrich_sql", "enrich_sql_fanout", "validate_event_lines", "reject_report",
                 "key_skew_report", "user_versions", "lookup_with_retries", "stream_enrich_sql_fanout"]:
        plan = _plan(getattr(queries, name)(spark, folder))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "ArrowEvalPython", "MapInPandas"):
            assert bad not in plan, (name, bad)


def test_user_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(queries.enrich_distinct(spark, os.path.join(data_dir, "sf0.001")))
    user_scan = [line for line in plan.splitlines() if "color_users" in line][0]
    assert "create_date" not in user_scan.split("ReadSchema")[1]


def test_index_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(queries.scan_index(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(index_name), EqualTo(index_name,color)]" in plan


def test_top_k_uses_a_bounded_sort(spark, data_dir):
    plan = _plan(queries.top_active_users(spark, os.path.join(data_dir, "sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_first_attempts_are_limited_before_the_shuffle(spark, data_dir):
    plan = _plan(queries.lookup_with_retries(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
