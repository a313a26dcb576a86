"""Plan shape: filters reach the scan, wide text columns are pruned, dimensions
broadcast, no Python in the rollup plans, and results do not depend on
partitioning."""

from __future__ import annotations

import pytest

from tests.helpers import rows_of
from tracewise.operators import anomalies as A
from tracewise.operators import rollups
from tracewise.sources.tables import read_table, with_ts_date
from tracewise.sources.versions import read_version


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.fixture()
def traces(spark, tables):
    return read_table(spark, tables, "traces")


def test_window_filter_is_pushed_to_the_scan(traces):
    plan = optimized(rollups.cost_by_model(traces))
    assert "PushedFilters: [IsNotNull(ts), GreaterThan(ts," in plan


def test_dimension_joins_broadcast(spark, tables, traces):
    departments = read_table(spark, tables, "departments")
    use_cases = read_table(spark, tables, "use_cases")
    plan = optimized(rollups.cost_by_use_case(traces, departments, use_cases))
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_no_python_in_rollups_and_detection(traces):
    for df in (rollups.usage_totals(traces), A.detect(traces), A.backfill(traces)):
        plan = executed(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_day_partitions_prune(spark, tables, tmp_path):
    path = str(tmp_path / "traces")
    with_ts_date(read_table(spark, tables, "traces")).write.partitionBy("ts_date").parquet(path)
    stored = spark.read.parquet(path)
    plan = optimized(rollups.cost_by_day(stored))
    assert "PartitionFilters: [isnotnull(ts_date" in plan


def test_results_do_not_depend_on_partitioning(spark, traces):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of(A.detect(traces).toPandas())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of(A.detect(traces.repartition(7)).toPandas())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_rollups_reconcile_with_totals(spark, traces):
    totals = rollups.usage_totals(traces).first()
    by_model = rollups.cost_by_model(traces).toPandas()
    by_day = rollups.cost_by_day(traces).toPandas()
    assert by_model["calls"].sum() == totals["calls"] == by_day["calls"].sum()
    assert abs(by_model["cost"].sum() - totals["cost"]) < 1e-6
    assert abs(by_day["cost"].sum() - totals["cost"]) < 1e-6


def test_days_are_utc_whatever_the_session_zone(spark, tables):
    from tests.helpers import assert_same, duck
    from tracewise.plans import spend

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert_same(spend.cost_by_day(spark, tables), duck(tables), rollups.COST_BY_DAY_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_loaded_table_declared_unique_skips_the_shuffle(spark, tables, tmp_path):
    from tests.helpers import rows_of
    from tracewise.plans import ingestion

    path = str(tmp_path / "loaded")
    ingestion.load_traces(read_table(spark, tables, "traces"), path)
    loaded = read_version(spark, path, ingestion.LOADED_SCHEMA)
    before = rows_of(A.detect(read_table(spark, tables, "traces")).toPandas())
    spark.conf.set(rollups.UNIQUE_IDS_CONF, "true")
    try:
        plan = executed(rollups.cost_by_model(loaded))
        after = rows_of(A.detect(loaded).toPandas())
        daily = rows_of(rollups.daily_rollup(loaded).toPandas())
    finally:
        spark.conf.unset(rollups.UNIQUE_IDS_CONF)
    assert plan.count("Exchange hashpartitioning(id") == 0
    assert after == before
    assert daily == rows_of(rollups.daily_rollup(read_table(spark, tables, "traces")).toPandas())


def test_top_k_selections_stay_bounded(traces):
    # The 100 worst spikes: a top-k, never a full sort of the window.
    assert "TakeOrderedAndProject" in executed(A.latency_spikes(traces))
    # The replay's per-run top 100 is limited within each task before its shuffle.
    assert "WindowGroupLimit" in executed(A.backfill(traces, "2026-05-25 01:00:00"))


def test_jobs_write_below_the_shared_checkpoint_folder(spark):
    from tracewise.session import checkpoint_dir, work_dir

    shared = spark.sparkContext.getCheckpointDir()
    first, second = work_dir(spark, "job"), work_dir(spark, "job")
    assert checkpoint_dir(spark) == shared.rstrip("/")
    assert first.startswith(shared) and second.startswith(shared) and first != second
