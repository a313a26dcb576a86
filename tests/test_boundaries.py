"""Thresholds, window edges and null rules, on small rows built by the tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of
from tracewise.functions.formatting import compact_count, grade_severity, thousands, usd_text
from tracewise.operators import anomalies as A
from tracewise.operators import rollups
from tracewise.sources.schemas import TRACES
from tracewise.sources.tables import read_table

AS_OF = datetime(2026, 6, 1, tzinfo=timezone.utc)


def trace(i, ts, **kw):
    row = {f.name: None for f in TRACES.fields}
    row.update(id=i, ts=ts, department_id=1, use_case_id=1, user_email=f"u{i}@example.com",
               model="v/m", provider="p", prompt="p", response="r", prompt_tokens=1,
               completion_tokens=1, total_tokens=2, cost_usd=Decimal("0.000001"),
               latency_ms=100, status="ok", meta="{}")
    row.update(kw)
    return row


def frame(spark, rows):
    return spark.createDataFrame(rows, TRACES)


def test_window_is_strict_and_unbounded(spark):
    rows = [trace(1, AS_OF - timedelta(days=7)), trace(2, AS_OF + timedelta(hours=3)),
            trace(3, AS_OF - timedelta(days=7) + timedelta(microseconds=1))]
    got = rollups.usage_totals(frame(spark, rows), AS_OF).first()
    assert got["calls"] == 2


def test_empty_window_gives_one_row_of_zeros(spark):
    got = rollups.usage_totals(frame(spark, [trace(1, AS_OF - timedelta(days=30))]), AS_OF)
    row = got.collect()
    assert len(row) == 1
    assert (row[0]["calls"], row[0]["cost"], row[0]["tokens"], row[0]["errors"]) == (0, 0.0, 0, 0)
    assert row[0]["avg_latency"] is None and row[0]["avg_hallucination"] is None


def test_copies_count_once_and_filtered_is_an_error(spark):
    t = AS_OF - timedelta(hours=1)
    rows = [trace(1, t, status="filtered"), trace(1, t, status="filtered"), trace(2, t)]
    got = rollups.usage_totals(frame(spark, rows), AS_OF).first()
    assert (got["calls"], got["errors"]) == (2, 1)


def test_latency_spike_thresholds(spark):
    t = AS_OF - timedelta(minutes=30)
    old = AS_OF - timedelta(days=2)
    rows = [trace(1, old, latency_ms=90), trace(2, old, latency_ms=110)]
    for i, lat in enumerate([130, 131, 150, 180, 10], start=10):
        rows.append(trace(i, t, latency_ms=lat, status="timeout"))
    spikes = A.latency_spikes(frame(spark, rows), AS_OF)
    graded = {r["trace_id"]: r["severity"] for r in A.spike_findings(spikes).collect()}
    assert graded == {11: "info", 12: "warn", 13: "critical"}


def test_no_spike_without_spread(spark):
    t = AS_OF - timedelta(minutes=30)
    rows = [trace(1, t, latency_ms=100), trace(2, t, latency_ms=100),
            trace(3, t, latency_ms=5000, status="error")]
    assert A.latency_spikes(frame(spark, rows), AS_OF).count() == 0


@pytest.mark.parametrize("scores,expected", [
    (["0.700"] * 10, None), (["0.701"] * 10, "warn"), (["0.800"] * 10, "critical"),
    (["0.900"] * 9 + [None], None)])
def test_hallucination_cluster_thresholds(spark, scores, expected):
    t = AS_OF - timedelta(hours=2)
    rows = [trace(i, t, hallucination_score=None if s is None else Decimal(s))
            for i, s in enumerate(scores)]
    found = A.cluster_findings(A.hallucination_clusters(frame(spark, rows), AS_OF)).collect()
    assert [r["severity"] for r in found] == ([] if expected is None else [expected])


@pytest.mark.parametrize("errs,total,expected", [
    (4, 20, None), (5, 20, "info"), (10, 20, "warn"), (16, 20, "critical"), (19, 19, None)])
def test_error_burst_thresholds(spark, errs, total, expected):
    t = datetime(2026, 5, 31, 22, 0, 5, tzinfo=timezone.utc)
    rows = [trace(i, t, status="error" if i < errs else "filtered") for i in range(total)]
    found = A.burst_findings(A.error_bursts(frame(spark, rows), AS_OF)).collect()
    assert [r["severity"] for r in found] == ([] if expected is None else [expected])


def test_burst_buckets_split_on_the_quarter_hour(spark):
    a = datetime(2026, 5, 31, 22, 14, 59, tzinfo=timezone.utc)
    b = datetime(2026, 5, 31, 22, 15, 0, tzinfo=timezone.utc)
    rows = [trace(i, a if i % 2 else b, status="error") for i in range(40)]
    got = A.error_bursts(frame(spark, rows), AS_OF).collect()
    assert sorted(r["total"] for r in got) == [20, 20]


def test_detection_context_and_z_cap(spark):
    t = AS_OF - timedelta(minutes=5)
    old = AS_OF - timedelta(days=1)
    rows = [trace(1, old, latency_ms=100), trace(2, old, latency_ms=100),
            trace(3, old, latency_ms=101), trace(4, t, latency_ms=10_000_000, status="timeout")]
    found = A.detect(frame(spark, rows), AS_OF).where(F.col("kind") == "latency_spike").first()
    assert found["z_score"] == Decimal("999.999") and found["severity"] == "critical"
    ctx = spark.range(1).select(F.from_json(F.lit(found["context"]),
                                            "model string, latency_ms int").alias("c")).first()
    assert ctx["c"]["latency_ms"] == 10_000_000


def test_kind_counts_include_zeros(spark):
    got = A.kind_counts(A.detect(frame(spark, [trace(1, AS_OF)]), AS_OF)).collect()
    assert [(r["kind"], r["n"]) for r in got] == [
        ("latency_spike", 0), ("hallucination_cluster", 0), ("error_burst", 0)]


@pytest.mark.parametrize("n,text", [
    (0, "0"), (950, "950"), (999, "999"), (1000, "1K"), (8300, "8.3K"), (12345, "12.3K"),
    (999940, "999.9K"), (999950, "1M"), (1_250_000, "1.3M"), (2_000_000_000, "2B"), (1_049_999_999, "1B"), (-1500, "-1.5K"),
    (7_450_000_000_000, "7.5T")])
def test_compact_counts(spark, n, text):
    got = spark.range(1).select(compact_count(F.lit(n)).alias("c")).first()["c"]
    assert got == text


def test_money_and_thousands(spark):
    row = spark.range(1).select(usd_text(F.lit(Decimal("1234.505"))).alias("a"),
                                usd_text(F.lit(Decimal("0.004"))).alias("b"),
                                thousands(F.lit(12345)).alias("c")).first()
    assert (row["a"], row["b"], row["c"]) == ("$1,234.51", "$0.00", "12,345")


def test_severity_grades(spark):
    got = spark.createDataFrame([(0.49,), (0.5,), (0.79,), (0.8,), (None,)], "s double") \
        .select(grade_severity("s").alias("g")).collect()
    assert [r["g"] for r in got] == ["info", "warn", "warn", "critical", "info"]


def test_backfill_rejects_instants_off_its_grid(spark):
    rows = frame(spark, [trace(1, AS_OF)])
    with pytest.raises(ValueError):
        A.backfill(rows, "2026-05-31 10:07:00", "2026-06-01 00:00:00")
    with pytest.raises(ValueError):
        A.backfill(rows, "2026-05-31 10:00:00", "2026-06-01 00:00:00", step_hours=5)


def test_backfill_equals_single_runs(spark, tables):
    traces = read_table(spark, tables, "traces")
    runs = ["2026-05-31 18:00:00", "2026-05-31 19:00:00", "2026-06-01 00:00:00"]
    replay = A.backfill(traces, runs[0], runs[-1])
    for as_of in (runs[0], runs[-1]):
        once = A.detect(traces, as_of).drop("context").toPandas()
        got = replay.where(F.col("as_of") == F.lit(datetime.fromisoformat(as_of)
                                                    .replace(tzinfo=timezone.utc)))
        got = got.select(*once.columns).toPandas()
        assert rows_of(got) == rows_of(once)


@pytest.mark.parametrize("refusals,nulls,expected", [(4, 0, None), (5, 0, "info"),
                                                     (4, 3, None), (10, 0, "warn")])
def test_refusal_storm_thresholds(spark, refusals, nulls, expected):
    t = datetime(2026, 5, 31, 20, 10, tzinfo=timezone.utc)
    rows = [trace(i, t, refusal=True if i < refusals else (None if i < refusals + nulls else False))
            for i in range(20)]
    rows.append(trace(99, t, status="error", refusal=True))
    found = A.refusal_storms(frame(spark, rows), AS_OF).collect()
    assert [r["severity"] for r in found] == ([] if expected is None else [expected])
    if found:
        assert found[0]["total"] == 20


def test_group_outliers_are_strictly_above_three_deviations(spark):
    """One outlier among n equal values has z = sqrt(n - 1), whatever its size."""
    t = AS_OF - timedelta(days=1)

    def flagged(n):
        rows = [trace(i, t, latency_ms=100) for i in range(n - 1)]
        rows.append(trace(500, t, latency_ms=900))
        got = A.group_outliers(frame(spark, rows), AS_OF).where(F.col("metric") == "latency_ms")
        return [(r["id"], round(r["z"], 6), r["severity"]) for r in got.collect()]

    assert flagged(9) == [] and flagged(10) == []
    assert flagged(11) == [(500, round(10 ** 0.5, 6), "info")]


def test_findings_of_other_runs_stay_and_an_empty_rerun_clears_its_own(spark, tmp_path):
    from pyspark.sql import functions as F

    from tracewise.functions.timewindow import instant_lit
    from tracewise.plans.detection import persist_findings, read_store

    store, runs = str(tmp_path / "log"), ["2026-05-30 00:00:00", "2026-05-31 00:00:00"]

    def findings(at, n):
        return spark.range(n).select(
            F.lit("latency_spike").alias("kind"), F.lit("warn").alias("severity"), F.col("id").alias("trace_id"),
            F.lit(4).cast("decimal(6,3)").alias("z_score"), F.lit("{}").alias("context"), F.lit("m").alias("model"),
            F.lit(1).alias("use_case_id"), F.lit(1).alias("department_id"),
            F.lit(None).cast("timestamp").alias("bucket"), F.lit(1.0).alias("score"), instant_lit(at).alias("detected_at"))

    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        for at, n in zip(runs, (2, 3)):
            assert persist_findings(spark, findings(at, n), store, [at]).count() == n
        assert read_store(spark, store).count() == 5
        assert persist_findings(spark, findings(runs[0], 0), store, [runs[0]]).count() == 0
        assert read_store(spark, store).count() == 3
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


@pytest.mark.parametrize("usual,odd", [(100, 101), (7, 900), (333, 100_003)])
def test_a_call_at_exactly_three_deviations_is_no_spike(spark, usual, odd):
    t = AS_OF - timedelta(minutes=10)
    rows = [trace(i, t, latency_ms=usual, cost_usd=Decimal(usual) / 1000) for i in range(9)]
    rows.append(trace(10, t, latency_ms=odd, cost_usd=Decimal(odd) / 1000))
    assert A.latency_spikes(frame(spark, rows), AS_OF).count() == 0
    assert A.group_outliers(frame(spark, rows), AS_OF).count() == 0
    assert A.backfill(frame(spark, rows), AS_OF, AS_OF).where("kind = 'latency_spike'").count() == 0
    rows.append(trace(11, t, latency_ms=usual, cost_usd=Decimal(usual) / 1000))
    assert [r["id"] for r in A.latency_spikes(frame(spark, rows), AS_OF).collect()] == [10]


def test_flagged_calls_sum_up_their_findings(spark):
    at = AS_OF - timedelta(days=1)
    findings = spark.createDataFrame(
        [(1, at, 5, "b", "info", Decimal("4"), "{}"), (2, AS_OF, 5, "a", "critical", None, "{}"),
         (3, at, 5, "a", "odd", None, "{}"), (4, at, None, "a", "warn", None, "{}"), (5, at, 77, "a", "warn", None, "{}")],
        "id bigint, detected_at timestamp, trace_id bigint, kind string, severity string, z_score decimal(6,3), "
        "context string")
    departments = spark.createDataFrame([(1, "Ops")], "id int, name string")
    use_cases = spark.createDataFrame([(2, "Chat")], "id int, name string")
    calls = frame(spark, [trace(5, at), trace(5, at), trace(6, at)])
    row, = A.flagged_calls(findings, calls, departments, use_cases).collect()
    assert (row.trace_id, row.reports, row.kinds, row.severity, row.max_z) == (5, 3, ["a", "b"], "critical", 4)
    assert (row.department, row.use_case) == ("Ops", None) and row.first_detected < row.last_detected


def test_cost_outliers_and_detection_runs_share_a_log(spark, tables, tmp_path):
    from tracewise.plans import detection

    log = str(tmp_path / "log")
    first = detection.detect_anomalies(spark, tables, store_path=log).count()
    for _ in range(2):
        costs = detection.cost_outliers_by_use_case(spark, tables, store_path=log).count()
        assert costs > 0
    stored = detection.read_store(spark, log)
    assert stored.count() == stored.select("id").distinct().count() == first + costs
