"""Streams agree with batch after a stop, a restart, copies and late rows."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from tests.helpers import rows_of
from tracewise.operators import anomalies as A
from tracewise.operators import quota
from tracewise.operators import rollups
from tracewise.sources.schemas import REPORT_REQUESTS, TRACES
from tracewise.streaming import jobs, refresh

T0 = datetime(2026, 5, 20, 10, tzinfo=timezone.utc)


def trace(i, ts, status="ok", dept=1, score=None):
    row = {f.name: None for f in TRACES.fields}
    row.update(id=i, ts=ts, department_id=dept, use_case_id=2, user_email="u@example.com",
               model="v/m", provider="p", prompt="p", response="r", prompt_tokens=1,
               completion_tokens=2, total_tokens=3, cost_usd=Decimal("0.010000"),
               latency_ms=100 + i % 7, status=status, meta="{}",
               hallucination_score=None if score is None else Decimal(score))
    return row


def land(spark, rows, schema, folder, n):
    """Write ``rows`` as one file named in landing order and date it ``n``."""
    out = f"{folder}/tmp-{n}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(out)
    for name in os.listdir(out):
        if name.endswith(".parquet"):
            target = f"{folder}/{n:04d}.parquet"
            os.rename(f"{out}/{name}", target)
            os.utime(target, (1_700_000_000 + n, 1_700_000_000 + n))


def batches():
    """Three landings: a burst, then copies and a row 20 hours late, then later traffic."""
    first = [trace(i, T0 + timedelta(seconds=10 * i), "error" if i % 3 == 0 else "ok")
             for i in range(30)]
    second = first[:5] + [trace(100 + i, T0 + timedelta(hours=1, seconds=i), score="0.900")
                          for i in range(12)]
    second.append(trace(500, T0 - timedelta(hours=20), "timeout", dept=2))
    third = [trace(200 + i, T0 + timedelta(hours=30, minutes=i)) for i in range(10)]
    return [first, second, third]


def test_error_bursts_and_rollup_survive_restart(spark, tmp_path):
    landing, ck = str(tmp_path / "landing"), str(tmp_path / "ck")
    os.makedirs(landing)
    parts = batches()
    out_bursts, out_deltas = str(tmp_path / "bursts"), str(tmp_path / "deltas")

    def run():
        stream = jobs.read_stream(spark, landing, TRACES)
        jobs.start_to_folder(jobs.stream_error_bursts(stream), out_bursts,
                             f"{ck}/bursts").awaitTermination()
        jobs.start_daily_rollup(jobs.read_stream(spark, landing, TRACES), out_deltas,
                                f"{ck}/rollup").awaitTermination()

    land(spark, parts[0], TRACES, landing, 0)
    run()
    land(spark, parts[1], TRACES, landing, 1)
    land(spark, parts[2], TRACES, landing, 2)
    jobs.write_end_marker(spark, str(tmp_path / "marker"))
    marker = [f for f in os.listdir(tmp_path / "marker") if f.endswith(".parquet")][0]
    os.rename(tmp_path / "marker" / marker, f"{landing}/0003.parquet")
    os.utime(f"{landing}/0003.parquet", (1_700_000_003, 1_700_000_003))
    run()

    every = spark.createDataFrame([r for p in parts for r in p], TRACES)
    want_bursts = A.burst_filter(
        every.dropDuplicates(["id"]).groupBy("department_id",
                                             A.F.window("ts", "15 minutes").start.alias("bucket"))
        .agg(A.F.count_if(A.F.col("status").isin("error", "timeout")).alias("errs"),
             A.F.count(A.F.lit(1)).alias("total")), 20, 0.2)
    got = spark.read.parquet(out_bursts)
    assert rows_of(got.toPandas()) == rows_of(want_bursts.select(*got.columns).toPandas())
    assert got.count() == 1
    got_rollup = jobs.read_daily_rollup(spark, out_deltas)
    want_rollup = rollups.daily_rollup(every)
    assert rows_of(got_rollup.toPandas()) == rows_of(want_rollup.select(*got_rollup.columns)
                                                     .toPandas())


def test_streams_use_no_more_partitions_than_cores(spark, tmp_path):
    landing, ck, key = str(tmp_path / "landing"), str(tmp_path / "ck"), "spark.sql.shuffle.partitions"
    os.makedirs(landing)
    slow = [trace(900 + i, T0) | {"latency_ms": 5000} for i in range(20)]
    land(spark, batches()[0] + slow, TRACES, landing, 0)
    baseline = A.latency_moments(spark.createDataFrame(batches()[0], TRACES), days=30)
    given = spark.conf.get(key)
    spark.conf.set(key, 30)
    try:
        for query in jobs.start_detection(lambda: jobs.read_stream(spark, landing, TRACES), baseline,
                                          str(tmp_path / "findings"), ck):
            query.awaitTermination()
        assert spark.conf.get(key) == "30"
    finally:
        spark.conf.set(key, given)
    cores = spark.sparkContext.defaultParallelism
    for name in ("clusters", "bursts"):
        assert len([n for n in os.listdir(f"{ck}/{name}/state/0") if n.isdigit()]) == cores
    spikes = tmp_path / "findings" / "detector=spikes"
    assert 0 < len(list(spikes.rglob("*.parquet"))) <= cores


def quota_rounds(spark, tmp_path, rows, lateness):
    """Land request rows in four files and the end marker, with a restart after each; returns the decisions."""
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    end = (None, jobs.END_OF_INPUT, None, None, None)
    quarter = -(-len(rows) // 4)
    for n in range(5):
        land(spark, rows[n * quarter:(n + 1) * quarter] if n < 4 else [end], REPORT_REQUESTS, landing, n)
        jobs.start_to_folder(
            jobs.stream_quota_admission(jobs.read_stream(spark, landing, REPORT_REQUESTS), lateness=lateness),
            out, str(tmp_path / "ck")).awaitTermination()
    return spark.read.parquet(out)


def test_stream_quota_matches_batch(spark, tmp_path):
    # Addresses made up for the test.
    rows = [(i, T0 + timedelta(seconds=400 * i), None, "192.0.2.1" if i % 4 else "192.0.2.2",
             i % 5 == 0) for i in range(40)]
    got = quota_rounds(spark, tmp_path, rows, "1 hour").toPandas()
    want = quota.quota_admission(spark.createDataFrame(rows, REPORT_REQUESTS)).toPandas()
    assert rows_of(got[list(want.columns)]) == rows_of(want)


def test_stream_quota_decides_every_request_of_a_shuffled_log(spark, odd_tables, tmp_path):
    from tracewise.sources.tables import read_table

    log = read_table(spark, odd_tables, "report_requests")
    got = quota_rounds(spark, tmp_path, [tuple(r) for r in log.collect()], "3650 days").toPandas()
    want = quota.quota_admission(log).toPandas()
    assert len(got) == log.count() > 0
    assert rows_of(got[list(want.columns)]) == rows_of(want)


def test_refresh_touches_only_batch_days(spark, tmp_path):
    parts = batches()
    base = spark.createDataFrame(parts[0] + parts[2], TRACES)
    traces_path, rollup_path = str(tmp_path / "traces"), str(tmp_path / "rollup")
    refresh.with_ts_date(base).write.partitionBy("ts_date").parquet(traces_path)
    refresh.write_rollup(rollups.daily_rollup(base), rollup_path)
    untouched = sorted(os.listdir(f"{rollup_path}/ts_date=2026-05-21"))
    batch = spark.createDataFrame(parts[1], TRACES)
    first = refresh.refresh_daily_rollup(spark, batch, traces_path, rollup_path).toPandas()
    again = refresh.refresh_daily_rollup(spark, batch, traces_path, rollup_path).toPandas()
    want = rollups.daily_rollup(spark.createDataFrame([r for p in parts for r in p], TRACES))
    assert rows_of(first) == rows_of(again) == rows_of(want.select(*first.columns).toPandas())
    assert sorted(os.listdir(f"{rollup_path}/ts_date=2026-05-21")) == untouched


def test_stream_ingest_matches_batch(spark, tables, tmp_path):
    from tracewise.plans import ingestion
    from tracewise.sources.schemas import TRACE_FEED
    from tracewise.sources.tables import read_table

    feed = read_table(spark, tables, "trace_feed")
    departments = read_table(spark, tables, "departments")
    use_cases = read_table(spark, tables, "use_cases")
    traces = read_table(spark, tables, "traces")
    rows = feed.collect()
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    out = {k: str(tmp_path / k) for k in ("t", "q", "ck")}
    thirds = [rows[: len(rows) // 3], rows[len(rows) // 3: 2 * len(rows) // 3],
              rows[2 * len(rows) // 3:] + rows[:20]]
    for n, part in enumerate(thirds):
        land(spark, part, TRACE_FEED, landing, n)
        if n != 1:
            jobs.start_feed_ingest(spark, jobs.read_stream(spark, landing, TRACE_FEED),
                                   lambda: (departments, use_cases), out["t"], out["q"], out["ck"],
                                   base_traces=traces).awaitTermination()
    ingestion.ingest_batch(spark, feed, departments, use_cases, str(tmp_path / "bt"),
                           str(tmp_path / "bq"), base_traces=traces)
    cols = list(ingestion.ingest.INGESTED_COLUMNS)
    got = spark.read.parquet(out["t"]).select(*cols).toPandas()
    want = spark.read.parquet(str(tmp_path / "bt")).select(*cols).toPandas()
    assert rows_of(got) == rows_of(want)
    got_q = spark.read.parquet(out["q"]).select("seq", "reason").toPandas()
    want_q = spark.read.parquet(str(tmp_path / "bq")).select("seq", "reason").toPandas()
    assert rows_of(got_q) == rows_of(want_q)


def test_windowless_streams_are_exact_in_any_arrival_order(spark, odd_tables, tmp_path):
    """The odd copy of traces arrives shuffled, hundreds of hours out of order."""
    from tracewise.operators import anomalies as detectors
    from tracewise.sources.tables import read_table

    traces = read_table(spark, odd_tables, "traces")
    rows = traces.collect()
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    baseline = detectors.latency_moments(traces, days=7).cache()
    out = {k: str(tmp_path / k) for k in ("deltas", "spikes", "ck1", "ck2")}
    for n in range(3):
        land(spark, rows[n::3], TRACES, landing, n)
        jobs.start_daily_rollup(jobs.read_stream(spark, landing, TRACES), out["deltas"],
                                out["ck1"]).awaitTermination()
        jobs.start_latency_spikes(jobs.read_stream(spark, landing, TRACES), baseline,
                                  out["spikes"], out["ck2"]).awaitTermination()
    got = jobs.read_daily_rollup(spark, out["deltas"]).toPandas()
    want = rollups.daily_rollup(traces).select(*got.columns).toPandas()
    assert rows_of(got) == rows_of(want)
    spikes = spark.read.parquet(out["spikes"]).select(*jobs.SPIKE_COLUMNS).toPandas()
    once = traces.select("id", "ts", "model", "latency_ms").distinct()
    expected = jobs.spikes_of(once, baseline).select(*jobs.SPIKE_COLUMNS).toPandas()
    assert rows_of(spikes) == rows_of(expected) and len(spikes) > 0


def test_windowed_streams_with_open_windows_are_exact_in_any_order(spark, odd_tables, tmp_path):
    """With windows held open until the end marker, shuffled arrival gives the batch answer."""
    from tests.helpers import duck
    from tracewise.sources.tables import read_table

    rows = read_table(spark, odd_tables, "traces").collect()
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    out = str(tmp_path / "bursts")
    for n in range(3):
        land(spark, rows[n::3], TRACES, landing, n)
    jobs.write_end_marker(spark, str(tmp_path / "marker"))
    marker = [f for f in os.listdir(tmp_path / "marker") if f.endswith(".parquet")][0]
    os.rename(tmp_path / "marker" / marker, f"{landing}/0003.parquet")
    os.utime(f"{landing}/0003.parquet", (1_700_000_003, 1_700_000_003))
    plan = jobs.stream_error_bursts(jobs.read_stream(spark, landing, TRACES),
                                    lateness="3650 days")
    jobs.start_to_folder(plan, out, str(tmp_path / "ck")).awaitTermination()
    got = spark.read.parquet(out).select("department_id", "bucket", "errs", "total").toPandas()
    want = duck(odd_tables).execute("""
        SELECT department_id,
               (to_timestamp(floor(epoch(ts) / 900) * 900) AT TIME ZONE 'UTC') AS bucket,
               count(*) FILTER (WHERE status IN ('error', 'timeout'))::BIGINT AS errs,
               count(*)::BIGINT AS total
        FROM (SELECT DISTINCT * FROM traces) t GROUP BY 1, 2
        HAVING count(*) >= 20
           AND count(*) FILTER (WHERE status IN ('error', 'timeout')) > 0.2 * count(*)""").df()
    assert rows_of(got) == rows_of(want) and len(got) > 0


def test_seen_ids_stay_in_few_files(spark, tmp_path):
    """Many micro-batches, some run twice, leave few files; every id is known from then on."""
    from tracewise.streaming.seen import record_seen, seen_before

    path, days = str(tmp_path / "seen"), 2
    for n in range(37):
        rows = spark.range(10 * n, 10 * n + 10).selectExpr("id", f"date_add(DATE'2026-05-01', CAST(id % {days} AS int)) AS ts_date")
        for _ in range(1 + (n % 9 == 7)):
            known = sorted(r.id for r in seen_before(spark, path, n).collect())
            assert known == list(range(10 * n))
            record_seen(rows, path, n)
    files = [f for _, _, names in os.walk(path) for f in names if f.endswith(".parquet")]
    assert len(files) <= 6 * days
