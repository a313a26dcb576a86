"""Feed ingest against a plain-Python reading of the acceptance rules."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from tracewise.operators import ingest
from tracewise.plans import ingestion
from tracewise.sources.tables import read_table
from tracewise.sources.versions import read_version

TEXT = ("department", "use_case", "user_email", "model", "prompt", "response")
INTS = ("prompt_tokens", "completion_tokens", "latency_ms")


def _int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -2 ** 31 <= v < 2 ** 31 else None
    if isinstance(v, float):
        return int(v) if v == int(v) and -2 ** 31 <= v < 2 ** 31 else None
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        return _int(int(v))
    return None


def expected_outcome(body: str, departments: dict, use_cases: set):
    """(reason or None, rounded cost) for one body, read with Python's json."""
    try:
        obj = json.loads(body)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    ok = all(isinstance(obj.get(k), str) for k in TEXT)
    ok = ok and all(_int(obj.get(k)) is not None for k in INTS)
    cost = obj.get("cost_usd")
    try:
        if isinstance(cost, bool) or cost is None:
            cost = None
        elif isinstance(cost, (int, float)):
            cost = Decimal(repr(cost))
        elif isinstance(cost, str):
            cost = Decimal(cost.strip())
            cost = cost if cost.is_finite() else None
        else:
            cost = None
    except InvalidOperation:
        cost = None
    if cost is not None:
        cost = cost.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    ok = ok and cost is not None and abs(cost) < 10000
    ok = ok and ("provider" not in obj or isinstance(obj["provider"], str))
    ok = ok and ("status" not in obj or obj["status"] in ("ok", "error", "timeout", "filtered"))
    ok = ok and ("error_msg" not in obj or obj["error_msg"] is None
                 or isinstance(obj["error_msg"], str))
    ok = ok and ("meta" not in obj or isinstance(obj["meta"], dict))
    if not ok:
        return "invalid", None
    if obj["department"] not in departments:
        return "unknown_department", None
    if (departments[obj["department"]], obj["use_case"]) not in use_cases:
        return "unknown_use_case", None
    return None, cost


def run_ingest(spark, feed, departments, use_cases, tmp_path, base=0):
    traces_path, quarantine_path = str(tmp_path / "traces"), str(tmp_path / "quarantine")
    ingestion.ingest_batch(spark, feed, departments, use_cases, traces_path, quarantine_path,
                           id_base=base)
    accepted = spark.read.schema(ingestion.INGESTED_SCHEMA).parquet(traces_path).collect()
    rejected = spark.read.schema(ingestion.QUARANTINE_SCHEMA).parquet(quarantine_path).collect()
    return traces_path, quarantine_path, accepted, rejected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_matches_plain_python(spark, data_root, tmp_path, folder):
    tables = f"{data_root}/{folder}"
    feed = read_table(spark, tables, "trace_feed")
    departments = read_table(spark, tables, "departments")
    use_cases = read_table(spark, tables, "use_cases")
    dept = {r["name"]: r["id"] for r in departments.collect()}
    ucs = {(r["department_id"], r["name"]) for r in use_cases.collect()}
    want = {r["seq"]: expected_outcome(r["body"], dept, ucs) for r in feed.collect()}
    tp, qp, accepted, rejected = run_ingest(spark, feed, departments, use_cases, tmp_path)
    got = {r["seq"]: (None, r["cost_usd"]) for r in accepted}
    got.update({r["seq"]: (r["reason"], None) for r in rejected})
    assert got == want
    # Accepted and quarantined seqs are disjoint and cover every distinct seq.
    assert len(accepted) + len(rejected) == len(want)
    assert len({r["id"] for r in accepted}) == len(accepted)
    assert all(r["total_tokens"] == r["prompt_tokens"] + r["completion_tokens"] for r in accepted)
    # Running again over the same feed adds nothing.
    ingestion.ingest_batch(spark, feed, departments, use_cases, tp, qp, id_base=10 ** 9)
    assert spark.read.parquet(tp).count() == len(accepted)
    assert spark.read.parquet(qp).count() == len(rejected)


def test_defaults_and_edge_values(spark, tmp_path):
    # Bodies made up for the test, one per rule.
    departments = spark.createDataFrame([(1, "Ops", "CC", 3)], "id int, name string, "
                                        "cost_center string, head_count int")
    use_cases = spark.createDataFrame([(7, 1, "Chat", "low")],
                                      "id int, department_id int, name string, criticality string")
    base = {"department": "Ops", "use_case": "Chat", "user_email": " X@Y ", "model": "m",
            "prompt": "p", "response": "r", "prompt_tokens": 3, "completion_tokens": -1,
            "cost_usd": 0.0000005, "latency_ms": 10}
    bodies = {
        1: json.dumps(base),
        2: json.dumps({**base, "status": None}),
        3: json.dumps({**base, "prompt_tokens": "12"}),
        4: json.dumps({**base, "latency_ms": 1.5}),
        5: json.dumps({**base, "meta": [1]}),
        6: json.dumps({**base, "department": "ops"}),
        7: json.dumps({**base, "use_case": "Other"}),
        8: json.dumps(base)[:-3],
        9: json.dumps({**base, "cost_usd": "9999.9999999"}),
        10: json.dumps({**base, "cost_usd": 10000}),
        11: json.dumps({**base, "error_msg": None, "status": "timeout", "meta": {"a": [1]}}),
        12: json.dumps({**base, "latency_ms": "0000000000012"}),
        13: json.dumps({**base, "prompt_tokens": 2 ** 31 - 1, "completion_tokens": 1}),
        14: json.dumps(base) + " trailing",
        15: json.dumps(base) * 2,
        16: '{"latency_ms": 1, ' + json.dumps(base)[1:],
    }
    when = datetime(2026, 5, 30, tzinfo=timezone.utc)
    feed = spark.createDataFrame([(k, when, "gw", v) for k, v in bodies.items()],
                                 "seq bigint, received_at timestamp, gateway string, body string")
    _, _, accepted, rejected = run_ingest(spark, feed, departments, use_cases, tmp_path, base=100)
    reasons = {r["seq"]: r["reason"] for r in rejected}
    assert reasons == {2: "invalid", 4: "invalid", 5: "invalid", 6: "unknown_department",
                       7: "unknown_use_case", 8: "malformed", 9: "invalid", 10: "invalid",
                       13: "invalid", 14: "malformed", 15: "malformed"}
    rows = {r["seq"]: r for r in accepted}
    assert rows[1]["provider"] == "openrouter" and rows[1]["status"] == "ok"
    assert rows[1]["meta"] == "{}" and rows[1]["refusal"] is False
    assert rows[1]["cost_usd"] == Decimal("0.000001") and rows[1]["total_tokens"] == 2
    assert rows[1]["id"] == 101 and rows[1]["ts"] == when.replace(tzinfo=None)
    assert rows[1]["user_email"] == " X@Y "
    assert rows[3]["prompt_tokens"] == 12 and rows[12]["latency_ms"] == 12
    assert rows[16]["latency_ms"] == 10
    assert json.loads(rows[11]["meta"]) == {"a": [1]} and rows[11]["error_msg"] is None


def test_parse_marks_only_validation_reasons(spark):
    feed = spark.createDataFrame([(1, datetime(2026, 5, 1), "g", "[1, 2]")],
                                 "seq bigint, received_at timestamp, gateway string, body string")
    assert [r["reason"] for r in ingest.parse_feed(feed).collect()] == ["malformed"]


def test_split_runs_equal_one_run(spark, tables, tmp_path):
    feed = read_table(spark, tables, "trace_feed")
    departments = read_table(spark, tables, "departments")
    use_cases = read_table(spark, tables, "use_cases")
    traces = read_table(spark, tables, "traces")
    whole, parts = tmp_path / "whole", tmp_path / "parts"
    ingestion.ingest_batch(spark, feed, departments, use_cases, str(whole / "t"),
                           str(whole / "q"), base_traces=traces)
    middle = feed.agg({"seq": "median"}).first()[0]
    for half in (feed.where(feed.seq <= middle), feed.where(feed.seq > middle), feed):
        ingestion.ingest_batch(spark, half, departments, use_cases, str(parts / "t"),
                               str(parts / "q"), base_traces=traces)
    one = sorted((r["seq"], r["id"]) for r in spark.read.parquet(str(whole / "t")).collect())
    two = sorted((r["seq"], r["id"]) for r in spark.read.parquet(str(parts / "t")).collect())
    assert one == two
    base = ingestion.ingest_id_base(spark, str(parts / "t"))
    assert all(i == base + s for s, i in two) and base >= traces.agg({"id": "max"}).first()[0]


def test_bulk_load_is_one_row_per_id_and_repeatable(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    traces = read_table(spark, f"{data_root}/odd", "traces")
    path = str(tmp_path / "loaded")
    ingestion.load_traces(traces, path)
    first = read_version(spark, path, ingestion.LOADED_SCHEMA)
    ids = first.select("id").distinct().count()
    assert first.count() == ids == traces.select("id").distinct().count()
    assert first.where(F.to_date("ts") != F.col("ts_date")).count() == 0
    before = sorted(tuple(r) for r in first.select("id", "ts", "cost_usd", "ts_date").collect())
    ingestion.load_traces(traces, path)
    again = sorted(tuple(r) for r in read_version(spark, path, ingestion.LOADED_SCHEMA)
                   .select("id", "ts", "cost_usd", "ts_date").collect())
    assert again == before


def test_a_second_export_keeps_the_first_and_busy_days_are_split(spark, tables, tmp_path):
    traces, path = read_table(spark, tables, "traces"), str(tmp_path / "loaded")
    ingestion.load_traces(traces.where("id % 2 = 0"), path)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # the test's days are small
    try:
        ingestion.load_traces(traces, path, rows_per_file=20)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    loaded = read_version(spark, path, ingestion.LOADED_SCHEMA)
    assert loaded.count() == loaded.select("id").distinct().count() == traces.select("id").distinct().count()
    files = loaded.selectExpr("ts_date", "input_file_name() AS file").distinct().groupBy("ts_date").count()
    assert files.agg({"count": "max"}).first()[0] > 2


def test_no_task_of_a_load_gets_more_than_its_share(spark, tables, tmp_path):
    traces, path = read_table(spark, tables, "traces"), str(tmp_path / "loaded")
    ingestion.load_traces(traces, path, rows_per_file=100)
    loaded = read_version(spark, path, ingestion.LOADED_SCHEMA)
    tasks = loaded.selectExpr("regexp_extract(input_file_name(), 'part-([0-9]+)', 1) AS task").groupBy("task").count()
    assert tasks.agg({"count": "max"}).first()[0] < 250
    assert loaded.count() == traces.select("id").distinct().count()


def test_a_repeated_purge_leaves_no_purged_call(spark, tables, tmp_path):
    from tracewise.plans.admin import retention_purge

    for cutoff in ("2026-05-18 00:00:00", "2026-05-25 00:00:00"):
        counts = retention_purge(spark, tables, cutoff, str(tmp_path)).where("table_name = 'traces'").first()
        kept = spark.read.parquet(f"{tmp_path}/traces")
        assert kept.where(f"ts < '{cutoff}'").count() == 0
        assert kept.select("id").distinct().count() == counts["kept"]
