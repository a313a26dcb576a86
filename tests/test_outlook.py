"""The spend forecast against what was spent, repeated keys in JSON, and sketch-based reports."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.helpers import duck
from tracewise.functions.json_text import repeats_a_key, with_json_object
from tracewise.plans import spend

SPENT = """SELECT department_id, (ts AT TIME ZONE 'UTC')::DATE AS day, sum(cost_usd)::DOUBLE AS cost
           FROM (SELECT DISTINCT id, ts, department_id, cost_usd FROM traces) GROUP BY ALL"""


def test_repeated_keys_are_found_at_any_depth(spark):
    texts = ['{"a": 1, "b": {"a": 2}}', '{"a": 1, "a": 1}', '{"b": [{"c": 1, "c": 2}]}', "{}",
             json.dumps({"a": 'x: "y": {"a": 1, "a": 2}', 'b" \\ :': "::"}),
             '{"b": {"c": ":", "c": {}}}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, text string")
    rows = with_json_object(df, "parsed", F.col("text")).select(
        "n", repeats_a_key(F.col("text"), F.col("parsed"))).collect()
    assert [r[1] for r in sorted(rows)] == [False, True, True, False, False, True]


def test_quantiles_are_near_the_exact_ones(spark, tables):
    """Within a hundredth of the ranks on both sides."""
    exact = {r[0]: r[1:] for r in duck(tables).execute("""
        SELECT model, count(*), quantile_disc(latency_ms, [0.49, 0.94, 0.98]), quantile_disc(latency_ms, [0.51, 0.96, 1.0])
        FROM (SELECT DISTINCT id, model, latency_ms FROM traces WHERE status = 'ok'
              AND ts > TIMESTAMPTZ '2026-05-25 00:00:00+00') GROUP BY model""").fetchall()}
    rows = spend.latency_quantiles_by_model(spark, tables).collect()
    assert {r.model for r in rows} == set(exact)
    for r in rows:
        n, low, high = exact[r.model]
        assert r.n == n
        assert all(a <= q <= b for a, q, b in zip(low, (r.p50, r.p95, r.p99), high)), (r, low, high)
