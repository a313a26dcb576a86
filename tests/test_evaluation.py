"""Evaluation payloads and verdicts against a plain-Python reading of the rules."""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from tracewise.plans.evaluation import (register_eval_runs, resume_model_evaluation, run_model_evaluation,
                                        store_results, stored_failures, stored_results)
from tracewise.operators import evaluation as E
from tracewise.operators import inference
from tracewise.sources.tables import read_table


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def first_text(payload):
    try:
        obj = json.loads(payload)
        text = obj["choices"][0]["message"]["content"]
    except (ValueError, KeyError, IndexError, TypeError):
        return None
    return text if isinstance(text, str) else None


def expected_verdict(text):
    if text is None:
        return None, None
    start, end = text.find("{"), text.rfind("}")
    if start < 0 or end < start:
        return None, None
    try:
        obj = json.loads(text[start:end + 1], object_pairs_hook=_no_dupes)
    except ValueError:
        return None, None
    if not isinstance(obj, dict):
        return None, None
    score = obj.get("score", 0)
    if isinstance(score, bool) or score is None:
        return None, None
    try:
        value = Decimal(repr(score)) if isinstance(score, (int, float)) else \
            Decimal(score.strip()) if isinstance(score, str) else None
    except InvalidOperation:
        value = None
    if value is None or not value.is_finite():
        return None, None
    quality = (value / 10).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
    if abs(quality) >= 10:
        return None, None
    reason = obj.get("reason")
    reason = "" if reason is None else reason if isinstance(reason, str) else \
        json.dumps(reason, separators=(",", ":"))
    return quality, reason[:500]


def test_answer_payloads(spark, tables):
    replies = read_table(spark, tables, "model_replies")
    got = {r["reply_id"]: (r["ok"], r["response"], r["prompt_tokens"], r["completion_tokens"],
                           r["cost_usd"]) for r in E.extract_completion_usage(replies).collect()}
    want = {}
    for r in replies.where(F.col("role") == "answer").collect():
        text = first_text(r["payload"])
        if text is None:
            want[r["reply_id"]] = (False, None, None, None, None)
            continue
        usage = json.loads(r["payload"]).get("usage") or {}
        cost = Decimal(repr(usage.get("cost", 0))).quantize(Decimal("0.000001"), ROUND_HALF_UP)
        want[r["reply_id"]] = (True, text, usage.get("prompt_tokens", 0),
                               usage.get("completion_tokens", 0), cost)
    assert got == want


def test_judge_payloads(spark, tables):
    replies = read_table(spark, tables, "model_replies")
    got = {r["reply_id"]: (r["quality_score"], r["judge_rationale"])
           for r in E.score_verdicts(replies).collect()}
    want = {r["reply_id"]: expected_verdict(first_text(r["payload"]))
            for r in replies.where(F.col("role") == "judge").collect()}
    assert got.keys() == want.keys()
    for k in want:
        # Non-text reasons are compared as parsed JSON; text as is.
        g, w = got[k], want[k]
        assert g[0] == w[0], (k, g, w)
        if w[1] and w[1][0] in "[{":
            assert json.loads(g[1]) == json.loads(w[1])
        else:
            assert g[1] == w[1], (k, g, w)


@pytest.mark.parametrize("text,quality,reason", [
    ('Sure: {"score": 8.5, "reason": "fine"} bye', Decimal("0.850"), "fine"),
    ("{}", Decimal("0.000"), ""),
    ('{"score": "7"}', Decimal("0.700"), ""),
    ('{"score": 15}', Decimal("1.500"), ""),
    ('{"score": 100}', None, None),
    ('{"score": null}', None, None),
    ('{"score": "high"}', None, None),
    ("{'score': 8}", None, None),
    ('{"score": 1} {"score": 2}', None, None),
    ('{"score": 1, "score": 2}', None, None),
    ("no braces", None, None),
    ('{"score": 9, "reason": {"a": 1}}', Decimal("0.900"), '{"a":1}'),
    ('{"score": 9, "reason": "' + "x" * 600 + '"}', Decimal("0.900"), "x" * 500),
])
def test_verdict_rules(spark, text, quality, reason):
    row = E.with_scores(spark.createDataFrame([(text,)], "text string"), "text").first()
    assert (row["quality_score"], row["judge_rationale"]) == (quality, reason)


def payload(cost="0.5", after=""):
    return '{"choices": [{"message": {"content": "hi"}}], "usage": {"cost": %s}}%s' % (cost, after)


def test_payloads_are_one_object_and_costs_fit_their_column(spark):
    # Payloads made up for the test.
    texts = [payload(), payload(after=" trailing"), payload(after=payload()), payload("10000"), payload()[:-1]]
    replies = spark.createDataFrame([(i, 1, "m", i, "answer", t, 5) for i, t in enumerate(texts)],
                                    "reply_id bigint, run_id bigint, model string, prompt_idx int, role string, "
                                    "payload string, latency_ms int").withColumn("requested_at", F.current_timestamp())
    got = {r["reply_id"]: (r["ok"], r["cost_usd"]) for r in E.extract_completion_usage(replies).collect()}
    assert got == {0: (True, Decimal("0.5")), 1: (False, None), 2: (False, None), 3: (True, None), 4: (False, None)}


def test_models_side_by_side(spark):
    runs = spark.createDataFrame([(1, ["p", "p"], ["b", "a", "b"]), (2, ["q"], [])],
                                 "id bigint, prompt_set array<string>, models array<string>")
    results = spark.createDataFrame(
        [(1, "a", 0, Decimal("0.5")), (1, "b", 0, Decimal("0.5")), (1, "b", 1, None), (1, "c", 0, Decimal("0.9"))],
        "run_id bigint, model string, prompt_idx int, quality_score decimal(4,3)")
    got = {(r.run_id, r.prompt_idx): ([tuple(q) for q in r.qualities], r.best_model)
           for r in E.compare_models(runs, results).collect()}
    half = Decimal("0.500")
    assert got == {(1, 0): ([("a", half), ("b", half)], "a"), (1, 1): ([("a", None), ("b", None)], None),
                   (2, 0): ([], None)}


def test_routing_prefers_the_cheapest_model_that_is_no_worse(spark):
    calls = spark.createDataFrame(
        [(1, "dear", Decimal("10"), 10), (1, "cheap", Decimal("1"), 10), (2, "poor", Decimal("0.1"), 10)],
        "use_case_id int, model string, cost_usd decimal(10,6), total_tokens int")
    use_cases = spark.createDataFrame([(1, "low"), (2, "high")], "id int, criticality string")
    results = spark.createDataFrame([("dear", Decimal("0.8")), ("cheap", Decimal("0.8")), ("poor", Decimal("0.7"))],
                                    "model string, quality_score decimal(4,3)")
    got = {r.model: (r.use_case_id, r.best_model, round(r.saving, 9))
           for r in E.routing_savings(calls, use_cases, results).collect()}
    assert got == {"dear": (1, "cheap", 9.0), "cheap": (1, None, 0.0)}


def test_a_resumed_evaluation_repeats_no_call(spark, tables, tmp_path):
    out = str(tmp_path)
    first = resume_model_evaluation(spark, tables, FlakyClient, out_dir=out).collect()
    kinds = {(r.answer_call, r.judge_call) for r in first}
    assert ("new", "new") in kinds and ("stored", "stored") in kinds and ("new", "stored") not in kinds
    again = resume_model_evaluation(spark, tables, NoClient, out_dir=out).collect()
    assert {r.answer_call for r in again} == {"stored"} and "new" not in {r.judge_call for r in again}
    assert {(r.run_id, r.prompt_idx, r.model): r.response for r in first} == {
        (r.run_id, r.prompt_idx, r.model): r.response for r in again}
    runs = spark.read.parquet(f"{out}/runs")
    assert {r.status for r in runs.collect()} == {"done"}


def test_no_task_is_both_a_result_and_a_failure(spark, tmp_path):
    out = str(tmp_path)
    runs = spark.createDataFrame([(1, "running")], "id bigint, status string")
    failure = spark.createDataFrame([(1, 0, "m", "no_reply")], "run_id bigint, prompt_idx int, model string, reason string")
    result = spark.createDataFrame(
        [(1, "m", 0, "x", 1, Decimal(1), 1, 1, None, None)],
        "run_id bigint, model string, prompt_idx int, response string, latency_ms int, cost_usd decimal(10,6), "
        "prompt_tokens int, completion_tokens int, quality_score decimal(4,3), judge_rationale string")
    store_results(runs, result.limit(0), failure, out)
    assert (stored_results(spark, out).count(), stored_failures(spark, out).count()) == (0, 1)
    store_results(runs, result, failure.limit(0), out)
    assert (stored_results(spark, out).count(), stored_failures(spark, out).count()) == (1, 0)


def test_a_run_is_stored_in_one_file_whatever_the_number_of_tasks(spark, tmp_path):
    results = spark.range(200).repartition(5).selectExpr(
        "id % 4 AS run_id", "'m' AS model", "CAST(id AS int) AS prompt_idx", "'x' AS response", "1 AS latency_ms",
        "CAST(1 AS decimal(10,6)) AS cost_usd", "1 AS prompt_tokens", "1 AS completion_tokens",
        "CAST(NULL AS decimal(4,3)) AS quality_score", "CAST(NULL AS string) AS judge_rationale")
    failures = spark.createDataFrame([], "run_id bigint, prompt_idx int, model string, reason string")
    store_results(spark.createDataFrame([(n, "running") for n in range(4)], "id bigint, status string"),
                  results, failures, str(tmp_path))
    stored = stored_results(spark, str(tmp_path))
    assert (stored.count(), len(stored.inputFiles())) == (200, 4)


def test_calls_made_in_blocks_give_the_same_board(spark, tables, tmp_path):
    boards = [sorted(map(tuple, run_model_evaluation(spark, tables, FlakyClient, out_dir=f"{tmp_path}/{size}",
                                                     calls_per_write=size).drop("avg_latency").collect()))
              for size in (60, 10_000)]
    assert boards[0] == boards[1] != []


def test_registering_again_keeps_runs(spark, tables, tmp_path):
    first = {r.request_id: r.id for r in register_eval_runs(spark, tables, str(tmp_path)).collect()}
    assert {r.request_id: r.id for r in register_eval_runs(spark, tables, str(tmp_path)).collect()} == first


def test_results_and_failures_partition_the_tasks(spark, tables):
    runs = read_table(spark, tables, "eval_runs")
    replies = read_table(spark, tables, "model_replies")
    results = {(r["run_id"], r["model"], r["prompt_idx"])
               for r in E.eval_results(runs, replies).collect()}
    failures = {(r["run_id"], r["model"], r["prompt_idx"])
                for r in E.eval_failures(runs, replies).collect()}
    started = runs.where(F.col("status") != "pending")
    tasks = {(r["run_id"], r["model"], r["prompt_idx"])
             for r in E.expand_eval_tasks(started).collect()}
    assert not results & failures
    assert failures <= tasks and tasks <= results | failures


def test_leaderboard_puts_unscored_models_last(spark):
    rows = [(1, "a", 0, None), (1, "a", 1, None), (1, "b", 0, Decimal("0.5")),
            (1, "c", 0, Decimal("0.9")), (1, "c", 1, None)]
    results = spark.createDataFrame(
        [(r, m, i, "x", 100, Decimal("0.1"), 1, 1, q, None) for r, m, i, q in rows],
        "run_id bigint, model string, prompt_idx int, response string, latency_ms int, "
        "cost_usd decimal(10,6), prompt_tokens int, completion_tokens int, "
        "quality_score decimal(4,3), judge_rationale string")
    board = [(r["model"], r["n"], r["avg_quality"]) for r in E.leaderboard(results).collect()]
    assert board == [("c", 2, 0.9), ("b", 1, 0.5), ("a", 2, None)]


class FlakyClient:
    """Made-up replies; fails on one model, to check that failed calls are kept."""

    def complete(self, model, prompt, system=None):
        if model == "broken/model" and system is None:
            raise RuntimeError("provider error")
        return {"response": '{"score": 5, "reason": "made up"}' if system else "an answer"}


class NoClient:
    """Fails the job when a partition asks for a call."""

    def complete(self, model, prompt, system=None):
        raise SystemExit("a stored call was repeated")


def test_generation_and_judging_keep_failures(spark):
    runs = spark.createDataFrame(
        [(1, "r", ["p1", "p2", "p1"], ["good/model", "broken/model"], "running")],
        "id bigint, name string, prompt_set array<string>, models array<string>, status string")
    tasks = E.expand_eval_tasks(runs)
    done = inference.generate_completions(tasks, FlakyClient, partitions=2).collect()
    assert len(done) == 6
    assert sorted((r["model"], r["ok"]) for r in done) == \
        [("broken/model", False)] * 3 + [("good/model", True)] * 3
    answers = spark.createDataFrame(done, inference.COMPLETION_SCHEMA)
    verdicts = inference.judge_completions(tasks, answers, FlakyClient).collect()
    assert len(verdicts) == 3 and all(v["quality_score"] is not None for v in verdicts)
    assert re.match(r"made up", verdicts[0]["judge_rationale"])


def test_a_model_named_twice_has_two_results_per_prompt(spark, tables, tmp_path):
    board = run_model_evaluation(spark, tables, FlakyClient, out_dir=str(tmp_path)).collect()
    runs = spark.read.parquet(f"{tmp_path}/registered").collect()
    want = {(r.id, m): len(r.prompt_set) * r.models.count(m) for r in runs for m in r.models}
    assert {(r.run_id, r.model): r.n for r in board} == want


def test_run_results_order_and_run_delete(spark, tables):
    runs = read_table(spark, tables, "eval_runs")
    results = E.eval_results(runs, read_table(spark, tables, "model_replies"))
    first_run = runs.agg(F.min("id")).first()[0]
    listed = [(r["prompt_idx"], r["model"]) for r in E.run_results(results, first_run).collect()]
    assert listed == sorted(listed) and listed
    kept_runs, kept_results = E.delete_runs(runs, results, runs.where(F.col("id") == first_run))
    assert kept_runs.where(F.col("id") == first_run).count() == 0
    assert kept_results.where(F.col("run_id") == first_run).count() == 0
    assert kept_results.count() == results.where(F.col("run_id") != first_run).count()
