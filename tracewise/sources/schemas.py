"""Explicit schemas of the stored tables.

Reading with a declared schema keeps jobs independent of what a file happens
to contain and lets streaming sources start without inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 6)
SCORE = T.DecimalType(4, 3)
ZSCORE = T.DecimalType(6, 3)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DEPARTMENTS = _schema(
    ("id", T.IntegerType()), ("name", T.StringType()),
    ("cost_center", T.StringType()), ("head_count", T.IntegerType()))

USE_CASES = _schema(
    ("id", T.IntegerType()), ("department_id", T.IntegerType()),
    ("name", T.StringType()), ("criticality", T.StringType()))

DEPARTMENT_UPDATES = _schema(
    ("seq", T.IntegerType()), ("name", T.StringType()),
    ("cost_center", T.StringType()), ("head_count", T.IntegerType()))

USE_CASE_UPDATES = _schema(
    ("seq", T.IntegerType()), ("department", T.StringType()),
    ("use_case", T.StringType()), ("criticality", T.StringType()))

TRACES = _schema(
    ("id", T.LongType()), ("ts", T.TimestampType()),
    ("department_id", T.IntegerType()), ("use_case_id", T.IntegerType()),
    ("user_email", T.StringType()), ("model", T.StringType()),
    ("provider", T.StringType()), ("prompt", T.StringType()),
    ("response", T.StringType()), ("prompt_tokens", T.IntegerType()),
    ("completion_tokens", T.IntegerType()), ("total_tokens", T.IntegerType()),
    ("cost_usd", MONEY), ("latency_ms", T.IntegerType()),
    ("status", T.StringType()), ("error_msg", T.StringType()),
    ("hallucination_score", SCORE), ("toxicity_score", SCORE),
    ("refusal", T.BooleanType()), ("meta", T.StringType()))

TRACE_FEED = _schema(
    ("seq", T.LongType()), ("received_at", T.TimestampType()),
    ("gateway", T.StringType()), ("body", T.StringType()))

ANOMALIES = _schema(
    ("id", T.LongType()), ("detected_at", T.TimestampType()),
    ("trace_id", T.LongType()), ("kind", T.StringType()),
    ("severity", T.StringType()), ("z_score", ZSCORE),
    ("context", T.StringType()))

EVAL_REQUESTS = _schema(
    ("request_id", T.LongType()), ("received_at", T.TimestampType()),
    ("name", T.StringType()), ("prompts", T.ArrayType(T.StringType())),
    ("models", T.ArrayType(T.StringType())), ("use_case", T.StringType()))

EVAL_RUNS = _schema(
    ("id", T.LongType()), ("created_at", T.TimestampType()),
    ("name", T.StringType()), ("use_case_id", T.IntegerType()),
    ("prompt_set", T.ArrayType(T.StringType())),
    ("models", T.ArrayType(T.StringType())), ("status", T.StringType()))

MODEL_REPLIES = _schema(
    ("reply_id", T.LongType()), ("run_id", T.LongType()),
    ("model", T.StringType()), ("prompt_idx", T.IntegerType()),
    ("role", T.StringType()), ("requested_at", T.TimestampType()),
    ("latency_ms", T.IntegerType()), ("payload", T.StringType()))

REPORT_REQUESTS = _schema(
    ("request_id", T.LongType()), ("ts", T.TimestampType()),
    ("forwarded_for", T.StringType()), ("peer", T.StringType()),
    ("provider_rejected", T.BooleanType()))

SIGNAL_REPLIES = _schema(
    ("reply_id", T.LongType()), ("trace_id", T.LongType()),
    ("scored_at", T.TimestampType()), ("payload", T.StringType()))

TABLES: dict[str, T.StructType] = {
    "departments": DEPARTMENTS,
    "use_cases": USE_CASES,
    "department_updates": DEPARTMENT_UPDATES,
    "use_case_updates": USE_CASE_UPDATES,
    "traces": TRACES,
    "trace_feed": TRACE_FEED,
    "anomalies": ANOMALIES,
    "eval_requests": EVAL_REQUESTS,
    "eval_runs": EVAL_RUNS,
    "model_replies": MODEL_REPLIES,
    "report_requests": REPORT_REQUESTS,
    "signal_replies": SIGNAL_REPLIES,
}

# Closed value sets declared by the schema.
TRACE_STATUSES = ("ok", "error", "timeout", "filtered")
CRITICALITIES = ("low", "medium", "high", "critical")
SEVERITIES = ("info", "warn", "critical")
RUN_STATUSES = ("pending", "running", "done", "failed")
