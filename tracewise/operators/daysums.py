"""Trailing windows answered from stored sums by day.

A window keeps calls with ``ts > as_of - days``. All its days but the first are whole, so
their stored sums will do; only calls of the first day are read one by one. The work
then grows with days and groups, not with calls. Results equal those of
:mod:`tracewise.operators.rollups`, which reads all calls.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.functions.timewindow import DEFAULT_AS_OF, to_instant, trailing, window_start
from tracewise.operators.rollups import traces_once

KEYS = ("day", "department_id", "use_case_id", "model")
SUMS = {"calls": "bigint", "errors": "bigint", "cost": "decimal(20,6)", "tokens": "bigint", "latency": "bigint",
        "hallucination": "decimal(20,3)", "scored": "bigint"}


def day_sums(traces: DataFrame) -> DataFrame:
    """Sums of all calls by UTC day, department, use case and model; each trace id counts once."""
    calls = traces_once(traces.select("id", "ts", *KEYS[1:], "status", "cost_usd", "total_tokens", "latency_ms",
                                      "hallucination_score"))
    sums = {"calls": F.count(F.lit(1)), "errors": F.count_if(F.col("status") != "ok"), "cost": F.sum("cost_usd"),
            "tokens": F.sum("total_tokens"), "latency": F.sum("latency_ms"),
            "hallucination": F.sum("hallucination_score"), "scored": F.count("hallucination_score")}
    return calls.groupBy(F.date_trunc("day", "ts").alias("day"), *KEYS[1:]).agg(
        *(value.cast(SUMS[name]).alias(name) for name, value in sums.items()))


def window_sums(traces: DataFrame, stored: DataFrame, as_of=DEFAULT_AS_OF, days: float = 7) -> DataFrame:
    """The sums of a trailing window: those of its first day from its calls, all others as stored."""
    second_day = to_instant(window_start(as_of, days=days).date() + timedelta(days=1))
    first = trailing(traces, as_of, days=days).where(F.col("ts") < F.lit(second_day))
    if "ts_date" in traces.columns:
        first = first.where(F.col("ts_date") < F.lit(second_day.date()))
    return day_sums(first).unionByName(stored.where(F.col("day") >= F.lit(second_day)).select(*KEYS, *SUMS))


def _added(sums: DataFrame, *keys: str) -> DataFrame:
    return sums.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in SUMS))


def usage_totals(sums: DataFrame) -> DataFrame:
    """Headline usage; one row also for an empty window."""
    return _added(sums).select(
        F.coalesce("calls", F.lit(0)).cast("bigint").alias("calls"),
        F.coalesce(F.col("cost").cast("double"), F.lit(0.0)).alias("cost"),
        F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
        F.try_divide("latency", "calls").alias("avg_latency"),
        F.try_divide(F.col("hallucination").cast("double"), "scored").alias("avg_hallucination"),
        F.coalesce("errors", F.lit(0)).cast("bigint").alias("errors"))


def cost_by_model(sums: DataFrame) -> DataFrame:
    """Spend per model, largest first."""
    return _added(sums, "model").select(
        "model", "calls", F.col("cost").cast("double").alias("cost"),
        (F.col("latency") / F.col("calls")).alias("avg_latency")).orderBy(F.desc("cost"), "model")


def cost_by_department(sums: DataFrame, departments: DataFrame) -> DataFrame:
    """Spend per known department with its cost centre, largest first."""
    names = departments.select(F.col("id").alias("department_id"), F.col("name").alias("department"), "cost_center")
    return _added(sums, "department_id").join(names, "department_id").select(
        "department", "cost_center", "calls", F.col("cost").cast("double").alias("cost"), "tokens"
    ).orderBy(F.desc("cost"), "department")


def cost_by_use_case(sums: DataFrame, departments: DataFrame, use_cases: DataFrame) -> DataFrame:
    """Spend per known department, use case and criticality, largest first."""
    names = departments.select(F.col("id").alias("department_id"), F.col("name").alias("department"))
    cases = use_cases.select(F.col("id").alias("use_case_id"), F.col("name").alias("use_case"), "criticality")
    named = _added(sums, "department_id", "use_case_id").join(names, "department_id").join(cases, "use_case_id")
    return _added(named, "department", "use_case", "criticality").select(
        "department", "use_case", "criticality", "calls", F.col("cost").cast("double").alias("cost")
    ).orderBy(F.desc("cost"), "department", "use_case")


def cost_by_day(sums: DataFrame) -> DataFrame:
    """Spend and calls per UTC day, oldest first."""
    return _added(sums, "day").select("day", F.col("cost").cast("double").alias("cost"), "calls").orderBy("day")
