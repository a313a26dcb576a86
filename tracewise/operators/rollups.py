"""Spend and usage rollups over traces.

All windowed rollups keep calls with ``ts > as_of - days`` (no upper bound)
and count each trace id once. Money is summed as exact decimal and turned
into a double only at the end. Dimension tables are tiny, so joins against
them plan as broadcast hash joins under Spark's size threshold; the fact side
is aggregated with map-side partial aggregation, which absorbs hot models and
departments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.functions.timewindow import DEFAULT_AS_OF, trailing
from tracewise.sources.tables import one_per_id


# Session setting declaring that the traces being read hold one row per id,
# as the table written by the bulk load does; jobs then skip de-duplication.
UNIQUE_IDS_CONF = "spark.tracewise.traces.uniqueIds"


def traces_once(traces: DataFrame) -> DataFrame:
    """``traces`` with repeated ids removed, unless the session declares them unique."""
    if traces.sparkSession.conf.get(UNIQUE_IDS_CONF, "false").lower() == "true":
        return traces
    return one_per_id(traces)


def window_calls(traces: DataFrame, as_of=DEFAULT_AS_OF, days: float = 0,
                 hours: float = 0, columns: tuple[str, ...] = ()) -> DataFrame:
    """The calls of a trailing window of ``days`` plus ``hours``, projected, one per id."""
    cols = ["id", *[c for c in columns if c != "id"]]
    return traces_once(trailing(traces, as_of, days=days, hours=hours).select(*cols))


def money(c: str = "cost_usd"):
    """Exact decimal sum of a money column."""
    return F.sum(F.col(c))


def usage_totals(traces: DataFrame, as_of=DEFAULT_AS_OF, days: float = 7) -> DataFrame:
    """Headline usage: calls, spend, tokens, mean latency and hallucination, errors.

    Exactly one row even for an empty window (zeros, null means). Errors are
    calls whose status is not exactly ``ok``, so ``filtered`` and malformed
    statuses count as errors.
    """
    calls = window_calls(traces, as_of, days, columns=(
        "cost_usd", "total_tokens", "latency_ms", "hallucination_score", "status"))
    return calls.agg(
        F.count(F.lit(1)).alias("calls"),
        F.coalesce(money().cast("double"), F.lit(0.0)).alias("cost"),
        F.coalesce(F.sum("total_tokens").cast("bigint"), F.lit(0).cast("bigint")).alias("tokens"),
        F.avg("latency_ms").alias("avg_latency"),
        (F.sum("hallucination_score").cast("double")
         / F.count("hallucination_score")).alias("avg_hallucination"),
        F.count_if(F.col("status") != "ok").alias("errors"),
    )


def cost_by_model(traces: DataFrame, as_of=DEFAULT_AS_OF, days: float = 7) -> DataFrame:
    """Spend per model text (case-sensitive), largest first."""
    calls = window_calls(traces, as_of, days, columns=("model", "cost_usd", "latency_ms"))
    return (calls.groupBy("model")
            .agg(F.count(F.lit(1)).alias("calls"),
                 money().cast("double").alias("cost"),
                 F.avg("latency_ms").alias("avg_latency"))
            .orderBy(F.desc("cost"), F.asc("model")))


def cost_by_department(traces: DataFrame, departments: DataFrame, as_of=DEFAULT_AS_OF,
                       days: float = 7) -> DataFrame:
    """Spend per department with its cost centre, largest first.

    Calls of unknown departments drop out in the inner join; idle departments
    are absent.
    """
    calls = window_calls(traces, as_of, days,
                         columns=("department_id", "cost_usd", "total_tokens"))
    per_id = (calls.groupBy("department_id")
              .agg(F.count(F.lit(1)).alias("calls"), money().alias("cost_dec"),
                   F.sum("total_tokens").cast("bigint").alias("tokens")))
    dims = departments.select(F.col("id").alias("department_id"),
                              F.col("name").alias("department"), "cost_center")
    return (per_id.join(dims, "department_id")
            .select("department", "cost_center", "calls",
                    F.col("cost_dec").cast("double").alias("cost"), "tokens")
            .orderBy(F.desc("cost"), F.asc("department")))


def cost_by_use_case(traces: DataFrame, departments: DataFrame, use_cases: DataFrame,
                     as_of=DEFAULT_AS_OF, days: float = 7) -> DataFrame:
    """Spend per (department, use case, criticality), largest first.

    The department is the trace's own ``department_id``, not the use case's.
    The fact side is first reduced to one row per id pair, so the name joins
    touch a few thousand rows whatever the traffic.
    """
    calls = window_calls(traces, as_of, days,
                         columns=("department_id", "use_case_id", "cost_usd"))
    per_pair = (calls.groupBy("department_id", "use_case_id")
                .agg(F.count(F.lit(1)).alias("calls"), money().alias("cost_dec")))
    depts = departments.select(F.col("id").alias("department_id"),
                               F.col("name").alias("department"))
    ucs = use_cases.select(F.col("id").alias("use_case_id"),
                           F.col("name").alias("use_case"), "criticality")
    return (per_pair.join(depts, "department_id").join(ucs, "use_case_id")
            .groupBy("department", "use_case", "criticality")
            .agg(F.sum("calls").cast("bigint").alias("calls"),
                 F.sum("cost_dec").alias("cost_dec"))
            .select("department", "use_case", "criticality", "calls",
                    F.col("cost_dec").cast("double").alias("cost"))
            .orderBy(F.desc("cost"), "department", "use_case"))


def cost_by_day(traces: DataFrame, as_of=DEFAULT_AS_OF, days: float = 7) -> DataFrame:
    """Spend and calls per UTC day (midnight timestamp), oldest first; no gap filling."""
    calls = window_calls(traces, as_of, days, columns=("ts", "cost_usd"))
    return (calls.groupBy(F.date_trunc("day", "ts").alias("day"))
            .agg(money().cast("double").alias("cost"), F.count(F.lit(1)).alias("calls"))
            .orderBy("day"))


ROLLUP_COLUMNS = ("day", "department_id", "model", "calls", "tokens", "cost",
                  "avg_latency_ms", "avg_hallucination")


def rollup_partials(calls: DataFrame) -> DataFrame:
    """Additive per (day, department, model) sums from which the rollup is derived.

    Keeping sums and counts (not means) lets incremental refreshes and
    streaming updates merge partial results exactly.
    """
    return (calls.groupBy(F.date_trunc("day", "ts").alias("day"), "department_id", "model")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.sum("total_tokens").cast("bigint").alias("tokens"),
                 F.sum("cost_usd").cast("decimal(20,6)").alias("cost"),
                 F.sum("latency_ms").cast("bigint").alias("latency_sum"),
                 F.sum("hallucination_score").cast("decimal(20,3)").alias("hallucination_sum"),
                 F.count("hallucination_score").alias("hallucination_n")))


def finish_rollup(partials: DataFrame) -> DataFrame:
    """Turn additive sums into the published rollup columns."""
    return partials.select(
        "day", "department_id", "model", "calls", "tokens", "cost",
        (F.col("latency_sum") / F.col("calls")).alias("avg_latency_ms"),
        F.when(F.col("hallucination_n") > 0,
               F.col("hallucination_sum").cast("double") / F.col("hallucination_n"))
        .alias("avg_hallucination"))


def daily_rollup(traces: DataFrame) -> DataFrame:
    """Whole-history rollup by UTC day, department id and model, every status.

    ``cost`` stays an exact decimal; unknown department ids are kept.
    """
    calls = traces_once(traces.select(
        "id", "ts", "department_id", "model", "total_tokens", "cost_usd",
        "latency_ms", "hallucination_score"))
    return finish_rollup(rollup_partials(calls))


def anomaly_counts(anomalies: DataFrame, as_of=DEFAULT_AS_OF, days: float = 7) -> DataFrame:
    """Stored findings per (kind, severity) detected in the window, most frequent first.

    The window is on ``detected_at``; a trace reported again by a later run
    counts again.
    """
    return (trailing(anomalies, as_of, days=days, col="detected_at")
            .groupBy("kind", "severity").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), "kind", "severity"))


def latency_quantiles_by_model(traces: DataFrame, as_of=DEFAULT_AS_OF, days: float = 7,
                               accuracy: int = 1000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per model over successful calls.

    ``percentile_approx`` merges fixed-size sketches, so a model holding a
    third of all calls costs no more memory than a small one; with
    ``accuracy`` 1000 the rank error stays within 0.1% of the call count.
    """
    calls = window_calls(traces, as_of, days, columns=("model", "status", "latency_ms"))
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (calls.where(F.col("status") == "ok")
            .groupBy("model")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("model", "n",
                    F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p95"),
                    F.col("q")[2].cast("int").alias("p99")))


def normalized_user(c: str = "user_email"):
    """A user key: the address trimmed and lower-cased; empty means no user."""
    key = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when(key != "", key)


def active_users_by_department(traces: DataFrame, as_of=DEFAULT_AS_OF, days: float = 7,
                               rsd: float = 0.01) -> DataFrame:
    """Calls and approximate distinct users per department id.

    Distinct users come from HyperLogLog++ sketches (``approx_count_distinct``)
    that merge across partitions in constant memory; ``rsd`` 0.01 keeps the
    estimate well inside a 5% error.
    """
    calls = window_calls(traces, as_of, days, columns=("department_id", "user_email"))
    return (calls.groupBy("department_id")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.approx_count_distinct(normalized_user(), rsd).alias("users")))


# Reference SQL (DuckDB) stating what the rollups above return, over views
# named like the tables; used to test the Spark plans.
TRACES_ONCE_SQL = "(SELECT DISTINCT * FROM traces)"
AS_OF_SQL = "TIMESTAMPTZ '2026-06-01 00:00:00+00'"

USAGE_TOTALS_SQL = f"""
SELECT count(*)::BIGINT AS calls,
       coalesce(sum(cost_usd), 0)::DOUBLE AS cost,
       coalesce(sum(total_tokens), 0)::BIGINT AS tokens,
       avg(latency_ms)::DOUBLE AS avg_latency,
       avg(hallucination_score)::DOUBLE AS avg_hallucination,
       count(*) FILTER (WHERE status <> 'ok')::BIGINT AS errors
FROM {TRACES_ONCE_SQL} t
WHERE ts > {AS_OF_SQL} - INTERVAL 7 DAY
"""

COST_BY_MODEL_SQL = f"""
SELECT model, count(*)::BIGINT AS calls, sum(cost_usd)::DOUBLE AS cost,
       avg(latency_ms)::DOUBLE AS avg_latency
FROM {TRACES_ONCE_SQL} t
WHERE ts > {AS_OF_SQL} - INTERVAL 7 DAY
GROUP BY model ORDER BY cost DESC, model
"""

COST_BY_DEPARTMENT_SQL = f"""
SELECT d.name AS department, d.cost_center, count(*)::BIGINT AS calls,
       sum(t.cost_usd)::DOUBLE AS cost, sum(t.total_tokens)::BIGINT AS tokens
FROM {TRACES_ONCE_SQL} t JOIN departments d ON d.id = t.department_id
WHERE t.ts > {AS_OF_SQL} - INTERVAL 7 DAY
GROUP BY d.name, d.cost_center ORDER BY cost DESC, department
"""

COST_BY_USE_CASE_SQL = f"""
SELECT d.name AS department, u.name AS use_case, u.criticality,
       count(*)::BIGINT AS calls, sum(t.cost_usd)::DOUBLE AS cost
FROM {TRACES_ONCE_SQL} t
JOIN departments d ON d.id = t.department_id
JOIN use_cases u ON u.id = t.use_case_id
WHERE t.ts > {AS_OF_SQL} - INTERVAL 7 DAY
GROUP BY 1, 2, 3 ORDER BY cost DESC, department, use_case
"""

COST_BY_DAY_SQL = f"""
SELECT date_trunc('day', ts AT TIME ZONE 'UTC')::TIMESTAMP AS day,
       sum(cost_usd)::DOUBLE AS cost, count(*)::BIGINT AS calls
FROM {TRACES_ONCE_SQL} t
WHERE ts > {AS_OF_SQL} - INTERVAL 7 DAY
GROUP BY 1 ORDER BY day
"""

DAILY_ROLLUP_SQL = f"""
SELECT date_trunc('day', ts AT TIME ZONE 'UTC')::TIMESTAMP AS day, department_id, model,
       count(*)::BIGINT AS calls, sum(total_tokens)::BIGINT AS tokens,
       sum(cost_usd)::DECIMAL(20,6) AS cost, avg(latency_ms)::DOUBLE AS avg_latency_ms,
       avg(hallucination_score)::DOUBLE AS avg_hallucination
FROM {TRACES_ONCE_SQL} t
GROUP BY 1, 2, 3
"""

ANOMALY_COUNTS_SQL = f"""
SELECT kind, severity, count(*)::BIGINT AS n
FROM anomalies
WHERE detected_at > {AS_OF_SQL} - INTERVAL 7 DAY
GROUP BY kind, severity ORDER BY n DESC, kind, severity
"""
