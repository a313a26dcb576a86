"""Anomaly detection over traces.

Three detectors run at an ``as_of`` instant:

* latency spikes: recent calls more than three population deviations above
  their model's seven-day mean latency over successful calls;
* hallucination clusters: (model, use case) pairs whose recent scored calls
  average above 0.7 over at least ten calls;
* error bursts: department quarter-hours where more than a fifth of at least
  twenty calls failed.

Windows keep ``ts > as_of - span`` with no upper bound. Findings are graded
by a score in 0..1 and combined into one findings frame (``detect``).

Every detector aggregates first (partial aggregation absorbs hot models and
departments) and joins only the small aggregated side back.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracewise.functions.formatting import grade_severity
from tracewise.functions.timewindow import DEFAULT_AS_OF, trailing
from tracewise.operators.rollups import traces_once, window_calls

FINDING_KINDS = ("latency_spike", "hallucination_cluster", "error_burst")
FAILED_STATUSES = ("error", "timeout")
ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ssxxx"
Z_SCORE_CAP = Decimal("999.999")


def integer_moments(c: str) -> list:
    """Exact sums (n, s1, s2) of an integer column, additive across any grouping."""
    x = F.col(c).cast("decimal(38,0)")
    return [F.count(c).alias("n"), F.sum(x).alias("s1"), F.sum(x * x).alias("s2")]


def _variance_numerator():
    """``n*s2 - s1^2``, exact; null beyond 38 digits."""
    n, s1, s2 = F.col("n").cast("decimal(38,0)"), F.col("s1"), F.col("s2")
    return F.try_subtract(F.try_multiply(n, s2), F.try_multiply(s1, s1))


def mean_and_deviation() -> list:
    """``mu`` and population ``sd`` from exact sums ``n``, ``s1``, ``s2``.

    The variance numerator ``n*s2 - s1^2`` is computed exactly, so results do
    not depend on partitioning or summation order (and a constant series has
    ``sd`` exactly 0). Only sums beyond 38 digits fall back to doubles.
    """
    n, s1, s2 = (F.col(c).cast("double") for c in ("n", "s1", "s2"))
    var_num = F.coalesce(_variance_numerator().cast("double"), F.greatest(n * s2 - s1 * s1, F.lit(0.0)))
    return [(s1 / n).alias("mu"), F.sqrt(var_num / (n * n)).alias("sd")]


def exceeds(value, z: float):
    """Whether an integer ``value`` lies more than ``z`` deviations above the mean of ``n``, ``s1``, ``s2``.

    Decided on whole numbers, ``n*value > s1`` and ``(n*value - s1)^2 > z^2 (n*s2 - s1^2)``,
    because a quotient of doubles puts a call at exactly ``z`` on either side.
    Needs ``mu`` and ``sd`` for numbers beyond 38 digits.
    """
    value = value.cast("decimal(38,0)")
    above = F.try_subtract(F.try_multiply(F.col("n").cast("decimal(38,0)"), value), F.col("s1"))
    bound = F.try_multiply(F.lit(Decimal(str(z)) ** 2), _variance_numerator())
    exact = (above > 0) & (F.try_multiply(above, above) > bound)
    return F.coalesce(exact, (value.cast("double") - F.col("mu")) / F.col("sd") > z)


def latency_moments(traces: DataFrame, as_of=DEFAULT_AS_OF, days: float = 7) -> DataFrame:
    """Per model: the sums ``n``, ``s1``, ``s2`` of latency over ``ok`` calls, with ``mu`` and ``sd``."""
    calls = window_calls(traces, as_of, days, columns=("model", "status", "latency_ms"))
    return (calls.where(F.col("status") == "ok")
            .groupBy("model").agg(*integer_moments("latency_ms"))
            .select("*", *mean_and_deviation()))


def latency_baseline(traces: DataFrame, as_of=DEFAULT_AS_OF, days: float = 7) -> DataFrame:
    """Per model: mean and population deviation of latency over ``ok`` calls."""
    return latency_moments(traces, as_of, days).select("model", "mu", "sd")


def latency_spikes(traces: DataFrame, as_of=DEFAULT_AS_OF, hours: float = 1,
                   z: float = 3, limit: int | None = 100,
                   baseline_days: float = 7) -> DataFrame:
    """Recent calls of any status with latency z-score above ``z``, the worst first.

    Models with zero deviation have no z-score. Keeps the ``limit`` largest
    z across all models, ties broken by smaller id (all when ``limit`` is None).
    """
    baseline = latency_moments(traces, as_of, baseline_days).where(F.col("sd") > 0)
    recent = window_calls(traces, as_of, hours=hours, columns=("model", "latency_ms"))
    scored = (recent.join(baseline, "model")
              .withColumn("z", (F.col("latency_ms") - F.col("mu")) / F.col("sd"))
              .where(exceeds(F.col("latency_ms"), z))
              .select("id", "model", "latency_ms", "mu", "sd", "z")
              .orderBy(F.desc("z"), F.asc("id")))
    return scored.limit(limit) if limit is not None else scored


def hallucination_clusters(traces: DataFrame, as_of=DEFAULT_AS_OF, hours: float = 24,
                           min_n: int = 10, threshold: float = 0.7) -> DataFrame:
    """(model, use case) pairs whose recent scored calls average above ``threshold``.

    The mean is compared exactly, as ``sum > threshold * n`` in decimal.
    """
    calls = window_calls(traces, as_of, hours=hours,
                         columns=("model", "use_case_id", "hallucination_score"))
    return cluster_filter(
        calls.where(F.col("hallucination_score").isNotNull())
        .groupBy("model", "use_case_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("hallucination_score").alias("score_sum")),
        min_n, threshold,
    ).orderBy(F.desc("avg_score"), "model", "use_case_id")


def cluster_filter(sums: DataFrame, min_n: int, threshold: float) -> DataFrame:
    """Keep groups with ``n >= min_n`` and exact mean above ``threshold``."""
    limit = F.lit(Decimal(str(threshold))) * F.col("n")
    return (sums.where((F.col("n") >= min_n) & (F.col("score_sum") > limit))
            .withColumn("avg_score", F.col("score_sum").cast("double") / F.col("n"))
            .drop("score_sum"))


def error_bursts(traces: DataFrame, as_of=DEFAULT_AS_OF, hours: float = 6,
                 bucket: str = "15 minutes", min_n: int = 20, rate: float = 0.2) -> DataFrame:
    """Department buckets (aligned to the UTC clock) with a failure rate above ``rate``.

    Failures are ``error`` and ``timeout``; ``filtered`` only adds to the total.
    The oldest bucket may be cut by the window.
    """
    calls = window_calls(traces, as_of, hours=hours, columns=("ts", "department_id", "status"))
    counts = (calls.groupBy("department_id", F.window("ts", bucket).start.alias("bucket"))
              .agg(F.count_if(F.col("status").isin(*FAILED_STATUSES)).alias("errs"),
                   F.count(F.lit(1)).alias("total")))
    return burst_filter(counts, min_n, rate).orderBy(F.desc("bucket"), "department_id")


def burst_filter(counts: DataFrame, min_n: int, rate: float) -> DataFrame:
    """Keep buckets with ``total >= min_n`` and ``errs / total > rate`` (exact)."""
    limit = F.lit(Decimal(str(rate))) * F.col("total")
    return counts.where((F.col("total") >= min_n) & (F.col("errs") > limit))


FINDING_COLUMNS = ("kind", "trace_id", "model", "use_case_id", "department_id", "bucket",
                   "score", "severity", "z_score", "context")


def _stored_z():
    """``z`` rounded to three places, at most 999.999."""
    return F.least(F.round("z", 3).cast("decimal(20,3)"), F.lit(Z_SCORE_CAP)).cast("decimal(6,3)")


def spike_findings(spikes: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Latency spikes as findings: score ``min(1, z/10)``, stored z capped at 999.999."""
    score = F.least(F.lit(1.0), F.col("z") / 10.0)
    return spikes.select(
        F.lit("latency_spike").alias("kind"), F.col("id").alias("trace_id"), "model",
        F.lit(None).cast("int").alias("use_case_id"),
        F.lit(None).cast("int").alias("department_id"),
        F.lit(None).cast("timestamp").alias("bucket"),
        score.alias("score"), grade_severity(score).alias("severity"),
        _stored_z().alias("z_score"),
        F.to_json(F.struct("model", "latency_ms", "mu", "sd")).alias("context"), *carry)


def cluster_findings(clusters: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Hallucination clusters as findings; the score is the mean."""
    return clusters.select(
        F.lit("hallucination_cluster").alias("kind"),
        F.lit(None).cast("bigint").alias("trace_id"), "model", "use_case_id",
        F.lit(None).cast("int").alias("department_id"),
        F.lit(None).cast("timestamp").alias("bucket"),
        F.col("avg_score").alias("score"), grade_severity("avg_score").alias("severity"),
        F.lit(None).cast("decimal(6,3)").alias("z_score"),
        F.to_json(F.struct("model", "use_case_id", "n", "avg_score")).alias("context"), *carry)


def burst_findings(bursts: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Error bursts as findings; the score is the failure rate."""
    rate = F.col("errs") / F.col("total")
    return bursts.select(
        F.lit("error_burst").alias("kind"), F.lit(None).cast("bigint").alias("trace_id"),
        F.lit(None).cast("string").alias("model"),
        F.lit(None).cast("int").alias("use_case_id"), "department_id", "bucket",
        rate.alias("score"), grade_severity(rate).alias("severity"),
        F.lit(None).cast("decimal(6,3)").alias("z_score"),
        F.to_json(F.struct("department_id", "errs", "total", rate.alias("rate"),
                           F.date_format("bucket", ISO_SECONDS).alias("bucket")))
        .alias("context"), *carry)


def detect(traces: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One detection run: the three detectors graded and combined."""
    return (spike_findings(latency_spikes(traces, as_of))
            .unionByName(cluster_findings(hallucination_clusters(traces, as_of)))
            .unionByName(burst_findings(error_bursts(traces, as_of))))


def kind_counts(findings: DataFrame) -> DataFrame:
    """Findings per kind for the three detector kinds, zeros included."""
    spark = findings.sparkSession
    kinds = spark.createDataFrame([(k, i) for i, k in enumerate(FINDING_KINDS)], "kind string, pos int")
    counts = findings.groupBy("kind").agg(F.count(F.lit(1)).alias("n"))
    return (kinds.join(counts, "kind", "left")
            .select("kind", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "pos")
            .orderBy("pos").drop("pos"))


def group_outliers(traces: DataFrame, as_of=DEFAULT_AS_OF, days: float = 7, z: float = 3,
                   metrics: tuple[str, ...] = ("cost_usd", "latency_ms")) -> DataFrame:
    """Calls whose metric is more than ``z`` deviations above their (model, use case) mean.

    Metrics are integer or decimal columns, counted in their smallest unit
    (money in millionths), so the comparison is exact. Group statistics are
    aggregated (partial aggregation copes with a hot group) and joined back;
    the group table is bounded by models times use cases, so it plans as a
    broadcast.
    """
    calls = window_calls(traces, as_of, days, columns=("model", "use_case_id", *metrics))
    units = {m: 10 ** getattr(traces.schema[m].dataType, "scale", 0) for m in metrics}
    parts = ", ".join(f"'{m}', CAST({m} * {u} AS DECIMAL(38,0)), {u}D" for m, u in units.items())
    values = calls.selectExpr("id", "model", "use_case_id",
                              f"stack({len(metrics)}, {parts}) AS (metric, amount, unit)")
    key = ["metric", "model", "use_case_id"]
    stats = (values.groupBy(*key).agg(*integer_moments("amount"))
             .select(*[F.col(k).alias(f"g_{k}") for k in key], "n", "s1", "s2", *mean_and_deviation())
             .where(F.col("sd") > 0))
    joined = values.join(stats, [values[k].eqNullSafe(stats[f"g_{k}"]) for k in key])
    amount = F.col("amount").cast("double")
    return (joined.where(exceeds(F.col("amount"), z))
            .select("id", "metric", "model", "use_case_id", (amount / F.col("unit")).alias("value"),
                    (F.col("mu") / F.col("unit")).alias("mu"), (F.col("sd") / F.col("unit")).alias("sd"),
                    ((amount - F.col("mu")) / F.col("sd")).alias("z"))
            .withColumn("severity", grade_severity(F.least(F.lit(1.0), F.col("z") / 10.0))))


def cost_outlier_findings(outliers: DataFrame) -> DataFrame:
    """Rows of :func:`group_outliers` about cost as findings, graded as they are there."""
    return outliers.select(
        F.lit("cost_outlier").alias("kind"), F.col("id").alias("trace_id"), "model", "use_case_id",
        F.lit(None).cast("int").alias("department_id"), F.lit(None).cast("timestamp").alias("bucket"),
        F.least(F.lit(1.0), F.col("z") / 10.0).alias("score"), "severity", _stored_z().alias("z_score"),
        F.to_json(F.struct("model", "use_case_id", F.col("value").alias("cost_usd"), "mu", "sd")).alias("context"))


SEVERITIES = ("critical", "warn", "info")  # the worst first


def flagged_calls(anomalies: DataFrame, traces: DataFrame, departments: DataFrame,
                  use_cases: DataFrame) -> DataFrame:
    """One row per call that findings name: their number, kinds and worst severity, and the call itself.

    Findings about no call, or about one that is gone, are left out. A
    severity outside ``SEVERITIES`` ranks after them, by its text. Findings
    are summed before they meet the traces.
    """
    grade = F.coalesce(F.array_position(F.array(*map(F.lit, reversed(SEVERITIES))), F.col("severity")), F.lit(0))
    flagged = (anomalies.where(F.col("trace_id").isNotNull()).groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("reports"), F.sort_array(F.collect_set("kind")).alias("kinds"),
        F.min_by("severity", F.struct(-grade, "severity")).alias("severity"),
        F.min("detected_at").alias("first_detected"), F.max("detected_at").alias("last_detected"),
        F.max("z_score").alias("max_z")))
    about = ("ts", "user_email", "model", "status", "latency_ms", "cost_usd", "department_id", "use_case_id")
    calls = traces_once(traces.select(F.col("id").alias("trace_id"), *about)
                        .join(flagged.select("trace_id"), "trace_id", "left_semi"))
    return (flagged.join(calls, "trace_id")
            .join(departments.select(F.col("id").alias("department_id"), F.col("name").alias("department")),
                  "department_id", "left")
            .join(use_cases.select(F.col("id").alias("use_case_id"), F.col("name").alias("use_case")),
                  "use_case_id", "left")
            .select(*flagged.columns, *about[:6], "department", "use_case"))


def hallucination_flags(traces: DataFrame, as_of=DEFAULT_AS_OF, days: float = 7,
                        threshold: str = "0.700") -> DataFrame:
    """Every call in the window scoring strictly above ``threshold`` (exact decimal)."""
    calls = window_calls(traces, as_of, days, columns=(
        "ts", "department_id", "use_case_id", "model", "hallucination_score"))
    return calls.where(F.col("hallucination_score") > F.lit(Decimal(threshold)))


def recent_findings(anomalies: DataFrame, limit: int = 100) -> DataFrame:
    """The newest stored findings: latest ``detected_at`` first, ties by larger id."""
    return anomalies.orderBy(F.desc("detected_at"), F.desc("id")).limit(limit)


def refusal_storms(traces: DataFrame, as_of=DEFAULT_AS_OF, hours: float = 24,
                   bucket: str = "1 hour", min_n: int = 20, rate: float = 0.2) -> DataFrame:
    """Model hours where refusals exceed ``rate`` of at least ``min_n`` answered calls.

    A refusal is an ``ok`` call flagged ``refusal``; a null flag is not a
    refusal. Graded like the other findings by the refusal rate.
    """
    calls = window_calls(traces, as_of, hours=hours,
                         columns=("ts", "model", "status", "refusal"))
    counts = (calls.where(F.col("status") == "ok")
              .groupBy("model", F.window("ts", bucket).start.alias("bucket"))
              .agg(F.count_if(F.col("refusal")).alias("refusals"),
                   F.count(F.lit(1)).alias("total")))
    limit = F.lit(Decimal(str(rate))) * F.col("total")
    share = F.col("refusals") / F.col("total")
    return (counts.where((F.col("total") >= min_n) & (F.col("refusals") > limit))
            .select("model", "bucket", "refusals", "total", share.alias("rate"),
                    grade_severity(share).alias("severity"))
            .orderBy(F.desc("bucket"), "model"))


# ---------------------------------------------------------------------------
# Scheduled replay: detection at every step of an hourly grid of instants.
# ---------------------------------------------------------------------------

def _grid_index(ts_col, first_epoch: int, step_s: int, ceil: bool):
    """Index of the grid point at or after (``ceil``) or before ``ts`` on the run grid."""
    secs = (F.unix_micros(ts_col) - F.lit(first_epoch * 1_000_000)) / F.lit(step_s * 1_000_000)
    return (F.ceil(secs) if ceil else F.floor(secs)).cast("bigint")


BACKFILL_COLUMNS = ("id", "ts", "model", "status", "latency_ms", "use_case_id", "department_id",
                    "hallucination_score")


def backfill_input(traces: DataFrame, first=DEFAULT_AS_OF, step_hours: int = 1,
                   baseline_days: int = 7, cluster_hours: int = 24, burst_hours: int = 6,
                   spike_hours: int = 1) -> DataFrame:
    """The calls any run of :func:`backfill` can see, projected, one per id."""
    from tracewise.functions.timewindow import to_instant

    longest_h = max(baseline_days * 24, cluster_hours, burst_hours, spike_hours)
    recent = trailing(traces, to_instant(first), hours=longest_h + step_hours)
    return traces_once(recent.select(*BACKFILL_COLUMNS))


def _runs_served(partials: DataFrame, keys: list[str], sums: list[str], w: int,
                 last_run: int) -> DataFrame:
    """Per group and run k, the sums of partials with step ``c > k - w``.

    ``partials`` hold one row per (group, c). Suffix sums over ``c`` (largest
    first) give, at bucket c, the total of all buckets from c on. Run k needs
    the suffix at the smallest bucket ``c >= k - w + 1``; bucket c is that
    bucket exactly for runs ``prev + w <= k <= c + w - 1`` (``prev`` being
    the group's previous bucket), so each group yields at most one row per
    run. Windows are per group over at most one row per step, so a hot group
    costs no more than any other.
    """
    by_c = Window.partitionBy(*keys).orderBy(F.col("c"))
    suffix = Window.partitionBy(*keys).orderBy(F.col("c").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lo = F.greatest(F.coalesce(F.lag("c").over(by_c) + w, F.lit(0)), F.lit(0))
    hi = F.least(F.col("c") + (w - 1), F.lit(last_run))
    ranged = partials.select(*keys, *[F.sum(x).over(suffix).alias(x) for x in sums],
                             lo.cast("bigint").alias("lo"), hi.cast("bigint").alias("hi"))
    return (ranged.where(F.col("lo") <= F.col("hi"))
            .select(*keys, *sums, F.explode(F.sequence("lo", "hi")).alias("run")))


def backfill(traces: DataFrame, first=DEFAULT_AS_OF, last=DEFAULT_AS_OF,
             step_hours: int = 1, spike_hours: int = 1, baseline_days: int = 7,
             cluster_hours: int = 24, burst_hours: int = 6, burst_minutes: int = 15,
             spike_z: float = 3, spike_limit: int = 100, cluster_min_n: int = 10,
             cluster_threshold: float = 0.7, burst_min_n: int = 20,
             burst_rate: float = 0.2, unique_ids: bool = False) -> DataFrame:
    """Findings of a detection run at every grid instant from ``first`` to ``last``.

    Equivalent to running :func:`detect` once per instant, but traces are read
    once. Calls are summed per grid step; because windows have no upper
    bound, a run's sums are suffix sums over steps, and each group yields at
    most one row per run (:func:`_runs_served`). Error-burst buckets have the
    same counts in every run that holds them whole, so thresholds are applied
    first and only qualifying buckets are matched to runs. Latency spike
    candidates are cut to calls above the lowest threshold any run uses.
    Work after the scan is bounded by groups x runs, whatever the traffic.
    Window lengths must be whole steps and ``first`` must lie on the burst
    bucket grid (whole quarter hours).

    Pass ``unique_ids`` when ``traces`` already holds one row per id (for
    example a staged copy made with :func:`backfill_input`), which saves a
    shuffle per detector.
    """
    from tracewise.functions.timewindow import to_instant

    t0, t1 = to_instant(first), to_instant(last)
    step_s = step_hours * 3600
    first_epoch = int(t0.timestamp())
    last_run = int((t1 - t0).total_seconds()) // step_s
    if t0.timestamp() % (burst_minutes * 60) or last_run < 0:
        raise ValueError("first must lie on the burst bucket grid and not after last")
    for hours in (baseline_days * 24, cluster_hours, burst_hours, spike_hours):
        if hours % step_hours:
            raise ValueError("every window must be a whole number of steps")

    def run_time(idx_col):
        return F.timestamp_seconds(F.lit(first_epoch) + idx_col * F.lit(step_s))

    base = traces if unique_ids else backfill_input(traces, first, step_hours, baseline_days,
                                                     cluster_hours, burst_hours, spike_hours)
    # Grid step c = ceil((ts - first) / step): for window starts on the grid,
    # ts > as_of_k - W exactly when c > k - W / step.
    base = base.withColumn("c", _grid_index(F.col("ts"), first_epoch, step_s, ceil=True))

    # Latency baseline per (model, run) from exact integer sums.
    ok_sums = (base.where(F.col("status") == "ok")
               .groupBy("model", "c").agg(*integer_moments("latency_ms")))
    baseline = (_runs_served(ok_sums, ["model"], ["n", "s1", "s2"],
                             baseline_days * 24 // step_hours, last_run)
                .select("model", "run", "n", "s1", "s2", *mean_and_deviation())
                .where(F.col("sd") > 0))

    # Spike candidates: only calls above the lowest threshold of any run (with room for rounding),
    # each matched to the runs whose window holds it (k <= c + ws - 1). Within a model and run, z
    # grows with latency, so a run's worst calls are among the slowest of each model and step.
    floor_by_model = (baseline.groupBy("model")
                      .agg(F.min(F.col("mu") + F.lit(spike_z) * F.col("sd") - 1).alias("floor")))
    slowest = F.row_number().over(Window.partitionBy("model", "c").orderBy(F.desc("latency_ms"), F.asc("id")))
    ws = spike_hours // step_hours
    candidates = (base.select("id", "model", "latency_ms", "c")
                  .join(floor_by_model, "model")
                  .where(F.col("latency_ms") > F.col("floor"))
                  .withColumn("place", slowest).where(F.col("place") <= spike_limit).drop("place"))
    upto = F.least(F.col("c") + (ws - 1), F.lit(last_run)).cast("bigint")
    spikes = (candidates.where(upto >= 0)
              .withColumn("run", F.explode(F.sequence(F.lit(0).cast("bigint"), upto)))
              .join(baseline, ["model", "run"])
              .withColumn("z", (F.col("latency_ms") - F.col("mu")) / F.col("sd"))
              .where(exceeds(F.col("latency_ms"), spike_z)))
    rank = F.row_number().over(Window.partitionBy("run").orderBy(F.desc("z"), F.asc("id")))
    spikes = spikes.withColumn("rank", rank).where(F.col("rank") <= spike_limit)
    spike_rows = spike_findings(spikes, carry=("run",))

    # Hallucination clusters per (model, use case, run).
    score_sums = (base.where(F.col("hallucination_score").isNotNull())
                  .groupBy("model", "use_case_id", "c")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.sum("hallucination_score").alias("score_sum")))
    clusters = cluster_filter(
        _runs_served(score_sums, ["model", "use_case_id"], ["n", "score_sum"],
                     cluster_hours // step_hours, last_run),
        cluster_min_n, cluster_threshold)
    cluster_rows = cluster_findings(clusters, carry=("run",))

    # Error bursts. A bucket starting at b is whole in runs k < A and, when b
    # lies on the run grid, loses only its rows stamped exactly b in run A,
    # where A = floor((b - first) / step) + W (off the grid it is whole up to A).
    bucket_s = burst_minutes * 60
    bucket_start = F.timestamp_seconds(
        F.floor(F.unix_micros("ts") / F.lit(bucket_s * 1_000_000)) * bucket_s)
    failed = F.col("status").isin(*FAILED_STATUSES)
    after = F.col("ts") > F.col("bucket")
    per_bucket = (base.select("department_id", "status", "ts")
                  .withColumn("bucket", bucket_start)
                  .groupBy("department_id", "bucket")
                  .agg(F.count_if(failed).alias("errs"), F.count(F.lit(1)).alias("total"),
                       F.count_if(failed & after).alias("errs_after"),
                       F.count_if(after).alias("total_after")))
    wbur = burst_hours // step_hours
    a_idx = _grid_index(F.col("bucket"), first_epoch, step_s, ceil=False) + wbur
    on_grid = (F.unix_seconds("bucket") - F.lit(first_epoch)) % F.lit(step_s) == 0
    whole_upto = F.least(a_idx - F.when(on_grid, 1).otherwise(0), F.lit(last_run))
    whole = (burst_filter(per_bucket, burst_min_n, burst_rate)
             .where(whole_upto >= 0)
             .select("department_id", "bucket", "errs", "total",
                     F.explode(F.sequence(F.lit(0).cast("bigint"), whole_upto.cast("bigint")))
                     .alias("run")))
    cut = (burst_filter(per_bucket.select("department_id", "bucket",
                                          F.col("errs_after").alias("errs"),
                                          F.col("total_after").alias("total")),
                        burst_min_n, burst_rate)
           .where(on_grid & (a_idx >= 0) & (a_idx <= last_run))
           .withColumn("run", a_idx.cast("bigint")))
    burst_rows = burst_findings(whole.unionByName(cut), carry=("run",))

    findings = spike_rows.unionByName(cluster_rows).unionByName(burst_rows)
    return findings.withColumn("as_of", run_time(F.col("run"))).drop("run")

# Reference SQL (DuckDB) stating what the detectors return, over views named
# like the tables; used to test the Spark plans.
_AS_OF = "TIMESTAMPTZ '2026-06-01 00:00:00+00'"

LATENCY_BASELINE_SQL = f"""
SELECT model, avg(latency_ms)::DOUBLE AS mu, stddev_pop(latency_ms)::DOUBLE AS sd
FROM (SELECT DISTINCT id, ts, model, status, latency_ms FROM traces) t
WHERE ts > {_AS_OF} - INTERVAL 7 DAY AND status = 'ok'
GROUP BY model
"""

LATENCY_SPIKES_SQL = f"""
WITH t AS (SELECT DISTINCT id, ts, model, status, latency_ms FROM traces),
s AS (SELECT model, avg(latency_ms) AS mu, stddev_pop(latency_ms) AS sd FROM t
      WHERE ts > {_AS_OF} - INTERVAL 7 DAY AND status = 'ok' GROUP BY model)
SELECT t.id, t.model, t.latency_ms, s.mu::DOUBLE AS mu, s.sd::DOUBLE AS sd,
       ((t.latency_ms - s.mu) / s.sd)::DOUBLE AS z
FROM t JOIN s USING (model)
WHERE t.ts > {_AS_OF} - INTERVAL 1 HOUR AND s.sd > 0 AND (t.latency_ms - s.mu) / s.sd > 3
ORDER BY z DESC, t.id LIMIT 100
"""

HALLUCINATION_CLUSTERS_SQL = f"""
SELECT model, use_case_id, count(*)::BIGINT AS n, avg(hallucination_score)::DOUBLE AS avg_score
FROM (SELECT DISTINCT id, ts, model, use_case_id, hallucination_score FROM traces) t
WHERE ts > {_AS_OF} - INTERVAL 24 HOUR AND hallucination_score IS NOT NULL
GROUP BY model, use_case_id
HAVING count(*) >= 10 AND sum(hallucination_score) > 0.7 * count(*)
ORDER BY avg_score DESC, model, use_case_id
"""

ERROR_BURSTS_SQL = f"""
SELECT department_id,
       (to_timestamp(floor(epoch(ts) / 900) * 900) AT TIME ZONE 'UTC') AS bucket,
       count(*) FILTER (WHERE status IN ('error', 'timeout'))::BIGINT AS errs,
       count(*)::BIGINT AS total
FROM (SELECT DISTINCT id, ts, department_id, status FROM traces) t
WHERE ts > {_AS_OF} - INTERVAL 6 HOUR
GROUP BY 1, 2
HAVING count(*) >= 20 AND count(*) FILTER (WHERE status IN ('error', 'timeout')) > 0.2 * count(*)
ORDER BY bucket DESC, department_id
"""

ANOMALY_KIND_COUNTS_SQL = f"""
WITH spikes AS ({LATENCY_SPIKES_SQL}),
clusters AS ({HALLUCINATION_CLUSTERS_SQL}),
bursts AS ({ERROR_BURSTS_SQL})
SELECT 'latency_spike' AS kind, (SELECT count(*) FROM spikes)::BIGINT AS n
UNION ALL SELECT 'hallucination_cluster', (SELECT count(*) FROM clusters)::BIGINT
UNION ALL SELECT 'error_burst', (SELECT count(*) FROM bursts)::BIGINT
"""

GROUP_OUTLIERS_SQL = f"""
WITH t AS (SELECT DISTINCT id, ts, model, use_case_id, cost_usd, latency_ms FROM traces
           WHERE ts > {_AS_OF} - INTERVAL 7 DAY),
v AS (SELECT id, model, use_case_id, 'cost_usd' AS metric, cost_usd::DOUBLE AS value FROM t
      UNION ALL
      SELECT id, model, use_case_id, 'latency_ms', latency_ms::DOUBLE FROM t),
s AS (SELECT metric, model, use_case_id, avg(value) AS mu, stddev_pop(value) AS sd
      FROM v GROUP BY ALL),
z AS (SELECT v.id, v.metric, v.model, v.use_case_id, v.value, s.mu, s.sd,
             (v.value - s.mu) / s.sd AS z
      FROM v JOIN s ON v.metric = s.metric AND v.model = s.model
                   AND v.use_case_id IS NOT DISTINCT FROM s.use_case_id
      WHERE s.sd > 0)
SELECT id, metric, model, use_case_id, value, mu, sd, z,
       CASE WHEN least(1.0, z / 10) >= 0.8 THEN 'critical'
            WHEN least(1.0, z / 10) >= 0.5 THEN 'warn' ELSE 'info' END AS severity
FROM z WHERE z > 3
"""

HALLUCINATION_FLAGS_SQL = f"""
SELECT DISTINCT id, ts AT TIME ZONE 'UTC' AS ts, department_id, use_case_id, model,
       hallucination_score
FROM traces
WHERE ts > {_AS_OF} - INTERVAL 7 DAY AND hallucination_score > 0.700
"""

RECENT_ANOMALIES_SQL = """
SELECT id, detected_at AT TIME ZONE 'UTC' AS detected_at, trace_id, kind, severity, z_score,
       context
FROM anomalies ORDER BY detected_at DESC, id DESC LIMIT 100
"""

ANOMALY_BACKFILL_SQL = """
WITH t AS (SELECT DISTINCT id, ts, model, status, latency_ms, use_case_id, department_id,
                           hallucination_score FROM traces),
runs AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-05-25 01:00:00+00',
                                       TIMESTAMPTZ '2026-06-01 00:00:00+00',
                                       INTERVAL 1 HOUR)) AS as_of),
base AS (SELECT r.as_of, t.model, avg(t.latency_ms) AS mu, stddev_pop(t.latency_ms) AS sd
         FROM runs r JOIN t ON t.ts > r.as_of - INTERVAL 7 DAY AND t.status = 'ok'
         GROUP BY 1, 2),
sp AS (SELECT r.as_of, t.id, t.model, (t.latency_ms - b.mu) / b.sd AS z,
              row_number() OVER (PARTITION BY r.as_of
                                 ORDER BY (t.latency_ms - b.mu) / b.sd DESC, t.id) AS rk
       FROM runs r JOIN t ON t.ts > r.as_of - INTERVAL 1 HOUR
       JOIN base b ON b.as_of = r.as_of AND b.model = t.model
       WHERE b.sd > 0 AND (t.latency_ms - b.mu) / b.sd > 3),
cl AS (SELECT r.as_of, t.model, t.use_case_id, avg(t.hallucination_score)::DOUBLE AS avg_score
       FROM runs r JOIN t ON t.ts > r.as_of - INTERVAL 24 HOUR
       WHERE t.hallucination_score IS NOT NULL
       GROUP BY 1, 2, 3
       HAVING count(*) >= 10 AND sum(t.hallucination_score) > 0.7 * count(*)),
bu AS (SELECT r.as_of, t.department_id,
              to_timestamp(floor(epoch(t.ts) / 900) * 900) AS bucket,
              count(*) FILTER (WHERE t.status IN ('error', 'timeout')) AS errs, count(*) AS total
       FROM runs r JOIN t ON t.ts > r.as_of - INTERVAL 6 HOUR
       GROUP BY 1, 2, 3
       HAVING count(*) >= 20
          AND count(*) FILTER (WHERE t.status IN ('error', 'timeout')) > 0.2 * count(*)),
f AS (
  SELECT as_of, 'latency_spike' AS kind, id AS trace_id, model, NULL::INT AS use_case_id,
         NULL::INT AS department_id, NULL::TIMESTAMPTZ AS bucket, least(1.0, z / 10) AS score,
         least(round(z, 3), 999.999)::DECIMAL(6,3) AS z_score
  FROM sp WHERE rk <= 100
  UNION ALL
  SELECT as_of, 'hallucination_cluster', NULL, model, use_case_id, NULL, NULL, avg_score, NULL
  FROM cl
  UNION ALL
  SELECT as_of, 'error_burst', NULL, NULL, NULL, department_id, bucket, errs / total, NULL
  FROM bu)
SELECT as_of AT TIME ZONE 'UTC' AS as_of, kind, trace_id, model, use_case_id, department_id,
       bucket AT TIME ZONE 'UTC' AS bucket, score::DOUBLE AS score,
       CASE WHEN score >= 0.8 THEN 'critical' WHEN score >= 0.5 THEN 'warn' ELSE 'info' END
         AS severity,
       z_score
FROM f
"""
