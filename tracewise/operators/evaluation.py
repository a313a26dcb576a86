"""Model evaluation: run shared prompts on several models and rank them.

An evaluation run holds a prompt set and a list of models. Every prompt is
sent to every model (a *task*); a judge model scores each answer from 0 to 10
for correctness, helpfulness and clarity; results are ranked per run.

Raw replies arrive as chat-completion JSON text. They are parsed once into a
VARIANT and read through typed paths, so payload handling stays in Spark's
generated code; only the model calls themselves run in Python, batched per
partition through ``mapInPandas``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewise.functions.json_text import repeats_a_key, with_json_object
from tracewise.operators.ingest import COST_LIMIT, NUMBER_TEXT
from tracewise.sources.tables import one_per_id

RATIONALE_MAX = 500
QUALITY_LIMIT = Decimal("10")


# ---------------------------------------------------------------------------
# Runs and tasks
# ---------------------------------------------------------------------------

def resolve_use_case_by_name(requests: DataFrame, use_cases: DataFrame) -> DataFrame:
    """Add ``use_case_id``: the smallest id among use cases with exactly that name.

    Null, empty and unknown names give null; names shared by several
    departments pick the smallest id.
    """
    by_name = use_cases.groupBy(F.col("name").alias("use_case")).agg(
        F.min("id").alias("use_case_id"))
    return requests.join(by_name, "use_case", "left")


def register_eval_runs(requests: DataFrame, use_cases: DataFrame, id_base: int = 0
                       ) -> tuple[DataFrame, DataFrame]:
    """(accepted runs, rejected requests) from evaluation requests.

    A request without prompts (null or empty) or without models is rejected.
    Accepted requests become ``running`` runs with ``id = id_base +
    request_id``, so registering the same request again yields the same run.
    """
    no_prompts = F.col("prompts").isNull() | (F.size("prompts") == 0)
    no_models = F.col("models").isNull() | (F.size("models") == 0)
    reason = F.when(no_prompts, F.lit("no_prompts")).when(no_models, F.lit("no_models"))
    marked = requests.withColumn("reason", reason)
    rejected = marked.where(F.col("reason").isNotNull()).select("request_id", "name", "reason")
    accepted = resolve_use_case_by_name(marked.where(F.col("reason").isNull()), use_cases)
    runs = accepted.select(
        "request_id", (F.lit(id_base) + F.col("request_id")).cast("bigint").alias("id"),
        F.col("received_at").alias("created_at"), "name", "use_case_id",
        F.col("prompts").alias("prompt_set"), "models",
        F.size("prompts").cast("int").alias("n_prompts"), F.lit("running").alias("status"))
    return runs, rejected


def expand_eval_tasks(runs: DataFrame) -> DataFrame:
    """One task per (run, prompt position, model): the run's own arrays are exploded.

    ``prompt_idx`` counts from 0; repeated prompts stay separate tasks.
    """
    return (runs.select(F.col("id").alias("run_id"), F.posexplode("prompt_set")
                        .alias("prompt_idx", "prompt"), "models")
            .select("run_id", F.col("prompt_idx").cast("int"), "prompt",
                    F.explode("models").alias("model")))


def run_statuses(runs: DataFrame) -> DataFrame:
    """Statuses after results are stored: ``running`` becomes ``done``, others stay."""
    return runs.withColumn("status", F.when(F.col("status") == "running", F.lit("done"))
                           .otherwise(F.col("status")))


def recent_runs(runs: DataFrame, limit: int = 50) -> DataFrame:
    """The newest runs, latest ``created_at`` first, ties by larger id."""
    return (runs.select("id", "created_at", "name", "use_case_id", "models", "status")
            .orderBy(F.desc("created_at"), F.desc("id")).limit(limit))


def run_by_id(runs: DataFrame, run_id: int | None = None) -> DataFrame:
    """One run with all its columns; the smallest id when ``run_id`` is None."""
    if run_id is None:
        return runs.join(runs.agg(F.min("id").alias("id")), "id", "left_semi")
    return runs.where(F.col("id") == F.lit(run_id))


# ---------------------------------------------------------------------------
# Payloads and verdicts
# ---------------------------------------------------------------------------

def with_reply(replies: DataFrame) -> DataFrame:
    """Add ``reply``, the JSON object in ``payload``, and ``text``, its ``choices[0].message.content``.

    ``text`` is null when that is not a string: for payloads that are not
    JSON, are cut off, are an error object, or have no or empty ``choices``.
    """
    content = F.variant_get("reply", "$.choices[0].message.content", "variant")
    return (with_json_object(replies, "reply", F.col("payload")).withColumn("content", content)
            .withColumn("text", F.when(F.schema_of_variant("content") == "STRING",
                                       F.try_variant_get("content", "$", "string"))).drop("content"))


def _int_at(v: Column, path: str) -> Column:
    return F.coalesce(F.try_variant_get(v, path, "int"), F.lit(0))


def _asked_answers(replies: DataFrame) -> DataFrame:
    """:func:`extract_completion_usage` with the time of each request."""
    answers = with_reply(one_per_id(replies.where(F.col("role") == "answer"), "reply_id"))
    ok, v = F.col("text").isNotNull(), F.col("reply")
    cost = F.round(F.coalesce(F.try_variant_get(v, "$.usage.cost", "decimal(38,12)"), F.lit(0)), 6)
    cost = F.when(F.abs(cost) < F.lit(COST_LIMIT), cost.cast("decimal(10,6)"))
    return answers.select(
        "requested_at", "reply_id", "run_id", "model", "prompt_idx", "latency_ms", ok.alias("ok"),
        F.col("text").alias("response"),
        F.when(ok, _int_at(v, "$.usage.prompt_tokens")).alias("prompt_tokens"),
        F.when(ok, _int_at(v, "$.usage.completion_tokens")).alias("completion_tokens"),
        F.when(ok, cost).alias("cost_usd"))


def extract_completion_usage(replies: DataFrame) -> DataFrame:
    """Answer payloads as response text, token counts, cost and an ``ok`` flag.

    Missing usage fields count as 0; cost is rounded half up to 6 places, and
    null when it reaches 10000, which its column cannot hold.
    Failed payloads keep ``ok`` false and null fields.
    """
    return _asked_answers(replies).drop("requested_at")


def with_scores(df: DataFrame, text: str) -> DataFrame:
    """Add ``quality_score`` and ``judge_rationale``, read from a judge's reply in column ``text``.

    The text from its first ``{`` to its last ``}`` must be exactly one JSON
    object that names no member twice. ``score`` defaults to 0 and must be a number or numeric
    text; the quality is score / 10 rounded half up to 3 places, unclamped,
    and below 10. The rationale is ``reason`` (text as is, other values as
    JSON, absent or null as empty), cut to 500 characters. Anything else
    leaves both null.
    """
    body, obj = F.col("verdict_text"), F.col("verdict")
    read = with_json_object(df.withColumn("verdict_text", F.regexp_extract(text, r"(?s)\{.*\}", 0)), "verdict", body)
    one_object = obj.isNotNull() & ~F.coalesce(repeats_a_key(body, obj), F.lit(False))
    score = F.variant_get(obj, "$.score", "variant")
    kind = F.schema_of_variant(score)
    numeric = kind.startswith("DECIMAL") | kind.isin("BIGINT", "DOUBLE")
    score_text_value = F.try_variant_get(score, "$", "string")
    value = (F.when(kind.isNull(), F.lit(0).cast("decimal(38,12)"))
             .when(numeric, F.try_variant_get(score, "$", "decimal(38,12)"))
             .when((kind == "STRING") & score_text_value.rlike(NUMBER_TEXT),
                   F.trim(score_text_value).try_cast("decimal(38,12)")))
    quality = F.round(value / F.lit(10), 3)
    scored = one_object & quality.isNotNull() \
        & (F.abs(quality) < F.lit(QUALITY_LIMIT))
    reason = F.variant_get(obj, "$.reason", "variant")
    reason_kind = F.schema_of_variant(reason)
    rationale = (F.when(reason_kind.isNull() | (reason_kind == "VOID"), F.lit(""))
                 .when(reason_kind == "STRING", F.try_variant_get(reason, "$", "string"))
                 .otherwise(F.to_json(reason)))
    scored = F.coalesce(scored, F.lit(False))
    return (read.withColumn("quality_score", F.when(scored, quality.cast("decimal(4,3)")))
            .withColumn("judge_rationale", F.when(F.col("quality_score").isNotNull(),
                                                  F.substring(rationale, 1, RATIONALE_MAX)))
            .drop("verdict_text", "verdict"))


def _asked_verdicts(replies: DataFrame) -> DataFrame:
    """:func:`score_verdicts` with the time of each request."""
    judged = with_reply(one_per_id(replies.where(F.col("role") == "judge"), "reply_id"))
    return with_scores(judged, "text").select("requested_at", "reply_id", "run_id", "model", "prompt_idx",
                                              *VERDICT_COLUMNS)


def score_verdicts(replies: DataFrame) -> DataFrame:
    """Judge payloads as a quality score in 0..1 and a short rationale."""
    return _asked_verdicts(replies).drop("requested_at")


TASK_KEY = ["run_id", "model", "prompt_idx"]
ANSWER_COLUMNS = ["response", "latency_ms", "cost_usd", "prompt_tokens", "completion_tokens"]
VERDICT_COLUMNS = ["quality_score", "judge_rationale"]


def _first_per_task(df: DataFrame, value_cols: list[str], usable: Column | None = None) -> DataFrame:
    """The row with the earliest ``requested_at`` (then smallest ``reply_id``) per task.

    Only ``usable`` rows count. They are told apart while grouping: as a filter,
    the condition would move below the parsing and parse every payload again.
    """
    order = F.struct("requested_at", "reply_id")
    pick = F.min_by(F.struct(*value_cols), order if usable is None else F.when(usable, order))
    return (df.groupBy(*TASK_KEY).agg(pick.alias("first")).where(F.col("first").isNotNull())
            .select(*TASK_KEY, "first.*"))


def first_answers(replies: DataFrame) -> DataFrame:
    """The first successful answer of each task."""
    return _first_per_task(_asked_answers(replies), ANSWER_COLUMNS, F.col("ok"))


def first_verdicts(replies: DataFrame) -> DataFrame:
    """The first judge reply for each task."""
    return _first_per_task(_asked_verdicts(replies), VERDICT_COLUMNS)


def eval_results(runs: DataFrame, replies: DataFrame) -> DataFrame:
    """Stored results: one row per task with a successful answer, with its verdict.

    The first successful answer of a task is kept, and the first judge reply
    for the same task supplies the verdict (null when absent or unscored).
    """
    known = replies.join(runs.select(F.col("id").alias("run_id")), "run_id", "left_semi")
    return (first_answers(known).join(first_verdicts(known), TASK_KEY, "left")
            .select(*TASK_KEY, *ANSWER_COLUMNS, *VERDICT_COLUMNS))


def compare_models(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Every model's judged quality on each prompt of a run, side by side, with the best model named.

    One row per position in a run's prompt set. Each model of the run has an
    entry, in order of its name, null when it has no scored result; equal
    qualities go to the smaller name. Results for models or positions that
    the run does not list are ignored.
    """
    cells = (runs.select(F.col("id").alias("run_id"), F.array_distinct("models").alias("models"),
                         F.posexplode("prompt_set").alias("prompt_idx", "prompt"))
             .select("run_id", "prompt_idx", "prompt", F.explode_outer("models").alias("model"))
             .join(results.select(*TASK_KEY, F.col("quality_score").alias("quality")), TASK_KEY, "left"))
    entry = F.struct("model", "quality")
    best = F.min_by(entry, F.when(F.col("quality").isNotNull(), F.struct(-F.col("quality"), "model")))
    return (cells.groupBy("run_id", "prompt_idx", "prompt")
            .agg(F.sort_array(F.collect_list(F.when(F.col("model").isNotNull(), entry))).alias("qualities"),
                 best.alias("best"))
            .select("run_id", "prompt_idx", "prompt", "qualities", F.col("best.model").alias("best_model"),
                    F.col("best.quality").alias("best_quality")))


def routing_savings(calls: DataFrame, use_cases: DataFrame, results: DataFrame) -> DataFrame:
    """What low-criticality calls would save on the cheapest model judged at least as good as theirs.

    ``calls`` has ``use_case_id``, ``model``, ``cost_usd`` and ``total_tokens``. A model's rate is its
    cost per token over all of them, its quality the mean of its scored results. Both are quotients
    of whole numbers, so equal ones compare as equal. Models are compared in a table with one row each.
    """
    micros = (F.col("cost") * 1_000_000).cast("double")
    spent = calls.groupBy("use_case_id", "model").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("cost_usd").alias("cost"), F.sum("total_tokens").alias("tokens"))
    rates = (spent.groupBy("model").agg(F.sum("cost").alias("cost"), F.sum("tokens").alias("tokens"))
             .where((F.col("tokens") > 0) & (F.col("cost") >= 0))
             .select("model", (micros / F.col("tokens")).alias("rate")))
    quality = results.where(F.col("quality_score").isNotNull()).groupBy("model").agg(
        ((F.sum("quality_score") * 1000).cast("double") / F.count(F.lit(1))).alias("quality"))
    models = rates.join(quality, "model")
    other = models.select(*[F.col(c).alias(f"other_{c}") for c in models.columns])
    best = (models.join(other, (F.col("other_rate") < F.col("rate")) & (F.col("other_quality") >= F.col("quality")))
            .groupBy("model", "rate").agg(F.min(F.struct("other_rate", "other_model")).alias("best"))
            .select("model", F.col("best.other_model").alias("best_model"),
                    (1 - F.col("best.other_rate") / F.col("rate")).alias("share")))
    low = use_cases.where(F.col("criticality") == "low").select(F.col("id").alias("use_case_id"))
    cost = F.col("cost").cast("double")
    return (spent.join(low, "use_case_id", "left_semi").join(best, "model", "left")
            .select("use_case_id", "model", "calls", cost.alias("cost"), "best_model",
                    (cost * F.coalesce("share", F.lit(0.0))).alias("saving")))


def eval_failures(runs: DataFrame, replies: DataFrame) -> DataFrame:
    """Tasks of started runs that left no usable answer, with the reason.

    ``no_reply``: no answer row at all; ``bad_reply``: every answer failed.
    """
    tasks = expand_eval_tasks(runs.where(F.col("status") != "pending"))
    outcome = (extract_completion_usage(replies).groupBy(*TASK_KEY)
               .agg(F.max(F.col("ok").cast("int")).alias("any_ok")))
    joined = tasks.join(outcome, TASK_KEY, "left")
    return (joined.where(F.coalesce(F.col("any_ok"), F.lit(0)) == 0)
            .select("run_id", "prompt_idx", "model",
                    F.when(F.col("any_ok").isNull(), F.lit("no_reply"))
                    .otherwise(F.lit("bad_reply")).alias("reason")))


def run_results(results: DataFrame, run_id: int) -> DataFrame:
    """One run's stored results, by prompt position then model."""
    return (results.where(F.col("run_id") == F.lit(run_id))
            .select("model", "prompt_idx", "response", "latency_ms", "cost_usd",
                    "quality_score", "judge_rationale")
            .orderBy("prompt_idx", "model"))


def delete_runs(runs: DataFrame, results: DataFrame, run_ids: DataFrame
                ) -> tuple[DataFrame, DataFrame]:
    """Runs and results without the runs in ``run_ids`` (column ``id``) and their results."""
    gone = run_ids.select("id").distinct()
    return (runs.join(gone, "id", "left_anti"),
            results.join(gone.withColumnRenamed("id", "run_id"), "run_id", "left_anti"))


def leaderboard(results: DataFrame) -> DataFrame:
    """Models of each run ranked by mean judged quality (unscored rows count in ``n``)."""
    return (results.groupBy("run_id", "model")
            .agg(F.count(F.lit(1)).alias("n"),
                 (F.sum("quality_score").cast("double") / F.count("quality_score"))
                 .alias("avg_quality"),
                 F.avg("latency_ms").alias("avg_latency"),
                 F.sum("cost_usd").cast("double").alias("total_cost"))
            .withColumn("avg_cost", F.col("total_cost") / F.col("n"))
            .orderBy("run_id", F.desc_nulls_last("avg_quality"), "model"))


# Reference SQL (DuckDB) for the run-level queries, over views named like the
# tables; used to test the Spark plans.
EXPAND_EVAL_TASKS_SQL = """
SELECT id AS run_id, (i - 1)::INT AS prompt_idx, prompt_set[i] AS prompt, m AS model
FROM (SELECT id, prompt_set, models, unnest(range(1, len(prompt_set) + 1)) AS i FROM eval_runs)
     r, unnest(r.models) AS u(m)
"""

EVAL_RUN_SQL = """
SELECT id, created_at AT TIME ZONE 'UTC' AS created_at, name, use_case_id, prompt_set, models,
       status
FROM eval_runs WHERE id = (SELECT min(id) FROM eval_runs)
"""

RECENT_EVAL_RUNS_SQL = """
SELECT id, created_at AT TIME ZONE 'UTC' AS created_at, name, use_case_id, models, status
FROM eval_runs ORDER BY created_at DESC, id DESC LIMIT 50
"""

EVAL_RUN_STATUS_SQL = """
SELECT id, CASE WHEN status = 'running' THEN 'done' ELSE status END AS status FROM eval_runs
"""

REGISTER_EVAL_RUNS_SQL = """
SELECT q.request_id, ((SELECT max(id) FROM eval_runs) + q.request_id)::BIGINT AS id,
       q.received_at AT TIME ZONE 'UTC' AS created_at, q.name,
       (SELECT min(u.id) FROM use_cases u WHERE u.name = q.use_case) AS use_case_id,
       q.prompts AS prompt_set, q.models, len(q.prompts)::INT AS n_prompts,
       'running' AS status
FROM eval_requests q
WHERE q.prompts IS NOT NULL AND len(q.prompts) > 0 AND q.models IS NOT NULL AND len(q.models) > 0
"""
