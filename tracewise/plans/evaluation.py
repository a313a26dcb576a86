"""Evaluation jobs: runs, tasks, stored replies, results and leaderboards.

Results are Parquet partitioned by ``run_id``; storing a run replaces its
partition (dynamic partition overwrite), so a rerun never duplicates rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.functions.timewindow import DEFAULT_AS_OF
from tracewise.operators import evaluation as E
from tracewise.operators import inference
from tracewise.operators.rollups import window_calls
from tracewise.session import work_dir
from tracewise.sources.schemas import EVAL_RUNS
from tracewise.sources.tables import read_if_written, read_table, write_parquet

CALLS_PER_WRITE = 10_000


def _call_partitions(spark: SparkSession, partitions: int | None) -> int:
    """How many clients call models at once: the given number, else the default parallelism."""
    return partitions or max(1, spark.sparkContext.defaultParallelism)


def _runs(spark, tables_dir):
    return read_table(spark, tables_dir, "eval_runs")


def _replies(spark, tables_dir):
    return read_table(spark, tables_dir, "model_replies")


def expand_eval_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.expand_eval_tasks(_runs(spark, tables_dir))


def extract_completion_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.extract_completion_usage(_replies(spark, tables_dir))


def score_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.score_verdicts(_replies(spark, tables_dir))


def eval_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.eval_failures(_runs(spark, tables_dir), _replies(spark, tables_dir))


def recent_eval_runs(spark: SparkSession, tables_dir: str, limit: int = 50) -> DataFrame:
    return E.recent_runs(_runs(spark, tables_dir), limit)


def eval_run(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    return E.run_by_id(_runs(spark, tables_dir), run_id)


RESULT_COLUMNS = [*E.TASK_KEY, *E.ANSWER_COLUMNS, *E.VERDICT_COLUMNS]


def store_results(runs: DataFrame, results: DataFrame, failures: DataFrame, out_dir: str) -> None:
    """Write the outcome of every task by run, and the runs, marked done.

    Results and failures share one table, so storing a run again replaces both:
    no task is ever found in both. Read them with :func:`stored_results` and
    :func:`stored_failures`.
    """
    outcomes = results.select(*RESULT_COLUMNS).unionByName(failures, allowMissingColumns=True)
    # Together in one task, the rows of a run make one file, not one for every task.
    write_parquet(outcomes.hint("rebalance", "run_id"), f"{out_dir}/outcomes", partition_by=["run_id"])
    write_parquet(E.run_statuses(runs), f"{out_dir}/runs")


def _outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/outcomes").withColumn("run_id", F.col("run_id").cast("bigint"))


def stored_results(spark: SparkSession, out_dir: str) -> DataFrame:
    return _outcomes(spark, out_dir).where(F.col("reason").isNull()).select(*RESULT_COLUMNS)


def stored_failures(spark: SparkSession, out_dir: str) -> DataFrame:
    return _outcomes(spark, out_dir).where(F.col("reason").isNotNull()).select(
        "run_id", "prompt_idx", "model", "reason")


def persist_eval_results(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                         ) -> DataFrame:
    """Build and store results from the stored replies; returns the stored results."""
    out = out_dir or work_dir(spark, "eval_results")
    runs, replies = _runs(spark, tables_dir), _replies(spark, tables_dir)
    store_results(runs, E.eval_results(runs, replies), E.eval_failures(runs, replies), out)
    return stored_results(spark, out)


def eval_results(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """One run's results, prompt by prompt; the first run with results unless ``run_id`` is given."""
    results = E.eval_results(_runs(spark, tables_dir), _replies(spark, tables_dir))
    if run_id is None:
        run_id = results.agg(F.min("run_id")).first()[0]
    return E.run_results(results, run_id)


def eval_model_comparison(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Models side by side on each prompt of one run, or of all."""
    runs = _runs(spark, tables_dir)
    if run_id is not None:
        runs = runs.where(F.col("id") == run_id)
    return E.compare_models(runs, E.eval_results(runs, _replies(spark, tables_dir)))


def model_routing_savings(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days: float = 7) -> DataFrame:
    """What the window's low-criticality calls would save on cheaper models that judges rate no worse."""
    calls = window_calls(read_table(spark, tables_dir, "traces"), as_of, days,
                         columns=("use_case_id", "model", "cost_usd", "total_tokens"))
    return E.routing_savings(calls, read_table(spark, tables_dir, "use_cases"),
                             E.eval_results(_runs(spark, tables_dir), _replies(spark, tables_dir)))


def eval_run_status(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                    ) -> DataFrame:
    """Mark running runs done and write the runs table; returns id and status."""
    out = out_dir or work_dir(spark, "eval_runs")
    write_parquet(E.run_statuses(_runs(spark, tables_dir)), f"{out}/runs")
    return spark.read.schema(EVAL_RUNS).parquet(f"{out}/runs").select("id", "status")


def eval_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs, replies = _runs(spark, tables_dir), _replies(spark, tables_dir)
    return E.leaderboard(E.eval_results(runs, replies))


def register_eval_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Append evaluation requests to the runs at ``out_dir`` as running runs; rejected ones are written aside.

    Run ids continue above those of the stored runs. A request registered
    before keeps its run.
    """
    out = out_dir or work_dir(spark, "eval_register")
    requests = read_table(spark, tables_dir, "eval_requests")
    ids = _runs(spark, tables_dir).select("id")
    registered = read_if_written(spark, f"{out}/registered")
    if registered is not None:
        requests = requests.join(registered.select("request_id"), "request_id", "left_anti")
        ids = ids.unionByName(registered.select("id"))
    base = ids.agg(F.max("id")).first()[0] or 0
    runs, rejected = E.register_eval_runs(requests, read_table(spark, tables_dir, "use_cases"), base)
    write_parquet(runs, f"{out}/registered", mode="append")
    write_parquet(rejected, f"{out}/rejected")
    return spark.read.parquet(f"{out}/registered")


def generate_completions(spark: SparkSession, tables_dir: str,
                         client_factory: Callable,
                         partitions: int | None = None) -> DataFrame:
    """Call each task's model for every run with clients that ``client_factory`` makes."""
    tasks = E.expand_eval_tasks(_runs(spark, tables_dir))
    return inference.generate_completions(tasks, client_factory,
                                          _call_partitions(spark, partitions))


def judge_completions(spark: SparkSession, tables_dir: str,
                      client_factory: Callable,
                      partitions: int | None = None) -> DataFrame:
    """Judge the stored successful answers of every run."""
    runs, replies = _runs(spark, tables_dir), _replies(spark, tables_dir)
    tasks = E.expand_eval_tasks(runs)
    answers = E.first_answers(replies).withColumn("ok", F.lit(True))
    return inference.judge_completions(tasks, answers, client_factory,
                                       partitions=_call_partitions(spark, partitions))


def _call_missing(todo: DataFrame, path: str, call: Callable[[DataFrame], DataFrame],
                  calls_per_write: int) -> DataFrame:
    """All replies at ``path``, once those of ``todo`` that it lacks are there too.

    Missing calls are made and stored in blocks of about ``calls_per_write``,
    so a job that stops repeats at most one block when it runs again. They are
    listed by block first, so each block reads its own calls only.
    """
    spark = todo.sparkSession
    stored = read_if_written(spark, path)
    if stored is not None:
        todo = todo.join(stored.select(*E.TASK_KEY), E.TASK_KEY, "left_anti")
    missing = todo.count()
    if stored is not None and not missing:
        return stored
    blocks = max(1, -(-missing // calls_per_write))
    listed = f"{work_dir(spark, 'missing_calls')}/calls"
    write_parquet(todo.withColumn("block", F.pmod(F.xxhash64(*E.TASK_KEY), F.lit(blocks))).hint("rebalance", "block"),
                  listed, partition_by=["block"])
    calls = spark.read.schema(f"{todo.schema.toDDL()}, block bigint").parquet(listed)
    for block in range(blocks):
        write_parquet(call(calls.where(F.col("block") == block).drop("block")), path, mode="append")
    return spark.read.parquet(path)


def _judge_missing(answers: DataFrame, path: str, client_factory: Callable, partitions: int,
                   calls_per_write: int) -> DataFrame:
    """Verdicts on ``answers`` (with their ``prompt``), calling the judge for those not at ``path``."""
    return _call_missing(
        answers.where(F.col("ok")).select(*E.TASK_KEY, "prompt", "ok", "response"), path,
        lambda part: inference.judge_completions(part, part.drop("prompt"), client_factory, partitions=partitions),
        calls_per_write)


def _made_calls(spark: SparkSession, replies: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """(answers, verdicts) of tasks called so far, from raw replies and from ``out_dir``.

    An answer has ``ok`` false when every reply failed. A judge reply without an answer counts for nothing.
    """
    roles = replies.groupBy(*E.TASK_KEY).agg(F.bool_or(F.col("role") == "answer").alias("answered"),
                                             F.bool_or(F.col("role") == "judge").alias("judged"))
    answered = roles.where("answered")
    answers = answered.select(*E.TASK_KEY).join(
        E.first_answers(replies).withColumn("found", F.lit(True)), E.TASK_KEY, "left").select(
        *E.TASK_KEY, F.coalesce("found", F.lit(False)).alias("ok"), *E.ANSWER_COLUMNS)
    verdicts = answered.where("judged").select(*E.TASK_KEY).join(
        E.first_verdicts(replies), E.TASK_KEY, "left")
    new_answers = read_if_written(spark, f"{out_dir}/answers")
    if new_answers is not None:
        answers = answers.unionByName(new_answers.select(*answers.columns))
    new_verdicts = read_if_written(spark, f"{out_dir}/verdicts")
    if new_verdicts is not None:
        verdicts = verdicts.unionByName(new_verdicts.select(*verdicts.columns))
    return answers, verdicts


def resume_model_evaluation(spark: SparkSession, tables_dir: str, client_factory: Callable,
                            partitions: int | None = None, out_dir: str | None = None,
                            calls_per_write: int = CALLS_PER_WRITE) -> DataFrame:
    """Finish the runs that are not done: call models only for missing answers and verdicts.

    Stored replies count as made, failed ones too. New ones are kept at
    ``out_dir``, so resuming there again makes no call. Returns one row per
    task that says where its answer and verdict come from: ``stored`` or
    ``new``, or ``none`` for the verdict on a task whose answers all failed.
    """
    out = out_dir or work_dir(spark, "evaluation_resumed")
    partitions = _call_partitions(spark, partitions)
    runs = _runs(spark, tables_dir).where(F.col("status") != "done")
    replies = _replies(spark, tables_dir).join(runs.select(F.col("id").alias("run_id")), "run_id", "left_semi")
    tasks = E.expand_eval_tasks(runs).distinct()
    answers, verdicts = _made_calls(spark, replies, out)
    judge_call = (F.when(F.col("ok").isNull(), "new").when(~F.col("ok"), "none")
                  .when(F.col("judged"), "stored").otherwise("new"))
    listed = f"{work_dir(spark, 'resumed_tasks')}/tasks"
    write_parquet(tasks.join(answers.select(*E.TASK_KEY, "ok", "response"), E.TASK_KEY, "left")
                  .join(verdicts.select(*E.TASK_KEY, F.lit(True).alias("judged")), E.TASK_KEY, "left")
                  .withColumn("answer_call", F.when(F.col("ok").isNull(), "new").otherwise("stored"))
                  .withColumn("judge_call", judge_call), listed)
    calls = spark.read.parquet(listed)  # decided before the first call
    new = calls.where(F.col("answer_call") == "new").select(*E.TASK_KEY, "prompt")
    answered = _call_missing(new, f"{out}/answers", lambda part: inference.generate_completions(
        part, client_factory, partitions), calls_per_write)
    unjudged = calls.where((F.col("answer_call") == "stored") & (F.col("judge_call") == "new")).unionByName(
        new.join(answered, E.TASK_KEY), allowMissingColumns=True)
    _judge_missing(unjudged, f"{out}/verdicts", client_factory, partitions, calls_per_write)
    answers, verdicts = _made_calls(spark, replies, out)
    outcomes = tasks.join(answers, E.TASK_KEY)
    store_results(runs.withColumn("status", F.lit("done")),
                  outcomes.where(F.col("ok")).join(verdicts, E.TASK_KEY, "left"),
                  outcomes.where(~F.col("ok")).select("run_id", "prompt_idx", "model",
                                                      F.lit("bad_reply").alias("reason")), out)
    return (calls.select("run_id", "prompt_idx", "model", "answer_call", "judge_call")
            .join(stored_results(spark, out).select(*E.TASK_KEY, "response"), E.TASK_KEY, "left")
            .select("run_id", "prompt_idx", "model", "answer_call", "judge_call", "response"))


def run_model_evaluation(spark: SparkSession, tables_dir: str,
                         client_factory: Callable,
                         partitions: int | None = None, out_dir: str | None = None,
                         calls_per_write: int = CALLS_PER_WRITE) -> DataFrame:
    """The whole job: register requests, fan out, call, judge, store, mark done.

    Replies are written before judging and read back, so Spark recomputes
    nothing that calls out, and a job started again at the same ``out_dir``
    repeats no stored call. Returns the leaderboard of the new runs.
    """
    out = out_dir or work_dir(spark, "evaluation")
    partitions = _call_partitions(spark, partitions)
    runs = register_eval_runs(spark, tables_dir, out)
    # A request can name a model twice, so calls are numbered by prompt and place in the model list.
    n_models = F.size("models")
    tasks = runs.select(F.col("id").alias("run_id"), "models", F.posexplode("prompt_set").alias("at", "prompt")).select(
        "run_id", "prompt", "at", n_models.alias("n_models"), F.posexplode("models").alias("place", "model")).select(
        "run_id", (F.col("at") * F.col("n_models") + F.col("place")).cast("int").alias("prompt_idx"), "prompt", "model")
    sizes = runs.select(F.col("id").alias("run_id"), n_models.alias("n_models"))

    def by_prompt(df: DataFrame) -> DataFrame:
        return df.join(sizes, "run_id").withColumn(
            "prompt_idx", F.floor(F.col("prompt_idx") / F.col("n_models")).cast("int")).drop("n_models")

    answers = _call_missing(tasks, f"{out}/answers", lambda part: inference.generate_completions(
        part, client_factory, partitions), calls_per_write)
    verdicts = _judge_missing(tasks.join(answers, E.TASK_KEY), f"{out}/verdicts", client_factory, partitions,
                              calls_per_write)
    results = answers.where(F.col("ok")).join(verdicts.drop("judge_ok"), E.TASK_KEY, "left")
    failures = answers.where(~F.col("ok")).select("run_id", "prompt_idx", "model", F.lit("bad_reply").alias("reason"))
    store_results(runs.drop("request_id", "n_prompts"), by_prompt(results), by_prompt(failures), out)
    return E.leaderboard(stored_results(spark, out))
