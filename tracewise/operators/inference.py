"""Batch model calls for evaluation runs.

Calls run in Python on the executors through ``mapInPandas``: each partition
builds one client from a picklable factory and sends its tasks in order, so
concurrency is bounded by the number of partitions. A failed call yields a
row with ``ok`` false (its error kept) instead of vanishing. Spark may repeat
a task after an executor loss, so the evaluation job stores replies before
anything reads them.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.operators.evaluation import with_scores


class ModelClient(Protocol):
    """Anything that can complete a prompt with a named model."""

    def complete(self, model: str, prompt: str, system: str | None = None) -> dict:
        """Return ``response``, ``prompt_tokens``, ``completion_tokens``, ``cost_usd``
        and optionally ``latency_ms``; raise on failure."""


COMPLETION_SCHEMA = ("run_id bigint, prompt_idx int, model string, ok boolean, "
                     "response string, prompt_tokens int, completion_tokens int, "
                     "cost_usd decimal(10,6), latency_ms int, error string")

# What the judge model is told; its reply is read as JSON with these two members.
JUDGE_SYSTEM = """You get a JSON object with a question and somebody's reply to it. Is the reply correct, does it help, is it clear?
Weigh all three into one mark between 0 (useless) and 10 (perfect).
Output nothing but JSON with two members: "score", the mark, and "reason", a sentence that explains it."""


def _call_rows(client_factory: Callable[[], ModelClient], system: str | None,
               model_col: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from decimal import Decimal

        client = client_factory()
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                started = time.perf_counter()
                try:
                    reply = client.complete(getattr(row, model_col), row.prompt, system=system)
                    latency = reply.get("latency_ms")
                    if latency is None:
                        latency = int((time.perf_counter() - started) * 1000)
                    out.append((row.run_id, row.prompt_idx, row.model, True,
                                str(reply["response"]), int(reply.get("prompt_tokens", 0)),
                                int(reply.get("completion_tokens", 0)),
                                Decimal(str(reply.get("cost_usd", 0))).quantize(Decimal("0.000001")),
                                int(latency), None))
                except Exception as exc:  # the call failed: keep the task with its error
                    out.append((row.run_id, row.prompt_idx, row.model, False, None, None, None,
                                None, None, f"{type(exc).__name__}: {exc}"[:500]))
            yield pd.DataFrame(out, columns=["run_id", "prompt_idx", "model", "ok", "response",
                                             "prompt_tokens", "completion_tokens", "cost_usd",
                                             "latency_ms", "error"])
    return run


def generate_completions(tasks: DataFrame, client_factory: Callable[[], ModelClient],
                         partitions: int | None = None) -> DataFrame:
    """Send every task's prompt to its model; one row per task with the outcome.

    ``partitions`` bounds how many clients call the provider at once; tasks
    are spread by a hash of their key.
    """
    spread = tasks.repartition(partitions, "run_id", "prompt_idx", "model") if partitions \
        else tasks
    return spread.select("run_id", "prompt_idx", "model", "prompt").mapInPandas(
        _call_rows(client_factory, None, "model"), COMPLETION_SCHEMA)


def judge_completions(tasks: DataFrame, completions: DataFrame,
                      client_factory: Callable[[], ModelClient],
                      judge_model: str = "judge", partitions: int | None = None
                      ) -> DataFrame:
    """Score every successful answer with a judge model.

    The judge sees the prompt and the answer; its reply is parsed like stored
    judge payloads. A failed judge call keeps the answer unscored.
    """
    answered = (completions.where(F.col("ok"))
                .join(tasks.select("run_id", "prompt_idx", "model", "prompt"),
                      ["run_id", "prompt_idx", "model"])
                .select("run_id", "prompt_idx", "model",
                        F.lit(judge_model).alias("judge_model"),
                        F.to_json(F.struct(F.col("prompt").alias("question"), F.col("response").alias("reply")))
                        .alias("prompt")))
    if partitions:
        answered = answered.repartition(partitions, "run_id", "prompt_idx", "model")
    verdicts = answered.mapInPandas(_call_rows(client_factory, JUDGE_SYSTEM, "judge_model"),
                                    COMPLETION_SCHEMA)
    return with_scores(verdicts, "response").select("run_id", "prompt_idx", "model", "quality_score",
                                                    "judge_rationale", F.col("ok").alias("judge_ok"))
