"""Quality signals of calls that arrived without them, from the scorer's raw replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewise.functions.json_text import repeats_a_key, with_json_object
from tracewise.operators.rollups import traces_once
from tracewise.sources.tables import one_per_id

SIGNALS = {"hallucination_score": "hallucination", "toxicity_score": "toxicity", "refusal": "refusal"}


def reply_signals(replies: DataFrame) -> DataFrame:
    """The newest usable value of each signal for each call that replies are about.

    A payload must be one JSON object without repeated keys. Scores must be numbers from 0 to
    1, a refusal true or false; other values are passed over, so that an older reply can
    still give that signal. Replies of the same instant count by their id.
    """
    parsed = with_json_object(one_per_id(replies, "reply_id"), "reply", F.col("payload"))
    parsed = parsed.where(F.col("reply").isNotNull() & ~repeats_a_key(F.col("payload"), F.col("reply")))

    def value(member: str) -> Column:
        found = F.variant_get("reply", f"$.{member}", "variant")
        kind = F.schema_of_variant(found)
        if member == "refusal":
            return F.when(kind == "BOOLEAN", F.try_variant_get("reply", "$.refusal", "boolean"))
        number = F.try_variant_get("reply", f"$.{member}", "double")
        return F.when((kind.startswith("DECIMAL") | kind.isin("BIGINT", "DOUBLE")) & number.between(0, 1),
                      number.cast("decimal(4,3)"))

    values = parsed.select("trace_id", F.struct("scored_at", "reply_id").alias("age"),
                           *(value(member).alias(column) for column, member in SIGNALS.items()))
    return values.groupBy("trace_id").agg(
        *(F.max_by(column, F.when(F.col(column).isNotNull(), F.col("age"))).alias(column) for column in SIGNALS))


def scored_calls(traces: DataFrame, replies: DataFrame) -> DataFrame:
    """Every call that lacks a signal, with what the scorer's replies add.

    Signals that a call has are never changed. ``complete`` tells whether all three are there
    now; the others must be sent to the scorer, again or for the first time.
    """
    lacking = traces.where(" OR ".join(f"{column} IS NULL" for column in SIGNALS))
    calls = traces_once(lacking.select("id", *SIGNALS))
    found = reply_signals(replies).select(F.col("trace_id").alias("id"),
                                          *(F.col(column).alias(f"new_{column}") for column in SIGNALS))
    filled = calls.join(found, "id", "left").select(
        "id", *(F.coalesce(column, f"new_{column}").alias(column) for column in SIGNALS))
    complete = F.lit(True)
    for column in SIGNALS:
        complete = complete & F.col(column).isNotNull()
    return filled.withColumn("complete", complete)


SCORED_CALLS_SQL = """
WITH r AS (SELECT DISTINCT reply_id, trace_id, scored_at, payload FROM signal_replies),
o AS (SELECT trace_id, scored_at, reply_id, payload::JSON AS p FROM r
      WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
v AS (
  SELECT trace_id, (scored_at, reply_id) AS age,
         CASE WHEN json_type(p, '$.hallucination') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
               AND (p->>'$.hallucination')::DOUBLE BETWEEN 0 AND 1 THEN (p->>'$.hallucination')::DOUBLE END AS h,
         CASE WHEN json_type(p, '$.toxicity') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
               AND (p->>'$.toxicity')::DOUBLE BETWEEN 0 AND 1 THEN (p->>'$.toxicity')::DOUBLE END AS t,
         CASE WHEN json_type(p, '$.refusal') = 'BOOLEAN' THEN (p->>'$.refusal')::BOOLEAN END AS f
  FROM o),
n AS (SELECT trace_id, arg_max(h, age) FILTER (WHERE h IS NOT NULL) AS h,
             arg_max(t, age) FILTER (WHERE t IS NOT NULL) AS t, arg_max(f, age) FILTER (WHERE f IS NOT NULL) AS f
      FROM v GROUP BY trace_id),
c AS (SELECT DISTINCT id, hallucination_score, toxicity_score, refusal FROM traces
      WHERE hallucination_score IS NULL OR toxicity_score IS NULL OR refusal IS NULL),
j AS (SELECT c.id, coalesce(c.hallucination_score, n.h::DECIMAL(4,3)) AS hallucination_score,
             coalesce(c.toxicity_score, n.t::DECIMAL(4,3)) AS toxicity_score, coalesce(c.refusal, n.f) AS refusal
      FROM c LEFT JOIN n ON n.trace_id = c.id)
SELECT *, hallucination_score IS NOT NULL AND toxicity_score IS NOT NULL AND refusal IS NOT NULL AS complete FROM j
"""
