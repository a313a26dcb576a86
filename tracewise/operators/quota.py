"""Sliding per-address quota for report mail requests.

Rule: a client may have ``limit`` admitted requests within ``window_s``
seconds. At a request at time t, kept times more than ``window_s`` before t
are forgotten; if ``limit`` remain the request is refused with
``retry_after_s = window_s - (t - oldest kept)`` (truncated) and takes no
slot; otherwise it is admitted and its time kept, unless the mail provider
rejected it, which gives the slot back.

Each decision depends on earlier decisions of the same client, so a window
count over the raw log would be wrong. A client idle for more than
``window_s`` starts from an empty state, though, so its requests split into
independent *sessions* at such gaps. Sessions are found from per-(client,
hour) first and last times, a table far smaller than the log; then the log is
partitioned by (client, session), sorted, and scanned in order with a state
of at most ``limit`` times. Memory stays bounded even for a client sending a
third of all requests; only its unbroken sessions are scanned sequentially.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_LIMIT = 3
DEFAULT_WINDOW_S = 3600
DECISION_SCHEMA = "request_id bigint, client_key string, admitted boolean, retry_after_s int"


def client_key() -> Column:
    """The client address: first forwarded-for entry (trimmed), else the peer, else ``unknown``."""
    fwd = F.col("forwarded_for")
    first = F.trim(F.substring_index(fwd, ",", 1))
    return (F.when(fwd.isNotNull() & (fwd != ""), first)
            .when(F.col("peer").isNotNull(), F.col("peer"))
            .otherwise(F.lit("unknown")))


def decide(times_us: list[int], rejected: list[bool], limit: int, window_us: int,
           kept: deque | None = None) -> tuple[list[bool], list[int | None], deque]:
    """Quota decisions for one client's requests in time order.

    ``kept`` is the state carried in (admitted times, oldest first); the
    updated state is returned with the decisions.
    """
    kept = deque() if kept is None else kept
    admitted, retry = [], []
    for t, was_rejected in zip(times_us, rejected):
        while kept and t - kept[0] > window_us:
            kept.popleft()
        if len(kept) >= limit:
            admitted.append(False)
            retry.append(int((window_us - (t - kept[0])) // 1_000_000))
        else:
            admitted.append(True)
            retry.append(None)
            if not was_rejected:
                kept.append(t)
    return admitted, retry, kept


def _scan(limit: int, window_us: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, kept = None, None
        for batch in batches:
            if batch.empty:
                continue
            admitted, retry = [], []
            keys = list(zip(batch["client_key"], batch["session"]))
            times = batch["t_us"].tolist()
            rejected = batch["provider_rejected"].fillna(False).tolist()
            start = 0
            for i in range(len(keys) + 1):
                if i == len(keys) or (i > start and keys[i] != keys[start]):
                    if keys[start] != current:
                        current, kept = keys[start], None
                    a, r, kept = decide(times[start:i], rejected[start:i], limit, window_us,
                                        kept)
                    admitted += a
                    retry += r
                    start = i
            yield pd.DataFrame({
                "request_id": batch["request_id"], "client_key": batch["client_key"],
                "admitted": admitted,
                "retry_after_s": pd.array(retry, dtype="Int32")})
    return run


def sessions(keyed: DataFrame, window_s: int) -> DataFrame:
    """(client_key, hour, session) where a new session starts after an idle gap > ``window_s``.

    Works on per-(client, hour) first and last times; two requests in the
    same hour are never a full window apart when ``window_s`` >= 3600.
    """
    per_hour = keyed.groupBy("client_key", "hour").agg(F.min("t_us").alias("first_us"),
                                                       F.max("t_us").alias("last_us"))
    order = Window.partitionBy("client_key").orderBy("hour")
    gap = F.col("first_us") - F.lag("last_us").over(order)
    brk = F.when(gap > F.lit(window_s * 1_000_000), 1).otherwise(0)
    return (per_hour.withColumn("brk", brk)
            .withColumn("session", F.sum("brk").over(order.rowsBetween(Window.unboundedPreceding,
                                                                      Window.currentRow)))
            .select("client_key", "hour", "session"))


def quota_admission(requests: DataFrame, limit: int = DEFAULT_LIMIT,
                    window_s: int = DEFAULT_WINDOW_S, partitions: int | None = None) -> DataFrame:
    """Admission decision for every request of the log, in (ts, request_id) order per client."""
    if window_s < 3600:
        raise ValueError("sessions are split on clock hours; window_s must be at least 3600")
    keyed = requests.select(
        "request_id", client_key().alias("client_key"), "provider_rejected",
        F.unix_micros("ts").alias("t_us"),
        F.floor(F.unix_micros("ts") / F.lit(3_600_000_000)).alias("hour"))
    with_session = keyed.join(sessions(keyed, window_s), ["client_key", "hour"])
    spread = (with_session.repartition(partitions, "client_key", "session") if partitions
              else with_session.repartition("client_key", "session"))
    ordered = spread.sortWithinPartitions("client_key", "session", "t_us", "request_id")
    return ordered.select("client_key", "session", "t_us", "request_id",
                          "provider_rejected").mapInPandas(
        _scan(limit, window_s * 1_000_000), DECISION_SCHEMA)


# Reference SQL (DuckDB): the quota rule as a recursive walk over each
# client's requests, carrying the kept times; used to test the Spark job.
QUOTA_ADMISSION_SQL = """
WITH RECURSIVE r AS (
  SELECT request_id, provider_rejected, epoch_us(ts) AS t,
         CASE WHEN forwarded_for IS NOT NULL AND forwarded_for <> ''
              THEN trim(split_part(forwarded_for, ',', 1))
              WHEN peer IS NOT NULL THEN peer ELSE 'unknown' END AS client_key
  FROM report_requests),
o AS (SELECT *, row_number() OVER (PARTITION BY client_key ORDER BY t, request_id) AS rn FROM r),
walk AS (
  SELECT client_key, rn, request_id, TRUE AS admitted, NULL::INT AS retry_after_s,
         CASE WHEN provider_rejected THEN []::BIGINT[] ELSE [t] END AS kept
  FROM o WHERE rn = 1
  UNION ALL
  SELECT o.client_key, o.rn, o.request_id,
         len(list_filter(w.kept, lambda e: o.t - e <= 3600000000)) < 3,
         CASE WHEN len(list_filter(w.kept, lambda e: o.t - e <= 3600000000)) >= 3
              THEN ((3600000000 - (o.t - list_filter(w.kept, lambda e: o.t - e <= 3600000000)[1]))
                    // 1000000)::INT END,
         CASE WHEN len(list_filter(w.kept, lambda e: o.t - e <= 3600000000)) >= 3 OR o.provider_rejected
              THEN list_filter(w.kept, lambda e: o.t - e <= 3600000000)
              ELSE list_append(list_filter(w.kept, lambda e: o.t - e <= 3600000000), o.t) END
  FROM walk w JOIN o ON o.client_key = w.client_key AND o.rn = w.rn + 1)
SELECT request_id, client_key, admitted, retry_after_s FROM walk
"""
