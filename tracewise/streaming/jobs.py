"""Continuous versions of ingest, rollups and detection.

Event time is ``ts``. Jobs without windows (the rollup, latency spikes, feed
ingest) keep no watermark: each micro-batch checks its ids against those
recorded for the days it touches, so no row is ever dropped for lateness and
copies count once. Windowed detectors must decide when a window is final:
rows arrive up to 30 hours late, so they use a 31-hour watermark, and
``dropDuplicates(["id", "ts"])`` counts each call once with state bounded by
that watermark.

A bounded replay ends with an *end-of-input marker*: one row with a null id
and a far-future ``ts`` (see :func:`write_end_marker`). It only advances the
watermark, which closes every open window; operators drop it before
counting.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tracewise.functions.formatting import grade_severity
from tracewise.operators import anomalies as A
from tracewise.operators import quota as Q
from tracewise.operators import rollups
from tracewise.session import ensure_sql_rules
from tracewise.sources.tables import with_ts_date
from tracewise.sources.schemas import TRACES
from tracewise.streaming.seen import record_seen, seen_before

LATENESS = "31 hours"
END_OF_INPUT = datetime(2200, 1, 1, tzinfo=timezone.utc)  # pandas, which some operators use, ends in 2262
END_US = int(END_OF_INPUT.timestamp()) * 1_000_000
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = 1) -> DataFrame:
    """Parquet files landing in ``path``, oldest first, with a declared schema."""
    ensure_sql_rules(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


@contextmanager
def partition_per_core(spark: SparkSession) -> Iterator[None]:
    """Streams that start inside use no more partitions than there are cores, for shuffles and for state.

    In every micro-batch each partition writes files, even without rows: one or more for each
    stateful step, and one of output. The hundreds of partitions that suit a whole table would
    cost more than the work itself. The number is ``spark.default.parallelism``, by default that
    of the cores. The checkpoint keeps it, so a restarted stream goes on with its first one.
    """
    key = "spark.sql.shuffle.partitions"
    given = spark.conf.get(key)
    spark.conf.set(key, min(int(given), spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, given)


def write_end_marker(spark: SparkSession, path: str, schema: T.StructType = TRACES,
                     time_col: str = "ts") -> None:
    """Land the end-of-input marker for a bounded replay into ``path``."""
    row = {f.name: None for f in schema.fields}
    row[time_col] = END_OF_INPUT
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(path)


def _calls(stream: DataFrame, *columns: str, lateness: str = LATENESS) -> DataFrame:
    """Calls of a trace stream, each id once, rows up to ``lateness`` late kept (marker dropped)."""
    return (stream.withWatermark("ts", lateness)
            .dropDuplicates(["id", "ts"])
            .where(F.col("id").isNotNull())
            .select("id", "ts", *columns))


# ---------------------------------------------------------------------------
# Rollup
# ---------------------------------------------------------------------------

ROLLUP_INPUT = ("id", "ts", "department_id", "model", "total_tokens", "cost_usd", "latency_ms",
                "hallucination_score")


def first_sightings(batch: DataFrame, batch_id: int, seen_path: str,
                    columns: tuple[str, ...]) -> DataFrame:
    """Rows of a micro-batch whose id no earlier micro-batch has recorded.

    Copies are exact, so ``distinct`` removes repeats within the batch. Ids
    recorded earlier are read from ``seen_path`` only for the UTC days the
    batch touches (a copy lands on the same day as its original), and only
    from earlier batches, so a replayed batch sees the same input again
    (see :mod:`tracewise.streaming.seen`). Nothing is dropped for lateness.
    """
    rows = with_ts_date(batch.where(F.col("id").isNotNull()).select(*columns).distinct())
    days = [r[0] for r in rows.select("ts_date").distinct().collect()]
    if days:
        earlier = seen_before(batch.sparkSession, seen_path, batch_id).where(F.col("ts_date").isin(days))
        rows = rows.join(earlier.select("id"), "id", "left_anti")
    return rows


def start_daily_rollup(stream: DataFrame, deltas_path: str, checkpoint: str,
                       trigger: dict | None = None, seen_path: str | None = None
                       ) -> StreamingQuery:
    """Keep the daily rollup current from a trace stream.

    Each micro-batch sums its first sightings (see :func:`first_sightings`)
    into additive per-(day, department, model) deltas under its own batch
    folder, then records their ids. A replayed batch rewrites both, so every
    call counts exactly once, late rows in their own day.
    :func:`read_daily_rollup` folds the deltas into the published rollup.
    """
    seen = seen_path or f"{deltas_path.rstrip('/')}.seen"

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = first_sightings(batch, batch_id, seen, ROLLUP_INPUT) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        try:
            partials = rollups.rollup_partials(fresh).withColumn("batch_id", F.lit(batch_id))
            (partials.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(deltas_path))
            record_seen(fresh, seen, batch_id)
        finally:
            fresh.unpersist()

    with partition_per_core(stream.sparkSession):
        return (stream.writeStream.foreachBatch(write)
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start())


def read_daily_rollup(spark: SparkSession, deltas_path: str) -> DataFrame:
    """The rollup as of the last finished micro-batch: all deltas summed per key."""
    deltas = spark.read.parquet(deltas_path)
    summed = (deltas.groupBy("day", "department_id", "model")
              .agg(F.sum("calls").cast("bigint").alias("calls"),
                   F.sum("tokens").cast("bigint").alias("tokens"),
                   F.sum("cost").cast("decimal(20,6)").alias("cost"),
                   F.sum("latency_sum").cast("bigint").alias("latency_sum"),
                   F.sum("hallucination_sum").alias("hallucination_sum"),
                   F.sum("hallucination_n").cast("bigint").alias("hallucination_n")))
    return rollups.finish_rollup(summed)


# ---------------------------------------------------------------------------
# Detectors
# ---------------------------------------------------------------------------

def stream_error_bursts(stream: DataFrame, bucket: str = "15 minutes", min_n: int = 20,
                        rate: float = 0.2, lateness: str = LATENESS) -> DataFrame:
    """Department quarter-hours with a failure rate above ``rate``, each emitted once when final.

    A window is final once the newest event time seen is ``lateness`` past
    its end. For a bounded replay in unknown order, a lateness longer than
    the replayed history keeps every window open until the end-of-input
    marker, so each is emitted once with all its rows.
    """
    counts = (_calls(stream, "department_id", "status", lateness=lateness)
              .groupBy("department_id", F.window("ts", bucket).alias("w"))
              .agg(F.count_if(F.col("status").isin(*A.FAILED_STATUSES)).alias("errs"),
                   F.count(F.lit(1)).alias("total")))
    return A.burst_filter(counts.select("department_id", F.col("w.start").alias("bucket"),
                                        "errs", "total"), min_n, rate)


def stream_hallucination_clusters(stream: DataFrame, length: str = "24 hours",
                                  slide: str = "1 hour", min_n: int = 10,
                                  threshold: float = 0.7, lateness: str = LATENESS) -> DataFrame:
    """(window, model, use case) with at least ``min_n`` scored calls averaging above ``threshold``.

    Calls are first summed by ``slide``, of which ``length`` is a multiple, then these sums by
    window: the overlapping windows hold copies of sums, not of calls.
    Windows become final as in :func:`stream_error_bursts`.
    """
    sums = (_calls(stream, "model", "use_case_id", "hallucination_score", lateness=lateness)
            .where(F.col("hallucination_score").isNotNull())
            .groupBy(F.window("ts", slide).alias("pane"), "model", "use_case_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("hallucination_score").alias("score_sum"))
            .groupBy(F.window(F.window_time("pane"), length, slide).alias("w"), "model", "use_case_id")
            .agg(F.sum("n").alias("n"), F.sum("score_sum").alias("score_sum")))
    return A.cluster_filter(
        sums.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "model", "use_case_id", "n", "score_sum"), min_n, threshold)


SPIKE_COLUMNS = ("id", "ts", "model", "latency_ms", "mu", "sd", "z")


def spikes_of(rows: DataFrame, baseline: DataFrame, z: float = 3) -> DataFrame:
    """Calls more than ``z`` deviations above a fixed baseline (see ``anomalies.latency_moments``)."""
    fixed = baseline.where(F.col("sd") > 0)
    return (rows.join(fixed, "model")
            .withColumn("z", (F.col("latency_ms") - F.col("mu")) / F.col("sd"))
            .where(A.exceeds(F.col("latency_ms"), z)))


def start_latency_spikes(stream: DataFrame, baseline: DataFrame, out_path: str,
                         checkpoint: str, z: float = 3, trigger: dict | None = None
                         ) -> StreamingQuery:
    """Score every arriving call against a fixed baseline; append each spike once.

    Calls already scored by an earlier micro-batch (a copy arriving later)
    are skipped, whatever their lateness.
    """
    seen = f"{out_path.rstrip('/')}.seen"

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = first_sightings(batch, batch_id, seen, ("id", "ts", "model", "latency_ms")) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        try:
            (spikes_of(fresh, baseline, z).select(*SPIKE_COLUMNS)
             .withColumn("batch_id", F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(out_path))
            record_seen(fresh, seen, batch_id)
        finally:
            fresh.unpersist()

    with partition_per_core(stream.sparkSession):
        return (stream.writeStream.foreachBatch(write)
                .option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start())


STREAM_FINDING_COLUMNS = ("kind", "trace_id", "model", "use_case_id", "department_id",
                          "window_start", "score", "severity", "z_score")


def spike_stream_findings(spikes: DataFrame) -> DataFrame:
    graded = A.spike_findings(spikes)
    return graded.select("kind", "trace_id", "model", "use_case_id", "department_id",
                         F.lit(None).cast("timestamp").alias("window_start"), "score",
                         "severity", "z_score")


def cluster_stream_findings(clusters: DataFrame) -> DataFrame:
    return clusters.select(
        F.lit("hallucination_cluster").alias("kind"), F.lit(None).cast("bigint").alias("trace_id"),
        "model", "use_case_id", F.lit(None).cast("int").alias("department_id"), "window_start",
        F.col("avg_score").alias("score"), grade_severity("avg_score").alias("severity"),
        F.lit(None).cast("decimal(6,3)").alias("z_score"))


def burst_stream_findings(bursts: DataFrame) -> DataFrame:
    rate = F.col("errs") / F.col("total")
    return bursts.select(
        F.lit("error_burst").alias("kind"), F.lit(None).cast("bigint").alias("trace_id"),
        F.lit(None).cast("string").alias("model"), F.lit(None).cast("int").alias("use_case_id"),
        "department_id", F.col("bucket").alias("window_start"), rate.alias("score"),
        grade_severity(rate).alias("severity"), F.lit(None).cast("decimal(6,3)").alias("z_score"))


def finding_id():
    """A stable id for a streamed finding, from what identifies it.

    Each finding is emitted once, and a replayed micro-batch recomputes the
    same id, so rewriting a batch never creates a second id.
    """
    key = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit(""))
                             for c in ("kind", "trace_id", "model", "use_case_id",
                                       "department_id", "window_start")])
    return F.abs(F.xxhash64(key))


def append_to_findings(findings_path: str, detected_at=None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer appending findings with ids and ``detected_at``.

    Each micro-batch writes its own folder (rewritten on replay), so restarts
    never duplicate findings.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn("id", finding_id()).withColumn(
            "detected_at", F.current_timestamp() if detected_at is None else F.lit(detected_at))
        (stamped.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(findings_path))
    return write


def start_to_folder(df: DataFrame, path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Append a stream's rows to Parquet under ``path`` (exactly once via the checkpoint)."""
    with partition_per_core(df.sparkSession):
        return (df.writeStream.format("parquet").option("path", path)
                .option("checkpointLocation", checkpoint).outputMode("append")
                .trigger(**(trigger or {"availableNow": True})).start())


def start_detection(stream_factory: Callable[[], DataFrame], baseline: DataFrame,
                    findings_path: str, checkpoint_dir: str,
                    trigger: dict | None = None, lateness: str = LATENESS
                    ) -> list[StreamingQuery]:
    """Run the three streaming detectors, appending graded findings as they fire.

    Each detector is its own query with its own checkpoint; all append to the
    same findings folder. Spikes need no window, so that leg scores first
    sightings per micro-batch and drops nothing for lateness; the windowed
    legs emit a window once the watermark passes it.
    """
    queries = []
    spikes_out = f"{findings_path}/detector=spikes"
    append_spikes = append_to_findings(spikes_out)
    seen = f"{findings_path.rstrip('/')}.seen"

    def spikes(batch: DataFrame, batch_id: int) -> None:
        fresh = first_sightings(batch, batch_id, seen, ("id", "ts", "model", "latency_ms")) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        try:
            append_spikes(spike_stream_findings(spikes_of(fresh, baseline)), batch_id)
            record_seen(fresh, seen, batch_id)
        finally:
            fresh.unpersist()

    calls = stream_factory()
    with partition_per_core(calls.sparkSession):
        queries.append(calls.writeStream.foreachBatch(spikes)
                       .option("checkpointLocation", f"{checkpoint_dir}/spikes")
                       .trigger(**(trigger or {"availableNow": True})).start())
    plans = {
        "clusters": cluster_stream_findings(
            stream_hallucination_clusters(stream_factory(), lateness=lateness)),
        "bursts": burst_stream_findings(stream_error_bursts(stream_factory(), lateness=lateness)),
    }
    for name, plan in plans.items():
        with partition_per_core(plan.sparkSession):
            queries.append(plan.writeStream
                           .foreachBatch(append_to_findings(f"{findings_path}/detector={name}"))
                           .option("checkpointLocation", f"{checkpoint_dir}/{name}")
                           .outputMode("append")
                           .trigger(**(trigger or {"availableNow": True})).start())
    return queries


def read_findings(spark: SparkSession, findings_path: str) -> DataFrame:
    """All findings the streaming detectors have appended so far."""
    return spark.read.parquet(findings_path).select("id", "detected_at",
                                                    *STREAM_FINDING_COLUMNS)


# ---------------------------------------------------------------------------
# Feed ingest
# ---------------------------------------------------------------------------

def start_feed_ingest(spark: SparkSession, feed_stream: DataFrame,
                      dimensions: Callable[[], tuple[DataFrame, DataFrame]],
                      traces_path: str, quarantine_path: str,
                      checkpoint: str, base_traces: DataFrame | None = None,
                      trigger: dict | None = None) -> StreamingQuery:
    """Validate, resolve and store each micro-batch of the raw feed.

    A delivery already stored (by ``seq``) is skipped, within and across
    micro-batches and restarts. ``dimensions`` reads (departments, use cases)
    and is called for every micro-batch, so that calls of a department added
    while the stream runs are accepted. Trace ids are the target's fixed id base
    (:func:`tracewise.plans.ingestion.ingest_id_base`) plus ``seq``.
    """
    from tracewise.plans.ingestion import ingest_batch, ingest_id_base

    base = ingest_id_base(spark, traces_path, base_traces)

    def write(batch: DataFrame, batch_id: int) -> None:
        dims = dimensions()
        ingest_batch(spark, batch, *dims, traces_path, quarantine_path, id_base=base)

    return (feed_stream.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


# ---------------------------------------------------------------------------
# Quota
# ---------------------------------------------------------------------------

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class QuotaKeeper(StatefulProcessor):
    """Decides the requests of one client once no earlier one can still arrive.

    Requests wait, outside of any order, until the watermark has passed them. Those it
    has passed are decided in order of time, then id. Between decisions only the times of
    at most ``limit`` admitted requests are kept, and nothing of clients idle for a window.
    """

    def __init__(self, limit: int, window_s: int) -> None:
        self.limit, self.window_us = limit, window_s * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", "t_us bigint, request_id bigint, rejected boolean")
        self.kept = handle.getValueState("kept", "times array<bigint>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        arrived = [row for batch in rows for row in zip(
            batch["t_us"].tolist(), batch["request_id"].tolist(), batch["provider_rejected"].tolist())]
        arrived = [row for row in arrived if row[0] < END_US]
        if arrived:
            self.waiting.appendList(arrived)
            self._wake_after(min(arrived)[0])
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        settled_us = timerValues.getCurrentWatermarkInMs() * 1000
        rows = sorted(self.waiting.get()) if self.waiting.exists() else []
        ready = [row for row in rows if row[0] < settled_us]
        later = rows[len(ready):]
        kept = deque(self.kept.get()[0]) if self.kept.exists() else deque()
        if ready:
            times, ids, rejected = zip(*ready)
            admitted, retry, kept = Q.decide(times, rejected, self.limit, self.window_us, kept)
            yield pd.DataFrame({"request_id": ids, "client_key": key[0], "admitted": admitted,
                                "retry_after_s": pd.array(retry, dtype="Int32")})
        if later:
            self.waiting.put(later)
            self._wake_after(later[0][0])
        else:
            self.waiting.clear()
        if kept and kept[-1] + self.window_us >= settled_us:
            self.kept.update((list(kept),))
            self._wake_after(kept[-1] + self.window_us)
        else:
            self.kept.clear()

    def _wake_after(self, t_us: int) -> None:
        self.handle.registerTimer(t_us // 1000 + 1)

    def close(self) -> None:
        pass


def stream_quota_admission(requests: DataFrame, limit: int = Q.DEFAULT_LIMIT,
                           window_s: int = Q.DEFAULT_WINDOW_S, lateness: str = "1 hour") -> DataFrame:
    """Quota decisions on a request stream, the same as those of the batch job on the whole log.

    Requests may arrive in any order, up to ``lateness`` behind the newest one; each is
    decided when the newest is that far ahead. A bounded replay in unknown order takes a
    lateness longer than its history. The end-of-input marker settles what still waits.
    """
    spark = requests.sparkSession
    if spark.conf.get(STATE_STORE_CONF) != ROCKSDB:  # timers need this store
        spark.conf.set(STATE_STORE_CONF, ROCKSDB)
    keyed = (requests.withWatermark("ts", lateness)
             .select("request_id", Q.client_key().alias("client_key"),
                     F.coalesce("provider_rejected", F.lit(False)).alias("provider_rejected"), "ts",
                     F.unix_micros("ts").alias("t_us")))
    return keyed.groupBy("client_key").transformWithStateInPandas(
        QuotaKeeper(limit, window_s), Q.DECISION_SCHEMA, "Append", "EventTime")
