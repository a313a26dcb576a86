"""Ingest jobs: the raw trace feed and exported trace history into the traces table.

Stored traces are Parquet partitioned by ``ts_date`` (UTC day of ``ts``), so
windowed reports prune whole days. Feed ingest appends; a delivery already
present (by ``seq``) is never added again, which makes reruns and restarts
safe. Rejected deliveries go to a quarantine table with their reason.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracewise.operators import ingest
from tracewise.session import work_dir
from tracewise.sources import versions
from tracewise.sources.schemas import TRACES
from tracewise.sources.tables import one_per_id, read_if_written, read_table, with_ts_date, write_by_day

INGESTED_SCHEMA = T.StructType([T.StructField("seq", T.LongType())] + list(TRACES.fields)
                               + [T.StructField("ts_date", T.DateType())])
LOADED_SCHEMA = T.StructType(list(TRACES.fields) + [T.StructField("ts_date", T.DateType())])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("received_date", T.DateType())])


def max_trace_id(frames: list[DataFrame | None]) -> int:
    """The largest trace id across ``frames`` (0 when all are empty)."""
    best = 0
    for df in frames:
        if df is not None:
            m = df.agg(F.max("id")).first()[0]
            best = max(best, m or 0)
    return best


def ingest_id_base(spark: SparkSession, traces_path: str,
                   base_traces: DataFrame | None = None) -> int:
    """The fixed id base of feed ingest into ``traces_path``.

    Taken once, as the largest id in ``base_traces`` and the stored table,
    when ingest first writes to ``traces_path``, and kept in a small folder
    next to it (``<traces_path>.id_base``). Every later batch reuses it, so
    no batch scans the whole id column, and ``base + seq`` stays unique
    across runs.
    """
    side = f"{traces_path.rstrip('/')}.id_base"
    kept = read_if_written(spark, side, T.StructType([T.StructField("base", T.LongType())]))
    if kept is not None:
        row = kept.first()
        if row is not None:
            return int(row["base"])
    base = max_trace_id([base_traces, read_if_written(spark, traces_path, INGESTED_SCHEMA)])
    spark.createDataFrame([(base,)], "base bigint").coalesce(1).write.mode("overwrite") \
        .parquet(side)
    return base


def ingest_batch(spark: SparkSession, feed: DataFrame, departments: DataFrame,
                 use_cases: DataFrame, traces_path: str, quarantine_path: str,
                 base_traces: DataFrame | None = None, id_base: int | None = None) -> None:
    """Validate, resolve and store one batch of feed rows.

    Deliveries whose ``seq`` is already stored (accepted or quarantined) are
    skipped. A repeated delivery is an identical row, so it lands on the same
    UTC day: only the stored days the batch touches are checked, by partition.
    New trace ids are ``id_base + seq`` (default: :func:`ingest_id_base`).
    """
    days = [r[0] for r in feed.select(F.to_date("received_at").alias("d")).distinct().collect()]
    if not days:
        return
    stored = read_if_written(spark, traces_path, INGESTED_SCHEMA)
    held = read_if_written(spark, quarantine_path, QUARANTINE_SCHEMA)
    if id_base is None:
        id_base = ingest_id_base(spark, traces_path, base_traces)
    records = ingest.feed_records(feed, departments, use_cases)
    if stored is not None:
        seen = stored.where(F.col("ts_date").isin(days)).select("seq")
        records = records.join(seen, "seq", "left_anti")
    if held is not None:
        seen = held.where(F.col("received_date").isin(days)).select("seq")
        records = records.join(seen, "seq", "left_anti")
    records = records.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = with_ts_date(ingest.accepted_traces(records, id_base))
        write_by_day(accepted, traces_path, mode="append")
        rejected = ingest.quarantined(records).withColumn("received_date",
                                                          F.to_date("received_at"))
        write_by_day(rejected, quarantine_path, mode="append", day_col="received_date")
    finally:
        records.unpersist()


def run_feed_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                    ) -> tuple[str, str]:
    """Ingest the ``trace_feed`` table under ``tables_dir``; returns (traces, quarantine) paths."""
    out = out_dir or work_dir(spark, "feed_ingest")
    traces_path, quarantine_path = f"{out}/traces", f"{out}/quarantine"
    ingest_batch(spark, read_table(spark, tables_dir, "trace_feed"),
                 read_table(spark, tables_dir, "departments"),
                 read_table(spark, tables_dir, "use_cases"),
                 traces_path, quarantine_path,
                 base_traces=read_table(spark, tables_dir, "traces"))
    return traces_path, quarantine_path


def ingest_trace_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted feed deliveries as stored trace rows (with their ``seq``)."""
    traces_path, _ = run_feed_ingest(spark, tables_dir)
    return spark.read.schema(INGESTED_SCHEMA).parquet(traces_path) \
        .select(*ingest.INGESTED_COLUMNS)


def quarantine_trace_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected feed deliveries with the first reason that applies."""
    _, quarantine_path = run_feed_ingest(spark, tables_dir)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path) \
        .select("seq", "received_at", "body", "reason")


def load_traces(traces: DataFrame, path: str, rows_per_file: int = 200_000) -> None:
    """Add exported trace history to a day-partitioned traces table.

    One row per id (repeated rows are identical copies), so jobs reading the
    loaded table can set ``spark.tracewise.traces.uniqueIds=true`` and skip
    their de-duplication shuffle. Rows breaking a declared rule are kept as
    they are. Calls that the table holds already are not added again, so
    exports may overlap, and loading one twice changes nothing. All calls appear
    at once, as a new version of the table (see :mod:`tracewise.sources.versions`,
    which also reads it); a job that fails at any point leaves the table as it was.

    Calls are dealt out by day, then id, in shares of about ``rows_per_file``, where copies
    meet. A task holds one share in memory, however many calls there are and however they
    spread over the days.
    """
    calls = with_ts_date(traces)
    shares = max(1, -(-calls.count() // rows_per_file))
    new = one_per_id(calls.repartitionByRange(shares, "ts_date", "id"))
    spark = traces.sparkSession
    version, folders = versions.day_folders(spark, path)
    if folders:
        stored = versions.read_folders(spark, path, folders, LOADED_SCHEMA)
        days = calls.select(F.col("ts_date").alias("day")).distinct()
        held = stored.join(days, stored["ts_date"].eqNullSafe(days["day"]), "left_semi").select("id")
        new = new.join(held, "id", "left_anti").select(*calls.columns)
    added = versions.add_files(new, path)
    if added or not version:
        versions.publish(spark, path, version, folders + added)


def bulk_load_traces(spark: SparkSession, tables_dir: str, out_path: str | None = None
                     ) -> DataFrame:
    """Bulk-load the ``traces`` table under ``tables_dir``; returns the loaded table."""
    path = out_path or work_dir(spark, "traces_load")
    load_traces(read_table(spark, tables_dir, "traces"), path)
    return versions.read_version(spark, path, LOADED_SCHEMA)
