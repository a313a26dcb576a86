"""Detection jobs: run the detectors and keep the findings log.

The findings log is Parquet partitioned by ``detector`` (the job that found
them) and ``detected_at`` (its run). Writing a run overwrites only its own
partition, so rerunning a job at the same ``as_of`` replaces that run's
findings instead of adding them twice, while other runs and jobs append.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracewise.functions.timewindow import DEFAULT_AS_OF, instant_lit, to_instant
from tracewise.operators import anomalies as A
from tracewise.session import work_dir
from tracewise.sources.schemas import ANOMALIES
from tracewise.sources.tables import read_if_written, read_table, write_parquet

NUMBERING_PARTS = 64
FINDING_STORE_COLUMNS = ("id", "detected_at", "trace_id", "kind", "severity", "z_score",
                         "context", "model", "use_case_id", "department_id", "bucket", "score")


def _traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "traces")


def latency_baseline(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                     days: float = 7) -> DataFrame:
    return A.latency_baseline(_traces(spark, tables_dir), as_of, days)


def latency_spikes(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return A.latency_spikes(_traces(spark, tables_dir), as_of)


def hallucination_clusters(spark: SparkSession, tables_dir: str,
                           as_of=DEFAULT_AS_OF) -> DataFrame:
    return A.hallucination_clusters(_traces(spark, tables_dir), as_of)


def error_bursts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return A.error_bursts(_traces(spark, tables_dir), as_of)


def group_outliers(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return A.group_outliers(_traces(spark, tables_dir), as_of)


def hallucination_flags(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return A.hallucination_flags(_traces(spark, tables_dir), as_of)


def refusal_storms(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return A.refusal_storms(_traces(spark, tables_dir), as_of)


def recent_anomalies(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    return A.recent_findings(read_table(spark, tables_dir, "anomalies"), limit)


def anomaly_kind_counts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The per-kind counts a detection run reports, zeros included."""
    return A.kind_counts(A.detect(_traces(spark, tables_dir), as_of))


def number_findings(findings: DataFrame, id_base: int) -> DataFrame:
    """Give findings new ids above ``id_base``.

    Ids follow run order, and are the same whenever the findings are. Each run
    is split into parts by hash, and the parts are counted first: a part's
    offset is a running sum over these counts, so no single task numbers a run.
    """
    identity = ["kind", "trace_id", "model", "use_case_id", "department_id", "bucket"]
    group = ["detected_at", "part"]
    findings = findings.withColumn("part", F.pmod(F.xxhash64(*identity), F.lit(NUMBERING_PARTS)))
    counts = findings.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.select(*group, (F.sum("n").over(Window.orderBy(*group)) - F.col("n")).alias("offset"))
    place = F.row_number().over(Window.partitionBy(*group).orderBy(*[F.col(c).asc_nulls_first() for c in identity]))
    return (findings.join(offsets, group)
            .withColumn("id", F.lit(id_base) + F.col("offset") + place)
            .drop("offset", "part"))


def read_store(spark: SparkSession, store_path: str) -> DataFrame | None:
    """The findings log at ``store_path``, or None when nothing was written yet."""
    stored = read_if_written(spark, store_path, _store_schema())
    return None if stored is None else stored.where("kind IS NOT NULL")


def persist_findings(spark: SparkSession, findings: DataFrame, store_path: str,
                     run_times: list, existing: DataFrame | None = None,
                     detector: str = "windows") -> DataFrame:
    """Write findings (stamped ``detected_at``) into the log, replacing those runs of ``detector``.

    Findings are computed once into a staging table, then numbered above
    every id in ``existing`` and in the other runs of the store (that maximum
    is read before writing, so the write never reads the partitions it
    replaces). ``run_times`` are the ``detected_at`` values of the runs being
    written; they select the runs to replace and to return.
    """
    staging = work_dir(spark, "findings_staging")
    write_parquet(findings, staging)
    staged = spark.read.parquet(staging)
    run_filter = (F.col("detector") == detector) & F.col("detected_at").isin([instant_lit(t) for t in run_times])
    maxima = [spark.range(1).select(F.lit(0).cast("bigint").alias("m"))]
    if existing is not None:
        maxima.append(existing.agg(F.max("id").cast("bigint").alias("m")))
    stored = read_store(spark, store_path)
    if stored is not None:
        maxima.append(stored.where(~run_filter).agg(F.max("id").cast("bigint").alias("m")))
    union = maxima[0]
    for m in maxima[1:]:
        union = union.unionByName(m)
    id_base = union.agg(F.max("m")).first()[0] or 0
    numbered = number_findings(staged, id_base).select(*FINDING_STORE_COLUMNS)
    # One row without a kind marks each run, so that a rerun without findings replaces the old ones.
    marks = spark.range(1).select(F.explode(F.array(*[instant_lit(t) for t in run_times])).alias("detected_at"))
    write_parquet(numbered.unionByName(marks, allowMissingColumns=True).withColumn("detector", F.lit(detector)),
                  store_path, partition_by=["detector", "detected_at"], mode="overwrite")
    return read_store(spark, store_path).where(run_filter)


def _store_schema():
    from pyspark.sql import types as T
    extra = [T.StructField("model", T.StringType()), T.StructField("use_case_id", T.IntegerType()),
             T.StructField("department_id", T.IntegerType()),
             T.StructField("bucket", T.TimestampType()), T.StructField("score", T.DoubleType()),
             T.StructField("detector", T.StringType())]
    return T.StructType(list(ANOMALIES.fields) + extra)


def detect_anomalies(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                     store_path: str | None = None) -> DataFrame:
    """One detection run at ``as_of``, appended to the findings log.

    Findings are stamped ``detected_at = as_of`` and numbered above the ids of
    the stored ``anomalies`` table. Returns this run's findings.
    """
    path = store_path or work_dir(spark, "findings")
    findings = A.detect(_traces(spark, tables_dir), as_of) \
        .withColumn("detected_at", instant_lit(as_of))
    written = persist_findings(spark, findings, path, [as_of],
                               existing=read_table(spark, tables_dir, "anomalies"))
    return written.select(*A.FINDING_COLUMNS)


def cost_outliers_by_use_case(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                              store_path: str | None = None) -> DataFrame:
    """Calls that cost far more than usual for their model and use case, appended to the findings log."""
    path = store_path or work_dir(spark, "findings")
    findings = A.cost_outlier_findings(A.group_outliers(_traces(spark, tables_dir), as_of, metrics=("cost_usd",)))
    written = persist_findings(spark, findings.withColumn("detected_at", instant_lit(as_of)), path, [as_of],
                               existing=read_table(spark, tables_dir, "anomalies"), detector="cost_outliers")
    return written.select("id", "detected_at", "trace_id", "kind", "severity", "z_score", "model", "use_case_id",
                          "context")


def anomalous_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each call that stored findings name, with how often and how badly, and whose call it was."""
    return A.flagged_calls(*(read_table(spark, tables_dir, t)
                             for t in ("anomalies", "traces", "departments", "use_cases")))


def anomaly_backfill(spark: SparkSession, tables_dir: str, first="2026-05-25 01:00:00",
                     last=DEFAULT_AS_OF, store_path: str | None = None) -> DataFrame:
    """Replay hourly detection from ``first`` to ``last`` and log every run.

    Each run sees exactly what a run at its ``as_of`` would see (windows have
    no upper bound). Returns one row per finding with its ``as_of``.
    """
    path = store_path or work_dir(spark, "findings_backfill")
    # Stage the calls once: the detectors read them four times.
    staged_path = work_dir(spark, "backfill_input")
    write_parquet(A.backfill_input(_traces(spark, tables_dir), first), staged_path)
    staged = spark.read.parquet(staged_path)
    findings = A.backfill(staged, first, last, unique_ids=True) \
        .withColumn("detected_at", F.col("as_of")).drop("as_of")
    start, end = to_instant(first), to_instant(last)
    runs = [start + timedelta(hours=h)
            for h in range(int((end - start).total_seconds()) // 3600 + 1)]
    written = persist_findings(spark, findings, path, runs,
                               existing=read_table(spark, tables_dir, "anomalies"))
    return written.select(F.col("detected_at").alias("as_of"), "kind", "trace_id", "model",
                          "use_case_id", "department_id", "bucket", "score", "severity",
                          "z_score")
