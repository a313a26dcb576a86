"""Administrative jobs on the stored tables: merges, deletes, audits, purges.

Jobs that change a table write a new snapshot under an output folder and
return what they report; they never overwrite the tables they read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.functions.timewindow import instant_lit, to_instant
from tracewise.operators import dimensions, maintenance
from tracewise.plans.ingestion import LOADED_SCHEMA
from tracewise.session import work_dir
from tracewise.sources import versions
from tracewise.sources.schemas import DEPARTMENTS, USE_CASES
from tracewise.sources.tables import read_table, with_ts_date, write_by_day, write_parquet

RETENTION_CUTOFF = "2026-05-18 00:00:00"


def upsert_departments(spark: SparkSession, tables_dir: str, out_path: str | None = None
                       ) -> DataFrame:
    """Merge ``department_updates`` into ``departments``; returns the new snapshot."""
    path = out_path or work_dir(spark, "departments")
    merged = dimensions.upsert_departments(read_table(spark, tables_dir, "departments"),
                                           read_table(spark, tables_dir, "department_updates"))
    write_parquet(merged.coalesce(1), path)
    return spark.read.schema(DEPARTMENTS).parquet(path)


def upsert_use_cases(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                     ) -> DataFrame:
    """Merge ``use_case_updates`` into ``use_cases``; rejected updates are written aside."""
    out = out_dir or work_dir(spark, "use_cases")
    departments = read_table(spark, tables_dir, "departments")
    updates = read_table(spark, tables_dir, "use_case_updates")
    merged = dimensions.upsert_use_cases(read_table(spark, tables_dir, "use_cases"),
                                         departments, updates)
    write_parquet(merged.coalesce(1), f"{out}/use_cases")
    write_parquet(dimensions.rejected_use_case_updates(updates, departments).coalesce(1),
                  f"{out}/rejected_updates")
    return spark.read.schema(USE_CASES).parquet(f"{out}/use_cases")


def delete_departments_cascade(spark: SparkSession, tables_dir: str, ids: list[int] | None = None,
                               out_dir: str | None = None) -> DataFrame:
    """Delete departments (default: those with head count 0) unless still referenced."""
    out = out_dir or work_dir(spark, "department_delete")
    departments = read_table(spark, tables_dir, "departments")
    use_cases = read_table(spark, tables_dir, "use_cases")
    requested = None
    if ids is not None:
        requested = spark.createDataFrame([(int(i),) for i in ids], "id int")
    outcomes = dimensions.department_deletions(
        departments, use_cases, read_table(spark, tables_dir, "traces"),
        read_table(spark, tables_dir, "eval_runs"), requested)
    write_parquet(outcomes.coalesce(1), f"{out}/outcomes")
    outcomes = spark.read.parquet(f"{out}/outcomes")
    kept_depts, kept_ucs = dimensions.apply_deletions(departments, use_cases, outcomes)
    write_parquet(kept_depts.coalesce(1), f"{out}/departments")
    write_parquet(kept_ucs.coalesce(1), f"{out}/use_cases")
    return outcomes


def audit_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the declared rules in the stored tables."""
    tables = {t: read_table(spark, tables_dir, t) for t in maintenance.AUDITED_TABLES}
    return maintenance.audit_constraints(tables)


def retention_purge(spark: SparkSession, tables_dir: str, cutoff=RETENTION_CUTOFF,
                    out_dir: str | None = None) -> DataFrame:
    """Rewrite traces and findings without what the cutoff purges; returns the counts."""
    out = out_dir or work_dir(spark, "retention")
    traces = read_table(spark, tables_dir, "traces")
    anomalies = read_table(spark, tables_dir, "anomalies")
    kept_traces, kept_findings, summary = maintenance.retention_split(traces, anomalies, cutoff)
    write_parquet(summary.coalesce(1), f"{out}/summary")
    write_by_day(with_ts_date(kept_traces), f"{out}/traces", whole_table=True)
    write_parquet(kept_findings, f"{out}/anomalies")
    return spark.read.parquet(f"{out}/summary").select(
        "table_name", F.col("kept").cast("bigint"), F.col("deleted").cast("bigint"))


def purge_loaded_traces(spark: SparkSession, traces_path: str, anomalies: DataFrame, cutoff=RETENTION_CUTOFF,
                        out_dir: str | None = None) -> DataFrame:
    """Purge the table that the bulk load fills, by day; returns counts as :func:`retention_purge` does.

    Days before the cutoff leave the table's listing, and only the day of the cutoff is written
    again, unless the cutoff is its midnight. Of purged calls only ids and times are read. The
    remaining findings are written first, to ``out_dir``, so that a job that fails can run again.
    """
    out = out_dir or work_dir(spark, "purge")
    day = to_instant(cutoff).date()
    midnight = to_instant(day) == to_instant(cutoff)
    version, folders = versions.day_folders(spark, traces_path)
    old = [f for f in folders if f.day and f.day < day]
    cut = [f for f in folders if f.day == day and not midnight]
    later = [f for f in folders if f not in old and f not in cut]
    touched = versions.read_folders(spark, traces_path, old + cut, LOADED_SCHEMA)
    _, kept_findings, summary = maintenance.retention_split(touched, anomalies, cutoff)
    write_parquet(kept_findings, f"{out}/anomalies")
    untouched = versions.read_folders(spark, traces_path, later, LOADED_SCHEMA).count()
    kept = F.col("kept") + F.when(F.col("table_name") == "traces", untouched).otherwise(0)
    write_parquet(summary.withColumn("kept", kept).coalesce(1), f"{out}/summary")
    if old or cut:
        rest = versions.read_folders(spark, traces_path, cut, LOADED_SCHEMA).where(F.col("ts") >= instant_lit(cutoff))
        versions.publish(spark, traces_path, version, later + (versions.add_files(rest, traces_path) if cut else []))
    return spark.read.parquet(f"{out}/summary").select(
        "table_name", F.col("kept").cast("bigint"), F.col("deleted").cast("bigint"))
