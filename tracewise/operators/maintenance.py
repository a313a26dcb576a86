"""Table maintenance: constraint audits and retention purges.

Parquet enforces none of the declared rules (not null, closed value sets,
unique keys, references), so the audit counts violations instead. Each table
is scanned once for its not-null and value-set rules with conditional
counts; unique keys need one aggregation per key; references are anti-joins
in which the larger table is only semi-joined against the smaller one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.sources.schemas import (CRITICALITIES, RUN_STATUSES, SEVERITIES, TABLES,
                                       TRACE_STATUSES)

AUDITED_TABLES = ("departments", "use_cases", "traces", "anomalies", "eval_runs")

# Columns allowed to be null; every other audited column is declared NOT NULL.
NULLABLE = {
    "traces": ("error_msg", "hallucination_score", "toxicity_score", "refusal"),
    "anomalies": ("trace_id", "z_score"),
    "eval_runs": ("use_case_id",),
}

# Closed value sets, compared as exact text.
ENUMS = {
    ("traces", "status"): TRACE_STATUSES,
    ("use_cases", "criticality"): CRITICALITIES,
    ("anomalies", "severity"): SEVERITIES,
    ("eval_runs", "status"): RUN_STATUSES,
}

# Unique keys; a composite key is named by its columns joined with commas.
UNIQUE = (("departments", ("id",)), ("departments", ("name",)), ("use_cases", ("id",)),
          ("use_cases", ("department_id", "name")), ("traces", ("id",)),
          ("anomalies", ("id",)), ("eval_runs", ("id",)))

# Referenced tables small enough to check inside the referencing table's own pass.
DIMENSIONS = ("departments", "use_cases")

# References: (table, column) -> (referenced table, its key).
REFERENCES = (("traces", "department_id", "departments", "id"),
              ("traces", "use_case_id", "use_cases", "id"),
              ("use_cases", "department_id", "departments", "id"),
              ("anomalies", "trace_id", "traces", "id"),
              ("eval_runs", "use_case_id", "use_cases", "id"))


def _violation_rows(table: str, counts: dict[tuple[str, str], F.Column], df: DataFrame
                    ) -> DataFrame:
    """One aggregate over ``df`` giving (table_name, rule, column_name, n) rows."""
    row = df.agg(*[c.alias(f"c{i}") for i, c in enumerate(counts.values())])
    parts = ", ".join(f"'{table}', '{rule}', '{col}', c{i}"
                      for i, (rule, col) in enumerate(counts))
    return row.selectExpr(f"stack({len(counts)}, {parts}) AS (table_name, rule, column_name, n)")


def audit_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of the declared rules, one row per (table, rule, column) with n > 0.

    Rows are counted as stored, copies included. ``unique`` counts every row
    whose key occurs more than once; ``reference`` counts non-null values with
    no matching key.
    """
    parts = []
    for table in AUDITED_TABLES:
        df = tables[table]
        counts = {}
        for field in TABLES[table].fields:
            if field.name not in NULLABLE.get(table, ()):
                counts[("not_null", field.name)] = F.count_if(F.col(field.name).isNull())
        for (t, col), allowed in ENUMS.items():
            if t == table:
                counts[("enum", col)] = F.count_if(~F.col(col).isin(*allowed))
        # References into a dimension: join its distinct keys (a broadcast) in
        # the same pass, so the referencing table is read once.
        for t, col, ref_table, ref_key in REFERENCES:
            if t == table and ref_table in DIMENSIONS:
                hit = f"_has_{col}"
                keys = (tables[ref_table].select(F.col(ref_key).alias(f"_key_{col}")).distinct()
                        .withColumn(hit, F.lit(True)))
                df = df.join(keys, df[col] == keys[f"_key_{col}"], "left")
                counts[("reference", col)] = F.count_if(F.col(col).isNotNull()
                                                        & F.col(hit).isNull())
        parts.append(_violation_rows(table, counts, df))
    for table, key in UNIQUE:
        present = F.col(key[0]).isNotNull()
        for k in key[1:]:
            present = present & F.col(k).isNotNull()
        dupes = (tables[table].where(present)
                 .groupBy(*key).agg(F.count(F.lit(1)).alias("c"))
                 .where(F.col("c") > 1)
                 .agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n")))
        parts.append(dupes.select(F.lit(table).alias("table_name"), F.lit("unique").alias("rule"),
                                  F.lit(",".join(key)).alias("column_name"), "n"))
    for table, col, ref_table, ref_key in REFERENCES:
        if ref_table in DIMENSIONS:
            continue
        values = tables[table].select(F.col(col).alias("v")).where(F.col("v").isNotNull())
        keys = tables[ref_table].select(F.col(ref_key).alias("v"))
        # Keys that are referenced at all: the referenced table is only
        # semi-joined against the distinct referencing values.
        matched = keys.join(values.distinct(), "v", "left_semi").distinct()
        missing = values.join(matched, "v", "left_anti").agg(F.count(F.lit(1)).alias("n"))
        parts.append(missing.select(F.lit(table).alias("table_name"),
                                    F.lit("reference").alias("rule"),
                                    F.lit(col).alias("column_name"), "n"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.select("table_name", "rule", "column_name", F.col("n").cast("bigint"))\
        .where(F.col("n") > 0)


def retention_split(traces: DataFrame, anomalies: DataFrame, cutoff
                    ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(kept traces, kept findings, summary) of purging traces older than ``cutoff``.

    A trace is purged when ``ts < cutoff``; a finding goes with it when its
    ``trace_id`` names a purged trace. Findings without a trace id, or naming
    no trace at all, survive. Only the purged ids that findings reference are
    matched against the findings, so the purge never shuffles all old ids.
    The summary has kept and deleted counts: distinct ids for traces, rows for
    findings.
    """
    from tracewise.functions.timewindow import instant_lit

    old = F.col("ts") < instant_lit(cutoff)
    kept_traces = traces.where(~old)
    referenced = anomalies.select(F.col("trace_id").alias("id")).where(F.col("id").isNotNull())
    purged_refs = (traces.where(old).select("id").join(referenced.distinct(), "id", "left_semi")
                   .distinct().withColumnRenamed("id", "trace_id"))
    flagged = anomalies.join(purged_refs.withColumn("purged", F.lit(True)), "trace_id", "left")
    kept_findings = flagged.where(F.col("purged").isNull()).select(*anomalies.columns)
    ids = traces.select("id", old.alias("old")).distinct()
    trace_counts = ids.agg(F.count_if(~F.col("old")).alias("kept"),
                           F.count_if(F.col("old")).alias("deleted"))
    finding_counts = flagged.agg(F.count_if(F.col("purged").isNull()).alias("kept"),
                                 F.count_if(F.col("purged")).alias("deleted"))
    summary = (trace_counts.select(F.lit("traces").alias("table_name"), "kept", "deleted")
               .unionByName(finding_counts.select(F.lit("anomalies").alias("table_name"),
                                                  "kept", "deleted")))
    return kept_traces, kept_findings, summary


def _audit_sql() -> str:
    """Reference SQL (DuckDB) for :func:`audit_constraints`."""
    parts = []
    for table in AUDITED_TABLES:
        for field in TABLES[table].fields:
            if field.name not in NULLABLE.get(table, ()):
                parts.append(f"SELECT '{table}', 'not_null', '{field.name}', "
                             f"count(*) FILTER (WHERE {field.name} IS NULL) FROM {table}")
    for (table, col), allowed in ENUMS.items():
        values = ", ".join(f"'{a}'" for a in allowed)
        parts.append(f"SELECT '{table}', 'enum', '{col}', "
                     f"count(*) FILTER (WHERE {col} NOT IN ({values})) FROM {table}")
    for table, key in UNIQUE:
        cols = ", ".join(key)
        nn = " AND ".join(f"{k} IS NOT NULL" for k in key)
        parts.append(f"SELECT '{table}', 'unique', '{','.join(key)}', coalesce(sum(c), 0) FROM "
                     f"(SELECT count(*) AS c FROM {table} WHERE {nn} GROUP BY {cols} "
                     f"HAVING count(*) > 1)")
    for table, col, ref_table, ref_key in REFERENCES:
        parts.append(f"SELECT '{table}', 'reference', '{col}', count(*) FROM {table} t "
                     f"WHERE {col} IS NOT NULL AND NOT EXISTS "
                     f"(SELECT 1 FROM {ref_table} r WHERE r.{ref_key} = t.{col})")
    body = "\nUNION ALL ".join(parts)
    return (f"SELECT table_name, rule, column_name, n::BIGINT AS n FROM ({body}) "
            f"v(table_name, rule, column_name, n) WHERE n > 0")


AUDIT_CONSTRAINTS_SQL = _audit_sql()

RETENTION_PURGE_SQL = """
WITH c AS (SELECT TIMESTAMPTZ '2026-05-18 00:00:00+00' AS cutoff),
ids AS (SELECT DISTINCT id, ts FROM traces),
purged AS (SELECT id FROM ids, c WHERE ts < c.cutoff)
SELECT 'traces' AS table_name,
       (SELECT count(*) FROM ids, c WHERE ts >= c.cutoff)::BIGINT AS kept,
       (SELECT count(*) FROM purged)::BIGINT AS deleted
UNION ALL
SELECT 'anomalies',
       count(*) FILTER (WHERE trace_id IS NULL OR trace_id NOT IN (SELECT id FROM purged))::BIGINT,
       count(*) FILTER (WHERE trace_id IN (SELECT id FROM purged))::BIGINT
FROM anomalies
"""
