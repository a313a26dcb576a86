"""Merges into and deletes from the department and use-case dimensions.

Parquet has no MERGE, so a merge computes the next snapshot of a dimension:
the current rows full-outer-joined with the incoming rows folded per key
(``max_by``/``min_by`` over ``seq`` pick the last and first update). Both
sides are dimension-sized. New ids continue above the current maximum in the
order keys first appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracewise.sources.schemas import CRITICALITIES


def _new_ids(rows: DataFrame, order_col: str) -> DataFrame:
    """Give rows lacking an id the next ids above the largest one, in ``order_col`` order.

    Both windows run over the merged dimension, a few thousand rows at most.
    """
    top = F.coalesce(F.max("id").over(Window.partitionBy()), F.lit(0))
    is_new = F.when(F.col("id").isNull(), 1).otherwise(0)
    upto = Window.orderBy(F.col(order_col).asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("id", F.coalesce(F.col("id"),
                                            (top + F.sum(is_new).over(upto)).cast("int")))


def upsert_departments(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge department updates by exact name, applied in ``seq`` order.

    A known name keeps id, name and head count and takes the cost centre of its
    last update. A new name becomes one department with a new id, the head
    count of its first update and the cost centre of its last.
    """
    folded = updates.groupBy("name").agg(
        F.max_by("cost_center", "seq").alias("new_cost_center"),
        F.min_by("head_count", "seq").alias("new_head_count"),
        F.min("seq").alias("first_seq"))
    merged = current.join(folded, "name", "full").select(
        "id", "name",
        F.coalesce("new_cost_center", "cost_center").alias("cost_center"),
        F.coalesce("head_count", "new_head_count").alias("head_count"),
        "first_seq")
    return _new_ids(merged, "first_seq").select("id", "name", "cost_center",
                                                           "head_count")


def resolve_use_case_updates(updates: DataFrame, departments: DataFrame) -> DataFrame:
    """Use-case updates with their department id and a rejection reason (or null)."""
    depts = departments.select(F.col("name").alias("department"),
                               F.col("id").alias("department_id"))
    resolved = updates.join(depts, "department", "left")
    reason = (F.when(F.col("department_id").isNull(), F.lit("unknown_department"))
              .when(~F.col("criticality").isin(*CRITICALITIES) | F.col("criticality").isNull(),
                    F.lit("invalid_criticality")))
    return resolved.withColumn("reason", reason)


def upsert_use_cases(current: DataFrame, departments: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge use-case updates by (department id, exact name), in ``seq`` order.

    Updates naming an unknown department or an unknown criticality change
    nothing. A known pair keeps its id and takes the criticality of its last
    accepted update; a new pair becomes one use case with a new id.
    """
    accepted = resolve_use_case_updates(updates, departments).where(F.col("reason").isNull())
    folded = accepted.groupBy("department_id", F.col("use_case").alias("name")).agg(
        F.max_by("criticality", "seq").alias("new_criticality"),
        F.min("seq").alias("first_seq"))
    merged = current.join(folded, ["department_id", "name"], "full").select(
        "id", "department_id", "name",
        F.coalesce("new_criticality", "criticality").alias("criticality"), "first_seq")
    return _new_ids(merged, "first_seq").select("id", "department_id", "name",
                                                           "criticality")


def rejected_use_case_updates(updates: DataFrame, departments: DataFrame) -> DataFrame:
    """Updates the use-case merge ignores, with the reason."""
    return (resolve_use_case_updates(updates, departments)
            .where(F.col("reason").isNotNull())
            .select("seq", "department", "use_case", "criticality", "reason"))


def department_deletions(departments: DataFrame, use_cases: DataFrame, traces: DataFrame,
                         eval_runs: DataFrame, requested: DataFrame | None = None) -> DataFrame:
    """Outcome of deleting the requested departments with their use cases.

    ``requested`` has one column ``id``; by default every department with head
    count 0. A department is ``blocked`` while a trace names it, or a trace or
    evaluation run names one of its use cases; otherwise it is ``deleted``.
    The large tables are only semi-joined against the few requested ids, so
    each is scanned once without shuffling its rows.
    """
    if requested is None:
        requested = departments.where(F.col("head_count") == 0).select("id")
    asked = requested.select("id").distinct().join(departments.select("id"), "id", "left_semi")
    asked_ucs = use_cases.select(F.col("id").alias("use_case_id"),
                                 F.col("department_id").alias("id")).join(asked, "id", "left_semi")
    by_dept = (traces.select(F.col("department_id").alias("id"))
               .join(asked, "id", "left_semi").distinct())
    uc_refs = (traces.select("use_case_id").unionByName(eval_runs.select("use_case_id"))
               .join(asked_ucs.select("use_case_id"), "use_case_id", "left_semi").distinct())
    by_uc = uc_refs.join(asked_ucs, "use_case_id").select("id").distinct()
    blocked = by_dept.unionByName(by_uc).distinct().withColumn("blocked", F.lit(True))
    n_ucs = asked_ucs.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    return (asked.join(blocked, "id", "left").join(n_ucs, "id", "left")
            .select(F.col("id").cast("int").alias("department_id"),
                    F.when(F.col("blocked"), F.lit("blocked")).otherwise(F.lit("deleted"))
                    .alias("outcome"),
                    F.when(F.col("blocked"), F.lit(0))
                    .otherwise(F.coalesce("n", F.lit(0))).cast("bigint")
                    .alias("use_cases_deleted")))


def apply_deletions(departments: DataFrame, use_cases: DataFrame, outcomes: DataFrame
                    ) -> tuple[DataFrame, DataFrame]:
    """Departments and use cases without the deleted departments and their use cases."""
    gone = outcomes.where(F.col("outcome") == "deleted").select(F.col("department_id"))
    kept_depts = departments.join(gone.withColumnRenamed("department_id", "id"), "id",
                                  "left_anti")
    kept_ucs = use_cases.join(gone, "department_id", "left_anti")
    return kept_depts, kept_ucs


# Reference SQL (DuckDB) for the merges and the cascade delete, over views
# named like the tables; used to test the Spark plans.
UPSERT_DEPARTMENTS_SQL = """
WITH f AS (SELECT name, arg_max(cost_center, seq) AS cc, arg_min(head_count, seq) AS hc,
                  min(seq) AS first_seq
           FROM department_updates GROUP BY name),
m AS (SELECT d.id, coalesce(d.name, f.name) AS name, coalesce(f.cc, d.cost_center) AS cost_center,
             coalesce(d.head_count, f.hc) AS head_count, f.first_seq
      FROM departments d FULL JOIN f ON d.name = f.name)
SELECT coalesce(id, (SELECT max(id) FROM departments)
                    + row_number() OVER (PARTITION BY id IS NULL ORDER BY first_seq))::INT AS id,
       name, cost_center, head_count
FROM m
"""

UPSERT_USE_CASES_SQL = """
WITH a AS (SELECT u.seq, d.id AS department_id, u.use_case AS name, u.criticality
           FROM use_case_updates u JOIN departments d ON d.name = u.department
           WHERE u.criticality IN ('low', 'medium', 'high', 'critical')),
f AS (SELECT department_id, name, arg_max(criticality, seq) AS crit, min(seq) AS first_seq
      FROM a GROUP BY department_id, name),
m AS (SELECT c.id, coalesce(c.department_id, f.department_id) AS department_id,
             coalesce(c.name, f.name) AS name, coalesce(f.crit, c.criticality) AS criticality,
             f.first_seq
      FROM use_cases c FULL JOIN f ON c.department_id = f.department_id AND c.name = f.name)
SELECT coalesce(id, (SELECT max(id) FROM use_cases)
                    + row_number() OVER (PARTITION BY id IS NULL ORDER BY first_seq))::INT AS id,
       department_id, name, criticality
FROM m
"""

DELETE_DEPARTMENTS_CASCADE_SQL = """
WITH asked AS (SELECT id FROM departments WHERE head_count = 0),
uc AS (SELECT id AS use_case_id, department_id AS id FROM use_cases
       WHERE department_id IN (SELECT id FROM asked)),
refs AS (SELECT use_case_id FROM traces UNION SELECT use_case_id FROM eval_runs),
blocked AS (SELECT id FROM asked WHERE id IN (SELECT department_id FROM traces)
            UNION SELECT id FROM uc WHERE use_case_id IN (SELECT use_case_id FROM refs))
SELECT a.id::INT AS department_id,
       CASE WHEN b.id IS NOT NULL THEN 'blocked' ELSE 'deleted' END AS outcome,
       CASE WHEN b.id IS NOT NULL THEN 0
            ELSE (SELECT count(*) FROM uc WHERE uc.id = a.id) END::BIGINT AS use_cases_deleted
FROM asked a LEFT JOIN blocked b ON a.id = b.id
"""
