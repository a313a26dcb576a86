"""Spend and usage jobs over the stored trace table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.functions.timewindow import DEFAULT_AS_OF
from tracewise.operators import daysums, rollups
from tracewise.session import work_dir
from tracewise.sources.tables import read_table, write_by_day


def store_day_sums(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Store the sums of every day, from which the windowed spend jobs answer when given their path."""
    path = out_path or work_dir(spark, "day_sums")
    sums = daysums.day_sums(read_table(spark, tables_dir, "traces"))
    write_by_day(sums.withColumn("ts_date", F.to_date("day")), path)
    return spark.read.parquet(path).select(*daysums.KEYS, *daysums.SUMS)


def _window(spark: SparkSession, tables_dir: str, sums_path: str, as_of, days: float) -> DataFrame:
    return daysums.window_sums(read_table(spark, tables_dir, "traces"), spark.read.parquet(sums_path), as_of, days)


def usage_totals(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days: float = 7,
                 sums_path: str | None = None) -> DataFrame:
    if sums_path:
        return daysums.usage_totals(_window(spark, tables_dir, sums_path, as_of, days))
    return rollups.usage_totals(read_table(spark, tables_dir, "traces"), as_of, days)


def cost_by_model(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days: float = 7,
                  sums_path: str | None = None) -> DataFrame:
    if sums_path:
        return daysums.cost_by_model(_window(spark, tables_dir, sums_path, as_of, days))
    return rollups.cost_by_model(read_table(spark, tables_dir, "traces"), as_of, days)


def cost_by_department(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days: float = 7,
                       sums_path: str | None = None) -> DataFrame:
    departments = read_table(spark, tables_dir, "departments")
    if sums_path:
        return daysums.cost_by_department(_window(spark, tables_dir, sums_path, as_of, days), departments)
    return rollups.cost_by_department(read_table(spark, tables_dir, "traces"), departments, as_of, days)


def cost_by_use_case(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days: float = 7,
                     sums_path: str | None = None) -> DataFrame:
    names = read_table(spark, tables_dir, "departments"), read_table(spark, tables_dir, "use_cases")
    if sums_path:
        return daysums.cost_by_use_case(_window(spark, tables_dir, sums_path, as_of, days), *names)
    return rollups.cost_by_use_case(read_table(spark, tables_dir, "traces"), *names, as_of, days)


def cost_by_day(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days: float = 7,
                sums_path: str | None = None) -> DataFrame:
    if sums_path:
        return daysums.cost_by_day(_window(spark, tables_dir, sums_path, as_of, days))
    return rollups.cost_by_day(read_table(spark, tables_dir, "traces"), as_of, days)


def daily_rollup(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Materialise the whole-history daily rollup, partitioned by UTC day.

    Writes to ``out_path`` (a new folder under the shared checkpoint folder
    when not given) and returns the table as read back.
    """
    path = out_path or work_dir(spark, "daily_rollup")
    rollup = rollups.daily_rollup(read_table(spark, tables_dir, "traces"))
    write_by_day(rollup.withColumn("ts_date", rollup["day"].cast("date")), path)
    return spark.read.parquet(path).select(*rollups.ROLLUP_COLUMNS)


def anomaly_counts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                   days: float = 7) -> DataFrame:
    return rollups.anomaly_counts(read_table(spark, tables_dir, "anomalies"), as_of, days)


def latency_quantiles_by_model(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                               days: float = 7) -> DataFrame:
    return rollups.latency_quantiles_by_model(read_table(spark, tables_dir, "traces"),
                                              as_of, days)


def active_users_by_department(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                               days: float = 7) -> DataFrame:
    return rollups.active_users_by_department(read_table(spark, tables_dir, "traces"),
                                              as_of, days)
