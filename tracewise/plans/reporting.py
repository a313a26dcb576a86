"""Report jobs: the dashboard datasets and the weekly leadership report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracewise.functions.timewindow import DEFAULT_AS_OF
from tracewise.operators import reports
from tracewise.sources.tables import read_table


def kpi_report(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.kpi_report(read_table(spark, tables_dir, "traces"), as_of)


def model_spend_report(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.model_spend_report(read_table(spark, tables_dir, "traces"), as_of)


def department_spend_report(spark: SparkSession, tables_dir: str,
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.department_spend_report(read_table(spark, tables_dir, "traces"),
                                           read_table(spark, tables_dir, "departments"), as_of)


def use_case_spend_report(spark: SparkSession, tables_dir: str,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.use_case_spend_report(read_table(spark, tables_dir, "traces"),
                                         read_table(spark, tables_dir, "departments"),
                                         read_table(spark, tables_dir, "use_cases"), as_of)


def daily_spend_report(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.daily_spend_report(read_table(spark, tables_dir, "traces"), as_of)


def weekly_report_data(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.weekly_report_data(read_table(spark, tables_dir, "traces"),
                                      read_table(spark, tables_dir, "departments"),
                                      read_table(spark, tables_dir, "anomalies"), as_of)


def weekly_report(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.weekly_report(weekly_report_data(spark, tables_dir, as_of))
