"""Quota job over the stored report-request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracewise.operators import quota
from tracewise.sources.tables import read_table


def quota_admission(spark: SparkSession, tables_dir: str, limit: int = quota.DEFAULT_LIMIT,
                    window_s: int = quota.DEFAULT_WINDOW_S) -> DataFrame:
    """Admission decision for each request in ``report_requests``."""
    return quota.quota_admission(read_table(spark, tables_dir, "report_requests"), limit,
                                 window_s)
