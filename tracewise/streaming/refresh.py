"""Incremental refresh of the materialised daily rollup.

A new batch of traces (late rows included) touches a set of UTC days. Only
those days are recomputed, from the stored traces of those days plus the
batch, and only their partitions of the rollup are replaced (dynamic
partition overwrite). Refreshing again with the same batch changes nothing.

Recomputing whole days reads the narrow rollup columns of the touched day
partitions rather than adding deltas to stored sums: a refresh interrupted
between storing the batch and rewriting the rollup is repaired by simply
running it again, which an additive merge could not guarantee.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracewise.operators import rollups
from tracewise.sources.schemas import TRACES
from tracewise.sources.tables import one_per_id, with_ts_date, write_by_day

ROLLUP_PARTITION = "ts_date"
STORED_TRACES = T.StructType(list(TRACES.fields) + [T.StructField(ROLLUP_PARTITION, T.DateType())])


def write_rollup(rollup: DataFrame, path: str) -> None:
    """Write rollup rows into ``path``, replacing only the days they cover."""
    write_by_day(rollup.withColumn(ROLLUP_PARTITION, F.col("day").cast("date")), path)


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*rollups.ROLLUP_COLUMNS)


def refresh_daily_rollup(spark: SparkSession, batch: DataFrame, traces_path: str,
                         rollup_path: str) -> DataFrame:
    """Add ``batch`` to the day-partitioned traces table and refresh the touched days.

    Rows of the batch already stored (same id) are not added again. The
    touched days are a small list taken from the batch; the traces table is
    read only for those day partitions.
    """
    batch = with_ts_date(one_per_id(batch.select(*[f.name for f in TRACES.fields])))
    days = [r[0] for r in batch.select(ROLLUP_PARTITION).distinct().collect()]
    if not days:
        return read_rollup(spark, rollup_path)
    stored = spark.read.schema(STORED_TRACES).parquet(traces_path) \
        .where(F.col(ROLLUP_PARTITION).isin(days))
    fresh = batch.join(stored.select("id"), "id", "left_anti")
    # Materialise the new rows first: the recompute below reads the same days.
    write_by_day(fresh, traces_path, mode="append")
    touched = spark.read.schema(STORED_TRACES).parquet(traces_path) \
        .where(F.col(ROLLUP_PARTITION).isin(days))
    write_rollup(rollups.daily_rollup(touched), rollup_path)
    return read_rollup(spark, rollup_path)
