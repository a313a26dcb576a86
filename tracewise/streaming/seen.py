"""Ids that a stream has handled, kept in few files however long it runs.

They lie in levels, of which the n-th holds the ids of 2^n micro-batches in a row. After k
micro-batches exactly the levels of k's binary digits count. The next micro-batch joins
its own ids and those of all lower levels in the first level that is free, as when
counting up by one. So an id is rewritten a few times at most, levels that count are never
touched, and a micro-batch that runs again finds what it found the first time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tracewise.sources.tables import write_by_day

SEEN = T.StructType([T.StructField("id", T.LongType()), T.StructField("ts_date", T.DateType())])


def _levels(spark: SparkSession, path: str, levels: list[int]) -> DataFrame:
    frames = [spark.read.schema(SEEN).parquet(f"{path}/level-{level}") for level in levels]
    return reduce(DataFrame.unionByName, frames, spark.createDataFrame([], SEEN))


def seen_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The ids, with their days, of all micro-batches before ``batch_id``."""
    return _levels(spark, path, [n for n in range(batch_id.bit_length()) if batch_id >> n & 1])


def record_seen(rows: DataFrame, path: str, batch_id: int) -> None:
    """Add the ids of micro-batch ``batch_id``. It must be called for every micro-batch."""
    free = (~batch_id & (batch_id + 1)).bit_length() - 1
    merged = rows.select("id", "ts_date").unionByName(_levels(rows.sparkSession, path, list(range(free))))
    write_by_day(merged, f"{path}/level-{free}", whole_table=True)
