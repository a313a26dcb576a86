"""Reading the stored tables and writing snapshots of them."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracewise.session import ensure_sql_rules
from tracewise.sources.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Where table ``name`` lives below ``tables_dir`` (one Parquet dataset each)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema (no inference).

    A day-partitioned copy (``ts_date=...`` folders) reads the same way and
    keeps ``ts_date``, which lets trailing windows prune whole days. Pins the
    session rules that results depend on, the UTC clock among them.
    """
    ensure_sql_rules(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def read_if_written(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet data at ``path``, or None when nothing was written there yet."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def one_per_id(df: DataFrame, key: str = "id", exact_copies: bool = True) -> DataFrame:
    """Keep one row per ``key``.

    Rows sharing a key in the stored tables are exact copies, so removing
    duplicate rows is enough: ``distinct`` plans as a hash aggregate that
    drops copies map-side before the shuffle, where ``dropDuplicates`` on
    the key would sort all rows twice to pick a first value of each column.
    Callers filter and project first, so the shuffle carries only the
    window's rows and the columns the query needs. Pass
    ``exact_copies=False`` for data where rows sharing a key may differ.
    """
    return df.distinct() if exact_copies else df.dropDuplicates([key])


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet; Spark's committer publishes all files or none."""
    writer = df.write.mode(mode)
    if partition_by:  # overwriting replaces the partitions in df only, whatever the session's default
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def with_ts_date(df: DataFrame, ts: str = "ts", out: str = "ts_date") -> DataFrame:
    """Add the UTC calendar day of ``ts``, the partition key of event tables."""
    return df.withColumn(out, F.to_date(F.col(ts)))


def write_by_day(df: DataFrame, path: str, mode: str = "overwrite", day_col: str = "ts_date",
                 whole_table: bool = False) -> None:
    """Write ``df`` partitioned by day, in files of the session's advisory partition size.

    The rows of a day come together, so a small day leaves one file, and
    adaptive execution splits a day larger than that size over several tasks.
    With ``mode="overwrite"`` only the days present in ``df`` are replaced, or
    everything at ``path`` if ``df`` is the ``whole_table``.
    """
    writer = df.hint("rebalance", F.col(day_col)).write.mode(mode)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "static" if whole_table else "dynamic")
    writer.partitionBy(day_col).parquet(path)
