"""Day-partitioned tables that change in one step.

The files of a change go to a folder of their own first. Then one small file lists the
day folders of the new version, those taken over from the version before among them. A
job that dies on the way leaves the old version whole, and files of untouched days are
never written again. Only one job at a time may change a table: a job that finds its
version overtaken gets an error, but two that publish in the same moment are not told
apart, and one of the changes is lost. Earlier versions stay readable until someone
deletes their files.
"""

from __future__ import annotations

import uuid
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracewise.sources.tables import read_if_written

LISTING = "version bigint, change string, day date, folder string"


class DayFolder(NamedTuple):
    """A day of a version, and where below the table its rows are. A day can have several folders."""

    day: date | None
    folder: str


def day_folders(spark: SparkSession, path: str, version: int | None = None) -> tuple[int, list[DayFolder]]:
    """The newest version of the table at ``path``, or the given one, and its folders; 0 before the first."""
    listed = read_if_written(spark, f"{path}/versions", T.StructType.fromDDL(LISTING))
    if listed is None:
        return 0, []
    if version is None:
        version = listed.agg(F.max("version")).first()[0] or 0
    rows = listed.where(F.col("version") == version).collect()
    first = min((r.change for r in rows), default=None)
    return version, sorted((DayFolder(r.day, r.folder) for r in rows if r.change == first and r.folder),
                           key=lambda f: f.folder)


def read_folders(spark: SparkSession, path: str, folders: list[DayFolder], schema: T.StructType) -> DataFrame:
    """The rows of some folders of a table, with ``ts_date``, by which filters skip whole days."""
    if not folders:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", f"{path}/data")
            .parquet(*(f"{path}/data/{f.folder}" for f in folders)).select(*schema.names))


def read_version(spark: SparkSession, path: str, schema: T.StructType, version: int | None = None) -> DataFrame:
    """The table at ``path`` as of its newest version, or of the given one."""
    return read_folders(spark, path, day_folders(spark, path, version)[1], schema)


def add_files(rows: DataFrame, path: str) -> list[DayFolder]:
    """Write rows that no version lists yet; returns their folders."""
    change = f"load={uuid.uuid4().hex}"
    rows.write.partitionBy("ts_date").parquet(f"{path}/data/{change}")
    written = rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/data/{change}")
    days = [row.ts_date for row in written.select("ts_date").distinct().collect()]
    return [DayFolder(day, f"{change}/ts_date={day or '__HIVE_DEFAULT_PARTITION__'}") for day in days]


def publish(spark: SparkSession, path: str, version: int, folders: list[DayFolder]) -> None:
    """Make ``folders`` the table's next version after ``version``, by writing a single file."""
    if day_folders(spark, path)[0] != version:
        raise RuntimeError(f"another job has changed {path} since; run this one again")
    change = uuid.uuid4().hex
    rows = [(version + 1, change, f.day, f.folder) for f in folders] or [(version + 1, change, None, None)]
    spark.createDataFrame(rows, LISTING).coalesce(1).write.mode("append").parquet(f"{path}/versions")
