"""What the corpus operators share: reading tables, stored intermediate results, row identity."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.session import work_dir

# Texts vary from a word to megabytes, so batches handed to Python are bounded by bytes, not rows.
BATCH_BYTES = 8 << 20


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` and bound the size of the batches that Python tasks will get."""
    bound_batches(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def bound_batches(spark: SparkSession) -> None:
    """Limit the bytes of text that one Arrow batch carries to a Python task."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor never causes the steps before to run again.
    """
    path = f"{work_dir(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(text: Column | str) -> Column:
    """The text in UTF-8, a null counting as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")


def with_row_key(df: DataFrame, job: str) -> tuple[DataFrame, Column, Column]:
    """``df`` and two columns that identify each of its rows: file and position in it.

    Ids can repeat; where a row is stored cannot. A frame that does not come
    straight from files is stored first.
    """
    try:
        place = df.metadataColumn("_metadata")
        df.select(place.getField("row_index")).schema
    except AnalysisException:
        df = stored(df, job)
        place = df.metadataColumn("_metadata")
    return df, place.getField("file_path"), place.getField("row_index")
