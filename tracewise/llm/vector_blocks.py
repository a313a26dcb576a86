"""Vectors of whole numbers in blocks, for methods that go over all vectors many times.

The blocks are bucketed by number. What a pass remembers about the vectors is a much
smaller table, joined to the blocks by the next pass: only that table is shuffled, and
the vectors are written once. A pass also returns sums, one row of them a task.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracewise.session import work_dir

VECTORS_PER_TASK = 250_000
STEP = 2048  # vectors compared with all centres at once
WHOLE = [np.int16, np.int32, np.int64]
LARGEST = 2.0 ** 53  # whole numbers up to here are exact as doubles


@contextmanager
def scratch_tables(spark: SparkSession, job: str) -> Iterator[str]:
    """A new database below the shared checkpoint folder; its tables are deleted at the end."""
    name = f"{job}_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{work_dir(spark, job)}'")
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    inside = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return vector.isNotNull() & F.coalesce(inside, F.lit(False))


def whole_numbers(vectors: list, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of each component.

    A squared distance must fit 64 bits; vectors too long for that raise an error.
    """
    scaled = np.floor(np.asarray(vectors, np.float64) * scale)
    if scaled.size and 4.0 * scaled.shape[-1] * np.abs(scaled).max() ** 2 >= 2.0 ** 63:
        raise OverflowError("squared distances of these vectors do not fit 64 bits")
    return scaled.astype(np.int64)


def store_blocks(vectors: DataFrame, vector: str, size: int, scale: int, rows: int, table: str) -> DataFrame:
    """Write vectors of ``size`` components to ``table`` in blocks and return it.

    A row holds the block's number, its vectors (``packed``) and a list for each other
    column of ``vectors``. ``rows``, their number, decides on the number of buckets.
    """
    others = [f for f in vectors.schema if f.name != vector]
    schema = T.StructType([T.StructField("block", T.LongType()), T.StructField("packed", T.BinaryType()),
                           *(T.StructField(f.name, T.ArrayType(f.dataType)) for f in others)])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            if batch.num_rows:
                flat = batch[vector].flatten().to_numpy(zero_copy_only=False)
                whole = whole_numbers(flat.reshape(-1, size), scale)
                kind = next(k for k in WHOLE if np.abs(whole).max() <= np.iinfo(k).max)
                lists = [pa.ListArray.from_arrays([0, batch.num_rows], batch[f.name]) for f in others]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([whole.astype(kind).tobytes()]), *lists], schema.names)
                number += 1

    spark = vectors.sparkSession
    buckets = max(spark.sparkContext.defaultParallelism, rows // VECTORS_PER_TASK + 1)
    vectors.mapInArrow(pack, schema).repartition(buckets, "block").write.bucketBy(
        buckets, "block").saveAsTable(table)
    return spark.table(table)


def unpack(packed: bytes, rows: int, size: int) -> np.ndarray:
    """The vectors of a block of ``rows`` rows."""
    kind = next(k for k in WHOLE if np.dtype(k).itemsize * rows * size == len(packed))
    return np.frombuffer(packed, kind).reshape(rows, size)


def squared_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distances between whole vectors and centres, over the last two axes."""
    most = max(np.abs(a).max(initial=0) for a in (vectors, centres))
    kind = np.float64 if 4.0 * vectors.shape[-1] * float(most) ** 2 < LARGEST else np.int64
    vectors, centres = vectors.astype(kind), centres.astype(kind)
    return ((vectors ** 2).sum(-1)[..., None] - 2 * (vectors @ centres.swapaxes(-1, -2))
            + (centres ** 2).sum(-1)[..., None, :])


def pass_over(blocks: DataFrame, columns: list[str], state: DataFrame | None, step: Callable,
              schema: str, table: str) -> DataFrame:
    """Apply ``step`` to all blocks, with what ``state`` has about each, and store the result."""
    rows = blocks.select("block", *columns)
    if state is not None:
        rows = rows.join(state.filter("block is not null").drop("sums"), "block")
    rows.mapInArrow(step, schema).write.saveAsTable(table)
    return blocks.sparkSession.table(table)


def total_sums(state: DataFrame, size: int) -> np.ndarray:
    """The ``sums`` of all tasks of a pass, added up by position."""
    rows = state.filter("sums is not null").select(F.posexplode("sums")).groupBy("pos").agg(
        F.sum("col").alias("total")).collect()
    totals = np.zeros(size, np.int64)
    for row in rows:
        totals[row.pos] = row.total
    return totals
