"""Short codes for vectors: each of several parts is replaced by the nearest entry of its codebook.

Codebooks are learned by Lloyd's rounds that look only at what is active. A part
whose entry stayed where it was has lost nothing: its stored distance still beats all
entries that did not move, so only moved entries are compared with it. A part whose own
entry moved is compared with the whole codebook.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tracewise.llm.common import read, stored
from tracewise.llm.vector_blocks import (STEP, is_finite, pass_over, scratch_tables, squared_distances,
                                         store_blocks, total_sums, unpack, whole_numbers)

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
STATE = "block long, codes binary, apart binary, sums array<long>"


def in_parts(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Vectors cut into equal parts: (part, vector, component)."""
    return vectors.reshape(len(vectors), parts, -1).swapaxes(0, 1)


def nearest_entries(cut: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of ties, and its squared distance."""
    codes, apart = np.empty(cut.shape[:2], np.uint8), np.empty(cut.shape[:2], np.int64)
    for at in range(0, cut.shape[1], STEP):
        squares = squared_distances(cut[:, at:at + STEP], codebooks)
        best = squares.argmin(axis=2)
        codes[:, at:at + STEP] = best
        apart[:, at:at + STEP] = np.take_along_axis(squares, best[:, :, None], 2)[:, :, 0]
    return codes, apart


def followed(cut: np.ndarray, codes: np.ndarray, apart: np.ndarray, moved: np.ndarray,
             codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and distances after the entries marked in ``moved`` (part, entry) got new places."""
    codes, apart = codes.copy(), apart.copy()
    for part, active in enumerate(moved):
        lost = active[codes[part]]
        if lost.any():
            codes[part, lost], apart[part, lost] = (
                found[0] for found in nearest_entries(cut[part:part + 1, lost], codebooks[part:part + 1]))
        entries, kept = np.flatnonzero(active), np.flatnonzero(~lost)
        if len(entries) and len(kept):
            best, near = nearest_entries(cut[part:part + 1, kept], codebooks[part:part + 1, entries])
            best, near = entries[best[0]], near[0]
            better = (near < apart[part, kept]) | ((near == apart[part, kept]) & (best < codes[part, kept]))
            codes[part, kept[better]], apart[part, kept[better]] = best[better], near[better]
    return codes, apart


def entry_sums(cut: np.ndarray, codes: np.ndarray, entries: int) -> np.ndarray:
    """Sums of the parts of each entry: (part, entry, component), with their number last."""
    sums = np.zeros((len(cut), entries, cut.shape[2] + 1), np.int64)
    for part, (values, code) in enumerate(zip(cut, codes)):
        order = np.argsort(code, kind="stable")
        used, first = np.unique(code[order], return_index=True)
        sums[part, used, :-1] = np.add.reduceat(values[order], first, axis=0, dtype=np.int64)
        sums[part, used, -1] = np.diff([*first, len(code)])
    return sums


def _round(moved: np.ndarray | None, codebooks: np.ndarray):
    """A pass that gives every part its nearest entry and sums the parts by entry."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["block", "codes", "apart", "sums"]
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for row in (row for batch in batches for row in batch.to_pylist()):
            cut = in_parts(unpack(row["packed"], row["rows"], parts * width), parts)
            if moved is None:
                codes, apart = nearest_entries(cut, codebooks)
            else:
                codes, apart = followed(cut, np.frombuffer(row["codes"], np.uint8).reshape(parts, -1),
                                        np.frombuffer(row["apart"], np.int64).reshape(parts, -1), moved, codebooks)
            sums += entry_sums(cut, codes, entries)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["block"]]), pa.array([codes.tobytes()]), pa.array([apart.tobytes()]),
                 pa.array([None], pa.list_(pa.int64()))], names)
        none = pa.array([None], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array([None], pa.int64()), none, none, pa.array([sums.ravel().tolist()])], names)

    return run


def _outcome(others: list[str], parts: int):
    """A pass that returns the other columns of each vector, its code and its error."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                codes = np.frombuffer(batch["codes"][at].as_py(), np.uint8).reshape(parts, -1)
                apart = np.frombuffer(batch["apart"][at].as_py(), np.int64).reshape(parts, -1)
                digits = codes.T.tobytes().hex()
                texts = [digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch[name][at].values for name in others), pa.array(texts), pa.array(apart.sum(axis=0))],
                    [*others, "code", "error"])

    return run


def encode_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   keep: tuple[str, ...] = (), parts: int = PARTS, entries: int = ENTRIES,
                   rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Learn a codebook of up to 256 ``entries`` for each part of the vectors and encode all of them.

    A component x counts as ``floor(scale * x)``. The codebooks start as the parts of the vectors
    with the smallest ids; in each round an entry becomes the floor of its parts' mean, and entries
    without parts stay. Of equally near entries the first counts. Null vectors and those with a null,
    NaN or infinite component are left out, and so are vectors whose length differs from that of the
    smallest id, as no codebook fits them. Rows with the same id are separate vectors. Fewer
    vectors than entries make smaller codebooks, none an empty result.

    Returns ``id_col``, the columns of ``keep``, ``code`` (two hexadecimal digits a part) and
    ``error`` (squared distance) for each vector, and the codebooks.
    """
    spark = vectors.sparkSession
    finite = vectors.select(id_col, vector_col, *keep).filter(is_finite(F.col(vector_col)) & (F.size(vector_col) > 0))
    others = [id_col, *keep]
    schema = ", ".join(f"`{name}` {kind}" for name, kind in finite.select(others).dtypes) + ", code string, error long"
    smallest = finite.orderBy(F.col(id_col).asc_nulls_last(), vector_col).select(vector_col)
    start = smallest.limit(1).collect()
    if not start:
        return spark.createDataFrame([], schema), np.zeros((parts, 0, 0), int)
    size = len(start[0][0])
    if size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    kept, counted = finite.filter(F.size(vector_col) == size), Observation()
    start = kept.observe(counted, F.count("*").alias("rows")).orderBy(
        F.col(id_col).asc_nulls_last(), vector_col).select(vector_col).limit(entries).collect()
    codebooks = in_parts(whole_numbers([row[0] for row in start], scale), parts)

    with scratch_tables(spark, "codes") as tables:
        blocks = store_blocks(kept, vector_col, size, scale, counted.get["rows"], f"{tables}.vectors")
        counted_blocks = blocks.withColumn("rows", F.size(id_col))
        state, moved = None, None
        for turn in range(rounds + 1):
            state = pass_over(counted_blocks, ["packed", "rows"], state, _round(moved, codebooks), STATE,
                              f"{tables}.state_{turn}")
            if turn == rounds:
                break
            sums = total_sums(state, codebooks.size + codebooks[..., 0].size).reshape(*codebooks.shape[:2], -1)
            counts = sums[..., -1:]
            means = np.where(counts > 0, sums[..., :-1] // np.maximum(counts, 1), codebooks)
            moved, codebooks = (means != codebooks).any(axis=2), means
            if not moved.any():
                break
        found = blocks.select("block", *others).join(
            state.filter("block is not null").select("block", "codes", "apart"), "block").mapInArrow(
            _outcome(others, parts), schema)
        return stored(found, "codes"), codebooks


def encoded_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding, its error, that of all embeddings with its label, and the codebooks' digest."""
    found, codebooks = encode_vectors(read(spark, tables_dir, "embeddings"), keep=("label",))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = found.groupBy(F.col("label").alias("known")).agg(F.sum("error").alias("label_error"))
    return found.join(by_label, F.col("label").eqNullSafe(F.col("known"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
