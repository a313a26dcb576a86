"""Exact duplicates: a tree-merge of sorted digest runs.

Each partition sorts the digests of its texts into a run that holds every
digest once, with its smallest id and its count. Partitions then exchange runs
in rounds. In a round, partitions whose numbers differ in one digit form a
group, and each of them receives the part of its group's digests that carries
its digit. It merges what arrives and again keeps the smallest id of each digest.
After the last round, all runs with a given digest have met in one partition.

A text copied a million times is one entry of each run, so no partition ever
receives its copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.llm.common import read, stored, with_row_key

WHITE_SPACE = r"[\x20\x09-\x0D]+"
MAX_FAN_IN = 16


def digest_table(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, where it is stored, and digest and length of its text.

    Runs of white space count as one space and a null text as empty.
    """
    docs, file, at = with_row_key(docs, "exact_dedup")
    text = F.regexp_replace(F.coalesce(F.col(text_col).cast("string"), F.lit("")), WHITE_SPACE, " ")
    return docs.select(F.col(id_col).alias("id"), file.alias("file"), at.alias("at"),
                       text.alias("text")).select(
        "id", "file", "at", F.unhex(F.sha2("text", 256)).alias("digest"),
        F.octet_length("text").alias("n_bytes"))


def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge sorted rows: the first row of each digest stays, carrying the sum of the counts.

    Rows count as one text only if digest and length agree. One row is held
    back between batches, as its digest may go on in the next one.
    """
    held: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_arrays(batch.columns, names=batch.schema.names)
        if held is not None:
            rows = pa.concat_tables([held, rows])
        key = np.column_stack([
            np.frombuffer(b"".join(rows["digest"].to_pylist()), np.uint64).reshape(-1, 4),
            rows["n_bytes"].to_numpy().astype(np.uint64)])
        first = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(axis=1)])
        copies = np.add.reduceat(rows["copies"].to_numpy(), first)
        merged = rows.take(pa.array(first))
        merged = merged.set_column(merged.schema.get_field_index("copies"), "copies",
                                   pa.array(copies, pa.int64()))
        held = merged.slice(len(first) - 1)
        yield from merged.slice(0, len(first) - 1).combine_chunks().to_batches()
    if held is not None:
        yield from held.combine_chunks().to_batches()


def merged_groups(digests: DataFrame, partitions: int) -> DataFrame:
    """One row per distinct text: digest, length, the row that stays and the number of copies."""
    rounds = max(1, math.ceil(math.log(max(2, partitions), MAX_FAN_IN)))
    fan_in = max(2, math.ceil(partitions ** (1 / rounds)))
    nodes = fan_in ** rounds

    def merged(runs: DataFrame) -> DataFrame:
        order = ["digest", "n_bytes", F.col("id").asc_nulls_last(), "file", "at"]
        return runs.sortWithinPartitions(*order).mapInArrow(merge_runs, runs.schema)

    runs = merged(digests.select("*", F.lit(1).cast("long").alias("copies"),
                                 (F.spark_partition_id() % nodes).alias("node")))
    home = F.pmod(F.xxhash64("digest"), F.lit(nodes)).cast("int")
    for level in range(rounds):
        step = fan_in ** level

        def digit(number):
            return F.floor(number / step).cast("int") % fan_in * step

        target = (F.col("node") - digit(F.col("node")) + digit(home)).cast("int")
        runs = merged(runs.withColumn("node", target).repartitionById(nodes, F.col("node")))
    return runs.drop("node")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Group equal texts and mark the one row of each group that stays.

    Returns one row per input row: ``id``, its place (``file``, ``at``),
    ``digest``, ``keep_id``, ``group_size`` and ``kept``. The smallest id stays.
    Repeated ids are told apart by where the rows are stored, so exactly one row
    of a group stays; rows without an id stay only if their whole group has none.
    An empty table gives an empty result.
    """
    digests = stored(digest_table(docs, id_col, text_col), "exact_dedup")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = merged_groups(digests, partitions).filter("copies > 1").select(
        "digest", "n_bytes", F.col("id").alias("keep_id"), F.col("file").alias("keep_file"),
        F.col("at").alias("keep_at"), "copies")
    alone = F.col("copies").isNull()
    return digests.join(groups, ["digest", "n_bytes"], "left").select(
        "id", "file", "at", "digest",
        F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1).cast("long")).alias("group_size"),
        (alone | ((F.col("file") == F.col("keep_file")) & (F.col("at") == F.col("keep_at"))))
        .alias("kept"))


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns as they were, with one row of each equal text."""
    docs, file, at = with_row_key(docs, "exact_dedup")
    dropped = exact_duplicates(docs, id_col, text_col).filter(~F.col("kept")).select("file", "at")
    rows = docs.select(F.struct("*").alias("row"), file.alias("file"), at.alias("at"))
    return rows.join(dropped, ["file", "at"], "left_anti").select("row.*")


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have equal texts, and which of them stays."""
    return exact_duplicates(read(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
        F.lower(F.hex("digest")).alias("text_sha256"))
