"""Near duplicates: SimHash fingerprints linked through BK-trees.

Fingerprints that differ in at most ``radius`` bits agree in most of the blocks
that the 64 bits are cut into. Each fingerprint is therefore filed under every
combination of blocks that must agree, and only fingerprints filed together are
compared, by a BK-tree of their shard. A shard too large for one tree is linked
through shared neighbours instead, which needs no comparison at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.llm.common import read, stored, text_bytes, with_row_key
from tracewise.llm.components import connected_components

SHINGLE_WORDS = 3
RADIUS = 2
BLOCKS = 4
MAX_TREE = 4000
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: a bit is set if more than half of the shingle hashes have it.

    Words are separated by white space, with A-Z lower-cased. A text of fewer
    words than a shingle is one shingle; a text without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.r_[0, ends[:-1]]
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], HASH_SEED) for s, e in zip(
        starts.tolist(), (ends[last:] - 1).tolist())), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 8192 + 1):
        bits = np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """One row per document: its id, where it is stored, and its fingerprint as a long."""
    docs, file, at = with_row_key(docs, "simhash")

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, shingle_words) for t in texts.to_pylist()],
                                 np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("id"), file.alias("file"), at.alias("at"),
                       hashed(text_bytes(text_col)).alias("fingerprint"))


class BKTree:
    """Values under their integer Hamming distance to the parent."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        at, new = 0, len(self.values)
        while new:
            distance = (self.values[at] ^ value).bit_count()
            following = self.children[at].setdefault(distance, new)
            if following == new:
                break
            at = following
        self.values.append(value)
        self.children.append({})

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Places of the values at most ``radius`` bits away, following only edges that can lead there."""
        open_nodes = [0] if self.values else []
        while open_nodes:
            at = open_nodes.pop()
            distance = (self.values[at] ^ value).bit_count()
            if distance <= radius:
                yield at
            open_nodes += [child for edge, child in self.children[at].items()
                           if distance - radius <= edge <= distance + radius]


def shard_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect the values of a shard exactly as all its close pairs would.

    A value links to the first of each group found so far that it touches, so
    there are fewer links than values.
    """
    tree, parent = BKTree(), []

    def root(at: int) -> int:
        while parent[at] != at:
            parent[at] = at = parent[parent[at]]
        return at

    for place, value in enumerate(values):
        parent.append(place)
        for near in tree.within(value, radius):
            if (other := root(near)) != (mine := root(place)):
                parent[mine] = other
                yield value, values[near]
        tree.add(value)


def _block_keys(radius: int, blocks: int):
    """A column of the keys that a fingerprint is filed under: the blocks that must agree."""
    width = 64 // blocks
    masks = [sum(((1 << width) - 1) << (width * b) for b in chosen)
             for chosen in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m).cast("long")) for m in signed]))


def _tree_task(radius: int):
    """Link the shards of a partition, whose rows arrive sorted by shard."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(values: list[int]) -> list[tuple[int, int]]:
            return list(shard_links(values, radius)) if len(values) > 1 else []

        shard, values, links = None, [], []
        for batch in batches:
            for block, key, fp in zip(*(c.to_pylist() for c in batch.columns)):
                if (block, key) != shard:
                    links += linked(values)
                    shard, values = (block, key), []
                values.append(fp & 0xFFFFFFFFFFFFFFFF)
            yield _pairs(links)
            links = []
        yield _pairs(linked(values))
    return task


def _pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
    table = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(table[:, 0]), pa.array(table[:, 1])], ["a", "b"])


def _crowd_links(values: DataFrame, radius: int) -> DataFrame:
    """Link values at most ``radius`` bits apart without comparing any.

    Two values two bits apart both lie within one bit of a third point. So each
    value names itself and its 64 one-bit neighbours, and values that name the
    same point hang on the smallest of them, or, if only one bit may differ, on
    the point itself. No point is named by more than 65 values.
    """
    around = F.explode(F.concat(F.array(F.col("fp")), F.transform(
        F.sequence(F.lit(0), F.lit(63)),
        lambda bit: F.col("fp").bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit)))))
    points = values.select("fp", around.alias("point")).groupBy("point").agg(
        F.collect_list("fp").alias("members"))
    if radius == 1:
        points = points.filter(F.array_contains("members", F.col("point")))
    hook = F.array_min("members") if radius == 2 else F.col("point")
    return points.filter(F.size("members") > 1).select(
        F.explode("members").alias("a"), hook.alias("b")).filter("a <> b")


def fingerprint_links(values: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS,
                      max_tree: int = MAX_TREE) -> DataFrame:
    """Links between distinct fingerprints (column ``fp``) that differ in at most ``radius`` bits.

    Links span the groups: whoever is reachable over all close pairs is reachable
    over these. Shards of more than ``max_tree`` values are linked through shared
    neighbours, which finds the same groups.
    """
    if not 0 < radius <= 2 or blocks <= radius:
        raise ValueError("the radius must be 1 or 2, and smaller than the number of blocks")
    filed = values.select(_block_keys(radius, blocks).alias("block", "key"), "fp")
    large = filed.groupBy("block", "key").count().filter(F.col("count") > max_tree).drop("count")
    large = stored(large, "simhash")
    some_large = bool(large.head(1))
    shards = filed.join(large, ["block", "key"], "left_anti") if some_large else filed
    trees = shards.repartition("block", "key").sortWithinPartitions("block", "key").mapInArrow(
        _tree_task(radius), "a long, b long")
    if not some_large:
        return trees
    crowded = filed.join(large, ["block", "key"], "left_semi").select("fp").distinct()
    return trees.union(_crowd_links(crowded, radius))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns one row per input row: ``id``, its place (``file``, ``at``),
    ``fingerprint`` (long), ``component_id``, the smallest id reachable, and
    ``component``, the smallest fingerprint reachable. Null texts count as empty;
    texts without words all have fingerprint zero. Rows without an id are grouped
    too, but a group of such rows only has a null ``component_id``.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    values = stored(prints.groupBy(F.col("fingerprint").alias("fp"))
                    .agg(F.min("id").alias("low_id")), "simhash")
    groups = connected_components(fingerprint_links(values.select("fp"), radius))
    named = values.join(groups, values.fp == groups.node, "left").select(
        "fp", "low_id", F.coalesce("component", "fp").alias("component"))
    names = named.groupBy("component").agg(F.min("low_id").alias("component_id"))
    named = named.join(names, "component").select(F.col("fp").alias("fingerprint"), "component_id",
                                                  "component")
    return prints.join(named, "fingerprint", "left").select(
        "id", "file", "at", "fingerprint", "component_id", "component")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            shingle_words: int = SHINGLE_WORDS,
                            radius: int = RADIUS) -> DataFrame:
    """The rows of ``docs``, all columns as they were, with one row of each group.

    The row with the group's smallest id stays; where ids repeat or are all
    null, the one stored first.
    """
    docs, file, at = with_row_key(docs, "simhash")
    groups = stored(near_duplicates(docs, id_col, text_col, shingle_words, radius), "simhash")
    place = F.struct(F.col("id").isNull(), "id", "file", "at")
    first = groups.groupBy("component").agg(F.min(place).alias("first"))
    kept = first.select(F.col("first.file").alias("file"), F.col("first.at").alias("at"))
    rows = docs.select(F.struct("*").alias("row"), file.alias("file"), at.alias("at"))
    dropped = groups.select("file", "at").join(kept, ["file", "at"], "left_anti")
    return rows.join(dropped, ["file", "at"], "left_anti").select("row.*")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it belongs to."""
    return near_duplicates(read(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
