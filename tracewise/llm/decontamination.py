"""Benchmark decontamination: find and remove test passages in training text.

All test items go into one generalised suffix automaton. It reads the words of a
document one by one and knows after each how many of the last words occur in a
row in some item. Whenever that length reaches the window, or a whole shorter
item, those words are a leak.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.llm.common import bound_batches, read, stored, text_bytes, with_row_key

WINDOW = 10
MAX_COVERAGE = 0.5
# Bytes of item text in one automaton (about 80 MB in a Python worker); more items get more automata.
MAX_INDEX_BYTES = 500_000

# Letters and digits as they are, with A-Z lower-cased; every other ASCII byte ends a word.
_WORD_BYTES = bytes(b if b > 127 or 48 <= b < 58 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32
                    for b in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
SPANS = "array<struct<start: int, end: int>>"


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text."""
    return text.translate(_WORD_BYTES).split()


class PassageIndex:
    """A generalised suffix automaton over the words of the items.

    ``length`` and ``link`` are the longest string of each state and its suffix
    link. ``owners`` names the items that contain a state's window, ``whole`` the
    shorter items that end in a state.
    """

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW) -> None:
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.following: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]
        texts = [(name, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words])
                 for name, text in items if (words := words_of(text))]
        ends = []
        for _, words in texts:
            state = 0
            for word in words:
                state = self._extend(state, word)
            ends.append(state)
        self.shortest = min([window, *(len(words) for _, words in texts)])
        self.owners: dict[int, set[str]] = {}
        self.whole: dict[int, set[str]] = {}
        order = sorted(range(1, len(self.length)), key=self.length.__getitem__)
        # The state of the last `window` words, and the nearest state that ends a shorter item.
        self.anchor, self.inner = [0] * len(self.length), [0] * len(self.length)
        for state in order:
            above = self.link[state]
            self.anchor[state] = self.anchor[above] if self.length[above] >= window else state
        for (name, words), end in zip(texts, ends):
            if len(words) < window:
                self.whole.setdefault(end, set()).add(name)
                continue
            for state, matched in self._read(words):
                if matched >= window:
                    self.owners.setdefault(self.anchor[state], set()).add(name)
        for state in order:
            self.inner[state] = state if state in self.whole else self.inner[self.link[state]]

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.following.append(following)
        return len(self.length) - 1

    def _extend(self, last: int, word: int) -> int:
        """The state of the text read so far plus ``word``."""
        known = self.following[last].get(word)
        new = known if known is not None else self._state(self.length[last] + 1, 0, {})
        at = last
        while at != -1 and word not in self.following[at]:
            self.following[at][word] = new
            at = self.link[at]
        if at == -1:
            return new
        target = self.following[at][word]
        if self.length[target] != self.length[at] + 1:
            split = self._state(self.length[at] + 1, self.link[target], dict(self.following[target]))
            self.link[target] = split
            while at != -1 and self.following[at].get(word) == target:
                self.following[at][word] = split
                at = self.link[at]
            target = split
        if known is not None:
            return target
        self.link[new] = target
        return new

    def _read(self, words: list[int]):
        """After each word, the state and the length of the longest match that ends there."""
        state = matched = 0
        for word in words:
            while state and word not in self.following[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.following[state]:
                state = self.following[state][word]
                matched += 1
            yield state, matched

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words (end exclusive) that are leaks, and the items they come from.

        Only runs of words that all occur in items can hold a leak, so only
        those of sufficient length are read.
        """
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.r_[False, ids >= 0, False]))
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        for start, end in edges.reshape(-1, 2):
            if end - start < self.shortest:
                continue
            for at, (state, matched) in enumerate(self._read(ids[start:end].tolist()), int(start) + 1):
                hit = 0
                if matched >= self.window:
                    hit = self.window
                    found |= self.owners[self.anchor[state]]
                item = self.inner[state if matched == self.length[state] else self.link[state]]
                while item:
                    hit = max(hit, self.length[item])
                    found |= self.whole[item]
                    item = self.inner[self.link[item]]
                if hit:
                    first = at - hit
                    while spans and spans[-1][1] >= first:
                        first = min(first, spans.pop()[0])
                    spans.append((first, at))
        return spans, found


def item_indexes(items: DataFrame, id_col: str, text_col: str, window: int,
                 max_bytes: int) -> list[PassageIndex]:
    """The items in as many automata as keep each below ``max_bytes`` of text."""
    rows = items.select(F.col(id_col).cast("string").alias("name"), text_bytes(text_col).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // max_bytes) or 1
    part = F.pmod(F.xxhash64("name", "text"), F.lit(parts))
    for number in range(parts):
        share = rows.filter(part == number).collect() if parts > 1 else rows.collect()
        yield PassageIndex([(r.name if r.name is not None else "", bytes(r.text)) for r in share], window)


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                  max_index_bytes: int = MAX_INDEX_BYTES) -> DataFrame:
    """Find the words of each document that belong to test passages.

    A passage is ``window`` consecutive words of an item, or a whole shorter item.
    Returns one row per input row: ``id``, its place (``file``, ``at``),
    ``n_words``, ``n_hit`` (words in any passage), ``spans`` (the passages, counted
    in words) and ``items`` (sorted ids as text). Null texts have no words; an item
    without words is in no document; items that share an id count once.
    """
    bound_batches(docs.sparkSession)
    docs, file, at = with_row_key(docs, "decontamination")
    rows = docs.select(F.col(id_col).alias("id"), file.alias("file"), at.alias("at"),
                       text_bytes(text_col).alias("text"))

    def scanned(index: PassageIndex) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(index)

        @F.arrow_udf(f"struct<n_words: long, spans: {SPANS}, items: array<string>>")
        def scan(texts: pa.Array) -> pa.Array:
            found = []
            for text in texts.to_pylist():
                words = words_of(text)
                spans, names = shared.value.scan(words)
                found.append({"n_words": len(words), "items": sorted(names),
                              "spans": [{"start": s, "end": e} for s, e in spans]})
            return pa.array(found, pa.struct([
                ("n_words", pa.int64()),
                ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                ("items", pa.list_(pa.string()))]))

        return rows.select("id", "file", "at", scan("text").alias("hit")).select(
            "id", "file", "at", "hit.*")

    indexes = item_indexes(items, item_id_col, item_text_col, window, max_index_bytes)
    found = scanned(next(indexes))
    parts = [found]
    for index in indexes:  # one pass for each, so that a worker never holds two automata
        parts[-1] = stored(parts[-1], "decontamination")
        parts.append(scanned(index))
    if len(parts) > 1:
        both = parts[0]
        for part in parts[1:]:
            both = both.union(part)
        found = both.groupBy("file", "at").agg(
            F.min("id").alias("id"), F.max("n_words").alias("n_words"),
            F.flatten(F.collect_list("spans")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")),
        lambda seen, s: F.struct(
            F.greatest(seen.upto, s.end).alias("upto"),
            (seen.n + F.greatest(F.lit(0), s.end - F.greatest(s.start, seen.upto))).alias("n")))
    return found.select("id", "file", "at", "n_words", covered.n.cast("long").alias("n_hit"), "spans",
                        "items")


def cut_words(text: str, spans: list[dict]) -> str:
    """The text without the given spans of words."""
    raw = text.encode()
    places = [m.span() for m in _WORD.finditer(raw)]
    kept, upto = [], 0
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        first, last = places[start][0], places[end - 1][1]
        if first > upto:
            kept.append(raw[upto:first])
        upto = max(upto, last)
    return b"".join([*kept, raw[upto:]]).decode()


def without_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text", window: int = WINDOW,
                     max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """The rows of ``docs``, all columns as they were, with test passages cut out of the text.

    A document that consists of passages by more than ``max_coverage`` of its
    words goes altogether. Documents without passages are not changed.
    """
    docs, file, at = with_row_key(docs, "decontamination")
    found = find_passages(docs, items, id_col, text_col, window=window).filter("n_hit > 0")
    found = stored(found.select("file", "at", "n_words", "n_hit", "spans"), "decontamination")

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([None if t is None else cut_words(t, s) for t, s in zip(
            texts.to_pylist(), spans.to_pylist())], pa.string())

    rows = docs.select(F.struct("*").alias("row"), file.alias("file"), at.alias("at"))
    joined = rows.join(found, ["file", "at"], "left").filter(
        F.col("n_hit").isNull() | (F.col("n_hit") <= max_coverage * F.col("n_words")))
    text = F.col("row").getField(text_col)
    clean = F.coalesce(cut(F.when(F.col("n_hit") > 0, text), "spans"), text)
    return joined.select("row", clean.alias("clean")).select(
        *[(F.col("clean") if name == text_col else F.col("row").getField(name)).alias(name)
          for name in docs.columns])


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stem from benchmark items, and from which."""
    found = find_passages(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
