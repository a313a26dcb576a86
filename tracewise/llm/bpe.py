"""Byte-level BPE encoding and decoding of whole texts by prefix-sharing tries.

A sequence of tokens is what BPE makes of its text exactly if BPE keeps every
pair of neighbours apart. So the encoding of a word's prefix is the encoding of a
shorter prefix plus one last token, and that token is the only one that goes with
the one before it. The distinct words of a batch form a trie; going through it
depth first and noting the last token of every prefix encodes all of them, and a
prefix that words share is worked out once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.llm.common import bound_batches, read

TOKENIZER_FILE = "byte_bpe_50k.json"
# Bytes of encoded words that a Python worker remembers between batches, twice as many at most.
WORDS_BYTES = 40 << 20
WORD_BYTES, CHARACTER_BYTES = 220, 9  # taken by a word itself, and by each of its characters with its token
TRIE_TEXT = 1_000_000  # characters of text whose new words go into one trie
NEVER = 1 << 60

SPLIT = regex.compile(r" ?\p{L}++| ?\p{N}++|'(?:[stmd]|re|ve|ll)| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+")
# The same for ASCII text, in which there are few letters, digits and spaces to tell apart.
ASCII_SPLIT = re.compile(r" ?[A-Za-z]++| ?[0-9]++|'(?:[stmd]|re|ve|ll)| ?[^\t-\r A-Za-z0-9]++"
                         r"|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
# Characters whose class depends on the Unicode version; the oldest is U+0558.
RECENT = regex.compile(r"(?=[՘-\U0010ffff])[\p{L}\p{N}]")
MAYBE_RECENT = re.compile(r"[՘-\U0010ffff]")  # found faster, and rare in most texts


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file.

    Printable bytes stand for themselves, the others for the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class TrieEncoder:
    """A BPE vocabulary that encodes many words at once and decodes tokens."""

    def __init__(self, definition: str) -> None:
        """``definition``: the text of a ``tokenizers`` file with a byte-level BPE model.

        Each merge must make a token of its own from bytes and earlier tokens, as in
        every trained vocabulary.
        """
        parsed = json.loads(definition)
        as_byte = byte_characters()
        names = parsed["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.tokens = {i: bytes(map(as_byte.__getitem__, name)) for name, i in names.items()} | {
            i: name.encode() for name, i in self.special.items()}
        # By token: its length, the rank of the merge that makes it (-1: none does) and the merge's two sides.
        places = max(self.tokens) + 1
        self.lengths, self.ranks = array("i", [0]) * places, array("i", [-1]) * places
        self.lefts, self.rights = array("i", [-1]) * places, array("i", [-1]) * places
        for i, token in self.tokens.items():
            self.lengths[i] = len(token)
        self.merges = {}
        for rank, (left, right) in enumerate(
                m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]):
            sides, made = (names[left], names[right]), names[left + right]
            if self.ranks[made] >= 0 or any(self.ranks[i] < 0 and self.lengths[i] > 1 for i in sides):
                raise ValueError(f"merge {rank} repeats a token or uses one that no earlier merge makes")
            self.merges[sides], self.ranks[made] = rank, rank
            self.lefts[made], self.rights[made] = sides
        self.endings = ahocorasick.Automaton()
        for i in names.values():
            if self.lengths[i] == 1 or self.ranks[i] >= 0 and self._apart(
                    self.lefts[i], self.rights[i], self.ranks[i]):
                self.endings.add_word(self.tokens[i].decode("latin-1"), (i, self.lengths[i]))
        self.endings.make_automaton()
        self.special_split = re.compile(f"({'|'.join(map(re.escape, self.special))})")
        self.definition = definition
        self.words: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}
        self.words_bytes = 0
        self.splitter = None

    def __reduce__(self):
        return TrieEncoder, (self.definition,)

    def _apart(self, left: int, right: int, until: int = NEVER) -> bool:
        """Whether no merge of a rank below ``until`` crosses the border between two tokens.

        Takes the merges that made the tokens back, latest first. What then lies on
        both sides of the border must not have had a merge that came before. Of equal
        merges the one farther left comes first.
        """
        rank_of, ranks = self.merges.get, self.ranks
        while rank_of((left, right), NEVER) >= until:
            if ranks[left] > ranks[right]:
                until, left = ranks[left], self.rights[left]
            elif ranks[right] >= 0:
                until, right = ranks[right] + 1, self.lefts[right]
            else:
                return True
        return False

    def encode_words(self, words: Iterable[str]) -> dict[str, tuple[int, ...]]:
        """The tokens of distinct words.

        Sorted words come in the order of a depth-first walk through their trie:
        what ``last`` holds for the prefix shared with the word before stays.
        """
        found, last, before = {}, [-1], b""
        endings, apart, lengths = self.endings.iter, self._apart, self.lengths
        for word, name in sorted((w.encode(), w) for w in words):
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1:]
            for at, (token, length) in endings(word.decode("latin-1")):  # by end, the longest first
                if at == shared:
                    left = last[at + 1 - length]
                    if left < 0 or apart(left, token):
                        last.append(token)
                        shared += 1
            tokens, end = [], len(word)
            while end:
                tokens.append(last[end])
                end -= lengths[last[end]]
            found[name], before = tuple(reversed(tokens)), word
        return found

    def split(self, text: str) -> list[str]:
        """The text in pieces that are encoded on their own; special tokens are pieces."""
        if self.special and any(name in text for name in self.special):
            parts = self.special_split.split(text)
            return [p for i, part in enumerate(parts)
                    for p in ([part] if i % 2 else self._pieces(part))]
        return self._pieces(text)

    def _pieces(self, text: str) -> list[str]:
        if text.isascii():
            return ASCII_SPLIT.findall(text)
        if not MAYBE_RECENT.search(text) or not RECENT.search(text):
            return SPLIT.findall(text)
        if self.splitter is None:
            from tokenizers.pre_tokenizers import ByteLevel
            self.splitter = ByteLevel(add_prefix_space=False)
        return [text[s:e] for _, (s, e) in self.splitter.pre_tokenize_str(text)]

    def encode(self, texts: list[str]) -> Iterator[array]:
        """The tokens of each text as 32-bit numbers. The new words of many texts share one trie."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(self.split(text))
            size += len(text)
            if size >= TRIE_TEXT:
                yield from self._tokens(waiting)
                waiting, size = [], 0
        yield from self._tokens(waiting)

    def _tokens(self, texts: list[list[str]]) -> Iterator[array]:
        if self.words_bytes > WORDS_BYTES:
            self.older, self.words, self.words_bytes = self.words, {}, 0
        if not self.words:
            self.words = {name: (i,) for name, i in self.special.items()}
        unknown = set().union(*texts).difference(self.words)
        new = {word: self.older[word] for word in unknown.intersection(self.older)}
        new |= self.encode_words(unknown.difference(new))
        self.words |= new
        self.words_bytes += WORD_BYTES * len(new) + CHARACTER_BYTES * sum(map(len, new))
        for pieces in texts:
            yield array("i", chain.from_iterable(map(self.words.__getitem__, pieces)))

    def decode(self, tokens: Iterable[int]) -> str:
        """The text of tokens; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, tokens)).decode("utf-8", "replace")


def token_lists(rows: list[array]) -> pa.ListArray:
    """Arrow lists of the tokens of several texts."""
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    values = np.concatenate([np.zeros(0, np.int32), *(np.frombuffer(row, np.int32) for row in rows if row)])
    return pa.ListArray.from_arrays(ends, values)


def load_encoder(path: str | None = None) -> TrieEncoder:
    """Read a tokenizer file, by default the byte-level one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return TrieEncoder(f.read())


def encoded(spark: SparkSession, text: Column | str, tokenizer: str | None = None) -> Column:
    """A column with the tokens of each text as array<int>. Null and empty texts give no tokens."""
    shared = spark.sparkContext.broadcast(load_encoder(tokenizer))
    bound_batches(spark)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return token_lists(list(shared.value.encode([t or "" for t in texts.to_pylist()])))

    return encode(text)


def decoded(spark: SparkSession, tokens: Column | str, tokenizer: str | None = None) -> Column:
    """A column with the text of each array of tokens. Null gives an empty text."""
    shared = spark.sparkContext.broadcast(load_encoder(tokenizer))
    bound_batches(spark)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return pa.array([shared.value.decode(t or []) for t in rows.to_pylist()], pa.string())

    return decode(tokens)


def encoded_and_checked(spark: SparkSession, text: Column | str, tokenizer: str | None = None) -> Column:
    """The ``tokens`` of each text and whether decoding them gives the same text (``intact``)."""
    shared = spark.sparkContext.broadcast(load_encoder(tokenizer))
    bound_batches(spark)

    @F.arrow_udf("struct<tokens: array<int>, intact: boolean>")
    def encode(texts: pa.Array) -> pa.Array:
        given = [t or "" for t in texts.to_pylist()]
        tokens = list(shared.value.encode(given))
        return pa.StructArray.from_arrays(
            [token_lists(tokens),
             pa.array([shared.value.decode(t) == text for t, text in zip(tokens, given)])],
            ["tokens", "intact"])

    return encode(text)


def round_trip(spark: SparkSession, text: Column | str, tokenizer: str | None = None) -> Column:
    """Encode and decode each text in one pass and return digests of both results.

    A struct of ``n_tokens``, ``ids_sha256`` (the decimal ids, joined by commas)
    and ``decoded_sha256`` (the decoded text in UTF-8).
    """
    shared = spark.sparkContext.broadcast(load_encoder(tokenizer))
    bound_batches(spark)

    @F.arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def digests(texts: pa.Array) -> pa.Array:
        encoder = shared.value
        names = {i: str(i) for i in encoder.tokens}
        counts, ids, back = [], [], []
        for tokens in encoder.encode([t or "" for t in texts.to_pylist()]):
            counts.append(len(tokens))
            ids.append(hashlib.sha256(",".join(map(names.__getitem__, tokens)).encode()).hexdigest())
            back.append(hashlib.sha256(encoder.decode(tokens).encode()).hexdigest())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(back, pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their tokens and of the text decoded from them."""
    docs = read(spark, tables_dir, "documents")
    return docs.select("doc_id", round_trip(spark, "text").alias("result")).select("doc_id", "result.*")
