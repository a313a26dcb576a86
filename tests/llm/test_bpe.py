"""Encoding against the public tokenizer, and the exact way back."""

from __future__ import annotations

import hashlib
import os
import random
from itertools import product

import pytest
from tokenizers import Tokenizer

from tracewise.llm import bpe
from tracewise.llm.bpe import TOKENIZER_FILE, decoded, encoded, encoded_documents, load_encoder

TEXTS = ["", " ", "a", "Hello  world!\n\n it's we'll\t x", "été für año", "<|endoftext|>a<|endoftext|> b",
         "<|endoftext|", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "=" * 3000, "日本語 한국어 العربية",
         "😀 \U0001f600\U00010780 ꟝ x", "123 4567 8.9", "\x00\x1f\x7f   z", "'S 'T don'T",
         "w" * 20_000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def test_same_tokens_as_the_library(library):
    rng = random.Random(5)
    letters = "etaoin ETAS.,!?'\n\t-_0123éüß漢🙂<|>"
    texts = TEXTS + ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(3000)]
    encoder = load_encoder()
    for text, tokens in zip(texts, encoder.encode(texts)):
        assert tokens.tolist() == library.encode(text, add_special_tokens=False).ids, repr(text[:80])
        assert encoder.decode(tokens) == text
    broken = library.encode("é漢", add_special_tokens=False).ids[1:]
    assert encoder.decode(broken[::-1]) == library.decode(broken[::-1], skip_special_tokens=False)


def test_whole_table(spark, tables, library):
    docs = spark.read.parquet(f"{tables}/documents.parquet").collect()
    want = {}
    for d in docs:
        ids = library.encode(d.text or "", add_special_tokens=False).ids
        want[d.doc_id] = (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                          hashlib.sha256((d.text or "").encode()).hexdigest())
    got = encoded_documents(spark, tables).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want and len(got) == len(docs)


def test_columns(spark, documents):
    docs = documents([(i, t) for i, t in enumerate(TEXTS)] + [(None, None), (1, " ")])
    both = docs.select("text", encoded(spark, "text").alias("tokens")).select(
        "text", decoded(spark, "tokens").alias("back"))
    assert both.filter("coalesce(text, '') <> back").count() == 0
    assert both.count() == len(TEXTS) + 2
    assert documents([]).select(encoded(spark, "text")).count() == 0


def test_memory_of_words_is_bounded_by_bytes(library, monkeypatch):
    """Long unbroken runs, as in base64, push out what was remembered; the tokens stay right."""
    rng = random.Random(6)
    monkeypatch.setattr(bpe, "WORDS_BYTES", 50_000)
    monkeypatch.setattr(bpe, "TRIE_TEXT", 3_000)
    texts = ["".join(rng.choices("abcdefgh", k=2_000)) + " again and again " for _ in range(60)]
    encoder = load_encoder()
    for text, tokens in zip(texts, encoder.encode(texts)):
        assert tokens.tolist() == library.encode(text, add_special_tokens=False).ids
        held = sum(map(len, [*encoder.words, *encoder.older]))
        assert held * bpe.CHARACTER_BYTES < 2 * 50_000 + 3 * 3_000 * bpe.CHARACTER_BYTES


def test_ascii_text_is_split_as_any_text():
    marks = ["a", "Z", "7", " ", "\t", "\n", "\x1c", "\x00", "'", "s", "ll", "_", "."]
    for parts in product(marks, repeat=4):
        text = "".join(parts)
        assert bpe.ASCII_SPLIT.findall(text) == bpe.SPLIT.findall(text), repr(text)
