"""Benchmark passages against a plain search for every window."""

from __future__ import annotations

import hashlib
import random
import re

from tracewise.llm.decontamination import (PassageIndex, contaminated_documents, find_passages,
                                           without_passages, words_of)


def plain_words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def plain_search(text, items, window=10):
    words, hit, names = plain_words(text), set(), set()
    places = {}
    for name, item in items:
        w = plain_words(item)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            places.setdefault(tuple(w[i:i + window]), set()).add(str(name))
    for size in {len(p) for p in places}:
        for i in range(len(words) - size + 1):
            if found := places.get(tuple(words[i:i + size])):
                hit |= set(range(i, i + size))
                names |= found
    return len(words), len(hit), sorted(names)


def test_automaton_finds_every_window():
    rng = random.Random(4)
    for _ in range(300):
        size = rng.choice([2, 3, 5])
        items = [(str(n), " ".join(rng.choices("abc", k=rng.randrange(0, 9)))) for n in range(5)]
        index = PassageIndex([(n, t.encode()) for n, t in items], window=size)
        text = " ".join(rng.choices("abcd", k=40))
        spans, names = index.scan(words_of(text.encode()))
        assert (40, sum(e - s for s, e in spans), sorted(names)) == plain_search(text, items, size)
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_whole_table(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").collect()
    items = spark.read.parquet(f"{tables}/benchmark.parquet").select("item_id", "text").collect()
    want = []
    for d in docs:
        n_words, n_hit, names = plain_search(d.text, items)
        want.append((d.doc_id, n_words, n_hit, len(names),
                     hashlib.sha256(",".join(names).encode()).hexdigest(), n_hit > 0))
    got = sorted(map(tuple, contaminated_documents(spark, tables).collect()))
    assert got == sorted(want)
    assert 0 < sum(r[-1] for r in got) < len(got)


ITEMS = [(1, "one two three four five six seven eight nine ten eleven"), (2, "short ITEM"), (3, None),
         (4, ""), (None, "one two three four five six seven eight nine ten"), (2, "été, été")]


def test_odd_rows_and_several_indexes(spark, documents):
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    docs = documents([(1, "x short, item y"), (2, None), (3, ""), (None, "été été"), (5, "short"),
                      (5, "zero " + ITEMS[0][1]), (5, "zero " + ITEMS[0][1]),
                      (6, "short item " * 60_000)], extra="id spans items file at")
    want = sorted([(1, 4, 2, ["2"]), (2, 0, 0, []), (3, 0, 0, []), (0, 2, 2, ["2"]), (5, 1, 0, []),
                   (5, 12, 11, ["", "1"]), (5, 12, 11, ["", "1"]), (6, 120_000, 120_000, ["2"])])
    for size in (1_000_000, 60):
        got = find_passages(docs, items, max_index_bytes=size).collect()
        assert sorted((r.id or 0, r.n_words, r.n_hit, r["items"]) for r in got) == want
    assert find_passages(docs, items.limit(0)).filter("n_hit > 0").count() == 0
    assert find_passages(documents([]), items).count() == 0


def test_passages_are_cut_out(spark, documents):
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    filler = "these words stay where they are whatever else happens to the text around them"
    docs = documents([(1, f"{filler}. {ITEMS[0][1].upper()}! {filler}"), (2, filler), (3, ITEMS[0][1]),
                      (4, None), (5, "")], extra="row clean file")
    clean = without_passages(docs, items)
    assert clean.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in clean.collect() if r.doc_id != 4) == [
        (1, f"{filler}. ! {filler}"), (2, filler), (5, "")]
    assert clean.filter("doc_id = 4 and text is null").count() == 1
