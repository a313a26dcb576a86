"""Near duplicates against plain comparison of all fingerprints."""

from __future__ import annotations

import random
import re

import xxhash

from tracewise.llm.simhash import (BKTree, fingerprint, fingerprint_links, near_duplicate_documents,
                                   near_duplicates, without_near_duplicates)


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64)
               if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(values, radius=2):
    """Each value's smallest reachable value."""
    label = {}
    for start in sorted(set(values)):
        if start in label:
            continue
        label[start], open_values = start, [start]
        while open_values:
            at = open_values.pop()
            for v in set(values) - label.keys():
                if (at ^ v).bit_count() <= radius:
                    label[v] = start
                    open_values.append(v)
    return label


def test_fingerprint():
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["The", "été", "a", "x,", "y"], k=n)) for n in (0, 1, 2, 3, 4, 90)]
    for text in [*texts, "\x1f a\x0bb c d", "WORD " * 30_000]:
        assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_tree_finds_what_a_scan_finds():
    rng = random.Random(2)
    values = [rng.getrandbits(10) for _ in range(300)]
    tree = BKTree()
    for v in values:
        tree.add(v)
    for v in values[:50]:
        near = sorted(tree.within(v, 2))
        assert near == [i for i, w in enumerate(values) if (v ^ w).bit_count() <= 2]


def test_links_span_chains_and_crowds(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(63) for _ in range(60)}
    for start in list(values)[:20]:  # long chains of small steps
        for _ in range(12):
            start ^= 1 << rng.randrange(63) | 1 << rng.randrange(63)
            values.add(start)
    frame = spark.createDataFrame([(v,) for v in values], "fp long")
    for radius in (1, 2):
        want = plain_components(values, radius)
        for max_tree in (4000, 3):
            links = fingerprint_links(frame, radius=radius, max_tree=max_tree).collect()
            assert all((r.a ^ r.b).bit_count() <= 2 for r in links)
            joined = {v: v for v in values}

            def root(v):
                while joined[v] != v:
                    v = joined[v]
                return v
            for r in links:
                a, b = sorted((root(r.a), root(r.b)))
                joined[b] = a
            assert {v: root(v) for v in values} == want


def test_whole_table(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs}
    labels = plain_components(prints.values())
    low = {}
    for doc, fp in prints.items():
        low[labels[fp]] = min(doc, low.get(labels[fp], doc))
    got = near_duplicate_documents(spark, tables).collect()
    assert sorted(map(tuple, got)) == sorted((d, f"{fp:016x}", low[labels[fp]])
                                             for d, fp in prints.items())


def test_odd_rows_and_filter(documents):
    rows = [(4, "a b c d"), (2, "A b  c d"), (3, None), (1, ""), (None, "q r s"), (None, "q r s"),
            (None, "t u v w"), (9, "a b c d"), (9, "a b c d")]
    docs = documents(rows, extra="file at row component fingerprint")
    got = {(r.id, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {(4, 2), (2, 2), (9, 2), (3, 1), (1, 1), (None, None)}
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [
        (0, "q r s"), (0, "t u v w"), (1, ""), (2, "A b  c d")]
    assert near_duplicates(documents([])).count() == 0
