"""Personal data: patterns against the plain expressions, the random field on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest

from tracewise.llm import personal_data as P
from tracewise.llm.labelled_people import labelled_text

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def luhn(digits):
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else sum(divmod(2 * digit, 10))
    return total % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = "".join(re.findall("[0-9]", m.group()))
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m.group().split("."))
                    or kind == 2 and 16 <= len(digits) <= 19 and luhn(digits)
                    or kind == 3 and 8 <= len(digits) <= 15):
                found.append((kind, m.start(), m.end()))
    return found


def test_patterns_match_the_plain_expressions():
    rng = random.Random(1)
    pieces = ["a", "b.c", "@", "@", ".", "-", " ", "+1", "+49", "(0)", "7", "255", "256", "0001", "1.2.3.4", "1.2.3.4.5",
              "4111 1111 1111 1111", "5500-0000-0000-0004", "x@y.z", "é", "\n", "%", "12345678"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randrange(0, 14)))
        assert P.pattern_spans(text) == plain_spans(text), text


@pytest.fixture(scope="module")
def field():
    return P.train_field()


def found(field, text):
    return [(P.KINDS[k], text[s:e]) for k, s, e in P.find_personal_data([text], field)[0][1]]


def test_made_up_texts_not_trained_on(field):
    """At least five of six tokens of names and numbers are found, and nine of ten of those found are right."""
    rng = random.Random(99)
    rows = [labelled_text(rng) for _ in range(400)]
    right = wrong = missed = 0
    for (text, truth), (_, spans) in zip(rows, P.find_personal_data([t for t, _ in rows], field)):
        want = {i for s, e, _ in truth for i in range(s, e)}
        got = {i for _, s, e in spans for i in range(s, e)}
        right, wrong, missed = right + len(want & got), wrong + len(got - want), missed + len(want - got)
    assert right > 5 * missed and right > 9 * wrong


def test_one_telling_place_is_enough(field):
    """The name and number are made up. Alone, a repeated name tells nothing."""
    telling = "In may Mr. Kolbrent came. And so kolben said that Kolbrent was away, but the Kolbrent went on."
    assert [t for kind, t in found(field, telling) if kind == "name"].count("Kolbrent") == 3
    assert found(field, telling.replace("Mr. ", "the ")) == []
    assert found(field, "It was +49 170 1234567 that is. Then of 0170 1234567 the rest.") == [
        ("phone", "+49 170 1234567"), ("number", "0170 1234567")]


def test_messages_give_exact_marginals_on_chains():
    """Without loops, beliefs equal the sums over all labellings."""
    rng = np.random.default_rng(2)
    field, size = P.SkipChainField(), len(P.LABELS)
    graph = P.Graph(["Ab Cd Ef"], [[]], field.index, grow=True)
    field.weights = [rng.normal(0, 1, (len(set(graph.features)), size)), rng.normal(0, 1, size),
                     rng.normal(0, 1, (size, size)), rng.normal(0, 1, (size, size))]
    before, P.ROUNDS = P.ROUNDS, 60
    try:
        beliefs, _ = field.beliefs(graph)
    finally:
        P.ROUNDS = before
    own = field.weights[1] + graph.added_up(graph.rows, field.weights[0][graph.features])
    want = np.zeros((3, size))
    for labels in product(range(size - 1), repeat=3):
        weight = np.exp(sum(own[i, y] for i, y in enumerate(labels))
                        + sum(field.weights[2][a, b] for a, b in zip(labels, labels[1:])))
        for node, label in enumerate(labels):
            want[node, label] += weight
    assert np.allclose(beliefs, want / want.sum(axis=1, keepdims=True), atol=1e-6)


def test_odd_documents(spark, documents, field):
    """Null and empty texts have nothing; repeated rows stay; very long runs are read in time."""
    rows = [(1, None), (2, ""), (3, "a@b.example"), (3, "a@b.example"), (4, "a" * 300_000), (5, "1" * 300_000),
            (6, "Ab " * 50_000), (7, "." * 100_000 + "@x.y"), (None, "+1 (131) 555-7634")]
    docs = documents(rows, extra="found")
    got = {r.doc_id: r for r in docs.select("doc_id", P.personal_data(spark, "text", field).alias("data")).collect()}
    assert {i: r.data.base for i, r in got.items()} == {
        1: "", 2: "", 3: "email:0:11", 4: "", 5: "", 6: "", 7: "email:0:100004", None: "phone:0:17"}
    assert got[4].data.spans == "" and got[None].data.n_phone == 1
    assert documents([]).select(P.personal_data(spark, "text", field)).count() == 0


def test_query_digests_the_spans(spark, tables):
    row = P.document_personal_data(spark, tables).filter("n_email > 0").first()
    text = spark.read.parquet(f"{tables}/documents.parquet").filter(f"doc_id = {row.doc_id}").first().text
    base = P.listed(plain_spans(text))
    assert row.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
    assert set(base.split(",")) <= set(row.spans.split(","))
