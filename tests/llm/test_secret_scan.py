"""Secrets in texts made up for the test; none of them is real."""

from __future__ import annotations

import hashlib
import random
import re
import uuid

from tracewise.llm.labelled_findings import labelled_finding
from tracewise.llm.secret_scan import (document_secrets, find_secrets, pattern_spans, secrets, seen_characters,
                                       train_secret_network)


def plain_spans(text):
    """The patterns without any short cut: match first, then drop what is too short."""
    assign = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    found = []
    for kind, (pattern, least) in enumerate([(assign, 6), ("AKIA[A-Z0-9]+", 20), ("[0-9a-f]+", 24)]):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text)
                  if len(m[2] if kind == 0 else m[0]) >= least]
    return sorted(found)


def test_patterns():
    rng = random.Random(13)
    parts = ["password", "Token", "api_key", "APIKEY", "secret", "ſecret", "toKen", ":", "=", " ", '"', "'", "ab", "abcdef",
             "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "é", "\n", ".", "-"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=12))
        assert pattern_spans(text) == plain_spans(text)


def test_network_finds_unseen_secrets():
    rng, network = random.Random(14), train_secret_network()
    rows = [labelled_finding(rng) for _ in range(1500)]
    score = network.score([seen_characters(t, s, e) for t, s, e, _ in rows]) >= network.threshold
    truth = [secret for *_, secret in rows]
    assert sum(s for s, t in zip(score, truth) if t) > 0.95 * sum(truth)
    assert sum(s for s, t in zip(score, truth) if not t) < 0.06 * (len(truth) - sum(truth))


def test_identifiers_are_no_secrets():
    rng, network = random.Random(15), train_secret_network()
    texts = [f"request {uuid.UUID(int=rng.getrandbits(128), version=4)} was served" for _ in range(300)]
    assert sum(bool(spans) for _, spans in find_secrets(texts, network)) < 15


def test_pattern_spans_stay_and_others_are_added():
    token = "ghp_" + "aZ3kQ9xLm2Rt7VbN5cYw8PdF4gHj6KsE1uTq"
    text = f"é password=hunter22 then {token} and nothing else"
    (base, spans), = find_secrets([text], train_secret_network())
    assert base == [(2, 0, 19)] and spans == [(2, 0, 19), (25, 3, 25 + len(token))]


def test_secrets_right_beside_those_of_patterns():
    # Random characters made up for the test.
    token, key = "ghp_" + "aZ3kQ9xLm2Rt7VbN5cYw8PdF4gHj6KsE1uTq", "q8Zr2LxV0nTb7YkW4mJc9HsD1fGp6QaE3uRi5XoB"
    for known, other in (("0123456789abcdef" * 2 + "01234567", token), ("AKIA" + "QWERTYUIOPASDFGH", key)):
        text = f"see /repo/{known}/{other} there"
        (base, spans), = find_secrets([text], train_secret_network())
        (start, _, end), = set(spans) - set(base)
        assert len(base) == 1 and start <= text.index(other) and end == text.index(other) + len(other)


def test_every_part_of_a_long_candidate_counts():
    # A random key made up for the test, in the middle of a path.
    path, key = "/".join(["home", "letters", "summer", "notes", "river", "garden"] * 3), "q8Zr2LxV0nTb7YkW4mJc9HsD1fGp6QaE3uRi5XoB"
    found = find_secrets([f"see {path} there", f"see {path}/{key}/{path} there"], train_secret_network())
    assert [len(spans) for _, spans in found] == [0, 1]


def test_odd_rows(spark, documents):
    docs = documents([(1, None), (1, ""), (None, "token: abcdef"), (3, "password=aaaaaa " * 50_000)], extra="found base")
    got = {r.doc_id: r.found for r in docs.select("doc_id", secrets(spark, "text").alias("found")).collect()}
    assert tuple(got[1]) == (0, 0, 0, "", "")
    assert got[None].base == "assign:0:13" and got[3].n_assign == 50_000
    assert documents([]).select(secrets(spark, "text")).count() == 0


def test_whole_table(spark, tables):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    kinds = ["assign", "access", "hex"]
    for r in document_secrets(spark, tables).collect():
        want = plain_spans(texts[r.doc_id])
        listed = ",".join(f"{kinds[k]}:{s}:{e}" for s, k, e in want)
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == n for _, k, _ in want) for n in range(3)]
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))
