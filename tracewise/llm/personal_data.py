"""Personal data in text: fixed patterns, and a skip-chain random field for what they miss.

Patterns find e-mail and network addresses, card and phone numbers. The random field
labels capitalised words and long numbers. Neighbours are linked, as in a chain, and so are
repeated or similar tokens anywhere in a document: a name that one place gives away is found
in all others, and a phone number also where it is written without its prefix. Labels are
inferred by passing messages along all links, of all documents of a batch at once.
"""

from __future__ import annotations

import random
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.llm.common import bound_batches, read
from tracewise.llm.labelled_people import labelled_text

PATTERNS = ["email", "ip", "card", "phone"]
KINDS = [*PATTERNS, "name", "number"]
MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A run of digits that cannot start an address cannot do so from within either.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

CAPITALS = "".join(filter(str.isupper, map(chr, range(0x10000))))
TOKEN = re.compile(rf"(?<!\w)(?:[{CAPITALS}][^\W\d_]*+(?:['’-][^\W\d_]++)*+|[0-9]++(?:[\x20./()-]{{1,2}}[0-9]++)*+)")
NUMBER_DIGITS = range(7, 20)
LABELS = ["other", "name", "number", "address"]  # an address is always one that a pattern found
PATTERN_LABEL = {"email": 3, "ip": 3, "card": 2, "phone": 2}
SEEN = 24  # characters read on both sides of a token
SAME_DIGITS = 7  # numbers that end in as many equal digits are similar
ROUNDS = 6  # of messages
TEXTS, EPOCHS, RATE, DECAY = 600, 80, 0.12, 1e-4
COMMON = 8  # times that training texts must have a feature
SURE = 0.9


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """What the fixed patterns find, in order of their kind, then of the start: kind, start, end."""
    spans, last, at = [], 0, text.find("@")
    while at >= 0:
        start = len(text[last:at].rstrip(MAILBOX)) + last
        domain = DOMAIN.match(text, at + 1) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            spans.append((0, start, last))
        at = text.find("@", last)
    for m in IP.finditer(text):
        if all(len(part) < 4 and int(part or 0) < 256 for part in (p.lstrip("0") for p in m.group().split("."))):
            spans.append((1, m.start(), m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = re.sub("[ -]", "", m.group())
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((2, m.start(), m.end()))
    for m in PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m.group())) <= 15:
            spans.append((3, m.start(), m.end()))
    return spans


def tokens_of(text: str, found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The tokens that can be personal data, in order: start, end, and the label if a pattern gives it, else -1.

    All other words are never personal data; they only separate tokens.
    """
    known, end = [], 0
    for start, stop, kind in sorted((s, -e, k) for k, s, e in found):
        if start >= end:
            end = -stop
            known.append((start, end, PATTERN_LABEL[PATTERNS[kind]]))
    tokens, end = [], 0
    for start, stop, label in [*known, (len(text), len(text), 0)]:
        for m in TOKEN.finditer(text, end, start):
            if not text[m.start()].isdigit() or sum(map(str.isdigit, m.group())) in NUMBER_DIGITS:
                tokens.append((m.start(), m.end(), -1))
        tokens.append((start, stop, label))
        end = stop
    return tokens[:-1]


def described(text: str, start: int, end: int) -> tuple[str, tuple[str, ...]]:
    """What makes a token similar to others, and its features: what is beside it, and its shape."""
    token = text[start:end]
    before, after = text[max(0, start - SEEN):start].split(" "), text[end:end + SEEN].split(None, 1)
    word = before[-2] if len(before) > 1 and not before[-1] else before[-1]
    beside = (word, word[-1:] if not word[-1:].isalnum() else "a", after[0] if after else "", text[end:end + 1])
    if token[0].isalpha():
        shape = "A" if len(token) == 1 else "AA" if token.isupper() else "Aa"
        return token.lower().removesuffix("'s").removesuffix("’s"), (*beside, shape)
    digits = "".join(filter(str.isdigit, token))
    return digits[-SAME_DIGITS:], (*beside, str(len(digits)), re.sub("[0-9]+", "9", token)[:9])


class Graph:
    """The tokens of many texts, their features and links."""

    def __init__(self, texts: list[str], found: list[list[tuple[int, int, int]]], index: list[dict[str, int]],
                 grow: bool = False) -> None:
        """``index`` numbers the features by kind; unknown ones are left out, or added if it may ``grow``."""
        places, known, rows, features, chain, skips = [], [], [], [], [], []
        node = size = 0
        for number, (text, spans) in enumerate(zip(texts, found)):
            last_end, first, latest = -9, {}, {}
            for start, end, label in tokens_of(text, spans):
                key, values = described(text, start, end)
                if label < 0:
                    for numbers, value in zip(index, values):
                        feature = numbers.get(value)
                        if feature is None and grow:
                            feature = numbers[value] = size
                            size += 1
                        if feature is not None:
                            rows.append(node)
                            features.append(feature)
                if start - last_end <= 3 and not any(map(str.isalnum, text[last_end:start])):
                    chain.append(node - 1)
                before = latest.get(key)
                if before is None:
                    first[key] = node
                else:
                    skips += (before, node)
                    if first[key] != before:
                        skips += (first[key], node)
                latest[key], last_end = node, end
                places += (number, start, end)
                known.append(label)
                node += 1
        self.places, self.known = np.array(places, int).reshape(-1, 3), np.array(known, int)
        self.rows, self.features = np.array(rows, int), np.array(features, int)
        chained = np.array(chain, int)
        self.links = np.concatenate([np.stack([chained, chained + 1], axis=1), np.array(skips, int).reshape(-1, 2)])
        self.chained = len(chain)

    def added_up(self, nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The sum of the values at each node."""
        return np.stack([np.bincount(nodes, column, len(self.places)) for column in values.T], axis=1)


class SkipChainField:
    """Weights of features and of pairs of labels: of neighbours, and of similar tokens."""

    def __init__(self) -> None:
        self.index: list[dict[str, int]] = [{} for _ in range(6)]
        size = len(LABELS)
        self.weights = [np.zeros((0, size)), np.zeros(size), np.zeros((size, size)), np.zeros((size, size))]

    def beliefs(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each label for each token, and of each pair of labels for each link."""
        features, bias, chain, skip = self.weights
        own = bias + graph.added_up(graph.rows, features[graph.features])
        own[:, LABELS.index("address")] = -50
        given = np.flatnonzero(graph.known >= 0)
        own[given] = -50
        own[given, graph.known[given]] = 0
        left, right = graph.links.T
        kinds = [slice(0, graph.chained), slice(graph.chained, len(left))]
        pairs = [np.exp(chain), np.exp(skip + skip.T)]
        forward, back = np.zeros((2, len(left), len(LABELS)))

        def sent(source: np.ndarray, returned: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
            values = total[source] - returned
            values = np.exp(values - values.max(axis=1, keepdims=True))
            values = np.log(np.concatenate([values[kind] @ table for kind, table in zip(kinds, tables)]) + 1e-30)
            return values - values.max(axis=1, keepdims=True)

        total = own
        for _ in range(ROUNDS if len(left) else 0):
            forward, back = (0.5 * (forward + sent(left, back, pairs)),
                             0.5 * (back + sent(right, forward, [p.T for p in pairs])))
            total = own + graph.added_up(right, forward) + graph.added_up(left, back)
        nodes = np.exp(total - total.max(axis=1, keepdims=True))
        joint = (total[left] - back)[:, :, None] + (total[right] - forward)[:, None, :]
        joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
        for kind, table in zip(kinds, pairs):
            joint[kind] *= table
        return nodes / nodes.sum(axis=1, keepdims=True), joint / joint.sum(axis=(1, 2), keepdims=True)

    def fit(self, texts: list[str], truth: list[list[tuple[int, int, str]]]) -> None:
        """Raise the likelihood of the labels by Adam steps; messages stand in for exact probabilities."""
        graph = Graph(texts, [pattern_spans(t) for t in texts], self.index, grow=True)
        labels = np.maximum(graph.known, 0)
        for node, (number, start, end) in enumerate(graph.places.tolist()):
            for low, high, kind in truth[number]:
                if low < end and start < high and graph.known[node] < 0:
                    labels[node] = LABELS.index(kind)
        times = np.bincount(graph.features)
        common = np.flatnonzero(times >= COMMON)
        renumbered = np.full(len(times), -1)
        renumbered[common] = np.arange(len(common))
        self.index = [{value: int(renumbered[i]) for value, i in numbers.items() if renumbered[i] >= 0}
                      for numbers in self.index]
        stay = renumbered[graph.features] >= 0
        graph.rows, graph.features = graph.rows[stay], renumbered[graph.features[stay]]
        self.weights[0] = np.zeros((len(common), len(LABELS)))
        wanted = np.eye(len(LABELS))[labels]
        left, right = graph.links.T
        both = wanted[left][:, :, None] * wanted[right][:, None, :]
        means, squares = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, EPOCHS + 1):
            nodes, joint = self.beliefs(graph)
            missing, pairs = wanted - nodes, both - joint
            slopes = [np.stack([np.bincount(graph.features, column[graph.rows], len(common))
                                for column in missing.T], axis=1), missing.sum(axis=0),
                      pairs[:graph.chained].sum(axis=0), pairs[graph.chained:].sum(axis=0)]
            slopes[3] = slopes[3] + slopes[3].T
            for weight, slope, mean, square in zip(self.weights, slopes, means, squares):
                slope = slope / len(texts) - DECAY * weight
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                weight += RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)


@lru_cache(maxsize=1)
def train_field(texts: int = TEXTS) -> SkipChainField:
    """Train on made-up labelled texts."""
    rng = random.Random(21)
    rows = [labelled_text(rng) for _ in range(texts)]
    field = SkipChainField()
    field.fit([text for text, _ in rows], [truth for _, truth in rows])
    return field


def find_personal_data(texts: list[str], field: SkipChainField, sure: float = SURE
                       ) -> list[tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]]:
    """For each text, the spans of the patterns, and all spans with those that the field adds.

    Spans are (kind, start, end) in order. Neighbours with the same label are one span, which counts
    if the field is ``sure`` of one of them.
    """
    base = [pattern_spans(text) for text in texts]
    graph = Graph(texts, base, field.index)
    result = [(spans, list(spans)) for spans in base]
    if not len(graph.places):
        return result
    beliefs, _ = field.beliefs(graph)
    label = np.where(graph.known < 0, beliefs.argmax(axis=1), 0)
    left = graph.links[:graph.chained, 0]
    joined = np.zeros(len(label), bool)
    joined[left[label[left] == label[left + 1]] + 1] = True
    firsts = np.flatnonzero(~joined)
    lasts = np.append(firsts[1:], len(label)) - 1
    best = np.maximum.reduceat(beliefs.max(axis=1), firsts)
    chosen = (label[firsts] > 0) & (best >= sure)
    for first, last in zip(firsts[chosen], lasts[chosen]):
        number, start, _ = graph.places[first].tolist()
        result[number][1].append((KINDS.index(LABELS[label[first]]), start, int(graph.places[last, 2])))
    return [(spans, sorted(more)) for spans, more in result]


def listed(spans: list[tuple[int, int, int]]) -> str:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def personal_data(spark: SparkSession, text_col: str, field: SkipChainField | None = None):
    """A column with the personal data of each text; null counts as empty.

    ``base`` and ``spans`` list spans as ``kind:start:end`` (characters, end exclusive) in order of the
    kind, then the start: those of the patterns, and all. The counts are those of the patterns.
    """
    shared = spark.sparkContext.broadcast(field or train_field())
    bound_batches(spark)

    @F.arrow_udf("struct<n_email: long, n_ip: long, n_card: long, n_phone: long, base: string, spans: string>")
    def scan(texts: pa.Array) -> pa.Array:
        found = find_personal_data([t or "" for t in texts.to_pylist()], shared.value)
        counts = [pa.array([sum(s[0] == kind for s in base) for base, _ in found], pa.int64())
                  for kind in range(len(PATTERNS))]
        lists = [pa.array([listed(row[which]) for row in found], pa.string()) for which in range(2)]
        return pa.StructArray.from_arrays([*counts, *lists], [*(f"n_{kind}" for kind in PATTERNS), "base", "spans"])

    return scan(F.col(text_col))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document."""
    docs = read(spark, tables_dir, "documents")
    return docs.select("doc_id", personal_data(spark, "text").alias("found")).select(
        "doc_id", "found.n_email", "found.n_ip", "found.n_card", "found.n_phone",
        F.sha2(F.col("found.base").cast("binary"), 256).alias("base_sha256"), "found.spans")
