"""Secrets in text: fixed patterns, and a character network for what they miss.

Patterns find assignments, access keys and long hex strings. Every other long run of
key characters is a candidate for a small convolutional network that sees the
candidate and the text around it. Its threshold is the highest that still
finds a given share of labelled secrets.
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
from tracewise.llm.labelled_findings import labelled_finding

KINDS = ["assign", "access", "hex", "network"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
# Whole runs of the allowed characters, so a minimum length in the pattern finds the same as one after it.
ACCESS, HEX = re.compile("AKIA[A-Z0-9]{16,}"), re.compile("[0-9a-f]{24,}")
CANDIDATE = re.compile("[A-Za-z0-9+/_=-][A-Za-z0-9+/_.=-]{14,}[A-Za-z0-9+/_=-]")
MIN_VALUE = 6

AROUND, WINDOW = 16, 56  # characters seen: before and after, and of a candidate
STEP = 16  # between windows of a long candidate, so that 40 characters in a row are always seen together
SEEN = 2 * AROUND + WINDOW
MARKED = bytes(code | 128 for code in range(256))
EMBED, FILTERS, REACH, HIDDEN = 8, 24, 5, 16
EXAMPLES, RECALL = 6000, 0.98


def seen_characters(text: str, start: int, end: int, at: int | None = None) -> bytes:
    """The window of a candidate that starts at ``at``, and its surroundings, as a fixed number of character codes.

    Zeros fill what is missing. Codes from 128 on mark the candidate, so that its edges are known.
    """
    at = start if at is None else at
    stop, low = min(end, at + WINDOW), max(0, at - AROUND)
    raw = text[low:stop + AROUND].encode("ascii", "replace")
    before = max(0, start - low)
    raw = raw[:before] + raw[before:end - low].translate(MARKED) + raw[end - low:]
    return (raw[:at - low].rjust(AROUND, b"\0") + raw[at - low:stop - low].ljust(WINDOW, b"\0")
            + raw[stop - low:].ljust(AROUND, b"\0"))


def windows_of(text: str, start: int, end: int) -> list[bytes]:
    """What is seen of a candidate: overlapping windows that cover all of it."""
    last = max(start, end - WINDOW)
    return [seen_characters(text, start, end, at) for at in (*range(start, last, STEP), last)]


class SecretNetwork:
    """Character vectors, one convolution, the strongest and mean response of each filter, two layers."""

    def __init__(self, seed: int = 10) -> None:
        rng = np.random.default_rng(seed)
        self.layers = [rng.normal(0, .5, (256, EMBED)), rng.normal(0, (REACH * EMBED) ** -.5, (REACH * EMBED, FILTERS)),
                       np.zeros(FILTERS), rng.normal(0, (2 * FILTERS) ** -.5, (2 * FILTERS, HIDDEN)),
                       np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -.5, HIDDEN), np.zeros(1)]
        self.temperature, self.threshold = 1.0, 0.5

    def _forward(self, codes: np.ndarray):
        vectors, kernel, kernel_bias, inner, inner_bias, outer, outer_bias = self.layers
        spread = np.lib.stride_tricks.sliding_window_view(vectors[codes], REACH, axis=1)
        spread = spread.transpose(0, 1, 3, 2).reshape(len(codes), -1, REACH * EMBED)
        maps = np.maximum(0, spread @ kernel + kernel_bias)
        pooled = np.hstack([maps.max(axis=1), maps.mean(axis=1)])
        hidden = np.maximum(0, pooled @ inner + inner_bias)
        return spread, maps, pooled, hidden, hidden @ outer + outer_bias

    def score(self, seen: list[bytes]) -> np.ndarray:
        """The calibrated probability that each candidate is a secret."""
        codes = np.frombuffer(b"".join(seen), np.uint8).reshape(-1, SEEN)
        parts = [self._forward(codes[at:at + 512])[-1] for at in range(0, len(codes), 512)]
        return 1 / (1 + np.exp(-np.concatenate([np.zeros(0), *parts]) / self.temperature))

    def _slopes(self, codes: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss for all layers."""
        vectors, kernel, _, inner, _, outer, _ = self.layers
        spread, maps, pooled, hidden, logits = self._forward(codes)
        error = (1 / (1 + np.exp(-logits)) - truth) / len(truth)
        to_hidden = np.outer(error, outer) * (hidden > 0)
        to_pooled = to_hidden @ inner.T
        to_maps = np.repeat(to_pooled[:, None, FILTERS:] / maps.shape[1], maps.shape[1], axis=1)
        rows, filters = np.ogrid[:len(codes), :FILTERS]
        to_maps[rows, maps.argmax(axis=1), filters] += to_pooled[:, :FILTERS]
        to_maps *= maps > 0
        flat = to_maps.reshape(-1, FILTERS)
        to_spread = (flat @ kernel.T).reshape(len(codes), -1, REACH, EMBED)
        to_vectors = np.zeros_like(vectors)
        for shift in range(REACH):
            np.add.at(to_vectors, codes[:, shift:shift + to_spread.shape[1]], to_spread[:, :, shift])
        return [to_vectors, spread.reshape(-1, REACH * EMBED).T @ flat, flat.sum(axis=0), pooled.T @ to_hidden,
                to_hidden.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]

    def fit(self, codes: np.ndarray, truth: np.ndarray, epochs: int = 6, rate: float = 5e-3) -> None:
        """Train with Adam."""
        rng, step = np.random.default_rng(11), 0
        means, squares = ([np.zeros_like(layer) for layer in self.layers] for _ in range(2))
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(truth)), len(truth) // 128 + 1):
                step += 1
                for layer, slope, mean, square in zip(self.layers, self._slopes(codes[rows], truth[rows]), means, squares):
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope ** 2 - square)
                    layer -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)

    def calibrate(self, codes: np.ndarray, firsts: np.ndarray, truth: np.ndarray, recall: float) -> None:
        """Set the temperature by likelihood and the threshold by the share of secrets to find.

        A candidate counts by its highest window; ``firsts`` are the places of the first ones.
        """
        logits = np.maximum.reduceat(self._forward(codes)[-1], firsts)
        sign = 2 * truth - 1
        self.temperature = float(min(np.geomspace(0.3, 10, 50),
                                     key=lambda t: np.logaddexp(0, -sign * logits / t).mean()))
        found = 1 / (1 + np.exp(-logits[truth == 1] / self.temperature))
        self.threshold = float(np.quantile(found, 1 - recall, method="lower"))


@lru_cache(maxsize=1)
def train_secret_network(examples: int = EXAMPLES, recall: float = RECALL) -> SecretNetwork:
    """Train on labelled findings, and calibrate on a fifth of them that training leaves out."""
    rng = random.Random(12)
    rows = [labelled_finding(rng) for _ in range(examples)]
    windows = [windows_of(t, s, e) for t, s, e, _ in rows]
    codes = np.frombuffer(b"".join(w for seen in windows for w in seen), np.uint8).reshape(-1, SEEN)
    firsts = np.cumsum([0, *map(len, windows)])
    truth = np.array([secret for *_, secret in rows], float)
    network, held = SecretNetwork(), examples // 5
    network.fit(codes[firsts[held]:], np.repeat(truth, np.diff(firsts))[firsts[held]:])
    network.calibrate(codes[:firsts[held]], firsts[:held], truth[:held], recall)
    return network


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """What the fixed patterns find: start, number of the kind, end."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= MIN_VALUE]
    spans += [(m.start(), kind, m.end()) for kind, pattern in ((1, ACCESS), (2, HEX)) for m in pattern.finditer(text)]
    return sorted(spans)


def find_secrets(texts: list[str], network: SecretNetwork) -> list[tuple[list, list]]:
    """For each text, the spans of the patterns, and all spans with those the network adds.

    The network judges every candidate in what the patterns' spans leave of a text, also right beside
    them. All candidates of a batch are judged together.
    """
    results, asked, seen = [], [], []
    for number, text in enumerate(texts):
        base = pattern_spans(text)
        results.append((base, list(base)))
        at = 0
        for start, _, end in [*base, (len(text), 0, len(text))]:
            for m in CANDIDATE.finditer(text, at, max(at, start)):
                windows = windows_of(text, m.start(), m.end())
                asked += [(number, m.start(), m.end())] * len(windows)
                seen += windows
            at = max(at, end)
    found = {candidate for candidate, score in zip(asked, network.score(seen)) if score >= network.threshold}
    for number, start, end in found:
        results[number][1].append((start, 3, end))
    return [(base, sorted(spans)) for base, spans in results]


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def secrets(spark: SparkSession, text_col: str, network: SecretNetwork | None = None):
    """A column with the secrets of each text; null counts as empty.

    ``base`` and ``spans`` list spans as ``kind:start:end`` (characters, end exclusive), in order of the start,
    then the kind: those of the patterns, and all. The counts are those of the patterns by kind.
    """
    shared = spark.sparkContext.broadcast(network or train_secret_network())
    bound_batches(spark)

    @F.arrow_udf("struct<n_assign: long, n_access: long, n_hex: long, base: string, spans: string>")
    def scan(texts: pa.Array) -> pa.Array:
        found = find_secrets([t or "" for t in texts.to_pylist()], shared.value)
        counts = [pa.array([sum(s[1] == kind for s in base) for base, _ in found], pa.int64()) for kind in range(3)]
        lists = [pa.array([_listed(row[which]) for row in found], pa.string()) for which in range(2)]
        return pa.StructArray.from_arrays([*counts, *lists], ["n_assign", "n_access", "n_hex", "base", "spans"])

    return scan(F.col(text_col))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document."""
    docs = read(spark, tables_dir, "documents")
    return docs.select("doc_id", secrets(spark, "text").alias("found")).select(
        "doc_id", "found.n_assign", "found.n_access", "found.n_hex",
        F.sha2(F.col("found.base").cast("binary"), 256).alias("base_sha256"), "found.spans")
