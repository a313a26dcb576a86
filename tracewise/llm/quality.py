"""Quality classifier: random-indexing word vectors and a small neural network.

Every word has a fixed sparse random vector. The vector of a word is the sum of
the random vectors of its neighbours, over all documents. A document is
described by what its word vectors are on average, and a two-layer network whose
probabilities are calibrated by a temperature decides from that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.llm.common import bound_batches, read, text_bytes
from tracewise.llm.labelled import held_out, labelled_sample

BUCKETS, WIDTH, ENTRIES = 8192, 64, 4  # hashed words, vector length, non-zeros of a random vector
PARTS = 64  # of the table of word vectors, while it is added up
ROWS_PER_CLASS = 10_000  # labelled documents to learn from
THRESHOLD = 0.3
FOLDS, HELD_OUT = 5, 0
PIECE = 1 << 19  # bytes of text that are worked on at once

# Bytes by kind: 0 white space and controls, 1 letters and digits, 2 anything else.
_KIND = np.array([0 if b <= 32 or b == 127 else 1 if b > 127 or chr(b).isalnum() else 2
                  for b in range(256)], np.uint8)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(PIECE + 2, _BASE, np.uint64))
_INVERSE = np.cumprod(np.full(PIECE + 2, np.uint64(pow(int(_BASE), -1, 1 << 64)), np.uint64))


def _random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the non-zeros of each word's random vector."""
    rng = np.random.default_rng(20)
    return rng.integers(0, WIDTH, (BUCKETS, ENTRIES)), rng.choice([-1, 1], (BUCKETS, ENTRIES))


def hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and start of each word. Runs of punctuation are words too."""
    raw = np.frombuffer(text, np.uint8)
    kind = np.r_[np.uint8(0), _KIND[raw], np.uint8(0)]
    edges = np.flatnonzero(kind[1:] != kind[:-1])
    starts, ends = edges[:-1], edges[1:]
    words = kind[starts + 1] != 0
    starts, ends = starts[words], ends[words]
    # Polynomial hashes of all words from one running sum, shifted to the start of each.
    sums = np.r_[np.uint64(0), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _POWERS[:len(raw)])]
    hashes = (sums[ends] - sums[starts]) * _INVERSE[starts]
    return ((hashes * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(51)).astype(np.int64), starts


def pieces(texts: list[bytes]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """Texts joined or cut to pieces of bounded size: the piece, and its parts' texts and starts."""
    parts, owners, size = [], [], 0

    def joined():
        return (b"\n".join(parts), np.array(owners),
                np.cumsum([0, *(len(p) + 1 for p in parts[:-1])]))

    for owner, text in enumerate(texts):
        at = 0
        while at < len(text):
            end = min(len(text), at + PIECE // 2)
            if end < len(text):
                end = max(text.rfind(b" ", at, end), at) + 1 if b" " in text[at + 1:end] else end
            if size + end - at + 1 > PIECE:
                yield joined()
                parts, owners, size = [], [], 0
            parts.append(text[at:end])
            owners.append(owner)
            size += end - at + 1
            at = end
    if parts:
        yield joined()


def _count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The neighbours' random vectors added up for each word, and its count, over one partition."""
    places, signs = _random_vectors()
    total = np.zeros(BUCKETS * (WIDTH + 1), np.int64)
    for batch in batches:
        for piece, _, starts in pieces(batch.column(0).to_pylist()):
            words, at = hashed_words(piece)
            total += np.bincount(words * (WIDTH + 1) + WIDTH, minlength=len(total))
            owner = np.searchsorted(starts, at, "right")
            together = owner[1:] == owner[:-1]
            left, right = words[:-1][together], words[1:][together]
            word, other = np.r_[left, right], np.r_[right, left]
            total += np.bincount((word[:, None] * (WIDTH + 1) + places[other]).ravel(),
                                 signs[other].ravel(), minlength=len(total)).astype(np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(range(PARTS), pa.int32()),
         pa.array([p.tobytes() for p in np.split(total, PARTS)], pa.binary())], ["part", "sums"])


def _add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, sums in zip(*(c.to_pylist() for c in batch.columns)):
            totals[part] = totals.get(part, 0) + np.frombuffer(sums, np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(totals, pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())],
        ["part", "sums"])


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The vector of every hashed word, learned from the neighbours it has in all documents.

    Each partition hands on one table of whole numbers, of fixed size whatever the
    corpus, so sums do not depend on the order of tasks. The result has 2 MB.
    """
    bound_batches(docs.sparkSession)
    tables = docs.select(text_bytes(text_col)).mapInArrow(_count_neighbours, "part int, sums binary")
    rows = tables.repartition(PARTS, "part").mapInArrow(_add_parts, tables.schema).collect()
    total = np.zeros((PARTS, BUCKETS * (WIDTH + 1) // PARTS))
    for row in rows:
        total[row.part] = np.frombuffer(row.sums, np.int64)
    total = total.reshape(BUCKETS, WIDTH + 1)
    sums, counts = total[:, :WIDTH], total[:, WIDTH:]
    vectors = sums / np.maximum(counts, 1) - sums.sum(axis=0) / max(1, counts.sum())
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    places, signs = _random_vectors()
    np.add.at(vectors, (np.arange(BUCKETS)[:, None], places), signs / 4)  # rare words keep an identity
    return vectors.astype(np.float32)


def pooled(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """One row of features per text: mean, spread and neighbour products of its word vectors, and length."""
    width = vectors.shape[1]
    sums, counts = np.zeros((len(texts), 3 * width)), np.zeros((len(texts), 1))
    for piece, owners, starts in pieces(texts):
        words, at = hashed_words(piece)
        if not len(words):
            continue
        part = np.searchsorted(starts, at, "right") - 1
        first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        own = vectors[words]
        beside = np.zeros_like(own)
        beside[1:] = own[1:] * own[:-1]
        beside[first] = 0
        owner = owners[part[first]]
        for block, values in enumerate((own, own * own, beside)):
            np.add.at(sums[:, block * width:(block + 1) * width], owner, np.add.reduceat(values, first))
        np.add.at(counts[:, 0], owner, np.diff(np.r_[first, len(words)]))
    means = sums / np.maximum(counts, 1)
    return np.hstack([means, means[:, 2 * width:].sum(axis=1, keepdims=True), np.log1p(counts) / 4])


@dataclass
class QualityModel:
    """Word vectors, the scaling of the features, the network's layers and the temperature."""

    vectors: np.ndarray
    middle: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        inner, inner_bias, outer, outer_bias = self.layers
        hidden = np.maximum(0, (features - self.middle) / self.scale @ inner + inner_bias)
        return hidden @ outer + outer_bias

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each text is of good quality."""
        logits = self.logits(pooled(texts, self.vectors)) / self.temperature
        return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


def fit(vectors: np.ndarray, features: np.ndarray, labels: np.ndarray, hidden: int = 32,
        epochs: int = 60, rate: float = 3e-3) -> QualityModel:
    """Train the network with Adam on four fifths of the rows and set the temperature on the rest."""
    rng = np.random.default_rng(7)
    order = rng.permutation(len(labels))
    held, used = np.split(order, [len(order) // 5])
    x, y = features[used], labels[used]
    model = QualityModel(vectors, x.mean(axis=0), x.std(axis=0) + 1e-3, [
        rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
        rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)])
    x = (x - model.middle) / model.scale
    layers, step = model.layers, 0
    means, squares = ([np.zeros_like(layer) for layer in layers] for _ in range(2))
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(y)), len(y) // 256 + 1):
            inside = np.maximum(0, x[rows] @ layers[0] + layers[1])
            error = 1 / (1 + np.exp(-np.clip(inside @ layers[2] + layers[3], -30, 30))) - y[rows]
            error /= len(rows)
            back = np.outer(error, layers[2]) * (inside > 0)
            slopes = [x[rows].T @ back + 1e-4 * layers[0], back.sum(axis=0),
                      inside.T @ error + 1e-4 * layers[2], error.sum(keepdims=True)]
            step += 1
            for layer, slope, mean, square in zip(layers, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                layer -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    if len(held):
        logits, truth = model.logits(features[held]), 2 * labels[held] - 1
        choices = np.geomspace(0.5, 20, 60)
        model.temperature = float(min(
            choices, key=lambda t: np.logaddexp(0, -truth * logits / t).mean()))
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame,
                        rows_per_class: int = ROWS_PER_CLASS) -> QualityModel:
    """Learn word vectors from all of ``docs`` and the network from a bounded sample of ``labels``.

    Only texts are inputs. Without labels of both kinds the model scores every
    text by the one kind it knows, or one half.
    """
    vectors = word_vectors(docs)
    sample = labelled_sample(docs, labels, "quality", rows_per_class, FOLDS, HELD_OUT, "quality")
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    @F.arrow_udf("array<float>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(list(pooled(texts.to_pylist(), shared.value).astype(np.float32)),
                        pa.list_(pa.float32()))

    rows = sample.select("doc_id", "label", features(text_bytes("text")).alias("x")).toArrow()
    rows = rows.sort_by([("doc_id", "ascending")])
    x = np.array(rows["x"].to_pylist(), float).reshape(len(rows), 3 * WIDTH + 2)
    y = rows["label"].to_numpy().astype(float)
    if len(y) < 2:
        return QualityModel(vectors, np.zeros(x.shape[1]), np.ones(x.shape[1]), [
            np.zeros((x.shape[1], 1)), np.zeros(1), np.zeros(1), np.zeros(1)])
    return fit(vectors, x, y)


def quality_score(spark: SparkSession, model: QualityModel, text_col: str = "text"):
    """A column with the probability that a text is good. Null texts count as empty."""
    shared = spark.sparkContext.broadcast(model)
    bound_batches(spark)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts.to_pylist()), pa.float64())

    return score(text_bytes(text_col))


def good_documents(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns as they were, that the model scores at least ``threshold``."""
    score = quality_score(docs.sparkSession, model)
    return docs.select(F.struct("*").alias("row"), score.alias("score")).filter(
        F.col("score") >= threshold).select("row.*")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, and whether its label was kept from training."""
    docs = read(spark, tables_dir, "documents")
    model = train_quality_model(docs, read(spark, tables_dir, "labels"))
    return docs.select("doc_id", held_out("doc_id", FOLDS, HELD_OUT).alias("held_out"),
                       quality_score(spark, model).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
