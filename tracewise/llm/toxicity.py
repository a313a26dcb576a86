"""Toxicity by compression distance.

Two zstandard dictionaries are trained on labelled text: one on ordinary text, one on
the passages of toxic texts that are far more frequent there. A window of a document that
compresses better with the second one as well contains such a passage. The bytes saved over
all windows decide, in total and relative to the length of the text, against
thresholds calibrated on labelled text.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.llm.common import bound_batches, read, text_bytes
from tracewise.llm.decontamination import words_of
from tracewise.llm.labelled import held_out, labelled_sample

ROWS_PER_CLASS = 6000  # labelled documents to learn from
FOLDS, HELD_OUT = 3, 1
WINDOW = 56  # bytes
GRAM = 5  # bytes; the shortest string that a dictionary can point at
MIN_TEXTS = 3  # toxic texts that must share a string
MIN_LIFT = 8  # how many times as frequent as in ordinary text a string must be in toxic text
MIN_DEVIATIONS = 2  # by how many standard deviations more toxic texts must have it than chance explains
PART = 3  # bytes; what the ordinary dictionary must not share with toxic passages
LEAD_IN = 32
DICTIONARY_BYTES = 4096
THRESHOLD = 0.7


def grams_of(word: bytes) -> list[bytes]:
    """All strings of ``GRAM`` bytes in a word with a space on both sides."""
    return [word[i:i + GRAM] for i in range(len(word) - GRAM + 1)]


def gram_counts(text: bytes) -> Counter[bytes]:
    """How often each string of ``GRAM`` bytes occurs in the words of a text."""
    counts: Counter[bytes] = Counter()
    for word, times in Counter(words_of(text)).items():
        for gram in grams_of(b" " + word + b" "):
            counts[gram] += times
    return counts


def passages_of(words: list[bytes], grams: set[bytes]) -> set[bytes]:
    """The longest parts of the words that consist of the given grams only."""
    found = set()
    for word in set(words):
        word, start = b" " + word + b" ", None
        for at, gram in enumerate([*grams_of(word), b""]):
            if gram in grams:
                start = at if start is None else start
            elif start is not None:
                found.add(word[start:at + GRAM - 1])
                start = None
    return found


class ToxicityModel:
    """The two dictionaries and the saved bytes, in all and per byte of text, from which a text is toxic."""

    def __init__(self, ordinary: bytes, toxic: bytes, limit: float = 1.0, rate: float = 1e-3) -> None:
        self.ordinary, self.toxic, self.limit, self.rate = ordinary, toxic, limit, rate
        # A known start keeps every window compressible, so that each match found later counts.
        self.lead_in = ordinary[-LEAD_IN:]
        self.plain = self._compressor(ordinary)
        self.informed = self._compressor(toxic + ordinary)

    def __reduce__(self):
        return ToxicityModel, (self.ordinary, self.toxic, self.limit, self.rate)

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        settings = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY, min_match=GRAM, window_log=17, hash_log=14, chain_log=14,
            search_log=4, write_content_size=False, write_checksum=False, write_dict_id=False)
        if len(content) < 8:
            return zstandard.ZstdCompressor(compression_params=settings)
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)

    def saved_bytes(self, text: bytes) -> tuple[int, int]:
        """Bytes that toxic passages save over all windows of a text, and the length of its words.

        Windows end between words; a word longer than a window is one of its own.
        """
        text, at, saved = b" ".join([b"", *words_of(text), b""]), 0, 0
        if not self.toxic:
            return 0, len(text)
        plain, informed, lead_in = self.plain.compress, self.informed.compress, self.lead_in
        while at < len(text) - 1:
            end = text.rfind(b" ", at + 1, at + WINDOW + 1)
            if end < 0:
                end = text.index(b" ", at + 1)
            window = lead_in + text[at:end + 1]
            saved += max(0, len(plain(window)) - len(informed(window)))
            at = end
        return saved, len(text)

    def score(self, text: bytes) -> float:
        """0 for no saving, ``THRESHOLD`` where both calibrated limits are reached, towards 1 beyond them."""
        saved, length = self.saved_bytes(text)
        return 1 - (1 - THRESHOLD) ** min(saved / self.limit, saved / max(length, 1) / self.rate)


def calibrated_limits(saved: np.ndarray, length: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """The saved bytes, in all and per byte of text, that tell most labelled texts apart; the middle of ties."""
    limits, rates = np.arange(1, 33), np.geomspace(1e-5, 0.1, 81)
    share = saved / np.maximum(length, 1)
    right = np.array([[(((saved >= c) & (share >= r)) == toxic).sum() for c in limits] for r in rates])
    best = np.flatnonzero((right == right.max()).any(axis=1))
    rate = best[len(best) // 2]
    best = limits[right[rate] == right.max()]
    return float(best[min(len(best) // 2, 1)]), float(rates[rate])


def train_toxicity_model(docs: DataFrame, labels: DataFrame,
                         rows_per_class: int = ROWS_PER_CLASS) -> ToxicityModel:
    """Build both dictionaries from a bounded sample of labelled texts and calibrate the limits.

    Strings that several toxic texts share and that are far more frequent in toxic than
    in ordinary text make up the toxic passages. A quarter of the sample serves for the calibration only.
    Without toxic labels every text scores zero.
    """
    spark = docs.sparkSession
    sample = labelled_sample(docs, labels, "toxic", rows_per_class, FOLDS, HELD_OUT, "toxicity")
    aside = F.pmod(F.xxhash64("text"), F.lit(4)) == 0  # copies of a text fall on the same side
    texts = sample.filter(~aside).select("label", text_bytes("text").alias("text")).distinct()

    @F.arrow_udf("map<binary, long>")
    def grams(rows: pa.Array) -> pa.Array:
        return pa.array([list(gram_counts(t).items()) for t in rows.to_pylist()], pa.map_(pa.binary(), pa.int64()))

    totals = {r.label: r for r in texts.groupBy("label").agg(
        F.count("*").alias("texts"), F.sum(F.octet_length("text")).alias("bytes")).collect()}
    known = set()
    if len(totals) == 2:
        counted = texts.select("label", F.explode(grams("text")).alias("gram", "times")).groupBy("gram").agg(
            F.sum("label").alias("toxic"), F.count("*").alias("all"),
            F.sum(F.col("times") * F.col("label")).alias("toxic_times"), F.sum("times").alias("times"))
        ordinary_times = F.col("times") - F.col("toxic_times") + 1
        toxic_share = totals[1].texts / (totals[0].texts + totals[1].texts)
        by_chance = F.col("all") * toxic_share
        known = {bytes(r.gram) for r in counted.filter(
            (F.col("toxic") >= MIN_TEXTS)
            & (F.col("toxic_times") >= MIN_LIFT * ordinary_times * (totals[1].bytes / max(totals[0].bytes, 1)))
            & (F.col("toxic") - by_chance >= MIN_DEVIATIONS * F.sqrt(by_chance * (1 - toxic_share)))
        ).select("gram").collect()}
    known_grams = spark.sparkContext.broadcast(known)

    @F.arrow_udf("array<binary>")
    def passages(rows: pa.Array) -> pa.Array:
        return pa.array([list(passages_of(words_of(t), known_grams.value)) for t in rows.to_pylist()],
                        pa.list_(pa.binary()))

    telling = sorted(sorted(map(bytes, row.found)) for row in texts.filter("label = 1").select(
        passages("text").alias("found")).collect())
    found = sorted(set().union(*telling))
    # A zero byte, which no text contains after splitting it into words, keeps passages apart.
    toxic = trained_dictionary([b"\0".join(passages) for passages in telling if passages])

    size = F.octet_length("text")
    at = F.pmod(F.xxhash64("text"), F.greatest(size - 120, F.lit(1))).cast("int") + 1
    cuts = texts.filter("label = 0").select(F.substring("text", at, F.lit(120)).alias("cut")).orderBy(
        F.xxhash64("cut"), "cut").collect()
    cuts = [b" ".join(words_of(bytes(r.cut))[1:-1]) for r in cuts]
    model = ToxicityModel(without_parts(trained_dictionary([c for c in cuts if c]), found), toxic)

    saved = _mapped(spark, model, ToxicityModel.saved_bytes, "array<long>")
    checked = sample.filter(aside).select("label", saved(text_bytes("text")).alias("saved")).select(
        "label", F.col("saved")[0].alias("saved"), F.col("saved")[1].alias("length")).toArrow()
    model.limit, model.rate = calibrated_limits(
        checked["saved"].to_numpy(), checked["length"].to_numpy(), checked["label"].to_numpy() == 1)
    return model


def trained_dictionary(samples: list[bytes]) -> bytes:
    """What zstandard finds most useful in samples of text, whose parts end in zero bytes.

    If all distinct parts fit into the dictionary there is nothing to choose: it holds them all,
    the most frequent last.
    """
    parts = Counter(b"\0".join(samples).split(b"\0"))
    if sum(map(len, parts)) + len(parts) <= DICTIONARY_BYTES or sum(map(len, samples)) < 5 * DICTIONARY_BYTES:
        return b"\0".join(sorted(parts, key=lambda part: (parts[part], part)))
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=64, d=6).as_bytes()


def without_parts(ordinary: bytes, passages: list[bytes]) -> bytes:
    """An ordinary dictionary without the strings of ``PART`` bytes that toxic passages contain.

    With them, it would compress much of a toxic passage by itself and leave little to save. The
    end, from which the known start of all windows is taken, stays.
    """
    parts = {p[i:i + PART] for p in passages for i in range(len(p) - PART + 1)}
    body, end = ordinary[:-LEAD_IN], ordinary[-LEAD_IN:]
    shared = {at + i for at in range(len(body)) if body[at:at + PART] in parts for i in range(PART)}
    return bytes(b for at, b in enumerate(body) if at not in shared) + end


def _mapped(spark: SparkSession, model: ToxicityModel, function, kind: str = "double"):
    """A column function that applies ``function`` of the model to each text."""
    shared = spark.sparkContext.broadcast(model)
    bound_batches(spark)

    arrow_kind = pa.float64() if kind == "double" else pa.list_(pa.int64())

    @F.arrow_udf(kind)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([function(shared.value, t) for t in texts.to_pylist()], arrow_kind)

    return apply


def toxicity_score(spark: SparkSession, model: ToxicityModel, text_col: str = "text"):
    """A column with the toxicity of each text, 0 to 1. Null and empty texts have 0."""
    return _mapped(spark, model, ToxicityModel.score)(text_bytes(text_col))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, and whether its label was kept from training."""
    docs = read(spark, tables_dir, "documents")
    model = train_toxicity_model(docs, read(spark, tables_dir, "labels"))
    return docs.select("doc_id", held_out("doc_id", FOLDS, HELD_OUT).alias("held_out"),
                       toxicity_score(spark, model).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
