"""Classifiers judged by labels they have not seen, on texts made up for the test."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from tracewise.llm import quality, toxicity
from tracewise.llm.labelled import held_out, labelled_sample

# Invented words stand for insults.
INSULTS = ["grumblax", "snorvik", "plimwit", "drozzle"]
WORDS = ["the", "river", "runs", "quickly", "under", "old", "bridges", "while", "people", "walk", "home",
         "through", "green", "fields", "and", "talk", "about", "weather", "music", "bread"]


def texts(n):
    """Rows of (id, text, good, toxic)."""
    rng = random.Random(6)
    rows = []
    for i in range(n):
        words = rng.choices(WORDS, k=rng.randrange(20, 200))
        good, toxic = i % 4 != 0, i % 5 == 1
        if toxic:
            for at in rng.sample(range(len(words)), 3):
                words[at] = rng.choice(INSULTS)
        if not good:
            words = [w.upper() + "!!" for w in words] if i % 8 else words[:1] * len(words)
        rows.append((i, " ".join(words) + ".", int(good), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = texts(900)
    odd = [(None, None), (2_000, ""), (2_001, "river " * 200_000), (2_002, "\0\t\n"), (3, rows[3][1])]
    spark.createDataFrame([(i, t, "x") for i, t, *_ in rows] + [(i, t, None) for i, t in odd],
                          "doc_id long, text string, score string").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(i, g, t) for i, _, g, t in rows] + [(None, None, 1), (7, 1, None), (2_000, 1, 0)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("module, label, folds, fold", [(quality, 2, 5, 0), (toxicity, 3, 3, 1)])
def test_held_out_accuracy(spark, corpus, module, label, folds, fold):
    truth = {row[0]: row[label] for row in texts(900)}
    got = module.scored_documents(spark, corpus).collect()
    assert len(got) == 905
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == fold)
               for r in got if r.doc_id is not None)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= module.THRESHOLD) for r in got)
    unseen = [r.predicted == truth[r.doc_id] for r in got if r.held_out and r.doc_id in truth]
    assert len(unseen) > 100 and np.mean(unseen) > 0.97


@pytest.mark.parametrize("module, label", [(quality, "quality"), (toxicity, "toxic")])
def test_held_out_rows_of_the_labels_table(spark, data_root, module, label):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(f"{label} IS NOT NULL")
    counts = {(r[label], r.predicted): r["count"] for r in module.scored_documents(spark, folder).filter(
        "held_out").join(labels, "doc_id").groupBy(label, "predicted").count().collect()}
    right, wrong, missed = counts[1, 1], counts.get((0, 1), 0), counts.get((1, 0), 0)
    print(label, counts)
    assert right + missed > 50
    assert right / (right + missed) > 0.8 and right / (right + wrong) > 0.8


def test_telling_words_that_ordinary_texts_also_have(spark):
    # Invented words again: endings vary, and every third ordinary text has one of them.
    rng, rows = random.Random(8), []
    for i in range(900):
        words = rng.choices(WORDS, k=rng.randrange(100, 400))
        toxic = i % 5 == 1
        for at in rng.sample(range(len(words)), len(words) // 25 if toxic else i % 3 == 0):
            words[at] = "snorv" + rng.choice(["ik", "ate", "ing", "o"])
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(docs, docs)
    unseen = [(model.score(t.encode()) >= toxicity.THRESHOLD) == bool(toxic) for i, t, toxic in rows
              if zlib.crc32(str(i).encode()) % 3 == 1]
    assert len(unseen) > 200 and np.mean(unseen) > 0.97


def test_no_documents_or_labels(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    labels = spark.read.parquet(f"{corpus}/labels.parquet")
    for d, known in ((docs, labels.limit(0)), (docs.limit(0), labels)):
        good = quality.train_quality_model(d, known)
        assert quality.good_documents(d, good).columns == docs.columns
        assert good.score([b"the river", b""]).tolist() == [0.5, 0.5]
        assert toxicity.train_toxicity_model(d, known).score(b"grumblax") == 0


def test_sample_is_bounded_and_leaves_out_the_test_fold(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    labels = spark.read.parquet(f"{corpus}/labels.parquet")
    sample = labelled_sample(docs, labels, "toxic", 20, 3, 1, "test")
    assert sample.filter(held_out("doc_id", 3, 1)).count() == 0
    assert sample.select("doc_id").distinct().count() == 40


def test_word_vectors_ignore_how_rows_are_dealt(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    assert np.array_equal(quality.word_vectors(docs.repartition(7)), quality.word_vectors(docs.coalesce(1)))


def test_words_are_the_same_in_any_piece():
    text = "Été, the  river!! runs".encode()
    words, starts = quality.hashed_words(text)
    assert [text[s:].split()[0][:3] for s in starts] == ["Ét".encode(), b",", b"the", b"riv", b"!!", b"run"]
    again, _ = quality.hashed_words(b"x y " * 50 + text)
    assert again[-6:].tolist() == words.tolist()
    long = [b"river " * 200_000, b"", b"a" * 2_000_000]
    assert sum(len(p) for p, _, _ in quality.pieces(long)) >= sum(map(len, long))
    assert all(len(p) <= quality.PIECE for p, _, _ in quality.pieces(long))
