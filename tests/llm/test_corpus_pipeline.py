"""The stages one after another on the bundled tables."""

from __future__ import annotations

import corpus_pipeline
from tracewise.llm.common import read, stored
from tracewise.llm.decontamination import find_passages


def test_stages_pass_on_whole_documents(spark, tables):
    docs = read(spark, tables, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), name)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0]
    assert counts[1] < counts[0] and counts[2] < counts[1]
    assert find_passages(docs, read(spark, tables, "benchmark")).filter("n_hit > 0").count() == 0
    assert docs.filter("n_chars <> char_length(text)").count() == 0
    assert docs.select("text").distinct().count() == docs.count()


def test_run(spark, tables):
    tokens = corpus_pipeline.run(spark, tables)
    assert tokens.filter("not intact or n_tokens <> size(tokens)").count() == 0
    assert tokens.count() > 0
