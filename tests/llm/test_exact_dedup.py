"""Exact duplicates against a plain grouping of the same rows."""

from __future__ import annotations

import re
from collections import defaultdict

from tracewise.llm.exact_dedup import (digest_table, duplicate_documents, exact_duplicates,
                                       merged_groups, without_exact_duplicates)

ROWS = [(5, "one  two"), (3, "one two"), (9, "one\t\n two"), (4, "One two"), (7, None), (6, ""),
        (8, " "), (10, "x" * 200_000), (2, "x" * 200_000), (11, "one two"), (3, "one two")]


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(i)
    return sorted((i, min(ids), len(ids)) for ids in groups.values() for i in ids)


def test_groups_equal_texts(documents):
    got = exact_duplicates(documents(ROWS)).collect()
    assert sorted((r.id, r.keep_id, r.group_size) for r in got) == expected(ROWS)
    assert sum(r.kept for r in got) == len({r.digest for r in got})
    assert all(r.id == r.keep_id for r in got if r.kept)


def test_many_copies_over_many_partitions(documents):
    rows = [(i, f"text {i % 7 if i % 3 else 0}") for i in range(900)]
    runs = merged_groups(digest_table(documents(rows).repartition(40)), 40).collect()
    assert len(runs) == 7
    assert sum(r.copies for r in runs) == 900


def test_groups_go_on_across_batches(spark, documents):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        rows = [(i, f"text {i % 13}") for i in range(500)]
        got = exact_duplicates(documents(rows).coalesce(1)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((r.id, r.keep_id, r.group_size) for r in got) == expected(rows)


def test_rows_without_an_id(documents):
    got = exact_duplicates(documents([(None, "a"), (1, "a"), (None, "b"), (None, "b")])).collect()
    assert sorted((str(r.id), str(r.keep_id), r.kept) for r in got) == [
        ("1", "1", True), ("None", "1", False), ("None", "None", False), ("None", "None", True)]


def test_filter_keeps_columns_and_one_row_of_each_text(documents):
    docs = documents(ROWS, extra="id file at digest kept")
    kept = without_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 6, 8, 11]


def test_empty_table(documents):
    assert exact_duplicates(documents([])).count() == 0


def test_whole_table(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    got = duplicate_documents(spark, tables).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got) == expected(docs)
