"""Choosing labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewise.llm.common import stored


def held_out(doc_id: Column | str, folds: int, fold: int) -> Column:
    """Whether a document's label is kept for testing: CRC-32 of its id as text, modulo ``folds``."""
    text = F.coalesce((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % folds == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int,
                    folds: int, fold: int, job: str) -> DataFrame:
    """Texts of at most ``rows_per_class`` documents of either label, never held-out ones.

    Returns ``doc_id``, ``text`` and ``label`` (0 or 1). The choice follows a
    hash of the id, so it is the same in every run. Labels are small rows; only
    the chosen ids, which the limit bounds, are sent to the tasks that read texts.
    """
    known = labels.filter(~held_out("doc_id", folds, fold) & F.col(label).isin(0, 1)).groupBy(
        "doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
    order = F.xxhash64(F.col("doc_id").cast("string"))
    chosen = [known.filter(F.col("label") == value).orderBy(order, "doc_id").limit(rows_per_class)
              for value in (0, 1)]
    ids = stored(chosen[0].union(chosen[1]), job)
    return stored(docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id"), job)
