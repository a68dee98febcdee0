"""Labelled samples for the text classifiers and the split into training and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS == 0, F.lit(False))


def training_labels(labels: DataFrame, label: str, limit: int | None = None, id_col: str = "doc_id") -> DataFrame:
    """Ids (``__id``) and 0/1 labels (``__y``) to learn from, one row per id.

    With a ``limit`` they are a sample, even over the ids: those with the smallest hashes.  Ids with contradictory labels
    and held-out ids are left out.
    """
    known = (labels.filter(F.col(label).isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(F.col(id_col)))
             .groupBy(F.col(id_col).alias("__id"))
             .agg(F.min(label).alias("__y"), F.max(label).alias("__y2")).filter("__y = __y2").select("__id", F.col("__y").cast("int").alias("__y")))
    if limit is not None:  # few narrow rows, so the sample is sent to every task that reads texts
        known = F.broadcast(known.orderBy(F.xxhash64("__id"), "__id").limit(limit))
    return known


def whole_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id`` and ``text`` (binary, null as empty)."""
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts (binary, null as empty) and 0/1 labels ``y`` of the documents in :func:`training_labels`."""
    known = training_labels(labels, label, limit, id_col)
    return (whole_texts(docs, id_col, text_col).join(known, F.col("id") == F.col("__id"))
            .select("id", "text", F.col("__y").alias("y")))
