"""Turn a raw document table into packed training sequences.

Five stages, each written as Parquet before the next one reads it: drop low-quality documents, keep
one document of every group of near copies, cut passages that an earlier document has, repeat
documents to the sources' target weights in training order, and pack their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import prepare, read_table, stored, unused
from eventlens.llm.mixing import training_order
from eventlens.llm.near_texts import near_texts
from eventlens.llm.packing import pack_documents, pack_in_order
from eventlens.llm.passages import cut_passages, repeated_passages
from eventlens.llm.quality import THRESHOLD, score_quality, train_quality


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the folder's labels, accepts."""
    model = train_quality(docs, read_table(spark, sf_dir, "labels"))
    score = unused(docs, "__score")
    return score_quality(docs, model, score_col=score).filter(F.col(score) >= THRESHOLD).drop(score)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies."""
    groups = near_texts(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(groups, "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that an earlier one has."""
    cut = cut_passages(docs, repeated_passages(docs))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often and in the order that training takes them."""
    return training_order(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 1024 tokens, in the order of the stored rows."""
    if not docs.inputFiles():  # rows that were never stored have no order to keep
        return pack_documents(docs)
    return pack_in_order(docs.select("doc_id", "text", "_metadata.file_name", "_metadata.row_index"), ["file_name", "row_index"])


STAGES = [("quality", keep_good), ("near_copies", keep_distinct), ("repeated_passages", cut_repeats),
          ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    prepare(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
