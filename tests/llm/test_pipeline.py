"""Every stage of the corpus pipeline takes effect on what the one before it kept."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from eventlens.llm.common import prepare, read_table, stored
from eventlens.llm.near_texts import near_texts
from eventlens.llm.passages import repeated_passages


def test_stages_one_by_one(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    prepare(spark)
    docs = read_table(spark, base, "documents").withColumn("__id", F.lit("a column that stages must not trip over"))
    labels = read_table(spark, base, "labels").select("doc_id", "quality")
    kept = {"raw": stored(docs)}
    for before, (name, stage) in zip(["raw", *(n for n, _ in pipeline.STAGES)], pipeline.STAGES):
        kept[name] = stored(stage(spark, kept[before], base))
    counts = {name: df.count() for name, df in kept.items()}
    assert all(kept[name].columns == docs.columns for name, _ in pipeline.STAGES[:-1])

    shares = (docs.select("doc_id").join(labels, "doc_id").join(kept["quality"].select("doc_id", F.lit(1).alias("in")), "doc_id", "left")
              .groupBy("quality").agg(F.avg(F.coalesce("in", F.lit(0)))).collect())
    shares = dict(map(tuple, shares))
    assert shares[1] > 0.95 and shares[0] < 0.2
    assert counts["raw"] > counts["quality"] > counts["near_copies"] >= counts["repeated_passages"] > 0
    assert near_texts(kept["near_copies"]).filter("doc_id <> component_id").count() == 0

    again = repeated_passages(kept["repeated_passages"]).count()
    assert again < 0.1 * repeated_passages(kept["near_copies"]).count()

    order = [r.doc_id for r in kept["mix"].select("doc_id", "_metadata.file_name", "_metadata.row_index")
             .orderBy("file_name", "row_index").collect()]
    packed = kept["pack"].filter("piece = 0").select("doc_id", "sequence_id").collect()
    assert sorted(order) == sorted(r.doc_id for r in packed)
    ends = kept["pack"].groupBy("sequence_id").agg(F.max(F.col("offset") + F.col("length")), F.sum("length")).collect()
    assert all(end == size <= 1024 for _, end, size in ends)
