"""Mix sources to target weights along a curriculum.

Every source gets a target number of words and a weight schedule over training time.  Integrating
the schedule gives the words the source must have delivered by any time; inverting that demand at
a document's place in its source gives the time at which the document is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventlens.llm.common import prepare, read_table, stored, unused

WEIGHTS = (5.0, 2.0, 1.0)
# How a source's share moves over training, dealt like the weights: +0.5 starts at 1.5 times its
# mean share and ends at half of it, -0.5 the other way round.
SLOPES = (0.5, 0.0, -0.5)
MAX_REPEATS = 3
_BLOCKS = 1024


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights=WEIGHTS, slopes=SLOPES,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words of each source: columns source, source_size, target, slope.

    ``totals`` has one row per source.  Sources in code-point order (null last) take the weights in
    turn and share the words of all sources.  A target stops at ``max_repeats`` times its
    source's size; the excess goes to the others by weight.  A source is full exactly when its
    cap per weight is below the final level, so sorting by that ratio finds the level in one pass.
    """
    turn = F.pmod(F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1,
                  F.lit(len(weights))) + 1
    every = W.partitionBy()
    up = W.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(W.unboundedPreceding, -1)
    s = (totals.withColumn("turn", turn)
         .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("turn").cast("int")))
         .withColumn("slope", F.element_at(F.array(*map(F.lit, slopes)),
                                           (F.pmod(F.col("turn") - 1, F.lit(len(slopes))) + 1).cast("int")))
         .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
         .withColumn("ratio", F.col("cap") / F.col("weight")))
    s = (s.withColumn("rest", F.sum("source_size").over(every)
                      - F.coalesce(F.sum("cap").over(up), F.lit(0.0)))
         .withColumn("level", F.col("rest") / (F.sum("weight").over(every)
                                               - F.coalesce(F.sum("weight").over(up), F.lit(0.0)))))
    s = s.withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(every))
    return s.select("source", "source_size", "slope", F.least(
        F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))


def scheduled(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              source_col: str = "source", **plan) -> DataFrame:
    """Decide how many times, and when, each document is trained on.

    Returns id, size (words), source_size, target, taken (words, repeats counted), repeats,
    position (0 to 1, the time of the first pass over the document; null when it is not taken) and
    positions (the times of all passes; empty when it is not taken).
    Documents stand in their source in an order hashed from their id.  The mix walks through that
    order again and again until it has the target, so a document is taken a whole number of
    times, at most ``max_repeats``, and a source misses its target by half a document at most.
    Null texts and texts without words have size 0 and are never taken; null sources form one
    source; rows that repeat an id count as documents of their own.  Sources are cut into hashed
    blocks, so a source that holds a third of all rows is summed by many tasks.
    """
    sized = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        word_count(F.col(text_col)).alias("size"), F.xxhash64(F.col(id_col)).alias("h"))
        .withColumn("block", F.pmod("h", F.lit(_BLOCKS))))
    blocks = sized.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    before = W.partitionBy("source").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    blocks = blocks.withColumn("carry", F.coalesce(F.sum("block_size").over(before), F.lit(0)))
    targets = source_targets(blocks.groupBy("source").agg(F.sum("block_size").alias("source_size")), **plan)
    blocks = (blocks.withColumnsRenamed({"source": "s", "block": "b"})
              .join(targets, F.col("s").eqNullSafe(F.col("source"))).drop("source"))
    inside = W.partitionBy("source", "block").orderBy("h", "id", "size").rowsBetween(
        W.unboundedPreceding, W.currentRow)
    placed = (sized.withColumn("upto", F.sum("size").over(inside))
              .join(blocks, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b"))))
    middle = F.col("carry") + F.col("upto") - F.col("size") / 2
    repeats = F.when((F.col("size") > 0) & (middle < F.col("target")),
                     F.ceil((F.col("target") - middle) / F.col("source_size"))).otherwise(0).cast("int")
    placed = placed.withColumn("repeats", repeats)
    c = F.col("slope")

    def time(turn: Column) -> Column:
        """Time t at which the integrated schedule t + slope * (t - t^2) reaches the share of the
        source's demand that is met before this pass; every pass comes a whole source later."""
        share = F.least(F.lit(1.0), (middle + turn * F.col("source_size")) / F.col("target"))
        return F.when(c == 0, share).otherwise(
            ((1 + c) - F.sqrt((1 + c) * (1 + c) - 4 * c * share)) / (2 * F.when(c != 0, c)))

    taken = F.col("repeats") > 0
    return placed.select(F.col("id").alias(id_col), "size", "source_size", "target",
                         (F.col("size") * F.col("repeats")).alias("taken"), "repeats",
                         F.when(taken, time(F.lit(0))).alias("position"),
                         F.when(taken, F.transform(F.sequence(F.lit(0), F.col("repeats") - 1), time))
                         .otherwise(F.array().cast("array<double>")).alias("positions"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", **plan) -> DataFrame:
    """The rows of :func:`scheduled`, range-sorted by the time at which training first meets them.

    Documents that the mix leaves out come last.
    """
    order = F.col("position").asc_nulls_last(), F.col(id_col).asc()
    return scheduled(docs, id_col, text_col, source_col, **plan).repartitionByRange(*order).sortWithinPartitions(*order)


def training_order(docs: DataFrame, id_col: str = "doc_id", **plan) -> DataFrame:
    """The mixed corpus: documents repeated as the mix takes them, range-sorted by training time.

    Keeps the columns of ``docs``, whose ids must be unique.
    """
    # The plan's columns get names that cannot meet those of the documents.
    key, times, time = (unused(docs, name) for name in ("__id", "__positions", "__position"))
    mixed = scheduled(docs, id_col, **plan).filter("repeats > 0").select(F.col(id_col).alias(key), F.col("positions").alias(times))
    return (docs.join(mixed, F.col(id_col).eqNullSafe(F.col(key))).withColumn(time, F.explode(times))
            .repartitionByRange(time, key).sortWithinPartitions(time, key).select(*docs.columns))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that the training mix takes, with its source's target, in training order."""
    prepare(spark)
    return mix_sources(read_table(spark, base_dir, "documents"))
