"""Pack tokenized documents into training sequences by exact complements.

Only lengths matter for packing, and there are at most ``capacity`` of them.  So Spark counts the
pieces of each length, a plan is made on these counts alone, and each piece finds its place in the
plan by its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import functools
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm.common import prepare, read_table, stored

CAPACITY = 1024
END_ID = 2
_BLOCKS = 256


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Bins for ``counts[length]`` pieces: lists of lengths, each with how many bins look so.

    From the longest piece down, the gap it leaves is looked up among single lengths, then
    sums of two, then of three; a combination that fills the gap exactly is used as often as
    its pieces last.  What no combination completes goes to the tightest open gap.  Every step
    uses up a length or a kind of bin, so the work depends on ``capacity`` only.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    bins: list[tuple[list[int], int]] = []

    def use(lengths: list[int]) -> bool:
        need = defaultdict(int)
        for x in lengths:
            need[x] += 1
        times = min(int(left[x]) // n for x, n in need.items())
        if times:
            for x, n in need.items():
                left[x] -= n * times
            bins.append((lengths, times))
        return times > 0

    def pair(total: int, most: int) -> list[int] | None:
        """Two available lengths with this sum, the larger one as large as possible."""
        a = np.arange(min(most, total - 1), (total - 1) // 2, -1)
        ok = (left[a] > 0) & (left[total - a] > 0) & ((a * 2 != total) | (left[a] > 1))
        return [int(a[ok.argmax()]), int(total - a[ok.argmax()])] if ok.any() else None

    def complement(length: int) -> list[int] | None:
        gap = capacity - length
        if gap == 0:
            return []
        left[length] -= 1
        try:
            if left[gap]:
                return [gap]
            if found := pair(gap, gap):
                return found
            for a in range(gap - 2, (gap - 1) // 3, -1):
                if left[a]:
                    left[a] -= 1
                    found = pair(gap - a, min(a, gap - a))
                    left[a] += 1
                    if found:
                        return [a, *found]
            return None
        finally:
            left[length] += 1

    for length in range(capacity, 0, -1):
        while left[length] and (rest := complement(length)) is not None:
            use([length, *rest])

    open_bins: dict[int, list[tuple[list[int], int]]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        n = int(left[length])
        while n:
            gap = next((g for g in range(length, capacity) if open_bins.get(g)), None)
            if gap is None:
                each = min(capacity // length, n)
                open_bins[capacity - each * length].append(([length] * each, n // each))
                n %= each
                continue
            lengths, times = open_bins[gap].pop()
            used = min(times, n)
            if times > used:
                open_bins[gap].append((lengths, times - used))
            open_bins[gap - length].append((lengths + [length], used))
            n -= used
    return bins + [b for group in open_bins.values() for b in group]


# How the vocabulary's texts are split before merging.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # such strings in a text are ordinary text
    return tokenizer


@functools.lru_cache(maxsize=2)
def _fast_encoder(path: str) -> tiktoken.Encoding | None:
    """If the tokenizer's ranks lie beside it, an encoder with the same ids in a quarter of the time."""
    ranks = os.path.splitext(path)[0] + ".tiktoken"
    if not os.path.exists(ranks):
        return None
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=table, special_tokens={})


# Longer texts go to the tokenizer: the fast encoder's pattern search may give up on very long runs.
_FAST_CHARS = 200_000


def token_ids(texts: list[str], path: str) -> list[list[int]]:
    """Token ids of each text, without special tokens.

    A task holds the tokenizer's vocabulary twice only once it meets a text that the fast encoder leaves to it.
    """
    fast = _fast_encoder(path)
    return [fast.encode_ordinary(t) if fast and len(t) <= _FAST_CHARS
            else _tokenizer(path).encode(t, add_special_tokens=False).ids for t in texts]


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenize whole texts and cut those longer than ``capacity``; a short piece comes first.

    Columns: the id, piece, start, length and ids_crc32 (of the little-endian 32-bit ids).
    A null text is an empty one and gives the end token alone.
    """
    id_type = docs.schema[id_col].dataType

    def cut(batches):
        for batch in batches:
            rows = [[], [], [], [], []]
            for i in range(0, batch.num_rows, 64):
                part = batch.slice(i, 64)
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc, tokens in zip(part.column(0).to_pylist(),
                                       token_ids(texts, tokenizer_path)):
                    ids = np.array(tokens + [end_id], "<u4")
                    first = len(ids) % capacity or capacity
                    starts = [0, *range(first, len(ids), capacity)]
                    for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                        for column, value in zip(rows, (doc, k, a, b - a, zlib.crc32(ids[a:b].tobytes()))):
                            column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[0], batch.schema.field(0).type), pa.array(rows[1], pa.int32()),
                 *(pa.array(r, pa.int64()) for r in rows[2:])],
                names=["id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        cut, f"id {id_type.simpleString()}, piece int, start long, length long, ids_crc32 long")


def _slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """The plan's places for pieces of each length: length, ranks from and to, first sequence, offset."""
    slots, taken, sequence = [], defaultdict(int), 0
    for lengths, times in plan_bins(counts, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, taken[length], taken[length] + times, sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return slots


_SLOT = "__length long, __from long, __to long, __sequence long, __offset long"


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Pieces must be stored, or be the same at each reading.  Equal pieces get places of their own.
    A length that holds most of all pieces is ranked in hashed blocks by many tasks.
    """
    spark = pieces.sparkSession
    columns = pieces.columns
    pieces = pieces.withColumn("__block", F.pmod(F.xxhash64(*columns), F.lit(_BLOCKS)))
    blocks = pieces.groupBy("length", "__block").agg(F.count("*").alias("__n"))
    before = W.partitionBy("length").orderBy("__block").rowsBetween(W.unboundedPreceding, -1)
    blocks = blocks.withColumn("__carry", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    counts = {r.length: r.n for r in blocks.groupBy("length").agg(F.sum("__n").alias("n")).collect()}
    # The plan's size depends on the capacity alone, never on the number of pieces.
    slots = spark.createDataFrame(_slots(counts, capacity), _SLOT)
    rank = F.row_number().over(W.partitionBy("length", "__block").orderBy(*columns)) - 1
    ranked = (pieces.withColumn("__rank", rank).join(blocks, ["length", "__block"])
              .withColumn("__rank", F.col("__rank") + F.col("__carry")))
    return (ranked.join(F.broadcast(slots), (F.col("length") == F.col("__length"))
                        & (F.col("__rank") >= F.col("__from")) & (F.col("__rank") < F.col("__to")))
            .select(*columns, (F.col("__sequence") + F.col("__rank") - F.col("__from")).alias("sequence_id"),
                    F.col("__offset").alias("offset")))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY,
                   id_col: str = "doc_id") -> DataFrame:
    """Tokenize and pack documents; ``tokenizer_path`` defaults to a file in ``$TOKENIZER_DIR``."""
    prepare(docs.sparkSession)
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = stored(token_pieces(docs, path, id_col=id_col, capacity=capacity))
    return pack(pieces, capacity).withColumnRenamed("id", id_col)


RANGE_DOCS = 4096


def pack_in_order(docs: DataFrame, order: list[str], tokenizer_path: str | None = None, capacity: int = CAPACITY,
                  id_col: str = "doc_id", text_col: str = "text", range_docs: int = RANGE_DOCS) -> DataFrame:
    """Tokenize and pack documents so that sequence ids follow their order.

    ``order`` names a column by which documents are grouped and one with their number in the
    group.  Every ``range_docs`` numbers are packed by themselves, so a document stays near its
    place, and each range may leave some room in its last sequences.  A document may come several times.
    """
    prepare(docs.sparkSession)
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # The place travels with the id through the tokenizer.
    placed = docs.select(F.struct(F.col(id_col).alias("doc"), F.col(order[0]).alias("group"),
                                  F.floor(F.col(order[1]) / range_docs).alias("range"), F.col(order[1]).alias("at")).alias("id"), text_col)
    pieces = stored(token_pieces(placed, path, "id", text_col, capacity).select(
        F.struct("id.group", "id.range").alias("part"), F.col("id.doc").alias(id_col), F.col("id.at").alias("at"),
        "piece", "start", "length", "ids_crc32"))
    kind = pieces.schema["part"].dataType.simpleString()

    def plan(batches):
        import pandas as pd
        for counts in batches:
            parts = []
            for part, lengths, numbers in zip(counts["part"], counts["lengths"], counts["numbers"]):
                slots = pd.DataFrame(_slots(dict(zip(map(int, lengths), map(int, numbers))), capacity), columns=[c.split()[0] for c in _SLOT.split(", ")])
                slots.insert(0, "part", [dict(part)] * len(slots))
                parts.append(slots)
            if parts:
                yield pd.concat(parts)

    slots = stored(pieces.groupBy("part", "length").agg(F.count("*").alias("n")).groupBy("part")
                   .agg(F.collect_list("length").alias("lengths"), F.collect_list("n").alias("numbers"))
                   .mapInPandas(plan, f"part {kind}, {_SLOT}"))
    sizes = slots.groupBy("part").agg(F.max(F.col("__sequence") + F.col("__to") - F.col("__from")).alias("__size"))
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)  # one small row for each range
    first = sizes.select("part", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__first"))
    rank = F.row_number().over(W.partitionBy("part", "length").orderBy("at", "piece")) - 1
    fits = ((F.col("length") == F.col("__length")) & (F.col("__rank") >= F.col("__from")) & (F.col("__rank") < F.col("__to")))
    ranked = pieces.withColumn("__rank", rank).alias("p").join(slots.alias("s"), (F.col("p.part") == F.col("s.part")) & fits)
    return (ranked.select("p.*", "__sequence", "__from", "__offset").join(first, "part")
            .select(id_col, "piece", "start", "length", "ids_crc32",
                    (F.col("__first") + F.col("__sequence") + F.col("__rank") - F.col("__from")).alias("sequence_id"),
                    F.col("__offset").alias("offset")))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1024 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"))
