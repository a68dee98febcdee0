"""Exact top-k inner-product search by distributed histogram selection.

Every query is scored against all vectors, but only counts leave the tasks: how many scores fall
into each of ``BINS`` equal ranges.  The sums show in which range the k-th best score lies; that
range is divided again until it is a single value.  A last pass returns the vectors that reach it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventlens.llm.common import prepare, read_table, stored

BINS = 256
K = 10
SCALE = 1024
_QUERIES_PER_TASK = 50_000
_QUERIES_PER_STEP = 256


def usable(vector: Column) -> Column:
    """True for vectors that hold finite numbers only."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.coalesce(bad, F.lit(True))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).reshape(-1, width)


def _blocks(batches) -> Iterator[tuple]:
    """Ids, integer vectors and per-query state of the queries, then ids and vectors of one batch of data.

    Rows come sorted by group with the group's queries first, so the data is streamed.
    """
    group, queries, ready = None, [], None
    for batch in batches:
        key, kind = (batch.column(i).to_numpy() for i in (0, 1))
        cuts = np.flatnonzero(np.diff(key) | np.diff(kind)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(key)]):
            if a == b:
                continue
            part = batch.slice(a, b - a)
            vectors = _matrix(part.column(3), part.column(2)[0].as_py())
            ids = part.column(4).to_numpy()
            if key[a] != group:
                group, queries, ready = key[a], [], None
            if kind[a] == 0:
                queries.append((ids, vectors, part.column(5).to_numpy(), part.column(6).to_numpy()))
                continue
            if ready is None and queries:
                ready = [np.concatenate(c) for c in zip(*queries)]
            if ready is not None:
                for at in range(0, len(ready[0]), _QUERIES_PER_STEP):
                    yield group, at, [c[at:at + _QUERIES_PER_STEP] for c in ready], ids, vectors


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products; doubles hold them exactly below 2^53."""
    if np.abs(queries).max() * np.abs(vectors).max() * queries.shape[1] < 2.0 ** 53:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def _top_counts(counts: np.ndarray, need: np.ndarray) -> np.ndarray:
    """Keep each row's counts from the highest bin down to where ``need`` is reached.

    The k-th best of all tasks lies no lower than that of any one task.
    """
    above = np.cumsum(counts[:, ::-1], 1)[:, ::-1] - counts
    return np.where(above < need[:, None], counts, 0)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest integer inner products for each query.

    Components are turned into floor(1024 * x) first.  Both tables have long ids, unique and not
    null.  A query does not find its own id; equal scores go to the smaller id; with fewer than
    ``k`` vectors all are returned.  Vectors that are null or hold null, NaN or infinite components
    take no part, and vectors of different lengths do not meet.  Scores must fit 63 bits.
    Returns query_id, rank (from 1), the id, and score.
    """
    spark = vectors.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def clean(df: DataFrame) -> DataFrame:
        return df.filter(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
            F.col(id_col).cast("long").alias("id"), F.size(vector_col).alias("width"),
            F.col(vector_col).alias("vector"))

    data, asked = clean(vectors), clean(queries)
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + F.pow(F.floor(SCALE * x.cast("double")), 2))
    bound, = data.unionAll(asked).agg(F.max(norm)).first()
    bound = min(int(bound or 0) + 1, 1 << 61)
    chunks = -(-asked.count() // _QUERIES_PER_TASK) or 1
    chunk = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(chunks))

    def meet(state: DataFrame) -> DataFrame:
        """Data dealt over groups, each led by the queries with their state (low, need)."""
        def group(part: Column, chunk: Column) -> Column:
            return (F.col("width") * chunks + chunk) * parts + part
        every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
        every_chunk = F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk")
        q = asked.join(state, "id").select("*", every_part).select(
            group(F.col("part"), chunk).cast("long").alias("group"), F.lit(0).alias("kind"),
            "width", "vector", "id", "low", "need")
        d = data.select("*", every_chunk).select(
            group(F.pmod(F.xxhash64("id"), F.lit(parts)), F.col("chunk")).cast("long").alias("group"),
            F.lit(1).alias("kind"), "width", "vector", "id",
            F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("need"))
        return q.unionAll(d).repartition("group").sortWithinPartitions("group", "kind")

    low = -bound
    state = asked.select("id", F.lit(low).cast("long").alias("low"), F.lit(k).cast("long").alias("need"))
    # A power of BINS, so that the bins of the next round cover exactly the one they divide.
    width = 1
    while width * BINS < 2 * bound + 1:
        width *= BINS
    while True:
        def count(batches, width=width):
            held, sums = None, {}

            def flush():
                for ids, need, counts in sums.values():
                    counts = _top_counts(counts, need)
                    q, b = np.nonzero(counts)
                    yield pa.RecordBatch.from_pydict({"id": ids[q], "bin": b.astype(np.int32), "n": counts[q, b]})
                sums.clear()

            for group, at, (ids, query, low, need), other, vectors in _blocks(batches):
                if group != held:
                    yield from flush()
                    held = group
                bins = (_scores(query, vectors) - low[:, None]) // width
                bins[(ids[:, None] == other[None, :]) | (bins < 0) | (bins >= BINS)] = BINS
                flat = bins + np.arange(len(ids))[:, None] * (BINS + 1)
                counts = np.bincount(flat.ravel(), minlength=len(ids) * (BINS + 1)).reshape(len(ids), -1)[:, :BINS]
                if at in sums:
                    counts = counts + sums[at][2]
                sums[at] = ids, need, counts
            yield from flush()

        hist = meet(state).mapInArrow(count, "id long, bin int, n long").groupBy("id", "bin").agg(
            F.sum("n").alias("n"))
        hist = hist.withColumn("upto", F.sum("n").over(W.partitionBy("id").orderBy(F.desc("bin"))))
        found = (hist.join(state, "id").filter("upto >= need").groupBy("id")
                 .agg(F.max(F.struct("bin", "upto", "n")).alias("at")))
        # Queries without a k-th score keep their lowest bound and so take every vector.
        state = stored(state.join(found, "id", "left").select(
            "id", (F.col("low") + F.coalesce(F.col("at.bin"), F.lit(0)) * F.lit(width)).alias("low"),
            (F.col("need") - F.coalesce(F.col("at.upto") - F.col("at.n"), F.lit(0))).alias("need")))
        if width == 1:
            break
        width //= BINS

    def reach(batches):
        for _, _, (ids, query, low, need), other, vectors in _blocks(batches):
            scores = _scores(query, vectors)
            scores[ids[:, None] == other[None, :]] = np.iinfo(np.int64).min
            order = np.argsort(other, kind="stable")
            ties = scores[:, order] == low[:, None]
            ties &= np.cumsum(ties, 1) <= need[:, None]
            keep = scores > low[:, None]
            keep[:, order] |= ties
            q, v = np.nonzero(keep)
            yield pa.RecordBatch.from_pydict({"query_id": ids[q], "id": other[v], "score": scores[q, v]})

    best = W.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (meet(state).mapInArrow(reach, "query_id long, id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    prepare(spark)
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", "embedding")
    return top_k(vectors, vectors.filter("vec_id % 100 = 0"))
