"""Hard negatives for contrastive training: near misses with another label.

An anchor's positives are its best matches with the same label.  A hard negative has another label
and scores a little less than the positive, but not too little.  Both searches are threshold joins:
an inverted index leaves out the leading dimensions whose norms cannot reach the threshold by
themselves, partial scores are dropped once the remaining norms cannot lift them over it, and the
threshold is lowered until every anchor's window of scores is full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventlens.llm.common import stored
from eventlens.llm.topk import usable

SCALE = 256
_LOWEST, _HIGHEST = -(1 << 62), 1 << 62
_ANCHORS_PER_TASK = 20_000
_ROWS_PER_TASK = 200_000
_ANCHORS_PER_STEP = 64
_DIMENSIONS_PER_STEP = 8
_SHARES = (0.5, 0.75, 1.0)  # of the way from the highest possible score down to the window's floor


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers; doubles hold them exactly below 2^53."""
    if a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2.0 ** 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


class Index:
    """Rows of one block, searchable for inner products above a threshold."""

    def __init__(self, rows: np.ndarray):
        self.order = np.argsort((rows ** 2).sum(0), kind="stable")  # weak dimensions first
        self.rows = rows[:, self.order]
        self.starts = np.arange(0, rows.shape[1], _DIMENSIONS_PER_STEP)
        self.norms = self._norms(self.rows)

    def _norms(self, vectors: np.ndarray) -> np.ndarray:
        """Norm of every vector's dimensions before each start."""
        total = np.cumsum(vectors ** 2, 1)
        return np.sqrt(np.hstack([np.zeros((len(vectors), 1)), total[:, self.starts[1:] - 1]]))

    def reach(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows that may reach ``least`` for some query, and their scores with all queries."""
        queries = queries[:, self.order]
        norms = self._norms(queries)
        # The index holds a row from its first dimensions that can matter for any query.
        entry = (self.norms * norms.max(0) < least.min() - 0.5).sum(1) - 1
        left = np.argsort(np.maximum(entry, 0), kind="stable")
        entry = np.maximum(entry[left], 0)
        partial = np.zeros((len(queries), len(left)))
        for step in reversed(range(len(self.starts))):
            dims = slice(self.starts[step], self.starts[step] + _DIMENSIONS_PER_STEP)
            posted = np.searchsorted(entry, step, "right")
            partial[:, :posted] += queries[:, dims] @ self.rows[left[:posted], dims].T
            rest = self.norms[left, np.maximum(entry, step)]
            rest_queries = norms[:, np.maximum(entry, step)]
            keep = (partial + rest_queries * rest >= least[:, None] - 0.5).any(0)
            left, entry, partial = left[keep], entry[keep], partial[:, keep]
        return left, products(queries, self.rows[left])


def best(window: np.ndarray, score: np.ndarray, row_id: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each window, smaller ids first among equal ones."""
    order = np.lexsort((row_id, -score, window))
    window = window[order]
    starts = np.flatnonzero(np.r_[True, window[1:] != window[:-1]]) if len(window) else np.empty(0, int)
    rank = np.arange(len(window)) - np.repeat(starts, np.diff(np.r_[starts, len(window)]))
    return order[rank < k]


class Windows:
    """The score windows of a group of anchors and the best rows found for each so far."""

    def __init__(self, batches: list[pa.RecordBatch], same_label: bool, k: int):
        anchors = pa.Table.from_batches(batches)
        self.same_label, self.k = same_label, k
        self.ids, self.labels = (anchors[name].to_numpy() for name in ("id", "label"))
        self.vectors = _matrix(anchors["vector"].combine_chunks(), anchors["width"][0].as_py())
        windows = anchors["windows"].combine_chunks()
        sizes = windows.value_lengths().to_numpy(zero_copy_only=False)
        self.owner = np.repeat(np.arange(len(sizes)), sizes)
        self.key, self.top, self.floor = (windows.flatten().field(i).to_numpy() for i in range(3))
        self.found = tuple(np.empty(0, np.int64) for _ in range(3))  # window, score, id

    def search(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
        index = Index(rows)
        highest = np.sqrt((self.vectors ** 2).sum(1)) * np.sqrt((rows ** 2).sum(1).max())
        high = np.minimum(self.top, highest[self.owner])
        held = np.bincount(self.found[0], minlength=len(self.owner))
        last = np.full(len(self.owner), _HIGHEST)
        np.minimum.at(last, self.found[0], self.found[1])
        found = [self.found]
        for first in range(0, len(self.ids), _ANCHORS_PER_STEP):
            a, b = np.searchsorted(self.owner, [first, first + _ANCHORS_PER_STEP])
            still = np.arange(a, b)
            for share in _SHARES:
                # A full window only takes rows that beat its last one.
                aim = high[still] - share * (high[still] - np.maximum(self.floor[still], 0))
                aim = np.where(share == 1.0, self.floor[still], np.maximum(aim, self.floor[still]))
                aim = np.where(held[still] == self.k, last[still], aim)
                new = self._reached(index, still, aim, ids, labels)
                full = np.bincount(new[0], minlength=len(self.owner))[still] >= self.k
                done = full | (held[still] == self.k) | (aim <= self.floor[still])
                take = np.isin(new[0], still[done])
                found.append([column[take] for column in new])
                still = still[~done]
                if not len(still):
                    break
        found = [np.concatenate(columns) for columns in zip(*found)]
        keep = best(*found, self.k)
        self.found = tuple(column[keep] for column in found)

    def _reached(self, index: Index, windows: np.ndarray, aim: np.ndarray, ids: np.ndarray,
                 labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Window, score and id of the rows with scores from ``aim`` to the window's top."""
        owners, place = np.unique(self.owner[windows], return_inverse=True)
        least = np.full(len(owners), np.inf)
        np.minimum.at(least, place, aim)
        rows, scores = index.reach(self.vectors[owners], least)
        fits = (self.labels[owners][:, None] == labels[rows]) == self.same_label
        fits &= self.ids[owners][:, None] != ids[rows]
        window, row = np.nonzero(fits[place] & (scores[place] >= aim[:, None])
                                 & (scores[place] <= self.top[windows][:, None]))
        new = windows[window], scores[place[window], row], ids[rows[row]]
        keep = best(*new, self.k)
        return tuple(column[keep] for column in new)

    def result(self) -> pa.RecordBatch:
        window, score, row_id = self.found
        return pa.RecordBatch.from_pydict({
            "anchor_id": self.ids[self.owner[window]], "key": self.key[window], "top": self.top[window],
            "id": row_id, "score": score})


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).reshape(-1, width)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches where the group changes or its anchors end."""
    for batch in batches:
        group, kind = (batch.column(i).to_numpy() for i in (0, 1))
        cuts = np.flatnonzero((np.diff(group) != 0) | (np.diff(kind) != 0)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(group)]):
            if a < b:
                yield batch.slice(a, b - a)


def best_in_windows(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows of every anchor's score windows.

    ``rows`` has id, label, width and vector; ``anchors`` also ``windows``, an array of structs key,
    top and floor.  Returns anchor_id, key, top, rank (from 1), id and score.
    """
    def search(batches):
        group, waiting, windows = None, [], None
        for run in _runs(batches):
            key, kind = run.column(0)[0].as_py(), run.column(1)[0].as_py()
            if key != group:
                if windows:
                    yield windows.result()
                group, waiting, windows = key, [], None
            if kind == 0:
                waiting.append(run)
            elif waiting:
                windows = windows or Windows(waiting, same_label, k)
                windows.search(run["id"].to_numpy(), run["label"].to_numpy(), _matrix(run["vector"], run["width"][0].as_py()))
        if windows:
            yield windows.result()

    blocks = max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // _ROWS_PER_TASK)
    chunks = anchors.count() // _ANCHORS_PER_TASK + 1

    def dealt(df: DataFrame, kind: int, block: Column, chunk: Column) -> DataFrame:
        df = df.withColumn("block", block).withColumn("chunk", chunk)
        return df.select(((F.col("width").cast("long") * chunks + F.col("chunk")) * blocks + F.col("block")).alias("group"),
                         F.lit(kind).alias("kind"), "id", "label", "width", "vector",
                         F.col("windows") if kind == 0 else F.lit(None).cast(anchors.schema["windows"].dataType).alias("windows"))

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    meeting = dealt(anchors, 0, every(blocks), part(chunks)).unionAll(dealt(rows, 1, part(blocks), every(chunks)))
    found = (meeting.repartition(blocks * chunks, "group").sortWithinPartitions("group", "kind")
             .mapInArrow(search, "anchor_id long, key long, top long, id long, score long"))
    order = W.partitionBy("anchor_id", "key", "top").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("anchor_id", "key", "top", "rank", "id", "score"))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """Up to ``negatives`` rows of other labels for each anchor and each of its best positives.

    ``anchors`` are rows of ``vectors``.  Components are turned into floor(256 * x) first; a score is
    the inner product, and equal scores go to the smaller id.  An anchor's positives are its
    ``positives`` best other rows of the same label.  A negative's score is at most the positive's
    and at least ``least_percent`` of it.  Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score; a positive without such rows gives none.

    Rows with a null id or label, and vectors that are null, empty or hold null, NaN or infinite
    components, take no part.  Vectors of different lengths do not meet.  An anchor never meets rows
    with its own id.  Labels are whole numbers.  Ids are meant to be unique: of several anchors with one id the smallest row is
    taken, and every other row with a repeated id counts for itself.  Scores must fit 61 bits.
    """
    def clean(df: DataFrame) -> DataFrame:
        return df.filter(usable(F.col(vector_col)) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
            F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
            F.size(vector_col).alias("width"), F.col(vector_col).alias("vector"))

    rows = clean(vectors)
    asked = stored(clean(anchors).groupBy("id").agg(F.min(F.struct("label", "width", "vector")).alias("row"))
                   .select("id", "row.*"))
    anything = F.array(F.struct(F.lit(0).cast("long").alias("key"), F.lit(_HIGHEST).alias("top"), F.lit(_LOWEST).alias("floor")))
    matches = stored(best_in_windows(rows, asked.withColumn("windows", anything), True, positives))
    floor = F.expr(f"(score * {least_percent} + 99) div 100")
    windows = (matches.filter("score >= 0").groupBy(F.col("anchor_id").alias("id"))
               .agg(F.collect_set(F.struct(F.col("id").alias("key"), F.col("score").alias("top"), floor.alias("floor")))
                    .alias("windows")))
    return best_in_windows(rows, asked.join(windows, "id"), False, negatives).select(
        "anchor_id", F.col("key").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("top").alias("positive_score"), F.col("score").alias("negative_score"))
