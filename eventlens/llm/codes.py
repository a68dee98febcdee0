"""Product-quantization codes for vectors: one byte for each part of a vector.

Every part position has a codebook of up to 256 entries, fitted by Lloyd's rounds in whole numbers.
Assignment walks two trees together, one over a block of parts and one over the codebook.  Bounds on
the distances between two nodes rule out entries for a whole node of parts; a node with one entry
left is assigned at once with its cached sum, and leaves that stay uncertain compare exactly.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import prepare, read_table, stored
from eventlens.llm.topk import usable

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
_LEAF = 32


class Codebooks(NamedTuple):
    """Entries by part position, entry and place in the part, for vectors of ``size`` components."""

    entries: np.ndarray
    size: int

    def decode(self, code: str) -> np.ndarray:
        """The vector that a code stands for."""
        return np.concatenate([book[i] for book, i in zip(self.entries, bytes.fromhex(code))])[:self.size] / SCALE

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel())).encode()).hexdigest()


class Tree:
    """Balanced tree over points: boxes and sums of the nodes of each level, root first."""

    def __init__(self, points: np.ndarray, leaf: int):
        self.order = np.arange(len(points))
        self.bounds = [np.array([0, len(points)])]
        while len(points) >= max(2, leaf + 1) * (len(self.bounds[-1]) - 1):
            cuts = [0]
            for a, b in zip(self.bounds[-1][:-1], self.bounds[-1][1:]):
                inside, middle = points[self.order[a:b]], (b - a) // 2
                widest = np.argmax(np.ptp(inside, 0))
                self.order[a:b] = self.order[a:b][np.argpartition(inside[:, widest], middle)]
                cuts += [a + middle, b]
            self.bounds.append(np.array(cuts))
        self.points = points[self.order]
        starts = [bounds[:-1] for bounds in self.bounds]
        self.low = [np.minimum.reduceat(self.points, s) for s in starts]
        self.high = [np.maximum.reduceat(self.points, s) for s in starts]
        self.sums = [np.add.reduceat(self.points, s) for s in starts]


def _cross(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers; doubles hold them exactly below 2^53."""
    if np.abs(points).max() * float(np.abs(entries).max()) * points.shape[1] < 2.0 ** 52:
        return (points.astype(np.float64) @ entries.T.astype(np.float64)).astype(np.int64)
    return points @ entries.T


def assign(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry of every point (the first of equally near ones), and each entry's sum and count."""
    parts, book = Tree(points, _LEAF), Tree(entries, 1)
    nearest = np.empty(len(points), np.int64)
    sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
    level = column = 0
    node, group = np.zeros(1, np.int64), np.zeros(1, np.int64)  # pairs still possible, sorted by node
    while True:
        apart = np.maximum(0, np.maximum(parts.low[level][node] - book.high[column][group],
                                         book.low[column][group] - parts.high[level][node]))
        reach = np.maximum(parts.high[level][node] - book.low[column][group],
                           book.high[column][group] - parts.low[level][node])
        first = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
        sizes = np.diff(np.r_[first, len(node)])
        limit = np.repeat(np.minimum.reduceat((reach ** 2).sum(1), first), sizes)
        keep = (apart ** 2).sum(1) <= limit
        node, group = node[keep], group[keep]
        width = np.diff(book.bounds[column])
        single = (np.bincount(node, minlength=len(parts.low[level]))[node] == 1) & (width[group] == 1)
        for n, g in zip(node[single], book.bounds[column][group[single]]):
            entry = book.order[g]
            a, b = parts.bounds[level][n:n + 2]
            nearest[parts.order[a:b]] = entry
            sums[entry] += parts.sums[level][n]
            counts[entry] += b - a
        node, group = node[~single], group[~single]
        deeper, finer = level + 1 < len(parts.bounds), column + 1 < len(book.bounds)
        if not len(node) or not (deeper or finer):
            break
        if finer:
            node, group, column = np.repeat(node, 2), np.stack([2 * group, 2 * group + 1], 1).ravel(), column + 1
        if deeper:
            node, group, level = np.r_[2 * node, 2 * node + 1], np.r_[group, group], level + 1
            order = np.argsort(node, kind="stable")
            node, group = node[order], group[order]
    lengths = (entries ** 2).sum(1)
    for n in np.unique(node):
        a, b = parts.bounds[level][n:n + 2]
        left = np.sort(np.concatenate([book.order[book.bounds[column][g]:book.bounds[column][g + 1]]
                                       for g in group[slice(*np.searchsorted(node, [n, n + 1]))]]))
        found = left[np.argmin(lengths[left] - 2 * _cross(parts.points[a:b], entries[left]), 1)]
        nearest[parts.order[a:b]] = found
        np.add.at(sums, found, parts.points[a:b])
        np.add.at(counts, found, 1)
    return nearest, sums, counts


def _split(vectors: pa.Array, parts: int, width: int) -> np.ndarray:
    """Whole-number vectors as an array of part position, row and place; short last parts end in zeros."""
    x = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64)
    x = x.reshape(len(vectors), -1)
    x = np.pad(x, ((0, 0), (0, parts * width - x.shape[1])))
    return x.reshape(len(x), parts, width).transpose(1, 0, 2)


def _clean(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return vectors.filter(usable(F.col(vector_col)) & F.col(id_col).isNotNull())


def train_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> Codebooks:
    """Fit codebooks of up to 256 entries to all vectors, in whole numbers.

    Components become floor(1024 * x).  The codebooks start as the parts of the ``entries`` smallest
    ids (of all, if fewer; equal ids in order of their vectors).  Each round assigns every part to
    its nearest entry and moves the entry to the mean of its parts, rounded down; unused entries
    stay.  Only sums for each entry leave the tasks.  Vectors that are null, empty or hold null, NaN
    or infinite components, and rows without an id, take no part; neither do vectors whose length
    differs from that of the first one.  Parts are equally long, so the last one is filled up with
    zeros where ``parts`` does not divide the length.  Scaled components must stay below 2^27.
    """
    rows = _clean(vectors, id_col, vector_col).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    first = rows.orderBy("id", "vector").limit(entries).toArrow()["vector"].combine_chunks()
    if not len(first):
        return Codebooks(np.zeros((parts, 0, 0), np.int64), 0)
    size = len(first[0])
    width = -(-size // parts)
    books = _split(first.filter(pc.equal(first.value_lengths(), size)), parts, width).copy()
    rows = rows.filter(F.size("vector") == size).select("vector")
    places = [f"at_{i}" for i in range(width)]
    for _ in range(rounds):
        def total(batches, books=books):
            sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                if batch.num_rows:
                    for part, points in enumerate(_split(batch["vector"], parts, width)):
                        _, more, n = assign(points, books[part])
                        sums[part] += more
                        counts[part] += n
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (part, entry, counts[part, entry], *sums[part, entry].T)],
                                             ["part", "entry", "n", *places])

        columns = ["n", *places]
        sums = (rows.mapInArrow(total, ", ".join(f"{c} long" for c in ["part", "entry", *columns]))
                .groupBy("part", "entry").agg(*(F.sum(c).alias(c) for c in columns)).toArrow())
        part, entry, n, *sums = (column.to_numpy() for column in sums.columns)
        books = books.copy()
        books[part, entry] = np.stack(sums, 1) // n[:, None]
    return Codebooks(books, size)


def encode_vectors(vectors: DataFrame, books: Codebooks, id_col: str = "vec_id",
                   vector_col: str = "embedding", keep: tuple[str, ...] = ()) -> DataFrame:
    """``code``, two hex digits for each part, and ``error``, the squared distance to the entries it names.

    Takes the same rows as :func:`train_codebooks`; the columns ``keep`` are passed on.
    """
    entries = books.entries
    parts, _, width = entries.shape
    rows = _clean(vectors, id_col, vector_col).select(F.col(vector_col).alias("__vector"), id_col, *keep)

    def encode(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            codes, error = [], 0
            for points, book in zip(_split(batch.column(0), parts, width), entries):
                nearest, *_ = assign(points, book)
                codes.append(nearest)
                error = error + ((points - book[nearest]) ** 2).sum(1)
            text = [code.tobytes().hex() for code in np.stack(codes, 1).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(text), pa.array(error)],
                                             [id_col, *keep, "code", "error"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    return rows.filter(F.size("__vector") == books.size).mapInArrow(encode, f"{kinds}, code string, error long")


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of all embeddings, their errors, and the errors summed over each label."""
    prepare(spark)
    vectors = read_table(spark, base_dir, "embeddings")
    books = train_codebooks(vectors)
    codes = stored(encode_vectors(vectors, books, keep=("label",)))
    labels = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return (codes.join(labels, F.col("label").eqNullSafe(F.col("same")))
            .select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")))
