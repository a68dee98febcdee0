"""Near-duplicate embeddings by a pigeonhole over blocks of rotated coordinates.

Two unit vectors with a cosine of at least c lie within a squared distance of 2 - 2c.  Cut into
``BLOCKS`` blocks of coordinates, at least one block must lie within its proportional share of
that.  So each block is range-joined on its own under its share, and only pairs found by some
block are compared in full.  The rotation spreads the differences evenly over the blocks.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import connected, copies, prepare, read_table, spread_join, stored
from eventlens.llm.topk import usable

COSINE = 0.93
BLOCKS = 4
TILE = 32_768
_ROWS = 512
_SLACK = 1e-5  # single precision is enough to find candidates, not to judge them


@functools.lru_cache(maxsize=8)
def _rotation(width: int) -> np.ndarray:
    """The same random orthogonal matrix in every task."""
    q, r = np.linalg.qr(np.random.default_rng(width).normal(size=(width, width)))
    return q * np.sign(np.diag(r))


def _candidates(a: np.ndarray, b: np.ndarray, budget: float):
    """Rows of ``a`` with the rows of ``b`` that some block puts within its budget.

    ``a`` and ``b`` are rotated.  Within a block, rows sorted by its first coordinate only
    meet rows at most the radius away.  Yields positions of rows and a mask over all of ``b``.
    """
    blocks = np.array_split(np.arange(a.shape[1]), min(BLOCKS, a.shape[1]))
    share = budget / len(blocks) + _SLACK
    radius = np.sqrt(share)
    sides = []
    for block in blocks:
        order = np.argsort(b[:, block[0]])
        part = b[order][:, block]
        sides.append((block, order, part, part[:, 0], (part ** 2).sum(1)))
    first = np.argsort(a[:, 0])
    for at in range(0, len(a), _ROWS):
        rows = first[at:at + _ROWS]
        mask = np.zeros((len(rows), len(b)), bool)
        for block, order, part, leading, norms in sides:
            mine = a[rows][:, block]
            lo = np.searchsorted(leading, mine[:, 0].min() - radius)
            hi = np.searchsorted(leading, mine[:, 0].max() + radius, "right")
            near = (mine ** 2).sum(1)[:, None] + norms[lo:hi] - 2 * mine @ part[lo:hi].T <= share
            mask[:, order[lo:hi]] |= near
        yield rows, mask


def link_tile(ids: np.ndarray, weights: np.ndarray, tiles: np.ndarray, vectors: np.ndarray,
              cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links inside one tile, or between the two tiles given.

    Returns the linked ids, the weight of the other vectors each is linked with, and the smallest
    id it is connected to here.
    """
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    turned = (unit @ _rotation(unit.shape[1])).astype(np.float32)
    left = np.flatnonzero(tiles == tiles.min())
    right = np.flatnonzero(tiles == tiles.max())
    same = tiles.min() == tiles.max()
    links, low = np.zeros(len(ids), np.int64), ids.copy()
    for rows, mask in _candidates(turned[left], turned[right], 2 - 2 * cosine):
        r, c = np.flatnonzero(mask.any(1)), np.flatnonzero(mask.any(0))
        x, y = left[rows[r]], right[c]
        linked = (unit[x] @ unit[y].T >= cosine) & mask[np.ix_(r, c)]
        if same:
            linked &= x[:, None] != y[None, :]
        links[x] += linked @ weights[y]
        if not same:
            links[y] += weights[x] @ linked
        for i, row in zip(x, linked):
            seen = np.unique(np.append(low[y[row]], low[i]))
            if len(seen) > 1:
                low[np.isin(low, seen)] = seen[0]
    found = links > 0
    return ids[found], links[found], low[found]


def near_vectors(vectors: DataFrame, cosine: float = COSINE, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of equal labels with a cosine of at least ``cosine`` in double precision.

    Returns, per row: the id, n_links (other vectors linked directly), component_id (the smallest
    id reachable by links) and kept (true for that id).  Ids are unique.  Vectors without an id,
    those that are null, zero or hold null, NaN or infinite components, those without a label, and those of
    different lengths are not linked.

    Equal vectors are compared once, for all their copies.  A label is cut into tiles of about
    ``TILE`` vectors and every pair of tiles is one group, so no label is gathered anywhere; groups
    return counts and one link per vector instead of all pairs.
    """
    largest = F.array_max(F.transform(vector_col, lambda x: F.abs(x)))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.when(
        usable(F.col(vector_col)) & (largest > 0), F.col(vector_col)).alias("vector"))
    live = copies(rows.filter("id is not null and vector is not null and label is not null"), "label", "vector")
    live = stored(live)
    reps = live.filter("id = first").withColumn("width", F.size("vector"))
    # At most one row per TILE vectors.
    large = (reps.groupBy("label", "width").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
             .filter("tiles > 1"))
    tiled = (reps.join(F.broadcast(large), ["label", "width"], "left")
             .withColumn("tiles", F.coalesce("tiles", F.lit(1)))
             .withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("label", "width", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
                     "tile", "id", "copies", "vector"))

    def link(table: pa.Table) -> pa.Table:
        data = table.column("vector").combine_chunks()
        matrix = data.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(table.num_rows, -1)
        tiles = table.column("tile").to_numpy()
        if table.column("low")[0].as_py() != table.column("high")[0].as_py() and tiles.min() == tiles.max():
            found = (np.empty(0, np.int64),) * 3  # the other tile is empty
        else:
            found = link_tile(table.column("id").to_numpy(), table.column("copies").to_numpy(), tiles, matrix, cosine)
        return pa.table(dict(zip(("id", "links", "low"), found)))

    linked = stored(tiled.groupBy("label", "width", "low", "high")
                    .applyInArrow(link, "id long, links long, low long"))
    component = connected(linked.select(F.col("id").alias("a"), F.col("low").alias("b")))
    per_rep = linked.groupBy("id").agg(F.sum("links").alias("links")).join(component, "id")
    result = spread_join(live, per_rep.withColumnRenamed("id", "first")).select(
        "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.col("component").alias("component_id"))
    rest = rows.filter("id is null or vector is null or label is null").select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return result.unionByName(rest).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups among all embeddings of one label."""
    prepare(spark)
    return near_vectors(read_table(spark, base_dir, "embeddings"))
