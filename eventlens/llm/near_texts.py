"""Near-duplicate texts: a Jaccard join of word shingles over parity sketches.

A text's sketch deals its shingles into cells; a cell holds the exclusive or of the hashes
of its shingles.  Each shingle that only one of two texts has changes one cell, so sketches
differ in at most as many cells as the texts differ in shingles.  Texts similar enough to link may
differ in ``d`` shingles only; among the first ``d + 1`` cells of each, in an order common to all
texts of a size band, at least one is then equal in both.  Texts that meet in a cell are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventlens.llm.common import (connected, copies, mix, prepare, read_table, shingle_hashes,
                                  slices, small_batches, spread_join, stored, word_list)

# Frequent cells are put last in the common order, which keeps texts that share only boilerplate
# apart.  The list is a hint: its length changes the work, never the result.
HINTS = 200_000
TILE_SHINGLES = 1 << 20
TILE_TEXTS = 2048  # two tiles compare in a matrix of 64 MB
_COLUMNS = 4096
_ROWS = 512


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a text without regard to the case of A to Z."""
    return np.unique(shingle_hashes(word_list(text.lower()), width)) if text else np.empty(0, np.uint64)


def _band(size: int) -> int:
    """Band of a text: sizes up to 16, 64, 256 and so on."""
    return max(0, (max(size - 1, 1).bit_length() - 3) // 2)


def _cells(shingles: np.ndarray, band: int) -> np.ndarray:
    """Keys of the filled cells of the band's sketch, which has as many cells as its largest text has shingles."""
    count = 64 if band == 0 else 32 << (2 * (band - 1) + 1)
    cell = (mix(shingles) % np.uint64(count)).astype(np.int64)
    order = np.argsort(cell, kind="stable")
    starts = np.flatnonzero(np.diff(cell[order], prepend=-1))
    parity = np.bitwise_xor.reduceat(shingles[order], starts)
    return mix(parity ^ mix(cell[order][starts].astype(np.uint64) + np.uint64((band + 1) << 40)))


def _prefixes(shingles: np.ndarray, same: int, of: int, hot: np.ndarray, heat: np.ndarray) -> Iterator[tuple]:
    """First cells of the text in each band where a partner may be, and how many are not frequent."""
    n = len(shingles)
    largest = n * of // same
    differ = (n + largest) * (of - same) // (of + same)
    for band in sorted({_band(n), _band(largest)}):
        keys = _cells(shingles, band)
        rank = np.zeros(len(keys), np.int64)
        if len(hot):
            at = np.minimum(np.searchsorted(hot, keys), len(hot) - 1)
            rank = np.where(hot[at] == keys, heat[at], 0)
        order = np.lexsort((keys, rank))
        yield keys[order[:differ + 1]], int((rank == 0).sum())


def _fingerprint(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _bits(shingles: np.ndarray) -> np.ndarray:
    """Sketch of single bits, at least twice as many as shingles: each shingle flips one."""
    size = max(64, 1 << (2 * len(shingles) - 1).bit_length()) if len(shingles) else 64
    return np.packbits((np.bincount((mix(shingles) & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
                        ).astype(np.uint8))


def _possible(sizes: np.ndarray, sketches: list[np.ndarray], same: int, of: int) -> np.ndarray:
    """True for texts whose bits allow a link with another text of the group.

    Two sketches differ in no more bits than the texts differ in shingles.  A sketch twice as long
    folds onto a shorter one; texts that could link never differ by more than that.
    """
    lengths = np.array([len(b) for b in sketches])
    alive = np.zeros(len(sizes), bool)
    for length in np.unique(lengths):
        own, twice = np.flatnonzero(lengths == length), np.flatnonzero(lengths == 2 * length)
        rows = [sketches[i] for i in own] + [sketches[i][:length] ^ sketches[i][length:] for i in twice]
        if len(rows) < 2:
            continue
        at = np.r_[own, twice]
        bits = np.unpackbits(np.stack(rows), axis=1).astype(np.float32)
        ones, n = bits.sum(1), sizes[at]
        for a in range(0, len(own), _ROWS):
            block = slice(a, min(a + _ROWS, len(own)))
            apart = ones[block, None] + ones - 2 * bits[block] @ bits.T
            total = n[block, None] + n
            ok = (apart * (of + same) <= total * (of - same)) & (
                of * np.minimum(n[block, None], n) >= same * np.maximum(n[block, None], n))
            ok[np.arange(len(ok)), np.arange(a, a + len(ok))] = False
            alive[own[block]] |= ok.any(1)
            alive[at] |= ok.any(0)
    return alive


def _groups(batches, columns: int) -> Iterator[list[tuple]]:
    """Rows of sorted batches gathered by their first three columns, without these."""
    held, group = None, []
    for batch in batches:
        for row in zip(*(batch.column(i).to_pylist() for i in range(columns))):
            if row[:3] != held:
                if len(group) > 1:
                    yield group
                held, group = row[:3], []
            group.append(row)
    if len(group) > 1:
        yield group


def _link_group(ids: np.ndarray, tiles: np.ndarray, sets: list[np.ndarray], same: int, of: int) -> np.ndarray:
    """For each text the smallest id it is linked with, directly or not, within the group."""
    sizes = np.array([len(s) for s in sets])
    values, where, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[where] > 1
    column = (np.cumsum(counts > 1) - 1)[where[shared]]
    owner = owner[shared]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for a in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        lo, hi = np.searchsorted(column, [a, a + _COLUMNS])
        has = np.zeros((len(sets), _COLUMNS), np.float32)
        has[owner[lo:hi], column[lo:hi] - a] = 1
        for b in range(0, len(sets), _ROWS):
            common[b:b + _ROWS] += has[b:b + _ROWS] @ has.T
    low = ids.copy()
    for a in range(0, len(sets), _ROWS):
        inter = common[a:a + _ROWS].astype(np.int64)
        linked = of * inter >= same * (sizes[a:a + _ROWS, None] + sizes - inter)
        if tiles.min() != tiles.max():
            linked &= tiles[a:a + _ROWS, None] != tiles
        linked[np.arange(len(linked)), np.arange(a, a + len(linked))] = False
        for i in np.flatnonzero(linked.any(1)):
            seen = np.unique(np.append(low[linked[i]], low[a + i]))
            if len(seen) > 1:
                low[np.isin(low, seen)] = seen[0]
    return low


def near_texts(docs: DataFrame, width: int = 5, same: int = 80, of: int = 100, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Group whole texts whose sets of ``width``-word shingles are similar enough.

    Two texts link when ``of`` * shared shingles >= ``same`` * all their shingles.  Returns, per row,
    the id, n_shingles and component_id, the smallest id reachable by links.  Texts with fewer than
    ``width`` words are one shingle; null texts and those without words have none and link with
    nothing.  Ids are unique whole numbers; a row without one only learns its text's group.

    Equal sets are joined once for all copies.  Texts that meet in cells of one hub form a
    group that is compared in tiles; groups return one link per text instead of all pairs.
    """
    spark = docs.sparkSession
    small_batches(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).cast("string").cast("binary").alias("text"))

    def survey(batches):
        """One row per text and, with a negative ``n``, cells that several texts of a batch have."""
        for batch in batches:
            sets = [shingle_set(t, width) for t in batch.column(1).to_pylist()]
            prints = np.array([_fingerprint(s) for s in sets], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_bits(s).tobytes() for s in sets], pa.binary())],
                names=["id", "print", "n", "bits"])
            once = [sets[i] for i in np.unique(prints, return_index=True)[1] if len(sets[i])]
            if once:
                keys, n = np.unique(np.concatenate([_cells(s, _band(len(s))) for s in once]), return_counts=True)
                keys, n = keys[n > 2], n[n > 2]
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(len(keys), pa.int64()), pa.array(keys.view(np.int64)), pa.array(-n.astype(np.int64)),
                     pa.nulls(len(keys), pa.binary())], names=["id", "print", "n", "bits"])

    surveyed = stored(texts.mapInArrow(survey, "id long, print long, n long, bits binary"))
    hints = (surveyed.filter("n < 0").groupBy("print").agg(F.sum(-F.col("n")).alias("n"))
             .orderBy(F.desc("n"), "print").limit(HINTS).toPandas())
    hot = hints["print"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hot)
    hints = spark.sparkContext.broadcast((hot[order], hints["n"].to_numpy(np.int64)[order]))

    def sketch(batches):
        done: set[int] = set()  # copies within this task need no rows of their own
        for batch in slices(batches):
            keys, prints, rare = [], [], []
            for text in batch.column(1).to_pylist():
                shingles = shingle_set(text, width)
                name = _fingerprint(shingles)
                if not len(shingles) or name in done:
                    continue
                done.add(name)
                for cells, plain in _prefixes(shingles, same, of, *hints.value):
                    keys.append(cells)
                    prints.append(np.full(len(cells), name, np.int64))
                    rare.append(np.full(len(cells), (plain << 32) + len(shingles), np.int64))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(prints)),
                     pa.array(np.concatenate(rare))], names=["key", "print", "rare"])

    # Texts whose sizes alone rule out a link with every other text in a cell leave it.  Its hub is
    # the text with the fewest cells of its own.
    by_size = W.partitionBy("key").orderBy("n")
    meet = W.partitionBy("key").orderBy("rare", "print")
    pairs = (texts.mapInArrow(sketch, "key long, print long, rare long")
             .withColumn("n", F.col("rare").bitwiseAND((1 << 32) - 1))
             .withColumn("smaller", F.lag("n").over(by_size)).withColumn("larger", F.lead("n").over(by_size))
             .filter((F.col("smaller") * of >= F.col("n") * same) | (F.col("n") * of >= F.col("larger") * same))
             .withColumn("hub", F.first("print").over(meet)).filter("hub <> print")
             .select("hub", "print").distinct())
    rows = surveyed.filter("n >= 0")
    classes = stored(copies(rows.filter("n > 0").drop("bits"), "print"))
    firsts = classes.filter("id = first").select("print", "id", "n")
    pairs = stored(pairs)
    members = pairs.unionAll(pairs.select("hub", F.col("hub").alias("print")).distinct())
    bits = rows.select("id", "print", "bits")
    members = members.join(firsts, "print")
    tiles = members.groupBy("hub").agg(F.ceil(F.greatest(
        F.sum("n") / TILE_SHINGLES, F.count("*") / TILE_TEXTS)).cast("int").alias("tiles"))
    members = (members.join(tiles, "hub").withColumn("tile", F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
               .select("hub", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
                       "tile", "id", "print", "n"))

    def possible(batches):
        """Members of the groups that their bits do not rule out."""
        for group in _groups(batches, 8):
            alive = _possible(np.array([g[6] for g in group]), [np.frombuffer(g[7], np.uint8) for g in group], same, of)
            if alive.any():
                columns = list(zip(*(g[:6] for g, a in zip(group, alive) if a)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 names=["hub", "low", "high", "tile", "id", "print"])

    types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
    members = stored(members.join(bits, ["id", "print"]).select(*members.columns, "bits")
                     .repartition("hub", "low", "high").sortWithinPartitions("hub", "low", "high")
                     .mapInArrow(possible, "hub long, low int, high int, tile int, id long, print long"))

    def shingles_of(batches):
        for batch in slices(batches):
            sets = [shingle_set(t, width) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_fingerprint(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["print", "shingles"])

    sets = (texts.join(members.select("id").distinct(), "id", "left_semi")
            .mapInArrow(shingles_of, "print long, shingles binary"))

    def link(batches):
        for group in _groups(batches, 6):
            ids = np.array([g[4] for g in group], np.int64)
            low = _link_group(ids, np.array([g[3] for g in group]), [np.frombuffer(g[5], np.uint64) for g in group],
                              same, of)
            yield pa.RecordBatch.from_pydict({"a": ids[low != ids], "b": low[low != ids]})

    links = (members.join(sets, "print").select("hub", "low", "high", "tile", "id", "shingles")
             .repartition("hub", "low", "high").sortWithinPartitions("hub", "low", "high")
             .mapInArrow(link, "a long, b long"))
    component = connected(links).select(F.col("id").alias("first"), "component")
    grouped = spread_join(classes, component)
    none = rows.filter("n = 0").select("id", "n", F.col("id").alias("component"))
    return grouped.select("id", "n", "component").unionAll(none).select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def duplicate_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: four-word shingles, similarity 0.85 or more."""
    prepare(spark)
    return near_texts(read_table(spark, base_dir, "documents"), width=4, same=85)
