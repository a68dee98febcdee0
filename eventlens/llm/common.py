"""Helpers shared by the text and vector operators."""

from __future__ import annotations

import uuid

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import checkpoint_dir, ship_library
from eventlens.sources.tables import table_path

_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))


def prepare(spark: SparkSession) -> str:
    """Make this package importable in tasks and return the shared work folder."""
    ship_library(spark)
    return checkpoint_dir(spark)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def small_batches(spark: SparkSession, size: int = 8 << 20) -> None:
    """Let rows with long texts reach Python in batches of ``size`` bytes at most."""
    now = spark.conf.get(_BATCH_BYTES, None)
    if now and now.rstrip("b").lstrip("-").isdigit() and not 0 < int(now.rstrip("b")) <= size:
        spark.conf.set(_BATCH_BYTES, str(size))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: after a lost executor only the reading task runs again, and a result
    that several later steps use is computed once.  Its shuffle files go as soon as it is written.
    """
    conf = df.sparkSession.conf
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    before = conf.get(_CLEANUP, "false")
    conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """A column name that ``df`` does not have."""
    while name in df.columns:
        name += "_"
    return name


def slices(batches, rows: int = 1000):
    """Smaller batches, so that what is worked out for one of them needs little memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def word_list(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of anything but space and the control characters 9 to 13."""
    return text.split() if text else []


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any bits of the result can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """64-bit hash of every run of ``width`` words; a shorter text counts as one run."""
    if not words:
        return np.empty(0, np.uint64)
    return combined(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), width)


def combined(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` word hashes; fewer count as one run."""
    width = min(width, len(hashes))
    total = np.zeros(len(hashes) - width + 1 if width else 0, np.uint64)
    for i in range(width):
        total = mix(total * _MIX[0] + hashes[i:len(hashes) - width + 1 + i])
    return total


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected(edges: DataFrame) -> DataFrame:
    """Smallest id reachable from every id that has a link: columns ``id`` and ``component``.

    ``edges`` holds long columns ``a`` and ``b``.  Each round hangs every node under the smallest
    neighbour of its neighbourhood (large-star, then small-star), so chains shrink
    geometrically and no component is ever gathered in one task.
    """
    edges = stored(edges.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = _checksum(edges)
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.filter("b > a").join(low, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")))
        large = large.filter("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionAll(low.select("a", F.col("m").alias("b")))
                 .filter("a <> b").distinct())
        before, edges = seen, stored(small)
        seen = _checksum(edges)
        if seen == before:
            break
    roots = edges.select(F.col("b").alias("id")).distinct()
    return (edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .unionAll(roots.select("id", F.col("id").alias("component"))))


SALTS = 64


def copies(rows: DataFrame, *keys: str) -> DataFrame:
    """Add ``first``, the smallest ``id`` with the same ``keys``, and ``copies``, their number.

    Keys must not be null.
    """
    groups = (rows.groupBy(*keys).agg(F.min("id").alias("first"), F.count("*").alias("copies"))
              .filter("copies > 1")
              .select(*keys, "first", "copies", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    return (rows.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"))
            .join(groups, [*keys, "salt"], "left").drop("salt")
            .withColumn("first", F.coalesce("first", "id")).withColumn("copies", F.coalesce("copies", F.lit(1))))


def spread_join(members: DataFrame, component: DataFrame) -> DataFrame:
    """Give the rows of :func:`copies` the ``component`` of their ``first`` row, itself by default.

    ``component`` has columns first, component and any others.  The copies of one row are dealt
    over up to ``SALTS`` tasks.
    """
    sizes = members.filter("id = first").select("first", F.least("copies", F.lit(SALTS)).cast("int").alias("salts"))
    component = (component.join(sizes, "first")
                 .withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))).drop("salts"))
    return (members.withColumn("salt", F.pmod(F.xxhash64("id"), F.least("copies", F.lit(SALTS))).cast("int"))
            .join(component, ["first", "salt"], "left").drop("salt")
            .withColumn("component", F.coalesce("component", "first")))
