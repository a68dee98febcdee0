"""Counting and distinct-counting aggregates for traffic and marketing metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.hashing import hash31
from eventlens.functions.time import col_, floor_to


def count_by(df: DataFrame, keys: list[str | Column], out: str = "n") -> DataFrame:
    """Rows per key (a null key is its own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def salted_count(df: DataFrame, keys: list[str], salt_from: str, salts: int = 8,
                 out: str = "n") -> DataFrame:
    """Two-stage count: per (keys, salt) first, then summed per key.

    The salt is derived from a stable row column (``pmod(xxhash64(col), salts)``),
    so a retried task puts every row in the same group again.  Spark already
    pre-aggregates counts on the map side; explicit salting additionally
    spreads the final stage of a hot key over ``salts`` tasks.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_from)), F.lit(salts)).alias("_salt")
    partial = df.groupBy(*keys, salt).agg(F.count(F.lit(1)).alias("_c"))
    return partial.groupBy(*keys).agg(F.sum("_c").cast("long").alias(out))


def distinct_count(df: DataFrame, keys: list[str | Column], value: str | Column,
                   out: str = "uv") -> DataFrame:
    """Exact number of distinct non-null ``value`` per key.

    Spark plans this as an aggregation on (keys, value) followed by a count,
    so the exchange carries distinct pairs, not rows.
    """
    return df.groupBy(*keys).agg(F.count_distinct(col_(value)).alias(out))


def approx_distinct(df: DataFrame, keys: list[str | Column], value: str | Column,
                    out: str = "uv_est", rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ distinct estimate per key, with fixed-size state per key."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(col_(value), rsd).alias(out))


def bitmap_distinct(df: DataFrame, keys: list[str], position: Column,
                    out: str = "uv_bits") -> DataFrame:
    """Number of distinct non-negative positions per key, counted as set bits.

    Positions are grouped into fixed-size bitmap buckets (32,768 positions,
    4 KiB each); each (key, bucket) is one bitmap built by partial
    aggregation, and the per-bucket bit counts are summed per key.  This pays
    off when positions are dense; for a few positions per bucket an exact
    distinct count of positions shuffles less.
    """
    pos = df.select(*keys, position.alias("_p")).filter(F.col("_p").isNotNull())
    per_bucket = (pos.groupBy(*keys, F.bitmap_bucket_number("_p").alias("_b"))
                  .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_p")).alias("_bm")))
    return (per_bucket.groupBy(*keys)
            .agg(F.sum(F.bitmap_count("_bm")).cast("long").alias(out)))


def user_hash_position(user: str | Column) -> Column:
    """31-bit hash position of a numeric user id written as decimal text."""
    return hash31(col_(user).cast("string"))


def day_to_date(df: DataFrame, day: str, slot: str, user: str) -> DataFrame:
    """Day-to-date views and distinct users at every active slot of each day.

    For each (day, slot) holding a row: ``pv`` counts rows of that day at or
    before the slot, ``uv`` counts distinct non-null users among them.  The
    input is read once and reduced to one row per slot and user; each user's
    first slot of the day is flagged among those, so no window sees more than
    a day's slots of one user, or one row per active slot.
    """
    cells = df.groupBy(day, slot, user).agg(F.count(F.lit(1)).alias("_n"))
    first = F.min(slot).over(Window.partitionBy(day, user)) == F.col(slot)
    per_slot = (cells.withColumn("_new", (first & F.col(user).isNotNull()).cast("long"))
                .groupBy(day, slot).agg(F.sum("_n").alias("_pv"), F.sum("_new").alias("_nu")))
    w = Window.partitionBy(day).orderBy(slot).rowsBetween(Window.unboundedPreceding, 0)
    return per_slot.select(day, slot, F.sum("_pv").over(w).cast("long").alias("pv"),
                           F.sum("_nu").over(w).cast("long").alias("uv"))


def hour_start(seconds: str | Column) -> Column:
    """Start of the UTC hour of an epoch-seconds column, in epoch seconds."""
    return floor_to(seconds, 3600)
