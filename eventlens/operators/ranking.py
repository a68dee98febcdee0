"""Top-k rankings: hot items per window and highest readings per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.prefix import time_block


def top_n(df: DataFrame, partition: list[str], order: list, n: int, rank_col: str = "rnk") -> DataFrame:
    """Rows ranked 1..n per partition by ``order`` (``row_number``, so ties never exceed n).

    Spark turns the ``rank <= n`` filter into a window group limit that runs
    before and after the exchange, so at most n rows per partition value and
    map task are shuffled.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("long"))
            .filter(F.col(rank_col) <= n))


def contenders(panes: DataFrame, known: DataFrame, keys: list[str], pane: str, count: str, width: int, n: int) -> DataFrame:
    """Counts per key and pane, without keys too small for the ``n`` largest of any window of ``width`` panes.

    Time is cut into blocks of half a window.  A window that touches a block holds that block or a neighbour
    whole, so its n-th largest count is at least the smallest n-th largest of these three.  It reaches two blocks
    further at most, so a key with fewer rows than that in the five blocks around ranks in none of these
    windows.  ``known`` gives the counts that every ranking includes, ``panes`` or a part of them; those of one
    row are many and rarely lead, so they are left out there.
    """
    half = (width + 1) // 2

    def with_block(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_block", time_block(pane, half))

    sums = with_block(known.filter(F.col(count) > 1)).groupBy(*keys, "_block").agg(F.sum(count).alias("_least"))
    nth = top_n(sums, ["_block"], [F.col("_least").desc()], n, "_rank").filter(F.col("_rank") == n)
    least = (nth.select("_least", F.explode(F.sequence(F.col("_block") - 1, F.col("_block") + 1)).alias("_block"))
             .groupBy("_block").agg(F.min("_least").alias("_least"), F.count(F.lit(1)).alias("_blocks")).filter("_blocks = 3"))
    around = Window.partitionBy(*keys).orderBy("_block").rangeBetween(-2, 2)
    # ``least`` has one row for each half window of time, however many rows and keys there are.
    return (with_block(panes).withColumn("_near", F.sum(count).over(around)).join(F.broadcast(least), "_block", "left")
            .filter(F.coalesce(F.col("_near") >= F.col("_least"), F.lit(True))).select(*panes.columns))


def top_values(df: DataFrame, keys: list[str], value: str, n: int = 3, out: str = "top") -> DataFrame:
    """The ``n`` largest values per key, descending, equal values repeated."""
    limited = top_n(df.select(*keys, value), keys, [F.col(value).desc()], n, "_r")
    return (limited.groupBy(*keys)
            .agg(F.sort_array(F.collect_list(value), asc=False).alias(out)))
