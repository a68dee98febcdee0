"""Event-time and processing-time window aggregates on epoch columns.

Windows are epoch-aligned ``[start, start + size)``.  In batch they are
computed with integer arithmetic on the epoch column (no row expansion for
tumbling windows); sliding windows are built from panes -- rows are first
counted per slide-wide pane, and only the pane counts are fanned out to the
``size / slide`` windows that contain them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import col_, floor_to
from eventlens.operators.ranking import contenders

_UNIT_TS = {"s": F.timestamp_seconds, "ms": F.timestamp_millis}


def window_bounds(t: str | Column, size: int, unit: str = "s") -> tuple[Column, Column]:
    """(window_start, window_end) timestamps of the tumbling window holding ``t``."""
    start = floor_to(t, size)
    to_ts = _UNIT_TS[unit]
    return to_ts(start).alias("window_start"), to_ts(start + F.lit(size)).alias("window_end")


def window_count(df: DataFrame, keys: list[str], t: str, size: int, unit: str = "s",
                 out: str = "n", condition: Column | None = None,
                 extra: dict[str, Column] | None = None) -> DataFrame:
    """Rows per key and tumbling window: keys, window_start, window_end, ``out``.

    ``extra`` adds further aggregates (name -> aggregate column).  Counting is
    algebraic, so map-side partial aggregation absorbs a hot key or window.
    """
    if condition is not None:
        df = df.filter(condition)
    start = floor_to(t, size).alias("_ws")
    aggs = [F.count(F.lit(1)).alias(out)] + [c.alias(n) for n, c in (extra or {}).items()]
    counted = df.groupBy(*[F.col(k) for k in keys], start).agg(*aggs)
    to_ts = _UNIT_TS[unit]
    return counted.select(*keys, to_ts("_ws").alias("window_start"),
                          to_ts(F.col("_ws") + F.lit(size)).alias("window_end"),
                          out, *(extra or {}).keys())


def sliding_count(df: DataFrame, keys: list[str], t: str, size: int, slide: int,
                  unit: str = "s", out: str = "n", best: int | None = None) -> DataFrame:
    """Rows per key in every sliding window of ``size`` advancing by ``slide``.

    Returns keys, ``_we`` (window end in the epoch unit of ``t``) and ``out``.
    Every window containing a row is reported, including those reaching past
    the data.  ``size`` must be a multiple of ``slide``.  For a ranking, ``best``
    is its length: counts that cannot be among a window's ``best`` largest may then
    be missing or too small, which spares most keys the fan-out.
    """
    if size % slide:
        raise ValueError("size must be a multiple of slide")
    panes = (df.groupBy(*[F.col(k) for k in keys],
                        F.floor(col_(t) / F.lit(slide)).cast("long").alias("_pane"))
             .agg(F.count(F.lit(1)).alias("_c")))
    # Place the pane counts by key before fanning them out: the per-window sums
    # then run in the same tasks without another exchange, the shuffle carries
    # one row per (key, pane) instead of one per (key, window), and an explicit
    # partition count keeps the fan-out stage as wide as the cluster.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = panes.repartition(parts, *[F.col(k) for k in keys]) if keys else panes
    if best:
        placed = contenders(placed, panes, keys, "_pane", "_c", size // slide, best)
    fan = F.explode(F.sequence(F.lit(1), F.lit(size // slide))).alias("_i")
    spread = placed.select(*keys, "_pane", "_c", fan)
    return (spread.groupBy(*keys, ((F.col("_pane") + F.col("_i")) * F.lit(slide)).alias("_we"))
            .agg(F.sum("_c").alias(out)))


def window_collect(df: DataFrame, keys: list[str], t: str, size: int, value: str,
                   order: list[str], unit: str = "s", out: str = "values") -> DataFrame:
    """Per key and tumbling window, the list of ``value`` in ``order``, duplicates kept."""
    start = floor_to(t, size).alias("_ws")
    item = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.col(value).alias("_v"))
    grouped = df.groupBy(*[F.col(k) for k in keys], start).agg(F.sort_array(F.collect_list(item)).alias("_l"))
    to_ts = _UNIT_TS[unit]
    return grouped.select(*keys, to_ts("_ws").alias("window_start"),
                          to_ts(F.col("_ws") + F.lit(size)).alias("window_end"),
                          F.transform("_l", lambda s: s["_v"]).alias(out))
