"""Late-row routing for windowed counts with a disorder tolerance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import col_
from eventlens.operators.prefix import balanced_blocks, blocked_prefix


def tag_late(df: DataFrame, arrival: list[str], event_time: str, window_end: Column,
             delay: int, out: str = "is_late", seen_before=None, **blocks) -> DataFrame:
    """Mark rows whose window had closed when they arrived.

    The watermark seen by a row is the largest ``event_time`` of all rows that
    arrived strictly before it (``arrival`` gives the order); the row is late
    when ``window_end <= watermark - delay``.  The first row is never late.  The running maximum over the whole feed is a
    blocked prefix scan, so no single task sees every row.  ``seen_before`` is
    the largest event time of rows that arrived before ``df`` (for a stream,
    those of earlier micro-batches).  ``blocks`` are passed to :func:`balanced_blocks`.
    """
    scanned = blocked_prefix(balanced_blocks(df, arrival[0], **blocks), [], arrival, F.col("_block"),
                             F.col(event_time), "max", "_wm", inclusive=False)
    mark = F.col("_wm")
    if seen_before is not None:
        mark = F.greatest(mark, F.lit(seen_before))
    late = F.coalesce(col_(window_end) <= mark - F.lit(delay), F.lit(False))
    return scanned.withColumn(out, late).drop("_wm", "_block")
