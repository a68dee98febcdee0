"""Rankings of sliding windows, revised when late rows change a window that had closed.

Rows arrive in batches of ``BATCH_MS``.  A window is closed for a batch once an event at least
``TOLERANCE`` seconds past its end has arrived in an earlier batch.  Counts only grow, so an item that
a batch did not touch can only fall in a ranking: the new ranking consists of items of the
old one and of the batch's own best items.  One small row per window and batch is thus enough to replay a
window's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.prefix import join_blocks, tasks_for
from eventlens.operators.ranking import contenders, top_n
from eventlens.operators.scan import ordered_scan

BATCH_MS = 300_000
SIZE = 3600
SLIDE = 300
TOLERANCE = 5
PANES_PER_TASK = 50_000  # each stands in twelve windows


def with_arrival_batch(log: DataFrame) -> DataFrame:
    """The log's behavior, item_id and ts_s with ``batch``, the number of the row's arrival batch."""
    return log.select("behavior", "item_id", "ts_s", F.floor(F.col("ingest_ms") / BATCH_MS).cast("long").alias("batch"))


def arrival_panes(log: DataFrame) -> DataFrame:
    """Page views per item, arrival batch and pane of ``SLIDE`` seconds: columns item_id, batch, pane, n."""
    return (log.filter(F.col("behavior") == "pv")
            .groupBy("item_id", "batch", F.floor(F.col("ts_s") / SLIDE).cast("long").alias("pane"))
            .agg(F.count(F.lit(1)).alias("n")))


def arrival_progress(log: DataFrame) -> DataFrame:
    """Newest event time of each arrival batch: columns batch, newest."""
    return log.groupBy("batch").agg(F.max("ts_s").alias("newest"))


def pane_windows(pane: str) -> Column:
    """Ends, in epoch seconds, of the windows that hold a pane."""
    return F.transform(F.sequence(F.lit(1), F.lit(SIZE // SLIDE)), lambda i: (F.col(pane) + i) * SLIDE)


def is_closed(window_end: Column) -> Column:
    """Whether a window had closed before a batch, given the newest event time ``seen`` before it."""
    return F.coalesce(window_end <= F.col("seen") - TOLERANCE, F.lit(False))


def _reranked(n: int):
    def step(ranking: list, row: tuple) -> tuple[list, list[tuple]]:
        window_end, batch, closed, items, views = row
        counts = dict(ranking) | dict(zip(map(int, items), map(int, views)))
        new = sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:n]
        if not closed or new == ranking:
            return new, []
        return new, [(window_end, batch, item, count, i) for i, (item, count) in enumerate(new, 1)]
    return step


def ranking_revisions(panes: DataFrame, progress: DataFrame, windows: DataFrame | None = None,
                      n: int = 3) -> DataFrame:
    """New rankings of closed windows: batch_end_ms, window_end_ms, item_id, views, rnk.

    ``panes`` and ``progress`` come from :func:`arrival_panes` and :func:`arrival_progress`, whole or
    in parts; ``windows`` (column window_end) restricts the result.  A ranking is given
    in full whenever an item or a count in it changes.
    """
    spark = panes.sparkSession
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    seen = (progress.groupBy("batch").agg(F.max("newest").alias("newest"))
            .select("batch", F.max("newest").over(earlier).alias("seen")).filter(F.col("batch").isNotNull()))
    # Placed by item before the fan-out, the counts so far need no further exchange.
    tasks = tasks_for(panes, PANES_PER_TASK, int(spark.conf.get("spark.sql.shuffle.partitions")))
    placed = panes.repartition(tasks, "item_id")
    # A revised ranking includes all that arrived before its window closed, so items below that need no fan-out.
    in_time = join_blocks(panes, seen, ["batch"]).filter(~is_closed((F.col("pane") + 1) * SLIDE))
    able = contenders(placed, in_time, ["item_id"], "pane", "n", SIZE // SLIDE, n)
    spread = able.select("item_id", "batch", "n", F.explode(pane_windows("pane")).alias("window_end"))
    if windows is not None:
        spread = spread.join(windows, "window_end", "left_semi")
    so_far = Window.partitionBy("item_id", "window_end").orderBy("batch")
    counts = (spread.groupBy("item_id", "window_end", "batch").agg(F.sum("n").alias("n"))
              .withColumn("views", F.sum("n").over(so_far)))
    best = top_n(counts, ["window_end", "batch"], [F.col("views").desc(), F.col("item_id").asc()], n)
    steps = (best.groupBy("window_end", "batch")
             .agg(F.collect_list("item_id").alias("items"), F.collect_list("views").alias("views"))
             .join(seen, "batch")
             .withColumn("closed", is_closed(F.col("window_end"))))
    revised = ordered_scan(steps, ["window_end"], ["batch"], ["batch", "closed", "items", "views"], list,
                           _reranked(n), lambda key, ranking: [],
                           "window_end long, batch long, item_id long, views long, rnk long")
    return revised.select(((F.col("batch") + 1) * BATCH_MS).alias("batch_end_ms"),
                          (F.col("window_end") * 1000).alias("window_end_ms"), "item_id", "views", "rnk")
