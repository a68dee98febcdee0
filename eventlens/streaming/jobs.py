"""Structured Streaming forms of the library's jobs.

Each ``start_*`` function takes a streaming DataFrame of raw rows (from
:func:`eventlens.sources.tables.stream_table`, a file folder or a topic), an
output path and a checkpoint path, and returns the running query.  All jobs
restart from their checkpoint without losing or repeating input:

* append outputs use Spark's file sink, whose commit log makes them exactly once;
* keyed outputs (running counts, current prices, rankings) are written per
  micro-batch by :func:`eventlens.sources.sinks.write_keyed_batch`, which
  overwrites the batch's own folder on retry, and read back with
  :func:`eventlens.sources.sinks.read_keyed`.

``trigger`` is passed to ``DataStreamWriter.trigger``; use
``{"availableNow": True}`` to process what has arrived and stop, or
``{"processingTime": "5 seconds"}`` for a live job.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.time import epoch_millis, floor_to, millis_ts, seconds_ts
from eventlens.operators.ranking import top_n
from eventlens.operators.revisions import (arrival_panes, arrival_progress, pane_windows, ranking_revisions,
                                           with_arrival_batch)
from eventlens.operators.sketches import merged_sketches, visitor_sketches
from eventlens.sources.sinks import BATCH_COL, earlier_batches, latest_groups, write_keyed_batch
from eventlens.sources.topics import avro_prices

DEFAULT_TRIGGER = {"processingTime": "5 seconds"}


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str = "append"):
    return (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DEFAULT_TRIGGER)))


def start_append(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
                 trigger: dict | None = None) -> StreamingQuery:
    """Append rows to a Parquet table exactly once."""
    w = _writer(df, checkpoint, trigger).format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.start(path)


def start_keyed(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                mode: str = "update", transform: Callable[[DataFrame], DataFrame] | None = None,
                keys: list[str] | None = None, deleted: Column | None = None) -> StreamingQuery:
    """Write each micro-batch's changed keyed rows so that retries overwrite, never duplicate.

    With ``keys`` the batches are merged now and then; rows flagged by ``deleted`` end their key.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_keyed_batch(transform(batch) if transform else batch, batch_id, path, keys, deleted)
    return _writer(df, checkpoint, trigger, mode).foreachBatch(sink).start()


# --- ingest ------------------------------------------------------------------

def start_ingest(raw: DataFrame, valid: Callable[[DataFrame], DataFrame],
                 quarantine: Callable[[DataFrame], DataFrame], path: str, quarantine_path: str,
                 checkpoint: str, partition_by: list[str] | None = None,
                 trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Two exactly-once append queries over one raw stream: typed rows and quarantine."""
    q1 = start_append(valid(raw), path, checkpoint.rstrip("/") + "/valid", partition_by, trigger)
    q2 = start_append(quarantine(raw), quarantine_path, checkpoint.rstrip("/") + "/quarantine",
                      None, trigger)
    return q1, q2


# --- windowed aggregates -------------------------------------------------------

# Without a ``delay`` these counts keep every window open: a row counts however late it arrives, and
# the window's new total replaces the old one.  Write them with :func:`start_keyed` in its update
# mode; the state has one row per key and window.  With a ``delay`` a window is final, its state
# is released once event time has passed it by that much, and rows later than that are dropped.

def _timed(df: DataFrame, time_col: str, delay: str | None) -> DataFrame:
    return df.withWatermark(time_col, delay) if delay else df


def hourly_page_view_counts(log: DataFrame, delay: str | None = None) -> DataFrame:
    """Streaming page views per event-time hour."""
    views = _timed(log.filter(F.col("behavior") == "pv").select(seconds_ts("ts_s").alias("event_ts")),
                   "event_ts", delay)
    counted = views.groupBy(F.window("event_ts", "1 hour")).agg(F.count(F.lit(1)).alias("pv"))
    return counted.select(F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), "pv")


def item_window_counts(log: DataFrame, delay: str | None = None) -> DataFrame:
    """Streaming page views per item and sliding hour (5-minute slide)."""
    views = _timed(log.filter(F.col("behavior") == "pv").select("item_id", seconds_ts("ts_s").alias("event_ts")),
                   "event_ts", delay)
    counted = (views.groupBy("item_id", F.window("event_ts", "1 hour", "5 minutes"))
               .agg(F.count(F.lit(1)).alias("views")))
    return counted.select("item_id", F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), "views")


def start_hot_items(log: DataFrame, path: str, checkpoint: str, delay: str | None = None,
                    n: int = 3, trigger: dict | None = None) -> StreamingQuery:
    """Top ``n`` items per sliding hour, revised whenever rows of the hour arrive, however late.

    Counts only grow, so a window's new ranking consists of items that the batch changed and items
    of the old ranking; nothing but the rankings is stored.  Read them with
    ``read_replaced_groups(spark, path, ['window_end_ms'])``.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(epoch_millis("window_end").alias("window_end_ms"), "item_id", "views").persist()
        first, last = changed.agg(F.min("window_end_ms"), F.max("window_end_ms")).first()
        old = earlier_batches(batch.sparkSession, path, batch_id)
        counts = changed
        if old is not None and first is not None:
            old = latest_groups(old.filter(F.col("window_end_ms").between(first, last)), ["window_end_ms"]).join(
                changed.select("window_end_ms").distinct(), "window_end_ms", "left_semi")
            counts = (changed.unionByName(old.select("window_end_ms", "item_id", "views"))
                      .groupBy("window_end_ms", "item_id").agg(F.max("views").alias("views")))
        write_keyed_batch(top_n(counts, ["window_end_ms"], [F.col("views").desc(), F.col("item_id").asc()], n),
                          batch_id, path, ["window_end_ms"])
        changed.unpersist()

    return _writer(item_window_counts(log, delay), checkpoint, trigger, "update").foreachBatch(sink).start()


def start_ranking_revisions(log: DataFrame, root: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Rankings of closed windows, revised when late rows change them (see ``ranking_revisions``).

    Rows are expected in order of arrival, in files of any size.  View counts per arrival
    batch are kept under ``root``; each micro-batch works out the windows that it touched anew.  Read
    all revisions with ``read_replaced_groups(spark, root + '/revisions', ['window_end_ms'])``; the
    last one of a window is its current ranking.
    """
    panes_path, newest_path, out_path = (f"{root.rstrip('/')}/{d}" for d in ("panes", "newest", "revisions"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = with_arrival_batch(batch).persist()
        write_keyed_batch(arrival_panes(rows), batch_id, panes_path)
        write_keyed_batch(arrival_progress(rows), batch_id, newest_path)
        rows.unpersist()
        panes = earlier_batches(spark, panes_path, batch_id + 1)
        fresh = panes.filter(F.col(BATCH_COL) == batch_id).select("pane").distinct()
        windows = fresh.select(F.explode(pane_windows("pane")).alias("window_end")).distinct()
        newest = earlier_batches(spark, newest_path, batch_id + 1)
        write_keyed_batch(ranking_revisions(panes, newest, windows), batch_id, out_path, ["window_end_ms"])

    return _writer(log, checkpoint, trigger).foreachBatch(sink).start()


def hourly_visitors(log: DataFrame, delay: str | None = None) -> DataFrame:
    """Streaming exact distinct viewers per hour; the state holds every (hour, user) of open hours."""
    views = _timed(log.filter((F.col("behavior") == "pv") & F.col("user_id").isNotNull())
                   .select("user_id", seconds_ts(floor_to("ts_s", 3600)).alias("hour")), "hour", delay)
    first_visits = views.dropDuplicates(["hour", "user_id"])
    counted = first_visits.groupBy(F.window("hour", "1 hour")).agg(F.count(F.lit(1)).alias("uv"))
    return counted.select(F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), "uv")


def total_visitors(log: DataFrame) -> DataFrame:
    """Streaming exact distinct users with a page view; the state holds every user seen."""
    users = (log.filter((F.col("behavior") == "pv") & F.col("user_id").isNotNull())
             .select("user_id").dropDuplicates(["user_id"]))
    return users.groupBy().agg(F.count(F.lit(1)).alias("uv"))


def sensor_window_counts(readings: DataFrame, delay: str | None = None) -> DataFrame:
    """Streaming readings per sensor and five-second event-time window."""
    counted = (_timed(readings, "ts", delay).groupBy("sensor_id", F.window("ts", "5 seconds"))
               .agg(F.count(F.lit(1)).alias("n")))
    return counted.select("sensor_id", F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), "n")


def word_counts(lines: DataFrame, delay: str = "1 minute") -> DataFrame:
    """Streaming word counts per five-second arrival window."""
    from eventlens.functions.text import tokens
    words = (lines.select(millis_ts("ingest_ms").alias("arrival"), F.explode(tokens("value")).alias("word"))
             .withWatermark("arrival", delay))
    counted = words.groupBy(F.window("arrival", "5 seconds"), "word").agg(F.count(F.lit(1)).alias("n"))
    return counted.select(F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), "word", "n")


# --- joins -----------------------------------------------------------------------

def reconciliation(pays: DataFrame, receipts: DataFrame, bound: str | None = None) -> DataFrame:
    """Streaming payments matched with receipts in either arrival order.

    Without ``bound`` both sides are kept in state forever (every payment can
    still meet its receipt).  With ``bound`` (e.g. ``"1 day"``) state expires
    once event time passes it, which trades late matches for bounded state.
    """
    p = pays.filter((F.col("event_type") == "pay") & F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))
    p = p.select("order_id", F.col("tx_id").alias("p_tx"), F.col("ts_s").alias("pay_ts_s"),
                 seconds_ts("ts_s").alias("p_ts"))
    r = receipts.select(F.col("tx_id").alias("r_tx"), F.col("ts_s").alias("receipt_ts_s"),
                        "pay_channel", seconds_ts("ts_s").alias("r_ts"))
    cond = F.col("p_tx") == F.col("r_tx")
    if bound:
        p, r = p.withWatermark("p_ts", bound), r.withWatermark("r_ts", bound)
        cond = cond & F.expr(f"r_ts BETWEEN p_ts - INTERVAL {bound} AND p_ts + INTERVAL {bound}")
    return p.join(r, cond).select("order_id", F.col("p_tx").alias("tx_id"), "pay_ts_s",
                                  "receipt_ts_s", "pay_channel")


def price_interval_pairs(lookups: DataFrame, changes: DataFrame, lower_s: int = 0,
                         upper_s: int = 30, how: str = "inner", time_col: str = "ingest_ts",
                         delay: str = "1 minute") -> DataFrame:
    """Streaming interval join of lookups with price changes of the same product.

    Both sides are watermarked, so state is released once neither side can
    produce a match; a left join emits null-padded lookups after that point.
    """
    l = lookups.select(F.col("id").alias("l_id"), F.col("kafka_offset").alias("l_offset"),
                       F.col("op_ts").alias("l_op_ts"), F.col(time_col).alias("l_t")).withWatermark("l_t", delay)
    r = changes.select(F.col("id").alias("r_id"), F.col("kafka_offset").alias("r_offset"),
                       F.col("op_ts").alias("r_op_ts"), "total_price",
                       F.col(time_col).alias("r_t")).withWatermark("r_t", delay)
    cond = ((F.col("l_id") == F.col("r_id"))
            & (F.col("l_t") >= F.col("r_t") + F.expr(f"INTERVAL {lower_s} SECONDS"))
            & (F.col("l_t") <= F.col("r_t") + F.expr(f"INTERVAL {upper_s} SECONDS")))
    joined = l.join(r, cond, "leftOuter" if how == "left" else "inner")
    return joined.select(F.col("l_id").alias("id"), "l_offset", "l_op_ts", "r_offset", "r_op_ts",
                         "total_price")


def start_delivery(df: DataFrame, send, ack_path: str, checkpoint: str, batch_size: int = 500,
                   key: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Deliver every micro-batch in batches, at least once, and log the acknowledgements.

    ``foreachBatch`` returns only after every task has sent all its batches,
    so the checkpoint never commits records still in flight; a failed batch is
    replayed whole.
    """
    from eventlens.sources.sinks import deliver

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_keyed_batch(deliver(batch, send, batch_size, key), batch_id, ack_path)
    return _writer(df, checkpoint, trigger).foreachBatch(sink).start()


def latest_price_updates(changes: DataFrame) -> DataFrame:
    """Streaming last message per product (update mode); delete messages are passed on.

    Written with :func:`start_keyed`, the sink keeps one row per product and a
    null price removes it when read back with
    ``read_keyed(..., deleted=F.col('total_price').isNull())``.
    """
    last = changes.groupBy("id").agg(F.max_by(F.struct("kafka_offset", "total_price", "op_ts"),
                                              F.col("kafka_offset")).alias("m"))
    return last.select("id", "m.total_price", "m.op_ts", "m.kafka_offset")


def latest_avro_prices(topic: DataFrame) -> DataFrame:
    """Streaming last readable message per product of the Avro-encoded topic, deletes passed on.

    Read the sink with ``read_keyed(..., deleted=F.col('deleted'))``.
    """
    last = avro_prices(topic).filter("readable").groupBy("id").agg(F.max_by(
        F.struct("total_price", "kafka_offset", "deleted"), F.col("kafka_offset")).alias("m"))
    return last.select("id", "m.*")


def record_counts(log: DataFrame, offset: str = "log_offset", shard_bits: int = 40) -> DataFrame:
    """Streaming rows read per log shard (offset bits above ``shard_bits``), in update mode."""
    shards = log.select(F.shiftright(F.col(offset), shard_bits).alias("shard"))
    return shards.groupBy("shard").agg(F.count(F.lit(1)).alias("n"))


def start_behavior_ingest(raw: DataFrame, path: str, quarantine_path: str, checkpoint: str,
                          trigger: dict | None = None):
    """Typed behaviour rows partitioned by event_date, plus the quarantine, exactly once."""
    from eventlens.sources.ingest import behavior_quarantine, behavior_rows
    return start_ingest(raw, behavior_rows, behavior_quarantine, path, quarantine_path, checkpoint,
                        ["event_date"], trigger)


def start_price_left_join(lookups: DataFrame, changes: DataFrame, root: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Left join of every lookup with every price message of its product, kept current.

    A new message can add pairs to old lookups, so results are replaced per
    product: each micro-batch appends its rows to the stored history of both
    topics and recomputes the join for the products it touched, writing them
    under its batch id.  Read with ``read_replaced_groups(spark, root + '/result', ['id'])``.
    The stored history grows with the topics, as an unbounded join must.
    """
    tagged = (lookups.select("id", F.col("kafka_offset").alias("offset"), "op_ts",
                             F.lit(None).cast("double").alias("total_price"), F.lit(1).alias("tag"))
              .unionByName(changes.select("id", F.col("kafka_offset").alias("offset"), "op_ts",
                                          "total_price", F.lit(0).alias("tag"))))
    history, result = f"{root.rstrip('/')}/history", f"{root.rstrip('/')}/result"

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_keyed_batch(batch, batch_id, history)
        touched = batch.select("id").distinct()
        seen = earlier_batches(spark, history, batch_id + 1)
        if seen is None:
            return
        seen = seen.join(touched, "id", "left_semi")
        left = seen.filter(F.col("tag") == 1).select("id", F.col("offset").alias("l_offset"),
                                                     F.col("op_ts").alias("l_op_ts"))
        right = seen.filter(F.col("tag") == 0).select("id", F.col("offset").alias("r_offset"),
                                                      F.col("op_ts").alias("r_op_ts"), "total_price")
        pairs = left.join(right, "id", "left").select("id", "l_offset", "l_op_ts", "r_offset",
                                                      "r_op_ts", "total_price")
        write_keyed_batch(pairs, batch_id, result, ["id"])

    return _writer(tagged, checkpoint, trigger).foreachBatch(sink).start()


def start_visitor_sketches(log: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep one visitor summary per hour; late rows update that of their hour.

    Read them with ``read_keyed(spark, path, ['hour'])`` and answer any range of hours with
    :mod:`eventlens.operators.sketches`.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = visitor_sketches(batch)
        old = earlier_batches(batch.sparkSession, path, batch_id)
        if old is not None:
            old = latest_groups(old, ["hour"]).join(fresh.select("hour"), "hour", "left_semi")
            fresh = merged_sketches(fresh.unionByName(old))
        write_keyed_batch(fresh, batch_id, path, ["hour"])

    return _writer(log, checkpoint, trigger).foreachBatch(sink).start()
