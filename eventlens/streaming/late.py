"""Streaming late-row routing for hourly page views and five-second sensor windows.

A row is late when its window had closed -- its end at or below the
largest event time of every earlier arrival minus the tolerance -- when it
arrived.  Each micro-batch is tagged against the largest event time of all
earlier batches (one number kept per batch) plus the earlier rows of its own
batch.  Late rows go to a side table; on-time ones are added to the
counts per window, kept as a keyed table.  Outputs are written per batch id and
state is read excluding the batch being written, so a retried batch
reproduces the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.time import floor_to, seconds_ts
from eventlens.operators.lateness import tag_late
from eventlens.operators.prefix import balanced_blocks, blocked_prefix, first_occurrence_flag
from eventlens.plans.sensors import LATE_DELAY_MS, WINDOW_MS
from eventlens.sources.changelog import latest_by_key
from eventlens.sources.sinks import BATCH_COL, earlier_batches, latest_groups, read_keyed, write_keyed_batch

HOUR = 3600


def _newest(spark: SparkSession, marks: str, before: int) -> int | None:
    """Largest event time that batches with an id below ``before`` brought."""
    rows = earlier_batches(spark, marks, before)
    return rows.agg(F.max("max_ts")).first()[0] if rows is not None else None


def _write_newest(rows: DataFrame, ts: str, seen: int | None, marks: str, batch_id: int) -> None:
    write_keyed_batch(rows.agg(F.greatest(F.max(ts), F.lit(seen)).alias("max_ts")), batch_id, marks, [])


def start_late_reading_routing(readings: DataFrame, root: str, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Route late readings to ``root/late``; keep counts per sensor and window in ``root/counts``.

    Read the counts with :func:`read_reading_counts`, on time or as corrections.
    """
    marks, late_path, counts_path = (f"{root.rstrip('/')}/{p}" for p in ("marks", "late", "counts"))
    start = floor_to("ts_ms", WINDOW_MS)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("line_no", "sensor_id", "ts_ms", "ingest_ms")
        seen = _newest(spark, marks, batch_id)
        tagged = tag_late(rows, ["ingest_ms", "line_no"], "ts_ms", start + WINDOW_MS, LATE_DELAY_MS, seen_before=seen).cache()
        write_keyed_batch(tagged.filter("is_late").select("line_no", "sensor_id", "ts_ms"), batch_id, late_path)
        counts = tagged.groupBy(start.alias("_w"), "sensor_id").agg(
            F.count_if(~F.col("is_late")).alias("published_n"), F.count_if("is_late").alias("late_n"))
        first, last = tagged.agg(F.min(start), F.max(start)).first()
        old = earlier_batches(spark, counts_path, batch_id)
        if old is not None and first is not None:
            old = latest_groups(old.filter(F.col("_w").between(first, last)), ["_w", "sensor_id"])
            old = old.join(counts.select("_w", "sensor_id"), ["_w", "sensor_id"], "left_semi")
            counts = counts.unionByName(old).groupBy("_w", "sensor_id").agg(
                F.sum("published_n").alias("published_n"), F.sum("late_n").alias("late_n"))
        write_keyed_batch(counts, batch_id, counts_path, ["_w", "sensor_id"])
        _write_newest(rows, "ts_ms", seen, marks, batch_id)
        tagged.unpersist()

    return (readings.writeStream.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).foreachBatch(sink).start())


def read_reading_counts(spark: SparkSession, root: str, corrections: bool = False) -> DataFrame:
    """On-time readings per sensor and window, or the windows that late readings correct."""
    rows = read_keyed(spark, f"{root.rstrip('/')}/counts", ["_w", "sensor_id"])
    window = [F.timestamp_millis("_w").alias("window_start"), F.timestamp_millis(F.col("_w") + WINDOW_MS).alias("window_end")]
    if corrections:
        return rows.filter("late_n > 0").select("sensor_id", *window, "published_n", "late_n",
                                                (F.col("published_n") + F.col("late_n")).alias("corrected_n"))
    return rows.filter("published_n > 0").select("sensor_id", *window, F.col("published_n").alias("n"))


def start_late_page_view_routing(log: DataFrame, root: str, checkpoint: str, delay: int = 5,
                                 trigger: dict | None = None) -> StreamingQuery:
    """Route late page views to ``root/late``; on-time counts per hour in ``root/hourly``."""
    marks, late_path, hourly = (f"{root.rstrip('/')}/{p}" for p in ("marks", "late", "hourly"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("log_offset", "ts_s", "ingest_ms", "behavior")
        seen = _newest(spark, marks, batch_id)
        tagged = tag_late(rows, ["ingest_ms", "log_offset"], "ts_s", floor_to("ts_s", HOUR) + HOUR,
                          delay, seen_before=seen)
        tagged = tagged.filter(F.col("behavior") == "pv").cache()
        write_keyed_batch(tagged.filter("is_late").select("log_offset", "ts_s"), batch_id, late_path)
        counts = (tagged.filter(~F.col("is_late")).groupBy(floor_to("ts_s", HOUR).alias("_h"))
                  .agg(F.count(F.lit(1)).alias("pv")))
        old = earlier_batches(spark, hourly, batch_id)
        if old is not None:
            current = latest_by_key(old.select("_h", "pv", BATCH_COL), ["_h"], BATCH_COL).drop(BATCH_COL)
            counts = (counts.join(current.withColumnRenamed("pv", "_old"), "_h", "left")
                      .select("_h", (F.col("pv") + F.coalesce("_old", F.lit(0))).alias("pv")))
        write_keyed_batch(counts.select("_h", seconds_ts("_h").alias("window_start"),
                                        seconds_ts(F.col("_h") + HOUR).alias("window_end"), "pv"),
                          batch_id, hourly, ["_h"])
        _write_newest(rows, "ts_s", seen, marks, batch_id)
        tagged.unpersist()

    return (log.writeStream.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).foreachBatch(sink).start())


def start_running_visitors(log: DataFrame, root: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """After every page view in arrival order, the distinct users seen so far (``root/result``).

    Users already seen live in a keyed table; each micro-batch flags the
    first visit of every user not seen before, prefix-sums the flags over
    the batch in arrival order (a blocked scan, so no single task holds the
    batch) and adds the total carried from earlier batches.  Outputs and
    state are written per batch id and read excluding the batch being
    written, so a retried batch reproduces its rows.
    """
    users, totals, result = (f"{root.rstrip('/')}/{p}" for p in ("users", "totals", "result"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        views = batch.filter(F.col("behavior") == "pv").select("log_offset", "user_id", "ingest_ms")
        seen = earlier_batches(spark, users, batch_id)
        prior = earlier_batches(spark, totals, batch_id)
        carried = (prior.agg(F.max("uv")).first()[0] if prior is not None else None) or 0
        flagged = first_occurrence_flag(views, [], "user_id", ["ingest_ms"], "log_offset")
        if seen is not None:
            old = seen.select("user_id").withColumn("_old", F.lit(True))
            flagged = (flagged.join(old, "user_id", "left")
                       .withColumn("_first", F.when(F.col("_old"), 0).otherwise(F.col("_first")))
                       .drop("_old"))
        flagged = flagged.cache()
        scanned = blocked_prefix(balanced_blocks(flagged, "ingest_ms"), [], ["ingest_ms", "log_offset"], F.col("_block"),
                                 F.col("_first").cast("long"), "sum", "_n")
        write_keyed_batch(scanned.select("log_offset", "user_id",
                                         (F.col("_n") + F.lit(carried)).cast("long").alias("uv_so_far")),
                          batch_id, result)
        new_users = flagged.filter(F.col("_first") == 1).select("user_id")
        write_keyed_batch(new_users, batch_id, users, ["user_id"])
        added = earlier_batches(spark, users, batch_id + 1).filter(F.col(BATCH_COL) == batch_id).count()
        write_keyed_batch(spark.range(1).select(F.lit(carried + added).cast("long").alias("uv")),
                          batch_id, totals, [])
        flagged.unpersist()

    return (log.writeStream.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).foreachBatch(sink).start())
