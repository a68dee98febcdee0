"""Streaming day-to-date page views and visitors per minute, revised as data arrives.

The result has no append-only form: a late row changes every later minute of
its day.  Each micro-batch therefore

1. adds its per-minute view counts to a keyed state table (date, minute) and
   each user's earliest minute of the day to a keyed table (date, user);
2. recomputes the day-to-date rows of every day it touched from those tables;
3. upserts the recomputed rows, keyed by (date, minute), with a write time.

State tables and outputs are written per batch id and read back excluding the
batch being written, so a retried batch recomputes the same rows and replaces
its own output instead of counting twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.sources.changelog import latest_by_key
from eventlens.sources.sinks import BATCH_COL, earlier_batches, write_keyed_batch


def _state(spark, path: str, keys: list[str], before: int) -> DataFrame | None:
    rows = earlier_batches(spark, path, before)
    if rows is None:
        return None
    return latest_by_key(rows, keys, BATCH_COL).drop(BATCH_COL)


def start_daily_pv_uv(access: DataFrame, root: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Maintain day-to-date (pv, uv) per active minute from a stream of typed access rows.

    Output rows (``root/result``) are keyed by (do_date, do_min); the value
    fields pv, uv and write_time sit beside the key.
    """
    from eventlens.functions.time import epoch_seconds, utc_date, utc_minute_label

    labelled = (access.filter(F.col("access_time").isNotNull())
                .select("user_id", epoch_seconds("access_time").alias("_s"))
                .select("user_id", F.date_format(utc_date("_s"), "yyyy-MM-dd").alias("do_date"),
                        utc_minute_label("_s").alias("do_min")))
    views_path, users_path, result_path = (f"{root.rstrip('/')}/{p}" for p in ("views", "users", "result"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cells = batch.groupBy("do_date", "do_min", "user_id").agg(F.count(F.lit(1)).alias("n")).cache()
        days = cells.select("do_date").distinct()
        delta = cells.groupBy("do_date", "do_min").agg(F.sum("n").alias("pv_min"))
        old = _state(spark, views_path, ["do_date", "do_min"], batch_id)
        if old is not None:
            delta = (delta.join(old.withColumnRenamed("pv_min", "old"), ["do_date", "do_min"], "left")
                     .select("do_date", "do_min", (F.col("pv_min") + F.coalesce("old", F.lit(0))).alias("pv_min")))
        write_keyed_batch(delta, batch_id, views_path, ["do_date", "do_min"])
        firsts = (cells.filter(F.col("user_id").isNotNull()).groupBy("do_date", "user_id")
                  .agg(F.min("do_min").alias("first_min")))
        old_u = _state(spark, users_path, ["do_date", "user_id"], batch_id)
        if old_u is not None:
            firsts = (firsts.join(old_u.withColumnRenamed("first_min", "old"), ["do_date", "user_id"], "left")
                      .select("do_date", "user_id", F.least("first_min", "old").alias("first_min")))
        write_keyed_batch(firsts, batch_id, users_path, ["do_date", "user_id"])
        views = _state(spark, views_path, ["do_date", "do_min"], batch_id + 1).join(days, "do_date")
        users = _state(spark, users_path, ["do_date", "user_id"], batch_id + 1).join(days, "do_date")
        rows = (views.select("do_date", "do_min", F.col("pv_min").alias("_n"), F.lit(None).cast("string").alias("user_id"))
                .unionByName(users.select("do_date", F.col("first_min").alias("do_min"), F.lit(0).cast("long").alias("_n"), "user_id")))
        result = _day_rows(rows).withColumn("write_time", F.current_timestamp())
        write_keyed_batch(result, batch_id, result_path, ["do_date", "do_min"])
        cells.unpersist()

    return (labelled.writeStream.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).foreachBatch(sink).start())


def _day_rows(rows: DataFrame) -> DataFrame:
    """Day-to-date sums from per-minute view counts and first-visit rows."""
    from pyspark.sql import Window
    per_min = rows.groupBy("do_date", "do_min").agg(
        F.sum("_n").alias("_pv"), F.count("user_id").alias("_nu"), F.sum(F.when(F.col("_n") > 0, 1).otherwise(0)).alias("_active"))
    w = Window.partitionBy("do_date").orderBy("do_min").rowsBetween(Window.unboundedPreceding, 0)
    return (per_min.select("do_date", "do_min", F.col("_active"),
                           F.sum("_pv").over(w).cast("long").alias("pv"),
                           F.sum("_nu").over(w).cast("long").alias("uv"))
            .filter(F.col("_active") > 0).drop("_active"))
