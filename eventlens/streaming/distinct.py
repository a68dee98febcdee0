"""Behaviour events stored once each, while senders repeat them at any later time.

Copies of an event share its time, so a batch is compared with the stored events of its own dates
only, and no state has to remember all events ever seen.  Events and repeats are written per batch id,
and a batch reads only earlier ones, so a retried batch writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.plans.traffic import EVENT_KEY, clean_events, first_arrivals
from eventlens.sources.sinks import BATCH_COL, write_table

EVENTS = ("log_offset long, user_id long, item_id long, category_id int, behavior string, ts_s long, "
          "ingest_ms long, event_date date")


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Rows of one of the two tables that :func:`start_distinct_events` writes."""
    return spark.read.schema(f"{EVENTS}, {BATCH_COL} long").parquet(path)


def start_distinct_events(log: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write each event's first arrival to ``root/events`` and all others to ``root/repeats``.

    Both are partitioned by event date.  ``root`` belongs to one checkpoint.
    """
    events_path, repeats_path = (f"{root.rstrip('/')}/{name}" for name in ("events", "repeats"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = clean_events(batch).persist()
        fresh = first_arrivals(rows)
        if batch_id:
            dates = [r.event_date for r in rows.select("event_date").distinct().collect()]
            stored = read_events(batch.sparkSession, events_path).filter(
                F.col("event_date").isin(dates) & (F.col(BATCH_COL) < batch_id))
            fresh = fresh.join(stored.select(*EVENT_KEY, "event_date"), [*EVENT_KEY, "event_date"], "left_anti").select(*fresh.columns)
        fresh = fresh.persist()
        repeats = rows.join(fresh.select("log_offset"), "log_offset", "left_anti").select(*fresh.columns)
        for part, path in ((fresh, events_path), (repeats, repeats_path)):
            write_table(part, f"{path}/{BATCH_COL}={batch_id}", ["event_date"], mode="overwrite")
        fresh.unpersist()
        rows.unpersist()

    return (log.writeStream.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).foreachBatch(sink).start())
