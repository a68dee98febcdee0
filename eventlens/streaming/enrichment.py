"""Streaming enrichment with a dimension that is re-read in full on a schedule.

:class:`DimensionCache` re-reads the whole dimension (e.g. a user table in an operational database)
when its copy is older than ``refresh_s`` seconds and replaces the previous copy.  It is consulted
once per micro-batch, so every batch is joined with one consistent copy, loaded before the
first event.  The join is that of the batch job, and Spark picks its strategy by the copy's size.
"""

from __future__ import annotations

import time
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.plans.enrich import enrich, event_time_quarantine
from eventlens.sources.sinks import write_keyed_batch

Loader = Callable[[SparkSession], DataFrame]


def jdbc_loader(url: str, table: str, properties: dict | None = None) -> Loader:
    """A loader that reads a whole table over JDBC."""
    def load(spark: SparkSession) -> DataFrame:
        return spark.read.jdbc(url, table, properties=properties or {})
    return load


def newest_snapshot(users: DataFrame, snapshot_col: str = "snapshot_ts",
                    keys: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """The rows of the latest snapshot, one per key (copies within it collapse)."""
    latest = users.agg(F.max(snapshot_col)).scalar()
    current = users.filter(F.col(snapshot_col) == latest)
    values = [c for c in users.columns if c not in keys]
    return current.groupBy(*keys).agg(*[F.min(c).alias(c) for c in values])


class DimensionCache:
    """Holds the newest copy of a dimension and re-reads it every ``refresh_s`` seconds."""

    def __init__(self, spark: SparkSession, loader: Loader, refresh_s: float = 5.0,
                 clock: Callable[[], float] = time.monotonic):
        self.spark, self.loader, self.refresh_s = spark, loader, refresh_s
        self.clock = clock
        self._df: DataFrame | None = None
        self._loaded_at = float("-inf")
        self.loads = 0

    def current(self) -> DataFrame:
        """The dimension copy to use now, reloading it when it is stale."""
        if self._df is None or self.clock() - self._loaded_at >= self.refresh_s:
            fresh = self.loader(self.spark).persist(StorageLevel.MEMORY_AND_DISK)
            fresh.count()
            if self._df is not None:
                self._df.unpersist()
            self._df, self._loaded_at = fresh, self.clock()
            self.loads += 1
        return self._df


def start_enrichment(events: DataFrame, cache: DimensionCache, path: str, quarantine_path: str,
                     checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Enrich app events with the user snapshot in force at their time.

    Events whose time does not parse go to ``quarantine_path``.
    """
    cache.current()

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_keyed_batch(enrich(batch, cache.current()), batch_id, path)
        write_keyed_batch(event_time_quarantine(batch), batch_id, quarantine_path)

    return (events.writeStream.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"}))
            .foreachBatch(sink).start())
