"""Sinks: typed tables, keyed upsert tables and batched delivery to a service.

Keyed outputs (counts that change, current prices, per-minute totals) have no
append-only form.  :func:`write_keyed_batch` stores each micro-batch's changed
rows under a folder named by the batch id and overwrites that folder, so a
retried batch replaces its own output instead of duplicating it;
:func:`read_keyed` takes the newest row per key across batches.

Every ``MERGE_EVERY`` batches the newest rows are merged into a snapshot, so
reading costs the same after many batches as after a few::

    path/sink_batch=0 ...                      batches before the first merge
    path/_merged/upto=19/rows                  all keys after batch 19
    path/_merged/upto=19/later/sink_batch=20   batches since then

A snapshot counts once Spark has marked it complete; a merge that broke off is
done anew by the next attempt.  Only batches before the one being written are merged, and
Spark has committed those.  Nothing is deleted: what precedes the last two
snapshots may be removed by hand or by a rule of the storage.
"""

from __future__ import annotations

import json
from typing import Callable, Iterable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import ship_library
from eventlens.sources.changelog import latest_by_key

BATCH_COL = "sink_batch"
MERGE_EVERY = 20


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "append") -> None:
    """Write rows as a Parquet table, optionally partitioned (e.g. by event_date).

    Rows of a partition value are brought together first, and large values split again, so the number of
    files follows the data and not the number of tasks times values.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = df.hint("rebalance", *partition_by).write.mode(mode)
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def merged_upto(spark: SparkSession, path: str) -> int:
    """The last batch in the newest complete snapshot of a keyed table; -1 without one."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_merged/upto=*/rows/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return max((int(f.getPath().getParent().getParent().getName().split("=")[1]) for f in found or []), default=-1)


def write_keyed_batch(df: DataFrame, batch_id: int, path: str, keys: list[str] | None = None,
                      deleted: Column | None = None) -> None:
    """Store one batch of keyed rows; rewriting the same batch id replaces it.

    With ``keys``, earlier batches are merged when ``MERGE_EVERY`` of them have come together.  A
    batch replaces all rows of the keys it holds; ``keys`` may be empty for a table of one value.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    last = merged_upto(spark, path)
    if last >= batch_id:
        raise ValueError(f"batch {batch_id} is already part of a snapshot of {path}")
    if keys is not None and batch_id - last > MERGE_EVERY and merge_batches(spark, path, keys, batch_id - 1, deleted):
        last = batch_id - 1
    folder = path if last < 0 else f"{path}/_merged/upto={last}/later"
    df.write.mode("overwrite").parquet(f"{folder}/{BATCH_COL}={batch_id}")


def merge_batches(spark: SparkSession, path: str, keys: list[str], upto: int, deleted: Column | None = None) -> bool:
    """Write a snapshot of a keyed table after batch ``upto``; False when there is nothing to merge.

    Rows flagged by ``deleted`` are left out, as no older row of their key is read any more.
    """
    if merged_upto(spark, path) == upto:
        return True
    rows = earlier_batches(spark, path, upto + 1)
    if rows is None:
        return False
    rows = newest_rows(rows, keys)
    if deleted is not None:
        rows = rows.filter(~F.coalesce(deleted, F.lit(False)))
    if keys:  # neighbouring keys share files, so a filter on their range skips the rest
        rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/_merged/upto={upto}/rows")
    return True


def read_keyed(spark: SparkSession, path: str, keys: list[str], deleted=None) -> DataFrame:
    """Current rows of a keyed table written by :func:`write_keyed_batch`.

    Within a batch every key appears once; across batches the later batch
    wins.  Rows flagged by ``deleted`` (tombstones) remove their key.
    """
    last = latest_by_key(_written(spark, path), keys, BATCH_COL, deleted=deleted)
    return last.drop(BATCH_COL)


Sender = Callable[[list[dict]], None]


def deliver(df: DataFrame, send: Sender, batch_size: int = 500,
            key: str | None = None) -> DataFrame:
    """Send rows to an external service in batches; returns one acknowledgement per batch.

    Each task cuts its partition into batches of at most ``batch_size``
    records and calls ``send`` for each, synchronously, so every batch of the
    partition has been delivered when the task ends.  Inside a streaming
    ``foreachBatch`` the checkpoint therefore commits only after everything in
    flight is delivered.  Delivery is at least once: a retried task sends its
    batches again, and the acknowledgement's ``first_key``/``last_key`` (from
    ``key``) let the receiver recognise repeats.
    """
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[dict] = []
        acks = []

        def flush():
            if not pending:
                return
            # The sender may keep its list, so each batch gets one of its own.
            records = list(pending)
            pending.clear()
            keys = [r.get(key) for r in records] if key else [None]
            payload = sum(len(json.dumps(r, default=str)) for r in records)
            send(records)
            acks.append((len(keys) if key else len(records), payload, str(keys[0]), str(keys[-1])))

        for pdf in batches:
            for record in pdf.to_dict("records"):
                pending.append(record)
                if len(pending) >= batch_size:
                    flush()
        flush()
        yield pd.DataFrame(acks, columns=["records", "payload_bytes", "first_key", "last_key"])

    schema = "records long, payload_bytes long, first_key string, last_key string"
    ship_library(df.sparkSession)
    return df.mapInPandas(run, schema)


def discard(records: list[dict]) -> None:
    """A sender that accepts and drops records (dry runs and sizing)."""
    return None


def _read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise  # unreadable state must stop the job, not restart it from nothing
        return None


def earlier_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Rows of the batches with an id below ``before``, or None when nothing was written yet.

    Of merged batches only the newest rows of each key are left.
    """
    path, last = path.rstrip("/"), merged_upto(spark, path)
    if before is not None and last >= before:
        raise ValueError(f"batches from {before} to {last} are already part of a snapshot of {path}")
    if last < 0:
        rows = _read_if_there(spark, path)
    else:
        rows = spark.read.parquet(f"{path}/_merged/upto={last}/rows")
        later = _read_if_there(spark, f"{path}/_merged/upto={last}/later")
        rows = rows if later is None else rows.unionByName(later)
    return rows if rows is None or before is None else rows.filter(F.col(BATCH_COL) < before)


def _written(spark: SparkSession, path: str) -> DataFrame:
    rows = earlier_batches(spark, path)
    if rows is None:
        raise ValueError(f"no batch was written to {path}")
    return rows


def newest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """For every key (null is one, too) the rows of the latest batch that wrote it."""
    newest = rows.groupBy(*(F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys))).agg(F.max(BATCH_COL).alias("_newest"))
    same = F.col(BATCH_COL) == F.col("_newest")
    for i, k in enumerate(keys):
        same &= F.col(k).eqNullSafe(F.col(f"_key_{i}"))
    return rows.join(newest, same, "left_semi")


def latest_groups(rows: DataFrame, keys: list[str]) -> DataFrame:
    """:func:`newest_rows` without the id of their batch."""
    return newest_rows(rows, keys).drop(BATCH_COL)


def read_replaced_groups(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current rows of a sink where each batch replaces all rows of the keys it wrote."""
    return latest_groups(_written(spark, path), keys)
