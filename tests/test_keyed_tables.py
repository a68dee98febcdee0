"""Keyed tables stay right and cheap to read while batches are merged, retried and broken off."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from eventlens.plans import access, traffic
from eventlens.schemas import ACCESS_LOG, BEHAVIOR_LOG
from eventlens.sources import sinks
from eventlens.sources.access import access_rows
from eventlens.sources.tables import read_table
from eventlens.streaming import daily, jobs
from tests.replay import publish, write_parts
from tests.test_streaming import ONCE, same_rows

ROWS = "k string, n long, gone boolean"


def current(spark, path):
    rows = sinks.read_keyed(spark, path, ["k"], deleted=F.col("gone"))
    return {r.k: r.n for r in rows.collect()}


def test_merged_table_equals_a_dictionary(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "MERGE_EVERY", 4)
    rng, want, path = random.Random(1), {}, os.path.join(scratch, "table")
    for batch in range(22):
        changes = {rng.choice(["a", "b", "c", "d", None]): (batch, rng.random() < 0.3) for _ in range(2)}
        rows = spark.createDataFrame([(k, n, gone) for k, (n, gone) in changes.items()], ROWS).coalesce(1)
        for _ in range(1 + batch % 2):  # every second batch is written twice, as after a failure
            sinks.write_keyed_batch(rows, batch, path, ["k"], F.col("gone"))
        want.update({k: n for k, (n, gone) in changes.items()})
        for k, (_, gone) in changes.items():
            if gone:
                want.pop(k)
        if batch % 5 == 0 or batch == 21:
            assert current(spark, path) == want
    assert sinks.merged_upto(spark, path) == 19
    folders = {os.path.dirname(f) for f in sinks.earlier_batches(spark, path).inputFiles()}
    assert len(folders) <= 1 + 4
    with pytest.raises(ValueError):
        sinks.write_keyed_batch(rows, 19, path, ["k"])


def test_broken_merge_loses_nothing(spark, scratch):
    path = os.path.join(scratch, "table")
    for batch in range(3):
        sinks.write_keyed_batch(spark.createDataFrame([("a", batch, False), (str(batch), 7, False)], ROWS), batch, path)
    before = current(spark, path)
    sinks.merge_batches(spark, path, ["k"], 1)
    os.remove(os.path.join(path, "_merged", "upto=1", "rows", "_SUCCESS"))  # as if the merge had died before its end
    assert sinks.merged_upto(spark, path) == -1 and current(spark, path) == before
    sinks.merge_batches(spark, path, ["k"], 2)
    assert sinks.merged_upto(spark, path) == 2 and current(spark, path) == before
    sinks.write_keyed_batch(spark.createDataFrame([("a", 9, False)], ROWS), 3, path, ["k"])
    assert current(spark, path) == before | {"a": 9}


def test_groups_and_single_values_are_merged_whole(spark, scratch):
    path = os.path.join(scratch, "groups")
    for batch, rows in enumerate([[("a", 1), ("a", 2), (None, 3)], [("b", 4)], [("a", 5)]]):
        sinks.write_keyed_batch(spark.createDataFrame(rows, "k string, n long"), batch, path)
    sinks.merge_batches(spark, path, ["k"], 2)
    got = sinks.read_replaced_groups(spark, path, ["k"])
    assert sorted(map(tuple, got.collect()), key=repr) == [("a", 5), ("b", 4), (None, 3)]
    path = os.path.join(scratch, "value")
    for batch in range(3):
        sinks.write_keyed_batch(spark.createDataFrame([(batch,)], "n long"), batch, path)
    sinks.merge_batches(spark, path, [], 2)
    assert [r.n for r in sinks.read_replaced_groups(spark, path, []).collect()] == [2]


def test_streams_with_merged_state_resume_and_equal_batch(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "MERGE_EVERY", 2)
    for table, order, schema, start, out in [
            ("behavior_log", "ingest_ms", BEHAVIOR_LOG, jobs.start_hot_items, "hot"),
            ("access_log", "kafka_ts", ACCESS_LOG, lambda s, *a, **k: daily.start_daily_pv_uv(access_rows(s), *a, **k), "daily")]:
        files = write_parts(read_table(spark, sf0001, table), os.path.join(scratch, table), order, 8)
        watched, path = os.path.join(scratch, "in_" + table), os.path.join(scratch, out)
        for begin in (0, len(files) // 2):
            publish(files[begin:begin + len(files) // 2 if begin == 0 else None], watched, begin)
            stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(watched)
            start(stream, path, path + "_ckpt", trigger=ONCE).awaitTermination()
    hot, totals = os.path.join(scratch, "hot"), os.path.join(scratch, "daily", "result")
    assert sinks.merged_upto(spark, hot) > 0 and sinks.merged_upto(spark, totals) > 0
    same_rows(traffic.hot_items_top3(spark, sf0001), sinks.read_replaced_groups(spark, hot, ["window_end_ms"]))
    same_rows(access.daily_pv_uv_per_minute(spark, sf0001),
              sinks.read_keyed(spark, totals, ["do_date", "do_min"]).drop("write_time"))
