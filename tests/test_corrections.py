"""Streams that correct their output end where the batch jobs are, with rows a day late and after a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventlens.plans import access, orders, prices
from eventlens.schemas import ACCESS_LOG, ORDER_EVENTS, PRICE_CHANGELOG, PRICE_LOOKUPS, RECEIPTS
from eventlens.sources.access import access_rows
from eventlens.sources.sinks import read_keyed
from eventlens.sources.tables import read_table
from eventlens.streaming import corrections
from tests.replay import publish, write_parts
from tests.test_streaming import ONCE, same_rows


def in_two_runs(spark, base, scratch, tables, start):
    """Replay tables with every 40th row a day late; the stream stops half-way and is started again."""
    parts = {}
    for name, (schema, time_col) in tables.items():
        df = read_table(spark, base, name)
        seconds = F.col(time_col) if dict(df.dtypes)[time_col] == "bigint" else F.unix_seconds(time_col)
        df = df.withColumn("_arrival", seconds + F.when(F.pmod(F.hash(*df.columns), F.lit(40)) == 0, 86_400).otherwise(0))
        parts[name] = write_parts(df, os.path.join(scratch, name), "_arrival", 6)
    for part in (slice(0, 3), slice(3, None)):
        streams = []
        for name, (schema, _) in tables.items():
            watched = os.path.join(scratch, "in_" + name)
            publish(parts[name][part], watched, part.start)
            streams.append(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(watched))
        start(*streams).awaitTermination()


def test_payment_exceptions(spark, sf001, scratch):
    path, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    in_two_runs(spark, sf001, scratch, {"order_events": (ORDER_EVENTS, "ts_s"), "receipts": (RECEIPTS, "ts_s")},
                lambda o, r: corrections.start_payment_exceptions(o, r, path, ckpt, trigger=ONCE))
    assert read_keyed(spark, path, corrections.EXCEPTION_KEYS).filter("withdrawn").count() > 0
    same_rows(orders.payment_exceptions(spark, sf001),
              corrections.read_corrected(spark, path, corrections.EXCEPTION_KEYS))


def test_visits(spark, sf001, scratch):
    path, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    in_two_runs(spark, sf001, scratch, {"access_log": (ACCESS_LOG, "kafka_ts")},
                lambda log: corrections.start_visits(access_rows(log), path, ckpt, trigger=ONCE))
    same_rows(access.visit_sessions(spark, sf001), corrections.read_corrected(spark, path, ["user_id", "visit_start"]))


def test_price_history(spark, sf001, scratch):
    path, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    in_two_runs(spark, sf001, scratch, {"price_changelog": (PRICE_CHANGELOG, "ingest_ts")},
                lambda changes: corrections.start_price_history(changes, path, ckpt, trigger=ONCE))
    same_rows(prices.price_history(spark, sf001), corrections.read_corrected(spark, path, ["id", "valid_from"]))


def test_latest_lookups(spark, sf001, scratch):
    path, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    in_two_runs(spark, sf001, scratch, {"price_lookups": (PRICE_LOOKUPS, "ingest_ts"), "price_changelog": (PRICE_CHANGELOG, "ingest_ts")},
                lambda lookups, changes: corrections.start_latest_lookups(lookups, changes, path, ckpt, trigger=ONCE))
    same_rows(prices.price_asof_keyed_view(spark, sf001), read_keyed(spark, path, ["id"]))


def test_late_payment_withdraws_a_timeout(spark, scratch):
    """Orders made up for the test: the second batch passes the deadline, the third brings the payment."""
    watched, root, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    seen = []
    for i, rows in enumerate([[(1, "create", None, 1000)], [(2, "create", None, 90_000)], [(1, "pay", "t", 1100)]]):
        spark.createDataFrame(rows, ORDER_EVENTS).coalesce(1).write.parquet(os.path.join(scratch, f"s{i}"))
        publish([os.path.join(scratch, f"s{i}", f) for f in os.listdir(os.path.join(scratch, f"s{i}")) if f.endswith(".parquet")], watched, i)
        stream = spark.readStream.schema(ORDER_EVENTS).parquet(watched)
        corrections.start_pay_monitor(stream, root, ckpt, trigger=ONCE).awaitTermination()
        if i:
            seen.append([[tuple(r)[:3] for r in corrections.read_monitor(spark, os.path.join(root, s)).collect()]
                         for s in ("paid", "timeout")])
    assert seen == [[[], [(1, 1000, None)]], [[(1, 1000, 1100)], []]]
