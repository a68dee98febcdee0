"""Stored histories that grow by one reading or one day must equal those built from everything at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventlens.plans import access, enrich, marketing, orders, prices
from eventlens.sources.sinks import read_keyed, write_keyed_batch
from eventlens.sources.tables import read_table
from tests.test_examples import at, rows


def test_merged_readings_equal_the_whole_history(spark, scratch):
    # Made-up readings: a user changes, leaves and comes back; another has no age.
    seen = [("a", "Ann", 30, 1), ("a", "Ann", 30, 2), ("a", "Ann", 30, 4), ("b", "Bo", None, 1), ("b", "Bo", None, 2),
            ("b", "bo", None, 3), ("b", "bo", None, 4), ("c", "Cy", 5, 3), ("c", "Cy", 5, 3), ("d", "Di", 7, 4)]
    users = spark.createDataFrame(seen, "user_id string, user_name string, user_age int, h long").select(
        "user_id", "user_name", "user_age", F.timestamp_seconds(F.col("h") * 3600).alias("snapshot_ts"))
    keys = ["user_id", "valid_from"]
    history = enrich.dimension_versions(users.limit(0))
    for batch, hour in enumerate([1, 2, 2, 3, 1, 4, 4]):  # some readings arrive twice
        reading = users.filter(F.hour("snapshot_ts") == hour)
        write_keyed_batch(enrich.version_changes(history, reading), batch, scratch, keys)
        history = read_keyed(spark, scratch, keys)
    expected = rows(enrich.dimension_versions(users), *keys)
    assert rows(history.select("user_id", "user_name", "user_age", "valid_from", "valid_to"), *keys) == expected
    assert [(r[0], r[4] is None) for r in expected] == [
        ("a", False), ("a", True), ("b", False), ("b", True), ("c", False), ("d", True)]


def test_days_added_one_by_one_equal_all_snapshots(spark, odd, scratch):
    changes = read_table(spark, odd, "price_changelog").withColumn("day", F.to_date("ingest_ts"))
    expected = prices.price_daily_snapshots(spark, odd)
    days = [r.day for r in changes.select("day").distinct().orderBy("day").collect()]
    for day in [*days, days[-1]]:  # the last day runs twice
        prices.store_price_day(changes.filter(F.col("day") == day), day, f"{scratch}/prices")
    for day in days:
        got = rows(prices.restore_price_day(spark, f"{scratch}/prices", day), "id")
        assert got == rows(expected.filter(F.col("snapshot_date") == day), "id")


def test_a_deleted_price_stays_deleted_when_older_messages_come_later(spark, scratch):
    messages = [("p", 5.0, 1, 0), ("p", None, 9, 1), ("p", 6.0, 4, 2), ("q", 1.0, 5, 2), ("p", 7.0, 10, 4)]
    changes = spark.createDataFrame(messages, "id string, total_price double, kafka_offset long, day int").withColumn(
        "ingest_ts", F.timestamp_seconds(F.col("day") * 86_400))
    first = dt.date(1970, 1, 1)
    expected = [(0, "p", 5.0), (2, "q", 1.0), (4, "p", 7.0), (4, "q", 1.0)]
    got = prices.price_snapshots(changes).select(F.date_diff("snapshot_date", F.lit(first)).alias("d"), "id", "total_price")
    assert rows(got, "d", "id") == expected
    for day in (0, 1, 2, 4):
        date = first + dt.timedelta(day)
        prices.store_price_day(changes.filter(F.col("day") == day), date, f"{scratch}/prices")
        stored = rows(prices.restore_price_day(spark, f"{scratch}/prices", date).select("id", "total_price"), "id")
        assert stored == [e[1:] for e in expected if e[0] == day]


def test_outcomes_of_orders(spark):
    # Made-up orders: 1 in time, 2 exactly at the limit, 3 cancelled, 4 paid before its creation only.
    events = spark.createDataFrame([
        (1, "create", None, 100), (1, "create", None, 300), (1, "pay", "x", 150), (1, "cancel", None, 200),
        (2, "create", None, 100), (2, "pay", "", 1000), (2, "pay", "y", 2000), (3, "create", None, 5),
        (3, "cancel", None, 1), (4, "create", None, 50), (4, "pay", "x", 49), (5, "pay", "x", 1)],
        "order_id long, event_type string, tx_id string, ts_s long")
    receipts = spark.createDataFrame([("x",), ("x",), ("y",), (None,), ("",)], "tx_id string")
    got = rows(orders.order_outcomes(events, receipts).drop("order_date"), "orders")
    assert got == [(4, 1, 1, 1, 1, 2, 475.0)]


def test_repeated_clicks_are_not_billed(spark):
    clicks = [(1, 9, "p", "c", t) for t in [*range(7), 3]] + [(2, 9, None, None, 1)] * 2
    users = marketing.user_clicks(spark.createDataFrame(clicks, "user_id long, ad_id long, province string, city string, ts_s long"))
    assert rows(marketing.click_bill(users).drop("event_date"), "ad_id") == [(9, 10, 2, 2, 6, 1)]


def test_moves_between_pages(spark):
    # Made-up visits: the page without a name is no stop, but keeps the visit going.
    log = spark.createDataFrame([
        ("u", at("2024-01-01T10:00:00"), 1, "a"), ("u", at("2024-01-01T10:00:00"), 9, "a"),
        ("u", at("2024-01-01T10:30:00"), 2, None), ("u", at("2024-01-01T11:00:00"), 3, "b"),
        ("u", at("2024-01-01T11:30:01"), 4, "a"), ("u", at("2024-01-01T11:40:00"), 5, "a"), ("v", at("2024-01-01T10:01:00"), 6, "b")],
        "user_id string, access_time timestamp, kafka_offset long, pagecode string")
    got = rows(access.page_moves(log).drop("share"), "from_page", "to_page")
    assert got == [("a", None, 1), ("a", "a", 1), ("a", "b", 1), ("b", None, 2)]
