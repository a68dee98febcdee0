"""Small inputs with results worked out by hand; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from eventlens.plans import access, enrich, orders, prices, shoppers


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text + "+00:00")


def stamps(df, *columns):
    """Timestamps as text, so that the comparison needs no time zone."""
    return df.withColumns({c: F.date_format(c, "HH:mm") for c in columns})


def test_funnel_counts_steps_after_the_first_view(spark):
    log = spark.createDataFrame([
        (1, 7, "buy", 90), (1, 7, "pv", 100), (1, 7, "cart", 100), (1, 7, "pv", 300), (2, 7, "pv", 50),
        (2, 7, "buy", 60), (2, 7, "buy", 60), (3, 7, "PV", 1), (3, 8, "buy", 1)],
        "user_id long, item_id long, behavior string, ts_s long")
    assert rows(shoppers.purchase_funnel(log), "item_id") == [(7, 2, 1, 1, 0.5)]


def test_items_bought_together(spark):
    bought = spark.createDataFrame([(1, 7), (1, 8), (1, 9), (2, 7), (2, 8), (2, 8), (3, 5)], "user_id long, item_id long")
    got = rows(shoppers.items_together(bought), "item_id", "rnk")
    assert got == [(7, 1, 8, 2), (7, 2, 9, 1), (8, 1, 7, 2), (8, 2, 9, 1), (9, 1, 7, 1), (9, 2, 8, 1)]


def test_retention_by_day(spark):
    day = 86_400
    views = spark.createDataFrame([(1, 5), (1, day - 1), (1, 2 * day), (2, 7), (3, day)], "user_id long, ts_s long")
    got = rows(shoppers.retention(views).drop("cohort_date"), "cohort_size", "day_no")
    assert got == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (2, 1, 2, 0.5)]


def test_visits_end_after_more_than_thirty_minutes(spark):
    log = spark.createDataFrame([("u", at("2024-01-01T10:30:00"), 2, None), ("u", at("2024-01-01T10:00:00"), 3, "a"),
                                 ("u", at("2024-01-01T11:01:00"), 1, "c")],
                                "user_id string, access_time timestamp, kafka_offset long, pagecode string")
    got = rows(stamps(access.visits(log), "visit_start", "visit_end").select("pages", "entry_page", "exit_page"), "pages")
    assert got == [(1, "c", "c"), (2, "a", None)]


def test_price_periods_end_at_the_next_message(spark):
    changes = spark.createDataFrame([("p", 5.0, 100, 1), ("p", 6.0, 200, 2), ("p", 7.0, 200, 3), ("p", None, 300, 4),
                                     ("q", 1.0, 5, 9)], "id string, total_price double, t long, kafka_offset long")
    got = prices.price_periods(changes.withColumn("op_ts", F.timestamp_seconds("t"))).select(
        "id", F.unix_seconds("valid_from").alias("a"), F.unix_seconds("valid_to").alias("b"), "total_price")
    assert rows(got, "id", "a") == [("p", 100, 200, 5.0), ("p", 200, 300, 7.0), ("q", 5, None, 1.0)]


def test_events_meet_the_snapshot_in_force(spark):
    users = spark.createDataFrame([(at("2024-01-02T00:00:00"), "u", "old", 1), (at("2024-01-09T12:00:00"), "u", "new", 2),
                                   (at("2024-01-09T12:00:00"), "v", "only", None)],
                                  "snapshot_ts timestamp, user_id string, user_name string, user_age int")
    events = spark.createDataFrame([("u", f"2024-01-{t}", "e", i) for i, t in enumerate((
        "01 00:00:00", "05 10:00:00", "09 11:59:59", "09 12:00:00", "30 00:00:00", "xx"))] + [("v", "2024-01-03 00:00:00", "e", 9)],
        "user_id string, event_time string, event_type string, product_id int")
    got = rows(enrich.enrich(events, users).select("product_id", "user_name"), "product_id")
    assert got == [(0, "old"), (1, "old"), (2, "old"), (3, "new"), (4, "new")]


def test_paid_orders_take_the_channel_of_their_receipt(spark, scratch):
    tables = {
        "order_events": ([(1, "create", None, 100), (1, "pay", "b", 200), (1, "pay", "a", 200), (2, "create", None, 100),
                          (2, "pay", "c", 1000), (3, "create", None, 5), (3, "pay", "x", 5)],
                         "order_id long, event_type string, tx_id string, ts_s long"),
        "receipts": ([("a", "card", 900), ("a", "cash", 1), ("c", "card", 2)], "tx_id string, pay_channel string, ts_s long")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert rows(orders.paid_order_channels(spark, scratch), "order_id") == [(1, 200, "a", "card"), (3, 5, "x", None)]


def test_prices_seen_by_lookups(spark, scratch):
    def table(name, data, columns):
        df = spark.createDataFrame(data, columns).withColumns({c: F.timestamp_seconds(c) for c in ("op_ts", "ingest_ts")})
        df.write.parquet(os.path.join(scratch, f"{name}.parquet"))

    table("price_lookups", [(1, "p", 100, 109), (2, "p", 90, 110), (3, "q", 100, 100)],
          "kafka_offset long, id string, op_ts long, ingest_ts long")
    table("price_changelog", [(1, "p", 5.0, 80, 100), (2, "p", 6.0, 95, 101), (3, "p", 7.0, 101, 120), (4, "r", 1.0, 1, 100)],
          "kafka_offset long, id string, total_price double, op_ts long, ingest_ts long")
    joined = prices.price_window_join(spark, scratch).withColumn("window_start", F.unix_seconds("window_start"))
    assert rows(joined, "l_offset", "r_offset") == [
        (100, "p", 1, 1, 5.0), (100, "p", 1, 2, 6.0), (110, "p", 2, None, None), (100, "q", 3, None, None)]
    view = prices.price_asof_keyed_view(spark, scratch).select("id", "l_offset", "total_price", "version_offset")
    assert rows(view, "id") == [("p", 2, 5.0, 1), ("q", 3, None, None)]


def test_recommendations_leave_out_what_a_user_has(spark):
    # Made-up purchases: user 1 has 7 and 8; others bought 9 with both and 5 with 8.
    bought = spark.createDataFrame([(1, 7), (1, 8), (2, 7), (2, 9), (3, 8), (3, 9), (4, 8), (4, 5)], "user_id long, item_id long")
    got = rows(shoppers.recommend(bought).filter("user_id = 1"), "rnk")
    assert got == [(1, 1, 9, 2), (1, 2, 5, 1)]
