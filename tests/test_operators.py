"""Operators on small hand-built inputs with results worked out by hand.

Times are epoch seconds unless stated; rows are listed in arrival order.
"""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from eventlens.operators import prefix, revisions
from eventlens.functions.text import tokens
from eventlens.functions.hashing import hash31
from eventlens.operators.joins import asof_join, interval_join
from eventlens.operators.lateness import tag_late
from eventlens.operators.patterns import followed_by
from eventlens.operators.prefix import blocked_lag, blocked_prefix, first_occurrence_flag, time_block
from eventlens.operators.ranking import top_values
from eventlens.operators.timers import deadlines, first_deadline, rising_alerts, running_top_values
from eventlens.operators.windows import sliding_count, window_collect, window_count
from eventlens.operators.aggregates import bitmap_distinct, day_to_date
from eventlens.plans import loads
from eventlens.functions.time import floor_to
from eventlens.sources.changelog import latest_by_key, upsert_records
from eventlens.sources.sensors import sensor_quarantine, sensor_readings
from eventlens.sources.access import access_corrupt, access_rows


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_tumbling_window_count(spark):
    df = spark.createDataFrame([(100,), (104,), (105,)], "t long")
    out = window_count(df, [], "t", 5)
    assert rows(out, F.unix_seconds("window_start"), "n") == [(100, 2), (105, 1)]


def test_late_rows_need_a_closed_window(spark):
    # 101, 112, 102, 106, 111 with 5 s windows and 3 s tolerance: only 102 is late.
    df = spark.createDataFrame([(i, t) for i, t in enumerate([101, 112, 102, 106, 111])], "seq long, t long")
    out = tag_late(df, ["seq"], "t", floor_to("t", 5) + 5, 3, bucket=1, rows_per_block=2)
    assert rows(out, "t", "is_late") == [(101, False), (102, True), (106, False), (111, False), (112, False)]


def test_window_alert_counts(spark):
    df = spark.createDataFrame([(1, 100, 20), (1, 101, 21)], "k long, t long, vc int")
    out = window_count(df, ["k"], "t", 5, extra={"high_n": F.count_if(F.col("vc") > 20)})
    assert rows(out, "n", "high_n") == [(2, 1)]


def test_day_to_date_views_and_visitors(spark):
    # user a at 00:00; a and b at 00:02; a at 00:00 the next day
    df = spark.createDataFrame([("d1", "00:00", "a"), ("d1", "00:02", "a"), ("d1", "00:02", "b"),
                                ("d2", "00:00", "a")], "d string, m string, u string")
    out = day_to_date(df, "d", "m", "u")
    assert rows(out, "d", "m", "pv", "uv") == [("d1", "00:00", 1, 1), ("d1", "00:02", 3, 2),
                                               ("d2", "00:00", 1, 1)]


def test_running_distinct(spark):
    df = spark.createDataFrame([(i, u) for i, u in enumerate("abac")], "seq long, u string")
    flagged = first_occurrence_flag(df, [], "u", ["seq"], "seq")
    out = blocked_prefix(flagged, [], ["seq"], time_block("seq", 2), F.col("_first").cast("long"),
                         "sum", "uv")
    assert [r.uv for r in out.orderBy("seq").collect()] == [1, 2, 2, 3]


def test_running_count_across_blocks_and_null_keys(spark):
    data = [(None, 1), ("x", 1), (None, 5), (None, 5), ("x", 9), (None, 12)]
    df = spark.createDataFrame(data, "k string, t long")
    out = blocked_prefix(df, ["k"], ["t"], time_block("t", 4), F.lit(1).cast("long"), "sum", "n",
                         ties=True)
    assert rows(out, "k", "t", "n") == sorted([(None, 1, 1), ("x", 1, 1), (None, 5, 3), (None, 5, 3),
                                               ("x", 9, 2), (None, 12, 4)], key=repr)


def test_jump_alerts_compare_with_previous(spark):
    data = [("a", 1, 5), ("a", 2, 14), ("a", 3, 24), ("a", 4, 24), ("a", 5, 10), ("b", 6, 10)]
    df = spark.createDataFrame(data, "k string, seq long, vc int")
    out = blocked_lag(df, ["k"], ["seq"], time_block("seq", 2), "vc", "prev", default=0)
    alerts = out.filter(F.abs(F.col("vc") - F.col("prev")) >= 10)
    assert rows(alerts, "k", "seq") == [("a", 3), ("a", 5), ("b", 6)]


def test_hot_items_rank_ties_by_item(spark):
    df = spark.createDataFrame([(i, 1000) for i in [4, 3, 2, 1]], "item_id long, ts_s long")
    counts = sliding_count(df, ["item_id"], "ts_s", 3600, 300, out="views")
    assert counts.select("_we").distinct().count() == 12
    from eventlens.plans.traffic import hot_items
    ranked = hot_items(df)
    assert ranked.count() == 36
    assert {tuple(r) for r in ranked.select("item_id", "rnk").distinct().collect()} == {(1, 1), (2, 2), (3, 3)}


def test_top_values_keep_duplicates(spark):
    df = spark.createDataFrame([("s", i, v) for i, v in enumerate([2, 5, 5, 1, 6])], "k string, seq long, vc int")
    assert top_values(df, ["k"], "vc", 3, "top").collect()[0].top == [6, 5, 5]
    hist = running_top_values(df, "k", ["seq"], "seq", "vc", 3, "top")
    assert [r.top for r in hist.orderBy("seq").collect()] == [[2], [5, 2], [5, 5, 2], [5, 5, 2], [6, 5, 5]]


READINGS = [(101, 10), (102, 30), (103, 20), (104, 25), (120, 26)]


def test_rising_alerts_baseline(spark):
    df = spark.createDataFrame([("s", t, i, v) for i, (t, v) in enumerate(READINGS)],
                               "k string, t long, seq long, vc int")
    assert rows(rising_alerts(df, "k", "t", "vc", "seq", 5), "alert_ts") == [(106,)]


def test_rising_alerts_do_not_depend_on_blocks(spark):
    import random
    from eventlens.operators.timers import RisingRule
    rng, rule, want, data = random.Random(4), RisingRule(5), [], []
    for key in "abcdef":
        state, t = rule.init(), 0
        for seq in range(150):
            t += rng.choice([0, 1, 1, 2, 9])
            row = (key, t, rng.randrange(4 if key < "c" else 100))
            data.append((*row, seq))
            state, out = rule.step(state, row)
            want += out
        want += rule.finish((key,), state)
    df = spark.createDataFrame(data, "k string, t long, vc int, seq long")
    for block in (1, 7, 60, 10_000):
        assert rows(rising_alerts(df, "k", "t", "vc", "seq", 5, block=block), "k", "alert_ts") == sorted(want, key=repr)


def test_rising_alerts_previous(spark):
    df = spark.createDataFrame([("s", t, i, v) for i, (t, v) in enumerate(READINGS)],
                               "k string, t long, seq long, vc int")
    out = rising_alerts(df, "k", "t", "vc", "seq", 5, mode="previous")
    assert rows(out, "alert_ts") == [(109,), (125,)]


def test_deadlines(spark):
    df = spark.createDataFrame([("s", 101), ("s", 101), ("s", 103)], "k string, t long")
    assert rows(deadlines(df, ["k"], "t", 5, "due"), "due") == [(106,), (108,)]
    assert rows(first_deadline(df, ["k"], "t", 5, "due"), "due") == [(106,)]


def test_followed_by_deadline_is_exclusive(spark):
    data = [(1, "create", 100), (1, "pay", 999), (2, "create", 100), (2, "pay", 1000), (3, "create", 100)]
    df = spark.createDataFrame(data, "o long, e string, ts long")
    out = followed_by(df, ["o"], "ts", F.col("e") == "create", F.col("e") == "pay", 900)
    assert rows(out, "o", "then_ts", "deadline_ts", "matched") == [
        (1, 999, 1000, True), (2, None, 1000, False), (3, None, 1000, False)]


def test_followed_by_one_pay_closes_several_creates(spark):
    data = [(1, "create", 100), (1, "create", 110), (1, "pay", 120), (1, "pay", 130)]
    df = spark.createDataFrame(data, "o long, e string, ts long")
    out = followed_by(df, ["o"], "ts", F.col("e") == "create", F.col("e") == "pay", 900, block=50)
    assert rows(out, "ts", "then_ts") == [(100, 120), (110, 120)]


def _ts(df, *cols):
    return df.select(*[F.timestamp_seconds(c).alias(c) if c.endswith("ts") else c for c in cols])


def test_interval_join_bounds(spark):
    right = _ts(spark.createDataFrame([("p", 10, 100)], "id string, off long, ts long"), "id", "off", "ts")
    left = _ts(spark.createDataFrame([("p", i, t) for i, t in enumerate([99, 100, 130, 131])],
                                     "id string, off long, ts long"), "id", "off", "ts")
    inner = interval_join(left, right, ["id"], "ts", "ts", 0, 30_000)
    assert rows(inner, "l_off") == [(1,), (2,)]
    both = interval_join(left, right, ["id"], "ts", "ts", -30_000, 30_000)
    assert rows(both, "l_off") == [(0,), (1,), (2,)]
    outer = interval_join(left, right, ["id"], "ts", "ts", 0, 30_000, how="left")
    assert rows(outer, "l_off", "r_off") == [(0, None), (1, 10), (2, 10), (3, None)]


def test_asof_join_with_delete(spark):
    versions = _ts(spark.createDataFrame([("p", 100, 1, 1.0), ("p", 200, 2, 2.0), ("p", 300, 3, None)],
                                         "id string, ts long, off long, price double"),
                   "id", "ts", "off", "price")
    left = _ts(spark.createDataFrame([("p", t, i) for i, t in enumerate([50, 100, 250, 350])],
                                     "id string, lts long, l long"), "id", "lts", "l")
    out = asof_join(left, versions, ["id"], "lts", "ts", "off", block_ms=100_000)
    assert rows(out, "l", "v_price", "v_off") == [(0, None, None), (1, 1.0, 1), (2, 2.0, 2), (3, None, 3)]


def test_latest_by_key_and_upserts(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("b", 2, 2.0), ("a", 3, 3.0), ("b", 4, None)],
                               "id string, off long, price double")
    last = latest_by_key(df, ["id"], "off", deleted=F.col("price").isNull())
    assert rows(last, "id", "price") == [("a", 3.0)]
    kept = latest_by_key(df, ["id"], "off", deleted=F.col("price").isNull(), keep_deletes=True)
    encoded = upsert_records(kept, ["id"], ["price"], deleted=F.col("price").isNull())
    assert rows(encoded, "key", "value") == [('{"id":"a"}', '{"price":3.0}'), ('{"id":"b"}', None)]


def test_sensor_line_parsing(spark):
    lines = [" ws_1 ,\t1772412345678 , 37", "ws_2,12,12.5", "a,b", "", "ws,1,2,3", ",5,6",
             "ws_3,17s,4", "ws_4,-5,-7", "ws_5,1,NaN"]
    df = spark.createDataFrame([(i, 0, v) for i, v in enumerate(lines)], "line_no long, ingest_ms long, value string")
    good = rows(sensor_readings(df), "line_no", "sensor_id", "ts_ms", "vc")
    assert good == [(0, "ws_1", 1772412345678, 37), (7, "ws_4", -5, -7)]
    assert sensor_quarantine(df).count() == len(lines) - 2


def test_access_json_aliases_and_corrupt(spark):
    # made-up access messages for the test
    msgs = ['{"userId":"7","access_time":"2026-03-02 00:00:01.5","trace":{"a":1}}',
            '{"user_id":"1","userId":"2","accessTime":"2026-03-02 00:00:02"}',
            '{"user_id":"3"', '[1,2]', '{"pagecode":"home"}']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(msgs)], "kafka_offset long, value string") \
        .withColumn("kafka_ts", F.timestamp_seconds(F.lit(0)))
    out = rows(access_rows(df), "kafka_offset", "user_id", "pagecode", F.unix_micros("access_time"))
    assert out == [(0, "7", None, 1772409601500000), (1, "1", None, 1772409602000000), (4, None, "home", None)]
    assert rows(access_corrupt(df), "kafka_offset") == [(2,), (3,)]


def test_tokens_keep_inner_empty_words(spark):
    df = spark.createDataFrame([("a, b,",), (" ,, ",), ("\tx  y",), ("",)], "value string")
    assert [r.t for r in df.select(tokens("value").alias("t")).collect()] == [
        ["a", "", "b"], [], ["\tx", "", "y"], []]


def test_hash31_matches_definition(spark):
    def ref(s):
        h = 0
        for ch in s:
            h = ((h + ord(ch)) * 31) % (1 << 31)
        return h
    ids = ["0", "1000073", "9223372036854775807", "-42", "-9223372036854775808"]
    df = spark.createDataFrame([(i,) for i in ids], "u string")
    assert [r.h for r in df.select(hash31("u").alias("h")).collect()] == [ref(i) for i in ids]


def test_bitmap_distinct_counts_set_bits(spark):
    positions = [0, 1, 1, 32767, 32768, 32769, 2147483647, 5, 5]
    df = spark.createDataFrame([("a", p) for p in positions] + [("b", 7)], "k string, p long")
    out = bitmap_distinct(df, ["k"], F.col("p"))
    assert rows(out, "k", "uv_bits") == [("a", len(set(positions))), ("b", 1)]


def test_window_collect_keeps_arrival_order(spark):
    df = spark.createDataFrame([("s", 3, 104), ("s", 1, 102), ("s", 2, 101), ("s", 4, 106)],
                               "k string, seq long, t long")
    out = window_collect(df, ["k"], "t", 5, "t", ["seq"], out="ts")
    assert rows(out, F.unix_seconds("window_start"), "ts") == [(100, [102, 101, 104]), (105, [106])]


def test_headerless_log_with_declared_schema(spark, scratch):
    import os
    import pytest
    from eventlens.schemas import AD_CLICKS
    from eventlens.sources.logs import read_log
    good = os.path.join(scratch, "good.csv")
    with open(good, "w") as fh:
        fh.write("500014,30017,Aldmere,Greywick,1772409692\n500024,30129,aldmere ,,1772409816\n")
    df = read_log(spark, good, AD_CLICKS)
    assert rows(df, "user_id", "province", "city") == [(500014, "Aldmere", "Greywick"), (500024, "aldmere ", None)]
    bad = os.path.join(scratch, "bad.csv")
    with open(bad, "w") as fh:
        fh.write("500014,30017,Aldmere,Greywick,17724x9692\n")
    with pytest.raises(Exception):
        read_log(spark, bad, AD_CLICKS).collect()


def test_avro_prices_take_exact_records_only(spark):
    import struct
    from eventlens.sources.topics import avro_prices
    price = b"\x02a\x02" + struct.pack("<d", 5.0)
    # Deliberately damaged messages, made up for the test, follow the good ones.
    messages = [(b"\x02a", price), (b"\x02a", b"\x02a\x00"), (b"\x02a", None), (b"\x00", b"\x00\x00"),
                (b"\x80\x01" + b"x" * 64, price),
                (b"\x02a", price + b"\x00"), (b"\x02a", price[:-1]), (b"\x02a\x00", price), (b"\x02\xff", price),
                (b"\x02a", b"\x02a\x04"), (b"\x01", price), (b"", price), (b"\x02a", b""), (b"\xff" * 12, price), (None, None)]
    df = spark.createDataFrame([(i, k and bytearray(k), v if v is None else bytearray(v)) for i, (k, v) in enumerate(messages)],
                               "kafka_offset long, key binary, value binary")
    got = [tuple(r)[3:] for r in avro_prices(df).orderBy("kafka_offset").collect()]
    assert got[:5] == [(True, "a", 5.0, False), (True, "a", None, False), (True, "a", None, True),
                       (True, "", None, False), (True, "x" * 64, 5.0, False)]
    assert got[5:] == [(False, None, None, None)] * 10


def test_ranking_revisions_by_hand(spark):
    from eventlens.operators.revisions import arrival_panes, arrival_progress, ranking_revisions, with_arrival_batch
    # (arrival minute, item, event second): the second batch moves time on, the third is an hour late.
    events = [(0, 1, 10), (0, 1, 20), (0, 2, 30), (5, 9, 7300), (10, 2, 3590), (10, 2, 3595), (15, 3, 7400)]
    log = with_arrival_batch(spark.createDataFrame(
        [("pv", i, t, m * 60_000) for m, i, t in events], "behavior string, item_id long, ts_s long, ingest_ms long"))
    out = ranking_revisions(arrival_panes(log), arrival_progress(log))
    got = rows(out.filter("window_end_ms = 3600000"), "batch_end_ms", "item_id", "views", "rnk")
    assert got == [(900_000, 1, 2, 2), (900_000, 2, 3, 1)]
    assert out.filter("window_end_ms > 7300000").count() == 0


def test_a_stray_time_leaves_blocks_balanced(spark):
    from eventlens.operators.prefix import balanced_blocks
    times = spark.range(10_000).select((F.lit(10**12) + F.col("id") * 7).alias("t"))
    dense = spark.range(3000).select(F.lit(10**12 + 35_000).alias("t"))
    stray = spark.createDataFrame([(0,), (9 * 10**14,)], "t long")
    blocked = balanced_blocks(times.union(dense).union(stray), "t", "b", rows_per_block=1000, bucket=100)
    blocks = blocked.groupBy("b").agg(F.count("*").alias("n"), F.min("t").alias("lo"), F.max("t").alias("hi")).orderBy("b").collect()
    assert sum(r.n for r in blocks) == 13_002 and len(blocks) >= 10
    assert max(r.n for r in blocks) <= 1000 + 3015
    assert all(a.hi < b.lo for a, b in zip(blocks, blocks[1:]))


def dealt(df) -> list[int]:
    """Numbers of tasks that the plan asks for by itself."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [int(n) for n in re.findall(r"RepartitionByExpression .*\], (\d+)", plan)]


def test_running_distinct_deals_rows_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(prefix, "ROWS_PER_TASK", 50)
    rows = spark.range(2000).selectExpr("id % 3 as k", "id % 70 as v", "id as at")
    seen = prefix.running_distinct(rows, ["k"], "v", ["at"], 10, "n")
    assert dealt(seen) and set(dealt(seen)) == {40}
    want, sets = {}, {}
    for at in range(2000):
        sets.setdefault(at % 3, set()).add(at % 70)
        want[at] = len(sets[at % 3])
    assert {r.at: r.n for r in seen.collect()} == want


def test_ranking_revisions_deal_panes_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(revisions, "PANES_PER_TASK", 50)
    log = spark.range(2000).selectExpr("'pv' as behavior", "id as item_id", "id as ts_s", "id as batch")
    ranked = revisions.ranking_revisions(revisions.arrival_panes(log), revisions.arrival_progress(log))
    assert dealt(ranked) == [40]


def test_delays_sort_rows_once_and_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(loads, "LAG_ROWS_PER_TASK", 50)
    # Every tenth row is 7.0005 s behind the newest before it, one lies 30,000 centuries ahead of a last one; some have no arrival time.
    times = [(i * 1000 - 8000 * (i % 10 == 9), 500 * (i % 10 != 9)) for i in range(1998)] + [(10**17, 0), (0, 1)]
    data = [(i * 10**6 if i > 5 else None, i, t) for i, t in enumerate(times)]
    log = spark.createDataFrame(data, "arrived long, place long, event struct<ms: long, us: long>").withColumn(
        "log_name", F.when(F.col("place") >= 0, "log").otherwise("other"))
    report = loads.delay_report(log)
    assert dealt(report) == [40]
    late = sum(i % 10 == 9 for i in range(1998))
    assert [tuple(r) for r in report.collect()] == [("log", 2000, late + 1, late + 1, 7000, 7000, 10**17 - 1)]
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and not re.search(r"Exchange .*\n\W*Exchange", plan)


def test_a_scan_in_sized_tasks_equals_the_plain_one(spark):
    data = [(k, t, i, (i * 7) % 11 if i % 5 else None) for i, (k, t) in enumerate(
        (k, t) for k in ("a", None, "") for t in (None, 3, 3, 8, None, 25, 4))]
    df = spark.createDataFrame(data, "k string, t long, seq long, v long")
    for how, descending in (("max", False), ("sum", False), ("max", True)):
        plain, sized = (blocked_prefix(df, ["k"], ["t", "seq"], time_block("t", 5), F.col("v"), how, "out", inclusive=False,
                                       descending=descending, tasks=n) for n in (None, 3))
        assert rows(plain, *plain.columns) == rows(sized, *plain.columns)
