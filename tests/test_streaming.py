"""Streaming jobs end where the batch jobs are, and resume from checkpoints."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from eventlens.plans import marketing, prices, sensors, traffic
from eventlens.schemas import MARKETING_EVENTS, PRICE_LOOKUPS, SENSOR_LINES, BEHAVIOR_LOG
from eventlens.sources.sensors import sensor_quarantine, sensor_readings
from eventlens.sources.sinks import read_keyed
from eventlens.sources.tables import read_table
from eventlens.streaming import jobs
from tests.compare import _spark_rows
from tests.replay import publish, write_parts

ONCE = {"availableNow": True}


def same_rows(a, b):
    ca, ra = _spark_rows(a)
    cb, rb = _spark_rows(b.select(*ca))
    assert sorted(ra, key=repr) == sorted(rb, key=repr)


def test_table_copy_restarts_without_gaps_or_repeats(spark, sf0001, scratch):
    src = read_table(spark, sf0001, "price_lookups")
    files = write_parts(src, os.path.join(scratch, "src"), "kafka_offset", 4)
    watched, target, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    publish(files[:2], watched)
    stream = spark.readStream.schema(PRICE_LOOKUPS).option("maxFilesPerTrigger", 1).parquet(watched)
    prices.copy_lookups(spark, stream, target, ckpt, trigger=ONCE).awaitTermination()
    first = spark.read.parquet(target).count()
    publish(files[2:], watched, start_index=2)
    stream = spark.readStream.schema(PRICE_LOOKUPS).option("maxFilesPerTrigger", 1).parquet(watched)
    prices.copy_lookups(spark, stream, target, ckpt, trigger=ONCE).awaitTermination()
    copied = spark.read.schema(PRICE_LOOKUPS).parquet(target)
    assert 0 < first < copied.count()
    same_rows(src, copied)


def test_registered_table_copy_equals_source(spark, sf0001):
    same_rows(read_table(spark, sf0001, "price_lookups"), prices.table_copy(spark, sf0001))


def test_sensor_ingest_stream_equals_batch(spark, sf001, scratch):
    lines = read_table(spark, sf001, "sensor_lines")
    files = write_parts(lines, os.path.join(scratch, "src"), "ingest_ms", 5)
    watched = os.path.join(scratch, "in")
    publish(files, watched)
    stream = spark.readStream.schema(SENSOR_LINES).option("maxFilesPerTrigger", 1).parquet(watched)
    out, bad = os.path.join(scratch, "readings"), os.path.join(scratch, "bad")
    for q in jobs.start_ingest(stream, sensor_readings, sensor_quarantine, out, bad,
                               os.path.join(scratch, "ckpt"), trigger=ONCE):
        q.awaitTermination()
    same_rows(sensors.sensor_feed_ingest(spark, sf001), spark.read.parquet(out))
    assert spark.read.parquet(out).count() + spark.read.parquet(bad).count() == lines.count()


def test_running_channel_counts_stream_in_update_mode(spark, sf001, scratch):
    events = read_table(spark, sf001, "marketing_events")
    files = write_parts(events, os.path.join(scratch, "src"), "ts_ms", 4)
    watched = os.path.join(scratch, "in")
    publish(files, watched)
    stream = spark.readStream.schema(MARKETING_EVENTS).option("maxFilesPerTrigger", 1).parquet(watched)
    counts = (stream.filter(F.col("channel").isNotNull())
              .groupBy(F.concat("channel", F.lit("_"), "behavior").alias("channel_behavior"))
              .agg(F.count(F.lit(1)).alias("n")))
    path = os.path.join(scratch, "counts")
    jobs.start_keyed(counts, path, os.path.join(scratch, "ckpt"), trigger=ONCE).awaitTermination()
    same_rows(marketing.channel_behavior_counts(spark, sf001),
              read_keyed(spark, path, ["channel_behavior"]))


def _belated(spark, df, time_col, day, schema, scratch, name):
    """Replay ``df`` as 80 files, eight a batch, with every 40th row arriving a day late."""
    late = df.withColumn("_arrival", F.col(time_col) + F.when(F.pmod(F.hash(*df.columns), F.lit(40)) == 0, day).otherwise(0))
    watched = os.path.join(scratch, name)
    publish(write_parts(late, os.path.join(scratch, name + "_src"), "_arrival", 80), watched)
    assert len(os.listdir(watched)) >= 80
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 8).parquet(watched)


def test_hot_items_stream_counts_late_rows(spark, sf0001, scratch):
    from eventlens.sources.sinks import read_replaced_groups
    stream = _belated(spark, read_table(spark, sf0001, "behavior_log"), "ingest_ms", 86_400_000, BEHAVIOR_LOG, scratch, "in")
    path = os.path.join(scratch, "ranking")
    jobs.start_hot_items(stream, path, os.path.join(scratch, "ckpt"), trigger=ONCE).awaitTermination()
    same_rows(traffic.hot_items_top3(spark, sf0001), read_replaced_groups(spark, path, ["window_end_ms"]))


def test_window_counts_streams_count_late_rows(spark, sf001, scratch):
    log, lines = (read_table(spark, sf001, t) for t in ("behavior_log", "sensor_lines"))
    for name, build, df, schema, keys, batch in [
            ("pv", jobs.hourly_page_view_counts, log, BEHAVIOR_LOG, ["window_start"], traffic.hourly_page_views),
            ("uv", jobs.hourly_visitors, log, BEHAVIOR_LOG, ["window_start"], traffic.hourly_unique_visitors),
            ("n", lambda s: jobs.sensor_window_counts(sensor_readings(s)), lines, SENSOR_LINES,
             ["sensor_id", "window_start"], sensors.sensor_window_counts)]:
        stream = _belated(spark, df, "ingest_ms", 86_400_000, schema, scratch, name)
        path = os.path.join(scratch, name + "_out")
        jobs.start_keyed(build(stream), path, os.path.join(scratch, name + "_ckpt"), trigger=ONCE).awaitTermination()
        same_rows(batch(spark, sf001), read_keyed(spark, path, keys))


def test_pay_monitor_stream_counts_late_rows(spark, sf001, scratch):
    from eventlens.plans import orders
    from eventlens.schemas import ORDER_EVENTS
    from eventlens.streaming.corrections import read_monitor, start_pay_monitor
    log = read_table(spark, sf001, "order_events")
    # a far-future order, made up for the test, lets every deadline pass
    log = log.unionByName(spark.createDataFrame([(-1, "create", None, 9_000_000_000)], ORDER_EVENTS))
    stream = _belated(spark, log, "ts_s", 86_400, ORDER_EVENTS, scratch, "in")
    root = os.path.join(scratch, "monitor")
    start_pay_monitor(stream, root, os.path.join(scratch, "ckpt"), trigger=ONCE).awaitTermination()
    batch = orders.order_pay_monitor(spark, sf001)
    for status in ("paid", "timeout"):
        same_rows(batch.filter(F.col("status") == status), read_monitor(spark, os.path.join(root, status)))


def _flush_reading(spark, folder, index):
    """A far-future reading that lets every pending deadline fire (made up for the test)."""
    row = spark.createDataFrame([(1 << 50, 9_000_000_000_000, "zz_flush,9000000000000,0")], SENSOR_LINES)
    staging = os.path.join(folder + "_flush")
    row.coalesce(1).write.parquet(staging)
    publish([os.path.join(staging, f) for f in os.listdir(staging) if f.endswith(".parquet")],
            folder, start_index=index)


def _sensor_stream(spark, sf, scratch):
    lines = read_table(spark, sf, "sensor_lines")
    files = write_parts(lines, os.path.join(scratch, "src"), "ingest_ms", 4)
    watched = os.path.join(scratch, "in")
    publish(files, watched)
    _flush_reading(spark, watched, len(files))
    stream = spark.readStream.schema(SENSOR_LINES).option("maxFilesPerTrigger", 1).parquet(watched)
    return sensor_readings(stream)


def test_rising_alerts_stream_resumes_and_equals_batch(spark, sf001, scratch):
    from eventlens.streaming.stateful import rising_alert_stream
    files = write_parts(read_table(spark, sf001, "sensor_lines"), os.path.join(scratch, "src"), "ingest_ms", 4)
    watched, path, ckpt = (os.path.join(scratch, d) for d in ("in", "alerts", "ckpt"))
    for start, part in ((0, files[:2]), (2, files[2:])):  # watches pending at the stop fire after it
        publish(part, watched, start_index=start)
        if start:
            _flush_reading(spark, watched, len(files))
        stream = sensor_readings(spark.readStream.schema(SENSOR_LINES).option("maxFilesPerTrigger", 1).parquet(watched))
        jobs.start_append(rising_alert_stream(stream, delay="3650 days"), path, ckpt, trigger=ONCE).awaitTermination()
    streamed = spark.read.parquet(path).filter(F.col("sensor_id") != "zz_flush")
    same_rows(sensors.rising_level_alerts(spark, sf001), streamed)


def test_followups_stream_equals_batch(spark, sf001, scratch):
    from eventlens.streaming.stateful import followup_stream
    out = followup_stream(_sensor_stream(spark, sf001, scratch), delay="3650 days")
    path = os.path.join(scratch, "followups")
    jobs.start_append(out, path, os.path.join(scratch, "ckpt"), trigger=ONCE).awaitTermination()
    got = spark.read.parquet(path).filter(F.col("sensor_id") != "zz_flush")
    due = got.filter(F.col("kind") == "followup").select("sensor_id", F.col("ts_ms").alias("due_ts_ms"))
    same_rows(sensors.reading_followups(spark, sf001), due)
    assert got.filter(F.col("kind") == "reading").count() == sensors.readings(spark, sf001).count()


def test_pay_monitor_stream_equals_batch(spark, sf001, scratch):
    from eventlens.plans import orders
    from eventlens.schemas import ORDER_EVENTS
    from eventlens.streaming.stateful import pay_monitor_stream
    log = read_table(spark, sf001, "order_events")
    files = write_parts(log, os.path.join(scratch, "src"), "ts_s", 4)
    watched = os.path.join(scratch, "in")
    publish(files, watched)
    # a far-future order event, made up for the test, lets every deadline pass
    flush = spark.createDataFrame([(-1, "create", None, 9_000_000_000)], ORDER_EVENTS)
    flush.coalesce(1).write.parquet(os.path.join(scratch, "flush"))
    publish([os.path.join(scratch, "flush", f) for f in os.listdir(os.path.join(scratch, "flush"))
             if f.endswith(".parquet")], watched, start_index=len(files))
    stream = spark.readStream.schema(ORDER_EVENTS).option("maxFilesPerTrigger", 1).parquet(watched)
    path = os.path.join(scratch, "monitor")
    jobs.start_append(pay_monitor_stream(stream, delay="3650 days"), path, os.path.join(scratch, "ckpt"),
                      trigger=ONCE).awaitTermination()
    batch = orders.order_pay_monitor(spark, sf001)
    same_rows(batch, spark.read.parquet(path).filter(F.col("order_id") != -1))


def _replay(spark, df, order_col, schema, scratch, name, flush=None, parts=4):
    """Stream ``df`` back as files in ``order_col`` order, optionally ending with ``flush`` rows."""
    files = write_parts(df, os.path.join(scratch, name + "_src"), order_col, parts)
    watched = os.path.join(scratch, name)
    publish(files, watched)
    if flush is not None:
        staging = os.path.join(scratch, name + "_flush")
        flush.coalesce(1).write.parquet(staging)
        publish([os.path.join(staging, f) for f in os.listdir(staging) if f.endswith(".parquet")],
                watched, start_index=len(files))
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(watched)


def _far_page_view(spark):
    """A far-future page view, made up for the test, that closes every window."""
    return spark.createDataFrame([(1 << 50, 1, 1, 1, "pv", 4_000_000_000, 4_000_000_000_000)], BEHAVIOR_LOG)


def test_hourly_streams_equal_batch(spark, sf001, scratch):
    log = read_table(spark, sf001, "behavior_log")
    for name, build, batch in [("pv", jobs.hourly_page_view_counts, traffic.hourly_page_views),
                               ("uv", jobs.hourly_visitors, traffic.hourly_unique_visitors)]:
        stream = _replay(spark, log, "ingest_ms", BEHAVIOR_LOG, scratch, name, _far_page_view(spark))
        path = os.path.join(scratch, name + "_out")
        jobs.start_append(build(stream, delay="3650 days"), path, os.path.join(scratch, name + "_ckpt"),
                          trigger=ONCE).awaitTermination()
        got = spark.read.parquet(path).filter(F.year("window_start") < 2090)
        same_rows(batch(spark, sf001), got)


def test_total_visitors_stream(spark, sf001, scratch):
    log = read_table(spark, sf001, "behavior_log")
    stream = _replay(spark, log, "ingest_ms", BEHAVIOR_LOG, scratch, "tv")
    path = os.path.join(scratch, "tv_out")
    jobs.start_keyed(jobs.total_visitors(stream), path, os.path.join(scratch, "tv_ckpt"),
                     trigger=ONCE).awaitTermination()
    same_rows(traffic.total_unique_visitors(spark, sf001), read_keyed(spark, path, []))


def test_stream_joins_equal_batch(spark, sf001, scratch):
    from eventlens.plans import orders
    from eventlens.schemas import ORDER_EVENTS, PRICE_CHANGELOG, RECEIPTS
    pays = _replay(spark, read_table(spark, sf001, "order_events"), "ts_s", ORDER_EVENTS, scratch, "o")
    recs = _replay(spark, read_table(spark, sf001, "receipts"), "ts_s", RECEIPTS, scratch, "r")
    path = os.path.join(scratch, "rec_out")
    jobs.start_append(jobs.reconciliation(pays, recs), path, os.path.join(scratch, "rec_ckpt"),
                      trigger=ONCE).awaitTermination()
    same_rows(orders.order_receipt_reconciliation(spark, sf001), spark.read.parquet(path))

    lookups = _replay(spark, read_table(spark, sf001, "price_lookups"), "kafka_offset", PRICE_LOOKUPS,
                      scratch, "l")
    changes = _replay(spark, read_table(spark, sf001, "price_changelog"), "kafka_offset",
                      PRICE_CHANGELOG, scratch, "c")
    path = os.path.join(scratch, "ij_out")
    pairs = jobs.price_interval_pairs(lookups, changes, 0, 30, delay="3650 days")
    jobs.start_append(pairs, path, os.path.join(scratch, "ij_ckpt"), trigger=ONCE).awaitTermination()
    same_rows(prices.price_interval_join(spark, sf001), spark.read.parquet(path))


def test_word_count_stream_equals_batch(spark, sf001, scratch):
    from eventlens.plans import text
    from eventlens.schemas import TEXT_LINES
    far = spark.createDataFrame([(1 << 50, 9_000_000_000_000, "flush")], TEXT_LINES)
    stream = _replay(spark, read_table(spark, sf001, "text_lines"), "ingest_ms", TEXT_LINES, scratch,
                     "t", far)
    path = os.path.join(scratch, "wc_out")
    jobs.start_append(jobs.word_counts(stream, delay="3650 days"), path, os.path.join(scratch, "wc_ckpt"),
                      trigger=ONCE).awaitTermination()
    got = spark.read.parquet(path).filter(F.year("window_start") < 2200)
    same_rows(text.windowed_word_count(spark, sf001), got)


def test_latest_prices_stream_with_deletes(spark, sf001, scratch):
    from eventlens.schemas import PRICE_CHANGELOG
    stream = _replay(spark, read_table(spark, sf001, "price_changelog"), "kafka_offset", PRICE_CHANGELOG,
                     scratch, "pc")
    path = os.path.join(scratch, "lp_out")
    jobs.start_keyed(jobs.latest_price_updates(stream), path, os.path.join(scratch, "lp_ckpt"),
                     trigger=ONCE).awaitTermination()
    current = read_keyed(spark, path, ["id"], deleted=F.col("total_price").isNull())
    same_rows(prices.latest_price_by_key(spark, sf001), current)


def test_record_count_resumes_from_checkpoint(spark, sf001, scratch):
    log = read_table(spark, sf001, "behavior_log")
    files = write_parts(log, os.path.join(scratch, "src"), "ingest_ms", 4)
    watched, path, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    for start, chunk in [(0, files[:2]), (2, files[2:])]:
        publish(chunk, watched, start_index=start)
        stream = spark.readStream.schema(BEHAVIOR_LOG).option("maxFilesPerTrigger", 1).parquet(watched)
        jobs.start_keyed(jobs.record_counts(stream), path, ckpt, trigger=ONCE).awaitTermination()
    same_rows(traffic.log_record_count(spark, sf001), read_keyed(spark, path, ["shard"]))


def test_behavior_ingest_partitions_by_date(spark, sf0001, scratch):
    log = read_table(spark, sf0001, "behavior_log")
    stream = _replay(spark, log, "ingest_ms", BEHAVIOR_LOG, scratch, "bl")
    out, bad = os.path.join(scratch, "rows"), os.path.join(scratch, "bad")
    for q in jobs.start_behavior_ingest(stream, out, bad, os.path.join(scratch, "ckpt"), trigger=ONCE):
        q.awaitTermination()
    assert any(d.startswith("event_date=") for d in os.listdir(out))
    written = spark.read.parquet(out)
    same_rows(traffic.behavior_log_ingest(spark, sf0001), written)
    assert written.count() + spark.read.parquet(bad).count() == log.count()


def test_asof_stream_equals_batch(spark, sf001, scratch):
    from eventlens.schemas import PRICE_CHANGELOG
    from eventlens.streaming.stateful import asof_price_stream
    far = F.timestamp_seconds(F.lit(4_000_000_000))
    # far-future messages, made up for the test, move both watermarks past every lookup
    flush_l = spark.range(1).select(F.lit(1 << 50).alias("kafka_offset"), F.lit("zz").alias("id"),
                                    far.alias("op_ts"), far.alias("ingest_ts"))
    flush_c = spark.range(1).select(F.lit(1 << 50).alias("kafka_offset"), F.lit("zz").alias("id"),
                                    F.lit(1.0).alias("total_price"), far.alias("op_ts"), far.alias("ingest_ts"))
    lookups = _replay(spark, read_table(spark, sf001, "price_lookups"), "kafka_offset", PRICE_LOOKUPS,
                      scratch, "l", flush_l)
    changes = _replay(spark, read_table(spark, sf001, "price_changelog"), "kafka_offset", PRICE_CHANGELOG,
                      scratch, "c", flush_c)
    path = os.path.join(scratch, "asof_out")
    jobs.start_append(asof_price_stream(lookups, changes, delay="3650 days"), path,
                      os.path.join(scratch, "asof_ckpt"), trigger=ONCE).awaitTermination()
    got = spark.read.parquet(path).filter(F.col("id") != "zz")
    same_rows(prices.price_asof_join(spark, sf001), got)


def test_daily_pv_uv_stream_revises_touched_minutes(spark, sf001, scratch):
    from eventlens.plans import access
    from eventlens.schemas import ACCESS_LOG
    from eventlens.sources.access import access_rows
    from eventlens.streaming.daily import start_daily_pv_uv
    stream = _replay(spark, read_table(spark, sf001, "access_log"), "kafka_offset", ACCESS_LOG, scratch, "a")
    root = os.path.join(scratch, "daily")
    start_daily_pv_uv(access_rows(stream), root, os.path.join(scratch, "daily_ckpt"),
                      trigger=ONCE).awaitTermination()
    got = read_keyed(spark, os.path.join(root, "result"), ["do_date", "do_min"]).drop("write_time")
    same_rows(access.daily_pv_uv_per_minute(spark, sf001), got)


def test_first_followup_stream_equals_batch(spark, sf001, scratch):
    from eventlens.streaming.stateful import followup_stream
    out = followup_stream(_sensor_stream(spark, sf001, scratch), delay="3650 days", first_only=True)
    path = os.path.join(scratch, "first")
    jobs.start_append(out, path, os.path.join(scratch, "ckpt"), trigger=ONCE).awaitTermination()
    got = spark.read.parquet(path).filter((F.col("sensor_id") != "zz_flush") & (F.col("kind") == "followup"))
    same_rows(sensors.first_reading_followup(spark, sf001),
              got.select("sensor_id", F.col("ts_ms").alias("due_ts_ms")))


def test_enrichment_stream_equals_batch(spark, sf001, scratch):
    from eventlens.plans import enrich
    from eventlens.schemas import APP_EVENTS
    from eventlens.streaming.enrichment import DimensionCache, start_enrichment
    stream = _replay(spark, read_table(spark, sf001, "app_events"), "product_id", APP_EVENTS, scratch, "ev")
    cache = DimensionCache(spark, lambda s: read_table(s, sf001, "app_users"), refresh_s=0)
    path, bad = (os.path.join(scratch, d) for d in ("enriched", "bad"))
    start_enrichment(stream, cache, path, bad, os.path.join(scratch, "ckpt"), trigger=ONCE).awaitTermination()
    same_rows(enrich.enrich_app_events(spark, sf001), spark.read.parquet(path).drop("sink_batch"))
    same_rows(enrich.app_event_quarantine(spark, sf001), spark.read.parquet(bad).drop("sink_batch"))
    assert cache.loads > 1


def test_late_routing_stream_equals_batch(spark, sf001, scratch):
    from eventlens.streaming.late import start_late_page_view_routing
    log = read_table(spark, sf001, "behavior_log")
    stream = _replay(spark, log, "ingest_ms", BEHAVIOR_LOG, scratch, "lr")
    root = os.path.join(scratch, "late")
    start_late_page_view_routing(stream, root, os.path.join(scratch, "ckpt"), trigger=ONCE).awaitTermination()
    batch = traffic.late_page_view_routing(spark, sf001)
    assert batch.filter("is_late").count() > 0
    same_rows(batch.filter("is_late").select("log_offset", "ts_s"),
              spark.read.parquet(os.path.join(root, "late")).drop("sink_batch"))
    hourly = read_keyed(spark, os.path.join(root, "hourly"), ["_h"]).drop("_h")
    same_rows(traffic.on_time_page_views(spark, sf001), hourly)


def test_late_readings_go_to_a_side_output_and_correct_counts(spark, sf001, scratch):
    from eventlens.streaming.late import read_reading_counts, start_late_reading_routing
    root, ckpt = os.path.join(scratch, "late"), os.path.join(scratch, "ckpt")
    files = write_parts(read_table(spark, sf001, "sensor_lines"), os.path.join(scratch, "src"), "ingest_ms", 6)
    for part in (slice(0, 3), slice(3, None)):
        publish(files[part], os.path.join(scratch, "in"), part.start)
        stream = spark.readStream.schema(SENSOR_LINES).option("maxFilesPerTrigger", 1).parquet(os.path.join(scratch, "in"))
        start_late_reading_routing(sensor_readings(stream), root, ckpt, trigger=ONCE).awaitTermination()
    late = sensors.late_reading_routing(spark, sf001).filter("is_late").drop("is_late")
    side = spark.read.parquet(os.path.join(root, "late")).drop("sink_batch")
    assert side.count() > 0
    same_rows(late, side)
    on_time = read_reading_counts(spark, root)
    same_rows(sensors.on_time_reading_counts(spark, sf001), on_time)
    same_rows(sensors.sensor_window_corrections(spark, sf001), read_reading_counts(spark, root, corrections=True))
    assert on_time.agg(F.sum("n")).first()[0] + side.count() == sensors.sensor_feed_ingest(spark, sf001).count()


def test_arrival_followups_come_by_the_clock_and_survive_a_restart(spark, scratch):
    import time

    from eventlens.streaming.stateful import arrival_followup_stream
    watched, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))

    def run(sensor: str, index: int, want: int) -> list:
        """Run the live query for one new file until ``want`` follow-ups are written (readings made up for the test)."""
        spark.createDataFrame([(sensor, 1), (sensor, 2)], "sensor_id string, vc long").coalesce(1).write.parquet(
            os.path.join(scratch, sensor))
        publish([os.path.join(scratch, sensor, f) for f in os.listdir(os.path.join(scratch, sensor)) if f.endswith(".parquet")],
                watched, index)
        stream = spark.readStream.schema("sensor_id string, vc long").parquet(watched)
        query = jobs.start_append(arrival_followup_stream(stream, 20_000), out, ckpt, trigger={"processingTime": "1 second"})
        deadline, got = time.time() + 60, []
        while time.time() < deadline:
            time.sleep(0.5)
            taken = any(p["numInputRows"] for p in query.recentProgress)
            got = spark.read.schema("sensor_id string, due_ms long").parquet(out).collect() if taken else []
            if taken and len(got) >= want:
                break
        query.stop()
        return got

    started = time.time() * 1000
    assert run("a", 0, 0) == []
    got = sorted(run("b", 1, 2), key=lambda r: r.due_ms)
    assert [r.sensor_id for r in got] == ["a", "b"] and got[0].due_ms >= started + 20_000


def test_left_join_stream_replaces_touched_keys(spark, sf001, scratch):
    from eventlens.schemas import PRICE_CHANGELOG
    from eventlens.sources.sinks import read_replaced_groups
    lookups = _replay(spark, read_table(spark, sf001, "price_lookups"), "kafka_offset", PRICE_LOOKUPS,
                      scratch, "l")
    changes = _replay(spark, read_table(spark, sf001, "price_changelog"), "kafka_offset",
                      PRICE_CHANGELOG, scratch, "c")
    root = os.path.join(scratch, "lj")
    jobs.start_price_left_join(lookups, changes, root, os.path.join(scratch, "ckpt"),
                               trigger=ONCE).awaitTermination()
    got = read_replaced_groups(spark, os.path.join(root, "result"), ["id"])
    same_rows(prices.price_left_join(spark, sf001), got)


def _far_reading_stream(spark, sf, scratch):
    """Sensor readings replayed in arrival order, ending with a far-future arrival (made up for the test)."""
    lines = read_table(spark, sf, "sensor_lines")
    far = spark.createDataFrame([(1 << 50, 9_000_000_000_000, "zz_flush,1,0")], SENSOR_LINES)
    return sensor_readings(_replay(spark, lines, "ingest_ms", SENSOR_LINES, scratch, "sl", far))


def test_running_sensor_streams_equal_batch(spark, sf001, scratch):
    from eventlens.streaming import running
    cases = [(running.running_max_stream, sensors.running_max_level),
             (running.level_jump_stream, sensors.level_jump_alerts),
             (running.top_levels_stream, sensors.top3_levels_history)]
    for i, (stream_fn, batch_fn) in enumerate(cases):
        path = os.path.join(scratch, f"out{i}")
        q = jobs.start_append(stream_fn(_far_reading_stream(spark, sf001, os.path.join(scratch, str(i))),
                                        delay="3650 days"),
                              path, os.path.join(scratch, f"ckpt{i}"), trigger=ONCE)
        q.awaitTermination()
        got = spark.read.parquet(path).filter(F.col("sensor_id") != "zz_flush")
        same_rows(batch_fn(spark, sf001), got)


def test_running_click_and_view_streams_equal_batch(spark, sf001, scratch):
    from eventlens.plans import marketing
    from eventlens.schemas import AD_CLICKS
    from eventlens.streaming import running
    far_click = spark.createDataFrame([(1, 1, "zz", "zz", 4_000_000_000)], AD_CLICKS)
    clicks = _replay(spark, read_table(spark, sf001, "ad_clicks"), "ts_s", AD_CLICKS, scratch, "ac", far_click)
    path = os.path.join(scratch, "clicks")
    jobs.start_append(running.running_clicks_stream(clicks, delay="3650 days"), path,
                      os.path.join(scratch, "ckpt_c"), trigger=ONCE).awaitTermination()
    same_rows(marketing.running_ad_clicks(spark, sf001),
              spark.read.parquet(path).filter(F.coalesce(F.col("province"), F.lit("")) != "zz"))

    log = _replay(spark, read_table(spark, sf001, "behavior_log"), "ingest_ms", BEHAVIOR_LOG, scratch, "bl",
                  _far_page_view(spark))
    path = os.path.join(scratch, "views")
    jobs.start_append(running.hourly_views_running_stream(log, delay="3650 days"), path,
                      os.path.join(scratch, "ckpt_v"), trigger=ONCE).awaitTermination()
    same_rows(traffic.hourly_page_views_running(spark, sf001),
              spark.read.parquet(path).filter(F.col("log_offset") != (1 << 50)))


def test_rising_alerts_pass_readings_through(spark, sf0001, scratch):
    from eventlens.streaming.stateful import start_rising_alerts
    readings = _sensor_stream(spark, sf0001, scratch)
    alerts, echo = (os.path.join(scratch, d) for d in ("alerts", "echo"))
    for q in start_rising_alerts(readings, alerts, echo, os.path.join(scratch, "ckpt"), mode="previous",
                                 delay="3650 days", trigger=ONCE):
        q.awaitTermination()
    got = spark.read.parquet(alerts).filter(F.col("sensor_id") != "zz_flush")
    same_rows(sensors.rising_level_alerts_previous(spark, sf0001), got)
    passed = spark.read.parquet(echo).filter(F.col("sensor_id") != "zz_flush")
    same_rows(sensors.readings(spark, sf0001), passed)


def test_running_visitors_stream_equals_batch(spark, sf001, scratch):
    from eventlens.streaming.late import start_running_visitors
    log = read_table(spark, sf001, "behavior_log")
    stream = _replay(spark, log, "ingest_ms", BEHAVIOR_LOG, scratch, "rv")
    root = os.path.join(scratch, "rv_out")
    start_running_visitors(stream, root, os.path.join(scratch, "ckpt"), trigger=ONCE).awaitTermination()
    got = spark.read.parquet(os.path.join(root, "result")).drop("sink_batch")
    same_rows(traffic.running_unique_visitors(spark, sf001), got)


def test_hashed_visitors_running_stream_equals_batch(spark, sf001, scratch):
    from eventlens.streaming.running import hourly_hashed_visitors_running_stream
    log = _replay(spark, read_table(spark, sf001, "behavior_log"), "ingest_ms", BEHAVIOR_LOG, scratch, "hv",
                  _far_page_view(spark))
    path = os.path.join(scratch, "hv_out")
    jobs.start_append(hourly_hashed_visitors_running_stream(log, delay="3650 days"), path,
                      os.path.join(scratch, "ckpt"), trigger=ONCE).awaitTermination()
    same_rows(traffic.hourly_unique_visitors_hashed_running(spark, sf001),
              spark.read.parquet(path).filter(F.col("log_offset") != (1 << 50)))


def test_avro_prices_stream_equals_batch(spark, sf0001, scratch):
    topic = read_table(spark, sf0001, "price_avro_topic")
    watched = os.path.join(scratch, "in")
    publish(write_parts(topic, os.path.join(scratch, "src"), "kafka_offset", 5), watched)
    stream = spark.readStream.schema(topic.schema).option("maxFilesPerTrigger", 1).parquet(watched)
    path = os.path.join(scratch, "prices")
    jobs.start_keyed(jobs.latest_avro_prices(stream), path, os.path.join(scratch, "ckpt"), trigger=ONCE).awaitTermination()
    same_rows(prices.current_avro_prices(spark, sf0001), read_keyed(spark, path, ["id"], deleted=F.col("deleted")))


def test_ranking_revisions_stream_resumes_and_equals_batch(spark, sf0001, scratch):
    from eventlens.sources.sinks import read_replaced_groups
    log = read_table(spark, sf0001, "behavior_log")
    files = write_parts(log, os.path.join(scratch, "src"), "ingest_ms", 7)
    watched, root, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    for part, start in ((files[:4], 0), (files[4:], 4)):
        publish(part, watched, start_index=start)
        stream = spark.readStream.schema(BEHAVIOR_LOG).option("maxFilesPerTrigger", 2).parquet(watched)
        jobs.start_ranking_revisions(stream, root, ckpt, trigger=ONCE).awaitTermination()
    same_rows(traffic.hot_items_top3_revisions(spark, sf0001),
              read_replaced_groups(spark, root + "/revisions", ["window_end_ms"]))


def test_price_upserts_are_read_back_from_the_sink(spark, sf001, scratch):
    from eventlens.schemas import PRICE_CHANGELOG
    from eventlens.sources.changelog import read_upserts, upsert_records
    stream = _replay(spark, read_table(spark, sf001, "price_changelog"), "kafka_offset", PRICE_CHANGELOG, scratch, "pc")
    path = os.path.join(scratch, "upserts")
    jobs.start_keyed(jobs.latest_price_updates(stream), path, os.path.join(scratch, "ckpt"), trigger=ONCE,
                     transform=lambda b: upsert_records(b, ["id"], ["total_price"], F.col("total_price").isNull())
                     ).awaitTermination()
    records = read_keyed(spark, path, ["key"])
    same_rows(prices.price_upsert_output(spark, sf001), records)
    same_rows(prices.latest_price_by_key(spark, sf001).select("id", "total_price"),
              read_upserts(records, "id string", "total_price double"))
