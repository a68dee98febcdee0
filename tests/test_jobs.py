"""Jobs whose results have no SQL statement: checked by brute force, bounds and round trips."""

from __future__ import annotations

import glob
import json
import os

from pyspark.sql import functions as F

from eventlens.plans import enrich, sensors, traffic
from eventlens.sources.sinks import read_keyed, write_keyed_batch
from eventlens.streaming.enrichment import DimensionCache


def brute_force_alerts(readings, mode, hold=5000):
    """Straightforward per-sensor replay of the rising-level rules."""
    alerts = []
    by_sensor = {}
    for r in sorted(readings, key=lambda r: (r["sensor_id"], r["ts_ms"], r["line_no"])):
        by_sensor.setdefault(r["sensor_id"], []).append(r)
    for sid, rows in by_sensor.items():
        if mode == "baseline":
            state, base, dl = "idle", None, None
            for r in rows:
                if state == "armed" and r["ts_ms"] > dl:
                    alerts.append((sid, dl))
                    state = "fired"
                if state == "idle":
                    state, base, dl = "armed", r["vc"], r["ts_ms"] + hold
                elif r["vc"] < base:
                    state, base, dl = "idle", None, None
            if state == "armed":
                alerts.append((sid, dl))
        else:
            prev, dl = 0, None
            for r in rows:
                if dl is not None and r["ts_ms"] > dl:
                    alerts.append((sid, dl))
                    dl = None
                if r["vc"] >= prev:
                    dl = dl if dl is not None else r["ts_ms"] + hold
                else:
                    dl = None
                prev = r["vc"]
            if dl is not None:
                alerts.append((sid, dl))
    return sorted(alerts)


def test_rising_alerts_match_brute_force(spark, sf001):
    readings = [r.asDict() for r in sensors.readings(spark, sf001).collect()]
    for fn, mode in [(sensors.rising_level_alerts, "baseline"),
                     (sensors.rising_level_alerts_previous, "previous")]:
        got = sorted(tuple(r) for r in fn(spark, sf001).collect())
        assert got == brute_force_alerts(readings, mode)
        assert got


def test_approx_visitors_within_error_bound(spark, sf001):
    exact = {r.window_start: r.uv for r in traffic.hourly_unique_visitors(spark, sf001).collect()}
    approx = {r.window_start: r.uv_est for r in traffic.hourly_unique_visitors_approx(spark, sf001).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[h] - exact[h]) <= 0.05 * exact[h] + 2 for h in exact)
    within = sum(abs(approx[h] - exact[h]) <= 0.02 * exact[h] + 2 for h in exact)
    assert within >= 0.99 * len(exact)


def test_hashed_visitors_never_exceed_exact(spark, sf001):
    exact = {r.window_start: r.uv for r in traffic.hourly_unique_visitors(spark, sf001).collect()}
    for r in traffic.hourly_unique_visitors_hashed(spark, sf001).collect():
        assert r.uv_bits <= exact[r.window_start]


def test_batched_delivery_sends_every_reading_once(spark, sf001, scratch):
    def to_files(records):
        name = f"{records[0]['line_no']}-{len(records)}.json"
        with open(os.path.join(scratch, name), "w") as fh:
            json.dump([r["line_no"] for r in records], fh)

    r = sensors.readings(spark, sf001)
    acks = sensors.delivery_report(r, to_files, batch_size=100).collect()
    delivered = []
    for path in glob.glob(os.path.join(scratch, "*.json")):
        with open(path) as fh:
            delivered += json.load(fh)
    assert sorted(delivered) == sorted(x.line_no for x in r.collect())
    assert sum(a.records for a in acks) == len(delivered)
    assert max(a.records for a in acks) <= 100


def test_registered_delivery_reports_all_readings(spark, sf0001):
    acks = sensors.batched_delivery(spark, sf0001)
    assert acks.agg(F.sum("records")).scalar() is not None
    assert acks.agg(F.sum("records")).collect()[0][0] == sensors.readings(spark, sf0001).count()


def test_keyed_sink_retry_overwrites(spark, scratch):
    path = os.path.join(scratch, "keyed")
    a = spark.createDataFrame([("x", 1), ("y", 1)], "k string, n long")
    write_keyed_batch(a, 0, path)
    b = spark.createDataFrame([("x", 2)], "k string, n long")
    write_keyed_batch(b, 1, path)
    write_keyed_batch(b, 1, path)  # a retried batch
    assert sorted(tuple(r) for r in read_keyed(spark, path, ["k"]).collect()) == [("x", 2), ("y", 1)]


def test_dimension_cache_reloads_when_stale(spark, sf0001):
    now = [0.0]
    loads = []

    def loader(session):
        loads.append(now[0])
        return enrich.dimension_reload(session, sf0001)

    cache = DimensionCache(spark, loader, refresh_s=5, clock=lambda: now[0])
    first = cache.current().count()
    now[0] = 3.0
    cache.current()
    now[0] = 5.5
    cache.current()
    assert loads == [0.0, 5.5] and first > 0
