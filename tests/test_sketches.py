"""Visitor estimates from stored summaries stay near exact counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventlens.operators.sketches import range_visitors, rolling_estimates, visitor_sketches
from eventlens.plans import traffic
from eventlens.schemas import BEHAVIOR_LOG
from eventlens.sources.sinks import read_keyed
from eventlens.sources.tables import read_table
from eventlens.streaming.jobs import start_visitor_sketches
from tests.compare import duck
from tests.test_streaming import ONCE, _belated

EXACT = """
WITH v AS (SELECT DISTINCT user_id, ts_s // 3600 * 3600 AS hour FROM behavior_log WHERE behavior = 'pv' AND user_id IS NOT NULL),
h AS (SELECT DISTINCT hour + 3600 AS hour_end FROM v)
SELECT hour_end, count(DISTINCT user_id) FILTER (hour >= hour_end - 86400), count(DISTINCT user_id)
FROM h JOIN v ON hour < hour_end AND hour >= hour_end - 7 * 86400 GROUP BY hour_end
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rolling_visitors_near_exact(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    exact = {r[0]: r[1:] for r in duck(base).execute(EXACT).fetchall()}
    got = traffic.rolling_visitors(spark, base).select(F.unix_seconds("hour_end"), "uv_24h_est", "uv_7d_est").collect()
    assert len(got) == len(exact) and {r[0] for r in got} == set(exact)
    for end, *estimates in got:
        assert all(abs(e - n) <= 0.03 * n + 2 for e, n in zip(estimates, exact[end]))


def test_stored_summaries_take_late_rows_and_answer_any_range(spark, sf0001, scratch):
    log = read_table(spark, sf0001, "behavior_log")
    path = os.path.join(scratch, "sketches")
    stream = _belated(spark, log, "ingest_ms", 86_400_000, BEHAVIOR_LOG, scratch, "in")
    start_visitor_sketches(stream, path, os.path.join(scratch, "ckpt"), trigger=ONCE).awaitTermination()
    stored = read_keyed(spark, path, ["hour"])
    assert sorted(rolling_estimates(stored).collect()) == sorted(rolling_estimates(visitor_sketches(log)).collect())
    start = log.agg(F.min("ts_s")).first()[0] // 3600 * 3600 + 5 * 3600
    views = log.filter((F.col("behavior") == "pv") & F.col("ts_s").between(start, start + 30 * 3600 - 1))
    exact = views.select("user_id").distinct().filter("user_id is not null").count()
    assert abs(range_visitors(stored, F.lit(start), F.lit(start + 30 * 3600)).first()[0] - exact) <= 0.03 * exact + 2
