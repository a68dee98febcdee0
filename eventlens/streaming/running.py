"""Streaming per-record running outputs (count so far, best so far, previous value, top-3 so far).

Each output row depends on every earlier row of its key in a stated order
(arrival or event time).  :class:`RowRuleProcessor` buffers a key's rows in
list state and, once the watermark on the order column has passed them,
applies them in (order, seq) order to a small rule, so the stream emits
exactly the rows of the batch job.  Rules whose output treats rows with an
equal order value together (``tied``) receive such rows as one group.
"""

from __future__ import annotations

import json
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventlens.streaming.stateful import use_rocksdb


class RowRuleProcessor(StatefulProcessor):
    """Applies ``rule`` to a key's rows in (ts, seq) order as the watermark passes them."""

    def __init__(self, rule, fields: list[str], out_cols: list[str], ts: str, seq: str):
        self.rule, self.fields, self.out_cols = rule, fields, out_cols
        self.ts, self.seq = ts, seq

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState("buffer", "ts long, seq long, payload string")
        self.state = handle.getValueState("state", "value string")

    def handleInputRows(self, key, rows, timerValues):
        fresh = []
        for pdf in rows:
            records = pdf[self.fields].astype(object).where(pdf[self.fields].notna(), None)
            for ts, seq, rec in zip(pdf[self.ts].tolist(), pdf[self.seq].tolist(),
                                    records.to_dict("records")):
                fresh.append((int(ts), int(seq), json.dumps(rec, default=int)))
        if fresh:
            self.buffer.appendList(fresh)
        yield from self._drain(key, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        yield from self._drain(key, timerValues.getCurrentWatermarkInMs())

    def _drain(self, key, watermark: int):
        rows = sorted(self.buffer.get()) if self.buffer.exists() else []
        ready = [r for r in rows if r[0] <= watermark]
        if not ready:
            if rows:
                self.handle.registerTimer(rows[0][0])
            return
        state = json.loads(self.state.get()[0]) if self.state.exists() else self.rule.init()
        out = []
        if getattr(self.rule, "tied", False):
            for _, group in groupby(ready, key=lambda r: r[0]):
                state, emitted = self.rule.step(state, key, [json.loads(r[2]) for r in group])
                out += emitted
        else:
            for r in ready:
                state, emitted = self.rule.step(state, key, [json.loads(r[2])])
                out += emitted
        self.state.update((json.dumps(state),))
        waiting = [r for r in rows if r[0] > watermark]
        self.buffer.clear()
        if waiting:
            self.buffer.put(waiting)
            self.handle.registerTimer(waiting[0][0])
        if out:
            yield pd.DataFrame(out, columns=self.out_cols)

    def close(self) -> None:
        pass


class CountSoFar:
    """Count of the key's rows at or before each row's order value (ties counted together)."""
    tied = True

    def __init__(self, emit):
        self.emit = emit

    def init(self):
        return 0

    def step(self, n, key, rows):
        n += len(rows)
        return n, [self.emit(key, r, n) for r in rows]


class BestSoFar:
    """Best row so far by (level, arrival): the latest arrival wins ties."""

    def init(self):
        return None

    def step(self, best, key, rows):
        r = rows[0]
        cand = [r["vc"], r["ingest_ms"], r["line_no"], r["ts_ms"]]
        if best is None or cand > best:
            best = cand
        return best, [(r["line_no"], key[0], best[2], best[3], best[0])]


class JumpFromPrevious:
    """Rows whose level differs from the key's previous one by at least ``jump`` (first vs 0)."""

    def __init__(self, jump: int = 10):
        self.jump = jump

    def init(self):
        return 0

    def step(self, prev, key, rows):
        r = rows[0]
        out = [(r["line_no"], key[0], r["ts_ms"], r["vc"], prev)] if abs(r["vc"] - prev) >= self.jump else []
        return r["vc"], out


class TopSoFar:
    """The ``n`` largest levels of the key so far, after each row."""

    def __init__(self, n: int = 3):
        self.n = n

    def init(self):
        return []

    def step(self, top, key, rows):
        r = rows[0]
        top = sorted(top + [r["vc"]], reverse=True)[: self.n]
        return top, [(r["line_no"], key[0], top)]


def running_stream(df: DataFrame, keys: list[str], ts_ms: str, seq: str, fields: list[str], rule,
                   schema: str, delay: str) -> DataFrame:
    """Run ``rule`` per key over ``df`` in (``ts_ms``, ``seq``) order, released by the watermark.

    Column names passed to the processor must not start with an underscore.
    """
    use_rocksdb(df)
    out_cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    columns = list(dict.fromkeys([ts_ms, seq, *fields]))
    feed = (df.withColumn("_wm", F.timestamp_millis(F.col(ts_ms))).withWatermark("_wm", delay)
            .select(*keys, "_wm", *columns))
    return feed.groupBy(*keys).transformWithStateInPandas(
        RowRuleProcessor(rule, fields, out_cols, ts_ms, seq), schema, "append", "EventTime")


SENSOR_FIELDS = ["line_no", "ingest_ms", "ts_ms", "vc"]


def running_max_stream(readings: DataFrame, delay: str = "1 minute") -> DataFrame:
    """Best reading so far per sensor after every reading, in arrival order."""
    return running_stream(readings, ["sensor_id"], "ingest_ms", "line_no", SENSOR_FIELDS, BestSoFar(),
                          "line_no long, sensor_id string, best_line_no long, best_ts_ms long, best_vc int",
                          delay)


def level_jump_stream(readings: DataFrame, delay: str = "1 minute", jump: int = 10) -> DataFrame:
    """Level jumps of at least ``jump`` against the sensor's previous reading, in arrival order."""
    return running_stream(readings, ["sensor_id"], "ingest_ms", "line_no", SENSOR_FIELDS,
                          JumpFromPrevious(jump),
                          "line_no long, sensor_id string, ts_ms long, vc int, prev_vc int", delay)


def top_levels_stream(readings: DataFrame, delay: str = "1 minute", n: int = 3) -> DataFrame:
    """The sensor's ``n`` highest levels so far after every reading, in arrival order."""
    return running_stream(readings, ["sensor_id"], "ingest_ms", "line_no", SENSOR_FIELDS, TopSoFar(n),
                          "line_no long, sensor_id string, top_vc array<int>", delay)


def running_clicks_stream(clicks: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Clicks so far per (province, ad) at each click's event time, ties counted together."""
    rule = CountSoFar(lambda key, r, n: (key[0], key[1], r["ts_s"], n))
    staged = clicks.withColumn("event_ms", F.col("ts_s") * 1000).withColumn("tie", F.lit(0).cast("long"))
    return running_stream(staged, ["province", "ad_id"], "event_ms", "tie", ["ts_s"], rule,
                          "province string, ad_id long, ts_s long, clicks_so_far long", delay)


def hourly_views_running_stream(log: DataFrame, delay: str = "1 minute") -> DataFrame:
    """After every page view in arrival order, its event-time hour's page views so far."""
    views = (log.filter(F.col("behavior") == "pv")
             .withColumn("hour", F.col("ts_s") - F.pmod("ts_s", F.lit(3600))))
    rule = _HourCount()
    out = running_stream(views, ["hour"], "ingest_ms", "log_offset", ["log_offset"], rule,
                         "log_offset long, hour long, pv_so_far long", delay)
    return out.select("log_offset", F.timestamp_seconds("hour").alias("window_start"), "pv_so_far")


class _HourCount:
    """Count so far in arrival order, one row per page view."""

    def init(self):
        return 0

    def step(self, n, key, rows):
        n += 1
        return n, [(rows[0]["log_offset"], key[0], n)]


def running_channel_stream(events: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Actions so far per channel_behavior label at each action's event time, ties counted together."""
    rule = CountSoFar(lambda key, r, n: (key[0], r["ts_ms"], n))
    staged = (events.filter(F.col("channel").isNotNull())
              .withColumn("channel_behavior", F.concat("channel", F.lit("_"), "behavior"))
              .withColumn("tie", F.lit(0).cast("long")))
    return running_stream(staged, ["channel_behavior"], "ts_ms", "tie", ["ts_ms"], rule,
                          "channel_behavior string, ts_ms long, n_so_far long", delay)


class DistinctSoFarProcessor(StatefulProcessor):
    """Per key, the number of distinct values seen so far after each row, in (ts, seq) order.

    Seen values live in map state, so the check per row is a keyed lookup and
    the state grows with the key's distinct values, not with its rows.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState("buffer", "ts long, seq long, value long")
        self.seen = handle.getMapState("seen", "value long", "one int")
        self.count = handle.getValueState("count", "n long")

    def handleInputRows(self, key, rows, timerValues):
        fresh = []
        for pdf in rows:
            fresh += list(zip(pdf["ingest_ms"].astype("int64").tolist(),
                              pdf["log_offset"].astype("int64").tolist(),
                              pdf["pos"].astype("int64").tolist()))
        if fresh:
            self.buffer.appendList(fresh)
        yield from self._drain(key, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        yield from self._drain(key, timerValues.getCurrentWatermarkInMs())

    def _drain(self, key, watermark: int):
        rows = sorted(self.buffer.get()) if self.buffer.exists() else []
        ready = [r for r in rows if r[0] <= watermark]
        waiting = [r for r in rows if r[0] > watermark]
        if waiting:
            self.handle.registerTimer(waiting[0][0])
        if not ready:
            return
        n = self.count.get()[0] if self.count.exists() else 0
        out = []
        for _, seq, value in ready:
            if not self.seen.containsKey((value,)):
                self.seen.updateValue((value,), (1,))
                n += 1
            out.append((seq, key[0], n))
        self.count.update((n,))
        self.buffer.clear()
        if waiting:
            self.buffer.put(waiting)
        yield pd.DataFrame(out, columns=["log_offset", "hour", "uv_bits_so_far"])

    def close(self) -> None:
        pass


def hourly_hashed_visitors_running_stream(log: DataFrame, delay: str = "1 minute") -> DataFrame:
    """After every page view with a user (arrival order), its hour's distinct hash positions so far."""
    from eventlens.operators.aggregates import user_hash_position
    use_rocksdb(log)
    views = (log.filter((F.col("behavior") == "pv") & F.col("user_id").isNotNull())
             .select((F.col("ts_s") - F.pmod("ts_s", F.lit(3600))).alias("hour"), "ingest_ms", "log_offset",
                     user_hash_position("user_id").alias("pos")))
    feed = views.withColumn("arrival", F.timestamp_millis("ingest_ms")).withWatermark("arrival", delay)
    out = feed.groupBy("hour").transformWithStateInPandas(
        DistinctSoFarProcessor(), "log_offset long, hour long, uv_bits_so_far long", "append", "EventTime")
    return out.select("log_offset", F.timestamp_seconds("hour").alias("window_start"), "uv_bits_so_far")
