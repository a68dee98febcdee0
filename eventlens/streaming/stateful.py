"""Stateful streaming operators with event-time timers (transformWithStateInPandas).

Rows reach a stateful processor unsorted and spread over micro-batches.  The
processors here buffer a key's rows in list state and release them in event
order only once the watermark has passed them, so the same rule object gives
the same answer in batch (a sorted scan) and in a stream.  Deadlines are
event-time timers; they fire once the watermark passes them, after every row
at or before the deadline has been applied.  State lives in the RocksDB state
store under the query's checkpoint, so a restarted query keeps its pending
deadlines.  Rows behind the watermark when they arrive are dropped by Spark,
so the watermark delay should exceed the feed's disorder.
"""

from __future__ import annotations

import json
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventlens.operators.timers import RisingRule
from eventlens.session import ship_library

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb(df: DataFrame) -> None:
    """Select the RocksDB state store and make the package importable on executors."""
    ship_library(df.sparkSession)
    conf = df.sparkSession.conf
    key = "spark.sql.streaming.stateStore.providerClass"
    if conf.get(key, None) != ROCKSDB:
        conf.set(key, ROCKSDB)


class RuleProcessor(StatefulProcessor):
    """Applies a rule (init/step/flush/pending) to a key's rows in (ts, seq) order."""

    def __init__(self, rule, out_cols: list[str], ts: str = "ts_ms", seq: str = "seq",
                 value: str = "value"):
        self.rule, self.out_cols = rule, out_cols
        self.ts, self.seq, self.value = ts, seq, value

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState("buffer", "ts long, seq long, value long")
        self.machine = handle.getValueState("machine", "state string")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        fresh = []
        for pdf in rows:
            fresh += list(zip(pdf[self.ts].astype("int64").tolist(),
                              pdf[self.seq].astype("int64").tolist(),
                              pdf[self.value].astype("int64").tolist()))
        if fresh:
            self.buffer.appendList(fresh)
        yield from self._drain(key, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._drain(key, timerValues.getCurrentWatermarkInMs())

    def _drain(self, key, watermark: int) -> Iterator[pd.DataFrame]:
        rows = sorted(self.buffer.get()) if self.buffer.exists() else []
        state = json.loads(self.machine.get()[0]) if self.machine.exists() else self.rule.init()
        ready = [r for r in rows if r[0] <= watermark]
        waiting = [r for r in rows if r[0] > watermark]
        out = []
        for ts, _, value in ready:
            state, emitted = self.rule.step(state, (key[0], ts, value))
            out += emitted
        state, emitted = self.rule.flush(key[0], state, watermark)
        out += emitted
        if ready:
            self.buffer.clear()
            if waiting:
                self.buffer.put(waiting)
        self.machine.update((json.dumps(state),))
        if waiting:
            self.handle.registerTimer(waiting[0][0])
        due = self.rule.pending(state)
        if due is not None:
            self.handle.registerTimer(due)
        if out:
            yield pd.DataFrame(out, columns=self.out_cols)

    def close(self) -> None:
        pass


def rising_alert_stream(readings: DataFrame, hold: int = 5000, mode: str = "baseline",
                        delay: str = "10 minutes") -> DataFrame:
    """Streaming rising-level alerts per sensor: sensor_id, alert_ts_ms."""
    use_rocksdb(readings)
    feed = readings.withWatermark("ts", delay).select("sensor_id", "ts", "ts_ms", "line_no", "vc")
    processor = RuleProcessor(RisingRule(hold, mode), ["sensor_id", "alert_ts_ms"],
                              ts="ts_ms", seq="line_no", value="vc")
    return feed.groupBy("sensor_id").transformWithStateInPandas(
        processor, "sensor_id string, alert_ts_ms long", "append", "EventTime")


class FollowUpProcessor(StatefulProcessor):
    """Echoes every reading and emits follow-ups from event-time timers.

    By default there is one follow-up per key and due time (timers of a key
    form a set).  With ``first_only`` a key gets a single follow-up, due
    ``after`` its earliest reading: the timer moves earlier while readings
    with smaller times arrive and is never replaced once it has fired.
    """

    def __init__(self, after: int, first_only: bool = False):
        self.after, self.first_only = after, first_only

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.first = handle.getValueState("first", "due long, fired boolean")

    def handleInputRows(self, key, rows, timerValues):
        for pdf in rows:
            times = pdf["ts_ms"].astype("int64").tolist()
            if self.first_only:
                self._arm_first(min(times) + self.after)
            else:
                for ts in times:
                    self.handle.registerTimer(ts + self.after)
            yield pd.DataFrame({"sensor_id": key[0], "ts_ms": pdf["ts_ms"].astype("int64"),
                                "kind": "reading"})

    def _arm_first(self, due: int) -> None:
        current = self.first.get() if self.first.exists() else None
        if current is not None and (current[1] or current[0] <= due):
            return
        if current is not None:
            self.handle.deleteTimer(current[0])
        self.handle.registerTimer(due)
        self.first.update((due, False))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        due = expiredTimerInfo.getExpiryTimeInMs()
        if self.first_only:
            self.first.update((due, True))
        yield pd.DataFrame({"sensor_id": [key[0]], "ts_ms": [due], "kind": ["followup"]})

    def close(self) -> None:
        pass


def followup_stream(readings: DataFrame, after: int = 5000, delay: str = "10 minutes",
                    first_only: bool = False) -> DataFrame:
    """Streaming follow-ups: readings passed through (kind 'reading') and due times (kind 'followup')."""
    use_rocksdb(readings)
    feed = readings.withWatermark("ts", delay).select("sensor_id", "ts", "ts_ms")
    return feed.groupBy("sensor_id").transformWithStateInPandas(
        FollowUpProcessor(after, first_only), "sensor_id string, ts_ms long, kind string", "append",
        "EventTime")


class ArrivalFollowUps(StatefulProcessor):
    """A follow-up some time after each arrival, by the clock; one per key and due time."""

    def __init__(self, after: int):
        self.after = after

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues):
        for _ in rows:  # Spark needs the rows read
            pass
        self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.after)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        yield pd.DataFrame({"sensor_id": [key[0]], "due_ms": [expiredTimerInfo.getExpiryTimeInMs()]})

    def close(self) -> None:
        pass


def arrival_followup_stream(readings: DataFrame, after: int = 5000) -> DataFrame:
    """Streaming follow-ups due ``after`` milliseconds past a reading's arrival: sensor_id, due_ms.

    Readings of a sensor that one micro-batch takes in arrive together and share a follow-up.  Timers
    lie in the checkpoint: those that fall due while the query is down fire when it runs again.
    """
    use_rocksdb(readings)
    return readings.select("sensor_id").groupBy("sensor_id").transformWithStateInPandas(
        ArrivalFollowUps(after), "sensor_id string, due_ms long", "append", "ProcessingTime")


def pay_monitor_stream(orders: DataFrame, within_s: int = 900, delay: str = "1 hour") -> DataFrame:
    """Streaming create-then-pay monitor: a row per create, 'paid' or 'timeout' at its deadline.

    Paid rows leave as soon as the watermark passes the pay; timeouts once it
    passes the deadline.  Split the result on ``status`` for the two outputs.
    """
    from pyspark.sql import functions as F

    from eventlens.operators.patterns import PayRule

    use_rocksdb(orders)
    events = (orders.filter(F.col("event_type").isin("create", "pay"))
              .select("order_id", F.timestamp_seconds("ts_s").alias("event_ts"),
                      (F.col("ts_s") * 1000).alias("ts_ms"),
                      F.when(F.col("event_type") == "create", 0).otherwise(1).cast("long").alias("kind"))
              .withWatermark("event_ts", delay))
    processor = RuleProcessor(PayRule(within_s * 1000), ["order_id", "create_ts_s", "pay_ts_s",
                                                         "deadline_ts_s", "status"],
                              ts="ts_ms", seq="kind", value="kind")
    schema = "order_id long, create_ts_s long, pay_ts_s long, deadline_ts_s long, status string"
    return events.groupBy("order_id").transformWithStateInPandas(processor, schema, "append", "EventTime")


class AsOfProcessor(StatefulProcessor):
    """As-of lookup of price versions per product, released in event-time order.

    Lookups wait in list state until the watermark -- the slower of the two
    inputs -- passes their time; each then takes the version with the largest
    (op_ts, offset) at or before it.  Versions are kept from the newest one at
    or before the watermark onwards; older ones can no longer be in force.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.lookups = handle.getListState("lookups", "ts long, offset long")
        self.versions = handle.getListState("versions", "ts long, offset long, price double, deleted boolean")

    def handleInputRows(self, key, rows, timerValues):
        looks, vers = [], []
        for pdf in rows:
            for tag, ts, off, price in zip(pdf["tag"], pdf["ts_us"], pdf["offset"], pdf["total_price"]):
                if tag == 1:
                    looks.append((int(ts), int(off)))
                else:
                    missing = price is None or price != price
                    vers.append((int(ts), int(off), None if missing else float(price), bool(missing)))
        if looks:
            self.lookups.appendList(looks)
        if vers:
            self.versions.appendList(vers)
        yield from self._drain(key, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        yield from self._drain(key, timerValues.getCurrentWatermarkInMs())

    def _drain(self, key, watermark_ms: int):
        wm = watermark_ms * 1000
        looks = sorted(self.lookups.get()) if self.lookups.exists() else []
        vers = sorted(self.versions.get()) if self.versions.exists() else []
        ready = [lk for lk in looks if lk[0] <= wm]
        out = []
        for ts, off in ready:
            in_force = None
            for v in vers:
                if v[0] <= ts:
                    in_force = v
                else:
                    break
            if in_force is None:
                out.append((off, key[0], ts, None, None, None))
            else:
                vts, voff, price, deleted = in_force
                out.append((off, key[0], ts, price, None if deleted else vts, voff))
        if ready:
            self.lookups.clear()
            waiting = [lk for lk in looks if lk[0] > wm]
            if waiting:
                self.lookups.put(waiting)
                self.handle.registerTimer(waiting[0][0] // 1000 + 1)
        elif looks:
            self.handle.registerTimer(looks[0][0] // 1000 + 1)
        settled = [i for i, v in enumerate(vers) if v[0] <= wm]
        if len(settled) > 1:
            self.versions.clear()
            self.versions.put(vers[settled[-1]:])
        if out:
            frame = pd.DataFrame(out, columns=["l_offset", "id", "l_ts_us", "total_price", "v_ts_us",
                                               "version_offset"])
            yield frame.astype({"l_offset": "int64", "l_ts_us": "int64", "total_price": "float64",
                                "v_ts_us": "Int64", "version_offset": "Int64"})

    def close(self) -> None:
        pass


def asof_price_stream(lookups: DataFrame, changes: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Streaming as-of join of lookups with the price version in force at each lookup's time.

    Each topic is watermarked on its own event time before the union, so the
    slower topic holds output back.  Columns as the batch ``price_asof_join``.
    """
    from pyspark.sql import functions as F

    use_rocksdb(lookups)
    l = (lookups.withWatermark("op_ts", delay)
         .select("id", "op_ts", F.lit(1).alias("tag"), F.col("kafka_offset").alias("offset"),
                 F.lit(None).cast("double").alias("total_price")))
    v = (changes.withWatermark("op_ts", delay)
         .select("id", "op_ts", F.lit(0).alias("tag"), F.col("kafka_offset").alias("offset"),
                 "total_price"))
    both = l.unionByName(v).withColumn("ts_us", F.unix_micros("op_ts"))
    schema = ("l_offset long, id string, l_ts_us long, total_price double, v_ts_us long, "
              "version_offset long")
    joined = both.groupBy("id").transformWithStateInPandas(AsOfProcessor(), schema, "append", "EventTime")
    return joined.select("l_offset", "id", F.timestamp_micros("l_ts_us").alias("l_op_ts"), "total_price",
                         F.timestamp_micros("v_ts_us").alias("version_op_ts"), "version_offset")


def start_rising_alerts(readings: DataFrame, alerts_path: str, readings_path: str, checkpoint: str,
                        hold: int = 5000, mode: str = "baseline", delay: str = "10 minutes",
                        trigger: dict | None = None):
    """Rising-level alerts to ``alerts_path``, with every input reading passed through to ``readings_path``."""
    from eventlens.streaming.jobs import start_append
    alerts = start_append(rising_alert_stream(readings, hold, mode, delay), alerts_path,
                          checkpoint.rstrip("/") + "/alerts", trigger=trigger)
    echo = start_append(readings, readings_path, checkpoint.rstrip("/") + "/readings", trigger=trigger)
    return alerts, echo
