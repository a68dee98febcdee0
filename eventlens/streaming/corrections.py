"""Streams that correct what they wrote when later rows change it.

Each processor keeps what it needs of a key's past in the RocksDB state store and writes only the
result rows that changed, so nothing written earlier is read again.  Rows count however late
they arrive.  Results go to keyed tables (:mod:`eventlens.sources.sinks`); a row that
no longer holds is withdrawn by one with its key and ``withdrawn`` set.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from eventlens.sources.ingest import clean_tx_id
from eventlens.sources.sinks import read_keyed, read_replaced_groups, write_keyed_batch
from eventlens.streaming.jobs import start_keyed
from eventlens.streaming.stateful import use_rocksdb

WITHDRAWN = "withdrawn"


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    """Rows as a frame whose whole-number columns may hold nulls."""
    fields = [field.split() for field in schema.split(", ")]
    frame = pd.DataFrame(rows, columns=[name for name, _ in fields])
    return frame.astype({name: {"long": "Int64", "double": "float64", "boolean": "bool"}.get(kind, "object")
                         for name, kind in fields})


def _known(value) -> bool:
    return not pd.isna(value)


class _Processor(StatefulProcessor):
    schema: str

    def close(self) -> None:
        pass


def _revised(df: DataFrame, key: str, processor: _Processor, time_mode: str = "None") -> DataFrame:
    use_rocksdb(df)
    return df.groupBy(key).transformWithStateInPandas(processor, processor.schema, "Update", time_mode)


def _start(changes: DataFrame, path: str, checkpoint: str, keys: list[str], trigger: dict | None) -> StreamingQuery:
    return start_keyed(changes, path, checkpoint, trigger, keys=keys, deleted=F.col(WITHDRAWN))


def read_corrected(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Rows of a corrected output that hold now."""
    return read_keyed(spark, path, keys, deleted=F.col(WITHDRAWN)).drop(WITHDRAWN)


# --- create, then pay --------------------------------------------------------------

class PaymentMonitor(_Processor):
    """All rows of an order anew whenever a new event or a passed deadline changes them."""

    schema = "order_id long, create_ts_s long, pay_ts_s long, deadline_ts_s long, status string"

    def __init__(self, within: int):
        self.within = within

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.events = handle.getListState("events", "ts long, pay boolean")
        self.shown = handle.getValueState("shown", "rows string")

    def handleInputRows(self, key, rows, timerValues):
        self.events.appendList([(int(ts), bool(pay)) for pdf in rows for ts, pay in zip(pdf["ts_s"], pdf["pay"])])
        yield from self._revise(key, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        yield from self._revise(key, timerValues.getCurrentWatermarkInMs())

    def _revise(self, key, now_ms: int):
        events = sorted(self.events.get())
        pays, rows = [ts for ts, pay in events if pay], []
        for create in (ts for ts, pay in events if not pay):
            at, deadline = bisect_left(pays, create), create + self.within
            if at < len(pays) and pays[at] < deadline:
                rows.append((key[0], create, pays[at], deadline, "paid"))
            elif deadline * 1000 <= now_ms:
                rows.append((key[0], create, None, deadline, "timeout"))
            else:
                self.handle.registerTimer(deadline * 1000)
        text = json.dumps(rows)
        if text != (self.shown.get()[0] if self.shown.exists() else "[]"):
            self.shown.update((text,))
            yield _frame(rows or [(key[0], None, None, None, None)], self.schema)


def start_pay_monitor(orders: DataFrame, root: str, checkpoint: str, within_s: int = 900,
                      trigger: dict | None = None) -> StreamingQuery:
    """Create-then-pay monitor with paid orders and timeouts as two outputs.

    A timeout is written once the log's event time has reached its deadline; a payment that arrives
    later withdraws it.  Read ``root``/paid and ``root``/timeout with :func:`read_monitor`.
    """
    # The watermark only drives the deadlines: its column is left out, so Spark drops no late rows.
    events = (orders.filter(F.col("event_type").isin("create", "pay")).withColumn("event_ts", F.timestamp_seconds("ts_s"))
              .withWatermark("event_ts", "0 seconds")
              .select("order_id", "ts_s", (F.col("event_type") == "pay").alias("pay")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        touched = batch.select("order_id").distinct()
        for status in ("paid", "timeout"):
            # An order without rows of this status gets a blank one, which replaces those it had.
            rows = touched.join(batch.filter(F.col("status") == status), "order_id", "left")
            write_keyed_batch(rows, batch_id, f"{root.rstrip('/')}/{status}", ["order_id"])
        batch.unpersist()

    return (_revised(events, "order_id", PaymentMonitor(within_s), "EventTime").writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "5 seconds"}))
            .foreachBatch(sink).start())


def read_monitor(spark: SparkSession, path: str) -> DataFrame:
    """Current rows of one output of :func:`start_pay_monitor`; an order without rows has a blank one."""
    return read_replaced_groups(spark, path, ["order_id"]).filter("create_ts_s is not null")


# --- payments and receipts ------------------------------------------------------------

class UnmatchedPayments(_Processor):
    """Payments and receipts of one transaction, as exceptions while one side is missing."""

    schema = "kind string, order_id long, tx_id string, ts_s long, pay_channel string, withdrawn boolean"

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getListState("seen", "kind string, order_id long, tx_id string, ts_s long, pay_channel string")

    def handleInputRows(self, key, rows, timerValues):
        old = set(self.seen.get()) if self.seen.exists() else set()
        new = {tuple(v if _known(v) else None for v in row) for pdf in rows
               for row in pdf[["kind", "order_id", "tx_id", "ts_s", "pay_channel"]].itertuples(index=False)}
        new = {(kind, None if order is None else int(order), tx, int(ts), channel) for kind, order, tx, ts, channel in new}
        if new - old:
            self.seen.appendList(sorted(new - old, key=repr))
        before, after = self._unmatched(old), self._unmatched(old | new)
        changes = [(*row, True) for row in before - after] + [(*row, False) for row in after - before]
        if changes:
            yield _frame(changes, self.schema)

    @staticmethod
    def _unmatched(rows: set) -> set:
        matched = any(row[2] is not None for row in rows) and len({row[0] for row in rows}) == 2
        return set() if matched else rows


EXCEPTION_KEYS = ["kind", "order_id", "tx_id", "ts_s", "pay_channel"]


def start_payment_exceptions(orders: DataFrame, receipts: DataFrame, path: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Payments without a receipt and receipts without a payment, withdrawn when the match arrives.

    Read them with ``read_corrected(spark, path, EXCEPTION_KEYS)``.
    """
    tx = clean_tx_id().alias("tx_id")
    pays = orders.filter(F.col("event_type") == "pay").select(
        F.lit("missing_receipt").alias("kind"), "order_id", tx, "ts_s", F.lit(None).cast("string").alias("pay_channel"))
    got = receipts.select(F.lit("missing_payment").alias("kind"), F.lit(None).cast("long").alias("order_id"), tx, "ts_s",
                          "pay_channel")
    # Rows without a transaction match nothing, so each is a group of its own.
    group = F.coalesce(F.concat(F.lit("tx "), "tx_id"), F.xxhash64("kind", "order_id", "ts_s", "pay_channel").cast("string"))
    return _start(_revised(pays.unionByName(got).withColumn("match", group), "match", UnmatchedPayments()),
                  path, checkpoint, EXCEPTION_KEYS, trigger)


# --- visits ------------------------------------------------------------------------------

class Visits(_Processor):
    """Visits of a user, joined and extended by rows in any order; the state holds visits, not rows."""

    schema = ("user_id string, visit_start_us long, visit_end_us long, pages long, entry_page string, exit_page string, "
              "withdrawn boolean")

    def __init__(self, gap_us: int):
        self.gap = gap_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.visits = handle.getListState("visits", "start long, first long, entry string, end long, last long, exit string, pages long")

    def handleInputRows(self, key, rows, timerValues):
        old = [tuple(v) for v in self.visits.get()] if self.visits.exists() else []
        fresh = []
        for pdf in rows:
            for at, offset, page in zip(pdf["at_us"], pdf["kafka_offset"], pdf["pagecode"]):
                page = page if _known(page) else None
                fresh.append((int(at), int(offset), page, int(at), int(offset), page, 1))
        new: list[tuple] = []
        for visit in sorted(old + fresh, key=lambda v: v[:2]):
            if new and visit[0] - new[-1][3] <= self.gap:
                last = new[-1]
                new[-1] = (*last[:3], *max(last[3:6], visit[3:6], key=lambda end: end[:2]), last[6] + visit[6])
            else:
                new.append(visit)
        self.visits.put(new)
        gone = {v[0] for v in old} - {v[0] for v in new}
        changes = [(key[0], start, None, None, None, None, True) for start in gone]
        changes += [(key[0], v[0], v[3], v[6], v[2], v[5], False) for v in set(new) - set(old)]
        yield _frame(changes, self.schema)


def start_visits(rows: DataFrame, path: str, checkpoint: str, gap_s: int = 1800,
                 trigger: dict | None = None) -> StreamingQuery:
    """Visits per user from typed access rows; a late row may extend, split off or join visits.

    Read them with ``read_corrected(spark, path, ['user_id', 'visit_start'])``.
    """
    known = rows.filter(F.col("user_id").isNotNull() & F.col("access_time").isNotNull()).select(
        "user_id", F.unix_micros("access_time").alias("at_us"), "kafka_offset", "pagecode")
    visits = _revised(known, "user_id", Visits(gap_s * 1_000_000)).select(
        "user_id", F.timestamp_micros("visit_start_us").alias("visit_start"),
        F.timestamp_micros("visit_end_us").alias("visit_end"), "pages", "entry_page", "exit_page", WITHDRAWN)
    return _start(visits, path, checkpoint, ["user_id", "visit_start"], trigger)


# --- prices ------------------------------------------------------------------------------

DAY_US = 86_400_000_000


class Timeline:
    """A product's price messages by time, kept by day: a change reads only the days around it.

    Items are lists of time, offset and price; of several messages at one time the last offset stays.
    """

    def __init__(self, handle: StatefulProcessorHandle):
        self.index = handle.getValueState("days", "days string")
        self.items = handle.getMapState("items", "day long", "items string")

    def days(self) -> list[int]:
        return json.loads(self.index.get()[0]) if self.index.exists() else []

    def day(self, day: int) -> list[list]:
        return json.loads(self.items.getValue((day,))[0]) if self.items.containsKey((day,)) else []

    def put(self, day: int, items: list[list]) -> None:
        days = self.days()
        if day not in days:
            self.index.update((json.dumps(sorted([*days, day])),))
        self.items.updateValue((day,), (json.dumps(items),))

    def around(self, day: int) -> tuple[list | None, list | None]:
        """The last item before a day and the first one after it."""
        days = self.days()
        a, b = bisect_left(days, day), bisect_right(days, day)
        return (self.day(days[a - 1])[-1] if a else None), (self.day(days[b])[0] if b < len(days) else None)

    def at(self, time: int) -> list | None:
        """The last item at or before a time."""
        items = [item for item in self.day(time // DAY_US) if item[0] <= time]
        return items[-1] if items else self.around(time // DAY_US)[0]


def _by_day(items: list[list]) -> dict[int, list[list]]:
    days: dict[int, list[list]] = {}
    for item in items:
        days.setdefault(item[0] // DAY_US, []).append(item)
    return days


def _newest(items: list[list]) -> list[list]:
    """One item for each time, the one with the last offset, by time."""
    return sorted({item[0]: item for item in sorted(items, key=lambda item: item[:2])}.values(), key=lambda item: item[0])


def _messages(pdf: pd.DataFrame) -> list[list]:
    return [[int(at), int(offset), float(price) if _known(price) else None]
            for at, offset, price in zip(pdf["at_us"], pdf["kafka_offset"], pdf["total_price"])]


class PricePeriods(_Processor):
    """Price periods of a product; a late message splits or shortens those around it."""

    schema = "id string, valid_from_us long, valid_to_us long, total_price double, kafka_offset long, withdrawn boolean"

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.timeline = Timeline(handle)

    def handleInputRows(self, key, rows, timerValues):
        changes: dict[int, tuple | None] = {}
        for day, fresh in _by_day([item for pdf in rows for item in _messages(pdf)]).items():
            before, after = self.timeline.around(day)
            old = self.timeline.day(day)
            new = _newest(old + fresh)
            was, now = (self._periods(before, items, after) for items in (old, new))
            changes |= {start: now.get(start) for start in was.keys() | now.keys() if was.get(start) != now.get(start)}
            self.timeline.put(day, new)
        if changes:
            yield _frame([(key[0], start, *(period or (None, None, None)), period is None)
                          for start, period in changes.items()], self.schema)

    @staticmethod
    def _periods(before: list | None, items: list[list], after: list | None) -> dict[int, tuple]:
        items = [before, *items] if before else items
        ends = [*(item[0] for item in items[1:]), after[0] if after else None]
        return {at: (end, price, offset) for (at, offset, price), end in zip(items, ends) if price is not None}


def start_price_history(changes: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Every price of a product with its period, corrected by late messages.

    Read it with ``read_corrected(spark, path, ['id', 'valid_from'])``.
    """
    messages = changes.select("id", F.unix_micros("op_ts").alias("at_us"), "kafka_offset", "total_price")
    periods = _revised(messages, "id", PricePeriods()).select(
        "id", F.timestamp_micros("valid_from_us").alias("valid_from"), F.timestamp_micros("valid_to_us").alias("valid_to"),
        "total_price", "kafka_offset", WITHDRAWN)
    return _start(periods, path, checkpoint, ["id", "valid_from"], trigger)


class LatestLookup(_Processor):
    """The latest lookup of a product with the price in force at its time."""

    schema = "l_offset long, id string, l_op_us long, total_price double, version_op_us long, version_offset long"

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.timeline = Timeline(handle)
        self.shown = handle.getValueState("shown", "row string")

    def handleInputRows(self, key, rows, timerValues):
        shown = json.loads(self.shown.get()[0]) if self.shown.exists() else None
        offset, time = (shown[0], shown[2]) if shown else (None, None)
        fresh = []
        for pdf in rows:
            fresh += _messages(pdf[~pdf["lookup"]])
            asked = pdf[pdf["lookup"]]
            for at, number in zip(asked["at_us"], asked["kafka_offset"]):
                if offset is None or number > offset:
                    offset, time = int(number), int(at)
        for day, items in _by_day(fresh).items():
            self.timeline.put(day, _newest(self.timeline.day(day) + items))
        if offset is None:
            return
        at, version, price = self.timeline.at(time) or (None, None, None)
        row = [offset, key[0], time, price, None if price is None else at, version]
        if row != shown:
            self.shown.update((json.dumps(row),))
            yield _frame([tuple(row)], self.schema)


def start_latest_lookups(lookups: DataFrame, changes: DataFrame, path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """One row per product, replaced when a newer lookup or an earlier price message arrives.

    Read it with ``read_keyed(spark, path, ['id'])``.
    """
    def side(df: DataFrame, lookup: bool, price) -> DataFrame:
        return df.select("id", F.unix_micros("op_ts").alias("at_us"), "kafka_offset", price.alias("total_price"),
                         F.lit(lookup).alias("lookup"))

    both = side(lookups, True, F.lit(None).cast("double")).unionByName(side(changes, False, F.col("total_price")))
    latest = _revised(both, "id", LatestLookup()).select(
        "l_offset", "id", F.timestamp_micros("l_op_us").alias("l_op_ts"), "total_price",
        F.timestamp_micros("version_op_us").alias("version_op_ts"), "version_offset")
    return start_keyed(latest, path, checkpoint, trigger, keys=["id"])
