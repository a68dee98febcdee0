"""Followed-by pattern: a start event completed by a later event within a deadline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.prefix import blocked_prefix, time_block


def followed_by(df: DataFrame, keys: list[str], ts: str, is_first, is_then, within: int,
                block: int = 86_400) -> DataFrame:
    """For every ``is_first`` row, the earliest ``is_then`` row of its key at or after it.

    Returns the first rows' columns plus ``then_ts`` (null on timeout),
    ``deadline_ts`` = ts + ``within`` and ``matched`` (true when completed in
    time).  A match needs then_ts - ts < within.  One completing row may close
    several starts; a completing row with no earlier start gives nothing.  The search is a suffix minimum per key computed by
    :func:`blocked_prefix`, so no key's events are gathered in one task.
    """
    rows = df.filter(is_first | is_then).withColumn("_is_first", is_first)
    scanned = blocked_prefix(
        rows, keys, [ts], time_block(ts, block),
        F.when(~F.col("_is_first"), F.col(ts)), "min", "_next", ties=True, descending=True)
    starts = scanned.filter(F.col("_is_first"))
    in_time = F.col("_next").isNotNull() & ((F.col("_next") - F.col(ts)) < F.lit(within))
    return (starts.withColumn("then_ts", F.when(in_time, F.col("_next")))
            .withColumn("deadline_ts", F.col(ts) + F.lit(within))
            .withColumn("matched", in_time)
            .drop("_next", "_is_first"))


class PayRule:
    """Create-then-pay rule over one order's events in event order (times in ms).

    State is the list of open create times.  A pay closes every open create
    it follows within ``within``; a create whose deadline (create + within)
    is reached first times out.  Creates sort before pays at equal times, so a
    pay at the create's own time completes it.  Emits (order, create_ts,
    pay_ts or None, deadline, status) rows; times are returned in ``unit`` ms.
    """

    CREATE, PAY = 0, 1

    def __init__(self, within: int, unit: int = 1000):
        self.within, self.unit = within, unit

    def init(self):
        return []

    def pending(self, state):
        return min(state) + self.within if state else None

    def _row(self, key, c, pay, status):
        u = self.unit
        return (key, c // u, None if pay is None else pay // u, (c + self.within) // u, status)

    def flush(self, key, state, now):
        due = [c for c in state if c + self.within <= now]
        if not due:
            return state, []
        return [c for c in state if c + self.within > now], [self._row(key, c, None, "timeout") for c in due]

    def step(self, state, row):
        key, ts, kind = row
        state, out = self.flush(key, state, ts)
        if kind == self.CREATE:
            return state + [ts], out
        return [], out + [self._row(key, c, ts, "paid") for c in state]

    def finish(self, key, state):
        return [self._row(key[0], c, None, "timeout") for c in state]
