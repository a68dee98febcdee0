"""Deadline (timer) logic on keyed readings: follow-ups and rising-level alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.prefix import blocked_lag, blocked_prefix, join_blocks, time_block
from eventlens.operators.ranking import top_n
from eventlens.operators.scan import ordered_scan


def deadlines(df: DataFrame, keys: list[str], t: str, after: int, out: str) -> DataFrame:
    """One follow-up per key and distinct due time ``t + after``."""
    return df.select(*keys, (F.col(t) + F.lit(after)).alias(out)).distinct()


def first_deadline(df: DataFrame, keys: list[str], t: str, after: int, out: str) -> DataFrame:
    """One follow-up per key, ``after`` past its earliest ``t``."""
    return df.groupBy(*keys).agg((F.min(t) + F.lit(after)).alias(out))


# --- rising-level rules -----------------------------------------------------
# One rule object serves the batch scan and the streaming processor: ``step``
# applies a reading (key, ts, level) in event order, ``flush`` fires a pending
# deadline once event time has passed it, and ``pending`` names that deadline.


class RisingRule:
    """Rising-level alert rules; see :func:`rising_alerts` for the two modes."""

    def __init__(self, hold: int, mode: str = "baseline"):
        if mode not in ("baseline", "previous"):
            raise ValueError("mode must be 'baseline' or 'previous'")
        self.hold, self.mode = hold, mode

    def init(self):
        return ["idle", None, None] if self.mode == "baseline" else [0, None]

    def pending(self, state):
        if self.mode == "baseline":
            return state[2] if state[0] == "armed" else None
        return state[1]

    def flush(self, key, state, now):
        """Fire the pending deadline if it is at or before ``now``."""
        due = self.pending(state)
        if due is None or due > now:
            return state, []
        if self.mode == "baseline":
            return ["fired", state[1], None], [(key, due)]
        return [state[0], None], [(key, due)]

    def step(self, state, row):
        key, ts, vc = row
        state, out = self.flush(key, state, ts - 1)
        if self.mode == "baseline":
            mode, baseline, _ = state
            if mode == "idle":
                return ["armed", vc, ts + self.hold], out
            if vc < baseline:
                return ["idle", None, None], out
            return state, out
        prev, deadline = state
        if vc >= prev:
            return [vc, deadline if deadline is not None else ts + self.hold], out
        return [vc, None], out

    def finish(self, key, state):
        due = self.pending(state)
        return [(key[0], due)] if due is not None else []


def rising_alerts(df: DataFrame, key: str, ts: str, value: str, seq: str, hold: int,
                  mode: str = "baseline", out: str = "alert_ts", block: int = 3_600_000) -> DataFrame:
    """Alerts when a key's level does not fall for ``hold`` after a watch starts.

    ``mode='baseline'``: an idle key's reading starts a watch with that level as
    baseline and a deadline ``hold`` later; a reading below the baseline ends
    the watch (or the fired state) and the next reading starts afresh.
    ``mode='previous'``: a reading at or above the previous one (initially 0)
    starts a watch if none is pending; a drop cancels it.  Readings at or
    before a deadline apply before it fires; pending deadlines fire at the end.
    Rows are processed per key in (``ts``, ``seq``) order.  Both modes split a
    busy key: the baseline mode into time blocks of width ``block``, the previous
    mode into runs that are scanned independently (``block`` is the time block of
    its prefix scans).
    """
    rule = RisingRule(hold, mode)
    schema = f"{key} string, {out} long"
    if mode == "previous":
        return _rising_by_runs(df, key, ts, value, seq, hold, schema, block)
    return _rising_by_blocks(df, key, ts, value, seq, rule, schema, block)


_NO_WATCH = -(1 << 63)


def _block_exits(hold: int):
    """Reduce a block to what it does to a watch that enters it.

    A watch ends at the first reading below its baseline, which is always a new minimum of the
    block, so the row holds those minima, falling, and for each the watch (baseline and deadline) that is
    on after the block if the entering one ends there.  The first place of these is for no entering watch.
    """
    def step(readings, row):
        readings.append(row[2:])
        return readings, []

    def finish(key, readings):
        # after[i]: watch at the end of the block if none is on before reading i.
        after = [(0, _NO_WATCH)] * (len(readings) + 1)
        lower: list[int] = []  # readings from i on, each the first one below the next
        for i in range(len(readings) - 1, -1, -1):
            ts, level = readings[i]
            while lower and readings[lower[-1]][1] >= level:
                lower.pop()
            after[i] = after[lower[-1] + 1] if lower else (level, ts + hold)
            lower.append(i)
        minima = lower[::-1]
        levels, dues = zip(after[0], *(after[i + 1] for i in minima))
        return [(*key, readings[-1][0], [readings[i][1] for i in minima], list(levels), list(dues))]
    return step, finish


def _enter_blocks(state, row):
    """Follow a key's watch from block to block; gives each block its entering watch."""
    key, block, last_ts, minima, levels, dues = row
    entered, level, due, seen = state
    out = [(*entered, False)] if entered else []
    entered = (key, block, level, due, seen)
    if due == _NO_WATCH:
        level, due = levels[0], dues[0]
    else:
        ended = next((i for i, low in enumerate(minima, 1) if low < level), None)
        if ended:
            level, due = levels[ended], dues[ended]
    return (entered, level, due, last_ts), out


def _rising_by_blocks(df: DataFrame, key: str, ts: str, value: str, seq: str, rule: RisingRule,
                      schema: str, block: int) -> DataFrame:
    """``baseline`` mode, split into time blocks.

    Each (key, block) is reduced to a small row, those are chained per key, and every block is then
    replayed from its true entry state, so a task holds one block of a key at most.
    """
    rows = df.select(key, ts, seq, value).withColumn("_blk", time_block(ts, block))
    kind = df.schema[value].dataType.simpleString()
    step, finish = _block_exits(rule.hold)
    exits = ordered_scan(rows, [key, "_blk"], [ts, seq], [ts, value], list, step, finish,
                         f"{key} string, _blk long, _end long, _minima array<{kind}>, _levels array<{kind}>, "
                         "_dues array<long>")
    entries = ordered_scan(exits, [key], ["_blk"], ["_blk", "_end", "_minima", "_levels", "_dues"],
                           lambda: (None, 0, _NO_WATCH, 0), _enter_blocks, lambda k, state: [(*state[0], True)],
                           f"{key} string, _blk long, _level {kind}, _due long, _seen long, _final boolean")

    def replay(held, row):
        name, _, time, level, base, due, seen, final = row
        if held:
            state = held[0]
        elif due == _NO_WATCH:
            state = rule.init()
        else:
            state = ["fired", base, None] if due < seen else ["armed", base, due]
        state, out = rule.step(state, (name, time, level))
        return (state, final), out

    return ordered_scan(join_blocks(rows, entries, [key, "_blk"]), [key, "_blk"], [ts, seq],
                        [ts, value, "_level", "_due", "_seen", "_final"], lambda: None, replay,
                        lambda k, held: rule.finish(k, held[0]) if held[1] else [], schema)


def _run_step(hold):
    def step(deadline, row):
        key, run, ts, rise = row
        out = []
        if deadline is not None and ts > deadline:
            out.append((key, deadline))
            deadline = None
        if rise:
            return (deadline if deadline is not None else ts + hold), out
        return None, out
    return step


def _rising_by_runs(df: DataFrame, key: str, ts: str, value: str, seq: str, hold: int,
                    schema: str, block: int) -> DataFrame:
    """``previous`` mode, split into independent runs.

    Whether a reading rises (level at or above the previous one, initially 0)
    depends only on its predecessor, and a drop clears any deadline, so every
    drop ends a run and the next reading starts the following one with no
    deadline.  Run numbers are a blocked prefix count of earlier drops, and
    each (key, run) is scanned on its own, so a busy key is spread over many
    groups instead of one sequential pass.
    """
    order = [ts, seq]
    lagged = blocked_lag(df.select(key, ts, seq, value), [key], order, time_block(ts, block), value,
                         "_prev", default=0)
    flagged = lagged.withColumn("_drop", (F.col(value) < F.col("_prev")).cast("long"))
    runs = blocked_prefix(flagged, [key], order, time_block(ts, block), F.col("_drop"), "sum",
                          "_run", inclusive=False)
    runs = runs.withColumn("_rise", F.col("_drop") == 0)
    return ordered_scan(runs, [key, "_run"], order, [ts, "_rise"], lambda: None, _run_step(hold),
                        lambda k, d: [(k[0], d)] if d is not None else [], schema)


def _tops_so_far(df: DataFrame, keys: list[str], order: list[str], value: str, n: int, out: str) -> DataFrame:
    """Add the ``n`` largest values so far, descending, as running maxima.

    A new value that does not beat the largest one moves down to the second place, and one that does
    pushes the old largest there; so the second place is the running maximum of what moved down.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    df = df.withColumn("_new", F.col(value))
    for i in range(n):
        df = df.withColumn(f"_top{i}", F.max("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        before = F.lag(f"_top{i}").over(w)
        df = df.withColumn("_new", F.when(before.isNotNull() & F.col("_new").isNotNull(), F.least(before, "_new")))
    places = [f"_top{i}" for i in range(n)]
    return df.withColumn(out, F.array_compact(F.array(*places))).drop("_new", *places)


def running_top_values(df: DataFrame, key: str, order: list[str], row_id: str, value: str,
                       n: int = 3, out: str = "top", block: int | None = None) -> DataFrame:
    """After every row, the ``n`` largest values of its key so far (descending, repeats kept).

    Rows are cut into blocks of the first ``order`` column (width ``block``), so a hot key is spread
    over as many groups as it has blocks.  The values so far are the largest of those in
    the row's block and the ``n`` largest of the earlier blocks, which come from a small table of
    ``n`` rows per block.  Without ``block`` every key is one group.
    """
    blk = time_block(order[0], block) if block else F.lit(0).cast("long")
    rows = df.select(key, *order, row_id, value) if row_id not in order else df.select(key, *order, value)
    rows = rows.withColumn("_blk", blk)
    per_block = top_n(rows.select(key, "_blk", value), [key, "_blk"], [F.col(value).desc()], n, "_r")
    carry = (_tops_so_far(per_block, [key], ["_blk", "_r"], value, n, "_tops")
             .groupBy(key, "_blk").agg(F.max_by("_tops", "_r").alias("_tops"))
             .withColumn("_carry", F.lag("_tops").over(Window.partitionBy(key).orderBy("_blk"))).drop("_tops"))
    inside = _tops_so_far(rows, [key, "_blk"], order, value, n, "_inside").join(carry, [key, "_blk"])
    every = F.when(F.col("_carry").isNull(), F.col("_inside")).otherwise(F.concat("_carry", "_inside"))
    return inside.select(row_id, key, F.slice(F.sort_array(every, asc=False), 1, n).alias(out))
