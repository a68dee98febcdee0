"""Blocked prefix scans equal a straightforward per-key replay for any block width."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.operators.prefix import blocked_lag, blocked_prefix, first_occurrence_flag, time_block

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 30), st.integers(-5, 5)),
                min_size=1, max_size=40)


def _frame(spark, rows):
    data = [(k, t, i, v) for i, (k, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, "k string, t long, seq long, v long"), data


@settings(max_examples=15, deadline=None)
@given(rows=ROWS, width=st.integers(1, 12))
def test_running_sum_max_and_lag(spark, rows, width):
    df, data = _frame(spark, rows)
    order = sorted(data, key=lambda r: (r[1], r[2]))
    blk = time_block("t", width)
    s = blocked_prefix(df, ["k"], ["t", "seq"], blk, F.col("v"), "sum", "s")
    m = blocked_prefix(df, ["k"], ["t", "seq"], blk, F.col("v"), "max", "m", inclusive=False)
    lag = blocked_lag(df, ["k"], ["t", "seq"], blk, "v", "p", default=0)
    got_s = {r.seq: r.s for r in s.collect()}
    got_m = {r.seq: r.m for r in m.collect()}
    got_p = {r.seq: r.p for r in lag.collect()}
    for k in {r[0] for r in data}:
        seen = [r for r in order if r[0] == k]
        for i, r in enumerate(seen):
            assert got_s[r[2]] == sum(x[3] for x in seen[: i + 1])
            assert got_m[r[2]] == (max(x[3] for x in seen[:i]) if i else None)
            assert got_p[r[2]] == (seen[i - 1][3] if i else 0)


@settings(max_examples=15, deadline=None)
@given(rows=ROWS, width=st.integers(1, 12))
def test_tied_counts_and_distinct_so_far(spark, rows, width):
    df, data = _frame(spark, rows)
    ties = blocked_prefix(df, ["k"], ["t"], time_block("t", width), F.lit(1).cast("long"), "sum", "n",
                          ties=True)
    got = {r.seq: r.n for r in ties.collect()}
    for k, t, seq, _ in data:
        assert got[seq] == sum(1 for r in data if r[0] == k and r[1] <= t)
    flagged = first_occurrence_flag(df, [], "k", ["t"], "seq")
    uv = blocked_prefix(flagged, [], ["t", "seq"], time_block("t", width), F.col("_first").cast("long"),
                        "sum", "uv")
    got_uv = {r.seq: r.uv for r in uv.collect()}
    for k, t, seq, _ in data:
        earlier = {r[0] for r in data if (r[1], r[2]) <= (t, seq) and r[0] is not None}
        assert got_uv[seq] == len(earlier)
