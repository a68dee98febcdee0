"""Stream-style joins expressed as Spark joins.

* equi-joins (reconciliation, left joins) are plain joins; AQE splits a
  skewed key's partition and broadcasts a side only when its measured size is
  small;
* interval joins add a time bucket to the equality keys, replicating each
  right row into the few buckets its interval can reach, so a hot key only
  compares rows that are close in time;
* as-of joins are a blocked prefix maximum over a tagged union (see
  :mod:`eventlens.operators.prefix`), so no key's history meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import epoch_millis
from eventlens.operators.prefix import blocked_prefix, time_block


def interval_join(left: DataFrame, right: DataFrame, keys: list[str], left_ts: str,
                  right_ts: str, lower_ms: int, upper_ms: int, how: str = "inner",
                  bucket_ms: int | None = None) -> DataFrame:
    """Join rows with equal ``keys`` where right_ts + lower <= left_ts <= right_ts + upper.

    Both bounds are inclusive and given in milliseconds; timestamps are
    compared at microsecond precision.  ``how`` is ``inner`` or ``left``.
    Left columns are prefixed ``l_`` and right columns ``r_`` except keys.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    width = bucket_ms or max(upper_ms - lower_ms, 1000)
    l = left.select(*keys, *[F.col(c).alias("l_" + c) for c in left.columns if c not in keys])
    r = right.select(*keys, *[F.col(c).alias("r_" + c) for c in right.columns if c not in keys])
    l = l.withColumn("_bucket", time_block(epoch_millis("l_" + left_ts), width))
    r_ms = epoch_millis("r_" + right_ts)
    r = r.withColumn("_bucket", F.explode(F.sequence(
        time_block(r_ms + F.lit(lower_ms), width), time_block(r_ms + F.lit(upper_ms), width))))
    lt, rt = F.col("l_" + left_ts), F.col("r_" + right_ts)
    cond = [l[k] == r[k] for k in keys] + [
        l["_bucket"] == r["_bucket"],
        lt >= rt + F.expr(f"INTERVAL {lower_ms} MILLISECONDS"),
        lt <= rt + F.expr(f"INTERVAL {upper_ms} MILLISECONDS")]
    joined = l.join(r, on=cond, how=how)
    return joined.select(*[l[k] for k in keys],
                         *[l[c] for c in l.columns if c not in keys and c != "_bucket"],
                         *[r[c] for c in r.columns if c not in keys and c != "_bucket"])


def asof_join(left: DataFrame, versions: DataFrame, keys: list[str], left_ts: str,
              version_ts: str, version_seq: str, block_ms: int = 3_600_000,
              prefix: str = "v_") -> DataFrame:
    """Attach to each left row the version of its key in force at its time.

    The version in force is the one with the largest (``version_ts``,
    ``version_seq``) at or before the left row's ``left_ts``.  Version columns
    come back prefixed with ``prefix`` and are null when no version exists.
    """
    vcols = [c for c in versions.columns if c not in keys]
    payload = F.struct(F.col(version_ts).alias("_t"), F.col(version_seq).alias("_s"),
                       *[F.col(c).alias(prefix + c) for c in vcols])
    payload_type = versions.select(payload.alias("p")).schema["p"].dataType
    lcols = [c for c in left.columns if c not in keys]
    tagged_l = left.select(*keys, F.col(left_ts).alias("_ts"), F.lit(1).alias("_tag"),
                           F.struct(*[F.col(c) for c in lcols]).alias("_left"),
                           F.lit(None).cast(payload_type).alias("_ver"))
    tagged_v = versions.select(*keys, F.col(version_ts).alias("_ts"), F.lit(0).alias("_tag"),
                               F.lit(None).cast(tagged_l.schema["_left"].dataType).alias("_left"),
                               payload.alias("_ver"))
    union = tagged_l.unionByName(tagged_v)
    union = union.withColumn("_order", F.struct(F.col("_ts"), F.col("_tag")))
    scanned = blocked_prefix(union, keys, ["_order"], time_block(epoch_millis("_ts"), block_ms),
                             F.col("_ver"), "max", "_inforce")
    out = scanned.filter(F.col("_tag") == 1)
    return out.select(*keys, *[F.col("_left")[c].alias(c) for c in lcols],
                      *[F.col("_inforce")[prefix + c].alias(prefix + c) for c in vcols])
