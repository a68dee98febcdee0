"""Visitor summaries of fixed size per hour, which any range of hours can be answered from.

A summary is a HyperLogLog sketch.  Sketches of several hours merge into one that counts a visitor
of all of them once, so the log is never read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.aggregates import hour_start

LG_SIZE = 14  # 16 KiB a sketch at most; standard error 0.8 %
DAY = 86_400


def visitor_sketches(log: DataFrame) -> DataFrame:
    """One summary per hour of the users with a page view: columns hour (epoch seconds) and sketch."""
    views = log.filter((F.col("behavior") == "pv") & F.col("user_id").isNotNull())
    return views.groupBy(hour_start("ts_s").alias("hour")).agg(F.hll_sketch_agg("user_id", F.lit(LG_SIZE)).alias("sketch"))


def merged_sketches(sketches: DataFrame) -> DataFrame:
    """One summary per hour where several batches have summarised parts of it."""
    return sketches.groupBy("hour").agg(F.hll_union_agg("sketch").alias("sketch"))


def range_visitors(sketches: DataFrame, start: Column, end: Column) -> DataFrame:
    """Estimated visitors from ``start`` up to ``end``, both on whole hours in epoch seconds."""
    return (sketches.filter((F.col("hour") >= start) & (F.col("hour") < end))
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).alias("uv_est")))


def rolling_estimates(sketches: DataFrame, days: tuple[int, ...] = (1, 7)) -> DataFrame:
    """Estimated visitors of the days before every hour's end: hour_end and one column for each of ``days``.

    A sketch goes to the ends of the hours it still counts for; those of whole days are merged
    first, so it is copied for at most a day's hours and a few days.
    """
    ends = sketches.select((F.col("hour") + 3600).alias("end"))
    daily = sketches.groupBy((F.col("hour") - F.pmod("hour", F.lit(DAY))).alias("day")).agg(F.hll_union_agg("sketch").alias("sketch"))
    result = ends
    for n in days:
        begin = F.col("end") - n * DAY
        first_day = begin + F.pmod(-begin, F.lit(DAY))
        last_day = F.col("end") - F.pmod("end", F.lit(DAY))
        whole = ends.select("end", F.explode(F.filter(F.sequence(first_day, last_day, F.lit(DAY)), lambda d: d < last_day)).alias("day"))
        single = ends.select("end", F.explode(F.filter(F.sequence(begin, F.col("end") - 3600, F.lit(3600)),
                                                       lambda h: (h < first_day) | (h >= last_day))).alias("hour"))
        parts = whole.join(daily, "day").select("end", "sketch").unionAll(single.join(sketches, "hour").select("end", "sketch"))
        name = f"uv_{n}d_est" if n > 1 else "uv_24h_est"
        result = result.join(parts.groupBy("end").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(name)), "end")
    return result.withColumn("end", F.timestamp_seconds("end")).withColumnRenamed("end", "hour_end")
